"""End-to-end billing pipelines that issue invoices at agreed prices and publish outputs to the catalog."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.plans.invoices import (
    CYCLE_KEY,
    issue_invoices_from_store,
    assign_monthly_windows,
)
from meterloom.plans.store import repair_from_archive, init_writable_store
from meterloom.policy import STANDARD_POLICY
from meterloom.sinks.invoice_table import INVOICE_LINE_KEY
from meterloom.sinks.layouts import INVOICE
from meterloom.sinks.outputs import Outputs
from meterloom.sinks.publishing import PublishedNames, publish
from meterloom.sources import datasets
from meterloom.sources.replay import read_ordered_topic
from meterloom.streaming.archiving import start_archive
from meterloom.streaming.invoicing import start_invoicing
from meterloom.streaming.runner import Runner, await_all, start_all
from meterloom.streaming.service import start_service

_SUBSCRIPTION_TOTALS_SQL = """
SELECT subscription_id, sum(events) AS archived_events, sum(records) AS stored_records,
       sum(stored) AS stored_cost, sum(invoiced) AS invoiced_cost
FROM (SELECT SubscriptionId, 1, 0, 0D, 0D FROM {0.events}
      UNION ALL SELECT subscription_id, 0, 1, cost, 0D FROM {0.records}
      UNION ALL SELECT SubscriptionId, 0, 0, 0D, Cost FROM {0.invoices})
  AS entry (subscription_id, events, records, stored, invoiced)
GROUP BY subscription_id
"""


def read_streamed_costs(outputs: Outputs) -> DataFrame:
    """Return the cost billed by streams as ``live_cost`` for each monthly invoice line key, without reading ids."""
    records = assign_monthly_windows(
        outputs.billing_store().streamed_records().drop("ids")
    )
    costs = records.groupBy(*CYCLE_KEY).agg(F.sum("cost").alias("live_cost"))
    return costs.select(
        *(field.column() for field in INVOICE.fields if field.name in INVOICE_LINE_KEY),
        "live_cost",
    )


def priced_invoice_run(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Run the service at agreed prices, repair its store from its own archive, and issue monthly invoice lines.

    Each line includes ``live_cost``, the amount billed by the stream before the repair added late events.
    """
    runner = runner or Runner.scratch(spark)
    outputs = runner.outputs
    policy = replace(
        STANDARD_POLICY, prices=datasets.table_path(data_dir, "unit_prices")
    )
    await_all(*start_service(read_ordered_topic(data_dir, outputs), runner, policy))
    live_costs = read_streamed_costs(outputs)
    repair_from_archive(outputs, policy)
    invoice_lines = issue_invoices_from_store(outputs).join(
        live_costs, list(INVOICE_LINE_KEY), "left"
    )
    return invoice_lines.select(
        *INVOICE.names, F.zeroifnull("live_cost").alias("live_cost")
    )


def query_subscription_totals(
    spark: SparkSession, catalog_names: PublishedNames
) -> DataFrame:
    """Total each subscription's archived events, stored records and costs, using only the published catalog names."""
    return spark.sql(_SUBSCRIPTION_TOTALS_SQL.format(catalog_names))


def published_billing_outputs(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Publish the archive, store and invoices to the catalog, populate them from the stream, and total them in SQL."""
    # Published names persist for the lifetime of the catalog, so a scratch run uses a unique prefix.
    runner = runner or Runner(
        replace(Outputs.scratch(spark), prefix=f"usage_{uuid.uuid4().hex[:8]}"),
        interval=None,
    )
    init_writable_store(data_dir, runner.outputs)
    catalog_names = publish(runner.outputs)
    messages = read_ordered_topic(data_dir, runner.outputs)
    await_all(
        *start_all(
            lambda: start_archive(messages, runner),
            lambda: start_invoicing(messages, runner),
        )
    )
    return query_subscription_totals(spark, catalog_names)
