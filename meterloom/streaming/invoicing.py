"""Streams that write to append-only billing tables: invoice revisions, final records and closed months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.errors import InvalidOption
from meterloom.functions import epoch
from meterloom.operators.audit_lists import merge_shards, detect_shard_skew
from meterloom.operators.billing import WINDOW_KEY, billing_month, cycle_start_ms
from meterloom.operators.pricing import rate_by_policy
from meterloom.policy import (
    TWO_MINUTE_POLICY,
    MONTHLY_POLICY,
    STANDARD_POLICY,
    BillingPolicy,
    FixedWindows,
)
from meterloom.schemas import RECORD_KEY
from meterloom.sinks.layouts import BILLING_RECORD, Layout, fields
from meterloom.sources.replay import read_ordered_topic
from meterloom.streaming.billing import record_counts, record_shards
from meterloom.streaming.runner import Batch, Runner, await_all
from meterloom.streaming.windows import WindowedStream

CLOSED_INVOICE = Layout(
    "ClosedInvoice",
    fields(
        "billing_month string, subscription_id string, line_count bigint, event_count bigint, cost double"
    ),
)


def start_invoicing(
    messages: DataFrame, runner: Runner, policy: BillingPolicy = STANDARD_POLICY
) -> StreamingQuery:
    """Upsert each updated record into the billing store, and append the full record to the invoice table."""
    if isinstance(policy.windows, FixedWindows) and epoch.DAY_MS % epoch.to_millis(
        policy.windows.length
    ):
        raise InvalidOption(
            "an invoice line names no month, so its windows must divide a day evenly"
        )
    store = runner.outputs.billing_store()
    invoices = runner.outputs.invoices()

    def write_batch(shards: DataFrame, batch: Batch) -> None:
        store.upsert_shards(
            rate_by_policy(shards, policy), batch.stream_id, batch.label
        )
        records = store.records_of(shards.select(*RECORD_KEY))
        invoices.revise(
            records.withColumn("window_start_ms", cycle_start_ms()), batch.label
        )

    return WindowedStream("invoicing", policy).start(
        messages, runner, record_shards, write_batch
    )


def stream_invoice_table(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Append every cumulative 10-minute result to the invoice table, and return the latest revisions."""
    runner = runner or Runner.scratch(spark)
    await_all(start_invoicing(read_ordered_topic(data_dir, runner.outputs), runner))
    return runner.outputs.invoices().latest()


def stream_monthly_invoices(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Keep running calendar-month invoice lines, taking late events until three days after the month ends."""
    runner = runner or Runner.scratch(spark)
    await_all(
        start_invoicing(
            read_ordered_topic(data_dir, runner.outputs), runner, MONTHLY_POLICY
        )
    )
    return runner.outputs.invoices().latest().drop("batch_id")


def start_final_billing(
    messages: DataFrame, runner: Runner, policy: BillingPolicy = TWO_MINUTE_POLICY
) -> StreamingQuery:
    """Bill in message-time windows, and append each record once, after the watermark passes its window."""
    table = runner.outputs.table(BILLING_RECORD)

    def write_batch(shards: DataFrame, batch: Batch) -> None:
        # All shards of a record share the same deadline, so they are finalized in the same batch.
        table.append(
            rate_by_policy(
                merge_shards(shards, detect_shard_skew(shards, WINDOW_KEY)), policy
            ),
            batch.label,
        )

    stream = WindowedStream(
        "final_billing",
        policy,
        "append",
        BILLING_RECORD.suffix,
        windowed_by="message_ms",
    )
    return stream.start(
        messages.filter(epoch.is_valid_timestamp(F.col("message_ms"))),
        runner,
        record_shards,
        write_batch,
    )


def stream_two_minute_billing(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Bill all events in 2-minute message-time windows, and return the records of the closed windows."""
    runner = runner or Runner.scratch(spark)
    await_all(start_final_billing(read_ordered_topic(data_dir, runner.outputs), runner))
    return runner.outputs.table(BILLING_RECORD).read()


def start_month_close(
    messages: DataFrame, runner: Runner, policy: BillingPolicy = MONTHLY_POLICY
) -> StreamingQuery:
    """Append each subscription's invoice once, after the watermark passes the month's grace period.

    The state is one counter per invoice line. All lines of a month are finalized and summed in the same batch.
    """
    if policy.windows != MONTHLY_POLICY.windows:
        raise InvalidOption(
            "months can only be closed under a policy with calendar-month windows"
        )
    table = runner.outputs.table(CLOSED_INVOICE)

    def write_batch(invoice_lines: DataFrame, batch: Batch) -> None:
        invoices = (
            rate_by_policy(invoice_lines, policy)
            .groupBy(billing_month(), "subscription_id")
            .agg(
                F.count("*").alias("line_count"),
                F.sum("event_count").alias("event_count"),
                F.sum("cost").alias("cost"),
            )
        )
        table.append(invoices, batch.label)

    stream = WindowedStream("month_close", policy, "append", CLOSED_INVOICE.suffix)
    return stream.start(messages, runner, record_counts, write_batch)


def stream_month_close(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Issue each subscription's final monthly invoice exactly once, after a three-day grace period."""
    runner = runner or Runner.scratch(spark)
    await_all(start_month_close(read_ordered_topic(data_dir, runner.outputs), runner))
    return runner.outputs.table(CLOSED_INVOICE).read()
