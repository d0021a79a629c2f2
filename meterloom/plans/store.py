"""Batch jobs for the billing store: lookup, repair, merge, repricing and aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions import epoch, id_lists
from meterloom.operators.billing import (
    filter_billable_events,
    billing_records,
    with_billing_cycle,
    merge_with_stored,
)
from meterloom.operators.parsing import parse_valid_events
from meterloom.operators.pricing import rate_at_latest_price
from meterloom.operators.skew import detect_skew
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.schemas import CHARGE_KEY, RECORD_KEY
from meterloom.session import cached, materialize
from meterloom.sinks.billing_store import BillingStore
from meterloom.sinks.layouts import METERED_EVENT, Layout, archived_events, fields
from meterloom.sinks.outputs import Outputs
from meterloom.sources import datasets
from meterloom.sources.deliveries import read_table_incrementally

# Marker file in the store's directory, indicating that a repair has billed its late events.
REPAIRED = "_repaired"

REPRICED_RECORD = Layout(
    "RepricedRecord",
    fields(
        "billing_cycle_id string, subscription_id string, event_name string, workflow_name string, "
        "event_count bigint, unit_cost double, old_cost double, cost double"
    ),
)


def init_writable_store(data_dir: str, outputs: Outputs) -> BillingStore:
    """Return the output billing store after upserting any export files in ``data_dir`` not yet loaded."""
    store = outputs.billing_store()
    for exported_records, label in read_table_incrementally(
        data_dir, "billing_store", outputs, store.table
    ):
        store.upsert(exported_records, label)
    return store


def lookup_records(store: BillingStore, keys: DataFrame) -> DataFrame:
    """Return each distinct key with a ``found`` flag and, if found, its current ``cost`` and ``ids``."""
    keys = materialize(keys.select(*RECORD_KEY).distinct())
    joined = keys.join(
        store.records_of(keys).withColumn("found", F.lit(True)),
        list(RECORD_KEY),
        "left",
    )
    return joined.select(
        *RECORD_KEY, F.col("found").isNotNull().alias("found"), "cost", "ids"
    )


def billing_record_lookup(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Look up the stored record, if any, for each record key in the billable messages."""
    store = init_writable_store(data_dir, outputs or Outputs.scratch(spark))
    return lookup_records(
        store,
        with_billing_cycle(
            filter_billable_events(
                parse_valid_events(datasets.usage_messages(spark, data_dir))
            )
        ),
    )


def repair_store(
    store: BillingStore, events: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Recompute billing records from events and upsert them into the store.

    Returns all stored records, each with its ``outcome``: inserted, replaced or kept.
    """
    existing_keys = (
        store.table.read()
        .select(*RECORD_KEY)
        .distinct()
        .withColumn("was_stored", F.lit(True))
    )
    load = store.upsert(billing_records(events, policy, most_keys=True))
    outcome = (
        F.when(F.col("version") < load.number, "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    # Hint a sort-merge join: both sides are already partitioned by key, and keys compress so well that Spark would try a broadcast.
    records = store.versioned_records().join(
        existing_keys.hint("merge"), list(RECORD_KEY), "left"
    )
    return records.select(*RECORD_KEY, "cost", "ids", outcome.alias("outcome"))


def repair_from_archive(
    outputs: Outputs, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Run ``repair_store`` on the archive written by the service, which also bills all late events."""
    store = outputs.billing_store()
    store.table.folder.remember(REPAIRED, "")
    return repair_store(
        store, archived_events(outputs.table(METERED_EVENT).read()), policy
    )


def billing_store_upsert(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Repair the billing store by upserting records recomputed from the archive."""
    store = init_writable_store(data_dir, outputs or Outputs.scratch(spark))
    return repair_store(store, datasets.metered_events(spark, data_dir))


def merge_into_store(
    store: BillingStore,
    events: DataFrame,
    label: str,
    policy: BillingPolicy = STANDARD_POLICY,
) -> None:
    """Merge a batch of new events into their stored records, regardless of lateness. Idempotent per ``label``."""
    if store.table.find(label):
        return
    with cached(
        with_billing_cycle(filter_billable_events(events, policy)).select(
            *RECORD_KEY, "id"
        )
    ) as new_events:
        with cached(
            store.records_of(new_events.select(*RECORD_KEY).distinct())
        ) as stored_records:
            store.upsert(merge_with_stored(new_events, stored_records, policy), label)


def billing_store_merge(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Merge new message files into the stored records, combining id lists and recomputing costs."""
    outputs = outputs or Outputs.scratch(spark)
    store = init_writable_store(data_dir, outputs)
    for messages, label in read_table_incrementally(
        data_dir, "usage_messages", outputs, store.table
    ):
        merge_into_store(store, parse_valid_events(messages), label)
    return store.records()


def reprice_store(
    outputs: Outputs, prices: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Recompute each stored record's cost from its id list and the latest price; keys and ids are unchanged.

    The old and new costs are appended to an audit table first, and returned.
    """
    store = outputs.billing_store()
    audit_table = outputs.table(REPRICED_RECORD)
    records = store.records().withColumns(
        {"old_cost": F.col("cost"), "event_count": id_lists.count_ids(F.col("ids"))}
    )
    grouping = detect_skew(store.table.read(), CHARGE_KEY)
    with cached(rate_at_latest_price(records, prices, policy, grouping)) as repriced:
        load = audit_table.append(repriced)
        store.upsert(repriced)
    return audit_table.read(load)


def store_reprice(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Reprice every stored record at the latest agreed price, without reprocessing events."""
    outputs = outputs or Outputs.scratch(spark)
    init_writable_store(data_dir, outputs)
    return reprice_store(outputs, datasets.unit_prices(spark, data_dir))


def aggregate_monthly_totals(records: DataFrame) -> DataFrame:
    """Aggregate stored records by subscription and the cycle id's month suffix (``invalid`` if malformed)."""
    suffix = F.right(F.col("billing_cycle_id"), F.lit(epoch.MONTH_STRING_LENGTH))
    month = F.when(suffix.rlike(r"\A(0[1-9]|1[0-2])-[0-9]{4}\z"), suffix).otherwise(
        "invalid"
    )
    return records.groupBy(month.alias("billing_month"), "subscription_id").agg(
        F.count("*").alias("record_count"),
        F.sum(id_lists.count_ids(F.col("ids"))).alias("event_count"),
        F.sum("cost").alias("cost"),
    )


def store_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored records into monthly invoice totals per subscription."""
    return aggregate_monthly_totals(datasets.billing_store(spark, data_dir))
