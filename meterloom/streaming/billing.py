"""Streaming billing into keyed stores: cumulative, deduplicated, rated at agreed prices, or merged per batch."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.errors import InvalidOption
from meterloom.functions import id_lists
from meterloom.operators.billing import WINDOW_KEY, count_events, with_billing_cycle
from meterloom.operators.parsing import parse_valid_events
from meterloom.operators.pricing import (
    get_matching_prices,
    rate_at_latest_price,
    rate_by_policy,
)
from meterloom.plans.store import merge_into_store, init_writable_store
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.schemas import RECORD_KEY
from meterloom.settings import RECORD_SHARDS
from meterloom.sinks.layouts import Layout, fields
from meterloom.sinks.outputs import Outputs
from meterloom.sinks.tables import KeyedTable
from meterloom.sources import datasets
from meterloom.sources.replay import read_ordered_topic, read_unordered_topic
from meterloom.streaming.clock import EXPIRY
from meterloom.streaming.runner import Batch, Runner, await_all
from meterloom.streaming.windows import WindowedStream

PRICED_RECORD = Layout(
    "PricedRecord",
    fields(
        "billing_cycle_id string, subscription_id string, event_name string, workflow_name string, "
        "event_count bigint, unit_cost double, cost double"
    ),
)


def record_shards(events: DataFrame, deduplicate: bool = False) -> DataFrame:
    """Aggregate each record's events into salted shards until its deadline, and add the billing cycle.

    With ``deduplicate``, events that match on all seven fields hash to the same shard and are counted once.
    Duplicates are then combined map-side, and the deduplication state expires with the record.
    """
    if deduplicate:
        dedup_key = F.struct("id", "user_name", "correlation_id", "timestamp_ms")
        salt = F.xxhash64(dedup_key)
        ids = F.collect_set(dedup_key)["id"]
    else:
        salt, ids = F.col("stretch"), F.collect_list("id")
    shard = F.pmod(salt, RECORD_SHARDS.of(events.sparkSession)).alias("shard")
    shards = events.groupBy(EXPIRY, *WINDOW_KEY, shard).agg(
        F.size(ids).alias("event_count"), id_lists.join_sorted(ids).alias("ids")
    )
    return with_billing_cycle(shards.drop(EXPIRY))


def record_counts(events: DataFrame) -> DataFrame:
    """Maintain a running ``event_count`` for each record until its deadline."""
    return count_events(events, EXPIRY, *WINDOW_KEY).drop(EXPIRY)


def start_billing(
    messages: DataFrame,
    runner: Runner,
    policy: BillingPolicy = STANDARD_POLICY,
    deduplicate: bool = False,
) -> StreamingQuery:
    """Upsert each record into the billing store whenever it changes: early totals, then late corrections."""
    store = runner.outputs.billing_store()

    def write_batch(shards: DataFrame, batch: Batch) -> None:
        store.upsert_shards(
            rate_by_policy(shards, policy), batch.stream_id, batch.label
        )

    # Settlement would charge for late duplicates, so deduplicated billing stores its late events separately.
    query_name, late_prefix = (
        ("deduplicated_billing", "Deduplicated") if deduplicate else ("billing", "")
    )
    stream = WindowedStream(query_name, policy, late_prefix=late_prefix)
    return stream.start(
        messages, runner, partial(record_shards, deduplicate=deduplicate), write_batch
    )


def stream_billing_upsert(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Run streaming billing against an existing store, upserting each result by record key."""
    runner = runner or Runner.scratch(spark)
    store = init_writable_store(data_dir, runner.outputs)
    await_all(start_billing(read_ordered_topic(data_dir, runner.outputs), runner))
    return store.records()


def stream_deduplicated_billing(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Run streaming billing with deduplication, so redelivered and retried messages are charged only once."""
    runner = runner or Runner.scratch(spark)
    await_all(
        start_billing(
            read_ordered_topic(data_dir, runner.outputs), runner, deduplicate=True
        )
    )
    return runner.outputs.billing_store().records()


def get_priced_records_table(outputs: Outputs) -> KeyedTable:
    """Return the keyed table of records rated at agreed prices."""
    return outputs.keyed_table(PRICED_RECORD, RECORD_KEY)


def start_priced_billing(
    messages: DataFrame, runner: Runner, policy: BillingPolicy
) -> StreamingQuery:
    """Upsert records rated at the policy's latest agreed prices, which are reloaded for every batch."""
    if policy.prices is None:
        raise InvalidOption("priced billing needs a table of agreed prices (--prices)")
    table = get_priced_records_table(runner.outputs)

    def write_batch(records: DataFrame, batch: Batch) -> None:
        table.upsert(
            with_billing_cycle(
                rate_at_latest_price(
                    records, get_matching_prices(records, policy), policy
                )
            ),
            batch.label,
        )

    stream = WindowedStream("priced_billing", policy, late_prefix=PRICED_RECORD.suffix)
    return stream.start(messages, runner, record_counts, write_batch)


def stream_priced_billing(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Run streaming billing with each subscription's latest agreed prices instead of the flat price."""
    runner = runner or Runner.scratch(spark)
    policy = replace(
        STANDARD_POLICY, prices=datasets.table_path(data_dir, "unit_prices")
    )
    await_all(
        start_priced_billing(
            read_ordered_topic(data_dir, runner.outputs), runner, policy
        )
    )
    return get_priced_records_table(runner.outputs).current()


def start_merged_billing(
    messages: DataFrame, runner: Runner, policy: BillingPolicy = STANDARD_POLICY
) -> StreamingQuery:
    """Merge each batch's events into their stored records. The store is the only state, so any lateness is allowed.

    Events with an empty id are filtered out: the next merge would drop them from the stored id list, making
    the bill depend on batch boundaries.
    """
    store = runner.outputs.billing_store()
    return runner.start(
        "merged_billing",
        parse_valid_events(messages)
        .filter(policy.is_billable() & (F.col("id") != ""))
        .drop("line"),
        lambda events, batch: merge_into_store(store, events, batch.label, policy),
    )


def stream_billing_merge(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Bill incrementally by merging each batch's events into their stored records, regardless of lateness."""
    runner = runner or Runner.scratch(spark)
    store = init_writable_store(data_dir, runner.outputs)
    await_all(start_merged_billing(read_unordered_topic(spark, data_dir), runner))
    return store.records()
