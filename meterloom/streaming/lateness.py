"""Streams that handle late-arriving and future-dated events."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.errors import InvalidOption
from meterloom.functions import epoch
from meterloom.operators.billing import (
    filter_billable_events,
    billing_records,
    count_events,
    is_late,
    window_start,
)
from meterloom.operators.parsing import parse_valid_events
from meterloom.operators.pricing import rate_by_policy
from meterloom.plans.store import REPAIRED
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.schemas import CHARGE_KEY, METERED_EVENTS
from meterloom.session import cached
from meterloom.sinks.layouts import Layout, fields
from meterloom.sinks.outputs import Outputs
from meterloom.sinks.tables import KeyedTable
from meterloom.sources.replay import read_ordered_topic, read_unordered_topic
from meterloom.sources.topics import MAX_LEAD
from meterloom.streaming.billing import start_billing
from meterloom.streaming.clock import EXPIRY, with_expiry, with_watermark
from meterloom.streaming.runner import Batch, Runner, await_all, start_all
from meterloom.streaming.windows import LATE_EVENT

DROPPED_EVENT = replace(LATE_EVENT, suffix="DroppedEvent")
UNTRUSTED_EVENT = Layout(
    "UntrustedEvent", fields(f"message_id bigint, {METERED_EVENTS}, message_ms bigint")
)
WINDOW_TOTAL = Layout(
    "WindowTotal",
    fields(
        "window_start timestamp, subscription_id string, event_name string, workflow_name string, "
        "event_count bigint, cost double"
    ),
)


def start_late_capture(
    messages: DataFrame, runner: Runner, policy: BillingPolicy = STANDARD_POLICY
) -> StreamingQuery:
    """Append billable events published too late to a table. The query is stateless and accepts unordered input."""
    table = runner.outputs.table(DROPPED_EVENT)
    late_events = (
        filter_billable_events(parse_valid_events(messages), policy)
        .filter(is_late())
        .select("*", window_start())
    )
    return runner.start(
        "late_capture",
        late_events,
        lambda batch_df, batch: table.append(batch_df, batch.label),
    )


def stream_dropped_late_events(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Capture the billable events that missed their window's deadline, so that they can be billed later."""
    runner = runner or Runner.scratch(spark)
    await_all(start_late_capture(read_unordered_topic(spark, data_dir), runner))
    return runner.outputs.table(DROPPED_EVENT).read().drop("timestamp_ms")


def settle_late_events(
    outputs: Outputs, policy: BillingPolicy = STANDARD_POLICY
) -> None:
    """Add the late events captured since the last settlement to their stored billing records.

    Run this only while billing is stopped, since the store supports a single writer. It is an alternative to
    a repair from the archive, which bills the same events, so it raises an error on a repaired store.
    """
    store = outputs.billing_store()
    late_table = outputs.table(LATE_EVENT)
    if store.table.folder.holds(REPAIRED):
        raise InvalidOption(
            "this store is kept whole by repairs from its archive; repair it again instead"
        )
    # Each settlement's label records its high-water mark: the number of the latest load it includes.
    high_water_marks = [
        int(load.label.rpartition(".")[2])
        for load in store.table.loads()
        if load.series == "settlement"
    ]
    if unsettled_loads := [
        load
        for load in late_table.loads()
        if load.number > max(high_water_marks, default=0)
    ]:
        events = late_table.read(*unsettled_loads).drop("window_start")
        store.add(
            billing_records(events, policy), f"settlement.{unsettled_loads[-1].number}"
        )


def late_event_settlement(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Run streaming billing, settle late events into the same records, and return the stored records."""
    runner = runner or Runner.scratch(spark)
    await_all(start_billing(read_ordered_topic(data_dir, runner.outputs), runner))
    settle_late_events(runner.outputs)
    return runner.outputs.billing_store().records()


def is_trusted(max_lead: timedelta) -> Column:
    """Return whether the event time is at most ``max_lead`` after the publish time, or false if either is null."""
    return F.coalesce(
        F.col("message_ms") >= F.col("timestamp_ms") - epoch.to_millis(max_lead),
        F.lit(False),
    )


def start_event_time_billing(
    messages: DataFrame,
    runner: Runner,
    policy: BillingPolicy = STANDARD_POLICY,
    max_lead: timedelta = MAX_LEAD,
) -> StreamingQuery:
    """Bill using an event-time watermark, which is advanced by all trusted events, billable or not.

    Untrusted events are excluded, because a single far-future timestamp would expire every window.
    """
    totals_table = get_window_totals_table(runner.outputs)
    trusted_events = parse_valid_events(messages).filter(is_trusted(max_lead))
    billable_events = filter_billable_events(
        with_watermark(trusted_events, F.col("timestamp_ms"), runner.disorder), policy
    )
    counts = count_events(
        with_expiry(billable_events, F.col("deadline_ms")),
        EXPIRY,
        "window_start_ms",
        *CHARGE_KEY,
    )

    def write_batch(updated_counts: DataFrame, batch: Batch) -> None:
        with cached(updated_counts):
            totals_table.upsert(
                rate_by_policy(updated_counts, policy).select("*", window_start()),
                batch.label,
            )

    return runner.start("event_time_billing", counts, write_batch, "update", policy)


def start_untrusted_quarantine(
    messages: DataFrame, runner: Runner, max_lead: timedelta = MAX_LEAD
) -> StreamingQuery:
    """Quarantine the untrusted events that event-time billing excludes."""
    table = runner.outputs.table(UNTRUSTED_EVENT)
    untrusted_events = parse_valid_events(messages).filter(~is_trusted(max_lead))
    return runner.start(
        "untrusted_capture",
        untrusted_events,
        lambda batch_df, batch: table.append(batch_df, batch.label),
    )


def get_window_totals_table(outputs: Outputs) -> KeyedTable:
    """Return the event-time billing output table, which holds the count and cost per window and key."""
    return outputs.keyed_table(WINDOW_TOTAL, ["window_start", *CHARGE_KEY])


def stream_watermark_billing(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Bill a stream using an event-time watermark, quarantining future-dated events."""
    runner = runner or Runner.scratch(spark)
    messages = read_ordered_topic(data_dir, runner.outputs)
    await_all(
        *start_all(
            lambda: start_event_time_billing(messages, runner),
            lambda: start_untrusted_quarantine(messages, runner),
        )
    )
    return get_window_totals_table(runner.outputs).current()
