"""A feed of provisional totals and late corrections, driven by processing-time timers.

A record's total is published one firing delay after its first unreported event is read. A heartbeat
triggers micro-batches while the topic is idle, so timers fire without waiting for the next message.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from meterloom.functions import epoch
from meterloom.operators.billing import window_start
from meterloom.operators.pricing import rate_by_policy
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.sinks.layouts import Layout, fields
from meterloom.sources.replay import read_ordered_topic
from meterloom.streaming import clock
from meterloom.streaming.runner import Batch, Runner, await_all
from meterloom.streaming.windows import (
    RecordState,
    Window,
    WindowedStream,
    for_each_record,
    apply_with_state,
)

# Minimum number of triggers per firing delay. Each trigger checks for totals that are due.
_TRIGGERS_PER_DELAY = 24

FEED = Layout(
    "BillingFeed",
    fields(
        "window_start timestamp, subscription_id string, event_name string, workflow_name string, "
        "revision int, kind string, event_count bigint, cost double, due_ms bigint, published_ms bigint"
    ),
)


def start_feed(
    messages: DataFrame, runner: Runner, policy: BillingPolicy = STANDARD_POLICY
) -> StreamingQuery:
    """Start the feed, with a trigger interval short enough to publish totals soon after they are due."""
    feed = runner.outputs.table(FEED)
    delay_ms = epoch.to_millis(policy.firing_delay)

    def compute_totals(events: DataFrame) -> DataFrame:
        is_late = F.coalesce(
            F.col("message_ms") >= policy.windows.end(F.col("window_start_ms")),
            F.lit(False),
        )
        return apply_with_state(
            events,
            policy,
            detail=is_late,
            function=for_each_record(partial(publish_when_due, delay_ms=delay_ms)),
            output="revision int, kind string, event_count bigint, due_ms bigint, published_ms bigint",
            timeout=GroupStateTimeout.ProcessingTimeTimeout,
        )

    def write_batch(totals: DataFrame, batch: Batch) -> None:
        feed.append(
            rate_by_policy(totals, policy).select("*", window_start()), batch.label
        )

    heartbeats = runner.outputs.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    with_heartbeats = messages.unionByName(
        heartbeats.select(F.col("value").alias("stretch")), allowMissingColumns=True
    )
    runner = replace(
        runner,
        interval=min(
            runner.interval or timedelta.max, policy.firing_delay / _TRIGGERS_PER_DELAY
        ),
    )
    stream = WindowedStream(
        "feed", policy, "append", FEED.suffix, has_state_function=True
    )
    return stream.start(with_heartbeats, runner, compute_totals, write_batch)


def run_feed(
    messages: DataFrame, runner: Runner, policy: BillingPolicy = STANDARD_POLICY
) -> None:
    """Run the feed until stopped or, if the runner has no interval, until no messages or totals are pending."""
    query = start_feed(messages, runner, policy)
    if runner.interval is None:
        _stop_when_idle(query, policy.firing_delay)
    await_all(query)


def live_billing_feed(
    spark: SparkSession,
    data_dir: str,
    runner: Runner | None = None,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Run the feed over the recorded topic and return its output after the firing delay (two minutes by default)."""
    runner = runner or Runner.scratch(spark)
    run_feed(read_ordered_topic(data_dir, runner.outputs), runner, policy)
    return runner.outputs.table(FEED).read()


def publish_when_due(
    window: Window, arrivals: Counter, state: RecordState, delay_ms: int
) -> Iterator[dict]:
    """Add new events to a record's total, emit the total if it is due, and set the next timeout.

    ``arrivals`` holds event counts, keyed by whether the events were published after the window ended.
    """
    now_ms = state.getCurrentProcessingTimeMs()
    ttl_ms = window.deadline_ms - clock.watermark_to_ms(state.getCurrentWatermarkMs())
    revision, total, has_late_events, due_ms = state.getOption or (0, 0, False, None)

    if arrivals and ttl_ms > 0:
        due_ms = now_ms + delay_ms if due_ms is None else due_ms
        total = total + arrivals.total()
        has_late_events = has_late_events or True in arrivals

    if due_ms is not None and due_ms <= now_ms:
        kind = "correction" if has_late_events else "provisional"
        yield {
            "revision": revision + 1,
            "kind": kind,
            "event_count": total,
            "due_ms": due_ms,
            "published_ms": now_ms,
        }
        revision, due_ms = revision + 1, None

    if due_ms is None and ttl_ms <= 0:
        state.remove()
    else:
        state.update((revision, total, has_late_events, due_ms))
        state.setTimeoutDuration(
            max(ttl_ms, delay_ms) if due_ms is None else due_ms - now_ms
        )


def _stop_when_idle(query: StreamingQuery, delay: timedelta) -> None:
    """Stop after an idle batch that started more than ``delay`` after the last message was read, or left no state."""
    last_batch_id, idle_since = -1, None
    try:
        while not query.awaitTermination(1):
            for progress in query.recentProgress:
                if (
                    progress.batchId <= last_batch_id
                    or "addBatch" not in progress.durationMs
                ):
                    continue
                last_batch_id, started_at = progress.batchId, datetime.fromisoformat(
                    progress.timestamp.removesuffix("Z")
                )
                topic_sources = (
                    source
                    for source in progress.sources
                    if "RatePerMicroBatch" not in source.description
                )
                if idle_since is None or any(
                    source.startOffset != source.endOffset for source in topic_sources
                ):
                    idle_since = started_at + timedelta(
                        milliseconds=progress.batchDuration
                    )
                elif (
                    started_at > idle_since + delay
                    or not progress.stateOperators[0].numRowsTotal
                ):
                    return
    finally:
        query.stop()
