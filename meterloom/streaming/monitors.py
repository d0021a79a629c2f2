"""Streams that monitor usage: open workflow steps and budget threshold alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.operators.billing import (
    filter_billable_events,
    billing_month,
    count_events,
)
from meterloom.operators.ordered import OrderedScan
from meterloom.operators.parsing import parse_valid_events
from meterloom.operators.skew import detect_skew
from meterloom.operators.steps import STEP_KEY, has_correlation_id, filter_step_events
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.schemas import EVENT_FIELDS
from meterloom.session import cached
from meterloom.sinks.layouts import Layout, fields
from meterloom.sinks.outputs import Outputs
from meterloom.sinks.seen_events import SeenEvents
from meterloom.sinks.tables import KeyedTable
from meterloom.sources.replay import read_ordered_topic, read_unordered_topic
from meterloom.streaming.runner import Batch, Runner, await_all, start_all

BUDGET_THRESHOLDS = (10_000, 100_000, 1_000_000)

_MONTHLY_BILL_KEY = ("subscription_id", "billing_month")

OPEN_STEP = Layout(
    "OpenStep",
    fields(
        "subscription_id string, correlation_id string, step string, "
        "started_count bigint, ended_count bigint, last_ms bigint"
    ),
)
SPEND_ALERT = Layout(
    "SpendAlert",
    fields(
        "subscription_id string, billing_month string, threshold bigint, reached_ms bigint"
    ),
)
RUNNING_SPEND = Layout(
    "RunningSpend",
    fields("subscription_id string, billing_month string, event_count bigint"),
    partition_by=("billing_month",),
)


def get_open_steps_table(outputs: Outputs) -> KeyedTable:
    """Return the table of workflow steps whose start and end counts differ within a run."""
    return outputs.keyed_table(OPEN_STEP, STEP_KEY)


def track_steps(messages: DataFrame, runner: Runner) -> None:
    """Count distinct start and end events per run and step, and maintain a table of the mismatches.

    Duplicates can arrive arbitrarily late, so one stream deduplicates events into a table. A second stream
    reads from that table, and its only state is three aggregates per step.
    """
    seen_events = SeenEvents(runner.outputs, "StepEvent")
    open_steps_table = get_open_steps_table(runner.outputs)
    is_start = F.col("is_start")

    def write_new_events(events: DataFrame, batch: Batch) -> None:
        with cached(events.distinct()) as distinct_events:
            seen_events.add(seen_events.unseen(distinct_events), batch.label)

    def upsert_open_steps(steps: DataFrame, batch: Batch) -> None:
        open_steps_table.upsert(
            steps, batch.label, remove=F.col("started_count") == F.col("ended_count")
        )

    events = filter_step_events(
        parse_valid_events(messages).filter(has_correlation_id())
    ).select(*EVENT_FIELDS)
    step_counts = (
        filter_step_events(seen_events.as_stream())
        .groupBy(*STEP_KEY)
        .agg(
            F.count_if(is_start).alias("started_count"),
            F.count_if(~is_start).alias("ended_count"),
            F.max("timestamp_ms").alias("last_ms"),
        )
    )
    start_fns = (
        lambda: runner.start("step_intake", events, write_new_events),
        lambda: runner.start("step_tracking", step_counts, upsert_open_steps, "update"),
    )
    if runner.interval is None:
        for start_fn in start_fns:
            await_all(start_fn())
    else:
        await_all(*start_all(*start_fns))


def stream_open_steps(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Track which workflow steps were charged for a start without an end, or an end without a start."""
    runner = runner or Runner.scratch(spark)
    track_steps(read_unordered_topic(spark, data_dir), runner)
    return get_open_steps_table(runner.outputs).current()


def find_threshold_crossings(
    spend: DataFrame, thresholds: Sequence[int], policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the message times at which a subscription's cumulative monthly spend reaches each threshold.

    Args:
        spend: an ``event_count`` per subscription, month and ``message_ms``. The row with a null ``message_ms``
            holds the previous total and never triggers an alert.
    """
    running_totals = OrderedScan(["message_ms"], {"so_far": F.col("event_count")}).over(
        spend, detect_skew(spend, _MONTHLY_BILL_KEY)
    )
    cost_after = policy.cost(F.col("so_far"))
    cost_before = policy.cost(F.col("so_far") - F.col("event_count"))
    return (
        running_totals.filter(F.col("message_ms").isNotNull())
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .filter((cost_before < F.col("threshold")) & (cost_after >= F.col("threshold")))
        .select(
            *_MONTHLY_BILL_KEY, "threshold", F.col("message_ms").alias("reached_ms")
        )
    )


def start_spend_alerts(
    messages: DataFrame,
    runner: Runner,
    thresholds: Sequence[int] = BUDGET_THRESHOLDS,
    policy: BillingPolicy = STANDARD_POLICY,
) -> StreamingQuery:
    """Append an alert in the batch where a subscription's monthly spend, including late events, reaches a threshold."""
    alerts_table = runner.outputs.table(SPEND_ALERT)
    totals_table = runner.outputs.keyed_table(RUNNING_SPEND, _MONTHLY_BILL_KEY)

    def write_batch(events: DataFrame, batch: Batch) -> None:
        # Totals are written last, so a retry that still has alerts to write sees the pre-batch totals.
        if totals_table.find(batch.label):
            return
        with cached(
            count_events(events, *_MONTHLY_BILL_KEY, "message_ms")
        ) as batch_counts:
            # The collected set is bounded: years 1 to 9999 contain about 120,000 months.
            month_filter = F.col("billing_month").isin(
                batch_counts.agg(F.collect_set("billing_month")).first()[0]
            )
            previous_totals = totals_table.current(month_filter).join(
                batch_counts.select(*_MONTHLY_BILL_KEY).distinct(),
                list(_MONTHLY_BILL_KEY),
                "left_semi",
            )
            spend = batch_counts.unionByName(previous_totals, allowMissingColumns=True)
            alerts_table.append(
                find_threshold_crossings(spend, thresholds, policy), batch.label
            )
            totals_table.upsert(
                spend.groupBy(*_MONTHLY_BILL_KEY).agg(
                    F.sum("event_count").alias("event_count")
                ),
                batch.label,
            )

    billable_events = filter_billable_events(
        parse_valid_events(messages.filter(F.col("message_ms").isNotNull())), policy
    )
    return runner.start(
        "spend_alerts",
        billable_events.select("subscription_id", billing_month(), "message_ms"),
        write_batch,
    )


def stream_spend_alerts(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Emit one alert for each budget threshold that a subscription's monthly spend reaches."""
    runner = runner or Runner.scratch(spark)
    await_all(start_spend_alerts(read_ordered_topic(data_dir, runner.outputs), runner))
    return runner.outputs.table(SPEND_ALERT).read()
