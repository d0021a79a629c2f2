"""Cost, duration and concurrency metrics for workflow runs and their steps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterloom.functions import epoch
from meterloom.operators.billing import billing_month, filter_valid_timestamps
from meterloom.operators.steps import has_correlation_id, pair_steps
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.sources import datasets

TIMED_STEP = "ReservoirPropertyDistribution"


def summarise_runs(
    events: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each run's time range, event counts and cost, without splitting at window or month boundaries."""
    billable_count = F.count_if(policy.is_billable())
    return (
        filter_valid_timestamps(events)
        .filter(has_correlation_id())
        .groupBy("subscription_id", "workflow_name", "correlation_id")
        .agg(
            F.min("timestamp_ms").alias("first_ms"),
            F.max("timestamp_ms").alias("last_ms"),
            F.count("*").alias("event_count"),
            billable_count.alias("billable_count"),
            policy.cost(billable_count).alias("cost"),
        )
    )


def workflow_run_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events by correlation id into workflow runs, with the time range and cost of each."""
    return summarise_runs(datasets.metered_events(spark, data_dir))


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of each workflow step, keeping unmatched start and end events."""
    pairs = pair_steps(datasets.metered_events(spark, data_dir))
    return pairs.withColumn("duration_ms", F.col("ended_ms") - F.col("started_ms"))


def compute_monthly_running_time(
    events: DataFrame,
    step: str = TIMED_STEP,
    max_duration: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Sum a step's running time per subscription and month, splitting start/end pairs at month boundaries.

    Pairs with zero duration or longer than ``max_duration`` indicate missing events or clock skew and are ignored.
    """
    started_ms = F.col("started_ms")
    ended_ms = F.col("ended_ms")
    pairs = pair_steps(events, [step]).filter(
        (ended_ms - started_ms).between(1, epoch.to_millis(max_duration))
    )
    first_month = epoch.utc_month(started_ms)
    max_month_offset = epoch.month_index(
        epoch.utc_date(ended_ms - 1)
    ) - epoch.month_index(first_month)
    monthly_intervals = pairs.withColumn(
        "months_on", F.explode(F.sequence(F.lit(0), max_month_offset))
    ).withColumn("month", F.add_months(first_month, "months_on"))
    month_start = epoch.day_start_ms(F.col("month"))
    month_end = epoch.day_start_ms(F.add_months("month", 1))
    return monthly_intervals.groupBy("subscription_id", billing_month()).agg(
        F.count("*").alias("pair_count"),
        F.sum(F.least(ended_ms, month_end) - F.greatest(started_ms, month_start)).alias(
            "duration_ms"
        ),
    )


def duration_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter the property-distribution step by running time instead of by event count."""
    return compute_monthly_running_time(datasets.metered_events(spark, data_dir))


def compute_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each subscription's run count, peak concurrency and the time that peak was first reached.

    A run is active from its first event through its last. A sweep line runs within five-minute buckets and
    then over the bucket aggregates, so no single task has to scan all of a subscription's runs.
    """
    runs = (
        filter_valid_timestamps(events)
        .filter(has_correlation_id())
        .groupBy("subscription_id", "correlation_id")
        .agg(
            F.min("timestamp_ms").alias("opens"),
            (F.max("timestamp_ms") + 1).alias("closes"),
        )
    )
    start_count = F.count_if(F.col("edge") == "opens")
    end_count = F.count_if(F.col("edge") == "closes")
    concurrency_deltas = (
        runs.unpivot("subscription_id", ["opens", "closes"], "edge", "ms")
        .groupBy("subscription_id", "ms")
        .agg(start_count.alias("run_count"), (start_count - end_count).alias("change"))
        .withColumn("slot", epoch.floor_to(F.col("ms"), 5 * epoch.MINUTE_MS))
    )
    earliest_peak_ms = F.max_by("ms", F.struct("level", -F.col("ms")))
    bucket_window = Window.partitionBy("subscription_id", "slot").orderBy("ms")
    bucket_stats = (
        concurrency_deltas.withColumn("level", F.sum("change").over(bucket_window))
        .groupBy("subscription_id", "slot")
        .agg(
            F.sum("run_count").alias("run_count"),
            F.sum("change").alias("change"),
            F.max("level").alias("level"),
            earliest_peak_ms.alias("ms"),
        )
    )
    prior_buckets_window = (
        Window.partitionBy("subscription_id")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucket_stats.withColumn(
            "level",
            F.col("level") + F.zeroifnull(F.sum("change").over(prior_buckets_window)),
        )
        .groupBy("subscription_id")
        .agg(
            F.sum("run_count").alias("run_count"),
            F.max("level").alias("peak_runs"),
            earliest_peak_ms.alias("peak_ms"),
        )
    )


def peak_concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each subscription's peak number of concurrent workflow runs, for capacity and licence checks."""
    return compute_peak_concurrency(datasets.metered_events(spark, data_dir))
