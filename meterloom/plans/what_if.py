"""What-if billing analyses for allowed lateness, window length, billable event names and time zone."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions import epoch
from meterloom.operators.billing import (
    WINDOW_KEY,
    filter_billable_events,
    billing_month,
    count_events,
    count_events_for_self_join,
    filter_valid_timestamps,
)
from meterloom.operators.joins import total_bytes
from meterloom.operators.parsing import parse_valid_events
from meterloom.operators.skew import detect_skew
from meterloom.policy import STANDARD_POLICY, BillingPolicy, FixedWindows
from meterloom.schemas import CHARGE_KEY
from meterloom.settings import MAX_BROADCAST_BYTES
from meterloom.sources import datasets

LATENESS_CHOICES = (0, 1, 2, 5, 10, 30, 60)
WINDOW_CHOICES = (1, 2, 5, 10, 30, 60)
BILLING_ZONE = "America/Chicago"


def _aggregate_per_choice(
    df: DataFrame, choices: Sequence[int], agg_fn: Callable[[int], list[Column]]
) -> DataFrame:
    """Compute one row of global aggregates per choice in a single pass, even if the input is empty."""
    by_choice = F.array(*(F.struct(*agg_fn(choice)) for choice in choices))
    return df.agg(by_choice.alias("by_choice")).select(F.inline("by_choice"))


def compare_lateness(
    messages: DataFrame,
    minutes: Sequence[int] = LATENESS_CHOICES,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return billed and dropped event counts, lost cost and affected record count for each allowed lateness."""
    window_end = policy.windows.end(F.col("timestamp_ms"))
    dropped_by_choice = (
        F.count_if(F.col("message_ms") >= window_end + choice * epoch.MINUTE_MS).alias(
            f"dropped_at_{choice}"
        )
        for choice in minutes
    )
    events = filter_billable_events(parse_valid_events(messages), policy)
    records = events.groupBy(*WINDOW_KEY).agg(
        F.count("*").alias("event_count"), *dropped_by_choice
    )

    def build_agg_exprs(choice: int) -> list[Column]:
        dropped = F.zeroifnull(F.sum(f"dropped_at_{choice}"))
        return [
            F.lit(choice).alias("lateness_minutes"),
            (F.zeroifnull(F.sum("event_count")) - dropped).alias("billed_events"),
            dropped.alias("dropped_events"),
            policy.cost(dropped).alias("lost_cost"),
            F.count_if(F.col(f"dropped_at_{choice}") > 0).alias("affected_records"),
        ]

    return _aggregate_per_choice(records, minutes, build_agg_exprs)


def lateness_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much revenue streaming billing would lose for each allowed lateness."""
    return compare_lateness(datasets.usage_messages(spark, data_dir))


def compare_window_lengths(
    events: DataFrame,
    minutes: Sequence[int] = WINDOW_CHOICES,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the record count and the maximum events and id bytes per record for each window length.

    Events are shuffled once, by a span that is the least common multiple of the lengths. Within each span they
    are pre-aggregated into buckets sized to the greatest common divisor, then rolled up to each window length.
    """
    bucket_policy = replace(
        policy, windows=FixedWindows(timedelta(minutes=math.gcd(*minutes)))
    )
    start = F.col("window_start_ms")
    length = F.col("window_minutes")
    span_key = (*CHARGE_KEY, "span")

    def aggregate_windows(bucketed: DataFrame) -> DataFrame:
        return (
            bucketed.groupBy(*span_key, start)
            .agg(F.count("*").alias("event_count"), F.sum("id_bytes").alias("id_bytes"))
            .withColumn("window_minutes", F.explode(F.lit(list(minutes))))
            .withColumn(
                "window_start_ms",
                epoch.floor_to(start, length.cast("bigint") * epoch.MINUTE_MS),
            )
            .groupBy(*span_key, length, start)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.sum("id_bytes").alias("id_bytes"),
            )
        )

    span = epoch.floor_to(start, math.lcm(*minutes) * epoch.MINUTE_MS).alias("span")
    id_bytes = F.octet_length("id").alias("id_bytes")
    billable = filter_billable_events(events, bucket_policy).select(
        *CHARGE_KEY, span, start, id_bytes
    )
    records = detect_skew(billable, span_key).in_levels(billable, aggregate_windows)

    def build_agg_exprs(choice: int) -> list[Column]:
        event_count = F.when(length == choice, F.col("event_count"))
        return [
            F.lit(choice).alias("window_minutes"),
            F.count(event_count).alias("record_count"),
            F.zeroifnull(F.max(event_count)).alias("max_events"),
            F.zeroifnull(F.max(F.col("id_bytes") + event_count - 1)).alias(
                "max_ids_bytes"
            ),
            policy.cost(F.zeroifnull(F.sum(event_count))).alias("cost"),
        ]

    return _aggregate_per_choice(records, minutes, build_agg_exprs)


def window_size_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the billing store size for each window length."""
    return compare_window_lengths(datasets.metered_events(spark, data_dir))


def compare_billable_lists(
    events: DataFrame, lists: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the proposed and current cost for each billable list and each subscription month with events."""
    bill_key = ["month", "subscription_id"]
    usage = count_events_for_self_join(
        filter_valid_timestamps(events), *bill_key, "event_name"
    )
    proposed = (
        usage.join(lists.distinct(), "event_name")
        .groupBy("list_name", *bill_key)
        .agg(F.sum("event_count").alias("proposed_events"))
    )
    billable_count = F.when(policy.is_billable(), F.col("event_count")).otherwise(0)
    current = usage.groupBy(*bill_key).agg(
        F.sum(billable_count).alias("current_events")
    )
    list_names = lists.select("list_name").distinct()
    can_broadcast = list_names.agg(total_bytes(list_names)).first()[
        0
    ] <= MAX_BROADCAST_BYTES.of(events.sparkSession)
    bill_per_list = current.crossJoin(
        list_names.hint("broadcast" if can_broadcast else "shuffle_replicate_nl")
    )
    return bill_per_list.join(proposed, ["list_name", *bill_key], "left").select(
        "list_name",
        billing_month(),
        "subscription_id",
        policy.cost(F.zeroifnull("proposed_events")).alias("proposed_cost"),
        policy.cost(F.col("current_events")).alias("current_cost"),
    )


def billable_list_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subscription's monthly cost under each proposed list of billable event names."""
    events = datasets.metered_events(spark, data_dir)
    lists = datasets.billable_lists(spark, data_dir)
    return compare_billable_lists(events, lists)


def compare_zone(
    events: DataFrame, zone: str = BILLING_ZONE, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each subscription's monthly cost using month boundaries in UTC and in ``zone``."""
    billable = filter_billable_events(events, policy).withColumn(
        "local_month", epoch.local_month(F.col("timestamp_ms"), zone)
    )
    counts = count_events(
        billable, "subscription_id", "month", "local_month"
    ).withColumnRenamed("month", "utc_month")
    by_calendar = counts.unpivot(
        ["subscription_id", "event_count"],
        ["utc_month", "local_month"],
        "calendar",
        "month",
    )

    def sum_cost(calendar: str) -> Column:
        return policy.cost(
            F.sum(
                F.when(F.col("calendar") == calendar, F.col("event_count")).otherwise(0)
            )
        )

    return by_calendar.groupBy("subscription_id", billing_month()).agg(
        sum_cost("utc_month").alias("utc_cost"),
        sum_cost("local_month").alias("local_cost"),
    )


def billing_month_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly costs under America/Chicago and UTC month boundaries."""
    return compare_zone(datasets.metered_events(spark, data_dir))
