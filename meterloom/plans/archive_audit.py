"""Data quality audits of the event archive, for issues that would make an invoice incorrect or hard to justify."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterloom.errors import InvalidOption
from meterloom.functions import epoch
from meterloom.operators.billing import (
    filter_billable_events,
    billing_month,
    count_events,
    filter_valid_timestamps,
)
from meterloom.operators.joins import size_aware_join
from meterloom.operators.skew import detect_skew
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.schemas import EVENT_FIELDS, EVENT_TEXT_FIELDS
from meterloom.session import materialize
from meterloom.sources import datasets


def find_reused_ids(events: DataFrame) -> DataFrame:
    """Return the non-empty ids with multiple versions, where a version is a distinct combination of all seven fields."""

    def find_conflicts(df: DataFrame) -> DataFrame:
        versions_by_id = count_events(df, *EVENT_FIELDS).groupBy("id")
        return versions_by_id.agg(
            F.count("*").alias("version_count"),
            F.sum("event_count").alias("row_count"),
            F.count_distinct("subscription_id").alias("subscription_count"),
            F.min("timestamp_ms").alias("first_ms"),
            F.max("timestamp_ms").alias("last_ms"),
        ).filter(F.col("version_count") > 1)

    events_with_id = events.filter(F.col("id") != "")
    return detect_skew(events_with_id, ["id"]).in_levels(events_with_id, find_conflicts)


def conflicting_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids that clients reused for different events, which make audit lists ambiguous."""
    return find_reused_ids(datasets.metered_events(spark, data_dir))


def compute_duplicate_refunds(
    events: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute the refund for each month and subscription with exact duplicates among its billable events."""
    distinct_events = count_events(
        filter_billable_events(events, policy), "month", *EVENT_FIELDS
    )
    totals = distinct_events.groupBy("month", "subscription_id").agg(
        F.sum("event_count").alias("billed_events"),
        F.count("*").alias("distinct_events"),
    )
    duplicate_count = F.col("billed_events") - F.col("distinct_events")
    return totals.filter(duplicate_count > 0).select(
        billing_month(),
        "subscription_id",
        "billed_events",
        "distinct_events",
        policy.cost(duplicate_count).alias("refund"),
    )


def duplicate_charge_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscription's monthly refund for events that were billed more than once."""
    return compute_duplicate_refunds(datasets.metered_events(spark, data_dir))


def match_unbillable_names(
    events: DataFrame, policy: BillingPolicy = STANDARD_POLICY, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each non-billable event name against the billable names.

    Names are normalized to lowercase ASCII letters and digits. ``likely_name`` is the closest match within a
    Levenshtein distance of ``max_edits``, and ``missed_cost`` is what the events would have cost under that name.
    """

    def normalize_name(name: Column) -> Column:
        return F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", ""))

    def score_candidate(name: str) -> Column:
        edit_distance = F.levenshtein(F.col("skeleton"), normalize_name(F.lit(name)))
        return F.struct(edit_distance.alias("edits"), F.lit(name).alias("name"))

    if not policy.billable_names:
        raise InvalidOption("the policy lists no billable names to compare with")
    unbillable_names = (
        events.filter(~policy.is_billable())
        .groupBy("event_name")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("subscription_id").alias("subscription_count"),
        )
        .withColumn("skeleton", normalize_name(F.col("event_name")))
        .withColumn(
            "nearest",
            F.array_min(F.array(*map(score_candidate, policy.billable_names))),
        )
    )
    is_match = F.col("nearest.edits") <= max_edits
    return unbillable_names.select(
        "event_name",
        "event_count",
        "subscription_count",
        F.when(is_match, F.col("nearest.name")).alias("likely_name"),
        F.when(is_match, policy.cost(F.col("event_count")))
        .otherwise(0.0)
        .alias("missed_cost"),
    )


def unbilled_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event names that are not charged, and price those that look like misspelled billable ones."""
    return match_unbillable_names(datasets.metered_events(spark, data_dir))


def profile_fields(events: DataFrame) -> DataFrame:
    """Compute the null, empty and exact distinct counts and the maximum length of each text field per month.

    Events with invalid timestamps are reported under the month ``invalid``.
    """
    timestamp_ms = F.col("timestamp_ms")
    value = F.col("value")
    event_count = F.col("event_count")
    events_with_month = events.withColumn(
        "month",
        F.when(epoch.is_valid_timestamp(timestamp_ms), epoch.utc_month(timestamp_ms)),
    )
    field_values = events_with_month.unpivot(
        "month", list(EVENT_TEXT_FIELDS), "field_name", "value"
    )
    profile = (
        count_events(field_values, "month", "field_name", "value")
        .groupBy("month", "field_name")
        .agg(
            F.sum(event_count).alias("row_count"),
            F.sum(F.when(value.isNull(), event_count).otherwise(0)).alias("null_count"),
            F.sum(F.when(value == "", event_count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    month = F.coalesce(epoch.format_month(F.col("month")), F.lit("invalid"))
    return profile.select(month.alias("billing_month"), *profile.columns[1:])


def archive_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's fields by month before invoicing."""
    return profile_fields(datasets.metered_events(spark, data_dir))


def find_activity_gaps(events: DataFrame, min_gap_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_gap_days`` full days between a subscription's consecutive events.

    ``events_before`` counts its events in the ``min_gap_days`` lookback period ending at the start of the gap.
    Gaps are detected from daily aggregates, so individual events are never sorted. The count also uses the
    daily aggregates, except for the first day, which the lookback period covers only partially.
    """
    if min_gap_days < 1:
        raise InvalidOption(f"a silence lasts at least one day, not {min_gap_days}")
    min_gap_ms = min_gap_days * epoch.DAY_MS
    day_key = ("subscription_id", "usage_date")
    valid_events = filter_valid_timestamps(events).select(*day_key, "timestamp_ms")
    daily_stats = valid_events.groupBy(*day_key).agg(
        F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"),
        F.count("*").alias("event_count"),
    )
    date_window = Window.partitionBy("subscription_id").orderBy(
        F.unix_date("usage_date")
    )
    candidate_gaps = daily_stats.select(
        "subscription_id",
        F.date_sub("usage_date", min_gap_days).alias("usage_date"),
        F.col("last_ms").alias("silent_from_ms"),
        F.lead("first_ms").over(date_window).alias("silent_until_ms"),
        F.sum("event_count")
        .over(date_window.rangeBetween(1 - min_gap_days, 0))
        .alias("on_whole_days"),
    )
    gaps = materialize(
        candidate_gaps.filter(
            F.col("silent_until_ms") - F.col("silent_from_ms") >= min_gap_ms
        )
    )
    first_day_counts = (
        size_aware_join(valid_events, gaps, day_key)
        .filter(F.col("timestamp_ms") > F.col("silent_from_ms") - min_gap_ms)
        .groupBy(*day_key)
        .agg(F.count("*").alias("on_first_day"))
    )
    events_before = F.col("on_whole_days") + F.coalesce("on_first_day", F.lit(0))
    return gaps.join(first_day_counts, list(day_key), "left").select(
        "subscription_id",
        "silent_from_ms",
        "silent_until_ms",
        events_before.alias("events_before"),
    )


def metering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of a week or more between a subscription's events, which may indicate a metering failure."""
    return find_activity_gaps(datasets.metered_events(spark, data_dir))
