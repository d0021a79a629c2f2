"""Reports on spend by user and subscription, and its trends over time.

All reports pre-aggregate events by day or month, so the size of a subscription's window partition is
bounded by the number of calendar periods, regardless of event volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterloom.operators.billing import (
    filter_billable_events,
    billing_month,
    count_events,
    count_events_for_self_join,
)
from meterloom.operators.joins import salted_join
from meterloom.operators.skew import detect_skew
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.sources import datasets


def split_bill_by_user(
    events: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each user's cost and share of a subscription's monthly bill. An empty user name means unassigned usage."""
    bill_key = ("month", "subscription_id")
    billable = filter_billable_events(events, policy).fillna("", "user_name")
    user_counts = count_events_for_self_join(billable, *bill_key, "user_name")
    totals = user_counts.groupBy(*bill_key).agg(
        F.sum("event_count").alias("bill_events")
    )
    return salted_join(
        user_counts, totals, detect_skew(billable, bill_key), "left"
    ).select(
        billing_month(),
        "subscription_id",
        "user_name",
        "event_count",
        policy.cost(F.col("event_count")).alias("cost"),
        (F.col("event_count") / F.col("bill_events")).alias("share"),
    )


def user_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each subscription's monthly bill to its users based on their usage."""
    return split_bill_by_user(datasets.metered_events(spark, data_dir))


def compute_daily_spend(
    events: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return daily and month-to-date cost for every day of each month in which a subscription was charged."""
    bill_key = ("subscription_id", "month")
    active_days = count_events(
        filter_billable_events(events, policy), *bill_key, "usage_date"
    )
    counts_by_day = F.map_from_entries(
        F.collect_list(F.struct("usage_date", "event_count"))
    )
    all_days = (
        active_days.groupBy(*bill_key)
        .agg(counts_by_day.alias("by_day"))
        .withColumn(
            "day", F.explode(F.sequence(F.lit(1), F.dayofmonth(F.last_day("month"))))
        )
        .withColumn("usage_date", F.date_add("month", F.col("day") - 1))
        .withColumn(
            "event_count", F.zeroifnull(F.try_element_at("by_day", "usage_date"))
        )
    )
    month_to_date_window = (
        Window.partitionBy(*bill_key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return all_days.select(
        "subscription_id",
        "usage_date",
        policy.cost(F.col("event_count")).alias("day_cost"),
        policy.cost(F.sum("event_count").over(month_to_date_window)).alias(
            "month_to_date_cost"
        ),
    )


def month_to_date_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subscription's daily and month-to-date spend, including days with no usage."""
    return compute_daily_spend(datasets.metered_events(spark, data_dir))


def rank_subscriptions(
    events: DataFrame, top_n: int = 10, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each month's ``top_n`` subscriptions by cost with their revenue share, breaking ties by id."""
    monthly_counts = count_events_for_self_join(
        filter_billable_events(events, policy), "month", "subscription_id"
    )
    # Spark pushes this rank filter down, keeping only each task's top rows before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("month").orderBy(F.desc("event_count"), "subscription_id")
    )
    top_ranked = monthly_counts.withColumn("place", rank).filter(
        F.col("place") <= top_n
    )
    monthly_totals = monthly_counts.groupBy("month").agg(
        F.sum("event_count").alias("month_events")
    )
    return top_ranked.join(monthly_totals, "month", "left").select(
        billing_month(),
        "place",
        "subscription_id",
        policy.cost(F.col("event_count")).alias("cost"),
        (F.col("event_count") / F.col("month_events")).alias("share"),
    )


def top_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten subscriptions by spend in each month."""
    return rank_subscriptions(datasets.metered_events(spark, data_dir))


def classify_revenue_movements(
    events: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Classify each subscription's month-over-month revenue as lost, new, returned, grown, shrunk or flat.

    Months with no charges at all are excluded, so subscriptions are not marked as lost when the data ends.
    """
    bill_key = ["subscription_id", "month"]
    monthly_counts = count_events_for_self_join(
        filter_billable_events(events, policy), *bill_key
    )

    def count_events_at_lag(months_ago: int) -> Column:
        return F.sum(
            F.when(F.col("months_ago") == months_ago, F.col("event_count")).otherwise(0)
        )

    month_over_month = (
        monthly_counts.repartition("subscription_id")
        .withColumn("months_ago", F.explode(F.lit([0, 1])))
        .withColumn("month", F.add_months("month", "months_ago"))
        .groupBy(*bill_key)
        .agg(
            count_events_at_lag(0).alias("now"), count_events_at_lag(1).alias("before")
        )
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("subscription_id"))
        )
    )
    current_count = F.col("now")
    previous_count = F.col("before")
    movement = (
        F.when(current_count == 0, "lost")
        .when(F.col("month") == F.col("first_month"), "new")
        .when(previous_count == 0, "returned")
        .when(current_count > previous_count, "grown")
        .when(current_count < previous_count, "shrunk")
        .otherwise("flat")
    )
    charged_months = (
        monthly_counts.groupBy("month")
        .agg(F.sum("event_count").alias("events"))
        .filter(F.col("events") > 0)
    )
    # Safe to broadcast: years 1 to 9999 contain fewer than 120,000 months.
    return month_over_month.join(
        F.broadcast(charged_months), "month", "left_semi"
    ).select(
        "subscription_id",
        billing_month(),
        policy.cost(current_count).alias("cost"),
        policy.cost(previous_count).alias("previous_cost"),
        movement.alias("movement"),
    )


def revenue_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month revenue changes by subscription."""
    return classify_revenue_movements(datasets.metered_events(spark, data_dir))


def detect_daily_spend_anomalies(
    events: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 3,
    threshold_factor: float = 3.0,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return days when a subscription's spend exceeds ``threshold_factor`` times the median of its recent active days."""
    daily_counts = count_events(
        filter_billable_events(events, policy), "subscription_id", "usage_date"
    )
    lookback_window = (
        Window.partitionBy("subscription_id")
        .orderBy(F.unix_date("usage_date"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline = F.col("baseline")
    baseline_days = F.size("baseline")
    median = (
        F.get(baseline, F.shiftright(baseline_days - 1, 1))
        + F.get(baseline, F.shiftright(baseline_days, 1))
    ) / 2
    return (
        daily_counts.withColumn(
            "baseline",
            F.sort_array(F.collect_list("event_count").over(lookback_window)),
        )
        .filter(
            (baseline_days >= min_baseline_days)
            & (F.col("event_count") > median * threshold_factor)
        )
        .select(
            "subscription_id",
            "usage_date",
            policy.cost(F.col("event_count")).alias("day_cost"),
            policy.cost(median).alias("usual_cost"),
            baseline_days.alias("baseline_days"),
        )
    )


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in a subscription's daily spend before the invoice is issued."""
    return detect_daily_spend_anomalies(datasets.metered_events(spark, data_dir))
