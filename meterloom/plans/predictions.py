"""Predict each subscription's month-end invoice and lapse (churn) risk from its usage history.

Both models train on point-in-time snapshots, which pair a subscription's features as of a past date with
its subsequent usage. Snapshots are taken weekly over the full history. To prevent data leakage, the latest
snapshot's label window ends before the prediction date, so no data from that date onward is used in
training. ``lookback_days`` is the length of the feature window before each snapshot date.
"""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.errors import InvalidOption
from meterloom.operators.billing import filter_billable_events, count_events
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.session import cached, materialize
from meterloom.sources import datasets

FORECAST_DAY = date(2024, 1, 16)
LAPSE_MONTH = date(2024, 1, 1)

LOOKBACK_DAYS = 91

_RECENT_DAYS = (14, 28)
_MIN_AGE_DAYS = 7
_L2_REG_PARAM = 1e-3


def forecast_month_end(
    events: DataFrame,
    day: date = FORECAST_DAY,
    policy: BillingPolicy = STANDARD_POLICY,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each subscription's month-to-date cost before ``day``, and its forecast and actual full-month cost.

    The daily rate for the rest of the month is regressed on the subscription's rates over several lookback
    windows. A square-root transform stabilises variance across subscription sizes and dampens usage spikes.
    Falls back to the rate over the longest window if there are fewer than two distinct training labels.
    """
    month = day.replace(day=1)
    days_left = (_next_month(month) - day).days
    usage = _aggregate_daily_usage(events, policy)
    age_days = F.greatest("age_days", F.lit(_MIN_AGE_DAYS))
    rates = [
        F.zeroifnull(f"events_{days}") / F.least(age_days, F.lit(days))
        for days in _lookback_windows(lookback_days)
    ]
    snapshots = _build_training_snapshots(usage, day, days_left, lookback_days)
    with cached(
        snapshots.withColumn("label", F.sqrt(F.col("events_after") / days_left))
    ) as training:
        if training.agg(F.min("label") < F.max("label")).first()[0]:
            daily_rate = (
                F.greatest(
                    _fit_linear_model(
                        training, [F.sqrt(rate) for rate in rates], "gaussian"
                    ),
                    F.lit(0.0),
                )
                ** 2
            )
        else:
            daily_rate = rates[-1]
    usage_totals = usage.groupBy("subscription_id").agg(
        F.min("usage_date").alias("first_date"),
        _count_events_between(month, day).alias("so_far"),
        _count_events_between(month, _next_month(month)).alias("actual"),
    )
    scoring_snapshots = _build_snapshots(usage, F.lit(day), 0, lookback_days)
    existing_subscriptions = usage_totals.filter(F.col("first_date") < day).join(
        scoring_snapshots, "subscription_id", "left"
    )
    return existing_subscriptions.select(
        "subscription_id",
        policy.cost(F.col("so_far")).alias("cost_so_far"),
        policy.cost(F.col("so_far") + daily_rate * days_left).alias("forecast_cost"),
        policy.cost(F.col("actual")).alias("actual_cost"),
    )


def month_end_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each subscription's January 2024 invoice total as of mid-month."""
    return forecast_month_end(datasets.metered_events(spark, data_dir))


def predict_lapses(
    events: DataFrame,
    month: date = LAPSE_MONTH,
    policy: BillingPolicy = STANDARD_POLICY,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the lapse risk and actual outcome in ``month`` for each subscription charged in the previous month.

    A lapse is a month with no charges. Risk comes from a logistic regression on usage volume, frequency and
    recency, falling back to the Laplace-smoothed lapse rate if the training data has fewer than two classes.
    """
    month = month.replace(day=1)
    usage = _aggregate_daily_usage(events, policy)
    features = [
        F.log1p(name)
        for name in ("events_28", "active_days_14", "active_days_28", "idle_days")
    ]
    training = (
        _build_training_snapshots(
            usage, month, (_next_month(month) - month).days, lookback_days
        )
        .filter(F.col("events_28") > 0)
        .withColumn("label", (F.col("events_after") == 0).cast("double"))
    )
    with cached(training):
        row_count, lapse_count = training.agg(
            F.count("*"), F.zeroifnull(F.sum("label"))
        ).first()
        if 0 < lapse_count < row_count:
            risk = 1 / (1 + F.exp(-_fit_linear_model(training, features, "binomial")))
        else:
            risk = F.lit((lapse_count + 1) / (row_count + 2))
    usage_totals = usage.groupBy("subscription_id").agg(
        _count_events_between((month - timedelta(days=1)).replace(day=1), month).alias(
            "last_month"
        ),
        _count_events_between(month, _next_month(month)).alias("this_month"),
    )
    scoring_snapshots = _build_snapshots(usage, F.lit(month), 0, lookback_days)
    paying_subscriptions = usage_totals.filter(F.col("last_month") > 0).join(
        scoring_snapshots, "subscription_id"
    )
    return paying_subscriptions.select(
        "subscription_id",
        policy.cost(F.col("last_month")).alias("last_month_cost"),
        risk.alias("risk"),
        (F.col("this_month") == 0).alias("lapsed"),
    )


def lapse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which of December 2023's paying subscriptions are likely to have no billable usage in January."""
    return predict_lapses(datasets.metered_events(spark, data_dir))


def _aggregate_daily_usage(events: DataFrame, policy: BillingPolicy) -> DataFrame:
    return materialize(
        count_events(
            filter_billable_events(events, policy), "subscription_id", "usage_date"
        )
    )


def _lookback_windows(lookback_days: int) -> tuple[int, ...]:
    if lookback_days < 31:
        raise InvalidOption(
            f"a snapshot looks back at least 31 days, not {lookback_days}"
        )
    return *_RECENT_DAYS, lookback_days


def _build_training_snapshots(
    usage: DataFrame, day: date, horizon_days: int, lookback_days: int
) -> DataFrame:
    """Build weekly snapshots. Each usage row's fan-out depends on the lookback and horizon, not history length."""
    latest_snapshot_date = F.lit(day - timedelta(days=horizon_days))
    days_before = F.datediff(latest_snapshot_date, "usage_date")
    first_week = F.floor((days_before - lookback_days) / 7)
    last_week = F.floor((days_before + horizon_days) / 7)
    week_offsets = F.sequence(F.greatest(first_week, F.lit(0)), last_week)
    snapshot_dates = F.explode(
        F.transform(
            week_offsets,
            lambda week: F.date_sub(latest_snapshot_date, (7 * week).cast("int")),
        )
    )
    return _build_snapshots(
        usage.filter(F.col("usage_date") < day),
        snapshot_dates,
        horizon_days,
        lookback_days,
    )


def _build_snapshots(
    usage: DataFrame, day: Column, horizon_days: int, lookback_days: int
) -> DataFrame:
    """Build one snapshot per ``day`` for each subscription active in the preceding lookback window."""
    days_ago = F.datediff("snapshot_date", "usage_date")
    event_count = F.col("event_count")
    lag_days = F.when(days_ago > 0, days_ago)
    return (
        usage.withColumn("snapshot_date", day)
        .filter(days_ago.between(1 - horizon_days, lookback_days))
        .groupBy("subscription_id", "snapshot_date")
        .agg(
            *(
                F.sum(F.when(lag_days <= n, event_count).otherwise(0)).alias(
                    f"events_{n}"
                )
                for n in _lookback_windows(lookback_days)
            ),
            *(
                F.count_if(lag_days <= n).alias(f"active_days_{n}")
                for n in _RECENT_DAYS
            ),
            F.min(lag_days).alias("idle_days"),
            F.max(lag_days).alias("age_days"),
            F.sum(F.when(days_ago <= 0, event_count).otherwise(0)).alias(
                "events_after"
            ),
        )
        .filter(F.col("age_days").isNotNull())
    )


def _fit_linear_model(
    training: DataFrame, features: Sequence[Column], family: str
) -> Column:
    """Fit a linear model to ``label``, and return its linear predictor as an expression."""
    feature_names = [f"feature_{index}" for index in range(len(features))]
    vectors = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        training.withColumns(dict(zip(feature_names, features)))
    )
    model = GeneralizedLinearRegression(family=family, regParam=_L2_REG_PARAM).fit(
        vectors
    )
    terms = (
        float(coefficient) * feature
        for coefficient, feature in zip(model.coefficients, features)
    )
    return sum(terms, F.lit(model.intercept))


def _count_events_between(start: date, end: date) -> Column:
    in_range = (F.col("usage_date") >= start) & (F.col("usage_date") < end)
    return F.sum(F.when(in_range, F.col("event_count")).otherwise(0))


def _next_month(month: date) -> date:
    return month + timedelta(days=monthrange(month.year, month.month)[1])
