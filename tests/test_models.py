"""Tests for the ML models: holdout accuracy, temporal data leakage and handling of sparse history."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom.functions.epoch import DAY_MS
from meterloom.plans import predictions, segments
from meterloom.policy import STEPS
from meterloom.sources import datasets
from meterloom.sql_definitions import with_shared_views
from tests.support import (
    assert_matches,
    make_event,
    make_events_df,
    ms,
    query_duckdb,
    collect_rows,
)


def test_forecast_outperforms_linear_extrapolation(spark, data_root):
    result = predictions.month_end_forecast(spark, f"{data_root}/sf0.1")
    month_to_date, forecast, actual = np.array(
        collect_rows(result.drop("subscription_id"))
    ).T
    assert (forecast >= month_to_date).all()
    assert abs(forecast - actual).sum() < abs(month_to_date * 31 / 15 - actual).sum()


def test_lapse_risk_meets_auc_threshold(spark, data_root):
    risk, lapsed = np.array(
        collect_rows(
            predictions.lapse_risk(spark, f"{data_root}/sf0.1"), "risk", "lapsed"
        )
    ).T
    pairwise_signs = np.sign(risk[lapsed == 1][:, None] - risk[lapsed == 0])
    assert (pairwise_signs.mean() + 1) / 2 >= 0.7


def test_forecast_observed_columns_match_reference_sql(spark, awkward_dir):
    reference_sql = """SELECT subscription_id,
                      1050 * count(*) FILTER (usage_date BETWEEN '2024-01-01' AND '2024-01-15') AS cost_so_far,
                      1050 * count(*) FILTER (billing_month = '01-2024') AS actual_cost
               FROM archived_events WHERE billable GROUP BY ALL HAVING min(usage_date) < '2024-01-16'"""
    result = predictions.month_end_forecast(spark, awkward_dir)
    assert assert_matches(
        result,
        awkward_dir,
        with_shared_views(reference_sql),
        open_columns=["forecast_cost"],
    )


def test_lapse_risk_observed_columns_match_reference_sql(spark, awkward_dir):
    reference_sql = """SELECT subscription_id, 1050 * count(*) FILTER (billing_month = '12-2023') AS last_month_cost,
                      count(*) FILTER (billing_month = '01-2024') = 0 AS lapsed
               FROM archived_events WHERE billable GROUP BY ALL HAVING last_month_cost > 0"""
    result = predictions.lapse_risk(spark, awkward_dir)
    assert assert_matches(
        result, awkward_dir, with_shared_views(reference_sql), open_columns=["risk"]
    )


@pytest.mark.parametrize(
    "predict, day, column",
    [
        (predictions.forecast_month_end, predictions.FORECAST_DAY, "forecast_cost"),
        (predictions.predict_lapses, predictions.LAPSE_MONTH, "risk"),
    ],
)
def test_future_events_do_not_leak_into_predictions(
    spark, data_root, predict, day, column
):
    events = datasets.metered_events(spark, f"{data_root}/sf0.01")
    past_events = events.filter(F.col("timestamp_ms") < ms(day.isoformat()))
    with_future, without_future = (
        dict(collect_rows(predict(df), "subscription_id", column))
        for df in (events, past_events)
    )
    assert len(set(without_future.values())) > 20
    assert with_future == pytest.approx(without_future)


def make_daily_events(subscriptions, start_date, end_date):
    days = range(ms(start_date), ms(end_date) + 1, DAY_MS)
    return [
        make_event("e", day, subscription=f"s{number}")
        for number in subscriptions
        for day in days
    ]


STEADY_HISTORY = make_daily_events(range(20), "2023-06-01", "2024-01-31")
SPARSE_HISTORIES = {
    "one day": make_daily_events([0], "2023-12-31", "2023-12-31")
    + make_daily_events([1], "1970-01-01", "1970-01-01"),
    "two snapshots": make_daily_events([0], "2023-11-30", "2023-12-30")
    + make_daily_events([1], "2023-11-30", "2023-11-30"),
    "all alike": STEADY_HISTORY,
    "all stop at once": make_daily_events(range(20), "2023-06-01", "2024-01-05"),
    "cleanly separable": STEADY_HISTORY
    + make_daily_events(range(20, 40), "2023-10-10", "2023-10-10"),
    "same signals, other outcomes": STEADY_HISTORY
    + make_daily_events([20], "2023-06-01", "2023-11-30"),
}


@pytest.mark.parametrize("history", SPARSE_HISTORIES)
def test_sparse_histories_produce_valid_predictions(spark, history):
    events = make_events_df(spark, *SPARSE_HISTORIES[history])
    forecasts = collect_rows(
        predictions.forecast_month_end(events), "cost_so_far", "forecast_cost"
    )
    risks = collect_rows(predictions.predict_lapses(events), "risk")
    assert forecasts and all(
        math.isfinite(forecast) and forecast >= month_to_date
        for month_to_date, forecast in forecasts
    )
    assert risks and all(0 <= risk <= 1 for (risk,) in risks)


@pytest.mark.parametrize(
    "predict, column",
    [
        (predictions.forecast_month_end, "forecast_cost"),
        (predictions.predict_lapses, "risk"),
    ],
)
def test_training_includes_history_older_than_one_year(
    spark, data_root, predict, column
):
    events = datasets.metered_events(spark, f"{data_root}/sf0.01")
    extended_events = events.union(
        make_events_df(spark, *make_daily_events(range(20), "2022-03-01", "2022-06-01"))
    )
    baseline, extended = (
        dict(collect_rows(predict(df), "subscription_id", column))
        for df in (events, extended_events)
    )
    assert {
        subscription_id: extended[subscription_id] for subscription_id in baseline
    } != pytest.approx(baseline, rel=0.01)


def test_segmentation_converges_to_compact_clusters(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    share_exprs = ", ".join(f"avg(CAST(step = '{step}' AS INTEGER))" for step in STEPS)
    statement = f"""SELECT subscription_id, [{share_exprs}] FROM metered_events JOIN billable_names USING (event_name)
                    WHERE step IS NOT NULL GROUP BY ALL"""
    features_by_id = dict(
        query_duckdb(data_dir, with_shared_views(statement)).fetchall()
    )
    subscription_ids, _, segment, distance = map(
        np.array, zip(*collect_rows(segments.subscription_segments(spark, data_dir)))
    )
    features = np.array(
        [features_by_id[subscription_id] for subscription_id in subscription_ids]
    )
    centroid_distances = np.stack(
        [
            np.linalg.norm(features - features[segment == n].mean(0), axis=1)
            for n in range(5)
        ],
        axis=1,
    )
    assert len(subscription_ids) == len(features_by_id)
    assert distance == pytest.approx(
        centroid_distances[np.arange(len(subscription_ids)), segment], abs=1e-6
    )
    assert (centroid_distances.argmin(1) == segment).mean() >= 0.99
    assert (distance**2).sum() <= 0.4 * ((features - features.mean(0)) ** 2).sum()


def test_identical_step_mixes_share_segment_with_fewer_mixes_than_segments(spark):
    events = make_events_df(
        spark,
        make_event("", 2**62, subscription=""),
        *[make_event("e", "10:00", "StructureEnded", subscription="b")] * 3,
        make_event("e", "10:00", "FinalizeMudStarted", subscription="c"),
        make_event("e", "10:00", "WorkflowUpgrade", subscription="d"),
    )
    baseline, same_mix, different_mix = collect_rows(
        segments.segment_by_step_mix(events)
    )
    assert baseline[2] == same_mix[2] != different_mix[2]
    assert [(row[1], row[3]) for row in (baseline, same_mix, different_mix)] == [
        (1, 0.0),
        (3, 0.0),
        (1, 0.0),
    ]
