"""Edge case tests for audits and reports, checked against hand-computed results."""

from datetime import date

from meterloom.operators.steps import pair_steps
from meterloom.plans import archive_audit, invoices, runs, spend, store_audit
from meterloom.schemas import BILLING_STORE, INVOICE_REVISIONS
from tests.support import (
    cycle_id,
    make_event,
    make_events_df,
    make_df,
    ms,
    collect_rows,
)


def test_activity_gap_of_exactly_one_week_is_detected_with_half_open_lookback(spark):
    timestamps = [
        "2016-07-01 12:00",
        "2016-07-01 12:00:00.001",
        "2016-07-08 12:00",
        "2016-07-08 12:00",
        "2016-07-15 12:00",
    ]
    gaps = archive_audit.find_activity_gaps(
        make_events_df(spark, *(make_event("e", ts) for ts in timestamps))
    )
    assert collect_rows(gaps) == [("s", ms(timestamps[2]), ms(timestamps[4]), 3)]


def test_misspelled_event_names_report_missed_cost(spark):
    names = ["structure_started", "StructurEnd", "FinalizeMudEnd", "StructureEnded"]
    result = archive_audit.match_unbillable_names(
        make_events_df(spark, *(make_event("e", 0, name) for name in names))
    )
    assert collect_rows(result, "event_name", "likely_name", "missed_cost") == [
        ("FinalizeMudEnd", "FinalizeMudEnded", 1050.0),
        ("StructurEnd", None, 0.0),
        ("structure_started", "StructureStarted", 1050.0),
    ]


def test_reconciliation_ignores_id_order_but_compares_counts(spark):
    stored = {
        "10:00": (3150.0, "b,a,a"),
        "10:10": (3150.0, "a,b,b"),
        "10:20": (1.0, "a,a,b"),
        "10:40": (0.0, ""),
    }
    records = [
        (cycle_id(ms(ts)), "s", "StructureStarted", "wf", *values)
        for ts, values in stored.items()
    ]
    events = make_events_df(
        spark,
        *(
            make_event(event_id, ts)
            for ts in ("10:00", "10:10", "10:20", "10:30")
            for event_id in "aab"
        ),
    )
    result = collect_rows(
        store_audit.reconcile(events, make_df(spark, records, BILLING_STORE))
    )
    assert [row[-1] for row in result] == [
        "match",
        "ids_differ",
        "cost_differs",
        "missing",
        "unexpected",
    ]


def test_ledger_entries_sum_to_latest_revision(spark):
    history = [
        (10.0, "a", None),
        (10.0, "a", None),
        (10.0, "b", 1),
        (30.0, "c", 2),
        (30.0, "d", 2),
        (20.0, "e", 3),
    ]
    revision_rows = [
        ("s", "e", "w", cost, ids, "t", batch_id) for cost, ids, batch_id in history
    ]
    revisions = make_df(spark, revision_rows, INVOICE_REVISIONS)
    assert collect_rows(
        invoices.build_ledger_entries(revisions), "revision_no", "amount"
    ) == [(1, 10.0), (3, 20.0), (5, -10.0)]
    assert collect_rows(
        invoices.get_latest_revisions(revisions), "cost", "revision_count"
    ) == [(20.0, 5)]


def test_start_and_end_events_are_paired_by_rank(spark):
    events = make_events_df(
        spark,
        make_event("a", 5),
        make_event("a", 5, user="v"),
        make_event("b", 9),
        make_event("c", 3, "StructureEnded"),
    )
    assert collect_rows(pair_steps(events), "pair_no", "started_ms", "ended_ms") == [
        (1, 5, 3),
        (2, 9, None),
    ]


def test_running_time_is_split_at_month_boundary(spark):
    end_times = {
        "across": "2016-08-01 00:00:02",
        "up to": "2016-08-01",
        "too long": "2016-08-02",
    }
    events = [make_event("a", "2016-07-31 23:59:59", run=run) for run in end_times]
    events += [
        make_event("b", end, "StructureEnded", run=run)
        for run, end in end_times.items()
    ]
    result = runs.compute_monthly_running_time(
        make_events_df(spark, *events), step="Structure"
    )
    assert collect_rows(result) == [
        ("s", "07-2016", 2, 2_000),
        ("s", "08-2016", 1, 2_000),
    ]


def test_runs_overlapping_by_one_millisecond_are_concurrent(spark):
    intervals = {
        "long": ("08:00", "15:00"),
        "a": ("09:30", "11:00"),
        "b": ("11:00", "13:00"),
        "c": ("13:00", "13:00"),
    }
    events = make_events_df(
        spark,
        *(
            make_event("e", ts, run=run)
            for run, interval in intervals.items()
            for ts in interval
        ),
    )
    assert collect_rows(runs.compute_peak_concurrency(events)) == [
        ("s", 4, 3, ms("11:00"))
    ]


def test_revenue_movements_use_calendar_order_across_year_boundary(spark):
    months = ["2015-11", "2015-12", "2015-12", "2016-01", "2016-02", "2016-04"]
    events = [make_event("e", f"{month}-01") for month in months] + [
        make_event("e", "2016-03-01", subscription="other")
    ]
    result = spend.classify_revenue_movements(make_events_df(spark, *events)).filter(
        "subscription_id = 's'"
    )
    assert dict(collect_rows(result, "billing_month", "movement")) == {
        "11-2015": "new",
        "12-2015": "grown",
        "01-2016": "shrunk",
        "02-2016": "flat",
        "03-2016": "lost",
        "04-2016": "returned",
    }


def test_daily_spend_anomalies_use_trailing_28_day_median(spark):
    counts = {
        "2016-06-30": 99,
        "2016-07-01": 1,
        "2016-07-02": 1,
        "2016-07-03": 2,
        "2016-07-04": 4,
        "2016-07-29": 5,
    }
    events = make_events_df(
        spark,
        *(make_event("e", day) for day, count in counts.items() for _ in range(count)),
    )
    assert collect_rows(spend.detect_daily_spend_anomalies(events)) == [
        ("s", date(2016, 7, 29), 5250.0, 1575.0, 4)
    ]
