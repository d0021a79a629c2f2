"""Tests for billing records, pricing and invoice pagination against hand-computed results."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from meterloom.errors import InvalidOption
from meterloom.operators.billing import billing_records
from meterloom.operators.pricing import rate
from meterloom.plans.billing import price_records
from meterloom.plans.invoices import paginate_invoice_lines
from meterloom.policy import STANDARD_POLICY, BillingPolicy, FixedWindows
from meterloom.schemas import UNIT_PRICES
from meterloom.settings import HEAVY_GROUP_ROWS
from meterloom.sinks.billing_store import RECORD_COLUMNS
from tests.support import make_event, make_events_df, make_df, ms, collect_rows


@pytest.mark.parametrize("heavy_rows", [2, 1_000])
def test_aggregates_billable_events_into_records(spark, tune, heavy_rows):
    tune(HEAVY_GROUP_ROWS, heavy_rows)
    events = make_events_df(
        spark,
        make_event("e1", "10:00"),
        make_event("e1", "10:00"),
        make_event("e2", "10:09:59.999"),
        make_event("e10", "10:01"),
        make_event("e3", "10:10"),
        make_event("e4", "10:02", "StructureEnded"),
        make_event("e5", "10:00", "Login"),
        make_event("e6", "10:00", "structurestarted"),
        make_event("", "10:00", "WorkflowUpgrade", workflow="", subscription=""),
        make_event("e8", "2016-07-31 23:59:59.999"),
        make_event("e9", "2016-08-01"),
        make_event("old", -1),
        make_event("microseconds", ms("10:00") * 1_000),
    )
    assert collect_rows(billing_records(events), *RECORD_COLUMNS) == [
        (
            "1969-12-31 23:50:00.00012-1969",
            "s",
            "StructureStarted",
            "wf",
            1050.0,
            "old",
        ),
        ("2016-07-15 10:00:00.00007-2016", "", "WorkflowUpgrade", "", 1050.0, ""),
        ("2016-07-15 10:00:00.00007-2016", "s", "StructureEnded", "wf", 1050.0, "e4"),
        (
            "2016-07-15 10:00:00.00007-2016",
            "s",
            "StructureStarted",
            "wf",
            4200.0,
            "e1,e1,e10,e2",
        ),
        ("2016-07-15 10:10:00.00007-2016", "s", "StructureStarted", "wf", 1050.0, "e3"),
        ("2016-07-31 23:50:00.00007-2016", "s", "StructureStarted", "wf", 1050.0, "e8"),
        ("2016-08-01 00:00:00.00008-2016", "s", "StructureStarted", "wf", 1050.0, "e9"),
    ]


def test_window_spanning_month_boundary_produces_one_record_per_month(spark):
    policy = BillingPolicy(
        billable_names=("Login",), unit_cost=2, windows=FixedWindows(timedelta(days=7))
    )
    events = make_events_df(
        spark,
        make_event("a", "2016-07-31", "Login"),
        make_event("b", "2016-08-01", "Login"),
        make_event("c", "2016-08-01"),
    )
    assert collect_rows(
        billing_records(events, policy), "billing_cycle_id", "cost", "ids"
    ) == [
        ("2016-07-28 00:00:00.00007-2016", 2.0, "a"),
        ("2016-07-28 00:00:00.00008-2016", 2.0, "b"),
    ]


def test_rate_accepts_price_expression_over_key_columns(spark):
    records = billing_records(
        make_events_df(
            spark,
            make_event("a", "10:00"),
            make_event("b", "10:00", subscription="trial"),
        )
    )
    price = F.when(F.col("subscription_id") == "trial", 0).otherwise(10)
    assert collect_rows(rate(records, price), "ids", "cost") == [
        ("a", 10.0),
        ("b", 0.0),
    ]


def test_applies_price_effective_at_window_start(spark):
    entries = [
        (1, "10:10", 5.0),
        (2, "10:10", 7.0),
        (3, "10:05", 9.0),
        (4, "10:20:00.001", 0.0),
        (5, "10:30", None),
    ]
    prices = make_df(
        spark,
        [
            (n, "s", "StructureStarted", "wf", ms(effective_time), cost)
            for n, effective_time, cost in entries
        ],
        UNIT_PRICES,
    )
    events = make_events_df(
        spark,
        *(
            make_event("e", event_time)
            for event_time in ("10:09", "10:10", "10:25", "10:30")
        ),
    )
    assert [
        cost
        for _, cost in collect_rows(
            price_records(events, prices), "billing_cycle_id", "cost"
        )
    ] == [1050, 7, 7, 0]


def test_duplicate_ids_span_invoice_pages(spark):
    events = make_events_df(
        spark, *(make_event(event_id, "10:00") for event_id in "cbbbbbba")
    )
    assert collect_rows(
        paginate_invoice_lines(events, ids_per_page=3), "page_no", "ids", "cost"
    ) == [
        (1, "a,b,b", 3150.0),
        (2, "b,b,b", 3150.0),
        (3, "b,c", 2100.0),
    ]


def test_rejects_invalid_policies():
    with pytest.raises(InvalidOption):
        FixedWindows(timedelta(0))
    with pytest.raises(InvalidOption):
        replace(STANDARD_POLICY, lateness=timedelta(seconds=-1))
    with pytest.raises(InvalidOption):
        replace(STANDARD_POLICY, firing_delay=timedelta(0))
