"""Test jobs against hand-computed results covering ties, null vs. empty values, month boundaries and pre-epoch timestamps."""

from datetime import date

import pytest

from meterloom.functions.epoch import MAX_EPOCH_MS
from meterloom.plans import (
    archive_audit,
    billing,
    invoices,
    linking,
    runs,
    spend,
    store,
    store_audit,
    what_if,
)
from tests.support import make_event, make_message, ms, collect_rows, write_tables

STARTED = "StructureStarted"
ENDED = "StructureEnded"
JANUARY_ENDS = ms("2024-01-31 23:59:59.999")
FEBRUARY = ms("2024-02-01")
CYCLE_ID = "2016-07-15 10:00:00.00007-2016"


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job, *events, **tables):
        return collect_rows(
            job(spark, write_tables(tmp_path, metered_events=events, **tables))
        )

    return run_job


def make_record(ids, cost=1050.0, cycle=CYCLE_ID, subscription="s", name=STARTED):
    return cycle, subscription, name, "wf", cost, ids


def test_billable_event_keys(result):
    events = (
        make_event("a", -1, workflow=""),
        make_event("b", 0, "structurestarted"),
        make_event("c", MAX_EPOCH_MS + 1),
    )
    cycle = "1969-12-31 23:50:00.00012-1969"
    key = f"{cycle},s,{STARTED},"
    assert result(billing.billable_event_keys, *events) == [
        ("a", -1, -600_000, "12-1969", cycle, key)
    ]


def test_monthly_invoice_lines(result):
    january_events = [
        make_event(event_id, JANUARY_ENDS) for event_id in ("e2", "e10", "", "e2")
    ]
    assert result(
        invoices.monthly_invoice_lines,
        *january_events,
        make_event("f", FEBRUARY),
        make_event("old", -1),
    ) == [
        ("s", STARTED, "wf", 1050.0, "f", "2024-02-01 00:00:00.000"),
        ("s", STARTED, "wf", 1050.0, "old", "1969-12-01 00:00:00.000"),
        ("s", STARTED, "wf", 4200.0, ",e10,e2,e2", "2024-01-01 00:00:00.000"),
    ]


def test_subscription_cycle_invoices(result):
    timestamps = {
        "a": "2024-02-28 23:59:59.999",
        "b": "2024-02-29",
        "c": "2024-03-30",
        "d": "0001-01-05",
    }
    events = [
        *(make_event(event_id, ts) for event_id, ts in timestamps.items()),
        make_event("e", "2024-02-29", subscription="t"),
    ]
    prices = [
        (1, "s", "Login", "", ms("2024-05-31"), None),
        (2, "s", STARTED, "wf", -(2**63), 1.0),
    ]
    assert [
        row[3:]
        for row in result(
            invoices.subscription_cycle_invoices, *events, unit_prices=prices
        )
    ] == [
        (1050.0, "a", "2024-01-31 00:00:00.000", 31),
        (1050.0, "d", "0001-01-01 00:00:00.000", 31),
        (2100.0, "b,c", "2024-02-29 00:00:00.000", 31),
        (1050.0, "e", "2024-02-01 00:00:00.000", 1),
    ]


def test_monthly_statements(result):
    events = (
        make_event("a", -1),
        make_event("a", -1, ENDED),
        make_event("a", -1, workflow=""),
    )
    assert [row[1:] for row in result(invoices.monthly_statements, *events)] == [
        ("event", "s", "", STARTED, 1, 1050.0),
        ("event", "s", "wf", ENDED, 1, 1050.0),
        ("event", "s", "wf", STARTED, 1, 1050.0),
        ("month", None, None, None, 3, 3150.0),
        ("subscription", "s", None, None, 3, 3150.0),
        ("workflow", "s", "", None, 1, 1050.0),
        ("workflow", "s", "wf", None, 2, 2100.0),
    ]


def test_late_charge_carryover(result):
    message_times = (
        None,
        "2024-01-03 23:59:59.999",
        "2024-01-04",
        "2024-02-03 23:59:59.999",
        "2024-02-04",
        MAX_EPOCH_MS + 1,
    )
    messages = [make_message(make_event("a", "2023-12-31"), ts) for ts in message_times]
    assert result(invoices.late_charge_carryover, usage_messages=messages) == [
        ("s", "12-2023", "01-2024", 2, 2100.0),
        ("s", "12-2023", "02-2024", 1, 1050.0),
    ]


def test_store_validation(result):
    misaligned_cycle = "2016-07-15 10:01:00.00008-2016"
    invalid_cycle = "2023-02-29 10:01:00.00003-2023"
    records = [
        make_record(""),
        make_record(",", cycle=misaligned_cycle),
        make_record("a", cycle=invalid_cycle, subscription="", name="Login"),
    ]
    assert [
        (row[0], row[-1])
        for row in result(store_audit.store_validation, billing_store=records)
    ] == [
        *(
            (misaligned_cycle, rule)
            for rule in ("off_grid", "wrong_cost", "wrong_month")
        ),
        *(
            (invalid_cycle, rule)
            for rule in ("bad_cycle_id", "empty_key", "not_billable")
        ),
    ]


def test_store_monthly_totals(result):
    records = [
        make_record("a,,b", 5.0),
        make_record("", -2.0, "07-2016"),
        make_record("a", 0.0, "13-2016"),
        make_record("a", 1.0, ""),
    ]
    expected = [("07-2016", "s", 2, 4, 3.0), ("invalid", "s", 2, 2, 1.0)]
    assert result(store.store_monthly_totals, billing_store=records) == expected


def test_billing_record_lookup(result):
    messages = [
        make_message(make_event("x", ts), "2030-01-01") for ts in ("10:00", "10:09", -1)
    ]
    records = [make_record("b,,a", -1.0), make_record("a", subscription="other")]
    lookup_rows = result(
        store.billing_record_lookup, usage_messages=messages, billing_store=records
    )
    assert [(row[0], *row[4:]) for row in lookup_rows] == [
        ("1969-12-31 23:50:00.00012-1969", False, None, None),
        (CYCLE_ID, True, -1.0, "b,,a"),
    ]


def test_unbilled_events(result):
    events = [make_event(event_id, -1) for event_id in ("e1", "e1", "e10", "x", "")]
    records = [
        make_record("e10,", name="Login"),
        make_record("x", subscription="other"),
    ]
    assert result(store_audit.unbilled_events, *events, billing_store=records) == [
        ("s", "e1", STARTED, "wf", -1, 2),
        ("s", "x", STARTED, "wf", -1, 1),
    ]


def test_double_billed_ids(result):
    records = [
        make_record("a,a,b,,"),
        make_record("a,B", cycle="07-2016"),
        make_record("b", subscription="other"),
    ]
    assert result(store_audit.double_billed_ids, billing_store=records) == [
        ("s", "a", 3, 2, "07-2016")
    ]


def test_itemized_charges(result):
    candidates = (
        make_event("a", 5, user=""),
        make_event("a", -1, user=None),
        make_event("a", -1, user="z", run=None),
        make_event("", 0),
    )
    charges = result(
        store_audit.itemized_charges,
        *candidates,
        billing_store=[make_record("a,,a", 9.0)],
    )
    assert [row[4:] for row in charges] == [
        (1, "a", 3.0, -1, "z", None),
        (2, "", 3.0, None, None, None),
        (3, "a", 3.0, -1, "z", None),
    ]


def test_conflicting_event_ids(result):
    conflicting_events = [make_event("a", -1, user=None)] * 2 + [
        make_event("a", -1, user=""),
        make_event("a", 7, subscription=""),
    ]
    non_conflicting_events = [make_event("copy", 0)] * 2 + [
        make_event("", 1),
        make_event("", 2),
    ]
    assert result(
        archive_audit.conflicting_event_ids,
        *conflicting_events,
        *non_conflicting_events,
    ) == [("a", 3, 4, 2, -1, 7)]


def test_duplicate_charge_refunds(result):
    events = [
        make_event("a", JANUARY_ENDS, user=user) for user in (None, None, None, "")
    ] + [make_event("a", FEBRUARY)]
    assert result(archive_audit.duplicate_charge_refunds, *events) == [
        ("01-2024", "s", 4, 2, 2100.0)
    ]


def test_archive_quality_profile(result):
    events = make_event(
        "\U0001f600", MAX_EPOCH_MS + 1, user=None, run=None
    ), make_event("", MAX_EPOCH_MS + 1, user=None, run="")
    assert result(archive_audit.archive_quality_profile, *events) == [
        ("invalid", "correlation_id", 2, 1, 1, 1, 0),
        ("invalid", "event_name", 2, 0, 0, 1, 16),
        ("invalid", "id", 2, 0, 1, 2, 1),
        ("invalid", "subscription_id", 2, 0, 0, 1, 1),
        ("invalid", "user_name", 2, 2, 0, 0, None),
        ("invalid", "workflow_name", 2, 0, 0, 1, 2),
    ]


def test_lateness_what_if(result):
    messages = [
        make_message(make_event("a", -1), message_time)
        for message_time in (None, -1, 0, 119_999, 3_600_000)
    ]
    assert result(what_if.lateness_what_if, usage_messages=messages) == [
        (0, 2, 3, 3150.0, 1),
        (1, 3, 2, 2100.0, 1),
        *((minutes, 4, 1, 1050.0, 1) for minutes in (2, 5, 10, 30, 60)),
    ]


def test_window_size_what_if(result):
    assert result(
        what_if.window_size_what_if,
        make_event("é", -1),
        make_event("", -120_001),
        make_event("a", 0),
    ) == [
        *((minutes, 3, 1, 2, 3150.0) for minutes in (1, 2)),
        *((minutes, 2, 2, 3, 3150.0) for minutes in (5, 10, 30, 60)),
    ]


def test_billable_list_what_if(result):
    lists = [
        ("logins", "Login"),
        ("logins", "Login"),
        ("none", None),
        ("none", f" {STARTED}"),
    ]
    assert result(
        what_if.billable_list_what_if,
        make_event("a", -1, "Login"),
        make_event("a", 0),
        billable_lists=lists,
    ) == [
        ("logins", "01-1970", "s", 0.0, 1050.0),
        ("logins", "12-1969", "s", 1050.0, 0.0),
        ("none", "01-1970", "s", 0.0, 1050.0),
        ("none", "12-1969", "s", 0.0, 0.0),
    ]


def test_billing_month_by_zone(result):
    timestamps = (
        "2024-01-01 05:59:59.999",
        "2024-01-01 06:00",
        "2024-07-01 04:59:59.999",
        "2024-07-01 05:00",
    )
    assert result(
        what_if.billing_month_by_zone, *(make_event("a", ts) for ts in timestamps)
    ) == [
        ("s", "01-2024", 2100.0, 1050.0),
        ("s", "06-2024", 0.0, 1050.0),
        ("s", "07-2024", 2100.0, 1050.0),
        ("s", "12-2023", 0.0, 1050.0),
    ]


def test_user_chargeback(result):
    events = [
        make_event("a", JANUARY_ENDS, user=user) for user in (None, "", "ann", "Ann")
    ] + [make_event("a", FEBRUARY)]
    assert result(spend.user_chargeback, *events) == [
        ("01-2024", "s", "", 2, 2100.0, 0.5),
        ("01-2024", "s", "Ann", 1, 1050.0, 0.25),
        ("01-2024", "s", "ann", 1, 1050.0, 0.25),
        ("02-2024", "s", "u", 1, 1050.0, 1.0),
    ]


def test_workflow_run_costs(result):
    run_events = (
        make_event("a", -1),
        make_event("a", FEBRUARY, "Login"),
        make_event("a", 3, "Login", run="free"),
    )
    skipped_events = (
        make_event("a", 0, run=None),
        make_event("a", 0, run=""),
        make_event("a", MAX_EPOCH_MS + 1),
    )
    assert result(runs.workflow_run_costs, *run_events, *skipped_events) == [
        ("s", "wf", "free", 3, 3, 1, 0, 0.0),
        ("s", "wf", "r", -1, FEBRUARY, 2, 1, 1050.0),
    ]


def test_month_to_date_spend(result):
    daily_spend = result(
        spend.month_to_date_spend,
        make_event("a", "1968-02-02"),
        make_event("a", "1968-02-29 23:59:59.999"),
    )
    assert daily_spend == [
        ("s", date(1968, 2, 1), 0.0, 0.0),
        ("s", date(1968, 2, 2), 1050.0, 1050.0),
        *(("s", date(1968, 2, day), 0.0, 1050.0) for day in range(3, 29)),
        ("s", date(1968, 2, 29), 1050.0, 2100.0),
    ]


def test_top_subscriptions(result):
    events = [
        make_event("a", -1, subscription=name) for name in (*"zzzzzabcdefghiB", "")
    ]
    assert result(spend.top_subscriptions, *events) == [
        ("12-1969", 1, "z", 5250.0, 5 / 16),
        *(
            ("12-1969", rank, name, 1050.0, 1 / 16)
            for rank, name in enumerate(("", *"Babcdefg"), start=2)
        ),
    ]


def test_linked_subscriptions(result):
    linked_pairs = [("c", "ann"), ("B", "ann"), ("B", "bob"), ("a", "bob")]
    unlinked_pairs = [
        ("d", "Ann"),
        ("d", None),
        ("e", None),
        ("d", ""),
        ("e", ""),
        ("", "ann"),
        ("", "Ann"),
    ]
    events = [
        make_event("a", 0, subscription=subscription, user=user)
        for subscription, user in linked_pairs + unlinked_pairs
    ]
    expected = [
        ("B", "B", 3),
        ("a", "B", 3),
        ("c", "B", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    assert result(linking.linked_subscriptions, *events) == expected
