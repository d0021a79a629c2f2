"""End-to-end tests for the service, repair and invoicing under one table prefix, including SQL access."""

from dataclasses import astuple, replace

import pytest
from pyspark.errors import StreamingQueryException

from meterloom.errors import InvalidOption
from meterloom.metrics import LATE_EVENTS, PARSE_ERRORS
from meterloom.plans.invoices import issue_invoices_from_store, monthly_invoice_lines
from meterloom.plans.store import repair_from_archive
from meterloom.policy import MONTHLY_POLICY, STANDARD_POLICY
from meterloom.sinks.publishing import publish
from meterloom.streaming.handover import backfill_to_live_handover, start_cutover
from meterloom.streaming.invoicing import start_invoicing
from meterloom.streaming.lateness import settle_late_events
from meterloom.streaming.runner import await_all
from meterloom.streaming.service import start_service, with_injected_failure
from tests.support import make_event, make_message, ms, collect_rows, write_tables


def test_topic_to_invoice_applies_contract_prices(spark, topic, runner, tmp_path):
    outputs = runner.outputs
    contract_prices = [(1, "s", "StructureStarted", "wf", ms("10:10"), 2.0)]
    policy = replace(
        STANDARD_POLICY,
        prices=f"{write_tables(tmp_path, unit_prices=contract_prices)}/unit_prices.parquet",
    )
    table_names = publish(outputs)
    assert all(spark.table(name).isEmpty() for name in astuple(table_names))

    topic.publish(
        make_message(make_event("flat", "10:09"), "10:09"),
        make_message(make_event("b", "10:10"), "10:10"),
    )
    topic.publish(
        make_message(make_event("a", "10:11"), "10:11"),
        make_message(make_event("late", "10:12"), "12:00"),
    )
    await_all(*start_service(topic.stream(), runner, policy))
    assert collect_rows(spark.table(table_names.records), "cost", "ids") == [
        (4.0, "a,b"),
        (1050.0, "flat"),
    ]

    for _ in range(2):
        repair_from_archive(outputs, policy)
        issue_invoices_from_store(outputs)
    other_session = spark.newSession()
    assert publish(replace(outputs, spark=other_session)) == table_names
    assert other_session.table(table_names.events).count() == 4
    assert collect_rows(other_session.table(table_names.records)) == collect_rows(
        outputs.billing_store().records()
    )
    for name in (table_names.invoices, table_names.invoice_revisions):
        assert collect_rows(other_session.table(name), "Cost", "Ids") == [
            (1056.0, "a,b,flat,late")
        ]
    with pytest.raises(InvalidOption, match="repair it again"):
        settle_late_events(outputs)


def test_batch_and_stream_write_revisions_to_same_invoice_table(
    spark, topic, runner, tmp_path
):
    data_dir = write_tables(tmp_path, metered_events=[make_event("batch", "10:00")])
    invoices = runner.outputs.invoices()
    monthly_invoice_lines(spark, data_dir, runner.outputs)
    topic.publish(make_message(make_event("stream", "10:00"), "10:00"))
    await_all(start_invoicing(topic.stream(), runner, MONTHLY_POLICY))
    assert collect_rows(
        monthly_invoice_lines(spark, data_dir, runner.outputs), "Ids"
    ) == [("batch",)]
    assert collect_rows(invoices.table.read(), "batch_id", "Ids") == [
        (1, "batch"),
        (2, "stream"),
        (3, "batch"),
    ]


def test_cutover_preserves_history_and_bills_overlap_once(spark, runner, tmp_path):
    backfill_events = [
        make_event("before", "10:00"),
        make_event("overlap", "10:01", user=None),
    ]
    live_events = [
        backfill_events[1],
        backfill_events[1],
        make_event("new", "10:02"),
        make_event("new", "10:02"),
    ]
    messages = [
        *(make_message(event, "10:05") for event in live_events),
        make_message(make_event("late", "10:00"), "10:20"),
    ]
    data_dir = write_tables(
        tmp_path, metered_events=backfill_events, usage_messages=messages
    )
    store = backfill_to_live_handover(spark, data_dir, runner)
    assert collect_rows(store, "cost", "ids") == [(4200.0, "before,new,new,overlap")]
    assert collect_rows(repair_from_archive(runner.outputs), "ids") == [
        ("before,late,new,new,overlap",)
    ]


def test_cutover_reports_cumulative_metrics_across_restart(topic, runner):
    for _ in range(3):
        topic.publish(
            make_message("cut short", "10:20"),
            make_message(make_event("late", "10:00"), "10:20"),
        )
    totals = {PARSE_ERRORS: [], LATE_EVENTS: []}
    runner = replace(
        runner, report=lambda counter, total: totals[counter].append(total)
    )
    with pytest.raises(StreamingQueryException, match="PlannedStop"):
        await_all(
            start_cutover(topic.stream(), with_injected_failure(runner, batch_number=1))
        )
    await_all(start_cutover(topic.stream(), runner))
    assert totals == {PARSE_ERRORS: [1, 2, 2, 3], LATE_EVENTS: [1, 2, 2, 3]}


def test_publish_requires_existing_namespace(outputs):
    with pytest.raises(InvalidOption, match="does not exist"):
        publish(outputs, "no_such_namespace")
