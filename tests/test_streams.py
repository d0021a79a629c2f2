"""Streaming tests for output timing and state eviction. The malformed lines are synthetic."""

import time
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterloom.errors import InvalidOption
from meterloom.policy import MONTHLY_POLICY, STANDARD_POLICY
from meterloom.schemas import UNIT_PRICES
from meterloom.settings import HEAVY_GROUP_ROWS, RECORD_SHARDS, REPLAY_MIN_BATCHES
from meterloom.sinks.layouts import BILLING_RECORD, INVOICE_REVISION, METERED_EVENT
from meterloom.sql_definitions import with_shared_views
from meterloom.streaming import (
    archiving,
    billing,
    clock,
    feed,
    invoicing,
    lateness,
    monitors,
    panes,
    service,
)
from meterloom.streaming.runner import await_all
from meterloom.streaming.windows import LATE_EVENT, Window
from tests.support import (
    make_arrow_table,
    make_event,
    make_message,
    ms,
    query_duckdb,
    collect_rows,
)

MALFORMED_LINE = "not an event"


def drain(query):
    """Wait for a streaming query to finish and return the number of rows left in its state store."""
    await_all(query)
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_totals_accumulate_until_deadline(topic, runner):
    topic.publish(make_message(make_event("b", "10:01"), "10:01"))
    topic.publish(make_message(make_event("a", "10:05"), "10:05"))
    topic.publish(make_message(make_event("c", "10:00"), "10:19:59.999"))
    assert drain(invoicing.start_invoicing(topic.stream(), runner)) > 0
    topic.publish(make_message(make_event("d", "10:03"), "10:20"))
    assert drain(invoicing.start_invoicing(topic.stream(), runner)) == 0
    assert collect_rows(
        runner.outputs.table(INVOICE_REVISION).read(), "batch_id", "Ids", "Cost"
    ) == [
        (1, "b", 1050.0),
        (2, "a,b", 2100.0),
        (3, "a,b,c", 3150.0),
    ]
    assert collect_rows(runner.outputs.invoices().latest(), "Ids") == [("a,b,c",)]


@pytest.mark.parametrize(
    "policy, deadline",
    [(STANDARD_POLICY, ms("10:20")), (MONTHLY_POLICY, ms("2016-08-04"))],
)
def test_malformed_line_advances_watermark(topic, runner, policy, deadline):
    topic.publish(
        make_message(make_event("a", "10:01"), "10:01"),
        make_message(MALFORMED_LINE, deadline - 1),
    )
    assert drain(billing.start_billing(topic.stream(), runner, policy)) == 1
    topic.publish(make_message(MALFORMED_LINE, deadline))
    assert drain(billing.start_billing(topic.stream(), runner, policy)) == 0


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(
    spark, topic, runner
):
    original_conf = spark.conf.getAll
    topic.publish(make_message(make_event("a", "10:00"), "10:00"))
    query = billing.start_billing(topic.stream(), runner)
    await_all(query)
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf


def test_restart_rejects_different_window_policy(topic, runner):
    await_all(billing.start_billing(topic.stream(), runner))
    with pytest.raises(InvalidOption, match="cannot resume with calendar months"):
        service.start_service(topic.stream(), runner, MONTHLY_POLICY)
    assert not runner.outputs.spark.streams.active


def test_future_dated_event_does_not_close_windows(topic, runner):
    topic.publish(make_message(make_event("z", "2036-01-01"), "10:00"))
    for event_id in "abc":
        topic.publish(make_message(make_event(event_id, "10:00"), "10:01"))
    await_all(billing.start_billing(topic.stream(), runner))
    assert collect_rows(runner.outputs.billing_store().records(), "ids") == [
        ("a,b,c",),
        ("z",),
    ]


def test_watermark_delay_keeps_window_open_for_out_of_order_messages(topic, runner):
    topic.publish(
        make_message(make_event("a", "10:00"), "10:00"),
        make_message(MALFORMED_LINE, "10:24"),
    )
    topic.publish(make_message(MALFORMED_LINE, "10:24"))
    topic.publish(make_message(make_event("b", "10:00"), "10:19"))
    await_all(
        billing.start_billing(
            topic.stream(), replace(runner, disorder=timedelta(minutes=5))
        )
    )
    assert collect_rows(runner.outputs.billing_store().records(), "ids") == [("a,b",)]


def test_future_dated_message_does_not_stop_billing(topic, runner):
    topic.publish(
        make_message(MALFORMED_LINE, "2036-01-01"),
        make_message(make_event("misdated", "10:00"), "2036-01-01"),
    )
    for event_id in "ab":
        topic.publish(make_message(make_event(event_id, "10:00"), "10:01"))
    await_all(billing.start_billing(topic.stream(), runner))
    assert collect_rows(runner.outputs.billing_store().records(), "ids") == [("a,b",)]
    # The window is still open, so its next update must not overwrite the late events settled here.
    lateness.settle_late_events(runner.outputs)
    topic.publish(make_message(make_event("c", "10:00"), "10:02"))
    await_all(billing.start_billing(topic.stream(), runner))
    assert collect_rows(runner.outputs.billing_store().records(), "cost", "ids") == [
        (4200.0, "a,b,c,misdated")
    ]


def test_billable_events_are_billed_or_recorded_as_late_across_restart(topic, runner):
    metrics = {}
    runner = replace(runner, report=metrics.__setitem__)
    topic.publish(
        make_message(make_event("a", "10:00"), "10:00"),
        make_message(MALFORMED_LINE, "10:23"),
    )
    topic.publish(make_message(make_event("just in time", "10:00"), "10:19"))
    topic.publish(
        make_message(make_event("overtaken", "10:00"), "10:19"),
        make_message(make_event("untimed", "10:00"), None),
    )
    topic.publish(
        make_message(make_event("late", "10:00"), "10:24"),
        make_message(make_event("next", "10:20"), None),
    )
    service.await_injected_failure(
        *service.start_service(
            topic.stream(), service.with_injected_failure(runner, batch_number=2)
        )
    )
    await_all(*service.start_service(topic.stream(), runner))
    store = runner.outputs.billing_store()
    assert collect_rows(store.records(), "ids") == [("a,just in time",), ("next",)]
    assert collect_rows(runner.outputs.table(LATE_EVENT).read(), "id") == [
        ("late",),
        ("overtaken",),
        ("untimed",),
    ]
    assert metrics["LateEvents"] == 3
    for _ in range(2):
        lateness.settle_late_events(runner.outputs)
        assert collect_rows(store.records(), "ids") == [
            ("a,just in time,late,overtaken,untimed",),
            ("next",),
        ]


def test_pre_epoch_windows_and_months_close(topic, runner):
    topic.publish(
        make_message(make_event("a", "1969-01-05"), "1969-01-05"),
        make_message(MALFORMED_LINE, "1969-02-04"),
    )
    start_functions = invoicing.start_final_billing, invoicing.start_month_close
    await_all(*(start(topic.stream(), runner) for start in start_functions))
    assert collect_rows(runner.outputs.table(BILLING_RECORD).read(), "Ids") == [("a",)]
    assert collect_rows(runner.outputs.table(invoicing.CLOSED_INVOICE).read()) == [
        ("01-1969", "s", 1, 1, 1050.0)
    ]


def test_hot_key_duplicates_are_spread_across_shards(topic, runner, tune):
    tune(HEAVY_GROUP_ROWS, 1_000)
    topic.publish(
        *[make_message(make_event("a", "10:00"), "10:00")] * 20_000,
        make_message(MALFORMED_LINE, "10:02"),
    )
    await_all(
        billing.start_billing(topic.stream(), runner),
        invoicing.start_final_billing(topic.stream(), runner),
    )
    store = runner.outputs.billing_store()
    expected = [(20_000 * 1050.0, ",".join("a" * 20_000))]
    assert max(collect_rows(store.table.read(), "event_count")) < (5_000,)
    assert collect_rows(store.records(), "cost", "ids") == expected
    assert (
        collect_rows(runner.outputs.table(BILLING_RECORD).read(), "Cost", "Ids")
        == expected
    )


def test_deduplicates_across_restart(topic, runner):
    topic.publish(make_message(make_event("a", "10:00"), "10:00"))
    await_all(billing.start_billing(topic.stream(), runner, deduplicate=True))
    topic.publish(
        make_message(make_event(" a ", "10:00"), "10:01", message_id=2),
        make_message(make_event("a", "10:01"), "10:01"),
    )
    await_all(billing.start_billing(topic.stream(), runner, deduplicate=True))
    assert collect_rows(runner.outputs.billing_store().records(), "cost", "ids") == [
        (2100.0, "a,a")
    ]


def test_record_is_priced_as_of_its_last_batch(topic, runner, tmp_path):
    unit_costs = iter([1.0, 7.0, 99.0, 99.0])
    prices_path = tmp_path / "prices.parquet"
    topic.publish(
        make_message(make_event("a", "10:00"), "10:00"),
        make_message(make_event("b", "09:59"), "10:00"),
    )
    topic.publish(make_message(make_event("c", "10:00"), "10:01"))

    def write_next_price(batch=None):
        pq.write_table(
            make_arrow_table(
                [(1, "s", "StructureStarted", "wf", 0, next(unit_costs))], UNIT_PRICES
            ),
            prices_path,
        )

    write_next_price()
    runner = replace(runner, after_batch=write_next_price)
    await_all(
        billing.start_priced_billing(
            topic.stream(), runner, replace(STANDARD_POLICY, prices=str(prices_path))
        )
    )
    assert collect_rows(
        billing.get_priced_records_table(runner.outputs).current(),
        "event_count",
        "cost",
    ) == [(1, 1.0), (2, 14.0)]


def test_final_records_are_emitted_when_message_time_window_closes(topic, runner):
    table = runner.outputs.table(BILLING_RECORD)
    topic.publish(
        make_message(make_event("a", "03:00", "Login"), "10:00"),
        make_message(make_event("c", "2016-06-01", "Login"), "10:01"),
    )
    topic.publish(make_message(make_event("b", "04:00", "Login"), "10:01:59.999"))
    await_all(invoicing.start_final_billing(topic.stream(), runner))
    assert table.read().isEmpty()
    topic.publish(make_message(MALFORMED_LINE, "10:02"))
    assert drain(invoicing.start_final_billing(topic.stream(), runner)) == 0
    assert collect_rows(table.read(), "Ids") == [("a,b",), ("c",)]


def test_month_closes_after_grace_period(topic, runner):
    table = runner.outputs.table(invoicing.CLOSED_INVOICE)
    topic.publish(
        make_message(make_event("a", "10:00"), None),
        make_message(make_event("b", "10:00"), "2016-08-03 23:59:59.999"),
    )
    await_all(invoicing.start_month_close(topic.stream(), runner))
    assert table.read().isEmpty()
    topic.publish(make_message(make_event("c", "10:00"), "2016-08-04"))
    assert drain(invoicing.start_month_close(topic.stream(), runner)) == 0
    assert collect_rows(table.read()) == [("07-2016", "s", 1, 2, 2100.0)]


@pytest.mark.parametrize(
    "start", [archiving.start_archive, archiving.start_error_counter]
)
def test_parse_errors_are_not_double_counted_after_restart(topic, runner, start):
    metrics = []
    runner = replace(runner, report=lambda name, total: metrics.append((name, total)))
    for error_count in (1, 2, 4):
        topic.publish(
            make_message(make_event("a", "10:00"), "10:00"),
            *[make_message(MALFORMED_LINE, "10:00")] * error_count,
        )
    service.await_injected_failure(
        start(topic.stream(), service.with_injected_failure(runner, batch_number=1))
    )
    await_all(start(topic.stream(), runner))
    assert metrics == [("ParseErrors", total) for total in (1, 3, 3, 7)]


def test_archive_retains_non_billable_and_late_events(topic, runner):
    topic.publish(
        make_message(make_event("free", "10:00", "Login"), "10:00"),
        make_message(make_event("late", "09:00"), "10:00"),
    )
    await_all(*service.start_service(topic.stream(), runner))
    assert collect_rows(runner.outputs.table(METERED_EVENT).read(), "Id") == [
        ("free",),
        ("late",),
    ]
    assert runner.outputs.billing_store().records().isEmpty()


def test_panes_fire_as_watermark_advances(topic, runner):
    pane_log = runner.outputs.table(panes.PANE)
    columns = ("pane_index", "fired_ms", "timing", "event_count")
    expected = [
        (0, ms("10:03"), "early", 2),
        (1, ms("10:05"), "early", 3),
        (2, ms("10:10"), "on_time", 4),
        (3, ms("10:12"), "late", 5),
        (4, ms("10:20"), "late", 6),
    ]
    steps = [
        (["10:01"], 0),
        (["10:02:59.999", "10:03"], 1),
        (["10:09", "10:10", "10:19"], 4),
        (["10:20"], 5),
    ]
    for batch, fired_count in steps:
        topic.publish(
            *(
                make_message(make_event("a", "10:00"), message_time)
                for message_time in batch
            )
        )
        assert drain(panes.start_panes(topic.stream(), runner)) == (fired_count < 5)
        assert collect_rows(pane_log.read(), *columns) == expected[:fired_count]


def test_records_sharing_state_key_fire_and_expire_independently(topic, runner, tune):
    tune(RECORD_SHARDS, 1)
    pane_log = runner.outputs.table(panes.PANE)
    columns = ("fired_ms", "subscription_id", "pane_index", "event_count")
    expected = [
        (ms("10:03"), "a", 0, 1),
        (ms("10:04"), "b", 0, 1),
        (ms("10:13"), "a", 1, 2),
        (ms("10:20"), "c", 0, 2),
    ]
    a, b, c = (
        make_event("id", ts, subscription=name)
        for name, ts in zip("abc", ["10:00", "10:00", "10:10"])
    )
    steps = [
        (
            [
                make_message(a, "10:01"),
                make_message(b, "10:02"),
                make_message(MALFORMED_LINE, "10:03"),
            ],
            1,
            1,
        ),
        ([make_message(MALFORMED_LINE, "10:04")], 2, 1),
        (
            [
                make_message(a, "10:11"),
                make_message(c, "10:19"),
                make_message(c, "10:19"),
                make_message(MALFORMED_LINE, "10:19:59"),
            ],
            3,
            1,
        ),
        ([make_message(MALFORMED_LINE, "10:20")], 4, 1),
        ([make_message(b, "10:05"), make_message(MALFORMED_LINE, "10:30")], 4, 0),
    ]
    for batch, fired_count, state_key_count in steps:
        topic.publish(*batch)
        assert drain(panes.start_panes(topic.stream(), runner)) == state_key_count
        assert collect_rows(pane_log.read(), *columns) == expected[:fired_count]


def read_pane_log(topic, runner, *columns):
    await_all(panes.start_panes(topic.stream(), runner))
    return collect_rows(runner.outputs.table(panes.PANE).read(), *columns)


def test_future_dated_event_retried_for_days_fires_every_pane(topic, runner):
    first_ms = ms("10:00")
    topic.publish(
        *(
            make_message(make_event("a", "2036-01-01"), first_ms + n * 50_000)
            for n in range(6_000)
        )
    )
    expected = [
        (n, first_ms + n * 150_000 + 120_000, 3 * (n + 1)) for n in range(2_000)
    ]
    topic.publish(make_message(MALFORMED_LINE, "2017-01-01"))
    assert (
        read_pane_log(topic, runner, "pane_index", "fired_ms", "event_count")
        == expected
    )


def test_late_event_does_not_reopen_evicted_window(topic, runner):
    topic.publish(
        make_message(make_event("a", "10:00"), "10:01"),
        make_message(MALFORMED_LINE, "10:20"),
    )
    topic.publish(make_message(make_event("b", "10:00"), "10:05"))
    topic.publish(
        make_message(make_event("c", "10:00"), "10:05"),
        make_message(MALFORMED_LINE, "10:30"),
    )
    assert read_pane_log(topic, runner, "pane_index", "event_count") == [(0, 1)]
    assert collect_rows(
        runner.outputs.table(replace(LATE_EVENT, suffix="PaneLateEvent")).read(), "id"
    ) == [("b",), ("c",)]


def test_hot_key_events_are_aggregated_and_each_pane_fires_once(topic, runner):
    messages = [
        make_message(make_event("a", "10:00"), message_time)
        for message_time in ("10:01", "10:04")
    ] * 10_000
    topic.publish(*messages, make_message(MALFORMED_LINE, "10:06"))
    for _ in range(2):
        assert read_pane_log(topic, runner, "fired_ms", "event_count") == [
            (ms("10:03"), 10_000),
            (ms("10:06"), 20_000),
        ]


def test_multi_day_backlog_uses_single_state_key_and_partition(
    spark, topic, runner, tune
):
    tune(RECORD_SHARDS, 1)
    original_conf = spark.conf.getAll
    timestamps = range(ms("10:00"), ms("2016-07-19 10:00"), 3_600_000)
    topic.publish(
        *(
            make_message(make_event("a", ts, subscription=name), ts)
            for ts in timestamps
            for name in "abb"
        )
    )
    query = panes.start_panes(topic.stream(), runner)
    await_all(query)
    operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    assert {
        (operator.numRowsTotal, operator.numShufflePartitions) for operator in operators
    } == {(1, 1)}
    assert spark.conf.getAll == original_conf
    topic.publish(make_message(MALFORMED_LINE, "2016-07-20"))
    expected = [
        (ts + 120_000, name, 0, count)
        for ts in timestamps
        for name, count in [("a", 1), ("b", 2)]
    ]
    assert (
        read_pane_log(
            topic, runner, "fired_ms", "subscription_id", "pane_index", "event_count"
        )
        == expected
    )


def test_out_of_order_message_is_assigned_to_pending_or_next_pane(topic, runner):
    for batch in (["10:01", "10:04"], ["10:02"]):
        topic.publish(
            *(
                make_message(make_event("a", "10:00"), message_time)
                for message_time in batch
            )
        )
    topic.publish(make_message(MALFORMED_LINE, "10:07"))
    topic.publish(make_message(MALFORMED_LINE, "10:07"))
    topic.publish(
        make_message(make_event("a", "10:00"), "10:00"),
        make_message(MALFORMED_LINE, "10:20"),
    )
    expected = [(0, ms("10:03"), 1), (1, ms("10:06"), 3), (2, ms("10:08"), 4)]
    assert (
        read_pane_log(topic, runner, "pane_index", "fired_ms", "event_count")
        == expected
    )


def test_panes_preserve_special_character_keys_and_extreme_timestamps(
    topic, runner, tune
):
    tune(RECORD_SHARDS, 1)
    # The malformed subscription IDs and timestamps are synthetic.
    message_times = {
        "": ms("10:01"),
        "a": ms("10:01"),
        "a\0b": ms("10:02"),
        "a\0c": -(2**63),
        "地层": -(2**62) + 1,
    }
    topic.publish(
        *(
            make_message(make_event("a", "10:00", subscription=name), ts)
            for name, ts in message_times.items()
        )
    )
    topic.publish(make_message(MALFORMED_LINE, "10:20"))
    expected = [(name, ts + 120_000, 1) for name, ts in message_times.items()]
    assert (
        read_pane_log(topic, runner, "subscription_id", "fired_ms", "event_count")
        == expected
    )


class FakeGroupState:
    """Fake GroupState for one record, with processing time and watermark set by the test."""

    getOption, timer_ms, now_ms, watermark = None, None, 0, 0

    def getCurrentProcessingTimeMs(self):
        return self.now_ms

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.getOption = value

    def remove(self):
        self.getOption = self.timer_ms = None

    def setTimeoutDuration(self, duration_ms):
        self.timer_ms = self.now_ms + duration_ms


def test_feed_publishes_two_minutes_after_first_unreported_event():
    window, state, published = (
        Window(ms("10:00"), ms("10:10"), ms("10:20")),
        FakeGroupState(),
        [],
    )
    steps = {
        0: "10:01",
        60: "10:02",
        119: None,
        120: None,
        130: "10:15",
        140: "10:20",
        249: None,
        250: None,
    }
    for elapsed_seconds, message_time in steps.items():
        state.now_ms = elapsed_seconds * 1_000
        if message_time:
            state.watermark = clock.to_timeout_timestamp(ms(message_time)) + 1
        if message_time or state.timer_ms <= state.now_ms:
            arrival_counts = Counter(
                [ms(message_time) >= window.end_ms] if message_time else []
            )
            published += feed.publish_when_due(
                window, arrival_counts, state, delay_ms=120_000
            )
    assert [list(total.values()) for total in published] == [
        [1, "provisional", 2, 120_000, 120_000],
        [2, "correction", 3, 250_000, 250_000],
    ]
    assert state.getOption is None
    assert feed.live_billing_feed.__defaults__[-1].firing_delay == timedelta(minutes=2)


def test_feed_state_keys_are_bounded_by_shard_count(topic, runner, tune):
    tune(RECORD_SHARDS, 4)
    counts = {f"s{i}": 1 + i % 3 for i in range(300)}
    topic.publish(
        *(
            make_message(make_event("a", "10:00", subscription=name), "10:01")
            for name in Counter(counts).elements()
        )
    )
    policy = replace(STANDARD_POLICY, firing_delay=timedelta(seconds=1))
    query = feed.start_feed(topic.stream(), runner, policy)
    feed._stop_when_idle(query, policy.firing_delay)
    published = collect_rows(
        runner.outputs.table(feed.FEED).read(),
        "subscription_id",
        "revision",
        "event_count",
    )
    assert published == sorted((name, 1, count) for name, count in counts.items())
    assert (
        max(
            operator.numRowsTotal
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )
        == 4
    )


def run_with_restart(job, spark, data_dir, runner):
    """Inject a failure in the job's second batch, then restart the job and return its result."""
    with pytest.raises(StreamingQueryException, match="PlannedStop"):
        job(spark, data_dir, service.with_injected_failure(runner, batch_number=1))
    return job(spark, data_dir, runner)


def test_feed_converges_to_live_totals_while_topic_is_idle(spark, awkward_dir, runner):
    started_ms = time.time() * 1_000
    key_columns = ("window_start", "subscription_id", "event_name", "workflow_name")
    short_delay_feed = partial(
        feed.live_billing_feed,
        policy=replace(STANDARD_POLICY, firing_delay=timedelta(seconds=1)),
    )
    result_df = run_with_restart(short_delay_feed, spark, awkward_dir, runner)
    published = collect_rows(
        result_df, *key_columns, "revision", "event_count", "published_ms"
    )
    assert {row[:4]: row[5] for row in published} == expected_window_counts(
        awkward_dir, "billable AND NOT late"
    )
    assert min(row[6] for row in published) >= started_ms + 1_000


def expected_window_counts(data_dir, condition):
    statement = f"""SELECT window_ms, subscription_id, event_name, workflow_name, count(*)
                    FROM streamed_events AS this WHERE {condition} GROUP BY ALL"""
    return {
        row[:4]: row[4]
        for row in query_duckdb(data_dir, with_shared_views(statement)).fetchall()
    }


def test_event_time_billing_uses_only_trusted_events(topic, runner):
    topic.publish(
        make_message(make_event("unknown", "10:00"), None),
        make_message(make_event("future", "10:10:00.001"), "10:00"),
    )
    topic.publish(
        make_message(make_event("a", "10:00"), "10:00"),
        make_message(make_event("free", "10:20", "Login"), "10:10"),
    )
    await_all(lateness.start_untrusted_quarantine(topic.stream(), runner))
    assert drain(lateness.start_event_time_billing(topic.stream(), runner)) == 0
    assert collect_rows(
        lateness.get_window_totals_table(runner.outputs).current(),
        "window_start",
        "event_count",
    ) == [(ms("10:00"), 1)]
    assert collect_rows(
        runner.outputs.table(lateness.UNTRUSTED_EVENT).read(), "id"
    ) == [("future",), ("unknown",)]


def test_event_time_billing_drops_only_events_behind_watermark(
    spark, awkward_dir, tune, runner
):
    tune(REPLAY_MIN_BATCHES, 5)
    billed = {
        row[:4]: row[4]
        for row in collect_rows(
            run_with_restart(
                lateness.stream_watermark_billing, spark, awkward_dir, runner
            )
        )
    }
    is_trusted = "message_ms >= timestamp_ms - 600000"
    may_be_late = f"""EXISTS (FROM streamed_events WHERE {is_trusted} AND message_ms <= this.message_ms
                                                   AND timestamp_ms >= this.window_ms + 1200000)"""
    max_counts = expected_window_counts(awkward_dir, f"billable AND {is_trusted}")
    min_counts = expected_window_counts(
        awkward_dir, f"billable AND {is_trusted} AND NOT {may_be_late}"
    )
    assert min_counts and all(
        min_counts.get(key, 0) <= billed.get(key, 0) <= max_counts.get(key, 0)
        for key in {*max_counts, *billed}
    )


def test_step_is_open_only_while_start_and_end_counts_differ(topic, runner):
    start = make_event("a", "10:00")
    end = make_event("b", "10:05", "StructureEnded")
    for batch, expected in [
        ([end], [(0, 1)]),
        ([start, end], []),
        ([make_event("c", "10:06")], [(2, 1)]),
    ]:
        topic.publish(*(make_message(event, "11:00") for event in batch))
        monitors.track_steps(topic.stream(), runner)
        assert (
            collect_rows(
                monitors.get_open_steps_table(runner.outputs).current(),
                "started_count",
                "ended_count",
            )
            == expected
        )


def test_alert_is_raised_in_batch_that_reaches_threshold(topic, runner):
    expected = [(2100, ms("10:02")), (4000, ms("10:04")), (5000, ms("10:04"))]
    for batch, alert_count in [
        (["10:01"], 0),
        (["10:02", "10:03"], 1),
        (["10:04", "10:04", "10:05"], 3),
    ]:
        topic.publish(
            *(
                make_message(make_event("a", "10:00"), message_time)
                for message_time in batch
            )
        )
        await_all(
            monitors.start_spend_alerts(
                topic.stream(), runner, thresholds=[2100, 4000, 5000]
            )
        )
        assert (
            collect_rows(
                runner.outputs.table(monitors.SPEND_ALERT).read(),
                "threshold",
                "reached_ms",
            )
            == expected[:alert_count]
        )


def test_alerts_prune_partitions_for_months_not_in_batch(topic, runner):
    topic.publish(
        make_message(make_event("a", "2016-06-01"), "10:00"),
        make_message(make_event("a", "10:00"), "10:00"),
    )
    await_all(monitors.start_spend_alerts(topic.stream(), runner, thresholds=[2100]))
    (june_file,) = Path(runner.outputs.path(monitors.RUNNING_SPEND.suffix)).glob(
        "*/billing_month=06-2016/*.parquet"
    )
    june_file.write_text("corrupted on purpose for the test")
    topic.publish(make_message(make_event("a", "10:00"), "10:01"))
    await_all(monitors.start_spend_alerts(topic.stream(), runner, thresholds=[2100]))
    assert collect_rows(runner.outputs.table(monitors.SPEND_ALERT).read()) == [
        ("s", "07-2016", 2100, ms("10:01"))
    ]
