"""Tests for billing store upserts, merges and repricing."""

import pytest

from meterloom.plans import store as store_jobs
from meterloom.schemas import BILLING_STORE
from meterloom.settings import HEAVY_GROUP_ROWS, MAX_BROADCAST_BYTES
from meterloom.sinks.seen_events import SeenEvents
from meterloom.sources import datasets
from tests.support import (
    cycle_id,
    make_event,
    make_events_df,
    make_df,
    ms,
    collect_rows,
    count_scanned_rows,
)

KEY = (cycle_id(ms("10:00")), "s", "StructureStarted", "wf")
SHARD_SCHEMA = f"{BILLING_STORE}, shard int, event_count bigint, unit_cost double"


def shards(spark, *ids_by_shard):
    shard_rows = [(shard, ids, ids.count(",") + 1) for shard, ids in ids_by_shard]
    return make_df(
        spark,
        [
            (*KEY, 10.0 * event_count, ids, shard, event_count, 10.0)
            for shard, ids, event_count in shard_rows
        ],
        SHARD_SCHEMA,
    )


@pytest.mark.parametrize("heavy_rows", [1, 1_000])
def test_last_writer_overwrites_entire_record(spark, outputs, tune, heavy_rows):
    tune(HEAVY_GROUP_ROWS, heavy_rows)
    store = outputs.billing_store()
    store.upsert(make_df(spark, [(*KEY, 1.0, "old")], BILLING_STORE))
    store.upsert_shards(shards(spark, (0, "b"), (1, ",c")), "one", "one.0")
    store.table.compact()
    store.upsert_shards(shards(spark, (0, "b,d")), "one", "one.1")
    assert collect_rows(store.records()) == [(*KEY, 40.0, ",b,c,d")]
    store.upsert_shards(shards(spark, (5, "e")), "two", "two.0")
    assert collect_rows(store.records()) == [(*KEY, 10.0, "e")]
    store.upsert(make_df(spark, [(*KEY, -3.0, "z,,y")], BILLING_STORE))
    assert collect_rows(store.records()) == [(*KEY, -3.0, "z,,y")]


@pytest.mark.parametrize("heavy_rows", [1, 1_000])
def test_increments_accumulate_until_full_record_upsert(
    spark, outputs, tune, heavy_rows
):
    tune(HEAVY_GROUP_ROWS, heavy_rows)
    store = outputs.billing_store()
    store.add(shards(spark, (0, "history")), "history")
    store.upsert_shards(shards(spark, (0, "a")), "one", "one.0")
    assert collect_rows(store.records()) == [(*KEY, 20.0, "a,history")]
    store.upsert(make_df(spark, [(*KEY, 1.0, "z,y")], BILLING_STORE))
    store.add(shards(spark, (0, "late")), "late")
    assert collect_rows(store.records()) == [(*KEY, 11.0, "late,y,z")]


def test_lookup_skips_data_between_requested_keys(spark, outputs):
    store = outputs.billing_store()
    records = [
        (cycle_id(ms("2016-01-01") + n * 60_000), f"s{n % 10}", *KEY[2:], 1.0, "a")
        for n in range(200_000)
    ]
    store.upsert(make_df(spark, records, BILLING_STORE))
    requested = [records[0], records[30_000], records[-1]]
    result = store.records_of(make_df(spark, requested, BILLING_STORE))
    assert collect_rows(result) == requested and 0 < count_scanned_rows(result) < 7_000


def test_lookup_does_not_scan_full_version_history(spark, outputs):
    store = outputs.billing_store()
    scanned_row_counts = []
    for version in range(16):
        store.upsert_shards(shards(spark, (0, str(version))), "one", f"one.{version}")
        if version % 4 == 3:
            scanned_row_counts.append(
                count_scanned_rows(store.records_of(shards(spark, (0, ""))))
            )
    assert scanned_row_counts == [1, 2, 3, 1]


def test_deduplication_scans_only_history_near_batch_event_times(spark, outputs):
    seen = SeenEvents(outputs, "Seen")
    events = [make_event("a", n * 60_000) for n in range(-100_000, 100_000)]
    seen.add(make_events_df(spark, *events), "history")
    batch = make_events_df(
        spark, events[0], events[-1], make_event("new", 0), make_event("new", 0)
    )
    assert (
        collect_rows(seen.unseen(batch), "id") == [("new",), ("new",)]
        and 0 < count_scanned_rows(seen.nearby(batch)) < 7_000
    )


def test_adding_seen_events_does_not_shuffle(spark, outputs):
    seen = SeenEvents(outputs, "Seen")
    tracker = spark.sparkContext.statusTracker()
    history = make_events_df(
        spark, *[make_event("repeated", "10:00")] * 3, make_event("once", "10:01")
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "remembering")
    seen.add(history, "history")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    batch = make_events_df(
        spark,
        make_event("repeated", "10:00"),
        make_event("once", "10:01"),
        *[make_event("new", "10:00")] * 2,
    )
    assert collect_rows(seen.unseen(batch), "id") == [("new",), ("new",)]
    assert [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("remembering")
    ] == [1]


@pytest.mark.parametrize(
    "stored_ids, new_ids, merged",
    [
        (None, ["c"], (1050.0, "c")),
        ("b,a", ["c"], (3150.0, "a,b,c")),
        (",a", ["c", ""], (3150.0, ",a,c")),
        ("a", ["a", "b"], (3150.0, "a,a,b")),
    ],
)
def test_merge_is_idempotent_per_load(spark, outputs, stored_ids, new_ids, merged):
    store = outputs.billing_store()
    if stored_ids is not None:
        store.upsert(make_df(spark, [(*KEY, 1.0, stored_ids)], BILLING_STORE))
    for _ in range(2):
        store_jobs.merge_into_store(
            store,
            make_events_df(
                spark, *(make_event(event_id, "10:00") for event_id in new_ids)
            ),
            "load",
        )
    assert collect_rows(store.records()) == [(*KEY, *merged)]


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000])
def test_lookup_supports_arbitrary_cycle_ids(spark, outputs, tune, broadcast_bytes):
    tune(MAX_BROADCAST_BYTES, broadcast_bytes)
    records = [
        (cycle, *KEY[1:], 1.0, "a") for cycle in ("", "07-2016", KEY[0], "a/b=c")
    ]
    store = outputs.billing_store()
    store.upsert(make_df(spark, records, BILLING_STORE))
    assert (
        collect_rows(store.records_of(make_df(spark, records[:3], BILLING_STORE)))
        == records[:3]
    )


def test_repricing_updates_store_and_is_idempotent(spark, outputs, awkward_dir):
    key_cols = ("billing_cycle_id", "subscription_id", "event_name", "workflow_name")
    first_run = store_jobs.store_reprice(spark, awkward_dir, outputs)
    stored = outputs.billing_store().records()
    assert (
        collect_rows(stored, *key_cols, "cost")
        == collect_rows(first_run, *key_cols, "cost")
        != collect_rows(first_run, *key_cols, "old_cost")
    )
    assert collect_rows(stored, *key_cols, "ids") == collect_rows(
        datasets.billing_store(spark, awkward_dir), *key_cols, "ids"
    )
    second_run = store_jobs.store_reprice(spark, awkward_dir, outputs)
    assert (
        collect_rows(second_run, *key_cols, "old_cost")
        == collect_rows(second_run, *key_cols, "cost")
        == collect_rows(first_run, *key_cols, "cost")
    )


def test_repair_upsert_is_idempotent(spark, outputs, awkward_dir):
    first_run, second_run = (
        store_jobs.billing_store_upsert(spark, awkward_dir, outputs) for _ in range(2)
    )
    assert collect_rows(first_run.drop("outcome")) == collect_rows(
        second_run.drop("outcome")
    )
    assert set(collect_rows(second_run, "outcome")) == {("kept",), ("replaced",)}
