"""Tests that skew handling gives exact results and default code paths have the expected physical plans."""

import random
import re
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from meterloom import session
from meterloom.errors import InvalidOption
from meterloom.operators.audit_lists import build_audit_lists
from meterloom.operators.billing import billing_records
from meterloom.operators.components import find_connected_components
from meterloom.operators.joins import salted_join
from meterloom.operators.ordered import OrderedScan, partition_by_range
from meterloom.operators.pricing import get_matching_prices
from meterloom.operators.skew import detect_skew
from meterloom.operators.steps import pair_steps
from meterloom.plans import archive_audit, ingestion, runs, spend, store_audit, what_if
from meterloom.policy import STANDARD_POLICY
from meterloom.schemas import BILLING_STORE
from meterloom.settings import HEAVY_GROUP_ROWS, MAX_BROADCAST_BYTES, TASK_ROWS
from meterloom.sources import datasets
from meterloom.streaming.books import read_streamed_costs
from tests.support import cycle_id, make_event, make_events_df, make_df, collect_rows


@pytest.fixture
def lopsided(spark, tune):
    """Return 3,000 numbered rows with skewed keys: a third are 0, a third are null, and the rest form groups of ten."""
    tune(HEAVY_GROUP_ROWS, 200)
    number = F.col("number")
    key = F.when(number % 3 == 0, 0).when(number % 3 == 1, number % 100 + 1)
    return spark.range(3_000).toDF("number").withColumn("key", key)


def get_skewed_groups(skewed_df):
    groups = {}
    for number, key in collect_rows(skewed_df):
        groups.setdefault(key, []).append(number)
    return groups


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]


def test_detect_skew_flags_only_hot_keys(lopsided):
    assert collect_rows(
        lopsided.filter(detect_skew(lopsided, ["key"]).is_heavy())
        .select("key")
        .distinct()
    ) == [(None,), (0,)]


def test_range_partitioning_splits_hot_key(lopsided):
    sizes = collect_rows(
        partition_by_range(lopsided.filter("key = 0"), ["key", "number"])
        .groupBy("block")
        .count(),
        "count",
    )
    assert max(sizes) < (250,)


def test_ordered_scan_carries_state_across_partitions(lopsided):
    number = F.col("number")
    scan = OrderedScan(
        ["number"], totals={"total": number}, previous={"before": number}
    )
    expected = [
        row
        for numbers in get_skewed_groups(lopsided).values()
        for row in zip(numbers, accumulate(numbers), [None, *numbers])
    ]
    assert collect_rows(
        scan.over(lopsided, detect_skew(lopsided, ["key"])), "number", "total", "before"
    ) == sorted(expected)


def test_audit_lists_for_hot_keys_are_complete_and_sorted(lopsided):
    events = lopsided.withColumn(
        "id",
        F.when(F.col("number") % 2 == 0, "").otherwise(F.col("number").cast("string")),
    )
    expected = {
        key: ",".join(sorted(str(n) if n % 2 else "" for n in numbers))
        for key, numbers in get_skewed_groups(lopsided).items()
    }
    assert (
        dict(
            collect_rows(
                build_audit_lists(events, detect_skew(events, ["key"])), "key", "ids"
            )
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup = make_df(
        spark, [(0, "heavy"), (5, "light"), (999, "unused")], "key bigint, note string"
    )
    assert collect_rows(
        salted_join(lopsided, lookup, detect_skew(lopsided, ["key"]), how)
    ) == collect_rows(lopsided.join(lookup, "key", how))


def test_connected_components_of_chain_and_star_graphs(spark, tune):
    tune(HEAVY_GROUP_ROWS, 20)
    nodes = list(range(300))
    random.Random(0).shuffle(nodes)
    chain, star = nodes[:200], nodes[200:]
    pairs = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star if node != max(star)),
    ]
    edges = make_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node int, parent int"
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert collect_rows(find_connected_components(edges)) == sorted(expected)


def test_billing_pushes_down_filters_and_shuffles_once(spark, awkward_dir, capsys):
    plan = get_final_plan(
        billing_records(datasets.metered_events(spark, awkward_dir)).drop(
            "window_start"
        ),
        capsys,
    )
    assert plan.count("- Exchange") == 1
    assert "partial_collect_list" in plan and "user_name" not in plan
    assert re.search(r"PushedFilters: \[[^]]*timestamp_ms", plan)


def test_skewed_and_non_skewed_records_share_one_scan(spark, awkward_dir, capsys, tune):
    tune(HEAVY_GROUP_ROWS, 100)
    plan = get_final_plan(
        billing_records(datasets.metered_events(spark, awkward_dir)).drop(
            "window_start"
        ),
        capsys,
    )
    assert "Union" in plan and plan.count("FileScan") == 1


def test_detect_skew_flags_all_hot_keys_at_high_cardinality(spark, tune):
    tune(HEAVY_GROUP_ROWS, 2)
    duplicated_keys = spark.range(20_000).select((F.col("id") % 10_000).alias("key"))
    assert duplicated_keys.filter(
        ~detect_skew(duplicated_keys, ["key"]).is_heavy()
    ).isEmpty()


def test_prices_are_filtered_to_batch_keys_with_broadcast_semi_join(
    spark, awkward_dir, capsys
):
    policy = replace(
        STANDARD_POLICY, prices=datasets.table_path(awkward_dir, "unit_prices")
    )
    prices = get_matching_prices(
        make_events_df(spark, make_event("a", 0, subscription="s1")), policy
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", get_final_plan(prices, capsys))
    assert set(collect_rows(prices, "subscription_id")) == {("s1",)}


@pytest.mark.parametrize(
    "broadcast_bytes, join",
    [(1_000, "BroadcastNestedLoopJoin"), (0, "CartesianProduct")],
)
def test_billable_lists_are_broadcast_only_within_size_limit(
    spark, awkward_dir, capsys, tune, broadcast_bytes, join
):
    tune(MAX_BROADCAST_BYTES, broadcast_bytes)
    assert join in get_final_plan(
        what_if.billable_list_what_if(spark, awkward_dir), capsys
    )


def test_parser_splits_each_line_once(spark, awkward_dir, capsys):
    assert (
        get_final_plan(
            ingestion.parsed_events(spark, awkward_dir).drop("event_time"), capsys
        ).count("split(")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        runs.step_durations,
        archive_audit.conflicting_event_ids,
        store_audit.store_reconciliation,
    ],
)
def test_multi_level_aggregations_shuffle_once(spark, awkward_dir, capsys, job):
    assert get_final_plan(job(spark, awkward_dir), capsys).count("- Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [
        spend.user_chargeback,
        spend.top_subscriptions,
        spend.revenue_movement,
        what_if.billable_list_what_if,
    ],
)
def test_reports_with_totals_scan_events_once(spark, awkward_dir, capsys, job):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*timestamp_ms",
                get_final_plan(job(spark, awkward_dir), capsys),
            )
        )
        == 1
    )


@pytest.fixture
def many_groups(spark, tune):
    """Return 1,200 events, one per subscription, with the task size set to 100 rows."""
    tune(HEAVY_GROUP_ROWS, 25)
    tune(TASK_ROWS, 100)
    return make_events_df(
        spark,
        *(
            make_event("id", "10:00", subscription=f"s{number}")
            for number in range(1_200)
        ),
    )


def get_shuffle_partition_counts(df, capsys):
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(.*, (\d+)\), ", get_final_plan(df, capsys)
        )
    ]


def test_window_length_comparison_scales_partitions_with_event_count(
    many_groups, capsys
):
    comparison = what_if.compare_window_lengths(many_groups)
    assert get_shuffle_partition_counts(comparison, capsys) == [12]
    assert collect_rows(comparison) == [
        (minutes, 1_200, 1, 2, 1_200 * 1050.0) for minutes in what_if.WINDOW_CHOICES
    ]


def test_step_pairing_scales_partitions_with_event_count(many_groups, capsys):
    pairs = pair_steps(many_groups)
    assert get_shuffle_partition_counts(pairs, capsys) == [12]
    assert collect_rows(pairs, "pair_no", "ended_ms") == [(1, None)] * 1_200


def test_hot_key_reconciliation_scales_partitions_with_id_count(spark, capsys, tune):
    tune(HEAVY_GROUP_ROWS, 25)
    tune(TASK_ROWS, 100)
    timestamps = range(0, 600 * 600_000, 600_000)
    stored = make_df(
        spark,
        [
            (cycle_id(ms), "s", "StructureStarted", "wf", 1050.0, "id")
            for ms in timestamps
        ],
        BILLING_STORE,
    )
    reconciled = store_audit.reconcile(
        make_events_df(spark, *(make_event("id", ms) for ms in timestamps)), stored
    )
    assert get_shuffle_partition_counts(reconciled, capsys) == [12]
    assert collect_rows(reconciled, "status") == [("match",)] * 600


def test_archive_pricing_shuffles_id_lists_once(spark, awkward_dir, capsys):
    policy = replace(
        STANDARD_POLICY, prices=datasets.table_path(awkward_dir, "unit_prices")
    )
    events = datasets.metered_events(spark, awkward_dir)
    with session.temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        records = billing_records(events, policy, most_keys=True)
        plan = get_final_plan(records.drop("window_start"), capsys)
    # One shuffle each for the ID lists, windows, prices, price timeline and the join back to the records.
    assert plan.count("- Exchange") == 5 and "LeftSemi" not in plan
    assert collect_rows(records) == collect_rows(billing_records(events, policy))


def test_streamed_costs_are_summed_without_reading_id_lists(spark, outputs, capsys):
    records = billing_records(
        make_events_df(spark, make_event("a", "10:00"), make_event("b", "11:00"))
    )
    outputs.billing_store().upsert_shards(
        records.withColumn("shard", F.lit(0)), "stream", "stream.0"
    )
    costs = read_streamed_costs(outputs)
    assert "ids#" not in get_final_plan(costs, capsys)
    assert collect_rows(costs) == [
        ("s", "StructureStarted", "wf", "2016-07-01 00:00:00.000", 2100.0)
    ]


class FakeClusterSession:
    """Stub of a SparkSession running on a cluster with the given configuration."""

    master = "yarn"

    def __init__(self, **settings):
        self.conf = settings
        self.sparkContext = self

    def getCheckpointDir(self):
        return None


def test_cluster_scratch_path_requires_shared_directory():
    configured_session = FakeClusterSession(
        **{session.SHARED_DIR_CONFIG_KEY: "hdfs:///shared"}
    )
    assert session.make_scratch_path(configured_session, "outputs").startswith(
        "hdfs:///shared/"
    )
    with pytest.raises(InvalidOption, match=session.SHARED_DIR_CONFIG_KEY):
        session.make_scratch_path(FakeClusterSession(), "outputs")
