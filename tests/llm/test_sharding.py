"""Tests that label propagation produces balanced shards with a small edge cut."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterloom.llm import corpus, jobs
from meterloom.llm.sharding import LabelPropagation, build_star_edges
from meterloom.session import materialize, temporary_settings
from meterloom.settings import HEAVY_GROUP_ROWS
from tests.support import make_df, collect_rows

SIZES = "doc_id bigint, size bigint"
LINKS = "doc_id bigint, neighbour bigint"


def get_shard_assignments_and_sizes(assignments_df):
    """Return each document's shard and the sorted shard sizes, asserting that each shard's slots are contiguous."""
    shard_by_doc = {}
    shard_sizes = Counter()
    next_slot = Counter()
    for shard, slot, doc_id, size in collect_rows(
        assignments_df, "shard", "slot", "doc_id", "size"
    ):
        assert slot == next_slot[shard] and doc_id not in shard_by_doc
        shard_by_doc[doc_id] = shard
        next_slot[shard] += 1
        shard_sizes[shard] += size
    return shard_by_doc, sorted(shard_sizes.values())


def test_duplicate_texts_are_colocated_in_balanced_shards(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    shard_by_doc, shard_sizes = get_shard_assignments_and_sizes(
        jobs.shard_manifest(spark, data_dir)
    )
    shards_by_text = defaultdict(set)
    for doc_id, text in collect_rows(
        corpus.read_documents(spark, data_dir), "doc_id", "text"
    ):
        shards_by_text[text].add(shard_by_doc[doc_id])
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert len(shard_sizes) == 24 and shard_sizes[-1] < 1.05 * shard_sizes[0]


def test_detects_communities_within_shard_size_limits(spark):
    rng = random.Random(0)
    edges = [
        (doc_id, rng.randrange(doc_id % 20, 400, 20))
        for doc_id in range(400)
        for _ in range(4)
    ]
    sizes = make_df(spark, [(doc_id, 10) for doc_id in range(400)], SIZES)
    partitioner = LabelPropagation(shards=4, slack=0.2, max_iterations=8)
    shard_by_doc, shard_sizes = get_shard_assignments_and_sizes(
        partitioner.assign(sizes, make_df(spark, edges, LINKS))
    )
    # Random assignment would cut 75% of the edges.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.25 * len(edges)
    assert 800 <= shard_sizes[0] and shard_sizes[-1] <= 1_200


def test_skewed_group_fills_a_shard_without_exceeding_capacity(spark, tune):
    tune(HEAVY_GROUP_ROWS, 50)
    docs = make_df(spark, [(doc_id, 1) for doc_id in range(600)], SIZES)
    docs = docs.withColumn("copy_of", F.when(F.col("doc_id") < 200, "hot"))
    assignments_df = LabelPropagation(6, max_iterations=3).assign(
        docs, build_star_edges(docs, "copy_of")
    )
    shard_by_doc, shard_sizes = get_shard_assignments_and_sizes(assignments_df)
    assert shard_sizes == [100] * 6
    assert max(Counter(shard_by_doc[doc_id] for doc_id in range(200)).values()) >= 95


def test_intermediate_partition_count_depends_on_row_count_not_shuffle_config(
    spark, monkeypatch
):
    partition_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "neighbour" not in materialized_df.columns:
            partition_counts.append(materialized_df.rdd.getNumPartitions())
        return materialized_df

    monkeypatch.setattr("meterloom.llm.sharding.materialize", materialize_spy)
    sizes = make_df(spark, [(doc_id, 1) for doc_id in range(90)], SIZES)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_conf):
        assignments_df = LabelPropagation(shards=3).assign(
            sizes, make_df(spark, [(1, 0), (2, 0), (3, 0)], LINKS)
        )
        shard_by_doc, shard_sizes = get_shard_assignments_and_sizes(assignments_df)
    assert (
        shard_sizes == [30] * 3
        and len({shard_by_doc[doc_id] for doc_id in range(4)}) == 1
    )
    assert max(partition_counts) <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "sizes, expected",
    [
        ([], []),
        (
            [(1, 5), (1, 5), (1, 2), (2, None), (3, -1), (4, 10**12), (None, 9)],
            [(1, 5), (2, 0), (3, 0), (4, 10**12)],
        ),
    ],
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, sizes, expected):
    conflicting_cols = dict.fromkeys(
        ["shard", "slot", "position", "target"], F.lit("clash")
    )
    edges = make_df(
        spark, [(1, 2), (2, 1), (1, 1), (None, 3), (3, 99)], LINKS
    ).withColumns(conflicting_cols)
    assignments_df = LabelPropagation(shards=3).assign(
        make_df(spark, sizes, SIZES).withColumns(conflicting_cols), edges
    )
    assert collect_rows(assignments_df, "doc_id", "size") == expected
    assert set(get_shard_assignments_and_sizes(assignments_df)[0].values()) <= {0, 1, 2}
