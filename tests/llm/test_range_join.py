"""Tests comparing the range join with brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom.llm.cells import ROWS_PER_BATCH, Cells
from meterloom.llm.links import Nodes, merge_summaries, summarize_edges
from meterloom.llm.range_join import RangeJoin
from meterloom.llm.workers import prepare_workers
from meterloom.session import materialize
from meterloom.settings import HEAVY_GROUP_ROWS
from tests.llm.support import (
    make_conflicting_columns,
    brute_force_components,
    make_embeddings_df,
)
from tests.support import collect_rows


def brute_force_range_join(vectors, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    components = brute_force_components(
        range(len(unit_vectors)), lambda i, j: adjacency[i, j]
    )
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (degree, min_id) in components.items()
    ]


def task_sizes(spark, vectors, join):
    """Return the number of rows each join task receives, and how many belong to the block it holds."""
    nodes = make_embeddings_df(spark, vectors.tolist()).selectExpr(
        "vec_id AS node", "1L AS copies", "embedding AS vector"
    )
    prepare_workers(spark)
    cells = spark.sparkContext.broadcast(
        Cells.of(nodes, len(vectors) // join.cell_rows, vectors.shape[1])
    )
    sizes = (
        join.dealt(nodes, cells)
        .groupBy("task")
        .agg(F.count("*"), F.count_if(F.col("held_in") >= 0))
    )
    return np.array(sizes.collect())[:, 1:].T


@pytest.mark.parametrize(
    "dimensions, join",
    [
        (3, RangeJoin(0.99, cell_rows=20, block_components=20 * 3)),
        (3, RangeJoin(0.99, cell_rows=10, block_components=150 * 3)),
        (8, RangeJoin(cell_rows=40, max_pivots=4, block_components=40 * 8)),
        (8, RangeJoin()),
    ],
)
def test_finds_all_edges_across_cell_boundaries_and_under_skew(
    spark, tune, dimensions, join
):
    tune(HEAVY_GROUP_ROWS, 100)
    vectors = np.random.default_rng(0).normal(size=(900, dimensions))
    vectors[::3], vectors[1::3] = vectors[0], vectors[1] + 0.25 * vectors[1::3]
    assert collect_rows(
        join.components(make_embeddings_df(spark, vectors.tolist()))
    ) == brute_force_range_join(vectors, join.threshold)


def test_tasks_sharing_a_block_emit_each_edge_once_regardless_of_row_order(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    vectors = np.random.default_rng(0).normal(size=(4_800, 8))
    join = RangeJoin(cell_rows=800)
    _, block_sizes = task_sizes(spark, vectors, join)
    assert block_sizes.sum() > len(vectors) and join.cell_rows > ROWS_PER_BATCH
    embeddings_df = make_embeddings_df(spark, vectors.tolist())
    original_repartition = type(embeddings_df).repartitionById

    def reorder_and_repartition(df, *partitioning):
        # Executors read local shuffle files first, so tasks may receive the same rows in different orders.
        return original_repartition(
            materialize(df.orderBy(F.xxhash64("task", "node"))), *partitioning
        )

    monkeypatch.setattr(type(embeddings_df), "repartitionById", reorder_and_repartition)
    assert collect_rows(join.components(embeddings_df)) == brute_force_range_join(
        vectors, join.threshold
    )


def test_float32_vectors_are_compared_in_double_precision(spark):
    angles = math.acos(0.9) + np.linspace(-3e-7, 3e-7, 40)
    vectors = np.float32([[1, 0], *zip(np.cos(angles), np.sin(angles))]).astype(float)
    embeddings_df = make_embeddings_df(spark, vectors.tolist()).withColumn(
        "embedding", F.col("embedding").cast("array<float>")
    )
    actual = collect_rows(RangeJoin().components(embeddings_df))
    assert actual == brute_force_range_join(vectors, 0.9) and 0 < actual[0][1] < len(
        angles
    )


def test_clustered_vectors_have_low_replication(spark):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(20, 32)), 100, axis=0) + 0.05 * rng.normal(
        size=(2_000, 32)
    )
    input_sizes, _ = task_sizes(
        spark, vectors, RangeJoin(cell_rows=20, block_components=250 * 32)
    )
    assert input_sizes.sum() < 1.5 * len(vectors)


def test_unclustered_vectors_have_bounded_task_size_and_replication(spark):
    vectors = np.random.default_rng(0).normal(size=(2_100, 32))
    num_blocks = 21
    input_sizes, block_sizes = task_sizes(
        spark, vectors, RangeJoin(cell_rows=10, block_components=100 * 32)
    )
    assert (
        len(input_sizes) > num_blocks
        and block_sizes.max() < 125
        and input_sizes.max() < 750
    )
    assert (input_sizes - block_sizes).sum() <= num_blocks // 2 * len(vectors)


def test_merged_summaries_match_summary_of_all_edges():
    nodes = Nodes(np.arange(20_000) * 3, np.arange(20_000) % 4 + 1)
    endpoints = np.random.default_rng(0).integers(20_000, size=(2, 12_000))
    pairs = (Nodes(nodes.ids[pair], nodes.copies[pair]) for pair in endpoints.T)
    summaries = (
        summarize_edges(pair, pair, np.array([0]), np.array([1])) for pair in pairs
    )
    assert (
        merge_summaries(summaries) == summarize_edges(nodes, nodes, *endpoints)
        and len(merge_summaries([])) == 0
    )


def test_only_boundary_vectors_probe_adjacent_cell():
    cells = Cells(pivots=np.eye(2), radii=np.ones(2), sizes=np.ones(2, int))
    unit_vectors = np.array(
        [[math.cos(angle), math.sin(angle)] for angle in (0.1, 0.7)]
    )
    assert cells.within_reach(unit_vectors, np.zeros(2, int), reach=0.2).tolist() == [
        [True, False],
        [True, True],
    ]


def test_handles_edge_case_vectors_ties_duplicates_and_conflicting_columns(spark):
    at_threshold = [(1, [3.0, 1.0]), (1, [3.0, 1.0]), (2, [3.0, 0.0, 1.0])]
    extreme = [(3, [-1e300, -1e300]), (4, [-1e-300, -1e-300])]
    isolated = list(
        enumerate(
            [None, [], [0.0, -0.0], [3.0, None], [math.nan, 1.0], [math.inf, 1.0]] * 2,
            start=5,
        )
    )
    embeddings_df = make_embeddings_df(
        spark,
        [*at_threshold, *extreme, *isolated, (None, [3.0, 1.0])],
        **make_conflicting_columns("vector", "kept"),
    )
    connected = [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False)]
    assert collect_rows(RangeJoin().components(embeddings_df)) == connected + [
        (vec_id, 0, vec_id, True) for vec_id, _ in isolated
    ]


@pytest.mark.parametrize("vectors, expected", [([], []), ([None], [(0, 0, 0, True)])])
def test_handles_empty_and_null_only_input(spark, vectors, expected):
    assert (
        collect_rows(RangeJoin().components(make_embeddings_df(spark, vectors)))
        == expected
    )
