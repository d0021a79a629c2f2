"""Tests comparing branch-and-bound top-k search with brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom.llm.search import quantize, compute_tile_counts, top_k
from tests.llm.support import make_conflicting_columns, make_embeddings_df
from tests.support import collect_rows


def brute_force_top_k(vectors, query_ids, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in enumerate(vectors)
    }
    for query_id in query_ids:
        scores = [
            (-sum(map(int.__mul__, quantized[query_id], candidate)), vec_id)
            for vec_id, candidate in quantized.items()
        ]
        top_matches = sorted(scored for scored in scores if scored[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, start=1)
        )


@pytest.mark.parametrize(
    "magnitude, options",
    [(1, {}), (1, {"tile_components": 70 * 25, "block_dimensions": 5}), (10**6, {})],
)
def test_top_k_matches_brute_force_and_breaks_ties_by_lowest_id(
    spark, magnitude, options
):
    vectors = (
        np.random.default_rng(0).normal(size=(600, 24))
        * np.geomspace(1, 0.05, 24)
        * magnitude
    )
    vectors[::3] = vectors[0]
    quantized = quantize(make_embeddings_df(spark, vectors.tolist()))
    result = top_k(quantized.filter(F.col("vec_id") % 5 == 0), quantized, 5, **options)
    assert collect_rows(result) == list(
        brute_force_top_k(vectors.tolist(), range(0, 600, 5), 5)
    )


def test_handles_edge_case_vectors_duplicates_and_conflicting_columns(spark):
    valid_rows = [(1, [1.0, -0.001]), (1, [1.0, -0.001]), (2, [-1.0]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (8, [1e30]),
        (None, [1.0]),
    ]
    vectors = quantize(
        make_embeddings_df(
            spark,
            valid_rows + invalid_rows,
            **make_conflicting_columns("vector", "score", "rank", "place"),
        )
    )
    assert collect_rows(top_k(vectors.filter("vec_id = 1"), vectors, 5)) == [
        (1, 1, 3, 0),
        (1, 2, 2, -65_536),
    ]
    assert collect_rows(
        top_k(vectors.filter("vec_id = 1"), vectors, 1, exclude_own_id=False)
    ) == [(1, 1, 1, 65_537)]


def test_tile_counts_are_minimal_for_memory_limit_and_core_count():
    assert compute_tile_counts(60_000, 3_000_000, tile_rows=65_536, cores=6) == (1, 46)
    assert compute_tile_counts(60_000, 3_000_000, tile_rows=65_536, cores=5_000) == (
        10,
        500,
    )
    assert (
        compute_tile_counts(10, 500, tile_rows=65_536, cores=5_000)
        == compute_tile_counts(0, 0, 1, 8)
        == (1, 1)
    )


def test_each_input_is_shuffled_once_before_ranking(spark):
    vectors = quantize(make_embeddings_df(spark, np.eye(8).tolist()))
    result = top_k(vectors, vectors, 1, tile_components=64)
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = quantize(make_embeddings_df(spark, []))
    single_row_df = quantize(make_embeddings_df(spark, [[1.0]]))
    assert (
        collect_rows(top_k(empty_df, single_row_df, 5))
        == collect_rows(top_k(single_row_df, empty_df, 5))
        == collect_rows(top_k(single_row_df, single_row_df, 5))
        == []
    )
