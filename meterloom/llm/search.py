"""Exact top-k search by inner product, with branch and bound over dimensions (de Vries et al., SIGMOD 2002).

Each task stores a tile of candidates in columnar layout and accumulates scores one block of dimensions at
a time. The remaining dimensions can add at most the product of the two residual norms, so a pair is pruned
when this upper bound cannot reach its query's k-th best score. Once few pairs remain, they are compacted
into a sparse list and only those are scored further.

Both queries and candidates are split into tiles, so neither has to fit in memory or be broadcast. Each side
is shuffled once per tile of the other, so tiles are as large as a task's memory allows.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from meterloom.errors import InvalidOption
from meterloom.llm.vectors import is_finite, to_padded_matrix, deduplicate_vectors
from meterloom.llm.workers import prepare_workers
from meterloom.session import materialize

_PAIRS_PER_BATCH = 2**19
_QUERIES_PER_BATCH = 256
_COMPACTION_THRESHOLD = 1 / 16
_EPSILON = 1e-9


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` to integers as ``floor(scale * x)``, returning only ``vec_id`` and ``vector``.

    Drops rows with a null id, a null vector, a null or non-finite element, or a norm so large (2**31 after
    scaling) that a score could overflow 64 bits. Rows are deduplicated by id.
    """
    vectors = deduplicate_vectors(embeddings).filter(is_finite("vector"))
    squared_norm = (
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x) * scale**2
    )
    scaled = F.transform("vector", lambda x: F.floor(x * scale))
    return vectors.filter(squared_norm < 2.0**62).select(
        "vec_id", scaled.alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    block_dimensions: int = 16,
    tile_components: int = 2**22,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. Ties go to the smaller ``vec_id``, and shorter
    vectors are zero-padded. If either input is empty, so is the result. ``tile_components`` is the approximate
    maximum number of values per side in a task's memory; it does not affect the result.
    """
    if min(k, block_dimensions, tile_components) < 1:
        raise InvalidOption(
            "k, the dimensions of a block and the size of a tile must be at least 1"
        )
    prepare_workers(queries.sparkSession)
    queries, candidates = (
        materialize(df.select("vec_id", "vector")) for df in (queries, candidates)
    )
    (n_queries, query_dims), (n_candidates, candidate_dims) = (
        df.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()
        for df in (queries, candidates)
    )
    n_blocks = max(1, ceil(max(query_dims, candidate_dims) / block_dimensions))
    tile_rows = max(1, tile_components // (n_blocks * block_dimensions))
    cores = queries.sparkSession.sparkContext.defaultParallelism
    query_tiles, candidate_tiles = compute_tile_counts(
        n_queries, n_candidates, tile_rows, cores
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        tile = _Tile.of(candidate_table.sort_by("vec_id"), n_blocks, block_dimensions)
        chunks = (
            query_table.slice(start, _QUERIES_PER_BATCH)
            for start in range(0, max(1, len(query_table)), _QUERIES_PER_BATCH)
        )
        query_batches = (
            _Tile.of(chunk, n_blocks, block_dimensions) for chunk in chunks
        )
        return pa.concat_tables(
            _local_top_k(batch, tile, k, exclude_own_id) for batch in query_batches
        )

    def group_by_task(
        df: DataFrame, query_tile: Column, candidate_tile: Column
    ) -> GroupedData:
        tiled = df.select(
            "*", query_tile.alias("query_tile"), candidate_tile.alias("candidate_tile")
        )
        task = F.col("query_tile") * candidate_tiles + F.col("candidate_tile")
        task_rows = tiled.select("vec_id", "vector", task.alias("task"))
        # Tile pairs are compute-heavy relative to their input size, so each pair gets its own partition.
        return task_rows.repartitionById(query_tiles * candidate_tiles, "task").groupBy(
            "task"
        )

    grouped_queries = group_by_task(
        queries, _hash_to_tile(query_tiles), _explode_tiles(candidate_tiles)
    )
    grouped_candidates = group_by_task(
        candidates, _explode_tiles(query_tiles), _hash_to_tile(candidate_tiles)
    )
    local_results = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def compute_tile_counts(
    n_queries: int, n_candidates: int, tile_rows: int, cores: int
) -> tuple[int, int]:
    """Return each side's tile count: start with the fewest that fit, then split the larger tiles to use all cores."""
    query_tiles, candidate_tiles = (
        max(1, ceil(n_rows / tile_rows)) for n_rows in (n_queries, n_candidates)
    )
    while query_tiles * candidate_tiles < min(
        cores, n_queries * n_candidates / _PAIRS_PER_BATCH
    ):
        if n_queries / query_tiles > n_candidates / candidate_tiles:
            query_tiles += 1
        else:
            candidate_tiles += 1
    return query_tiles, candidate_tiles


def _hash_to_tile(n_tiles: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_tiles)).cast("int")


def _explode_tiles(n_tiles: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))


@dataclass(frozen=True)
class _Tile:
    """Vectors in columnar layout, ``columns[block, dimension, vector]``, with residual norms from each block on."""

    ids: np.ndarray
    columns: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, n_blocks: int, block_dimensions: int) -> "_Tile":
        matrix = to_padded_matrix(table["vector"], n_blocks * block_dimensions)
        columns = np.ascontiguousarray(matrix.T, float).reshape(
            n_blocks, block_dimensions, len(table)
        )
        squared_norms = np.pad(np.square(columns).sum(axis=1), ((0, 1), (0, 0)))
        return cls(
            table["vec_id"].to_numpy(),
            columns,
            np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1]),
        )

    def stripe(self, start: int, end: int) -> "_Tile":
        return _Tile(
            self.ids[start:end],
            self.columns[..., start:end],
            self.remaining[:, start:end],
        )


def _local_top_k(
    queries: _Tile, candidates: _Tile, k: int, exclude_own_id: bool
) -> pa.Table:
    """Find each query's top k in a tile, scanning in id order. Stripes double in width to raise thresholds early."""
    thresholds = np.full(len(queries.ids), np.iinfo(np.int64).min)
    best = np.zeros((3, 0), np.int64)
    start = 0
    while start < len(candidates.ids) and len(thresholds):
        end = start + min(start + k + 1, _PAIRS_PER_BATCH // len(thresholds))
        query_idx, candidate_idx, scores = _prune_and_score(
            queries, candidates.stripe(start, end), thresholds
        )
        matches = np.array([query_idx, candidates.ids[start + candidate_idx], scores])
        is_self_match = exclude_own_id & (queries.ids[query_idx] == matches[1])
        best = np.hstack(
            [best, matches[:, (scores > thresholds[query_idx]) & ~is_self_match]]
        )
        best = best[:, np.lexsort([best[1], -best[2], best[0]])]
        ranks = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        thresholds[best[0, ranks == k - 1]] = best[2, ranks == k - 1]
        best, start = best[:, ranks < k], end
    return pa.table(
        {"query_id": queries.ids[best[0]], "vec_id": best[1], "score": best[2]}
    )


def _prune_and_score(
    queries: _Tile, stripe: _Tile, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prune pairs whose upper bound cannot beat the query's threshold, and return the rest with exact scores."""
    score_bound = queries.remaining[0].max() * stripe.remaining[0].max()
    # Doubles multiply fastest, and are exact on integers below 2**53.
    dtype = np.float64 if score_bound < 2**52 else np.int64
    min_scores = thresholds + (1 - _EPSILON * score_bound)
    blocks = zip(
        queries.columns.astype(dtype, copy=False),
        stripe.columns.astype(dtype, copy=False),
        queries.remaining[1:],
        stripe.remaining[1:],
    )
    scores = np.zeros((len(queries.ids), len(stripe.ids)), dtype)
    for query_block, candidate_block, query_residual, candidate_residual in blocks:
        scores += query_block.T @ candidate_block
        is_active = (
            scores + np.outer(query_residual, candidate_residual) >= min_scores[:, None]
        )
        if np.count_nonzero(is_active) < _COMPACTION_THRESHOLD * is_active.size:
            break
    query_idx, candidate_idx = np.nonzero(is_active)
    scores = scores[query_idx, candidate_idx]
    for query_block, candidate_block, query_residual, candidate_residual in blocks:
        scores += np.einsum(
            "dp,dp->p", query_block[:, query_idx], candidate_block[:, candidate_idx]
        )
        is_active = (
            scores + query_residual[query_idx] * candidate_residual[candidate_idx]
            >= min_scores[query_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        scores = scores[is_active]
    return query_idx, candidate_idx, scores.astype(np.int64)
