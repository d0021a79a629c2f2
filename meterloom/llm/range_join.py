"""Find near-duplicate embeddings with an exact metric range join over pivot cells (Das Sarma et al., VLDB 2014).

For unit vectors, a cosine similarity of at least ``t`` means a distance of at most ``sqrt(2 - 2t)``. Each
vector is assigned to the cell of its nearest pivot (its home cell), and probes another cell only if the
triangle inequality cannot rule out a match there.

Cells are joined individually but shuffled in blocks sized to fit in a task, so a vector is sent once per
block rather than once per cell, and a large cell spans several blocks. For any two blocks, only one probes
the other, so each pair is compared once. A heavily probed block is replicated to tasks that split its probes.

Pruning effectiveness depends on the data. With unclustered, high-dimensional vectors, nearly all lie near
a cell boundary, and the cost approaches that of a cross join of the blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.errors import InvalidOption
from meterloom.llm.cells import DISTANCE_TOLERANCE, ROWS_PER_BATCH, Cells
from meterloom.llm.links import (
    SUMMARY_SCHEMA,
    Nodes,
    merge_summaries,
    summarize_edges,
    with_components,
)
from meterloom.llm.scratch import Scratch
from meterloom.llm.vectors import (
    cosine_similarities,
    is_finite,
    to_padded_matrix,
    l2_normalize,
)
from meterloom.llm.workers import (
    slice_batches,
    lengths_to_offsets,
    prepare_workers,
    group_sorted_batches,
)
from meterloom.operators.joins import salted_join, size_aware_join
from meterloom.operators.ordered import first_per_key
from meterloom.operators.skew import detect_skew
from meterloom.session import materialize

# Approximate limit on the probe rows per task, in full blocks. This bounds the cost of retrying a failed task.
_BLOCKS_PER_TASK = 4


class _BlockRouting(NamedTuple):
    """Node-to-block assignments, the number of tasks per block, and the total number of shuffled rows."""

    arrivals: DataFrame
    tasks: np.ndarray
    shuffled_rows: int


class _Vectors(NamedTuple):
    """A batch of nodes with their home cells, original vectors and L2-normalized float32 vectors."""

    nodes: Nodes
    homes: np.ndarray
    stored: np.ndarray
    rough: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, dimensions: int) -> "_Vectors":
        matrix = to_padded_matrix(batch["vector"], dimensions)
        # Copy the columns, since a view would keep the whole batch in memory.
        ids, copies, home_cells = (
            batch[name].to_numpy().copy() for name in ("node", "copies", "home")
        )
        return cls(
            Nodes(ids, copies),
            home_cells,
            matrix,
            l2_normalize(matrix).astype(np.float32),
        )


@dataclass(frozen=True)
class RangeJoin:
    """Links embeddings by double-precision cosine similarity. Only ``threshold`` affects the result.

    Attributes:
        threshold: the minimum cosine similarity for a link.
        cell_rows: the target number of vectors per pivot.
        max_pivots: the maximum number of pivots to broadcast. Past this limit, cells get larger.
        block_components: the approximate maximum number of values (vectors times dimensions) in a task's memory.
    """

    threshold: float = 0.9
    cell_rows: int = 2_048
    max_pivots: int = 4_096
    block_components: int = 2**24

    def __post_init__(self) -> None:
        if (
            not -1 <= self.threshold <= 1
            or min(self.cell_rows, self.max_pivots, self.block_components) < 1
        ):
            raise InvalidOption(
                "the threshold must be a cosine, and every size at least 1"
            )

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Compute connected components: one row per ``vec_id``, with ``n_links``, ``component_id`` and ``kept``.

        ``n_links`` counts the other directly linked vectors. ``component_id`` is the smallest id in the component,
        and only that row is marked ``kept``. The threshold is inclusive. Vectors that are null, empty or zero, or
        contain a null or non-finite element, are never linked; shorter vectors are zero-padded. Identical vectors
        are deduplicated by a 128-bit hash before comparison. For duplicate ids, the vector with the largest hash
        is used. Rows with a null id are dropped, columns other than ``vec_id`` and ``embedding`` are ignored,
        and empty input produces an empty result.
        """
        prepare_workers(embeddings.sparkSession)
        with Scratch(embeddings.sparkSession, "range-join") as scratch:
            vectors = _with_digests(embeddings)
            id_digests = scratch.table(
                vectors.groupBy("vec_id").agg(F.max("digest").alias("digest"))
            )
            copy_counts = id_digests.filter(F.col("digest").isNotNull()).groupBy(
                "digest"
            )
            copy_counts = copy_counts.agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
            distinct_vectors = first_per_key(vectors, ["digest"], F.col("vec_id")).drop(
                "vec_id"
            )
            nodes = scratch.table(distinct_vectors.join(copy_counts, "digest"))
            nodes = with_components(
                nodes.drop("vector"), scratch.table(self._links(nodes.drop("digest")))
            )
            component = F.coalesce("component", "vec_id")
            return materialize(
                salted_join(
                    id_digests, nodes, detect_skew(id_digests, ["digest"]), "left"
                ).select(
                    "vec_id",
                    F.zeroifnull(F.col("links") + F.col("copies") - 1).alias("n_links"),
                    component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept"),
                )
            )

    def dealt(self, nodes: DataFrame, cells_bc: Broadcast) -> DataFrame:
        """Partition rows by ``task``, with build rows first (sorted by ``held_in`` cell), then probe-only rows.

        Each row probes in exactly one of its block's tasks, flagged by ``asks``. A build row is compared only with
        preceding rows, so all of a block's tasks must use the same order: ascending ``node`` within each cell.
        """
        spark, cells = nodes.sparkSession, cells_bc.value
        min_blocks = ceil(cells.sizes.sum() / self._most_rows(cells))
        cores = min(spark.sparkContext.defaultParallelism, len(cells.pivots))
        # To use all cores, clustered data is best with a block per cluster, unclustered with a few replicated blocks.
        block_counts = sorted(
            {max(min_blocks, n_blocks) for n_blocks in (cores, isqrt(2 * cores))}
        )
        assignments, task_counts, _ = min(
            (
                self._routes(nodes, cells_bc, n_blocks, cores)
                for n_blocks in block_counts
            ),
            key=lambda routing: routing.shuffled_rows,
        )
        blocks = pa.table(
            {
                "block": np.arange(len(task_counts)),
                "first_task": lengths_to_offsets(task_counts)[:-1],
                "tasks": task_counts,
            }
        )
        with_task_ranges = size_aware_join(
            assignments, spark.createDataFrame(blocks), ["block"]
        )
        first_task = F.col("first_task")
        is_build_side = F.col("block") == F.col("own")
        probe_task = first_task + F.pmod(F.xxhash64("node", "block"), F.col("tasks"))
        target_tasks = F.when(
            is_build_side, F.sequence(first_task, first_task + F.col("tasks") - 1)
        ).otherwise(F.array(probe_task))
        task_rows = with_task_ranges.withColumn("task", F.explode(target_tasks)).select(
            F.col("task").cast("int"),
            F.when(is_build_side, F.col("home")).otherwise(-1).alias("held_in"),
            (F.col("task") == probe_task).alias("asks"),
            *("node", "copies", "home", "vector"),
        )
        # Tasks are compute-heavy relative to their input size, so Spark must not coalesce partitions by size.
        return task_rows.repartitionById(
            int(task_counts.sum()), "task"
        ).sortWithinPartitions("task", F.desc("held_in"), "node")

    def _links(self, nodes: DataFrame) -> DataFrame:
        spark = nodes.sparkSession
        n_rows, dimensions = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
        if not n_rows:
            return spark.createDataFrame([], SUMMARY_SCHEMA)
        n_pivots = min(self.max_pivots, ceil(n_rows / self.cell_rows))
        cells_bc = spark.sparkContext.broadcast(Cells.of(nodes, n_pivots, dimensions))

        def join_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for task_batches in group_sorted_batches(batches, "task"):
                yield from merge_summaries(
                    self._join_cells(task_batches, cells_bc.value)
                ).to_batches()

        return self.dealt(nodes, cells_bc).mapInArrow(join_tasks, SUMMARY_SCHEMA)

    def _routes(
        self, nodes: DataFrame, cells_bc: Broadcast, n_blocks: int, cores: int
    ) -> _BlockRouting:
        """Route nodes to ``n_blocks`` blocks and allocate tasks by row count. Collects at most one count per task."""
        block_rows = ceil(cells_bc.value.sizes.sum() / n_blocks)
        assignments = self._arrivals(nodes, cells_bc, block_rows)
        row_counts = np.zeros(n_blocks, np.int64)
        for block, count in assignments.groupBy("block").count().collect():
            row_counts[block] = count
        rows_per_task = min(
            row_counts.sum() / cores, _BLOCKS_PER_TASK * self._most_rows(cells_bc.value)
        )
        task_counts = np.maximum(np.rint(row_counts / rows_per_task), 1).astype(
            np.int64
        )
        return _BlockRouting(
            assignments,
            task_counts,
            row_counts.sum() + (task_counts - 1).sum() * block_rows,
        )

    def _arrivals(
        self, nodes: DataFrame, cells_bc: Broadcast, block_rows: int
    ) -> DataFrame:
        """Return one row for each node's ``own`` block, and one for every other ``block`` it probes."""

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells: Cells = cells_bc.value
            for batch in slice_batches(batches, ROWS_PER_BATCH):
                unit_vectors = l2_normalize(
                    to_padded_matrix(batch["vector"], cells.dimensions)
                )
                home_cells = cells.home_of(unit_vectors)
                own_blocks = cells.own_blocks(
                    home_cells, batch["spread"].to_numpy(), block_rows
                )
                spans = cells.block_spans(
                    cells.within_reach(unit_vectors, home_cells, self._reach),
                    block_rows,
                )
                passthrough = {
                    name: batch[name] for name in ("node", "copies", "vector")
                }
                yield pa.record_batch(
                    passthrough
                    | {"home": home_cells, "own": own_blocks, "spans": spans}
                )

        routed = nodes.withColumn("spread", F.xxhash64("node")).mapInArrow(
            route,
            f"node long, copies long, vector {dict(nodes.dtypes)['vector']}, "
            "home long, own long, spans array<struct<first: long, last: long>>",
        )
        routed = routed.select("*", F.inline("spans")).withColumn(
            "block", F.explode(F.sequence("first", "last"))
        )
        # Alternate which block of a pair is the build side to balance probe rows across blocks.
        block, own_block = F.col("block"), F.col("own")
        routed = routed.filter(
            (block == own_block)
            | ((block > own_block) == ((block + own_block) % 2 == 0))
        )
        return routed.drop("spans", "first", "last")

    def _join_cells(
        self, batches: Iterator[pa.RecordBatch], cells: Cells
    ) -> Iterator[pa.Table]:
        """Compare each probe row with the preceding build rows in the cells within its search radius."""
        build_batches: list[_Vectors] = []
        for batch in (
            chunk
            for group in group_sorted_batches(batches, "held_in")
            for chunk in slice_batches(group, ROWS_PER_BATCH)
        ):
            if is_build_side := batch["held_in"][0].as_py() >= 0:
                build_batches.append(_Vectors.of(batch, cells.dimensions))
            probe = _Vectors.of(batch.filter(batch["asks"]), cells.dimensions)
            build_cells = [build.homes[0] for build in build_batches]
            in_range = cells.within_reach(
                l2_normalize(probe.stored), probe.homes, self._reach, build_cells
            )
            for batch_idx in np.flatnonzero(in_range.any(axis=0)):
                build = build_batches[batch_idx]
                left, right = self._linked(
                    probe, np.flatnonzero(in_range[:, batch_idx]), build
                )
                if is_build_side and build is build_batches[-1]:
                    is_canonical_pair = probe.nodes.ids[left] > build.nodes.ids[right]
                    left = left[is_canonical_pair]
                    right = right[is_canonical_pair]
                if len(left):
                    yield summarize_edges(probe.nodes, build.nodes, left, right)

    def _linked(
        self, probe: _Vectors, probe_idx: np.ndarray, build: _Vectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and build indices of pairs that meet the threshold, for the rows in ``probe_idx``."""
        # Single precision is only a prefilter; the remaining rows and columns are verified in double precision.
        is_candidate = (
            probe.rough[probe_idx] @ build.rough.T
            >= self.threshold - DISTANCE_TOLERANCE * build.rough.shape[1]
        )
        left = probe_idx[is_candidate.any(axis=1)]
        right = np.flatnonzero(is_candidate.any(axis=0))
        if not len(left):
            return left, right
        left_matches, right_matches = np.nonzero(
            cosine_similarities(probe.stored[left], build.stored[right])
            >= self.threshold
        )
        return left[left_matches], right[right_matches]

    def _most_rows(self, cells: Cells) -> int:
        return max(1, self.block_components // cells.dimensions)

    @property
    def _reach(self) -> float:
        return sqrt(2 - 2 * self.threshold)


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` (float input is not widened) and a ``digest`` for finite, non-zero vectors."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = (
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector")
    )
    vectors = embeddings.select(F.col("vec_id").cast("long"), vector).filter(
        F.col("vec_id").isNotNull()
    )
    is_valid = is_finite("vector") & F.exists("vector", lambda x: x != 0)
    digest = F.struct(
        *(F.xxhash64(F.lit(half), "vector").alias(half) for half in ("high", "low"))
    )
    return vectors.withColumn("digest", F.when(is_valid, digest))
