"""Voronoi partitioning of the unit sphere: assign vectors to cells and find candidate cells for neighbour search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.sampling import bounded_sample
from meterloom.llm.vectors import to_padded_matrix, l2_normalize
from meterloom.llm.workers import slice_batches, lengths_to_offsets

ROWS_PER_BATCH = 512

# Added to distance bounds so that floating-point error cannot prune a true neighbour.
DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Cells:
    """Voronoi cells, each described by its pivot, radius and vector count."""

    pivots: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, nodes: DataFrame, n_pivots: int, dimensions: int) -> "Cells":
        """Sample pivots from ``nodes`` and compute each cell's radius and size over all rows.

        Each row must have a unique ``node`` and a ``vector``.
        """
        sampled_vectors = bounded_sample(nodes, n_pivots, "node").toArrow()["vector"]
        pivots = _order_by_nearest_neighbour(
            l2_normalize(to_padded_matrix(sampled_vectors, dimensions))
        )
        pivots_bc = nodes.sparkSession.sparkContext.broadcast(pivots)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, ROWS_PER_BATCH):
                cell_ids, distances = _find_nearest_pivots(
                    l2_normalize(to_padded_matrix(batch["vector"], dimensions)),
                    pivots_bc.value,
                )
                yield pa.record_batch({"cell": cell_ids, "distance": distances})

        by_cell = (
            nodes.select("vector")
            .mapInArrow(assign_cells, "cell long, distance double")
            .groupBy("cell")
        )
        radii = np.zeros(len(pivots))
        sizes = np.ones(len(pivots), np.int64)
        for cell_id, radius, size in by_cell.agg(
            F.max("distance"), F.count("*")
        ).collect():
            radii[cell_id], sizes[cell_id] = radius, size
        return cls(pivots, radii, sizes)

    @property
    def dimensions(self) -> int:
        """The maximum dimensionality of the input vectors."""
        return self.pivots.shape[1]

    def home_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each unit vector's nearest pivot."""
        return _find_nearest_pivots(unit_vectors, self.pivots)[0]

    def within_reach(
        self,
        unit_vectors: np.ndarray,
        cell_ids: np.ndarray,
        reach: float,
        target_cells: list[int] | slice = slice(None),
    ) -> np.ndarray:
        """Return a vector-by-cell mask of the cells that may contain a neighbour within distance ``reach``."""
        dist_to_pivots = _pairwise_distances(unit_vectors, self.pivots[target_cells])
        sq_dist_to_own_pivot = 2 - 2 * (unit_vectors * self.pivots[cell_ids]).sum(
            axis=1, keepdims=True
        )
        inter_pivot_dist = _pairwise_distances(
            self.pivots[cell_ids], self.pivots[target_cells]
        )
        # A neighbour lies within its cell's radius and across the hyperplane that bisects the two pivots.
        near_ball = (
            dist_to_pivots <= self.radii[target_cells] + reach + DISTANCE_TOLERANCE
        )
        near_hyperplane = (
            dist_to_pivots**2 - sq_dist_to_own_pivot
            <= 2 * reach * inter_pivot_dist + DISTANCE_TOLERANCE
        )
        return near_ball & near_hyperplane

    def own_blocks(
        self, cell_ids: np.ndarray, hashes: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Return each vector's block id.

        Cells are concatenated and split into fixed-size blocks. ``hashes`` distributes vectors within each cell.
        """
        return (
            lengths_to_offsets(self.sizes)[cell_ids] + hashes % self.sizes[cell_ids]
        ) // block_size

    def block_spans(self, candidate_mask: np.ndarray, block_size: int) -> pa.Array:
        """Return the blocks of each vector's candidate cells as disjoint, inclusive ``first`` to ``last`` ranges."""
        cell_offsets, (vector_ids, cell_ids) = lengths_to_offsets(
            self.sizes
        ), np.nonzero(candidate_mask)
        first = cell_offsets[cell_ids] // block_size
        last = (cell_offsets[cell_ids + 1] - 1) // block_size
        first[1:] += (vector_ids[1:] == vector_ids[:-1]) & (first[1:] == last[:-1])
        is_nonempty = first <= last
        spans = pa.StructArray.from_arrays(
            [first[is_nonempty], last[is_nonempty]], ["first", "last"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(vector_ids[is_nonempty], minlength=len(candidate_mask))
            ),
            spans,
        )


def _order_by_nearest_neighbour(pivots: np.ndarray) -> np.ndarray:
    """Order pivots by greedy nearest-neighbour traversal, so that adjacent cells tend to share a block."""
    order, unvisited = [0], np.ones(len(pivots), bool)
    while len(order) < len(pivots):
        unvisited[order[-1]] = False
        order.append(np.where(unvisited, pivots @ pivots[order[-1]], -np.inf).argmax())
    return pivots[order]


def _find_nearest_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest pivot index and distance. Ties within rounding error go to the lowest index."""
    distances = _pairwise_distances(unit_vectors, pivots)
    min_dist = distances.min(axis=1)
    return (distances**2 <= min_dist[:, None] ** 2 + DISTANCE_TOLERANCE / 10).argmax(
        axis=1
    ), np.sqrt(min_dist**2 + DISTANCE_TOLERANCE)


def _pairwise_distances(
    unit_vectors: np.ndarray, other_vectors: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * unit_vectors @ other_vectors.T, 0))
