"""Node degrees and connected components for similarity joins, without materializing the full edge list.

A join first collapses equivalent rows into one node. Each task then compares two bounded sets of nodes and
emits one row per matched node, with its local degree and the minimum node id in its local component.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.operators.components import find_connected_components

SUMMARY_SCHEMA = "node long, links long, parent long"

_ROWS_PER_MERGE = 2**18


class Nodes(NamedTuple):
    """Node ids and the number of rows each node represents."""

    ids: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "Nodes":
        """Build from the ``node`` and ``copies`` columns."""
        return cls(rows["node"].to_numpy(), rows["copies"].to_numpy())


def summarize_edges(
    left: Nodes, right: Nodes, left_idx: np.ndarray, right_idx: np.ndarray
) -> pa.Table:
    """Summarize edges as ``SUMMARY_SCHEMA`` rows. Each edge is given once, as indices into ``left`` and ``right``."""
    ids, indices = np.unique(np.concatenate([left.ids, right.ids]), return_inverse=True)
    src = indices[left_idx]
    dst = indices[len(left.ids) + right_idx]
    degrees = np.bincount(src, right.copies[right_idx], len(ids)) + np.bincount(
        dst, left.copies[left_idx], len(ids)
    )
    return _build_summary(ids, degrees, src, dst)


def merge_summaries(summaries: Iterable[pa.Table]) -> pa.Table:
    """Merge summaries of disjoint edge sets incrementally, so memory use scales only with the number of nodes."""
    pending = [
        pa.table(dict.fromkeys(["node", "links", "parent"], np.zeros(0, np.int64)))
    ]
    new_rows = 0
    for summary in summaries:
        pending.append(summary)
        # Account for the fixed memory overhead of each table.
        new_rows += max(len(summary), 64)
        if new_rows > max(_ROWS_PER_MERGE, len(pending[0])):
            pending = [_merge_summary_batch(pending)]
            new_rows = 0
    return _merge_summary_batch(pending)


def with_components(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``links`` (number of matching rows in other nodes) and ``component`` (minimum connected node id)."""
    degrees = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    roots = find_connected_components(
        summaries.filter(F.col("parent") < F.col("node")).select("node", "parent")
    )
    return (
        nodes.join(degrees, "node", "left")
        .join(roots, "node", "left")
        .select(
            *nodes.columns,
            F.zeroifnull("links").alias("links"),
            F.coalesce("parent", "node").alias("component")
        )
    )


def _merge_summary_batch(summaries: list[pa.Table]) -> pa.Table:
    nodes, degrees, parents = (
        column.to_numpy() for column in pa.concat_tables(summaries).columns
    )
    ids, indices = np.unique(nodes, return_inverse=True)
    return _build_summary(
        ids,
        np.bincount(indices, degrees, len(ids)),
        indices,
        np.searchsorted(ids, parents),
    )


def _build_summary(
    ids: np.ndarray, degrees: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.Table:
    """Build summary rows using union-find. ``src`` and ``dst`` are edge endpoints, indexing the sorted ``ids``."""
    parents = np.arange(len(ids))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    has_edges = degrees > 0
    return pa.table(
        {
            "node": ids[has_edges],
            "links": degrees[has_edges].astype(np.int64),
            "parent": ids[parents[has_edges]],
        }
    )
