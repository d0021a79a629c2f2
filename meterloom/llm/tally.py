"""Count 64-bit keys across the corpus and return the totals to the blocks that contain them.

A corpus has about as many n-grams as words, so shuffling one row per n-gram would move many times its
size. Instead, each block pre-aggregates its keys and emits one row of compressed partial counts per key range.
Each range's reducer sums these rows and returns only the totals for each, in the row's original key order.

A sender never writes to more than ``fan_out`` ranges, or rows would shrink to single keys. If that leaves
a range too large for one task, intermediate combiners merge its rows and repartition them into narrower ranges.
A key present in every block is thus partially aggregated, and no task holds more than about ``KEYS_PER_TASK`` keys.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from meterloom.llm.words import WordBlock
from meterloom.llm.workers import compress, decompress, lengths_to_offsets
from meterloom.settings import Setting

KEYS_PER_TASK = Setting("spark.meterloom.tally.taskKeys", 1_500_000)
FAN_OUT = Setting("spark.meterloom.tally.fanOut", 1_024)

_PARTIAL_COUNTS_SCHEMA = "block long, key_range long, keys binary, counts binary"
_TOTALS_SCHEMA = "block long, key_range long, totals binary, n_counted long"

# Returns a block's distinct keys in ascending order, and a matrix with a row per kind of count and a column per key.
KeyCounter = Callable[[WordBlock], tuple[np.ndarray, np.ndarray]]


def aggregate_counts(
    blocks: DataFrame, count_keys: KeyCounter, max_keys: int
) -> DataFrame:
    """Sum key counts across blocks from ``write_word_blocks`` that contain at most ``max_keys`` keys in total.

    Use ``read_totals`` to decode the result rows for one ``block`` into the totals of that block's keys.
    The ``n_counted`` column sums to the number of distinct keys whose first total is non-zero.
    """
    spark = blocks.sparkSession
    n_tasks = max(1, ceil(max_keys / KEYS_PER_TASK.of(spark)))
    fan_out = max(2, FAN_OUT.of(spark))
    n_ranges = min(n_tasks, fan_out)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                yield from _partition_counts(
                    block_id, *count_keys(WordBlock.read(batch.slice(row, 1))), n_ranges
                ).to_batches()

    return _reduce_partial_counts(
        blocks.mapInArrow(emit_partial_counts, _PARTIAL_COUNTS_SCHEMA),
        n_ranges,
        n_tasks,
        fan_out,
    )


def cogroup_with_totals(blocks: DataFrame, totals: DataFrame) -> PandasCogroupedOps:
    """Cogroup each block with its totals from one or more aggregations, using about one task per block."""
    n_tasks = max(1, blocks.count())
    blocks, totals = (
        df.repartition(n_tasks, "block").groupBy("block") for df in (blocks, totals)
    )
    return blocks.cogroup(totals)


def read_totals(block_totals: pa.Table, kinds: int) -> np.ndarray:
    """Decode the totals of one block's keys into the same shape as its input counts."""
    chunks = [
        decompress(totals).reshape(kinds, -1)
        for totals in block_totals.sort_by("key_range")["totals"].to_pylist()
    ]
    return np.concatenate([np.zeros((kinds, 0), np.uint64), *chunks], axis=1).astype(
        np.int64
    )


def _reduce_partial_counts(
    partial_counts: DataFrame, n_ranges: int, n_tasks: int, fan_out: int
) -> DataFrame:
    def reduce_range(partials: pa.Table) -> pa.Table:
        merged = _Merged.of(partials)
        return merged.answers(merged.counts, np.count_nonzero(merged.counts[0]))

    if n_ranges >= n_tasks:
        return _group_by_partition_id(
            partial_counts, "key_range", n_ranges
        ).applyInArrow(reduce_range, _TOTALS_SCHEMA)

    combiners_per_range = ceil(n_tasks / n_ranges)
    n_subranges = n_ranges * min(combiners_per_range, fan_out)

    def combine_and_partition(partials: pa.Table) -> pa.Table:
        merged = _Merged.of(partials)
        return _partition_counts(
            partials["relay"][0].as_py(), merged.keys, merged.counts, n_subranges
        )

    def distribute_totals(partials: pa.Table, totals: pa.Table) -> pa.Table:
        merged = _Merged.of(partials)
        return merged.answers(
            read_totals(totals, len(merged.counts)), pc.sum(totals["n_counted"]).as_py()
        )

    combiner_id = F.col("key_range") * combiners_per_range + F.pmod(
        F.xxhash64("block"), F.lit(combiners_per_range)
    )
    by_combiner = _group_by_partition_id(
        partial_counts.withColumn("relay", combiner_id),
        "relay",
        n_ranges * combiners_per_range,
    )
    subrange_totals = _reduce_partial_counts(
        by_combiner.applyInArrow(combine_and_partition, _PARTIAL_COUNTS_SCHEMA),
        n_subranges,
        n_tasks,
        fan_out,
    )
    return by_combiner.cogroup(
        _group_by_partition_id(subrange_totals, "block", n_ranges * combiners_per_range)
    ).applyInArrow(distribute_totals, _TOTALS_SCHEMA)


def _group_by_partition_id(
    df: DataFrame, id_col: str, n_partitions: int
) -> GroupedData:
    """Group by a zero-based partition id, so the task count depends on the data, not the shuffle partitions setting."""
    return (
        df.withColumn("task", F.col(id_col).cast("int"))
        .repartitionById(n_partitions, "task")
        .groupBy("task")
    )


def _partition_counts(
    sender_id: int, keys: np.ndarray, counts: np.ndarray, n_ranges: int
) -> pa.Table:
    shift = np.uint64(32)
    range_sizes = np.bincount(
        (((keys >> shift) * np.uint64(n_ranges)) >> shift).astype(np.int64)
    )
    nonempty_ranges = np.flatnonzero(range_sizes)
    spans = [
        slice(*span)
        for span in pairwise(lengths_to_offsets(range_sizes[nonempty_ranges]))
    ]
    return pa.table(
        {
            "block": np.full(len(spans), sender_id),
            "key_range": nonempty_ranges,
            "keys": pa.array(
                [compress(np.diff(keys[span], prepend=np.uint64(0))) for span in spans],
                pa.binary(),
            ),
            "counts": pa.array(
                [compress(counts[:, span]) for span in spans], pa.binary()
            ),
        }
    )


@dataclass(frozen=True)
class _Merged:
    """Partial counts summed by key, with the indices of each input row's keys in the merged result."""

    senders: pa.Table
    places: list[np.ndarray]
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, partials: pa.Table) -> "_Merged":
        key_arrays = [
            np.cumsum(decompress(deltas.as_py())) for deltas in partials["keys"]
        ]
        count_arrays = [
            decompress(counts.as_py()).reshape(-1, len(keys))
            for counts, keys in zip(partials["counts"], key_arrays)
        ]
        keys, inverse_indices = np.unique(
            np.concatenate(key_arrays), return_inverse=True
        )
        counts = np.array(
            [
                np.bincount(inverse_indices, np.concatenate(kind_counts))
                for kind_counts in zip(*count_arrays)
            ],
            np.int64,
        )
        end_offsets = np.cumsum([len(keys) for keys in key_arrays])
        return cls(
            partials.select(["block", "key_range"]),
            np.split(inverse_indices, end_offsets[:-1]),
            keys,
            counts,
        )

    def answers(self, totals: np.ndarray, n_counted: int) -> pa.Table:
        with_totals = self.senders.append_column(
            "totals", [[compress(totals[:, indices]) for indices in self.places]]
        )
        return with_totals.append_column(
            "n_counted", [[int(n_counted)] + [0] * (len(self.places) - 1)]
        )
