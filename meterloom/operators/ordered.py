"""Skew-tolerant window operations: first row per key, running totals and lagged values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.operators.skew import SkewProfile, compute_fan_out
from meterloom.session import materialize


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: Column) -> DataFrame:
    """Return the first row per key by ``order_by``. Each task shuffles only its first row per key, avoiding skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")


def partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows evenly by ``order_by`` and add the partition id, which follows that order, as ``block``."""
    return df.repartitionByRange(compute_fan_out(df), *order_by).withColumn(
        "block", F.spark_partition_id()
    )


@dataclass(frozen=True)
class OrderedScan:
    """Adds running totals and lagged values to the rows of each group, in ascending order.

    Attributes:
        order: the columns to sort by, nulls first. They must leave no ties within a group.
        totals: maps each output column to the expression to sum up to and including the current row.
        previous: maps each output column to the expression to lag by one row; null in the first row.
    """

    order: Sequence[str]
    totals: Mapping[str, Column]
    previous: Mapping[str, Column] = field(default_factory=dict)

    def over(self, df: DataFrame, skew_profile: SkewProfile) -> DataFrame:
        """Scan hot keys block by block and all other keys with a single window."""
        return skew_profile.route(
            df,
            light=lambda non_skewed_df: self.whole(non_skewed_df, skew_profile.keys),
            heavy=lambda skewed_df: self.by_block(skewed_df, skew_profile.keys),
        )

    def whole(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Scan each group in a single task."""
        ordered_window = Window.partitionBy(*keys).orderBy(*self.order)
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {
                name: F.sum(value).over(running_window)
                for name, value in self.totals.items()
            }
            | {
                name: F.lag(value).over(ordered_window)
                for name, value in self.previous.items()
            }
        )

    def by_block(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Scan each group across multiple tasks, seeding each block with a row that aggregates the preceding blocks."""
        # Range boundaries can change between evaluations, so materialize the blocks before using them twice.
        blocks = materialize(partition_by_range(df, [*keys, *self.order]))
        blocks = blocks.withColumns(
            {**self.totals, **self.previous, "is_row": F.lit(True)}
        )
        block_summaries = blocks.groupBy(*keys, "block").agg(
            *(F.sum(name).alias(name) for name in self.totals),
            *(
                F.max_by(name, F.struct(*self.order)).alias(name)
                for name in self.previous
            ),
        )
        block_window = Window.partitionBy(*keys).orderBy("block")
        preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
        seed_rows = block_summaries.withColumns(
            {name: F.sum(name).over(preceding_window) for name in self.totals}
            | {name: F.lag(name).over(block_window) for name in self.previous}
            | {"is_row": F.lit(False)}
        )
        block_scan = OrderedScan(
            ["is_row", *self.order],
            {name: F.col(name) for name in self.totals},
            {name: F.col(name) for name in self.previous},
        )
        # Give each block its own partition: a single group compresses so well that Spark would coalesce its blocks.
        seeded_blocks = blocks.unionByName(
            seed_rows, allowMissingColumns=True
        ).repartitionById(compute_fan_out(df), "block")
        return (
            block_scan.whole(seeded_blocks, ["block", *keys])
            .filter("is_row")
            .drop("block", "is_row")
        )
