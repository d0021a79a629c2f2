"""Distributed computation of row offsets within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.operators.skew import compute_fan_out


def with_start_offset(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    width: Column,
) -> DataFrame:
    """Add each row's start offset within its group, computed as the exclusive prefix sum of ``width``.

    Rows are ordered by a hash of ``id_cols``, independent of partitioning. Hash ranges are summed in
    separate tasks, and only the per-range totals are combined. ``df`` is read twice.
    """
    id_hash = F.xxhash64(*id_cols)
    bucketed = df.withColumn(
        "hash_range", F.shiftright(id_hash, 64 - compute_fan_out(df).bit_length())
    )
    keys = [*group_cols, "hash_range"]
    preceding_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy("hash_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = bucketed.groupBy(*keys).agg(F.sum(width).alias("total"))
    range_offsets = totals.select(
        *keys, F.zeroifnull(F.sum("total").over(preceding_ranges)).alias("opening")
    )
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(id_hash, *id_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.col("opening") + F.zeroifnull(F.sum(width).over(preceding_rows))
    return bucketed.join(range_offsets, keys).select(
        *df.columns, offset.alias(output_col)
    )
