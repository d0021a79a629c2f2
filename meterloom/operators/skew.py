"""Detection of hot keys, whose groups are too large for a single task.

Sums and counts need no skew handling, since Spark partially aggregates them before the shuffle. List
aggregations, ordered scans and joins co-locate all rows of a key, so they detect hot keys first and use
a more parallel path for those keys only. Both paths return the same rows; detection only affects performance.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.settings import HEAVY_GROUP_ROWS, TASK_ROWS

# Keys are tracked by hash bucket, which bounds what the driver collects regardless of the number of hot keys.
# A non-skewed key that shares a bucket with a hot key also takes the skewed path, which is harmless.
_HASH_BUCKETS = 2**16

_SAMPLE_ROWS_PER_HOT_KEY = 25

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SkewProfile:
    """The key columns, the hash buckets that contain hot keys, and the estimated row count of all other keys."""

    keys: tuple[str, ...]
    heavy_slots: tuple[int, ...] = ()
    light_rows: int = 0

    def is_heavy(self) -> Column:
        """Return whether the row's key is in a hot bucket. The result is the same for all rows of a key."""
        hot_buckets = ", ".join(map(str, self.heavy_slots))
        return (
            F.expr(f"{_hash_bucket_sql(self.keys)} IN ({hot_buckets})")
            if hot_buckets
            else F.lit(False)
        )

    def route(self, df: DataFrame, light: Transform, heavy: Transform) -> DataFrame:
        """Apply ``heavy`` to the rows of any hot keys and ``light`` to the rest, and union the results."""
        if not self.heavy_slots:
            return light(df)
        return light(df.filter(~self.is_heavy())).unionByName(
            heavy(df.filter(self.is_heavy()))
        )

    def gather(self, non_skewed_df: DataFrame) -> DataFrame:
        """Repartition the non-skewed rows by key, scaling the partition count to their row count.

        By default, Spark sizes partitions by compressed shuffle size and never exceeds the session's partition count.
        """
        if self.light_rows <= TASK_ROWS.of(non_skewed_df.sparkSession):
            return non_skewed_df.repartition(*self.keys)
        return non_skewed_df.repartition(
            compute_task_count(non_skewed_df.sparkSession, self.light_rows), *self.keys
        )

    def in_levels(self, df: DataFrame, transform: Transform) -> DataFrame:
        """Apply a multi-level aggregation in which every level groups by these keys or a superset of them.

        A shuffle per level is wasteful when the first level barely reduces the row count. Non-skewed keys are
        therefore shuffled once up front, and only hot keys keep the per-level shuffles that distribute their rows.
        """
        return self.route(
            df,
            light=lambda non_skewed_df: transform(self.gather(non_skewed_df)),
            heavy=transform,
        )


def detect_skew(df: DataFrame, keys: Sequence[str]) -> SkewProfile:
    """Estimate the hot keys of ``df`` from a sample, using one scan and a minimal shuffle."""
    hot_key_threshold = HEAVY_GROUP_ROWS.of(df.sparkSession)
    sample_threshold = min(hot_key_threshold, _SAMPLE_ROWS_PER_HOT_KEY)
    sample = df.sample(fraction=sample_threshold / hot_key_threshold, seed=0)
    return _find_hot_keys(
        sample,
        keys,
        F.count("*"),
        at_least=sample_threshold,
        scale=hot_key_threshold / sample_threshold,
    )


def detect_skew_by_size(
    df: DataFrame, keys: Sequence[str], group_size: Column
) -> SkewProfile:
    """Detect hot keys when each row already carries the size of its group."""
    hot_bucket = F.when(
        group_size >= HEAVY_GROUP_ROWS.of(df.sparkSession),
        F.expr(_hash_bucket_sql(keys)),
    )
    return _build_skew_profile(keys, df.groupBy(hot_bucket).count())


def detect_skew_by_weight(
    df: DataFrame, keys: Sequence[str], weight: Column
) -> SkewProfile:
    """Detect hot keys when each row represents ``weight`` rows."""
    return _find_hot_keys(
        df, keys, F.sum(weight), at_least=HEAVY_GROUP_ROWS.of(df.sparkSession)
    )


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for at most ``TASK_ROWS`` rows per task, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / TASK_ROWS.of(spark) / cores))


def compute_fan_out(df: DataFrame) -> int:
    """Return the number of splits for hot keys: several per shuffle partition, so that hashing balances the load."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: Column, at_least: int, scale: float = 1
) -> SkewProfile:
    key_weights = df.groupBy(F.xxhash64(*keys).alias("hash")).agg(
        weight.alias("weight"), F.count("*").alias("rows")
    )
    hot_bucket = F.when(
        F.col("weight") >= at_least, F.pmod("hash", F.lit(_HASH_BUCKETS))
    )
    return _build_skew_profile(
        keys, key_weights.groupBy(hot_bucket).agg(F.ceil(F.sum("rows") * scale))
    )


def _build_skew_profile(keys: Sequence[str], bucket_counts: DataFrame) -> SkewProfile:
    """Build a profile from the row count per hot bucket, where the null bucket counts the non-skewed rows."""
    counts = dict(bucket_counts.collect())
    non_skewed_count = counts.pop(None, 0)
    return SkewProfile(tuple(keys), tuple(counts), non_skewed_count)


def _hash_bucket_sql(keys: Sequence[str]) -> str:
    return f"pmod(xxhash64({', '.join(f'`{key}`' for key in keys)}), {_HASH_BUCKETS})"
