"""Build the sorted list of event ids for each billing record.

Each list is a single string, so one task must ultimately hold all of it. For skewed records,
the ids are range-partitioned, sorted and concatenated across the cluster, so the final task only
concatenates the pre-sorted segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions import id_lists
from meterloom.operators.ordered import partition_by_range
from meterloom.operators.skew import SkewProfile, detect_skew_by_size
from meterloom.settings import RECORD_SHARDS


def build_audit_lists(events: DataFrame, skew_profile: SkewProfile) -> DataFrame:
    """Return one row per group with its ``event_count`` and ``ids``, keeping duplicate and empty ids."""
    keys = skew_profile.keys
    event_count = F.count("*").alias("event_count")
    if not skew_profile.heavy_slots:
        return events.groupBy(*keys).agg(
            event_count, id_lists.join_sorted(F.collect_list("id")).alias("ids")
        )
    # One shuffle collects the ids of unskewed groups and counts each id of skewed ones. Both branches read all its
    # columns and filter on an aggregate, so that Spark reuses the exchange instead of scanning the events twice.
    is_skewed = skew_profile.is_heavy()
    collected_ids = F.col("listed")
    grouped = events.groupBy(
        *keys, F.when(is_skewed, F.col("id")).alias("heavy_id")
    ).agg(event_count, F.collect_list(F.when(~is_skewed, F.col("id"))).alias("listed"))
    unskewed = grouped.filter(F.size(collected_ids) > 0).select(
        *keys, "event_count", id_lists.join_sorted(collected_ids).alias("ids")
    )
    skewed = grouped.filter(F.size(collected_ids) == 0).select(
        *keys, F.col("heavy_id").alias("id"), "event_count"
    )
    return unskewed.unionByName(_build_id_lists_by_block(skewed, keys))


def detect_shard_skew(shards: DataFrame, keys: Sequence[str]) -> SkewProfile:
    """Detect skewed records from a stream's shards: rows with a record key, ``event_count`` and sorted ``ids``."""
    return detect_skew_by_size(
        shards, keys, F.col("event_count") * RECORD_SHARDS.of(shards.sparkSession)
    )


def merge_shards(
    shards: DataFrame, skew_profile: SkewProfile, *aggregates: Column
) -> DataFrame:
    """Merge the shards of unskewed records in one task each, and those of skewed records across the cluster."""
    return skew_profile.route(
        shards,
        light=lambda unskewed: merge_unskewed_shards(
            unskewed, skew_profile.keys, *aggregates
        ),
        heavy=lambda skewed: merge_skewed_shards(
            skewed, skew_profile.keys, *aggregates
        ),
    )


def merge_unskewed_shards(
    shards: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge shards into one row per record, computing any additional ``aggregates``."""
    shard_lists = F.collect_list("ids")
    merged = id_lists.join_sorted(
        id_lists.split_ids(F.array_join(shard_lists, id_lists.SEPARATOR))
    )
    return shards.groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"),
        F.when(F.size(shard_lists) == 1, F.get(shard_lists, 0))
        .otherwise(merged)
        .alias("ids"),
        *aggregates,
    )


def merge_skewed_shards(
    shards: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the same rows as ``merge_unskewed_shards``, using a distributed sort."""
    ids = shards.select(*keys, F.explode(id_lists.split_ids(F.col("ids"))).alias("id"))
    summaries = shards.groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"), *aggregates
    )
    id_counts = ids.groupBy(*keys, "id").agg(F.count("*").alias("event_count"))
    return (
        _build_id_lists_by_block(id_counts, keys)
        .drop("event_count")
        .join(summaries, list(keys))
    )


def _build_id_lists_by_block(id_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Range partitioning cannot split duplicates of an id, so they are shuffled as a single row with a count.
    duplicate_suffix = F.repeat(
        F.concat(F.lit(id_lists.SEPARATOR), "id"), F.col("event_count").cast("int") - 1
    )
    runs = partition_by_range(id_counts, [*keys, "id"]).withColumn(
        "ids", F.concat("id", duplicate_suffix)
    )
    return _concat_sorted_ranges(
        _concat_sorted_ranges(runs, [*keys, "block"]), keys
    ).drop("id")


def _concat_sorted_ranges(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate list segments that cover disjoint ranges, ordered by each segment's first ``id``."""
    sorted_segments = F.sort_array(F.collect_list(F.struct("id", "ids")))
    return segments.groupBy(*keys).agg(
        F.min("id").alias("id"),
        F.sum("event_count").alias("event_count"),
        F.array_join(sorted_segments["ids"], id_lists.SEPARATOR).alias("ids"),
    )
