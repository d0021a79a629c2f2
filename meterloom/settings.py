"""Tuning settings, read from the Spark session, that control how work is partitioned and distributed."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting in the session config under ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Row count at which a group is treated as skewed and split across tasks.
HEAVY_GROUP_ROWS = Setting("spark.meterloom.heavyGroupRows", 250_000)

# Target row count for a task that buffers all its rows for repeated grouping or sorting.
TASK_ROWS = Setting("spark.meterloom.taskRows", 250_000)

# Maximum measured size at which a lookup table is broadcast.
MAX_BROADCAST_BYTES = Setting("spark.meterloom.maxBroadcastBytes", 64 * 1024 * 1024)

# Minimum number of micro-batches when replaying a recorded topic.
REPLAY_MIN_BATCHES = Setting("spark.meterloom.replay.minBatches", 2)

# Maximum number of salt values per skewed join key.
MAX_SALTS = Setting("spark.meterloom.maxSalts", 1_024)

# Maximum shards per record. A stream cannot predict which records will be skewed, so it shards all of them.
# Panes and the feed distribute each window's records across the same number of state buckets.
RECORD_SHARDS = Setting("spark.meterloom.recordShards", 64)
