"""Replay a stored message table as a stream, in publish-time order."""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.folders import Folder
from meterloom.schemas import USAGE_MESSAGES
from meterloom.settings import REPLAY_MIN_BATCHES
from meterloom.sinks.layouts import Layout, fields
from meterloom.sinks.outputs import Outputs
from meterloom.sources import datasets
from meterloom.sources.deliveries import read_table_incrementally
from meterloom.sources.topics import parquet_topic

MESSAGES_PER_FILE = 2_000_000
END_OF_TIME_MS = 2**63 - 1

REPLAYED_MESSAGE = Layout(
    "ReplayedMessage", fields(USAGE_MESSAGES), sort_by=("message_ms",)
)

_GLOB_CHARACTERS = re.compile(r"[][{}*?\\]")


def read_ordered_topic(
    data_dir: str, outputs: Outputs, min_batches: int = 1, final: bool = False
) -> DataFrame:
    """Stream all messages in ``data_dir`` by ascending ``message_ms``, nulls first.

    Messages cannot arrive out of order here, so every timestamp advances the watermark. A ``final`` replay ends
    with an empty sentinel message at the maximum timestamp, which fires everything still waiting on the watermark.
    """
    replay_dir = write_replay_files(data_dir, outputs, min_batches, final)
    messages = parquet_topic(outputs.spark, replay_dir, files_per_batch(outputs.spark))
    return messages.withColumn("clock_ms", F.col("message_ms"))


def read_unordered_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages in place, without sorting or copying, for queries that do not depend on order."""
    # The file source accepts a single file only as a glob, so wrap the path's last character in brackets.
    path = _GLOB_CHARACTERS.sub(
        r"\\\g<0>", datasets.table_path(data_dir, "usage_messages")
    )
    return parquet_topic(spark, f"{path[:-1]}[{path[-1]}]", files_per_batch(spark))


def files_per_batch(spark: SparkSession) -> int:
    """Return the replay batch size: one file per core, so more input means more batches, not larger ones."""
    return spark.sparkContext.defaultParallelism


def write_replay_files(
    data_dir: str, outputs: Outputs, min_batches: int = 1, final: bool = False
) -> str:
    """Write the messages in ``data_dir`` to files range-partitioned by time, and return their directory.

    Writes enough files to satisfy both ``min_batches`` and the session's minimum. The directory is stored with
    the outputs and each input file is ingested once, so a restarted stream sees only new messages.
    """
    spark = outputs.spark
    table = outputs.table(REPLAYED_MESSAGE)
    num_batches = max(min_batches, REPLAY_MIN_BATCHES.of(spark))
    for messages, label in read_table_incrementally(
        data_dir, "usage_messages", outputs, table
    ):
        num_files = max(
            num_batches * files_per_batch(spark),
            math.ceil(messages.count() / MESSAGES_PER_FILE),
        )
        if final:
            sentinel_df = spark.range(1, numPartitions=1).select(
                F.lit(END_OF_TIME_MS).alias("message_ms")
            )
            messages = messages.unionByName(sentinel_df, allowMissingColumns=True)
        # Break ties by id and input split, so a hot timestamp or heavily duplicated message also spans files.
        with_split_id = messages.withColumn("split", F.spark_partition_id())
        table.append(
            with_split_id.repartitionByRange(
                num_files, "message_ms", "message_id", "split"
            ),
            label,
        )
    for load in table.loads():
        _set_ordered_mtimes(Folder(spark, table.path_of(load)))
    return table.folder.path


def _set_ordered_mtimes(load_dir: Folder) -> None:
    """Set modification times so that Spark's file source reads the files in range-partition order."""
    part_files = [name for name in load_dir.names() if name.startswith("part-")]
    part_files.sort(key=lambda name: int(name.split("-")[1]))
    base_mtime_ms = load_dir.modified_ms(part_files[0])
    for offset, name in enumerate(part_files):
        load_dir.set_modified_ms(name, base_mtime_ms + offset)
    if load_dir.modified_ms(part_files[-1]) != base_mtime_ms + len(part_files) - 1:
        raise OSError(
            f"a replay needs a file system that can set modification times, unlike {load_dir.path}"
        )
