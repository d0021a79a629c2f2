"""Streaming sources for usage messages.

Each source provides ``message_id``, ``line`` and ``message_ms`` (the publish time), plus two more columns.

``clock_ms`` drives the watermark. It equals the publish time, or null if that is more than ``MAX_LEAD`` after
the broker or file system received the message, so client clock skew cannot expire every window.

``stretch`` is a hash of the short source segment containing the message. Jobs use it as a salt: it spreads
bursts of messages, even exact duplicates, keeps adjacent messages together for partial aggregation,
and is deterministic when a batch is retried.
"""

import re
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from meterloom.errors import InvalidOption
from meterloom.folders import Folder
from meterloom.functions import epoch, wire
from meterloom.schemas import USAGE_MESSAGES

TIME_HEADER = "timestamp_ms"
MAX_LEAD = timedelta(minutes=10)
SOURCE_FORMATS = "parquet:<folder>, text:<folder> or kafka:<host:port,...>/<topic>"

_OFFSET_BITS = 48
_SEGMENT_BITS = 10


def open_topic(
    spark: SparkSession, source: str, max_per_batch: int | None = None
) -> DataFrame:
    """Open the stream specified by ``source``, which must match one of the ``SOURCE_FORMATS``.

    ``max_per_batch`` limits the files or Kafka records per micro-batch when reading a backlog.
    """
    if max_per_batch is not None and max_per_batch < 1:
        raise InvalidOption(
            f"a batch takes at least one file or record, not {max_per_batch}"
        )
    source_format, _, address = source.partition(":")
    if source_format == "kafka" and (
        match := re.fullmatch(r"([^/]+)/([\w.-]+)", address)
    ):
        options = {
            "kafka.bootstrap.servers": match[1],
            "subscribe": match[2],
            "startingOffsets": "earliest",
        }
        reader = _rate_limited_reader(
            spark, "maxOffsetsPerTrigger", max_per_batch
        ).format("kafka")
        return parse_kafka_records(
            reader.options(includeHeaders=True, **options).load()
        )
    if source_format in ("parquet", "text") and address:
        if not Folder(spark, address).exists():
            raise InvalidOption(f"the source folder {address!r} does not exist")
        return (parquet_topic if source_format == "parquet" else text_topic)(
            spark, address, max_per_batch
        )
    raise InvalidOption(f"a source is {SOURCE_FORMATS}, not {source!r}")


def parquet_topic(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from Parquet files in ``folder`` and its subdirectories, oldest file first."""
    reader = _rate_limited_reader(spark, "maxFilesPerTrigger", files_per_batch).option(
        "recursiveFileLookup", True
    )
    return (
        reader.schema(USAGE_MESSAGES)
        .parquet(folder)
        .select(
            "*",
            _watermark_time_ms(F.col("message_ms"), _file_mtime_ms()),
            _segment_id("_metadata.file_name", "_metadata.row_index"),
        )
    )


def text_topic(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream one message per text line in ``folder``, with a null id and the file's mtime as its publish time."""
    lines = _rate_limited_reader(spark, "maxFilesPerTrigger", files_per_batch).text(
        folder
    )
    return lines.select(
        F.lit(None).cast("bigint").alias("message_id"),
        F.col("value").alias("line"),
        _file_mtime_ms().alias("message_ms"),
        _file_mtime_ms().alias("clock_ms"),
        # The text source has no row index, so a segment is the file block read by one task.
        F.xxhash64("_metadata.file_name", "_metadata.file_block_start").alias(
            "stretch"
        ),
    )


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Publish time is the ``timestamp_ms`` header, or else the record timestamp."""
    time_headers = F.filter("headers", lambda header: header["key"] == TIME_HEADER)
    header_ms = wire.parse_epoch_ms(
        F.try_element_at(time_headers, F.lit(-1))["value"].cast("string")
    )
    message_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    received_ms = F.unix_millis("timestamp")
    message_ms = F.coalesce(header_ms, received_ms)
    return records.select(
        message_id.alias("message_id"),
        F.col("value").cast("string").alias("line"),
        message_ms.alias("message_ms"),
        _watermark_time_ms(message_ms, received_ms),
        _segment_id("partition", "offset"),
    )


def _file_mtime_ms() -> Column:
    return F.unix_millis("_metadata.file_modification_time")


def _watermark_time_ms(message_ms: Column, received_ms: Column) -> Column:
    return F.when(
        message_ms <= received_ms + epoch.to_millis(MAX_LEAD), message_ms
    ).alias("clock_ms")


def _segment_id(partition_col: str, offset_col: str) -> Column:
    return F.xxhash64(partition_col, F.shiftright(offset_col, _SEGMENT_BITS)).alias(
        "stretch"
    )


def _rate_limited_reader(
    spark: SparkSession, option: str, limit: int | None
) -> DataStreamReader:
    return spark.readStream if limit is None else spark.readStream.option(option, limit)
