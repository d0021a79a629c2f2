"""Event archive maintenance: loading, catch-up, compaction and export."""

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions import epoch, wire
from meterloom.metrics import UNSERIALIZABLE_EVENTS, log_metric
from meterloom.operators.parsing import parse_valid_events
from meterloom.operators.skew import detect_skew
from meterloom.plans.ingestion import rejected_lines
from meterloom.schemas import EVENT_FIELDS, EVENT_TEXT_FIELDS
from meterloom.sinks.layouts import EVENT_ARCHIVE, METERED_EVENT, Field, Layout
from meterloom.sinks.outputs import Outputs
from meterloom.sources import datasets
from meterloom.sources.deliveries import read_table_incrementally


def _event_date() -> Column:
    timestamp_ms = F.col("timestamp_ms")
    return F.when(epoch.is_valid_timestamp(timestamp_ms), epoch.utc_date(timestamp_ms))


# Events with invalid timestamps have a null date, so they go to a separate partition.
COMPACTED_EVENT = Layout(
    "CompactedEvent",
    (
        *EVENT_ARCHIVE.fields,
        Field("copies", "bigint"),
        Field("event_date", "date", _event_date),
    ),
    partition_by=("event_date",),
)
REPLAY_LINE = Layout("ReplayLine", (Field("line", "string"),), format="text")
UNSERIALIZABLE_EVENT = replace(EVENT_ARCHIVE, suffix="UnwritableEvent")


def archive_table_append(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Load the archived events into the text archive table, then append the valid messages."""
    outputs = outputs or Outputs.scratch(spark)
    table = outputs.table(METERED_EVENT)
    for events, label in read_table_incrementally(
        data_dir, "metered_events", outputs, table
    ):
        table.append(events, label)
    for messages, label in read_table_incrementally(
        data_dir, "usage_messages", outputs, table
    ):
        table.append(parse_valid_events(messages), label)
    return table.read()


def find_unarchived_events(events: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the distinct events with no archive match on all seven fields, treating archived null strings as empty."""
    # Shuffle only the archived rows for dates present in the events. Years 1 to 9999 have fewer than
    # 3.7 million days, which bounds the broadcast size.
    event_dates = events.select(_event_date().alias("event_date")).distinct()
    candidates = archived.withColumn("event_date", _event_date()).join(
        F.broadcast(event_dates), "event_date", "left_semi"
    )
    existing = candidates.fillna("", list(EVENT_TEXT_FIELDS)).select(
        *EVENT_FIELDS, F.lit(True).alias("known")
    )
    # One aggregation both deduplicates and flags archived events, and it combines duplicates before the shuffle.
    combined = events.select(*EVENT_FIELDS, F.lit(False).alias("known")).unionByName(
        existing
    )
    return (
        combined.groupBy(*EVENT_FIELDS)
        .agg(F.max("known").alias("known"))
        .filter(~F.col("known"))
        .drop("known")
    )


def archive_catch_up(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Append and return only the events missing from the archive after a topic replay."""
    outputs = outputs or Outputs.scratch(spark)
    archive = outputs.table(EVENT_ARCHIVE)
    for events, label in read_table_incrementally(
        data_dir, "metered_events", outputs, archive
    ):
        archive.append(events, label)
    rejected_lines(spark, data_dir, outputs)
    messages = datasets.usage_messages(spark, data_dir)
    return archive.read(
        archive.append(
            find_unarchived_events(parse_valid_events(messages), archive.read())
        )
    )


def compact_archive(events: DataFrame, outputs: Outputs) -> DataFrame:
    """Deduplicate events and write them with their occurrence counts, partitioned by event date.

    Returns each date's row counts before and after deduplication, and its first and last timestamps.
    """

    def deduplicate_with_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*EVENT_FIELDS).agg(F.count("*").alias("copies"))

    # One range shuffle on timestamp co-locates duplicates, writes few files for small days and splits large ones.
    # Range partitioning cannot split a hot timestamp, so its duplicates are partially aggregated before the shuffle.
    deduplicated = detect_skew(events, ["timestamp_ms"]).route(
        events,
        light=lambda df: deduplicate_with_counts(df.repartitionByRange("timestamp_ms")),
        heavy=deduplicate_with_counts,
    )
    table = outputs.table(COMPACTED_EVENT)
    return (
        table.read(table.replace(deduplicated))
        .groupBy("event_date")
        .agg(
            F.sum("copies").alias("rows_before"),
            F.count("*").alias("rows_after"),
            F.min("timestamp_ms").alias("first_ms"),
            F.max("timestamp_ms").alias("last_ms"),
        )
    )


def archive_compaction(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Write a deduplicated copy of the archive, partitioned by event date to allow partition pruning."""
    return compact_archive(
        datasets.metered_events(spark, data_dir), outputs or Outputs.scratch(spark)
    )


def export_lines(events: DataFrame, outputs: Outputs) -> DataFrame:
    """Write events to text files as lines that round-trip through the parser, and return the lines as messages.

    Events whose timestamp or text cannot be serialized are counted and written to a quarantine table instead.
    """
    unserializable_fields = (
        wire.is_unserializable(F.coalesce(name, F.lit("")))
        for name in EVENT_TEXT_FIELDS
    )
    is_unserializable = reduce(
        or_, unserializable_fields, ~epoch.is_valid_timestamp(F.col("timestamp_ms"))
    )
    messages = events.filter(~is_unserializable).select(
        wire.format_line().alias("line"), F.col("timestamp_ms").alias("message_ms")
    )
    outputs.table(REPLAY_LINE).replace(messages)
    quarantine_table = outputs.table(UNSERIALIZABLE_EVENT)
    log_metric(
        UNSERIALIZABLE_EVENTS,
        quarantine_table.read(
            quarantine_table.replace(events.filter(is_unserializable))
        ).count(),
    )
    return messages


def archive_replay_export(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Export the archive in the wire format, so that it can be replayed through the service after a fix."""
    return export_lines(
        datasets.metered_events(spark, data_dir), outputs or Outputs.scratch(spark)
    )
