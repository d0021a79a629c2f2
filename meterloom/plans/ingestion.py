"""Parse raw messages into events, quarantine malformed messages and recover quarantined records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions import epoch
from meterloom.metrics import PARSE_ERRORS, log_metric
from meterloom.operators import parsing
from meterloom.schemas import EVENT_FIELDS, METERED_EVENTS
from meterloom.sinks.layouts import METERED_EVENT, REJECTED_LINE, Layout, fields
from meterloom.sinks.outputs import Outputs
from meterloom.sources import datasets
from meterloom.sources.deliveries import read_table_incrementally

RECOVERED_EVENT = Layout(
    "RecoveredEvent", fields(f"message_id bigint, {METERED_EVENTS}")
)


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid message into a typed event with its event time."""
    events = parsing.parse_valid_events(datasets.usage_messages(spark, data_dir))
    return events.select(
        "message_id",
        *EVENT_FIELDS,
        F.timestamp_millis("timestamp_ms").alias("event_time"),
    )


def quarantine(messages: DataFrame, outputs: Outputs, label: str) -> None:
    """Append malformed messages and their reject reasons to the quarantine table, and log the count."""
    table = outputs.table(REJECTED_LINE)
    load = table.append(
        parsing.filter_rejected(parsing.parse_messages(messages)), label
    )
    log_metric(PARSE_ERRORS, table.read(load).count())


def rejected_lines(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Quarantine malformed messages with a reject reason of ``too_few_fields`` or ``bad_timestamp``."""
    outputs = outputs or Outputs.scratch(spark)
    table = outputs.table(REJECTED_LINE)
    for messages, label in read_table_incrementally(
        data_dir, "usage_messages", outputs, table
    ):
        quarantine(messages, outputs, label)
    return table.read()


def recover_from_quarantine(outputs: Outputs) -> DataFrame:
    """Archive quarantined lines with a valid ``readable_time`` (the eighth field); the rest stay in quarantine.

    Returns all events recovered so far, with their message ids. The quarantine table is overwritten last to
    keep retries idempotent: after a partial failure, a rerun derives the same label and archives no duplicates.
    """
    quarantine_table = outputs.table(REJECTED_LINE)
    recovered_table = outputs.table(RECOVERED_EVENT)
    loads = quarantine_table.live_loads()
    quarantined = quarantine_table.read(*loads)
    label = f"recovery-{loads[-1].number if loads else 0}"
    reparsed = parsing.parse_messages(quarantined.drop("reject_reason")).withColumn(
        "timestamp_ms", epoch.parse_timestamp(F.col("readable_time"))
    )
    events = recovered_table.read(
        recovered_table.append(parsing.filter_valid(reparsed), label)
    )
    outputs.table(METERED_EVENT).append(events, label)
    quarantine_table.replace(parsing.filter_rejected(reparsed), label)
    return recovered_table.read()


def quarantine_recovery(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Recover lines with an invalid timestamp by falling back to the human-readable time in the eighth field."""
    outputs = outputs or Outputs.scratch(spark)
    rejected_lines(spark, data_dir, outputs)
    return recover_from_quarantine(outputs)
