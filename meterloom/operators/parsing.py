"""Parsing of raw messages into valid events and rejects. Malformed lines never raise an error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions import wire
from meterloom.schemas import EVENT_TEXT_FIELDS

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the seven event fields, ``readable_time`` and ``reject_reason`` (null if valid) to each message."""
    # Predicate pushdown duplicates the expression behind a projected column. Exploding one-element
    # arrays blocks the pushdown of later filters, so each line is parsed only once.
    fields = F.col("fields")
    timestamp_ms = wire.parse_epoch_ms(wire.get_field(fields, wire.TIMESTAMP_FIELD))
    reject_reason = F.when(
        wire.has_required_fields(F.col("line")), BAD_TIMESTAMP
    ).otherwise(TOO_FEW_FIELDS)
    return (
        messages.withColumn(
            "fields", F.explode(F.array(wire.split_line(F.col("line"))))
        )
        .withColumn("timestamp_ms", F.explode(F.array(timestamp_ms)))
        .select(
            *messages.columns,
            *(
                wire.get_field(fields, index).alias(name)
                for index, name in enumerate(EVENT_TEXT_FIELDS)
            ),
            "timestamp_ms",
            wire.get_field(fields, wire.READABLE_TIME_FIELD).alias("readable_time"),
            F.when(F.col("timestamp_ms").isNull(), reject_reason).alias(
                "reject_reason"
            ),
        )
    )


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that contain a valid event."""
    return parsed.filter(F.col("timestamp_ms").isNotNull())


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that are malformed."""
    return parsed.filter(F.col("timestamp_ms").isNull())


def parse_valid_events(messages: DataFrame) -> DataFrame:
    """Parse raw messages and return the valid events, keeping the original message columns."""
    return filter_valid(parse_messages(messages))
