"""Watermark helpers that track stream progress on one time column and expire state on another.

Billing windows use event time, but a client's clock can be decades off, so stream progress is measured
by publish time. ``with_watermark`` sets the watermark on that time, and ``with_expiry`` propagates it
to a deadline column, just as ``window()`` propagates it to a window's end.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions import epoch

EXPIRY = "expires_at"

# Spark watermarks start at 0 and must fit in a timestamp. Times are therefore offset from an origin long before
# year 1 and clamped to these bounds, which contain every deadline.
_EARLIEST_MS = 2 * epoch.MIN_EPOCH_MS
_LATEST_MS = 2 * epoch.MAX_EPOCH_MS


def with_watermark(
    df: DataFrame, time_ms: Column, delay: timedelta = timedelta(0)
) -> DataFrame:
    """Add a watermark that every row advances to ``time_ms`` minus ``delay``, even if it is filtered out later."""
    shifted_ts = F.timestamp_millis(
        F.least(F.greatest(time_ms, F.lit(_EARLIEST_MS)), F.lit(_LATEST_MS))
        - _EARLIEST_MS
    )
    watermarked_df = df.withColumn("clock", shifted_ts).withWatermark(
        "clock", f"{epoch.to_millis(delay)} milliseconds"
    )
    # Block predicate pushdown: Spark pushes filters below a watermark, but never below observe().
    return watermarked_df.observe("clock", F.count("*").alias("rows"))


def with_expiry(df: DataFrame, expiry_ms: Column) -> DataFrame:
    """Add the ``EXPIRY`` column. Aggregations grouped by it evict a group when the watermark reaches ``expiry_ms``."""
    expiry = F.timestamp_millis(expiry_ms - _EARLIEST_MS)
    return df.drop("clock").select(
        "*", expiry.alias(EXPIRY, metadata=df.schema["clock"].metadata)
    )


def non_expiring_column(like: DataFrame) -> Column:
    """Return an ``EXPIRY`` column that propagates the watermark of ``like`` without dropping late rows.

    The state function must handle late data itself. The value is raw microseconds, since pandas cannot
    represent a timestamp this large.
    """
    return F.lit(2**63 - 1).alias(EXPIRY, metadata=like.schema[EXPIRY].metadata)


def watermark_to_ms(watermark: int) -> int:
    """Convert a shifted Spark watermark back to epoch milliseconds."""
    return watermark + _EARLIEST_MS


def to_timeout_timestamp(time_ms: int) -> int:
    """Return the event-time timeout that fires when the watermark reaches ``time_ms``."""
    return time_ms - _EARLIEST_MS - 1
