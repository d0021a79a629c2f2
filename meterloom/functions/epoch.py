"""UTC calendar arithmetic on epoch milliseconds.

These functions use integers, dates and ``timestamp_ntz`` values, so an event's window and month
do not depend on the session or system time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The first and last millisecond of years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

TIMESTAMP_STRING_LENGTH = len("yyyy-MM-dd HH:mm:ss.SSS")
MONTH_STRING_LENGTH = len("MM-yyyy")

_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"


def to_millis(duration: timedelta) -> int:
    """Convert a duration to milliseconds, rounding down."""
    return duration // timedelta(milliseconds=1)


def is_valid_timestamp(epoch_ms: Column) -> Column:
    """Return whether a timestamp is in years 1 to 9999, the range supported for formatting and billing."""
    return epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)


def floor_to(epoch_ms: Column, step_ms: Column | int) -> Column:
    """Round a timestamp down to a multiple of ``step_ms``. Also handles timestamps before 1970."""
    return epoch_ms - F.pmod(epoch_ms, step_ms)


def utc_date(epoch_ms: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(epoch_ms / DAY_MS).cast("int"))


def utc_month(epoch_ms: Column) -> Column:
    """Return the first day of a timestamp's UTC month, as a date so that months sort chronologically."""
    return F.trunc(utc_date(epoch_ms), "month")


def local_month(epoch_ms: Column, time_zone: str) -> Column:
    """Return the first day of a timestamp's month in ``time_zone``."""
    return utc_month(
        F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(epoch_ms), time_zone))
    )


def day_start_ms(date: Column) -> Column:
    """Return midnight UTC on the given date in epoch milliseconds."""
    return F.unix_date(date).cast("bigint") * DAY_MS


def month_index(date: Column) -> Column:
    """Return a sequential month index for a date, for computing differences in months."""
    return F.year(date) * 12 + F.month(date)


def format_month(month: Column) -> Column:
    """Format a month's start date as ``MM-yyyy``."""
    return F.date_format(month, "MM-yyyy")


def format_timestamp(epoch_ms: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC."""
    # Casting timestamp_ntz to string drops trailing zeros, so add one microsecond to preserve all digits.
    timestamp_ntz = F.timestamp_add(
        "MICROSECOND", epoch_ms * 1_000 + 1, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.substring(timestamp_ntz.cast("string"), 1, TIMESTAMP_STRING_LENGTH)


def parse_timestamp(text: Column) -> Column:
    """Parse a ``format_timestamp`` string into epoch milliseconds.

    Return null unless the text is a valid timestamp in exactly that format.
    """

    def parse_int(position: int, width: int) -> Column:
        return F.substring(text, position, width).try_cast("bigint")

    date = F.substring(text, 1, 10).try_cast("date")
    time_of_day_ms = (
        parse_int(12, 2) * HOUR_MS
        + parse_int(15, 2) * MINUTE_MS
        + parse_int(18, 2) * SECOND_MS
    )
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        day_start_ms(date) + time_of_day_ms + parse_int(21, 3),
    )
