"""Parse and serialize the wire format: one comma-separated line per event, with no quoting and no header.

id,event_name,workflow_name,user_name,subscription_id,correlation_id,timestamp_ms,readable_time
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions import epoch
from meterloom.schemas import EVENT_TEXT_FIELDS

TIMESTAMP_FIELD = 6
READABLE_TIME_FIELD = 7

# Characters trimmed from both ends of a field: space and control characters 0x00-0x1F.
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def split_line(line: Column) -> Column:
    """Split a line into the eight known fields, untrimmed, with any remainder as one extra element."""
    return F.split(line, ",", READABLE_TIME_FIELD + 2)


def get_field(fields: Column, index: int) -> Column:
    """Return the trimmed field at ``index``, or null if the line has too few fields."""
    text = F.get(fields, index)
    return F.when(_is_trimmed(text), text).otherwise(F.btrim(text, F.lit(_TRIM_CHARS)))


def parse_epoch_ms(text: Column) -> Column:
    """Parse an optionally signed ASCII integer as epoch milliseconds; null if malformed or outside years 1 to 9999."""
    epoch_ms = text.try_cast("bigint")
    return F.when(
        text.rlike(r"\A[+-]?[0-9]+\z") & epoch.is_valid_timestamp(epoch_ms), epoch_ms
    )


def has_required_fields(line: Column) -> Column:
    """Return whether a line has at least seven fields, ignoring trailing empty fields."""
    return line.rlike(rf"\A(?:[^,]*+,){{{TIMESTAMP_FIELD}}},*+[^,]")


def is_unserializable(text: Column) -> Column:
    """Return whether a round trip through the wire format would split, truncate or trim a value."""
    has_delimiter = text.contains(",") | text.contains("\r") | text.contains("\n")
    return has_delimiter | ((text != "") & ~_is_trimmed(text))


def format_line() -> Column:
    """Serialize the event in the current row as a line, writing null text fields as empty strings."""
    epoch_ms = F.col("timestamp_ms")
    text_fields = [F.coalesce(name, F.lit("")) for name in EVENT_TEXT_FIELDS]
    return F.concat_ws(
        ",", *text_fields, epoch_ms.cast("string"), epoch.format_timestamp(epoch_ms)
    )


def _is_trimmed(text: Column) -> Column:
    """Return whether the first and last bytes are above 0x20 (space). This is much cheaper than trimming."""
    return (text >= "!") & (F.substring(text.cast("binary"), -1, 1) >= F.lit(b"!"))
