"""Helpers for the comma-separated list of event ids stored on each billing record for auditing.

Empty and duplicate ids count as entries, so an empty string is a list containing one empty id.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ","

# Message ids cannot contain commas, but archived ids can. Lists that will be merged escape each such comma as
# a plus sign followed by a Unicode noncharacter, which preserves the sort order.
ESCAPED_COMMA = "+\U0010ffff"


def escape_commas(event_id: Column) -> Column:
    """Escape commas in an id so that it remains a single entry when the list is split."""
    return F.replace(event_id, F.lit(SEPARATOR), F.lit(ESCAPED_COMMA))


def unescape_commas(id_list: Column) -> Column:
    """Restore the commas replaced by ``escape_commas`` in an id list."""
    return F.replace(id_list, F.lit(ESCAPED_COMMA), F.lit(SEPARATOR))


def join_sorted(ids: Column) -> Column:
    """Join an array of ids with commas, sorted by code point so that equivalent records compare equal."""
    return F.array_join(F.sort_array(ids), SEPARATOR)


def split_ids(id_list: Column) -> Column:
    """Split an id list into an array, preserving order."""
    return F.split(id_list, SEPARATOR)


def count_ids(id_list: Column) -> Column:
    """Count the ids in a list without splitting it."""
    n_separators = F.octet_length(id_list) - F.octet_length(
        F.replace(id_list, F.lit(SEPARATOR))
    )
    return n_separators.cast("bigint") + 1
