"""Range predicates that let a scan skip data outside the days covered by a batch."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of ranges per predicate. Beyond this, ranges separated by the smallest gaps are merged.
MAX_RANGES = 128


def build_range_predicate(
    column: str,
    ranges: Iterable[tuple[int, int]],
    to_sql_literal: Callable[[int], str] = str,
) -> Column:
    """Build a predicate on ``column`` that covers the half-open ranges ``[low, high)``, plus any merged gaps.

    ``to_sql_literal`` formats a bound as SQL. The predicate uses plain comparisons, which Parquet checks
    against its row group and page statistics.
    """
    ranges = sorted(ranges)
    if not ranges:
        return F.lit(False)
    widest_gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_indices = [0, *sorted(widest_gap_indices[: MAX_RANGES - 1]), len(ranges)]
    merged_ranges = (
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip(split_indices, split_indices[1:])
    )
    return F.expr(
        " OR ".join(
            f"({column} >= {to_sql_literal(low)} AND {column} < {to_sql_literal(high)})"
            for low, high in merged_ranges
        )
    )
