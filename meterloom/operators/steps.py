"""Filtering and pairing of the Started and Ended events of workflow steps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.operators.billing import filter_valid_timestamps
from meterloom.operators.ordered import OrderedScan
from meterloom.operators.skew import compute_fan_out, detect_skew
from meterloom.policy import ENDED, STARTED, STEPS

STEP_KEY = ("subscription_id", "correlation_id", "step")


def has_correlation_id() -> Column:
    """Return whether an event has a non-empty ``correlation_id`` identifying its workflow run."""
    return F.col("correlation_id") != ""


def filter_step_events(events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Keep events that start or end one of the given steps and add ``step`` and ``is_start``."""
    event_name = F.col("event_name")
    is_start = event_name.endswith(STARTED)
    step = F.left(
        event_name,
        F.length(event_name) - F.when(is_start, len(STARTED)).otherwise(len(ENDED)),
    )
    step_event_names = [
        step_name + suffix for step_name in steps for suffix in (STARTED, ENDED)
    ]
    return events.filter(event_name.isin(step_event_names)).withColumns(
        {"step": step, "is_start": is_start}
    )


def pair_steps(events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Pair the nth start of each step in a workflow run with its nth end, in event-time order.

    Events are deduplicated by id, name and timestamp. The result has a 1-based ``pair_no``, plus ``started_ms``
    and ``ended_ms``, either of which is null if the corresponding event is missing.
    """
    is_start = F.col("is_start")
    timestamp_ms = F.col("timestamp_ms")
    count_scan = OrderedScan(
        order=["timestamp_ms", "is_start", "id"],
        totals={"starts": is_start.cast("int"), "ends": (~is_start).cast("int")},
    )
    pair_no = F.when(is_start, F.col("starts")).otherwise(F.col("ends")).cast("int")

    def aggregate_pairs(numbered: DataFrame) -> DataFrame:
        return numbered.groupBy(*STEP_KEY, pair_no.alias("pair_no")).agg(
            F.max(F.when(is_start, timestamp_ms)).alias("started_ms"),
            F.max(F.when(~is_start, timestamp_ms)).alias("ended_ms"),
        )

    def pair_non_skewed(df: DataFrame) -> DataFrame:
        # Deduplication, numbering and pairing all reuse this single shuffle.
        return aggregate_pairs(
            count_scan.whole(skew_profile.gather(df).distinct(), STEP_KEY)
        )

    def pair_skewed(df: DataFrame) -> DataFrame:
        return aggregate_pairs(
            count_scan.by_block(df.distinct(), STEP_KEY).repartition(
                compute_fan_out(df), *STEP_KEY, pair_no
            )
        )

    step_events = filter_step_events(
        filter_valid_timestamps(events).filter(has_correlation_id()), steps
    ).select(*STEP_KEY, *count_scan.order)
    skew_profile = detect_skew(step_events, STEP_KEY)
    return skew_profile.route(step_events, pair_non_skewed, pair_skewed)
