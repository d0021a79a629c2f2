"""Transformations that filter, window, aggregate and rate events to produce billing records."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions import epoch, id_lists
from meterloom.operators.audit_lists import build_audit_lists
from meterloom.operators.pricing import rate_by_policy
from meterloom.operators.skew import detect_skew
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.schemas import CHARGE_KEY, RECORD_KEY

# Compact record key for shuffles: a number and a date replace the 30-character cycle id.
WINDOW_KEY = ("window_start_ms", "month", *CHARGE_KEY)


def filter_valid_timestamps(events: DataFrame) -> DataFrame:
    """Keep events with a timestamp in years 1 to 9999 and add their UTC ``usage_date`` and ``month``."""
    timestamp_ms = F.col("timestamp_ms")
    return events.filter(epoch.is_valid_timestamp(timestamp_ms)).withColumns(
        {
            "usage_date": epoch.utc_date(timestamp_ms),
            "month": epoch.utc_month(timestamp_ms),
        }
    )


def filter_billable_events(
    events: DataFrame,
    policy: BillingPolicy = STANDARD_POLICY,
    window_time_col: str = "timestamp_ms",
) -> DataFrame:
    """Keep billable events with a valid timestamp and add ``window_start_ms`` and ``deadline_ms``.

    The window is derived from ``window_time_col``; the month is always derived from the event time.
    """
    window_time_ms = F.col(window_time_col)
    return (
        filter_valid_timestamps(events)
        .filter(policy.is_billable())
        .withColumns(
            {
                "window_start_ms": policy.windows.start(window_time_ms),
                "deadline_ms": policy.deadline(window_time_ms),
            }
        )
    )


def is_late() -> Column:
    """Return whether a billable message arrived at or after its window's deadline; false if ``message_ms`` is null."""
    return F.coalesce(F.col("message_ms") >= F.col("deadline_ms"), F.lit(False))


def billing_month() -> Column:
    """Format the ``month`` column as ``MM-yyyy``."""
    return epoch.format_month(F.col("month")).alias("billing_month")


def window_start() -> Column:
    """Convert the ``window_start_ms`` column to a timestamp."""
    return F.timestamp_millis("window_start_ms").alias("window_start")


def with_billing_cycle(df: DataFrame) -> DataFrame:
    """Add ``window_start``, ``billing_month`` and ``billing_cycle_id`` to rows that have a window and month.

    The cycle id concatenates the window start and the month with no separator: ``2024-01-16 11:20:00.00001-2024``.
    """
    cycle_id = F.concat(
        epoch.format_timestamp(F.col("window_start_ms")),
        epoch.format_month(F.col("month")),
    )
    return df.select(
        "*", window_start(), billing_month(), cycle_id.alias("billing_cycle_id")
    )


def cycle_start_ms() -> Column:
    """Parse the window start from the prefix of ``billing_cycle_id``; null if the prefix is not a timestamp."""
    return epoch.parse_timestamp(
        F.substring("billing_cycle_id", 1, epoch.TIMESTAMP_STRING_LENGTH)
    )


def count_events(events: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key with its ``event_count``."""
    return events.groupBy(*keys).agg(F.count("*").alias("event_count"))


def count_events_for_self_join(events: DataFrame, *keys: str) -> DataFrame:
    """Count events by non-null keys, for counts that will be joined to their own totals.

    A join adds not-null filters to one of its sides. Applying them up front keeps both subplans identical,
    so Spark aggregates once and reuses the exchange instead of scanning the events twice.
    """
    return count_events(events.filter(reduce(and_, map(F.isnotnull, keys))), *keys)


def billing_records(
    events: DataFrame, policy: BillingPolicy = STANDARD_POLICY, most_keys: bool = False
) -> DataFrame:
    """Build one rated record, with its cycle id and id list, per window, subscription, event name and workflow.

    Set ``most_keys`` if the events cover most keys of the price table, as an archive does. It only affects performance.
    """
    billable = filter_billable_events(events, policy)
    return with_billing_cycle(
        rate_by_policy(
            build_audit_lists(billable, detect_skew(billable, WINDOW_KEY)),
            policy,
            most_keys,
        )
    )


def merge_with_stored(
    new_events: DataFrame,
    stored_records: DataFrame,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Merge the new event ids with the non-empty stored ids and re-rate the resulting records.

    Args:
        new_events: the record key and ``id`` of events that have not been billed yet. Nothing is deduplicated,
            so cumulative results must not be passed here.
        stored_records: the existing records for those keys.
    """
    stored_ids = stored_records.select(
        *RECORD_KEY, F.explode(id_lists.split_ids(F.col("ids"))).alias("id")
    )
    all_ids = new_events.select(*RECORD_KEY, "id").unionByName(
        stored_ids.filter(F.col("id") != "")
    )
    merged = build_audit_lists(all_ids, detect_skew(all_ids, RECORD_KEY))
    return rate_by_policy(
        merged.withColumn("window_start_ms", cycle_start_ms()), policy
    )
