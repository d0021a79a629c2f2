"""Billing records computed from the event archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.operators.billing import (
    WINDOW_KEY,
    filter_billable_events,
    billing_records,
    count_events,
    with_billing_cycle,
)
from meterloom.operators.pricing import rate_at_window_start
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.schemas import RECORD_KEY
from meterloom.sinks.layouts import Layout, fields
from meterloom.sinks.outputs import Outputs
from meterloom.sources import datasets

REBUILT_RECORD = Layout(
    "RebuiltRecord",
    fields(
        "billing_cycle_id string, subscription_id string, event_name string, workflow_name string, "
        "window_start timestamp, billing_month string, event_count bigint, cost double, ids string"
    ),
)


def billing_rebuild(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Recompute every 10-minute billing record from the archive, replacing the previous rebuild."""
    table = (outputs or Outputs.scratch(spark)).table(REBUILT_RECORD)
    return table.read(
        table.replace(billing_records(datasets.metered_events(spark, data_dir)))
    )


def assign_billing_keys(
    events: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each billable event with its window, month, cycle id and comma-separated record key."""
    return with_billing_cycle(filter_billable_events(events, policy)).select(
        "id",
        F.timestamp_millis("timestamp_ms").alias("event_time"),
        "window_start",
        "billing_month",
        "billing_cycle_id",
        F.concat_ws(",", *RECORD_KEY).alias("billing_key"),
    )


def billable_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window, month and key under which each archived billable event is charged."""
    return assign_billing_keys(datasets.metered_events(spark, data_dir))


def price_records(
    events: DataFrame, prices: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Build billing records without id lists, rated at the contract price with the policy's flat price as fallback."""
    records = count_events(filter_billable_events(events, policy), *WINDOW_KEY)
    priced = rate_at_window_start(records, prices, policy)
    return with_billing_cycle(priced).select(
        *RECORD_KEY, "event_count", "unit_cost", "cost"
    )


def priced_billing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each billing record at the contract price in effect at the start of its window."""
    return price_records(
        datasets.metered_events(spark, data_dir), datasets.unit_prices(spark, data_dir)
    )
