"""Batch backfill that runs the full pipeline on a directory of raw text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.errors import InvalidOption
from meterloom.folders import Folder
from meterloom.functions import epoch
from meterloom.operators.billing import (
    billing_records,
    cycle_start_ms,
    filter_valid_timestamps,
)
from meterloom.operators.parsing import parse_valid_events
from meterloom.plans.ingestion import quarantine
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.sinks.layouts import METERED_EVENT, archived_events
from meterloom.sinks.outputs import Outputs
from meterloom.sources.deliveries import read_incrementally


def backfill(
    input_dir: str, outputs: Outputs, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Archive, quarantine and bill the lines of the files in ``input_dir``, and return the outputs' daily totals.

    No event is treated as late. Each file is processed only once, so a rerun finishes any interrupted run
    and then ingests only new files. Their events are added to the stored records without reading any
    previously loaded data.
    """
    if not Folder(outputs.spark, input_dir).exists():
        raise InvalidOption(f"the input folder {input_dir!r} does not exist")
    archive = outputs.table(METERED_EVENT)
    store = outputs.billing_store()
    for lines, label in read_incrementally(
        "text", input_dir, outputs.spark.read.format("text"), outputs, store.table
    ):
        messages = lines.select(
            F.lit(None).alias("message_id"), F.col("value").alias("line")
        )
        quarantine(messages, outputs, label)
        events = archived_events(
            archive.read(archive.append(parse_valid_events(messages), label))
        )
        store.add(billing_records(events, policy), label)
    return compute_daily_totals(outputs)


def compute_daily_totals(outputs: Outputs) -> DataFrame:
    """Compute archived event count, billing record count and cost per day and subscription from the output tables."""
    events = filter_valid_timestamps(
        archived_events(outputs.table(METERED_EVENT).read())
    )
    records = (
        outputs.billing_store()
        .records()
        .withColumn("usage_date", epoch.utc_date(cycle_start_ms()))
    )
    day_key = ["usage_date", "subscription_id"]
    combined = events.select(*day_key).unionByName(
        records.select(*day_key, "cost"), allowMissingColumns=True
    )
    return combined.groupBy(*day_key).agg(
        F.count_if(F.col("cost").isNull()).alias("archived_events"),
        F.count("cost").alias("billing_records"),
        F.zeroifnull(F.sum("cost")).alias("cost"),
    )
