"""The metering service: one topic feeding both the archive and the billing store."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.sinks.layouts import METERED_EVENT, REJECTED_LINE
from meterloom.sinks.outputs import Outputs
from meterloom.sources.replay import (
    files_per_batch,
    write_replay_files,
    read_ordered_topic,
)
from meterloom.sources.topics import open_topic
from meterloom.streaming.archiving import start_archive
from meterloom.streaming.billing import start_billing
from meterloom.streaming.runner import Batch, Runner, await_all, start_all


class PlannedStop(Exception):
    """Injected failure that stops a stream to test restart recovery."""


def start_service(
    messages: DataFrame, runner: Runner, policy: BillingPolicy = STANDARD_POLICY
) -> list[StreamingQuery]:
    """Start archiving and billing, each with its own checkpoint so that neither blocks the other.

    Events are archived before filtering and windowing, so the archive also includes unbilled events. Every
    billable event is written to either the billing store or the late events table for later settlement.
    """
    return start_all(
        lambda: start_archive(messages, runner),
        lambda: start_billing(messages, runner, policy),
    )


def run_service(
    source: str,
    runner: Runner,
    policy: BillingPolicy = STANDARD_POLICY,
    max_per_batch: int | None = None,
) -> None:
    """Run the service until it is stopped or, if the runner has no trigger interval, the source is drained.

    This is the service's entry point. Options are validated before anything is written: the source here,
    and the output location and table prefix by the runner's ``Outputs``.
    """
    await_all(
        *start_service(
            open_topic(runner.outputs.spark, source, max_per_batch), runner, policy
        )
    )


def metering_service(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Replay the recorded topic through the live service, and return the stored billing records."""
    runner = runner or Runner.scratch(spark)
    replay_dir = write_replay_files(data_dir, runner.outputs)
    run_service(f"parquet:{replay_dir}", runner, max_per_batch=files_per_batch(spark))
    return runner.outputs.billing_store().records()


def compute_control_totals(outputs: Outputs) -> DataFrame:
    """Return row counts for the archive, rejects table and billing store, plus the store's total cost."""

    def summarize(output_name: str, df: DataFrame) -> DataFrame:
        cost = F.zeroifnull(F.sum("cost")) if "cost" in df.columns else F.lit(0.0)
        return df.agg(
            F.lit(output_name).alias("output_name"),
            F.count("*").alias("row_count"),
            cost.alias("cost"),
        )

    return (
        summarize("archive", outputs.table(METERED_EVENT).read())
        .union(summarize("rejects", outputs.table(REJECTED_LINE).read()))
        .union(summarize("store", outputs.billing_store().records()))
    )


def with_injected_failure(runner: Runner, batch_number: int) -> Runner:
    """Return a runner whose streams fail after writing the given batch but before committing it to the checkpoint."""

    def inject_failure(batch: Batch) -> None:
        if batch.number == batch_number:
            raise PlannedStop(
                f"stopping after batch {batch_number}, as the drill plans"
            )

    return replace(runner, after_batch=inject_failure)


def await_injected_failure(*queries: StreamingQuery) -> None:
    """Wait for the queries of a ``with_injected_failure`` runner to terminate, re-raising any unexpected failure."""
    try:
        for query in queries:
            try:
                query.awaitTermination()
            except StreamingQueryException as error:
                if PlannedStop.__name__ not in str(error):
                    raise
    finally:
        for query in queries:
            query.stop()


def metering_restart(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Fail the service mid-stream, restart it, and return control totals for all its outputs.

    The first batch is committed, the second is replayed on restart, and the rest are unread at the time of failure.
    """
    runner = runner or Runner.scratch(spark)
    messages = read_ordered_topic(data_dir, runner.outputs, min_batches=3)
    await_injected_failure(
        *start_service(messages, with_injected_failure(runner, batch_number=1))
    )
    await_all(*start_service(messages, runner))
    return compute_control_totals(runner.outputs)
