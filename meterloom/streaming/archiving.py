"""Streaming ingestion: archive valid events, and quarantine and count malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.functions import epoch
from meterloom.metrics import PARSE_ERRORS
from meterloom.operators import parsing
from meterloom.operators.ordered import OrderedScan
from meterloom.operators.skew import detect_skew
from meterloom.session import cached
from meterloom.sinks.layouts import METERED_EVENT, REJECTED_LINE, Field, Layout, fields
from meterloom.sinks.outputs import Outputs
from meterloom.sinks.tables import KeyedTable
from meterloom.sources.replay import read_unordered_topic
from meterloom.streaming.runner import Batch, Runner, await_all
from meterloom.streaming.set_aside import SideOutputTable

HOURLY_COUNT = Layout(
    "HourlyCount",
    (
        Field("counter", "string", lambda: F.lit(PARSE_ERRORS)),
        *fields("hour_ms bigint, message_count bigint, parse_errors bigint"),
    ),
)


def start_archive(messages: DataFrame, runner: Runner) -> StreamingQuery:
    """Append valid events to the archive and all other lines to the rejects table.

    Each batch's ``ParseErrors`` metric appears in the query progress, and the running total is reported.
    """
    archive = runner.outputs.table(METERED_EVENT)
    rejects = SideOutputTable(runner, REJECTED_LINE, PARSE_ERRORS)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            archive.append(parsing.filter_valid(batch_df), batch.label)
            rejects.add(parsing.filter_rejected(batch_df), batch)

    parsed_df = parsing.parse_messages(messages).observe(
        "parsing", F.count("reject_reason").alias(PARSE_ERRORS)
    )
    # The raw line is only written for rejects, so null it for valid rows to shrink the cached batch.
    pruned_df = parsed_df.withColumn(
        "line", F.when(F.col("reject_reason").isNotNull(), F.col("line"))
    )
    return runner.start(
        "archive",
        pruned_df.drop("message_ms", "clock_ms", "stretch", "readable_time"),
        write_batch,
    )


def stream_event_archive(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Stream the messages into the seven-column text archive, and return the archive."""
    runner = runner or Runner.scratch(spark)
    await_all(start_archive(read_unordered_topic(spark, data_dir), runner))
    return runner.outputs.table(METERED_EVENT).read()


def start_error_counter(messages: DataFrame, runner: Runner) -> StreamingQuery:
    """Count messages and parse errors by publish hour, and report the running total of errors.

    The state holds two counts per hour and is never evicted, so late messages are always counted.
    """
    table = _get_hourly_counts_table(runner.outputs)
    message_ms = F.col("message_ms")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.upsert(batch_df, batch.label)
        runner.report(
            PARSE_ERRORS,
            table.current().agg(F.zeroifnull(F.sum("parse_errors"))).first()[0],
        )

    hour_ms = F.when(
        epoch.is_valid_timestamp(message_ms), epoch.floor_to(message_ms, epoch.HOUR_MS)
    ).alias("hour_ms")
    hourly_counts = (
        parsing.parse_messages(messages)
        .groupBy(hour_ms)
        .agg(
            F.count("*").alias("message_count"),
            F.count("reject_reason").alias("parse_errors"),
        )
    )
    return runner.start("error_counter", hourly_counts, write_batch, "update")


def read_hourly_parse_errors(outputs: Outputs) -> DataFrame:
    """Return hourly counts with a running error total. Messages with no valid time sort first, under a null hour."""
    table = _get_hourly_counts_table(outputs)
    running_total = OrderedScan(["hour_ms"], {"errors_so_far": F.col("parse_errors")})
    hourly_counts = running_total.over(
        table.current(), detect_skew(table.read(), ["counter"])
    )
    hour_start = F.timestamp_millis("hour_ms").alias("hour_start")
    return hourly_counts.select(
        hour_start, "message_count", "parse_errors", "errors_so_far"
    )


def stream_parse_error_counter(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Run the job-wide parse error counter on the stream, and return its hourly history."""
    runner = runner or Runner.scratch(spark)
    await_all(start_error_counter(read_unordered_topic(spark, data_dir), runner))
    return read_hourly_parse_errors(runner.outputs)


def _get_hourly_counts_table(outputs: Outputs) -> KeyedTable:
    return outputs.keyed_table(HOURLY_COUNT, ["counter", "hour_ms"])
