"""Helpers for building small test inputs and comparing results."""

import os
from collections import Counter, namedtuple
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from meterloom import schemas
from meterloom.sources.topics import parquet_topic

TABLES = schemas.INPUT_TABLES
EPOCH = datetime(1970, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
}

Event = namedtuple("Event", schemas.EVENT_FIELDS)


def ms(text):
    """Parse a UTC timestamp into epoch milliseconds. The date defaults to 2016-07-15 if omitted."""
    timestamp = datetime.fromisoformat(text if "-" in text else f"2016-07-15 {text}")
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def label(time_ms):
    return (EPOCH + timedelta(milliseconds=time_ms)).isoformat(" ", "milliseconds")


def cycle_id(time_ms):
    window_start = label(time_ms - time_ms % 600_000)
    return f"{window_start}{window_start[5:7]}-{window_start[:4]}"


def make_event(
    event_id,
    event_time,
    name="StructureStarted",
    workflow="wf",
    user="u",
    subscription="s",
    run="r",
):
    return Event(
        event_id,
        name,
        workflow,
        user,
        subscription,
        run,
        ms(event_time) if isinstance(event_time, str) else event_time,
    )


def to_csv_line(event):
    return ",".join("" if value is None else str(value) for value in event)


def make_message(payload, publish_time, message_id=1):
    """Build a message row from an event or a raw line."""
    text = to_csv_line(payload) if isinstance(payload, Event) else payload
    return (
        message_id,
        text,
        ms(publish_time) if isinstance(publish_time, str) else publish_time,
    )


def make_arrow_table(data, schema):
    columns = [declaration.split() for declaration in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in data], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(columns)
        }
    )


def make_df(spark, data, schema):
    return spark.createDataFrame(make_arrow_table(data, schema))


def make_events_df(spark, *events):
    return make_df(spark, events, schemas.METERED_EVENTS)


def write_tables(data_dir, **rows_by_table):
    """Write all input tables as Parquet, leaving unspecified ones empty. Messages are split into 80-row files."""
    for name, schema in TABLES.items():
        table = make_arrow_table(rows_by_table.get(name, []), schema)
        rows_per_file = 80 if name == "usage_messages" else len(table) + 1
        (data_dir / f"{name}.parquet").mkdir()
        for start in range(0, max(len(table), 1), rows_per_file):
            pq.write_table(
                table.slice(start, rows_per_file),
                data_dir / f"{name}.parquet" / f"{start}.parquet",
            )
    return str(data_dir)


def collect_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, converting timestamps to epoch milliseconds."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _normalize_rows(zip(*(column.to_pylist() for column in table.columns)))


def count_scanned_rows(df):
    """Run a query and return the number of rows produced by its file scans."""

    def sum_scan_rows(plan):
        node_type = plan.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return plan.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_scan_rows(
                plan.plan() if "Stage" in node_type else plan.executedPlan()
            )
        return sum(
            sum_scan_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def query_duckdb(data_dir, sql):
    """Return a DuckDB relation for a SQL query over the tables in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection.sql(sql)


def assert_matches(df, data_dir, sql, open_columns=()):
    """Assert that a DataFrame has the same columns and rows as a DuckDB query, ignoring ``open_columns``.

    Returns the number of rows.
    """
    expected = query_duckdb(data_dir, sql)
    assert [name for name in df.columns if name not in open_columns] == expected.columns
    actual_rows = Counter(collect_rows(df, *expected.columns))
    expected_rows = Counter(_normalize_rows(expected.fetchall()))
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])
    return actual_rows.total()


def _normalize_rows(rows):
    def normalize_value(value):
        if isinstance(value, datetime):
            naive = (
                value.astimezone(timezone.utc).replace(tzinfo=None)
                if value.tzinfo
                else value
            )
            return (naive - EPOCH) // timedelta(milliseconds=1)
        return round(value, 6) if isinstance(value, float) else value

    normalized_rows = [tuple(map(normalize_value, row)) for row in rows]
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


class FileTopic:
    """File-based streaming source with one micro-batch per ``publish`` call. File mtimes are set to 2020."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.batches = 0

    def publish(self, *messages):
        self.batches += 1
        path = self.folder / f"{self.batches}.parquet"
        pq.write_table(make_arrow_table(messages, schemas.USAGE_MESSAGES), path)
        os.utime(path, (0, ms("2020-01-01") // 1_000 + self.batches))

    def stream(self):
        return parquet_topic(self.spark, str(self.folder), files_per_batch=1)
