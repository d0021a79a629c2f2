"""Readers for the input tables in a data directory, each with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from meterloom import schemas


def usage_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded topic, with one raw line per message."""
    return _read_table(spark, data_dir, "usage_messages", schemas.USAGE_MESSAGES)


def metered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of parsed events, including non-billable ones."""
    return _read_table(spark, data_dir, "metered_events", schemas.METERED_EVENTS)


def billing_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the billing store export, with one row per record."""
    return _read_table(spark, data_dir, "billing_store", schemas.BILLING_STORE)


def invoice_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cumulative revisions of an append-only invoice table."""
    return _read_table(spark, data_dir, "invoice_revisions", schemas.INVOICE_REVISIONS)


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history of agreed prices."""
    return _read_table(spark, data_dir, "unit_prices", schemas.UNIT_PRICES)


def billable_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the proposed replacements for the list of billable event names."""
    return _read_table(spark, data_dir, "billable_lists", schemas.BILLABLE_LISTS)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, table_name))
