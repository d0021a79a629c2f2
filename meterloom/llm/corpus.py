"""Readers for the tables in a corpus directory, and fold assignment for train/evaluation splits."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.errors import InvalidOption
from meterloom.sources.datasets import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, which covers a subset of the documents: ``doc_id``, ``quality`` and ``toxic``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold by CRC32. Rows with a null id belong to every fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True)
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InvalidOption(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)
