"""Incremental ingestion that loads each input file exactly once, across reruns and as new files arrive."""

import hashlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F

from meterloom.errors import InputModifiedError
from meterloom.folders import Folder
from meterloom.operators.joins import total_bytes
from meterloom.schemas import INPUT_TABLES
from meterloom.settings import MAX_BROADCAST_BYTES
from meterloom.sinks.layouts import Layout, fields
from meterloom.sinks.outputs import Outputs
from meterloom.sinks.tables import Table
from meterloom.sources.datasets import table_path

# A batch of rows and the load label that must be used to write it to the target.
IncrementalBatch = tuple[DataFrame, str]

_FILE_FIELDS = fields("path string, length bigint, modified_us bigint")
_MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"


def read_table_incrementally(
    data_dir: str, name: str, outputs: Outputs, target: Table
) -> Iterator[IncrementalBatch]:
    """Apply ``read_incrementally`` to the named input table in ``data_dir``."""
    reader = outputs.spark.read.format("parquet").schema(INPUT_TABLES[name])
    return read_incrementally(name, table_path(data_dir, name), reader, outputs, target)


def read_incrementally(
    source_name: str,
    path: str,
    reader: DataFrameReader,
    outputs: Outputs,
    target: Table,
) -> Iterator[IncrementalBatch]:
    """Yield the batches at ``path`` that have not yet been loaded into ``target``.

    New files are first recorded by path, length and modification time in the target's manifest for
    ``source_name``. An interrupted batch is therefore retried unchanged, before any files that arrived later.

    Raises:
        InputModifiedError: if a file has changed since it was ingested. If ``outputs.take_rewritten`` is set,
            the file is treated as new instead.
    """
    spark = outputs.spark
    manifest = outputs.table(
        Layout(f"{target.layout.suffix}_{source_name}_files", _FILE_FIELDS)
    )
    source_files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            "length",
            F.unix_micros(_MODIFICATION_TIME_COLUMN).alias("modified_us"),
        )
    )
    # A target may have several source paths, and only batches from this path can be read here.
    path_hash = hashlib.sha256(
        Folder(spark, path).qualified_path().encode()
    ).hexdigest()[:12]
    committed = {load.label for load in target.loads()}
    pending = [
        load
        for load in manifest.loads()
        if load.label.startswith(path_hash) and load.label not in committed
    ]
    if (
        new_files := _find_new_files(source_files, manifest, outputs.take_rewritten)
    ) is not None:
        pending.append(manifest.append(new_files, f"{path_hash}-{uuid.uuid4().hex}"))
    for load in pending:
        yield _filter_rows_by_files(manifest.read(load), reader.load(path)), load.label


def _find_new_files(
    source_files: DataFrame, manifest: Table, allow_modified: bool
) -> DataFrame | None:
    if not manifest.loads():
        return source_files
    known_files = manifest.read()
    new_files = source_files.join(known_files, source_files.columns, "left_anti")
    if not allow_modified and (
        modified := new_files.join(known_files, "path", "left_semi").first()
    ):
        raise InputModifiedError(
            f"{modified['path']} has changed since it was loaded; deliver it under a new name"
        )
    return None if new_files.isEmpty() else new_files


def _filter_rows_by_files(files: DataFrame, df: DataFrame) -> DataFrame:
    """Keep rows from the listed files, pruning by modification time and without collecting the file list."""
    min_us, max_us, list_bytes = files.agg(
        F.min("modified_us"), F.max("modified_us"), total_bytes(files)
    ).first()
    file_keys = files.select(F.col("path").alias("file"), "modified_us")
    if list_bytes <= MAX_BROADCAST_BYTES.of(df.sparkSession):
        file_keys = F.broadcast(file_keys)
    pruned_df = df.filter(
        F.unix_micros(_MODIFICATION_TIME_COLUMN).between(min_us, max_us)
    )
    keyed_df = pruned_df.withColumns(
        {
            "file": F.col("_metadata.file_path"),
            "modified_us": F.unix_micros(_MODIFICATION_TIME_COLUMN),
        }
    )
    return keyed_df.join(file_keys, file_keys.columns, "left_semi").select(*df.columns)
