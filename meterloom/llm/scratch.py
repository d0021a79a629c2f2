"""Temporary tables on shared storage that truncate lineage and survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.folders import Folder
from meterloom.session import make_scratch_path, temporary_settings

# A row can be several megabytes, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

# Shuffle files are never read again once the table is written, so they can be cleaned up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Scratch:
    """A new directory for temporary tables. As a context manager, it deletes the tables it wrote on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, make_scratch_path(spark, purpose))
        self._written: list[str] = []

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a temporary Parquet table and read it back."""
        self._written.append(f"table-{len(self._written)}")
        path = self._folder.child(self._written[-1])
        with temporary_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for name in self._written:
            self._folder.delete(name)
