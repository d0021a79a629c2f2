"""Tables stored as directories of labelled loads, with atomic and idempotent writes.

Each load is written to a hidden staging directory and committed by a rename. Its label identifies the
input, such as a micro-batch, and serves as an idempotency key. Loads are immutable: an overwrite is a
new load that supersedes earlier ones. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.errors import ConcurrentWriteError, InvalidOption
from meterloom.folders import Folder
from meterloom.operators.ordered import first_per_key
from meterloom.sinks.layouts import Field, Layout

_LABEL = r"[A-Za-z0-9_.-]+"
_LOAD_DIR_PATTERN = re.compile(rf"load=(\d+)-(\d+)-({_LABEL})")
_NUMBERED_LABEL = re.compile(r"(.+)\.\d+")

# Renaming the staging directory commits the write, so no _SUCCESS marker is needed.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# A Parquet page is the smallest unit of a sorted file that a reader can skip.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}


@dataclass(frozen=True)
class Load:
    """A single write, covering the loads numbered ``first`` to ``number``. A plain append covers only itself."""

    number: int
    first: int
    label: str

    @property
    def folder(self) -> str:
        """The name of the load's directory, which Spark reads as a partition."""
        return f"load={self.number:010d}-{self.first:010d}-{self.label}"

    @property
    def span(self) -> int:
        """The number of loads this load covers."""
        return self.number - self.first + 1

    @property
    def series(self) -> str | None:
        """The writer prefix of a ``<writer>.<number>`` label. Only a writer's latest label can be retried."""
        match = _NUMBERED_LABEL.fullmatch(self.label)
        return match and match[1]


class Table:
    """A table with a declared layout, created if it does not exist."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout) -> None:
        self.spark = spark
        self.layout = layout
        self.folder = Folder(spark, path)
        self._written_here: set[Load] = set()
        stored_schema = self.folder.remember("_schema", layout.schema)
        if stored_schema != layout.schema:
            raise InvalidOption(
                f"{path} has the columns ({stored_schema}), not ({layout.schema})"
            )

    def append(self, df: DataFrame, label: str | None = None) -> Load:
        """Append rows, unless a load with this label is already committed."""
        return self._write(label, lambda load_number: self.layout.project(df))

    def append_numbered(
        self, df: DataFrame, column: str, label: str | None = None
    ) -> Load:
        """Like ``append``, but also write the load number to ``column`` in every row."""
        return self._write(
            label,
            lambda load_number: self.layout.project(
                df.withColumn(column, F.lit(load_number))
            ),
        )

    def replace(self, df: DataFrame, label: str | None = None) -> Load:
        """Overwrite the table, unless a load with this label is already committed."""
        return self._write(label, lambda load_number: self.layout.project(df), first=0)

    def read(self, *loads: Load) -> DataFrame:
        """Read a snapshot of the given loads, by default all active ones. Later writes do not affect it."""
        paths = [self.path_of(load) for load in loads or self.live_loads()] or [
            self.folder.path
        ]
        reader = self.spark.read.format(self.layout.format).schema(self.layout.schema)
        return (
            reader.option("basePath", self.folder.path)
            .load(paths)
            .selectExpr(*self.layout.names)
        )

    def path_of(self, load: Load) -> str:
        """Return the path of a load's directory."""
        return self.folder.child(load.folder)

    def loads(self) -> list[Load]:
        """List all committed loads, oldest first."""
        matches = map(_LOAD_DIR_PATTERN.fullmatch, self.folder.names())
        return [
            Load(int(match[1]), int(match[2]), match[3]) for match in matches if match
        ]

    def find(self, label: str) -> Load | None:
        """Return the load with the given label, or None."""
        return next((load for load in self.loads() if load.label == label), None)

    def live_loads(self) -> list[Load]:
        """List the active (not superseded) loads, oldest first."""
        return _get_active_loads(self.loads())

    def discard_superseded(self, grace_loads: int = 0) -> None:
        """Delete loads written by this instance that were superseded at least ``grace_loads`` loads ago.

        Loads from other runs are retained. If a label could be retried, its empty directory remains as a tombstone.
        """
        loads = self.loads()
        past_grace = [
            load for load in loads if load.number <= loads[-1].number - grace_loads
        ]
        latest_by_series = {load.series: load for load in loads}
        for load in self._written_here.intersection(past_grace).difference(
            _get_active_loads(past_grace)
        ):
            load_dir = Folder(self.spark, self.path_of(load))
            for name in load_dir.names():
                load_dir.delete(name)
            if not load.series:
                self._written_here.remove(load)
            elif load != latest_by_series[load.series]:
                self.folder.delete(load.folder)
                self._written_here.remove(load)

    def _write(
        self,
        label: str | None,
        build_df: Callable[[int], DataFrame],
        first: int | None = None,
    ) -> Load:
        label = label or uuid.uuid4().hex
        if not re.fullmatch(_LABEL, label):
            raise InvalidOption(
                f"a load label holds only letters, digits, '_', '.' and '-', not {label!r}"
            )
        existing_loads = self.loads()
        for load in existing_loads:
            if load.label == label:
                return load
        load_number = existing_loads[-1].number + 1 if existing_loads else 1
        load = Load(load_number, load_number if first is None else first, label)
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        df = build_df(load_number)
        options = _NO_SUCCESS_MARKER_OPTIONS
        if self.layout.sort_by:
            df = df.sortWithinPartitions(
                *self.layout.partition_by, *self.layout.sort_by
            )
            options = options | _SMALL_PAGE_OPTIONS
        if self.layout.compression:
            options = options | {"compression": self.layout.compression}
        writer = df.write.format(self.layout.format).partitionBy(
            *self.layout.partition_by
        )
        try:
            writer.save(self.folder.child(staging_dir), **options)
            if self.loads()[-1:] != existing_loads[-1:]:
                raise ConcurrentWriteError(
                    f"another job wrote to {self.folder.path} meanwhile; run this one again"
                )
            self.folder.rename(staging_dir, load.folder)
        except Exception:
            self.folder.delete(staging_dir)
            raise
        self._written_here.add(load)
        return load


def get_latest_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``version`` for each key."""
    return first_per_key(df, key, F.desc("version"))


class KeyedTable(Table):
    """A merge-on-read table with last-write-wins semantics per key.

    An upsert appends only its own rows, tagged with a ``version``, regardless of table size. Readers select
    the latest version of each key. Tiered compaction repeatedly merges ``FOLD_WIDTH`` loads of similar span
    into one, so the number of active loads is logarithmic in the number of upserts.
    """

    FOLD_WIDTH = 4

    # Retain a superseded load for this many further loads, so in-flight reads can finish.
    GRACE_LOADS = 64

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout, key: Sequence[str]
    ) -> None:
        super().__init__(
            spark,
            path,
            layout.plus(Field("version", "bigint"), Field("removed", "boolean")),
        )
        self.key = tuple(key)

    def upsert(
        self, df: DataFrame, label: str | None = None, remove: Column | bool = False
    ) -> Load:
        """Upsert rows, which must be unique per key. Rows matching ``remove`` delete their key."""
        load = self.append_numbered(
            df.withColumn("removed", F.lit(remove)), "version", label
        )
        while tier := self._full_tier():
            self._fold(first=tier[0].first)
            self.discard_superseded(self.GRACE_LOADS)
        return load

    def current(self, where: Column | bool = True) -> DataFrame:
        """Return the latest row for each non-deleted key. Predicates on the key are pushed down to the scan."""
        latest_df = get_latest_per_key(self.read().filter(F.lit(where)), self.key)
        return latest_df.filter(~F.col("removed")).drop("version", "removed")

    def compact(self) -> Load:
        """Compact the full history into a single load containing the current rows."""
        return self._fold(first=0)

    def _full_tier(self) -> list[Load]:
        latest = self.live_loads()[-self.FOLD_WIDTH :]
        return (
            latest
            if len(latest) == self.FOLD_WIDTH and latest[0].span < 2 * latest[-1].span
            else []
        )

    def _fold(self, first: int) -> Load:
        # List the loads inside the write, so a concurrent commit is detected rather than lost.
        def build_compacted_df(load_number: int) -> DataFrame:
            loads = [load for load in self.live_loads() if load.number >= first]
            latest_df = get_latest_per_key(self.read(*loads), self.key)
            return latest_df.filter(~F.col("removed")) if first <= 1 else latest_df

        return self._write(
            f"fold.{max((load.number for load in self.loads()), default=0)}",
            build_compacted_df,
            first,
        )


def _get_active_loads(loads: list[Load]) -> list[Load]:
    active_loads: list[Load] = []
    for load in reversed(loads):
        if not active_loads or load.number < active_loads[-1].first:
            active_loads.append(load)
    return active_loads[::-1]
