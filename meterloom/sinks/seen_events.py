"""A table-backed deduplication store for event histories too large to keep in streaming state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions import epoch
from meterloom.operators.joins import salted_join
from meterloom.operators.skew import detect_skew
from meterloom.operators.spans import build_range_predicate
from meterloom.schemas import EVENT_FIELDS, METERED_EVENTS
from meterloom.sinks.layouts import Field, Layout, fields
from meterloom.sinks.outputs import Outputs


class SeenEvents:
    """Previously seen events, partitioned by month and sorted by timestamp.

    Duplicates share a timestamp, so a batch is compared only against the time ranges it covers.
    """

    def __init__(self, outputs: Outputs, suffix: str) -> None:
        month_field = Field(
            "event_month",
            "int",
            lambda: epoch.month_index(epoch.utc_date(F.col("timestamp_ms"))),
        )
        columns = (*fields(METERED_EVENTS), month_field)
        layout = Layout(
            suffix,
            columns,
            ("event_month",),
            sort_by=("timestamp_ms",),
            compression="zstd",
        )
        self.table = outputs.table(layout)

    def add(self, events: DataFrame, label: str) -> None:
        """Append events, which must have valid timestamps and no nulls. Idempotent per label.

        Events are written without repartitioning or deduplication to avoid shuffling a large history.
        """
        self.table.append(events, label)

    def nearby(self, events: DataFrame) -> DataFrame:
        """Return stored events between each day's minimum and maximum timestamp in ``events``."""
        ms = F.col("timestamp_ms")
        day = epoch.utc_date(F.col("timestamp_ms"))
        # The collect is bounded: years 1 to 9999 contain fewer than 3.7 million days.
        daily_stats = (
            events.groupBy(day)
            .agg(F.min(epoch.month_index(day)), F.min(ms), F.max(ms) + 1)
            .collect()
        )
        in_months = F.col("event_month").isin(
            sorted({month for _, month, *_ in daily_stats})
        )
        in_ranges = build_range_predicate(
            "timestamp_ms", [(start_ms, end_ms) for *_, start_ms, end_ms in daily_stats]
        )
        return self.table.read().filter(in_months & in_ranges).select(*EVENT_FIELDS)

    def unseen(self, events: DataFrame) -> DataFrame:
        """Return events not already stored, keeping duplicates within the input. Scans ``events`` three times."""
        return salted_join(
            events,
            self.nearby(events).distinct(),
            detect_skew(events, EVENT_FIELDS),
            "left_anti",
        )

    def as_stream(self) -> DataFrame:
        """Read the stored events as a streaming DataFrame."""
        reader = self.table.spark.readStream.schema(METERED_EVENTS).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.table.folder.path)
