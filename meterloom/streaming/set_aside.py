"""Side outputs that store and count the rows a stream excludes, such as malformed lines and late events."""

from pyspark.sql import DataFrame

from meterloom.sinks.layouts import Layout
from meterloom.streaming.runner import Batch, Runner


class SideOutputTable:
    """A side output table that reports its cumulative row count as a metric. The count is restored on restart."""

    def __init__(self, runner: Runner, layout: Layout, counter_name: str) -> None:
        self._table = runner.outputs.table(layout)
        self._report = runner.report
        self._counter = counter_name
        self._total = self._table.read().count() if self._table.loads() else 0

    def add(self, df: DataFrame, batch: Batch, row_count: int | None = None) -> None:
        """Idempotently append and count a batch's rows. Pass ``row_count`` if it is already known."""
        if row_count != 0 and not self._table.find(batch.label):
            load = self._table.append(df, batch.label)
            self._total += row_count or self._table.read(load).count()
        self._report(self._counter, self._total)
