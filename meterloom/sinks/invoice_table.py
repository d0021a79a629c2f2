"""The invoice table: the full revision history of invoice lines from streaming and batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.operators.ordered import first_per_key
from meterloom.session import materialize
from meterloom.sinks.layouts import INVOICE, INVOICE_REVISION
from meterloom.sinks.tables import Load, Table

INVOICE_LINE_KEY = ("SubscriptionId", "EventName", "WorkflowName", "WindowStart")


class InvoiceTable:
    """The invoice table at a path, created empty if missing. A revision's ``batch_id`` is its load number."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, INVOICE_REVISION)

    def revise(self, lines: DataFrame, label: str | None = None) -> Load:
        """Append a revision of each line. Expects the key columns, ``window_start_ms``, ``cost`` and ``ids``."""
        return self.table.append_numbered(lines, "batch_id", label)

    def issue(self, lines: DataFrame) -> DataFrame:
        """Append revisions for new or changed lines, and return all input lines in the ``INVOICE`` layout."""
        if not self.table.loads():
            return self.table.read(self.revise(lines)).drop("batch_id")
        lines = materialize(lines)
        invoice_struct = F.struct(*(field.column() for field in INVOICE.fields))
        latest = self.latest().select(F.struct(*INVOICE.names).alias("shown"))
        self.revise(
            lines.withColumn("shown", invoice_struct).join(latest, "shown", "left_anti")
        )
        return INVOICE.project(lines)

    def latest(self) -> DataFrame:
        """Return the latest revision of each line. Unlike the full history, this is safe to sum."""
        return first_per_key(self.table.read(), INVOICE_LINE_KEY, F.desc("batch_id"))
