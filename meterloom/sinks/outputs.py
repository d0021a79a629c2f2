"""Job output configuration: an existing base location and a table name prefix."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from meterloom.errors import InvalidOption
from meterloom.folders import Folder
from meterloom.session import make_scratch_path
from meterloom.sinks.billing_store import STORE, BillingStore
from meterloom.sinks.invoice_table import InvoiceTable
from meterloom.sinks.layouts import INVOICE_REVISION, Layout
from meterloom.sinks.tables import KeyedTable, Table

DEFAULT_PREFIX = "usage"


@dataclass(frozen=True)
class Outputs:
    """Output tables stored at ``<location>/<prefix>_<suffix>``.

    The location must exist, so a mistyped path fails fast instead of creating a second set of billing tables.
    An input file modified after it was loaded is rejected, unless ``take_rewritten`` is set to treat it as a new load.
    """

    spark: SparkSession
    location: str
    prefix: str = DEFAULT_PREFIX
    take_rewritten: bool = False

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.prefix):
            raise InvalidOption(
                f"a table prefix is a letter, then letters, digits or '_', not {self.prefix!r}"
            )
        if not self.location or not Folder(self.spark, self.location).exists():
            raise InvalidOption(f"the output location {self.location!r} does not exist")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Outputs":
        """Create empty outputs in a new scratch directory under the session's shared directory."""
        folder = Folder(spark, make_scratch_path(spark, "outputs"))
        folder.create()
        return cls(spark, folder.path)

    def path(self, suffix: str) -> str:
        """Return the path of the table with the given suffix."""
        return f"{self.location.rstrip('/')}/{self.prefix}_{suffix}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.location.rstrip('/')}/checkpoints/{self.prefix}_{stream_name}"

    def table(self, layout: Layout) -> Table:
        """Return the table for a layout, creating it if missing."""
        return Table(self.spark, self.path(layout.suffix), layout)

    def keyed_table(self, layout: Layout, key: Sequence[str]) -> KeyedTable:
        """Return the keyed table for a layout, creating it if missing."""
        return KeyedTable(self.spark, self.path(layout.suffix), layout, key)

    def billing_store(self) -> BillingStore:
        """Return the billing store, creating it if missing."""
        return BillingStore(self.spark, self.path(STORE.suffix))

    def invoices(self) -> InvoiceTable:
        """Return the invoice table, creating it if missing."""
        return InvoiceTable(self.spark, self.path(INVOICE_REVISION.suffix))
