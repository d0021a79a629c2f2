"""Declarative table layouts, each defining a table's name, schema and projection from input rows."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions import epoch
from meterloom.schemas import METERED_EVENTS


@dataclass(frozen=True)
class Field:
    """A table column.

    Attributes:
        name: the column name in the table.
        type: the Spark SQL type.
        value: the source column name, or a function that returns an expression over the input
            row and its window. Defaults to the input column with the same name.
    """

    name: str
    type: str
    value: str | Callable[[], Column] | None = None

    def column(self) -> Column:
        """Return the source expression, cast to the field's type and aliased to its name."""
        if callable(self.value):
            return self.value().cast(self.type).alias(self.name)
        # Use one JVM call instead of several, since this runs for every column of every batch.
        return F.expr(
            f"CAST(`{self.value or self.name}` AS {self.type}) AS `{self.name}`"
        )


def fields(schema: str) -> tuple[Field, ...]:
    """Parse flat DDL such as ``"id string, cost double"`` into fields sourced from columns of the same name."""
    return tuple(Field(*column_def.split()) for column_def in schema.split(","))


@dataclass(frozen=True)
class Layout:
    """A table's name suffix, columns, partition columns, file format, sort order and compression codec."""

    suffix: str
    fields: tuple[Field, ...]
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    sort_by: tuple[str, ...] = ()
    compression: str | None = None

    @property
    def names(self) -> list[str]:
        """The column names in declared order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The table's schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def project(self, df: DataFrame) -> DataFrame:
        """Project the input onto the table's schema."""
        return df.select(*(field.column() for field in self.fields))

    def plus(self, *extra_fields: Field) -> "Layout":
        """Return a copy of this layout with the given fields appended."""
        return replace(self, fields=(*self.fields, *extra_fields))


# The archive for warehouse users: every valid event, with all columns as strings.
METERED_EVENT = Layout(
    "MeteredEvent",
    (
        Field("Id", "string", "id"),
        Field("EventName", "string", "event_name"),
        Field("WorkflowName", "string", "workflow_name"),
        Field("UserName", "string", "user_name"),
        Field("SubscriptionId", "string", "subscription_id"),
        Field("CorrelationId", "string", "correlation_id"),
        Field("Timestamp", "string", "timestamp_ms"),
    ),
)

# The typed archive read by batch jobs.
EVENT_ARCHIVE = Layout("EventArchive", fields(METERED_EVENTS))

REJECTED_LINE = Layout(
    "RejectedLine", fields("message_id bigint, line string, reject_reason string")
)

BILLING_RECORD = Layout(
    "BillingRecord",
    (
        Field("SubscriptionId", "string", "subscription_id"),
        Field("EventName", "string", "event_name"),
        Field("WorkflowName", "string", "workflow_name"),
        Field("Cost", "double", "cost"),
        Field("Ids", "string", "ids"),
    ),
)

# An invoice line as exposed to downstream consumers.
INVOICE = Layout(
    "Invoice",
    (
        *BILLING_RECORD.fields,
        Field(
            "WindowStart",
            "string",
            lambda: epoch.format_timestamp(F.col("window_start_ms")),
        ),
    ),
)

# The storage layout. Revisions are appended, so ``batch_id`` identifies the write that produced each row.
INVOICE_REVISION = INVOICE.plus(Field("batch_id", "bigint"))


def archived_events(df: DataFrame) -> DataFrame:
    """Convert rows in the ``METERED_EVENT`` layout to typed events."""
    renamed = df.select(
        *(F.col(field.name).alias(field.value) for field in METERED_EVENT.fields)
    )
    return EVENT_ARCHIVE.project(renamed)
