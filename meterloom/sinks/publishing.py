"""Publish the outputs as catalog views that can be queried in plain SQL.

The views read the table directories directly. Files are listed on every query, so later writes are visible.
"""

from dataclasses import dataclass

from meterloom.errors import InvalidOption
from meterloom.folders import Folder
from meterloom.functions.id_lists import ESCAPED_COMMA
from meterloom.schemas import RECORD_KEY
from meterloom.sinks.billing_store import CURRENT_PARTS_SQL, RECORD_COST_SQL
from meterloom.sinks.invoice_table import INVOICE_LINE_KEY
from meterloom.sinks.layouts import METERED_EVENT
from meterloom.sinks.outputs import Outputs
from meterloom.sinks.tables import Table

_CURRENT_RECORDS_SQL = f"""
SELECT {", ".join(RECORD_KEY)}, {RECORD_COST_SQL} AS cost,
       replace(if(count(*) = 1, collect_list(ids)[0],
                  array_join(sort_array(split(array_join(collect_list(ids), ','), ',')), ',')),
               '{ESCAPED_COMMA}', ',') AS ids
FROM ({CURRENT_PARTS_SQL})
GROUP BY ALL
"""

_LATEST_REVISIONS_SQL = f"""
SELECT * EXCEPT (age)
FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(INVOICE_LINE_KEY)} ORDER BY batch_id DESC) AS age
      FROM {{history}})
WHERE age = 1
"""


@dataclass(frozen=True)
class PublishedNames:
    """The qualified names of the published views."""

    events: str
    records: str
    invoice_revisions: str
    invoices: str


def publish(outputs: Outputs, namespace: str = "default") -> PublishedNames:
    """Create or replace views of the archive, current records and invoices in an existing namespace.

    The views are ``<prefix>_MeteredEvent``, ``<prefix>_BillingStore``, ``<prefix>_Invoice`` (all revisions) and
    ``<prefix>_LatestInvoice``. They depend only on the outputs, so any session can publish them at any time.
    """
    spark = outputs.spark
    quoted_namespace = ".".join(
        "`" + part.replace("`", "``") + "`" for part in namespace.split(".")
    )
    if not spark.catalog.databaseExists(quoted_namespace):
        raise InvalidOption(f"the namespace {namespace!r} does not exist")
    store_sql, invoices_sql = (
        _build_table_scan_sql(sink.table)
        for sink in (outputs.billing_store(), outputs.invoices())
    )
    views = {
        "MeteredEvent": _build_table_scan_sql(outputs.table(METERED_EVENT)),
        "BillingStore": _CURRENT_RECORDS_SQL.format(history=f"({store_sql})"),
        "Invoice": invoices_sql,
        "LatestInvoice": _LATEST_REVISIONS_SQL.format(history=f"({invoices_sql})"),
    }
    view_names = [f"{quoted_namespace}.{outputs.prefix}_{suffix}" for suffix in views]
    for name, query in zip(view_names, views.values()):
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return PublishedNames(*view_names)


def _build_table_scan_sql(table: Table) -> str:
    """Build a query over all of a table's loads. Ensures a zero-row file exists so an empty table has a schema."""
    partition_cols = table.layout.partition_by
    placeholder_dir = Folder(
        table.spark,
        table.folder.child(
            "/".join(f"{name}=none" for name in ("load", *partition_cols))
        ),
    )
    data_cols = [name for name in table.layout.names if name not in partition_cols]
    if not any(name.endswith(".parquet") for name in placeholder_dir.names()):
        table.read().select(data_cols).limit(0).write.mode("append").parquet(
            placeholder_dir.path
        )
    return f"SELECT {', '.join(data_cols)} FROM parquet.`{table.folder.qualified_path().replace('`', '``')}`"
