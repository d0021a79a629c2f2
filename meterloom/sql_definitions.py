"""Reference queries in DuckDB SQL that define what the jobs compute. Tests compare each job with its query.

A job's query is ``sql/<job>.sql`` in the job's package. It may reference the input tables and the shared
views in ``operators/sql``.
"""

import re
from collections.abc import Callable
from importlib.resources import files

# In dependency order: each view may reference earlier ones.
SHARED_VIEWS = (
    "billable_names",
    "messages",
    "split_messages",
    "streamed_events",
    "live_records",
    "archived_events",
    "archive_records",
    "stored_ids",
    "newest_prices",
    "step_pairs",
)


def get_job_sql(job: Callable) -> str:
    """Return the self-contained reference query for a job function."""
    package = job.__module__.rpartition(".")[0]
    return with_shared_views(_read_sql(package, job.__name__))


def with_shared_views(query: str, **view_overrides: str) -> str:
    """Prepend the shared views that a query depends on as CTEs. Any view can be overridden by name."""
    ctes: list[str] = []
    for name in reversed(SHARED_VIEWS):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *ctes)):
            body = view_overrides.get(name) or _read_sql("meterloom.operators", name)
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{body})")
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"


def _read_sql(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
