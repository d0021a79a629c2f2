"""Tests for exactly-once file ingestion across retries, newly added files and overwritten paths."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from meterloom.errors import InputModifiedError
from meterloom.plans.archive import archive_table_append
from meterloom.plans.store import billing_store_merge
from meterloom.schemas import USAGE_MESSAGES
from meterloom.streaming.billing import stream_billing_upsert
from meterloom.streaming.runner import Runner
from tests.support import (
    make_arrow_table,
    make_event,
    make_message,
    collect_rows,
    write_tables,
)


def replayed(spark, data_dir, outputs):
    return stream_billing_upsert(spark, data_dir, Runner(outputs, interval=None))


@pytest.mark.parametrize(
    "job, column",
    [(billing_store_merge, "ids"), (archive_table_append, "Id"), (replayed, "ids")],
)
def test_files_are_not_reingested_or_silently_skipped(
    spark, outputs, tmp_path, job, column
):
    data_dir = write_tables(tmp_path)

    def write_input_file(filename, event_id):
        table = make_arrow_table(
            [make_message(make_event(event_id, "10:00"), "10:00")], USAGE_MESSAGES
        )
        pq.write_table(table, tmp_path / "usage_messages.parquet" / filename)

    def run_and_collect_ids(outputs):
        return ",".join(
            ids for (ids,) in collect_rows(job(spark, data_dir, outputs), column)
        )

    write_input_file("first.parquet", "a")
    assert run_and_collect_ids(outputs) == run_and_collect_ids(outputs) == "a"
    write_input_file("second.parquet", "b")
    assert run_and_collect_ids(outputs) == "a,b"
    write_input_file("first.parquet", "c")
    with pytest.raises(InputModifiedError, match="first.parquet"):
        run_and_collect_ids(outputs)
    assert run_and_collect_ids(replace(outputs, take_rewritten=True)) == "a,b,c"
