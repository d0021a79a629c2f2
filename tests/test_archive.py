"""Tests for the tables written by the archive jobs. The malformed lines are synthetic."""

import logging
from pathlib import Path

import pytest

from meterloom.errors import InvalidOption
from meterloom.operators.parsing import parse_valid_events
from meterloom.plans import archive, billing, ingestion
from meterloom.plans.backfill import backfill
from meterloom.schemas import EVENT_FIELDS
from meterloom.sinks.billing_store import BillingStore
from meterloom.sinks.layouts import EVENT_ARCHIVE, METERED_EVENT, REJECTED_LINE
from meterloom.sources import datasets
from tests.support import make_event, to_csv_line, collect_rows


def test_catch_up_is_idempotent(spark, outputs, awkward_dir):
    appended = archive.archive_catch_up(spark, awkward_dir, outputs)
    assert archive.archive_catch_up(spark, awkward_dir, outputs).isEmpty()
    original = datasets.metered_events(spark, awkward_dir)
    assert collect_rows(outputs.table(EVENT_ARCHIVE).read()) == collect_rows(
        original.union(appended)
    )


def test_compaction_deduplicates_events_and_overwrites_on_rerun(
    spark, outputs, awkward_dir
):
    for _ in range(2):
        archive.archive_compaction(spark, awkward_dir, outputs)
    table = outputs.table(archive.COMPACTED_EVENT)
    assert collect_rows(table.read(), *EVENT_FIELDS) == collect_rows(
        datasets.metered_events(spark, awkward_dir).distinct()
    )
    assert (Path(table.path_of(*table.live_loads())) / "event_date=2024-01-31").is_dir()


def test_rebuild_overwrites_previous_output(spark, outputs, awkward_dir, empty_dir):
    assert not billing.billing_rebuild(spark, awkward_dir, outputs).isEmpty()
    billing.billing_rebuild(spark, empty_dir, outputs)
    assert outputs.table(billing.REBUILT_RECORD).read().isEmpty()


def test_exported_lines_and_unserializable_events_reconstruct_archive(
    spark, outputs, awkward_dir
):
    archive.archive_replay_export(spark, awkward_dir, outputs)
    parsed = parse_valid_events(outputs.table(archive.REPLAY_LINE).read()).select(
        *EVENT_FIELDS
    )
    reconstructed = parsed.union(outputs.table(archive.UNSERIALIZABLE_EVENT).read())
    assert collect_rows(reconstructed.fillna("")) == collect_rows(
        datasets.metered_events(spark, awkward_dir).fillna("")
    )


def test_recovery_moves_quarantined_lines_to_archive_exactly_once(
    spark, outputs, awkward_dir
):
    rejected_count = ingestion.rejected_lines(spark, awkward_dir, outputs).count()
    for _ in range(2):
        recovered_count = ingestion.recover_from_quarantine(outputs).count()
        assert 0 < recovered_count == outputs.table(METERED_EVENT).read().count()
        assert (
            outputs.table(REJECTED_LINE).read().count()
            == rejected_count - recovered_count
        )


def totals(result):
    return collect_rows(result, "archived_events", "billing_records", "cost")


def test_backfill_ingests_each_file_once(outputs, tmp_path, caplog):
    caplog.set_level(logging.INFO, "meterloom")
    text = f"{to_csv_line(make_event('b', '10:00'))}\r\nbroken\r{to_csv_line(make_event('x', '10:00', 'Login'))}\n"
    (tmp_path / "day [1], {50%}.txt").write_bytes(text.encode())
    for _ in range(2):
        assert totals(backfill(str(tmp_path), outputs)) == [(2, 1, 1050.0)]
    assert caplog.messages == ["ParseErrors=1"]
    (tmp_path / "day2.txt").write_text(to_csv_line(make_event("a", "10:05")))
    assert totals(backfill(str(tmp_path), outputs)) == [(3, 1, 2100.0)]
    assert collect_rows(outputs.billing_store().records(), "ids") == [("a,b",)]
    assert collect_rows(outputs.table(REJECTED_LINE).read()) == [
        (None, "broken", "too_few_fields")
    ]


def test_backfill_resumes_after_failure(outputs, tmp_path, monkeypatch):
    def fail(*args):
        raise OSError("the store is unreachable")

    (tmp_path / "one.txt").write_text(to_csv_line(make_event("a", "10:00")))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BillingStore, "add", fail)
        backfill(str(tmp_path), outputs)
    (tmp_path / "two.txt").write_text(to_csv_line(make_event("b", "11:00")))
    assert totals(backfill(str(tmp_path), outputs)) == [(2, 2, 2100.0)]


def test_incremental_backfill_does_not_read_existing_archive(outputs, tmp_path):
    (tmp_path / "one.txt").write_text(to_csv_line(make_event("a", "10:00")))
    backfill(str(tmp_path), outputs)
    for archive_file in Path(outputs.path(METERED_EVENT.suffix)).rglob("*.parquet"):
        archive_file.write_text("corrupted on purpose for the test")
    (tmp_path / "two.txt").write_text(to_csv_line(make_event("b", "10:00")))
    backfill(str(tmp_path), outputs)
    assert collect_rows(outputs.billing_store().records(), "ids") == [("a,b",)]


def test_backfill_accepts_empty_directory_and_rejects_missing_directory(
    outputs, tmp_path
):
    assert backfill(str(tmp_path), outputs).isEmpty()
    with pytest.raises(InvalidOption):
        backfill(str(tmp_path / "missing"), outputs)
