"""Tests that all sources produce the same message columns and that replay preserves publish order."""

import os
from collections import Counter

import pytest

from meterloom.errors import InvalidOption
from meterloom.sources import datasets
from meterloom.sources.replay import (
    REPLAYED_MESSAGE,
    read_ordered_topic,
    read_unordered_topic,
)
from meterloom.sources.topics import parse_kafka_records, open_topic
from meterloom.streaming.runner import await_all
from tests.support import collect_rows

COLUMNS = ("message_ms", "message_id", "line")


def collect_batches(messages, runner):
    batches = []
    await_all(
        runner.start(
            "reader",
            messages,
            lambda batch_df, batch: batches.append(collect_rows(batch_df, *COLUMNS)),
        )
    )
    return batches


def test_ordered_replay_emits_all_messages_in_order(spark, runner, awkward_dir):
    batches = collect_batches(
        read_ordered_topic(awkward_dir, runner.outputs, min_batches=5), runner
    )
    assert len(batches) == 5
    assert sum(batches, []) == collect_rows(
        datasets.usage_messages(spark, awkward_dir), *COLUMNS
    )


@pytest.mark.parametrize("tables, n_batches", [("one file", 1), ("many files", 3)])
def test_unordered_replay_streams_table_without_staging(
    spark, runner, data_root, awkward_dir, tables, n_batches
):
    data_dir = {"one file": f"{data_root}/sf0.001", "many files": awkward_dir}[tables]
    messages = datasets.usage_messages(spark, data_dir)
    batches = collect_batches(read_unordered_topic(spark, data_dir), runner)
    assert len(batches) == n_batches and Counter(sum(batches, [])) == Counter(
        collect_rows(messages, *COLUMNS)
    )
    assert not runner.outputs.table(REPLAYED_MESSAGE).loads()


def test_text_source_uses_file_mtime_as_publish_time(spark, runner, tmp_path):
    (tmp_path / "usage.txt").write_text("one\ntwo\n")
    os.utime(tmp_path / "usage.txt", (5, 5))
    assert collect_batches(open_topic(spark, f"text:{tmp_path}"), runner) == [
        [(5_000, None, "one"), (5_000, None, "two")]
    ]


def test_kafka_records_use_header_timestamp_with_broker_fallback(spark):
    records = spark.sql(
        """SELECT partition, offset, binary(text) AS value, timestamp_millis(9) AS timestamp,
                  transform(stamps, stamp -> struct('timestamp_ms' AS key, binary(stamp) AS value)) AS headers
           FROM VALUES (0, 1L, 'stamped', array('1', '5')), (1, 1L, 'bare', NULL),
                       (0, 2L, 'garbled', array('soon')), (0, 3L, NULL, array()), (0, 4L, 'ahead', array('600010'))
                AS record (partition, offset, text, stamps)"""
    )
    assert collect_rows(parse_kafka_records(records), *COLUMNS, "clock_ms") == [
        (5, 1, "stamped", 5),
        (9, 2, "garbled", 9),
        (9, 3, None, 9),
        (9, 2**48 + 1, "bare", 9),
        (600_010, 4, "ahead", None),
    ]


@pytest.mark.parametrize(
    "source",
    ["", "folder", "text:", "csv:folder", "kafka:host:9092", "parquet:no/such/folder"],
)
def test_invalid_sources_are_rejected(spark, source):
    with pytest.raises(InvalidOption):
        open_topic(spark, source)
