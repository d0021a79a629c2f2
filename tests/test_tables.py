"""Tests that table writes are idempotent and atomic, and never delete data written by another run."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterloom.errors import ConcurrentWriteError, InvalidOption
from meterloom.sinks.layouts import Field, Layout, fields
from meterloom.sinks.outputs import Outputs
from tests.support import make_df, collect_rows

KEY_VALUE_LAYOUT = Layout("Pair", fields("key string, value bigint"))


@pytest.fixture
def pairs(spark):
    return lambda **values: make_df(
        spark, list(values.items()), KEY_VALUE_LAYOUT.schema
    )


def test_layout_defines_table_name_schema_and_projection(spark, outputs, pairs):
    layout = Layout(
        "Doubled",
        (
            Field("Key", "string", "key"),
            Field("Twice", "string", lambda: F.col("value") * 2),
        ),
    )
    table = outputs.table(layout)
    assert table.read().isEmpty()
    table.append(pairs(a=21))
    assert collect_rows(
        spark.read.parquet(f"{outputs.location}/usage_Doubled"), "Key", "Twice"
    ) == [("a", "42")]


def test_table_rejects_schema_mismatch(outputs):
    outputs.table(KEY_VALUE_LAYOUT)
    with pytest.raises(InvalidOption, match="has the columns"):
        outputs.table(KEY_VALUE_LAYOUT.plus(Field("extra", "int")))


@pytest.mark.parametrize(
    "folder, prefix", [("missing", "usage"), (".", ""), (".", "a/b")]
)
def test_outputs_reject_missing_location_or_invalid_prefix(
    spark, tmp_path, folder, prefix
):
    with pytest.raises(InvalidOption):
        Outputs(spark, str(tmp_path / folder), prefix)


def test_append_is_idempotent_per_label(outputs, pairs):
    outputs.table(KEY_VALUE_LAYOUT).append(pairs(a=1), "first")
    outputs.table(KEY_VALUE_LAYOUT).append(pairs(a=1), "first")
    outputs.table(KEY_VALUE_LAYOUT).append(pairs(a=1, b=2), "second")
    assert collect_rows(outputs.table(KEY_VALUE_LAYOUT).read()) == [
        ("a", 1),
        ("a", 1),
        ("b", 2),
    ]


def test_failed_load_rolls_back_and_can_be_retried(outputs, pairs):
    table = outputs.table(KEY_VALUE_LAYOUT)
    failing_df = (
        pairs(a=1, b=2)
        .repartition(2)
        .withColumn("value", F.assert_true(F.col("key") == "a"))
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "load")
    assert table.folder.names() == ["_schema"]
    table.append(pairs(a=1, b=2), "load")
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]


def test_load_is_not_committed_after_concurrent_write(outputs, pairs):
    def write_concurrently_and_get_value():
        outputs.table(KEY_VALUE_LAYOUT).append(pairs(other=1))
        return F.col("value")

    racing_layout = Layout(
        KEY_VALUE_LAYOUT.suffix,
        (
            KEY_VALUE_LAYOUT.fields[0],
            Field("value", "bigint", write_concurrently_and_get_value),
        ),
    )
    with pytest.raises(ConcurrentWriteError):
        outputs.table(racing_layout).append(pairs(mine=1))
    assert collect_rows(outputs.table(KEY_VALUE_LAYOUT).read()) == [("other", 1)]


def test_replace_preserves_reader_snapshot(outputs, pairs):
    table = outputs.table(KEY_VALUE_LAYOUT)
    table.append(pairs(a=1))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_discard_superseded_deletes_only_loads_from_current_run(outputs, pairs):
    other_run_load = outputs.table(KEY_VALUE_LAYOUT).append(pairs(a=1))
    table = outputs.table(KEY_VALUE_LAYOUT)
    superseded_load = table.replace(pairs(a=2), "own")
    live_load = table.replace(pairs(a=3))
    table.discard_superseded()
    assert [
        any(Path(table.path_of(load)).iterdir())
        for load in (other_run_load, superseded_load, live_load)
    ] == [True, False, True]
    table.replace(pairs(a=2), "own")
    assert collect_rows(table.read()) == [("a", 3)]


def test_last_write_wins_across_compactions(outputs, pairs):
    table = outputs.keyed_table(KEY_VALUE_LAYOUT, ["key"])
    table.FOLD_WIDTH = 2
    for values in ({"a": 1, "b": 1}, {"a": 2, "c": 1}, {"b": 0}, {"c": 2}, {"d": 1}):
        table.upsert(pairs(**values), remove=F.col("value") == 0)
    assert (collect_rows(table.current()), len(table.live_loads())) == (
        [("a", 2), ("c", 2), ("d", 1)],
        2,
    )
    table.compact()
    assert (collect_rows(table.current()), table.read().count()) == (
        [("a", 2), ("c", 2), ("d", 1)],
        3,
    )


def test_compaction_limits_versions_and_directories_in_long_stream(outputs, pairs):
    table = outputs.keyed_table(KEY_VALUE_LAYOUT, ["key"])
    table.FOLD_WIDTH, table.GRACE_LOADS = 2, 0
    for batch_id in range(16):
        table.upsert(pairs(a=batch_id), f"stream.{batch_id}")
        assert len(table.live_loads()) <= 4 and len(table.loads()) <= 6
    table.upsert(pairs(a=-1), "stream.15")
    assert collect_rows(table.read(), "value") == [(15,)]
