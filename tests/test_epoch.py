"""Tests that calendar arithmetic matches Python's across the full supported range of years."""

import random

from pyspark.sql import functions as F

from meterloom.functions import epoch
from meterloom.policy import MONTHLY_POLICY, STANDARD_POLICY
from tests.support import make_df, label, ms, collect_rows


def make_timestamps_df(spark, *values):
    return make_df(spark, [(value,) for value in values], "ms bigint")


def test_formatted_timestamps_and_windows_match_python(spark):
    rng = random.Random(0)
    session_dst_gap_ms = ms("2024-09-29 03:00")
    values = [
        epoch.MIN_EPOCH_MS,
        epoch.MAX_EPOCH_MS,
        -1,
        0,
        ms("1582-10-10"),
        session_dst_gap_ms,
    ]
    values += [
        rng.randint(epoch.MIN_EPOCH_MS, epoch.MAX_EPOCH_MS) for _ in range(2_000)
    ]
    epoch_ms = F.col("ms")
    result = make_timestamps_df(spark, *values).select(
        epoch_ms,
        epoch.format_timestamp(epoch_ms),
        epoch.format_month(epoch.utc_month(epoch_ms)),
        STANDARD_POLICY.windows.start(epoch_ms),
        epoch.parse_timestamp(epoch.format_timestamp(epoch_ms)),
    )
    assert collect_rows(result) == sorted(
        (v, label(v), f"{label(v)[5:7]}-{label(v)[:4]}", v - v % 600_000, v)
        for v in values
    )


def test_monthly_window_includes_first_and_last_millisecond(spark):
    epoch_ms = F.col("ms")
    february = make_timestamps_df(
        spark, ms("2024-02-01"), ms("2024-02-29 23:59:59.999")
    )
    result = february.select(
        MONTHLY_POLICY.windows.start(epoch_ms),
        MONTHLY_POLICY.windows.end(epoch_ms),
        MONTHLY_POLICY.deadline(epoch_ms),
    )
    assert (
        collect_rows(result)
        == [(ms("2024-02-01"), ms("2024-03-01"), ms("2024-03-04"))] * 2
    )


def test_local_month_respects_daylight_saving_time(spark):
    timestamps = [
        "2023-11-01 04:59:59.999",
        "2023-11-01 05:00",
        "2023-12-01 05:59:59.999",
        "2023-12-01 06:00",
    ]
    month = epoch.format_month(epoch.local_month(F.col("ms"), "America/Chicago"))
    rows = collect_rows(make_timestamps_df(spark, *map(ms, timestamps)), "ms", month)
    assert [month_label for _, month_label in rows] == [
        "10-2023",
        "11-2023",
        "11-2023",
        "12-2023",
    ]


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    invalid_timestamps = [
        "2024-02-30 00:00:00.000",
        "0000-01-01 00:00:00.000",
        "2024-01-01 24:00:00.000",
        "2024-01-01 00:00:60.000",
        "2024-01-01 00:00:00.00",
        "2024-01-01 00:00:00.000\n",
        "2024-01-01T00:00:00.000",
        "",
        None,
    ]
    parsed = make_df(
        spark, [(text,) for text in invalid_timestamps], "text string"
    ).select(epoch.parse_timestamp(F.col("text")))
    assert collect_rows(parsed) == [(None,)] * len(invalid_timestamps)
