"""Tests for the CLI, run in-process against the test Spark session."""

import os

import pytest

from meterloom import cli
from meterloom.sinks.layouts import METERED_EVENT
from meterloom.sinks.outputs import Outputs
from tests.support import make_event, to_csv_line, make_message, ms, collect_rows


def test_serve_applies_policy_options_and_resumes(spark, outputs, tmp_path):
    (tmp_path / "usage.txt").write_text(
        f"{to_csv_line(make_event('a', '10:00', 'Login'))}\n{to_csv_line(make_event('b', '10:00'))}\n"
    )
    os.utime(tmp_path / "usage.txt", ns=(0, ms("2016-08-02") * 1_000_000))
    command = f"serve --source text:{tmp_path} --output {outputs.location} --prefix acme --once"
    for _ in range(2):
        cli.main(
            f"{command} --billable Login --unit-cost 2.5 --window month --lateness 3d".split()
        )
    prefixed_outputs = Outputs(spark, outputs.location, "acme")
    assert collect_rows(prefixed_outputs.billing_store().records()) == [
        ("2016-07-01 00:00:00.00007-2016", "s", "Login", "wf", 2.5, "a")
    ]
    assert prefixed_outputs.table(METERED_EVENT).read().count() == 2


def test_late_events_can_be_captured_settled_and_compacted(outputs, topic):
    topic.publish(
        make_message(make_event("", "10:00"), "10:00"),
        make_message(make_event("late", "10:00"), "12:00"),
    )
    stream_args = f"--source parquet:{topic.folder} --once"
    for command in (
        f"stream billing {stream_args}",
        f"stream late-capture {stream_args}",
        "settle",
        "compact",
        "settle",
    ):
        cli.main(f"{command} --output {outputs.location}".split())
    assert collect_rows(outputs.billing_store().records(), "cost", "ids") == [
        (2100.0, ",late")
    ]


def test_store_can_be_repaired_invoiced_and_published(spark, outputs, tmp_path):
    (tmp_path / "old usage in a new file.txt").write_text(
        to_csv_line(make_event("a", "10:00"))
    )
    for command in (
        f"serve --source text:{tmp_path} --once",
        "repair",
        "invoice",
        "publish",
    ):
        cli.main(f"{command} --output {outputs.location} --prefix shown".split())
    assert collect_rows(spark.sql("SELECT Cost, Ids FROM shown_LatestInvoice")) == [
        (1050.0, "a")
    ]


def test_run_writes_result_and_prints_output_path(spark, outputs, awkward_dir, capsys):
    cli.main(
        f"run lateness_what_if --data {awkward_dir} --output {outputs.location}".split()
    )
    assert spark.read.parquet(capsys.readouterr().out.split()[-1]).count() == 7


def test_jobs_are_listed_with_descriptions(capsys):
    cli.main(["jobs"])
    assert "Recompute every 10-minute billing record" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("serve --source text:{0} --output {0}/missing", "does not exist"),
        ("serve --source text:{0}/missing --output {0}", "does not exist"),
        ("serve --source {0} --output {0}", "a source is"),
        ("serve --source text:{0} --output {0} --prefix a-b", "table prefix"),
        ("serve --source text:{0} --output {0} --lateness soon", "not a number"),
        ("serve --source text:{0} --output {0} --window 0m", "at least a millisecond"),
        ("serve --source text:{0} --output {0} --max-per-batch 0", "at least one file"),
        ("run parsed_events --data {0}/missing --output {0}", "does not exist"),
        ("serve --source text:{0} --output {0} --prices {0}/missing", "does not exist"),
        ("store --output {0}", "no billing store"),
        ("stream invoicing --source text:{0} --output {0} --window 7d", "divide a day"),
        (
            "stream month-close --source text:{0} --output {0} --window 1h",
            "calendar-month",
        ),
        ("stream priced-billing --source text:{0} --output {0}", "--prices"),
    ],
)
def test_invalid_options_are_rejected_before_any_write(
    spark, tmp_path, capsys, command, complaint
):
    with pytest.raises(SystemExit):
        cli.main(command.format(tmp_path).split())
    assert complaint in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
