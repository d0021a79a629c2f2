"""Command-line interface for running the service, a single stream, a backfill or a built-in job."""

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from dataclasses import astuple, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from meterloom import catalog
from meterloom.errors import InvalidOption
from meterloom.folders import Folder
from meterloom.plans.backfill import backfill
from meterloom.plans.invoices import issue_invoices_from_store
from meterloom.plans.store import repair_from_archive
from meterloom.policy import (
    TWO_MINUTE_POLICY,
    MONTHLY_POLICY,
    STANDARD_POLICY,
    BillingPolicy,
    CalendarMonths,
    FixedWindows,
)
from meterloom.session import build_session
from meterloom.sinks.billing_store import STORE
from meterloom.sinks.layouts import Field, Layout
from meterloom.sinks.outputs import DEFAULT_PREFIX, Outputs
from meterloom.sinks.publishing import publish
from meterloom.sources.topics import SOURCE_FORMATS, open_topic
from meterloom.streaming import (
    archiving,
    billing,
    feed,
    invoicing,
    lateness,
    monitors,
    panes,
)
from meterloom.streaming.runner import Runner, await_all
from meterloom.streaming.service import run_service

# Maps each stream name to a function that starts it, given (messages, runner, policy).
STREAMS = {
    "archive": lambda messages, runner, policy: archiving.start_archive(
        messages, runner
    ),
    "error-counter": lambda messages, runner, policy: archiving.start_error_counter(
        messages, runner
    ),
    "billing": billing.start_billing,
    "deduplicated-billing": lambda messages, runner, policy: billing.start_billing(
        messages, runner, policy, deduplicate=True
    ),
    "merged-billing": billing.start_merged_billing,
    "priced-billing": billing.start_priced_billing,
    "event-time-billing": lateness.start_event_time_billing,
    "final-billing": invoicing.start_final_billing,
    "invoicing": invoicing.start_invoicing,
    "month-close": invoicing.start_month_close,
    "late-capture": lateness.start_late_capture,
    "untrusted-capture": lambda messages, runner, policy: lateness.start_untrusted_quarantine(
        messages, runner
    ),
    "panes": panes.start_panes,
    "spend-alerts": monitors.start_spend_alerts,
}
# These functions block until their streams terminate.
BLOCKING_STREAMS = {
    "feed": feed.run_feed,
    "step-tracking": lambda messages, runner, policy: monitors.track_steps(
        messages, runner
    ),
}
_BASE_POLICIES = {"final-billing": TWO_MINUTE_POLICY, "month-close": MONTHLY_POLICY}
_JOBS = {job.__name__: job for job in (*catalog.BATCH_JOBS, *catalog.REPLAY_JOBS)}
_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("meterloom").setLevel(logging.INFO)
    try:
        args.command(args)
    except InvalidOption as error:
        parser.error(str(error))


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``30s``, ``10m``, ``1h`` or ``3d``."""
    match = re.fullmatch(r"([0-9]+)(ms|s|m|h|d)", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a number followed by ms, s, m, h or d"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def window(text: str) -> FixedWindows | CalendarMonths:
    """Parse a window option: a duration for fixed windows, or ``month`` for calendar months."""
    try:
        return CalendarMonths() if text == "month" else FixedWindows(duration(text))
    except InvalidOption as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _serve(args: argparse.Namespace) -> None:
    run_service(
        args.source,
        _build_runner(args),
        _build_policy(args, STANDARD_POLICY),
        args.max_per_batch,
    )


def _stream(args: argparse.Namespace) -> None:
    runner = _build_runner(args)
    policy = _build_policy(args, _BASE_POLICIES.get(args.name, STANDARD_POLICY))
    messages = open_topic(runner.outputs.spark, args.source, args.max_per_batch)
    if args.name in BLOCKING_STREAMS:
        BLOCKING_STREAMS[args.name](messages, runner, policy)
    else:
        await_all(STREAMS[args.name](messages, runner, policy))


def _backfill(args: argparse.Namespace) -> None:
    backfill(
        args.input, _build_outputs(args), _build_policy(args, STANDARD_POLICY)
    ).show()


def _run(args: argparse.Namespace) -> None:
    job = _JOBS[args.job]
    outputs = _build_outputs(args)
    if not Folder(outputs.spark, args.data).exists():
        raise InvalidOption(f"the data folder {args.data!r} does not exist")
    available_kwargs = {"outputs": outputs, "runner": Runner(outputs, interval=None)}
    kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in available_kwargs
    }
    _save_result(job(outputs.spark, args.data, **kwargs), outputs, args.job)


def _export_store(args: argparse.Namespace) -> None:
    outputs = _build_outputs_with_store(args)
    _save_result(outputs.billing_store().records(), outputs, "store_export")


def _save_result(result: DataFrame, outputs: Outputs, suffix: str) -> None:
    table = outputs.table(
        Layout(suffix, tuple(Field(name, dtype) for name, dtype in result.dtypes))
    )
    load = table.replace(result)
    table.read(load).show(truncate=40)
    print(f"The whole result is in {table.path_of(load)}")


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in _JOBS.items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _settle(args: argparse.Namespace) -> None:
    lateness.settle_late_events(
        _build_outputs_with_store(args), _build_policy(args, STANDARD_POLICY)
    )


def _repair(args: argparse.Namespace) -> None:
    repair_from_archive(
        _build_outputs_with_store(args), _build_policy(args, STANDARD_POLICY)
    ).groupBy("outcome").count().show()


def _invoice(args: argparse.Namespace) -> None:
    issue_invoices_from_store(_build_outputs_with_store(args)).show(truncate=40)


def _publish(args: argparse.Namespace) -> None:
    print(*astuple(publish(_build_outputs_with_store(args), args.namespace)), sep="\n")


def _compact(args: argparse.Namespace) -> None:
    table = _build_outputs_with_store(args).billing_store().table
    print(f"The whole store is in {table.path_of(table.compact())}")


def _build_outputs(args: argparse.Namespace) -> Outputs:
    spark = SparkSession.getActiveSession() or build_session()
    if (prices_path := getattr(args, "prices", None)) and not Folder(
        spark, prices_path
    ).holds("."):
        raise InvalidOption(f"the price table {prices_path!r} does not exist")
    return Outputs(spark, args.output, args.prefix, args.take_rewritten)


def _build_outputs_with_store(args: argparse.Namespace) -> Outputs:
    outputs = _build_outputs(args)
    if not Folder(outputs.spark, outputs.path(STORE.suffix)).exists():
        raise InvalidOption(
            f"there is no billing store at {outputs.path(STORE.suffix)}"
        )
    return outputs


def _build_runner(args: argparse.Namespace) -> Runner:
    return Runner(
        _build_outputs(args), None if args.once else args.interval, args.disorder
    )


def _build_policy(args: argparse.Namespace, base: BillingPolicy) -> BillingPolicy:
    overrides = {name: getattr(args, name) for name in vars(base)}
    return replace(
        base, **{name: value for name, value in overrides.items() if value is not None}
    )


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="existing folder for tables and checkpoints"
    )
    output_parser.add_argument(
        "--prefix",
        default=DEFAULT_PREFIX,
        help="start of the table names (%(default)s)",
    )
    output_parser.add_argument(
        "--take-rewritten",
        action="store_true",
        help="load changed input files again, as new ones",
    )

    policy_parser = argparse.ArgumentParser(add_help=False)
    policy_parser.add_argument(
        "--billable",
        dest="billable_names",
        type=lambda text: tuple(text.split(",")),
        metavar="NAMES",
        help="comma-separated event names to charge",
    )
    policy_parser.add_argument("--unit-cost", type=float, help="flat price per event")
    policy_parser.add_argument(
        "--prices", help="Parquet table of agreed prices, which go before the flat one"
    )
    policy_parser.add_argument(
        "--window",
        dest="windows",
        type=window,
        help="a duration such as 10m, or 'month'",
    )
    policy_parser.add_argument(
        "--lateness", type=duration, help="how long a window takes events after its end"
    )
    policy_parser.add_argument(
        "--firing-delay",
        type=duration,
        help="how long panes and the feed wait to report",
    )

    live_parser = argparse.ArgumentParser(
        add_help=False, parents=[output_parser, policy_parser]
    )
    live_parser.add_argument("--source", required=True, help=SOURCE_FORMATS)
    live_parser.add_argument(
        "--interval",
        type=duration,
        default="2m",
        help="time between batches (%(default)s)",
    )
    live_parser.add_argument(
        "--once", action="store_true", help="work off what the source holds, then stop"
    )
    live_parser.add_argument(
        "--disorder",
        type=duration,
        default="1m",
        help="how far out of order messages are (%(default)s)",
    )
    live_parser.add_argument(
        "--max-per-batch", type=int, help="files or Kafka records to read per batch"
    )

    parser = argparse.ArgumentParser(
        prog="meterloom", description="Usage metering and billing on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("serve", _serve, "archive and bill a live source", live_parser)
    stream_parser = add_command(
        "stream", _stream, "run one stream on a live source", live_parser
    )
    stream_parser.add_argument("name", choices=[*STREAMS, *BLOCKING_STREAMS])
    backfill_parser = add_command(
        "backfill",
        _backfill,
        "archive and bill a folder of text files",
        output_parser,
        policy_parser,
    )
    backfill_parser.add_argument(
        "--input", required=True, help="folder of files with one event per line"
    )
    run_parser = add_command(
        "run", _run, "run a ready-made job and store its result", output_parser
    )
    run_parser.add_argument(
        "job", choices=_JOBS, metavar="JOB", help="see 'meterloom jobs'"
    )
    run_parser.add_argument("--data", required=True, help="folder of input tables")
    add_command("jobs", _list_jobs, "list the ready-made jobs")
    add_command(
        "store",
        _export_store,
        "export the billing store's current records",
        output_parser,
    )
    add_command(
        "settle",
        _settle,
        "charge the captured late events onto their stored records",
        output_parser,
        policy_parser,
    )
    add_command(
        "repair",
        _repair,
        "recompute the store's records from the service's own archive",
        output_parser,
        policy_parser,
    )
    add_command(
        "invoice", _invoice, "issue monthly invoice lines from the store", output_parser
    )
    publish_parser = add_command(
        "publish",
        _publish,
        "create views of the archive, the store and the invoices",
        output_parser,
    )
    publish_parser.add_argument(
        "--namespace",
        default="default",
        help="existing namespace of the catalog (%(default)s)",
    )
    add_command(
        "compact",
        _compact,
        "fold the billing store's history into one load",
        output_parser,
    )
    return parser
