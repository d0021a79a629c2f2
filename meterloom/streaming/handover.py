"""Bootstrap a new deployment from archived history, then cut over to a topic that overlaps it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterloom.functions import id_lists
from meterloom.metrics import LATE_EVENTS, PARSE_ERRORS
from meterloom.operators.billing import (
    filter_billable_events,
    billing_records,
    is_late,
    filter_valid_timestamps,
    window_start,
)
from meterloom.operators.parsing import (
    parse_messages,
    filter_rejected,
    parse_valid_events,
)
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.schemas import EVENT_FIELDS
from meterloom.session import cached
from meterloom.sinks.layouts import METERED_EVENT, REJECTED_LINE
from meterloom.sinks.outputs import Outputs
from meterloom.sinks.seen_events import SeenEvents
from meterloom.sources.deliveries import read_table_incrementally
from meterloom.sources.replay import read_ordered_topic
from meterloom.streaming.runner import Batch, Runner, await_all
from meterloom.streaming.set_aside import SideOutputTable
from meterloom.streaming.windows import LATE_EVENT

_HISTORY_TABLE_SUFFIX = "HistoryEvent"


def backfill_history(
    data_dir: str, outputs: Outputs, policy: BillingPolicy = STANDARD_POLICY
) -> None:
    """Archive and bill the events in ``data_dir`` and record them for deduplication. Each file is processed once."""
    store = outputs.billing_store()
    for events, label in read_table_incrementally(
        data_dir, "metered_events", outputs, store.table
    ):
        outputs.table(METERED_EVENT).append(events, label)
        SeenEvents(outputs, _HISTORY_TABLE_SUFFIX).add(
            filter_valid_timestamps(events).fillna(""), label
        )
        store.add(
            billing_records(
                events.withColumn("id", id_lists.escape_commas(events["id"])), policy
            ),
            label,
        )


def start_cutover(
    messages: DataFrame, runner: Runner, policy: BillingPolicy = STANDARD_POLICY
) -> StreamingQuery:
    """Archive and bill live events, deduplicated against the backfilled history.

    Each batch increments the stored billing records, so history is never overwritten and no window state
    is needed. Malformed lines and late events go to side output tables, whose running totals are reported.
    """
    outputs = runner.outputs
    history = SeenEvents(outputs, _HISTORY_TABLE_SUFFIX)
    store = outputs.billing_store()
    rejects_table = SideOutputTable(runner, REJECTED_LINE, PARSE_ERRORS)
    late_table = SideOutputTable(runner, LATE_EVENT, LATE_EVENTS)

    def write_batch(batch_messages: DataFrame, batch: Batch) -> None:
        rejects_table.add(filter_rejected(parse_messages(batch_messages)), batch)
        events = parse_valid_events(batch_messages).select(
            "message_id", "message_ms", *EVENT_FIELDS
        )
        with cached(events), cached(history.unseen(events)) as new_events:
            billable_events = filter_billable_events(new_events, policy)
            outputs.table(METERED_EVENT).append(new_events, batch.label)
            late_table.add(
                billable_events.filter(is_late()).select("*", window_start()), batch
            )
            store.add(
                billing_records(billable_events.filter(~is_late()), policy), batch.label
            )

    return runner.start("handover", messages, write_batch, policy=policy)


def backfill_to_live_handover(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Backfill history, cut over to the live stream without double-billing the overlap, and return the records."""
    runner = runner or Runner.scratch(spark)
    backfill_history(data_dir, runner.outputs)
    await_all(start_cutover(read_ordered_topic(data_dir, runner.outputs), runner))
    return runner.outputs.billing_store().records()
