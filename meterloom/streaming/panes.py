"""Early, on-time and late billing panes, triggered per record in message time.

A record's earliest event not yet emitted opens a pane. The pane fires after the firing delay, but no later
than the window's end if it opened before that, and never after the window's deadline. Panes are accumulating:
each includes all of the record's events so far. Messages with a null ``message_ms`` cannot be assigned to a
pane and are dropped.
"""

from functools import partial
from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meterloom.functions import epoch
from meterloom.operators.billing import window_start
from meterloom.operators.pricing import rate_by_policy
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.sinks.layouts import Layout, fields
from meterloom.sources.replay import read_ordered_topic
from meterloom.streaming import clock
from meterloom.streaming.runner import Batch, Runner, await_all
from meterloom.streaming.windows import (
    WindowedStream,
    assign_record_indices,
    apply_with_state,
)

PANE = Layout(
    "Pane",
    fields(
        "window_start timestamp, subscription_id string, event_name string, workflow_name string, "
        "pane_index int, fired_ms bigint, timing string, event_count bigint, cost double"
    ),
)


def start_panes(
    messages: DataFrame, runner: Runner, policy: BillingPolicy = STANDARD_POLICY
) -> StreamingQuery:
    """Append each pane to the pane log once the message-time watermark reaches its firing time."""
    pane_log = runner.outputs.table(PANE)
    delay_ms = epoch.to_millis(policy.firing_delay)

    def compute_panes(events: DataFrame) -> DataFrame:
        fired_panes = apply_with_state(
            events,
            policy,
            detail=F.col("message_ms"),
            function=partial(_fire_due_panes, delay_ms=delay_ms),
            output="pane_index int, fired_ms bigint, event_count bigint",
            timeout=GroupStateTimeout.EventTimeTimeout,
        )
        fired_ms = F.col("fired_ms")
        end_ms = policy.windows.end(F.col("window_start_ms"))
        return fired_panes.withColumn(
            "timing",
            F.when(fired_ms < end_ms, "early")
            .when(fired_ms == end_ms, "on_time")
            .otherwise("late"),
        )

    def write_batch(panes: DataFrame, batch: Batch) -> None:
        pane_log.append(
            rate_by_policy(panes, policy).select("*", window_start()), batch.label
        )

    stream = WindowedStream(
        "panes", policy, "append", PANE.suffix, has_state_function=True
    )
    return stream.start(
        messages.where(F.col("message_ms").isNotNull()),
        runner,
        compute_panes,
        write_batch,
    )


def stream_billing_panes(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Emit every early, on-time and late billing result of the stream, and return the pane log."""
    runner = runner or Runner.scratch(spark)
    await_all(
        start_panes(read_ordered_topic(data_dir, runner.outputs, final=True), runner)
    )
    return runner.outputs.table(PANE).read()


def _fire_due_panes(
    arrivals: pd.DataFrame, bundle: GroupState, delay_ms: int
) -> pd.DataFrame:
    """Merge incoming rows into the group's panes, return the panes that are due, and set the next timeout.

    The state holds the pending panes, plus each open record's last pane, whose index and count seed the next one.
    """
    watermark_ms = clock.watermark_to_ms(bundle.getCurrentWatermarkMs())
    arrivals = arrivals[arrivals["deadline_ms"] > watermark_ms]
    panes = (
        pd.read_feather(BytesIO(bundle.get[0]), use_threads=False)
        if bundle.exists
        else _init_panes(arrivals[:0])
    )
    if len(arrivals):
        panes = _add_arrivals(panes, arrivals, delay_ms)

    is_due = panes["fired_ms"] <= watermark_ms
    retained_panes = panes.assign(has_fired=is_due)[
        (panes["deadline_ms"] > watermark_ms) & (panes["is_last"] | ~is_due)
    ]
    if len(retained_panes):
        retained_panes.reset_index(drop=True).to_feather(
            buffer := BytesIO(), compression="zstd"
        )
        bundle.update((buffer.getvalue(),))
        next_timeout_ms = np.where(
            retained_panes["has_fired"],
            retained_panes["deadline_ms"],
            retained_panes["fired_ms"],
        ).min()
        bundle.setTimeoutTimestamp(clock.to_timeout_timestamp(int(next_timeout_ms)))
    else:
        bundle.remove()
    return panes[is_due & ~panes["has_fired"]]


def _init_panes(arrivals: pd.DataFrame) -> pd.DataFrame:
    """Create a candidate pane for each incoming row, with a placeholder index, firing time and count."""
    records = arrivals.drop(columns=["detail", "count_all"])
    return records.assign(
        pane_index=0, fired_ms=0, event_count=0, has_fired=False, is_last=False
    )


def _add_arrivals(
    stored_panes: pd.DataFrame, arrivals: pd.DataFrame, delay_ms: int
) -> pd.DataFrame:
    """Return the stored panes and those opened by incoming rows, each with its index and its record's running total."""
    candidates = pd.concat([stored_panes, _init_panes(arrivals)], ignore_index=True)
    record_ids = assign_record_indices(candidates)
    stored_fired_ms = stored_panes["fired_ms"].to_numpy()

    # An out-of-order message goes into the last pane if it is still pending, or else opens a new one right after it.
    earliest_ms = np.full(record_ids.max() + 1, np.iinfo(np.int64).min)
    np.maximum.at(
        earliest_ms,
        record_ids[: len(stored_panes)],
        np.where(stored_panes["has_fired"], stored_fired_ms, stored_fired_ms - 1),
    )
    opened_ms = np.maximum(
        arrivals["detail"].to_numpy(), earliest_ms[record_ids[len(stored_panes) :]]
    )
    end_ms = arrivals["window_end_ms"].to_numpy()
    due_ms = np.minimum(
        opened_ms + delay_ms,
        np.where(opened_ms < end_ms, end_ms, arrivals["deadline_ms"]),
    )

    # Treat each stored pane as a zero-count row that arrives 1 ms before its firing time and sorts first on ties.
    arrival_ms = np.append(stored_fired_ms - 1, opened_ms)
    fired_ms = np.append(stored_fired_ms, due_ms)
    counts = np.append(np.zeros_like(stored_fired_ms), arrivals["count_all"])
    sort_order = np.lexsort((arrival_ms, record_ids))
    pane_starts = _find_pane_starts(
        record_ids[sort_order], arrival_ms[sort_order], fired_ms[sort_order]
    )
    first_row_indices = sort_order[pane_starts]

    panes = candidates.iloc[first_row_indices].assign(
        fired_ms=fired_ms[first_row_indices],
        added=np.add.reduceat(counts[sort_order], pane_starts),
    )
    by_record = panes.groupby(record_ids[first_row_indices], sort=False)
    return panes.drop(columns="added").assign(
        pane_index=by_record["pane_index"].transform("first") + by_record.cumcount(),
        event_count=by_record["event_count"].cummax() + by_record["added"].cumsum(),
        is_last=by_record.cumcount(ascending=False) == 0,
    )


def _find_pane_starts(
    record_ids: np.ndarray, arrival_ms: np.ndarray, fired_ms: np.ndarray
) -> np.ndarray:
    """Return each pane's start index in rows sorted by record and time, given each row's candidate firing time."""
    # Dense-rank the timestamps so that a (record, time) pair fits in a single integer sort key.
    unique_times, ranks = np.unique(arrival_ms, return_inverse=True)
    offsets = record_ids * len(unique_times)
    next_pane_start = np.searchsorted(
        offsets + ranks, offsets + np.searchsorted(unique_times, fired_ms)
    ).tolist()
    pane_starts, index = [], 0
    while index < len(next_pane_start):
        pane_starts.append(index)
        index = next_pane_start[index]
    return np.array(pane_starts)
