"""Shared logic for billing-window streams: billable event filtering, keyed state and late-event handling.

An event is late if it was published too late for its window, or if it is delivered after the window's state was
evicted. In both cases it is written to a late-events table in the same micro-batch that drops it.
"""

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from meterloom.functions import epoch
from meterloom.metrics import LATE_EVENTS
from meterloom.operators.billing import filter_billable_events, is_late, window_start
from meterloom.operators.parsing import parse_valid_events
from meterloom.policy import BillingPolicy
from meterloom.schemas import CHARGE_KEY
from meterloom.session import cached, add_package_to_worker_path, temporary_settings
from meterloom.settings import RECORD_SHARDS
from meterloom.sinks.layouts import Layout, fields
from meterloom.streaming import clock
from meterloom.streaming.runner import Batch, Runner, BatchSink
from meterloom.streaming.set_aside import SideOutputTable

# Late events excluded from the billing store. Streams that write other tables keep their own late-events table.
LATE_EVENT = Layout(
    "LateEvent",
    fields(
        "message_id bigint, id string, subscription_id string, event_name string, workflow_name string, "
        "window_start timestamp, deadline_ms bigint, message_ms bigint, timestamp_ms bigint"
    ),
)

# Windows with deadlines in the same period share bundles, so even a months-long backlog creates few state keys.
_BUNDLE_PERIOD_MS = 7 * epoch.DAY_MS
_BUNDLE_KEY = ("period", "shard")

# Spark limits batches from Python by row count, so longer arrays would produce very large batches.
_RESULTS_PER_ROW = 32

_WINDOW_KEY = ("window_start_ms", *CHARGE_KEY)
_WINDOW_KEY_SCHEMA = "window_start_ms bigint, subscription_id string, event_name string, workflow_name string"

# Columns that identify a record in state functions: the ``Window`` fields followed by the charge key.
_RECORD_COLUMNS = ("window_start_ms", "window_end_ms", "deadline_ms", *CHARGE_KEY)
_ARRIVAL_COLUMNS = (*_RECORD_COLUMNS, "detail", "count_all")


class Window(NamedTuple):
    """Start, end and deadline of a record's window, in epoch milliseconds."""

    start_ms: int
    end_ms: int
    deadline_ms: int


class RecordState:
    """Per-record view of a bundle's ``GroupState``, holding a JSON-serializable value and a requested timeout."""

    def __init__(self, group_state: GroupState, value: Sequence | None) -> None:
        self.getOption, self.timer = value, None
        self.getCurrentWatermarkMs = group_state.getCurrentWatermarkMs
        self.getCurrentProcessingTimeMs = group_state.getCurrentProcessingTimeMs

    def update(self, value: Sequence) -> None:
        """Set the record's state."""
        self.getOption = value

    def remove(self) -> None:
        """Remove the record's state."""
        self.getOption = None

    def setTimeoutDuration(self, duration_ms: int) -> None:
        """Request another invocation within ``duration_ms`` milliseconds."""
        self.timer = duration_ms


# Maps a bundle's new events (a ``count_all`` per record and ``detail``) and its state to result rows.
StateFunction = Callable[[pd.DataFrame, GroupState], pd.DataFrame]

# Maps a record's window, its new event counts per detail value, and its state to one dict per result row.
RecordFunction = Callable[[Window, Counter, RecordState], Iterator[dict]]


@dataclass(frozen=True)
class WindowedStream:
    """A stream that keeps state for each window until its deadline.

    Attributes:
        name: checkpoint name.
        policy: window definition and allowed lateness.
        mode: output mode; ``update`` emits results as they change, ``append`` emits each once.
        late_prefix: prepended to the suffix of the late-events table.
        windowed_by: time column used to assign events to windows.
        has_state_function: whether the stream uses ``apply_with_state`` rather than an aggregation.
    """

    name: str
    policy: BillingPolicy
    mode: str = "update"
    late_prefix: str = ""
    windowed_by: str = "timestamp_ms"
    has_state_function: bool = False

    def start(
        self,
        messages: DataFrame,
        runner: Runner,
        transform: Callable[[DataFrame], DataFrame],
        sink: BatchSink,
    ) -> StreamingQuery:
        """Transform on-time events, which expire at their deadline, and write each batch's results, if any, to ``sink``."""
        late_table = SideOutputTable(
            runner,
            replace(LATE_EVENT, suffix=self.late_prefix + LATE_EVENT.suffix),
            LATE_EVENTS,
        )

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            # An aggregation still accepts events in the batch that evicts their window.
            watermark_ms = clock.watermark_to_ms(
                batch.watermark(batches_ago=0 if self.has_state_function else 1)
            )
            is_result = F.col("result").isNotNull()
            is_dropped = is_late() | (F.col("deadline_ms") <= watermark_ms)
            with cached(batch_df.where(is_result | is_dropped)) as output_df:
                n_results, n_dropped = output_df.agg(
                    F.count_if(is_result), F.count_if(~is_result)
                ).first()
                if n_results:
                    sink(output_df.where(is_result).select("result.*"), batch)
                late_table.add(output_df.where(~is_result), batch, n_dropped)

        watermarked = self._billable(
            clock.with_watermark(messages, F.col("clock_ms"), runner.disorder)
        )
        results = transform(
            clock.with_expiry(watermarked.where(~is_late()), F.col("deadline_ms"))
        )
        events = LATE_EVENT.project(
            self._billable(messages).select("*", window_start())
        )
        combined = results.select(F.struct("*").alias("result")).unionByName(
            events, allowMissingColumns=True
        )
        spark = runner.outputs.spark
        with temporary_settings(
            spark, _bundle_settings(spark) if self.has_state_function else {}
        ):
            return runner.start(
                self.name, combined, write_batch, self.mode, self.policy
            )

    def _billable(self, messages: DataFrame) -> DataFrame:
        return filter_billable_events(
            parse_valid_events(messages), self.policy, self.windowed_by
        )


def apply_with_state(
    events: DataFrame,
    policy: BillingPolicy,
    detail: Column,
    function: StateFunction,
    output: str,
    timeout: str,
) -> DataFrame:
    """Apply a stateful function to each bundle of records that has new events or has timed out.

    Each state key costs milliseconds in Python, so records are bundled under shared keys by deadline and hash. The
    function receives a bundle's events as columns, stores its state as one binary value, and sets the earliest timeout.

    Each task pre-aggregates event counts per record and ``detail`` value, so a hot key with a third of all events
    does not send them all to one task. Rows into and out of the state operator are also expensive, so counts and
    results are packed into arrays. The result contains the record key and the ``output`` columns.
    """
    add_package_to_worker_path(events.sparkSession)
    result_fields = fields(f"{_WINDOW_KEY_SCHEMA}, {output}")

    def process_bundle(
        _: tuple[int, int], frames: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        results = function(
            (
                pd.DataFrame(columns=_ARRIVAL_COLUMNS)
                if group_state.hasTimedOut
                else _unpack_arrivals(frames)
            ),
            group_state,
        )
        if len(results):
            yield pd.DataFrame(
                {
                    field.name: _chunk_results(results[field.name].tolist())
                    for field in result_fields
                }
            )

    keyed = events.withColumn(
        "window_end_ms", policy.windows.end(F.col("window_start_ms"))
    ).select(
        F.floor(F.col("deadline_ms") / _BUNDLE_PERIOD_MS).alias("period"),
        F.pmod(F.xxhash64(*_WINDOW_KEY), RECORD_SHARDS.of(events.sparkSession)).alias(
            "shard"
        ),
        *_RECORD_COLUMNS,
        detail.alias("detail"),
    )
    column_types = dict(keyed.dtypes, count_all="bigint")
    arrival_schema = ", ".join(
        f"{name} array<{column_types[name]}>" for name in _ARRIVAL_COLUMNS
    )
    partial_counts = keyed.mapInArrow(
        _count_and_pack, f"period bigint, shard bigint, {arrival_schema}"
    )
    bundles = partial_counts.select(
        "*", clock.non_expiring_column(like=events)
    ).groupBy(*_BUNDLE_KEY)
    result_schema = ", ".join(
        f"{field.name} array<{field.type}>" for field in result_fields
    )
    packed = bundles.applyInPandasWithState(
        process_bundle, result_schema, "records binary", "append", timeout
    )
    return packed.select(F.inline(F.arrays_zip(*packed.columns)))


def assign_record_indices(rows: pd.DataFrame) -> np.ndarray:
    """Return a zero-based index for each row of a bundle, shared by rows with the same record key."""
    indices = np.zeros(len(rows), np.int64)
    for name in _WINDOW_KEY:
        # Arrow compares full strings, whereas pandas stops at a NUL character.
        codes = pa.array(rows[name].to_numpy()).dictionary_encode().indices
        indices, _ = pd.factorize(indices * len(rows) + codes.to_numpy())
    return indices


def for_each_record(function: RecordFunction) -> StateFunction:
    """Wrap a per-record function that uses processing-time timeouts as a bundle-level state function.

    A bundle uses the earliest timeout of its records and processes them all, so the function may be called early.
    """

    def process_records(rows: pd.DataFrame, group_state: GroupState) -> pd.DataFrame:
        stored_entries = (
            json.loads(zlib.decompress(group_state.get[0]))
            if group_state.exists
            else []
        )
        previous_states = {
            tuple(record_key): value for record_key, value in stored_entries
        }
        event_counts = defaultdict(Counter)
        empty_counts = Counter()
        record_keys = zip(*(rows[name].tolist() for name in _RECORD_COLUMNS))
        for record_key, value, event_count in zip(
            record_keys, rows["detail"].tolist(), rows["count_all"].tolist()
        ):
            event_counts[record_key][value] += event_count
        updated_entries, timeouts, results = [], [], []
        for record_key in previous_states | event_counts:
            state = RecordState(group_state, previous_states.get(record_key))
            for result in function(
                Window(*record_key[:3]),
                event_counts.get(record_key, empty_counts),
                state,
            ):
                results.append(dict(zip(_RECORD_COLUMNS, record_key), **result))
            if state.getOption is not None:
                updated_entries.append((record_key, state.getOption))
            if state.timer is not None:
                timeouts.append(state.timer)
        if updated_entries:
            group_state.update(
                (zlib.compress(json.dumps(updated_entries).encode(), level=1),)
            )
        else:
            group_state.remove()
        if timeouts:
            group_state.setTimeoutDuration(min(timeouts))
        return pd.DataFrame(results)

    return process_records


def _bundle_settings(spark: SparkSession) -> dict[str, str]:
    """Cap shuffle partitions at the bundles per window, since even an empty partition calls Python in every batch."""
    config_key = "spark.sql.shuffle.partitions"
    return {
        config_key: str(min(int(spark.conf.get(config_key)), RECORD_SHARDS.of(spark)))
    }


def _count_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count identical rows in each batch and pack the counts into one row of arrays per bundle."""
    for batch in batches:
        counts = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([([], "count_all")])
        )
        packed = counts.group_by(list(_BUNDLE_KEY), use_threads=False).aggregate(
            [(name, "list") for name in _ARRIVAL_COLUMNS]
        )
        packed = packed.select(
            [*_BUNDLE_KEY, *(f"{name}_list" for name in _ARRIVAL_COLUMNS)]
        )
        yield from packed.rename_columns([*_BUNDLE_KEY, *_ARRIVAL_COLUMNS]).to_batches()


def _unpack_arrivals(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    packed = pd.concat(frames, ignore_index=True)
    return pd.DataFrame(
        {name: np.concatenate(packed[name].tolist()) for name in _ARRIVAL_COLUMNS}
    )


def _chunk_results(values: list) -> list[list]:
    return [
        values[start : start + _RESULTS_PER_ROW]
        for start in range(0, len(values), _RESULTS_PER_ROW)
    ]
