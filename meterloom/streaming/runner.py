"""Run streaming queries that recover from checkpoints without data loss or duplicates."""

import json
import uuid
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterloom.errors import InvalidOption
from meterloom.folders import Folder
from meterloom.functions import epoch
from meterloom.metrics import log_metric
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.session import cached, temporary_settings
from meterloom.settings import RECORD_SHARDS
from meterloom.sinks.outputs import Outputs

# Default to off-heap RocksDB state with changelog checkpointing, so each batch uploads only its state changes.
# Session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system, Spark's default checkpoint file manager spawns several processes per file rename,
# and writes its own checksums on top of those the file system already writes.
_MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class Batch:
    """Micro-batch metadata. The stream ID is stable for the checkpoint's lifetime, and batch numbers start at 0."""

    stream_id: str
    number: int
    checkpoint: Folder

    @property
    def label(self) -> str:
        """The idempotency key that tables use to skip this batch if it is replayed."""
        return f"{self.stream_id}.{self.number}"

    def watermark(self, batches_ago: int = 0) -> int:
        """Read the watermark of this batch or an earlier one from Spark's write-ahead offset log."""
        if batches_ago > self.number:
            return 0
        _, metadata, *_ = self.checkpoint.read(
            f"offsets/{self.number - batches_ago}"
        ).splitlines()
        return json.loads(metadata)["batchWatermarkMs"]


BatchSink = Callable[[DataFrame, Batch], object]


@dataclass(frozen=True)
class Runner:
    """Starts streaming queries with a shared configuration.

    Attributes:
        outputs: the location of the output tables and checkpoints.
        interval: the trigger interval; ``None`` processes all available data and then stops.
        disorder: how far the source may deliver messages out of ``message_ms`` order. State retention
            is extended by the same amount.
        report: the metrics callback, called with each counter's name and running total.
        after_batch: a hook called after a batch is written, before it is committed to the checkpoint.
    """

    outputs: Outputs
    interval: timedelta | None = STANDARD_POLICY.firing_delay
    disorder: timedelta = timedelta(0)
    report: Callable[[str, int], None] = log_metric
    after_batch: Callable[[Batch], None] | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Runner":
        """Create a runner that writes to empty scratch outputs and stops after processing all available data."""
        return cls(Outputs.scratch(spark), interval=None)

    def start(
        self,
        name: str,
        df: DataFrame,
        sink: BatchSink,
        output_mode: str = "append",
        policy: BillingPolicy | None = None,
    ) -> StreamingQuery:
        """Start or resume the named stream, passing each micro-batch of ``df`` to ``sink``.

        A stream with open windows must pass its ``policy``. It can then resume only with the same windows,
        allowed lateness and shard count, since changing them would mix incompatible records.
        """
        spark, new_id = self.outputs.spark, uuid.uuid4().hex[:12]
        checkpoint = Folder(spark, self.outputs.checkpoint(name))
        num_shards = RECORD_SHARDS.of(spark)
        windowing = (
            f"{policy.windows}, lateness {policy.lateness}, {num_shards} shards"
            if policy
            else "no windows"
        )
        if (
            saved_windowing := checkpoint.remember("windowing", windowing)
        ) != windowing:
            raise InvalidOption(
                f"the {name} stream began with {saved_windowing}; it cannot resume with {windowing}"
            )
        stream_id = checkpoint.remember("stream_id", new_id)
        may_be_replay = stream_id != new_id

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            batch = Batch(stream_id, batch_id, checkpoint)
            if may_be_replay:
                # Force evaluation: the sink may skip a replayed batch, but state is only committed if it is computed.
                with cached(batch_df):
                    batch_df.count()
                    sink(batch_df, batch)
                may_be_replay = False
            else:
                sink(batch_df, batch)
            if self.after_batch:
                self.after_batch(batch)

        writer = df.writeStream.queryName(
            f"{self.outputs.prefix}_{name}_{stream_id}"
        ).outputMode(output_mode)
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{epoch.to_millis(self.interval)} milliseconds"
            )
        with temporary_settings(spark, _get_stream_settings(spark, checkpoint)):
            return writer.foreachBatch(write_batch).start(
                checkpointLocation=checkpoint.path
            )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def start_all(*start_fns: Callable[[], StreamingQuery]) -> list[StreamingQuery]:
    """Start several queries. If one fails to start, stop those already started."""
    with ExitStack() as cleanup:
        queries = []
        for start_fn in start_fns:
            queries.append(start_fn())
            cleanup.callback(queries[-1].stop)
        cleanup.pop_all()
    return queries


def _get_stream_settings(spark: SparkSession, checkpoint: Folder) -> dict[str, str]:
    # Shard assignment depends on file splits, so a replayed batch must be split identically on any cluster.
    split_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.files.openCostInBytes": "4m",
    }
    split_conf = {
        key: spark.conf.get(key, default) for key, default in split_conf.items()
    }
    defaults = _STATE_DEFAULTS | (
        _MOUNTED_FOLDER_DEFAULTS
        if checkpoint.qualified_path().startswith("file:")
        else {}
    )
    state_conf = {
        key: spark.conf.get(key, default) for key, default in defaults.items()
    }
    return state_conf | json.loads(
        checkpoint.remember("cutting", json.dumps(split_conf))
    )
