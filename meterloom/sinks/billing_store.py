"""The keyed billing store: one current record per cycle, subscription, event name and workflow.

A record is stored in parts of three kinds:

* A batch job writes a *whole* record, which supersedes all earlier parts.
* A stream writes only the *shards* that changed, so no task has to assemble a skewed record on every
  trigger. Together they supersede any earlier whole record or shards from another stream.
* An *addition* charges events that no stream will bill, such as backfilled or late events, on top of either.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions import epoch, id_lists
from meterloom.operators.audit_lists import merge_skewed_shards, merge_unskewed_shards
from meterloom.operators.billing import cycle_start_ms
from meterloom.operators.joins import total_bytes
from meterloom.operators.skew import detect_skew_by_size
from meterloom.operators.spans import build_range_predicate
from meterloom.schemas import BILLING_STORE, RECORD_KEY
from meterloom.settings import MAX_BROADCAST_BYTES, RECORD_SHARDS
from meterloom.sinks.layouts import Field, Layout, fields
from meterloom.sinks.tables import KeyedTable, Load, get_latest_per_key

RECORD_COLUMNS = (*RECORD_KEY, "cost", "ids")

_PART_KEY = (*RECORD_KEY, "stream_id", "shard")
_ADDITIVE_STREAM_ID = "+"

# Marker file in the store's directory, present once a record may have multiple parts.
_HAS_PARTS = "_has_parts"

# Selects the parts of the current records. Written in SQL so published views can reuse the logic.
CURRENT_PARTS_SQL = f"""
SELECT * EXCEPT (age, base) FROM (
  SELECT *, max(if(stream_id = '{_ADDITIVE_STREAM_ID}', NULL, struct(version, stream_id)))
              OVER (PARTITION BY {", ".join(RECORD_KEY)}) AS base
  FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(_PART_KEY)} ORDER BY version DESC) AS age
        FROM {{history}})
  WHERE age = 1)
WHERE stream_id <=> base.stream_id
   OR stream_id = '{_ADDITIVE_STREAM_ID}' AND (base IS NULL OR base.stream_id IS NOT NULL OR version > base.version)
"""

# Rate the entire record at its latest unit cost. If it has a whole part, which has no unit cost, sum the part costs.
RECORD_COST_SQL = "if(count(unit_cost) = count(*), max_by(unit_cost, version) * sum(event_count), sum(cost))"


def _cycle_month() -> Column:
    has_valid_start = cycle_start_ms().isNotNull()
    return F.when(
        has_valid_start, F.substring("billing_cycle_id", 1, len("yyyy-MM"))
    ).otherwise("other")


STORE = Layout(
    "BillingStore",
    (
        *fields(
            f"{BILLING_STORE}, stream_id string, shard int, event_count bigint, unit_cost double"
        ),
        Field("cycle_month", "string", _cycle_month),
    ),
    partition_by=("cycle_month",),
    sort_by=("billing_cycle_id",),
)


class BillingStore:
    """The billing store at a path, created empty if missing. Writes are idempotent per label."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, STORE, _PART_KEY)

    def upsert(self, records: DataFrame, label: str | None = None) -> Load:
        """Upsert whole records, one per key."""
        null_cols = dict.fromkeys(["stream_id", "shard", "unit_cost"], F.lit(None))
        with_counts = records.withColumn(
            "event_count", id_lists.count_ids(F.col("ids"))
        )
        return self.table.upsert(with_counts.withColumns(null_cols), label)

    def upsert_shards(self, shards: DataFrame, stream_id: str, label: str) -> Load:
        """Upsert the rated, cumulative shards that changed in one micro-batch."""
        self.table.folder.remember(_HAS_PARTS, "")
        return self.table.upsert(
            shards.withColumn("stream_id", F.lit(stream_id)), label
        )

    def add(self, records: DataFrame, label: str) -> Load:
        """Add rated records, one per key, on top of the stored charges without reading existing records."""
        unused_shard = max((load.number for load in self.table.loads()), default=0)
        return self.upsert_shards(
            records.withColumn("shard", F.lit(unused_shard)), _ADDITIVE_STREAM_ID, label
        )

    def records(self) -> DataFrame:
        """Return the current records: key columns, ``cost`` and ``ids``."""
        return self.versioned_records().drop("version")

    def versioned_records(self) -> DataFrame:
        """Return the current records with ``version``, the number of the load that last wrote each one."""
        history = self.table.read()
        return self._resolve(history, history)

    def streamed_records(self) -> DataFrame:
        """Return the records as billed by streams, ignoring batch replacements and additions."""
        history = self.table.read().filter(F.col("stream_id") != _ADDITIVE_STREAM_ID)
        return self._resolve(history, history).drop("version")

    def records_of(self, keys: DataFrame) -> DataFrame:
        """Return the current records for the given keys.

        The scan is pruned to the keys' month partitions, and within those to the Parquet pages between each day's
        first and last requested cycle. If the keys can be broadcast, only matching records are shuffled.
        """
        keys = keys.select(*RECORD_KEY)
        start = F.col("start_ms")
        # The collect is bounded: years 1 to 9999 contain fewer than 3.7 million days.
        daily_stats = keys.withColumn("start_ms", cycle_start_ms()).groupBy(
            epoch.utc_date(start)
        )
        daily_stats = daily_stats.agg(
            F.min(start), F.max(start) + 1, total_bytes(keys)
        ).collect()
        if sum(key_bytes for *_, key_bytes in daily_stats) <= MAX_BROADCAST_BYTES.of(
            keys.sparkSession
        ):
            keys = F.broadcast(keys)
        months = sorted({day.isoformat()[:7] for day, *_ in daily_stats if day})
        month_col = F.col("cycle_month")
        ranges = [(start_ms, end_ms) for day, start_ms, end_ms, _ in daily_stats if day]
        history = self.table.read()
        pruned = history.filter(
            month_col.isin(months)
            & build_range_predicate("billing_cycle_id", ranges, _cycle_bound)
        )
        if len(ranges) < len(daily_stats):
            pruned = pruned.union(history.filter(month_col == "other"))
        return self._resolve(
            pruned.join(keys, list(RECORD_KEY), "left_semi"), pruned
        ).drop("version")

    def _resolve(self, history: DataFrame, skew_input: DataFrame) -> DataFrame:
        if not self.table.folder.holds(_HAS_PARTS):
            return get_latest_per_key(history, RECORD_KEY).select(
                *RECORD_COLUMNS, "version"
            )
        num_shards = F.when(
            F.col("stream_id") != _ADDITIVE_STREAM_ID,
            RECORD_SHARDS.of(history.sparkSession),
        ).otherwise(1)
        skew = detect_skew_by_size(
            skew_input, RECORD_KEY, F.col("event_count") * num_shards
        )
        records = skew.route(
            history,
            lambda unskewed: _resolve_light_records(skew.gather(unskewed)),
            _resolve_heavy_records,
        )
        return records.withColumn("ids", id_lists.unescape_commas(F.col("ids")))


def _cycle_bound(ms: int) -> str:
    """Return a SQL string literal that sorts after the ids of cycles starting before ``ms`` and before all others."""
    if ms > epoch.MAX_EPOCH_MS:
        return "'~'"
    return repr(
        (datetime(1970, 1, 1) + timedelta(milliseconds=ms)).isoformat(
            " ", "milliseconds"
        )
    )


def _resolve_light_records(history: DataFrame) -> DataFrame:
    # Every grouping key here includes the record key, so all steps reuse the input partitioning without a new shuffle.
    parts = _get_current_parts(history)
    return merge_unskewed_shards(parts, RECORD_KEY, *_record_agg_exprs()).select(
        *RECORD_COLUMNS, "version"
    )


def _resolve_heavy_records(history: DataFrame) -> DataFrame:
    parts = _get_current_parts(history.drop("ids")).select(*_PART_KEY, "version")
    parts = parts.join(
        parts.groupBy(*RECORD_KEY).agg((F.count("*") == 1).alias("is_whole")),
        list(RECORD_KEY),
    )
    # Join the id lists back by shard, so a task only handles a record one shard at a time.
    key_defaults = {"stream_id": "", "shard": 0}
    with_ids = (
        get_latest_per_key(history.fillna(key_defaults), _PART_KEY)
        .drop("version")
        .join(parts.fillna(key_defaults), list(_PART_KEY))
    )
    merged = merge_skewed_shards(
        with_ids.filter(~F.col("is_whole")), RECORD_KEY, *_record_agg_exprs()
    )
    return merged.select(*RECORD_COLUMNS, "version").union(
        with_ids.filter("is_whole").select(*RECORD_COLUMNS, "version")
    )


def _get_current_parts(history: DataFrame) -> DataFrame:
    return history.sparkSession.sql(CURRENT_PARTS_SQL, history=history)


def _record_agg_exprs() -> list[Column]:
    return [F.expr(RECORD_COST_SQL).alias("cost"), F.max("version").alias("version")]
