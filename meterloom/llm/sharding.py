"""Partition documents into evenly sized shards, co-locating linked documents by balanced label propagation.

The method follows Ugander and Backstrom (WSDM 2013) and Martella et al. (ICDE 2017). Linked documents start
evenly distributed. In each iteration they propose a move to the shard with most of their neighbours, and moves
are accepted in descending order of gain, subject to shard quotas. Unlinked documents do not affect the edge cut,
so they are assigned last to balance the shard sizes.

Only DataFrame joins, aggregations and windows are used, and only one total per shard is collected. Each iteration
writes and reads several intermediate tables, so these use no more partitions than their row counts require.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.errors import InvalidOption
from meterloom.llm.positions import with_start_offset
from meterloom.operators.joins import salted_join
from meterloom.operators.skew import SkewProfile, detect_skew, compute_task_count
from meterloom.session import materialize

# Moves with the same source, target and similar gain are hashed into this many buckets, each accepted as a unit.
_MOVE_BUCKETS = 256

# A shard is considered full once it reaches this fraction of its quota.
_FULL_SHARD_THRESHOLD = 0.99


def build_star_edges(df: DataFrame, group_col: str) -> DataFrame:
    """Link each ``doc_id`` to its group's minimum id (``neighbour``): a star, not a clique. Null groups are ignored."""
    members = df.select("doc_id", F.col(group_col).alias("group"))
    hubs = members.groupBy("group").agg(
        F.min("doc_id").alias("neighbour"), F.max("doc_id").alias("last")
    )
    linked = salted_join(
        members,
        hubs.filter(F.col("neighbour") < F.col("last")),
        detect_skew(members, ["group"]),
    )
    return linked.select("doc_id", "neighbour").filter(
        F.col("doc_id") != F.col("neighbour")
    )


@dataclass(frozen=True)
class LabelPropagation:
    """Assigns documents to shards.

    Attributes:
        shards: the number of shards.
        slack: the fraction by which a shard's load of linked documents may exceed the mean. If there are no
            unlinked documents to balance with, this is the only capacity available for moves.
        max_iterations: the maximum number of iterations. Propagation stops early once no documents move.
    """

    shards: int = 24
    slack: float = 0.05
    max_iterations: int = 20

    def __post_init__(self) -> None:
        if self.shards < 1 or min(self.slack, self.max_iterations) < 0:
            raise InvalidOption(
                "there must be a shard, and neither the slack nor the iterations can be negative"
            )

    def assign(self, sizes: DataFrame, links: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` with its ``size``, ``shard`` and ``slot`` (contiguous from 0 in each shard).

        Args:
            sizes: rows with ``doc_id`` and ``size``. Null or negative sizes are treated as 0, duplicate ids
                keep their maximum size, and rows with a null id are dropped.
            links: undirected edges with ``doc_id`` and ``neighbour``. Duplicate links count once.
                Self-loops and links to null or unknown ids are ignored.

        Other columns are ignored, ties are broken by id hash, and empty input returns no rows.
        A group that is too large for one shard fills it, and the remainder stays spread across other shards.
        """
        spark = sizes.sparkSession
        endpoints = links.select("doc_id", "neighbour").filter(
            F.col("doc_id") != F.col("neighbour")
        )
        reverse_edge = F.struct(
            F.col("neighbour").alias("doc_id"), F.col("doc_id").alias("neighbour")
        )
        edges = materialize(
            endpoints.select(
                F.inline(F.array(F.struct("doc_id", "neighbour"), reverse_edge))
            ).distinct()
        )
        n_doc_partitions = compute_task_count(spark, sizes.count())
        n_edge_partitions = compute_task_count(spark, edges.count())
        edges = edges.coalesce(n_edge_partitions)
        clamped_sizes = sizes.select(
            "doc_id", F.greatest("size", F.lit(0)).cast("long").alias("size")
        )
        by_doc = clamped_sizes.unionByName(
            edges.select("doc_id"), allowMissingColumns=True
        ).groupBy("doc_id")
        docs = by_doc.agg(
            F.max("size").alias("size"),
            F.bool_or(F.col("size").isNull()).alias("has_links"),
        )
        docs = _materialize_coalesced(docs.dropna(), n_doc_partitions)
        total_size, mean_size = docs.agg(
            F.zeroifnull(F.sum("size")), F.zeroifnull(F.avg("size"))
        ).first()

        assignments = self._fill(
            docs.filter("has_links"), [0] * self.shards, n_edge_partitions
        )
        assignments = self._propagate(assignments, edges, total_size, n_edge_partitions)
        # Assign small documents last to correct the imbalance left by large ones.
        for size_filter in (F.col("size") > mean_size, F.col("size") <= mean_size):
            assignments = assignments.unionByName(
                self._fill(
                    docs.filter(~F.col("has_links") & size_filter),
                    self._loads(assignments),
                    n_doc_partitions,
                )
            )
        return with_start_offset(assignments, "slot", ["shard"], ["doc_id"], F.lit(1))

    def _propagate(
        self,
        assignments: DataFrame,
        edges: DataFrame,
        total_size: int,
        n_partitions: int,
    ) -> DataFrame:
        loads = self._loads(assignments)
        mean_load = sum(loads) / self.shards
        max_load = max(total_size / self.shards, mean_load * (1 + self.slack))
        # A shard may be emptied only if the unlinked documents are guaranteed to refill it.
        min_load = (
            0 if max_load == total_size / self.shards else mean_load * (1 - self.slack)
        )
        neighbour_skew = detect_skew(edges, ["neighbour"])
        idle_iterations = 0
        for iteration in range(self.max_iterations):
            full_shards = [
                shard
                for shard, load in enumerate(loads)
                if load >= _FULL_SHARD_THRESHOLD * max_load
            ]
            proposals = _materialize_coalesced(
                _propose_moves(
                    assignments,
                    edges,
                    neighbour_skew,
                    full_shards,
                    iteration,
                    n_partitions,
                ),
                n_partitions,
            )
            moves = _filter_moves_by_quota(
                proposals,
                [max_load - load for load in loads],
                [load - min_load for load in loads],
                n_partitions,
            )
            if (
                proposals.isEmpty()
                or (moves := _materialize_coalesced(moves, n_partitions)).isEmpty()
            ):
                idle_iterations += 1
                if idle_iterations == 2:
                    break
                continue
            by_doc = assignments.unionByName(moves, allowMissingColumns=True).groupBy(
                "doc_id"
            )
            shard = F.coalesce(F.max("target"), F.max("shard")).alias("shard")
            assignments = _materialize_coalesced(
                by_doc.agg(F.max("size").alias("size"), shard), n_partitions
            )
            loads, idle_iterations = self._loads(assignments), 0
        return assignments

    def _fill(self, docs: DataFrame, loads: list[int], n_partitions: int) -> DataFrame:
        """Assign documents to the least-loaded shards to equalize their loads (water-filling)."""
        added_size = docs.agg(F.zeroifnull(F.sum("size"))).first()[0]
        target_load = min(
            (added_size + cumulative_load) / n_shards
            for n_shards, cumulative_load in enumerate(
                accumulate(sorted(loads)), start=1
            )
        )
        boundaries = list(accumulate(max(target_load - load, 0.0) for load in loads))[
            :-1
        ]
        midpoint = F.col("position") + F.col("size") / 2
        shard = F.size(
            F.filter(
                F.lit(boundaries).cast("array<double>"),
                lambda boundary: boundary <= midpoint,
            )
        )
        with_offsets = with_start_offset(
            docs, "position", [], ["doc_id", "size"], F.col("size")
        )
        return materialize(
            with_offsets.select("doc_id", "size", shard.alias("shard")).repartition(
                n_partitions
            )
        )

    def _loads(self, assignments: DataFrame) -> list[int]:
        loads = dict(assignments.groupBy("shard").sum("size").coalesce(1).collect())
        return [loads.get(shard, 0) for shard in range(self.shards)]


def _materialize_coalesced(df: DataFrame, n_partitions: int) -> DataFrame:
    """Coalesce and materialize an aggregation or window result. A join would hold memory for each merged partition."""
    return materialize(df.coalesce(n_partitions))


def _propose_moves(
    assignments: DataFrame,
    edges: DataFrame,
    neighbour_skew: SkewProfile,
    full_shards: list[int],
    iteration: int,
    n_partitions: int,
) -> DataFrame:
    """Propose bucketed moves for documents with more neighbours in a ``target`` shard than in their current one.

    A tie is enough to leave a full shard, since the remaining neighbours could not move into it.
    """
    neighbour_shards = assignments.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("target")
    )
    # Alternate between moving towards lower and higher ids, or two neighbours would swap shards indefinitely.
    is_eligible = (F.col("neighbour") < F.col("doc_id")) == (iteration % 2 == 0)
    neighbour_votes = salted_join(edges, neighbour_shards, neighbour_skew).select(
        "doc_id", "target", is_eligible.alias("attracts")
    )
    # A document's current shard is its only target with a non-null size.
    current_shards = assignments.withColumnRenamed("shard", "target")
    votes = (
        neighbour_votes.unionByName(current_shards, allowMissingColumns=True)
        .groupBy("doc_id", "target")
        .agg(
            F.count("attracts").alias("votes"),
            F.bool_or("attracts").alias("attracts"),
            F.max("size").alias("size"),
        )
    )
    ranking_key = F.struct(
        "votes",
        ~F.col("target").isin(full_shards),
        F.xxhash64("doc_id", "target", F.lit(iteration)),
        "target",
    )
    is_current_shard = F.col("size").isNotNull()
    best_targets = (
        votes.coalesce(n_partitions)
        .groupBy("doc_id")
        .agg(
            F.max("size").alias("size"),
            F.max(F.when(is_current_shard, F.col("target"))).alias("shard"),
            F.max(F.when(is_current_shard, F.col("votes"))).alias("at_home"),
            F.max(F.when(F.col("attracts"), ranking_key)).alias("best"),
        )
    )
    gain = F.col("best.votes") - F.col("at_home")
    frees_capacity = F.col("shard").isin(full_shards) & ~F.col("best.target").isin(
        full_shards
    )
    return best_targets.filter((gain > 0) | ((gain == 0) & frees_capacity)).select(
        "doc_id",
        "size",
        "shard",
        "best.target",
        F.floor(F.log2(gain + 1)).alias("gain_level"),
        F.pmod(F.xxhash64("doc_id", F.lit(iteration)), F.lit(_MOVE_BUCKETS)).alias(
            "parcel"
        ),
    )


def _filter_moves_by_quota(
    proposals: DataFrame,
    inbound_quotas: list[float],
    outbound_quotas: list[float],
    n_partitions: int,
) -> DataFrame:
    """Keep moves within both shards' quotas. The running sums are over buckets, so they don't scale with the corpus."""
    keys = ["shard", "target", "gain_level", "parcel"]
    buckets = proposals.groupBy(*keys).agg(F.sum("size").alias("weight"))
    quotas = {
        "target": F.get(F.lit(inbound_quotas), "target"),
        "shard": F.get(F.lit(outbound_quotas), "shard"),
    }
    buckets = buckets.filter(F.col("weight") <= F.least(*quotas.values()))
    for shard_col, quota in quotas.items():
        priority_window = Window.partitionBy(shard_col).orderBy(
            F.desc("gain_level"), "parcel", "shard", "target"
        )
        running_totals = buckets.coalesce(n_partitions).withColumn(
            "queued", F.sum("weight").over(priority_window)
        )
        buckets = running_totals.filter(F.col("queued") <= quota)
    combined = proposals.unionByName(
        buckets.coalesce(n_partitions), allowMissingColumns=True
    )
    flagged = combined.withColumn(
        "queued", F.max("queued").over(Window.partitionBy(*keys))
    )
    return flagged.dropna(subset=["doc_id", "queued"]).select("doc_id", "target")
