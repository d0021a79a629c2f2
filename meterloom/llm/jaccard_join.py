"""Exact Jaccard similarity self-join on word shingles, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

With shingles sorted by ascending document frequency, two sets that meet the threshold must share ``c``
shingles among the first ``size - ceil(threshold * size) + c`` of each. Small sets enumerate the ``c``-subsets
of that prefix and join on them. Large sets would generate too many subsets, so they scan the posting lists
of their prefix instead. The size boundary between the two is chosen to minimize the estimated cost.

Four optimizations keep large groups of duplicates cheap without losing any edges:

* shingles unique to one document count towards its set size but are not stored;
* documents of equal set size that differ only in such shingles are collapsed into one node;
* posting lists reference bundles (bounded batches of similar nodes), compared pairwise by matrix multiplication;
* a large cluster (``crowd``) is first connected along a tree, avoiding an all-pairs comparison of its bundles.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.errors import InvalidOption
from meterloom.llm.links import SUMMARY_SCHEMA, Nodes, summarize_edges, with_components
from meterloom.llm.scratch import Scratch
from meterloom.llm.tally import read_totals, aggregate_counts, cogroup_with_totals
from meterloom.llm.words import WordBlock, extend_ngram_hashes, write_word_blocks
from meterloom.llm.workers import lengths_to_offsets
from meterloom.operators.joins import salted_join
from meterloom.operators.ordered import first_per_key
from meterloom.operators.skew import detect_skew
from meterloom.session import materialize

_SET_SCHEMA = "doc_id long, size long, likeness binary, prefix long, listed long, anchor long, shared array<long>"
_SET_ARROW_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "size": pa.int64(), "likeness": pa.binary()}
    | dict.fromkeys(["prefix", "listed", "anchor"], pa.int64())
    | {"shared": pa.list_(pa.int64())}
)

# A node with more shingles than this occupies multiple slots in a bundle.
_SHINGLES_PER_PLACE = 1_024
_SHINGLES_PER_MATMUL = 8_192
_SIZE_CLASSES_PER_DOUBLING = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Finds near-duplicate documents by the Jaccard similarity of their word shingles.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Shingles are identified by 64-bit hashes.

    Attributes:
        shingle_words: the number of words per shingle.
        threshold: the minimum Jaccard similarity (intersection size over union size).
        subset_size: the number of shingles per subset enumerated for small sets.
        bundle_nodes: the approximate maximum number of nodes per bundle.
        boundary: the minimum size of a large set; chosen by estimated cost if omitted. Does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    subset_size: int = 2
    bundle_nodes: int = 512
    boundary: float | None = None

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.subset_size, self.bundle_nodes) < 1
        ):
            raise InvalidOption(
                "the threshold must be above 0 and at most 1, and every size at least 1"
            )

    def components(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return one row per ``doc_id`` with ``n_shingles`` and ``component_id``, the minimum id in its component.

        ``count_links`` adds ``n_links``, the number of other documents it matches directly. This requires
        comparing all bundles of a large cluster, which is quadratic in its distinct near-duplicates.

        The threshold is inclusive. Texts are never truncated; a text that is null or has no words has no
        shingles and no matches. For duplicate ids, the row with the most shingles is used.
        Rows with a null id are dropped, columns other than ``doc_id`` and ``text`` are ignored, and empty
        input returns no rows.
        """
        with Scratch(docs.sparkSession, "jaccard-join") as scratch:
            shingle_sets = self._sets(docs.filter(F.col("doc_id").isNotNull()), scratch)
            members = shingle_sets.groupBy("doc_id").agg(
                F.max(F.struct("size", "likeness")).alias("set")
            )
            members = scratch.table(members.select("doc_id", "set.*"))
            nodes, summaries = scratch.table(_build_nodes(members, shingle_sets)), []
            if not count_links:
                summaries.append(scratch.table(self._links_along_trees(nodes, scratch)))
                nodes = self._with_crowds(nodes, summaries[0])
            nodes = scratch.table(self._bundled(nodes))
            summaries.append(
                scratch.table(self._compare(self.candidates(nodes), nodes))
            )

            overlap = F.size("shared").cast("long")
            intra_node_links = F.when(
                self._reaches(overlap, 2 * F.col("size")), F.col("copies") - 1
            ).otherwise(0)
            nodes = nodes.select(
                "likeness", "node", intra_node_links.alias("among_copies")
            )
            nodes = with_components(nodes, reduce(DataFrame.union, summaries))
            n_links = F.zeroifnull(F.col("links") + F.col("among_copies"))
            result = salted_join(
                members, nodes, detect_skew(members, ["likeness"]), "left"
            ).select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.when(n_links > 0, F.col("component"))
                .otherwise(F.col("doc_id"))
                .alias("component_id"),
                n_links.alias("n_links"),
            )
            return materialize(result if count_links else result.drop("n_links"))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one full row per component: the one with the minimum ``doc_id``, breaking ties by longest text."""
        canonical_ids = (
            self.components(docs)
            .filter(F.col("doc_id") == F.col("component_id"))
            .select("doc_id")
        )
        rows = docs.select("doc_id", F.struct("*").alias("row")).join(
            canonical_ids, "doc_id", "semi"
        )
        return first_per_key(
            rows, ["doc_id"], F.octet_length("row.text").desc(), F.col("row.text")
        ).select("row.*")

    def candidates(self, nodes: DataFrame) -> DataFrame:
        """Return candidate bundle pairs (``left``, ``right``), excluding pairs within a known large cluster."""
        boundary = (
            self.cheapest_boundary(nodes) if self.boundary is None else self.boundary
        )
        # A set that can match on fewer than subset_size shingles must scan posting lists, regardless of its size.
        numerator, denominator = self._ratio
        is_small = (F.col("size") < boundary) & (
            F.col("size") * numerator > (self.subset_size - 1) * denominator
        )

        # A posting list entry references either one bundle or all bundles of a large cluster.
        nodes = nodes.withColumn(
            "entry",
            F.when(F.col("in_crowd"), F.col("anchor")).otherwise(F.col("bundle")),
        )
        prefix = F.explode(F.slice("shared", 1, F.col("prefix"))).alias("key")
        postings = nodes.select(prefix, "entry", "in_crowd", (~is_small).alias("scans"))
        subsets = self._subsets(nodes.filter(is_small)).withColumn("scans", F.lit(True))
        needs_self_join = (F.count_if(~F.col("in_crowd")) > 1).alias("meets_itself")
        inverted_index = postings.unionByName(subsets).groupBy("key", "entry")
        inverted_index = materialize(
            inverted_index.agg(F.bool_or("scans").alias("scans"), needs_self_join)
        )

        matches = inverted_index.filter("scans").join(
            inverted_index.select("key", F.col("entry").alias("other")), "key"
        )
        matches = matches.filter(
            (F.col("entry") != F.col("other")) | F.col("meets_itself")
        )
        pairs = matches.select(
            F.least("entry", "other").alias("low"),
            F.greatest("entry", "other").alias("high"),
        )
        bundles = nodes.select("entry", "bundle").distinct()
        pairs = (
            pairs.distinct()
            .join(bundles.toDF("low", "left"), "low")
            .join(bundles.toDF("high", "right"), "high")
        )
        return pairs.select("left", "right")

    def cheapest_boundary(self, nodes: DataFrame) -> float:
        """Return the size boundary that minimizes the number of subsets enumerated plus postings scanned."""
        subset_cost = F.lit(1.0)
        for i in range(self.subset_size):
            subset_cost *= (F.col("prefix") + i) / (i + 1)
        # One posting list entry covers an entire bundle.
        scan_cost = F.col("prefix") + F.col("listed") / F.col("bundled_docs")
        size_class = F.floor(F.log2("size") * _SIZE_CLASSES_PER_DOUBLING)
        class_costs = sorted(
            nodes.groupBy(size_class)
            .agg(F.min("size"), F.sum(subset_cost - scan_cost))
            .collect()
        )
        boundaries = [min_size for _, min_size, _ in class_costs] + [float("inf")]
        return boundaries[
            np.cumsum([0, *(extra_cost for *_, extra_cost in class_costs)]).argmin()
        ]

    def _sets(self, docs: DataFrame, scratch: Scratch) -> DataFrame:
        with Scratch(docs.sparkSession, "shingles") as shingle_scratch:
            blocks = write_word_blocks(docs, F.lit(0), shingle_scratch)
            n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
            frequencies = shingle_scratch.table(
                aggregate_counts(blocks, self._count_shingles, n_words)
            )
            cogrouped = cogroup_with_totals(blocks, frequencies)
            return scratch.table(
                cogrouped.applyInArrow(
                    lambda row, totals: self._describe(row, totals), _SET_SCHEMA
                )
            )

    def _shingle_sets(self, block: WordBlock) -> list[np.ndarray]:
        # ngram_hashes[n] holds the hash of the (n + 1)-gram starting at each word.
        ngram_hashes = [block.words]
        for offset in range(1, self.shingle_words):
            ngram_hashes.append(
                extend_ngram_hashes(ngram_hashes[-1][:-1], block.words[offset:])
            )
        shingle_sets = []
        for start, end in pairwise(lengths_to_offsets(block.lengths).tolist()):
            width = max(1, min(self.shingle_words, end - start))
            shingles = np.sort(ngram_hashes[width - 1][start : end - width + 1])
            shingle_sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return shingle_sets

    def _count_shingles(self, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        shingles, doc_counts = np.unique(
            np.concatenate(self._shingle_sets(block)), return_counts=True
        )
        return shingles, doc_counts[None]

    def _describe(self, row: pa.Table, totals: pa.Table) -> pa.Table:
        """Build the ``_SET_SCHEMA`` rows for a block.

        Only sets that could match get a signature (``likeness``), and only the first set with each
        signature has the remaining columns populated.
        """
        block = WordBlock.read(row)
        shingle_sets = self._shingle_sets(block)
        indices = np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]
        frequencies = np.split(
            read_totals(totals, kinds=1)[0][indices],
            np.cumsum([len(s) for s in shingle_sets])[:-1],
        )
        records, seen = [], set()
        numerator, denominator = self._ratio
        for doc_id, shingles, counts in zip(
            block.doc_ids.to_pylist(), shingle_sets, frequencies
        ):
            size, is_shared = len(shingles), counts > 1
            shared = shingles[is_shared].view(np.int64)
            counts = counts[is_shared]
            records.append({"doc_id": doc_id, "size": size})
            prefix_len = (
                len(shared) - (size * numerator + denominator - 1) // denominator + 1
            )
            if size == 0 or prefix_len < 1:
                continue
            signature = records[-1]["likeness"] = xxhash.xxh3_128_digest(
                np.append(shared, size)
            )
            if signature not in seen:
                seen.add(signature)
                frequency_order = np.argsort(counts, kind="stable")
                shared = shared[frequency_order]
                counts = counts[frequency_order]
                # Near-duplicates usually share this anchor shingle, which is neither a rare edit nor boilerplate.
                median = counts[len(counts) // 2]
                anchor = shared[(2 * counts >= median) & (counts <= 2 * median)].min()
                records[-1].update(
                    prefix=prefix_len,
                    listed=counts[:prefix_len].sum(),
                    anchor=anchor,
                    shared=shared,
                )
        return pa.Table.from_pylist(records, _SET_ARROW_SCHEMA)

    def _bundled(self, nodes: DataFrame) -> DataFrame:
        """Assign each node to a ``bundle`` by anchor, splitting frequent anchors across multiple ``bundles``."""
        node_sizes = nodes.select("node", "anchor", "places", "copies")
        n_bundles = F.ceil(F.sum("places") / self.bundle_nodes)
        docs_per_bundle = (F.sum("copies") / n_bundles).alias("bundled_docs")
        anchor_stats = node_sizes.groupBy("anchor").agg(
            n_bundles.alias("bundles"), docs_per_bundle
        )
        assigned = salted_join(nodes, anchor_stats, detect_skew(node_sizes, ["anchor"]))
        assigned = assigned.withColumn(
            "number", F.pmod(F.xxhash64("node"), F.col("bundles"))
        )
        return assigned.withColumn("bundle", F.xxhash64("anchor", "number"))

    def _links_along_trees(self, nodes: DataFrame, scratch: Scratch) -> DataFrame:
        """Compare each bundle of a frequent anchor with itself and with its parent in a binary tree."""
        hot_anchor_nodes = scratch.table(
            self._bundled(nodes).filter(F.col("bundles") > 1)
        )
        parent = F.xxhash64("anchor", F.shiftright("number", 1))
        pairs = hot_anchor_nodes.select(
            F.col("bundle").alias("left"),
            F.explode(F.array("bundle", parent)).alias("right"),
        )
        return self._compare(pairs.distinct(), hot_anchor_nodes)

    def _with_crowds(self, nodes: DataFrame, summaries: DataFrame) -> DataFrame:
        """Flag each known component with at least ``bundle_nodes`` nodes and assign it a dedicated anchor."""
        known_components = with_components(
            summaries.select("node").distinct(), summaries
        )
        large_components = (
            known_components.groupBy("component")
            .count()
            .filter(F.col("count") >= self.bundle_nodes)
        )
        clusters = salted_join(
            known_components,
            large_components,
            detect_skew(known_components, ["component"]),
        )
        clusters = materialize(
            clusters.select("node", F.xxhash64("component").alias("crowd"))
        )
        cluster_columns = {
            "anchor": F.coalesce("crowd", "anchor"),
            "in_crowd": F.col("crowd").isNotNull(),
        }
        return (
            nodes.join(clusters, "node", "left")
            .withColumns(cluster_columns)
            .drop("crowd")
        )

    def _subsets(self, nodes: DataFrame) -> DataFrame:
        prefix = F.slice("shared", 1, F.col("prefix") + self.subset_size - 1)
        subsets = nodes.select(
            F.lit(0).cast("long").alias("key"),
            "entry",
            "in_crowd",
            prefix.alias("rest"),
        )
        for _ in range(self.subset_size):
            subsets = subsets.select(
                "*", F.posexplode("rest").alias("place", "shingle")
            ).select(
                F.xxhash64("key", "shingle").alias("key"),
                "entry",
                "in_crowd",
                F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
            )
        return subsets.drop("rest")

    def _compare(self, candidates: DataFrame, nodes: DataFrame) -> DataFrame:
        pair_bundles = candidates.withColumn(
            "bundle", F.explode(F.array_distinct(F.array("left", "right")))
        )
        pair_nodes = pair_bundles.join(
            nodes.select("bundle", "node", "copies", "size", "shared"), "bundle"
        )
        return pair_nodes.groupBy("left", "right").applyInArrow(
            lambda rows: self._links(rows), SUMMARY_SCHEMA
        )

    def _links(self, rows: pa.Table) -> pa.Table:
        left, right = (
            rows.filter(pc.equal(rows["bundle"], rows[side]))
            for side in ("left", "right")
        )
        size_sum = left["size"].to_numpy()[:, None] + right["size"].to_numpy()
        is_match = self._reaches(
            _intersection_sizes(
                left["shared"].combine_chunks(), right["shared"].combine_chunks()
            ),
            size_sum,
        )
        if rows["left"][0] == rows["right"][0]:
            is_match = np.triu(is_match, 1)
        return summarize_edges(Nodes.of(left), Nodes.of(right), *np.nonzero(is_match))

    def _reaches(
        self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        numerator, denominator = self._ratio
        return overlap * denominator >= (size_sum - overlap) * numerator

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def _build_nodes(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Build one node per signature (``likeness``), identified by its minimum ``doc_id``."""
    groups = members.filter(F.col("likeness").isNotNull()).groupBy("likeness")
    groups = groups.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    details = first_per_key(
        shingle_sets.filter(F.col("anchor").isNotNull()), ["likeness"], F.col("doc_id")
    ).drop("doc_id")
    n_slots = F.ceil(F.size("shared") / _SHINGLES_PER_PLACE)
    return details.join(groups, "likeness").withColumns(
        {"places": n_slots, "in_crowd": F.lit(False)}
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    batch_ids, col_indices = np.divmod(encoded.indices.to_numpy(), _SHINGLES_PER_MATMUL)
    sizes = np.concatenate([left.value_lengths(), right.value_lengths()])
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for batch in np.split(
        np.argsort(batch_ids, kind="stable"), np.cumsum(np.bincount(batch_ids))[:-1]
    ):
        incidence = np.zeros((len(sizes), col_indices[batch].max() + 1), np.float32)
        incidence[row_indices[batch], col_indices[batch]] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps
