"""Text scoring with an n-gram language model using deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of
every order. The weights are bucketed by the length of the longest context seen in training and the
log2 of its frequency. They are fitted by expectation-maximisation (EM) on the "deleted" split, a subset of
the training documents excluded from the counts during fitting. Scoring then uses all training counts.

No n-grams are pruned. The counts stay distributed, and only the weights are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.errors import InvalidOption
from meterloom.llm.scratch import Scratch
from meterloom.llm.tally import read_totals, aggregate_counts, cogroup_with_totals
from meterloom.llm.words import WordBlock, extend_ngram_hashes, write_word_blocks
from meterloom.llm.workers import lengths_to_offsets
from meterloom.session import materialize

SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

_RETAINED, _DELETED, _HELD_OUT = range(3)
_START = np.uint64(0x5851F42D4C957F2D)
_END = np.uint64(0xD1342543DE82EF95)
_BUCKETS_PER_ORDER = 64


@dataclass(frozen=True)
class _CorpusSize:
    """Document, token and vocabulary counts of the corpus used to estimate probabilities."""

    docs: int
    tokens: int
    vocabulary: int


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    deleted: Column | None = None,
    tolerance: float = 1e-4,
    max_iterations: int = 30,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    N-grams are identified by 64-bit hashes.

    Args:
        docs: rows with ``doc_id`` and ``text``. Other columns are only used by ``held_out`` and ``deleted``.
        held_out: predicate for rows to exclude from training; null is treated as true.
        order: the maximum n-gram length.
        deleted: predicate for the training rows used to fit the weights; defaults to 10%, sampled by id hash.
        tolerance: EM stops once an iteration improves the per-token log-likelihood by no more than this.
        max_iterations: the maximum number of EM iterations.

    Returns:
        One ``SCORE_SCHEMA`` row per input row, including duplicates and null ids. ``score`` is the text's
        log10 probability under the model and ``base_score`` under add-one smoothed unigrams; ``n_known``
        counts the tokens seen in training. A null text is treated as empty and has one token; texts are
        never truncated. With no training rows both scores are 0, and empty input returns no rows.
    """
    if order < 1:
        raise InvalidOption("the order of the model must be at least 1")
    if deleted is None:
        deleted = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    split = (
        F.when(F.coalesce(held_out, F.lit(True)), _HELD_OUT)
        .when(deleted, _DELETED)
        .otherwise(_RETAINED)
    )
    with Scratch(docs.sparkSession, "language-model") as scratch:
        blocks = write_word_blocks(docs, split, scratch)
        sizes = np.zeros((3, 2), np.int64)
        for split_id, n_docs, n_words in (
            blocks.groupBy("part").sum("n_docs", "n_words").collect()
        ):
            sizes[split_id] = n_docs, n_docs + n_words
        # Count one order at a time so that only one shuffle is on disk at once.
        totals_by_order = [
            scratch.table(
                aggregate_counts(blocks, partial(_count_ngrams, n), sizes[:, 1].sum())
            ).withColumn("n", F.lit(n))
            for n in range(1, order + 1)
        ]
        vocab_size = totals_by_order[0].agg(F.sum("n_counted")).first()[0] or 0
        retained_size = _CorpusSize(*sizes[_RETAINED], vocab_size)
        training_size = _CorpusSize(*(sizes[_RETAINED] + sizes[_DELETED]), vocab_size)
        all_totals = reduce(DataFrame.unionByName, totals_by_order)

        deleted_blocks = blocks.filter(F.col("part") == _DELETED)
        events = cogroup_with_totals(
            deleted_blocks,
            all_totals.join(deleted_blocks.select("block"), "block", "semi"),
        )
        event_schema = ", ".join(
            ["bucket long", *(f"p{n} float" for n in range(order + 1))]
        )
        events = events.applyInArrow(
            lambda block, totals: _build_probability_table(
                block, totals, order, retained_size
            ),
            event_schema,
        )
        events = scratch.table(events.groupBy(*events.columns).count())
        weights = _fit_interpolation_weights(events, order, tolerance, max_iterations)

        scores = cogroup_with_totals(blocks, all_totals).applyInArrow(
            lambda block, totals: _score_block(block, totals, weights, training_size),
            SCORE_SCHEMA,
        )
        return materialize(scores)


def _fit_interpolation_weights(
    events: DataFrame, order: int, tolerance: float, max_iterations: int
) -> np.ndarray:
    """Fit per-bucket interpolation weights by EM. A pseudocount of 1 per usable order keeps them positive."""
    highest_order = np.arange((order + 1) * _BUCKETS_PER_ORDER) // _BUCKETS_PER_ORDER
    prior = (np.arange(order + 1) <= highest_order[:, None]).astype(float)
    weights, log_likelihood = prior / prior.sum(axis=1, keepdims=True), -np.inf
    for _ in range(max_iterations):
        table = pa.table(
            {"bucket": np.arange(len(weights))}
            | {f"w{n}": weights[:, n] for n in range(order + 1)}
        )
        weighted = events.join(
            F.broadcast(events.sparkSession.createDataFrame(table)), "bucket"
        )
        terms = [F.col(f"w{n}") * F.col(f"p{n}") for n in range(order + 1)]
        mixture, n_tokens = sum(terms), F.col("count")
        bucket_stats = (
            weighted.groupBy("bucket")
            .agg(
                F.array(*(F.sum(n_tokens * term / mixture) for term in terms)).alias(
                    "expected"
                ),
                F.sum(n_tokens * F.log(mixture)).alias("likelihood"),
            )
            .collect()
        )
        expected_counts = np.zeros_like(prior)
        for row in bucket_stats:
            expected_counts[row["bucket"]] = row["expected"]
        weights = (expected_counts + prior) / (expected_counts + prior).sum(
            axis=1, keepdims=True
        )
        prev_log_likelihood = log_likelihood
        log_likelihood = sum(row["likelihood"] for row in bucket_stats)
        if log_likelihood - prev_log_likelihood <= tolerance * expected_counts.sum():
            break
    return weights


def _iter_ngram_hashes(block: WordBlock, order: int) -> Iterator[np.ndarray]:
    """Yield one array per order, holding the hash of the n-gram ending at each token."""
    tokens = np.insert(block.words, np.cumsum(block.lengths), _END)
    ngrams = tokens
    for _ in range(order):
        yield ngrams
        ngrams = extend_ngram_hashes(_lag_by_token(ngrams, block, _START), tokens)


def _lag_by_token(values: np.ndarray, block: WordBlock, fill_value: int) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[_text_start_offsets(block)] = fill_value
    return shifted


def _text_start_offsets(block: WordBlock) -> np.ndarray:
    return lengths_to_offsets(block.lengths + 1)[:-1]


def _count_ngrams(n: int, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    *_, ngrams = _iter_ngram_hashes(block, n)
    keys, counts = np.unique(ngrams, return_counts=True)
    return keys, np.outer([block.part != _HELD_OUT, block.part == _DELETED], counts)


def _lookup_ngram_frequencies(
    block: WordBlock, totals: pa.Table, order: int, with_deleted: bool
) -> list[np.ndarray]:
    """Return one array per order, holding the training frequency of the n-gram ending at each token."""
    frequencies = []
    for n, ngrams in enumerate(_iter_ngram_hashes(block, order), start=1):
        training_counts, deleted_counts = read_totals(
            totals.filter(pc.equal(totals["n"], n)), kinds=2
        )
        indices = np.unique(ngrams, return_inverse=True)[1]
        frequencies.append(
            (training_counts if with_deleted else training_counts - deleted_counts)[
                indices
            ]
        )
    return frequencies


def _estimate_probabilities(
    block: WordBlock, frequencies: list[np.ndarray], corpus_size: _CorpusSize
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability estimate for each order, starting at order 0."""
    buckets = np.zeros(len(frequencies[0]), np.int64)
    estimates = [np.full(len(buckets), 1 / (corpus_size.vocabulary + 1))]
    context_counts = np.full(len(buckets), corpus_size.tokens)
    for n, counts in enumerate(frequencies, start=1):
        estimates.append(counts / np.maximum(context_counts, 1))
        # All tokens share the empty context, so its frequency is uninformative.
        frequency_bin = np.frexp(context_counts)[1] if n > 1 else 0
        buckets = np.where(
            context_counts > 0, n * _BUCKETS_PER_ORDER + frequency_bin, buckets
        )
        # Every word is followed by a token, so an n-gram's context count equals its occurrence count.
        context_counts = _lag_by_token(counts, block, corpus_size.docs)
    return buckets, estimates


def _build_probability_table(
    row: pa.Table, totals: pa.Table, order: int, retained_size: _CorpusSize
) -> pa.Table:
    block = WordBlock.read(row)
    buckets, estimates = _estimate_probabilities(
        block,
        _lookup_ngram_frequencies(block, totals, order, with_deleted=False),
        retained_size,
    )
    return pa.table(
        {"bucket": buckets}
        | {f"p{n}": values.astype(np.float32) for n, values in enumerate(estimates)}
    )


def _score_block(
    row: pa.Table, totals: pa.Table, weights: np.ndarray, training_size: _CorpusSize
) -> pa.Table:
    block = WordBlock.read(row)
    frequencies = _lookup_ngram_frequencies(
        block, totals, weights.shape[1] - 1, with_deleted=True
    )
    buckets, estimates = _estimate_probabilities(block, frequencies, training_size)
    mixture = sum(weights[buckets, n] * values for n, values in enumerate(estimates))
    add_one_probs = (frequencies[0] + 1) / (
        training_size.tokens + training_size.vocabulary + 1
    )
    starts = _text_start_offsets(block)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": np.full(len(starts), block.part == _HELD_OUT),
            "n_tokens": block.lengths + 1,
            "n_known": np.add.reduceat(frequencies[0] > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), training_size.tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), starts),
            "score": np.add.reduceat(np.log10(mixture), starts),
        }
    )
