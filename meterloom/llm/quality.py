"""A k-nearest-neighbour text quality classifier based on latent semantic analysis (LSA).

Each text is a bag of five kinds of terms: words, word shapes, word lengths, distances between repeated
bigrams, and text length. Terms are weighted by inverse document frequency and projected onto the leading
singular vectors of the labelled texts (Deerwester et al., 1990). The labelled vectors are broadcast, so
every document is compared with all of them in blocks, without a shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.errors import InvalidOption
from meterloom.llm.corpus import sanitized_text
from meterloom.llm.sampling import bounded_sample
from meterloom.llm.words import extend_ngram_hashes, hash_words, split_words
from meterloom.llm.workers import prepare_workers, get_utf8_buffers

QUALITY_THRESHOLD = 0.3

# The number of hash buckets for each kind of term.
_WORDS, _SHAPES, _WORD_LENGTHS, _RECURRENCES, _TEXT_LENGTHS = _TERM_KINDS = (
    512,
    256,
    16,
    16,
    8,
)
_N_TERMS = sum(_TERM_KINDS)

# Words mostly indicate language and text length is a weak signal on its own, so both are down-weighted.
_KIND_WEIGHTS = (0.5, 1, 1, 1, 0.25)

_TEXTS_PER_BATCH = 1_024
_COSINES_PER_BLOCK = 2**20
_EPSILON = 1e-9

# For word shapes, letters and digits map to their character class; other characters map to themselves.
_BYTE_TO_CHAR_CLASS = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
)


@dataclass(frozen=True)
class NeighbourVote:
    """A k-NN model: labelled unit vectors and the projection from term weights into their latent space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8_192,
        dimensions: int = 48,
        neighbours: int = 10,
    ) -> "NeighbourVote":
        """Fit the model on the documents that have a ``quality`` of 0 or 1 in ``labels``.

        Args:
            docs: DataFrame with ``doc_id`` and ``text``. For duplicate ids, the text that sorts last is used.
            labels: DataFrame with ``doc_id`` and ``quality``. Nulls are ignored; conflicting labels become 0.5.
            max_examples: the maximum number of labelled documents, sampled by id hash. This bounds the
                data collected and broadcast, and the cost of scoring each document.
            dimensions: the dimensionality of the latent space.
            neighbours: the number of nearest neighbours (k). Ties with the k-th neighbour are included.
        """
        if min(max_examples, dimensions, neighbours) < 1:
            raise InvalidOption(
                "the numbers of examples, dimensions and neighbours must be at least 1"
            )
        prepare_workers(docs.sparkSession)
        doc_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
        doc_labels = doc_labels.agg(
            ((F.min("quality") + F.max("quality")) / 2).alias("label")
        )
        sampled_labels = bounded_sample(
            doc_labels.join(docs.select("doc_id"), "doc_id", "semi"),
            max_examples,
            "doc_id",
        )
        texts = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        texts = texts.groupBy("doc_id", "label").agg(
            F.max(sanitized_text()).alias("text")
        )
        terms = F.arrow_udf(_term_weight_arrays, "array<float>")("text")
        sample = (
            texts.select("doc_id", "label", terms.alias("terms"))
            .toArrow()
            .sort_by("doc_id")
        )

        tf = sample["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _N_TERMS)
        idf = 1 + np.log((1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0)))
        tfidf = _l2_normalize(tf * idf)
        eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        projection = (
            idf[:, None] * eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:]
        )
        return cls(
            projection,
            _l2_normalize(tf @ projection),
            sample["label"].to_numpy(),
            neighbours,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column: the similarity-weighted mean label of the nearest neighbours.

        The score depends only on the text, so duplicate rows score the same. Texts are never truncated, and
        null is treated as empty. A text with no similar example gets the mean label; if the model has no
        examples, every text gets 0.5. Empty input produces an empty result.
        """
        return docs.withColumn("score", self._score_column(docs.sparkSession))

    def keep(self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self._score_column(docs.sparkSession) >= threshold)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed texts as unit vectors in the latent space."""
        return _l2_normalize(_term_weights(texts) @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Score each latent vector by a similarity-weighted vote of its nearest neighbours."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = np.full(len(vectors), self.labels.mean())
        kth = -min(self.neighbours, len(self.labels))
        block_rows = max(1, _COSINES_PER_BLOCK // len(self.labels))
        for start in range(0, len(vectors), block_rows):
            cosines = vectors[start : start + block_rows] @ self.examples.T
            cutoffs = np.maximum(
                np.partition(cosines, kth, axis=1)[:, kth] - _EPSILON, _EPSILON
            )
            text_idx, example_idx = np.nonzero(cosines >= cutoffs[:, None])
            total_weights = np.bincount(
                text_idx, cosines[text_idx, example_idx], len(cosines)
            )
            positive_weights = np.bincount(
                text_idx,
                cosines[text_idx, example_idx] * self.labels[example_idx],
                len(cosines),
            )
            np.divide(
                positive_weights,
                total_weights,
                out=scores[start : start + block_rows],
                where=total_weights > 0,
            )
        return scores.round(9)

    def _score_column(self, spark: SparkSession) -> Column:
        prepare_workers(spark)
        model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def neighbour_vote(texts: pa.Array) -> pa.Array:
            return pa.array(model.value.vote(model.value.embed(texts)))

        return neighbour_vote(sanitized_text())


def _term_weight_arrays(texts: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * _N_TERMS, _term_weights(texts).ravel()
    )


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Compute each text's log term frequencies, L2-normalized and weighted per term kind."""
    weights = np.zeros((len(texts), _N_TERMS), np.float32)
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        counts_by_kind = _term_counts(texts.slice(start, _TEXTS_PER_BATCH))
        scaled = [
            weight * _l2_normalize(np.log1p(counts))
            for weight, counts in zip(_KIND_WEIGHTS, counts_by_kind)
        ]
        weights[start : start + _TEXTS_PER_BATCH] = np.hstack(scaled)
    return weights


def _term_counts(texts: pa.Array) -> list[np.ndarray]:
    words, lengths = split_words(texts)
    word_ids = words.indices.to_numpy().astype(np.int64)
    text_ids = np.repeat(np.arange(len(texts)), lengths)
    data, offsets = get_utf8_buffers(words.dictionary)
    shapes = np.zeros(len(words.dictionary), np.uint64)
    for positions in (offsets[:-1], (offsets[:-1] + offsets[1:]) // 2, offsets[1:] - 1):
        shapes = extend_ngram_hashes(
            shapes + _BYTE_TO_CHAR_CLASS[data[positions]], np.uint64(0)
        )

    def count_terms(terms: np.ndarray, buckets: int) -> np.ndarray:
        return np.bincount(
            text_ids * buckets + terms.astype(np.int64), None, len(texts) * buckets
        ).reshape(-1, buckets)

    return [
        count_terms(
            (hash_words(pc.ascii_lower(words.dictionary)) % _WORDS)[word_ids], _WORDS
        ),
        count_terms(((shapes >> np.uint64(32)) % _SHAPES)[word_ids], _SHAPES),
        count_terms(
            np.minimum(np.diff(offsets), _WORD_LENGTHS - 1)[word_ids], _WORD_LENGTHS
        ),
        count_terms(
            _log2_bucket(_bigram_repeat_distances(word_ids, text_ids), _RECURRENCES),
            _RECURRENCES,
        ),
        np.eye(_TEXT_LENGTHS)[_log2_bucket(lengths, _TEXT_LENGTHS)],
    ]


def _bigram_repeat_distances(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """For the bigram ending at each word, return the distance to its previous occurrence in that text, or 0."""
    bigram_ends = np.flatnonzero(text_ids[1:] == text_ids[:-1]) + 1
    bigrams = word_ids[bigram_ends - 1] * len(word_ids) + word_ids[bigram_ends]
    order = np.argsort(bigrams, kind="stable")
    earlier = bigram_ends[order[:-1]]
    later = bigram_ends[order[1:]]
    is_repeat = (np.diff(bigrams[order]) == 0) & (text_ids[earlier] == text_ids[later])
    distances = np.zeros(len(word_ids), np.int64)
    distances[later[is_repeat]] = (later - earlier)[is_repeat]
    return distances


def _log2_bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return np.minimum(np.frexp(values)[1], buckets - 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )
