"""Secret detection: broad regexes extract candidate credentials, and a random forest filters out false positives.

The features are the candidate's length, its character-class transitions, its dictionary-word coverage,
the document path and the surrounding words.
"""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.llm.corpus import sanitized_text
from meterloom.llm.sampling import bounded_sample
from meterloom.llm.words import split_words
from meterloom.llm.workers import prepare_workers
from meterloom.session import materialize

CANDIDATE_SCHEMA = "doc_id long, path string, start long, end long, rule string, value string, before string, after string"

# The name of the matching group is the candidate's rule, and the captured text is its value.
_CANDIDATE_PATTERN = re.compile(
    r"""
      -----BEGIN[A-Z ]{1,30}PRIVATE\ KEY-----\s*(?P<private_key>[A-Za-z0-9+/=][A-Za-z0-9+/=\s]{30,}[A-Za-z0-9+/=])
    | (?i:key|token|secret|pass(?:wor)?d|pwd|credentials?)["']?\ {0,8}[:=]>?\ {0,8}["']?(?P<assignment>[^\s"']{6,})
    | ://[^\s:/@]{1,64}:(?P<url_password>[^\s/@]{4,256})(?=@)
    | (?<![A-Za-z0-9+/_-])(?P<long_token>[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-]|["']?\ ?[:=]\ ?["'A-Za-z0-9])={0,2})
    """,
    re.VERBOSE,
)
# A much faster prefilter that matches every text containing a candidate.
_PREFILTER_PATTERN = r"[:=]|-----BEGIN|[A-Za-z0-9+/_-]{20}"

_CANDIDATE_ARROW_SCHEMA = pa.schema(
    (name, pa.int64() if type_name == "long" else pa.string())
    for name, type_name in map(str.split, CANDIDATE_SCHEMA.split(","))
)
_CONTEXT_CHARACTERS = 60
_CONTEXT_WORDS = 3
_WORD_BUCKETS = {"path": 32, "before": 128, "after": 32}
_SHORTEST_WORD, _LONGEST_WORD = 4, 12

# Lowercase and uppercase hex letters each get their own class. All unlisted bytes map to the last class.
_CHAR_CLASSES = [
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
]
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_CHAR_TO_CLASS = {
    char: class_id for class_id, chars in enumerate(_CHAR_CLASSES) for char in chars
}
_BYTE_TO_CHAR_CLASS = np.array(
    [_CHAR_TO_CLASS.get(chr(byte), len(_CHAR_CLASSES)) for byte in range(256)]
)


def find_candidates(docs: DataFrame, path: Column) -> DataFrame:
    """Extract candidate credentials as ``CANDIDATE_SCHEMA`` rows, without a shuffle.

    ``value`` is the substring at the zero-based character range ``[start, end)``, and ``before`` and ``after``
    hold its context. Texts are never truncated, and null or empty texts yield no candidates.
    Duplicate rows yield duplicate candidates. A null ``doc_id`` or path stays null. Other columns are
    ignored, and empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        path.cast("string").alias("path"),
        sanitized_text().alias("text"),
    )
    return texts.mapInArrow(_extract_candidates, CANDIDATE_SCHEMA)


def find_frequent_words(docs: DataFrame, size: int = 50_000) -> list[str]:
    """Return the ``size`` most frequent ASCII alphabetic words, as a dictionary for the corpus's languages."""
    prepare_workers(docs.sparkSession)
    counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        _count_words, "word string, uses long"
    )
    counts = materialize(counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    # Without a minimum count, every task would return ``size`` words. N occurrences have < sqrt(2N) distinct counts.
    n_more_frequent = F.sum("count").over(Window.orderBy(F.desc("uses"))) - F.col(
        "count"
    )
    histogram = (
        counts.groupBy("uses").count().withColumn("is_needed", n_more_frequent < size)
    )
    min_count = histogram.filter("is_needed").agg(F.min("uses")).first()[0]
    ranked = counts.filter(F.col("uses") >= min_count).orderBy(F.desc("uses"), "word")
    return [row["word"] for row in ranked.take(size)]


@dataclass(frozen=True)
class SecretForest:
    """A random forest classifier and its training dictionary. If ``model`` is None, all candidates are kept."""

    model: PipelineModel | None
    dictionary: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Iterable[str],
        max_findings: int = 10_000,
        n_trees: int = 40,
        max_depth: int = 10,
    ) -> "SecretForest":
        """Train the classifier on labelled candidates.

        Args:
            findings: rows with ``value``, ``before``, ``after`` and ``path`` (null is treated as empty), and
                ``is_secret`` (null means unlabelled). No model is trained unless both classes are present.
            dictionary: words that commonly occur in ordinary text and identifiers.
            max_findings: the maximum number of training rows, sampled by row hash.
            n_trees: the number of trees.
            max_depth: the maximum tree depth.
        """
        dictionary = tuple(dictionary)
        labelled = findings.select(
            "value", *_WORD_BUCKETS, F.col("is_secret").cast("int").alias("label")
        )
        labelled = labelled.filter(F.col("label").isNotNull())
        sample = bounded_sample(labelled, max_findings, *labelled.columns)
        sample = materialize(_with_features(sample, dictionary))
        if sample.select("label").distinct().count() < 2:
            return cls(None, dictionary)
        hashers = [
            HashingTF(
                inputCol=f"{column}_words",
                outputCol=f"{column}_terms",
                numFeatures=n_buckets,
                binary=True,
            )
            for column, n_buckets in _WORD_BUCKETS.items()
        ]
        size_hint = VectorSizeHint(inputCol="shape", size=sample.first()["shape"].size)
        feature_cols = ["shape", *(hasher.getOutputCol() for hasher in hashers)]
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        forest = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.2", seed=0
        )
        return cls(
            Pipeline(stages=[size_hint, *hashers, assembler, forest]).fit(sample),
            dictionary,
        )

    def score(self, candidates: DataFrame) -> DataFrame:
        """Return the ``CANDIDATE_SCHEMA`` columns plus the ``probability`` that each value is a secret."""
        candidates = candidates.select(*_CANDIDATE_ARROW_SCHEMA.names)
        if self.model is None:
            return candidates.withColumn("probability", F.lit(1.0))
        scored = self.model.transform(_with_features(candidates, self.dictionary))
        return scored.select(
            *candidates.columns,
            vector_to_array(F.col("probability"))[1].alias("probability"),
        )

    def scan(self, docs: DataFrame, path: Column, threshold: float = 0.5) -> DataFrame:
        """Extract and score candidates, keeping those whose probability is at least ``threshold``."""
        return self.score(find_candidates(docs, path)).filter(
            F.col("probability") >= threshold
        )


def _extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = []
        for doc in batch.filter(
            pc.match_substring_regex(batch["text"], _PREFILTER_PATTERN)
        ).to_pylist():
            text = doc.pop("text")
            for match in _CANDIDATE_PATTERN.finditer(text):
                start, end = match.span(match.lastgroup)
                before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
                after = text[end : end + _CONTEXT_CHARACTERS]
                span = {"start": start, "end": end, "rule": match.lastgroup}
                candidates.append(
                    doc
                    | span
                    | {"value": text[start:end], "before": before, "after": after}
                )
        yield pa.RecordBatch.from_pylist(candidates, _CANDIDATE_ARROW_SCHEMA)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(pc.ascii_lower(batch["text"]))[0]
        counts = np.bincount(words.indices.to_numpy())
        is_valid_word = pc.match_substring_regex(
            words.dictionary, f"^[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}$"
        )
        yield pa.record_batch({"word": words.dictionary, "uses": counts}).filter(
            is_valid_word
        )


def _with_features(candidates: DataFrame, dictionary: tuple[str, ...]) -> DataFrame:
    prepare_workers(candidates.sparkSession)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in dictionary:
        automaton.add_word(word.lower())
    automaton.make_automaton()
    broadcast_automaton = candidates.sparkSession.sparkContext.broadcast(automaton)

    @F.arrow_udf("array<double>")
    def shape_features_udf(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_shape_features(value or "", broadcast_automaton.value)
                for value in values.to_pylist()
            ],
            pa.list_(pa.float64()),
        )

    def tokenize(column: str) -> Column:
        return F.regexp_extract_all(
            F.lower(F.coalesce(column, F.lit(""))), F.lit(r"\p{L}+|[:=]"), 0
        )

    return candidates.withColumns(
        {
            "shape": array_to_vector(shape_features_udf("value")),
            "path_words": tokenize("path"),
            "before_words": F.slice(F.reverse(tokenize("before")), 1, _CONTEXT_WORDS),
            "after_words": F.slice(tokenize("after"), 1, _CONTEXT_WORDS),
        }
    )


def _extract_shape_features(value: str, automaton: ahocorasick.Automaton) -> np.ndarray:
    """Return length, dictionary coverage, and the rates of repeated bytes, sequential bytes and class transitions."""
    lowered = value.lower()
    coverage_mask = bytearray(len(lowered))
    for end_index, length in automaton.iter(lowered) if len(automaton) else ():
        coverage_mask[end_index + 1 - length : end_index + 1] = b"\1" * length
    value_bytes = np.frombuffer(value.encode(), np.uint8)
    classes = _BYTE_TO_CHAR_CLASS[value_bytes]
    deltas = np.diff(value_bytes)
    transitions = np.bincount(
        classes[:-1] * _N_CHAR_CLASSES + classes[1:], minlength=_N_CHAR_CLASSES**2
    )
    rates = np.append(np.bincount(deltas, minlength=2)[:2], transitions) / max(
        len(deltas), 1
    )
    return np.append(
        [len(value), coverage_mask.count(1) / max(len(coverage_mask), 1)], rates
    )
