"""Test the interpolated n-gram model against an in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom.llm import tally
from meterloom.llm.language_model import score_texts
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_documents_df,
    generate_text,
    words_of,
)
from tests.support import collect_rows

ITERATIONS = 3


def ngrams(text, order):
    padded = ["start"] * (order - 1) + words_of(text) + ["end"]
    return [tuple(padded[end - order : end]) for end in range(order, len(padded) + 1)]


def build_reference_estimator(texts, order, vocab_size):
    ngram_counts = Counter(
        gram[start:]
        for text in texts
        for gram in ngrams(text, order)
        for start in range(order)
    )
    context_counts = Counter(
        gram[start:-1]
        for text in texts
        for gram in ngrams(text, order)
        for start in range(order)
    )

    def estimate(gram):
        suffixes = [
            gram[-n:] for n in range(1, order + 1) if context_counts[gram[-n:-1]]
        ]
        bucket = len(suffixes), (
            context_counts[suffixes[-1][:-1]].bit_length() if len(suffixes) > 1 else 0
        )
        return bucket, np.array(
            [
                1 / (vocab_size + 1),
                *(
                    ngram_counts[suffix] / context_counts[suffix[:-1]]
                    for suffix in suffixes
                ),
            ]
        )

    return estimate


def compute_reference_scores(texts, order):
    held_out, deleted, retained = (texts[split::3] for split in range(3))
    unigram_counts = Counter(
        gram for text in deleted + retained for gram in ngrams(text, 1)
    )
    retained_estimator, full_estimator = (
        build_reference_estimator(train_texts, order, len(unigram_counts))
        for train_texts in (retained, retained + deleted)
    )
    weights = {}
    for _ in range(ITERATIONS):
        expected_counts = defaultdict(lambda: 1)
        for bucket, probs in (
            retained_estimator(gram) for text in deleted for gram in ngrams(text, order)
        ):
            weighted_probs = weights.get(bucket, 1) * probs
            expected_counts[bucket] += weighted_probs / weighted_probs.sum()
        weights = {
            bucket: counts / counts.sum() for bucket, counts in expected_counts.items()
        }
    for doc_id, text in enumerate(texts):
        train_counts = [unigram_counts[gram] for gram in ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 1) / (unigram_counts.total() + len(unigram_counts) + 1))
            for count in train_counts
        )
        estimates = map(full_estimator, ngrams(text, order))
        score = sum(
            math.log10(np.average(probs, weights=weights.get(bucket)))
            for bucket, probs in estimates
        )
        yield doc_id, doc_id % 3 == 0, len(train_counts), np.count_nonzero(
            train_counts
        ), unigram_counts.total(), base_score, score


@pytest.mark.parametrize("order, task_keys", [(1, 10**6), (3, 10**6), (2, 200)])
def test_scores_match_reference_with_and_without_fan_out(spark, tune, order, task_keys):
    tune(tally.KEYS_PER_TASK, task_keys)
    tune(tally.FAN_OUT, 3)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *rng.choices(
            [generate_text(rng, rng.randrange(1, 80)) for _ in range(70)], k=90
        ),
    ]
    docs = make_documents_df(
        spark, texts, **make_conflicting_columns("part", "score", "held_out")
    )
    split = F.col("doc_id") % 3
    scored = score_texts(
        docs,
        split == 0,
        order,
        deleted=split == 1,
        tolerance=-1,
        max_iterations=ITERATIONS,
    )
    assert np.array(collect_rows(scored)) == pytest.approx(
        np.array(list(compute_reference_scores(texts, order))), abs=1e-4
    )


def test_word_order_affects_score_of_long_text(spark):
    shuffled = " ".join(random.Random(0).sample(LONG_TEXT.split(), 180_000))
    scored = score_texts(
        make_documents_df(spark, [LONG_TEXT, LONG_TEXT, shuffled]), F.col("doc_id") > 0
    )
    _, (_, n_tokens, base_score, score), (_, _, shuffled_base_score, shuffled_score) = (
        collect_rows(scored, "doc_id", "n_tokens", "base_score", "score")
    )
    assert (
        n_tokens == 180_001
        and base_score == pytest.approx(shuffled_base_score)
        and score > base_score > shuffled_score
    )


def test_counts_duplicate_rows_and_holds_out_null_ids(spark):
    scored = score_texts(
        make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "a c")]),
        F.col("doc_id") > 1,
    )
    rows = collect_rows(scored, "doc_id", "held_out", "n_known", "train_tokens")
    assert rows == [(None, True, 2, 6), (1, False, 3, 6), (1, False, 3, 6)]


@pytest.mark.parametrize(
    "texts, expected", [([], []), (["a b"], [(0, True, 3, 0, 0, 0.0, 0.0)])]
)
def test_handles_empty_training_set(spark, texts, expected):
    assert (
        collect_rows(score_texts(make_documents_df(spark, texts), F.lit(True)))
        == expected
    )
