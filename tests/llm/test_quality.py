"""Tests for the k-NN quality classifier: held-out accuracy, voting and edge cases. Low-quality texts are synthetic."""

import random

import numpy as np
import pytest

from meterloom.llm import corpus, jobs
from meterloom.llm.quality import NeighbourVote
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import make_df, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_mixed_quality_texts(rng):
    return [
        text
        for _ in range(30)
        for text in (generate_text(rng, 80), f"{generate_text(rng, 3)} " * 30)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(60)] * 2 + [
        (0, None),
        (None, 0),
        (999, 0),
    ]
    return NeighbourVote.fit(
        make_documents_df(spark, generate_mixed_quality_texts(random.Random(0))),
        make_df(spark, labels, LABELS_SCHEMA),
        50,
        16,
        5,
    )


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    held_out_df = (
        jobs.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(corpus.labels(spark, data_dir), "doc_id")
    )
    quality, predicted = np.array(collect_rows(held_out_df, "quality", "predicted")).T
    assert (
        predicted[quality == 1].mean() > 0.99 and predicted[quality == 0].mean() < 0.1
    )


def test_filters_unseen_low_quality_documents_and_preserves_columns(spark, model):
    filtered_df = model.keep(
        make_documents_df(
            spark,
            generate_mixed_quality_texts(random.Random(1)),
            **make_conflicting_columns("score"),
        )
    )
    assert len(model.labels) == 50
    assert collect_rows(filtered_df, "doc_id", "score") == [
        (doc_id, "clash") for doc_id in range(0, 60, 2)
    ]


def test_vote_weights_neighbours_by_similarity_and_includes_ties():
    examples = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0, 1]])
    vote = NeighbourVote(
        np.eye(2), examples, np.array([1.0, 0.0, 1.0, 1.0]), neighbours=2
    ).vote
    assert vote(np.array([[1, 0], [0, 1], [-1, 0]])) == pytest.approx(
        [1.6 / 2.2, 1 / 1.8, 0.75]
    )


def test_score_depends_only_on_text(spark, model):
    texts = [
        (doc_id, text)
        for doc_id in (None, 1, 1)
        for text in (*EDGE_CASE_TEXTS, LONG_TEXT)
    ]
    scored = collect_rows(
        model.score(
            make_documents_df(
                spark, texts, **make_conflicting_columns("score", "label")
            )
        ),
        "text",
        "score",
    )
    assert len(scored) == 3 * len(set(scored)) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert dict(scored)[None] == dict(scored)[""]


def test_handles_empty_training_set_and_empty_input(spark, model):
    docs = make_documents_df(spark, ["some text", None])
    assert collect_rows(
        NeighbourVote.fit(docs, make_df(spark, [], LABELS_SCHEMA)).score(docs), "score"
    ) == [(0.5,), (0.5,)]
    assert model.score(make_documents_df(spark, [])).isEmpty()
