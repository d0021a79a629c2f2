"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pytest

from meterloom.errors import InvalidOption
from meterloom.llm.jaccard_join import JaccardJoin
from meterloom.settings import HEAVY_GROUP_ROWS
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    brute_force_components,
    make_documents_df,
    generate_text,
    words_of,
)
from tests.support import make_df, collect_rows


def brute_force_jaccard_join(texts, shingle_words=5, threshold=Fraction(3, 4)):
    shingle_sets = [
        {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]

    def is_similar(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    components = brute_force_components(range(len(texts)), is_similar)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, degree)
        for doc_id, (degree, component_id) in components.items()
    ]


def generate_near_duplicates(rng):
    """Generate texts of varied length with duplicates, edits on both sides of the threshold, and a shared passage."""
    texts, passage = [], generate_text(rng, 40)
    for size in (5, 6, 7, 8, 9, 11, 14, 20, 33, 60, 120, 300):
        words = generate_text(rng, size).split()
        for edit in range(12):
            texts.append(
                " ".join(words[: len(words) - edit % 3])
                + f" {passage}" * (edit % 5 == 0)
            )
            words[rng.randrange(size)] = rng.choice(
                ["x", "y", f"only{len(texts)}", *words[:2]]
            )
    return texts + rng.choices(texts, k=40)


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"boundary": 0, "bundle_nodes": 1},
        {"boundary": float("inf"), "bundle_nodes": 1},
        {
            "boundary": 12,
            "bundle_nodes": 2,
            "subset_size": 3,
            "shingle_words": 2,
            "threshold": 0.4,
        },
    ],
)
def test_matches_brute_force_for_any_boundary(spark, options):
    join = JaccardJoin(**options)
    texts = generate_near_duplicates(random.Random(1))
    expected = brute_force_jaccard_join(
        texts, join.shingle_words, Fraction(str(join.threshold))
    )
    assert (
        collect_rows(join.components(make_documents_df(spark, texts), count_links=True))
        == expected
    )


def test_handles_edge_case_texts_threshold_ties_and_conflicting_columns(spark):
    at_threshold = ["a b c d e f g", "a b c d e f g h"]
    below_threshold = ["p q r s t u", "p q r s t u v"]
    texts = [
        *at_threshold,
        *below_threshold,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        LONG_TEXT,
        "new start " + LONG_TEXT,
    ]
    docs = make_documents_df(
        spark, texts, **make_conflicting_columns("size", "part", "component_id")
    )
    result = collect_rows(JaccardJoin().components(docs, count_links=True))
    assert result == brute_force_jaccard_join(texts)
    assert result[:4] == [(0, 3, 0, 1), (1, 4, 0, 1), (2, 2, 2, 0), (3, 3, 3, 0)]


def test_handles_skew_from_exact_and_near_duplicates(spark, tune):
    tune(HEAVY_GROUP_ROWS, 30)
    rng = random.Random(2)
    words = generate_text(rng, 70).split()
    near_duplicates = [
        " ".join(rng.choice("xyz") if rng.random() < 0.02 else word for word in words)
        for _ in range(150)
    ]
    texts = (
        [generate_text(rng, 30)] * 150
        + near_duplicates
        + [generate_text(rng, 30) for _ in range(150)]
    )
    assert collect_rows(
        JaccardJoin(bundle_nodes=16).components(make_documents_df(spark, texts), True)
    ) == brute_force_jaccard_join(texts)


def test_pruning_intra_cluster_pairs_preserves_components(spark):
    texts = generate_near_duplicates(random.Random(3))
    result = JaccardJoin(bundle_nodes=2).components(make_documents_df(spark, texts))
    assert collect_rows(result) == [row[:3] for row in brute_force_jaccard_join(texts)]


def test_candidate_count_is_linear_for_near_duplicate_cluster(spark):
    candidate_counts = []

    class JaccardJoinSpy(JaccardJoin):
        def candidates(self, nodes):
            pairs = super().candidates(nodes)
            candidate_counts.append(pairs.count())
            return pairs

    text = generate_text(random.Random(4), 100)
    near_duplicates = make_documents_df(
        spark, [f"head{index // 40} {text} tail{index % 40}" for index in range(1_600)]
    )
    assert set(
        collect_rows(
            JaccardJoinSpy(bundle_nodes=16).components(near_duplicates), "component_id"
        )
    ) == {(0,)}
    # The cluster has 100 bundles, so an all-pairs comparison would produce 5,050 candidates.
    assert candidate_counts[0] < 1_000


def test_deduplicate_keeps_one_row_per_group_with_all_columns(spark):
    texts = [
        (5, "same"),
        (3, "SAME"),
        (3, "SAME"),
        (None, "no id"),
        (7, None),
        (8, ""),
        (9, "a"),
        (9, "a b c d e f"),
    ]
    deduplicated = JaccardJoin().deduplicate(
        make_documents_df(spark, texts, **make_conflicting_columns("row", "place"))
    )
    assert collect_rows(deduplicated) == [
        (*row, "clash", "clash")
        for row in [(3, "SAME"), (7, None), (8, ""), (9, "a b c d e f")]
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_tables_and_texts(spark, texts):
    assert collect_rows(
        JaccardJoin().components(make_documents_df(spark, texts), count_links=True)
    ) == brute_force_jaccard_join(texts)


@pytest.mark.parametrize(
    "listed, boundary", [((1, 1), 10), ((500, 1), 1_000), ((500, 10**6), float("inf"))]
)
def test_long_posting_lists_raise_boundary(spark, listed, boundary):
    size_stats = [(10, 3, listed[0], 1), (1_000, 251, listed[1], 1)]
    nodes = make_df(
        spark,
        size_stats,
        "size bigint, prefix bigint, listed bigint, bundled_docs bigint",
    )
    assert JaccardJoin().cheapest_boundary(nodes) == boundary


def test_rejects_zero_threshold():
    with pytest.raises(InvalidOption):
        JaccardJoin(threshold=0)
