"""Tests for secret scanning. All credentials are randomly generated test data."""

import random
import string

import pytest
from pyspark.sql import functions as F

from meterloom.llm.secret_scan import SecretForest, find_candidates, find_frequent_words
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_documents_df,
)
from tests.support import collect_rows

PLACEHOLDER_WORDS = (
    "your own value goes here please change this before first release".split()
)
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def generate_labeled_texts(spark, seed, each):
    """Generate labeled texts with one candidate each. Every negative differs from a positive in one feature."""
    rng, texts = random.Random(seed), []
    for _ in range(each):
        token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))
        )
        digest = f"{rng.getrandbits(160):040x}"
        password = "".join(rng.choices(string.ascii_lowercase, k=22))
        texts += [
            (f'api_key = "{token}"', "src/settings.py", True),
            (f'api_key = "{token}"', "tests/fixtures.py", False),
            (f"token: {digest}", "src/deploy.yml", True),
            (f"fixed in commit {digest}", "src/deploy.yml", False),
            (f"password={password}", "src/settings.py", True),
            (
                f"password={''.join(rng.sample(PLACEHOLDER_WORDS, 4))}",
                "src/settings.py",
                False,
            ),
        ]
    rows = [(doc_id, *text) for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, file string, is_secret boolean"
    )


@pytest.fixture(scope="module")
def forest(spark):
    docs = generate_labeled_texts(spark, seed=0, each=60)
    findings = find_candidates(docs, F.col("file")).join(
        docs.select("doc_id", "is_secret"), "doc_id"
    )
    return SecretForest.fit(findings, PLACEHOLDER_WORDS, max_findings=300)


def test_filters_false_positives_in_unseen_texts(spark, forest):
    docs = generate_labeled_texts(spark, seed=1, each=40)
    detected = set(collect_rows(forest.scan(docs, F.col("file")), "doc_id"))
    expected = set(collect_rows(docs.filter("is_secret"), "doc_id"))
    assert find_candidates(docs, F.col("file")).count() == 240
    assert len(detected ^ expected) <= 6


def test_each_rule_reports_matched_value_and_offsets(spark):
    token = "".join(
        random.Random(2).choices(string.ascii_letters + string.digits, k=40)
    )
    cases = [
        (f"日本 \U0001f600 a_very_long_name_for_a_token = '{token}';", "assignment"),
        (f"postgres://admin:{token}@db.example.com", "url_password"),
        (
            f"-----BEGIN RSA PRIVATE KEY-----\n{token}\n-----END RSA PRIVATE KEY-----",
            "private_key",
        ),
        (f"{LONG_TEXT} {token}", "long_token"),
    ]
    docs = make_documents_df(
        spark,
        [*(text for text, _ in cases), *EDGE_CASE_TEXTS],
        **make_conflicting_columns("value", "start", "path"),
    )
    candidates = collect_rows(
        find_candidates(docs, F.lit(None)), "doc_id", "start", "end", "rule", "value"
    )
    offsets = [text.index(token) for text, _ in cases]
    assert candidates == [
        (n, offsets[n], offsets[n] + 40, rule, token)
        for n, (_, rule) in enumerate(cases)
    ]


def test_handles_duplicates_nulls_and_empty_input(spark, forest):
    text = f"token: {random.Random(3).getrandbits(160):040x}"
    docs = make_documents_df(
        spark,
        [(None, text), (1, text), (1, text)],
        **make_conflicting_columns("probability", "features"),
    )
    scored = collect_rows(
        forest.scan(docs, F.lit(None), threshold=0), "doc_id", "probability"
    )
    assert scored == [(doc_id, scored[0][1]) for doc_id in (None, 1, 1)]
    assert forest.scan(make_documents_df(spark, []), F.lit(None)).isEmpty()


@pytest.mark.parametrize(
    "findings", [[], [(None, None, None, None, False), ("a", "b", "c", "d", None)]]
)
def test_keeps_all_candidates_when_training_data_lacks_a_class(spark, findings):
    forest = SecretForest.fit(spark.createDataFrame(findings, FINDINGS_SCHEMA), [])
    assert collect_rows(
        forest.scan(make_documents_df(spark, ["password=changeme"]), F.lit("")),
        "probability",
    ) == [(1.0,)]


def test_finds_most_frequent_alphabetic_words(spark):
    docs = make_documents_df(
        spark, ["Often often a a a x1y2 x1y2 x1y2", "zebra apple", None, ""]
    )
    assert find_frequent_words(docs, size=2) == ["often", "apple"]
