"""Test the built-in jobs against their SQL definitions, and the output of each corpus pipeline stage."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterloom.llm import corpus, jobs
from meterloom.llm.scratch import Scratch
from meterloom.sql_definitions import get_job_sql
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_documents_df,
    generate_text,
    run_duckdb_query,
)
from tests.support import make_df, collect_rows

# Fake credit card number for testing.
CARD = "4111111111111111"


def write_corpus(spark, data_dir, texts, labels, **extra_columns):
    docs = make_documents_df(spark, texts, lang=None, source="web", **extra_columns)
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "job", [jobs.nearest_vectors, jobs.embedding_duplicates, jobs.text_duplicates]
)
def test_job_matches_sql_definition(spark, data_root, job):
    data_dir = f"{data_root}/sf0.01"
    assert (
        collect_rows(job(spark, data_dir))
        == run_duckdb_query(data_dir, get_job_sql(job))
        != []
    )


def test_language_model_outperforms_baseline_on_held_out_texts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result = np.array(collect_rows(jobs.language_model_scores(spark, data_dir)))
    assert result[:, :-1] == pytest.approx(
        np.array(run_duckdb_query(data_dir, get_job_sql(jobs.language_model_scores)))
    )
    *_, base_score, score = result[result[:, 1] == 1].T
    assert (score > base_score).mean() > 0.9


def test_tokenizer_round_trip_is_lossless(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = collect_rows(corpus.read_documents(spark, data_dir), "doc_id", "text")
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts
    ]
    assert (
        collect_rows(
            jobs.tokenizer_round_trip(spark, data_dir), "doc_id", "decoded_sha256"
        )
        == expected
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    high_quality = [generate_text(rng, 200) for _ in range(30)]
    low_quality = [f"{generate_text(rng, 2)} " * 90 for _ in range(30)]
    texts = [
        *high_quality,
        *low_quality,
        high_quality[0],
        high_quality[1] + " And more.",
        f"{generate_text(rng, 200)} {CARD}",
        "Ra an. " * 90,
    ]
    data_dir = write_corpus(
        spark, tmp_path, texts, [(doc_id, int(doc_id < 30)) for doc_id in range(60)]
    )
    results = [corpus.read_documents(spark, data_dir)]
    with Scratch(spark, "stages") as scratch:
        for _, stage in corpus_pipeline.STAGES:
            results.append(scratch.table(stage(spark, results[-1], data_dir)))
        docs, filtered, deduplicated, redacted, packed = results
        assert filtered.dtypes == deduplicated.dtypes == redacted.dtypes == docs.dtypes
        assert collect_rows(filtered, "doc_id") == [
            (doc_id,) for doc_id in (*range(30), 60, 61, 62)
        ]
        assert collect_rows(packed, "doc_id") == [
            (doc_id,) for doc_id in (*range(30), 62)
        ]
        assert (
            collect_rows(redacted)[:30] == collect_rows(deduplicated)[:30]
            and CARD not in collect_rows(redacted, "doc_id", "text")[30][1]
        )
        scratch_file = Path(packed.inputFiles()[0].removeprefix("file:"))
        assert scratch_file.exists()
    assert not scratch_file.exists()


@pytest.mark.parametrize("texts", [[], [*EDGE_CASE_TEXTS, LONG_TEXT]])
def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, tmp_path, texts):
    duplicated_rows = [
        *enumerate(texts),
        *enumerate(texts),
        *((None, text) for text in texts),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        duplicated_rows,
        [],
        **make_conflicting_columns("score", "row", "length", "sequence_id"),
    )
    packed = corpus_pipeline.run_pipeline(spark, data_dir)
    assert collect_rows(packed.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in range(len(texts))
    ]
