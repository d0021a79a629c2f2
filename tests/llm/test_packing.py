"""Test that sequence packing preserves every token and that the pattern fit is a least-squares optimum."""

import math
import random
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterloom.errors import InvalidOption
from meterloom.llm.corpus import resolve_tokenizer_path
from meterloom.llm.jobs import PACKING_TOKENIZER
from meterloom.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from meterloom.llm.patterns import fit_repeat_counts, plan_layouts
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import make_df, collect_rows

LENGTHS_SCHEMA = "doc_id bigint, piece int, length bigint"


def sequence_lengths(packed):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    length_by_sequence = Counter()
    for sequence_id, offset, length in collect_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == length_by_sequence[sequence_id]
        length_by_sequence[sequence_id] += length
    assert sorted(length_by_sequence) == list(range(len(length_by_sequence)))
    return list(length_by_sequence.values())


def test_documents_can_be_reconstructed_from_sequences(spark):
    rng = random.Random(0)
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "a " * 127,
        "a " * 128,
        *(generate_text(rng, rng.randrange(60)) for _ in range(200)),
    ]
    packed = pack_chunks(
        chunk_documents(
            make_documents_df(
                spark, texts, **make_conflicting_columns("length", "ids")
            ),
            path,
            capacity=128,
        ),
        capacity=128,
    )
    assert max(sequence_lengths(packed)) == 128
    assembled = collect_rows(assemble_sequences(packed), "sequence_id", "ids")
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids in assembled
    }
    reconstructed = [[] for _ in texts]
    for doc_id, chunk_index, start, length, sequence_id, offset in collect_rows(
        packed.drop("ids")
    ):
        assert start == len(reconstructed[doc_id]) == 128 * chunk_index
        reconstructed[doc_id] += sequences[sequence_id][offset : offset + length]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    assert reconstructed == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def test_pattern_packing_outperforms_best_fit(spark):
    # Best-fit decreasing would pair the length-40 chunks and waste 20% of those sequences.
    chunks = make_df(
        spark, [(7, 0, 40), (None, None, 30), (None, None, 30)] * 100, LENGTHS_SCHEMA
    )
    packed = pack_chunks(
        chunks.withColumns(
            dict.fromkeys(["offset", "number", "row", "rank"], F.lit("clash"))
        ),
        capacity=100,
    )
    assert sequence_lengths(packed) == [100] * 100
    assert set(collect_rows(packed, "number", "row", "rank")) == {("clash",) * 3}


def test_handles_empty_input_and_invalid_chunk_lengths(spark):
    assert pack_chunks(
        chunk_documents(
            make_documents_df(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
        )
    ).isEmpty()
    assert collect_rows(
        pack_chunks(make_df(spark, [(1, 0, None), (2, 0, 0)], LENGTHS_SCHEMA)),
        "sequence_id",
    ) == [(None,), (None,)]
    with pytest.raises(InvalidOption, match="longer than 2048"):
        pack_chunks(make_df(spark, [(1, 0, 2_049)], LENGTHS_SCHEMA))


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 10**12)),
    st.integers(1, 4),
    st.sampled_from([1, 7, 50]),
)
def test_plan_matches_length_histogram(histogram, depth, length_classes):
    planned_counts = Counter()
    for lengths, n_sequences in plan_layouts(histogram, 50, depth, length_classes):
        assert 0 < sum(lengths) <= 50 and n_sequences > 0
        for length in lengths:
            planned_counts[length] += n_sequences
    assert planned_counts == histogram


def test_lognormal_lengths_pack_with_minimal_padding():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 1, 200_000).astype(int) % 2_048 + 1
    )
    layouts = plan_layouts(
        Counter(lengths.tolist()), 2_048, depth=3, length_classes=512
    )
    assert sum(n_sequences for _, n_sequences in layouts) <= 1.002 * math.ceil(
        lengths.sum() / 2_048
    )


@pytest.mark.parametrize("seed", range(5))
def test_fit_satisfies_nnls_optimality_conditions(seed):
    patterns = np.array(
        [
            pattern
            for pattern in combinations_with_replacement(range(31), 3)
            if sum(pattern) == 30
        ]
    )
    demand = np.append(
        0, np.random.default_rng(seed).integers(0, 1_000, 30) / np.arange(1, 31)
    )
    matrix = np.array([np.bincount(pattern, minlength=31) for pattern in patterns]).T[
        1:
    ]
    repeat_counts = fit_repeat_counts(patterns, demand)
    gradient = matrix.T @ (demand[1:] - matrix @ repeat_counts)
    assert (
        repeat_counts.min() >= 0
        and gradient.max() < 1e-4
        and abs(gradient[repeat_counts > 0]).max() < 1e-4
    )
