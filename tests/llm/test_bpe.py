"""Test byte-level BPE for lossless round trips and against whole-text encoding by tiktoken and tokenizers."""

import base64
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from meterloom.errors import InvalidOption
from meterloom.llm import subwords
from meterloom.llm.bpe import SPLIT_PATTERN, ByteLevelBpe
from meterloom.llm.corpus import resolve_tokenizer_path
from meterloom.llm.jobs import BYTE_LEVEL_RANKS, PACKING_TOKENIZER
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_documents_df,
)
from tests.support import collect_rows

BYTE_LEVEL_JSON = "byte_bpe_50k.json"
TEXTS = [*EDGE_CASE_TEXTS, LONG_TEXT, "x" * 5_000]


@pytest.fixture(scope="module")
def codec():
    return ByteLevelBpe.from_file(resolve_tokenizer_path(BYTE_LEVEL_JSON))


def load_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.mark.parametrize("name", [BYTE_LEVEL_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    codec = ByteLevelBpe.from_ranks(resolve_tokenizer_path(name))
    docs = make_documents_df(spark, TEXTS, **make_conflicting_columns("ids", "starts"))
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), text or "")
        for doc_id, text in enumerate(TEXTS)
    ]
    for result in (codec.decode(codec.encode(docs)), codec.round_trip(docs)):
        assert collect_rows(result, "doc_id", "ids", "decoded_text") == expected


def test_offsets_match_reference_tokenizer(spark, codec):
    reference = load_reference_tokenizer(BYTE_LEVEL_JSON)
    for doc_id, starts, ends in collect_rows(
        codec.encode(make_documents_df(spark, TEXTS)), "doc_id", "starts", "ends"
    ):
        assert list(zip(starts, ends)) == reference.encode(TEXTS[doc_id] or "").offsets


def test_decode_handles_partial_characters_and_unknown_ids(spark, codec):
    emoji_ids = load_reference_tokenizer(BYTE_LEVEL_JSON).encode("\U0001f600").ids
    cases = list(
        enumerate([emoji_ids[:1], emoji_ids[1:], [-1, 10**6, None], [50_256], None])
    )
    df = spark.createDataFrame(
        [(*case, "clash") for case in cases],
        "case int, ids array<int>, decoded_text string",
    )
    head, tail, unknown, special, missing = collect_rows(
        codec.decode(df), "case", "decoded_bytes", "decoded_text"
    )
    assert (head[1] + tail[1]).decode() == "\U0001f600" and head[2] == "\ufffd"
    assert (unknown[2], special[2], missing[2]) == ("\ufffd" * 3, "<|endoftext|>", "")


@pytest.mark.parametrize("texts", [[], [(None, "a"), (1, "b"), (1, "b")], [(1, "")]])
def test_returns_one_result_per_input_row(spark, codec, texts):
    assert (
        collect_rows(
            codec.decode(codec.encode(make_documents_df(spark, texts))),
            "doc_id",
            "decoded_text",
        )
        == texts
    )


def test_rejects_lossy_tokenizer():
    with pytest.raises(InvalidOption):
        ByteLevelBpe.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))


@pytest.mark.parametrize("name", [BYTE_LEVEL_JSON, PACKING_TOKENIZER])
def test_per_word_encoding_matches_whole_text_encoding(name, monkeypatch):
    monkeypatch.setattr(subwords, "_CACHE_BYTES", 2_000)
    reference = load_reference_tokenizer(name)
    encoder = subwords.SubwordEncoder(reference)

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.text(
                "  \n\n\t\r\x00\x1f\x85\xa0\u1680\u2028\u3000\u0301'sAaΣ1.é日",
                max_size=20,
            ),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
            reference.encode(text).ids for text in texts
        ]

    assert_matches_reference()


def test_encodes_whole_text_when_merges_span_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    assert subwords.SubwordEncoder(tokenizer).encode(pa.array(["e e"])).to_pylist() == [
        [2, 0]
    ]
