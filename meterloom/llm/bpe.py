"""Byte-level BPE: encode text to token ids with character offsets, and decode ids to bytes and text.

The ``tokenizers`` library operates on characters, so each byte is mapped to a printable character. Decoding
inverts this mapping. A token may contain a partial UTF-8 character, so bytes are concatenated before decoding.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from meterloom.errors import InvalidOption
from meterloom.llm.corpus import sanitized_text
from meterloom.llm.subwords import SubwordEncoder
from meterloom.llm.workers import (
    slice_bytes,
    slice_batches,
    lengths_to_offsets,
    prepare_workers,
    get_utf8_buffers,
)

# Pre-tokenization pattern: contractions, letters, digits, symbols and whitespace. Merges never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ENCODED_SCHEMA = "doc_id long, ids array<int>, starts array<int>, ends array<int>"

_TEXTS_PER_BATCH = 256
_REPLACEMENT_CHAR_BYTES = "\ufffd".encode()


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to its own code point if printable, otherwise to the next unused one starting at U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {
        byte: chr(byte if byte in printable else 256 + non_printable.index(byte))
        for byte in range(256)
    }


class ByteLevelBpe:
    """Lossless byte-level tokenizer. Text is not normalized, so decoding restores the original bytes."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        if tokenizer.normalizer is not None or getattr(
            tokenizer.pre_tokenizer, "add_prefix_space", False
        ):
            raise InvalidOption(
                "a tokenizer that alters its texts has no exact offsets and cannot be decoded"
            )
        char_to_byte = {char: byte for byte, char in bytes_to_unicode().items()}
        id_to_bytes = {
            id: bytes(map(char_to_byte.get, token))
            for token, id in tokenizer.get_vocab(False).items()
        }
        id_to_bytes |= {
            id: token.content.encode()
            for id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._tokenizer = tokenizer
        # The last entry is the fallback for out-of-vocabulary ids.
        self._token_bytes = pa.array(
            [
                id_to_bytes.get(id, _REPLACEMENT_CHAR_BYTES)
                for id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, path: str) -> "ByteLevelBpe":
        """Load a tokenizer in the JSON format of the ``tokenizers`` library."""
        return cls(Tokenizer.from_file(path))

    @classmethod
    def from_ranks(
        cls, path: str, split_pattern: str = SPLIT_PATTERN
    ) -> "ByteLevelBpe":
        """Load a tokenizer from a file with one base64-encoded token and its rank per line.

        Any adjacent pair that concatenates to a vocabulary token is merged at that token's rank.
        """
        byte_to_char = bytes_to_unicode()
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
            for token, rank in lines
        }
        pairs = (
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
        )
        tokenizer = Tokenizer(
            models.BPE(
                ranks, [pair for pair in pairs if pair[0] in ranks and pair[1] in ranks]
            )
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(split_pattern), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize every row into ``ENCODED_SCHEMA`` without a shuffle, keeping duplicates and null ids.

        Token ``i`` spans the zero-based character range ``[starts[i], ends[i])``. If a character is split across
        tokens, each token's span includes it. Null or empty text yields no tokens, and text is never truncated.
        Columns other than ``doc_id`` and ``text`` are ignored. Empty input yields no rows.
        """
        return self._encode(docs, decode_too=False)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and then decode the documents, using one Python worker per task instead of two."""
        return _with_decoded_text(self._encode(docs, decode_too=True))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into ``decoded_bytes`` and ``decoded_text``, overwriting those columns if present.

        If the ids start or end mid-character, the bytes are exact and the text contains U+FFFD. A null or
        unknown id decodes to U+FFFD in both columns. A null ``ids`` array is treated as empty.
        """
        prepare_workers(df.sparkSession)
        token_bytes_bc = df.sparkSession.sparkContext.broadcast(self._token_bytes)

        @F.arrow_udf("binary")
        def join_tokens(ids: pa.Array) -> pa.Array:
            return _join_tokens(ids, token_bytes_bc.value)

        return _with_decoded_text(df.withColumn("decoded_bytes", join_tokens("ids")))

    def _encode(self, docs: DataFrame, decode_too: bool) -> DataFrame:
        prepare_workers(docs.sparkSession)
        tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
            (SubwordEncoder(self._tokenizer), self._token_bytes)
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder, token_bytes = tokenizer_bc.value
            for batch in batches:
                for sub_batch in slice_batches(
                    [batch.append_column("ids", encoder.encode(batch["text"]))],
                    _TEXTS_PER_BATCH,
                ):
                    ids = sub_batch["ids"]
                    starts, ends = _character_spans(sub_batch["text"], ids, token_bytes)
                    decoded = (
                        {"decoded_bytes": _join_tokens(ids, token_bytes)}
                        if decode_too
                        else {}
                    )
                    encoded = {
                        "doc_id": sub_batch["doc_id"],
                        "ids": ids,
                        "starts": starts,
                        "ends": ends,
                    }
                    yield pa.record_batch(encoded | decoded)

        texts = docs.select(
            F.col("doc_id").cast("long"), sanitized_text().alias("text")
        )
        return texts.mapInArrow(
            encode_batches,
            ENCODED_SCHEMA + (", decoded_bytes binary" if decode_too else ""),
        )


def _join_tokens(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    unk_id = len(token_bytes) - 1
    flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
    data, offsets = get_utf8_buffers(
        token_bytes.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
    )
    return slice_bytes(
        data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0))]
    ).cast(pa.binary())


def _with_decoded_text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


def _character_spans(
    texts: pa.Array, ids: pa.ListArray, token_bytes: pa.Array
) -> tuple[pa.Array, pa.Array]:
    data, text_offsets = get_utf8_buffers(texts)
    # Count the characters that start before each byte offset, skipping UTF-8 continuation bytes (10xxxxxx).
    char_counts = np.zeros(len(data) + 1, np.int32)
    char_counts[1:] = (data & 0xC0) != 0x80
    np.cumsum(char_counts, out=char_counts)
    byte_lengths = (
        pc.binary_length(token_bytes)
        .to_numpy()
        .astype(np.int32)[ids.flatten().to_numpy()]
    )
    byte_ends = np.cumsum(byte_lengths, dtype=np.int32)
    doc_starts = np.repeat(char_counts[text_offsets[:-1]], ids.value_lengths())
    starts = char_counts[byte_ends - byte_lengths + 1] - 1 - doc_starts
    ends = char_counts[byte_ends] - doc_starts
    offsets = lengths_to_offsets(ids.value_lengths())
    return pa.ListArray.from_arrays(offsets, starts), pa.ListArray.from_arrays(
        offsets, ends
    )
