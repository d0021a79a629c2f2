"""Store texts as blocks of hashed words, so that n-grams can be recomputed on demand instead of persisted."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.llm.corpus import sanitized_text
from meterloom.llm.scratch import Scratch
from meterloom.llm.workers import (
    compress,
    decompress,
    lengths_to_offsets,
    prepare_workers,
)

_BLOCK_SCHEMA = "part int, n_docs long, n_words long, doc_ids array<long>, lengths binary, words binary, hashes binary"


@dataclass(frozen=True)
class WordBlock:
    """A block of documents from one corpus part, with their 64-bit word hashes and per-document word counts."""

    part: int
    doc_ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> "WordBlock":
        """Deserialize one row written by ``write_word_blocks``."""
        lengths, word_indices, hashes = (
            decompress(row[name][0].as_py()) for name in ("lengths", "words", "hashes")
        )
        return cls(
            row["part"][0].as_py(),
            row["doc_ids"][0].values,
            lengths.astype(np.int64),
            hashes[word_indices],
        )


def write_word_blocks(docs: DataFrame, part: Column, scratch: Scratch) -> DataFrame:
    """Write ASCII-lowercased documents as numbered blocks, each holding a few megabytes from a single ``part``."""
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text"), part.alias("part")
    )
    blocks = texts.mapInArrow(_to_blocks, _BLOCK_SCHEMA)
    return scratch.table(blocks.withColumn("block", F.monotonically_increasing_id()))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning all words in order and the word count of each text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    lengths = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
    return tokens.values.filter(is_word).dictionary_encode(), lengths


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    as_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(words))


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Combine each n-gram hash with the next word's hash to get the (n+1)-gram hash."""
    return (ngram_hashes ^ (ngram_hashes >> np.uint64(29))) * np.uint64(
        0x9E3779B97F4A7C15
    ) + word_hashes


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch["part"].unique():
            docs = batch.filter(pc.equal(batch["part"], part))
            words, lengths = split_words(pc.ascii_lower(docs["text"]))
            yield pa.record_batch(
                {
                    "part": pa.array([part]),
                    "n_docs": [len(docs)],
                    "n_words": [len(words)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                    "lengths": [compress(lengths)],
                    "words": [compress(words.indices.to_numpy())],
                    "hashes": [compress(hash_words(words.dictionary))],
                }
            )
