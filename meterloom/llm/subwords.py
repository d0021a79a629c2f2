"""Encode Arrow batches with the ``tokenizers`` library, tokenizing each distinct word only once."""

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterloom.llm.workers import slice_bytes, get_utf8_buffers

_CACHE_BYTES = 96 * 2**20
_WORDS_PER_CALL = 4_096
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Covers every way whitespace can follow a word. If splitting at any of them changes the tokens, encode whole texts.
_PROBE_TEXT = "It's the 12 345 end.\nOf the\n\nday,  'we said!\n \n  x = (1);\n7\nété \u00a0 \t\r\nof the ... end "


class SubwordEncoder:
    """A tokenizer wrapper with a size-bounded cache of token ids per word.

    Broadcast it so that each Python worker reuses one instance across tasks. No special tokens are added, and
    special-token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._definition = tokenizer.to_str()
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        if not self._keeps_words_apart:
            return self._tokenize(texts)
        data, text_offsets = get_utf8_buffers(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = slice_bytes(data, word_offsets).cast(pa.binary()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts.slice(start, _WORDS_PER_CALL)
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _keeps_words_apart(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        data, offsets = get_utf8_buffers(probe)
        return (
            self._tokenize(slice_bytes(data, _word_offsets(data, offsets))).values
            == self._tokenize(probe).values
        )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or line feeds that definitely follow non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
