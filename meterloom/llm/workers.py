"""Shared utilities for the operators' Python tasks: size-bounded batches and NumPy views of Arrow data."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import SparkSession

from meterloom.session import add_package_to_worker_path

BATCH_BYTES = 8 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session for Python tasks.

    A task needs about twenty times its batch size in memory, so batches are capped at ``BATCH_BYTES`` unless the
    session already sets a limit.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    add_package_to_worker_path(spark)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive spans, followed by the end offset of the last span."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of an array's buffer between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_rows`` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Split batches sorted by ``key`` into one group per key value. Groups are streamed, so they can be any size."""

    def split_on_key_change() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            for start, end in pairwise(
                [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            ):
                yield batch.slice(start, end - start)

    return (
        group
        for _, group in groupby(
            split_on_key_change(), lambda rows: rows[key][0].as_py()
        )
    )


def compress(values: np.ndarray) -> bytes:
    """Compress non-negative integers. Bytes are grouped by significance (byte shuffle) for better compression."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values, "<u8").reshape(-1, 1).view(np.uint8).T[:width]
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def decompress(data: bytes) -> np.ndarray:
    """Decode the output of ``compress`` into a flat array of unsigned integers."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()
