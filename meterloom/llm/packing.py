"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that exceed it.

Only the length histogram is collected to the driver. The resulting packing plan is broadcast, and each
chunk is assigned to a sequence by its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterloom.errors import InvalidOption
from meterloom.llm.corpus import sanitized_text
from meterloom.llm.patterns import Layout, plan_layouts
from meterloom.llm.positions import with_start_offset
from meterloom.llm.scratch import Scratch
from meterloom.llm.subwords import SubwordEncoder
from meterloom.llm.workers import slice_bytes, lengths_to_offsets, prepare_workers

MAX_SEQUENCE_LENGTH = 2_048

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into chunks of ``capacity`` tokens plus any remainder.

    The result has ``CHUNK_SCHEMA``: ``start`` is the chunk's token offset in the document, and ``ids``
    holds its token ids as little-endian uint32. A null or empty text yields a single one-token chunk.
    Duplicate rows and rows with a null id are chunked as usual. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(
        SubwordEncoder(Tokenizer.from_file(tokenizer_path))
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = encoder.value.encode(batch["text"])
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets[1:], eos_id
            ).astype("<u4")
            lengths = encoded.value_lengths().to_numpy() + 1
            n_chunks = -(-lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_idx = np.arange(len(doc_idx)) - lengths_to_offsets(n_chunks)[doc_idx]
            bounds = np.append(
                lengths_to_offsets(lengths)[doc_idx] + chunk_idx * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": np.diff(bounds),
                    "ids": slice_bytes(ids, bounds * ids.itemsize).cast(pa.binary()),
                }
            )

    return docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).mapInArrow(chunk_batches, CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    depth: int = 3,
    length_classes: int = 512,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Args:
        chunks: rows with ``doc_id``, ``piece`` and ``length``. Other columns are preserved, but ``sequence_id``
            and ``offset`` are overwritten. Rows are staged in the shared directory, which the result reads from.
        capacity: the maximum number of tokens per sequence. A longer chunk raises ``InvalidOption``.
        depth: the maximum number of chunks per fitted pattern. Leftover chunks may be added beyond this limit.
        length_classes: the number of bins that lengths are rounded to for fitting.

    Chunks of equal length are assigned in order of a hash of ``doc_id`` and ``piece``; duplicate rows each get
    their own slot. Rows with a null or non-positive length get null assignments. Empty input returns no rows.
    """
    if min(capacity, depth, length_classes) < 1:
        raise InvalidOption(
            "the capacity, the depth and the number of length classes must be at least 1"
        )
    spark = chunks.sparkSession
    indexed = chunks.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("number"),
        "doc_id",
        "piece",
        "length",
        F.struct("*").alias("row"),
    )
    indexed = Scratch(spark, "packing").table(indexed)
    lengths = indexed.drop("row").filter(F.col("length") > 0)
    histogram = dict(
        lengths.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise InvalidOption(
            f"{histogram[capacity + 1]} pieces are longer than {capacity} tokens"
        )

    slots = _build_slot_assignments(
        spark, plan_layouts(histogram, capacity, depth, length_classes)
    )
    ranked = with_start_offset(
        lengths, "rank", ["length"], ["doc_id", "piece"], F.lit(1)
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        (relative_rank >= 0) & (relative_rank < F.col("ranks"))
    )
    assigned = assigned.withColumn(
        "sequence_id", F.col("first_sequence") + relative_rank % F.col("sequences")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "rank"
    )
    offset = F.zeroifnull(
        F.sum("length").over(sequence_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    positions = assigned.select("number", "sequence_id", offset.alias("offset"))
    return indexed.join(positions, "number", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its chunks' ordered ``doc_ids`` and ``lengths``."""
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _build_slot_assignments(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Map each length's rank ranges to sequences, using a few rows per length regardless of the chunk count."""
    slots, next_rank, next_sequence = [], Counter(), 0
    for lengths, n_sequences in layouts:
        for length, per_sequence in Counter(lengths).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    per_sequence * n_sequences,
                    next_sequence,
                    n_sequences,
                )
            )
            next_rank[length] += per_sequence * n_sequences
        next_sequence += n_sequences
    columns = ["length", "first_rank", "ranks", "first_sequence", "sequences"]
    return spark.createDataFrame(
        pa.table(list(np.array(slots, np.int64).reshape(-1, len(columns)).T), columns)
    )
