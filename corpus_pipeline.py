"""Pipeline from raw documents to packed training sequences: filter, deduplicate, pseudonymize and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir``
is the corpus directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm import corpus
from meterloom.llm.jaccard_join import JaccardJoin
from meterloom.llm.jobs import PACKING_TOKENIZER
from meterloom.llm.packing import chunk_documents, pack_chunks
from meterloom.llm.pseudonyms import pseudonymize_documents
from meterloom.llm.quality import NeighbourVote
from meterloom.llm.scratch import Scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by their labelled nearest neighbours.

    Null text is treated as empty. If there are no labels, all rows are kept.
    """
    return NeighbourVote.fit(docs, corpus.labels(spark, sf_dir)).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar documents, keeping one row with the lowest id per cluster.

    Documents with no words are all kept. Rows with a null id are dropped.
    """
    return JaccardJoin().deduplicate(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in ``text`` and recompute ``n_chars``, keeping all rows. Both are null for null text."""
    return pseudonymize_documents(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with token ids, a checksum and packed positions. Null text is treated as empty."""
    chunks = chunk_documents(docs, corpus.resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = corpus.read_documents(spark, sf_dir)
    scratch = Scratch(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = scratch.table(stage(spark, docs, sf_dir))
    return docs
