"""Predefined jobs over the tables in a corpus directory. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm import corpus
from meterloom.llm.bpe import ByteLevelBpe
from meterloom.llm.jaccard_join import JaccardJoin
from meterloom.llm.language_model import score_texts
from meterloom.llm.packing import chunk_documents, pack_chunks
from meterloom.llm.pseudonyms import pseudonymize_documents
from meterloom.llm.quality import QUALITY_THRESHOLD, NeighbourVote
from meterloom.llm.range_join import RangeJoin
from meterloom.llm.search import quantize, top_k
from meterloom.llm.sharding import LabelPropagation, build_star_edges
from meterloom.session import materialize

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL_RANKS = "byte_bpe_50k.tiktoken"

# A document's stored size includes its id as well as its text.
_ID_BYTES = 8


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out one fifth of the labels to evaluate the classifier."""
    docs = corpus.read_documents(spark, data_dir)
    held_out = corpus.in_fold(0, folds=5)
    scored = NeighbourVote.fit(
        docs, corpus.labels(spark, data_dir).filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is a multiple of 50, return the top five other vectors by integer inner product."""
    vectors = quantize(corpus.read_embeddings(spark, data_dir))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences, with a checksum of its token ids."""
    chunks = chunk_documents(
        corpus.read_documents(spark, data_dir),
        corpus.resolve_tokenizer_path(PACKING_TOKENIZER),
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors connected by a cosine similarity of at least 0.9 and pick one representative per cluster."""
    return RangeJoin().components(corpus.read_embeddings(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, holding out one seventh of them from training."""
    return score_texts(
        corpus.read_documents(spark, data_dir), held_out=corpus.in_fold(2, folds=7)
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of roughly equal byte size, co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    docs = materialize(
        corpus.read_documents(spark, data_dir).select(
            "doc_id",
            (F.octet_length(text).cast("long") + _ID_BYTES).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    assignments = LabelPropagation().assign(docs, build_star_edges(docs, "digest"))
    checksums = docs.groupBy("doc_id").agg(
        F.max(F.struct("size", "text_crc32"))["text_crc32"].alias("text_crc32")
    )
    return assignments.join(checksums, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses in every document with pseudonyms."""
    return pseudonymize_documents(corpus.read_documents(spark, data_dir)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return JaccardJoin().components(corpus.read_documents(spark, data_dir))


def tokenizer_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, returning digests of both and the number of tokens that start mid-character."""
    codec = ByteLevelBpe.from_ranks(corpus.resolve_tokenizer_path(BYTE_LEVEL_RANKS))
    mid_character_splits = F.filter("ends", lambda end, i: end > F.get("starts", i + 1))
    return codec.round_trip(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.size(mid_character_splits).cast("long").alias("n_splits"),
    )
