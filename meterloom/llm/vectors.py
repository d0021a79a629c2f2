"""Utilities for embeddings stored as DataFrame rows or NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.operators.ordered import first_per_key


def deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one ``vector`` of doubles per non-null ``vec_id``, keeping the greatest vector among duplicates."""
    vectors = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    return first_per_key(
        vectors.filter(F.col("vec_id").isNotNull()), ["vec_id"], F.desc("vector")
    )


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector_col, lambda x: F.abs(x) < float("inf")), F.lit(False)
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padding shorter vectors."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), components.dtype)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        components
    )
    return matrix


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length in double precision. Vectors must be non-zero."""
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between the rows of two matrices, in double precision."""
    left, right = _rescale(left), _rescale(right)
    norm_products = np.sqrt(
        np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1))
    )
    return np.maximum(left @ right.T / norm_products, -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    vectors = vectors.astype(np.float64, copy=False)
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )
