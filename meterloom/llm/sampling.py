"""Bounded samples for fitting models and choosing pivots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**62


def bounded_sample(df: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Return up to ``size`` rows with the smallest hash of ``key_cols``, independent of partitioning.

    A plain limit would send ``size`` rows from every task to a single one. To avoid that, count the rows first
    and sort only the low end of the hash range, which contains about twice as many rows as requested.
    """
    key_hash = F.pmod(F.xxhash64(*key_cols), F.lit(_HASH_RANGE))
    fraction = min(1, (2 * size + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, *key_cols)
        .limit(size)
    )
