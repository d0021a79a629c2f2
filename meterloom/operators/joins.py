"""Lookup joins that handle large lookup tables and severe skew, such as one key with a third of the rows.

The lookup must have at most one row per key, and ``how`` must be a join type driven by the left side:
inner, left, semi or anti.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.operators.skew import SkewProfile, compute_fan_out, detect_skew
from meterloom.settings import MAX_BROADCAST_BYTES, MAX_SALTS

_BYTES_PER_VALUE = 16


def salted_join(
    df: DataFrame, lookup: DataFrame, skew_profile: SkewProfile, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts each hot key and replicates its lookup row once per salt."""
    if not skew_profile.heavy_slots:
        return df.join(lookup, list(skew_profile.keys), how)
    num_salts = F.when(
        skew_profile.is_heavy(), min(compute_fan_out(df), MAX_SALTS.of(df.sparkSession))
    ).otherwise(1)
    # Unlike a random salt, a hash is stable across task retries. The partition id spreads out duplicate rows.
    salted = df.withColumn(
        "salt", F.pmod(F.hash(*df.columns, F.spark_partition_id()), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*skew_profile.keys, "salt"], how).drop(
        "salt"
    )


def size_aware_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast a small lookup, or else use a salted join. Sizing scans the lookup, so it should be cheap to read."""
    if lookup.agg(total_bytes(lookup)).first()[0] <= MAX_BROADCAST_BYTES.of(
        df.sparkSession
    ):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, detect_skew(df, join_keys), how)


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the size in bytes of a DataFrame of string and fixed-width columns."""
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return F.zeroifnull(
        F.sum(sum(string_sizes, F.lit(_BYTES_PER_VALUE * len(df.columns))))
    )
