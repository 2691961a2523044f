"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricurve.runtime import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    checkpoint,
    cores,
    get_setting,
    get_shuffle_partitions,
)

# Caps the broadcast list of hot keys. Any key past the cap has under 1 / _MAX_HOT_KEYS of the rows and needs no salting.
_MAX_HOT_KEYS = 10_000

_ROW_OVERHEAD_BYTES = 64

# Target size of the vector table partition that each task holds in memory as the build side of a hash join.
_HASH_JOIN_BYTES = 32 << 20


def _estimate_size_bytes(df: DataFrame, row_size_expr: str) -> int:
    return (
        df.selectExpr(f"sum({_ROW_OVERHEAD_BYTES} + {row_size_expr})").first()[0] or 0
    )


def fits_broadcast(df: DataFrame, row_size_expr: str) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold, given a SQL expression for bytes per row."""
    return _estimate_size_bytes(df, row_size_expr) <= get_setting(
        df.sparkSession, BROADCAST_BYTES
    )


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` with too many rows for one task, with their salt bucket counts in ``shares``."""
    max_rows = get_setting(df.sparkSession, HOT_KEY_ROWS)
    bucket_counts = df.groupBy(key).agg(F.ceil(F.count("*") / max_rows).alias("shares"))
    return (
        bucket_counts.filter("shares > 1")
        .orderBy(F.desc("shares"), key)
        .limit(_MAX_HOT_KEYS)
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    hot_keys: DataFrame,
    salt_cols: Sequence[str],
    n_partitions: int | None = None,
) -> DataFrame:
    """Left-join ``table``, which has one row per key, salting ``hot_keys`` to spread them across tasks.

    The salt is a hash of ``salt_cols``, so it is deterministic across task retries. Setting ``n_partitions`` uses a
    shuffle hash join, which avoids sorting or spilling ``df``; each partition of ``table`` must then fit in memory.
    """

    def add_bucket_counts(side: DataFrame) -> DataFrame:
        return side.join(F.broadcast(hot_keys), key, "left").fillna(1, "shares")

    row_hash = F.xxhash64(*salt_cols)
    salted = add_bucket_counts(df).withColumn(
        "salt", F.when(F.isnull(key), row_hash).otherwise(F.pmod(row_hash, "shares"))
    )
    replicated = add_bucket_counts(table).withColumn(
        "salt", F.expr("explode(sequence(0L, shares - 1))")
    )
    if n_partitions:
        salted, replicated = (
            side.repartition(n_partitions, key, "salt") for side in (salted, replicated)
        )
        replicated = replicated.hint("shuffle_hash")
    return (
        salted.drop("shares")
        .join(replicated.drop("shares"), [key, "salt"], "left")
        .drop("salt")
    )


def skew_join(
    df: DataFrame, table: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Detect the hot keys in ``df`` and left-join ``table`` with those keys salted. Scans ``df`` twice."""
    return salted_join(df, table, key, checkpoint(find_hot_keys(df, key)), salt_cols)


class Lookup:
    """A checkpointed lookup table with one row per ``key``, sized using a SQL expression for bytes per row."""

    def __init__(self, table: DataFrame, key: str, row_size_expr: str):
        self.table, self.key = checkpoint(table), key
        self.fits_broadcast = fits_broadcast(self.table, row_size_expr)

    def attach_to(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Left-join the table, broadcasting it if it is small and otherwise salting hot keys by ``salt_cols``."""
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), self.key, "left")
        return skew_join(df, self.table, self.key, salt_cols)


class VectorLookup:
    """A checkpointed lookup table of series vectors, whose estimated size determines the join strategy."""

    def __init__(self, vectors: DataFrame):
        self.vectors = checkpoint(vectors.select("key", "vec"))
        spark = vectors.sparkSession
        size_bytes = _estimate_size_bytes(
            self.vectors, "8L * size(vec) + octet_length(string(key))"
        )
        self.fits_broadcast = size_bytes <= get_setting(spark, BROADCAST_BYTES)
        self.parts = max(
            cores(spark), get_shuffle_partitions(spark), size_bytes // _HASH_JOIN_BYTES
        )

    def attach_to(self, df: DataFrame, join_key: str, base_df: DataFrame) -> DataFrame:
        """Add ``<join_key>_vec``. Hot keys are detected in ``base_df``, the same rows before any vectors were joined."""
        table = self.vectors.toDF(join_key, f"{join_key}_vec")
        if self.fits_broadcast:
            return df.join(F.broadcast(table), join_key, "left")
        return salted_join(
            df,
            table,
            join_key,
            find_hot_keys(base_df, join_key),
            base_df.columns,
            self.parts,
        )


def attach_vectors(df: DataFrame, **lookups: VectorLookup) -> DataFrame:
    """For each ``join_key=lookup``, add ``<join_key>_vec`` with the matching vector, or null if there is no match.

    Small lookups are broadcast. Larger ones are joined with the hot keys salted.
    """
    joined = df
    for join_key, lookup in lookups.items():
        joined = lookup.attach_to(joined, join_key, df)
    return joined.select(*df.columns, *[f"{join_key}_vec" for join_key in lookups])
