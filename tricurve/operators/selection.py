"""Row deduplication and key-based filtering of series."""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricurve.runtime import TASK_ROWS, get_setting

# Broadcast key sets up to this size to avoid shuffling the other side of the join.
_MAX_BROADCAST_KEYS = 100_000


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame on all columns, treating nulls as equal."""
    if df.isStreaming:
        # Streaming deduplication has no map-side aggregation, so a heavily duplicated row would skew one task.
        df = df.mapInArrow(_deduplicate_within_batches, df.schema)
    return df.distinct()


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``copies``."""
    num_partitions = (
        0
        if df.isStreaming
        else ceil(df.count() / get_setting(df.sparkSession, TASK_ROWS))
    )
    if num_partitions > 1 and num_partitions > df.rdd.getNumPartitions():
        # Each task holds all its distinct rows, and a compressed input split can contain millions. Salt with the
        # source partition ID so that heavily duplicated rows do not skew one task.
        df = df.withColumn("_origin", F.spark_partition_id())
        df = df.repartition(num_partitions, *df.columns).drop("_origin")
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def filter_keys(df: DataFrame, substring: str) -> DataFrame:
    """Keep the rows whose key contains ``substring`` (a literal, case-sensitive match)."""
    return df.filter(F.col("key").contains(substring))


def get_distinct_keys(df: DataFrame) -> DataFrame:
    """Return the distinct non-null keys."""
    return df.select("key").dropna().distinct()


def get_first_keys(df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` smallest keys. The result is deterministic regardless of row order."""
    return _limit_keys(get_distinct_keys(df).orderBy("key"), n)


def get_top_keys_by_total(df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` keys by total value, breaking ties by ascending key."""
    totals = (
        df.filter("key IS NOT NULL").groupBy("key").agg(F.sum("value").alias("total"))
    )
    return _limit_keys(totals.orderBy(F.desc("total"), "key"), n)


def _limit_keys(sorted_df: DataFrame, n: int) -> DataFrame:
    keys = sorted_df.limit(n).select("key")
    return F.broadcast(keys) if n <= _MAX_BROADCAST_KEYS else keys


def restrict_to_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows whose key appears in ``keys``, using a left semi join."""
    return df.join(keys.select("key"), "key", "left_semi")
