"""Threshold filtering, top-k ranking and ordinal assignment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tricurve.functions.scalars import score_sort_order, is_finite
from tricurve.runtime import checkpoint

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def filter_above_threshold(scored: DataFrame, threshold: float | Column) -> DataFrame:
    """Keep the rows that score strictly above ``threshold``, dropping null and NaN scores."""
    return scored.filter(F.nanvl("score", F.lit(None)) > threshold)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows sorted by ``order_by``, with their 1-based rank in ``place``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark limits each group to ``k`` rows per partition before the shuffle, so no task receives an entire large group.
    For ``k`` above 1,000, raise ``spark.sql.optimizer.windowGroupLimitThreshold`` to keep this optimisation.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def top_matches(triples: DataFrame, k: int = 20, per: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` highest-scoring triples, overall or ``per`` group, breaking ties by ascending keys."""
    scored = triples.filter(is_finite(F.col("score")))
    order_by = [score_sort_order("score"), "target", "key1", "key2"]
    return (
        top_per_group(scored, per, order_by, k)
        if per
        else top_rows(scored, order_by, k)
    )


def assign_ordinals(df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Assign a 0-based ``ordinal`` in key order to rows with distinct keys, overall or ``per`` group.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes are gathered
    to compute the offsets: one row per shuffle partition and group.
    """
    sorted_df = checkpoint(
        df.orderBy(*per, "key").withColumn("position", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("range", F.shiftright("position", _ROW_BITS))
    cumulative_window = Window.partitionBy(*per).orderBy("range")
    offsets = (
        sorted_df.groupBy(*per, "range")
        .agg(F.count("*").alias("size"), F.max("position").alias("last"))
        .select(
            *per,
            "range",
            (F.sum("size").over(cumulative_window) - 1 - F.col("last")).alias("shift")
        )
    )
    return sorted_df.join(offsets, [*per, "range"]).select(
        *df.columns, F.expr("position + shift AS ordinal")
    )
