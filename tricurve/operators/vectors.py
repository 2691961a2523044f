"""Conversion of step-indexed series to vectors, and transformations of vector DataFrames."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricurve.functions.scalars import is_finite
from tricurve.functions.vectors import vec_is_zero
from tricurve.operators.alignment import trim_padding

# Number of consecutive steps packed into one row for the shuffles.
_STEPS_PER_CHUNK = 10


def to_vectors(series: DataFrame, length: int, fill: float | None = None) -> DataFrame:
    """Build one ``vec`` of exactly ``length`` doubles per key.

    Element i is the maximum finite value at step i, or ``fill`` if there is none, so missing or duplicate steps
    do not shift other elements. Rows are pre-aggregated into fixed-size chunks on the map side. This shrinks
    both shuffles and bounds each key's collected list by ``length``, regardless of duplicates.
    """
    fill_expr = f"double({'NULL' if fill is None else fill})"
    sorted_chunks_expr = "sort_array(collect_list(struct(run, slots)) FILTER (WHERE run IS NOT NULL)) AS runs"
    chunks = (
        _build_chunks(series, length, fill_expr)
        .groupBy("key")
        .agg(F.expr(sorted_chunks_expr))
    )

    # Usually every chunk is present and flattening is enough. Otherwise, pad missing chunks with the fill value.
    gap_expr = f"array_repeat({fill_expr}, int(r.run - coalesce(get(runs, i - 1).run, -1) - 1) * {_STEPS_PER_CHUNK})"
    aligned_expr = f"flatten(transform(runs, (r, i) -> concat({gap_expr}, r.slots)))"
    padded_expr = f"concat({aligned_expr}, array_repeat({fill_expr}, {length}))"
    vector_expr = f"IF(size(runs) = {ceil(length / _STEPS_PER_CHUNK)}, flatten(runs.slots), {padded_expr})"
    return chunks.selectExpr("key", f"slice({vector_expr}, 1, {length}) AS vec")


def _build_chunks(series: DataFrame, length: int, fill_expr: str) -> DataFrame:
    """Return ``(key, run, slots)`` per non-empty chunk. Invalid rows get a null ``run`` to preserve their key."""
    is_valid = F.col("step").between(1, length) & is_finite(F.col("value"))
    indexed = series.filter("key IS NOT NULL").select(
        "key", F.when(is_valid, F.expr("step - 1")).alias("at"), "value"
    )
    chunked = indexed.selectExpr(
        "key",
        f"at DIV {_STEPS_PER_CHUNK} AS run",
        f"at % {_STEPS_PER_CHUNK} AS slot",
        "double(value) AS value",
    )
    slots_expr = ", ".join(
        f"coalesce(max(IF(slot = {slot}, value, NULL)), {fill_expr})"
        for slot in range(_STEPS_PER_CHUNK)
    )
    return chunked.groupBy("key", "run").agg(F.expr(f"array({slots_expr}) AS slots"))


def filter_complete_vectors(vectors: DataFrame, length: int) -> DataFrame:
    """Keep the vectors that have exactly ``length`` elements and no nulls."""
    return vectors.filter(f"size(vec) = {length} AND forall(vec, v -> v IS NOT NULL)")


def searchable_vectors(series: DataFrame, length: int) -> DataFrame:
    """Return vectors for the series that have a finite value at every step ``1..length``."""
    return filter_complete_vectors(
        to_vectors(trim_padding(series, length), length), length
    )


def filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    """Filter out all-zero vectors."""
    return vectors.filter(~vec_is_zero(F.col("vec")))


def centre_vectors(vectors: DataFrame) -> DataFrame:
    """Subtract each vector's mean so that cosine similarity equals Pearson correlation.

    The first element is subtracted beforehand, so a constant vector becomes exactly zero with no rounding error.
    """
    mean_expr = "aggregate(vec, 0D, (total, v) -> total + (v - vec[0])) / size(vec)"
    centred_expr = f"zip_with(vec, array_repeat({mean_expr}, size(vec)), (v, mean) -> v - vec[0] - mean)"
    return vectors.withColumn("vec", F.expr(centred_expr))


def split_periods(vectors: DataFrame, period_length: int) -> DataFrame:
    """Split each vector into consecutive slices of ``period_length`` elements, with a 1-based ``period`` index."""
    periods = vectors.withColumn(
        "period",
        F.expr(f"explode(sequence(1, int(ceil(size(vec) / {period_length}))))"),
    )
    return periods.withColumn(
        "vec",
        F.expr(f"slice(vec, (period - 1) * {period_length} + 1, {period_length})"),
    )


def build_cumulative_vectors(series: DataFrame) -> DataFrame:
    """Collect each series' values into ``vec`` over an expanding window. Expects one row per key and step."""
    expanding_window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return series.select(
        "key", "step", F.collect_list("value").over(expanding_window).alias("vec")
    )
