"""Alignment of dated observations to a calendar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricurve.calendars import Calendar
from tricurve.functions.scalars import is_finite
from tricurve.operators.filling import find_known_neighbours

_CONFLICT_AGGREGATES = {"max": F.max, "min": F.min, "sum": F.sum, "avg": F.avg}


def _build_conflict_aggregate(on_conflict: str) -> Column:
    """Build the aggregate expression that resolves multiple values for the same key and day."""
    if on_conflict == "error":
        error_message = F.concat(
            F.lit("conflicting values on one day for key "), F.col("key").cast("string")
        )
        return F.when(
            F.min("value") != F.max("value"), F.raise_error(error_message)
        ).otherwise(F.max("value"))
    if on_conflict not in _CONFLICT_AGGREGATES:
        raise ValueError(
            f"on_conflict must be 'error' or one of {sorted(_CONFLICT_AGGREGATES)}, not {on_conflict!r}"
        )
    return _CONFLICT_AGGREGATES[on_conflict]("value")


def as_observations(
    df: DataFrame, key_col: str, day_col: str, value_col: str
) -> DataFrame:
    """Select three columns as ``(key, day, value)``, casting timestamps to dates."""
    return df.select(
        F.col(key_col).alias("key"),
        F.col(day_col).cast("date").alias("day"),
        F.col(value_col).alias("value"),
    )


def aggregate_daily_values(
    observations: DataFrame, on_conflict: str = "max"
) -> DataFrame:
    """Aggregate finite values to one row per key and day.

    ``on_conflict`` resolves multiple values on one day: "max", "min", "sum", "avg", or "error" to fail if they differ.
    """
    valid_rows = observations.filter("key IS NOT NULL AND day IS NOT NULL").filter(
        is_finite(F.col("value"))
    )
    return valid_rows.groupBy("key", "day").agg(
        _build_conflict_aggregate(on_conflict).alias("value")
    )


def to_steps(
    observations: DataFrame, calendar: Calendar, on_conflict: str = "max"
) -> DataFrame:
    """Return one ``(key, step, value)`` row for each step of the padded calendar at which a key has a finite value.

    A key's other observations collapse into one row with null step and value, which preserves series with no valid
    values on the calendar. The output has at most one row per key and step.
    """
    step = F.when(is_finite(F.col("value")), calendar.step_of(F.col("day")))
    with_steps = observations.filter("key IS NOT NULL").select(
        "key", step.alias("step"), "value"
    )
    return (
        with_steps.selectExpr("key", "step", "IF(step IS NULL, NULL, value) AS value")
        .groupBy("key", "step")
        .agg(_build_conflict_aggregate(on_conflict).alias("value"))
    )


def build_series_grid(keys: DataFrame, calendar: Calendar) -> DataFrame:
    """Repeat every row of ``keys`` for each ``step`` and ``day`` of the padded calendar, without a join."""
    steps = F.sequence(F.lit(calendar.first_step), F.lit(calendar.last_step))
    return keys.withColumn("step", F.explode(steps)).withColumn(
        "day", calendar.day_of(F.col("step"))
    )


def align(
    observations: DataFrame, calendar: Calendar, on_conflict: str = "max"
) -> DataFrame:
    """Return one ``(key, step, day, value)`` row per key and step of the padded calendar, with nulls for gaps."""
    neighbours = find_known_neighbours(
        to_steps(observations, calendar, on_conflict),
        calendar.first_step,
        calendar.last_step,
    )
    return neighbours.select(
        "key", "step", calendar.day_of(F.col("step")).alias("day"), "value"
    )


def trim_padding(df: DataFrame, length: int) -> DataFrame:
    """Keep steps ``1..length`` of a series table or a calendar."""
    return df.filter(F.col("step").between(1, length))


def sort_series(series: DataFrame) -> DataFrame:
    """Sort globally by key and step, breaking ties by source partition so tied rows can span output partitions."""
    return (
        series.withColumn("_origin", F.spark_partition_id())
        .orderBy("key", "step", "_origin")
        .drop("_origin")
    )
