"""Gap filling for step-indexed series.

The input is ``(key, step, value)`` with at most one row per key and step; a gap is a null value or a missing row.
Only the known values are shuffled and sorted. Each is then exploded into the steps up to the next one, which
avoids building and joining a full grid. A key's window partition has no more rows than the calendar has steps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Interpolated values are rounded half-up to the precision of the quoted prices.
PRICE_DECIMALS = 5


def build_spans(series: DataFrame) -> DataFrame:
    """Return each known value with its ``next_step``, ``next_value`` and an ``is_first`` flag.

    A key with no known values keeps a single row with a null step.
    """
    masked = series.selectExpr("key", "IF(value IS NULL, NULL, step) AS step", "value")
    step_window = Window.partitionBy("key").orderBy(F.asc_nulls_last("step"))
    return masked.select(
        "*",
        F.lead("step").over(step_window).alias("next_step"),
        F.lead("value").over(step_window).alias("next_value"),
        (F.row_number().over(step_window) == 1).alias("is_first"),
    ).filter("step IS NOT NULL OR is_first")


def find_known_neighbours(
    series: DataFrame, first_step: int, last_step: int
) -> DataFrame:
    """Return one row per key and step in ``first_step..last_step``, with its observed ``value`` or null.

    ``step0`` and ``value0`` are the nearest known point at or before the step, ``step1`` and ``value1`` the
    nearest at or after it. These may lie outside ``first_step..last_step``.
    """
    spans = build_spans(series).selectExpr(
        "key",
        "step AS known_step",
        "value AS known_value",
        "next_step",
        "next_value",
        f"IF(is_first, {first_step}, greatest(step, {first_step})) AS from_step",
        f"least(next_step - 1, {last_step}) AS to_step",
    )
    return (
        spans.filter("from_step <= to_step")
        .selectExpr("*", "explode(sequence(from_step, to_step)) AS step")
        .selectExpr(
            "key",
            "step",
            "IF(step = known_step, known_value, NULL) AS value",
            "IF(step >= known_step, known_step, NULL) AS step0",
            "IF(step >= known_step, known_value, NULL) AS value0",
            "IF(step <= known_step, known_step, next_step) AS step1",
            "IF(step <= known_step, known_value, next_value) AS value1",
        )
    )


def interpolate_at_offset(
    value0: Column, value1: Column, width: Column, offset: Column
) -> Column:
    """Linearly interpolate ``offset`` steps from ``value0`` towards ``value1``, which is ``width`` steps away.

    The slope is computed first. A different order of operations would change how some ties are rounded.
    """
    return value0 + (value1 - value0) / width * offset


def fill_constant(series: DataFrame, length: int, value: float = 0) -> DataFrame:
    """Fill the gaps in steps ``1..length`` of every series with a constant."""
    return find_known_neighbours(series, 1, length).select(
        "key", "step", F.coalesce("value", F.lit(value)).alias("value")
    )


def fill_forward(series: DataFrame, length: int) -> DataFrame:
    """Forward-fill steps ``1..length``, recording the ``source_step`` of each value."""
    return find_known_neighbours(series, 1, length).selectExpr(
        "key", "step", "value0 AS value", "step0 AS source_step"
    )


def fill_backward(series: DataFrame, length: int) -> DataFrame:
    """Backward-fill steps ``1..length``, recording the ``source_step`` of each value."""
    return find_known_neighbours(series, 1, length).selectExpr(
        "key", "step", "value1 AS value", "step1 AS source_step"
    )


def _build_interpolation_expr(decimals: int) -> Column:
    return F.round(
        interpolate_at_offset(
            F.col("value0"),
            F.col("value1"),
            F.expr("step1 - step0"),
            F.expr("step - step0"),
        ),
        decimals,
    )


def interpolate_linear(
    series: DataFrame, length: int, decimals: int = PRICE_DECIMALS
) -> DataFrame:
    """Linearly interpolate steps ``1..length``, filling leading and trailing gaps with the nearest value.

    Only interpolated values are rounded. A series with no values stays null.
    """
    value = F.coalesce("value", _build_interpolation_expr(decimals), "value0", "value1")
    return find_known_neighbours(series, 1, length).select(
        "key", "step", value.alias("value")
    )


def interpolate_short_gaps(
    series: DataFrame, length: int, longest: int, decimals: int = PRICE_DECIMALS
) -> DataFrame:
    """Interpolate only interior gaps of at most ``longest`` steps.

    ``origin`` marks each value as "observed", "interpolated" or still "missing".
    """
    is_short_gap = F.expr("step1 - step0 - 1") <= longest
    value = F.coalesce(
        "value", F.when(is_short_gap, _build_interpolation_expr(decimals))
    )
    origin = (
        F.when(F.isnotnull("value"), "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return find_known_neighbours(series, 1, length).select(
        "key", "step", value.alias("value"), origin.alias("origin")
    )


def find_gaps(series: DataFrame, first_step: int, last_step: int) -> DataFrame:
    """Return each maximal gap as ``from_step..to_step``, for series that lie within ``first_step..last_step``."""
    leading_gap = f"named_struct('from_step', {first_step}, 'to_step', IF(is_first, coalesce(step - 1, {last_step}), NULL))"
    next_gap = f"named_struct('from_step', step + 1, 'to_step', coalesce(next_step - 1, {last_step}))"
    return (
        build_spans(series)
        .selectExpr("key", f"inline(array({leading_gap}, {next_gap}))")
        .filter("from_step <= to_step")
    )
