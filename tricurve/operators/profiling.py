"""Data quality checks and profiling for the inputs to preparation and search.

Each check reduces the data to one row per key and day, or key and step, before computing per-series statistics.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tricurve.calendars import Calendar
from tricurve.functions.scalars import finite_or_null, is_finite
from tricurve.operators.alignment import to_steps
from tricurve.operators.filling import interpolate_at_offset
from tricurve.operators.selection import count_duplicates, drop_exact_duplicates


def check_series(series: DataFrame, length: int) -> DataFrame:
    """Report, for each key, the issues that affect converting its rows to a vector of ``length`` steps.

    ``status`` is "incomplete" if a step lacks a finite value, "zero" if the vector is zero, and "ok" otherwise.
    """
    is_valid = F.col("step").between(1, length) & is_finite(F.col("value"))
    per_step = (
        series.filter("key IS NOT NULL")
        .groupBy("key", F.when(is_valid, F.col("step")).alias("step"))
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    per_key = per_step.groupBy("key").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(IF(step IS NULL, n, 0)) AS unusable_rows"),
        F.expr(f"array_except(sequence(1, {length}), collect_list(step)) AS missing"),
        F.expr("int(count_if(step IS NOT NULL AND n > 1)) AS repeated_steps"),
        F.expr(
            "int(count_if(step IS NOT NULL AND lowest <> highest)) AS conflicting_steps"
        ),
        F.expr("count_if(step IS NOT NULL AND highest <> 0) AS nonzero_steps"),
    )
    return per_key.selectExpr(
        "key",
        "n_rows",
        "unusable_rows",
        "size(missing) AS missing_steps",
        "array_min(missing) AS first_missing",
        "repeated_steps",
        "conflicting_steps",
        "CASE WHEN size(missing) > 0 THEN 'incomplete' WHEN nonzero_steps = 0 THEN 'zero' ELSE 'ok' END AS status",
    )


def find_conflicting_days(records: DataFrame) -> DataFrame:
    """Return the days on which a key has conflicting finite values, with the result of each resolution strategy.

    ``records`` are observations with optional extra columns. Rows are first deduplicated on all columns.
    """
    valid_rows = records.filter("key IS NOT NULL AND day IS NOT NULL").filter(
        is_finite(F.col("value"))
    )
    agg_exprs = [
        F.expr(f"{agg_name}(value) AS {agg_name}_value")
        for agg_name in ("min", "max", "sum", "avg")
    ]
    per_day = (
        drop_exact_duplicates(valid_rows)
        .groupBy("key", "day")
        .agg(F.count("*").alias("n_rows"), *agg_exprs)
    )
    return per_day.filter("min_value < max_value")


def _count_decimal_places(value: Column) -> Column:
    """Count the decimal places in the shortest plain form of a double: 1 for 12.50, 0 for 900, 7 for 1E-7."""
    text = value.cast("string")
    fraction = F.rtrim(
        F.substring_index(F.substring_index(text, "E", 1), ".", -1), F.lit("0")
    )
    exponent = F.when(
        text.contains("E"), F.substring_index(text, "E", -1).cast("int")
    ).otherwise(0)
    return F.when(
        value.isNotNull(), F.greatest(F.length(fraction) - exponent, F.lit(0))
    )


def profile_levels(records: DataFrame) -> DataFrame:
    """Profile each key's row and duplicate counts, observed days, longest interior gap and maximum decimal places.

    ``records`` are observations with optional extra columns. Duplicates are identified using all columns.
    """
    per_day = (
        count_duplicates(records.filter("key IS NOT NULL"))
        .select("key", "day", "copies", finite_or_null(F.col("value")).alias("value"))
        .groupBy("key", F.expr("IF(value IS NULL, NULL, day) AS day"))
        .agg(
            F.sum("copies").alias("n"),
            F.count("*").alias("kinds"),
            F.max(_count_decimal_places(F.col("value"))).alias("digits"),
        )
    )
    gap = (
        F.datediff("day", F.lag("day").over(Window.partitionBy("key").orderBy("day")))
        - 1
    )
    return (
        per_day.withColumn("gap", gap)
        .groupBy("key")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(n - kinds) AS repeated_rows"),
            F.expr("count(day) AS observed_days"),
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
            F.expr("coalesce(max(gap), 0) AS longest_gap"),
            F.expr("max(digits) AS max_decimals"),
        )
    )


def coverage(observations: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the padded calendar with the number of keys ``observed`` and ``unobserved`` on each day."""
    steps = to_steps(observations, calendar).select("key", "step")
    n_keys = steps.agg(F.count_distinct("key")).scalar()
    observed_counts = steps.groupBy("step").agg(F.count("*").alias("observed"))
    days = (
        calendar.table(observations.sparkSession)
        .join(observed_counts, "step", "left")
        .fillna(0, "observed")
    )
    return days.withColumn("unobserved", n_keys - F.col("observed"))


def compute_fill_errors(daily_values: DataFrame) -> DataFrame:
    """Compute each key's leave-one-out mean absolute error for forward fill, backward fill and linear interpolation.

    ``daily_values`` has one finite value per key and day. Each known day is estimated from its two known neighbours.
    """
    day_window = Window.partitionBy("key").orderBy("day")
    holdout_points = daily_values.select(
        "*",
        F.lag("day").over(day_window).alias("day0"),
        F.lag("value").over(day_window).alias("forward"),
        F.lead("day").over(day_window).alias("day1"),
        F.lead("value").over(day_window).alias("backward"),
    ).dropna(subset=["day0", "day1"])
    interpolated = interpolate_at_offset(
        F.col("forward"),
        F.col("backward"),
        F.datediff("day1", "day0"),
        F.datediff("day", "day0"),
    )
    mae_exprs = [
        F.expr(f"avg(abs({method} - value)) AS {method}_error")
        for method in ("forward", "backward", "linear")
    ]
    return (
        holdout_points.withColumn("linear", interpolated)
        .groupBy("key")
        .agg(F.count("*").alias("n_tests"), *mae_exprs)
    )
