"""Column expressions on numeric scalars."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are ranked at this precision so that floating-point summation order never breaks a tie.
RANK_DECIMALS = 9


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value.cast("double")) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def score_sort_order(score: Column | str) -> Column:
    """Return the sort expression used by all rankings: rounded score, descending."""
    return F.round(score, RANK_DECIMALS).desc()
