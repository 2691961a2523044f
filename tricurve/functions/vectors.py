"""Column expressions on numeric arrays.

Elements are cast to double, so large counts cannot overflow. Null elements propagate to the result, and
vectors of unequal length raise an error.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

LENGTH_MISMATCH_MESSAGE = "vectors differ in length"


def vec_zip(a: Column, b: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Apply ``merge`` element-wise to two vectors."""
    merged = F.zip_with(a.cast("array<double>"), b.cast("array<double>"), merge)
    return F.when(
        F.array_size(a) != F.array_size(b), F.raise_error(LENGTH_MISMATCH_MESSAGE)
    ).otherwise(merged)


def vec_avg(a: Column, b: Column) -> Column:
    """Return the element-wise mean."""
    return vec_zip(a, b, lambda x, y: (x + y) / 2.0)


def vec_min(a: Column, b: Column) -> Column:
    """Return the element-wise minimum. Unlike ``least``, this propagates nulls."""
    return vec_zip(a, b, lambda x, y: F.when(x <= y, x).when(x > y, y))


def vec_max(a: Column, b: Column) -> Column:
    """Return the element-wise maximum. Unlike ``greatest``, this propagates nulls."""
    return vec_zip(a, b, lambda x, y: F.when(x >= y, x).when(x < y, y))


COMBINERS = {"avg": vec_avg, "min": vec_min, "max": vec_max}


def vec_dot(a: Column, b: Column) -> Column:
    """Return the dot product."""
    return F.aggregate(
        vec_zip(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def vec_norm(a: Column) -> Column:
    """Return the Euclidean norm."""
    return F.sqrt(
        F.aggregate(a.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x)
    )


def vec_cosine_normed(a: Column, b: Column, norm_a: Column, norm_b: Column) -> Column:
    """Return the cosine similarity using precomputed norms, or null if either vector is zero."""
    return F.try_divide(vec_dot(a, b), norm_a * norm_b)


def vec_cosine(a: Column, b: Column) -> Column:
    """Return the uncentred cosine similarity, or null if either vector is zero."""
    return vec_cosine_normed(a, b, vec_norm(a), vec_norm(b))


def vec_is_zero(a: Column) -> Column:
    """Check whether every element is zero. Cosine similarity is undefined for such a vector."""
    return F.forall(a, lambda x: x == 0)
