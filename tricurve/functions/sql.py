"""Vector functions as SQL UDFs. They are defined as SQL expressions, so they run in the JVM."""

from pyspark.sql import SparkSession

from tricurve.functions.vectors import LENGTH_MISMATCH_MESSAGE


def _zip_with_sql(element_expr: str) -> str:
    zip_expr = f"zip_with(a, b, (p, q) -> {element_expr})"
    return f"IF(array_size(a) <> array_size(b), raise_error('{LENGTH_MISMATCH_MESSAGE}'), {zip_expr})"


_DOT_PRODUCT_SQL = f"aggregate({_zip_with_sql('p * q')}, 0D, (total, p) -> total + p)"
_VECTOR_PAIR_PARAMS = "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>"

_FUNCTION_DEFINITIONS = (
    f"vec_avg({_VECTOR_PAIR_PARAMS}) RETURNS ARRAY<DOUBLE> RETURN {_zip_with_sql('(p + q) / 2')}",
    f"vec_min({_VECTOR_PAIR_PARAMS}) RETURNS ARRAY<DOUBLE> RETURN {_zip_with_sql('CASE WHEN p <= q THEN p WHEN p > q THEN q END')}",
    f"vec_max({_VECTOR_PAIR_PARAMS}) RETURNS ARRAY<DOUBLE> RETURN {_zip_with_sql('CASE WHEN p >= q THEN p WHEN p < q THEN q END')}",
    f"vec_dot({_VECTOR_PAIR_PARAMS}) RETURNS DOUBLE RETURN {_DOT_PRODUCT_SQL}",
    "vec_norm(a ARRAY<DOUBLE>) RETURNS DOUBLE RETURN sqrt(aggregate(a, 0D, (total, p) -> total + p * p))",
    f"vec_cosine_normed({_VECTOR_PAIR_PARAMS}, norm_a DOUBLE, norm_b DOUBLE) RETURNS DOUBLE "
    f"RETURN try_divide({_DOT_PRODUCT_SQL}, norm_a * norm_b)",
    f"vec_cosine({_VECTOR_PAIR_PARAMS}) RETURNS DOUBLE RETURN vec_cosine_normed(a, b, vec_norm(a), vec_norm(b))",
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``vec_avg``, ``vec_min``, ``vec_max``, ``vec_dot``, ``vec_norm``, ``vec_cosine`` and
    ``vec_cosine_normed`` for this session. They behave like the same-named functions in ``functions.vectors``.
    """
    for definition in _FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
