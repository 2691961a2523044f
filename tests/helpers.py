"""Assertion helpers and brute-force reference implementations of the searches."""

import math
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import functions as F

from tricurve.runtime import BROADCAST_BYTES, HOT_KEY_ROWS, TASK_EDGES, TILE_ROWS

REFERENCE_COMBINERS = {
    "avg": lambda a, b: (a + b) / 2,
    "min": np.minimum,
    "max": np.maximum,
}

# Low limits that force small tables through the large-input code paths: many tiles, salted joins, no broadcast.
LOW_LIMITS_CONF = {
    TILE_ROWS: 4,
    HOT_KEY_ROWS: 3,
    TASK_EDGES: 8,
    BROADCAST_BYTES: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def _sort_key(row):
    def exact_key(value):
        return "" if value is None or isinstance(value, float | list) else repr(value)

    return [exact_key(value) for value in row], [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(a, b):
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def arrow_to_tuples(table):
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(df, expected):
    """Assert that a DataFrame has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key)
        for rows in (arrow_to_tuples(df.toArrow()), expected)
    )
    assert len(actual) == len(expected)
    mismatches = [
        (a, b) for a, b in zip(actual, expected) if not _values_equal(list(a), list(b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (found, expected): {str(mismatches[0])[:800]}"


def _to_spark_type(duckdb_type):
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    type_overrides = {
        "VARCHAR": "string",
        "INTEGER": "int",
        "HUGEINT": "bigint",
        "TIMESTAMP": "timestamp_ntz",
    }
    return type_overrides.get(duckdb_type, duckdb_type.lower())


def assert_equals_sql(df, sql, data_dir):
    """Assert that a DataFrame matches the columns, types and rows of a DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.dtypes == [
        (name, _to_spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_rows_equal(df, expected.fetchall())


def max_partition_share(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts(normalize=True)
        .max()
    )


def assert_optimal(target, candidates, weights):
    """Assert the KKT conditions, which are necessary and sufficient for a non-negative least-squares optimum."""
    residual = target - weights @ candidates
    neg_gradient = candidates @ residual / np.linalg.norm(candidates, axis=1)
    tol = 1e-8 * np.linalg.norm(target)
    assert (
        (weights >= 0).all()
        and (neg_gradient <= tol).all()
        and (np.abs(neg_gradient[weights > 0]) <= tol).all()
    )


def make_vector_df(spark, vectors):
    """Build a ``(key, vec)`` DataFrame from a dict of vectors."""
    rows = [(key, [float(value) for value in vec]) for key, vec in vectors.items()]
    return spark.createDataFrame(rows, "key string, vec array<double>")


def make_series_df(spark, series, first_step=1):
    """Build a ``(key, step, value)`` DataFrame from a dict of lists, mapping None to null."""
    rows = [
        (key, step, None if value is None else float(value))
        for key, values in series.items()
        for step, value in enumerate(values, first_step)
    ]
    return spark.createDataFrame(rows, "key string, step int, value double")


def collect_series_by_key(df, column="value"):
    """Collect each key's values into a list ordered by step. The inverse of ``make_series_df``."""
    series = {}
    for row in df.orderBy("key", "step").collect():
        series.setdefault(row["key"], []).append(row[column])
    return series


def cosine(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    norm_product = np.linalg.norm(a) * np.linalg.norm(b)
    return float(a @ b / norm_product) if norm_product else None


def score_all_triples(targets, candidates, combiner):
    """Return every ``(target, key1, key2, score)``, with None where the score is undefined."""
    combine = REFERENCE_COMBINERS.get(combiner, combiner)
    return [
        (
            target,
            a,
            b,
            cosine(
                vec,
                combine(
                    np.asarray(candidates[a], float), np.asarray(candidates[b], float)
                ),
            ),
        )
        for target, vec in targets.items()
        for a, b in combinations(sorted(candidates), 2)
    ]


def filter_above_threshold(triples, threshold):
    return [
        triple
        for triple in triples
        if triple[-1] is not None and triple[-1] > threshold
    ]


def rank_triples(triples):
    """Return the scored triples in descending score order, breaking ties by name."""
    return sorted(
        filter_above_threshold(triples, -2),
        key=lambda triple: (-round(triple[-1], 9), *triple[:-1]),
    )


def random_walks(seed, count, length, prefix="s", wobble=0.05):
    """Generate positive random walks, smooth enough for some of them to be similar."""
    rng = np.random.default_rng(seed)
    walks = np.exp(rng.normal(0, wobble, (count, length)).cumsum(axis=1)) * rng.uniform(
        1, 100, (count, 1)
    )
    return {f"{prefix}{index:02d}": walk for index, walk in enumerate(walks)}
