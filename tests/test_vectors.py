"""Tests for vector assembly, vector functions, ranking and lookups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows_equal,
    collect_series_by_key,
    random_walks,
    make_series_df,
    make_vector_df,
)
from tricurve.functions import vectors as functions
from tricurve.functions.sql import register_sql_functions
from tricurve.operators import vectors
from tricurve.operators.lookup import VectorLookup, attach_vectors, find_hot_keys
from tricurve.operators.ranking import filter_above_threshold, assign_ordinals

_ = None


def test_missing_duplicate_and_out_of_range_steps_do_not_shift_elements(spark):
    rows = [
        ("k", 23, 4.0),
        ("k", 1, 1.0),
        ("k", 1, 2.0),
        ("k", 2, float("nan")),
        ("k", 24, 9.0),
        ("k", 0, 9.0),
    ]
    series_df = spark.createDataFrame(
        [*rows, ("empty", _, 1.0), (_, 1, 1.0)], "key string, step int, value double"
    )
    assert_rows_equal(
        vectors.to_vectors(series_df, 23),
        [("k", [2.0, *[_] * 21, 4.0]), ("empty", [_] * 23)],
    )
    assert_rows_equal(
        vectors.to_vectors(series_df, 23, fill=0),
        [("k", [2.0, *[0.0] * 21, 4.0]), ("empty", [0.0] * 23)],
    )


def test_only_complete_vectors_are_searchable(spark):
    series_df = make_series_df(
        spark,
        {"whole": [1, 2, 3], "long": [1, 2, 3, 4], "hole": [1, _, 3], "short": [1, 2]},
    )
    assert_rows_equal(
        vectors.searchable_vectors(series_df, 3),
        [("whole", [1.0, 2.0, 3.0]), ("long", [1.0, 2.0, 3.0])],
    )


def test_centring_period_splitting_and_cumulative_vectors(spark):
    vectors_df = make_vector_df(spark, {"flat": [0.1] * 3, "rising": [1, 2, 6]})
    assert dict(vectors.centre_vectors(vectors_df).collect()) == {
        "flat": [0, 0, 0],
        "rising": [-2, -1, 3],
    }
    assert_rows_equal(
        vectors.split_periods(vectors_df.filter("key = 'rising'"), 2),
        [("rising", [1, 2], 1), ("rising", [6], 2)],
    )
    cumulative_df = vectors.build_cumulative_vectors(
        make_series_df(spark, {"k": [5, 5, 1]})
    )
    assert collect_series_by_key(cumulative_df, "vec")["k"] == [[5], [5, 5], [5, 5, 1]]


@pytest.fixture(params=["column", "sql"])
def call(request, spark):
    """Return a helper that evaluates a vector function on integer arrays, as a column expression or in SQL."""
    register_sql_functions(spark)

    def evaluate(function_name, *arrays):
        columns = ["a", "b"][: len(arrays)]
        df = spark.createDataFrame(
            [arrays], ", ".join(f"{column} array<int>" for column in columns)
        )
        sql_expr = F.expr(f"{function_name}({', '.join(columns)})")
        return df.select(
            sql_expr
            if request.param == "sql"
            else getattr(functions, function_name)(*map(F.col, columns))
        ).first()[0]

    return evaluate


def test_vector_functions(call):
    assert call("vec_avg", [1, 2**31 - 1, _], [2, 2**31 - 1, 1]) == [1.5, 2**31 - 1, _]
    assert call("vec_min", [1, 5, _], [2, 3, 1]) == [1, 3, _]
    assert call("vec_max", [1, 5, 1], [2, 3, _]) == [2, 5, _]
    assert call("vec_dot", [50_000], [50_000]) == 2.5e9
    assert call("vec_norm", [3, 4]) == 5
    assert call("vec_cosine", [3, 4], [4, 3]) == pytest.approx(0.96)
    assert call("vec_cosine", [3, 4], [0, 0]) is None
    assert call("vec_cosine", [3, 4], _) is None


@pytest.mark.parametrize("name", ["vec_avg", "vec_min", "vec_max", "vec_cosine"])
def test_length_mismatch_raises_error(call, name):
    with pytest.raises(Exception, match=functions.LENGTH_MISMATCH_MESSAGE):
        call(name, [1, 2], [3])


def test_ordinals_are_dense_across_partitions(spark, many_partitions):
    keys_df = spark.range(3000).selectExpr(
        "string(id * 7919 % 10007) AS key", "id % 3 = 0 AS kind"
    )
    numbered_df = assign_ordinals(keys_df, per=["kind"])
    rows = sorted(keys_df.collect())
    groups = ([row for row in rows if row.kind == kind] for kind in (False, True))
    assert_rows_equal(
        numbered_df,
        [(*row, ordinal) for group in groups for ordinal, row in enumerate(group)],
    )


def test_threshold_filter_excludes_nan(spark):
    scores_df = spark.createDataFrame(
        [(float("nan"),), (_,), (0.5,), (0.6,)], "score double"
    )
    assert_rows_equal(filter_above_threshold(scores_df, 0.5), [(0.6,)])


def test_large_lookup_is_salted_instead_of_broadcast(spark, tight_limits):
    walks = random_walks(1, 5, 3)
    names = ["s00"] * 30 + [_] * 9 + ["unknown", *walks]
    skewed_df = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    lookup = VectorLookup(make_vector_df(spark, walks))
    assert not lookup.fits_broadcast
    assert dict(find_hot_keys(skewed_df, "name").collect()) == {"s00": 11, _: 3}
    expected = [
        (index, name, np.array(walks.get(name)).tolist())
        for index, name in enumerate(names)
    ]
    assert_rows_equal(attach_vectors(skewed_df, name=lookup), expected)
