"""Tests for calendars, series selection, alignment and gap filling."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, collect_series_by_key, make_series_df
from tricurve import Calendar
from tricurve.operators import filling
from tricurve.operators.alignment import (
    align,
    aggregate_daily_values,
    build_series_grid,
    sort_series,
    trim_padding,
)
from tricurve.operators.selection import (
    drop_exact_duplicates,
    filter_keys,
    get_first_keys,
    get_top_keys_by_total,
    restrict_to_keys,
)

_ = None


def make_january_calendar(length=3, padding=0):
    """Build a calendar whose step 1 is 11 January."""
    return Calendar(date(2020, 1, 11), length, padding, anchor_is_end=False)


def make_observations_df(spark, rows):
    dated_rows = [
        (key, None if step is None else make_january_calendar().day(step), value)
        for key, step, value in rows
    ]
    return spark.createDataFrame(dated_rows, "key string, day date, value double")


def test_calendar_counts_backward_from_end_anchor(spark):
    days = dict(Calendar(date(2020, 12, 31)).table(spark).collect())
    assert list(days) == list(range(-5, 1007))
    assert (days[-5], days[1], days[1006]) == (
        date(2018, 4, 1),
        date(2018, 4, 7),
        date(2021, 1, 6),
    )


def test_calendar_counts_forward_from_start_anchor_across_leap_day(spark):
    calendar = Calendar(date(2020, 2, 28), length=3, padding=1, anchor_is_end=False)
    assert_rows_equal(
        calendar.table(spark),
        [(step, date(2020, 2, 27) + timedelta(step)) for step in range(5)],
    )
    assert trim_padding(calendar.table(spark), 3).count() == 3


def test_stride_preserves_anchor_date(spark):
    calendar = Calendar(date(2020, 1, 15), length=3, padding=0, stride=7)
    assert [row.day.day for row in calendar.table(spark).collect()] == [1, 8, 15]


def test_calendar_rejects_zero_stride():
    with pytest.raises(ValueError, match="positive"):
        Calendar(date(2020, 1, 1), stride=0)


def test_key_selection_skips_null_keys_and_keeps_all_matching_rows(spark):
    observations_df = make_observations_df(
        spark,
        [
            ("c", 1, 9.0),
            ("a", 1, 1.0),
            ("a", 1, 1.0),
            (_, 1, 99.0),
            ("b", _, 2.0),
            ("B%", 1, _),
        ],
    )
    assert [row.key for row in get_first_keys(observations_df, 2).collect()] == [
        "B%",
        "a",
    ]
    assert [row.key for row in get_top_keys_by_total(observations_df, 2).collect()] == [
        "c",
        "a",
    ]
    assert (
        restrict_to_keys(observations_df, get_first_keys(observations_df, 2)).count()
        == 3
    )
    assert (
        filter_keys(observations_df, "%").count()
        == filter_keys(observations_df, "b").count()
        == 1
    )
    assert drop_exact_duplicates(observations_df).count() == 5


@pytest.mark.parametrize(
    ("rule", "expected"), [("max", 4.0), ("min", 3.0), ("sum", 7.0), ("avg", 3.5)]
)
def test_daily_aggregation_ignores_non_finite_values(spark, rule, expected):
    observations_df = make_observations_df(
        spark,
        [("k", 1, 3.0), ("k", 1, 4.0), ("k", 1, float("nan")), ("k", 1, float("-inf"))],
    )
    assert aggregate_daily_values(observations_df, rule).first().value == expected


def test_align_returns_full_grid_with_nulls_for_gaps(spark):
    observations_df = make_observations_df(
        spark, [("a", 0, 1.0), ("a", 2, 2.0), ("b", 50, 3.0), (_, 1, 4.0)]
    )
    calendar = make_january_calendar(3, 1)
    aligned_df = align(observations_df, calendar)
    assert collect_series_by_key(aligned_df) == {"a": [1, _, 2, _, _], "b": [_] * 5}
    assert_rows_equal(
        aligned_df.drop("value"),
        build_series_grid(get_first_keys(observations_df, 9), calendar).collect(),
    )
    assert [row[:2] for row in sort_series(aligned_df).collect()] == [
        (key, step) for key in "ab" for step in range(5)
    ]


def test_gap_filling_strategies(spark):
    series_df = make_series_df(spark, {"k": [_, 10, _, _, 20, _], "none": [_]})
    assert collect_series_by_key(filling.fill_forward(series_df, 6)) == {
        "k": [_, 10, 10, 10, 20, 20],
        "none": [_] * 6,
    }
    assert collect_series_by_key(filling.fill_backward(series_df, 6))["k"] == [
        10,
        10,
        20,
        20,
        20,
        _,
    ]
    assert collect_series_by_key(filling.fill_backward(series_df, 6), "source_step")[
        "k"
    ] == [2, 2, 5, 5, 5, _]
    assert collect_series_by_key(filling.fill_constant(series_df, 6)) == {
        "k": [0, 10, 0, 0, 20, 0],
        "none": [0] * 6,
    }
    assert collect_series_by_key(filling.interpolate_linear(series_df, 6))["k"] == [
        10,
        10,
        13.33333,
        16.66667,
        20,
        20,
    ]
    assert_rows_equal(
        filling.find_gaps(series_df, 1, 6),
        [("k", 1, 1), ("k", 3, 4), ("k", 6, 6), ("none", 1, 6)],
    )


def test_only_interpolated_values_are_rounded_half_up(spark):
    series_df = make_series_df(spark, {"edge": [_, 1.2345678], "tie": [0, _, 0.03125]})
    filled = collect_series_by_key(filling.interpolate_linear(series_df, 3))
    assert filled == {"edge": [1.2345678] * 3, "tie": [0, 0.01563, 0.03125]}


def test_gaps_are_never_partially_filled(spark):
    filled_df = filling.interpolate_short_gaps(
        make_series_df(spark, {"k": [1, _, _, 4, _, _, _, 8]}), 9, longest=2
    )
    assert collect_series_by_key(filled_df)["k"] == [1, 2, 3, 4, _, _, _, 8, _]
    assert (
        "".join(origin[0] for origin in collect_series_by_key(filled_df, "origin")["k"])
        == "oiiommmom"
    )


def reference_interpolate(values):
    known_points = [
        (step, value) for step, value in enumerate(values) if value is not None
    ]
    for step in range(len(values)):
        earlier = [point for point in known_points if point[0] <= step]
        later = [point for point in known_points if point[0] >= step]
        if earlier and later and values[step] is None:
            (s0, v0), (s1, v1) = earlier[-1], later[0]
            interpolated = v0 + (v1 - v0) / (s1 - s0) * (step - s0)
            yield float(
                Decimal(repr(interpolated)).quantize(Decimal("1e-5"), ROUND_HALF_UP)
            )
        else:
            yield (earlier[-1:] or later or [(step, None)])[0][1]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.none() | st.floats(-1e4, 1e4), min_size=12, max_size=12),
        min_size=20,
        max_size=20,
    )
)
def test_interpolation_matches_reference_and_is_idempotent(spark, value_lists):
    series = {f"k{index}": values for index, values in enumerate(value_lists)}
    filled_df = filling.interpolate_linear(
        make_series_df(spark, series, first_step=-1), 8
    )
    expected = {
        key: list(reference_interpolate(values))[2:10] for key, values in series.items()
    }
    assert (
        collect_series_by_key(filled_df)
        == collect_series_by_key(filling.interpolate_linear(filled_df, 8))
        == expected
    )
