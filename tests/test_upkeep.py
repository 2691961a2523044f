"""Incremental updates keep stored results in sync with their inputs, and are idempotent and safe to interrupt."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.helpers import assert_rows_equal
from tricurve import Calendar
from tricurve.sources.tables import SCHEMAS
from tricurve.upkeep.count_window import CountWindow

THREE_DAY_CALENDAR = Calendar(date(2020, 1, 3), length=3, padding=0)


def day(day_of_month):
    return date(2020, 1, day_of_month)


def files_by_bucket(df):
    files = {}
    for path in sorted(df.inputFiles()):
        files.setdefault(path.split("/")[-2], []).append(path)
    return files


CORRECTION_ROWS = [
    (1, "s", day(1), 5.0, None, False, datetime(2020, 2, 1)),
    (2, "s", day(1), None, None, True, datetime(2020, 2, 2)),
    (4, "s", day(2), 7.0, None, False, datetime(2020, 2, 1)),
    (3, "s", day(2), 6.0, None, False, datetime(2020, 2, 1)),
    (5, "new", day(2), 8.0, None, False, datetime(2020, 2, 1)),
]


@pytest.fixture
def prices(spark):
    rows = [
        ("s", day(1), 1.0, None),
        ("s", day(3), 3.0, None),
        ("other", day(1), 2.0, None),
    ]
    return spark.createDataFrame(rows, SCHEMAS["stock_prices"])


def test_count_window_roll_is_idempotent(spark, tmp_path):
    def make_counts_df(daily_counts):
        return spark.createDataFrame(
            [("k", day(day_of_month), count) for day_of_month, count in daily_counts],
            "key string, day date, value int",
        )

    window = CountWindow(spark, str(tmp_path))
    next_calendar = replace(THREE_DAY_CALENDAR, anchor=day(4))
    window.load(make_counts_df([(1, 1), (2, 2), (3, 3)]), THREE_DAY_CALENDAR)
    for _ in range(2):
        window.roll(
            "next",
            make_counts_df([(1, 9), (2, 0), (3, 1), (3, 1), (4, 0), (5, 9)]),
            next_calendar,
        )
        expected = [
            ("k", day(2), 1, 2, "kept"),
            ("k", day(3), 2, 5, "updated"),
            ("k", day(4), 3, 0, "new"),
        ]
        assert_rows_equal(window.read("next", next_calendar), expected)
