"""Test that daily view totals keep one state row per article and week, and resume from a checkpoint."""

from datetime import date, datetime

from tests.helpers import assert_rows_equal
from tests.test_streaming import LandingFolder
from tricurve.streaming.views import DailyViews

RECEIVED_AT = datetime(2021, 2, 1)


def test_days_in_same_week_share_one_state_row(spark, tmp_path):
    landing_folder = LandingFolder(spark, tmp_path / "in", "article_views")
    job = DailyViews(spark, f"{tmp_path}/job")
    days = [4, 5, 6, 8, 9, 10, 11, 17]
    rows = [("a", datetime(2021, 1, day, 23), day - 4, RECEIVED_AT) for day in days]
    query = job.start(landing_folder.deliver(*rows), availableNow=True)
    query.awaitTermination()
    assert sorted(
        state.numRowsUpdated for state in query.lastProgress.stateOperators
    ) == [2, len(rows)]

    late_rows = [
        ("a", datetime(2021, 1, 17), 2**31 - 1, RECEIVED_AT),
        ("b", datetime(1969, 12, 31, 5), 3, RECEIVED_AT),
    ]
    job.catch_up(landing_folder.deliver(rows[0], *late_rows))
    unchanged_rows = [("a", date(2021, 1, day), day - 4, 1) for day in days[:-1]]
    assert_rows_equal(
        job.read(),
        [
            *unchanged_rows,
            ("a", date(2021, 1, 17), 2**31 + 12, 2),
            ("b", date(1969, 12, 31), 3, 1),
        ],
    )
    assert job.sink.written_by("batch-1").count() == 2
    assert not list((tmp_path / "job").rglob("*.changelog"))
