"""Streaming jobs produce correct results after every micro-batch and after a mid-batch failure."""

from datetime import date, datetime

import pytest

from tests.helpers import assert_rows_equal, max_partition_share
from tricurve import search_triples
from tricurve.runtime import HOT_KEY_ROWS
from tricurve.sources.tables import SCHEMAS
from tricurve.streaming.prices import InterpolatedPrices, LatestPrices
from tricurve.streaming.views import DailyViews, LateViews
from tricurve.streaming.watches import RunningCosines


class LandingFolder:
    """A Parquet streaming source that tests append rows to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = SCHEMAS.get(schema, schema)
        self.stream = spark.readStream.schema(self.schema).parquet(self.folder)

    def deliver(self, *rows):
        self.spark.createDataFrame(list(rows), self.schema).repartition(1).write.mode(
            "append"
        ).parquet(self.folder)
        return self.stream


def day(day_of_month):
    return date(2020, 1, day_of_month)


def january_timestamp(day_of_month, hour=0):
    return datetime(2020, 1, day_of_month, hour)


def crash_after_sink_write(job, stream):
    def fail_batch(batch):
        raise RuntimeError("stopped on purpose")

    job.follow_up = fail_batch
    with pytest.raises(Exception, match="stopped on purpose"):
        job.catch_up(stream)


def test_replayed_batch_is_counted_once(spark, tmp_path):
    source = LandingFolder(spark, tmp_path / "in", "article_views")
    row = ("a", january_timestamp(1), 5, january_timestamp(2))
    crash_after_sink_write(
        DailyViews(spark, f"{tmp_path}/job"), source.deliver(row, row)
    )
    job = DailyViews(spark, f"{tmp_path}/job")
    job.catch_up(
        source.deliver(row, ("a", january_timestamp(1, 23), 2, datetime(2024, 1, 1)))
    )
    assert_rows_equal(job.read(), [("a", day(1), 7, 2)])


def test_crash_between_table_writes_does_not_lose_late_rows(spark, tmp_path):
    source = LandingFolder(spark, tmp_path / "in", "article_views")
    on_time_row = ("a", january_timestamp(1, 23), 5, january_timestamp(2, 23))
    late_row = ("a", january_timestamp(1, 23), 2, january_timestamp(3))
    crash_after_sink_write(
        LateViews(spark, f"{tmp_path}/job"), source.deliver(on_time_row, late_row)
    )
    job = LateViews(spark, f"{tmp_path}/job")
    job.catch_up(source.deliver(late_row))
    assert_rows_equal(job.late_rows.read(), [late_row])
    assert_rows_equal(job.read(), [(day(1), 1, 5, 1, 2)])


def test_duplicates_are_dropped_before_reaching_state_store(spark, tmp_path):
    source = LandingFolder(spark, tmp_path / "in", "article_views")
    job = DailyViews(spark, f"{tmp_path}/job")
    query = job.start(
        source.deliver(*[("a", january_timestamp(1), 5, january_timestamp(2))] * 1000),
        availableNow=True,
    )
    query.awaitTermination()
    dropped_counts = [
        state.customMetrics.get("numDroppedDuplicateRows")
        for state in query.lastProgress.stateOperators
    ]
    assert set(dropped_counts) == {None, 0}
    assert_rows_equal(job.read(), [("a", day(1), 5, 1)])


def test_starting_job_leaves_session_config_unchanged(spark, tmp_path):
    original_conf = spark.conf.getAll
    source = LandingFolder(spark, tmp_path / "in", "article_views")
    query = DailyViews(spark, f"{tmp_path}/job").start(
        source.stream, state_partitions=1
    )
    query.processAllAvailable()
    query.stop()
    assert spark.conf.getAll == original_conf


def test_withdrawing_latest_price_falls_back_to_previous_day(spark, tmp_path):
    def make_correction(correction_id, trade_day, price):
        return (
            correction_id,
            "s",
            day(trade_day),
            price,
            None,
            price is None,
            january_timestamp(10 + correction_id),
        )

    source = LandingFolder(spark, tmp_path / "in", "price_corrections")
    job = LatestPrices(spark, f"{tmp_path}/job")
    job.catch_up(
        source.deliver(make_correction(1, 1, 10.0), make_correction(2, 2, 20.0))
    )
    assert_rows_equal(job.read(), [("s", day(2), 20.0, 2)])
    job.catch_up(source.deliver(make_correction(4, 2, None)))
    assert_rows_equal(job.read(), [("s", day(1), 10.0, 1)])
    job.catch_up(
        source.deliver(make_correction(3, 2, 30.0), make_correction(5, 1, None))
    )
    assert job.read().isEmpty()


def test_late_price_recomputes_only_affected_gap(spark, tmp_path):
    def collect_prices():
        return [row.price for row in job.read().orderBy("trade_date").collect()]

    source = LandingFolder(spark, tmp_path / "in", "stock_prices")
    job = InterpolatedPrices(spark, f"{tmp_path}/job")
    job.catch_up(
        source.deliver(
            *[
                ("s", day(trade_day), float(trade_day), None)
                for trade_day in (1, 2, 6, 8)
            ]
        )
    )
    assert collect_prices() == [1, 2, 3, 4, 5, 6, 7, 8]
    job.catch_up(source.deliver(("s", day(4), 10.0, None)))
    assert collect_prices() == [1, 2, 6, 10, 8, 6, 7, 8]
    assert {
        row.trade_date.day for row in job.filled.written_by("batch-1").collect()
    } == {2, 3, 4, 5}


def test_running_cosines_exclude_unwatched_series_and_split_hot_keys(
    spark, tmp_path, tight_limits, many_partitions, configure
):
    configure(HOT_KEY_ROWS, 20)
    watches_df = spark.range(1800).selectExpr(
        "id watch_id",
        "IF(id % 3 = 0, 'x', string(id)) stock",
        "'a' y1_article",
        "'b' y2_article",
        "'max' combiner",
    )
    price_source, view_source = (
        LandingFolder(spark, tmp_path / table, table)
        for table in ("stock_prices", "article_views")
    )
    price_source.deliver(
        ("x", day(1), 3.0, None),
        ("x", day(2), 4.0, None),
        ("unwatched", day(1), 1.0, None),
    )
    view_source.deliver(
        ("a", january_timestamp(2), 7, january_timestamp(3)),
        ("a", january_timestamp(9), 1, january_timestamp(9)),
        ("unwatched", january_timestamp(1), 1, january_timestamp(2)),
    )
    job = RunningCosines(spark, f"{tmp_path}/job", watches_df)
    job.catch_up(price_source.stream, view_source.stream)
    assert {row.key for row in job.sink.read().collect()} == {"x", "a"}
    assert max_partition_share(job.mentions("batch-0")) < 0.25
    assert_rows_equal(
        job.read(), [(watch_id, 2, 0.8) for watch_id in range(0, 1800, 3)]
    )


def test_running_cosines_merge_same_day_batches_without_per_day_state(spark, tmp_path):
    watches_df = spark.sql(
        "SELECT 1L watch_id, 'x' stock, 'x' y1_article, 'unseen' y2_article, 'max' combiner"
    )
    price_source, view_source = (
        LandingFolder(spark, tmp_path / table, table)
        for table in ("stock_prices", "article_views")
    )
    job = RunningCosines(spark, f"{tmp_path}/job", watches_df)
    duplicate_row = ("x", january_timestamp(2), 7, january_timestamp(3))
    job.catch_up(
        price_source.deliver(("x", day(1), 1.0, None), ("x", day(2), 4.0, None)),
        view_source.deliver(duplicate_row),
    )
    price_source.deliver(("x", day(1), 3.0, None), ("x", day(2), 2.0, None))
    view_source.deliver(
        duplicate_row,
        ("x", january_timestamp(2, 5), 5, january_timestamp(3)),
        ("x", january_timestamp(1), 5, january_timestamp(9)),
    )
    query = job.start(price_source.stream, view_source.stream, availableNow=True)
    query.awaitTermination()
    assert [state.operatorName for state in query.lastProgress.stateOperators] == [
        "dedupe"
    ]
    assert_rows_equal(job.read(), [(1, 2, (3 * 5 + 4 * 12) / (5 * 13))])
