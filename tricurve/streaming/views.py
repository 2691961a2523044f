"""Streaming jobs for article views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricurve import feeds
from tricurve.operators.selection import drop_exact_duplicates
from tricurve.sources.raw_files import VIEW_LAYOUT, parse_lines
from tricurve.sources.tables import SCHEMAS
from tricurve.streaming.job import StreamJob


class ViewFileIngest(StreamJob):
    """Parses incoming view files and appends the valid, deduplicated records to a table."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.sink = self.table("records", VIEW_LAYOUT.schema)

    def changes(self, lines: DataFrame) -> DataFrame:
        return drop_exact_duplicates(parse_lines(lines, VIEW_LAYOUT).dropna())


class DailyViews(StreamJob):
    """Maintains daily view totals per article.

    State store and table costs scale with row count, so each article's seven daily totals are packed into one row
    per week. Only the weeks affected by a batch are written.
    """

    large_state = True

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        schema = (
            "article string, monday date, views array<bigint>, n_rows array<bigint>"
        )
        self.sink = self.table("totals", schema, key=["article", "monday"])

    def changes(self, view_log: DataFrame) -> DataFrame:
        views = feeds.counted_views(view_log).withColumn(
            "weekday", F.expr("weekday(date(view_hour))")
        )
        by_week = views.groupBy(
            "article", F.expr("date_sub(date(view_hour), weekday) AS monday")
        )
        day_cols = [
            F.when(F.col("weekday") == weekday, F.col("views")) for weekday in range(7)
        ]
        return by_week.agg(
            F.array(*map(F.sum, day_cols)).alias("views"),
            F.array(*map(F.count, day_cols)).alias("n_rows"),
        )

    def read(self) -> DataFrame:
        days = self.sink.read().selectExpr(
            "article", "monday", "posexplode(arrays_zip(views, n_rows)) AS (at, total)"
        )
        return days.filter("total.n_rows > 0").selectExpr(
            "article", "date_add(monday, at) AS view_day", "total.*"
        )


class LateViews(StreamJob):
    """Routes late-arriving rows to ``late_rows`` and aggregates on-time and late totals per day.

    The cutoff for a day is ``open_days`` days after its start. Lateness is derived from each row's own timestamps
    rather than a watermark, so it does not depend on processing order.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_dir: str, open_days: int = 2):
        super().__init__(spark, base_dir)
        self.open_days = open_days
        log_schema = SCHEMAS["article_views"]
        self.sink = self.table(
            "tallies",
            f"view_day date, late_row struct<{log_schema}>, n_rows bigint, views bigint",
        )
        self.late_rows = self.table("late_rows", log_schema)

    def changes(self, view_log: DataFrame) -> DataFrame:
        return feeds.counted_views(view_log)

    def for_sink(self, batch_id: str, changes: DataFrame) -> DataFrame:
        """Return one aggregate per day for on-time rows, plus one for each late row."""
        is_late = f"datediff(date(received_at), date(view_hour)) >= {self.open_days}"
        flagged = changes.selectExpr(
            "date(view_hour) AS view_day",
            f"IF({is_late}, struct(*), NULL) AS late_row",
            "views",
        )
        return flagged.groupBy("view_day", "late_row").agg(
            F.count("*").alias("n_rows"), F.sum("views").alias("views")
        )

    def follow_up(self, batch_id: str) -> None:
        self.late_rows.merge(
            batch_id,
            self.sink.written_by(batch_id)
            .filter("late_row IS NOT NULL")
            .select("late_row.*"),
        )

    def read(self) -> DataFrame:
        totals = self.sink.read().withColumn("late", F.isnotnull("late_row"))
        return totals.groupBy("view_day").agg(
            F.expr("sum(IF(late, 0, n_rows)) AS timely_rows"),
            F.expr("sum(IF(late, 0, views)) AS timely_views"),
            F.expr("sum(IF(late, n_rows, 0)) AS late_rows"),
            F.expr("sum(IF(late, views, 0)) AS late_views"),
        )
