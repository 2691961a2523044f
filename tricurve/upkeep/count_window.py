"""Persisted daily totals over a sliding calendar window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricurve.calendars import Calendar
from tricurve.operators.alignment import aggregate_daily_values
from tricurve.sources.stored_table import StoredTable


class CountWindow:
    """Totals per key and day. Rows are keyed by date rather than step, so advancing the window needs no reindexing."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "key string, day date, value bigint, batch string, change string"
        self._table = StoredTable(spark, path, schema, key=["key", "day"])

    def load(self, observations: DataFrame, calendar: Calendar) -> None:
        """Write the initial totals for the days in the calendar."""
        self._table.write(
            "start",
            _daily_totals(observations, calendar).selectExpr(
                "*", "NULL AS batch", "NULL AS change"
            ),
        )

    def roll(
        self, batch_id: str, new_observations: DataFrame, calendar: Calendar
    ) -> None:
        """Add previously uncounted observations to the totals and delete days outside the new calendar."""
        existing = self._table.read()
        # File sizes greatly understate the in-memory size. The merge hint stops Spark from broadcasting this table.
        old_totals = existing.selectExpr("key", "day", "value AS old").hint("merge")
        joined = _daily_totals(new_observations, calendar).join(
            old_totals, ["key", "day"], "left"
        )
        upserts = joined.filter("old IS NULL OR value <> 0").select(
            "key",
            "day",
            F.expr("value + coalesce(old, 0) AS value"),
            F.lit(batch_id).alias("batch"),
            F.expr("IF(old IS NULL, 'new', 'updated') AS change"),
        )
        self._table.merge(
            batch_id, upserts, remove=existing.filter(~calendar.covers(F.col("day")))
        )

    def read(self, batch_id: str, calendar: Calendar) -> DataFrame:
        """Return the totals as ``(key, day, step, value, change)``.

        ``change`` is "new", "updated" or "kept" relative to ``batch_id``, which must be the latest batch.
        """
        step = calendar.step_of(F.col("day"))
        change_type = F.when(F.col("batch") == batch_id, F.col("change")).otherwise(
            "kept"
        )
        return self._table.read().select(
            "key", "day", step.alias("step"), "value", change_type.alias("change")
        )


def _daily_totals(observations: DataFrame, calendar: Calendar) -> DataFrame:
    return aggregate_daily_values(
        observations.filter(calendar.covers(F.col("day"))), "sum"
    )
