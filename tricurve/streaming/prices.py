"""Streaming price jobs. The state store holds one small row per stock and day, so high-volume stocks cause no skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tricurve import feeds
from tricurve.operators.filling import PRICE_DECIMALS, interpolate_at_offset
from tricurve.streaming.job import StreamJob


class LatestPrices(StreamJob):
    """Maintains the latest price per stock, falling back to the previous priced day if the latest is retracted."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        schema = "stock string, trade_date date, price double, correction_id bigint"
        self.sink = self.table("days", schema, key=["stock", "trade_date"])
        self.latest = self.table("latest", schema, key=["stock"])

    def changes(self, corrections: DataFrame) -> DataFrame:
        return feeds.last_notices(corrections)

    def follow_up(self, batch_id: str) -> None:
        changed_stocks = self.sink.written_by(batch_id).select("stock").distinct()
        valid_prices = self.sink.read(among=changed_stocks).filter("price IS NOT NULL")
        latest = valid_prices.groupBy("stock").agg(
            F.expr("max(struct(trade_date, price, correction_id)) AS latest")
        )
        self.latest.merge(
            batch_id, latest.select("stock", "latest.*"), remove=changed_stocks
        )

    def read(self) -> DataFrame:
        return self.latest.read()


class InterpolatedPrices(StreamJob):
    """Maintains a daily price between each stock's first and last priced day, interpolating missing days.

    A new or updated price rewrites only the gaps immediately before and after it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.sink = self.table(
            "priced",
            "key string, day date, value double, batch string",
            key=["key", "day"],
        )
        filled_schema = (
            "stock string, trade_date date, price double, interpolated boolean"
        )
        self.filled = self.table("filled", filled_schema, key=["stock", "trade_date"])

    def changes(self, prices: DataFrame) -> DataFrame:
        return feeds.daily_prices(prices)

    def for_sink(self, batch_id: str, changes: DataFrame) -> DataFrame:
        return changes.withColumn("batch", F.lit(batch_id))

    def follow_up(self, batch_id: str) -> None:
        history = self.sink.read(
            among=self.sink.written_by(batch_id).select("key").distinct()
        )
        next_row = F.lead(F.struct("day", "value", "changed")).over(
            Window.partitionBy("key").orderBy("day")
        )
        days = (
            history.withColumn("changed", F.col("batch") == batch_id)
            .withColumn("next", next_row)
            .filter("changed OR next.changed")
            .selectExpr("*", "coalesce(datediff(next.day, day), 1) AS width")
            .selectExpr("*", "explode(sequence(0, width - 1)) AS along")
        )
        interpolated = F.round(
            interpolate_at_offset(
                F.col("value"), F.col("next.value"), F.col("width"), F.col("along")
            ),
            PRICE_DECIMALS,
        )
        updates = days.withColumn(
            "price", F.when(F.expr("along > 0"), interpolated).otherwise(F.col("value"))
        ).selectExpr(
            "key AS stock",
            "date_add(day, along) AS trade_date",
            "price",
            "along > 0 AS interpolated",
        )
        self.filled.merge(batch_id, updates)

    def read(self) -> DataFrame:
        return self.filled.read()
