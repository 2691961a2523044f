"""Cleaning and normalisation rules for the price, correction and view feeds, for both batch and streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricurve.functions.scalars import is_finite
from tricurve.operators.alignment import as_observations, aggregate_daily_values
from tricurve.operators.selection import drop_exact_duplicates


def price_observations(prices_df: DataFrame) -> DataFrame:
    """Convert price records to ``(key, day, value)`` observations."""
    return as_observations(prices_df, "stock", "trade_date", "price")


def daily_prices(prices_df: DataFrame) -> DataFrame:
    """Return the highest finite price per stock and day as ``(key, day, value)``."""
    return aggregate_daily_values(price_observations(prices_df), "max")


def counted_views(view_log_df: DataFrame) -> DataFrame:
    """Drop view log rows with a null article, hour or view count, and exact duplicates caused by faulty writes."""
    return drop_exact_duplicates(
        view_log_df.filter(
            "article IS NOT NULL AND view_hour IS NOT NULL AND views IS NOT NULL"
        )
    )


def view_observations(view_log_df: DataFrame) -> DataFrame:
    """Convert valid, deduplicated view log rows to ``(key, day, value)``. Values for the same day are additive."""
    return as_observations(counted_views(view_log_df), "article", "view_hour", "views")


def view_file_observations(records_df: DataFrame) -> DataFrame:
    """Convert view file records to distinct ``(key, day, value)`` rows. With no hour, equal same-day counts are duplicates."""
    return drop_exact_duplicates(
        as_observations(records_df, "article", "view_day", "views")
    )


def filter_valid_corrections(corrections_df: DataFrame) -> DataFrame:
    """Keep corrections that have a stock and date, and either set a finite price or withdraw it (null ``price``)."""
    keyed_df = corrections_df.filter("stock IS NOT NULL AND trade_date IS NOT NULL")
    return keyed_df.filter(F.col("withdrawn") | is_finite(F.col("price"))).selectExpr(
        "stock",
        "trade_date",
        "received_at",
        "correction_id",
        "IF(withdrawn, NULL, price) AS price",
    )


def last_notices(corrections_df: DataFrame) -> DataFrame:
    """Return the latest valid correction per stock and day by ``received_at``, breaking ties by highest id."""
    latest = F.max(F.struct("received_at", "correction_id", "price")).alias("last")
    return (
        filter_valid_corrections(corrections_df)
        .groupBy("stock", "trade_date")
        .agg(latest)
        .select("stock", "trade_date", "last.*")
    )
