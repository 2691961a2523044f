"""Source table loaders shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from tricurve.operators.vectors import searchable_vectors
from tricurve.runtime import ensure_parallelism
from tricurve.sources.tables import read_table
from tricurve.study import CALENDAR
from tricurve.watches import WatchedSeries

SERIES_KINDS = ("stock", "article")


def load_numbered_series(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Load the step-indexed series for one of ``SERIES_KINDS`` as ``(key, step, value)``."""
    return read_table(spark, data_dir, f"{kind}_series").toDF("key", "step", "value")


def load_stock_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete price series as vectors."""
    return searchable_vectors(
        load_numbered_series(spark, data_dir, "stock"), CALENDAR.length
    )


def load_article_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete view series as vectors."""
    return searchable_vectors(
        load_numbered_series(spark, data_dir, "article"), CALENDAR.length
    )


def load_search_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the target (stock) and candidate (article) vectors for a search."""
    return load_stock_vectors(spark, data_dir), load_article_vectors(spark, data_dir)


def load_watched_series(spark: SparkSession, data_dir: str) -> WatchedSeries:
    """Load the complete series for watch list lookups."""
    return WatchedSeries(*load_search_vectors(spark, data_dir))


def load_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the watched triples, partitioned across all cores because each small row is joined to three vectors."""
    return ensure_parallelism(read_table(spark, data_dir, "watched_triples"))
