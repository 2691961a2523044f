"""Schemas and reader for the source Parquet tables, stored in one folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"

SCHEMAS = {
    "price_lines": _LINES_SCHEMA,
    "view_lines": _LINES_SCHEMA,
    "stock_prices": "stock string, trade_date date, price double, volume double",
    "price_corrections": (
        "correction_id bigint, stock string, trade_date date, price double, volume double, "
        "withdrawn boolean, received_at timestamp_ntz"
    ),
    "article_views": "article string, view_hour timestamp_ntz, views int, received_at timestamp_ntz",
    "stock_series": "stock string, rn int, price double",
    "article_series": "article string, rn int, views int",
    "watched_triples": (
        "watch_id bigint, stock string, y1_article string, y2_article string, combiner string, added_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema in ``SCHEMAS``, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
