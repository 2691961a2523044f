"""Jobs that read and write CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricurve.plans.inputs import load_numbered_series
from tricurve.runtime import new_work_folder, ensure_parallelism, run_concurrently
from tricurve.sources.raw_files import (
    PRICE_LAYOUT,
    VIEW_LAYOUT,
    RecordLayout,
    load_with_quarantine,
    read_view_csv,
    read_price_csv,
    write_line_files,
)
from tricurve.sources.series_files import (
    read_series_checked,
    read_series_csv,
    write_series_csv,
)
from tricurve.sources.tables import read_table
from tricurve.workflows import prepare_price_files, prepare_view_files


def unpack_lines(
    spark: SparkSession, data_dir: str, table: str, compress: bool = False
) -> str:
    """Rebuild the original files from a table of archived lines and return the output directory."""
    output_dir = new_work_folder(spark, table)
    write_line_files(read_table(spark, data_dir, table), output_dir, compress)
    return output_dir


def read_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the price files. Malformed fields become null; the rest of the record is kept."""
    return read_price_csv(spark, unpack_lines(spark, data_dir, "price_lines"))


def read_view_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all view file records, truncating timestamps to dates. Headers are skipped; malformed fields become null."""
    return read_view_csv(spark, unpack_lines(spark, data_dir, "view_lines"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid raw lines into two typed tables and return the quarantined lines with their rejection reasons."""
    output_dir = new_work_folder(spark, "checked-lines")

    def load_source(source: str, layout: RecordLayout) -> DataFrame:
        lines = ensure_parallelism(
            read_table(spark, data_dir, f"{source}_lines").select("line_id", "raw_line")
        )
        _, bad_lines = load_with_quarantine(lines, layout, f"{output_dir}/{source}")
        return bad_lines.select(F.lit(source).alias("source"), "*")

    prices, views = run_concurrently(
        spark,
        partial(load_source, "price", PRICE_LAYOUT),
        partial(load_source, "view", VIEW_LAYOUT),
    )
    return prices.union(views)


def prepare_stock_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the price files to gap-filled daily series for the study's market and return the written rows."""
    output_dir = new_work_folder(spark, "stock-series")
    prepare_price_files(
        spark, unpack_lines(spark, data_dir, "price_lines"), output_dir, overwrite=True
    )
    return read_series_csv(spark, output_dir, "double").toDF("stock", "rn", "price")


def prepare_article_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the view files to daily series, zero-filling missing days, and return the written rows."""
    output_dir = new_work_folder(spark, "article-series")
    prepare_view_files(
        spark, unpack_lines(spark, data_dir, "view_lines"), output_dir, overwrite=True
    )
    return read_series_csv(spark, output_dir, "bigint").toDF("article", "rn", "views")


def export_series_files(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Export both series tables as sorted CSV and read them back. Rows without a key or step are dropped."""
    output_dir = new_work_folder(spark, "export")

    def export_series(kind: str) -> DataFrame:
        series = load_numbered_series(spark, data_dir, kind).filter(
            "key <> '' AND step IS NOT NULL"
        )
        write_series_csv(
            series, f"{output_dir}/{kind}", overwrite=True, single_file=single_file
        )
        exported = read_series_checked(
            spark, f"{output_dir}/{kind}", dict(series.dtypes)["value"]
        )
        return exported.selectExpr(
            f"'{kind}' AS kind", "key AS series", "step AS rn", "double(value) AS value"
        )

    stocks, articles = run_concurrently(
        spark, partial(export_series, "stock"), partial(export_series, "article")
    )
    return stocks.union(articles)
