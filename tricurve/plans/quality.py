"""Data quality reports to review before preparing or searching the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricurve import feeds
from tricurve.operators import anomalies, profiling
from tricurve.operators.alignment import aggregate_daily_values, to_steps
from tricurve.operators.filling import find_gaps
from tricurve.operators.selection import count_duplicates
from tricurve.plans.inputs import load_article_vectors, load_numbered_series
from tricurve.sources.tables import read_table
from tricurve.study import CALENDAR, LONGEST_ORDINARY_GAP


def _read_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_prices").toDF(
        "key", "day", "value", "volume"
    )


def validate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series is searchable, with counts of its missing, duplicate and conflicting steps."""

    def build_report(kind: str) -> DataFrame:
        report = profiling.check_series(
            load_numbered_series(spark, data_dir, kind), CALENDAR.length
        )
        return report.select(F.lit(kind).alias("kind"), "*")

    return (
        build_report("stock")
        .union(build_report("article"))
        .withColumnRenamed("key", "series")
    )


def dedupe_view_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by faulty writes from the view log and report each row's occurrence count."""
    return count_duplicates(read_table(spark, data_dir, "article_views"))


def price_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a stock has conflicting prices, with the result of each resolution strategy."""
    conflicts = profiling.find_conflicting_days(_read_price_records(spark, data_dir))
    return conflicts.toDF(
        "stock",
        "trade_date",
        "n_rows",
        "min_price",
        "max_price",
        "sum_price",
        "avg_price",
    )


def price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-stock statistics that preparation relies on: duplicates, longest gap and decimal places."""
    profile = profiling.profile_levels(_read_price_records(spark, data_dir))
    return profile.withColumnsRenamed({"key": "stock", "observed_days": "priced_days"})


def long_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price gaps longer than ``LONGEST_ORDINARY_GAP`` and classify them by position in the calendar."""
    first_step = CALENDAR.first_step
    last_step = CALENDAR.last_step
    gaps = find_gaps(
        to_steps(_read_price_records(spark, data_dir), CALENDAR), first_step, last_step
    )
    is_leading = F.col("from_step") == first_step
    is_trailing = F.col("to_step") == last_step
    gap_kind = (
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    return gaps.select(
        F.col("key").alias("stock"),
        CALENDAR.day_of(F.col("from_step")).alias("gap_start"),
        CALENDAR.day_of(F.col("to_step")).alias("gap_end"),
        F.expr("to_step - from_step + 1 AS gap_days"),
        gap_kind.alias("gap_kind"),
    ).filter(F.col("gap_days") > LONGEST_ORDINARY_GAP)


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stocks with and without a price on each day of the padded study calendar."""
    return profiling.coverage(
        _read_price_records(spark, data_dir), CALENDAR
    ).selectExpr(
        "step AS rn",
        "day AS calendar_day",
        f"step NOT BETWEEN 1 AND {CALENDAR.length} AS is_padding",
        "observed AS stocks_priced",
        "unobserved AS stocks_missing",
    )


def gap_fill_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's forward fill, backward fill and linear interpolation errors against known prices."""
    daily_prices = feeds.daily_prices(read_table(spark, data_dir, "stock_prices"))
    return profiling.compute_fill_errors(daily_prices).withColumnRenamed("key", "stock")


def approx_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the view log by month: row count, approximate distinct articles, and approximate p50 and p99 views.

    Both estimates come from mergeable sketches, so each task shuffles one row per month.
    """
    view_log = read_table(spark, data_dir, "article_views").dropna(
        subset=["article", "view_hour", "views"]
    )
    monthly_stats = view_log.groupBy(
        F.expr("trunc(date(view_hour), 'month') AS month_start")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("article", 14)).alias("n_articles"),
        F.percentile_approx("views", [0.5, 0.99], accuracy=2000).alias("views"),
    )
    return monthly_stats.selectExpr(
        "month_start",
        "n_rows",
        "n_articles",
        "views[0] AS views_p50",
        "views[1] AS views_p99",
    )


def copied_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates among the complete article series. A search needs only one series per group."""
    return anomalies.copied_vectors(
        load_article_vectors(spark, data_dir)
    ).withColumnRenamed("key", "article")


def suspected_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely unadjusted stock splits: sustained price shifts up or down by a factor of at least 1.4."""
    level_shifts = anomalies.level_jumps(
        feeds.daily_prices(read_table(spark, data_dir, "stock_prices")),
        factor=1.4,
        days=3,
    )
    return level_shifts.toDF("stock", "trade_date", "price", "previous_price")


def view_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with at least 100 times an article's median views, such as spikes from bot traffic.

    ``energy_share`` is the day's share of the squared norm, which reflects its weight in cosine similarity.
    """
    daily_views = aggregate_daily_values(
        feeds.view_observations(read_table(spark, data_dir, "article_views")), "sum"
    )
    return anomalies.bursts(daily_views, factor=100).toDF(
        "article", "view_day", "views", "typical_views", "energy_share"
    )
