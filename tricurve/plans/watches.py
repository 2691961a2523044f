"""Jobs that analyse the triples on the analysts' watch list."""

from pyspark.sql import DataFrame, SparkSession

from tricurve.functions.sql import register_sql_functions
from tricurve.operators import curves
from tricurve.plans.inputs import load_watch_list, load_watched_series
from tricurve.sources.tables import read_table
from tricurve.study import TUNED_THRESHOLDS, as_matches
from tricurve.watches import distinct_pairs

COMBINER_COSINES = """
WITH combined AS (
    SELECT stock, y1_article, y2_article, stock_vec,
           vec_norm(stock_vec) AS stock_norm,
           vec_avg(y1_article_vec, y2_article_vec) AS mean,
           vec_min(y1_article_vec, y2_article_vec) AS lowest,
           vec_max(y1_article_vec, y2_article_vec) AS highest
    FROM {triples}
)
SELECT stock, y1_article, y2_article, stock_norm,
       vec_cosine_normed(stock_vec, mean, stock_norm, vec_norm(mean)) AS cos_avg,
       vec_cosine_normed(stock_vec, lowest, stock_norm, vec_norm(lowest)) AS cos_min,
       vec_cosine_normed(stock_vec, highest, stock_norm, vec_norm(highest)) AS cos_max
FROM combined
"""


def _load_watch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_watched_series(spark, data_dir).curves(load_watch_list(spark, data_dir))


def attach_pair_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price vector and combined article vector of each valid watch, for plotting."""
    return _load_watch_curves(spark, data_dir).withColumnRenamed("target_vec", "prices")


def score_watched_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watch's cosine similarity, with a status that explains any missing score."""
    scores_df = load_watched_series(spark, data_dir).scores(
        load_watch_list(spark, data_dir)
    )
    return scores_df.selectExpr("watch_id", "status", "score AS cos_sim")


def sql_vector_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct watched triple with all three combiners, using the SQL vector functions."""
    register_sql_functions(spark)
    triples_df = distinct_pairs(
        read_table(spark, data_dir, "watched_triples"), per="stock"
    )
    return spark.sql(
        COMBINER_COSINES,
        triples=load_watched_series(spark, data_dir).with_vectors(triples_df),
    )


def rolling_watch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each watch over a 100-day rolling window with a 10-day stride, to track similarity over time."""
    scores_df = curves.compute_rolling_scores(
        _load_watch_curves(spark, data_dir), window=100, stride=10
    )
    return scores_df.selectExpr("watch_id", "end_step AS end_rn", "score AS cos_sim")


def best_watch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each watch's highest-scoring lag within 14 days either way. A positive lag means views lead prices."""
    return curves.best_lag(_load_watch_curves(spark, data_dir), 14).selectExpr(
        "watch_id", "lag AS best_lag", "score AS cos_sim"
    )


def watch_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p-value of each watch's score, using circular shifts of its views as the null distribution."""
    p_values_df = curves.run_rotation_test(_load_watch_curves(spark, data_dir))
    return p_values_df.selectExpr(
        "watch_id", "score AS cos_sim", "n_as_good", "p_value"
    )


def screen_watched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all stocks that match each watched article pair, to check whether the pair is specific to its stock."""
    watches_df = read_table(spark, data_dir, "watched_triples")
    return as_matches(
        load_watched_series(spark, data_dir).screen(watches_df, TUNED_THRESHOLDS)
    )
