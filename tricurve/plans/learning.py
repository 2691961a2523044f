"""Jobs that fit models to the series. Prediction jobs return the held-out actual value with each prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricurve.models import mixtures, shapes
from tricurve.models.baskets import greedy_baskets
from tricurve.models.forecast import forecast_counts
from tricurve.models.gap_fill import fill_from_peers
from tricurve.models.persistence import predict_persistence
from tricurve.models.regression import regress_on_candidates
from tricurve.plans.inputs import (
    load_article_vectors,
    load_search_vectors,
    load_stock_vectors,
    load_watch_list,
    load_watched_series,
)
from tricurve.sources.tables import read_table
from tricurve.study import CALENDAR, THRESHOLD, TRAINING_DAYS
from tricurve.watches import distinct_pairs


def greedy_article_basket(
    spark: SparkSession, data_dir: str, max_size: int = 5
) -> DataFrame:
    """Greedily select a basket of articles whose mean resembles each stock, returning the score after each round."""
    return greedy_baskets(*load_search_vectors(spark, data_dir), max_size).toDF(
        "stock", "round_no", "article", "cos_sim"
    )


def fit_pair_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the two article weights that best match the stock for each distinct watched triple."""
    triples = distinct_pairs(
        read_table(spark, data_dir, "watched_triples"), per="stock"
    )
    triple_vectors = load_watched_series(spark, data_dir).with_vectors(triples)
    fitted = mixtures.fit_pair_weights(
        triple_vectors, "stock_vec", "y1_article_vec", "y2_article_vec"
    )
    return fitted.withColumnRenamed("score", "cos_sim")


def nonnegative_article_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each stock's prices as a non-negative weighted sum of its watched articles and return the weights."""
    series = load_watched_series(spark, data_dir)
    watches = read_table(spark, data_dir, "watched_triples")
    stock_article_pairs = watches.selectExpr(
        "stock AS target", "explode(array(y1_article, y2_article)) AS key"
    )
    mixture = mixtures.fit_nonnegative_mixture(
        stock_article_pairs, series.stocks, series.articles
    )
    return mixture.toDF("stock", "article", "weight", "residual")


def cluster_article_shapes(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Cluster articles by the shape of their view series, regardless of traffic volume."""
    return shapes.cluster_shapes(load_article_vectors(spark, data_dir), k).toDF(
        "article", "cluster_name", "cos_to_centre"
    )


def principal_shapes(
    spark: SparkSession, data_dir: str, num_components: int = 5
) -> DataFrame:
    """Compute the top principal components of the article series' shapes."""
    components = shapes.compute_principal_components(
        load_article_vectors(spark, data_dir), CALENDAR.length, num_components
    )
    return components.withColumnRenamed("step", "rn")


def learned_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest imputation from other stocks' price movements against a linear interpolation baseline.

    Every tenth price is held out. The length of a stock's name sets the offset, so that the stocks are not all
    masked on the same days.
    """

    def build_holdout_predicate(step: str) -> str:
        return f"({step} BETWEEN 2 AND {CALENDAR.length - 1} AND ({step} + phase) % 10 = 0)"

    stocks = load_stock_vectors(spark, data_dir).selectExpr(
        "key", "vec AS actual", "char_length(key) AS phase"
    )
    masked = stocks.selectExpr(
        "*",
        f"transform(actual, (price, i) -> IF({build_holdout_predicate('i + 1')}, NULL, price)) AS vec",
    )
    imputed = fill_from_peers(masked, CALENDAR.length).selectExpr(
        "*", f"explode(sequence(1, {CALENDAR.length})) AS rn"
    )
    return imputed.filter(build_holdout_predicate("rn")).selectExpr(
        "key AS stock",
        "rn",
        "actual[rn - 1] AS actual",
        "(actual[rn - 2] + actual[rn]) / 2 AS linear",
        "vec[rn - 1] AS estimate",
    )


def forecast_article_views(
    spark: SparkSession, data_dir: str, horizon: int = 28
) -> DataFrame:
    """Backtest the view forecast on each article's last ``horizon`` days, training on the preceding days."""
    training_days = CALENDAR.length - horizon
    history = load_article_vectors(spark, data_dir).selectExpr(
        "key",
        f"slice(vec, 1, {training_days}) AS vec",
        f"slice(vec, {training_days + 1}, {horizon}) AS actual",
    )
    forecasts = forecast_counts(history, horizon).selectExpr(
        "key", "actual", "posexplode(forecast) AS (i, forecast)"
    )
    return forecasts.selectExpr(
        "key AS article",
        f"{training_days + 1} + i AS rn",
        "int(actual[i]) AS actual",
        "forecast",
    )


def predict_price_from_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stock's last 200 prices from article views, with its mean training price as a baseline."""
    fitted = regress_on_candidates(*load_search_vectors(spark, data_dir), TRAINING_DAYS)
    baseline_expr = f"aggregate(slice(vec, 1, {TRAINING_DAYS}), 0D, (total, v) -> total + v) / {TRAINING_DAYS} AS baseline"
    predictions = fitted.selectExpr("*", baseline_expr).selectExpr(
        "*", "posexplode(estimates) AS (i, estimate)"
    )
    return predictions.selectExpr(
        "key AS stock",
        f"{TRAINING_DAYS + 1} + i AS rn",
        f"vec[{TRAINING_DAYS} + i] AS actual",
        "baseline",
        "estimate",
    )


def predict_match_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a watched triple matches on the last 200 days, given its first 800.

    Uses the ``avg`` combiner. Even watch IDs form the training set and odd IDs form the test set.
    """
    curves = load_watched_series(spark, data_dir).curves(
        load_watch_list(spark, data_dir).withColumn("combiner", F.lit("avg"))
    )
    predictions = predict_persistence(
        curves, TRAINING_DAYS, THRESHOLD, is_training=F.col("watch_id") % 2 == 0
    )
    return predictions.select("watch_id", "holds", "probability")
