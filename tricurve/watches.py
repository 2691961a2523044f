"""Triples that analysts watch: rows with a ``stock``, a ``y1_article``, a ``y2_article`` and a ``combiner``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricurve.functions.vectors import COMBINERS, vec_cosine
from tricurve.operators.lookup import VectorLookup, attach_vectors
from tricurve.operators.ranking import filter_above_threshold
from tricurve.runtime import cores, run_concurrently
from tricurve.search.singles import score_triples

_HAS_ALL_VECTORS = "stock_vec IS NOT NULL AND y1_article_vec IS NOT NULL AND y2_article_vec IS NOT NULL"


def distinct_pairs(watches: DataFrame, per: str) -> DataFrame:
    """Return the distinct article pairs ``per`` "stock" or "combiner", with ``y1_article < y2_article``."""
    ordered_cols = [
        "least(y1_article, y2_article) AS y1_article",
        "greatest(y1_article, y2_article) AS y2_article",
    ]
    pairs = (
        watches.filter(f"{per} IS NOT NULL AND y1_article <> y2_article")
        .selectExpr(per, *ordered_cols)
        .distinct()
    )
    # Repartition explicitly: size-based partitioning does not account for the vectors joined to these small rows later.
    return pairs.repartition(cores(watches.sparkSession))


def _select_by_combiner(values: Mapping[str, Column | float]) -> Column:
    """Return the value mapped to each row's combiner, or null if there is none."""
    return F.coalesce(
        *[F.when(F.col("combiner") == name, value) for name, value in values.items()]
    )


def _with_combined_vector(df: DataFrame) -> DataFrame:
    a = F.col("y1_article_vec")
    b = F.col("y2_article_vec")
    return df.withColumn(
        "combined",
        _select_by_combiner(
            {name: combine(a, b) for name, combine in COMBINERS.items()}
        ),
    )


class WatchedSeries:
    """Lookups of complete stock and article vectors, computed once and used to resolve watches."""

    def __init__(self, stocks: DataFrame, articles: DataFrame):
        self.stocks, self.articles = run_concurrently(
            stocks.sparkSession,
            lambda: VectorLookup(stocks),
            lambda: VectorLookup(articles),
        )

    def _attached(self, watches: DataFrame) -> DataFrame:
        return attach_vectors(
            watches,
            stock=self.stocks,
            y1_article=self.articles,
            y2_article=self.articles,
        )

    def _with_curves(self, watches: DataFrame) -> DataFrame:
        """Add the ``combined`` article vector, then ``stock_vec``. This order avoids shuffling two vectors per row."""
        joined = attach_vectors(
            watches, y1_article=self.articles, y2_article=self.articles
        )
        return self.stocks.attach_to(
            _with_combined_vector(joined).select(*watches.columns, "combined"),
            "stock",
            watches,
        )

    def with_vectors(self, watches: DataFrame) -> DataFrame:
        """Return watches with three complete series and two distinct articles, adding a ``_vec`` column per series."""
        return self._attached(watches.filter("y1_article <> y2_article")).filter(
            _HAS_ALL_VECTORS
        )

    def curves(self, watches: DataFrame) -> DataFrame:
        """Return ``(watch_id, combiner, target_vec, combined)`` for ``with_vectors`` rows with a known combiner."""
        valid_watches = self.with_vectors(
            watches.filter(F.col("combiner").isin(*COMBINERS))
        )
        return _with_combined_vector(valid_watches).selectExpr(
            "watch_id", "combiner", "stock_vec AS target_vec", "combined"
        )

    def scores(self, watches: DataFrame) -> DataFrame:
        """Return every watch with its ``score`` and ``status``. The status is "scored" or, if the score is null, the
        first failed check: "bad_combiner", "no_series", "same_article" or "zero_vector".
        """
        cosine = F.when(
            F.expr("y1_article <> y2_article"),
            vec_cosine(F.col("stock_vec"), F.col("combined")),
        )
        # Exploding a single-element array blocks predicate pushdown, so downstream filters do not recompute the cosine.
        scored = self._with_curves(watches).withColumn(
            "score", F.explode(F.array(cosine))
        )
        status = (
            F.when(~F.col("combiner").isin(*COMBINERS).eqNullSafe(True), "bad_combiner")
            .when(F.expr("stock_vec IS NULL OR combined IS NULL"), "no_series")
            .when(F.expr("y1_article = y2_article"), "same_article")
            .when(F.isnull("score"), "zero_vector")
            .otherwise("scored")
        )
        return scored.select(*watches.columns, status.alias("status"), "score")

    def matches(self, watches: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
        """Return the watches whose ``score`` exceeds the threshold for their combiner."""
        return filter_above_threshold(
            self.scores(watches), _select_by_combiner(thresholds)
        )

    def screen(self, watches: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
        """Return every stock, as ``target``, that matches a watched article pair under the watch's combiner."""
        pairs = distinct_pairs(
            watches.filter(F.col("combiner").isin(*thresholds)), per="combiner"
        )
        joined = attach_vectors(
            pairs, y1_article=self.articles, y2_article=self.articles
        ).dropna()
        combined_vectors = _with_combined_vector(joined).selectExpr(
            *pairs.columns, "combined AS vec"
        )
        scored = score_triples(
            self.stocks.vectors, combined_vectors, min(thresholds.values())
        )
        return filter_above_threshold(scored, _select_by_combiner(thresholds))
