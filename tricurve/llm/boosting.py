"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one SQL expression.

Trees grow level by level from histograms of the logistic loss's gradients and Hessians (Chen and Guestrin,
"XGBoost", 2016). Spark aggregates the histograms; their size is nodes x features x bins, regardless of the row count.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tricurve.runtime import checkpoint

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-3
_ROWS_PER_TASK = 100_000


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node ``n`` routes a row to ``2n`` if ``feature <= cut``, else to ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def leaf_sql(self) -> str:
        """Return a SQL expression for the id of a row's leaf node."""
        return self._sql(1, str)

    def value_sql(self) -> str:
        """Return a SQL expression for the tree's contribution to a row's log-odds."""
        return self._sql(1, lambda leaf: f"{self.values[leaf]!r}D")

    def _sql(self, node: int, render_leaf: Callable[[int], str]) -> str:
        if node not in self.splits:
            return render_leaf(node)
        feature, cut = self.splits[node]
        return f"IF({feature} <= {cut!r}D, {self._sql(2 * node, render_leaf)}, {self._sql(2 * node + 1, render_leaf)})"


@dataclass
class BoostedTrees:
    """A tree ensemble: the prior log-odds and the trees whose outputs are added to it."""

    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the predicted probability of the positive class. Requires the feature columns."""
        margin = " + ".join(
            [f"{self.base!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({margin})))")


def _bin_features(
    df: DataFrame, features: Sequence[str], cuts: Sequence[list[float]]
) -> DataFrame:
    """Round each feature up to its next cut point, and count ``rows`` and ``positives`` per combination of bins."""
    binned_columns = []
    for feature, feature_cuts in zip(features, cuts):
        when_clauses = " ".join(
            f"WHEN {feature} <= {cut!r}D THEN {cut!r}D"
            for cut in sorted(set(feature_cuts))
        )
        binned_columns.append(
            F.expr(f"CASE {when_clauses} ELSE double('inf') END").alias(feature)
        )
    return df.groupBy(*binned_columns).agg(
        F.count("*").alias("rows"), F.count_if("label").alias("positives")
    )


def _compute_histograms(
    binned_df: DataFrame, features: Sequence[str], model: BoostedTrees, tree: Tree
) -> list[Row]:
    """Return sorted ``(node, feature, cut, gradient, curvature)`` rows for the current leaves of ``tree``."""
    gradients_df = binned_df.withColumns(
        {"chance": model.probability(), "node": F.expr(tree.leaf_sql())}
    ).selectExpr(
        "node",
        f"posexplode(array({', '.join(features)})) AS (feature, cut)",
        "rows * chance - positives AS gradient",
        "rows * chance * (1 - chance) AS curvature",
    )
    # Round away floating-point noise from the summation order, so tied gains stay tied across runs.
    sums = (F.round(F.sum(name), 7).alias(name) for name in ("gradient", "curvature"))
    return sorted(gradients_df.groupBy("node", "feature", "cut").agg(*sums).collect())


def _split_leaves(
    tree: Tree, histograms: list[Row], features: Sequence[str], rate: float
) -> bool:
    """Apply each leaf's best split if it exceeds the minimum gain. Return whether any leaf was split."""
    best_gains: dict[int, float] = {}
    for (node, feature), group in groupby(
        histograms, lambda row: (row.node, row.feature)
    ):
        bins = list(group)
        gradient = sum(row.gradient for row in bins)
        hessian = sum(row.curvature for row in bins)
        left_gradient = left_hessian = 0.0
        for row in bins[:-1]:
            left_gradient = left_gradient + row.gradient
            left_hessian = left_hessian + row.curvature
            children = (left_gradient, left_hessian), (
                gradient - left_gradient,
                hessian - left_hessian,
            )
            gain = sum(
                g * g / (h + _L2_PENALTY) for g, h in children
            ) - gradient**2 / (hessian + _L2_PENALTY)
            if gain > best_gains.get(node, _MIN_SPLIT_GAIN):
                best_gains[node], tree.splits[node] = gain, (features[feature], row.cut)
                tree.values[2 * node], tree.values[2 * node + 1] = (
                    -rate * g / (h + _L2_PENALTY) for g, h in children
                )
    return bool(best_gains)


def fit_trees(
    df: DataFrame,
    features: Sequence[str],
    trees: int = 10,
    max_depth: int = 3,
    rate: float = 0.5,
    num_bins: int = 16,
) -> BoostedTrees:
    """Train a classifier for the boolean ``label`` column on non-null double ``features``.

    Ties in gain go to the earlier feature and the lower cut point. Boosting stops early when no split helps, so
    single-class input gives a constant prediction, and empty input gives the constant 0.5.
    """
    df = checkpoint(df.select("label", *features))
    quantiles = F.lit([i / num_bins for i in range(num_bins)])
    num_rows, num_positives, *cuts = df.select(
        F.count("*"),
        F.count_if("label"),
        *(F.percentile_approx(feature, quantiles) for feature in features),
    ).first()
    model = BoostedTrees(math.log((num_positives + 1) / (num_rows - num_positives + 1)))
    if num_positives in (0, num_rows):
        return model

    binned_df = checkpoint(_bin_features(df, features, cuts)).coalesce(
        math.ceil(num_rows / _ROWS_PER_TASK)
    )
    for _ in range(trees):
        tree = Tree()
        for _ in range(max_depth):
            if not _split_leaves(
                tree,
                _compute_histograms(binned_df, features, model, tree),
                features,
                rate,
            ):
                break
        if not tree.splits:
            break
        model.trees.append(tree)
    return model
