"""Test the iterative algorithms and machine learning models on inputs with known solutions."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import (
    assert_optimal,
    assert_rows_equal,
    random_walks,
    make_vector_df,
)
from tricurve.models import shapes
from tricurve.models.forecast import forecast_counts
from tricurve.models.gap_fill import fill_from_peers
from tricurve.models.mixtures import nonnegative_least_squares, fit_nonnegative_mixture
from tricurve.models.persistence import predict_persistence
from tricurve.models.pursuit import run_greedy_selection
from tricurve.models.regression import regress_on_candidates
from tricurve.operators.components import connected_components
from tricurve.operators.lookup import VectorLookup


def test_connected_components_handles_long_chains_and_hubs(
    spark, tight_limits, configure
):
    chain = np.random.default_rng(1).permutation(24).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 120)),
        (201, 200),
        (200, 201),
        (300, 300),
    ]
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    result = connected_components(
        spark.createDataFrame([*edges, (None, 5)], "a int, b int")
    )
    components = [chain, [150, *range(100, 120)], [200, 201]]
    assert_rows_equal(
        result,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    count=st.integers(1, 30),
    length=st.integers(1, 20),
    offset=st.sampled_from([0, 9]),
)
def test_nonnegative_least_squares_is_optimal(seed, count, length, offset):
    rng = np.random.default_rng(seed)
    candidates = rng.normal(offset, 1, (count, length)) * 10 ** rng.uniform(
        -3, 9, (count, 1)
    )
    candidates = np.vstack([candidates, candidates[:2]])
    target = rng.normal(offset, 1, length)
    assert_optimal(target, candidates, nonnegative_least_squares(candidates, target))


def test_mixture_is_optimal_when_candidates_exceed_working_set(spark):
    targets = random_walks(1, 2, 30, "t")
    candidates = random_walks(2, 25, 30, "c", wobble=0.1)
    pairs = [("t00", key) for key in candidates] + [
        ("t01", "c03"),
        ("t01", "c03"),
        ("t01", None),
        ("unknown", "c01"),
    ]
    lookups = (
        VectorLookup(make_vector_df(spark, vectors))
        for vectors in (targets, candidates)
    )
    mixture_rows = fit_nonnegative_mixture(
        spark.createDataFrame(pairs, "target string, key string"),
        *lookups,
        working_set=4,
    ).collect()
    assert len(mixture_rows) == 26
    for target, vec in targets.items():
        rows = [row for row in mixture_rows if row.target == target]
        assert_optimal(
            vec,
            np.array([candidates[row.key] for row in rows]),
            np.array([row.weight for row in rows]),
        )


def make_three_clusters():
    rng = np.random.default_rng(3)
    centroids = dict(zip("abc", np.eye(3) + 0.1))
    return {
        f"{name}{i}": (centroid + rng.normal(0, 0.02, 3)) * 10**i
        for name, centroid in centroids.items()
        for i in range(6)
    }


@pytest.mark.parametrize("partitions", [1, 5])
def test_clusters_are_independent_of_scale_and_partitioning(spark, partitions):
    result = shapes.cluster_shapes(
        make_vector_df(spark, make_three_clusters() | {"zero": [0] * 3}).repartition(
            partitions
        ),
        3,
    )
    assert_rows_equal(
        result.drop("score"), [(key, f"{key[0]}0") for key in make_three_clusters()]
    )


def test_empty_cluster_is_reinitialized(spark, monkeypatch):
    monkeypatch.setattr(
        shapes, "_seeds", lambda *_: np.array([[1.0, 0, 0], [0, 1, 0], [0, 0, -1]])
    )
    result = shapes.cluster_shapes(make_vector_df(spark, make_three_clusters()), 3)
    assert_rows_equal(
        result.drop("score"), [(key, f"{key[0]}0") for key in make_three_clusters()]
    )


def test_duplicate_and_scaled_vectors_share_cluster(spark):
    result = shapes.cluster_shapes(
        make_vector_df(spark, {"a": [1, 2], "b": [3, 6], "c": [1, 2], "d": [2, 1]}), 8
    )
    assert_rows_equal(
        result, [("a", "a", 1), ("b", "a", 1), ("c", "a", 1), ("d", "d", 1)]
    )


def test_regression_recovers_true_predictors_without_lookahead(spark):
    def fit_predict(targets, candidates):
        fitted_df = regress_on_candidates(
            make_vector_df(spark, targets), make_vector_df(spark, candidates), steps=50
        )
        return {row.key: np.array(row.estimates) for row in fitted_df.collect()}

    noise = np.random.default_rng(4).uniform(1, 2, (10, 60))
    candidates = {f"c{index}": row for index, row in enumerate(noise)} | {
        "flat": np.ones(60),
        "copy": noise[3],
    }
    targets = {"mix": 7 + 2 * noise[3] - noise[5], "flat": np.full(60, 0.1)}
    baseline = fit_predict(targets, candidates)
    assert all(baseline[key] == pytest.approx(vec[50:]) for key, vec in targets.items())

    perturbed = fit_predict(
        {key: np.where(np.arange(60) < 50, vec, 0) for key, vec in targets.items()},
        {
            key: np.where(np.arange(60) < 55, vec, 1e9)
            for key, vec in candidates.items()
        },
    )
    assert (perturbed["mix"][:5] == baseline["mix"][:5]).all()


def test_gaps_are_imputed_from_peer_returns(spark):
    market = np.array([100, 100, 101, 100, 100, 100, 103, 100, 100.0])
    rows = [(f"peer{scale}", (scale * market).tolist()) for scale in (1, 2, 3)]
    rows += [
        (
            "gap",
            [
                None if step in (0, 6) else value
                for step, value in enumerate(market.tolist())
            ],
        )
    ]
    filled = dict(
        fill_from_peers(
            spark.createDataFrame(rows, "key string, vec array<double>"), 9
        ).collect()
    )
    assert filled["gap"][0] is None and filled["gap"][1:] == pytest.approx(market[1:])
    assert filled["peer2"] == rows[1][1]


def test_forecast_captures_weekly_seasonality(spark):
    weekly = np.resize([100, 110, 120, 110, 100, 40, 30], 110)
    forecasts = dict(
        forecast_counts(
            make_vector_df(spark, {"weekly": weekly[:100], "silent": [0] * 100}), 10
        ).collect()
    )
    assert forecasts == {"weekly": pytest.approx(weekly[100:]), "silent": [0] * 10}


def test_forecast_training_includes_earliest_history(spark):
    views = random_walks(1, 1, 972)["s00"]
    noisy_views = np.append(np.random.default_rng(2).uniform(0, 100, 100), views[100:])
    baseline, perturbed = (
        forecast_counts(make_vector_df(spark, {"a": series}), 28).first().forecast
        for series in (views, noisy_views)
    )
    assert baseline != pytest.approx(perturbed, rel=1e-3)


def test_persistence_falls_back_to_base_rate_for_single_class_training_data(spark):
    rows = [(index, [1.0] * 10, [2.0] * 10) for index in range(4)]
    curves = spark.createDataFrame(
        rows, "id int, target_vec array<double>, combined array<double>"
    )
    assert_rows_equal(
        predict_persistence(curves, 8, 0.99, F.col("id") < 3), [(3, True, 0.8)]
    )


def test_greedy_selection_scores_targets_in_batches(spark):
    def score_candidates(targets, picked, candidates):
        assert len(targets) <= 256
        return -np.abs(targets - candidates.T)

    targets = spark.range(2000).selectExpr("id AS key", "array(double(id % 7)) AS vec")
    selected_df = run_greedy_selection(
        targets, targets.filter("key < 7"), score_candidates, 1, 0
    ).filter("size(picks) = 1")
    assert_rows_equal(
        selected_df.selectExpr("key", "picks[0]"),
        [(key, key % 7) for key in range(2000)],
    )
