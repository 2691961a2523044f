"""Predict whether two curves will remain similar."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricurve.functions.matrices import from_matrix, row_cosines
from tricurve.operators.blocks import map_blocks
from tricurve.runtime import checkpoint

_NUM_PERIODS = 4


def _extract_features(target: np.ndarray, combined: np.ndarray) -> np.ndarray:
    """Return log cosine distance features: overall, latest period, and the min, median and max across periods."""

    def log_distance(steps: np.ndarray | slice) -> np.ndarray:
        return np.log(
            1 + 1e-5 - np.nan_to_num(row_cosines(target[:, steps], combined[:, steps]))
        )

    by_period = np.column_stack(
        [
            log_distance(steps)
            for steps in np.array_split(np.arange(target.shape[1]), _NUM_PERIODS)
        ]
    )
    return np.column_stack(
        [
            log_distance(slice(None)),
            by_period[:, -1],
            *np.quantile(by_period, [0, 0.5, 1], axis=1),
        ]
    )


def predict_persistence(
    curves: DataFrame, steps: int, threshold: float, is_training: Column
) -> DataFrame:
    """Train on the ``is_training`` rows and predict, for the rest, the ``probability`` that the match ``holds``.

    Each row has a ``target_vec`` and a ``combined`` curve. A match holds if their cosine after the first ``steps``
    steps exceeds ``threshold``. The logistic regression uses features from those first steps only. If the training
    set is empty or has a single class, every row is assigned its Laplace-smoothed positive rate.
    """

    def build_examples(target: np.ndarray, combined: np.ndarray) -> dict:
        labels = row_cosines(target[:, steps:], combined[:, steps:]) > threshold
        return {
            "holds": labels,
            "features": from_matrix(
                _extract_features(target[:, :steps], combined[:, :steps])
            ),
        }

    labelled = map_blocks(
        curves,
        ["target_vec", "combined"],
        build_examples,
        "holds boolean, features array<double>",
    )
    examples = checkpoint(labelled).withColumn("features", array_to_vector("features"))
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)
    num_train, num_positive = train_df.selectExpr("count(*)", "count_if(holds)").first()
    if 0 < num_positive < num_train:
        estimator = LogisticRegression(
            regParam=0.01, tol=1e-4, predictionCol="", rawPredictionCol=""
        )
        predictions = estimator.fit(
            train_df.selectExpr("features", "double(holds) AS label")
        ).transform(test_df)
        return predictions.withColumn(
            "probability", vector_to_array("probability")[1]
        ).drop("features")
    return test_df.withColumn(
        "probability", F.lit((num_positive + 1) / (num_train + 2))
    ).drop("features")
