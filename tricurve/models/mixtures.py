"""Fit each target as a weighted sum of candidates using non-negative least squares (NNLS)."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricurve.functions.matrices import nan_to_null, row_cosines, row_norms, to_matrix
from tricurve.functions.vectors import vec_cosine, vec_is_zero
from tricurve.operators.blocks import map_blocks
from tricurve.operators.lookup import (
    VectorLookup,
    attach_vectors,
    find_hot_keys,
    salted_join,
)
from tricurve.operators.ranking import top_per_group
from tricurve.operators.vectors import filter_nonzero_vectors
from tricurve.runtime import checkpoint

# A candidate can still improve a fit if its cosine with the residual exceeds this threshold.
_REGULARISATION = 1e-9

# Relative rounding-error tolerances for the residual norm and for the squared sine between two candidates.
_EXACT_FIT_TOLERANCE = 1e-12
_COLLINEARITY_TOLERANCE = 1e-20


def fit_pair_weights(
    triples: DataFrame, target_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Replace three vector columns with the optimal candidate weights ``w1, w2 >= 0`` and the fit's ``score``.

    If the unconstrained optimum has a negative weight, the best fit uses a single candidate. Rows with a zero
    vector are dropped.
    """

    def fit(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> dict:
        aa, bb, ab, xa, xb = (
            np.vecdot(p, q) for p, q in ((a, a), (b, b), (a, b), (x, a), (x, b))
        )
        # Orthogonalise x and b against a for stability when a and b are nearly collinear. Collinear pairs give NaN.
        x_orth = x - (xa / aa)[:, None] * a
        b_orth = b - (ab / aa)[:, None] * a
        orth_sq_norm = np.vecdot(b_orth, b_orth)
        ols_w2 = np.vecdot(x_orth, b_orth) / np.where(
            orth_sq_norm > _COLLINEARITY_TOLERANCE * bb, orth_sq_norm, np.nan
        )
        ols_w1 = (xa - ols_w2 * ab) / aa

        use_both = (ols_w1 >= 0) & (ols_w2 >= 0)
        first_is_closer = xa / np.sqrt(aa) >= xb / np.sqrt(bb)
        w1 = np.select([use_both, first_is_closer], [ols_w1, np.maximum(xa, 0) / aa])
        w2 = np.select([use_both, ~first_is_closer], [ols_w2, np.maximum(xb, 0) / bb])
        return {
            "w1": w1,
            "w2": w2,
            "score": nan_to_null(row_cosines(x, w1[:, None] * a + w2[:, None] * b)),
        }

    for name in (target_col, first_col, second_col):
        triples = triples.filter(~vec_is_zero(F.col(name)))
    return map_blocks(
        triples,
        [target_col, first_col, second_col],
        fit,
        "w1 double, w2 double, score double",
    )


def nonnegative_least_squares(candidates: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find weights ``w >= 0`` that minimise ``|target - w @ candidates|`` with the Lawson-Hanson active set method."""
    norms = row_norms(candidates)
    basis, columns = np.linalg.qr((candidates / norms[:, None]).T)
    rhs = target @ basis
    weights = np.zeros(len(candidates))
    is_rejected = np.zeros(len(candidates), bool)
    while True:
        residual = rhs - columns @ weights
        residual_norm = np.linalg.norm(residual)
        dual = np.where((weights > 0) | is_rejected, 0, residual @ columns)
        if (
            dual.max() <= _REGULARISATION * residual_norm
            or residual_norm <= _EXACT_FIT_TOLERANCE * np.linalg.norm(target)
        ):
            return weights / norms
        new_weights = _add_to_active_set(columns, rhs, weights, dual.argmax())
        # Accept only strict improvements so that rounding errors cannot cause cycling.
        if np.linalg.norm(rhs - columns @ new_weights) < residual_norm:
            weights = new_weights
            is_rejected = np.zeros_like(is_rejected)
        else:
            is_rejected[dual.argmax()] = True


def _add_to_active_set(
    columns: np.ndarray, rhs: np.ndarray, weights: np.ndarray, entering_index: int
) -> np.ndarray:
    """Add a column and refit, stepping towards the new optimum and dropping columns whose weight reaches zero."""
    active = weights > 0
    active[entering_index] = True
    while True:
        optimum = np.zeros_like(weights)
        optimum[active] = np.linalg.lstsq(columns[:, active], rhs)[0]
        negative = np.flatnonzero(optimum < 0)
        if len(negative) == 0:
            return optimum
        step_sizes = weights[negative] / (weights[negative] - optimum[negative])
        weights = np.maximum(weights + step_sizes.min() * (optimum - weights), 0)
        active[negative[step_sizes.argmin()]] = False


def _fit_working_sets(
    working_sets: DataFrame, targets: VectorLookup, candidates: VectorLookup
) -> DataFrame:
    """Fit each target to its working set, returning the ``keys`` used, ``weights`` and residual (``remainder``)."""
    dtypes = dict(working_sets.dtypes)

    def fit(rows: pa.Table) -> pa.Table:
        # The target's row has a null key, so it sorts last.
        rows = rows.sort_by("key")
        vectors, rows = to_matrix(rows["vec"]), rows[:-1]
        target, matrix = vectors[-1], vectors[:-1]
        weights = nonnegative_least_squares(matrix, target)
        residual_vec = target - weights @ matrix
        active_keys = rows["key"].combine_chunks().filter(weights > 0)
        return pa.table(
            {
                "target": rows["target"][:1],
                "keys": pa.ListArray.from_arrays([0, len(active_keys)], active_keys),
                "weights": [weights[weights > 0]],
                "remainder": [residual_vec],
                "residual": [np.linalg.norm(residual_vec)],
                "tried": [len(rows)],
            }
        )

    schema = (
        f"target {dtypes['target']}, keys array<{dtypes['key']}>, weights array<double>, "
        "remainder array<double>, residual double, tried bigint"
    )
    # Checkpoint so that both lookups below see identical working sets.
    working_sets = checkpoint(working_sets)
    candidate_df = attach_vectors(working_sets, key=candidates).withColumnRenamed(
        "key_vec", "vec"
    )
    target_df = attach_vectors(
        working_sets.select("target").distinct(), target=targets
    ).withColumnRenamed("target_vec", "vec")
    combined_df = candidate_df.unionByName(
        target_df, allowMissingColumns=True
    ).repartition(targets.parts, "target")
    return checkpoint(combined_df.groupBy("target").applyInArrow(fit, schema))


def _update_working_sets(
    fits: DataFrame, links: DataFrame, candidates: VectorLookup, size: int
) -> DataFrame:
    """Return each fit's active candidates plus the ``size`` candidates most similar to its residual."""
    residuals = VectorLookup(fits.selectExpr("target AS key", "remainder AS vec"))
    pairs = attach_vectors(
        links.join(fits, "target", "left_semi"), target=residuals, key=candidates
    )
    scores = pairs.select(
        "target", "key", vec_cosine(F.col("target_vec"), F.col("key_vec")).alias("pull")
    )
    top_k = top_per_group(scores, ["target"], [F.desc("pull"), "key"], size)
    # If any candidate improves the fit, keep the whole top k, as these are the most likely to help after the refit.
    selected = top_k.withColumn(
        "top", F.expr("max(pull) OVER (PARTITION BY target)")
    ).filter(F.col("top") > _REGULARISATION)
    return (
        selected.select("target", "key")
        .union(fits.selectExpr("target", "explode(keys)"))
        .distinct()
    )


def fit_nonnegative_mixture(
    links: DataFrame,
    targets: VectorLookup,
    candidates: VectorLookup,
    working_set: int = 500,
) -> DataFrame:
    """Fit each target using its candidates in ``links``, a DataFrame of ``(target, key)`` pairs.

    Returns ``(target, key, weight, residual)`` for each distinct link between a known target and a known,
    non-zero candidate. A target may have any number of candidates, as no task needs to hold them all. Each iteration
    fits a working set, scores the other candidates against the residual in parallel, and replaces zero-weight
    candidates with the top-scoring ones. At convergence, the fit is optimal over all candidates.
    """
    # Only key existence is checked here, so use empty vectors to avoid shuffling vector data.
    target_keys, nonzero_keys = (
        VectorLookup(df.selectExpr("key", "slice(vec, 1, 0) AS vec"))
        for df in (targets.vectors, filter_nonzero_vectors(candidates.vectors))
    )
    joined = attach_vectors(
        links.select("target", "key").distinct(), target=target_keys, key=nonzero_keys
    )
    links = checkpoint(joined.dropna().select("target", "key"))

    initial_sets = top_per_group(links, ["target"], ["key"], working_set).drop("place")
    fits = [_fit_working_sets(initial_sets, targets, candidates)]
    unconverged = fits[0].filter(F.col("tried") == working_set)
    while not unconverged.isEmpty():
        next_sets = _update_working_sets(unconverged, links, candidates, working_set)
        fits.append(_fit_working_sets(next_sets, targets, candidates))
        previous = fits[-2].selectExpr("target", "residual AS earlier_residual")
        unconverged = (
            fits[-1]
            .join(previous, "target")
            .filter(f"residual < earlier_residual * (1 - {_EXACT_FIT_TOLERANCE})")
        )

    best = top_per_group(
        reduce(DataFrame.union, fits).drop("remainder"), ["target"], ["residual"], 1
    )
    weights = best.selectExpr(
        "target", "inline(arrays_zip(keys, weights)) AS (key, weight)"
    )
    weighted = links.join(weights, ["target", "key"], "left").fillna(0.0, "weight")
    return salted_join(
        weighted,
        best.select("target", "residual"),
        "target",
        find_hot_keys(links, "target"),
        ["key"],
    )
