"""Greedy forward selection of candidates for each target, adding one per pass over all candidates."""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricurve.functions.matrices import to_ranking_scores, to_matrix
from tricurve.functions.scalars import score_sort_order
from tricurve.operators.lookup import VectorLookup, attach_vectors
from tricurve.operators.ranking import top_per_group
from tricurve.runtime import checkpoint, run_concurrently
from tricurve.search.cell import Cell, slices
from tricurve.search.grid import build_single_grid

# Takes the targets, their selected vectors (targets x selections x steps) and the candidates. Returns the score of
# each target (row) if each candidate (column) were selected next, or NaN to exclude the candidate.
ScoreFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# Takes a state's accumulated vectors and the newly selected vector. Returns the updated accumulator.
KeepFunction = Callable[[Column, Column], Column]

# Number of targets scored per batch, which bounds the memory used by the score function.
_TARGET_BATCH_SIZE = 256


def run_greedy_selection(
    targets: DataFrame,
    candidates: DataFrame,
    rate: ScoreFunction,
    max_selections: int,
    min_gain: float,
    accumulate: KeepFunction = F.concat,
) -> DataFrame:
    """Greedily select candidates and return each target's initial state and its state after every selection.

    A state holds the target's ``key`` and ``vec``, the selected keys in ``picks``, their concatenated vectors in
    ``picked``, and the ``score``. A target stops after ``max_selections`` selections, or when the next one would
    improve its score by at most ``min_gain``. Every iteration checkpoints and shuffles the states, so pass a custom
    ``accumulate`` if the score function ``rate`` needs only an aggregate of the vectors, such as their sum.
    """
    empty_picks_expr = (
        f"CAST(array() AS ARRAY<{dict(candidates.dtypes)['key']}>) AS picks"
    )
    initial_state = targets.selectExpr(
        "key",
        "vec",
        empty_picks_expr,
        "slice(vec, 1, 0) AS picked",
        "double('-inf') AS score",
    )
    state, lookup = run_concurrently(
        targets.sparkSession,
        lambda: checkpoint(initial_state),
        lambda: VectorLookup(candidates),
    )
    states = [state]
    while len(states) <= max_selections and not states[-1].isEmpty():
        states.append(
            checkpoint(
                _select_next_candidate(states[-1], lookup, rate, min_gain, accumulate)
            )
        )
    return reduce(DataFrame.unionByName, states)


def _select_next_candidate(
    state: DataFrame,
    candidates: VectorLookup,
    rate: ScoreFunction,
    min_gain: float,
    accumulate: KeepFunction,
) -> DataFrame:
    def find_best_in_cell(cell: Cell) -> Iterator[dict]:
        n_targets, length = cell.targets.shape
        selected_vectors = to_matrix(cell.target_rows["picked"])
        selected_vectors = selected_vectors.reshape(
            n_targets, selected_vectors.shape[1] // length, length
        )
        selected_mask = np.zeros((n_targets, len(cell.candidates)), bool)
        selected_mask[_get_selected_indices(cell)] = True
        for block in slices(n_targets, _TARGET_BATCH_SIZE):
            scores = rate(cell.targets[block], selected_vectors[block], cell.candidates)
            scores[selected_mask[block]] = np.nan
            target_idx = np.flatnonzero(~np.isnan(scores).all(axis=1))
            candidate_idx = to_ranking_scores(scores[target_idx]).argmax(axis=1)
            keys = {
                "key": cell.target_keys.take(block.start + target_idx),
                "pick": cell.keys.take(candidate_idx),
            }
            yield keys | {"new_score": scores[target_idx, candidate_idx]}

    best_per_cell = build_single_grid(state, candidates.vectors).apply(
        find_best_in_cell, "key {target}, pick {key}, new_score double"
    )
    best_per_target = attach_vectors(
        top_per_group(
            best_per_cell, ["key"], [score_sort_order("new_score"), "pick"], 1
        ),
        pick=candidates,
    )
    # Spark underestimates the size of rows with array columns. The hint prevents it from broadcasting either side.
    improved = state.join(best_per_target.hint("merge"), "key").filter(
        F.expr("new_score - score") > min_gain
    )
    updated = improved.withColumn(
        "picked", accumulate(F.col("picked"), F.col("pick_vec"))
    )
    return updated.selectExpr(
        "key",
        "vec",
        "array_append(picks, pick) AS picks",
        "picked",
        "new_score AS score",
    )


def _get_selected_indices(cell: Cell) -> tuple[np.ndarray, np.ndarray]:
    """Return the target and candidate indices of the previous selections in this cell."""
    selected_keys = cell.target_rows["picks"].combine_chunks()
    target_idx = np.repeat(np.arange(len(selected_keys)), selected_keys.value_lengths())
    candidate_idx = (
        pc.index_in(selected_keys.flatten(), cell.keys).fill_null(-1).to_numpy()
    )
    return target_idx[candidate_idx >= 0], candidate_idx[candidate_idx >= 0]
