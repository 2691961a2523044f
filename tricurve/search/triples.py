"""Searches that return every triple scoring strictly above a threshold."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricurve.functions.combiners import Combiner, validate_combiners
from tricurve.functions.matrices import safe_divide, nan_to_null
from tricurve.search.cell import TRIPLE_SCHEMA, Cell, Triples
from tricurve.search.grid import LEAD, SAME_PAIRS, build_triple_grid
from tricurve.search.scoring import rescore, create_scorer

_BATCH_ROWS = 50_000

# Upper bound on the floating-point difference between two ways of computing the same score.
_ROUNDING_TOLERANCE = 1e-9


def iter_cell_matches(
    cell: Cell, combiner: Combiner, threshold: float
) -> Iterator[Triples]:
    """Yield a cell's matches in batches, so that a low threshold cannot exhaust the task's memory."""
    scorer = create_scorer(cell, combiner)
    pending = []
    pending_rows = 0
    scorer.set_floors(threshold)
    for matches in scorer.blocks():
        pending.append(matches)
        pending_rows += len(matches.score)
        if pending_rows >= _BATCH_ROWS:
            yield Triples.concat(pending)
            pending, pending_rows = [], 0
    yield Triples.concat(pending)


def search_triples(
    targets: DataFrame,
    candidates: DataFrame,
    combiner: Combiner,
    threshold: float,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Return all ``(target, key1, key2, score)`` rows with a score above ``threshold``. A zero vector never matches.

    Both inputs must contain complete vectors of equal length with unique keys. With ``group_columns``, vectors are
    compared only within the same group.
    """
    validate_combiners(combiner)

    def kernel(cell: Cell) -> Iterator[dict]:
        return (
            matches.named(cell)
            for matches in iter_cell_matches(cell, combiner, threshold)
        )

    return build_triple_grid(targets, candidates, group_columns, SAME_PAIRS).apply(
        kernel, TRIPLE_SCHEMA
    )


def search_combiners(
    targets: DataFrame, candidates: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Search with several named combiners, each with its own threshold, in one shuffle."""
    validate_combiners(*thresholds)

    def kernel(cell: Cell) -> Iterator[dict]:
        for combiner, threshold in thresholds.items():
            for matches in iter_cell_matches(cell, combiner, threshold):
                yield {
                    "combiner": pa.repeat(combiner, len(matches.score))
                } | matches.named(cell)

    return build_triple_grid(targets, candidates, runs=SAME_PAIRS).apply(
        kernel, f"combiner string, {TRIPLE_SCHEMA}"
    )


def compare_combiners(
    targets: DataFrame, candidates: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Return triples accepted by any combiner, with each ``score_<combiner>`` and a count of ``accepting`` combiners.

    Only the first combiner that accepts a triple emits it, so no shuffle is needed to deduplicate matches.
    """
    score_columns = [f"score_{combiner}" for combiner in thresholds]
    threshold_values = np.array(list(thresholds.values()))

    def kernel(cell: Cell) -> Iterator[dict]:
        for combiner_idx, (combiner, threshold) in enumerate(thresholds.items()):
            for matches in iter_cell_matches(
                cell, combiner, threshold - _ROUNDING_TOLERANCE
            ):
                scores = np.array(
                    [
                        rescore(matches, cell.unit_targets, cell.candidates, name)
                        for name in thresholds
                    ]
                )
                accepted = scores > threshold_values[:, None]
                first_to_accept = accepted[combiner_idx] & ~accepted[:combiner_idx].any(
                    axis=0
                )
                columns = matches.take(first_to_accept).named(cell) | dict(
                    zip(score_columns, map(nan_to_null, scores[:, first_to_accept]))
                )
                yield columns | {"accepting": accepted[:, first_to_accept].sum(axis=0)}

    schema = ", ".join(
        [TRIPLE_SCHEMA, *(f"{name} double" for name in score_columns), "accepting int"]
    )
    return (
        build_triple_grid(targets, candidates, runs=SAME_PAIRS)
        .apply(kernel, schema)
        .drop("score")
    )


def search_with_gain(
    targets: DataFrame, candidates: DataFrame, threshold: float, gain: float
) -> DataFrame:
    """Return mean-combiner matches whose score exceeds ``best_single`` by more than ``gain``.

    ``best_single`` is the higher of the target's cosine similarities with the two individual candidates. A zero
    candidate is treated as having a similarity of 0.
    """

    def kernel(cell: Cell) -> Iterator[dict]:
        single_scores = np.nan_to_num(
            safe_divide(cell.dots, cell.norms[:, None]), copy=False
        )
        for matches in iter_cell_matches(cell, "avg", threshold):
            best_single = np.maximum(
                single_scores[matches.first, matches.target],
                single_scores[matches.second, matches.target],
            )
            exceeds_gain = matches.score - best_single > gain
            yield matches.take(exceeds_gain).named(cell) | {
                "best_single": best_single[exceeds_gain]
            }

    return build_triple_grid(targets, candidates, runs=SAME_PAIRS).apply(
        kernel, f"{TRIPLE_SCHEMA}, best_single double"
    )


def search_with_holdout(
    targets: DataFrame,
    candidates: DataFrame,
    combiner: Combiner,
    threshold: float,
    steps: int,
) -> DataFrame:
    """Search on the first ``steps`` time steps, and compute each match's ``holdout_score`` on the remaining ones."""

    def kernel(cell: Cell) -> Iterator[dict]:
        holdout_matrices = cell.matrices("holdout")
        for matches in iter_cell_matches(cell, combiner, threshold):
            yield matches.named(cell) | {
                "holdout_score": nan_to_null(
                    rescore(matches, *holdout_matrices, combiner)
                )
            }

    split_exprs = [
        "key",
        f"slice(vec, 1, {steps}) AS vec",
        f"slice(vec, {steps + 1}, size(vec)) AS holdout",
    ]
    grid = build_triple_grid(
        targets.selectExpr(*split_exprs),
        candidates.selectExpr(*split_exprs),
        runs=SAME_PAIRS,
    )
    return grid.apply(kernel, f"{TRIPLE_SCHEMA}, holdout_score double")


def skip_sparse_pairs(
    targets: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Flag candidates so that a search prunes pairs of two sparse vectors without losing any matches.

    A vector with s non-zero entries has a cosine of at most sqrt(s) * max|x| / |x| with a target x. A matching pair
    therefore needs a minimum number of non-zero entries, and one candidate must supply at least half. For a long-tailed
    view log, this prunes nearly all cells. The bound holds for any combiner that maps two zeros to zero.
    """
    effective_support_expr = "try_divide(aggregate(vec, 0D, (s, v) -> s + v * v), pow(greatest(array_max(vec), -array_min(vec)), 2))"
    min_effective_support = (
        targets.selectExpr(f"min({effective_support_expr})").first()[0] or 0.0
    )
    min_nonzero = int(max(threshold, 0.0) ** 2 * min_effective_support / 2)
    return candidates.withColumn(
        LEAD, F.expr(f"size(array_remove(vec, 0D)) >= {min_nonzero}")
    )
