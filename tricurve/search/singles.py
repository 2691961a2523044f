"""Pairwise similarity searches that compare each target with individual candidates."""

from collections.abc import Iterator
from math import acos, ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricurve.functions.matrices import nan_to_null, to_ranking_scores, normalise_rows
from tricurve.functions.scalars import score_sort_order
from tricurve.operators.blocks import map_blocks
from tricurve.operators.ranking import top_per_group
from tricurve.operators.vectors import filter_nonzero_vectors
from tricurve.runtime import TILE_ROWS, checkpoint, get_setting
from tricurve.search.cell import Cell, slices
from tricurve.search.cover import (
    ANGLE_SLACK,
    angles,
    sample_centres,
    with_nearest_centre,
)
from tricurve.search.grid import Grid, union_and_checkpoint, build_single_grid

_SCHEMA = "target {target}, key {key}, score double"
_TARGETS_PER_PRODUCT = 256


def _cosines(cell: Cell) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the cell's cosine matrix (targets by candidates) in blocks, each with the index of its first target."""
    targets = cell.unit_targets
    candidates = normalise_rows(cell.candidates)
    return (
        (block.start, targets[block] @ candidates.T)
        for block in slices(len(targets), _TARGETS_PER_PRODUCT)
    )


def _to_result_columns(
    cell: Cell, target_idx: np.ndarray, candidate_idx: np.ndarray, scores: np.ndarray
) -> dict:
    return {
        "target": cell.target_keys.take(target_idx),
        "key": cell.keys.take(candidate_idx),
        "score": nan_to_null(scores),
    }


def _replicate_to_bands(
    vectors: DataFrame, threshold: float, shifts: tuple[int, ...]
) -> DataFrame:
    """Replicate each vector once per entry in ``shifts``, offsetting its ``band`` by that amount.

    Bands bucket the angle between a vector and the all-ones vector into intervals of width acos(threshold). By the
    triangle inequality, matching vectors fall in the same band or in adjacent bands.
    """
    band_width = acos(min(max(threshold, -1.0), 1.0)) + 1e-6
    sum_expr, sum_squares_expr = (
        f"aggregate(vec, 0D, (s, v) -> s + {term})"
        for term in ("v / peak", "pow(v / peak, 2)")
    )
    angle_expr = f"acos(greatest(-1, least(1, try_divide({sum_expr}, sqrt({sum_squares_expr} * size(vec))))))"
    return (
        filter_nonzero_vectors(vectors)
        .withColumn(
            "peak", F.expr("nullif(greatest(array_max(vec), -array_min(vec)), 0)")
        )
        .selectExpr("key", "vec", f"floor({angle_expr} / {band_width!r}D) AS home")
        .withColumn("shift", F.explode(F.lit(list(shifts))))
        .selectExpr("key", "vec", "shift", "home + shift AS band")
    )


def search_singles(
    targets: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return all ``(target, key, score)`` rows whose cosine similarity is strictly above ``threshold``."""

    def kernel(cell: Cell) -> Iterator[dict]:
        for start, cosines in _cosines(cell):
            row_idx, candidate_idx = np.nonzero(cosines > threshold)
            yield _to_result_columns(
                cell, start + row_idx, candidate_idx, cosines[row_idx, candidate_idx]
            )

    grid = build_single_grid(
        _replicate_to_bands(targets, threshold, (-1, 0, 1)),
        _replicate_to_bands(candidates, threshold, (0,)),
        ["band"],
    )
    return grid.apply(kernel, _SCHEMA).drop("band")


def _assign_content_ids(cell: Cell) -> list[np.ndarray]:
    """Assign IDs to targets and candidates so that equal vectors share an ID. Adding 0.0 normalises -0.0."""
    ids_by_content: dict[bytes, int] = {}
    return [
        np.array(
            [
                ids_by_content.setdefault((vec + 0.0).tobytes(), len(ids_by_content))
                for vec in side
            ]
        )
        for side in (cell.targets, cell.candidates)
    ]


def find_similar_pairs(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs ``key1 < key2`` with a cosine ``score`` above ``threshold``, flagging ``identical`` vectors."""

    def kernel(cell: Cell) -> Iterator[dict]:
        from_lower_band = cell.target_rows["shift"].to_numpy() != 0
        target_keys, candidate_keys = (
            side.to_numpy(zero_copy_only=False)
            for side in (cell.target_keys, cell.keys)
        )
        target_content_ids, candidate_content_ids = _assign_content_ids(cell)
        for start, cosines in _cosines(cell):
            row_idx, candidate_idx = np.nonzero(cosines > threshold)
            # Deduplicate pairs within a band, where they appear in both orders.
            keep_mask = from_lower_band[start + row_idx] | (
                target_keys[start + row_idx] < candidate_keys[candidate_idx]
            )
            row_idx = row_idx[keep_mask]
            candidate_idx = candidate_idx[keep_mask]
            identical = (
                target_content_ids[start + row_idx]
                == candidate_content_ids[candidate_idx]
            )
            yield _to_result_columns(
                cell, start + row_idx, candidate_idx, cosines[row_idx, candidate_idx]
            ) | {"identical": identical}

    vectors = checkpoint(vectors)
    grid = build_single_grid(
        _replicate_to_bands(vectors, threshold, (0, 1)),
        _replicate_to_bands(vectors, threshold, (0,)),
        ["band"],
    )
    matches = grid.apply(kernel, f"{_SCHEMA}, identical boolean")
    return matches.selectExpr(
        "least(target, key) AS key1",
        "greatest(target, key) AS key2",
        "score",
        "identical",
    )


def build_neighbourhood_grid(
    targets: DataFrame, candidates: DataFrame, k: int, radius_margin: float
) -> Grid:
    """Build a grid that pairs each target with nearby candidates, at least ``k`` if that many exist.

    Candidates are clustered around sampled centres, with about one tile per cluster. Each target probes its nearest
    clusters (at least two) until they contain ``k`` candidates, then every cluster whose centre is within
    ``1 + radius_margin`` times that distance, with no limit on their number.
    """
    all_vectors = union_and_checkpoint(
        filter_nonzero_vectors(targets), filter_nonzero_vectors(candidates)
    )
    targets, candidates = (
        all_vectors.selectExpr(f"{key_column} AS key", "vec").dropna()
        for key_column in ("target", "key")
    )
    centres = sample_centres(
        candidates,
        ceil(candidates.count() / get_setting(all_vectors.sparkSession, TILE_ROWS)),
    )
    if not len(centres):
        return build_single_grid(targets, candidates)
    clustered_candidates = checkpoint(
        with_nearest_centre(candidates, centres).drop("angle")
    )
    counts_by_centre = dict(clustered_candidates.groupBy("centre").count().collect())
    cluster_sizes = np.array(
        [counts_by_centre.get(centre, 0) for centre in range(len(centres))]
    )

    def select_probe_centres(block: np.ndarray) -> dict:
        distances = angles(normalise_rows(block) @ centres.T)
        order = np.argsort(distances, axis=1)
        is_required = (
            np.cumsum(cluster_sizes[order], axis=1) - cluster_sizes[order] < k
        ) | (np.arange(len(cluster_sizes)) < 2)
        radius = (np.take_along_axis(distances, order, axis=1) * is_required).max(
            axis=1, keepdims=True
        )
        row_idx, centre_idx = np.nonzero(
            distances <= (1 + radius_margin) * radius + ANGLE_SLACK
        )
        return {
            "centres": pa.ListArray.from_arrays(
                np.searchsorted(row_idx, np.arange(len(block) + 1)), centre_idx
            )
        }

    target_probes = map_blocks(
        targets.withColumn("shape", F.col("vec")),
        ["shape"],
        select_probe_centres,
        "centres array<bigint>",
    )
    return build_single_grid(
        target_probes.selectExpr("key", "vec", "explode(centres) AS centre"),
        clustered_candidates,
        ["centre"],
    )


def find_nearest_candidates(
    targets: DataFrame,
    candidates: DataFrame,
    k: int,
    radius_margin: float | None = None,
) -> DataFrame:
    """Return the top ``k`` candidates by cosine similarity for each target, with their rank in ``place``.

    With ``radius_margin``, the search is approximate: it uses ``build_neighbourhood_grid`` and may miss a few neighbours.
    Each cell returns at most k rows per target, so the full similarity matrix is never materialised.
    """

    def kernel(cell: Cell) -> Iterator[dict]:
        cell_k = min(k, len(cell.candidates))
        for start, cosines in _cosines(cell):
            ranking_scores = to_ranking_scores(cosines)
            cutoff = np.partition(ranking_scores, -cell_k, axis=1)[:, [-cell_k]]
            above_cutoff = ranking_scores > cutoff
            tied = ranking_scores == cutoff
            remaining_slots = cell_k - above_cutoff.sum(axis=1, keepdims=True)
            row_idx, candidate_idx = np.nonzero(
                above_cutoff | (tied & (tied.cumsum(axis=1) <= remaining_slots))
            )
            yield _to_result_columns(
                cell, start + row_idx, candidate_idx, cosines[row_idx, candidate_idx]
            )

    if radius_margin is None:
        grid = build_single_grid(
            filter_nonzero_vectors(targets), filter_nonzero_vectors(candidates)
        )
    else:
        grid = build_neighbourhood_grid(targets, candidates, k, radius_margin)
    return top_per_group(
        grid.apply(kernel, _SCHEMA).drop("centre"),
        ["target"],
        [score_sort_order("score"), "key"],
        k,
    )


def score_triples(
    targets: DataFrame, pair_vectors: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Score the targets against a list of pairs that are already combined into ``vec``.

    The other columns of ``pair_vectors`` identify a pair and are preserved. Without a ``threshold`` every triple gets a
    row, with a null score for zero vectors. To search all pairs without materialising them, use ``search_triples``.
    """

    def score_all(cell: Cell) -> Iterator[dict]:
        for start, cosines in _cosines(cell):
            row_idx, candidate_idx = np.indices(cosines.shape).reshape(2, -1)
            yield _to_result_columns(
                cell, start + row_idx, candidate_idx, cosines.ravel()
            )

    pairs = pair_vectors.select(
        F.struct(*pair_vectors.drop("vec").columns).alias("key"), "vec"
    )
    if threshold is None:
        scored = build_single_grid(targets, pairs).apply(score_all, _SCHEMA)
    else:
        scored = search_singles(targets, pairs, threshold)
    return scored.select("target", "key.*", "score")
