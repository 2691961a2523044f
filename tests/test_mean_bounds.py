"""The mean combiner's bounds prune most pairs of a large cell in bulk. Test that no qualifying triple is dropped."""

import numpy as np
import pytest

from tests.helpers import REFERENCE_COMBINERS
from tests.test_search import brute_force_scores, make_single_cell
from tricurve.search import grid, scoring
from tricurve.search.cell import Triples


def random_walks(seed, count, length=60):
    return np.exp(
        np.random.default_rng(seed).normal(0, 0.03, (count, length)).cumsum(axis=1)
    )


def make_edge_case_vector_sets(seed, decades, offset):
    """Generate enough vectors to exercise every bound, with mixed magnitudes, zeros, constants, duplicates and negations."""
    rng = np.random.default_rng(seed)
    targets = random_walks(seed, 301) - offset
    candidates = random_walks(seed + 100, 320) - offset
    candidates *= 10 ** rng.uniform(-decades, decades, (320, 1))
    targets[0], targets[1:4], targets[4], targets[5] = 0, 7, -targets[6], candidates[20]
    candidates[:3], candidates[3:7], candidates[7], candidates[8] = (
        0,
        2,
        candidates[9],
        -candidates[9],
    )
    return targets, rng.permutation(candidates)


SHAPES = [(0, 0), (0.5, 0), (2, 0), (12, 0), (0.5, 0.7), (1, 1)]


@pytest.mark.parametrize(("decades", "offset"), SHAPES)
@pytest.mark.parametrize("place", [1, 40])
def test_pruning_keeps_triples_just_above_threshold(decades, offset, place):
    vector_sets = make_edge_case_vector_sets(1, decades, offset)
    cell = make_single_cell(*vector_sets)
    expected = brute_force_scores(*vector_sets, REFERENCE_COMBINERS["avg"])
    thresholds = np.sort(np.nan_to_num(expected, nan=-1), axis=0)[-place] - 1e-9
    scorer = scoring.create_scorer(cell, "avg")
    pair_index = np.zeros((320, 320), int)
    pair_index[cell.pairs()] = np.arange(len(expected))
    scorer.set_floors(thresholds)
    triples = Triples.concat(scorer.blocks())
    actual = np.full(expected.shape, np.nan)
    actual[pair_index[triples.first, triples.second], triples.target] = triples.score
    unambiguous = ~(np.abs(expected - thresholds) < 1e-12)
    assert np.array_equal(
        np.isfinite(actual)[unambiguous], (expected > thresholds)[unambiguous]
    )
    assert (
        len(triples.score) == np.isfinite(actual).sum()
        and np.nanmax(np.abs(actual - expected)) < 1e-11
    )
