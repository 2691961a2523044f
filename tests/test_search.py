"""Search results match brute force regardless of tiling and bound-based pruning."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.helpers import (
    REFERENCE_COMBINERS,
    score_all_triples,
    assert_rows_equal,
    cosine,
    filter_above_threshold,
    random_walks,
    make_vector_df,
)
from tricurve import search_triples
from tricurve.functions.matrices import from_matrix
from tricurve.functions.vectors import LENGTH_MISMATCH_MESSAGE
from tricurve.runtime import TILE_ROWS
from tricurve.search import singles
from tricurve.search.cell import TRIPLE_SCHEMA, Cell
from tricurve.search.grid import (
    LEAD,
    DiagonalSampler,
    union_and_checkpoint,
    build_triple_grid,
)
from tricurve.search.scoring import create_scorer
from tricurve.search.triples import iter_cell_matches, skip_sparse_pairs

SERIES_LENGTH = 130


def distance(a, b):
    return np.abs(a - b)


@pytest.fixture(scope="module")
def sets():
    """Return targets and candidates that include duplicates, zero vectors, negations and very different magnitudes."""
    targets = random_walks(1, 21, SERIES_LENGTH, "t", 0.02)
    candidates = random_walks(2, 13, SERIES_LENGTH, "c", 0.02)
    base = candidates["c00"]
    targets |= {
        "zero": 0 * base,
        "c00": base,
        "negative": -base,
        "twin": targets["t00"],
    }
    candidates |= {
        "copy": base,
        "opposite": -base,
        "nearly": 1e-9 * candidates["c01"] - base,
        "zero": 0 * base,
    }
    return targets, candidates | {"huge": 1e9 * candidates["c02"]}


def make_vector_dfs(spark, vector_sets):
    return [make_vector_df(spark, vectors) for vectors in vector_sets]


@pytest.mark.parametrize("combiner", [*REFERENCE_COMBINERS, distance])
@pytest.mark.parametrize("threshold", [0.995, -1.5])
def test_threshold_search_matches_brute_force(
    spark, tight_limits, sets, combiner, threshold
):
    expected = filter_above_threshold(score_all_triples(*sets, combiner), threshold)
    assert expected
    assert_rows_equal(
        search_triples(*make_vector_dfs(spark, sets), combiner, threshold), expected
    )


@pytest.mark.parametrize("combiner", REFERENCE_COMBINERS)
def test_threshold_is_exclusive(spark, combiner):
    input_dfs = make_vector_dfs(spark, [{"x": [1, 0]}, {"a": [2, 0], "b": [2, 0]}])
    assert search_triples(*input_dfs, combiner, 1.0).isEmpty()
    assert search_triples(*input_dfs, combiner, 0.999).first().score == 1.0


def test_task_retries_do_not_lose_or_duplicate_matches(spark, sets, configure):
    def flaky_minimum(a, b):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed on purpose")
        return np.minimum(a, b)

    configure(TILE_ROWS, 10)
    matches_df = search_triples(*make_vector_dfs(spark, sets), flaky_minimum, 0.995)
    assert_rows_equal(
        matches_df, filter_above_threshold(score_all_triples(*sets, "min"), 0.995)
    )


def test_invalid_arguments_raise_errors(spark):
    input_dfs = make_vector_dfs(spark, [{"x": [1, 0, 3]}, {"a": [2, 0], "b": [2, 1]}])
    with pytest.raises(ValueError, match="median"):
        search_triples(*input_dfs, "median", 0.5)
    with pytest.raises(Exception, match=LENGTH_MISMATCH_MESSAGE):
        search_triples(*input_dfs, "avg", 0.5).collect()


def test_skewed_group_is_split_into_bounded_cells(spark, tight_limits):
    walks = random_walks(3, 60, 4)
    labelled_df = make_vector_df(spark, walks).withColumn(
        "label", F.expr("IF(key < 's40', 'hot', left(key, 2))")
    )
    cells = (
        build_triple_grid(labelled_df, labelled_df, ["label"])
        .rows.groupBy("label", "cell")
        .count()
        .collect()
    )
    assert max(cell["count"] for cell in cells) < 40

    groups = [
        {key: walks[key] for key in sorted(walks)[a:b]}
        for a, b in ((0, 40), (40, 50), (50, 60))
    ]
    expected = [
        triple
        for group in groups
        for triple in filter_above_threshold(
            score_all_triples(group, group, "min"), 0.9999
        )
    ]
    assert_rows_equal(
        search_triples(labelled_df, labelled_df, "min", 0.9999, ["label"]).drop(
            "label"
        ),
        expected,
    )


@pytest.mark.parametrize("combiner", ["avg", "max"])
def test_skipping_sparse_pairs_preserves_matches(spark, tight_limits, combiner):
    targets = {
        "flat": np.ones(40),
        "ramp": np.linspace(1, 1.2, 40),
        "zero": np.zeros(40),
    }
    candidates = {f"day{day}": np.eye(40)[day] for day in range(12)}
    candidates |= {
        "even": np.resize([1, 0], 40),
        "odd": np.resize([0, 1], 40),
        "all": np.full(40, 30),
    }
    targets_df, candidates_df = make_vector_dfs(spark, [targets, candidates])
    flagged_df = skip_sparse_pairs(targets_df, candidates_df, 0.99)
    assert {row.key for row in flagged_df.filter(LEAD).collect()} == {
        "even",
        "odd",
        "all",
    }
    expected = filter_above_threshold(
        score_all_triples(targets, candidates, combiner), 0.99
    )
    assert_rows_equal(search_triples(targets_df, flagged_df, combiner, 0.99), expected)


@pytest.mark.parametrize("threshold", [0.97, 0.0])
def test_pairwise_searches_match_brute_force(spark, tight_limits, sets, threshold):
    targets = sets[0] | random_walks(6, 15, SERIES_LENGTH, "w", 0.1)
    candidates = sets[1] | random_walks(7, 15, SERIES_LENGTH, "v", 0.1)
    cosines = [
        (t, key, cosine(targets[t], vec))
        for t in targets
        for key, vec in candidates.items()
    ]
    assert_rows_equal(
        singles.search_singles(
            *make_vector_dfs(spark, [targets, candidates]), threshold
        ),
        filter_above_threshold(cosines, threshold),
    )

    pairs = [
        (a, b, cosine(candidates[a], candidates[b]))
        for a, b in combinations(sorted(candidates), 2)
    ]
    expected = [
        (a, b, score, (a, b) == ("c00", "copy"))
        for a, b, score in filter_above_threshold(pairs, threshold)
    ]
    assert_rows_equal(
        singles.find_similar_pairs(make_vector_df(spark, candidates), threshold),
        expected,
    )


@pytest.mark.parametrize(("target_tiles", "tiles"), [(1, 1), (2, 8), (8, 2)])
def test_full_width_sample_covers_each_triple_exactly_once(spark, target_tiles, tiles):
    def kernel(cell):
        return (matches.named(cell) for matches in iter_cell_matches(cell, "avg", -2))

    vector_sets = random_walks(1, 9, 4), random_walks(2, 20, 4)
    grid = DiagonalSampler(target_tiles, tiles, width=8).grid(
        union_and_checkpoint(*make_vector_dfs(spark, vector_sets))
    )
    assert_rows_equal(
        grid.apply(kernel, TRIPLE_SCHEMA), score_all_triples(*vector_sets, "avg")
    )


@pytest.mark.parametrize("scale", [1e160, 1e-170])
def test_pairwise_search_is_scale_invariant(spark, scale):
    ramp = np.arange(1.0, 9.0)
    for vector_sets in (
        [{"x": scale * ramp}, {"a": ramp}],
        [{"x": ramp}, {"a": scale * ramp}],
    ):
        assert_rows_equal(
            singles.search_singles(*make_vector_dfs(spark, vector_sets), 0.994),
            [("x", "a", 1.0)],
        )


def brute_force_scores(targets, candidates, combine):
    """Score every candidate pair (rows, in index order) against every target (columns)."""
    combined = combine(
        *(candidates[index] for index in np.triu_indices(len(candidates), 1))
    )
    with np.errstate(invalid="ignore"):
        return (
            combined
            @ targets.T
            / np.outer(
                np.linalg.norm(combined, axis=1), np.linalg.norm(targets, axis=1)
            )
        )


def make_single_cell(targets, candidates):
    columns = {
        "target": [*range(len(targets)), *[None] * len(candidates)],
        "key": [*[None] * len(targets), *range(len(candidates))],
        "vec": from_matrix(np.vstack([targets, candidates])),
    }
    return Cell(
        pa.table(
            columns
            | dict.fromkeys(["cell", "tile", "partner"], [0] * len(columns["key"]))
        )
    )


def test_nearest_target_pruning_skips_most_comparisons_without_losing_matches():
    cell = make_single_cell(
        *(
            np.array(list(random_walks(seed, n, SERIES_LENGTH).values()))
            for seed, n in ((1, 600), (2, 40))
        )
    )
    exact_scores = brute_force_scores(
        cell.targets, cell.candidates, REFERENCE_COMBINERS["avg"]
    )
    threshold = np.quantile(exact_scores, 0.9999)
    pairs = np.stack(cell.pairs())
    weights = cell.norms[pairs] / np.linalg.norm(
        cell.candidates[pairs].sum(axis=0), axis=1
    )
    nearest = create_scorer(cell, "avg")._nearest_targets(np.full(600, threshold))
    pair_indices, target_indices, unpruned_pairs = nearest.hopeful(
        pairs, weights.astype(np.float32)
    )
    compared = np.zeros(exact_scores.shape, bool)
    compared[pair_indices, target_indices] = compared[unpruned_pairs] = True
    assert compared[exact_scores > threshold].all() and compared.mean() < 0.05
