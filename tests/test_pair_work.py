"""Large searches reuse combined pairs across target tiles and prune distant targets without changing the results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    score_all_triples,
    assert_rows_equal,
    filter_above_threshold,
    random_walks,
    make_vector_df,
)
from tests.test_search import brute_force_scores, make_single_cell
from tricurve.search import grid, scoring, triples
from tricurve.search.cell import PairCache, Triples

SERIES_LENGTH = 120
VECTOR_SETS = random_walks(1, 48, SERIES_LENGTH, "t", wobble=0.01), random_walks(
    2, 24, SERIES_LENGTH, "c", wobble=0.01
)


@pytest.fixture
def long_runs(tight_limits, monkeypatch):
    """Configure the search to use three target tiles and several cells per task."""
    monkeypatch.setattr(grid, "cores", lambda spark: 1)


def test_combined_pairs_are_reused_across_target_tiles(spark, long_runs):
    combine_count = spark.sparkContext.accumulator(0)

    def counting_combiner(a, b):
        combine_count.add(len(a))
        return np.sqrt(a * b)

    expected = filter_above_threshold(
        score_all_triples(*VECTOR_SETS, lambda a, b: np.sqrt(a * b)), 0.9998
    )
    assert_rows_equal(
        triples.search_triples(
            *(make_vector_df(spark, vectors) for vectors in VECTOR_SETS),
            counting_combiner,
            0.9998
        ),
        expected,
    )
    # Each match is combined once more to compute its exact score.
    assert expected and combine_count.value - len(expected) < 2 * (24 * 23 // 2)


def test_gram_matrix_is_cached_until_candidates_change():
    targets, candidates = (np.array(list(vectors.values())) for vectors in VECTOR_SETS)
    cells = [
        make_single_cell(targets[:5], candidates),
        make_single_cell(targets[5:], candidates),
        make_single_cell(targets, 2 * candidates),
    ]
    cache = PairCache()
    for cell in cells:
        cache.lend_to(cell)
    assert cells[1].gram is cells[0].gram
    assert cells[2].gram == pytest.approx(4 * cells[0].gram)


def max_tasks_per_pair(matches_df):
    return (
        matches_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .groupby(["key1", "key2"])
        .task.nunique()
        .max()
    )


def test_holdout_search_colocates_cells_of_same_pair(spark, long_runs):
    matches_df = triples.search_with_holdout(
        *(make_vector_df(spark, vectors) for vectors in VECTOR_SETS),
        "avg",
        -2,
        steps=110
    )
    assert max_tasks_per_pair(matches_df) <= 2


def test_gain_search_colocates_cells_of_same_pair(spark, long_runs):
    matches_df = triples.search_with_gain(
        *(make_vector_df(spark, vectors) for vectors in VECTOR_SETS),
        threshold=-2,
        gain=-2
    )
    assert max_tasks_per_pair(matches_df) <= 2


def test_bounding_boxes_prune_most_targets_without_losing_matches(monkeypatch):
    def count_comparisons(*args):
        for pairs, reachable_targets in original_fn(*args):
            comparison_counts.append(len(pairs) * len(reachable_targets))
            yield pairs, reachable_targets

    comparison_counts = []
    original_fn = scoring._meetings
    monkeypatch.setattr(scoring, "_meetings", count_comparisons)
    cell = make_single_cell(
        *(
            np.array(list(random_walks(seed, 200, SERIES_LENGTH).values()))
            for seed in (1, 2)
        )
    )
    exact_scores = brute_force_scores(cell.targets, cell.candidates, np.maximum)
    matches = Triples.concat(triples.iter_cell_matches(cell, np.maximum, 0.996))
    assert len(matches.score) and np.sort(matches.score) == pytest.approx(
        np.sort(exact_scores[exact_scores > 0.996]), abs=1e-12
    )
    assert sum(comparison_counts) < exact_scores.size / 2


def test_min_combiner_skips_exact_dot_products_of_single_candidates():
    targets, candidates = (np.array(list(vectors.values())) for vectors in VECTOR_SETS)
    candidates[:8, 0], candidates[8:12, ::2] = 0, 0
    cell = make_single_cell(targets, candidates)
    exact_scores = brute_force_scores(cell.targets, cell.candidates, np.minimum)
    matches = Triples.concat(triples.iter_cell_matches(cell, "min", 0.995))
    assert len(matches.score) and np.sort(matches.score) == pytest.approx(
        np.sort(exact_scores[exact_scores > 0.995]), abs=1e-12
    )
    assert not cell.has_dots
