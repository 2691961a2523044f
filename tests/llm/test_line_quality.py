from itertools import product

import numpy as np
import pytest

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tricurve.llm.fitting import minimise
from tricurve.llm.line_quality import fit_line_model, forward_backward, score_quality

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_corrupted_text(seed, words=120):
    """Generate prose corrupted in one of three ways, selected by the seed."""
    corrupt = [
        lambda word: word + "$$$",
        lambda word: word.upper() + "!!",
        lambda word: f"{word} " * 6,
    ][seed % 3]
    return "\n".join(
        " ".join(map(corrupt, line.split())) for line in prose(seed, words).split("\n")
    )


def make_labelled_corpus(spark, doc_ids):
    docs = [
        (n, (make_corrupted_text if n % 4 == 0 else prose)(n, 10 + n % 200), None)
        for n in doc_ids
    ]
    return spark.createDataFrame(docs, DOCUMENTS_SCHEMA), spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in doc_ids], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_line_model(*make_labelled_corpus(spark, range(400)), max_docs=300)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(0, 3, 11)
    transitions = rng.normal(0, 2, (2, 2))
    is_start = np.isin(np.arange(11), [0, 1, 7, 10])
    labellings = np.array(list(product([0, 1], repeat=11)))
    transition_counts = np.eye(4)[2 * labellings[:, :-1] + labellings[:, 1:]][
        :, ~is_start[1:]
    ].sum(axis=1)
    weights = np.exp(labellings @ emissions + transition_counts @ transitions.ravel())

    marginals, expected_counts, log_partition = forward_backward(
        emissions, transitions, is_start
    )
    assert marginals == pytest.approx(weights @ labellings / weights.sum())
    assert expected_counts.ravel() == pytest.approx(
        weights @ transition_counts / weights.sum()
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_minimise_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 900.0])
    optimum = np.array([5.0, -2.0, 0.5])
    solution = minimise(
        lambda x: (curvature @ (x - optimum) ** 2, 2 * curvature * (x - optimum)),
        np.zeros(3),
        100,
    )
    assert solution == pytest.approx(optimum, abs=1e-3)


def test_classifies_unseen_documents_accurately(spark, model):
    docs_df, labels_df = make_labelled_corpus(spark, range(1000, 1400))
    assert (
        score_quality(docs_df, model)
        .join(labels_df, "doc_id")
        .filter("int(score >= 0.7) = quality")
        .count()
        >= 396
    )


def test_learns_discriminative_words_in_well_formed_lines(spark):
    def make_docs(doc_ids):
        rows = (
            (
                n,
                prose(n, 12).replace(" ", " casino " if n % 2 else " garden ", 1),
                1 - n % 2,
            )
            for n in doc_ids
        )
        return spark.createDataFrame(rows, "doc_id bigint, text string, quality int")

    scored_df = score_quality(
        make_docs(range(1000, 1200)),
        fit_line_model(make_docs(range(600)), make_docs(range(600))),
    )
    assert scored_df.filter("int(score >= 0.5) = quality").count() >= 190


def test_scores_lines_individually_and_weights_by_length(spark, model):
    good_lines = prose(7, 200).split("\n")
    bad_lines = make_corrupted_text(9, 80).split("\n")
    row = score_quality(
        spark.createDataFrame([("\n\n".join(good_lines + bad_lines),)], "text string"),
        model,
    ).first()
    assert [score > 0.5 for score in row.line_scores] == [True] * len(good_lines) + [
        False
    ] * len(bad_lines)
    lengths = [len("".join(split_words(line))) for line in good_lines + bad_lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_scores_edge_case_rows(spark, model):
    scored_df = score_quality(
        with_conflicting_columns(make_edge_case_documents(spark), "judged", "Score"),
        model,
    )
    rows = scored_df.collect()
    assert len(rows) == 14 and all(0 <= row.score <= 1 for row in rows)
    assert all(
        (row.score, row.line_scores) == (0, [])
        for row in rows
        if not split_words(row.text)
    )
    assert len({row.score for row in rows if row.doc_id == 50}) == 1
    assert_columns_preserved(scored_df, "judged")


def test_fit_handles_edge_case_rows_and_labels(spark):
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(10)),
        (50, 1),
        (50, 0),
        (None, 1),
        (3, None),
        (4, 7),
    ]
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    assert np.isfinite(
        fit_line_model(
            make_edge_case_documents(spark), labels_df, max_lines=500
        ).weights
    ).all()


def test_untrained_model_defaults_to_high_score_and_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    untrained_model = fit_line_model(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    scored_df = score_quality(
        spark.createDataFrame([("a\nb",)], "text string"), untrained_model
    )
    assert scored_df.first().score == pytest.approx(0.88, abs=0.01)
    assert score_quality(empty_df, untrained_model).collect() == []
