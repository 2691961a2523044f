from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tricurve.llm import jobs
from tricurve.llm.tokens import decode_ids

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def collect_doc_ids(docs):
    return {row.doc_id for row in docs.select("doc_id").collect()}


def test_each_stage_processes_previous_stage_output(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "new_work_folder", lambda *_: str(tmp_path))
    encoded_df = corpus_pipeline.run(spark, data_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    quality_df, filtered_df, deduped_df, mixed_df = (
        spark.read.parquet(str(tmp_path / name)) for name in list(STAGES)[:-1]
    )

    assert all(
        df.dtypes == docs.dtypes
        for df in (quality_df, filtered_df, deduped_df, mixed_df)
    )
    assert collect_doc_ids(quality_df) == collect_doc_ids(
        jobs.quality_scores(spark, data_dir).filter("predicted = 1")
    )
    assert collect_doc_ids(filtered_df) == collect_doc_ids(
        quality_df
    ) & collect_doc_ids(jobs.repetition_verdicts(spark, data_dir).filter("kept"))
    assert (
        collect_doc_ids(docs)
        > collect_doc_ids(quality_df)
        > collect_doc_ids(filtered_df)
        > collect_doc_ids(deduped_df)
        > collect_doc_ids(mixed_df)
    )
    assert deduped_df.count() == deduped_df.select("text").distinct().count()
    decoded_rows = encoded_df.select(
        "doc_id", decode_ids(F.col("ids"), jobs.load_corpus_vocabulary())
    ).collect()
    assert sorted(map(tuple, decoded_rows)) == sorted(
        set(map(tuple, mixed_df.select("doc_id", "text").collect()))
    )

    part_files = sorted((tmp_path / "mix_sources").glob("part-*"))
    read_order = [
        doc_id
        for path in part_files
        for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ]
    assert sorted(
        map(tuple, encoded_df.select("position", "doc_id").collect())
    ) == list(enumerate(read_order))


def test_quality_stages_drop_only_corrupted_documents(spark, data_dir):
    # These texts are deliberately corrupted for the test.
    corrupted_texts = [
        prose(30).replace(" ", "### "),
        prose(31).upper().replace(" ", "!! ") * 3,
        "spam " * 200,
    ]
    texts = [*map(prose, range(20)), *corrupted_texts]
    docs = spark.createDataFrame(
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    for name in ("quality_classifier", "quality_rules"):
        assert collect_doc_ids(STAGES[name](spark, docs, data_dir)) == set(range(20))


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name):
    conflicting_columns = ["score", "kept", "member", "position", "ids", "span_start"]
    docs = with_conflicting_columns(
        make_edge_case_documents(spark), *conflicting_columns
    )
    result = STAGES[name](spark, docs, data_dir)
    if name == "sentencepiece":
        assert Counter(min(row.n_tokens, 1) for row in result.fillna(-1).collect()) == {
            -1: 2,
            0: 1,
            1: 11,
        }
    else:
        assert result.columns == docs.columns
        assert_columns_preserved(result, *conflicting_columns)
    assert (
        STAGES[name](
            spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), data_dir
        ).collect()
        == []
    )
