"""Test the corpus jobs on the sample tables using brute-force references, round trips and held-out labels."""

import os
import zlib
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from tests.helpers import assert_equals_sql, assert_rows_equal
from tests.llm.test_repetition import reference_metrics
from tests.llm.test_sharding import assert_contiguous_slots, reference_rendezvous_shard
from tests.llm.test_simhash import reference_components, reference_fingerprint
from tricurve.llm import jobs, jobs_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


def test_mixed_stream_covers_all_documents_and_respects_weights(spark, data_dir, texts):
    stream = jobs.mixed_stream(spark, data_dir).toPandas()
    assert set(stream.doc_id) == set(texts)
    slots = stream.drop_duplicates("slot").sort_values("slot")
    for source, weight in stream.groupby("source").weight.first().items():
        assert (
            np.abs((slots.source == source).cumsum() - weight * (slots.slot + 1)).max()
            < 1
        )


def test_url_verdicts_follow_rules_and_fall_back_to_tree_model(spark, data_dir):
    verdicts = {
        row.page_id: row for row in jobs.url_verdicts(spark, data_dir).collect()
    }
    pages = pd.read_parquet(f"{data_dir}/pages.parquet")
    assert len(verdicts) == len(pages)
    for page_id, url_parts in zip(pages.page_id, map(urlsplit, pages.url)):
        row = verdicts[page_id]
        matching_rules = [
            (len(host + path), host + path, verdict)
            for verdict, host, path in jobs.URL_RULES
            if f".{url_parts.netloc.lower()}".endswith(f".{host}")
            and url_parts.path.startswith(path)
        ]
        model_fallback = 0, None, "block" if row.block_score > 0.5 else "allow"
        assert row[1:5] == (
            url_parts.netloc.lower(),
            url_parts.path,
            *max(matching_rules, default=model_fallback)[1:],
        )
    assert (
        np.mean(
            [
                (row.block_score > 0.5) == (row.verdict == "block")
                for row in verdicts.values()
                if row.rule
            ]
        )
        > 0.9
    )


def test_repetition_metrics_match_brute_force(spark, data_dir, texts):
    rows = jobs.repetition_verdicts(spark, data_dir).collect()
    assert len(rows) == len(texts)
    assert all(
        reference_metrics(texts[row.doc_id]).items() <= row.asDict().items()
        for row in rows
    )


def test_near_duplicates_match_brute_force(spark, data_dir, texts):
    fingerprints = [reference_fingerprint(text) for text in texts.values()]
    expected = zip(
        texts,
        (f"{value:016x}" for value in fingerprints),
        reference_components(fingerprints, list(texts)),
    )
    assert_rows_equal(jobs.near_duplicates(spark, data_dir), expected)


def test_shard_manifest_describes_every_document(spark, data_dir, texts):
    rows = jobs.shard_manifest(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert_contiguous_slots(rows)
    for row in rows:
        content = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(content) + 16,
            zlib.crc32(content),
            "key",
        )
        assert row.shard == reference_rendezvous_shard(
            row.doc_id, dict.fromkeys(range(40), 1)
        )
        assert row.grown_shard in (row.shard, 40)


def test_best_inner_products_match_reference_sql(spark, data_dir, awkward_dir):
    for input_dir in (data_dir, awkward_dir):
        assert_equals_sql(
            jobs.best_inner_products(spark, input_dir),
            jobs_sql.BEST_INNER_PRODUCTS,
            input_dir,
        )


def test_encoded_documents_match_sentencepiece_and_round_trip(spark, data_dir, texts):
    tokenizer = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_MODEL_FILE)
    )
    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in zip(texts, tokenizer.encode(list(texts.values())))
    ]
    assert_rows_equal(jobs.encoded_documents(spark, data_dir), expected)


def test_predicts_held_out_quality_without_label_leakage(spark, data_dir, tmp_path):
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    # Invert the held-out labels so that any leakage into training would change the scores.
    labels.assign(
        quality=labels.quality.where(~held_out, 1 - labels.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")

    scores_df = jobs.quality_scores(spark, data_dir)
    assert_rows_equal(jobs.quality_scores(spark, str(tmp_path)), scores_df.collect())
    predictions = scores_df.toPandas().merge(labels[held_out])
    assert (
        predictions.held_out.all()
        and (predictions.predicted == predictions.quality).mean() >= 0.97
    )
