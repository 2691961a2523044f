import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tricurve.llm.jobs import TOKENIZER_MODEL_FILE
from tricurve.llm.pieces import load_vocabulary
from tricurve.llm.tokens import decode_ids, encode_texts
from tricurve.runtime import BROADCAST_BYTES


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return load_vocabulary(model_file)


def make_adversarial_texts(vocabulary):
    """Generate prose, single-character runs, and random piece concatenations whose merges compete across boundaries."""
    rng = random.Random(0)
    pieces = vocabulary.pieces["piece"].to_pylist()
    concatenated = [
        "".join(rng.choices(pieces[: rng.choice([300, 3000, None])], k=12))
        for _ in range(300)
    ]
    runs = [f"a{char * count}b" for char in " =a" for count in range(1, 40)]
    code = "def f(x):\r\n\treturn {'é': 1e-5}  # 日本語 🙂𝔘"
    return [*concatenated, *runs, *map(prose, range(20)), code, " ", "<s><0x41>"]


def make_unsplittable_texts(vocabulary):
    """Generate separator lines, padding and letter sequences that span thousands of bytes with no safe split point."""
    rng = random.Random(2)
    pieces = vocabulary.pieces["piece"].to_pylist()
    lowercase_pieces = [
        piece
        for piece in pieces[:3000]
        if piece.isascii() and piece.isalpha() and piece.islower()
    ]
    runs = [
        f"x{unit * count}y"
        for unit in ("=", "-", " ", "a", "ab", "привет")
        for count in (511, 513, 1500)
    ]
    concatenated = [
        "".join(rng.choices(fragments, k=2000))
        for fragments in (lowercase_pieces, "aeinorst")
        for _ in range(5)
    ]
    return [*runs, *concatenated, *["international" * 5000] * 2]


def encode_and_collect(spark, texts, vocabulary, **options):
    docs = spark.createDataFrame(
        [(doc_id, text, None) for doc_id, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    rows = (
        encode_texts(docs, vocabulary, **options)
        .withColumn("back", decode_ids(F.col("ids"), vocabulary))
        .collect()
    )
    assert [row.back for row in sorted(rows)] == texts and all(
        row.round_trip for row in rows
    )
    return [row.ids for row in sorted(rows)]


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000, 1 << 26])
def test_ids_match_sentencepiece_at_any_broadcast_threshold(
    spark, configure, model_file, vocabulary, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    texts = make_adversarial_texts(vocabulary)
    assert encode_and_collect(spark, texts, vocabulary) == SentencePieceProcessor(
        str(model_file)
    ).encode(texts)


@pytest.mark.parametrize("options", [{}, {"max_word_bytes": 1}])
def test_ids_match_sentencepiece_for_oversized_words(
    spark, model_file, vocabulary, options
):
    texts = make_unsplittable_texts(vocabulary) + (
        make_adversarial_texts(vocabulary) if options else []
    )
    pairs = zip(
        encode_and_collect(spark, texts, vocabulary, **options),
        SentencePieceProcessor(str(model_file)).encode(texts),
    )
    mismatches = [i for i, (actual, expected) in enumerate(pairs) if actual != expected]
    assert not mismatches, f"{len(mismatches)} of {len(texts)}"


def test_ids_match_sentencepiece_for_unigram_model(spark, model_file, tmp_path):
    # Reuse the pieces with synthetic scores, in multiples of 1/8 so that sums are exact and ties occur.
    model = ModelProto.FromString(model_file.read_bytes())
    rng = random.Random(1)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randint(16, 64) / 8
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())

    unigram = load_vocabulary(path)
    texts = make_adversarial_texts(unigram)
    assert encode_and_collect(spark, texts, unigram) == SentencePieceProcessor(
        str(path)
    ).encode(texts)
    texts += make_unsplittable_texts(unigram)
    assert encode_and_collect(
        spark, texts, unigram, max_word_bytes=1
    ) == SentencePieceProcessor(str(path)).encode(texts)


def test_forced_splits_and_whitespace_markers_round_trip(spark, vocabulary):
    encode_and_collect(
        spark,
        ["привет" * 50, "international" * 9, "a \u2581b\u2581"],
        vocabulary,
        max_word_bytes=7,
    )


def test_edge_case_documents_round_trip(spark, vocabulary, tight_limits):
    result = encode_texts(
        with_conflicting_columns(
            make_edge_case_documents(spark), "key", "rare", "word", "IDS"
        ),
        vocabulary,
    )
    rows = result.withColumn("back", decode_ids(F.col("ids"), vocabulary)).collect()
    assert Counter((row.doc_id, row.back, row.source) for row in rows) == Counter(
        make_edge_case_documents(spark).collect()
    )
    assert {row.back: row.ids for row in rows if not row.back} == {None: None, "": []}
    assert_columns_preserved(result, "key", "rare", "word")


def test_decode_handles_control_tokens_invalid_ids_and_invalid_utf8(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [([1, 272, 2],), ([272, None, -1, 10**6],), ([272, 3 + 0xFF],)],
        "ids array<int>",
    )
    texts = [
        text
        for (text,) in ids_df.select(decode_ids(F.col("ids"), vocabulary)).collect()
    ]
    assert texts == ["the", "the" + " \u2047 " * 3, "the\ufffd"]


def test_handles_empty_input_and_null_or_empty_text(spark, vocabulary):
    assert encode_and_collect(spark, [], vocabulary) == []
    assert encode_and_collect(spark, [None, ""], vocabulary) == [None, []]


def test_rejects_lossy_model(model_file, tmp_path):
    model = ModelProto.FromString(model_file.read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="lossless"):
        load_vocabulary(tmp_path / "lossy.model")


def test_rare_word_aggregation_excludes_word_text(spark, vocabulary, capsys):
    encode_texts(
        spark.createDataFrame([(1, prose(1), None)], DOCUMENTS_SCHEMA), vocabulary
    ).explain()
    aggregate_lines = [
        line for line in capsys.readouterr().out.splitlines() if "collect_set" in line
    ]
    assert aggregate_lines and not any("word" in line for line in aggregate_lines)
