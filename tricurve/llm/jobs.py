"""Corpus processing jobs. Each takes a SparkSession and a Parquet directory and applies one operator to a table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tricurve.llm.frames import literal_table
from tricurve.llm.inner_products import top_inner_products
from tricurve.llm.line_quality import LineModel, fit_line_model, score_quality
from tricurve.llm.mixing import mix_tempered, text_bytes
from tricurve.llm.pieces import Vocabulary, load_vocabulary
from tricurve.llm.repetition import apply_quality_rules
from tricurve.llm.sharding import shard_for_key, write_shards
from tricurve.llm.simhash import near_duplicate_groups
from tricurve.llm.tokens import encode_texts
from tricurve.llm.urls import RULE_SCHEMA, filter_urls
from tricurve.runtime import checkpoint, new_work_folder, ensure_parallelism
from tricurve.sources.tables import read_table

# A source's weight is capped at MAX_LIFT times its share of the corpus. Sources too small for the minimum weight are
# pooled. A pool that is still too small is exhausted early, which is tolerated for up to MAX_SHORTFALL of the stream.
MAX_LIFT = 1.5
MAX_SHORTFALL = 0.02
MAX_EPOCHS = 4

NUM_SHARDS = 40
QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
NUM_NEIGHBOURS = 20
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"

# (verdict, host, path)
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def mixed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training data order, weighting each source by the square root of its size in bytes.

    Small sources repeat for up to four epochs, until the large ones have been read once. Every document is included:
    a source that reaches its epoch limit leaves its remaining slots empty. Very small sources are pooled into one.
    """
    docs = checkpoint(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", text_bytes().alias("bytes")
        )
    )
    return mix_tempered(
        docs, MAX_LIFT, size=F.col("bytes"), max_epochs=MAX_EPOCHS, min_coverage=1
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. If no rule matches, fall back to a tree model trained on the matched URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, literal_table(spark, URL_RULES, RULE_SCHEMA)).drop("url")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    results = apply_quality_rules(_read_texts(spark, data_dir)).drop("text")
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *first_cols, *(name for name in results.columns if name not in first_cols)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shards and return a manifest, including each one's shard if a 41st were added."""
    written = write_shards(
        read_table(spark, data_dir, "documents"),
        new_work_folder(spark, "shards"),
        NUM_SHARDS,
    )
    content = F.coalesce("text", F.lit("")).cast("binary")
    return written.select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(F.col("doc_id"), NUM_SHARDS + 1).alias("grown_shard"),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, after quantising in steps of 1/64."""
    quantise_sql = "transform(embedding, x -> IF(abs(x) < double('inf'), floor(64 * double(x)), NULL)) AS embedding"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantise_sql
    )
    return top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, NUM_NEIGHBOURS
    )


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded = encode_texts(
        _read_texts(spark, data_dir), load_corpus_vocabulary(tokenizer_dir)
    )
    return encoded.select(
        "doc_id", "ids", F.array_size("ids").alias("n_tokens"), "round_trip"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_quality_model(spark: SparkSession, data_dir: str) -> LineModel:
    """Fit the line quality model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_line_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the labels are held out for evaluation."""
    scored = score_quality(
        _read_texts(spark, data_dir), fit_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("line_scores").alias("n_lines"),
        F.size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )
