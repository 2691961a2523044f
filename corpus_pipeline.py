"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Its result is written
to the shared directory as Parquet and read back, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricurve.llm import jobs
from tricurve.llm.frames import with_storage_position, pack_columns, unpack_columns
from tricurve.llm.line_quality import score_quality
from tricurve.llm.mixing import mix_tempered
from tricurve.llm.repetition import apply_quality_rules
from tricurve.llm.simhash import drop_near_duplicates
from tricurve.llm.tokens import encode_texts
from tricurve.runtime import new_work_folder, ensure_parallelism
from tricurve.sources.tables import read_table


def filter_by_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents accepted by a classifier fitted on the labels in ``data_dir``. Drops null and empty texts."""
    scored_df = score_quality(
        pack_columns(ensure_parallelism(docs), text=F.col("text")),
        jobs.fit_quality_model(spark, data_dir),
    )
    return unpack_columns(scored_df.filter(F.col("score") >= jobs.QUALITY_THRESHOLD))


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents that pass the quality rules. Drops null, empty and very short texts."""
    return unpack_columns(
        apply_quality_rules(
            pack_columns(ensure_parallelism(docs), text=F.col("text"))
        ).filter("kept")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster, choosing the smallest id. Null and empty texts form a single cluster."""
    return drop_near_duplicates(
        ensure_parallelism(docs), jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE
    )


def mix_by_source_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return documents in training order, weighting each source by the square root of its size in bytes.

    No document is repeated: the mix ends when the small sources are exhausted, and the surplus from the large ones (at
    most a third of the bytes) is dropped. Very small sources are pooled and scheduled as one. A null source is treated
    as its own source, and a null or empty text counts as one byte.
    """
    packed_df = pack_columns(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )
    mixed_df = mix_tempered(
        packed_df,
        jobs.MAX_LIFT,
        max_shortfall=jobs.MAX_SHORTFALL,
        min_coverage=1 / jobs.MAX_LIFT,
    )
    return unpack_columns(mixed_df.filter("span_start = 0").orderBy("position"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise each row into ``(doc_id, source, position, n_tokens, ids)``, where ``position`` is the training order.

    ``ids`` is null for a null text and an empty array for an empty text.
    """
    encoded_df = encode_texts(
        with_storage_position(docs.select("doc_id", "text", "source")),
        jobs.load_corpus_vocabulary(),
    )
    return encoded_df.select(
        "doc_id", "source", "position", F.array_size("ids").alias("n_tokens"), "ids"
    )


# Every stage but the last returns a subset of its input rows with all columns intact. Empty input gives empty output.
STAGES = [
    ("quality_classifier", filter_by_quality_classifier),
    ("quality_rules", filter_by_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_by_source_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the final stage's materialised output."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
