"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tricurve.llm.frames import pack_columns, unpack_columns
from tricurve.llm.hamming import find_spanning_edges
from tricurve.llm.texts import Words, expand_ranges, text_blocks
from tricurve.operators.components import find_component_members
from tricurve.operators.lookup import skew_join
from tricurve.runtime import checkpoint

_SEED = 42


def _fingerprint_block(texts: list[bytes], shingle_size: int) -> np.ndarray:
    words = Words([b" ".join(text.lower().split()) for text in texts])
    shingle_counts = np.maximum(words.per_text - shingle_size + 1, words.per_text > 0)
    text_indices, first_words = expand_ranges(
        words.until_text_end - words.per_text, shingle_counts
    )
    last_words = (
        np.minimum(first_words + shingle_size, words.until_text_end[text_indices]) - 1
    )
    shingles = (
        words.joined[start:end]
        for start, end in zip(
            words.starts[first_words].data, words.ends[last_words].data
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_words)
    )

    # A per-text byte histogram followed by a bit lookup takes an eighth of the work of counting individual bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.float64)
    bit_counts = [
        np.bincount(text_indices << 8 | byte, minlength=len(texts) << 8).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def fingerprint(text: Column, shingle_size: int = 4) -> Column:
    """Return a text's signed 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are ``shingle_size`` consecutive words, ASCII-lowercased and joined by spaces; duplicates are counted.
    Shorter texts form a single shingle. Null texts and texts without words have fingerprint zero.
    """
    if shingle_size < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _fingerprint_block(block, shingle_size)
                    for block in text_blocks(texts)
                ]
            )
        )

    return simhash(text.cast("string"))


def _find_component_ids(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint in ``(member, fingerprint)`` rows to its connected component's smallest member."""
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    components_df = find_component_members(
        find_spanning_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    members_df = distinct_df.join(components_df, "fingerprint", "left")
    members_df = checkpoint(
        members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives_df = members_df.groupBy("root").agg(F.min("member").alias("leader"))
    return skew_join(members_df, representatives_df, "root", ["fingerprint"]).select(
        "fingerprint", "leader"
    )


def near_duplicate_groups(
    docs_df: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every ``(doc_id, text)`` row; other columns are ignored.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in the
    connected component. The search is exact, and each distinct fingerprint is searched once regardless of how many
    documents share it. Null and empty texts have fingerprint zero and are matched normally; long texts are not
    truncated. Duplicate rows are preserved. ``component_id`` is null only if all ids in the component are null. Empty
    input returns an empty DataFrame.
    """
    fingerprints_df = checkpoint(
        docs_df.select("doc_id", fingerprint(F.col("text"), shingle_size)).toDF(
            "member", "fingerprint"
        )
    )
    grouped_df = skew_join(
        fingerprints_df,
        _find_component_ids(fingerprints_df, max_distance),
        "fingerprint",
        ["member"],
    )
    return grouped_df.selectExpr(
        "member AS doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to one unmodified row per ``near_duplicate_groups`` component, keeping the smallest id (nulls last).

    Rows are identified by id and text, so exact duplicates are kept once and different texts with the same id are
    treated as separate documents.
    """
    member_key = F.struct(
        F.isnull("doc_id").alias("nameless"),
        F.col("doc_id"),
        F.xxhash64("text").alias("digest"),
    )
    fingerprints_df = docs_df.select(
        member_key.alias("member"),
        fingerprint(F.col("text"), shingle_size).alias("fingerprint"),
    )
    representatives_df = (
        _find_component_ids(fingerprints_df, max_distance)
        .selectExpr("leader AS member")
        .distinct()
    )
    retained_df = pack_columns(docs_df, member=member_key).join(
        representatives_df, "member", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("member").orderBy("member"))
    return unpack_columns(retained_df.withColumn("copy", row_number).filter("copy = 1"))
