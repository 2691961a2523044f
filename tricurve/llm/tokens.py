"""Encode a corpus into SentencePiece ids and decode ids back into text.

Texts are pre-tokenized into *words* wherever no piece spans two adjacent bytes. Segmentation is therefore independent
of context, and ``lattice`` segments each distinct word only once. The most frequent words, up to the broadcast limit,
are resolved by a map-side lookup. Rare words are joined back to their documents, so the join has no hot keys.
Words too long for the lattice fold, such as horizontal rules, are segmented whole in the task encoding the document.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricurve.llm.frames import unpack_columns
from tricurve.llm.lattice import LongWordSegmenter, segment_words
from tricurve.llm.pieces import Vocabulary
from tricurve.llm.texts import as_bytes, split_by_size, split_at_offsets
from tricurve.runtime import (
    BROADCAST_BYTES,
    checkpoint,
    cores,
    get_max_tasks,
    get_setting,
)

_BLOCK_BYTES = 2 << 20
_WORDS_PER_TASK = 20_000
_USES_PER_RARE_WORD = 2
_USERS_PER_ROW = 1000
_LEXICON_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.list_(pa.int32())})
_EMPTY_BYTES = pa.scalar(b"", pa.large_binary())


class _PreTokenizer:
    """Splits texts at character boundaries that no piece spans. Words over ``longest`` bytes are overlong."""

    def __init__(self, vocabulary: Vocabulary, longest: int):
        self.longest = longest
        self.prefix = vocabulary.prefix.encode()
        self.parts = np.ones((256, 256), bool)
        self.parts[:, 0x80:0xC0] = False
        for piece in as_bytes(vocabulary.pieces["piece"]).to_pylist():
            for pair in zip(piece, piece[1:]):
                self.parts[pair] = False

    def blocks(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, pa.DictionaryArray, np.ndarray]]:
        """Yield each block's slice of ``texts``, its words in order, and each text's offsets into those words."""
        texts = as_bytes(texts)
        for block in split_by_size(pc.binary_length(texts).to_numpy(), _BLOCK_BYTES):
            prefixed = [
                text and self.prefix + text for text in texts[block].to_pylist()
            ]
            data = np.frombuffer(b"".join(prefixed), np.uint8)
            text_offsets = np.cumsum([0, *map(len, prefixed)])
            offsets = self._bounds(data, text_offsets)
            yield block, split_at_offsets(
                data, offsets
            ).dictionary_encode(), np.searchsorted(offsets, text_offsets)

    def _bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.parts.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def overlong(self, words: pa.Array) -> np.ndarray:
        return pc.binary_length(words).to_numpy() > self.longest


class _Decoder:
    """Decodes lists of piece ids by concatenating the bytes of each piece."""

    def __init__(self, vocabulary: Vocabulary):
        self.surfaces = vocabulary.surfaces
        self.unknown_id = vocabulary.unknown_id
        self.prefix = vocabulary.prefix

    def decode(self, id_lists: pa.Array) -> pa.Array:
        decoded_blocks = []
        for block in split_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _BLOCK_BYTES // 8
        ):
            texts = self.spellings(id_lists[block])
            stripped = pc.binary_replace_slice(texts, 0, len(self.prefix), "")
            decoded_blocks.append(
                pc.if_else(pc.starts_with(texts, self.prefix), stripped, texts)
            )
        return pa.concat_arrays(decoded_blocks).cast(pa.binary())

    def spellings(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        pieces = self.surfaces.take(
            np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        )
        offsets = np.append(
            0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()),
            _EMPTY_BYTES,
        )


def _map_texts(convert: Callable[[bytes], bytes], texts: pa.Array) -> pa.Array:
    return pa.array(
        (text and convert(text) for text in texts.cast(pa.binary()).to_pylist()),
        pa.binary(),
    )


def _lookup_word_indices(lexicon: pa.Table, words: pa.DictionaryArray) -> np.ndarray:
    """Return each word's lexicon row index, or -1. Only the smaller side, the block's distinct words, is hashed."""
    dict_indices = (
        pc.index_in(lexicon["word"], words.dictionary).fill_null(-1).to_numpy()
    )
    row_indices = np.full(len(words.dictionary), -1)
    row_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)
    return row_indices[words.indices]


def _repartition_by_word(df: DataFrame, num_words: int) -> DataFrame:
    """Repartition by word, sizing partitions by word count because words are small but expensive to segment."""
    spark = df.sparkSession
    return df.repartition(
        min(max(num_words // _WORDS_PER_TASK, cores(spark)), get_max_tasks(spark)),
        "word",
    )


def _encode_frequent_words(
    texts: DataFrame, tokenizer: _PreTokenizer, vocabulary: Vocabulary
) -> tuple[pa.Table, int]:
    """Return ``(word, ids)`` for the most frequent words that fit a broadcast, and an estimated count of the rest."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partials = (
                (words.dictionary, np.bincount(words.indices))
                for _, words, _ in tokenizer.blocks(batch["text"])
            )
            block_words, block_counts = zip(*partials)
            distinct = pa.concat_arrays(block_words).dictionary_encode()
            freqs = np.bincount(distinct.indices, np.concatenate(block_counts)).astype(
                np.int64
            )
            # Words that occur only once in a batch are not broadcast candidates, so count them under a null key.
            repeated = np.flatnonzero(
                (freqs > 1) & ~tokenizer.overlong(distinct.dictionary)
            )
            words = pa.concat_arrays(
                [
                    distinct.dictionary.take(repeated).cast(pa.string()),
                    pa.nulls(1, pa.string()),
                ]
            )
            yield pa.record_batch(
                {
                    "word": words,
                    "uses": np.append(freqs[repeated], len(freqs) - len(repeated)),
                }
            )

    counts = (
        texts.mapInArrow(count_words, "word string, uses bigint")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    counts = checkpoint(
        counts.withColumn("level", F.expr("IF(word IS NULL, 0, length(bin(uses)))"))
    )
    aggs = (
        F.count("*"),
        F.sum("uses"),
        F.expr("coalesce(sum(12 + 5 * octet_length(word)), 0)"),
    )

    remaining_bytes = get_setting(texts.sparkSession, BROADCAST_BYTES)
    min_level = 64
    num_frequent = 0
    rare_freq = 0
    for level, num_words, freq, max_bytes in sorted(
        counts.groupBy("level").agg(*aggs).collect(), reverse=True
    ):
        remaining_bytes -= max_bytes
        if level and remaining_bytes >= 0:
            min_level = level
            num_frequent = num_frequent + num_words
        else:
            rare_freq += freq
    frequent_words = counts.filter(F.col("level") >= min_level).selectExpr(
        "word", "0 AS part"
    )
    segmented = segment_words(
        _repartition_by_word(frequent_words, num_frequent), vocabulary
    ).drop("part")
    return (
        segmented.toArrow().cast(_LEXICON_SCHEMA).combine_chunks(),
        rare_freq // _USES_PER_RARE_WORD,
    )


def _extract_rare_words(
    df: DataFrame, frequent_bc: Broadcast, tokenizer: _PreTokenizer
) -> DataFrame:
    """Extract ``(key, word)`` pairs from ``(key, text)`` rows, skipping overlong words and those in ``frequent_bc``."""

    def find_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, offsets in tokenizer.blocks(batch["text"]):
                is_short = ~tokenizer.overlong(words.dictionary)[words.indices]
                rare_indices = np.flatnonzero(
                    (_lookup_word_indices(frequent_bc.value, words) < 0) & is_short
                )
                keys = batch["key"][block].take(
                    np.searchsorted(offsets, rare_indices, "right") - 1
                )
                rare_words = pa.table(
                    {"key": keys, "word": words.take(rare_indices).cast(pa.string())}
                )
                yield from rare_words.group_by(["key", "word"], False).aggregate(
                    []
                ).to_batches()

    return df.select("key", "text").mapInArrow(
        find_rare_words, "key bigint, word string"
    )


def _encode_overlong_words(
    words: pa.Array, segmenter_bc: Broadcast, tokenizer: _PreTokenizer
) -> pa.Table:
    """Return ``(word, ids)`` for each of a block's distinct words that is overlong."""
    overlong = words.filter(tokenizer.overlong(words))
    ids = [segmenter_bc.value.ids(word.decode()) for word in overlong.to_pylist()]
    return pa.table({"word": overlong, "ids": ids}, schema=_LEXICON_SCHEMA)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, max_word_bytes: int = 512
) -> DataFrame:
    """Replace the text of ``(doc_id, text)`` rows with its piece ``ids``, without BOS or EOS tokens.

    The ids match the SentencePiece library's, except that U+2581 is encoded as bytes rather than treated as a space.
    Encoding is lossless: every row is decoded and compared with its text, and the result is reported in
    ``round_trip``. ``max_word_bytes`` limits the size of the lattices built by a join and does not affect the ids.

    Null text produces null ids, and empty text an empty array. Invalid UTF-8 is replaced with U+FFFD. Duplicate rows
    and rows with a null ``doc_id`` are encoded as usual. Empty input produces empty output.
    """
    tokenizer = _PreTokenizer(vocabulary, max_word_bytes)
    decoder = _Decoder(vocabulary)
    df = docs.select(
        F.struct("*").dropFields("text").alias("row"),
        F.make_valid_utf8("text").alias("text"),
        F.xxhash64("doc_id", "text").alias("key"),
    )
    frequent_lexicon, rare_count = _encode_frequent_words(
        df.select("text"), tokenizer, vocabulary
    )
    frequent_bc = docs.sparkSession.sparkContext.broadcast(frequent_lexicon)
    segmenter_bc = docs.sparkSession.sparkContext.broadcast(
        LongWordSegmenter(vocabulary)
    )

    # Key collisions are harmless: the documents just receive each other's rare words as well.
    part = F.expr(
        f"row_number() OVER (PARTITION BY word ORDER BY key) DIV {_USERS_PER_ROW}"
    )
    rare_words = _repartition_by_word(
        _extract_rare_words(df, frequent_bc, tokenizer), rare_count
    ).withColumn("part", part)
    keys_by_word = rare_words.groupBy("word", "part").agg(
        F.collect_list("key").alias("keys")
    )
    # A word can be decoded from its ids, so shuffle only the ids, using the narrowest type that fits.
    id_type = "smallint" if len(vocabulary.surfaces) <= 1 << 15 else "int"
    segmented = segment_words(keys_by_word, vocabulary).selectExpr(
        "explode(keys) key", f"CAST(ids AS ARRAY<{id_type}>) ids"
    )
    rare_ids_by_key = (
        segmented.repartition("key")
        .groupBy("key")
        .agg(F.collect_set("ids").alias("rare"))
    )

    # Text dominates the shuffle size, and Zstandard output is a third smaller than that of Spark's default codec.
    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        return _map_texts(zstandard.ZstdCompressor(level=1).compress, texts)

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def encode_batch(compressed: pa.Array, rare_ids_per_doc: pa.Array) -> pa.Array:
        encoded_blocks = []
        texts = _map_texts(zstandard.ZstdDecompressor().decompress, compressed)
        for block, words, offsets in tokenizer.blocks(texts):
            rare_ids = (
                rare_ids_per_doc[block]
                .flatten()
                .cast(_LEXICON_SCHEMA.field("ids").type)
            )
            rare = pa.table(
                {"word": decoder.spellings(rare_ids), "ids": rare_ids},
                schema=_LEXICON_SCHEMA,
            )
            lexicon = pa.concat_tables(
                [
                    frequent_bc.value,
                    rare,
                    _encode_overlong_words(words.dictionary, segmenter_bc, tokenizer),
                ]
            )
            per_word = (
                lexicon["ids"]
                .combine_chunks()
                .take(_lookup_word_indices(lexicon, words))
            )
            ids = pa.ListArray.from_arrays(
                per_word.offsets.take(offsets),
                per_word.values,
                mask=texts[block].is_null(),
            )
            round_trip_ok = pc.equal(decoder.decode(ids), texts[block]).fill_null(True)
            encoded_blocks.append(
                pa.StructArray.from_arrays([ids, round_trip_ok], ["ids", "round_trip"])
            )
        return pa.concat_arrays(encoded_blocks)

    joined = df.withColumn("text", compress("text")).join(
        rare_ids_by_key, "key", "left"
    )
    encoded = joined.select("row", encode_batch("text", "rare").alias("spelt")).select(
        "row", "spelt.*"
    )
    return unpack_columns(encoded, "ids", "round_trip")


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids into text. A null array decodes to null.

    BOS and EOS tokens are dropped. Null or unknown ids decode to the model's unknown token, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    decoder = _Decoder(vocabulary)

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return F.make_valid_utf8(decode_batch(ids).cast("string"))
