"""Executor-side text utilities that represent a batch of texts as a single NumPy array of UTF-8 bytes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK_BYTES = 1 << 20


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield one or more consecutive slices whose ``sizes``, excluding the first item, sum to at most ``limit``."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``start .. start + size - 1`` into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(sizes) + sizes)[range_ids],
    )


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def text_blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield whole texts in blocks of about 1 MB to bound the size of intermediate arrays."""
    texts = as_bytes(texts)
    return (
        texts[block].to_pylist()
        for block in split_by_size(pc.binary_length(texts).to_numpy(), _BLOCK_BYTES)
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


class Words:
    """Words stored as byte spans into the concatenated texts, delimited by ASCII whitespace (space and 0x09-0x0D)."""

    def __init__(self, texts: list[bytes]):
        self.joined = b"\n".join([*texts, b""])
        self.data = np.frombuffer(self.joined, np.uint8)
        self.inside = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        boundaries = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
        self.until_text_end = np.searchsorted(self.starts, text_ends)
        self.per_text = np.diff(self.until_text_end, prepend=0)
        self.text = np.repeat(np.arange(len(texts)), self.per_text)

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words, so that identical words share an id."""
        return self.span_ids(self.starts, self.ends)

    def span_ids(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Dictionary-encode spans by their bytes. The spans must be in ascending order."""
        spans_and_gaps = split_at_offsets(
            self.data, np.append(np.column_stack([starts, ends]), len(self.data))
        )
        spans = spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))
        return spans.dictionary_encode().indices.to_numpy().astype(np.int64)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return np.add.reduceat(
            self.inside & (self.data & 0xC0 != 0x80), self.starts, dtype=np.int32
        )


class Lines:
    """Lines that contain at least one of the ``words``. Line feed is the only line terminator."""

    def __init__(self, words: Words):
        ends = np.flatnonzero(words.data == ord("\n"))
        cumulative_counts = np.searchsorted(words.starts, ends)
        counts = np.diff(cumulative_counts, prepend=0)
        has_words = counts > 0
        self.starts = np.append(0, ends + 1)[:-1][has_words]
        self.ends = ends[has_words]
        self.word_counts = counts[has_words]
        self.first_word = cumulative_counts[has_words] - self.word_counts
        self.text = words.text[self.first_word]

        _, first_indices = np.unique(
            self.text << 32 | words.span_ids(self.starts, self.ends), return_index=True
        )
        self.repeats_earlier = np.ones(len(self.text), bool)
        self.repeats_earlier[first_indices] = False

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values by line."""
        return np.add.reduceat(word_values, self.first_word, dtype=np.int64)
