"""Repetition-based text quality rules.

The metrics follow Rae et al., "Scaling Language Models" (2021): the fraction of a text's characters in duplicate word
n-grams, for several n, and in duplicate lines. Each text is evaluated independently, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricurve.llm.frames import pack_columns, unpack_columns
from tricurve.llm.texts import Lines, Words, splitmix64, text_blocks

SYMBOLS = b"#*$%&|<>"

_ROLLING_HASH_BASE = np.uint64(0xD1342543DE82EF95)
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to be kept. Shares are fractions of the total characters in its words.

    ``max_ngram_shares`` counts every occurrence of a repeated n-gram, including the first, so a passage that appears
    twice is counted twice. ``max_line_share`` counts only lines that duplicate an earlier line.
    """

    min_words: int = 20
    window: int = 8
    max_window_percent: int = 30
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.5, 5: 0.35, 7: 0.32, 10: 0.3}
    )
    max_line_share: float = 0.2
    max_symbol_share: float = 0.1


def find_repeated_ngrams(words: Words, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
    """For n from 2 to ``max_n``, yield n and the start word indices of n-grams that repeat within their text.

    A rolling hash is seeded with the text index and extended by one word for each n. An n-gram can repeat only if its
    prefix does, so most candidates are pruned in the first iteration.
    """
    word_hashes = splitmix64(words.ids())
    starts = np.arange(len(word_hashes))
    hashes = splitmix64(~np.arange(len(words.per_text)))[words.text] + word_hashes
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= words.until_text_end[words.text[starts]]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _ROLLING_HASH_BASE + word_hashes[starts + n - 1]
        order = np.argsort(hashes)
        duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
        is_repeated = np.zeros(len(starts), bool)
        is_repeated[order[duplicate_indices]] = is_repeated[
            order[duplicate_indices + 1]
        ] = True
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts


def _compute_block_metrics(
    texts: list[bytes], window: int, ngram_sizes: list[int]
) -> dict[str, np.ndarray]:
    words = Words(texts)
    lines = Lines(words)
    word_lengths = words.lengths()
    char_offsets = np.append(0, np.cumsum(word_lengths))

    def sum_by_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    line_chars = lines.sums(word_lengths)
    metrics = {
        "n_words": words.per_text,
        "word_chars": sum_by_text(lines.text, line_chars),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts], np.int64
        ),
        "n_lines": sum_by_text(lines.text),
        "n_dup_lines": sum_by_text(lines.text[lines.repeats_earlier]),
        "dup_line_chars": sum_by_text(lines.text, line_chars * lines.repeats_earlier),
    }
    for n, starts in find_repeated_ngrams(words, max([window, *ngram_sizes])):
        # Clip each n-gram at the start of the next so that overlapping words are counted once.
        ends = np.minimum(starts + n, np.append(starts, len(word_lengths))[1:])
        if n == window:
            metrics["n_repeat_words"] = sum_by_text(words.text[starts], ends - starts)
        if n in ngram_sizes:
            metrics[f"dup_{n}gram_chars"] = sum_by_text(
                words.text[starts], char_offsets[ends] - char_offsets[starts]
            )
    return metrics


def _within_limits(rules: QualityRules) -> Column:
    limits = {
        f"dup_{n}gram_chars": share for n, share in rules.max_ngram_shares.items()
    }
    limits |= {
        "dup_line_chars": rules.max_line_share,
        "n_symbols": rules.max_symbol_share,
    }
    return F.expr(
        " AND ".join(
            f"{name} <= {share!r} * word_chars" for name, share in limits.items()
        )
    )


def apply_quality_rules(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for the ``text`` column, along with the ``base_failed`` and ``kept`` flags.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` and ``dup_line_chars`` (duplicates of an earlier line), ``n_repeat_words`` (words in a repeated
    window) and ``dup_<n>gram_chars``. A text fails the base rules if it is too short or has too many words in repeated
    windows. It is kept if it passes the base rules and all share thresholds; a value exactly at its threshold passes.

    Null or empty texts have all-zero metrics and fail. Long texts are not truncated, and duplicate rows get the same
    result. Empty input returns an empty DataFrame.
    """
    ngram_sizes = sorted(rules.max_ngram_shares)
    if min([rules.window, *ngram_sizes]) < 2:
        raise ValueError("an n-gram has at least two words")
    metric_names = [*_COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in ngram_sizes)]

    @F.arrow_udf(", ".join(f"{name} bigint" for name in metric_names))
    def measure_repetition(texts: pa.Array) -> pa.Array:
        block_metrics = [
            _compute_block_metrics(block, rules.window, ngram_sizes)
            for block in text_blocks(texts)
        ]
        return pa.StructArray.from_arrays(
            [
                np.concatenate([metrics[name] for metrics in block_metrics])
                for name in metric_names
            ],
            metric_names,
        )

    flagged_df = (
        pack_columns(docs_df, measures=measure_repetition(F.col("text").cast("string")))
        .select("row", "measures.*")
        .withColumn(
            "base_failed",
            F.expr(
                f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_window_percent} * n_words"
            ),
        )
        .withColumn("kept", ~F.col("base_failed") & _within_limits(rules))
    )
    return unpack_columns(flagged_df, *metric_names, "base_failed", "kept")
