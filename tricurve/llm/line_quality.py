"""A document quality classifier that scores each line using its neighbours as context.

The model is a linear-chain conditional random field (CRF; Lafferty et al., 2001) over the labels bad and good. A line's
emission score combines its own terms and surface features with the surface features of the adjacent lines, and
transition weights link consecutive labels. Forward-backward gives each line's probability of being good, and the
document score is the length-weighted mean of these probabilities.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricurve.functions.matrices import from_matrix, to_matrix
from tricurve.llm.fitting import logistic, minimise
from tricurve.llm.frames import pack_columns, unpack_columns
from tricurve.llm.texts import Lines, Words, text_blocks

_CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "pause": ".,;:",
    "shout": "!?",
    "symbol": "#$%&*+<=>@\\^_`{|}~",
}
_SENTENCE_ENDS = list(b".!?\"')")
_SHORT_WORD_LENGTH = 3
_TERM_BUCKETS = 1 << 16

# Prior log-odds that a line is good.
_GOOD_LINE_BIAS = 2.0
_L2_PENALTY = 1.0
_MAX_ITERATIONS = 80


class LineFeatures(NamedTuple):
    """Per-line data for a batch of texts: text index, count of characters in words, features and hashed terms."""

    text: np.ndarray
    chars: np.ndarray
    features: np.ndarray
    terms: pa.ListArray


def _hash_terms(
    words: Words, word_ids: np.ndarray, line_word_keys: np.ndarray, num_lines: int
) -> pa.ListArray:
    """Return the hash buckets of each line's distinct words. ``line_word_keys`` must be sorted."""
    indices = np.zeros(word_ids.max(initial=-1) + 1, np.int64)
    indices[word_ids] = np.arange(len(word_ids))
    word_bytes = (
        words.joined[start:end]
        for start, end in zip(words.starts[indices].data, words.ends[indices].data)
    )
    buckets = (
        np.fromiter(map(zlib.crc32, word_bytes), np.uint32, len(indices))
        % _TERM_BUCKETS
    )
    distinct_keys = line_word_keys[np.diff(line_word_keys, prepend=-1) != 0]
    offsets = np.searchsorted(distinct_keys, np.arange(num_lines + 1) << 32)
    return pa.ListArray.from_arrays(
        offsets, buckets[distinct_keys & 0xFFFFFFFF].astype(np.int32)
    )


def extract_line_features(texts: list[bytes]) -> LineFeatures:
    """Extract features for each line that contains at least one word."""
    words = Words(texts)
    lines = Lines(words)
    word_ids = words.ids()
    word_lengths = words.lengths()
    chars = lines.sums(word_lengths)
    counts = lines.word_counts

    class_table = bytearray(256)
    for class_id, members in enumerate(_CHARACTER_CLASSES.values(), 1):
        for byte in members.encode():
            class_table[byte] = class_id
    classes = np.frombuffer(words.joined.translate(class_table), np.uint8)
    class_masks = {
        name: classes == class_id for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }
    class_ratios = [
        np.add.reduceat(mask, lines.starts, dtype=np.int32) / chars
        for mask in class_masks.values()
    ]

    line_word_keys = np.repeat(np.arange(len(counts)), counts) << 32 | word_ids
    sorted_keys = np.sort(line_word_keys)
    word_flags = [
        word_lengths <= _SHORT_WORD_LENGTH,
        class_masks["upper"][words.starts],
        class_masks["symbol"][words.starts],
        class_masks["symbol"][words.ends - 1] | class_masks["shout"][words.ends - 1],
        np.diff(line_word_keys, prepend=-1) == 0,
        np.diff(sorted_keys, prepend=-1) == 0,
    ]
    features = [
        *class_ratios,
        *(lines.sums(flags) / counts for flags in word_flags),
        np.log(counts) / 4,
        np.log(np.maximum(chars, 1) / counts) / 2,
        np.isin(
            words.data[words.ends[lines.first_word + counts - 1] - 1], _SENTENCE_ENDS
        ),
        lines.repeats_earlier,
    ]
    return LineFeatures(
        lines.text,
        chars,
        np.column_stack(features),
        _hash_terms(words, word_ids, sorted_keys, len(counts)),
    )


class _TermMatrix:
    """A sparse line-by-term matrix with L2-normalised rows."""

    def __init__(self, terms: pa.ListArray):
        self.counts = terms.value_lengths().to_numpy()
        self.buckets = terms.flatten().to_numpy()

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights[self.buckets], np.cumsum(self.counts) - self.counts
        ) / np.sqrt(self.counts)

    def transposed_times(self, line_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.buckets,
            np.repeat(line_values / np.sqrt(self.counts), self.counts),
            _TERM_BUCKETS,
        )


def _with_neighbour_features(features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Add an intercept, boundary flags and adjacent lines' features, reusing a line's own at text boundaries."""
    indices = np.arange(len(features))
    is_end = np.roll(is_start, -1)
    prev_features = features[indices - ~is_start]
    next_features = features[indices + ~is_end]
    return np.column_stack(
        [
            np.ones(len(indices)),
            is_start,
            is_end,
            features,
            prev_features,
            next_features,
        ]
    )


def _log_prefix_products(matrices: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Compute log-space prefix products of the 2 x 2 ``matrices[:, :, line]``, resetting at each chain start.

    This is a recursive prefix scan that multiplies adjacent pairs, so a chain of a million lines takes twenty rounds
    of vectorised operations.
    """

    def log_matmul(
        left: np.ndarray, right: np.ndarray, reset: np.ndarray
    ) -> np.ndarray:
        return np.where(
            reset, right, np.logaddexp(left[:, :1] + right[:1], left[:, 1:] + right[1:])
        )

    num_lines = len(is_start)
    if num_lines < 2:
        return matrices
    pairs = log_matmul(matrices[..., :-1:2], matrices[..., 1::2], is_start[1::2])
    products = matrices.copy()
    products[..., 1::2] = _log_prefix_products(pairs, is_start[:-1:2] | is_start[1::2])
    products[..., 2::2] = log_matmul(
        products[..., 1:-1:2], matrices[..., 2::2], is_start[2::2]
    )
    return products


def _forward(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return forward scores by ``[label, line]``: the log total weight of all paths ending in that label and line."""
    return _log_prefix_products(
        transitions[:, :, None] * ~is_start + emissions, is_start
    )[0]


def forward_backward(
    logits: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each line's probability of being good, the expected transition counts and the log partition function.

    ``logits`` holds each line's emission log-odds, ``transitions[a, b]`` is the log weight of label ``b`` following
    ``a``, and ``is_start`` marks the first line of each chain.
    """
    emissions = np.stack([np.zeros_like(logits), logits])
    is_end = np.roll(is_start, -1)
    forward = _forward(emissions, transitions, is_start)
    backward = _forward(emissions[:, ::-1], transitions.T, is_end[::-1])[:, ::-1]
    label_scores = forward + backward - emissions

    pair_scores = (
        forward[:, None, :-1] + transitions[:, :, None] + backward[None, :, 1:]
    )
    expected = np.exp(
        pair_scores - np.logaddexp(*label_scores[:, 1:]),
        where=~is_start[1:],
        out=np.zeros_like(pair_scores),
    ).sum(axis=2)
    return (
        logistic(label_scores[1] - label_scores[0]),
        expected,
        np.logaddexp(*forward[:, is_end]).sum(),
    )


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: feature weights (None if there was no training data), term weights and 2 x 2 transitions."""

    weights: np.ndarray | None
    term_weights: np.ndarray
    transitions: np.ndarray

    def chances(self, lines: LineFeatures) -> np.ndarray:
        """Return each line's probability of being good."""
        is_start = np.diff(lines.text, prepend=-1) != 0
        feature_logits = (
            _GOOD_LINE_BIAS
            if self.weights is None
            else _with_neighbour_features(lines.features, is_start) @ self.weights
        )
        logits = feature_logits + _TermMatrix(lines.terms).times(self.term_weights)
        return forward_backward(logits, self.transitions, is_start)[0]


def _fit_crf(
    features: np.ndarray, terms: _TermMatrix, labels: np.ndarray, is_start: np.ndarray
) -> LineModel:
    """Fit the CRF by maximising the L2-regularised log-likelihood of the labelled chains."""
    observed = np.bincount((2 * labels[:-1] + labels[1:])[~is_start[1:]], minlength=4)
    # Centre the features so that only the intercept models the base rate, which speeds up convergence.
    means = np.append(0, features[:, 1:].mean(axis=0))
    features -= means
    prior = np.zeros(len(means) + _TERM_BUCKETS + 4)
    split_indices = [len(means), -4]
    prior[0] = _GOOD_LINE_BIAS

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        (weights, term_weights, transitions), delta = (
            np.split(params, split_indices),
            params - prior,
        )
        logits = features @ weights + terms.times(term_weights)
        probs, expected, log_partition = forward_backward(
            logits, transitions.reshape(2, 2), is_start
        )
        loss = (
            log_partition
            - logits @ labels
            - transitions @ observed
            + _L2_PENALTY * (delta @ delta) / 2
        )
        gradients = (
            (probs - labels) @ features,
            terms.transposed_times(probs - labels),
            expected.ravel() - observed,
        )
        return loss, np.concatenate(gradients) + _L2_PENALTY * delta

    weights, term_weights, transitions = np.split(
        minimise(loss_and_gradient, prior, _MAX_ITERATIONS), split_indices
    )
    weights[0] -= weights @ means
    return LineModel(weights, term_weights, transitions.reshape(2, 2))


def _extract_labelled_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for texts in text_blocks(batch["text"]):
            lines = extract_line_features(texts)
            line_idx = np.arange(len(lines.text)) - np.searchsorted(
                lines.text, lines.text
            )
            doc_cols = {
                name: batch[name].take(offset + lines.text) for name in ("draw", "good")
            }
            yield pa.record_batch(
                doc_cols
                | {
                    "line": line_idx,
                    "features": from_matrix(lines.features),
                    "terms": lines.terms,
                }
            )
            offset += len(texts)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 5000,
    max_lines: int = 200_000,
    max_words: int = 4_000_000,
) -> LineModel:
    """Train on the ``(doc_id, text)`` rows that have a ``quality`` of 0 or 1 in ``labels``.

    Up to ``max_docs`` labelled documents are sampled by hash, then capped at ``max_lines`` lines and ``max_words``
    words in total. Each line inherits its document's label. Every third document is appended to the previous chain so
    that the CRF also sees label changes within a chain. Other label values are ignored, and conflicting labels for an
    id resolve to the lower one. With no labelled lines, the model scores every line with the prior probability, 0.88.
    """
    doc_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("good")
    ).filter("good IN (0, 1)")
    doc_labels = doc_labels.groupBy("doc_id").agg(F.min("good").alias("good"))
    sample = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_docs)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    lines = texts.selectExpr(
        "xxhash64(doc_id, text) AS draw", "good", "make_valid_utf8(text) AS text"
    ).mapInArrow(
        _extract_labelled_lines,
        "draw bigint, good int, line bigint, features array<double>, terms array<int>",
    )
    cumulative_words = F.sum(F.size("terms")).over(Window.orderBy("draw", "line"))
    sampled_lines = (
        lines.dropDuplicates(["draw", "line"]).orderBy("draw", "line").limit(max_lines)
    )
    table = (
        sampled_lines.withColumn("words", cumulative_words)
        .filter(F.col("words") <= max_words)
        .toArrow()
    )
    if not table.num_rows:
        return LineModel(None, np.zeros(_TERM_BUCKETS), np.zeros((2, 2)))

    is_doc_start = table["line"].to_numpy() == 0
    features = _with_neighbour_features(to_matrix(table["features"]), is_doc_start)
    is_chain_start = is_doc_start & (np.cumsum(is_doc_start) % 3 != 0)
    return _fit_crf(
        features,
        _TermMatrix(table["terms"].combine_chunks()),
        table["good"].to_numpy(),
        is_chain_start,
    )


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 for each ``text``, and ``line_scores`` for its lines that contain a word.

    Scores use the full text and no other column, so duplicate rows get the same score. Text that is null, empty or has
    no words gets a score of 0 and no line scores. Empty input returns an empty result.
    """

    @F.arrow_udf("score double, line_scores array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        results = []
        for block in text_blocks(texts):
            lines = extract_line_features(block)
            probs = model.chances(lines)
            good_chars, total_chars = (
                np.bincount(lines.text, weights, len(block))
                for weights in (lines.chars * probs, lines.chars)
            )
            line_scores = pa.ListArray.from_arrays(
                np.searchsorted(lines.text, np.arange(len(block) + 1)), probs
            )
            # Round away floating-point differences that depend on a text's position in its block.
            scores = np.round(good_chars / np.maximum(total_chars, 1), 9)
            results.append(
                pa.StructArray.from_arrays(
                    [scores, line_scores], ["score", "line_scores"]
                )
            )
        return pa.concat_arrays(results)

    scored = pack_columns(docs, judged=score_texts(F.make_valid_utf8("text"))).select(
        "row", "judged.*"
    )
    return unpack_columns(scored, "score", "line_scores")
