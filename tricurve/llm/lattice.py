"""Subword segmentation using joins and an array aggregate.

Every substring of a word, up to the maximum piece length, is joined to the vocabulary table. The matches form the
edges of the word's lattice. A Viterbi pass visits them by end position and keeps the best path to each position.

For a unigram model, the best path has the highest total score. BPE scores only encode merge priority, so maximising
their sum does not give the BPE encoding. Instead, the best path is the one produced by applying the merges: a longer
final piece is preferred if it merges the current one with a symbol that no earlier merge has consumed.
"""

from array import array
from functools import cached_property

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricurve.llm.pieces import Vocabulary

# ``best[i]`` is the index of the last edge on the best path over the first i characters, ``totals[i]`` is that path's
# score, and ``last`` is the index of the best edge so far into the next position. Edges with the same end position are
# sorted shortest first. Spark copies the state at every step, so it stores back-pointers rather than full paths.
_VITERBI_SQL_TEMPLATE = """
aggregate(
    sequence(0, size(edges) - 1),
    named_struct('best', array(0), 'totals', array(0F), 'last', 0),
    (state, edge) -> CASE
        WHEN edges[edge].stop > size(state.best)
            THEN named_struct('best', state.best || array(state.last), 'totals', {totals}, 'last', edge)
        WHEN {better} THEN named_struct('best', state.best, 'totals', state.totals, 'last', edge)
        ELSE state
    END,
    state -> aggregate(
        reverse(state.best),
        named_struct('start', edges[state.last].start, 'ids', array(edges[state.last].id)),
        (rest, edge) -> IF(
            edges[edge].stop = rest.start,
            named_struct('start', edges[edge].start, 'ids', array(edges[edge].id) || rest.ids),
            rest),
        rest -> rest.ids))
"""

# Unigram ties go to the longest final piece, and BPE ties to the leftmost merge. BPE does not need total scores.
_BEST_PATH_SCORE_SQL = "state.totals[edges[state.last].start] + edges[state.last].score"
_UNIGRAM_PATH_SQL = _VITERBI_SQL_TEMPLATE.format(
    totals=f"state.totals || array({_BEST_PATH_SCORE_SQL})",
    better=f"state.totals[edges[edge].start] + edges[edge].score >= {_BEST_PATH_SCORE_SQL}",
)
_BPE_PATH_SQL = _VITERBI_SQL_TEMPLATE.format(
    totals="state.totals",
    better="""edges[edge].seam = edges[state.last].start
        AND edges[edge].score > try_element_at(edges[state.best[edges[edge].seam]].tails, edges[edge].left)""",
)

# An out-of-vocabulary character uses its negated position as a placeholder id until the path is known.
_BYTE_FALLBACK_SQL = """IF(array_min(path) >= 0, path, flatten(transform(path, id -> IF(id >= 0, array(id), transform(
    regexp_extract_all(hex(substring(word, -id, 1)), '..', 0), byte -> {first_byte_id} + int(conv(byte, 16, 10)))))))"""


def build_lattice_edges(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per lattice ``edge``: a substring of ``word`` that is a vocabulary piece or a single character."""
    max_piece_length = pc.max(pc.utf8_length(vocabulary.pieces["piece"])).as_py()
    substrings = (
        words.withColumn("stop", F.expr("explode(sequence(1, length(word)))"))
        .withColumn(
            "length", F.expr(f"explode(sequence(1, least(stop, {max_piece_length})))")
        )
        .withColumn("piece", F.expr("substring(word, stop - length + 1, length)"))
    )
    pieces = F.broadcast(words.sparkSession.createDataFrame(vocabulary.pieces))
    edge_sql = f"""struct(
        stop, length, stop - length AS start, stop - length + left AS seam, left, tails, coalesce(id, -stop) AS id,
        coalesce(score, float({vocabulary.unknown_score!r})) AS score) AS edge"""
    matched = substrings.join(pieces, "piece", "left").filter(
        "id IS NOT NULL OR length = 1"
    )
    return matched.selectExpr(*words.columns, edge_sql)


def segment_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a column of piece ``ids``. Rows must be unique by ``(word, part)``, and words must be short and non-empty.

    If the input is partitioned by word, edges are generated and aggregated in the same task without a shuffle.
    Pre-sorting the words reduces the cost of grouping the much larger number of edges.
    """
    edges = build_lattice_edges(words.sortWithinPartitions("word", "part"), vocabulary)
    # Keep the other columns' values only on each word's first edge.
    other_cols = words.drop("word", "part").columns
    edges = edges.withColumns(
        {name: F.when(F.col("edge.stop") == 1, F.col(name)) for name in other_cols}
    )
    other_aggs = (F.first(name, ignorenulls=True).alias(name) for name in other_cols)
    lattices = edges.groupBy("word", "part").agg(
        F.sort_array(F.collect_list("edge")).alias("edges"), *other_aggs
    )
    path_sql = _BPE_PATH_SQL if vocabulary.merges else _UNIGRAM_PATH_SQL
    ids_sql = _BYTE_FALLBACK_SQL.format(first_byte_id=vocabulary.first_byte_id)
    return lattices.withColumn("path", F.expr(path_sql)).selectExpr(
        *words.columns, f"{ids_sql} AS ids"
    )


class LongWordSegmenter:
    """The same Viterbi pass run in Python within a task. It is linear in word length; the SQL version is quadratic."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.longest = pc.max(pc.utf8_length(vocabulary.pieces["piece"])).as_py()

    @cached_property
    def _pieces(self) -> dict[str, dict]:
        return {row["piece"]: row for row in self.vocabulary.pieces.to_pylist()}

    def ids(self, word: str) -> list[int]:
        """Return the word's piece ids, using byte fallback for out-of-vocabulary characters."""
        lengths = (
            self._reached_by_merging(word)
            if self.vocabulary.merges
            else self._highest_total(word)
        )
        reversed_ids, stop = [], len(word)
        while stop:
            piece, stop = word[stop - lengths[stop] : stop], stop - lengths[stop]
            if piece in self._pieces:
                reversed_ids.append(self._pieces[piece]["id"])
            else:
                reversed_ids.extend(
                    self.vocabulary.first_byte_id + byte
                    for byte in reversed(piece.encode())
                )
        return reversed_ids[::-1]

    def _reached_by_merging(self, word: str) -> array:
        """Return the length of the last piece on the BPE path to each position."""
        pieces, lengths = self._pieces, array("i", [0])
        for stop in range(1, len(word) + 1):
            last_len = 1
            for length in range(2, min(stop, self.longest) + 1):
                if (edge := pieces.get(word[stop - length : stop])) and (
                    left_len := edge["left"]
                ) == length - last_len:
                    boundary = stop - last_len
                    previous = pieces.get(word[boundary - lengths[boundary] : boundary])
                    if (
                        previous
                        and left_len <= lengths[boundary]
                        and edge["score"] > previous["tails"][left_len - 1]
                    ):
                        last_len = length
            lengths.append(last_len)
        return lengths

    def _highest_total(self, word: str) -> array:
        """Return the length of the last piece on the highest-scoring unigram path to each position."""
        pieces = self._pieces
        unknown = {"score": self.vocabulary.unknown_score}
        lengths = array("i", [0])
        totals = np.zeros(len(word) + 1, np.float32)
        for stop in range(1, len(word) + 1):
            totals[stop], last_len = max(
                (totals[stop - length] + edge["score"], length)
                for length in range(1, min(stop, self.longest) + 1)
                if (
                    edge := pieces.get(
                        word[stop - length : stop], unknown if length == 1 else None
                    )
                )
            )
            lengths.append(last_len)
        return lengths
