"""Data structures for a grid cell, the unit of work of a search task."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from copy import copy
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from tricurve.functions.matrices import row_norms, to_matrix, normalise_rows
from tricurve.functions.vectors import LENGTH_MISMATCH_MESSAGE

TRIPLE_SCHEMA = "target {target}, key1 {key}, key2 {key}, score double"


class Cell:
    """A tile of targets and one or two tiles of candidates.

    Both sides are sorted by key, so index order matches key order regardless of the input row order.
    """

    def __init__(self, table: pa.Table):
        self.number = table["cell"][0].as_py()
        self.target_rows = table.filter(table["target"].is_valid()).sort_by("target")
        self.candidate_rows = table.filter(table["key"].is_valid()).sort_by("key")
        self.target_keys = self.target_rows["target"].combine_chunks()
        self.keys = self.candidate_rows["key"].combine_chunks()
        self.targets = to_matrix(self.target_rows["vec"])
        self.candidates = to_matrix(self.candidate_rows["vec"])
        self.pair_work: dict | None = None
        if self.has_both_sides and self.targets.shape[1] != self.candidates.shape[1]:
            raise ValueError(LENGTH_MISMATCH_MESSAGE)

    @property
    def has_both_sides(self) -> bool:
        """Whether the cell has both targets and candidates. Hash partitioning can leave a tile empty."""
        return len(self.targets) > 0 and len(self.candidates) > 0

    @property
    def has_dots(self) -> bool:
        """Whether ``dots`` is already cached."""
        return "dots" in vars(self)

    @cached_property
    def unit_targets(self) -> np.ndarray:
        """The targets normalised to unit length. Zero vectors become NaN and get no score."""
        return normalise_rows(self.targets)

    @cached_property
    def norms(self) -> np.ndarray:
        """The norm of each candidate."""
        return row_norms(self.candidates)

    @cached_property
    def dots(self) -> np.ndarray:
        """The dot products of the candidates (rows) with the unit targets (columns)."""
        return self.candidates @ self.unit_targets.T

    @cached_property
    def gram(self) -> np.ndarray:
        """The Gram matrix (pairwise dot products) of the candidates."""
        return self.of_pairs("gram", lambda: self.candidates @ self.candidates.T)

    def of_pairs(self, cache_key: Hashable, compute: Callable[[], Any]) -> Any:
        """Return a result that depends only on the candidates, computing it unless it is in a ``PairCache``."""
        cache = {} if self.pair_work is None else self.pair_work
        if cache_key not in cache:
            cache[cache_key] = compute()
        return cache[cache_key]

    def matrices(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the target and candidate matrices for an array column."""
        return to_matrix(self.target_rows[column]), to_matrix(
            self.candidate_rows[column]
        )

    def with_targets(self, targets: np.ndarray) -> "Cell":
        """Return a shallow copy of this cell with its target vectors replaced."""
        new_cell = copy(self)
        new_cell.targets, new_cell.unit_targets = targets, normalise_rows(targets)
        new_cell.gram = self.gram
        new_cell.dots = self.candidates @ new_cell.unit_targets.T
        return new_cell

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes ``first < second`` of this cell's candidate pairs, in key order.

        Each candidate row holds its own ``tile`` and its ``partner`` tile in this cell, which may be the same.
        """
        tile, partner = (
            self.candidate_rows[column].to_numpy() for column in ("tile", "partner")
        )
        return self.of_pairs(
            "pairs", lambda: np.nonzero(np.triu(partner[:, None] == tile, 1))
        )


class PairCache:
    """Caches pairwise results across a task's consecutive cells that have the same candidates."""

    def __init__(self) -> None:
        self._candidates: pa.Table | None = None
        self._work: dict = {}

    def lend_to(self, cell: Cell) -> None:
        """Attach the cache to ``cell``, invalidating it first if the candidates have changed."""
        candidates = cell.candidate_rows.drop_columns("cell")
        if not candidates.equals(self._candidates):
            self._work = {}
        self._candidates, cell.pair_work = candidates, self._work


class Triples(NamedTuple):
    """Scored triples, as indexes into the targets and candidates of a cell."""

    target: np.ndarray
    first: np.ndarray
    second: np.ndarray
    score: np.ndarray

    @classmethod
    def concat(cls, batches: Iterable["Triples"]) -> "Triples":
        """Concatenate zero or more batches of triples."""
        empty = np.empty(0, np.intp)
        return cls(
            *map(np.concatenate, zip((empty, empty, empty, np.empty(0)), *batches))
        )

    def take(self, indexer: np.ndarray | slice) -> "Triples":
        """Select triples by index array, boolean mask or slice."""
        return type(self)(*(field[indexer] for field in self))

    def named(self, cell: Cell) -> dict:
        """Resolve the indexes to keys and return the columns of ``TRIPLE_SCHEMA``."""
        key1 = cell.keys.take(self.first)
        key2 = cell.keys.take(self.second)
        return {
            "target": cell.target_keys.take(self.target),
            "key1": key1,
            "key2": key2,
            "score": self.score,
        }


def slices(total: int, batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``batch_size`` elements that cover ``range(total)``."""
    return (slice(start, start + batch_size) for start in range(0, total, batch_size))
