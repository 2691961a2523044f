"""Find and score the triples in a cell that exceed a per-target score threshold (``floors``).

Most triples are pruned using upper bounds that are much cheaper to compute than their scores. The bounds are rigorous,
so there are no false negatives, and every returned score is computed in full double precision.
"""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import cycle, pairwise, starmap

import numpy as np

from tricurve.functions.combiners import Combiner, resolve_combiner
from tricurve.functions.matrices import (
    safe_divide,
    row_cosines,
    row_norms,
    normalise_rows,
)
from tricurve.search.cell import Cell, Triples, slices
from tricurve.search.shares import CACHED_VALUES, NearestTargets, factorize_indices

# Batch sizes for combined vectors: one that fits in the CPU cache, and one for efficient matrix multiplication.
CACHED_ROWS = 32
PAIRS_PER_PRODUCT = 256

# Block size limits, which bound peak memory usage.
_BLOCK_PAIRS = 1 << 14
_BLOCK_TRIPLES = 1 << 21

# If |a + b|^2 is below this fraction of |a|^2 + |b|^2, cancellation loses precision, so the sum is computed directly.
CANCELLATION_THRESHOLD = 1e-3

# Number of DCT components per sketch. Short series keep all their components, which makes the bound tight.
_NUM_DCT_COMPONENTS = 30
_SHORT_SERIES_STEPS = 100

# Pairs are split at the median of each split dimension in turn, until every box holds at most _BOX_PAIRS pairs.
# Bounding boxes cover only the sketch coordinates in _BOX_DIMENSIONS.
_SPLIT_DIMENSIONS = (1, 2, 1, 3, 2, 4, 0)
_BOX_PAIRS = 256
_BOX_DIMENSIONS = (0, 1, 2, 3, 4, 5, -1)

# Above this fraction of unpruned triples, one dense matrix product is faster than scoring them individually.
_DENSITY_THRESHOLD = 0.02

# Minimum pairs per candidate to justify a bound that needs a full pass over candidates and targets.
_PAIRS_PER_CANDIDATE = 10

# Nearest targets per candidate, for cells that use that bound and for cells too small to use it.
_SHALLOW, _DEEP = 32, 200

# Pairs needed to estimate threshold selectivity, and pairs matched to targets per batch with fixed thresholds.
_TRIAL_PAIRS, _FOLLOWED_PAIRS = 8192, 2048

# Below the first threshold, too many pairs pass for pruning to help. No cosine reaches the second, even with rounding.
_LOW_FLOOR, _OUT_OF_REACH = 0.25, 1 + 4e-10

# Skip the full target comparison for candidates whose sketch bound does not exceed this for any target.
_FAR_COSINE = 0.9

# Time steps per segment of a candidate's envelope.
_ENVELOPE_STEPS = 20

_FLOAT32_EPS = float(np.finfo(np.float32).eps)


def rescore(
    triples: Triples, targets: np.ndarray, candidates: np.ndarray, combiner: Combiner
) -> np.ndarray:
    """Recompute the scores of the given triples, e.g. with a different combiner or on different time steps."""
    combine = resolve_combiner(combiner)
    scores = np.empty(len(triples.score))
    for block in slices(len(scores), CACHED_ROWS):
        target, first, second, _ = triples.take(block)
        scores[block] = row_cosines(
            targets[target], combine(candidates[first], candidates[second])
        )
    return scores


class _SketchCache:
    """A lazily populated cache of a cell's pair sketches."""

    def __init__(self, cell: Cell, width: int):
        self._rows = np.full((len(cell.candidates),) * 2, -1, np.int32)
        self._used = 0
        self._sketches = np.empty((len(cell.pairs()[0]), width), np.float32)

    def of(
        self,
        first: np.ndarray,
        second: np.ndarray,
        sketch_fn: Callable[..., np.ndarray],
    ) -> np.ndarray:
        """Return sketches for the given distinct pairs, computing cache misses with ``sketch_fn``."""
        rows = self._rows[first, second]
        misses = np.flatnonzero(rows < 0)
        rows[misses] = self._rows[first[misses], second[misses]] = (
            self._used + np.arange(len(misses))
        )
        self._sketches[rows[misses]] = sketch_fn(first[misses], second[misses])
        self._used += len(misses)
        return self._sketches.take(rows, axis=0)


class Scorer:
    """Finds the triples in a cell that score strictly above their target's threshold, for any combiner.

    The sketch of a unit vector consists of its lowest-frequency DCT coefficients plus the norm of the residual.
    By the Cauchy-Schwarz inequality, the dot product of two sketches is an upper bound on that of their vectors.
    """

    def __init__(self, cell: Cell, combiner: Combiner):
        self.cell = cell
        self.combine = resolve_combiner(combiner)
        self.set_floors(-np.inf)
        self._unwanted = np.full(len(cell.targets), -1)

    def may_skip(self, candidates: np.ndarray) -> None:
        """Set, for each target, the index of a candidate whose pairs may be skipped, or -1 for none."""
        self._unwanted = candidates

    def set_floors(self, floors: float | np.ndarray) -> None:
        """Set a single score threshold for all targets, or one per target."""
        self.floors = np.broadcast_to(
            np.clip(floors, -2.0, 2.0), len(self.cell.targets)
        )

    def blocks(self) -> Iterator[Triples]:
        """Yield triples above the thresholds, by blocks of pairs in key order. Thresholds may rise between blocks."""
        first, second = self.cell.pairs()
        start, block_size = 0, CACHED_ROWS
        while start < len(first):
            yield from self._among(
                first[start : start + block_size], second[start : start + block_size]
            )
            start = start + block_size
            block_size = min(2 * block_size, _BLOCK_PAIRS)

    def _among(self, first: np.ndarray, second: np.ndarray) -> Iterator[Triples]:
        """Yield the triples above the thresholds for one block of pairs, in batches of bounded size."""
        # Batches within a block are not in key order, so they all use the thresholds from the start of the block.
        floors = self.floors
        pair, target, dense_pairs = self._by_sketches(first, second)
        yield self._singly(target, first[pair], second[pair], floors)
        for batch in slices(
            len(dense_pairs), max(CACHED_ROWS, _BLOCK_TRIPLES // len(floors))
        ):
            yield self._with_all_targets(
                first[dense_pairs[batch]], second[dense_pairs[batch]], floors
            )

    def _by_sketches(
        self, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pair and target indices that pass the sketch bound and, separately, pairs with many matches."""
        sketches = self._pair_sketches(first, second)
        floors = _subtract_error_margin(
            self.floors - self._sketch_error, terms=2 * sketches.shape[1] + 2
        )

        # Append the negated threshold as an extra term, so the dot product gives the margin above it.
        targets = np.column_stack([self._target_sketches, -floors])
        matches = [(np.empty(0, np.intp),) * 3]
        for pairs, box_targets in _meetings(sketches, self._target_sketches, floors):
            box_sketches = np.column_stack(
                [sketches.take(pairs, axis=0), np.ones(len(pairs), np.float32)]
            )
            margins = targets.take(box_targets, axis=0) @ box_sketches.T
            has_match = margins.max(axis=1) > 0
            target, pair = _find_nonzero_indices(margins[has_match] > 0)
            is_dense = np.bincount(pair, minlength=len(pairs)) > max(
                1, _DENSITY_THRESHOLD * len(floors)
            )
            matches.append(
                (
                    pairs[pair[~is_dense[pair]]],
                    box_targets[has_match][target[~is_dense[pair]]],
                    pairs[is_dense],
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))

    def _singly(
        self,
        target: np.ndarray,
        first: np.ndarray,
        second: np.ndarray,
        floors: np.ndarray,
    ) -> Triples:
        unscored = Triples(target, first, second, np.empty(len(target)))
        scores = rescore(
            unscored, self.cell.unit_targets, self.cell.candidates, self.combine
        )
        return unscored._replace(score=scores).take(scores > floors[target])

    def _with_all_targets(
        self, first: np.ndarray, second: np.ndarray, floors: np.ndarray
    ) -> Triples:
        """Prefilter full vectors in float32 and score the remaining triples. Used for series too noisy to sketch."""
        scores = self._all_scores(first, second, self._single_precision_targets)
        may_pass = scores > _subtract_error_margin(
            floors, terms=self.cell.targets.shape[1]
        )
        pairs = np.flatnonzero(may_pass.any(axis=1))
        first = first[pairs]
        second = second[pairs]
        may_pass = may_pass[pairs]
        if np.count_nonzero(may_pass) <= _DENSITY_THRESHOLD * may_pass.size:
            pair, target = _find_nonzero_indices(may_pass)
            return self._singly(target, first[pair], second[pair], floors)
        return _select_triples_above(
            self._all_scores(first, second, self.cell.unit_targets),
            floors,
            first,
            second,
        )

    def _pair_sketches(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return sketches of the combined pairs, caching short ones for later cells with the same candidates."""
        cell = self.cell
        num_components = self._waves.shape[1]
        if cell.pair_work is None or num_components > _NUM_DCT_COMPONENTS:
            return self._new_sketches(first, second)
        cache = cell.of_pairs(
            id(self.combine), lambda: _SketchCache(cell, num_components + 1)
        )
        return cache.of(first, second, self._new_sketches)

    def _new_sketches(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        vectors = self._vectors_to_sketch
        dct_basis = self._waves.astype(vectors.dtype, copy=False)
        coordinates = np.empty((len(first), dct_basis.shape[1]))
        squared_norms = np.empty(len(first))
        for block in slices(len(first), CACHED_ROWS * 8 // vectors.itemsize):
            combined = self.combine(vectors[first[block]], vectors[second[block]])
            coordinates[block], squared_norms[block] = combined @ dct_basis, np.vecdot(
                combined, combined
            )
        return _sketches(
            safe_divide(coordinates, np.sqrt(squared_norms)[:, None]),
            self._sketch_error,
        )

    def _all_scores(
        self, first: np.ndarray, second: np.ndarray, unit_targets: np.ndarray
    ) -> np.ndarray:
        scores = np.empty((len(first), len(unit_targets)), unit_targets.dtype)
        for block in slices(len(first), PAIRS_PER_PRODUCT):
            combined = self._combined(first[block], second[block])
            unit_pairs = safe_divide(combined, row_norms(combined)[:, None]).astype(
                scores.dtype, copy=False
            )
            scores[block] = unit_pairs @ unit_targets.T
        return scores

    def _combined(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.combine(self.cell.candidates[first], self.cell.candidates[second])

    @cached_property
    def _vectors_to_sketch(self) -> np.ndarray:
        return self.cell.candidates

    @cached_property
    def _sketch_error(self) -> float:
        """An upper bound on the rounding error in a combined pair's DCT coefficients."""
        num_steps, num_components = self._waves.shape
        return float(
            (np.sqrt(num_components) + 1)
            * (num_steps + 8)
            * np.finfo(self._vectors_to_sketch.dtype).eps
            / 2
        )

    @cached_property
    def _waves(self) -> np.ndarray:
        num_steps = self.cell.targets.shape[1]
        phases = np.outer(
            np.arange(
                num_steps if num_steps <= _SHORT_SERIES_STEPS else _NUM_DCT_COMPONENTS
            ),
            np.arange(num_steps) + 0.5,
        )
        return np.ascontiguousarray(
            normalise_rows(np.cos(np.pi / num_steps * phases)).T
        )

    @cached_property
    def _target_sketches(self) -> np.ndarray:
        return _sketches(self.cell.unit_targets @ self._waves)

    @cached_property
    def _single_precision_targets(self) -> np.ndarray:
        return self.cell.unit_targets.astype(np.float32)


class MinMaxScorer(Scorer):
    """Scorer for the min and max combiners that first prunes pairs dominated by one candidate.

    Series vary widely in magnitude, so one usually exceeds the other at almost every step. Their envelopes bound the
    angle between the combination and the dominant candidate. A pair is pruned if that angle is too small to bring
    the combination close enough to the dominant candidate's nearest target.
    """

    def __init__(self, cell: Cell, combiner: str):
        super().__init__(cell, combiner)
        offsets = np.arange(0, cell.candidates.shape[1], _ENVELOPE_STEPS)
        self._lows, self._highs = (
            ufunc.reduceat(cell.candidates, offsets, axis=1)
            for ufunc in (np.minimum, np.maximum)
        )
        self._levels = self._lows.sum(axis=1)
        self._nearest_angles = np.arccos(self._highest_cosines().clip(-1, 1))

        # For non-negative series, the minimum is zero wherever either candidate is zero, which bounds its cosines.
        self._unsigned = self._lows.min(axis=1) >= 0
        self._ceilings = np.full(len(cell.candidates), np.inf)
        if combiner == "min":
            has_zero_min = self._lows.min(axis=1) == 0
            support_energy = (cell.candidates[has_zero_min] > 0).astype(np.float32) @ (
                self._single_precision_targets**2
            ).T
            self._ceilings[has_zero_min] = np.sqrt(self._at_most(support_energy))

    def _highest_cosines(self) -> np.ndarray:
        """Return an upper bound on each candidate's cosine similarity to any target."""
        cell = self.cell
        if cell.has_dots:
            return safe_divide(np.fmax.reduce(cell.dots, axis=1), cell.norms)
        unit_candidates = normalise_rows(cell.candidates)
        upper_bounds = self._at_most(
            _sketches(unit_candidates @ self._waves) @ self._target_sketches.T
        )
        is_near = upper_bounds > _FAR_COSINE
        upper_bounds[is_near] = self._at_most(
            unit_candidates[is_near].astype(np.float32)
            @ self._single_precision_targets.T
        )
        return upper_bounds

    def _at_most(self, products: np.ndarray) -> np.ndarray:
        """Return the row-wise maximum of float32 dot products of unit vectors, plus the worst-case rounding error."""
        return (
            np.fmax.reduce(products, axis=1).astype(float)
            + (self.cell.targets.shape[1] + 8) * _FLOAT32_EPS
        )

    def _among(self, first: np.ndarray, second: np.ndarray) -> Iterator[Triples]:
        is_pruned = self._hopeless(first, second)
        return super()._among(first[~is_pruned], second[~is_pruned])

    def _hopeless(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        min_floor = self.floors.min()
        smaller, larger = np.where(
            self._levels[first] < self._levels[second], (first, second), (second, first)
        )
        dominant = larger if self.combine is np.maximum else smaller
        overlap = np.empty(len(first))
        for batch in slices(len(first), 2 * PAIRS_PER_PRODUCT):
            excess = self._highs.take(smaller[batch], axis=0)
            excess -= self._lows.take(larger[batch], axis=0)
            overlap[batch] = row_norms(np.maximum(excess, 0, out=excess))
        sine_bound = safe_divide(
            np.sqrt(_ENVELOPE_STEPS) * overlap, self.cell.norms[dominant]
        )
        max_angle = (
            np.arcsin(np.minimum(sine_bound, 1))
            + np.arccos(min_floor.clip(-1, 1))
            + 1e-6
        )
        below_floor = (
            np.minimum(self._ceilings[first], self._ceilings[second]) < min_floor
        )
        exceeds_max_angle = (sine_bound < 1) & (
            self._nearest_angles[dominant] > max_angle
        )
        return exceeds_max_angle | (
            below_floor & self._unsigned[first] & self._unsigned[second]
        )

    @cached_property
    def _vectors_to_sketch(self) -> np.ndarray:
        """The candidates, downcast to float32 if their squares fit. This is safe because rounding preserves order."""
        magnitudes = np.abs(self.cell.candidates)
        fits_float32 = (
            (magnitudes == 0) | ((magnitudes > 1e-12) & (magnitudes < 1e12))
        ).all()
        return (
            self.cell.candidates.astype(np.float32)
            if fits_float32
            else self.cell.candidates
        )


class MeanScorer(Scorer):
    """Scorer for the mean combiner that uses linearity to avoid materialising combined vectors.

    For a unit target x the score is (x.a + x.b) / |a + b|, and |a + b| follows from a.a, b.b and a.b. The bounds in
    ``shares`` prune nearly all triples. The rest are prefiltered in float32 before being scored exactly.
    """

    def __init__(self, cell: Cell):
        super().__init__(cell, "avg")
        self._scored = ~np.isnan(cell.unit_targets[:, :1]).all(axis=1)
        self._first, self._second = cell.pairs()
        self._norms = cell.of_pairs("norms of sums", self._norms_of_sums)
        self._nearest: NearestTargets | None = None
        self._many_pairs = max(
            _TRIAL_PAIRS, _PAIRS_PER_CANDIDATE * len(cell.candidates)
        )
        self._costly_pairs = self._scored_singly = 0

    def blocks(self) -> Iterator[Triples]:
        """Yield triples above the thresholds, using larger blocks when fewer pairs pass.

        Large blocks are the cheapest to prune, but pruning uses the thresholds from the start of the block.
        """
        start, block_size = 0, CACHED_ROWS
        while start < len(self._norms):
            block = slice(start, start + block_size)
            floors = self.floors
            has_low_floor = self._scored & (floors < _LOW_FLOOR)
            use_bounds = self._scored & ~has_low_floor & (floors < _OUT_OF_REACH)
            if has_low_floor.any():
                yield from self._unbounded(block, np.flatnonzero(has_low_floor))
            if use_bounds.any():
                yield from self._bounded(block, use_bounds)
            # These pairs are out of key order, so they come last and use the thresholds from the start of the block.
            nearly_opposite = start + np.flatnonzero(self._norms[block] == 0)
            for batch in slices(len(nearly_opposite), PAIRS_PER_PRODUCT):
                a = self._first[nearly_opposite[batch]]
                b = self._second[nearly_opposite[batch]]
                yield _select_triples_above(
                    self._all_scores(a, b, self.cell.unit_targets), floors, a, b
                )
            start += block_size
            block_size = start * max(
                3,
                (
                    self._many_pairs // (1 + self._costly_pairs)
                    if start >= _TRIAL_PAIRS
                    else 0
                ),
            )

    def _norms_of_sums(self) -> np.ndarray:
        """Return |a + b| for every pair, with 0 for catastrophic cancellation and NaN for two zero vectors."""
        gram = self.cell.gram
        norms = np.empty(len(self._first))
        squared_norms = gram.diagonal().copy()
        for batch in slices(len(norms), _BLOCK_PAIRS):
            a, b = self._first[batch], self._second[batch]
            sum_of_squares = squared_norms.take(a) + squared_norms.take(b)
            square_of_sum = sum_of_squares + 2 * gram.take(a * len(gram) + b)
            square_of_sum[
                ~(square_of_sum > CANCELLATION_THRESHOLD * sum_of_squares)
            ] = 0
            square_of_sum[~(sum_of_squares > 0)] = np.nan
            norms[batch] = np.sqrt(square_of_sum)
        return norms

    def _unbounded(self, block: slice, targets: np.ndarray) -> Iterator[Triples]:
        """Score a block of pairs against the given targets without pruning."""
        pairs = block.start + np.flatnonzero(self._norms[block] > 0)
        rows, (a, b) = factorize_indices(
            np.stack([self._first[pairs], self._second[pairs]]),
            len(self.cell.candidates),
        )
        dots = self.cell.candidates[rows] @ self.cell.unit_targets[targets].T
        self._costly_pairs += len(pairs) * len(targets) // len(self.floors)
        for batch in slices(len(pairs), max(1, CACHED_VALUES // len(targets))):
            scores = dots[a[batch]]
            scores += dots[b[batch]]
            scores /= self._norms[pairs[batch], None]
            matches = _select_triples_above(
                scores,
                self.floors[targets],
                self._first[pairs[batch]],
                self._second[pairs[batch]],
            )
            yield matches._replace(target=targets[matches.target])

    def _bounded(self, block: slice, target_mask: np.ndarray) -> Iterator[Triples]:
        """Prune a block of pairs and score the remainder, in key order and in batches of bounded size."""
        nearest = self._nearest_targets(
            np.where(target_mask, self.floors, np.inf), len(self._norms[block])
        )
        remaining_pairs = self._not_ruled_out(block, nearest)
        cosines = self._cosines
        for batch in slices(len(remaining_pairs), _FOLLOWED_PAIRS):
            pair_indices = remaining_pairs[batch]
            floors = np.where(
                target_mask & (self.floors < _OUT_OF_REACH), self.floors, np.inf
            )
            pairs = np.stack([self._first[pair_indices], self._second[pair_indices]])
            floors_f32 = floors.astype(np.float32)
            weights = (self.cell.norms[pairs] / self._norms[pair_indices]).astype(
                np.float32
            )
            pair, target, unresolved = nearest.hopeful(pairs, weights)
            may_pass = (cosines[pairs[:, pair], target] * weights[:, pair]).sum(
                axis=0
            ) > floors_f32[target]
            yield self._exactly(pair_indices[pair[may_pass]], target[may_pass], floors)

            may_pass = np.empty((len(unresolved), len(floors_f32)), bool)
            for rows in slices(
                len(unresolved), max(1, CACHED_VALUES // len(floors_f32))
            ):
                terms = cosines.take(pairs[:, unresolved[rows]], axis=0)
                terms *= weights[:, unresolved[rows], None]
                np.greater(np.add(*terms, out=terms[0]), floors_f32, out=may_pass[rows])
            for rows in slices(
                len(unresolved), max(1, _BLOCK_TRIPLES // 4 // len(floors_f32))
            ):
                pair, target = _find_nonzero_indices(may_pass[rows])
                self._costly_pairs += np.count_nonzero(np.diff(pair, prepend=-1))
                yield self._exactly(
                    pair_indices[unresolved[rows][pair]], target, floors
                )

    def _nearest_targets(self, floors: np.ndarray, pairs: int = 0) -> NearestTargets:
        """Return the nearest-target index for the given thresholds.

        An index built for lower thresholds stays valid, so it is rebuilt only for enough ``pairs`` to justify the cost.
        """
        is_valid = self._nearest and (floors >= self._nearest.floors).all()
        if not is_valid or (
            pairs > self._many_pairs and (floors > self._nearest.floors).any()
        ):
            num_neighbours = _SHALLOW if len(self._norms) > self._many_pairs else _DEEP
            self._nearest = NearestTargets(
                self._cosines, self.cell.norms, floors, num_neighbours
            )
        return self._nearest

    def _not_ruled_out(self, block: slice, nearest: NearestTargets) -> np.ndarray:
        """Return the indices of the pairs in a block that may exceed at least one threshold."""
        first = self._first[block]
        second = self._second[block]
        norms = self.cell.norms
        slack = nearest.most.take(first)
        slack += nearest.most.take(second)
        slack -= self._norms[block]
        pairs = np.flatnonzero((slack > 0) & (self._norms[block] > 0))
        if len(pairs) > self._many_pairs:
            # The first candidate's partners form the other tile. In this block, candidates after first[-1] are
            # paired only with those in ``first``.
            partners = self._second[self._first == self._first[0]]
            all_candidates = np.arange(len(norms))
            categories = np.isin(all_candidates, partners) + 2 * (
                all_candidates > first[-1]
            )
            first = first.take(pairs)
            second = second.take(pairs)
            slack = slack.take(pairs)
            larger = np.where(norms.take(first) > norms.take(second), first, second)
            pairs = pairs[
                nearest.may_pass(first + second - larger, larger, slack, categories)
            ]
        return block.start + pairs

    def _exactly(
        self, pairs: np.ndarray, target: np.ndarray, floors: np.ndarray
    ) -> Triples:
        """Score triples individually, switching to the full candidate-target product matrix once that is cheaper."""
        cell = self.cell
        a = self._first[pairs]
        b = self._second[pairs]
        self._scored_singly += len(pairs)
        if (
            not cell.has_dots
            and self._scored_singly <= _DENSITY_THRESHOLD * self._cosines.size
        ):
            return self._singly(target, a, b, floors)
        scores = (cell.dots[a, target] + cell.dots[b, target]) / self._norms[pairs]
        return Triples(target, a, b, scores).take(scores > floors[target])

    @cached_property
    def _cosines(self) -> np.ndarray:
        """Candidate-target cosine similarities, plus a margin that covers rounding error here and in later steps."""
        cell = self.cell
        has_valid_norm = np.isfinite(self.cell.norms) & (self.cell.norms > 0)
        if cell.has_dots:
            cosines = safe_divide(cell.dots, cell.norms[:, None]).astype(np.float32)
        else:
            cosines = (
                safe_divide(cell.candidates, cell.norms[:, None]).astype(np.float32)
                @ self._single_precision_targets.T
            )
        cosines[~has_valid_norm], cosines[:, ~self._scored] = 0, 0
        targets = np.flatnonzero(self._unwanted >= 0)
        cosines[self._unwanted[targets], targets] = -1
        cosines += (cell.targets.shape[1] + 64) * _FLOAT32_EPS
        return cosines


def create_scorer(cell: Cell, combiner: Combiner) -> Scorer:
    """Create the fastest scorer for the given combiner."""
    if combiner == "avg":
        return MeanScorer(cell)
    return (
        MinMaxScorer(cell, combiner)
        if combiner in ("min", "max")
        else Scorer(cell, combiner)
    )


def _meetings(
    pairs: np.ndarray, targets: np.ndarray, floors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partition pair sketches into bounding boxes and yield each box's pair indices and in-range target indices.

    The dot product of sketches p and t exceeds a threshold f only if |p - t|^2 < |p|^2 + |t|^2 - 2f, and the distance
    from t to a box is a lower bound on its distance to any sketch inside. Pairs whose residual norm is far larger than
    that of every target are pruned up front.
    """
    max_squared_norm = np.fmax.reduce(np.vecdot(pairs, pairs), initial=0)
    width = pairs.shape[1]
    squared_radii = (
        max_squared_norm
        + np.vecdot(targets, targets)
        - 2 * _subtract_error_margin(floors, terms=2 * width + 16)
    )
    max_residual = np.fmax.reduce(
        targets[:, -1] + np.sqrt(squared_radii.clip(min=0)), initial=-1
    )
    boxes = [np.flatnonzero(pairs[:, -1] <= max_residual)]
    if not len(boxes[0]):
        return
    split_dims = cycle(_SPLIT_DIMENSIONS)
    while len(boxes[-1]) > _BOX_PAIRS:
        pair_coords = pairs[:, next(split_dims) % width].copy()
        partitioned = (
            box[np.argpartition(pair_coords[box], len(box) // 2)] for box in boxes
        )
        boxes = [
            half
            for box in partitioned
            for half in (box[: len(box) // 2], box[len(box) // 2 :])
        ]

    pair_indices = np.concatenate(boxes)
    offsets = np.cumsum([0, *map(len, boxes[:-1])])
    squared_distances = np.zeros((len(boxes), len(targets)), np.float32)
    for dim in {dim % width for dim in _BOX_DIMENSIONS}:
        pair_coords, target_coords = pairs[pair_indices, dim], targets[:, dim].copy()
        box_min, box_max = (
            ufunc.reduceat(pair_coords, offsets)[:, None]
            for ufunc in (np.minimum, np.maximum)
        )
        squared_distances += (
            np.minimum(np.maximum(target_coords, box_min), box_max) - target_coords
        ) ** 2
    yield from zip(boxes, map(np.flatnonzero, squared_distances < squared_radii))


def _subtract_error_margin(floors: np.ndarray, terms: int) -> np.ndarray:
    """Lower the thresholds by the worst-case rounding error of a float32 dot product of two unit vectors."""
    return (floors - (terms + 8) * _FLOAT32_EPS).astype(np.float32)


def _select_triples_above(
    scores: np.ndarray, floors: np.ndarray, first: np.ndarray, second: np.ndarray
) -> Triples:
    """Return the triples above the thresholds from a score matrix of pairs (rows) by targets (columns)."""
    pair, target = _find_nonzero_indices(scores > floors)
    return Triples(target, first[pair], second[pair], scores[pair, target])


def _sketches(coordinates: np.ndarray, max_error: float = 0.0) -> np.ndarray:
    """Build float32 sketches of unit vectors: their coordinates, accurate to ``max_error``, and a residual bound."""
    residual_norms = np.sqrt(
        np.abs(1 - np.vecdot(coordinates, coordinates)) + 3 * max_error
    )
    return np.column_stack([coordinates, residual_norms]).astype(np.float32)


def _find_nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of nonzero entries, several times faster than ``np.nonzero``."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])
