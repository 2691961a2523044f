"""Prune candidate pairs for the mean combiner without scoring each triple.

A candidate's *share* for a target is their cosine similarity divided by the target's score threshold (its floor). The
mean of a and b exceeds a threshold only if |a| share(a) + |b| share(b) > |a + b|. A pair's *slack* is the margin by
which this would hold if both candidates had their maximum share at the same target. It bounds their combined *loss*,
the drop in norm-weighted share from those maxima.
"""

from itertools import pairwise
from math import isqrt

import numpy as np

from tricurve.search.cell import slices

# Number of float32 values that fit in the CPU cache, and number of rows needed for an efficient matrix product.
CACHED_VALUES = 1 << 16
_PRODUCT_ROWS = 512

# Largest base-2 exponent whose products and sums fit in float32, and the exponent range below it that a slack may span.
_HIGHEST, _SPAN = 56, 180

# Upper bound on the rounding error in the exponent of such a sum.
_ROUNDING_MARGIN = 0.1

# Pairs are batched into one matrix product if their slacks need scales within this factor of each other.
_UNIT_FACTOR = 1.7

# Approximate cost of screening one pair against all targets, relative to one pair in a matrix product.
_SCREENING_COST = 60

# Number of nearest targets checked per candidate by each stage, before a pair falls back to a full scan.
_DEPTHS = (0, 1, 4, 12, 32, 80, 200)


class NearestTargets:
    """Index of each candidate's ``largest`` shares, built from upper bounds on ``cosines`` (candidates by targets).

    ``floors`` are positive per-target thresholds, infinite for excluded targets. Pruning stays valid as they increase.
    """

    def __init__(
        self, cosines: np.ndarray, norms: np.ndarray, floors: np.ndarray, depth: int
    ):
        self._cosines = cosines
        self._norms = norms
        self.floors = floors
        self._inverse = (1 / floors).astype(np.float32)
        self._cached_rows = max(1, CACHED_VALUES // len(floors))
        depth = min(depth + 1, len(floors))
        top_k_chunks = [
            _top_k_per_row(cosines[chunk] * self._inverse, depth)
            for chunk in slices(len(cosines), 2 * self._cached_rows)
        ]
        self.order, self.largest = map(np.concatenate, zip(*top_k_chunks))
        self._top = self.largest[:, 0].astype(float)
        self.most = norms * self._top

    def may_pass(
        self,
        small_idx: np.ndarray,
        large_idx: np.ndarray,
        slack: np.ndarray,
        category: np.ndarray,
    ) -> np.ndarray:
        """Return a mask that is False for pairs whose loss exceeds their slack at every target.

        If the loss at a target is below the slack, 2^-loss(a) * 2^-loss(b) exceeds 2^-slack. So does the sum of these
        terms over all targets, which one matrix product computes for many pairs. At a fine enough scale, the largest
        term dominates the sum. For speed, candidates in the same ``category`` (0 to 3) should have the same partners.
        """
        # Use the matrix product for pairs that the nearest targets cannot resolve. Skip those whose slack far exceeds the
        # smaller candidate's mean loss: they are rarely pruned and would only coarsen the scale.
        mean_share = self._cosines @ self._inverse / np.count_nonzero(self._inverse)
        loss_at_depth = self._norms * (self._top - self.largest[:, -1])
        slack_limit = 2 * self._norms * (self._top - mean_share)
        needs_product = (
            slack > loss_at_depth.take(small_idx) + loss_at_depth.take(large_idx)
        ) & (slack < slack_limit.take(small_idx))
        max_slack = np.zeros(len(category))
        keep_mask = np.ones(len(slack), bool)
        np.maximum.at(max_slack, small_idx[needs_product], slack[needs_product])
        max_slack[
            ~self._repaying(small_idx[needs_product], np.count_nonzero(max_slack) // 4)
        ] = 0
        scale_bucket = np.ceil(
            np.log(np.where(max_slack > 0, max_slack, 1)) / np.log(_UNIT_FACTOR)
        )
        pairs_to_check = np.flatnonzero(slack <= max_slack.take(small_idx))
        group_keys = (
            (4 * scale_bucket + category)
            .astype(np.int16)
            .take(small_idx.take(pairs_to_check))
        )
        order = np.argsort(group_keys, kind="stable")
        for pairs in np.split(
            pairs_to_check.take(order),
            1 + np.flatnonzero(np.diff(group_keys.take(order))),
        ):
            num_partners = np.count_nonzero(np.bincount(small_idx.take(pairs)))
            pairs = pairs[
                self._repaying(
                    large_idx.take(pairs[needs_product.take(pairs)]), num_partners
                ).take(large_idx.take(pairs))
            ]
            if len(pairs):
                keep_mask[pairs] = self._by_product(
                    small_idx.take(pairs), large_idx.take(pairs), slack.take(pairs)
                )
        return keep_mask

    def hopeful(
        self, pairs: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the targets where a pair's weighted shares may sum to more than 1. ``pairs`` has one row per side.

        Scans both candidates' nearest targets in rank order, stopping once the next two weighted shares sum to at most 1.
        Returns the surviving pair indices, their target indices, and separately the pairs that need a full scan.
        """
        num_targets = len(self.floors)
        depth = self.order.shape[1]

        def filter_unresolved(indices: np.ndarray, rank: int) -> np.ndarray:
            shares = self.largest[:, rank]
            return indices[
                sum(
                    weights[side][indices] * shares[pairs[side][indices]]
                    for side in (0, 1)
                )
                > 1
            ]

        unresolved, hits = np.arange(pairs.shape[1]), [np.empty(0, np.intp)]
        for start, stop in pairwise(sorted({min(rank, depth - 1) for rank in _DEPTHS})):
            unresolved = filter_unresolved(unresolved, start)
            sides = [
                (pairs[side][unresolved], weights[side][unresolved, None])
                for side in (0, 1)
            ]
            for (candidate, candidate_weight), (partner, partner_weight) in (
                sides,
                sides[::-1],
            ):
                targets = self.order[candidate, start:stop]
                total = self._cosines.take(
                    targets + num_targets * partner[:, None]
                ) * self._inverse.take(targets)
                total = (
                    total * partner_weight
                    + self.largest[candidate, start:stop] * candidate_weight
                )
                passing = np.flatnonzero(total > 1)
                hits.append(
                    unresolved[passing // (stop - start)] * num_targets
                    + targets.take(passing)
                )
        unresolved, hits = filter_unresolved(unresolved, depth - 1), np.sort(
            np.concatenate(hits)
        )
        pair_idx, target_idx = np.divmod(
            hits[np.diff(hits, prepend=-1) > 0], num_targets
        )
        is_resolved = ~np.isin(pair_idx, unresolved, kind="table")
        return pair_idx[is_resolved], target_idx[is_resolved], unresolved

    def _repaying(self, candidate_idx: np.ndarray, num_partners: int) -> np.ndarray:
        """Flag candidates that occur in enough pairs for a product with all partners to be cheaper than screening."""
        return (
            np.bincount(candidate_idx, minlength=len(self._norms)) * _SCREENING_COST
            > num_partners
        )

    def _by_product(
        self, small_idx: np.ndarray, large_idx: np.ndarray, slack: np.ndarray
    ) -> np.ndarray:
        (rows, row_idx), (columns, column_idx) = (
            factorize_indices(indices, len(self._norms))
            for indices in (large_idx, small_idx)
        )
        scale = slack.max() / _SPAN
        small_powers = self._powers(columns, scale).T
        sums = np.vstack(
            [
                self._powers(rows[chunk], scale) @ small_powers
                for chunk in slices(len(rows), _PRODUCT_ROWS)
            ]
        )
        return sums.take(row_idx * len(columns) + column_idx) > np.exp2(
            2 * _HIGHEST - _ROUNDING_MARGIN - slack / scale
        )

    def _powers(self, rows: np.ndarray, scale: float) -> np.ndarray:
        """Return an upper bound on 2 ^ (_HIGHEST - loss / scale) for the given candidates, valid within ``_SPAN``.

        The exponent is written directly into the bits of a float. This interpolates linearly between integer powers of
        two, which slightly overestimates the true value, and is several times faster than ``exp2``.
        """
        max_bits = (127 + _HIGHEST) << 23
        slopes = np.clip(self._norms[rows, None] / scale, 1e-20, 1e20) * (1 << 23)
        offsets = (self._top[rows, None] - max_bits / slopes).astype(np.float32)
        slopes = slopes.astype(np.float32)
        bits = np.empty((len(rows), len(self._inverse)), np.int32)
        min_bits = np.zeros_like(self._inverse)
        max_bits = np.full_like(self._inverse, max_bits)
        for chunk in slices(len(rows), self._cached_rows):
            values = self._cosines.take(rows[chunk], axis=0)
            values *= self._inverse
            values -= offsets[chunk]
            values *= slopes[chunk]
            bits[chunk] = np.minimum(
                np.maximum(values, min_bits, out=values), max_bits, out=values
            )
        return bits.view(np.float32)


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` largest entries in each row, in descending order.

    They lie in the ``k`` column groups with the largest maxima, and computing maxima is much cheaper than partitioning.
    """
    num_rows, num_columns = values.shape
    group_size = isqrt(num_columns // k)
    num_groups = num_columns // group_size
    maxima = (
        values[:, : group_size * num_groups]
        .reshape(num_rows, group_size, num_groups)
        .max(axis=1)
    )
    top_group_columns = (
        np.argpartition(maxima, -k, axis=1)[:, None, -k:]
        + num_groups * np.arange(group_size)[:, None]
    )
    indices = np.hstack(
        [
            top_group_columns.reshape(num_rows, -1),
            np.tile(np.arange(group_size * num_groups, num_columns), (num_rows, 1)),
        ]
    )
    row_offsets = num_columns * np.arange(num_rows)[:, None]
    indices = np.take_along_axis(
        indices,
        np.argpartition(values.take(row_offsets + indices), -k, axis=1)[:, -k:],
        1,
    )
    indices = np.take_along_axis(
        indices, np.argsort(-values.take(row_offsets + indices)), 1
    )
    return indices, values.take(row_offsets + indices)


def factorize_indices(indices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique`` and its inverse for indices below ``size``, without sorting."""
    used = np.zeros(size, bool)
    used[indices] = True
    return np.flatnonzero(used), (np.cumsum(used) - 1).take(indices)
