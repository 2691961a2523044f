"""Hamming-distance similarity join on 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into m partitions, each with a threshold of at least -1. If the thresholds sum to ``distance - m + 1``,
two fingerprints within ``distance`` are within the threshold in at least one partition (Qin et al., "GPH: Similarity
Search in Hamming Space", 2018). Any such allocation finds every match, so each fingerprint uses the one expected to
produce the fewest candidates: a large radius where its neighbourhood is sparse, and no probes where it is dense.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricurve.llm.texts import split_by_size, expand_ranges
from tricurve.operators.blocks import sum_blocks
from tricurve.operators.components import contract_to_stars
from tricurve.operators.lookup import Lookup
from tricurve.runtime import TASK_EDGES, TILE_ROWS, cores, get_setting

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 30
# Maximum bit width of a slice with an exact histogram. Counts for wider partitions are estimated from their slices.
_MAX_BATCH_VALUES = 16
_STEP_VALUES = 1 << 20
_PROBES_PER_TASK = 1 << 24


def _hamming_ball_size(width: int, radius: int) -> int:
    """Count the ``width``-bit values within Hamming distance ``radius`` of a given value."""
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def _bit_mask(bits) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return int(np.uint64(sum(1 << int(bit) for bit in bits)).view(np.int64))


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each fingerprint into the low bits of an integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _balanced_probe_count(num_parts: int, distance: int) -> int:
    """Count the buckets a fingerprint probes when its thresholds are allocated as evenly as possible."""
    return sum(
        _hamming_ball_size(BITS // num_parts, (distance + 1 + i) // num_parts - 1)
        for i in range(num_parts)
    )


def partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost partition count for uniformly distributed bits. Larger inputs get fewer, wider ones."""

    def estimate_cost(num_parts: int) -> float:
        return _balanced_probe_count(num_parts, distance) * (
            _PROBE_COST + num_fingerprints / 2 ** (BITS // num_parts)
        )

    return min(range(2, max(distance, 2) + 1), key=estimate_cost)


def _bit_correlations(distinct_df: DataFrame, count: int) -> np.ndarray:
    def count_cooccurrences(halves: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(
            halves.astype("<u4").view(np.uint8), axis=1, bitorder="little"
        ).astype(np.float64)
        return bits.T @ bits

    halves_df = distinct_df.selectExpr(
        "array(fingerprint & 4294967295, shiftrightunsigned(fingerprint, 32)) AS vec"
    )
    joint_probs = sum_blocks(halves_df, count_cooccurrences, (BITS, BITS)) / max(
        count, 1
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return np.abs(covariance / np.outer(stddev, stddev))


def group_bits(correlations: np.ndarray, num_parts: int) -> list[np.ndarray]:
    """Build partitions of nearly equal width by greedily adding the most correlated unassigned bit.

    This concentrates skew in a few partitions, which threshold allocation can avoid, and keeps the others selective.
    """
    unassigned, partitions = list(range(BITS)), []
    for part_id in range(num_parts):
        bits = []
        for _ in range((BITS + part_id) // num_parts):
            bits.append(
                unassigned.pop(
                    int(
                        correlations[np.ix_(unassigned, bits or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(np.array(bits))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost valid thresholds, indexed by ``[partition, fingerprint]``.

    ``costs`` is indexed by ``[partition, threshold + 1, fingerprint]``. Uses dynamic programming over the partitions:
    ``min_costs[used]`` is the minimum cost of the partitions so far when their ``threshold + 1`` values sum to
    ``used``. The final sum must equal the distance plus one.
    """
    budget = costs.shape[1] - 1
    indices = np.arange(costs.shape[2])
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: used + 1] + min_costs[used::-1]
            for used in range(budget + 1)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    remaining = np.full(len(indices), budget)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, indices])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class _BitPartition:
    """A subset of bit positions, split into slices with a distance histogram each.

    ``shells[i][d, v]`` is the fraction of fingerprints at Hamming distance ``d`` from value ``v`` in slice ``i``.
    """

    slices: list[np.ndarray]
    shells: list[np.ndarray]

    @property
    def bits(self) -> np.ndarray:
        return np.concatenate(self.slices)

    def flips(self, radius: int) -> np.ndarray:
        """Return all XOR masks that flip exactly ``radius`` of this partition's bits."""
        return np.array(
            [_bit_mask(bits) for bits in combinations(self.bits, radius)], np.int64
        )

    def costs(self, fingerprints: np.ndarray, count: int) -> np.ndarray:
        """Estimate probe plus verification cost per ``[threshold + 1, fingerprint]``, assuming independent slices."""
        pmf, *other_pmfs = (
            hist[:, _extract_bits(fingerprints, bits)]
            for bits, hist in zip(self.slices, self.shells)
        )
        for other_pmf in other_pmfs:
            pmf = np.array(
                [(pmf[: d + 1] * other_pmf[d::-1]).sum(axis=0) for d in range(len(pmf))]
            )
        probe_counts = np.array(
            [[_hamming_ball_size(len(self.bits), radius)] for radius in range(len(pmf))]
        )
        return np.vstack(
            [
                np.zeros(len(fingerprints)),
                _PROBE_COST * probe_counts + count * pmf.cumsum(axis=0),
            ]
        )


def _build_bit_partitions(
    distinct_df: DataFrame, count: int, distance: int
) -> list[_BitPartition]:
    """Build bit partitions and their histograms. A slice has at most 65,536 values, regardless of corpus size."""
    bit_groups = group_bits(
        _bit_correlations(distinct_df, count), partition_count(count, distance)
    )
    partition_slices = [
        np.array_split(bits, math.ceil(len(bits) / _MAX_BATCH_VALUES))
        for bits in bit_groups
    ]
    masks = F.array(
        *(
            F.lit(_bit_mask(bits)).cast("bigint")
            for slices in partition_slices
            for bits in slices
        )
    )
    values_df = distinct_df.withColumn("mask", F.explode(masks)).selectExpr(
        "mask", "fingerprint & mask AS value"
    )
    mask, value, counts = (
        column.to_numpy()
        for column in values_df.groupBy("mask", "value").count().toArrow().columns
    )

    def build_histogram(bits: np.ndarray) -> np.ndarray:
        hist = np.zeros((distance + 1, 1 << len(bits)), np.float32)
        in_slice = mask == _bit_mask(bits)
        hist[0, _extract_bits(value[in_slice], bits)] = counts[in_slice] / max(count, 1)
        for position in range(len(bits)):
            hist[1:] += hist[:-1, np.arange(hist.shape[1]) ^ 1 << position]
        return hist

    return [
        _BitPartition(slices, [build_histogram(bits) for bits in slices])
        for slices in partition_slices
    ]


def _bucket_entries(distinct_df: DataFrame, distance: int) -> DataFrame:
    """Generate the index and probe entries for each fingerprint.

    In every bit partition, a fingerprint is indexed in its own bucket (``resides``) and probes the buckets within its
    threshold (``probes``).
    """
    count = distinct_df.count()
    partitions = _build_bit_partitions(distinct_df, count, distance)

    def build_batch(
        part_id: int,
        buckets: np.ndarray,
        fingerprints: np.ndarray,
        is_indexed: bool,
        is_probe,
    ) -> pa.RecordBatch:
        columns = np.broadcast_arrays(
            np.int8(part_id), buckets, fingerprints, is_indexed, is_probe
        )
        names = ["part", "value", "fingerprint", "resides", "probes"]
        return pa.record_batch([column.ravel() for column in columns], names)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            allocation = allocate_thresholds(
                np.array([p.costs(fingerprints, count) for p in partitions])
            )
            for part_id, (partition, thresholds) in enumerate(
                zip(partitions, allocation)
            ):
                mask = _bit_mask(partition.bits)
                yield build_batch(
                    part_id, fingerprints & mask, fingerprints, True, thresholds >= 0
                )
                for radius in range(1, thresholds.max(initial=0) + 1):
                    probes = fingerprints[thresholds >= radius, None]
                    flip_masks = partition.flips(radius)
                    for chunk in split_by_size(
                        np.full(len(probes), len(flip_masks)), _STEP_VALUES
                    ):
                        yield build_batch(
                            part_id,
                            probes[chunk] & mask ^ flip_masks,
                            probes[chunk],
                            False,
                            True,
                        )

    # Each 8-byte fingerprint fans out to dozens or hundreds of rows, so size the tasks by their output.
    num_tasks = (
        1 + count * _balanced_probe_count(len(partitions), distance) // _PROBES_PER_TASK
    )
    schema = "part tinyint, value bigint, fingerprint bigint, resides boolean, probes boolean"
    entries_df = distinct_df.repartition(
        max(num_tasks, cores(distinct_df.sparkSession)), "fingerprint"
    ).mapInArrow(generate_entries, schema)
    # Hash collisions between buckets are harmless: they only add candidates.
    return entries_df.selectExpr(
        "xxhash64(part, value) AS bucket", "* EXCEPT (part, value)"
    )


def _split_buckets_into_cells(entries_df: DataFrame) -> DataFrame:
    """Collect the ``residents`` and ``probers`` to compare, splitting skewed buckets into a grid of bounded cells."""
    cell_size = 4 * get_setting(entries_df.sparkSession, TILE_ROWS)
    grid_sizes_df = entries_df.groupBy("bucket").agg(
        F.expr(f"ceil(count_if(resides) / {cell_size}) AS grid_rows"),
        F.expr(f"ceil(count_if(probes) / {cell_size}) AS grid_columns"),
    )
    skewed_buckets = Lookup(
        grid_sizes_df.filter("grid_rows > 1 OR grid_columns > 1"), "bucket", "0"
    )
    assigned_df = (
        skewed_buckets.attach_to(entries_df, ["fingerprint"])
        .withColumns(
            {name: F.greatest(name, F.lit(1)) for name in ("grid_rows", "grid_columns")}
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), grid_rows) AS row",
            "pmod(hash(fingerprint), grid_columns) AS column",
        )
        .selectExpr(
            "*",
            """explode(IF(grid_rows * grid_columns = 1, array(0L), array_union(
                IF(resides, sequence(row * grid_columns, (row + 1) * grid_columns - 1), array()),
                IF(probes, sequence(column, grid_rows * grid_columns - 1, grid_columns), array())))) AS cell""",
        )
    )
    cells_df = assigned_df.groupBy("bucket", "cell").agg(
        F.expr(
            "collect_list(IF(resides AND cell DIV grid_columns = row, fingerprint, NULL)) AS residents"
        ),
        F.expr(
            "collect_list(IF(probes AND cell % grid_columns = column, fingerprint, NULL)) AS probers"
        ),
    )
    # Either fingerprint in a matching pair finds the other, so only the larger one needs to probe.
    return cells_df.filter("array_max(probers) > array_min(residents)").select(
        "residents", "probers"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed, probes = (column.flatten().to_numpy() for column in batch.columns)
        sizes, probe_counts = (
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        )
        starts = np.repeat(np.cumsum(sizes) - sizes, probe_counts)
        counts = np.repeat(sizes, probe_counts)
        for chunk in split_by_size(counts, _STEP_VALUES):
            probe_idx, candidate_idx = expand_ranges(starts[chunk], counts[chunk])
            high = probes[chunk][probe_idx]
            low = indexed[candidate_idx]
            is_match = (np.bitwise_count((high ^ low).view(np.uint64)) <= distance) & (
                high > low
            )
            yield pa.record_batch({"high": high[is_match], "low": low[is_match]})


def find_spanning_edges(distinct_df: DataFrame, distance: int) -> DataFrame:
    """Return ``(high, low)`` edges spanning the connected components of fingerprints within Hamming ``distance``.

    ``distinct_df`` must be deduplicated on ``fingerprint`` and is scanned several times. Each task incrementally
    reduces its verified edges to a spanning forest, to avoid materialising all pairs in a near-duplicate cluster.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1} bits")
    max_edges = get_setting(distinct_df.sparkSession, TASK_EDGES)
    return _split_buckets_into_cells(
        _bucket_entries(distinct_df.select("fingerprint"), distance)
    ).mapInArrow(
        lambda batches: contract_to_stars(
            _verify_candidates(batches, distance), max_edges
        ),
        "high bigint, low bigint",
    )
