import string
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tricurve.llm import hamming
from tricurve.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tricurve.runtime import TILE_ROWS

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = split_words((text or "").translate(LOWER_CASE))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def min_reachable_ids(adjacency, ids):
    while not np.array_equal(
        min_ids := np.where(adjacency, ids, ids[:, None]).min(axis=1), ids
    ):
        ids = min_ids
    return ids.tolist()


def reference_components(fingerprints, ids, max_distance=4):
    unsigned = np.array([int(value) % 2**64 for value in fingerprints], np.uint64)
    return min_reachable_ids(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance, np.array(ids)
    )


def make_skewed_fingerprints():
    """Generate fingerprints with 20 highly correlated bits: random walks (up to six bit flips per step) and a dense cluster."""
    rng, fingerprints = np.random.default_rng(3), []

    def flip_random_bits(value, max_flips, num_bits=64):
        return value ^ sum(
            1 << int(bit)
            for bit in rng.choice(
                num_bits, rng.integers(1, max_flips + 1), replace=False
            )
        )

    for _ in range(60):
        fingerprints.append(
            int(rng.integers(1 << 44)) << 20 | int(rng.choice([0, 0xFFFFF]))
        )
        for _ in range(8):
            fingerprints.append(flip_random_bits(fingerprints[-1], 6))
    fingerprints += [
        flip_random_bits(fingerprints[0], 4, num_bits=14) for _ in range(250)
    ]
    return np.unique(np.array([*fingerprints, 0, 2**64 - 1], np.uint64)).view(np.int64)


def assert_components_match_brute_force(spark, max_distance):
    fingerprints = make_skewed_fingerprints()
    fingerprints_df = spark.createDataFrame(
        zip(fingerprints.tolist()), "fingerprint bigint"
    )
    edges = hamming.find_spanning_edges(fingerprints_df, max_distance).collect()
    node_index = {value: i for i, value in enumerate(fingerprints)}
    adjacency = np.zeros((len(fingerprints),) * 2, bool)
    for high, low in edges:
        adjacency[node_index[high], node_index[low]] = adjacency[
            node_index[low], node_index[high]
        ] = True
    assert min_reachable_ids(adjacency, fingerprints) == reference_components(
        fingerprints, fingerprints, max_distance
    )
    return len(edges) / len(fingerprints)


@pytest.mark.parametrize(
    ("parts", "distance"), [(2, 0), (2, 4), (3, 4), (4, 4), (5, 6)]
)
def test_spanning_edges_preserve_components_without_pair_explosion(
    spark, monkeypatch, parts, distance
):
    monkeypatch.setattr(hamming, "partition_count", lambda *_: parts)
    assert assert_components_match_brute_force(spark, distance) < 3


def test_splitting_oversized_buckets_preserves_components(spark, configure):
    configure(TILE_ROWS, 1)
    assert_components_match_brute_force(spark, 4)


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    thresholds = hamming.allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for query in range(50):
        expected = min(
            valid_allocations,
            key=lambda allocation: sum(
                costs[part, t + 1, query] for part, t in enumerate(allocation)
            ),
        )
        assert tuple(thresholds[:, query]) == expected


def test_correlated_bits_share_partition_and_partitions_widen_with_corpus_size():
    bit_groups = np.arange(64) % 4
    partitions = hamming.group_bits(
        (bit_groups[:, None] == bit_groups).astype(float), 4
    )
    assert sorted(sorted(bits) for bits in partitions) == [
        list(range(start, 64, 4)) for start in range(4)
    ]
    assert [
        hamming.partition_count(count, 4) for count in (10**5, 10**8, 10**11)
    ] == [4, 3, 2]


def make_near_duplicates(spark):
    suffixes = ["", "", " Extra.", " One more.", " And so on."]
    texts = [prose(seed, 400) + suffix for seed in range(10, 16) for suffix in suffixes]
    return spark.createDataFrame(
        [(100 + i, text, "web") for i, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )


def test_groups_match_brute_force_with_edge_case_documents(spark, any_limits):
    docs = make_edge_case_documents(spark).union(make_near_duplicates(spark))
    ids, fingerprints = zip(
        *((row.doc_id, reference_fingerprint(row.text)) for row in docs.collect())
    )
    labels = reference_components(
        fingerprints, [999 if doc_id is None else doc_id for doc_id in ids]
    )
    components = [None if label == 999 else label for label in labels]
    rows = near_duplicate_groups(
        with_conflicting_columns(docs, "fingerprint", "member")
    ).collect()
    actual = ((row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows)
    assert Counter(actual) == Counter(zip(ids, fingerprints, components))
    assert len(set(components)) < len(set(fingerprints))


def test_deduplication_keeps_one_row_per_group(spark):
    duplicate_id_docs = spark.createDataFrame(
        [(49, prose(6), "a"), (None, prose(6), "b"), (49, prose(7), "c")],
        DOCUMENTS_SCHEMA,
    )
    docs = make_edge_case_documents(spark).union(duplicate_id_docs)
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(docs, "member", "copy", "fingerprint")
    )
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [0, *range(3, 10), 49, 49, 50, None]
    )
    assert_columns_preserved(deduped_df, "member", "copy", "fingerprint")


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_groups(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect()
        == []
    )
