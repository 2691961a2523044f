import math
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tricurve.llm.sharding import assign_shards, moves, write_shards

WEIGHTS = {0: 1, 1: 1, 5: 2, 9: 4}


def reference_rendezvous_shard(key, weights):
    def score_shard(shard):
        hashed = xxhash.xxh64_intdigest(
            str(key).encode(), xxhash.xxh64_intdigest(struct.pack("<i", shard), 42)
        )
        return weights[shard] / -math.log(((hashed >> 12) + 0.5) / 2**52)

    return max(weights, key=score_shard)


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.fixture(scope="module")
def records(spark):
    return spark.range(8000).toDF("doc_id")


def test_shard_assignment_matches_weighted_rendezvous_hashing(records):
    rows = assign_shards(records, WEIGHTS).collect()
    assert all(
        row.shard == reference_rendezvous_shard(row.doc_id, WEIGHTS) for row in rows
    )
    assert Counter(row.shard for row in rows) == pytest.approx(
        {s: 1000 * w for s, w in WEIGHTS.items()}, rel=0.1
    )
    assert_contiguous_slots(rows)


def test_resharding_only_moves_records_to_or_from_changed_shard(records):
    moved_rows = moves(records, 7, 8).collect()
    assert {row.new_shard for row in moved_rows} == {7} and len(
        moved_rows
    ) == pytest.approx(1000, rel=0.1)
    assert {
        row.old_shard for row in moves(records, WEIGHTS, {0: 1, 1: 1, 9: 4}).collect()
    } == {5}
    assert {
        row.new_shard for row in moves(records, WEIGHTS, WEIGHTS | {1: 3}).collect()
    } == {1}


def test_slots_are_independent_of_partitioning(records, configure):
    baseline = sorted(assign_shards(records, 3).collect())
    configure("spark.sql.shuffle.partitions", 3)
    assert sorted(assign_shards(records.repartition(7), 3).collect()) == baseline


def test_hot_key_is_spread_across_partitions(spark, many_partitions):
    skewed_df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, id, -1) AS doc_id", "id AS payload"
    )
    rows = (
        assign_shards(skewed_df, 4).withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(Counter(row.task for row in rows).values()) < 3000


def test_edge_case_documents_round_trip_through_shard_files(spark, tmp_path):
    docs = with_conflicting_columns(
        make_edge_case_documents(spark), "name", "draw", "size", "offset", "Shard"
    )
    sharded_df = write_shards(docs, str(tmp_path / "shards"), 3)
    rows = sharded_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(
        map(tuple, make_edge_case_documents(spark).collect())
    )
    assert len({row.shard for row in rows if row.doc_id is None}) == 1
    assert_contiguous_slots(rows)
    assert_columns_preserved(sharded_df, "name", "draw", "size", "offset")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(
            spark.createDataFrame([], DOCUMENTS_SCHEMA), str(tmp_path / "shards"), 3
        ).count()
        == 0
    )


@pytest.mark.parametrize("shards", [0, {1: 0}, {1: math.inf}])
def test_rejects_invalid_shard_config(records, shards):
    with pytest.raises(ValueError):
        assign_shards(records, shards)
