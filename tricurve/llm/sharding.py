"""Weighted shard assignment that minimises data movement when resharding.

Implements rendezvous hashing (Thaler and Ravishankar, 1998) with logarithmic weights (Schindelhauer and Schomaker,
2005). The record key and each shard id are hashed to a uniform value ``u``, and the shard with the highest
``weight / -ln(u)`` is selected, with probability proportional to its weight. The hashes are independent, so adding,
removing or reweighting a shard only moves records into or out of that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricurve.llm.frames import (
    with_cumulative_offset,
    pack_columns,
    hash_uniform,
    unpack_columns,
)

# Either a count of equally weighted shards, numbered from 0, or a mapping from shard id to weight.
Shards = int | Mapping[int, float]


def _resolve_weights(shards: Shards) -> dict[int, float]:
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive and finite"
        )
    return {int(shard): float(weight) for shard, weight in weights.items()}


def _to_map_literal(weights: dict[int, float]) -> Column:
    return F.expr(
        f"map({', '.join(f'{shard}, {weight!r}D' for shard, weight in weights.items())})"
    )


def shard_for_key(key: Column, shards: Shards) -> Column:
    """Return the shard id for a key. Keys are hashed as strings, so widening an id's type does not change its shard."""

    def score_shard(entry: Column) -> Column:
        uniform_hash = hash_uniform(entry["key"], key.cast("string"))
        return F.struct(
            (entry["value"] / -F.log(uniform_hash)).alias("bid"),
            entry["key"].alias("shard"),
        )

    return F.array_max(
        F.transform(
            F.map_entries(_to_map_literal(_resolve_weights(shards))), score_shard
        )
    )["shard"]


def assign_shards(df: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in deterministic pseudorandom order.

    The shard depends only on the key, so rows with the same key are co-located; null is a valid key. Slots are ordered
    by a hash of all hashable columns, which spreads a skewed key over many tasks. Identical rows get adjacent slots.
    Columns containing maps or variants are passed through without being hashed. Empty input returns an empty DataFrame.
    """
    weights = _resolve_weights(shards)
    hashable_columns = [
        df[index]
        for index, (_, dtype) in enumerate(df.dtypes)
        if "map<" not in dtype and "variant" not in dtype
    ]
    packed_df = pack_columns(
        df,
        name=F.col(key).cast("string"),
        shard=shard_for_key(F.col(key), weights),
        draw=hash_uniform(*hashable_columns),
        size=F.lit(1),
    )
    row_counts = dict.fromkeys(weights, 0) | dict(
        packed_df.groupBy("shard").count().collect()
    )
    shard_fraction = _to_map_literal(row_counts)[F.col("shard")] / max(
        sum(row_counts.values()), 1
    )
    indexed_df = with_cumulative_offset(packed_df, "shard", shard_fraction, ["name"])
    return unpack_columns(
        indexed_df.withColumnRenamed("offset", "slot"), "shard", "slot"
    )


def write_shards(
    df: DataFrame, path: str, shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Write the rows to a new directory as Parquet, partitioned by ``shard``, and return the written dataset.

    The number of tasks writing a shard scales with its size. Each Parquet file is sorted by slot.
    """
    sharded_df = assign_shards(df, shards, key)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def moves(
    df: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their ``old_shard`` and ``new_shard``. Requires no shuffle."""
    assignments_df = pack_columns(
        df,
        old_shard=shard_for_key(F.col(key), old_shards),
        new_shard=shard_for_key(F.col(key), new_shards),
    )
    return unpack_columns(
        assignments_df.filter("old_shard <> new_shard"), "old_shard", "new_shard"
    )
