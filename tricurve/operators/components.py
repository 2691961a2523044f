"""Connected components of a graph given as a table of edges."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricurve.operators.lookup import find_hot_keys, salted_join
from tricurve.runtime import TASK_EDGES, checkpoint, get_setting


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, for nodes numbered from 0."""
    roots = np.arange(n_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.concat_batches(batches)
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    roots = _find_component_roots(
        len(nodes),
        *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
    )
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(roots[leaves])], schema=edges.schema
    )


def contract_to_stars(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Contract a task's edges to star graphs with the same connectivity, buffering about ``max_edges`` at a time.

    This is the job's map-side combine: however dense a component is, each node keeps one edge, to its smallest node.
    """
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.num_rows for buffered in buffer) > max_edges:
            buffer = [_build_star_edges(buffer)]
            if 2 * buffer[0].num_rows > max_edges:
                yield buffer.pop()
    if buffer:
        yield _build_star_edges(buffer)


def _join_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )
    return salted_join(
        edges, min_parents, join_key, find_hot_keys(edges, join_key), edges.columns
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has one parent and no parent has a parent itself."""
    endpoints = edges.selectExpr("explode(array(node, parent)) AS node", "parent")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("min(parent) <> max(parent) AS torn"))
        .filter("torn")
        .isEmpty()
    )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    max_edges = get_setting(edges.sparkSession, TASK_EDGES)
    return edges.mapInArrow(
        lambda batches: contract_to_stars(batches, max_edges), edges.schema
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract the edges in as few partitions as their count allows, since merging is local to each partition."""
    edges, max_edges = checkpoint(edges), get_setting(edges.sparkSession, TASK_EDGES)
    coalesced = edges.coalesce(max(math.ceil(edges.count() / max_edges), 1))
    # The stars depend on row order, so checkpoint them before a shuffle can mix output from different task attempts.
    return checkpoint(_contract_partitions(coalesced))


def find_component_members(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to a smaller one in a two-column edge table.

    A component's ID is its smallest node. This is the large-star, small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), whose iteration count grows logarithmically with path
    length. High-degree nodes are salted, and every iteration is checkpointed.
    """
    edges = _contract_edges(edges.toDF("node", "parent").filter("node <> parent"))
    while not _is_star_forest(edges):
        large_stars = _join_min_parent(edges, "parent").selectExpr(
            "node", "coalesce(lowest, parent) AS parent"
        )
        small_stars = _join_min_parent(
            checkpoint(large_stars.distinct()), "node"
        ).selectExpr("IF(parent = lowest, node, parent) AS node", "lowest AS parent")
        edges = checkpoint(small_stars.distinct())
    return edges.toDF("node", "component").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for every node connected to another in a two-column edge table.

    Each task contracts its edges before checkpointing, so disk usage scales with nodes rather than edges.
    """
    members = find_component_members(
        _contract_partitions(edges.toDF("node", "parent").filter("node <> parent"))
    )
    sizes = members.groupBy("component").agg((F.count("*") + 1).alias("size"))
    members_with_size = salted_join(
        members, sizes, "component", find_hot_keys(members, "component"), ["node"]
    )
    return members_with_size.unionByName(
        sizes.withColumn("node", F.col("component"))
    ).select("node", "component", "size")
