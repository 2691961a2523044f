"""Exact top-k maximum inner product search, with vectors bucketed by norm.

This follows LEMP (Teflioudi, Gemulla and Mykytiuk, 2015). Once a query ``q`` has k scores, the lowest is its score
cutoff (``bar``). A vector in a bucket with maximum norm ``l`` can reach the cutoff only with a cosine similarity of at
least ``bar / (|q| l)``, the *local threshold*. If that exceeds 1, the bucket is skipped. Otherwise it is pruned by norm
or by coordinates, whichever is cheaper, and the remaining inner products are computed.

Vectors are sorted by descending norm into tiles of several buckets. The first tile initialises every query's cutoff,
and each query block is then sent only to the tiles whose norms are large enough to reach its cutoffs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tricurve.llm.texts import split_by_size, expand_ranges
from tricurve.operators.ranking import assign_ordinals, top_per_group
from tricurve.runtime import TILE_ROWS, checkpoint, get_setting, get_shuffle_partitions

# Buckets per item tile. Query blocks are the same size as tiles.
_BUCKETS_PER_TILE = 4
# Tiles are pruned in at most this many bands of similar norm, which bounds the tile metadata in the query plan.
_BANDS = 256
_FOCUS_COORDINATES = 4
# One standalone inner product costs as much as this many within a matrix multiplication.
_SINGLE_PRODUCT_COST = 24
# Every bound is widened by this much, so that rounding never prunes a true result.
_TOLERANCE = 1e-6
_MAX_BATCH_VALUES = 1 << 22


def _padded(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


class Vectors:
    """A matrix of row vectors with their ids, L2 norms and unit directions."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids = ids
        self.exact = matrix
        self.values = matrix.astype(np.float64, copy=False)
        self.lengths = np.linalg.norm(self.values, axis=1)
        self.directions = np.clip(
            self.values / np.where(self.lengths > 0, self.lengths, 1)[:, None], -1, 1
        )


class BucketSearch:
    """Running top-k results for a batch of queries that search buckets in descending norm order."""

    def __init__(self, queries: Vectors, k: int, exclude_self: bool):
        self.queries = queries
        self.k = k
        self.skip_own = exclude_self
        self.bars = np.full(len(queries.ids), -np.inf)
        self.focus = np.argsort(-np.abs(queries.directions), axis=1)[
            :, :_FOCUS_COORDINATES
        ]
        self.best = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, queries.exact.dtype),
        )
        self.products = {"coordinates": 0, "length": 0}

    def visit(self, bucket: Vectors) -> None:
        """Update the top-k results from a bucket, which must be sorted by descending norm."""
        upper_bounds = self.queries.lengths * bucket.lengths[0] * (1 + _TOLERANCE)
        query_idx = np.flatnonzero(upper_bounds >= self.bars)
        prefix_sizes = np.full(len(query_idx), len(bucket.ids))

        # Pruning requires a positive cutoff, which also implies that neither norm is zero.
        prunable = np.flatnonzero(self.bars[query_idx] > 0)
        thresholds = self.bars[query_idx[prunable]] / upper_bounds[query_idx[prunable]]
        prefix_sizes[prunable] = np.searchsorted(
            -bucket.lengths, -thresholds * bucket.lengths[0], "right"
        )
        selected, candidates = self._by_coordinates(
            bucket, query_idx[prunable], thresholds, prefix_sizes[prunable]
        )
        prefix_sizes[prunable[selected]] = 0

        candidate_batches = [
            candidates,
            *self._by_length(bucket, query_idx, prefix_sizes),
        ]
        self._verify(
            bucket, *(np.concatenate(indices) for indices in zip(*candidate_batches))
        )

    def _by_coordinates(
        self,
        bucket: Vectors,
        query_idx: np.ndarray,
        thresholds: np.ndarray,
        norm_pruning_costs: np.ndarray,
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return the queries that are cheaper to prune by coordinates than by norm, and their (query, item) candidates.

        If an item is within some angle of the query, their angles to any axis differ by at most that much. This bounds
        each focus coordinate to a range. The most selective range is scanned and the others are applied as filters.
        """
        focus = self.focus[query_idx]
        angles = np.arccos(self.queries.directions[query_idx[:, None], focus])
        max_delta = np.arccos(np.minimum(thresholds, 1))[:, None]
        low = np.cos(np.minimum(angles + max_delta, np.pi)) - _TOLERANCE
        high = np.cos(np.maximum(angles - max_delta, 0)) + _TOLERANCE

        # Offset each focus coordinate by a multiple of 4, so their sorted lists concatenate into one sorted array.
        dimensions, shifts = np.unique(focus, return_inverse=True)
        shifted = (
            bucket.directions[:, dimensions].T + 4 * np.arange(len(dimensions))[:, None]
        )
        order = np.argsort(shifted, axis=1)
        sorted_coords = np.take_along_axis(shifted, order, axis=1).ravel()
        starts = np.searchsorted(sorted_coords, low + 4 * shifts)
        sizes = np.searchsorted(sorted_coords, high + 4 * shifts, "right") - starts

        selected = np.flatnonzero(
            _SINGLE_PRODUCT_COST * sizes.min(axis=1) < norm_pruning_costs
        )
        most_selective = selected, sizes[selected].argmin(axis=1)
        local_idx, positions = expand_ranges(
            starts[most_selective], sizes[most_selective]
        )
        local_idx = selected[local_idx]
        item_idx = order.ravel()[positions]
        coords = bucket.directions[item_idx[:, None], focus[local_idx]]
        feasible = ((coords >= low[local_idx]) & (coords <= high[local_idx])).all(
            axis=1
        )
        self.products["coordinates"] += int(feasible.sum())
        return selected, (query_idx[local_idx[feasible]], item_idx[feasible])

    def _by_length(
        self, bucket: Vectors, query_idx: np.ndarray, prefix_sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Score each query against the items with a large enough norm, and yield the top-k candidate pairs."""
        rounded_sizes = np.where(
            prefix_sizes > 0, 1 << np.frexp(prefix_sizes - 1)[1], 0
        )
        for prefix_size in np.unique(rounded_sizes[rounded_sizes > 0]):
            group = query_idx[rounded_sizes == prefix_size]
            scores = self.queries.values[group] @ bucket.values[:prefix_size].T
            self.products["length"] += scores.size
            effective_k = self.k + self.skip_own
            cutoffs = self.bars[group]
            exceeds_k = (scores >= cutoffs[:, None]).sum(axis=1) > effective_k
            if exceeds_k.any():
                cutoffs[exceeds_k] = np.partition(
                    scores[exceeds_k], -effective_k, axis=1
                )[:, -effective_k]
            error_bounds = _TOLERANCE * self.queries.lengths[group] * bucket.lengths[0]
            local_idx, item_idx = np.nonzero(
                scores >= (cutoffs - error_bounds)[:, None]
            )
            yield group[local_idx], item_idx

    def _verify(
        self, bucket: Vectors, query_idx: np.ndarray, item_idx: np.ndarray
    ) -> None:
        """Score each pair individually so identical vectors tie exactly, then update the top k and the cutoffs."""
        if self.skip_own:
            not_self = self.queries.ids[query_idx] != bucket.ids[item_idx]
            query_idx, item_idx = query_idx[not_self], item_idx[not_self]
        chunks = split_by_size(
            np.full(len(query_idx), bucket.exact.shape[1]), _MAX_BATCH_VALUES
        )
        products = (
            self.queries.exact[query_idx[chunk]] * bucket.exact[item_idx[chunk]]
            for chunk in chunks
        )
        scores = np.concatenate([terms.sum(axis=1) for terms in products])

        query_idx, ids, scores = (
            np.concatenate(pair)
            for pair in zip(self.best, (query_idx, bucket.ids[item_idx], scores))
        )
        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        self.best = query_idx[top_k], ids[top_k], scores[top_k]
        self.bars[query_idx[kth]] = np.maximum(self.bars[query_idx[kth]], scores[kth])


def _search_cells(
    queries_df: DataFrame,
    items_df: DataFrame,
    k: int,
    exclude_self: bool,
    num_cells: int,
) -> DataFrame:
    """Return each query's top k ``(query_id, vec_id, score)`` rows in every ``(block, tile)`` it is assigned to."""
    bucket_size = get_setting(items_df.sparkSession, TILE_ROWS)

    def search_cell(queries: pa.Table, items: pa.Table) -> pa.Table:
        width = max(
            pc.max(pc.list_value_length(table["vec"])).as_py() or 1
            for table in (queries, items)
        )
        ids = items["id"].to_numpy()
        matrix = _padded(items["vec"], width)
        order = np.lexsort((ids, -np.linalg.norm(matrix.astype(np.float64), axis=1)))
        chunks = [
            order[start : start + bucket_size]
            for start in range(0, len(order), bucket_size)
        ]
        buckets = [Vectors(ids[chunk], matrix[chunk]) for chunk in chunks]
        results = []
        for start in range(0, max(queries.num_rows, 1), bucket_size):
            batch = queries.slice(start, bucket_size)
            state = BucketSearch(
                Vectors(batch["id"].to_numpy(), _padded(batch["vec"], width)),
                k,
                exclude_self,
            )
            state.bars[:] = batch["bar"].to_numpy()
            for bucket in buckets:
                state.visit(bucket)
            query_idx, best_ids, scores = state.best
            results.append(
                pa.table(
                    {
                        "query_id": state.queries.ids[query_idx],
                        "vec_id": best_ids,
                        "score": scores,
                    }
                )
            )
        return pa.concat_tables(results)

    # Cells are small but compute-heavy, so derive the task count from the cell count rather than the data size.
    num_tasks = min(4 * num_cells, get_shuffle_partitions(items_df.sparkSession))
    grouped_queries, grouped_items = (
        df.select(
            *(
                F.col(name).alias(name)
                for name in ("block", "tile", "id", "vec", *extra_columns)
            )
        )
        .repartition(max(num_tasks, 1), "block", "tile")
        .groupBy("block", "tile")
        for df, extra_columns in ((queries_df, ["bar"]), (items_df, []))
    )
    score_type = items_df.schema["vec"].dataType.elementType.simpleString()
    return grouped_queries.cogroup(grouped_items).applyInArrow(
        search_cell, f"query_id bigint, vec_id bigint, score {score_type}"
    )


def _select_valid_vectors(df: DataFrame, is_integral: bool) -> DataFrame:
    """Return ``(id, vec, length)`` deduplicated by id, dropping vectors whose products could be undefined or overflow."""
    element_type = "BIGINT" if is_integral else "DOUBLE"
    typed_df = df.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS ARRAY<{element_type}>) AS vec"
    )
    norms_df = typed_df.withColumn(
        "length",
        F.expr("sqrt(aggregate(vec, 0D, (total, x) -> total + double(x) * x))"),
    )
    valid_df = norms_df.filter(
        F.col("id").isNotNull() & (F.col("length") < (3e9 if is_integral else math.inf))
    )
    return (
        valid_df.groupBy("id")
        .agg(F.max(F.struct("length", "vec")).alias("longest"))
        .select("id", "longest.*")
    )


def _assign_sorted_chunks(
    df: DataFrame, sort_column: str, chunk_column: str, chunk_size: int
) -> DataFrame:
    """Assign chunk ids by descending ``sort_column``. Ties are broken by id, so no chunk exceeds ``chunk_size``."""
    ranked_df = assign_ordinals(
        df.withColumn("key", F.struct(-F.col(sort_column), "id"))
    )
    return checkpoint(
        ranked_df.withColumn(chunk_column, F.expr(f"ordinal DIV {chunk_size}")).drop(
            "key", "ordinal"
        )
    )


def top_inner_products(
    queries_df: DataFrame, items_df: DataFrame, k: int, exclude_self: bool = True
) -> DataFrame:
    """Return up to ``k`` items with the highest inner product per query, as ``(query_id, rank, vec_id, score)``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. Scores are exact integers if
    both embeddings are integral, else doubles. Ties go to the smaller id, and ``exclude_self`` skips a query's own id.

    A row is dropped if its id or vector is null, a component is null or not finite, or its norm is so large that a
    product could overflow (3e9 for integers). Duplicate ids keep the vector with the largest norm. Short or empty
    vectors are zero-padded, and a zero vector scores 0. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries_df, items_df)
    )
    tile_size = _BUCKETS_PER_TILE * get_setting(items_df.sparkSession, TILE_ROWS)
    queries_df, items_df = checkpoint(
        _select_valid_vectors(queries_df, is_integral)
    ), _assign_sorted_chunks(
        _select_valid_vectors(items_df, is_integral), "length", "tile", tile_size
    )
    num_blocks, num_tiles = (
        max(math.ceil(df.count() / tile_size), 1) for df in (queries_df, items_df)
    )

    initial_queries_df = queries_df.selectExpr(
        "*",
        f"pmod(xxhash64(id), {num_blocks}) AS block",
        "0L AS tile",
        "double('-inf') AS bar",
    )
    first_tile_df = items_df.filter("tile = 0").withColumn(
        "block", F.expr(f"explode(sequence(0L, {num_blocks - 1}))")
    )
    results_df = checkpoint(
        _search_cells(initial_queries_df, first_tile_df, k, exclude_self, num_blocks)
    )

    if num_tiles > 1:
        cutoffs_df = results_df.groupBy(F.col("query_id").alias("id")).agg(
            F.expr(f"IF(count(*) = {k}, min(score), NULL) AS bar")
        )
        with_cutoffs_df = queries_df.join(cutoffs_df, "id", "left").withColumn(
            "bar", F.expr("coalesce(double(bar), double('-inf'))")
        )
        replicated_dfs = _replicate_to_candidate_cells(
            with_cutoffs_df, items_df.filter("tile > 0"), num_tiles, tile_size
        )
        results_df = results_df.unionByName(
            _search_cells(*replicated_dfs, k, exclude_self, num_blocks * num_tiles)
        )
    ranked_df = top_per_group(results_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked_df.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _replicate_to_candidate_cells(
    queries_df: DataFrame, items_df: DataFrame, num_tiles: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and items (tile 1 onwards) to the cells where item norms are large enough to reach a cutoff.

    Queries are grouped into blocks by how many bands they must search, so low-norm tiles go only to the first blocks.
    """
    tiles_per_band = math.ceil((num_tiles - 1) / _BANDS)
    items_df = items_df.withColumn(
        "band", F.expr(f"int((tile - 1) DIV {tiles_per_band})")
    )
    max_norms = [
        norm
        for _, norm in sorted(items_df.groupBy("band").agg(F.max("length")).collect())
    ]

    candidate_norms = F.filter(
        F.lit(max_norms),
        lambda norm: norm * F.col("length") * (1 + _TOLERANCE) >= F.col("bar"),
    )
    queries_df = _assign_sorted_chunks(
        queries_df.withColumn("bands", F.size(candidate_norms)).filter("bands > 0"),
        "bands",
        "block",
        block_size,
    )
    block_ends = dict(queries_df.groupBy("bands").agg(F.max("block") + 1).collect())
    blocks_per_band = [
        max([0, *(end for num_bands, end in block_ends.items() if num_bands > band)])
        for band in range(len(max_norms))
    ]

    candidates_df = items_df.withColumn(
        "blocks", F.lit(blocks_per_band)[F.col("band")]
    ).filter("blocks > 0")
    return (
        queries_df.withColumn(
            "tile",
            F.expr(
                f"explode(sequence(1L, least(bands * {tiles_per_band}L, {num_tiles - 1})))"
            ),
        ),
        candidates_df.withColumn("block", F.expr("explode(sequence(0L, blocks - 1))")),
    )
