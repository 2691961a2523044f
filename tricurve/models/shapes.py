"""Principal components and clustering of series shapes. A series' *shape* is its L2-normalised vector."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricurve.functions.matrices import from_matrix, to_matrix, normalise_rows
from tricurve.operators.blocks import map_blocks, sum_blocks
from tricurve.operators.vectors import filter_nonzero_vectors
from tricurve.runtime import checkpoint

_SEEDS_PER_CLUSTER = 16
_MAX_ITERATIONS = 200


def _normalise_vectors(vectors: DataFrame) -> DataFrame:
    def normalise_block(block: np.ndarray) -> dict:
        return {"vec": from_matrix(normalise_rows(block))}

    return map_blocks(
        filter_nonzero_vectors(vectors).select("key", "vec"),
        ["vec"],
        normalise_block,
        "vec array<double>",
    )


def compute_principal_components(
    vectors: DataFrame, length: int, count: int, min_energy: float = 1e-9
) -> DataFrame:
    """Return the top ``count`` principal components of the shapes as ``(component, step, energy, loading)``.

    They are the leading eigenvectors of the shapes' mean outer product, and ``energy`` is the eigenvalue. That
    matrix is computed in one pass and has ``length`` squared entries regardless of the number of series.
    """

    def sum_outer_products(block: np.ndarray) -> np.ndarray:
        shapes = normalise_rows(block)
        return shapes.T @ shapes

    gram_matrix = sum_blocks(
        filter_nonzero_vectors(vectors), sum_outer_products, (length, length)
    )
    # Each unit vector adds 1 to the trace, so the trace equals the number of shapes.
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram_matrix / max(1, round(gram_matrix.trace()))
    )
    top_components = [
        (
            component,
            float(eigenvalue),
            (eigenvector if eigenvector.sum() >= 0 else -eigenvector).tolist(),
        )
        for component, eigenvalue, eigenvector in zip(
            range(1, count + 1), eigenvalues[::-1], eigenvectors.T[::-1]
        )
        if eigenvalue >= min_energy
    ]
    components = vectors.sparkSession.createDataFrame(
        top_components, "component int, energy double, curve array<double>"
    )
    loadings = components.selectExpr(
        "component", "energy", "posexplode(curve) AS (i, loading)"
    )
    return loadings.selectExpr("component", "i + 1 AS step", "energy", "loading")


def _compute_squared_distances(shapes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances (2 - 2 * cosine), which stay precise for near-identical shapes where cosines do not."""
    return np.column_stack(
        [
            np.vecdot(offset, offset)
            for offset in (shapes - centre for centre in centres)
        ]
    )


def _seeds(shapes: DataFrame, k: int) -> np.ndarray:
    """Select up to ``k`` distinct initial centres from a fixed-size sample, greedily minimising its k-means cost."""
    distinct_keys = shapes.groupBy(
        F.expr("xxhash64(CAST(vec AS ARRAY<FLOAT>)) AS lot")
    ).agg(F.min("key").alias("key"))
    sampled_shapes = shapes.join(
        distinct_keys.orderBy("lot").limit(_SEEDS_PER_CLUSTER * k), "key", "left_semi"
    )
    sample = to_matrix(sampled_shapes.toArrow().sort_by("key")["vec"])
    if len(sample) <= k:
        return sample
    distances = _compute_squared_distances(sample, sample)
    min_distances = np.full(len(sample), np.inf)
    seed_idx = []
    for _ in range(k):
        costs = np.minimum(distances, min_distances).sum(axis=1)
        costs[seed_idx] = np.inf
        seed_idx.append(costs.argmin())
        min_distances = np.minimum(min_distances, distances[seed_idx[-1]])
    return sample[seed_idx]


def _assign_clusters(
    shapes: DataFrame, assignment_centres: np.ndarray, centres: np.ndarray
) -> DataFrame:
    """Assign each key the nearest ``cluster`` in ``assignment_centres`` and score it against that row of ``centres``."""

    def assign_block(block: np.ndarray) -> dict:
        labels = _compute_squared_distances(block, assignment_centres).argmin(axis=1)
        return {"cluster": labels, "score": np.vecdot(block, centres[labels])}

    return map_blocks(shapes, ["vec"], assign_block, "cluster bigint, score double")


def _compute_cluster_stats(
    shapes: DataFrame, prev_centres: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each cluster's vector sum and size, and the number of shapes reassigned relative to ``prev_centres``."""

    def aggregate_block(block: np.ndarray) -> np.ndarray:
        prev_labels, labels = (
            _compute_squared_distances(block, centre_set).argmin(axis=1)
            for centre_set in (prev_centres, centres)
        )
        return np.eye(len(centres))[labels].T @ np.column_stack(
            [block, np.ones(len(block)), prev_labels != labels]
        )

    totals = sum_blocks(shapes, aggregate_block, (len(centres), centres.shape[1] + 2))
    return totals[:, :-2], totals[:, -2], totals[:, -1].sum()


def cluster_shapes(vectors: DataFrame, k: int, tolerance: float = 0.005) -> DataFrame:
    """Group series into ``k`` clusters by spherical k-means, or into one per distinct shape if there are fewer.

    Returns ``(key, cluster, score)``. A cluster's ID is its smallest key, and ``score`` is the cosine similarity to
    its mean shape. Iteration stops once the fraction of series that change cluster is at most ``tolerance``.
    Unlike MLlib's k-means, this leaves no cluster empty and does not depend on how the rows are partitioned.
    """
    shapes = checkpoint(_normalise_vectors(vectors))
    prev_centres = centres = _seeds(shapes, k)
    if len(centres) == 0:
        return shapes.selectExpr("key", "key AS cluster", "1D AS score")

    for _ in range(_MAX_ITERATIONS):
        sums, sizes, n_reassigned = _compute_cluster_stats(
            shapes, prev_centres, centres
        )
        if prev_centres is not centres and n_reassigned <= tolerance * sizes.sum():
            break
        if sizes.all():
            prev_centres = centres
            centres = np.nan_to_num(normalise_rows(sums))
        else:
            scored = _assign_clusters(
                shapes.withColumn("shape", F.col("vec")), centres, centres
            )
            prev_centres = centres = centres.copy()
            centres[sizes.argmin()] = scored.orderBy("score", "key").first()["shape"]
    else:
        raise RuntimeError(
            f"the clusters did not settle within {_MAX_ITERATIONS} passes"
        )

    assignments = _assign_clusters(shapes, prev_centres, centres)
    cluster_ids = (
        assignments.groupBy("cluster").agg(F.min("key").alias("name")).limit(k)
    )
    return assignments.join(F.broadcast(cluster_ids), "cluster").selectExpr(
        "key", "name AS cluster", "score"
    )
