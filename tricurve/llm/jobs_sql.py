"""Reference queries for the corpus jobs expressible in DuckDB SQL. They use brute force and only suit small data."""

BEST_INNER_PRODUCTS = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vec FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.vec, c.vec), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20"""
