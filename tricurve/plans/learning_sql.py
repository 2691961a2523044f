"""DuckDB reference queries for the jobs in ``learning`` that have a unique correct result."""

from tricurve.plans.inputs_sql import ARTICLES, STOCKS, cosine, norm, build_query

_SUM_WITH_ARTICLE = "list_transform(list_zip(b.total, a.vec), lambda p: p[1] + p[2])"

GREEDY_BASKETS = build_query(
    STOCKS,
    ARTICLES,
    """basket0 AS (SELECT key AS stock, vec AS prices, []::VARCHAR[] AS members,
                          list_transform(vec, lambda v: 0 * v) AS total, -2 AS cos_sim FROM stocks)""",
    *(
        f"""basket{size} AS MATERIALIZED (
            SELECT stock, prices, list_append(members, article) AS members, grown AS total, score AS cos_sim
            FROM (SELECT b.*, a.key AS article, {_SUM_WITH_ARTICLE} AS grown, {cosine("prices", "grown")} AS score
                  FROM basket{size - 1} b, articles a WHERE {norm("a.vec")} > 0 AND NOT list_contains(members, a.key))
            QUALIFY row_number() OVER (PARTITION BY stock ORDER BY round(score, 9) DESC NULLS LAST, article) = 1
                AND score - max(cos_sim) OVER (PARTITION BY stock) > 1e-6)"""
        for size in range(1, 6)
    ),
    " UNION ALL ".join(
        f"SELECT stock, {size} AS round_no, members[-1] AS article, cos_sim FROM basket{size}"
        for size in range(1, 6)
    ),
)
