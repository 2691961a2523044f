"""Reference SQL queries for the expected results of the jobs in ``searches``."""

from tricurve.plans.inputs_sql import (
    ALL_TRIPLES,
    ARTICLES,
    MEAN_TRIPLES,
    SINGLE_SCORES,
    STOCKS,
    TUNED_THRESHOLD,
    combined,
    cosine,
    build_query,
    triples,
)

_RANK_ORDER = "ORDER BY round(cos_sim, 9) DESC, stock, y1_article, y2_article"


def _build_match_query(combiner: str, threshold: float) -> str:
    matches_sql = (
        f"SELECT * EXCLUDE (combiner) FROM triples WHERE cos_sim > {threshold}"
    )
    return build_query(STOCKS, ARTICLES, triples(combiner), matches_sql)


MEAN_MATCHES = _build_match_query("avg", 0.994)
TUNED_MEAN_MATCHES = _build_match_query("avg", 0.9946)
STRICT_MINIMUM_MATCHES = _build_match_query("min", 0.997)
TUNED_MINIMUM_MATCHES = _build_match_query("min", 0.9974)
TUNED_MAXIMUM_MATCHES = _build_match_query("max", 0.993555)
GEOMETRIC_MEAN_MATCHES = _build_match_query("geometric", 0.994)

MINIMUM_AND_MAXIMUM_MATCHES = build_query(
    STOCKS,
    ARTICLES,
    triples("min", "max"),
    f"SELECT * FROM triples WHERE cos_sim > {TUNED_THRESHOLD}",
)

_CENTRED_VECTOR = "list_transform(vec, lambda v: v - mean) AS moves"

CORRELATION_MATCHES = build_query(
    STOCKS,
    ARTICLES,
    f"""pairs AS (SELECT a.key AS y1_article, b.key AS y2_article, {combined("avg", "a.vec", "b.vec")} AS vec
                  FROM articles a JOIN articles b ON a.key < b.key)""",
    *(f"""moving_{table} AS MATERIALIZED (
            SELECT *, {_CENTRED_VECTOR} FROM (SELECT *, list_avg(vec) AS mean FROM {table})
            WHERE list_min(vec) < list_max(vec))""" for table in ("stocks", "pairs")),
    f"""SELECT key AS stock, y1_article, y2_article, {cosine("s.moves", "p.moves")} AS correlation
        FROM moving_stocks s, moving_pairs p WHERE correlation > 0.97""",
)

TOP_TRIPLES = build_query(
    *ALL_TRIPLES,
    f"""SELECT combiner, row_number() OVER (PARTITION BY combiner {_RANK_ORDER})::INT AS place, * EXCLUDE (combiner)
        FROM triples WHERE cos_sim IS NOT NULL QUALIFY place <= 20""",
)

BEST_PAIRS_PER_STOCK = build_query(
    *MEAN_TRIPLES,
    f"""SELECT stock, row_number() OVER (PARTITION BY stock {_RANK_ORDER})::INT AS place, y1_article, y2_article, cos_sim
        FROM triples WHERE cos_sim IS NOT NULL QUALIFY place <= 3""",
)

BEST_PAIR_PER_PERIOD = build_query(
    STOCKS,
    ARTICLES,
    *(
        triples(
            "avg",
            name=f"period{period}",
            targets=f"(SELECT key, vec[{250 * period - 249}:{250 * period}] AS vec FROM stocks)",
            candidates=f"(SELECT key, vec[{250 * period - 249}:{250 * period}] AS vec FROM articles)",
        )
        for period in range(1, 5)
    ),
    " UNION ALL ".join(
        f"""SELECT stock, {period} AS period_no, y1_article, y2_article, cos_sim FROM period{period}
            WHERE cos_sim IS NOT NULL QUALIFY row_number() OVER (PARTITION BY stock {_RANK_ORDER}) = 1"""
        for period in range(1, 5)
    ),
)

STOCK_REPLICAS = build_query(
    STOCKS,
    triples("avg", candidates="stocks"),
    f"""SELECT stock, y1_article AS stock1, y2_article AS stock2, cos_sim FROM triples
        WHERE cos_sim IS NOT NULL AND stock NOT IN (y1_article, y2_article)
        QUALIFY row_number() OVER (PARTITION BY stock {_RANK_ORDER}) = 1""",
)

SINGLE_ARTICLE_MATCHES = build_query(
    STOCKS, ARTICLES, SINGLE_SCORES, "SELECT * FROM singles WHERE cos_sim > 0.994"
)

SIMILAR_ARTICLE_PAIRS = build_query(
    ARTICLES,
    f"""SELECT a.key AS y1_article, b.key AS y2_article, {cosine("a.vec", "b.vec")} AS cos_sim,
               a.vec = b.vec AS identical
        FROM articles a JOIN articles b ON a.key < b.key WHERE cos_sim > 0.994""",
)

NEAREST_ARTICLES = build_query(
    STOCKS,
    ARTICLES,
    SINGLE_SCORES,
    """SELECT * FROM singles WHERE cos_sim IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY stock ORDER BY round(cos_sim, 9) DESC, article) <= 10""",
)
