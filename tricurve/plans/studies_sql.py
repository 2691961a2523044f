"""Reference SQL queries for the expected results of the jobs in ``studies``."""

from tricurve.plans.inputs_sql import (
    VALID_VIEWS,
    MARKET,
    PRICE_FILE_SERIES,
    PRICE_RECORDS,
    PRICES,
    TUNED_THRESHOLD,
    VIEW_FILE_SERIES,
    VIEW_RECORDS,
    combined,
    complete_vectors_cte,
    cosine,
    interpolated,
    mean_score_ctes,
    build_query,
    triples,
    zero_filled,
)

RAW_FILE_MATCHES = build_query(
    PRICE_RECORDS,
    VIEW_RECORDS,
    complete_vectors_cte("stocks", PRICE_FILE_SERIES),
    complete_vectors_cte("articles", VIEW_FILE_SERIES),
    triples("avg"),
    "SELECT * EXCLUDE (combiner) FROM triples WHERE cos_sim > 0.994",
)

_DAILY_COUNTS = "(SELECT DISTINCT article, view_day, views FROM view_records WHERE article IS NOT NULL)"

CHOSEN_RAW_FILE_MATCHES = build_query(
    PRICE_RECORDS,
    VIEW_RECORDS,
    f"""first_stocks (key) AS (
        SELECT DISTINCT stock FROM price_records WHERE contains(stock, {MARKET}) ORDER BY 1 LIMIT 1000)""",
    f"""most_viewed (key) AS (
        SELECT article FROM {_DAILY_COUNTS} GROUP BY article
        ORDER BY coalesce(sum(views) FILTER (view_day IS NOT NULL), 0) DESC, article LIMIT 1000)""",
    complete_vectors_cte(
        "stocks", f"(FROM {PRICE_FILE_SERIES} SEMI JOIN first_stocks USING (key))"
    ),
    complete_vectors_cte(
        "articles", f"(FROM {VIEW_FILE_SERIES} SEMI JOIN most_viewed USING (key))"
    ),
    triples("avg", "min", "max"),
    f"FROM triples WHERE cos_sim > {TUNED_THRESHOLD}",
)

CHOSEN_SERIES_MATCHES = build_query(
    VALID_VIEWS,
    f"first_stocks AS (SELECT DISTINCT stock FROM stock_prices WHERE contains(stock, {MARKET}) ORDER BY 1 LIMIT 1000)",
    "most_viewed AS (SELECT article FROM counted_views GROUP BY article ORDER BY sum(views) DESC, article LIMIT 1000)",
    complete_vectors_cte(
        "stocks", interpolated(f"(FROM {PRICES} SEMI JOIN first_stocks USING (stock))")
    ),
    complete_vectors_cte(
        "articles",
        zero_filled(
            "(SELECT article, view_day, views FROM counted_views JOIN most_viewed USING (article))"
        ),
    ),
    *mean_score_ctes("triples"),
    "FROM triples WHERE cos_sim > 0.994",
)

_SHIPPING_DAY_ZERO = "DATE '1998-04-06'"
_SUPPLIER_PRICES = """(SELECT s_name, l_shipdate::DATE, l_extendedprice
                       FROM lineitem JOIN supplier ON l_suppkey = s_suppkey)"""
_BRAND_DEMAND = """(SELECT p_brand, l_shipdate::DATE, l_quantity FROM lineitem JOIN part ON l_partkey = p_partkey
                    WHERE l_shipdate IS NOT NULL AND isfinite(l_quantity))"""

SUPPLIER_BRAND_MATCHES = build_query(
    complete_vectors_cte(
        "suppliers", interpolated(_SUPPLIER_PRICES, _SHIPPING_DAY_ZERO)
    ),
    complete_vectors_cte("brands", zero_filled(_BRAND_DEMAND, _SHIPPING_DAY_ZERO)),
    triples("avg", targets="suppliers", candidates="brands"),
    """SELECT row_number() OVER (ORDER BY round(score, 9) DESC, target, key1, key2)::INT AS place, * EXCLUDE (combiner)
       FROM triples AS t (combiner, target, key1, key2, score) WHERE score IS NOT NULL QUALIFY place <= 20""",
)

BEST_PEER_PAIRS = build_query(
    """usable AS MATERIALIZED (
        SELECT vec_id, (label, len(embedding)) AS peers, embedding::DOUBLE[] AS vec FROM embeddings
        WHERE label IS NOT NULL AND len(embedding) > 0
          AND len(list_filter(embedding, lambda v: isfinite(v))) = len(embedding))""",
    f"""pairs AS MATERIALIZED (
        SELECT a.peers, a.vec_id AS id1, b.vec_id AS id2, {combined("max", "a.vec", "b.vec")} AS curve
        FROM usable a JOIN usable b ON a.peers = b.peers AND a.vec_id < b.vec_id)""",
    f"""scored AS MATERIALIZED (
        SELECT vec_id, id1, id2, {cosine("vec", "curve")} AS score
        FROM usable JOIN pairs USING (peers) WHERE vec_id NOT IN (id1, id2))""",
    """SELECT * FROM scored WHERE score IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY round(score, 9) DESC, id1, id2) = 1""",
)
