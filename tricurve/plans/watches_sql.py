"""Reference SQL queries for the expected results of the jobs in ``watches``."""

from tricurve.plans.inputs_sql import (
    TUNED_THRESHOLD,
    WATCH_CURVE,
    WATCHES,
    combined,
    cosine,
    norm,
    build_query,
)

WATCH_CURVES = build_query(
    *WATCHES, "SELECT watch_id, combiner, prices, combined FROM usable_watches"
)

WATCH_SCORES = build_query(
    *WATCHES,
    f"scored AS (SELECT watch_id, {cosine('prices', 'combined')} AS cos_sim FROM usable_watches)",
    """SELECT watch_id,
              CASE WHEN combiner IS NULL OR combiner NOT IN ('avg', 'min', 'max') THEN 'bad_combiner'
                   WHEN watch_id NOT IN (SELECT watch_id FROM watches) THEN 'no_series'
                   WHEN y1_article = y2_article THEN 'same_article'
                   WHEN cos_sim IS NULL THEN 'zero_vector' ELSE 'scored' END AS status,
              cos_sim
       FROM watched_triples LEFT JOIN scored USING (watch_id)""",
)

_COSINE_COLUMNS = ", ".join(
    f"{cosine('prices', combined(c, 'views1', 'views2'))} AS cos_{c}"
    for c in ("avg", "min", "max")
)

WATCHED_TRIPLE_COSINES = build_query(
    *WATCHES,
    f"""SELECT DISTINCT stock, least(w.y1_article, w.y2_article) AS y1_article,
               greatest(w.y1_article, w.y2_article) AS y2_article, {norm("prices")} AS stock_norm, {_COSINE_COLUMNS}
        FROM watches w WHERE w.y1_article <> w.y2_article""",
)

ROLLING_WATCH_SCORES = build_query(
    *WATCHES,
    f"""SELECT watch_id, e::INT AS end_rn, {cosine("prices[e - 99:e]", "combined[e - 99:e]")} AS cos_sim
        FROM usable_watches, range(100, 1001, 10) AS ends (e)""",
)

BEST_WATCH_LAGS = build_query(
    *WATCHES,
    """shifted AS (
        SELECT watch_id, k::INT AS best_lag,
               prices[greatest(1, 1 + k):least(1000, 1000 + k)] AS x,
               combined[greatest(1, 1 - k):least(1000, 1000 - k)] AS y
        FROM usable_watches, range(-14, 15) AS lags (k))""",
    f"""SELECT watch_id, best_lag, {cosine("x", "y")} AS cos_sim FROM shifted WHERE cos_sim IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY watch_id ORDER BY round(cos_sim, 9) DESC, abs(best_lag), -best_lag) = 1""",
)

WATCH_P_VALUES = build_query(
    *WATCHES,
    f"""scored AS MATERIALIZED (
        SELECT watch_id, prices, combined || combined AS twice, {norm("prices")} * {norm("combined")} AS size,
               {cosine("prices", "combined")} AS cos_sim
        FROM usable_watches WHERE cos_sim IS NOT NULL)""",
    """SELECT watch_id, cos_sim,
              count(*) FILTER (list_dot_product(prices, twice[k + 1:k + 1000]) / size >= cos_sim - 1e-9)::INT
                  AS n_as_good,
              (n_as_good + 1) / 1000 AS p_value
       FROM scored, range(1, 1000) AS turns (k) GROUP BY watch_id, cos_sim""",
)

WATCHED_PAIR_MATCHES = build_query(
    *WATCHES,
    f"""pairs AS (
        SELECT DISTINCT combiner, least(a.key, b.key) AS y1, greatest(a.key, b.key) AS y2, {WATCH_CURVE} AS curve
        FROM watched_triples JOIN articles a ON a.key = y1_article JOIN articles b ON b.key = y2_article
        WHERE a.key <> b.key)""",
    f"""SELECT key AS stock, combiner, y1 AS y1_article, y2 AS y2_article, {cosine("vec", "curve")} AS cos_sim
        FROM stocks, pairs WHERE cos_sim > {TUNED_THRESHOLD}""",
)
