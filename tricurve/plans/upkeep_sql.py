"""Reference SQL queries for the expected results of the jobs in ``upkeep``, using a full recomputation."""

from tricurve.plans.inputs_sql import (
    ALL_TRIPLES,
    ARTICLES,
    CORRECTED_DAYS,
    VALID_VIEWS,
    PRICES,
    STOCKS,
    TUNED_THRESHOLD,
    VIEW_FILE_SERIES,
    VIEW_RECORDS,
    complete_vectors_cte,
    interpolated,
    build_query,
    triples,
)

_CORRECTED_SERIES = interpolated(
    "(SELECT stock, trade_date, price FROM corrected UNION ALL SELECT stock, NULL, NULL FROM stock_prices)"
)

CORRECTED_PRICES = build_query(
    *CORRECTED_DAYS, "SELECT * FROM corrected WHERE price IS NOT NULL"
)

CORRECTED_STOCK_SERIES = build_query(
    *CORRECTED_DAYS, f"SELECT key AS stock, rn, value AS price FROM {_CORRECTED_SERIES}"
)

ROLLED_VIEW_WINDOW = build_query(
    VALID_VIEWS,
    """totals AS (
        SELECT article, view_day, (view_day - DATE '2021-03-31' + 1000)::INT AS rn, sum(views)::BIGINT AS total,
               sum(views) FILTER (received_at < '2021-01-01' AND view_day <= '2020-12-31') AS earlier
        FROM counted_views WHERE rn BETWEEN 1 AND 1000 GROUP BY ALL)""",
    """SELECT article, view_day, rn, total AS views,
              CASE WHEN earlier IS NULL THEN 'new' WHEN earlier <> total THEN 'updated' ELSE 'kept' END AS change
       FROM totals""",
)

CHANGED_MATCHES = build_query(
    *CORRECTED_DAYS,
    ARTICLES,
    complete_vectors_cte("old_stocks", interpolated(PRICES)),
    complete_vectors_cte("new_stocks", _CORRECTED_SERIES),
    triples("avg", name="old_triples", targets="old_stocks"),
    triples("avg", name="new_triples", targets="new_stocks"),
    """SELECT stock, y1_article, y2_article,
              CASE WHEN o.cos_sim IS NULL THEN 'added' WHEN n.cos_sim IS NULL THEN 'dropped' ELSE 'kept' END AS change,
              n.cos_sim
       FROM (FROM old_triples WHERE cos_sim > 0.9946) o
       FULL JOIN (FROM new_triples WHERE cos_sim > 0.9946) n USING (stock, y1_article, y2_article)""",
)

EXTENDED_MATCHES = build_query(
    STOCKS,
    ARTICLES,
    VIEW_RECORDS,
    complete_vectors_cte("delivered", VIEW_FILE_SERIES),
    "everyone AS (FROM delivered UNION ALL FROM articles ANTI JOIN delivered USING (key))",
    triples("avg", candidates="everyone"),
    """SELECT * EXCLUDE (combiner),
              (y1_article IN (SELECT key FROM delivered))::INT + (y2_article IN (SELECT key FROM delivered))::INT
                  AS new_articles
       FROM triples WHERE cos_sim > 0.9946""",
)

ALL_COMBINER_MATCHES = build_query(
    *ALL_TRIPLES, f"SELECT * FROM triples WHERE cos_sim > {TUNED_THRESHOLD}"
)
