"""Reference SQL queries for the expected results of the jobs in ``series``."""

from tricurve.plans.inputs_sql import (
    ARTICLES,
    VALID_VIEWS,
    DAILY_PRICES,
    INTERPOLATED_VALUE,
    PRICES,
    with_known_neighbours,
    combined,
    norm,
    build_query,
)

FIRST_ARTICLES = """
    SELECT * FROM article_views
    WHERE article IN (SELECT DISTINCT article FROM article_views WHERE article IS NOT NULL ORDER BY 1 LIMIT 1000)"""

MOST_VIEWED_ARTICLES = build_query(
    VALID_VIEWS,
    """days AS (SELECT article, view_day, sum(views) AS views FROM counted_views
                WHERE view_day BETWEEN '2018-04-07' AND '2020-12-31' GROUP BY ALL)""",
    """SELECT article, row_number() OVER (ORDER BY sum(views) DESC, article)::INT AS place,
              sum(views)::BIGINT AS total_views, count(*) FILTER (views > 0)::INT AS active_days
       FROM days GROUP BY article QUALIFY place <= 1000""",
)

WEEKLY_PRICES = build_query(
    DAILY_PRICES,
    """grid AS (SELECT stock, rn::INT AS rn, DATE '2018-04-06' + 7 * (rn - 1)::INT AS trade_date
                FROM (SELECT DISTINCT stock FROM stock_prices WHERE stock IS NOT NULL), range(-5, 150) AS r (rn))""",
    "SELECT stock, rn, trade_date AS calendar_day, price FROM grid LEFT JOIN daily_prices USING (stock, trade_date)",
)

FORWARD_FILLED_PRICES = f"SELECT key AS stock, rn, v0 AS price, s0 AS source_rn FROM {with_known_neighbours(PRICES)}"

BACKWARD_FILLED_PRICES = f"SELECT key AS stock, rn, v1 AS price, s1 AS source_rn FROM {with_known_neighbours(PRICES)}"

SHORT_GAPS_INTERPOLATED = f"""
    SELECT key AS stock, rn, coalesce(value, if(s1 - s0 <= 6, {INTERPOLATED_VALUE}, NULL)) AS price,
           CASE WHEN s0 = s1 THEN 'observed' WHEN s1 - s0 <= 6 THEN 'interpolated' ELSE 'missing' END AS origin
    FROM {with_known_neighbours(PRICES)}"""

PRICE_VECTORS = build_query(
    "known AS (SELECT stock, rn, max(price) AS price FROM stock_series WHERE isfinite(price) GROUP BY ALL)",
    "grid AS (FROM (SELECT DISTINCT stock FROM stock_series WHERE stock IS NOT NULL), range(1, 1001) AS r (rn))",
    """SELECT stock, list(price ORDER BY rn) AS prices, count(price) = 1000 AS complete,
              if(count(price) = 1000, sqrt(sum(price * price)), NULL) AS norm
       FROM grid LEFT JOIN known USING (stock, rn) GROUP BY stock""",
)

MONTHLY_HISTORIES = build_query(
    VALID_VIEWS,
    """months AS (SELECT article, date_trunc('month', view_day)::DATE AS month_start, sum(views)::BIGINT AS views
                  FROM counted_views GROUP BY ALL)""",
    """SELECT m.article, m.month_start, list(e.views ORDER BY e.month_start) AS history
       FROM months m JOIN months e ON m.article = e.article AND e.month_start <= m.month_start GROUP BY ALL""",
)

SERIES_ORDINALS = """
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY series) - 1 AS ordinal
    FROM (SELECT 'stock' AS kind, stock AS series FROM stock_prices UNION SELECT 'article', article FROM article_views)
    WHERE series IS NOT NULL"""

PAIR_NUMBERS = build_query(
    ARTICLES,
    "numbered AS (SELECT key, row_number() OVER (ORDER BY key) - 1 AS ordinal FROM articles)",
    """SELECT a.key AS y1_article, b.key AS y2_article, a.ordinal AS y1_ordinal, b.ordinal AS y2_ordinal,
              row_number() OVER (ORDER BY a.key, b.key) - 1 AS pair_no
       FROM numbered a JOIN numbered b ON a.key < b.key""",
)

_NORM_COLUMNS = ", ".join(
    f"{norm(combined(name, 'a.vec', 'b.vec'))} AS {name}_norm"
    for name in ("avg", "min", "max")
)

PAIR_NORMS = build_query(
    ARTICLES,
    f"""SELECT a.key AS y1_article, b.key AS y2_article, list_dot_product(a.vec, b.vec) AS dot, {_NORM_COLUMNS}
        FROM articles a JOIN articles b ON a.key < b.key""",
)
