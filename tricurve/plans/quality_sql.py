"""DuckDB reference queries for the jobs in ``quality``."""

from tricurve.plans.inputs_sql import (
    ARTICLES,
    VALID_VIEWS,
    DAILY_PRICES,
    DAY_ZERO,
    build_query,
)

SERIES_VALIDATION = build_query(
    """numbered AS (
        SELECT *, coalesce(rn BETWEEN 1 AND 1000 AND isfinite(value), false) AS usable
        FROM (SELECT 'stock' AS kind, stock AS series, rn, price AS value FROM stock_series
              UNION ALL SELECT 'article', article, rn, views FROM article_series)
        WHERE series IS NOT NULL)""",
    """sizes AS (SELECT kind, series, count(*) AS n_rows, count(*) FILTER (NOT usable) AS unusable_rows
                 FROM numbered GROUP BY ALL)""",
    """steps AS (
        SELECT kind, series, n_rows, unusable_rows, rn,
               count(value) AS n, count(DISTINCT value) AS kinds, max(value) AS top
        FROM (SELECT *, unnest(range(1, 1001)) AS rn FROM sizes)
        LEFT JOIN (FROM numbered WHERE usable) USING (kind, series, rn) GROUP BY ALL)""",
    """SELECT kind, series, n_rows, unusable_rows,
              count(*) FILTER (n = 0)::INT AS missing_steps, min(rn) FILTER (n = 0)::INT AS first_missing,
              count(*) FILTER (n > 1)::INT AS repeated_steps, count(*) FILTER (kinds > 1)::INT AS conflicting_steps,
              CASE WHEN min(n) = 0 THEN 'incomplete' WHEN bool_and(top = 0) THEN 'zero' ELSE 'ok' END AS status
       FROM steps GROUP BY ALL""",
)

DISTINCT_VIEW_ROWS = "SELECT article, view_hour, views, received_at, count(*) AS copies FROM article_views GROUP BY ALL"

CONFLICTING_PRICE_DAYS = """
    SELECT stock, trade_date, count(*) AS n_rows,
           min(price) AS min_price, max(price) AS max_price, sum(price) AS sum_price, avg(price) AS avg_price
    FROM (SELECT DISTINCT * FROM stock_prices)
    WHERE stock IS NOT NULL AND trade_date IS NOT NULL AND isfinite(price)
    GROUP BY ALL HAVING count(DISTINCT price) > 1"""

PRICE_PROFILES = build_query(
    DAILY_PRICES,
    """sizes AS (
        SELECT stock, count(*) AS n_rows, count(*) - count(DISTINCT (trade_date, price, volume)) AS repeated_rows,
               max(list_position(printed, price) - 1) FILTER (isfinite(price))::INT AS max_decimals
        FROM (SELECT *, list_transform(range(25), lambda d: printf('%.' || d || 'f', price)::DOUBLE) AS printed
              FROM stock_prices)
        WHERE stock IS NOT NULL GROUP BY stock)""",
    """days AS (SELECT *, trade_date - lag(trade_date) OVER (PARTITION BY stock ORDER BY trade_date) - 1 AS gap
                FROM daily_prices)""",
    """SELECT stock, n_rows, repeated_rows, count(trade_date) AS priced_days, min(trade_date) AS first_day,
              max(trade_date) AS last_day, coalesce(max(gap), 0)::INT AS longest_gap, max_decimals
       FROM sizes LEFT JOIN days USING (stock) GROUP BY ALL""",
)

_CALENDAR = f"calendar AS (SELECT rn::INT AS rn, {DAY_ZERO} + rn::INT AS trade_date FROM range(-5, 1007) AS r (rn))"

LONG_PRICE_GAPS = build_query(
    DAILY_PRICES,
    _CALENDAR,
    """unpriced AS (
        SELECT *, rn - row_number() OVER (PARTITION BY stock ORDER BY rn) AS run
        FROM (FROM calendar, (SELECT DISTINCT stock FROM stock_prices WHERE stock IS NOT NULL))
        ANTI JOIN daily_prices USING (stock, trade_date))""",
    """SELECT stock, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*)::INT AS gap_days,
              CASE WHEN count(*) = 1012 THEN 'whole' WHEN min(rn) = -5 THEN 'leading'
                   WHEN max(rn) = 1006 THEN 'trailing' ELSE 'inner' END AS gap_kind
       FROM unpriced GROUP BY stock, run HAVING count(*) > 5""",
)

CALENDAR_COVERAGE = build_query(
    DAILY_PRICES,
    _CALENDAR,
    """SELECT rn, trade_date AS calendar_day, rn NOT BETWEEN 1 AND 1000 AS is_padding, count(stock) AS stocks_priced,
              (SELECT count(DISTINCT stock) FROM stock_prices) - count(stock) AS stocks_missing
       FROM calendar LEFT JOIN daily_prices USING (trade_date) GROUP BY rn, trade_date""",
)

FILL_ERRORS = build_query(
    DAILY_PRICES,
    """tests AS (
        SELECT *, lag(price) OVER w AS v0, lead(price) OVER w AS v1,
               lag(trade_date) OVER w AS d0, lead(trade_date) OVER w AS d1
        FROM daily_prices WINDOW w AS (PARTITION BY stock ORDER BY trade_date) QUALIFY d0 < d1)""",
    """SELECT stock, count(*) AS n_tests, avg(abs(v0 - price)) AS forward_error, avg(abs(v1 - price)) AS backward_error,
              avg(abs(v0 + (v1 - v0) * (trade_date - d0) / (d1 - d0) - price)) AS linear_error
       FROM tests GROUP BY stock""",
)

DUPLICATE_ARTICLES = build_query(
    ARTICLES,
    """SELECT a.key AS article, min(b.key) AS original, count(*) AS copies
       FROM articles a JOIN articles b USING (vec) GROUP BY a.key HAVING copies > 1""",
)

SUSPECTED_SPLITS = build_query(
    DAILY_PRICES,
    """around AS (
        SELECT *, list(price) OVER (PARTITION BY stock ORDER BY trade_date ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING) p
        FROM daily_prices WHERE price > 0)""",
    """SELECT stock, trade_date, price, p[3] AS previous_price FROM around
       WHERE len(p) = 6 AND (list_min(p[:3]) >= 1.4 * list_max(p[4:]) OR list_min(p[4:]) >= 1.4 * list_max(p[:3]))""",
)

VIEW_BURSTS = build_query(
    VALID_VIEWS,
    "days AS (SELECT article, view_day, sum(views)::BIGINT AS total FROM counted_views GROUP BY ALL HAVING total > 0)",
    "usual AS (SELECT article, median(total) AS typical_views, sum(total ** 2) AS energy FROM days GROUP BY article)",
    """SELECT article, view_day, total AS views, typical_views, total ** 2 / energy AS energy_share
       FROM days JOIN usual USING (article) WHERE total >= 100 * typical_views""",
)
