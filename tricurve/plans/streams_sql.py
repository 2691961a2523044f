"""Reference SQL queries for the expected final results of the jobs in ``streams``, computed as a single batch."""

from tricurve.plans.inputs_sql import (
    CORRECTED_DAYS,
    VALID_VIEWS,
    DAILY_PRICES,
    LATEST_CORRECTIONS,
    MEAN_TRIPLES,
    TUNED_THRESHOLD,
    VIEW_RECORDS,
    WATCHES,
    complete_vectors_cte,
    cosine,
    interpolated,
    round_half_up,
    build_query,
    triples,
    zero_filled,
)

VALID_VIEW_RECORDS = build_query(
    VIEW_RECORDS,
    """SELECT DISTINCT article, view_day, views FROM view_records
       WHERE article IS NOT NULL AND view_day IS NOT NULL AND views IS NOT NULL""",
)

DAILY_VIEW_TOTALS = build_query(
    VALID_VIEWS,
    "SELECT article, view_day, sum(views)::BIGINT AS views, count(*) AS n_rows FROM counted_views GROUP BY ALL",
)

LATE_VIEW_COUNTS = build_query(
    VALID_VIEWS,
    """SELECT view_day,
              count(*) FILTER (NOT late) AS timely_rows,
              coalesce(sum(views) FILTER (NOT late), 0)::BIGINT AS timely_views,
              count(*) FILTER (late) AS late_rows,
              coalesce(sum(views) FILTER (late), 0)::BIGINT AS late_views
       FROM (SELECT *, received_at >= view_day + INTERVAL 48 HOURS AS late FROM counted_views) GROUP BY view_day""",
)

LATEST_ACTIVE_PRICES = build_query(
    LATEST_CORRECTIONS,
    """SELECT * FROM last_notices WHERE price IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY stock ORDER BY trade_date DESC) = 1""",
)

_INTERPOLATED_PRICE = round_half_up(
    "a.price + (b.price - a.price) / nullif(b.trade_date - a.trade_date, 0) * (d.trade_date - a.trade_date)"
)

INTERPOLATED_DAILY_PRICES = build_query(
    DAILY_PRICES,
    """days AS (
        SELECT stock, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS trade_date
        FROM daily_prices GROUP BY stock)""",
    f"""SELECT d.stock, d.trade_date, coalesce({_INTERPOLATED_PRICE}, a.price) AS price,
               a.trade_date < d.trade_date AS interpolated
        FROM days d
        ASOF JOIN daily_prices a ON d.stock = a.stock AND d.trade_date >= a.trade_date
        ASOF JOIN daily_prices b ON d.stock = b.stock AND d.trade_date <= b.trade_date""",
)

WATCH_ALERTS = build_query(
    *WATCHES,
    f"""SELECT watch_id, stock, combiner, {cosine("prices", "combined")} AS cos_sim
        FROM usable_watches WHERE cos_sim > {TUNED_THRESHOLD}""",
)

RUNNING_COSINES = build_query(
    DAILY_PRICES,
    VALID_VIEWS,
    "daily_views AS (SELECT article, view_day, sum(views)::DOUBLE AS views FROM counted_views GROUP BY ALL)",
    """days AS (
        SELECT watch_id, price, coalesce(a.views, 0) AS y1, coalesce(b.views, 0) AS y2,
               CASE combiner WHEN 'avg' THEN (y1 + y2) / 2 WHEN 'min' THEN least(y1, y2) ELSE greatest(y1, y2) END AS y
        FROM watched_triples JOIN daily_prices USING (stock)
        LEFT JOIN daily_views a ON a.article = y1_article AND a.view_day = trade_date
        LEFT JOIN daily_views b ON b.article = y2_article AND b.view_day = trade_date
        WHERE y1_article <> y2_article AND combiner IN ('avg', 'min', 'max'))""",
    """SELECT watch_id, count(*) AS n_days, sum(price * y) / nullif(sqrt(sum(price * price) * sum(y * y)), 0) AS cos_sim
       FROM days GROUP BY watch_id""",
)

STREAMED_STOCK_MATCHES = build_query(
    *MEAN_TRIPLES, "SELECT * EXCLUDE (combiner) FROM triples WHERE cos_sim > 0.994"
)

_LATEST_DAY_ZERO = "(FROM day_zero)"
_WINDOW_VIEWS = f"""(SELECT article, view_day, views FROM counted_views
                            WHERE view_day - {_LATEST_DAY_ZERO} BETWEEN 1 AND 1000)"""

# The rolling search emits change events that depend on batch boundaries. Applying them must yield these matches.
LATEST_WINDOW_MATCHES = build_query(
    *CORRECTED_DAYS,
    VALID_VIEWS,
    "day_zero AS (SELECT least(max(trade_date), (SELECT max(view_day) FROM counted_views)) - 1000 FROM daily_prices)",
    complete_vectors_cte(
        "stocks",
        interpolated(
            "(SELECT stock, trade_date, price FROM corrected)", _LATEST_DAY_ZERO
        ),
    ),
    complete_vectors_cte("articles", zero_filled(_WINDOW_VIEWS, _LATEST_DAY_ZERO)),
    triples("avg"),
    "SELECT stock, y1_article, y2_article FROM triples WHERE cos_sim > 0.9946",
)
