"""Reference SQL queries for the expected results of the jobs in ``scrutiny``."""

from tricurve.plans.inputs_sql import (
    ARTICLES,
    VALID_VIEWS,
    DAILY_PRICES,
    DAY_ZERO,
    MEAN_TRIPLES,
    PRICES,
    STOCKS,
    complete_vectors_cte,
    interpolated,
    mean_score_ctes,
    build_query,
    triples,
    zero_filled,
)

_TRIPLE_COLUMNS = "stock, y1_article, y2_article"

MATCHES_BEFORE_AND_AFTER_CLEANING = build_query(
    DAILY_PRICES,
    VALID_VIEWS,
    f"quoted AS MATERIALIZED (FROM daily_prices WHERE trade_date - {DAY_ZERO} BETWEEN -5 AND 1006)",
    """jumps AS (
        SELECT stock, trade_date, price, lag(price) OVER (PARTITION BY stock ORDER BY trade_date) AS previous
        FROM quoted WHERE price > 0 QUALIFY greatest(price / previous, previous / price) > 1.75)""",
    """adjusted AS (
        SELECT q.stock, q.trade_date, q.price * coalesce(product(j.price / j.previous ORDER BY j.trade_date DESC), 1)
        FROM quoted q LEFT JOIN jumps j ON j.stock = q.stock AND j.trade_date > q.trade_date
        GROUP BY q.stock, q.trade_date, q.price)""",
    f"""viewed AS MATERIALIZED (
        SELECT article, view_day, if(view_day - {DAY_ZERO} BETWEEN 1 AND 1000, sum(views), 0)::DOUBLE AS views
        FROM counted_views GROUP BY article, view_day)""",
    """capped AS (
        SELECT article, view_day, if(views >= burst, max(if(views < burst, views, NULL)) OVER whole, views)
        FROM (SELECT *, 100 * median(if(views > 0, views, NULL)) OVER (PARTITION BY article) AS burst FROM viewed)
        WINDOW whole AS (PARTITION BY article))""",
    complete_vectors_cte("stocks", interpolated(PRICES)),
    complete_vectors_cte("articles", zero_filled("viewed")),
    complete_vectors_cte("clean_stocks", interpolated("adjusted")),
    complete_vectors_cte("clean_articles", zero_filled("capped")),
    *mean_score_ctes("raw"),
    *mean_score_ctes("clean", "clean_stocks", "clean_articles"),
    f"""matched AS MATERIALIZED (
        SELECT {_TRIPLE_COLUMNS} FROM raw WHERE cos_sim > 0.994 UNION SELECT {_TRIPLE_COLUMNS} FROM clean WHERE cos_sim > 0.994)""",
    f"""SELECT {_TRIPLE_COLUMNS},
               if(clean.cos_sim > 0.994, if(raw.cos_sim > 0.994, 'kept', 'added'), 'removed') AS change,
               raw.cos_sim AS raw_score, clean.cos_sim AS clean_score
        FROM matched JOIN raw USING ({_TRIPLE_COLUMNS}) JOIN clean USING ({_TRIPLE_COLUMNS})""",
)

MATCH_FAMILIES = build_query(
    *MEAN_TRIPLES,
    """facts AS (
        SELECT key, min(key) OVER (PARTITION BY vec) AS original, list_dot_product(vec, vec) AS e FROM articles)""",
    """members AS (
        SELECT t.*, list_sort(list_distinct(
            [if(100 * a.e < b.e, NULL, a.original), if(100 * b.e < a.e, NULL, b.original)])) AS family
        FROM triples t JOIN facts a ON a.key = y1_article JOIN facts b ON b.key = y2_article WHERE cos_sim > 0.994)""",
    f"""SELECT {_TRIPLE_COLUMNS}, cos_sim, if(len(family) = 1, family[1], NULL) AS sole_article,
               count(*) OVER (PARTITION BY stock, family) AS family_size
        FROM members
        QUALIFY row_number() OVER (PARTITION BY stock, family ORDER BY round(cos_sim, 9) DESC, {_TRIPLE_COLUMNS}) = 1""",
)


def _nullable_vectors_cte(cte_name: str, series: str) -> str:
    """Build the CTE ``cte_name (key, vec)`` with one vector per series and nulls at missing steps."""
    return f"""{cte_name} AS (
        WITH known AS (SELECT key, rn, max(value)::DOUBLE AS value FROM {series} AS s (key, rn, value)
                       WHERE key IS NOT NULL AND isfinite(value::DOUBLE) GROUP BY ALL)
        SELECT key, list(value ORDER BY rn) AS vec
        FROM (SELECT key, unnest(range(1, 1001)) AS rn FROM (SELECT DISTINCT key FROM known))
        LEFT JOIN known USING (key, rn) GROUP BY key)"""


_MASKED_COLUMNS = """list_transform(vec, lambda v: coalesce(v, 0)) AS plain,
             list_transform(vec, lambda v: coalesce(v * v, 0)) AS squares,
             list_transform(vec, lambda v: (v IS NOT NULL)::DOUBLE) AS known"""

MATCHES_ON_SHARED_DAYS = build_query(
    _nullable_vectors_cte("stocks", "stock_series"),
    _nullable_vectors_cte("articles", "article_series"),
    f"x AS MATERIALIZED (SELECT key AS stock, {_MASKED_COLUMNS} FROM stocks)",
    f"""y AS MATERIALIZED (SELECT y1_article, y2_article, {_MASKED_COLUMNS} FROM (
        SELECT a.key AS y1_article, b.key AS y2_article,
               list_transform(list_zip(a.vec, b.vec), lambda p: (p[1] + p[2]) / 2) AS vec
        FROM articles a JOIN articles b ON a.key < b.key))""",
    f"""SELECT {_TRIPLE_COLUMNS}, list_dot_product(x.known, y.known)::INT AS n_steps,
               list_dot_product(x.plain, y.plain)
               / nullif(sqrt(list_dot_product(x.squares, y.known) * list_dot_product(x.known, y.squares)), 0) AS cos_sim
        FROM y, x WHERE n_steps >= 500 AND cos_sim > 0.994""",
)

CHANCE_BASELINES = build_query(
    STOCKS,
    ARTICLES,
    """rotated AS (SELECT {'name': key, 'shift': shift} AS key, vec[shift + 1:] || vec[:shift] AS vec
                   FROM stocks, range(0, 1000, 50) AS shifts (shift))""",
    triples("avg", targets="rotated"),
    """trials AS (
        SELECT stock.name AS name, stock.shift AS shift, count_if(cos_sim > 0.994)::BIGINT AS n, max(cos_sim) AS best
        FROM triples WHERE cos_sim IS NOT NULL GROUP BY ALL)""",
    """SELECT own.name AS stock, own.n AS n_matches, own.best AS best_score, avg(decoy.n) AS chance_matches,
              max(decoy.best) AS chance_score, (1 + count_if(decoy.best >= own.best - 1e-9)) / 20 AS p_value
       FROM trials own JOIN trials decoy ON own.name = decoy.name AND own.shift = 0 AND decoy.shift > 0
       GROUP BY own.name, own.n, own.best""",
)
