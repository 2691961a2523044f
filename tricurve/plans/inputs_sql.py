"""Shared DuckDB SQL fragments for the reference queries. They use brute force and suit small datasets only."""

DAY_ZERO = "DATE '2018-04-06'"
MARKET = "'Nordamerika_USA-S-P'"

COMBINER_EXPRESSIONS = {
    "avg": "(p[1] + p[2]) / 2",
    "min": "least(p[1], p[2])",
    "max": "greatest(p[1], p[2])",
    "geometric": "sqrt(abs(p[1] * p[2]))",
}
TUNED_THRESHOLD = "CASE combiner WHEN 'avg' THEN 0.9946 WHEN 'min' THEN 0.9974 WHEN 'max' THEN 0.993555 END"
COMBINER_VALUES = "(VALUES ('avg'), ('min'), ('max')) AS each_combiner (combiner)"


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def norm(vec: str) -> str:
    """Return SQL for the Euclidean norm of a list."""
    return f"sqrt(list_dot_product({vec}, {vec}))"


def cosine(a: str, b: str) -> str:
    """Return SQL for the cosine similarity of two lists, which is null if either is a zero vector."""
    return f"list_dot_product({a}, {b}) / nullif({norm(a)} * {norm(b)}, 0)"


def combined(combiner: str, a: str, b: str) -> str:
    """Return SQL that combines two lists element-wise."""
    return f"list_transform(list_zip({a}, {b}), lambda p: {COMBINER_EXPRESSIONS[combiner]})"


def round_half_up(value: str) -> str:
    """Return SQL that rounds a double's shortest decimal representation half-up to five places."""
    return f"round(({value})::VARCHAR::DECIMAL(38, 20), 5)::DOUBLE"


def complete_vectors_cte(name: str, series: str) -> str:
    """Build the CTE ``name (key, vec)`` of complete vectors from the ``(key, step, value)`` rows in ``series``."""
    return f"""{name} AS (
        SELECT key, list(value ORDER BY rn) AS vec
        FROM (SELECT key, rn, max(value)::DOUBLE AS value FROM {series} AS s (key, rn, value)
              WHERE key IS NOT NULL AND rn BETWEEN 1 AND 1000 AND isfinite(value::DOUBLE) GROUP BY ALL)
        GROUP BY key HAVING count(*) = 1000)"""


def triples(
    *combiners: str,
    name: str = "triples",
    targets: str = "stocks",
    candidates: str = "articles",
) -> str:
    """Build the CTE ``name (combiner, stock, y1_article, y2_article, cos_sim)`` that scores all triples."""
    pairs_sql = " UNION ALL ".join(
        f"""SELECT '{combiner}' AS combiner, a.key AS y1_article, b.key AS y2_article,
                   {combined(combiner, "a.vec", "b.vec")} AS curve, {norm("curve")} AS size
            FROM {candidates} a JOIN {candidates} b ON a.key < b.key"""
        for combiner in combiners
    )
    return f"""{name} AS (
        SELECT combiner, key AS stock, y1_article, y2_article,
               list_dot_product(vec, curve) / nullif(t.size * p.size, 0) AS cos_sim
        FROM ({pairs_sql}) p, (SELECT *, {norm("vec")} AS size FROM {targets}) t)"""


def mean_score_ctes(
    name: str, targets: str = "stocks", candidates: str = "articles"
) -> tuple[str, ...]:
    """Build CTEs that compute ``name (stock, y1_article, y2_article, cos_sim)`` from dot products.

    Use this when there are too many pairs to compute a mean vector for each.
    """
    return (
        f"""{name}_along AS MATERIALIZED (
            SELECT s.key AS stock, a.key AS article, list_dot_product(s.vec, a.vec) / nullif({norm("s.vec")}, 0) AS dot
            FROM {targets} s, {candidates} a)""",
        f"{name}_squared AS MATERIALIZED (SELECT *, list_dot_product(vec, vec) AS square FROM {candidates})",
        f"""{name}_pairs AS MATERIALIZED (
            SELECT a.key AS y1_article, b.key AS y2_article,
                   sqrt(a.square + b.square + 2 * list_dot_product(a.vec, b.vec)) AS size
            FROM {name}_squared a JOIN {name}_squared b ON a.key < b.key)""",
        f"""{name} AS NOT MATERIALIZED (
            SELECT a.stock, y1_article, y2_article, (a.dot + b.dot) / nullif(size, 0) AS cos_sim
            FROM {name}_pairs JOIN {name}_along a ON a.article = y1_article
            JOIN {name}_along b ON b.article = y2_article AND b.stock = a.stock)""",
    )


def with_known_neighbours(observations: str, day_zero: str = DAY_ZERO) -> str:
    """Return SQL for the ``value`` and nearest observations ``(s0, v0)``, ``(s1, v1)`` per key and step 1..1000."""
    return f"""(
        WITH seen (key, day, value) AS (FROM {observations}),
        known AS (SELECT key, (day - {day_zero})::INT AS rn, max(value) AS value FROM seen
                  WHERE isfinite(value) AND rn BETWEEN -5 AND 1006 GROUP BY ALL),
        grid AS (SELECT key, unnest(range(1, 1001))::INT AS rn FROM (SELECT DISTINCT key FROM seen WHERE key NOTNULL))
        SELECT g.key, g.rn, if(a.rn = g.rn, a.value, NULL) AS value,
               a.rn AS s0, a.value AS v0, b.rn AS s1, b.value AS v1
        FROM grid g
        ASOF LEFT JOIN known a ON g.key = a.key AND g.rn >= a.rn
        ASOF LEFT JOIN known b ON g.key = b.key AND g.rn <= b.rn)"""


INTERPOLATED_VALUE = round_half_up("v0 + (v1 - v0) / nullif(s1 - s0, 0) * (rn - s0)")


def interpolated(observations: str, day_zero: str = DAY_ZERO) -> str:
    """Return SQL that converts observations to linearly interpolated daily series."""
    return f"(SELECT key, rn, coalesce(value, {INTERPOLATED_VALUE}, v0, v1) AS value FROM {with_known_neighbours(observations, day_zero)})"


def zero_filled(observations: str, day_zero: str = DAY_ZERO) -> str:
    """Return SQL that sums observations into daily count series, zero-filling missing days."""
    return f"""(
        WITH seen (key, day, value) AS (FROM {observations}),
        known AS (SELECT key, (day - {day_zero})::INT AS rn, sum(value) AS value FROM seen GROUP BY ALL),
        grid AS (SELECT key, unnest(range(1, 1001))::INT AS rn FROM (SELECT DISTINCT key FROM seen WHERE key NOTNULL))
        SELECT key, rn, coalesce(value, 0) AS value FROM grid LEFT JOIN known USING (key, rn))"""


STOCKS = complete_vectors_cte("stocks", "stock_series")
ARTICLES = complete_vectors_cte("articles", "article_series")
MEAN_TRIPLES = (STOCKS, ARTICLES, triples("avg"))
ALL_TRIPLES = (STOCKS, ARTICLES, triples("avg", "min", "max"))
SINGLE_SCORES = f"""singles AS (
    SELECT s.key AS stock, a.key AS article, {cosine("s.vec", "a.vec")} AS cos_sim FROM stocks s, articles a)"""

PRICES = "(SELECT stock, trade_date, price FROM stock_prices)"

DAILY_PRICES = """daily_prices AS (
    SELECT stock, trade_date, max(price) AS price FROM stock_prices
    WHERE stock IS NOT NULL AND trade_date IS NOT NULL AND isfinite(price) GROUP BY ALL)"""

LATEST_CORRECTIONS = """last_notices AS (
    SELECT stock, trade_date, if(withdrawn, NULL, price) AS price, correction_id FROM price_corrections
    WHERE stock IS NOT NULL AND trade_date IS NOT NULL AND (withdrawn OR isfinite(price))
    QUALIFY row_number() OVER (PARTITION BY stock, trade_date ORDER BY received_at DESC, correction_id DESC) = 1)"""

CORRECTED_DAYS = (
    DAILY_PRICES,
    LATEST_CORRECTIONS,
    """corrected AS (FROM last_notices
                     UNION ALL SELECT *, NULL FROM daily_prices ANTI JOIN last_notices USING (stock, trade_date))""",
)

VALID_VIEWS = """counted_views AS (
    SELECT DISTINCT *, view_hour::DATE AS view_day FROM article_views
    WHERE article IS NOT NULL AND view_hour IS NOT NULL AND views IS NOT NULL)"""

_FIELDS = """list_transform(
    regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), ''))"""


def _parse_number(field: str) -> str:
    number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN"
    return f"if(regexp_full_match({field}, '{number_pattern}'), try_cast({field} AS DOUBLE), NULL)"


PRICE_RECORDS = rf"""price_records AS (
    SELECT *, f[1] AS stock,
           if(regexp_full_match(f[2], '\d\d/\d\d/\d{{4}}') AND f[2][7:] > '0000',
              try_strptime(f[2], '%m/%d/%Y'), NULL)::DATE AS trade_date,
           {_parse_number("f[3]")} AS price, {_parse_number("f[4]")} AS volume
    FROM (SELECT *, {_FIELDS} AS f FROM price_lines WHERE raw_line <> ''))"""

VIEW_RECORDS = rf"""view_records AS (
    SELECT *, f[1] AS article,
           if(regexp_full_match(f[2], '\d{{10}}') AND f[2][:4] > '0000' AND f[2][9:] < '24',
              try_cast(f[2][:4] || '-' || f[2][5:6] || '-' || f[2][7:8] AS DATE), NULL) AS view_day,
           if(regexp_full_match(f[3], '[+-]?\d+'), try_cast(f[3] AS INT), NULL) AS views
    FROM (SELECT *, {_FIELDS} AS f FROM view_lines WHERE raw_line NOT IN ('', 'article,timestamp,views')))"""

PRICE_FILE_SERIES = interpolated(
    f"(SELECT stock, trade_date, price FROM price_records WHERE contains(stock, {MARKET}))"
)
VIEW_FILE_SERIES = zero_filled(
    "(SELECT DISTINCT article, view_day, views FROM view_records)"
)

_COMBINER_CASES = " ".join(
    f"WHEN '{name}' THEN {combined(name, 'a.vec', 'b.vec')}"
    for name in ("avg", "min", "max")
)
WATCH_CURVE = f"CASE combiner {_COMBINER_CASES} END"
WATCHES = (
    STOCKS,
    ARTICLES,
    f"""watches AS (
        SELECT w.*, s.vec AS prices, a.vec AS views1, b.vec AS views2, {WATCH_CURVE} AS combined
        FROM watched_triples w
        JOIN stocks s ON s.key = stock JOIN articles a ON a.key = y1_article JOIN articles b ON b.key = y2_article)""",
    "usable_watches AS MATERIALIZED (FROM watches WHERE y1_article <> y2_article AND combined IS NOT NULL)",
)
