"""DuckDB reference queries for the jobs in ``files``."""

from tricurve.plans.inputs_sql import (
    PRICE_FILE_SERIES,
    PRICE_RECORDS,
    VIEW_FILE_SERIES,
    VIEW_RECORDS,
    build_query,
)

TYPED_PRICE_RECORDS = build_query(
    PRICE_RECORDS,
    "SELECT file_name, stock, trade_date, price, volume FROM price_records",
)

TYPED_VIEW_RECORDS = build_query(
    VIEW_RECORDS, "SELECT file_name, article, view_day, views FROM view_records"
)

_UNCLOSED_QUOTE = (
    """regexp_full_match(raw_line, '(("([^"]|"")*"|[^",][^,]*)?,)*"([^"]|"")*')"""
)

QUARANTINED_LINES = build_query(
    PRICE_RECORDS,
    VIEW_RECORDS,
    f"""SELECT 'price' AS source, line_id, raw_line,
               CASE WHEN len(f) <> 4 OR {_UNCLOSED_QUOTE} THEN 'field_count'
                    WHEN stock IS NULL THEN 'name'
                    WHEN trade_date IS NULL THEN 'date'
                    WHEN isfinite(price) IS NOT TRUE THEN 'value'
                    WHEN f[4] IS NOT NULL AND isfinite(volume) IS NOT TRUE THEN 'volume' END AS reason
        FROM price_records WHERE reason IS NOT NULL
        UNION ALL
        SELECT 'view', line_id, raw_line,
               CASE WHEN len(f) <> 3 OR {_UNCLOSED_QUOTE} THEN 'field_count'
                    WHEN article IS NULL THEN 'name'
                    WHEN view_day IS NULL THEN 'date'
                    WHEN views IS NULL THEN 'value' END AS reason
        FROM view_records WHERE reason IS NOT NULL""",
)

PREPARED_STOCK_SERIES = build_query(
    PRICE_RECORDS, f"SELECT key AS stock, rn, value AS price FROM {PRICE_FILE_SERIES}"
)

PREPARED_ARTICLE_SERIES = build_query(
    VIEW_RECORDS,
    f"SELECT key AS article, rn, value::BIGINT AS views FROM {VIEW_FILE_SERIES}",
)

EXPORTED_SERIES = """
    SELECT * FROM (SELECT 'stock' AS kind, stock AS series, rn, price AS value FROM stock_series
                   UNION ALL SELECT 'article', article, rn, views FROM article_series)
    WHERE series <> '' AND rn IS NOT NULL"""
