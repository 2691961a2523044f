"""DuckDB reference queries for the jobs in ``scores``."""

from tricurve.plans.inputs_sql import (
    ALL_TRIPLES,
    ARTICLES,
    COMBINER_VALUES,
    MEAN_TRIPLES,
    SINGLE_SCORES,
    STOCKS,
    TUNED_THRESHOLD,
    build_query,
    triples,
)

SCORE_HISTOGRAM = build_query(
    *ALL_TRIPLES,
    """SELECT combiner, if(cos_sim IS NULL, -999, greatest(-100, least(99, floor(100 * cos_sim))))::INT AS bin,
              count(*) AS n_triples
       FROM triples GROUP BY ALL""",
)

MATCHES_PER_THRESHOLD = build_query(
    *ALL_TRIPLES,
    f"report AS (FROM {COMBINER_VALUES}, unnest([993555, 994000, 994600, 997000, 997400]) AS t (threshold_ppm))",
    """SELECT r.combiner, threshold_ppm, count(stock) AS n_matches, count(DISTINCT stock) AS n_stocks,
              count(DISTINCT (y1_article, y2_article)) FILTER (stock IS NOT NULL) AS n_pairs
       FROM report r LEFT JOIN (FROM triples WHERE cos_sim > 0.99) t
           ON r.combiner = t.combiner AND cos_sim > threshold_ppm / 1e6
       GROUP BY ALL""",
)

THRESHOLDS_PER_BUDGET = build_query(
    *ALL_TRIPLES,
    "highest AS (SELECT combiner, max(cos_sim, 10001) AS scores FROM triples GROUP BY combiner)",
    f"""SELECT combiner, budget, scores[budget + 1] AS threshold
        FROM (FROM {COMBINER_VALUES}, unnest([10, 100, 1000, 10000]) AS b (budget)) LEFT JOIN highest USING (combiner)""",
)

_GAIN_CTE = """gaining AS (
    SELECT t.* EXCLUDE (combiner), greatest(coalesce(a.cos_sim, 0), coalesce(b.cos_sim, 0)) AS best_single
    FROM triples t
    JOIN singles a ON a.stock = t.stock AND a.article = y1_article
    JOIN singles b ON b.stock = t.stock AND b.article = y2_article
    WHERE t.cos_sim > 0.994 AND t.cos_sim - best_single > 0.005)"""

MATCHES_WITH_GAIN = build_query(
    *MEAN_TRIPLES, SINGLE_SCORES, _GAIN_CTE, "SELECT * FROM gaining"
)

COMBINER_AGREEMENT = build_query(
    *ALL_TRIPLES,
    f"""SELECT stock, y1_article, y2_article,
               max(cos_sim) FILTER (combiner = 'avg') AS cos_avg,
               max(cos_sim) FILTER (combiner = 'min') AS cos_min,
               max(cos_sim) FILTER (combiner = 'max') AS cos_max,
               count(*) FILTER (cos_sim > {TUNED_THRESHOLD})::INT AS n_accepting
        FROM triples GROUP BY ALL HAVING n_accepting > 0""",
)

HOLDOUT_MATCHES = build_query(
    STOCKS,
    ARTICLES,
    *(
        triples(
            "avg",
            name=cte_name,
            targets=f"(SELECT key, vec[{step_range}] AS vec FROM stocks)",
            candidates=f"(SELECT key, vec[{step_range}] AS vec FROM articles)",
        )
        for cte_name, step_range in (("early", "1:800"), ("late", "801:1000"))
    ),
    """SELECT stock, y1_article, y2_article, early.cos_sim AS train_score, late.cos_sim AS test_score,
              coalesce(test_score > 0.994, false) AS holds
       FROM early JOIN late USING (stock, y1_article, y2_article) WHERE train_score > 0.994""",
)

MATCHES_PER_ARTICLE = build_query(
    *MEAN_TRIPLES,
    """SELECT key AS article, count(stock) AS n_matches, count(DISTINCT stock) AS n_stocks,
              count(DISTINCT if(key = y1_article, y2_article, y1_article)) AS n_partners, max(cos_sim) AS best_score
       FROM articles LEFT JOIN (FROM triples WHERE cos_sim > 0.994) ON key IN (y1_article, y2_article) GROUP BY key""",
)

MATCH_COMPONENTS = build_query(
    *MEAN_TRIPLES,
    SINGLE_SCORES,
    _GAIN_CTE,
    "links AS MATERIALIZED (SELECT DISTINCT stock, unnest([y1_article, y2_article]) AS article FROM gaining)",
    """reach (stock, reached) AS (
        SELECT stock, stock FROM links
        UNION SELECT r.stock, b.stock FROM reach r JOIN links a ON a.stock = reached JOIN links b USING (article))""",
    "labelled AS (SELECT stock, min(reached) AS component FROM reach GROUP BY stock)",
    """SELECT *, count(*) OVER (PARTITION BY component) AS component_size
       FROM (SELECT 'stock' AS kind, stock AS series, component FROM labelled
             UNION SELECT 'article', article, component FROM links JOIN labelled USING (stock))""",
)
