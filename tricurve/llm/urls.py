"""Allow or block URLs by longest matching rule, falling back to boosted trees on URL features."""

import string
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricurve.llm.boosting import BoostedTrees, fit_trees
from tricurve.llm.frames import pack_columns, unpack_columns
from tricurve.operators.lookup import Lookup
from tricurve.runtime import checkpoint, run_concurrently

RULE_SCHEMA = "verdict string, host string, path string"

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "path_digit_ratio": "regexp_count(path, '[0-9]') / greatest(length(path), 1)",
    "parameters": "regexp_count(query, '[^&;]+')",
    "query_length": "length(query)",
    "entropy": """aggregate(
        transform(
            array_distinct(regexp_extract_all(url, '(?s).', 0)),
            letter -> 1 - length(replace(url, letter)) / length(url)),
        0D,
        (bits, share) -> bits - coalesce(share * log2(share), 0))""",
}

# Each affix is target-encoded as the block rate among labelled URLs with the same value.
_AFFIXES = {
    "top_domain": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": r"lower(regexp_extract(path, r'\.([A-Za-z0-9]{1,8})\z'))",
    "section": "regexp_extract(path, '^/([^/]*)/')",
}
_RATE_COLUMNS = [f"{name}_rate" for name in _AFFIXES]

# Pseudo-count that smooths each rate towards the overall block rate.
_PRIOR_URL_COUNT = 20
_NUM_FOLDS = 5


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_url(url_col: str) -> dict[str, Column]:
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _HOST_PATH_QUERY_PATTERN, group) for group in (1, 2, 3)
    )
    return {"url": url, "host": _lower_ascii(host), "path": path, "query": query}


def _hash_affix(name: str) -> Column:
    return F.xxhash64(F.expr(_AFFIXES[name])).alias("affix")


def _with_features(
    urls: DataFrame, counts: list[Lookup], overall_rate: float, skipped_fold: Column
) -> DataFrame:
    """Add features to parsed URLs, which must have a ``scatter`` column. Block rates exclude ``skipped_fold``."""

    def sum_out_of_fold(counts_col: str) -> Column:
        other_folds = F.filter(counts_col, lambda _, fold: fold != skipped_fold)
        return F.coalesce(
            F.aggregate(other_folds, F.lit(0.0), lambda total, count: total + count),
            F.lit(0.0),
        )

    rate = (sum_out_of_fold("blocked") + _PRIOR_URL_COUNT * overall_rate) / (
        sum_out_of_fold("seen") + _PRIOR_URL_COUNT
    )
    for name, feature, lookup in zip(_AFFIXES, _RATE_COLUMNS, counts):
        urls = lookup.attach_to(
            urls.withColumn("affix", _hash_affix(name)), ["scatter"]
        )
        urls = urls.withColumn(feature, rate).drop("affix", "seen", "blocked")
    return urls.withColumns(
        {name: F.expr(sql).cast("double") for name, sql in LEXICAL_FEATURES.items()}
    )


@dataclass(frozen=True)
class UrlModel:
    """A boosted-tree classifier and the per-affix counts of labelled URLs used for target encoding."""

    trees: BoostedTrees
    counts: list[Lookup]
    overall_rate: float


def fit_url_model(
    labelled: DataFrame, max_rows: int = 50_000, trees: int = 10, depth: int = 3
) -> UrlModel:
    """Fit a model on ``(url, blocked)`` rows. Rows with a null label are ignored, and rows are not deduplicated.

    Affix statistics use all rows. The trees are fitted on a hash-based sample of at most ``max_rows`` rows, using
    out-of-fold statistics to prevent label leakage from rare domains.
    """
    urls = (
        pack_columns(
            labelled, **_parse_url("url"), label=F.col("blocked").cast("boolean")
        )
        .drop("row")
        .dropna()
    )
    urls = urls.withColumn("scatter", F.xxhash64("url"))
    urls = checkpoint(urls.withColumn("fold", F.pmod("scatter", F.lit(_NUM_FOLDS))))

    def count_by_fold(condition: Column) -> Column:
        return F.array(
            *(
                F.count_if(condition & (F.col("fold") == fold))
                for fold in range(_NUM_FOLDS)
            )
        )

    def count_by_affix(name: str) -> Lookup:
        aggs = count_by_fold(F.lit(True)).alias("seen"), count_by_fold(
            F.col("label")
        ).alias("blocked")
        return Lookup(
            urls.groupBy(_hash_affix(name)).agg(*aggs), "affix", str(16 * _NUM_FOLDS)
        )

    counts = run_concurrently(
        urls.sparkSession, *(partial(count_by_affix, name) for name in _AFFIXES)
    )
    overall_rate = urls.selectExpr("(count_if(label) + 1) / (count(*) + 2)").first()[0]

    sample = _with_features(
        urls.orderBy("scatter", "label").limit(max_rows),
        counts,
        overall_rate,
        F.col("fold"),
    )
    return UrlModel(
        fit_trees(sample, [*LEXICAL_FEATURES, *_RATE_COLUMNS], trees, depth),
        counts,
        overall_rate,
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> Lookup:
    """Build a lookup from each matched host to its candidate rules, ``choices``. The largest takes precedence."""
    rules = rules.select(
        "verdict", _lower_ascii(F.col("host")).alias("suffix"), "path"
    ).dropna()
    rules = rules.selectExpr(
        "suffix",
        "struct(length(suffix || path) AS length, length(suffix) AS host_length, verdict, path, suffix) AS choice",
    )
    suffix_rules = rules.groupBy("suffix").agg(F.collect_set("choice").alias("choices"))
    suffix_lookup = Lookup(suffix_rules, "suffix", "octet_length(to_json(choices))")
    max_labels = (
        suffix_lookup.table.selectExpr("max(regexp_count(suffix, '[.]')) + 1").first()[
            0
        ]
        or 1
    )

    suffix_sql = f"array_distinct(transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels)))"
    suffixes = hosts.distinct().selectExpr("host", f"explode({suffix_sql}) AS suffix")
    matched = suffix_lookup.attach_to(suffixes, ["host"]).filter("choices IS NOT NULL")
    host_rules = matched.groupBy("host").agg(
        F.flatten(F.collect_list("choices")).alias("choices")
    )
    return Lookup(host_rules, "host", "octet_length(to_json(choices))")


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to ``(page_id, url)`` rows.

    The host follows the first ``://`` and is ASCII-lowercased; the path follows it up to ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. ``rules`` has ``(verdict, host, path)`` rows; rows containing a null
    are ignored. A rule matches its host and all subdomains by path prefix. The longest rule takes precedence, with
    ties going to the longer host, then to ``block``. If no rule matches, ``rule`` and ``verdict`` are null.

    Rules are matched against distinct hosts, so a skewed host with a third of the pages costs no more than any other.
    """
    urls = pack_columns(
        pages, **_parse_url("url"), scatter=F.xxhash64("page_id", "url")
    )
    urls = _rules_by_host(urls.select("host"), rules).attach_to(urls, ["scatter"])
    urls = urls.withColumn(
        "best",
        F.expr("array_max(filter(choices, choice -> startswith(path, choice.path)))"),
    )
    urls = urls.withColumns(
        {"rule": F.concat("best.suffix", "best.path"), "verdict": F.col("best.verdict")}
    )
    return unpack_columns(urls, "host", "path", "rule", "verdict")


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add the model's ``block_score`` in [0, 1] to ``(page_id, url)`` rows. Null URLs are scored as empty strings."""
    urls = pack_columns(
        pages, **_parse_url("url"), scatter=F.xxhash64("page_id", "url")
    )
    features = _with_features(
        urls, model.counts, model.overall_rate, skipped_fold=F.lit(-1)
    )
    return unpack_columns(
        features.withColumn("block_score", model.trees.probability()), "block_score"
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules`` and ``score_urls``, blocking unmatched URLs that score above ``threshold``.

    If ``model`` is omitted, one is trained on the URLs that match a rule, generalising the rules to similar URLs. If
    there are no such URLs, everything is allowed. Every row gets a verdict, even for duplicate, null or very long URLs.
    """
    rule_results = apply_rules(pages, rules)
    if model is None:
        labelled = rule_results.filter("rule IS NOT NULL").selectExpr(
            "url", "verdict = 'block' AS blocked"
        )
        model = fit_url_model(labelled)
    predicted_verdict = F.when(F.col("block_score") > threshold, "block").otherwise(
        "allow"
    )
    return score_urls(rule_results, model).withColumn(
        "verdict", F.coalesce("verdict", predicted_verdict)
    )
