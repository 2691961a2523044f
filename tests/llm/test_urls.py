import math
import random
from collections import Counter

import pytest

from tests.llm.samples import (
    assert_columns_preserved,
    assert_native_plan,
    with_conflicting_columns,
)
from tricurve.llm.boosting import fit_trees
from tricurve.llm.frames import literal_table
from tricurve.llm.jobs import URL_RULES
from tricurve.llm.urls import (
    LEXICAL_FEATURES,
    RULE_SCHEMA,
    apply_rules,
    filter_urls,
    fit_url_model,
    score_urls,
)

PAGES_SCHEMA = "page_id bigint, url string"

# Synthetic test cases: url -> (host, path, rule, verdict)
EXPECTED_RULE_MATCHES = {
    "http://Example.ORG/es/1?x=/": ("example.org", "/es/1", "example.org/es/", "block"),
    "https://a.b.example.org/en/12#/": (
        "a.b.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "https://example.org?/es/": ("example.org", "", None, None),
    "https://example.org:80/es/": ("example.org:80", "/es/", None, None),
    "x://com/de/a://org/": ("com", "/de/a://org/", "com/de/", "block"),
    "://É.com/fr/\nb": ("É.com", "/fr/\nb", "com/fr/", "allow"),
    "http://"
    + "a." * 20_000
    + "com/fr/": ("a." * 20_000 + "com", "/fr/", "com/fr/", "allow"),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_synthetic_urls(seed, count):
    """Yield labelled URLs: normal articles, and spam with a suspicious TLD, a random host or many query parameters."""
    rng = random.Random(seed)

    def make_word():
        return "".join(
            rng.choices(["an", "be", "ca", "do", "el", "fi"], k=rng.randint(2, 4))
        )

    for page_id in range(count):
        kind = rng.choice(["plain", "plain", "plain", "suffix", "host", "parameters"])
        domain = (
            "".join(rng.choices("abcdefxyz0123456789", k=14))
            if kind == "host"
            else make_word()
        )
        tld = "invalid" if kind == "suffix" else rng.choice(["example", "test"])
        query = "&".join(
            f"{make_word()}={page_id}"
            for _ in range(5 if kind == "parameters" else rng.randint(0, 2))
        )
        yield page_id, f"https://{domain}.{tld}/{make_word()}/{make_word()}.html?{query}", kind != "plain"


def test_longest_matching_rule_takes_precedence(spark, any_limits):
    urls = [*EXPECTED_RULE_MATCHES, *["https://example.org/en/2"] * 9]
    rules = literal_table(
        spark,
        [*URL_RULES, *URL_RULES, (None, "com", "/"), ("block", None, "/")],
        RULE_SCHEMA,
    )
    result = apply_rules(
        spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA), rules
    )
    assert [tuple(row[2:]) for row in result.orderBy("page_id").collect()] == [
        EXPECTED_RULE_MATCHES[url] for url in urls
    ]


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        ("block", "test", "/ab/"),
        ("allow", "xy.test", "/"),
        ("allow", "example", "/"),
        ("block", "example", "/"),
    ]
    pages = spark.createDataFrame(
        [(1, "a://xy.test/ab/"), (2, "a://example/")], PAGES_SCHEMA
    )
    result = apply_rules(pages, literal_table(spark, rules, RULE_SCHEMA))
    assert [row.verdict for row in result.orderBy("page_id").collect()] == [
        "allow",
        "block",
    ]


def test_entropy_feature_matches_character_level_shannon_entropy(spark):
    urls = ["", "aaaa", "http://é🙂.test/a?b=1"]
    rows = (
        spark.createDataFrame(zip(urls), "url string")
        .selectExpr(LEXICAL_FEATURES["entropy"])
        .collect()
    )
    expected = [
        -sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values())
        for url in urls
    ]
    assert [entropy for (entropy,) in rows] == pytest.approx(expected)


def test_first_tree_uses_best_split_and_newton_leaf_values(spark):
    train_df = spark.range(64).selectExpr(
        "double(id % 2) AS noise", "double(id DIV 8) AS x", "id >= 32 AS label"
    )
    (tree,) = fit_trees(train_df, ["noise", "x"], trees=1, rate=1.0).trees
    assert tree.splits == {1: ("x", 3.0)}
    assert (tree.values[2], tree.values[3]) == pytest.approx((-16 / 9, 16 / 9))


def test_url_model_generalizes_to_unseen_urls(spark):
    schema = f"{PAGES_SCHEMA}, blocked boolean"
    train_df = spark.createDataFrame(
        [*make_synthetic_urls(1, 1500), (None, None, True), (0, "a://b", None)], schema
    )
    scored_df = score_urls(
        spark.createDataFrame(make_synthetic_urls(2, 1000), schema),
        fit_url_model(train_df, 1000, trees=4),
    )
    assert_native_plan(scored_df)
    assert scored_df.filter("(block_score > 0.5) = blocked").count() > 980


def test_edge_case_urls_get_verdict_and_score(spark):
    pages = spark.createDataFrame(
        [(None, url) for url in [*EXPECTED_RULE_MATCHES, *EXPECTED_RULE_MATCHES]],
        PAGES_SCHEMA,
    )
    pages = with_conflicting_columns(
        pages, "query", "scatter", "entropy", "choices", "HOST", "verdict"
    )
    result = filter_urls(
        pages, literal_table(spark, [("block", "com", "/de/")], RULE_SCHEMA)
    )
    assert [
        row.verdict in ("allow", "block") and 0 < row.block_score < 1
        for row in result.collect()
    ] == [True] * 26
    assert_columns_preserved(result, "query", "scatter", "entropy", "choices")


def test_empty_rules_allow_all_and_empty_input_returns_no_rows(spark):
    pages = spark.createDataFrame([(1, "a://b/c")], PAGES_SCHEMA)
    assert (
        filter_urls(pages, literal_table(spark, [], RULE_SCHEMA)).first().verdict
        == "allow"
    )
    assert (
        filter_urls(
            pages.limit(0), literal_table(spark, URL_RULES, RULE_SCHEMA)
        ).count()
        == 0
    )
