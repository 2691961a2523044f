import random
from itertools import product

import numpy as np
import pytest

from tests.llm.samples import (
    assert_columns_preserved,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tricurve.llm.dom import parse_html
from tricurve.llm.main_text import extract_main_text, fit_page_model
from tricurve.llm.tree_field import Forest, sum_product

LABELLED_PAGES_SCHEMA = "html string, text string"


def make_synthetic_page(seed):
    """Return a page's HTML and its article text. Odd seeds use semantic markup; even seeds use plain divs."""
    rng = random.Random(seed)

    def make_text(num_words):
        return " ".join(prose(rng.random(), num_words).split())

    def wrap_section(tag, inner_html):
        return (
            f"<{tag}>{inner_html}</{tag.split()[0]}>"
            if seed % 2
            else f"<div>{inner_html}</div>"
        )

    title, lead = make_text(5), make_text(60)
    paragraphs = [
        lead,
        *(make_text(rng.choice([2, 30, 90])) for _ in range(rng.randint(0, 5))),
    ]
    comments = "".join(
        f"<div><h4>{make_text(1)}</h4><p>{make_text(40)}</p></div>"
        for _ in range(rng.randint(0, 6))
    )
    sections = [
        wrap_section(
            "nav", "".join(f'<li><a href="/">{make_text(1)}</a>' for _ in range(5))
        ),
        wrap_section("article", f"<h1>{title}</h1><p>{'<p>'.join(paragraphs)}"),
        wrap_section('div class="comments"', comments),
        wrap_section("footer", make_text(12)),
    ]
    return "".join(sections), "\n\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def model(spark):
    pages = [
        *map(make_synthetic_page, range(150)),
        make_synthetic_page(0),
        (None, "a"),
        ("<p>a", None),
        ("", ""),
    ]
    return fit_page_model(
        spark.createDataFrame(pages, LABELLED_PAGES_SCHEMA), max_pages=120
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a\n <b>b</b>c<br>d&nbsp;&amp;lt; &#233;</p>e<hr>f",
            ["a bc d &lt; é", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p>"</SCRIPT ><style>p{}</style><!-- <p>c --><!DOCTYPE x>a',
            ["a"],
        ),
        ('<p title="a>b" class=c>1 < 2 <3</p>', ["1 < 2 <3"]),
        (
            "<p>a<span hidden>x</span>b<button>x</button><svg/>c<div style='display: none'><p>x</div>d",
            ["abc", "d"],
        ),
        ("<b><p>a</b>b</p></div></i>c<p", ["ab", "c"]),
        ("a<script>never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_parse_html_returns_browser_visible_text(page, blocks):
    assert [node.text for node in parse_html(page) if node.text] == blocks


def test_parse_html_infers_missing_end_tags():
    nodes = parse_html("<ul><li><p>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>")
    edges = [f"{nodes[node.parent].tag}>{node.tag}" for node in nodes[1:] if node.tag]
    assert (
        edges
        == "body>ul ul>li li>p ul>li body>table table>tr tr>td tr>td table>tr tr>td".split()
    )


def test_sum_product_matches_brute_force():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, 3, 5, -1, -1, 8])
    unary_scores = rng.normal(0, 2, 10)
    potentials = rng.normal(0, 2, (10, 2, 2))
    labellings = np.array(list(product([0, 1], repeat=10)))
    children = np.flatnonzero(parents >= 0)
    pairwise_scores = potentials[
        children, labellings[:, parents[children]], labellings[:, children]
    ].sum(axis=1)
    weights = np.exp(labellings @ unary_scores + pairwise_scores)

    marginals, _, log_partition = sum_product(Forest(parents), unary_scores, potentials)
    assert marginals == pytest.approx(weights @ labellings / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_extracts_articles_from_unseen_pages_without_shuffle(spark, model):
    pages_df = spark.createDataFrame(
        map(make_synthetic_page, range(1000, 1200)), "html string, article string"
    )
    extracted_df = extract_main_text(pages_df, model)
    assert extracted_df.filter("text = article").count() >= 196
    assert "Exchange" not in get_executed_plan(extracted_df)


def test_extraction_handles_edge_case_pages(spark, model):
    long_text = " ".join(prose(1, 50_000).split())
    expected = {
        None: "",
        "": "",
        "<div>" * 5000: "",
        '<a b="' * 20_000: "",
        "<!--" * 20_000: "",
        f"<article><h1>Long.</h1><p>{long_text}": f"Long.\n\n{long_text}",
    }
    pages_df = spark.createDataFrame(
        [(None, page) for page in [*expected, *expected]], "page_id bigint, html string"
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df, "features", "Text"), model
    )
    assert [row.text for row in extracted_df.collect()] == [*expected.values()] * 2
    assert_columns_preserved(extracted_df, "features")


def test_untrained_model_relies_on_markup_and_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], LABELLED_PAGES_SCHEMA)
    untrained_model = fit_page_model(empty_df)
    page, article = make_synthetic_page(1)
    assert (
        extract_main_text(
            spark.createDataFrame([(page, None)], LABELLED_PAGES_SCHEMA),
            untrained_model,
        )
        .first()
        .text
        == article
    )
    assert extract_main_text(empty_df, untrained_model).collect() == []
