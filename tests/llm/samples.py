"""Synthetic test texts and the edge-case rows that every operator must handle."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, words=120):
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng, lines = random.Random(seed), [""]
    syllables = "an be ca do el fi gé ho in ju ka lo me no or pa ra se ti".split()
    while words > 0:
        sentence_length = min(words, rng.randint(4, 14))
        sentence = " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        )
        lines[-1] = f"{lines[-1]} {sentence.capitalize()}.".strip()
        words -= sentence_length
        if words and rng.random() < 0.4:
            lines.append("")
    return "\n".join(lines)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "ÉCOLE école\u00a0no\u2003break 日本語のテキスト 🙂🙂",
    "a\x00b \x1c \x85 c\r\nc\r\nc",
    "x" * 50_000,
    "again " * 20_000,
    prose(1, 30_000),
]


def make_edge_case_documents(spark):
    """Build a documents DataFrame with every edge-case text, a duplicate row, null ids and a null source."""
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (50, prose(2), "web"),
        (50, prose(2), "web"),
        (None, prose(3), None),
        (None, None, None),
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's internal ones, plus ``row`` and a map whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in ("row", *names)), "map(1, 2) AS `a.b c`"
    )


def assert_columns_preserved(df, *names):
    rows = df.select("row", *names, "`a.b c`").collect()
    assert rows and all(
        tuple(row) == (*["mine"] * (len(names) + 1), {1: 2}) for row in rows
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(df)
    )
