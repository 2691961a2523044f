import random
from collections import Counter

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    make_edge_case_documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
    split_words,
)
from tricurve.llm.repetition import QualityRules, apply_quality_rules


def repeated_ngram_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def reference_metrics(text):
    words = split_words(text)
    seen = set()
    duplicate_lines = []
    for line in filter(split_words, (text or "").split("\n")):
        duplicate_lines += [line] if line in seen else []
        seen.add(line)
    n_repeat_words = len(repeated_ngram_positions(words, 8))
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": len(seen) + len(duplicate_lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": len("".join(split_words(" ".join(duplicate_lines)))),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    } | {
        f"dup_{n}gram_chars": sum(
            len(words[i]) for i in repeated_ngram_positions(words, n)
        )
        for n in (3, 5, 7, 10)
    }


def assert_metrics_match_reference(rows):
    for row in rows:
        expected = reference_metrics(row.text)
        assert {name: row[name] for name in expected} == expected
        assert not (row.base_failed and row.kept)


def judged(spark, texts, rules=QualityRules()):
    return apply_quality_rules(
        spark.createDataFrame([(text,) for text in texts], "text string"), rules
    ).collect()


def test_metrics_match_brute_force_on_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "bé ", "bé ", "#$\n", "\n", "a\r\n", "\t"]
    assert_metrics_match_reference(
        judged(
            spark,
            [
                "".join(rng.choices(fragments, k=rng.randint(0, 150)))
                for _ in range(400)
            ],
        )
    )


def test_repetition_is_not_counted_across_documents(spark):
    rows = judged(spark, [prose(4)] * 40)
    assert [(row.n_repeat_words, row.n_dup_lines, row.kept) for row in rows] == [
        (0, 0, True)
    ] * 40


def test_additional_rules_reject_texts_that_pass_base_rules(spark):
    words = split_words(prose(5, 60))
    repeated_phrase_text = " ".join(f"{word} buy cheap watches" for word in words)
    duplicate_line_text = "\n".join(f"{word}\nnavigation" for word in words)
    symbol_heavy_text = " ".join(f"{word}###" for word in words)
    rows = judged(
        spark,
        [prose(5, 60), repeated_phrase_text, duplicate_line_text, symbol_heavy_text],
    )
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, True),
        *[(False, False)] * 3,
    ]


def test_values_at_threshold_pass(spark):
    def make_text(n_unique, n_repeated):
        passage = [f"r{i}" for i in range(n_repeated)]
        return " ".join([*passage, *(f"fresh{i}" for i in range(n_unique)), *passage])

    rows = judged(
        spark,
        [make_text(20, 0), make_text(19, 0), make_text(70, 15), make_text(69, 15)],
    )
    assert [row.base_failed for row in rows] == [False, True, False, True]


def test_edge_case_metrics_match_reference_without_shuffle(spark):
    result = apply_quality_rules(
        with_conflicting_columns(
            make_edge_case_documents(spark), "measures", "KEPT", "n_words"
        )
    )
    rows = result.collect()
    assert len(rows) == 14 and "Exchange" not in get_executed_plan(result)
    assert_metrics_match_reference(rows)
    assert_columns_preserved(result, "measures")


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_quality_rules(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect() == []
    )
