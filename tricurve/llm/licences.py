"""Licence detection for the files in a directory tree.

Lines, paragraphs and short windows of paragraphs are matched to templates by cosine similarity over sparse TF-IDF
vectors of unigrams and bigrams. A passage is pruned only if an upper bound on its similarity is below the threshold.
A file without its own notice inherits from the licence file in the nearest ancestor directory that has one.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tricurve.llm.frames import literal_table
from tricurve.llm.licence_templates import ALL_RIGHTS_RESERVED, standard_templates
from tricurve.operators.lookup import Lookup
from tricurve.runtime import checkpoint, get_shuffle_partitions

UNRECOGNISED = "NOASSERTION"

# Paragraphs containing one of these (case-insensitive) also form passages that skip the other paragraphs in between.
LICENCE_KEYWORDS = (
    "licen",
    "copyright",
    "permission",
    "redistribut",
    "rights reserved",
    "public domain",
    "released under",
)

_LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?\z"
)
# A line with no letters or digits, such as a bare comment marker in a header, separates paragraphs.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}]*\n"
_VERSION_PADDING_PATTERN = r"v(?=\d)|\.(?<=\d\.)0\b"
# The terms of some licences span this many paragraphs.
_MAX_PASSAGE_PARAGRAPHS = 4
# Prevents rounding error in a bound from pruning a passage whose similarity meets the threshold.
_TOLERANCE = 1e-6
_PROFILES_SCHEMA = (
    "array<struct<mass double, terms array<struct<term string, share double>>>>"
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _typed_literal(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _tokenize(text: Column) -> Column:
    """Split text into lowercase words, normalising "licence" to "license" and "v3.0" to "3"."""
    cleaned = F.regexp_replace(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
        _VERSION_PADDING_PATTERN,
        " ",
    )
    return F.regexp_extract_all(cleaned, F.lit(r"\d++(?:\.\d++)?|[\p{L}\p{N}]++"), 0)


def _unigrams_and_bigrams(words: Column) -> Column:
    """Return the words followed by their bigrams."""

    def append_bigrams(tokens: Column) -> Column:
        bigrams = F.transform(
            tokens, lambda word, i: F.concat(word, F.lit(" "), F.get(tokens, i + 1))
        )
        return F.concat(tokens, F.array_compact(bigrams))

    return _evaluate_once(words, append_bigrams)


class _SimilarityBounds:
    """Upper bounds on cosine similarity, used to prune a text's candidate templates without a shuffle.

    By Cauchy-Schwarz, the squared cosine is at most the fraction of either vector's squared norm contributed by shared
    terms. The template's fraction is never higher for a passage than for the full text, so it also prunes whole texts.
    """

    def __init__(self, index: Lookup, threshold: float):
        self.needed = max(threshold - _TOLERANCE, 0.0) ** 2
        template_shares = defaultdict(dict)
        norms = {}
        key_terms = set()
        for posting in index.table.selectExpr("term", "inline(postings)").collect():
            template_shares[posting.template][posting.term] = posting.weight**2
            norms[posting.template] = posting.mass
        # A template's shortest terms cannot reach the threshold alone, so a match must contain one of the others.
        for shares in template_shares.values():
            terms = sorted(sorted(shares), key=len)
            key_terms |= {
                term
                for term, total in zip(terms, accumulate(map(shares.get, terms)))
                if total >= self.needed
            }
        profiles = [
            {
                "mass": norms[template],
                "terms": [
                    {"term": term, "share": share} for term, share in shares.items()
                ],
            }
            for template, shares in template_shares.items()
        ]
        self.templates = _typed_literal(profiles, _PROFILES_SCHEMA)
        self.telling = _typed_literal(sorted(key_terms), "array<string>")
        self.vocabulary = sorted(set().union(*template_shares.values()))

    def _known(self, terms: Column) -> Column:
        return F.filter(terms, lambda term: term.isin(self.vocabulary))

    @staticmethod
    def _share(template: Column, weight_fn: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            template["terms"],
            F.lit(0.0),
            lambda acc, x: acc + x["share"] * weight_fn(x["term"]),
        )

    def _held(self, templates: Column, known_terms: Column) -> Column:
        """Return the templates that ``known_terms`` cover enough to reach the threshold; null or empty if none."""

        def filter_templates(distinct: Column) -> Column:
            def meets_threshold(template: Column) -> Column:
                return (
                    self._share(
                        template,
                        lambda term: F.array_contains(distinct, term).cast("int"),
                    )
                    >= self.needed
                )

            return F.when(
                F.arrays_overlap(distinct, self.telling),
                F.filter(templates, meets_threshold),
            )

        return _evaluate_once(F.array_distinct(known_terms), filter_templates)

    def candidates(self, terms: Column) -> Column:
        """Return the templates that could match some passage of a text with these terms; null or empty if none."""
        return self._held(self.templates, self._known(terms))

    def could_resemble(self, terms: Column, candidates: Column) -> Column:
        """Return whether a passage with these terms could reach the threshold for any of the ``candidates``."""

        def check_bound(known_terms: Column) -> Column:
            def squared_tf(term: Column) -> Column:
                count = F.size(known_terms) - F.size(F.array_remove(known_terms, term))
                return F.coalesce(F.pow(1 + F.log(count), 2), F.lit(0.0))

            def overlap_bound(template: Column) -> Column:
                return F.pow(template["mass"], 2) * self._share(template, squared_tf)

            max_overlap = F.array_max(
                F.transform(self._held(candidates, known_terms), overlap_bound)
            )
            # Each out-of-vocabulary term has a weight of at least 1.
            num_unknown = F.size(F.array_except(terms, known_terms))
            return max_overlap * (1 - self.needed) >= num_unknown * self.needed

        return F.coalesce(_evaluate_once(self._known(terms), check_bound), F.lit(False))


def _extract_candidate_passages(
    text: Column, keywords: Sequence[str], bounds: _SimilarityBounds
) -> Column:
    """Return all lines, paragraphs and short paragraph windows in the text that could match a template."""

    def has_keyword(part: Column) -> Column:
        keyword_array = _typed_literal(list(keywords), "array<string>")
        return _evaluate_once(
            F.lower(part["text"]),
            lambda lowered: F.exists(keyword_array, lambda kw: lowered.contains(kw)),
        )

    def split_text(separator: str) -> Column:
        parts = F.split(text, separator)
        return F.transform(
            parts,
            lambda part: F.struct(part.alias("text"), _tokenize(part).alias("words")),
        )

    def sliding_windows(parts: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.lit(_MAX_PASSAGE_PARAGRAPHS))
        windows = F.transform(
            parts,
            lambda _, i: F.transform(
                lengths, lambda length: F.slice(parts, i + 1, length)
            ),
        )
        return F.flatten(windows)

    def select_passages(candidates: Column) -> Column:
        lines = F.transform(split_text("\n"), lambda line: F.array(line))
        paragraphs = _evaluate_once(
            split_text(_PARAGRAPH_BREAK_PATTERN),
            lambda parts: F.concat(
                sliding_windows(parts), sliding_windows(F.filter(parts, has_keyword))
            ),
        )
        passages = F.filter(
            F.concat(lines, paragraphs),
            lambda passage: _evaluate_once(
                _unigrams_and_bigrams(F.flatten(passage["words"])),
                lambda terms: bounds.could_resemble(terms, candidates),
            ),
        )
        passage_texts = F.transform(
            passages, lambda passage: F.array_join(passage["text"], " ")
        )
        return F.when(F.size(candidates) > 0, F.array_distinct(passage_texts))

    return _evaluate_once(
        bounds.candidates(_unigrams_and_bigrams(_tokenize(text))), select_passages
    )


def _term_frequencies(
    df: DataFrame, text_col: str, key_cols: Sequence[str]
) -> DataFrame:
    terms = df.select(
        *key_cols,
        F.explode(_unigrams_and_bigrams(_tokenize(F.col(text_col)))).alias("term"),
    )
    return terms.groupBy(*key_cols, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> Lookup:
    """Build an inverted index of each term's ``idf`` and ``postings`` (its L2-normalised weight in each template)."""
    max_idf = 1 + F.log(F.lit(max(len({licence for licence, _ in templates}), 1)))
    rows = ((template_id, *pair) for template_id, pair in enumerate(templates))
    templates_df = literal_table(
        spark, rows, "template int, license string, text string"
    )
    licences_with_term = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    weighted = (
        _term_frequencies(templates_df, "text", ["template", "license"])
        .withColumn("idf", max_idf - F.log(licences_with_term))
        .withColumn(
            "mass", F.expr("sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template))")
        )
    )
    posting = F.expr("struct(template, license, mass, tf * idf / mass AS weight)")
    index = weighted.groupBy("term", "idf").agg(
        F.collect_list(posting).alias("postings")
    )
    return Lookup(index, "term", "octet_length(term) + 64 * size(postings)")


def _match_templates(passages: DataFrame, index: Lookup, threshold: float) -> DataFrame:
    """Return ``(file, own, licenses)`` for each file with a passage that matches a template."""
    key_cols = ["file", "passage"]
    # Each passage explodes into a row per term and template, so fix the partition count to avoid size-based coalescing.
    passages = passages.repartition(
        get_shuffle_partitions(passages.sparkSession), *key_cols
    ).distinct()
    terms = index.attach_to(_term_frequencies(passages, "text", key_cols), key_cols)

    # Out-of-vocabulary terms get the minimum IDF, so a copyright holder's name does not prevent a match.
    weighted = terms.select(
        *key_cols, "postings", F.expr("tf * coalesce(idf, 1) AS own_weight")
    )
    with_norm = weighted.withColumn(
        "norm",
        F.sqrt(F.sum(F.pow("own_weight", 2)).over(Window.partitionBy(*key_cols))),
    )
    similarities = (
        with_norm.selectExpr(*key_cols, "own_weight / norm AS unit", "inline(postings)")
        .groupBy(*key_cols, "template", "license", "mass")
        .agg(F.round(F.sum(F.expr("unit * weight")), 9).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )
    best_matches = similarities.groupBy(*key_cols).agg(
        F.expr("max(struct(similarity, license, mass)) AS match")
    )
    rank_key = f"struct(license <> '{ALL_RIGHTS_RESERVED}', round(mass * pow(similarity, 4), 6), license, similarity)"
    per_file = best_matches.select("file", "match.*").groupBy("file")
    return per_file.agg(
        F.expr(f"max_by(struct(license, similarity), {rank_key}) AS own"),
        F.expr("sort_array(collect_set(license)) AS licenses"),
    )


def _resolve_inherited_licences(files: DataFrame) -> Lookup:
    """Map each directory to the licence ``declared`` by the nearest licence file in it or an ancestor, if any."""
    declared_sql = f"""max(struct(
        length(directory) AS depth, own.similarity, coalesce(own.license, '{UNRECOGNISED}') AS license, path
        )) AS declared"""
    per_dir = (
        files.filter("is_licence_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.expr(declared_sql))
    )
    size_sql = "2 * octet_length(declared.path) + 64"
    declarations = Lookup(per_dir, "ancestor", size_sql)
    max_depth = (
        declarations.table.selectExpr("max(regexp_count(ancestor, '/'))").first()[0]
        or 1
    )

    levels = f"sequence(1, least(regexp_count(directory, '/'), {max_depth}))"
    ancestors = (
        files.select("directory")
        .dropna()
        .distinct()
        .selectExpr(
            "directory",
            f"explode(transform({levels}, level -> substring_index(directory, '/', level) || '/')) AS ancestor",
        )
    )
    matched = declarations.attach_to(ancestors, ["directory"]).filter(
        "declared IS NOT NULL"
    )
    return Lookup(
        matched.groupBy("directory").agg(F.max("declared").alias("declared")),
        "directory",
        size_sql,
    )


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.7,
    keywords: Sequence[str] = LICENCE_KEYWORDS,
) -> DataFrame:
    """Return ``(doc_id, path, license, similarity, origin, declared_in, licenses)`` per ``(doc_id, path, text)`` row.

    ``templates`` holds ``(licence identifier, text)`` pairs. IDF is computed over the licences, so matches do not
    depend on the rest of the corpus. Each passage is assigned its most similar template at or above ``threshold``, and
    ``licenses`` lists every licence matched in the file. ``license`` is the one with the most matching text, with ties
    going to the larger identifier. Any licence takes precedence over a plain "all rights reserved" notice.

    ``origin`` is ``notice``, ``licence file`` or ``inherited``, and ``declared_in`` is the path the licence was read
    from. A licence file that matches no template declares NOASSERTION, overriding those in ancestor directories. If a
    directory has several, the best match is used. If no licence applies, these columns are null and the list is empty.

    The full text is searched. Null or empty text has no notice, and a null path belongs to no directory. Duplicate
    rows are preserved, extra columns are ignored, and empty input returns an empty result. Only passages that could
    reach the threshold are shuffled. ``keywords`` never exclude a passage: they add multi-paragraph passages that skip
    paragraphs without a keyword.
    """
    index = _build_template_index(
        files.sparkSession, standard_templates() if templates is None else templates
    )
    normalised_path = F.regexp_replace(F.concat(F.lit("/"), "path"), r"/(\.?/)++", "/")
    scanned = checkpoint(
        files.select(
            "doc_id",
            "path",
            F.struct("doc_id", F.xxhash64("path", "text").alias("digest")).alias(
                "file"
            ),
            F.regexp_extract(normalised_path, "(?s)^.*/", 0).alias("directory"),
            F.coalesce(F.col("path").rlike(_LICENCE_FILE_PATTERN), F.lit(False)).alias(
                "is_licence_file"
            ),
            _extract_candidate_passages(
                F.col("text"), keywords, _SimilarityBounds(index, threshold)
            ).alias("passages"),
        )
    )
    passages = scanned.selectExpr("file", "posexplode(passages) AS (passage, text)")
    matches = _match_templates(passages, index, threshold)
    with_matches = checkpoint(scanned.drop("passages").join(matches, "file", "left"))

    resolved = (
        _resolve_inherited_licences(with_matches)
        .attach_to(with_matches, ["file"])
        .selectExpr(
            "doc_id",
            "path",
            f"""CASE
            WHEN is_licence_file THEN struct(
                coalesce(own.license, '{UNRECOGNISED}') AS license, own.similarity,
                'licence file' AS origin, path AS declared_in)
            WHEN own IS NOT NULL THEN struct(own.license, own.similarity, 'notice' AS origin, path AS declared_in)
            WHEN declared IS NOT NULL THEN struct(
                declared.license, declared.similarity, 'inherited' AS origin, declared.path AS declared_in)
        END AS verdict""",
            "coalesce(licenses, array()) AS licenses",
        )
    )
    return resolved.select("doc_id", "path", "verdict.*", "licenses")
