import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tricurve.llm import licences
from tricurve.llm.licence_templates import ALL_RIGHTS_RESERVED, standard_templates
from tricurve.llm.licences import UNRECOGNISED, scan_licences

FILES_SCHEMA = "doc_id bigint, path string, text string"

# The copyright holders in these headers are fictitious.
BSD_TEXT = """Copyright (c) 2019, Jo Sample
All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of Sample Inc. nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.
"""
LGPL_TEXT = (
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
    "option) any later version."
)


def run_licence_scan(spark, files, **options):
    files_df = spark.createDataFrame(
        [(doc_id, *file) for doc_id, file in enumerate(files)], FILES_SCHEMA
    )
    return sorted(scan_licences(files_df, **options).collect())


def test_detects_notices_anywhere_in_text_and_ignores_prose(spark):
    expected = {
        BSD_TEXT: "BSD-2-Clause",
        BSD_TEXT + BSD_THIRD_CLAUSE: "BSD-3-Clause",
        textwrap.indent(textwrap.fill(LGPL_TEXT, 60), "# ")
        + "\n\nimport os": "LGPL-2.1",
        "// SPDX-License-Identifier: Apache-2.0\nint main() {}": "Apache-2.0",
        "All rights reserved.\nReleased under the MIT Licence.": "MIT",
        prose(1, 30_000) + "\nLicensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Copyright 2020 Jo Sample. All rights reserved.": ALL_RIGHTS_RESERVED,
        "She lost her driving licence, and with it the permission to drive.": None,
        prose(2): None,
    }
    assert [
        row.license
        for row in run_licence_scan(spark, [("a.txt", text) for text in expected])
    ] == list(expected.values())


def test_detects_every_template_in_isolation(spark):
    templates = standard_templates()
    rows = run_licence_scan(spark, [("a.txt", text) for _, text in templates])
    mismatches = [
        text
        for (name, text), row in zip(templates, rows)
        if (row.license, row.similarity) != (name, 1)
    ]
    assert not mismatches, f"{len(mismatches)} of {len(templates)}"


def test_title_only_notice_overrides_directory_licence_and_is_inherited(spark):
    expected = {
        ("p/LICENSE", "MIT License"): "MIT",
        ("p/essay.txt", prose(3) + "\nCC BY-NC 4.0"): "CC-BY-NC-4.0",
        ("p/lib/LICENSE", "GNU GPL-3.0"): "GPL-3.0",
        ("p/lib/a.c", "code"): "GPL-3.0",
    }
    assert [row.license for row in run_licence_scan(spark, expected)] == list(
        expected.values()
    )


@pytest.mark.parametrize("threshold", [0.4, 0.7])
def test_pruned_scan_matches_exhaustive_scan(spark, monkeypatch, threshold):
    # Perturb the notices so that many of them score close to the threshold.
    rng, texts = random.Random(0), []
    for _, template in standard_templates() * 4:
        words = [
            word
            for word in template.split()
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 3]))
        ]
        words += [f"x{i}" for i in range(rng.choice([0, 3, 10, 25, 60]))]
        texts.append(
            "".join(
                word + rng.choices([" ", "\n", "\n\n"], [20, 1, 1])[0] for word in words
            )
        )
    files = [("a.txt", text) for text in texts]
    pruned = run_licence_scan(spark, files, threshold=threshold)
    monkeypatch.setattr(
        licences._SimilarityBounds, "candidates", lambda self, _: self.templates
    )
    monkeypatch.setattr(
        licences._SimilarityBounds, "could_resemble", lambda *_: F.lit(True)
    )
    assert pruned == run_licence_scan(spark, files, threshold=threshold)
    assert len(files) / 3 < sum(row.license is not None for row in pruned) < len(files)


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    templates = {
        "A": "license to copy and to share",
        "B": "license to read",
        "C": "no copy",
    }
    passage = "a license to copy and copy"

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *map(" ".join, zip(words, words[1:]))])

    def compute_tf_idf(text):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (doc_freq[term] or 3)))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    (row,) = run_licence_scan(
        spark, [("a", passage)], templates=list(templates.items()), threshold=0.1
    )
    cosine = sum(
        weight * compute_tf_idf(passage).get(term, 0)
        for term, weight in compute_tf_idf(templates["A"]).items()
    )
    assert (row.license, row.similarity) == ("A", pytest.approx(cosine))


def test_files_inherit_from_nearest_licence_file(spark, any_limits):
    expected = {
        ("p/LICENSE", "MIT License"): ("MIT", "licence file", "p/LICENSE"),
        ("p/a/b/c/d.py", "code"): ("MIT", "inherited", "p/LICENSE"),
        ("p/own.py", LGPL_TEXT): ("LGPL-2.1", "notice", "p/own.py"),
        ("p/license.py", "code"): ("MIT", "inherited", "p/LICENSE"),
        ("p/lib/COPYING.txt", BSD_TEXT): (
            "BSD-2-Clause",
            "licence file",
            "p/lib/COPYING.txt",
        ),
        ("./p//lib/x/y.c", None): ("BSD-2-Clause", "inherited", "p/lib/COPYING.txt"),
        ("p/library/z.c", ""): ("MIT", "inherited", "p/LICENSE"),
        ("p/vendor/LICENCE", "Ask us first."): (
            UNRECOGNISED,
            "licence file",
            "p/vendor/LICENCE",
        ),
        ("p/vendor/v.c", "code"): (UNRECOGNISED, "inherited", "p/vendor/LICENCE"),
        ("q/r.c", "code"): (None, None, None),
    } | {
        (f"p/many/{i}.c", "code"): ("MIT", "inherited", "p/LICENSE") for i in range(12)
    }
    assert [
        (row.license, row.origin, row.declared_in)
        for row in run_licence_scan(spark, expected)
    ] == list(expected.values())


def test_preserves_all_edge_case_rows(spark):
    rows = [(None, "d/" * 5000 + "f", text) for text in EDGE_CASE_TEXTS] + [
        (1, "LICENSE", "ISC License")
    ] * 2
    rows += [(2, None, "MIT License"), (3, None, "code"), (4, "", "code")]
    files_df = with_conflicting_columns(
        spark.createDataFrame(rows, FILES_SCHEMA), "file", "directory", "license"
    )
    actual = scan_licences(files_df).collect()
    assert Counter((row.doc_id, row.license, *row.licenses) for row in actual) == {
        (None, "ISC"): len(EDGE_CASE_TEXTS),
        (1, "ISC", "ISC"): 2,
        (2, "MIT", "MIT"): 1,
        (3, None): 1,
        (4, "ISC"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert run_licence_scan(spark, []) == []
