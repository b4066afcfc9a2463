"""Licence notices against brute force, and licence expressions against worked examples."""

from __future__ import annotations

import re

import pytest

from wattlake.llm.license_scan import NAMES, NOTICES, evaluate, scan_licenses

# Invented texts with notices in odd spellings.
TEXTS = [
    None, "", " \n", "MIT License", "mit-license, mit\nlicense MIT LICENSE", "mit licenses", "émit license mit licenseé",
    "Licensed under CC BY-NC 4.0.", "The Apache\tLicense / GNU General Public License, v3", "cc\x00by cc by cc",
    "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause */", "SPDX-License-Identifier: MIT and",
    "word " * 50_000 + "mit license", "日本語 mit license 日本語",
]


def _places(text: str | None, phrases) -> tuple[int, list[tuple]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(phrase, label, k) for phrase, label in phrases.items() for k in range(len(words))
             if words[k:k + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_places_match_brute_force(spark):
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(3, "mit license"), (None, "apache license")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS id", "1 AS places")
    found = scan_licenses(docs).collect()
    assert [r["doc_id"] for r in found] == [k for k, _ in rows]
    for (_, text), r in zip(rows, found):
        assert (r["n_words"], sorted(map(tuple, r["places"]))) == _places(text, NAMES | NOTICES)
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["places"] or r["expressions"])
    assert [list(map(tuple, r["expressions"])) for r in found if r["expressions"]] == [[(["apache", "bsd", "mit"], 0)]]
    assert scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text,labels,obligation", [
    ("mit", "mit", 0),
    ("gpl-3.0-or-later or mit", "gpl mit", 0),
    ("gpl-2.0-only and mit or apache-2.0", "apache gpl mit", 0),
    ("gpl-2.0+ and (mit or apache-2.0)", "apache gpl mit", 2),
    ("mit or apache-2.0 and agpl-3.0", "agpl apache mit", 0),
    ("gpl-2.0-only with classpath-exception-2.0 and mit", "gpl mit", 1),
    ("((lgpl-2.1))", "lgpl", 1),
    (" mit\nand gpl-2.0", "mit", 0),
    ("mit. all rights reserved", "mit", 0),
])
def test_expressions(text, labels, obligation):
    terms = evaluate(text)
    assert (sorted(terms.labels), terms.obligation) == (labels.split(), obligation)


@pytest.mark.parametrize("text", ["", "and", "mit and", "(mit", "mit or )", "unknown-1.0", "mit with", "( )", "or or or"])
def test_malformed_expressions_have_no_terms(text):
    assert evaluate(text) is None
