"""Mined phrases against counts of all phrases."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlake.llm.collocations import mine_collocations


def _expected(rows, min_count, longest=4, absorbed=80):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][()] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        candidates = [p for p, n in f.items() if len(p) > 1 and n >= min_count]
        around = Counter()
        for p in candidates:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i:i + k]] = max(around[p[i:i + k]], f[p])
        for p in candidates:
            if 100 * around[p] < absorbed * f[p]:
                score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((lang, " ".join(p), f[p], f[p[:k]], f[p[k:]], f[()], score))
    return sorted(found)


@pytest.mark.parametrize("sample,filter_bits", [(0.3, 26), (0.02, 26), (0.3, 4), (0.02, 8), (0.02, 7), (0.05, 8)])
def test_phrases_match_counts_of_all(spark, sample, filter_bits):
    """A small sample makes the border fail; a small bit table holds strangers."""
    draw = np.random.default_rng(2)
    words = ["a", "b", "C", "é", "d e", "of", "the", "x-1", *(f"w{k}" for k in range(60))]
    chance = 1 / np.arange(1, len(words) + 1)
    rows = []
    for k in range(400):
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n"])
                       for w in draw.choice(words, 40, p=chance / chance.sum()))
        rows.append((["en", "fr", None][k % 3], text + "Never met before in full! " * (k % 2)))
    rows += [("en", None), ("en", ""), (None, "..."), ("de", "the " * 3000), ("de", "w1 " * 10)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("clash"))
    found = mine_collocations(docs, min_count=12, sample=sample, filter_bits=filter_bits)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 12)


def test_no_texts_have_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert mine_collocations(docs).count() == 0
