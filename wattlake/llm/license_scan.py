"""Licence notices and identifier tags in texts, and what the tagged expressions ask for.

Two Aho-Corasick automata read each text once.  One runs over the text's words and
finds notice phrases, whatever stands between their words.  The other runs over the
text itself and finds identifier tags, since an expression behind a tag needs its
brackets and dots.  A shunting-yard parser evaluates that expression: ``with`` binds
more closely than ``and``, and ``and`` more closely than ``or``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.common import read_table

# Short names that most licence notices carry, and the labels they stand for.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Other names, and sentences that licences open with.
NOTICES = {
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

TAGS = ["spdx-license-identifier:", "license-expression:"]

# What a licence asks of those who pass the work on: 0 little more than credit, 1 the source of
# changed files, 2 the source of the whole work, 3 that of services as well, 4 no free use of every kind.
OBLIGATIONS = {
    "0bsd": 0, "apache": 0, "bsd": 0, "bsl": 0, "cc-by": 0, "cc0": 0, "isc": 0, "mit": 0, "unlicense": 0, "zlib": 0,
    "cddl": 1, "epl": 1, "lgpl": 1, "mpl": 1,
    "cc-by-sa": 2, "gpl": 2,
    "agpl": 3,
    "cc-by-nc": 4, "cc-by-nc-nd": 4, "cc-by-nc-sa": 4, "cc-by-nd": 4,
}

VERSION = re.compile(r"(-\d+(\.\d+)*)?(-clause|-only|-or-later|\+)?$")
TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+-]*)")
BINDING = {"or": 1, "and": 2, "with": 3}

# Lower-cases A-Z and turns all other bytes that are in no word into spaces.
WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Terms:
    """The licences an expression names, and the least it asks for."""

    labels: frozenset[str]
    obligation: int


def licence_terms(name: str) -> Terms | None:
    """Terms of one identifier such as ``gpl-2.0-or-later``; None if it is unknown."""
    label = VERSION.sub("", name, count=1)
    return Terms(frozenset([label]), OBLIGATIONS[label]) if label in OBLIGATIONS else None


def _combined(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "with":      # an exception waives part of what the licence asks for
        return Terms(left.labels, max(0, left.obligation - 1))
    pick = min if operator == "or" else max
    return Terms(left.labels | right.labels, pick(left.obligation, right.obligation))


def evaluate(text: str, at: int = 0) -> Terms | None:
    """Terms of the lower-case licence expression that starts at a place of a text.

    It ends with its line, or where no token can continue it.  A malformed expression, or one with
    an unknown licence, has none.
    """
    values: list[Terms] = []
    operators: list[str] = []

    def reduce(least: int) -> bool:
        while operators and BINDING.get(operators[-1], 0) >= least:
            if len(values) < 2:
                return False
            right, left = values.pop(), values.pop()
            values.append(_combined(operators.pop(), left, right))
        return True

    wants_value = True
    while token := TOKEN.match(text, at):
        word = token[1]
        if wants_value:
            if word == "(":
                operators.append(word)
            else:
                exception = bool(operators) and operators[-1] == "with"
                terms = Terms(frozenset(), 0) if exception else licence_terms(word.rstrip("."))
                if terms is None or word in BINDING or word == ")":
                    return None
                values.append(terms)
                wants_value = False
        elif word == ")" and "(" in operators:
            reduce(1)
            operators.pop()
        elif word in BINDING:
            reduce(BINDING[word])
            operators.append(word)
            wants_value = True
        else:
            break
        at = token.end()
    if wants_value or "(" in operators:
        return None
    reduce(1)
    return values[0]


def _automaton(patterns: Mapping[str, object]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for pattern, value in patterns.items():
        found.add_word(pattern, value)
    found.make_automaton()
    return found


PLACES = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))
EXPRESSIONS = pa.list_(pa.struct([("labels", pa.list_(pa.string())), ("obligation", pa.int32())]))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Mapping[str, str] | None = None) -> DataFrame:
    """Licence phrases and tagged expressions of every whole text.

    Returns one row per input row: the id column, ``n_words``, ``places`` (phrase,
    label and first word of each place where a phrase's words follow one another,
    words counted from 0; phrases may overlap), ``expressions`` (labels and
    obligation of each well-formed expression behind a tag) and ``score``: 1 with
    such an expression, else 1 less half for every place, 0 without any.  A null
    text counts as empty.  Null and repeated ids are passed on; other columns are
    ignored.  ``phrases`` maps lower-case words, each a space apart, to labels.
    """
    phrases = dict(NAMES | NOTICES if phrases is None else phrases)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = _automaton({f" {p} ": (p, label, len(p.split())) for p, label in phrases.items()})
        tags = _automaton({tag: None for tag in TAGS})
        for batch in batches:
            words, places, expressions = [], [], []
            for data in batch.column("text").cast(pa.binary()):
                data = data.as_py() or b""
                # One character a byte: positions stay right and nothing has to be decoded.
                spaced = (b" %b " % b" ".join(data.translate(WORD_BYTES).split())).decode("latin-1")
                seen, to, here = 0, 0, []
                for end, (phrase, label, length) in notices.iter(spaced):
                    seen, to = seen + spaced.count(" ", to, end), end
                    here.append({"phrase": phrase, "label": label, "word": seen - length})
                places.append(here)
                words.append(spaced.count(" ") - 1 if len(spaced) > 2 else 0)
                told = []
                if " license " in spaced:
                    plain = data.lower().decode("latin-1")
                    for end, _ in tags.iter(plain):
                        if terms := evaluate(plain, end + 1):
                            told.append({"labels": sorted(terms.labels), "obligation": terms.obligation})
                expressions.append(told)
            score = [1.0 if told else 1 - 0.5 ** len(here) for told, here in zip(expressions, places)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words, pa.int64()), pa.array(places, PLACES),
                 pa.array(expressions, EXPRESSIONS), pa.array(score, pa.float64())],
                ["id", "n_words", "places", "expressions", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, n_words long, places array<struct<phrase:string,label:string,word:long>>, "
                           "expressions array<struct<labels:array<string>,obligation:int>>, score double") \
        .withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names, with the places of the common short names."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    short = F.filter("places", lambda place: place["phrase"].isin(*NAMES))
    tagged = F.flatten(F.transform("expressions", lambda told: told["labels"]))

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select("doc_id", "n_words", "places", "score", short.alias("short"), tagged.alias("tagged")).select(
        "doc_id", "n_words", F.size("short").cast("long").alias("n_base"),
        F.array_min("short.word").alias("first_word"), F.array_max("short.word").alias("last_word"),
        listed(F.col("short.label")).alias("base_labels"),
        listed(F.concat("places.label", "tagged")).alias("labels"), "score")
