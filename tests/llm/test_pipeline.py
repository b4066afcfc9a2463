"""Stages of the corpus pipeline on small invented documents."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _run(spark, stage, rows):
    docs = spark.createDataFrame([(k, text, lang, source, len(text or "")) for k, text, lang, source in rows], SCHEMA)
    found = stage(spark, docs, "").collect()
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    return sorted(((r["doc_id"], r["text"], r["lang"], r["source"]) for r in found), key=str)


# Made-up rows with missing and repeated ids, and a made-up phone number.
ROWS = [(None, "first text without an id", "en", "a"), (None, "second one, call +1 (614) 555-8001", "en", "b"),
        (7, "one of two texts with this id", "en", "c"), (7, "the other text of the same id", "en", "d"),
        (8, "a text with an id of its own", "en", "e")]


@pytest.mark.parametrize("stage", [corpus_pipeline.identify_language, corpus_pipeline.remove_repeated_lines,
                                   corpus_pipeline.remove_near_duplicates, corpus_pipeline.mask_personal_data])
def test_rows_with_missing_or_repeated_ids_stay_whole(spark, stage):
    masked = stage is corpus_pipeline.mask_personal_data
    expected = [(k, text.replace("+1 (614) 555-8001", "[PHONE]") if masked else text, *rest) for k, text, *rest in ROWS]
    assert _run(spark, stage, ROWS) == sorted(expected, key=str)


def test_one_of_each_group_of_copies_is_kept(spark):
    copies = [(k, ROWS[0][1], "en", "a") for k in (None, None, 5, 5, 3, 9)]
    assert _run(spark, corpus_pipeline.remove_near_duplicates, ROWS[1:] + copies) == sorted(ROWS[1:] + [copies[4]], key=str)


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(k, text, None, "a") for k, text in enumerate(["some words", "漢字", "12 !", "", None])]
    assert _run(spark, corpus_pipeline.identify_language, rows) == rows[:2]


def test_packing_takes_empty_tables_long_texts_and_further_columns(spark):
    docs = spark.createDataFrame([(1, "word " * 3000, 0), (None, None, 1), (1, "", 2)], "doc_id long, text string, length int")
    found = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert max(r["offset"] + r["length"] for r in found) <= 1024 and sum(r["length"] for r in found) > 3000
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), "").count() == 0
