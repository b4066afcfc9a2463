"""Operators on texts: round trips, brute force and held-out accuracy on small invented rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattlake.llm.language_mix import held_out, identify_languages, learn_languages
from wattlake.llm.language_scoring import learn_contrast, score_texts, word_codes
from wattlake.llm.line_dedup import CuckooFilter, LineIndex, drop_repeated_lines
from wattlake.llm.packing import PackingPlan, pack_documents
from wattlake.llm.personal_data import LabelField, Tokens, find_personal_data, learn_field, pattern_spans, shape
from wattlake.llm.sentencepiece_codec import encode_texts
from wattlake.llm.sharding import range_of, shard_by_size

ODD_TEXTS = [None, "", " ", "  ", "\n\n a\n\n", " a  b\n\tc ▁x <s> é漢😀 \x00z", "don't. 's ,a x!, _,", "a" * 3000,
             "the " * 5000, "<|endoftext|> b<|endoftext|>", "½ ² 1,000.5 日本語。", "\r\n  x   y "]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k, text) for k, text in enumerate(ODD_TEXTS)] + [(3, "repeated id"), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("clash"))


def test_pieces_equal_the_library(odd_docs):
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = encode_texts(odd_docs, path).collect()
    texts = [r["text"] or "" for r in odd_docs.collect()]
    assert [list(r["ids"]) for r in found] == library.encode(texts)
    assert [r["decoded"] for r in found] == [library.decode(r["ids"]) for r in found]
    assert encode_texts(odd_docs.limit(0), path).count() == 0


def test_packed_pieces_hold_all_ids_once(odd_docs):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    rows = pack_documents(odd_docs.where("coalesce(text, '') <> 'repeated id'"), path, capacity=512).collect()
    texts = {**dict(enumerate(ODD_TEXTS)), None: "no id"}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in texts.items():
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for n, r in enumerate(sorted(pieces[doc], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (n, at) and (n == 0 or r["length"] == 512)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512
    assert pack_documents(odd_docs.limit(0), path).count() == 0


def test_packing_plan_is_near_the_bound():
    draw = np.random.default_rng(4)
    lengths, counts = np.unique(draw.integers(1, 1025, 20_000), return_counts=True)
    plan = PackingPlan(dict(zip(lengths.tolist(), counts.tolist())), 1024)
    assert not any(plan.left.values())
    assert plan.sequences <= 1.02 * (lengths @ counts) / 1024


def test_shards_are_near_equal_and_gapless(spark):
    # Invented rows: a third are copies of one text, so its range has to be subdivided.
    rows = [(k, "same text" * 20 if k % 3 == 0 else f"text {k // 2} " * (k % 40)) for k in range(6000)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("range", F.lit("clash"))
    found = shard_by_size(docs).collect()
    sizes, slots, shards = defaultdict(int), defaultdict(list), defaultdict(set)
    texts = dict(rows)
    for r in found:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        shards[data].add(r["shard"])
    assert len(found) == 6001 and sorted(sizes) == list(range(8))
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert [text[:9] for text, own in shards.items() if len(own) > 1] == [b"same text"]
    assert shard_by_size(docs.limit(0)).count() == 0


def test_few_texts_of_very_different_sizes_are_dealt_out_evenly(spark):
    sizes = (np.random.default_rng(14).pareto(1.2, 300) * 300).clip(0, 18_000).astype(int)
    rows = [(k, f"{k} " + "x" * int(size)) for k, size in enumerate(sizes)] + [(k, "twice " * 50) for k in (900, 901)]
    found = shard_by_size(spark.createDataFrame(rows, "doc_id long, text string"))
    loads = [r["bytes"] for r in found.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(loads) == 8 and min(loads) > 0.98 * max(loads)
    assert found.where("doc_id >= 900").select("shard").distinct().count() == 1


def test_range_of_a_key_is_found_by_binary_search(spark):
    cuts = [-5, 0, 3, 3, 9]
    rows = spark.createDataFrame([(k,) for k in range(-7, 12)], "k long").select("k", range_of(F.col("k"), cuts)).collect()
    assert all(place == sum(c <= k for c in cuts) for k, place in rows)


def _clean(docs: dict[int, str | None], counted: dict[int, str | None]) -> dict[int, str]:
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    held = defaultdict(set)
    for doc, text in counted.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                held[key(line)].add(doc)
    return {doc: "\n".join(line for line in (text or "").split("\n")
                           if len(held[key(line)]) < 3 or max(held[key(line)]) == doc) for doc, text in docs.items()}


def test_repeated_lines_go_and_come_back_after_deletion(spark, tmp_path):
    draw = np.random.default_rng(5)
    lines = [f"Line number {k} {'É' * (k % 12)} of many" for k in range(40)] + ["short", "", "  LINE NUMBER 1  of many"]
    docs = {k: "\n".join(str(x) for x in draw.choice(lines, draw.integers(1, 9))) for k in range(60)} | {60: None, 61: ""}

    def frame(some):
        return spark.createDataFrame([*some.items()], "doc_id long, text string").withColumn("hi", F.lit("clash"))

    def cleaned(index):
        return {r["doc_id"]: r["text"] for r in index.clean(frame(docs)).collect()}

    early, late = ({k: v for k, v in docs.items() if (k < 40) == first} for first in (True, False))
    index = LineIndex(spark, f"{tmp_path}/index")
    index.insert(frame(early))
    first = cleaned(index)
    assert first == _clean(docs, early) != docs
    index.insert(frame(late))
    assert cleaned(index) == _clean(docs, docs) != first
    index.delete(frame(late))
    assert cleaned(index) == first
    counts = drop_repeated_lines(frame(docs)).collect()
    assert all(r["n_lines"] - r["n_dropped"] == len(r["text"].split("\n")) or not r["text"] for r in counts)
    assert drop_repeated_lines(frame(docs).limit(0)).count() == 0


def test_cuckoo_filter_holds_what_was_added_and_forgets_what_was_removed():
    keys = np.random.default_rng(6).integers(-2 ** 62, 2 ** 62, 30_000)
    held = CuckooFilter()
    for part in np.array_split(keys[:20_000], 7):
        held.add(part)
    held = CuckooFilter.load(held.dump())
    assert held.holds(keys[:20_000]).all() and held.holds(keys[20_000:]).mean() < 0.01
    held.remove(keys[:500])
    assert held.holds(keys[500:20_000]).all() and held.holds(keys[:500]).mean() < 0.05


def test_cuckoo_filter_never_forgets_a_key_that_stays():
    keys = np.random.default_rng(11).permutation(np.random.default_rng(12).integers(-2 ** 62, 2 ** 62, 200_000))
    held = CuckooFilter()
    for part in np.array_split(keys, 5):
        held.add(part)
    held.remove(keys[::2])
    assert held.holds(keys[1::2]).all() and held.holds(keys[::2]).mean() < 0.05
    held.remove(keys[1::4])
    assert held.holds(keys[3::4]).all()
    CuckooFilter().remove(keys[:0])


def test_shards_follow_the_number_of_lines(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"a line that three documents hold {k // 3}") for k in range(300)],
                                 "doc_id long, text string")
    index = LineIndex(spark, f"{tmp_path}/many", shard_lines=10, tasks=64)
    index.insert(docs)
    assert (index.shards, index.slices) == (30, 3)
    again = LineIndex(spark, f"{tmp_path}/many", shard_lines=10, tasks=64, changes=1)
    assert sorted(r["doc_id"] for r in again.clean(docs).where("n_dropped = 0").collect()) == [*range(2, 300, 3)]


# Personal data below is made up for these tests.
def test_patterns_match_plain_expressions():
    from itertools import product
    texts = ["a@b.cc@d.ee x@y", "@@a.b@c.d.e..f", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.4", "+1 (614) 555-8001, +44", "+1 +2 3",
             "4111 1111 1111 1111, 4111111111111112, 4111-1111-1111-1111-55555", "x" * 5000 + "@", "1" * 5000 + ".2.3.4"]
    texts += ["".join(p) for p in product(["a", "1", ".", "@", "+1"], repeat=5)]
    rules = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"]
    for text in texts:
        found = pattern_spans(text)
        assert [s[1:] for s in found if s[0] == 1] == [m.span() for m in re.finditer(rules[0], text)]
        assert [s[1:] for s in found if s[0] == 2] == [
            m.span() for m in re.finditer(rules[1], text) if all(len(p) < 5 and int(p) < 256 for p in m[0].split("."))]
    assert [s[1:] for s in pattern_spans(texts[3])] == [(0, 17)]
    assert [s[0] for s in pattern_spans(texts[5])] == [3]


def test_a_number_repeated_in_another_form_is_found(spark):
    rows = [(k, f"call +1 (614) 555-{8000 + k} now, or {k} {k * 7} times on 2024-07-{k % 28 + 1:02}") for k in range(200)]
    rows += [(500, "call +1 (614) 555-8001 today. Again: 614-555-8001 is the number, order 20240728 is not"),
             (501, None), (502, ""), (503, "nothing here, 12 apples")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("clash"))
    found = {r["doc_id"]: r for r in find_personal_data(docs, learn_field(docs)).collect()}
    more = [rows[200][1][s["start"]:s["end"]] for s in found[500]["spans"] if not s["pattern"]]
    assert more == ["614-555-8001"]
    assert found[500]["masked"].startswith("call [PHONE] today. Again: [PHONE] is the number, order 20240728")
    assert all(len(found[k]["spans"]) == 1 for k in range(200))
    assert found[501]["masked"] is None and found[503]["masked"] == rows[-1][1] and not found[503]["spans"]
    assert find_personal_data(docs.limit(0), learn_field(docs.limit(0))).count() == 0


@pytest.mark.parametrize("first,again", [
    ("+44 20 7946 0958", "020 7946 0958"), ("+44 20 7946 0958", "(020) 7946-0958"), ("+44 2079460958", "7946 0958"),
    ("4111 1111 1111 1111", "4111-11111111-1111"), ("10.1.2.3 or bob@site.example", "bob@site.example")])
def test_numbers_written_in_groups_are_linked(spark, first, again):
    text = f"Write to {first}. In 2019 500 people did. Once more: {again}, thanks. 12 34 56"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_personal_data(docs, learn_field(docs)).first()
    assert again in [text[s["start"]:s["end"]] for s in found["spans"]]
    assert "2019 500 people" in found["masked"] and found["masked"].endswith("thanks. 12 34 56")


def test_beliefs_equal_exact_enumeration_without_loops():
    from itertools import product
    text = "+1 614 555 8001 x5 then 614-555-8001 y7 z8"
    tokens = Tokens(text, pattern_spans(text))
    assert len(tokens.words) == 5 and tokens.skips.tolist() == [[0, 2]]
    draw = np.random.default_rng(13)
    tokens.chain = np.array([0, 2, 3])      # without the bond over "then" the links form a tree
    field = LabelField({shape(w): draw.random(5) for w in tokens.words}, 10 * draw.random((5, 5)), np.eye(5), 40.0)
    own = np.array([field.shapes[shape(w)] for w in tokens.words])
    own[tokens.label > 0] = np.eye(5)[tokens.label[tokens.label > 0]]
    exact = np.zeros((5, 5))
    for labels in product(range(5), repeat=5):
        weight = np.prod([own[k, y] for k, y in enumerate(labels)]) * field.skip[labels[0], labels[2]] * np.prod(
            [field.chain[labels[k], labels[k + 1]] for k in tokens.chain])
        for k, y in enumerate(labels):
            exact[k, y] += weight
    exact /= exact.sum(axis=1, keepdims=True)
    assert np.abs(field.beliefs(tokens, turns=200) - exact).max() < 0.01


def test_languages_and_mixtures_are_recognised(spark):
    # Invented languages: words from different syllables.
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "ei"], "cc": ["ção", "nh", "os", "al"]}
    draw = np.random.default_rng(8)

    def write(lang: str, words: int) -> str:
        return " ".join("".join(draw.choice(syllables[lang], 3)) for _ in range(words))

    rows = [(k, write(lang := [*syllables][k % 3], 30), lang) for k in range(300)]
    rows += [(900, None, "aa"), (901, "12 !", "bb"), (902, "", None), (903, write("aa", 60) + " " + write("bb", 30), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    model = learn_languages(docs.where(~held_out()))
    found = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    unseen = [r["doc_id"] for r in docs.where(held_out() & (F.col("doc_id") < 300)).collect()]
    assert len(unseen) > 40 and all(found[k]["lang_pred"] == rows[k][2] for k in unseen)
    assert [found[k]["lang_pred"] for k in (900, 901, 902)] == ["und"] * 3
    mixture = {m["lang"]: m["share"] for m in found[903]["mixture"]}
    assert mixture.keys() == {"aa", "bb"} and 0.5 < mixture["aa"] < 0.8
    assert {r["lang_pred"] for r in identify_languages(docs, learn_languages(docs.limit(0))).collect()} == {"und"}


def test_equal_words_and_no_others_share_a_code():
    words = [f"{a}{b}" for a in ("w", "é", "漢", "_", "x" * 5000) for b in range(400)]
    codes = word_codes(" ,\n".join(words) + ". " + " ".join(words).upper())
    assert len(codes) == 2 * len(words) and len(np.unique(codes)) == len(words)
    assert (codes[:len(words)] == codes[len(words):]).all()
    assert not len(word_codes("")) and not len(word_codes(" .-\x00"))


def test_texts_like_the_target_score_lower(spark):
    draw = np.random.default_rng(9)
    rows = [(k, " ".join(map(str, draw.choice([f"{'good' if k % 4 == 0 else 'bad'}{w}" for w in range(50)] + ["and", "the"], 60))),
             k % 4 == 0 and k < 200) for k in range(400)] + [(900, None, True), (901, "...", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean").withColumn("target", F.lit("clash"))
    found = {r["doc_id"]: r for r in score_texts(docs, learn_contrast(docs, "good")).collect()}
    unseen = range(200, 400)
    assert max(found[k]["score"] for k in unseen if k % 4 == 0) < min(found[k]["score"] for k in unseen if k % 4)
    assert found[900]["n_tokens"] == found[901]["n_tokens"] == 0 and found[900]["score"] is None
    assert score_texts(docs.limit(0), learn_contrast(docs.limit(0), "good")).count() == 0


@pytest.mark.parametrize("chunk_chars", [5_000, 8_000_000])
def test_scores_equal_those_of_exact_counts(spark, chunk_chars):
    # Invented words, most of them rare: far more distinct pairs than a small table of counts could tell apart.
    draw = np.random.default_rng(10)
    texts = [[f"w{w}" for w in (200_000 * draw.random(2000) ** 3).astype(int)] for _ in range(300)]
    docs = spark.createDataFrame([(k, " ".join(t), k % 3 == 0) for k, t in enumerate(texts)],
                                 "doc_id long, text string, good boolean")
    words, pairs = (Counter(), Counter()), (Counter(), Counter())
    for k, text in enumerate(texts):
        for side in (0, 1) if k % 3 == 0 else (1,):
            words[side].update(["", *text])
            pairs[side].update(zip(["", *text], text))
    total = [sum(w.values()) for w in words]
    found = {r["doc_id"]: r for r in score_texts(docs, learn_contrast(docs, "good"), chunk_chars=chunk_chars).collect()}
    assert len(found) == 300
    for k in range(0, 300, 7):
        for side, name in enumerate(["target_loss", "background_loss"]):
            scale = total[0] / total[side]
            loss = [np.log(words[side][a] * scale + 4) - np.log(pairs[side][a, b] * scale + 4 * (
                words[side][b] * scale + 0.5) / (total[0] + 0.5 * len(words[1]))) for a, b in zip(["", *texts[k]], texts[k])]
            assert found[k][name] == pytest.approx(np.mean(loss), rel=1e-9)
