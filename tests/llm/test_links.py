"""Near-duplicate embeddings and texts, and exact search, against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlake.llm.common import connected_components
from wattlake.llm.embedding_dedup import link_embeddings
from wattlake.llm.exact_topk import search_top_k
from wattlake.llm.jaccard_join import link_texts, prefix_length


def _components(ids: list[int], linked: np.ndarray) -> list[int]:
    """Smallest id each row reaches in a link matrix."""
    root = np.array(ids)
    while True:
        low = np.array([min(root[k], root[linked[k]].min(initial=root[k])) for k in range(len(ids))])
        if (low == root).all():
            return root.tolist()
        root = low


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(5, 5)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {k: 100 for k in range(100, 161)} | {k: 7 for k in range(7, 40)}


@pytest.mark.parametrize("tile_rows", [8, 1024])
def test_embedding_links_match_brute_force(spark, tile_rows):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 40))
    rows = [(k, (centres[k % 6] * draw.uniform(0.5, 2) + draw.normal(size=40) * 0.12).tolist(), k % 2)
            for k in range(150)]
    rows += [(200 + k, rows[3][1], 1) for k in range(5)] + [(210, rows[4][1], None)]
    odd = [(300, None, 1), (301, [0.0] * 40, 1), (302, [float("nan")] * 40, 1), (303, [1.0, None], 1), (304, [], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn(
        "root", F.lit("clash"))
    found = {r[0]: tuple(r[1:]) for r in link_embeddings(frame, tile_rows=tile_rows).collect()}

    ids, labels = [r[0] for r in rows], np.array([-1 if r[2] is None else r[2] for r in rows])
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & (labels >= 0)[:, None]
    np.fill_diagonal(linked, False)
    assert linked.sum() > 200
    roots = _components(ids, linked)
    expected = {i: (int(n), c, i == c) for i, n, c in zip(ids, linked.sum(axis=1), roots)}
    assert found == expected | {r[0]: (0, r[0], True) for r in odd}


def test_embedding_links_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert link_embeddings(empty).count() == 0


def _jaccard_links(texts: dict[int, str]) -> tuple[list[int], np.ndarray]:
    sets = []
    for text in texts.values():
        words = re.findall(r"\w+", text.lower()) or [text]
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))})
    linked = np.array([[a is not b and len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets])
    return [*texts], linked


@pytest.mark.parametrize("tile_rows", [4, 1024])
def test_text_links_match_brute_force(spark, tile_rows):
    draw = np.random.default_rng(2)
    words = [f"w{k}" for k in range(500)]
    texts: dict[int, str | None] = {}
    for group in range(8):
        base = [str(w) for w in draw.choice(words, 120)]
        for copy in range(12):
            changed = list(base)
            for place in draw.integers(0, 120, draw.integers(0, 4)):
                changed[place] = "new" + str(place)
            texts[group * 100 + copy] = " ".join(changed)
    texts |= {901: "two words", 902: "Two words!", 903: "", 904: "", 905: "?!", 906: "long " * 30_000}
    frame = spark.createDataFrame([*texts.items(), (910, None)], "doc_id long, text string").withColumn(
        "keys", F.lit(1))
    found = {r["doc_id"]: (r["n_links"], r["component_id"], r["kept"])
             for r in link_texts(frame, tile_rows=tile_rows).collect()}
    ids, linked = _jaccard_links(texts)
    assert linked.sum() > 100
    roots = _components(ids, linked)
    assert found == {i: (int(n), c, i == c) for i, n, c in zip(ids, linked.sum(axis=1), roots)} | {910: (0, 910, True)}


def test_repeated_rows_and_empty_table_of_texts(spark):
    frame = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, link_texts(frame).select("doc_id", "n_links", "component_id").collect())) == [
        (1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert link_texts(frame.limit(0)).count() == 0


def test_prefixes_are_shortened_until_the_recall_is_reached():
    length = prefix_length(0.8, trees=24, depth=10, recall=0.999)
    assert 1 - (1 - 0.8 ** length) ** 24 >= 0.999 > 1 - (1 - 0.8 ** (length + 1)) ** 24


@pytest.mark.parametrize("size", [1, 700.0])
def test_top_k_matches_brute_force(spark, size):
    draw = np.random.default_rng(3)
    vectors = np.round(draw.normal(size=(300, 40)), 1) * size
    vectors[50:60] = vectors[40]        # ties go to the smaller id
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (1010, [None] * 40), (1020, [float("inf")] * 40)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("asks", F.lit("clash"))
    found = {tuple(r) for r in search_top_k(frame, "vec_id % 10 = 0", tile_rows=64, tile_queries=16).collect()}
    whole = np.floor(256 * vectors).astype(np.int64)
    expected = set()
    for query in range(0, 300, 10):
        score = whole @ whole[query]
        best = [k for k in np.lexsort((np.arange(300), -score)) if k != query][:5]
        expected |= {(query, rank, int(k), int(score[k])) for rank, k in enumerate(best, 1)}
    assert found == expected


def test_top_k_with_fewer_candidates_than_k(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [0.5])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in search_top_k(frame, "vec_id = 0").orderBy("rank").collect()] == [
        (0, 1, 1, 256 * 512), (0, 2, 2, 256 * 128)]
    assert search_top_k(frame.limit(0), "vec_id = 0").count() == 0
