"""The dataset manifest against a hash tree built in one piece."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wattlake.llm import merkle_manifest
from wattlake.llm.merkle_manifest import build_manifest, document_manifest, fold_proof, record_hash


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root, and for each leaf all that its ancestors are hashed from besides itself."""
    proofs, nodes, at = [""] * len(leaves), leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for k, own in enumerate(at):
            run = own // fanout * fanout
            proofs[k] += "".join(n for i, n in enumerate(nodes[run:run + fanout], run) if i != own)
            at[k] = own // fanout
        nodes = [_hash(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout,block_levels", [(8, 4), (2, 1), (3, 2)])
def test_manifest_equals_a_tree_built_in_one_piece(spark, monkeypatch, fanout, block_levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", block_levels)
    rows = [(k, None if k % 7 == 0 else "é" if k % 11 == 0 else "en" if k % 90 else "one") for k in range(1, 160)]
    rows += [(None, "en"), (5, "en"), (5, "en"), (1000, "Z")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string").withColumn("root", F.lit("clash")).withColumn(
        "leaf", record_hash(F.col("doc_id"), F.col("lang")))
    found = build_manifest(docs, keep=["lang"], fanout=fanout).withColumn(
        "folded", fold_proof(F.col("leaf"), F.col("proof"))).collect()

    def leaf(row):
        return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])
    groups = {}
    for row in sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0))):
        groups.setdefault(row[1], []).append(leaf(row))
    trees = [_tree(leaves, fanout) for leaves in groups.values()]
    root, tops = _tree([t[0] for t in trees], fanout)
    expected = [(hashed, subroot, root, proof + top) for leaves, (subroot, proofs), top
                in zip(groups.values(), trees, tops) for hashed, proof in zip(leaves, proofs)]
    assert sorted((r["leaf"], r["subroot"], r["root"], "".join(p["before"] + p["after"] for p in r["proof"]))
                  for r in found) == sorted(expected)
    assert {r["folded"] for r in found} == {root}
    assert {r["doc_id"] for r in found} == {r[0] for r in rows}


def test_manifest_of_nothing_and_of_one_record(spark):
    docs = spark.createDataFrame([(1, None, "h")], "doc_id long, lang string, leaf string")
    assert build_manifest(docs.limit(0)).count() == 0
    assert [tuple(r) for r in build_manifest(docs).collect()] == [(1, "h", "h", "h", [])]


def test_changed_documents_do_not_verify(spark, scratch):
    rows = [(k, text, "en", None, k) for k, text in enumerate(["Aa", "aa", None, "É", "B"] * 20)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/manifest/documents.parquet")
    from zlib import crc32
    for r in document_manifest(spark, f"{scratch}/manifest").collect():
        changed = crc32(str(r["doc_id"]).encode()) % 3 == 0 and rows[r["doc_id"]][1] in ("Aa", "B")
        assert r["verified"] == (not changed) and (r["folded_root"] == r["root"]) == r["verified"]
