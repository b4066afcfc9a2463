"""A manifest of a dataset as a hash tree, with a proof for every record.

Each record is a leaf.  Leaves are ordered within their group, and every ``fanout``
neighbours are hashed into a node, level by level, up to the group's root; the
groups' roots form a tree of their own in the same way.  A record's proof is what its
ancestors were hashed from besides itself, so whoever holds the root can check one
record without reading any other.

Leaves are dealt into aligned blocks of a fixed size, each of which builds its own
subtree.  Blocks then exchange roots like the stages of a butterfly network: in each
round a block asks one block of every neighbouring subtree for its node, and hashes
their common ancestor itself.  All blocks below an ancestor compute it, and thereby
hold the upper part of their proofs; nothing is sent back down the tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.common import read_table
from wattlake.session import checkpointed, shuffle_partitions

BLOCK_LEVELS = 4
# For each level what comes before a node among those it is hashed with, and what comes after it.
PROOF = "array<struct<before:string,after:string>>"


def record_hash(*columns: Column) -> Column:
    """SHA-256 of a record's values, each with its length in bytes; a null differs from every text."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _subtree(leaves: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """Nodes of each level over some leaves, up to a level or (None) to where one node is left."""
    tree = [leaves]
    while len(tree) <= levels if levels is not None else len(tree[-1]) > 1:
        below = tree[-1]
        tree.append([sha256("".join(below[k:k + fanout]).encode()).hexdigest() for k in range(0, len(below), fanout)])
    return tree


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves (``grp``, ``key``, ``leaf``, more) with their ``place`` in the group and its ``total``.

    Rows are sorted in ranges of the whole order, so that a large group spreads
    over many tasks.  Only the number of rows per range and group is summed up.
    """
    order = ["grp", "key", "leaf"]
    ranges = leaves.repartitionByRange(shuffle_partitions(leaves.sparkSession), *order)
    # The id counts the rows of a partition from its number times 2 ** 33 on.
    rows = checkpointed(ranges.sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    rows = rows.withColumn("range", F.shiftright("at", 33))
    group = Window.partitionBy("grp")
    before = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("grp", "range").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        F.col("grp").alias("_grp"), F.col("range").alias("_range"), F.sum("n").over(group).alias("total"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(spans, (F.col("range") == F.col("_range")) & F.col("grp").eqNullSafe(F.col("_grp"))).withColumn(
        "place", F.col("at") + F.col("shift")).drop("at", "range", "shift", "_grp", "_range")


def _exchanged(blocks: DataFrame, fanout: int) -> DataFrame:
    """Block roots (``grp``, ``block``, ``blocks``, ``node``) climbed to the group's root, with the upper proofs."""
    held = checkpointed(blocks.withColumn("proof", F.array().cast(PROOF)))
    most, span = held.agg(F.max("blocks")).first()[0] or 0, 1
    while span < most:
        # Subtrees hold `span` blocks each; the last of a group may hold fewer, which then answer for the missing.
        start = F.expr(f"block div {span * fanout} * {span * fanout} + digit * {span}")
        asks = held.withColumn("digit", F.explode(F.sequence(F.lit(0), F.lit(fanout - 1)))).withColumn(
            "start", start).where("start < blocks").withColumn(
            "asked", F.expr(f"start + block % {span} % least({span}, blocks - start)"))
        nodes = held.select(F.col("grp").alias("_grp"), F.col("block").alias("asked"), F.col("node").alias("answer"))
        met = asks.join(nodes, (asks["asked"] == nodes["asked"]) & asks["grp"].eqNullSafe(nodes["_grp"]))
        run = F.transform(F.array_sort("run"), lambda x: x["answer"])
        own = F.expr(f"block div {span} % {fanout}").cast("int")
        level = F.struct(_joined(F.slice("nodes", F.lit(1), "own")).alias("before"),
                         _joined(F.slice("nodes", F.col("own") + 2, F.lit(fanout))).alias("after"))
        grows = F.col("blocks") > span
        held = checkpointed(met.groupBy("grp", "block", "blocks", "node").agg(
            F.any_value("proof").alias("proof"), F.collect_list(F.struct("digit", "answer")).alias("run"),
        ).withColumn("nodes", run).withColumn("own", own).select(
            "grp", "block", "blocks", F.when(grows, F.sha2(_joined("nodes"), 256)).otherwise(F.col("node")).alias("node"),
            F.when(grows, F.concat("proof", F.array(level))).otherwise(F.col("proof")).alias("proof")))
        span *= fanout
    return held


def _proved(leaves: DataFrame, fanout: int, nested: bool) -> DataFrame:
    """Leaves (``grp``, ``key``, ``leaf``, ``row``) with ``subroot``, ``root`` and ``proof``."""
    size = fanout ** BLOCK_LEVELS
    placed = _placed(leaves).withColumn("block", F.expr(f"place div {size}"))

    def tree(table: pa.Table) -> list[list[str]]:
        levels = BLOCK_LEVELS if table.column("total")[0].as_py() > size else None
        return _subtree(table.column("leaf").to_pylist(), fanout, levels)

    def top(table: pa.Table) -> pa.Table:
        root = tree(table.sort_by("place"))[-1][0]
        return table.slice(0, 1).select(["grp", "block", "total"]).append_column("node", pa.array([root]))

    def finish(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        *below, _ = tree(table)
        upper = above.column("proof")[0].as_py()
        before, after = [], []
        for leaf in range(table.num_rows):
            for nodes in below:
                run, own = leaf - leaf % fanout, leaf % fanout
                before.append("".join(nodes[run:run + own]))
                after.append("".join(nodes[run + own + 1:run + fanout]))
                leaf //= fanout
            before += [level["before"] for level in upper]
            after += [level["after"] for level in upper]
        levels = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        offsets = np.arange(table.num_rows + 1, dtype=np.int32) * (len(below) + len(upper))
        roots = {c: pa.array(above.column(c).to_pylist() * table.num_rows, pa.string()) for c in ("subroot", "root")}
        return pa.table({"row": table.column("row"), "leaf": table.column("leaf"), **roots,
                         "proof": pa.ListArray.from_arrays(offsets, levels)})

    keys = {f.name: f.dataType.simpleString() for f in placed.schema.fields}
    blocks = placed.select("grp", "block", "total", "place", "leaf").groupBy("grp", "block").applyInArrow(
        top, f"grp {keys['grp']}, block long, total long, node string")
    above = _exchanged(blocks.withColumn("blocks", F.expr(f"(total + {size - 1}) div {size}")), fanout)
    above = above.select("grp", "block", F.col("node").alias("subroot"), F.col("node").alias("root"), "proof")
    if nested:
        roots = above.where("block = 0").select(F.lit(0).alias("grp"), F.col("grp").alias("key"),
                                                F.col("root").alias("leaf"), F.struct("grp").alias("row"))
        whole = _proved(roots, fanout, nested=False).select(
            F.col("row.grp").alias("_grp"), F.col("root").alias("_root"), F.col("proof").alias("_proof"))
        above = above.join(whole, F.col("grp").eqNullSafe(F.col("_grp"))).select(
            "grp", "block", "subroot", F.col("_root").alias("root"), F.concat("proof", "_proof").alias("proof"))
    return placed.select("grp", "block", "total", "place", "leaf", "row").groupBy("grp", "block").cogroup(
        above.groupBy("grp", "block")).applyInArrow(
        finish, f"row {keys['row']}, leaf string, subroot string, root string, proof {PROOF}")


def build_manifest(records: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf",
                   keep: Sequence[str] = (), fanout: int = 8) -> DataFrame:
    """The hash tree over all records, as one row per record with its proof.

    ``leaf_col`` holds each record's hash (see ``record_hash``).  Returns the id
    column, those in ``keep``, ``leaf``, ``subroot`` (the root of the record's
    group), ``root`` and ``proof``, which ``fold_proof`` checks.  Leaves ascend by id
    within a group, groups by name in UTF-8 order.  A null id or group comes before
    all others; rows of one id are ordered by their hash.  A table without rows
    gives none.  Columns not named are ignored.
    """
    rows = records.select(F.col(group_col).alias("grp"), F.col(id_col).alias("key"), F.col(leaf_col).alias("leaf"),
                          F.struct(id_col, *keep).alias("row"))
    return _proved(rows, fanout, nested=True).select("row.*", "leaf", "subroot", "root", "proof")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, tried out on a third of them with their capitals lowered.

    The change shows in each of these documents that holds a capital letter.
    """
    docs = read_table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    lowered = record_hash(*map(F.col, columns), F.translate("text", capitals, capitals.lower()))
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    records = docs.select("doc_id", "lang", record_hash(*map(F.col, columns), F.col("text")).alias("hash"),
                          F.when(changed, lowered).alias("changed"))
    found = build_manifest(records, leaf_col="hash", keep=["changed"])
    siblings = F.transform("proof", lambda level: F.concat(level["before"], level["after"]))
    return found.withColumn("folded_root", fold_proof(F.coalesce("changed", "leaf"), F.col("proof"))).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(_joined(siblings), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
