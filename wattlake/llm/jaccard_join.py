"""Near-duplicate texts: a self-join on the Jaccard similarity of five-word shingles.

Candidates share a prefix of a MinHash signature.  Two texts of similarity s share
a prefix of length d in one of the signatures with probability s^d.  The length is
the longest at which all signatures together reach the target recall for texts
exactly at the threshold.  It is the same for all texts: prefixes that stay longer
where many texts match would lose links between the texts that match there.

Texts that share a prefix are linked to the smallest text with that prefix, and
the connected groups of those links are verified exactly: a group's texts are
dealt into chunks of bounded size, and tasks compare two chunks at a time on the
full shingle sets.  No pair is written out.  A tile returns each text's number
of links and the smallest text it reaches there.  Texts with equal shingle sets
are one class and are compared once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.common import connected_components, local_roots, read_table, tile_keys
from wattlake.session import checkpointed

WORD = re.compile(r"\w+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED_WORDS = 500_000      # word hashes a task keeps at hand


class _WordHashes(dict):
    """Hash of each word; forgets all when full, so memory stays bounded."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


_hashes = _WordHashes()


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def shingles(text: str, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``words`` lower-cased words.

    A shorter text is one shingle; a text with no word is its own characters.
    """
    found = WORD.findall(text.lower()) or [text]
    codes = word_hashes(found)
    count = max(1, len(codes) - words + 1)
    mixed = np.full(count, min(len(codes), words), np.uint64)
    for k in range(min(words, len(codes))):
        mixed = (mixed * MULTIPLIER) ^ codes[k:k + count]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * MULTIPLIER)


def prefix_length(threshold: float, trees: int, depth: int, recall: float) -> int:
    """The longest prefix at which texts at the threshold still meet with the target recall."""
    length = depth
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def prefix_hashes(values: np.ndarray, trees: int, length: int) -> np.ndarray:
    """One hash per tree of the first ``length`` MinHash values of that tree's signature."""
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 2 ** 31, (trees * length, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 2 ** 32, (trees * length, 1), dtype=np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(trees * length, 2 ** 32 - 1, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(lowest, (short[at:at + 4096] * factors + shifts).min(axis=1), out=lowest)
    key = np.arange(trees, dtype=np.uint64)
    for level in lowest.reshape(trees, length).T:
        key = (key ^ level) * MULTIPLIER
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def _signatures(words: int, trees: int, length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, keys = [], [], []
            for text in batch.column("text"):
                values = shingles(text.as_py(), words)
                digests.append(xxhash.xxh3_128_digest(values.tobytes()))
                sizes.append(len(values))
                keys.append(prefix_hashes(values, trees, length))
            flat = pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * trees, flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), lists],
                ["id", "digest", "size", "keys"])
    return sign


def similar_pairs(first: list[np.ndarray], second: list[np.ndarray] | None,
                  threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose shingle sets have at least the threshold's Jaccard similarity.

    ``second`` None compares the first list with itself, each pair once.  Counts
    of common shingles are products of 0/1 matrices over blocks of shingles, for
    those shingles that more than one text holds.
    """
    sets = first + (second or [])
    sizes = np.array([len(s) for s in sets], np.int64)
    codes, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    owner, shared = np.repeat(np.arange(len(sets)), sizes), count > 1
    rank = np.cumsum(shared) - 1
    use = shared[codes]
    owner, codes = owner[use], rank[codes[use]]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    cut, width = len(first), 2048
    common = np.zeros((cut, len(sets) - cut if second else cut), np.float32)
    for start in range(0, int(shared.sum()), width):
        lo, hi = np.searchsorted(codes, (start, start + width))
        grid = np.zeros((len(sets), min(width, int(shared.sum()) - start)), np.float32)
        grid[owner[lo:hi], codes[lo:hi] - start] = 1
        common += grid[:cut] @ (grid[cut:] if second else grid).T
    other = sizes[cut:] if second else sizes
    alike = common >= threshold * (sizes[:cut, None] + other[None, :] - common) - 1e-6 * (common + 1)
    alike &= common > 0
    return np.nonzero(alike if second else np.triu(alike, 1))


def _verify(words: int, threshold: float):
    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by([("grp", "ascending"), ("id", "ascending")])
        ids, copies, side, group = (np.asarray(table.column(c)) for c in ("id", "copies", "side", "grp"))
        texts, digests = table.column("text"), table.column("digest")
        same = table.column("a")[0].as_py() == table.column("b")[0].as_py()
        out: dict[str, list[np.ndarray]] = {"id": [], "links": [], "root": []}
        edges = np.flatnonzero(np.diff(group, prepend=group[0] - 1, append=group[-1] + 1))
        for start, end in zip(edges, edges[1:]):
            rows, sets = [], []
            for k in range(start, end):
                values = shingles(texts[k].as_py(), words)
                # A repeated id can bring another row's text, or the same text twice.
                if xxhash.xxh3_128_digest(values.tobytes()) == digests[k].as_py() and (
                        not rows or ids[rows[-1]] != ids[k]):
                    rows.append(k)
                    sets.append(values)
            at = np.array(rows, np.int64)
            if same:
                i, j = similar_pairs(sets, None, threshold) if len(sets) > 1 else (at[:0], at[:0])
            else:
                one, two = np.flatnonzero(side[at] == 0), np.flatnonzero(side[at] == 1)
                if not len(one) or not len(two):
                    continue
                i, j = similar_pairs([sets[x] for x in one], [sets[x] for x in two], threshold)
                i, j = one[i], two[j]
            links = np.bincount(i, copies[at[j]], len(at)) + np.bincount(j, copies[at[i]], len(at))
            linked = links > 0
            out["id"].append(ids[at[linked]])
            out["links"].append(links[linked].astype(np.int64))
            out["root"].append(ids[at[local_roots(len(at), i, j)[linked]]])
        return pa.table({k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in out.items()})
    return verify


def link_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
               words: int = 5, trees: int = 24, depth: int = 10, recall: float = 0.999,
               tile_rows: int = 1024, tile_shingles: int = 400_000) -> DataFrame:
    """Links and link components among texts with Jaccard similarity >= ``threshold``.

    Returns one row per input row: the id column, ``class_id`` (smallest id with
    an equal shingle set), ``n_links`` (other rows linked directly, copies
    included), ``component_id`` (smallest id reachable by links) and ``kept``
    (whether the row is that one).  A null text or id links with nothing.  Texts
    shorter than ``words`` words link when their words are equal, texts without
    words when they are equal.  Repeated rows count as copies.  Other columns
    are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    usable = rows.where("id IS NOT NULL AND text IS NOT NULL")
    length = prefix_length(threshold, trees, depth, recall)
    signed = checkpointed(usable.mapInArrow(
        _signatures(words, trees, length), "id long, digest binary, size long, keys array<long>"))
    classes = checkpointed(signed.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.max("size").alias("size"),
        F.first("keys").alias("keys")))

    # Texts with a common prefix, each tied to the smallest of them.
    entries = classes.select("id", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(
        entries.join(shared, "key").select(F.col("id").alias("a"), F.col("least").alias("b")))

    # Groups are dealt into chunks of bounded size; small groups share a task.
    members = checkpointed(classes.drop("keys").join(groups, "id"))
    totals = members.groupBy("root").agg(F.ceil(F.greatest(
        F.count("*") / tile_rows, F.sum("size") / tile_shingles)).cast("int").alias("chunks"))
    bundles = max(1, int((members.agg(F.sum("size")).first()[0] or 0) * 2 // tile_shingles))
    tiles = members.join(totals, "root").withColumn(
        "chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")).select(
        "id", "copies", "digest", F.col("root").alias("grp"),
        F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("root"), F.lit(bundles)))
        .otherwise(-F.col("root") - 1).alias("task"),
        F.explode(tile_keys([F.col("root")], F.col("chunk"), F.col("chunks"))).alias("tile"))
    texts = usable.join(tiles.select("id", "copies", "digest", "grp", "task", "tile.a", "tile.b", "tile.side"), "id")
    found = checkpointed(texts.groupBy("task", "a", "b").applyInArrow(
        _verify(words, threshold), "id long, links long, root long"))

    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(roots, "id", "left")
    merged = classes.select("id", "digest", "copies").join(links, "id", "left").select(
        "digest", F.col("id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
    linked = signed.select("id", "digest").join(merged, "digest").select(
        F.col("id").alias(id_col), "class_id", "n_links", "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"))
    alone = rows.where("id IS NULL OR text IS NULL").select(
        F.col("id").alias(id_col), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
        F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    return linked.unionByName(alone)


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links among all texts of the documents table."""
    return link_texts(read_table(spark, folder, "documents"))
