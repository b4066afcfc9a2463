"""Packing of tokenized documents into sequences of fixed capacity.

Only lengths matter for a good packing, and there are no more lengths than the
capacity.  So the plan is made from a histogram, in runs of documents of equal
length, and its size doesn't grow with the corpus.  At most two documents above a
third of the capacity fit into a sequence: these are matched greedily, each of
the longest with the longest that still fits beside it.  Shorter documents then
fill the gaps, longest first, each into the smallest gap that takes it.

Tasks number the documents of each length and read their place from the plan.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.common import read_table
from wattlake.session import checkpointed, shuffle_partitions

# A single space between two other characters always starts a new token.  Where blanks don't meet and no
# other mark comes before a comma or stop, so do these and line ends.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
CROWDED = re.compile(r"[\W_](?:[.,]|(?<=\s)\s)")
# How byte-level tokenizers cut a text before merging.
TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 600_000


def merge_ranks(tokenizer: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings by merge rank, and special tokens, of a byte-level BPE tokenizer's JSON definition."""
    spec = json.loads(tokenizer)
    vocabulary, special = spec["model"]["vocab"], {token["content"]: token["id"] for token in spec["added_tokens"]}
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    order = [vocabulary[a + b] for a, b in merges]
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or order != sorted(order):
        raise ValueError("the tokenizer is not a byte-level BPE with ids in the order of its merges")
    # Printable Latin-1 characters stand for their own bytes, characters from 256 on for the other bytes in turn.
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - shown))}
    return {bytes(map(byte.__getitem__, word)): n for word, n in vocabulary.items() if word not in special}, special


class WordTokens(dict):
    """Ids of words met so far, as packed 32-bit integers; forgets all when full."""

    def __init__(self, tokenizer: str):
        super().__init__()
        ranks, special = merge_ranks(tokenizer)
        self.encoding = tiktoken.Encoding("words", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def __missing__(self, part: str) -> bytes:
        if self.special.search(part):
            ids = self.encoding.encode(part, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(part)
        packed = array("I", ids).tobytes()
        if len(part) <= 64:
            self[part] = packed
        return packed

    @staticmethod
    def parts(text: str) -> list[str]:
        """A text in parts that are tokenized alike alone and together."""
        if "\0" in text or CROWDED.search(text):
            first, *rest = WORD_START.split(text)
            return [first, *[" " + part for part in rest]]
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").replace(".", "\0.").replace(",", "\0,").split("\0")

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, self.parts(text)))


def _tokens(tokenizer: str, kept: dict[int, WordTokens] = {}) -> WordTokens:
    """One tokenizer per definition and worker process."""
    key = hash(tokenizer)
    if key not in kept:
        kept.clear()
        kept[key] = WordTokens(tokenizer)
    return kept[key]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str,
                 text_col: str) -> DataFrame:
    """One row per piece of a tokenized document: its place, length and ids' checksum."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokens(tokenizer)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column("text")):
                ids = words.encode(text.as_py() or "") + end
                size = len(ids) // 4
                first = (size - 1) % capacity + 1       # only the first piece may be shorter
                cuts = [0, *range(first, size + 1, capacity)]
                for n, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append((n, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
            columns = np.array(pieces, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()),
                 *map(pa.array, columns[1:])], ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


class PackingPlan:
    """Where each document goes: ``runs[length]`` holds (first rank, first sequence, offset) in order of rank.

    The documents of a run go to consecutive sequences, all at the same offset.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.runs: dict[int, list[tuple[int, int, int]]] = {}
        self.left, self.used, self.capacity, self.sequences = dict(counts), {n: 0 for n in counts}, capacity, 0
        self.gaps: list[int] = []                            # sorted sizes of gaps
        self.open: dict[int, list[tuple[int, int]]] = {}     # gap -> (first sequence, how many)
        self._match_large()
        self._fill_gaps()

    def _place(self, length: int, sequence: int, count: int, offset: int) -> None:
        self.runs.setdefault(length, []).append((self.used[length], sequence, offset))
        self.used[length] += count
        self.left[length] -= count

    def _leave(self, gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in self.open:
                insort(self.gaps, gap)
            self.open.setdefault(gap, []).append((sequence, count))

    def _new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def _match_large(self) -> None:
        large = sorted(n for n in self.left if 3 * n > self.capacity)
        for length in reversed(large):
            while self.left[length]:
                fits = [n for n in large[:bisect_left(large, self.capacity - length + 1)] if self.left[n]]
                mate = fits[-1] if fits else 0
                count = self.left[length] if not mate else min(self.left[mate], self.left[length])
                if mate == length:
                    count = self.left[length] // 2
                    if not count:       # the last one of its length: try a shorter mate
                        mate, count = (fits[-2] if len(fits) > 1 else 0), 1
                start = self._new(count)
                self._place(length, start, count, 0)
                if mate:
                    self._place(mate, start, count, length)
                self._leave(self.capacity - length - mate, start, count)

    def _fill_gaps(self) -> None:
        for length in sorted((n for n in self.left if self.left[n]), reverse=True):
            while self.left[length]:
                at = bisect_left(self.gaps, length)
                if at == len(self.gaps):
                    fit = self.capacity // length
                    count = -(-self.left[length] // fit)
                    self._leave(self.capacity, self._new(count), count)
                    continue
                gap = self.gaps[at]
                sequence, count = self.open[gap].pop()
                if not self.open[gap]:
                    del self.open[gap], self.gaps[at]
                # A sequence takes as many of this length as fit before the next one is begun.
                each = min(gap // length, self.left[length])
                filled = min(count, self.left[length] // each)
                for n in range(each):
                    self._place(length, sequence, filled, self.capacity - gap + n * length)
                self._leave(gap - each * length, sequence, filled)
                self._leave(gap, sequence + filled, count - filled)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the matching finds.

    Every document is its ids followed by ``end_id``; a null text has only the
    latter.  Only documents over the capacity are cut, into full pieces after a
    first one that may be shorter.  Returns one row per piece: the id column,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    Null and repeated ids are ordinary documents; other columns are ignored.
    """
    pieces = checkpointed(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col))
    salts = max(16, shuffle_partitions(docs.sparkSession))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(salts)).cast("int"))
    sizes = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = PackingPlan(counts, capacity)
    runs = {length: tuple(np.array(column, np.int64) for column in zip(*own)) for length, own in plan.runs.items()}

    # A document's rank among those of its length: ranks within a salt, after all smaller salts.
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own_rank = F.row_number().over(Window.partitionBy("length", "salt").orderBy("id", "piece")) - 1
    ranked = salted.withColumn("own_rank", own_rank).join(firsts, ["length", "salt"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("own_rank")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = np.asarray(batch.column("length")), np.asarray(batch.column("rank"))
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                first, start, at = runs[int(length)]
                run = np.searchsorted(first, ranks[own], "right") - 1
                sequence[own], offset[own] = start[run] + ranks[own] - first[run], at[run]
            kept = [batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)],
                                             ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    kind = pieces.schema["id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"id {kind}, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return pack_documents(read_table(spark, folder, "documents"), path)
