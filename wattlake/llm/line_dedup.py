"""Incremental, reversible removal of lines that many documents repeat.

An index keeps two tables in a shared folder.  ``references`` is exact: one row
for each line key and document, with +1 when the document came and -1 when it
was deleted.  ``filters`` holds one cuckoo filter per shard with the keys that
enough documents hold.  Cuckoo filters can forget, so inserting and deleting
documents only touches the keys whose count crosses the limit.

Cleaning documents asks the filters first.  The few lines that may be repeated
are then looked up in the exact counts, so a false hit of a filter costs a lookup
and never a line.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake.llm.common import read_table
from wattlake.session import scratch_dir

BLANK = " \t\n\v\f\r"
SLOTS, LOAD = 4, 0.8


class CuckooFilter:
    """A set of 64-bit keys, kept as 16-bit fingerprints in one of two buckets each.

    It may take a stranger for a member, never a member for a stranger.  A full
    filter grows by another table.
    """

    def __init__(self, tables: list[np.ndarray] | None = None):
        self.tables = tables or []

    @staticmethod
    def load(data: bytes | None) -> CuckooFilter:
        return CuckooFilter([*np.load(io.BytesIO(data)).values()] if data else None)

    def dump(self) -> bytes:
        np.savez(out := io.BytesIO(), *self.tables)
        return out.getvalue()

    @staticmethod
    def _other(table: np.ndarray, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark.astype(np.int64) * 0x5BD1E995) & (len(table) - 1))

    @classmethod
    def _places(cls, table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        mark = (keys >> np.uint64(48)).astype(np.uint16)
        mark[mark == 0] = 1
        bucket = (keys & np.uint64(len(table) - 1)).astype(np.int64)
        return mark, bucket, cls._other(table, mark, bucket)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            mark, one, two = self._places(table, keys)
            found |= (table[one] == mark[:, None]).any(axis=1) | (table[two] == mark[:, None]).any(axis=1)
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add keys that it doesn't hold yet."""
        if not len(keys):
            return
        if not self.tables or np.count_nonzero(self.tables[-1]) + len(keys) > LOAD * self.tables[-1].size:
            need = max(len(keys), 2 * sum(t.size for t in self.tables[-1:])) / (SLOTS * LOAD)
            self.tables.append(np.zeros((1 << max(4, int(np.ceil(np.log2(need)))), SLOTS), np.uint16))
        table = self.tables[-1]
        mark, bucket, _ = self._places(table, keys)
        for turn in range(1000):
            if not len(mark):
                return
            order = np.argsort(bucket, kind="stable")
            mark, bucket = mark[order], bucket[order]
            start = np.searchsorted(bucket, bucket)
            rank = np.arange(len(bucket)) - start
            free = table[bucket] == 0
            fits = rank < free.sum(axis=1)
            slot = np.argsort(~free[fits], axis=1, kind="stable")[np.arange(fits.sum()), rank[fits]]
            table[bucket[fits], slot] = mark[fits]
            mark, bucket, rank = mark[~fits], bucket[~fits], rank[~fits]
            # The first of each full bucket takes a slot; whatever was there moves on, like the others.
            kicks = np.r_[True, bucket[1:] != bucket[:-1]] if len(bucket) else np.zeros(0, bool)
            if turn and len(bucket):
                at = (bucket[kicks], np.full(kicks.sum(), turn % SLOTS))
                mark[kicks], table[at] = table[at].copy(), mark[kicks].copy()
            bucket = self._other(table, mark, bucket)
        raise RuntimeError("a cuckoo filter under its load limit could not place a key")

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that were added.

        Keys with equal marks in one table share both buckets, so each may take the
        other's mark.  A mark that several tables hold may be another key's.  It
        stays, which costs a lookup now and then but never a member.
        """
        places = [self._places(table, keys) for table in self.tables]
        held = np.array([((table[one] == mark[:, None]) | (table[two] == mark[:, None])).any(axis=1)
                         for table, (mark, one, two) in zip(self.tables, places)])
        for table, own, place in zip(self.tables, held, places):
            for mark, *buckets in zip(*(part[own & (held.sum(axis=0) == 1)] for part in place)):
                for bucket in buckets:
                    if (found := table[bucket] == mark).any():
                        table[bucket, np.argmax(found)] = 0
                        break


def line_key(line: str, shortest: int) -> bytes | None:
    """Digest of a line without outer blanks, A-Z in lower case; None if it is too short to count."""
    bare = line.strip(BLANK)
    return xxhash.xxh3_128_digest(bare.encode("utf-8", "surrogatepass").lower()) if len(bare) >= shortest else None


def _line_keys(shortest: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                own = {line_key(line, shortest) for line in (text.as_py() or "").split("\n")} - {None}
                ids += [doc] * len(own)
                found += own
            pairs = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({"hi": pairs[:, 0], "lo": pairs[:, 1], "id": pa.array(ids, pa.int64())})
    return keys


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that their shard's filter holds; the filter comes before its lines."""
    held: CuckooFilter | None = None
    for batch in batches:
        filters, hi = batch.column("filter"), batch.column("hi").to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.asarray(filters.is_valid()))
        for start, end in zip([0, *(starts + 1)], [*starts, batch.num_rows]):
            if start:
                held = CuckooFilter.load(filters[int(start) - 1].as_py())
            if held and end > start:
                seen = held.holds(hi[start:end].astype(np.int64))
                yield batch.slice(start, end - start).filter(pa.array(seen)).select(["hi", "lo", "id"])


def _rewrite(shortest: int):
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, dropped, kept = [], [], []
            for text, keys in zip(batch.column("text"), batch.column("drop")):
                lines = (text.as_py() or "").split("\n")
                left = lines
                if keys.is_valid:
                    gone = {struct.pack("<qq", key["hi"], key["lo"]) for key in keys.as_py()}
                    left = [line for line in lines if line_key(line, shortest) not in gone]
                total.append(len(lines))
                dropped.append(len(lines) - len(left))
                kept.append("\n".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(total, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array(kept, pa.string())], ["row", "n_lines", "n_dropped", "text"])
    return rewrite


class LineIndex:
    """Line counts over the documents inserted and not deleted, in a folder all executors reach."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 3, shortest: int = 20,
                 shard_lines: int = 1_000_000, tasks: int = 256, changes: int = 0):
        """``changes``: how many insertions and deletions the folder already holds.

        The first insertion settles the number of shards: at least 16, and one for
        every ``shard_lines`` lines.  Shards are sliced for cleaning, so that it
        always has ``tasks`` parts or more.
        """
        self.spark, self.folder, self.changes = spark, folder.rstrip("/"), changes
        self.min_docs, self.shortest, self.shard_lines, self.tasks = min_docs, shortest, shard_lines, tasks

    @cached_property
    def shards(self) -> int:
        return max(16, self.references(1).count() // self.shard_lines)

    @property
    def slices(self) -> int:
        return -(-self.tasks // self.shards)

    def _shard(self):
        return F.pmod(F.col("lo"), F.lit(self.shards)).cast("int")

    def lines(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """``hi``, ``lo`` (key halves) and ``id``: one row per document and counted line."""
        rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        return rows.where("id IS NOT NULL").mapInArrow(_line_keys(self.shortest), "hi long, lo long, id long")

    def references(self, changes: int | None = None) -> DataFrame:
        paths = [f"{self.folder}/references/{n}" for n in range(self.changes if changes is None else changes)]
        return self.spark.read.schema("hi long, lo long, id long, sign int").parquet(*paths)

    def counts(self, references: DataFrame | None = None) -> DataFrame:
        """Per key: ``n_docs`` and ``last``, the largest id of a document that holds it."""
        held = (self.references() if references is None else references).groupBy("hi", "lo", "id").agg(
            F.sum("sign").alias("times")).where("times > 0")
        return held.groupBy("hi", "lo").agg(F.count("*").alias("n_docs"), F.max("id").alias("last"))

    def _change(self, rows: DataFrame) -> None:
        rows.write.mode("errorifexists").parquet(f"{self.folder}/references/{self.changes}")
        old = self.changes
        self.changes += 1
        changed = self.spark.read.parquet(f"{self.folder}/references/{old}")
        after = self.counts()
        if old:
            touched = changed.select("hi", "lo").distinct()
            before = self.counts(self.references(old))
            after = touched.join(after, ["hi", "lo"], "left").join(
                before.select("hi", "lo", F.col("n_docs").alias("had")), ["hi", "lo"], "left")
        else:
            after = after.withColumn("had", F.lit(0))
        now, then = (F.coalesce(c, F.lit(0)) >= self.min_docs for c in ("n_docs", "had"))
        moved = after.where(now != then).select(
            self._shard().alias("shard"), "hi", now.alias("enters"))
        schema = "shard int, filter binary"
        filters = self.spark.read.schema(schema).parquet(f"{self.folder}/filters/{old}") if old \
            else self.spark.createDataFrame([], schema)

        def update(kept: pa.Table, moves: pa.Table) -> pa.Table:
            held = CuckooFilter.load(kept.column("filter")[0].as_py() if kept.num_rows else None)
            keys, enters = (np.asarray(moves.column(c)) for c in ("hi", "enters"))
            held.remove(keys[~enters.astype(bool)])
            held.add(keys[enters.astype(bool)])
            shard = (kept if kept.num_rows else moves).column("shard")[0]
            return pa.table({"shard": pa.array([shard.as_py()], pa.int32()), "filter": [held.dump()]})

        filters.groupBy("shard").cogroup(moved.groupBy("shard")).applyInArrow(update, schema) \
            .write.mode("errorifexists").parquet(f"{self.folder}/filters/{self.changes}")

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        self._change(self.lines(docs, id_col, text_col).withColumn("sign", F.lit(1)))

    def delete(self, ids: DataFrame, id_col: str = "doc_id") -> None:
        """Take back everything the index learned from these documents."""
        gone = ids.select(F.col(id_col).cast("long").alias("id")).distinct()
        held = self.references().join(gone, "id").groupBy("hi", "lo", "id").agg(F.sum("sign").alias("times"))
        self._change(held.where("times > 0").select("hi", "lo", "id", (-F.col("times")).cast("int").alias("sign")))

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              keep: Sequence[str] = ()) -> DataFrame:
        """Documents without the lines that ``min_docs`` indexed documents hold, save in the last of these.

        Returns one row per input row: the id column, the columns in ``keep``,
        ``n_lines``, ``n_dropped`` and ``text``.  A null or empty text is one empty line.  A document with a
        null id is neither counted nor changed.  Rows that share an id are one
        document.  Other columns are ignored.
        """
        lines = self.lines(docs, id_col, text_col).select(
            self._shard().alias("shard"), F.pmod(F.xxhash64("id"), F.lit(self.slices)).cast("int").alias("slice"),
            "hi", "lo", "id", F.lit(None).cast("binary").alias("filter"))
        filters = self.spark.read.schema("shard int, filter binary").parquet(
            f"{self.folder}/filters/{self.changes}").select(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(self.slices - 1))).alias("slice"),
            *[F.lit(0).cast("long").alias(c) for c in ("hi", "lo", "id")], "filter")
        held = filters.select("shard", "slice")
        maybe = lines.join(F.broadcast(held), ["shard", "slice"], "left_semi").select(*lines.columns) \
            .unionByName(filters).repartition("shard", "slice") \
            .sortWithinPartitions("shard", "slice", F.desc_nulls_last("filter")) \
            .mapInArrow(_screen, "hi long, lo long, id long")
        repeated = self.counts().where(F.col("n_docs") >= self.min_docs)
        drop = maybe.join(repeated, ["hi", "lo"]).where("id <> last").groupBy("id").agg(
            F.collect_set(F.struct("hi", "lo")).alias("drop"))
        number = F.col(id_col).cast("long")
        rows = docs.select(number.alias("id"), F.col(text_col).alias("text"),
                           F.struct(number.alias(id_col), *keep).alias("row"))
        schema = StructType([rows.schema["row"]]).add("n_lines", "long").add("n_dropped", "long").add("text", "string")
        return rows.join(drop, "id", "left").mapInArrow(_rewrite(self.shortest), schema).select(
            "row.*", "n_lines", "n_dropped", "text")


def drop_repeated_lines(docs: DataFrame, keep: Sequence[str] = (), **options) -> DataFrame:
    """Index a set of documents in a fresh folder and clean them by it."""
    index = LineIndex(docs.sparkSession, scratch_dir(docs.sparkSession, "lines"), **options)
    index.insert(docs)
    return index.clean(docs, keep=keep)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of what is left of every document."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
