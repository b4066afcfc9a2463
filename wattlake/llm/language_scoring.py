"""Cross-entropy difference: how much more a text resembles a target than the corpus at large.

Two bigram models share one vocabulary and one smoothing.  The target model
counts the chosen documents, the background model all documents; the background's
counts are scaled to the target's total, so both are smoothed alike.  A text's
score is its loss per token under the target model minus that under the
background model: the lower, the closer to the target.

Every word and every pair of neighbours has a count of its own, under a 64-bit
key.  The counts grow with the corpus and stay spread over the cluster, cut into
ranges of keys.  Rows that move between tasks hold many keys each: a task sums its
texts' keys first and sends one row per range, so a frequent pair is sent once a
task.  Texts are scored in chunks.  A chunk asks each range for the counts of its
distinct keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.common import read_table
from wattlake.llm.jaccard_join import MULTIPLIER
from wattlake.session import checkpointed

# Bytes of words: ASCII letters, digits and underscores, and all of any other character.
IN_WORD = np.array([b > 127 or chr(b).isalnum() or b == ord("_") for b in range(256)])
FACTORS = np.random.default_rng(11).integers(0, 2 ** 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ONE = np.uint64(1)
SUMMED_KEYS = 4_000_000     # keys a task gathers before it sums and sends them
RANGE_BYTES = 1 << 21       # text whose keys share a range
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def word_codes(text: str) -> np.ndarray:
    """Hash of each lower-cased word: the sum of its bytes, each times a factor for its place."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    places = np.flatnonzero(IN_WORD[data])
    if not len(places):
        return np.zeros(0, np.uint64)
    starts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    within = np.arange(len(places)) - np.repeat(starts, np.diff(starts, append=len(places)))
    return np.add.reduceat(data[places] * FACTORS[within % len(FACTORS)], starts) * MULTIPLIER


def text_keys(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a text's words, with a start mark first, and of its pairs of neighbours.

    Keys of words are odd, keys of pairs even.
    """
    codes = np.concatenate([np.ones(1, np.uint64), word_codes(text)])
    pairs = ((codes[:-1] * MULTIPLIER) ^ codes[1:]) * MULTIPLIER
    return codes | ONE, (pairs ^ (pairs >> np.uint64(32))) & ~ONE


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte of their places, so that small ones take little room."""
    planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data), dtype=np.uint64)


def _summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys and the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], *(np.add.reduceat(n[order], starts) for n in counts)


def _ranges(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The ranges that sorted keys fall in, and where."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for start, end in zip(edges, edges[1:]):
        yield int(part[start]), slice(start, end)


@dataclass
class ContrastModel:
    """Counts of all words and pairs in the target and in all documents, and their totals."""

    counts: DataFrame           # a row for each range of keys: part, keys, target, everything
    bits: int                   # leading bits of a key that tell its range
    vocabulary: int
    totals: tuple[int, int]     # words in the target and in all documents
    strength: float = 4.0

    def losses(self):
        """A function from counts of the words before, the words and the pairs to losses under both models."""
        totals, vocabulary, strength = np.maximum(self.totals, 1.0), max(self.vocabulary, 1), self.strength
        scale = totals[0] / totals

        def losses(before: np.ndarray, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
            chance = (words * scale + 0.5) / (totals[0] + 0.5 * vocabulary)
            # ln P(word | before) = ln(pairs + strength * chance) - ln(words before + strength)
            return np.log(before * scale + strength) - np.log(pairs * scale + strength * chance)
        return losses


COUNTS = "part int, keys binary, target binary, everything binary"


def text_bytes(docs: DataFrame, text_col: str = "text") -> int:
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def learn_contrast(docs: DataFrame, is_target: str, text_col: str = "text", size: int | None = None) -> ContrastModel:
    """Count words and pairs of all documents, and of those that meet ``is_target``.

    Ranges grow in number with the text, so that a range holds about as many keys at
    every size; they don't depend on how the work is dealt out.  ``size``: bytes of
    text, counted if not given.
    """
    bits = max(1, ((text_bytes(docs, text_col) if size is None else size) // RANGE_BYTES).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        chosen: list[np.ndarray] = []
        size = 0

        def send() -> Iterator[pa.RecordBatch]:
            flags = np.repeat(np.array(chosen, np.uint64), [len(k) for k in held])
            keys, target, everything = _summed(np.concatenate(held), flags, np.ones(len(flags), np.uint64))
            rows = [(part, _pack_keys(keys[at]), _pack(target[at]), _pack(everything[at]))
                    for part, at in _ranges(keys, bits)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 3])],
                ["part", "keys", "target", "everything"])

        for batch in batches:
            for target, text in zip(batch.column("target").to_pylist(), batch.column("text")):
                held.append(np.concatenate(text_keys(text.as_py())))
                chosen.append(target)
                size += len(held[-1])
                if size >= SUMMED_KEYS:
                    yield from send()
                    held, chosen, size = [], [], 0
        if held:
            yield from send()

    def merge(table: pa.Table) -> pa.Table:
        keys = np.concatenate([_unpack_keys(k) for k in table.column("keys").to_pylist()])
        keys, target, everything = _summed(keys, *(
            np.concatenate([_unpack(n) for n in table.column(c).to_pylist()]) for c in ("target", "everything")))
        word = (keys & ONE).astype(bool)
        return pa.table({
            "part": pa.array([table.column("part")[0].as_py()], pa.int32()), "keys": [_pack_keys(keys)],
            "target": [_pack(target)], "everything": [_pack(everything)], "words": [int(word.sum())],
            "target_words": [int(target[word].sum())], "all_words": [int(everything[word].sum())]})

    # Once the counts are written, what was shuffled for them only takes up disk.
    conf = docs.sparkSession.conf
    before = conf.get(DROP_SHUFFLES)
    conf.set(DROP_SHUFFLES, "true")
    try:
        rows = docs.select(F.coalesce(F.expr(is_target), F.lit(False)).alias("target"),
                           F.col(text_col).alias("text")).where("text IS NOT NULL")
        counts = checkpointed(rows.mapInArrow(count, COUNTS).groupBy("part").applyInArrow(
            merge, f"{COUNTS}, words long, target_words long, all_words long"))
    finally:
        conf.set(DROP_SHUFFLES, before)
    words, target, everything = (n or 0 for n in counts.agg(
        F.sum("words"), F.sum("target_words"), F.sum("all_words")).first())
    return ContrastModel(counts.select("part", "keys", "target", "everything"), bits, words, (target, everything))


def _chunk_keys(texts: pa.ChunkedArray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    found = [text_keys(text.as_py() or "") for text in texts]
    return [f[0] for f in found], [f[1] for f in found]


def score_texts(docs: DataFrame, model: ContrastModel, id_col: str = "doc_id", text_col: str = "text",
                chunk_chars: int = 8_000_000) -> DataFrame:
    """Losses per token of each text and their difference.

    Returns one row per input row: the id column, ``n_tokens``, ``target_loss``,
    ``background_loss`` and ``score``.  A text that is null or has no word has 0
    tokens and null losses.  Null and repeated ids are passed on; other columns
    are ignored.  ``chunk_chars``: about how much text is scored at a time.
    """
    bits, losses = model.bits, model.losses()

    def ask(table: pa.Table) -> pa.Table:
        words, pairs = _chunk_keys(table.column("text"))
        keys = np.sort(np.concatenate(words + pairs))     # much faster than np.unique
        keys = keys[np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])]
        rows = [(part, _pack_keys(keys[at])) for part, at in _ranges(keys, bits)]
        return pa.table({"part": pa.array([r[0] for r in rows], pa.int32()), "asked": [r[1] for r in rows],
                         "chunk": pa.array([table.column("chunk")[0].as_py()] * len(rows), pa.int64())})

    def answer(asked: pa.Table, counts: pa.Table) -> pa.Table:
        keys, *known = (np.zeros(1, np.uint64),) * 3
        if counts.num_rows:
            keys = _unpack_keys(counts.column("keys")[0].as_py())
            known = [_unpack(counts.column(c)[0].as_py()) for c in ("target", "everything")]
        found: dict[str, list[bytes]] = {"target": [], "everything": []}
        for data in asked.column("asked").to_pylist():
            wanted = _unpack_keys(data)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            for column, n in zip(found.values(), known):
                column.append(_pack(np.where(keys[at] == wanted, n[at], np.uint64(0))))
        return pa.table({"chunk": asked.column("chunk"), "part": asked.column("part"),
                         **{c: pa.array(v, pa.binary()) for c, v in found.items()}})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words, pairs = _chunk_keys(texts.column("text"))
        sizes = np.array([len(p) for p in pairs])
        # One sort finds the place of every word and pair among the chunk's distinct keys.
        places = np.unique(np.concatenate(words + pairs), return_inverse=True)[1].astype(np.int32)
        del words, pairs
        answers = answers.sort_by("part")
        counts = np.stack([np.concatenate([_unpack(n) for n in answers.column(c).to_pylist()])
                           for c in ("target", "everything")], axis=1).astype(np.float64)
        sums = np.zeros((len(sizes), 2))
        word, pair = 0, int(sizes.sum()) + len(sizes)       # a text has one more word than pairs, its start mark
        for k, size in enumerate(sizes.tolist()):
            if size:
                own, both = counts[places[word:word + size + 1]], counts[places[pair:pair + size]]
                sums[k] = losses(own[:-1], own[1:], both).mean(axis=0)
            word, pair = word + size + 1, pair + size
        target, background = sums.T
        return pa.table([texts.column("id"), pa.array(sizes.astype(np.int64)),
                         *(pa.array(x, mask=sizes == 0) for x in (target, background, target - background))],
                        ["id", "n_tokens", "target_loss", "background_loss", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chunks = max(1, (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // chunk_chars)
    # Chunks depend on the rows alone, so that the keys asked for are those of the texts scored.
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)))
    asked = dealt.groupBy("chunk").applyInArrow(ask, "part int, asked binary, chunk long")
    answers = asked.groupBy("part").cogroup(model.counts.groupBy("part")).applyInArrow(
        answer, "chunk long, part int, target binary, everything binary")
    kind = rows.schema["id"].dataType.simpleString()
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"id {kind}, n_tokens long, target_loss double, background_loss double, score double") \
        .withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by its likeness to those labelled as of good quality."""
    docs = read_table(spark, folder, "documents")
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good"))
    # Labels grow with the documents, so the join is planned as a shuffle at every size.
    labelled = docs.select("doc_id", "text").join(good.distinct().hint("merge"), "doc_id", "left")
    return score_texts(docs, learn_contrast(labelled, "good", size=text_bytes(docs)))
