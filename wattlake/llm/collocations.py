"""Phrases whose words keep company, mined with Toivonen's sampling method.

A phrase is frequent only if the phrases within it are.  A sample proposes words and
pairs that may be frequent.  One pass over all texts then counts the proposals and their
negative border: every phrase that is no proposal although the two phrases one word
shorter in it are.  All single words count as border.  If a phrase of the border proves
frequent, longer phrases may have been missed, so a further pass counts those that its
discovery adds, until the border holds.  The sample only decides how many passes it
takes; all counts are exact.

Tasks know the proposals as a bit table of fixed size.  Phrases that share a bit with a
proposal are counted as well, which costs time but changes no result.  A task sums up
what it has read before its counts are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.common import read_table
from wattlake.session import checkpointed

STOPS = b".,;:!?\n\x0b\x0c\r"
# Lower-cases A-Z, turns stops into line ends and tabs into spaces.
PLAIN = bytes(10 if b in STOPS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
BLOCK_BITS = 1 << 15        # bits that Spark's bitmap aggregate puts in one value
ROWS_SENT = 1 << 16
FACTOR = 1_000_003          # odd, so that phrases of the same words in another order differ
MASK = (1 << 32) - 1


def _hashed(phrase: str, bits: int) -> str:
    """SQL for a phrase's place among the bits; ``_chunk_counts`` computes the same."""
    return (f"aggregate(split({phrase}, ' '), 0L, (h, word) -> "
            f"(h * {FACTOR} + crc32(CAST(word AS BINARY))) % {1 << bits})")


def _bit_table(phrases: DataFrame, bits: int) -> np.ndarray:
    """One bit for the hash of each phrase; the driver gets ``2 ** bits`` bits at most."""
    places = phrases.select(F.expr(_hashed("phrase", bits)).alias("bit")).distinct()
    blocks = places.repartition(F.expr(f"bit div {BLOCK_BITS}")).groupBy(
        F.expr(f"bit div {BLOCK_BITS}").alias("block")).agg(F.expr(f"bitmap_construct_agg(bit % {BLOCK_BITS})").alias("bits"))
    table = np.zeros(1 << (bits - 3), np.uint8)
    for row in blocks.collect():
        at = row["block"] * (BLOCK_BITS // 8)
        table[at:at + BLOCK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)[:len(table) - at]
    return table


def _holds(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (table[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, and for each word of the texts its number and that of the piece it stands in."""
    text = b"\n".join([*texts, b""]).translate(PLAIN)
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero((data == 32) | (data == 10))
    piece = np.cumsum(data[ends] == 10) - (data[ends] == 10)
    # Each word goes up to and with the space or line end behind it, so that words lie end to end as in an Arrow array.
    offsets = np.concatenate([[0], ends + 1]).astype(np.int32)
    spaced = pa.StringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(text.replace(b"\n", b" ")))
    full = np.diff(offsets) > 1
    found = spaced.filter(pa.array(full)).dictionary_encode()
    return pc.ascii_rtrim(found.dictionary, " "), found.indices.to_numpy().astype(np.int64), piece[full]


def _chunk_counts(texts: list[bytes], longest: int, known: np.ndarray | None,
                  counted: np.ndarray | None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases and their counts in some texts, length by length; an empty phrase counts all words.

    A phrase is counted if ``known`` (None: everything) holds all shorter phrases in it
    and ``counted``, what was known to the pass before, doesn't.
    """
    words, here, piece = _words(texts)
    if counted is None:
        yield pa.array([""]), np.array([len(here)])
        yield words, np.bincount(here, minlength=len(words))
    sums = np.fromiter((crc32(w.as_buffer()) for w in words), np.int64, len(words))
    phrases, last, places = words, np.arange(len(words)), sums
    done = np.ones(len(words), bool)    # what the passes before have counted
    # Where two neighbouring phrases of the current length start, of which the next ones are made.
    at = np.flatnonzero(piece[:-1] == piece[1:])
    for _ in range(1, longest):
        if known is not None and len(at):
            bits = 8 * len(known) - 1
            wanted = _holds(known, places & bits)
            at = at[wanted[here[at]] & wanted[here[at + 1]]]
        if not len(at):
            return
        pairs = pa.array(here[at] * len(phrases) + here[at + 1]).dictionary_encode()
        first, rest = np.divmod(pairs.dictionary.to_numpy(), len(phrases))
        numbers = pairs.indices.to_numpy()
        n, new = np.bincount(numbers), slice(None)
        if counted is not None:
            # A phrase that only shares its bit with a known one was counted, and extended, no earlier than its parts.
            done &= _holds(counted, places & bits)
            done = done[first] & done[rest]
            new = np.flatnonzero(~done)
        last = last[rest]
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(first)), words.take(pa.array(last)), " ")
        places = (places[first] * FACTOR + sums[last]) & MASK
        yield phrases if counted is None else phrases.take(pa.array(new)), n[new]
        here = np.full(len(here), -1)
        here[at] = numbers
        at = at[:-1][np.diff(at) == 1]


def _counts(texts: DataFrame, longest: int, known: np.ndarray | None = None, counted: np.ndarray | None = None,
            chunk_bytes: int = 6_000_000) -> DataFrame:
    """``grp``, ``phrase`` and ``n`` over all texts; see ``_chunk_counts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, list[bytes]] = defaultdict(list)
        size = 0

        def send() -> Iterator[pa.RecordBatch]:
            for group, chunk in held.items():
                for phrases, n in _chunk_counts(chunk, longest, known, counted):
                    groups = pa.repeat(pa.scalar(group, pa.string()), len(n))
                    rows = pa.RecordBatch.from_arrays([groups, phrases, pa.array(n, pa.int64())], ["grp", "phrase", "n"])
                    yield from (rows.slice(k, ROWS_SENT) for k in range(0, len(n), ROWS_SENT))

        for batch in batches:
            for group, text in zip(batch.column("grp").to_pylist(), batch.column("text").cast(pa.binary())):
                held[group].append(text.as_py())
                size += len(held[group][-1])
                if size >= chunk_bytes:
                    yield from send()
                    held.clear()
                    size = 0
        yield from send()

    return texts.mapInArrow(count, "grp string, phrase string, n long").groupBy("grp", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, min_count: int, longest: int, sample: float, filter_bits: int) -> DataFrame:
    """Exact counts of all phrases found at least so often; an empty phrase counts all words.

    ``texts`` holds ``grp`` and ``text``, neither of them null.
    """
    expected = min_count * sample
    least = max(2, int(expected - 2 * expected ** 0.5))     # lowered, so that few frequent phrases are overlooked
    extensible = F.size(F.split("phrase", " ")) < longest
    # Longer phrases are border at first: most are found in the pass that counts pairs, or in the next.
    proposed = _counts(texts.sample(sample, seed=1), min(longest, 2)).where(F.col("n") >= least).where(extensible)
    known, counted, found = _bit_table(proposed, filter_bits), None, None
    while True:
        new = checkpointed(_counts(texts, longest, known, counted).where((F.col("n") >= min_count) | (F.col("phrase") == "")))
        found = new if found is None else found.unionByName(new)
        wider = known | _bit_table(new.where(extensible), filter_bits)
        if np.array_equal(wider, known):
            return found
        known, counted = wider, known


def mine_collocations(docs: DataFrame, text_col: str = "text", group_col: str = "lang", min_count: int = 30,
                      longest: int = 4, absorbed: int = 80, sample: float = 1 / 16, filter_bits: int = 26) -> DataFrame:
    """Frequent phrases of 2 to ``longest`` words and how firmly they hold together.

    Texts end phrases at ``. , ; : ! ?`` and line ends, and words at spaces and tabs;
    A-Z count as lower case.  Each group is counted on its own; a null group is
    ``und``, a null text is empty.  Returns a row per group and phrase: the group
    column, ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of its two parts,
    cut where the score is lowest, then earliest), ``n`` (words in the group) and
    ``score``, two million times a over l + r, rounded down.  A phrase is left out if
    a longer frequent one around it has at least ``absorbed`` percent of its count.
    Other columns are ignored.  ``sample`` is the share of texts that proposes
    phrases, ``2 ** filter_bits`` the bits that hold the proposals in each task.
    Memory grows with the longest text.
    """
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("grp"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = frequent_phrases(texts, min_count, longest, sample, filter_bits)
    totals = found.where("phrase = ''").select("grp", F.col("n").alias("words"))
    phrases = found.withColumn("parts", F.split("phrase", " "))
    candidates = phrases.where(F.size("parts") > 1)

    def part(start, length):
        return F.array_join(F.slice("parts", start, length), " ")

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("parts") - 1))).select(
        "grp", "phrase", F.col("n").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("first"),
        part(F.col("cut") + 1, F.size("parts")).alias("rest"))
    scored = cuts.join(found.select("grp", F.col("phrase").alias("first"), F.col("n").alias("l")), ["grp", "first"]).join(
        found.select("grp", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["grp", "rest"])
    wide = "CAST({} AS DECIMAL(19, 0))"
    score = F.expr(f"({wide.format('a')} * 2000000) div ({wide.format('l')} + {wide.format('r')})")
    best = scored.groupBy("grp", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    within = candidates.where(F.size("parts") > 2).withColumn(
        "length", F.explode(F.sequence(F.lit(2), F.size("parts") - 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("parts") - F.col("length") + 1)))
    longer = within.groupBy("grp", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer"))
    keeps = F.expr(f"longer IS NULL OR {wide.format('longer')} * 100 < {wide.format('a')} * {absorbed}")
    return best.join(longer, ["grp", "phrase"], "left").where(keeps).join(totals, "grp").select(
        F.col("grp").alias(group_col), "phrase", "a", "best.l", "best.r", F.col("words").alias("n"), "best.score")


def document_collocations(spark: SparkSession, folder: str, top: int = 2000) -> DataFrame:
    """The firmest phrases of each language of the documents."""
    found = mine_collocations(read_table(spark, folder, "documents"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
