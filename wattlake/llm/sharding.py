"""Shards of nearly equal size, cut at sampled splitters.

Records are ordered by a hash of their text, so equal texts are neighbours and a
shard mixes all sources.  A sample of the texts, drawn in proportion to their
size, gives quantile boundaries that cut this order into many ranges.  Range
totals, a small table, then tell how many bytes come before each range, and a
running sum inside a range places each record.  Copies of one text stay in one
shard.  A text whose copies would overfill a range is subdivided: it becomes a
range of its own, split into parts by a hash of the record.

The few texts that are large next to a shard would shift a cut by their own size.
They are dealt out first, largest first, each to the emptiest shard, and the cuts
fill what room is left.

Only record keys and sizes are shuffled, never texts.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.common import read_table
from wattlake.session import checkpointed, shuffle_partitions


def range_of(key: Column, boundaries: list[int]) -> Column:
    """Number of sorted boundaries at or below the key, by binary search."""
    if not boundaries:
        return F.lit(0)
    size = 1 << len(boundaries).bit_length()
    padded = F.array(*map(F.lit, boundaries))
    steps = F.array(*[F.lit(size >> k) for k in range(1, size.bit_length())])
    # The key travels with the state: the optimizer overlooks columns that only the step function names.
    start = F.struct(F.lit(0).alias("at"), key.cast("long").alias("key"))
    return F.aggregate(steps, start, lambda state, step: F.struct(F.when(
        (state["at"] + step <= len(boundaries)) & (F.get(padded, state["at"] + step - 1) <= state["key"]),
        state["at"] + step).otherwise(state["at"]).alias("at"), state["key"].alias("key")), lambda state: state["at"])


def deal_out(sizes: dict[int, int], shards: int) -> tuple[dict[int, int], list[int]]:
    """Put each text into the emptiest shard, largest first; returns the shards and their loads."""
    loads = [(0, shard) for shard in range(shards)]
    homes = {}
    for key, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, homes[key] = loads[0]
        heapq.heapreplace(loads, (load + size, homes[key]))
    return homes, [load for load, _ in sorted(loads, key=lambda item: item[1])]


def shard_by_size(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                  ranges: int | None = None, sample_per_range: int = 16) -> DataFrame:
    """Put every record into one of ``shards`` shards whose total sizes are near equal.

    Returns one row per input row: the id column, ``size`` (UTF-8 bytes of the text
    plus 1), ``text_crc32``, ``shard`` (from 0) and ``slot`` (the record's place in
    its shard, from 0 without gaps).  A null text has no bytes and the checksum of
    an empty one.  Null and repeated ids are ordinary records.  A boundary between
    shards moves by at most half of the largest text group that is neither
    subdivided nor dealt out, which is under half a percent of a shard.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    ranges = ranges or max(32 * shards, 4 * shuffle_partitions(spark))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    records = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("key"))
    groups = checkpointed(records.groupBy("key").agg(F.sum("size").alias("size"), F.count("*").alias("n")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    share = max(1.0, total / ranges)

    # At most 256 texts a shard can be this large, so their list stays small.
    whole = (F.col("size") > total / (256 * shards)) & ((F.col("n") == 1) | (F.col("size") <= total / (2 * shards)))
    homes, loads = deal_out({row["key"]: row["size"] for row in groups.where(whole).collect()}, shards)
    room = [max(0.0, total / shards - load) for load in loads]
    scale = (total - sum(loads)) / (sum(room) or 1.0)
    fences = [int(scale * sum(room[:k])) for k in range(1, shards)]
    listed = F.explode(F.from_json(F.lit(json.dumps(homes)), "map<string,int>")).alias("key", "home")
    home = F.broadcast(spark.range(1).select(listed).select(F.col("key").cast("long"), "home"))

    # A text is drawn with a chance of its size over a step; its hash decides, so a rerun draws the same ones.
    chance = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    drawn = groups.where(chance < F.col("size") * (sample_per_range / share)).agg(
        F.percentile("key", [k / ranges for k in range(1, ranges)]).alias("cuts")).first()["cuts"] or []
    heavy = {row["key"]: row["size"] for row in groups.where(F.col("size") > share).collect()}  # under `ranges` rows
    last = (1 << 63) - 1
    cuts = sorted({int(c) for c in drawn} | {*heavy} | {k + 1 for k in heavy if k < last})
    cuts = [c for c in cuts if -(1 << 63) <= c <= last]

    parts = F.lit(1)
    if heavy:
        by_key = F.create_map(*[F.lit(x) for k, size in heavy.items() for x in (k, int(size / share) + 1)])
        parts = F.coalesce(F.try_element_at(by_key, F.col("key")), F.lit(1))
    records = records.join(home, "key", "left").withColumn("load", F.when(F.isnull("home"), F.col("size")).otherwise(0))
    placed = checkpointed(records.withColumn("range", range_of(F.col("key"), cuts)).withColumn("parts", parts).withColumn(
        "part", F.when(F.col("parts") > 1, F.pmod(F.xxhash64("id", "crc"), F.col("parts"))).otherwise(0).cast("int")))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("range", "part").agg(F.sum("load").alias("bytes")).select(
        "range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"))

    ordered = Window.partitionBy("range", "part").orderBy("key")
    up_to = F.sum("load").over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    own = F.sum("load").over(Window.partitionBy("range", "part", "key"))
    rows_up_to = F.sum("load").over(
        Window.partitionBy("range", "part").orderBy("key", "id", "crc").rowsBetween(Window.unboundedPreceding, 0))
    middle = F.when(F.col("parts") > 1, rows_up_to - F.col("load") / 2).otherwise(up_to - own / 2)
    sharded = placed.withColumn("middle", middle).join(offsets, ["range", "part"]).withColumn(
        "shard", F.coalesce("home", range_of(F.col("start") + F.col("middle"), fences)).cast("int"))
    sharded = checkpointed(sharded.select("id", "size", "crc", "range", "part", "shard"))

    # A shard's records are numbered range by range.
    piece = ["shard", "range", "part"]
    earlier = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    first = sharded.groupBy(*piece).agg(F.count("*").alias("n")).select(
        *piece, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy(*piece).orderBy("id", "crc")) - 1
    return sharded.withColumn("place", place).join(first, piece).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("first") + F.col("place")).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return shard_by_size(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
