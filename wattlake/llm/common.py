"""What several training-data operators share: table reads, tiles and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.session import checkpointed


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tile_keys(group: list[Column], chunk: Column, chunks: Column, neighbour: list[Column] | None = None,
              next_chunks: Column | None = None, previous_group: list[Column] | None = None,
              previous_chunks: Column | None = None) -> Column:
    """Array of the tiles a row takes part in, so that every pair of rows meets in one tile.

    A group's rows are spread over ``chunks`` chunks.  A tile holds two chunks of
    a group, or one chunk of a group and one of its neighbour.  ``side`` is 0 for
    a row of the tile's first chunk, 1 for one of its second.
    """
    def tile(first: list[Column], a: Column, b: Column, step: int, side: Column) -> Column:
        return F.struct(F.array(*first).alias("grp"), a.cast("int").alias("a"), b.cast("int").alias("b"),
                        F.lit(step).alias("step"), side.cast("int").alias("side"))

    def upto(n: Column) -> Column:
        return F.when(n > 0, F.sequence(F.lit(0), n.cast("int") - 1)).otherwise(F.array().cast("array<int>"))

    own = F.transform(upto(chunks), lambda o: tile(
        group, F.least(chunk, o), F.greatest(chunk, o), 0, F.when(chunk <= o, 0).otherwise(1)))
    if neighbour is None:
        return own
    later = F.transform(upto(F.coalesce(next_chunks, F.lit(0))), lambda o: tile(group, chunk, o, 1, F.lit(0)))
    earlier = F.transform(upto(F.coalesce(previous_chunks, F.lit(0))),
                          lambda o: tile(previous_group, o, chunk, 1, F.lit(1)))
    return F.concat(own, later, earlier)


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 linked by index pairs, the smallest node each one reaches."""
    root = np.arange(size)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        while not np.array_equal(root, shorter := root[root]):
            root = shorter
        open_ = root[left] != root[right]
        left, right = left[open_], right[open_]
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it reaches, for every id in edges (``a``, ``b``).

    Each turn links every node's larger neighbours, then its smaller ones, to
    the smallest node among them, so long chains shrink by a constant factor a
    turn.  Only edges move, each turn is one pre-aggregated minimum and one join,
    and only a checksum of the edges reaches the driver.
    """
    def starred(directed: DataFrame, nodes: DataFrame) -> DataFrame:
        least = nodes.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        return directed.join(least, "a")

    def tidy(frame: DataFrame) -> DataFrame:
        return frame.where("a <> b").distinct()

    edges = checkpointed(tidy(edges.select(
        F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))))
    seen = None
    while True:
        sums = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(sums) == seen:
            break
        seen = tuple(sums)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tidy(starred(both, both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        small = starred(large, large)
        edges = checkpointed(tidy(small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            small.select("a", F.col("m").alias("b")))))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
