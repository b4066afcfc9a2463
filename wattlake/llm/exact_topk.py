"""Exact top-k search by inner product: columnar branch and bound.

Components are whole numbers, floor(scale * x).  Queries and candidates meet in
tiles of bounded size.  In a tile the candidates lie dimension by dimension.
Scores grow a block of dimensions at a time.  What the remaining dimensions can
add is at most the product of the remaining lengths, so after each block a query
drops the candidates that can no longer reach its k-th best lower bound, and the
survivors are packed together before the next block is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.common import read_table
from wattlake.session import checkpointed

BLOCKS = (16, 32)    # dimensions after which candidates are dropped
EXACT = 2.0 ** 52    # whole numbers up to here are exact in double precision


def best_scores(query: np.ndarray, columns: np.ndarray, first: np.ndarray, left: np.ndarray,
                own: np.ndarray, cuts: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of every candidate that may be among the k best.

    ``columns``: candidates by dimension; ``first``: scores over the first block;
    ``left`` and ``own``: lengths of candidates and query from each cut on.
    """
    at, score = np.arange(columns.shape[1]), first
    for step, start in enumerate(cuts[:-1]):
        if len(at) > k:
            spread = left[step][at] * own[step] * (1 + 1e-9) + 1e-6
            keep = score + spread >= np.partition(score - spread, len(at) - k)[len(at) - k]
            at, score = at[keep], score[keep]
        score = score + query[start:cuts[step + 1]] @ columns[start:cuts[step + 1], at]
    return at, score


def _search(k: int):
    def search(table: pa.Table) -> pa.Table:
        ids, asks = np.asarray(table.column("id")), np.asarray(table.column("asks"))
        values = table.column("vec").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        rows, questions = np.flatnonzero(~asks), np.flatnonzero(asks)
        out: list[tuple[np.ndarray, ...]] = []
        if len(rows) and len(questions):
            dim, top = values.shape[1], np.abs(values).max(initial=0)
            small = float(top) * float(top) * dim < EXACT
            values = values.astype(np.float64) if small else values.astype(np.int64)
            # Dimensions that carry the most come first.
            order = np.argsort(-np.square(values[rows].astype(np.float64)).sum(axis=0), kind="stable")
            columns, queries = np.ascontiguousarray(values[rows][:, order].T), values[questions][:, order]
            cuts = [*(c for c in BLOCKS if c < dim), dim] if small else [dim]
            left = [np.sqrt(np.square(columns[c:]).sum(axis=0)) for c in cuts[:-1]]
            own = [np.sqrt(np.square(queries[:, c:]).sum(axis=1)) for c in cuts[:-1]]
            for at in range(0, len(questions), 256):
                firsts = queries[at:at + 256, :cuts[0]] @ columns[:cuts[0]]
                for n, first in enumerate(firsts, at):
                    # One more than k: a query may find itself.
                    place, score = best_scores(queries[n], columns, first, left, [o[n] for o in own], cuts, k + 1)
                    found = ids[rows[place]]
                    other = found != ids[questions[n]]
                    found, score = found[other], score[other].astype(np.int64)
                    best = np.lexsort((found, -score))[:k]
                    out.append((np.full(len(best), ids[questions[n]]), found[best], score[best]))
        names = ("query_id", "vec_id", "score")
        return pa.table({name: np.concatenate([o[c] for o in out]) if out else np.zeros(0, np.int64)
                         for c, name in enumerate(names)})
    return search


def search_top_k(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: int = 256, tile_queries: int = 4096,
                 tile_rows: int = 8192) -> DataFrame:
    """The k candidates with the highest inner product for each query row.

    ``is_query`` is a SQL condition on the id and other columns; every row but
    the query's own is a candidate.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; equal scores go to the smaller id, and a query with
    fewer than k candidates returns them all.  Rows whose id or vector is null or
    whose vector holds null or non-finite components take no part, and vectors
    are compared with those of their own length.  Repeated rows count once.
    Scores must fit 64 bits.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = checkpointed(vectors.where(F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vec"))
        .dropDuplicates(["id"]).withColumn("dim", F.size("vec")))
    sums = rows.agg(F.count("*"), F.sum(F.col("asks").cast("long"))).first()
    slices, blocks = -(-sums[0] // tile_rows) or 1, -(-(sums[1] or 0) // tile_queries) or 1

    def spread(frame: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Each row in one of its own side's blocks, beside every block of the other side."""
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))

    tiles = spread(rows.where("asks"), "block", blocks, "slice", slices).unionByName(
        spread(rows.withColumn("asks", F.lit(False)), "slice", slices, "block", blocks))
    best = tiles.groupBy("dim", "block", "slice").applyInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one."""
    return search_top_k(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")
