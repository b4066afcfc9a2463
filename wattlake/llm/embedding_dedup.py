"""Near-duplicate embeddings by exact cosine, compared in tiles ordered by principal components.

The uncentred principal axes of all unit vectors order the dimensions by how
much of an inner product they carry.  Two unit vectors with cosine c lie
sqrt(2 - 2c) apart, so along the first axis as well: rows are cut into cells of
that width, and only tiles of one cell or of neighbouring cells are compared.
Inside a tile the leading dimensions are multiplied first.  The rest of a
product is at most the product of the two suffix norms, so most pairs are given
up before their trailing dimensions are read.

Equal vectors are compared once, as one class.  No pair leaves its tile: a tile
returns each vector's number of links and the smallest vector it reaches there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wattlake.llm.common import connected_components, local_roots, read_table, tile_keys
from wattlake.session import checkpointed

LEADING = (8, 24)   # dimensions read before a pair can be given up


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """List column of equally long lists as a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows at length 1; scaled by their largest component first, so squares don't overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _second_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = np.asarray(batch.column("dim"))
        for dim in np.unique(sizes):
            unit = _unit(_matrix(batch.column("vec").filter(pa.array(sizes == dim))))
            sums[int(dim)] = sums.get(int(dim), 0) + unit.T @ unit
    for dim, total in sums.items():
        yield pa.RecordBatch.from_pydict({
            "dim": np.full(dim * dim, dim, np.int32), "cell": np.arange(dim * dim, dtype=np.int32),
            "value": total.ravel()})


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length, the axes (columns) by falling share of the squared length.

    Tasks send sums of products, so what reaches the driver is one matrix of
    length x length numbers, however many vectors there are.
    """
    cells = vectors.select("dim", "vec").mapInArrow(_second_moments, "dim int, cell int, value double") \
        .groupBy("dim", "cell").agg(F.sum("value").alias("value")).toPandas()
    axes = {}
    for dim, part in cells.groupby("dim"):
        moments = np.zeros(dim * dim)
        moments[part["cell"]] = part["value"]
        axes[int(dim)] = np.linalg.eigh(moments.reshape(dim, dim))[1][:, ::-1]
    return axes


def _cells(axes: dict[int, np.ndarray], width: float):
    """Add ``cell``: the first principal coordinate of each unit vector, in steps as wide as linked rows may differ."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("dim"))
            for dim in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dim))
                first = _unit(_matrix(part.column("vec"))) @ axes[int(dim)][:, 0]
                cell = pa.array(np.floor(first / width).astype(np.int64))
                yield pa.RecordBatch.from_arrays([*part.columns, cell], [*part.schema.names, "cell"])
    return place


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit rows, in principal order, whose inner product reaches the threshold."""
    floor, dim = threshold - 1e-9, a.shape[1]
    cuts = [0, *(c for c in LEADING if c < dim), dim]
    rest_a, rest_b = (np.sqrt(np.cumsum((m * m)[:, ::-1], axis=1)[:, ::-1]) for m in (a, b))
    first = a[:, :cuts[1]] @ b[:, :cuts[1]].T
    bound = first + np.outer(rest_a[:, cuts[1]], rest_b[:, cuts[1]]) if len(cuts) > 2 else first
    i, j = np.nonzero(np.triu(bound >= floor, 1) if same else bound >= floor)
    dot = first[i, j]
    for k, (start, end) in enumerate(zip(cuts[1:], cuts[2:])):
        for at in range(0, len(i), 100_000):
            part = slice(at, at + 100_000)
            dot[part] += np.einsum("ij,ij->i", a[i[part], start:end], b[j[part], start:end])
        left = rest_a[i, end] * rest_b[j, end] if end < dim else 0.0
        keep = dot + left >= floor
        i, j, dot = i[keep], j[keep], dot[keep]
    return i, j


def _tile_links(axes: dict[int, np.ndarray], threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, copies, side = (np.asarray(table.column(c)) for c in ("id", "copies", "side"))
        given = _unit(_matrix(table.column("vec")))
        rows = given @ axes[given.shape[1]]
        a, b, step = (table.column(c)[0].as_py() for c in ("a", "b", "step"))
        same = a == b and step == 0
        one, two = np.flatnonzero(side == 0), np.arange(len(ids)) if same else np.flatnonzero(side == 1)
        i, j = close_pairs(rows[one], rows[two], threshold, same)
        i, j = one[i], two[j]
        sure = [np.einsum("ij,ij->i", given[i[p:p + 100_000]], given[j[p:p + 100_000]]) >= threshold
                for p in range(0, len(i), 100_000)]
        sure = np.concatenate(sure) if sure else np.zeros(0, bool)
        i, j = i[sure], j[sure]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root, linked = local_roots(len(ids), i, j), links > 0
        return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[root[linked]]})
    return compare


def link_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", threshold: float = 0.98, tile_rows: int = 1024) -> DataFrame:
    """Links and link components among vectors of equal label.

    Returns one row per input row: the id column, ``n_links`` (other rows with
    cosine >= ``threshold``), ``component_id`` (smallest id reachable by links,
    itself included) and ``kept`` (whether the row is that one).  A row whose id,
    label or vector is null, or whose vector is empty, zero or holds null or
    non-finite components, links with nothing.  Vectors of different lengths
    never link.  Repeated rows count as separate vectors.  Other columns are
    ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vec"))
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite
                        & F.exists("vec", lambda x: x != 0), F.lit(False))
    classes = checkpointed(rows.where(usable).groupBy("label", "vec").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("dim", F.size("vec")))
    axes = principal_axes(classes)
    width = float(np.sqrt(max(2 - 2 * threshold, 1e-6))) * (1 + 1e-6)
    placed = checkpointed(classes.mapInArrow(_cells(axes, width), StructType(
        [*classes.schema.fields, StructField("cell", LongType())])))
    where = ["label", "dim", "cell"]
    cells = checkpointed(placed.groupBy(*where).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("chunks")))
    shifted = {name: cells.select("label", "dim", (F.col("cell") + by).alias("cell"), F.col("chunks").alias(name))
               for name, by in (("after", -1), ("before", 1))}
    sized = cells.join(shifted["after"], where, "left").join(shifted["before"], where, "left")
    label = F.xxhash64("label")
    tiles = placed.join(sized, where).withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int")).select(
        "id", "copies", "vec", "label", F.explode(tile_keys(
            [label, F.col("dim").cast("long"), F.col("cell")], F.col("chunk"), F.col("chunks"), [label],
            F.col("after"), [label, F.col("dim").cast("long"), F.col("cell") - 1], F.col("before"))).alias("tile"))
    found = checkpointed(tiles.select("id", "copies", "vec", "label", "tile.*")
                         .groupBy("label", "grp", "a", "b", "step")
                         .applyInArrow(_tile_links(axes, threshold), "id long, links long, root long"))

    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(roots, "id", "left")
    merged = classes.join(links, "id", "left").select(
        "label", "vec", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
    joined = rows.withColumn("usable", usable).alias("r").join(
        merged.alias("m"), F.expr("r.usable AND r.label = m.label AND r.vec = m.vec"), "left")
    component = F.coalesce("m.component_id", "r.id")
    return joined.select(F.col("r.id").alias(id_col), F.coalesce("m.n_links", F.lit(0).cast("long")).alias("n_links"),
                         component.alias("component_id"),
                         F.coalesce(F.col("r.id") == component, F.lit(False)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links among all vectors of the embeddings table, by label."""
    return link_embeddings(read_table(spark, folder, "embeddings"))
