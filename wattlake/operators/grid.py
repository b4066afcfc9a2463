"""Regular time grids: one row per entity and grid point, gaps filled.

The grid is generated from the distinct entities, never by a cross join: each
entity's days are exploded first, spread over the cluster, and only then
exploded into 5-minute points, so no single task generates the whole grid.
The readings are merged in with a union and one aggregate on (entity, stamp),
which also removes republished readings in the same pass.  Both are dealt out by
entity and stamp before they are sorted for it, over as many tasks as the session
has shuffle partitions.  Adaptive execution would join these into a few large ones,
in which compressed points take many times their size when they are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.time import as_datetime, ceil_to, ts_lit
from wattlake.session import shuffle_partitions
from wattlake.sources.archives import with_archive_order


def explode_range(df: DataFrame, first: Column, last: Column, step_minutes: int,
                  out_col: str, spread_by: Sequence[str] = ()) -> DataFrame:
    """One row per step from ``first`` to ``last`` (inclusive) for every input row.

    Rows are first exploded into day-long blocks, which are spread over the
    cluster by ``spread_by`` and the block, and only then into steps; a long
    range therefore never makes one task generate all of its rows.
    """
    day = F.make_dt_interval(days=F.lit(1))
    step = F.make_dt_interval(mins=F.lit(step_minutes))
    blocks = df.withColumn("_first", first).withColumn("_last", last).where(
        F.col("_first") <= F.col("_last"))
    blocks = blocks.withColumn("_block", F.explode(F.sequence(F.col("_first"), F.col("_last"), day)))
    # No fixed count: adaptive execution sizes (and coalesces) these partitions.
    blocks = blocks.repartition(*spread_by, "_block")
    block_end = F.least(F.col("_block") + day - step, F.col("_last"))
    cols = [c for c in df.columns if c != out_col]
    return blocks.select(*cols, F.explode(F.sequence(F.col("_block"), block_end, step)).alias(out_col))


def grid_points(entities: DataFrame, entity_col: str, first, last, step_minutes: int = 5,
                time_col: str = "settlementdate") -> DataFrame:
    """Every entity with the stamps first, first + step, ..., last (inclusive)."""
    first, last = as_datetime(first), as_datetime(last)
    return explode_range(entities.select(entity_col), ts_lit(first), ts_lit(last), step_minutes,
                         time_col, spread_by=[entity_col])


def fill_time_grid(readings: DataFrame, first, last, *, seen_after=None, seen_until=None,
                   entity_col: str = "duid", time_col: str = "settlementdate",
                   value_col: str = "scadavalue", source_col: str = "source_file",
                   step_minutes: int = 5, fill_value: float = 0.0, bin_minutes: int | None = None) -> DataFrame:
    """One row per entity and grid point from ``first`` to ``last`` inclusive.

    Entities are those with a reading in ``(seen_after, seen_until]`` (by
    default the grid span).  Each point takes the reading stamped exactly
    there, from the earliest archive when it was republished; a missing or
    NULL reading becomes ``fill_value``.  Off-grid readings are dropped.

    With ``bin_minutes`` each point also gets the end of its right-closed bin of that
    width, as ``bin_end``.  The points of an entity's bin then lie together, so a window
    over (entity, ``bin_end``) needs no further shuffle.
    """
    first, last = as_datetime(first), as_datetime(last)
    seen_after = as_datetime(seen_after) if seen_after is not None else None
    seen_until = as_datetime(seen_until) if seen_until is not None else last
    t = F.col(time_col)
    seen = readings.where(t <= ts_lit(seen_until))
    seen = seen.where(t > ts_lit(seen_after)) if seen_after is not None else seen.where(t >= ts_lit(first))
    entities = seen.select(entity_col).where(F.col(entity_col).isNotNull()).distinct()
    grid = grid_points(entities, entity_col, first, last, step_minutes, time_col) \
        .withColumn("_grid", F.lit(True)).withColumn("_pick", F.lit(None).cast(
            "struct<_p:string,_c:bigint,_s:string,_v:double>"))

    in_span = with_archive_order(
        readings.where((t >= ts_lit(first)) & (t <= ts_lit(last))), source_col)
    obs = in_span.select(
        entity_col, time_col, F.lit(False).alias("_grid"),
        F.struct(F.col("_archive_period").alias("_p"), F.col("_archive_chunk").alias("_c"),
                 F.col(source_col).alias("_s"), F.col(value_col).cast("double").alias("_v")
                 ).alias("_pick"))
    points = grid.unionByName(obs)
    bins = []
    if bin_minutes is not None:
        points, bins = points.withColumn("bin_end", ceil_to(t, bin_minutes)), ["bin_end"]
    dealt = points.repartition(shuffle_partitions(readings.sparkSession), entity_col, *(bins or [time_col]))
    merged = dealt.groupBy(entity_col, *bins, time_col).agg(
        F.max("_grid").alias("_grid"), F.min("_pick").alias("_pick"))
    return merged.where(F.col("_grid")).select(
        time_col, entity_col,
        F.coalesce(F.col("_pick._v"), F.lit(fill_value)).alias(value_col), *bins)
