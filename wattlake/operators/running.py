"""Values carried along an order, worked out block by block.

A scan along time or price needs its group in order, and one group may hold a large
share of the rows.  Here groups are cut into blocks of the order.  Each block is
scanned on its own, and what it passes on, a single value, is carried over from a
summary with one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.time import MICROS_PER_MINUTE, bucket_of


def _with_summary(rows: DataFrame, summary: DataFrame, on: Sequence[str], carried: str) -> DataFrame:
    """Rows with a column of the summary; nulls in the key columns match each other."""
    other = summary.select(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(on)], carried)
    same = F.lit(True)
    for i, c in enumerate(on):
        same = same & F.col(c).eqNullSafe(F.col(f"_s{i}"))
    return rows.join(other, same, "left").drop(*[f"_s{i}" for i in range(len(on))])


def carry_forward(rows: DataFrame, records: DataFrame, keys: Sequence[str], row_time: str, record_time: str,
                  block_minutes: int = 24 * 60) -> DataFrame:
    """Attach to each row its key's latest record at or before its time.

    ``records`` holds one record per key and time; all its other columns, and its
    time, are attached, null where no record is in force.  Rows keep their number.
    Rows and records are sorted together, so none is copied to others.
    """
    values = [c for c in records.columns if c not in keys]
    renamed = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    key = [f"_k{i}" for i in range(len(keys))]
    row, record = F.struct(*map(F.col, rows.columns)), F.struct(*values)
    both = rows.select(*renamed, F.col(row_time).alias("_t"), F.lit(1).alias("_kind"), row.alias("_row")).unionByName(
        records.select(*renamed, F.col(record_time).alias("_t"), F.lit(0).alias("_kind"), record.alias("_held")),
        allowMissingColumns=True).withColumn("_block", bucket_of(F.col("_t"), block_minutes * MICROS_PER_MINUTE))

    earlier = Window.partitionBy(*key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = both.groupBy(*key, "_block").agg(
        F.max_by("_held", F.when(F.col("_kind") == 0, F.col("_t"))).alias("_last")).withColumn(
        "_carried", F.last("_last", ignorenulls=True).over(earlier))
    so_far = Window.partitionBy(*key, "_block").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    scanned = both.withColumn("_own", F.last("_held", ignorenulls=True).over(so_far)).where("_kind = 1")
    return _with_summary(scanned, blocks, [*key, "_block"], "_carried").select(
        "_row.*", *[F.when(F.isnotnull("_own"), F.col("_own")[v]).otherwise(F.col("_carried")[v]).alias(v) for v in values])


def running_total(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, total_col: str,
                  block: Column) -> DataFrame:
    """Add the sum of ``value_col`` over all rows of the key up to and with each row's place in the order.

    ``block`` must not fall as ``order_col`` grows.  Rows of equal order share a total.
    """
    rows = df.withColumn("_block", block)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*keys, "_block").agg(F.sum(value_col).alias("_sum")).withColumn(
        "_carried", F.sum("_sum").over(earlier))
    so_far = Window.partitionBy(*keys, "_block").orderBy(order_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = rows.withColumn("_own", F.sum(value_col).over(so_far))
    return _with_summary(scanned, blocks, [*keys, "_block"], "_carried").select(
        *df.columns, (F.coalesce("_carried", F.lit(0)) + F.col("_own")).alias(total_col))
