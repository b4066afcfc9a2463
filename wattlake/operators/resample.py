"""Resampling interval series into right-closed, right-labelled bins.

A bin ending at ``b`` holds the stamps in ``(b - width, b]``, so a 30-minute
bin ending 00:30 holds 00:05 to 00:30.  The bin end is computed directly from
the stamp, so resampling is a single hash aggregate on (entity, bin end).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.time import ceil_to
from wattlake.operators.grid import explode_range


def resample_mean(df: DataFrame, keys: Sequence[str], time_col: str, value_col: str,
                  out_col: str, width_minutes: int = 30, fill_gaps: bool = True) -> DataFrame:
    """Mean of non-NULL values per key and right-closed bin, labelled by the bin end.

    With ``fill_gaps`` every bin between a key's first and last bin appears,
    with a NULL mean where it holds no value.
    """
    keys = list(keys)
    binned = df.withColumn("_bin", ceil_to(F.col(time_col), width_minutes))
    means = binned.groupBy(*keys, "_bin").agg(F.avg(value_col).alias(out_col))
    if fill_gaps:
        span = means.groupBy(*keys).agg(F.min("_bin").alias("_lo"), F.max("_bin").alias("_hi"))
        bins = explode_range(span, F.col("_lo"), F.col("_hi"), width_minutes, "_bin",
                             spread_by=keys).select(*keys, "_bin")
        means = bins.join(means, on=[*keys, "_bin"], how="left")
    return means.select(*keys, F.col("_bin").alias(time_col), out_col)
