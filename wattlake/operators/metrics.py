"""Aggregate expressions for unit performance.

Each function returns an aggregate Column, so several metrics are computed
together in one ``groupBy().agg()`` with map-side partial aggregation.
Ratios with a zero or missing denominator are NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTERVALS_PER_HOUR = 12


def _valid_cap(cap: Column) -> Column:
    return cap.isNotNull() & (cap != 0)


def output_ratio(mw: Column, cap: Column) -> Column:
    """Row-level capacity factor: output (NULL as 0) over capacity; NULL without capacity."""
    return F.when(_valid_cap(cap), F.coalesce(mw, F.lit(0.0)) / cap)


def capacity_factor(mw: Column, cap: Column) -> Column:
    """Mean of output over capacity over rows with a usable capacity; NULL output counts 0."""
    return F.avg(output_ratio(mw, cap))


def energy_volume(mw: Column, intervals_per_hour: int = INTERVALS_PER_HOUR) -> Column:
    """Energy in MWh from interval MW readings; NULL readings count 0."""
    return F.coalesce(F.sum(mw), F.lit(0.0)) / F.lit(float(intervals_per_hour))


def volume_weighted_price(volume: Column, price: Column) -> Column:
    """Sum(volume x price) over rows with both, over sum(volume) over rows with a volume.

    Volume whose price is missing stays in the denominator.
    """
    num = F.coalesce(F.sum(F.when(volume.isNotNull() & price.isNotNull(), volume * price)),
                     F.lit(0.0))
    return F.try_divide(num, F.sum(volume))


def ratio_at_peak(mw: Column, cap: Column, demand: Column, t: Column) -> Column:
    """Capacity factor at the row of largest demand (NULL demand last, earliest stamp first)."""
    pick = F.min(F.struct(demand.isNull().alias("n"), (-demand).alias("d"), t.alias("t"),
                          output_ratio(mw, cap).alias("r")))
    return pick["r"]
