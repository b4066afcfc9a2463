"""Monthly plant performance: capacity factor, energy, price averages, demand peaks.

``unit_intervals`` builds one row per unit and 5-minute point of the window:
zero-filled output, capacity and region in force (as-of joins), half-hour
load, dispatch and trading prices and regional demand.  The monthly
statistics are then one window (for the top-decile rank) and one aggregate
on (month, unit), which share a single shuffle.

The unit filter, when given, is applied to every scan including the output
readings, so a one-unit query never grids the whole fleet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.functions.time import as_datetime, month_label, ts_lit, window_end
from wattlake.operators.asof import asof_join
from wattlake.operators.grid import fill_time_grid
from wattlake.operators.metrics import (capacity_factor, energy_volume, output_ratio,
                                        ratio_at_peak, volume_weighted_price)
from wattlake.operators.select import first_per_key, highest_version, prefer_intervention
from wattlake.plans.reads import REGISTRY_CLEAN_SQL, clean_registry
from wattlake.session import scratch_dir
from wattlake.sources.tables import read_table

WINDOW_START = "2024-07-28 00:00"
WINDOW_END = "2024-08-04 00:00"


def _units(df: DataFrame, duids: Sequence[str] | None) -> DataFrame:
    return df if duids is None else df.where(F.col("duid").isin(list(duids)))


def unit_intervals(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END,
                   duids: Sequence[str] | None = None, *, aligned: bool = False,
                   price_run: str = "preferred", load_minutes: int = 30) -> DataFrame:
    """The unit-interval table behind plant statistics.

    Grid: [start, end - 5 min] for every unit with a reading in (start, end].
    The grid therefore starts one point before the first reading the window
    covers and ends one point short of the last; ``aligned=True`` uses the
    (start, end] points instead.  Rows whose unit has no region at that time
    are dropped.  ``price_run`` picks dispatch prices from the intervention run
    where there is one ("preferred") or from the normal run only ("normal").
    ``load_minutes`` is the bin of the half-hour load, 30 by default.
    """
    if price_run not in ("preferred", "normal"):
        raise ValueError("price_run must be 'preferred' or 'normal'")
    s, e = as_datetime(start), window_end(end)
    step = dt.timedelta(minutes=5)
    first, last = (s + step, e) if aligned else (s, e - step)
    scada = _units(read_table(spark, data_dir, "unit_scada"), duids)
    grid = fill_time_grid(scada, first, last, seen_after=s, seen_until=e, bin_minutes=load_minutes)

    # Half-hour load: mean of the filled points in (b - 30 min, b], at b only.  A window
    # over (unit, bin) holds at most six points and replaces an aggregate joined back
    # to the grid.
    in_bin = Window.partitionBy("duid", "bin_end")
    rows = grid.withColumn("trading_totalcleared", F.when(
        F.col("settlementdate") == F.col("bin_end"), F.avg("scadavalue").over(in_bin))).drop("bin_end")

    detail = _units(read_table(spark, data_dir, "unit_detail"), duids)
    cap = highest_version(detail.select("duid", "effectivedate", "versionno", "maxcapacity",
                                        "source_file"), ["duid", "effectivedate"])
    rows = asof_join(rows, cap.select("duid", "effectivedate", "maxcapacity"), ["duid"],
                     "settlementdate", "effectivedate", right_cols=["maxcapacity"])

    summary = _units(read_table(spark, data_dir, "unit_summary"), duids)
    region = first_per_key(summary.select("duid", "start_date", "regionid", "source_file"),
                           ["duid", "start_date"], [("source_file", True)])
    rows = asof_join(rows, region.select("duid", "start_date", "regionid"), ["duid"],
                     "settlementdate", "start_date", right_cols=["regionid"])
    rows = rows.where(F.col("regionid").isNotNull())

    in_window = (F.col("settlementdate") >= ts_lit(s)) & (F.col("settlementdate") <= ts_lit(e))
    price = read_table(spark, data_dir, "region_price").where(in_window)
    runs = price if price_run == "preferred" else price.where(F.col("intervention") == 0)
    dispatch = prefer_intervention(runs.select("settlementdate", "regionid", "intervention",
                                               "rrp")).select(
        "settlementdate", "regionid", F.col("rrp").alias("dispatch_rrp"))
    trading = first_per_key(price.where(F.col("intervention") == 0).select(
        "settlementdate", "regionid", "rrp"), ["settlementdate", "regionid"], []).select(
        "settlementdate", "regionid", F.col("rrp").alias("trading_rrp"))
    demand = prefer_intervention(read_table(spark, data_dir, "region_summary").where(in_window)
                                 .select("settlementdate", "regionid", "intervention",
                                         "totaldemand")).select(
        "settlementdate", "regionid", "totaldemand")
    for side in (dispatch, trading, demand):
        rows = rows.join(side, ["settlementdate", "regionid"], "left")
    return rows.select("duid", "settlementdate", "regionid", "maxcapacity", "scadavalue",
                       "trading_totalcleared", "dispatch_rrp", "trading_rrp", "totaldemand")


def _monthly(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", month_label(F.col("settlementdate")))


def monthly_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _monthly(unit_intervals(spark, data_dir))
    return rows.groupBy("month", "duid").agg(
        capacity_factor(F.col("scadavalue"), F.col("maxcapacity")).alias("capacity_factor"))


def monthly_energy_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _monthly(unit_intervals(spark, data_dir))
    return rows.groupBy("month", "duid").agg(energy_volume(F.col("scadavalue")).alias("volume_mwh"))


def monthly_dispatch_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _monthly(unit_intervals(spark, data_dir))
    return rows.groupBy("month", "duid").agg(
        volume_weighted_price(F.col("scadavalue"), F.col("dispatch_rrp")).alias("dispatch_vwap"))


def monthly_trading_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _monthly(unit_intervals(spark, data_dir))
    return rows.groupBy("month", "duid").agg(
        volume_weighted_price(F.col("trading_totalcleared"), F.col("trading_rrp"))
        .alias("trading_vwap"))


def monthly_peak_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _monthly(unit_intervals(spark, data_dir))
    return rows.groupBy("month", "duid").agg(
        ratio_at_peak(F.col("scadavalue"), F.col("maxcapacity"), F.col("totaldemand"),
                      F.col("settlementdate")).alias("peak_capacity_factor"))


def _demand_rank(rows: DataFrame) -> DataFrame:
    """Rank each unit-month's rows by demand (descending, NULLs last, earliest first)."""
    w = Window.partitionBy("month", "duid").orderBy(
        F.col("totaldemand").desc_nulls_last(), F.col("settlementdate").asc())
    n = Window.partitionBy("month", "duid")
    return rows.withColumn("_rank", F.row_number().over(w)) \
               .withColumn("_n", F.count(F.lit(1)).over(n))


def _top_decile(rows: DataFrame) -> F.Column:
    top = F.col("_rank") <= F.ceil(F.col("_n") / F.lit(10.0))
    return F.avg(F.when(top, output_ratio(F.col("scadavalue"), F.col("maxcapacity"))))


def monthly_top_decile_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _demand_rank(_monthly(unit_intervals(spark, data_dir)))
    return rows.groupBy("month", "duid").agg(_top_decile(rows).alias("top_decile_capacity_factor"))


def plant_stats_from_intervals(rows: DataFrame) -> DataFrame:
    """Monthly statistics per unit from unit-interval rows."""
    rows = _demand_rank(_monthly(rows))
    mw, cap = F.col("scadavalue"), F.col("maxcapacity")
    return rows.groupBy("month", "duid").agg(
        capacity_factor(mw, cap).alias("capacity_factor"),
        energy_volume(mw).alias("volume"),
        volume_weighted_price(F.col("trading_totalcleared"), F.col("trading_rrp"))
        .alias("trading_vwap"),
        volume_weighted_price(mw, F.col("dispatch_rrp")).alias("dispatch_vwap"),
        ratio_at_peak(mw, cap, F.col("totaldemand"), F.col("settlementdate"))
        .alias("nodal_peak_capacity_factor"),
        _top_decile(rows).alias("nodal_90th_percentile_capacity_factor"))


def plant_stats(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END,
                duids: Sequence[str] | None = None, out_path: str | None = None) -> DataFrame:
    """Monthly performance per unit from six tables.

    The result is written as Parquet partitioned by month, by default in a fresh
    folder among the session's working tables, and the written table is returned.
    Writing to a table that exists replaces only the months of the result.
    """
    stats = plant_stats_from_intervals(unit_intervals(spark, data_dir, start, end, duids))
    out_path = out_path or scratch_dir(spark, "plant-stats")
    save_by_month(stats, out_path)
    written = spark.read.schema(stats.schema).parquet(out_path)
    return written.select(*stats.columns)


def save_by_month(df: DataFrame, path: str) -> None:
    """Write a monthly result partitioned by month, overwriting only those months."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("month").parquet(path))


def plant_revenue(spark: SparkSession, data_dir: str, start=WINDOW_START,
                  end=WINDOW_END) -> DataFrame:
    """Monthly statistics with fuel, region and owner attached, and revenue at both prices."""
    stats = plant_stats_from_intervals(unit_intervals(spark, data_dir, start, end))
    registry = clean_registry(read_table(spark, data_dir, "unit_registry"))
    reg_cols = [c for c in ("fuel_source_primary", "region", "participant") if c in registry.columns]
    joined = stats.join(registry.select("duid", *reg_cols), "duid", "left")
    for c in ("fuel_source_primary", "region", "participant"):
        if c not in joined.columns:
            joined = joined.withColumn(c, F.lit(None).cast("string"))
    return joined.select(
        "month", "duid", "fuel_source_primary", "region", "participant", "volume",
        (F.col("volume") * F.col("dispatch_vwap")).alias("dispatch_revenue"),
        (F.col("volume") * F.col("trading_vwap")).alias("trading_revenue"))


# DuckDB statement of the unit-interval table for the default window, used
# to check the Spark plan; the statistics below are stated on top of it.
_UNIT_INTERVALS_CTE = """
s AS (SELECT settlementdate, duid, scadavalue, source_file,
  regexp_extract(replace(replace(source_file, '%2523', '#'), '%23', '#'), '(\\d{6})010000$', 1)
    AS _period,
  CASE WHEN replace(replace(source_file, '%2523', '#'), '%23', '#') LIKE 'PUBLIC_ARCHIVE#%'
       THEN CAST(regexp_extract(replace(replace(source_file, '%2523', '#'), '%23', '#'),
                                '#FILE(\\d+)#', 1) AS BIGINT) ELSE 1 END AS _chunk
  FROM unit_scada),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settlementdate, duid
        ORDER BY _period, _chunk, source_file, scadavalue NULLS FIRST) AS rn FROM s) WHERE rn = 1),
units AS (SELECT DISTINCT duid FROM unit_scada
          WHERE settlementdate > TIMESTAMP '2024-07-28 00:00:00'
            AND settlementdate <= TIMESTAMP '2024-08-04 00:00:00'),
grid AS (SELECT duid, t AS settlementdate FROM units,
         (SELECT unnest(generate_series(TIMESTAMP '2024-07-28 00:00:00',
                 TIMESTAMP '2024-08-03 23:55:00', INTERVAL 5 MINUTE)) AS t)),
g AS (SELECT grid.duid, grid.settlementdate, coalesce(d.scadavalue, 0.0) AS scadavalue
      FROM grid LEFT JOIN d ON grid.duid = d.duid AND grid.settlementdate = d.settlementdate),
load AS (SELECT duid, make_timestamp(CAST(ceil(epoch_us(settlementdate) / 1800000000.0)
                                          * 1800000000 AS BIGINT)) AS bin,
                avg(scadavalue) AS tl FROM g GROUP BY 1, 2),
hv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY duid, effectivedate
        ORDER BY versionno DESC, source_file, maxcapacity NULLS FIRST) AS rn FROM unit_detail)
       WHERE rn = 1),
reg AS (SELECT * FROM (SELECT duid, start_date, regionid, row_number() OVER (
        PARTITION BY duid, start_date ORDER BY source_file, regionid) AS rn FROM unit_summary)
        WHERE rn = 1),
dp AS (SELECT * FROM (SELECT settlementdate, regionid, rrp, row_number() OVER (
        PARTITION BY settlementdate, regionid ORDER BY intervention DESC, rrp NULLS FIRST) AS rn
        FROM region_price) WHERE rn = 1),
tp AS (SELECT settlementdate, regionid, min(rrp) AS rrp FROM region_price WHERE intervention = 0
       GROUP BY 1, 2),
dm AS (SELECT * FROM (SELECT settlementdate, regionid, totaldemand, row_number() OVER (
        PARTITION BY settlementdate, regionid ORDER BY intervention DESC, totaldemand NULLS FIRST)
        AS rn FROM region_summary) WHERE rn = 1),
ui AS (SELECT g.duid, g.settlementdate, r.regionid, c.maxcapacity, g.scadavalue,
              load.tl AS trading_totalcleared, dp.rrp AS dispatch_rrp, tp.rrp AS trading_rrp,
              dm.totaldemand
       FROM g ASOF LEFT JOIN hv c ON g.duid = c.duid AND g.settlementdate >= c.effectivedate
       ASOF LEFT JOIN reg r ON g.duid = r.duid AND g.settlementdate >= r.start_date
       LEFT JOIN load ON load.duid = g.duid AND load.bin = g.settlementdate
       LEFT JOIN dp ON dp.settlementdate = g.settlementdate AND dp.regionid = r.regionid
       LEFT JOIN tp ON tp.settlementdate = g.settlementdate AND tp.regionid = r.regionid
       LEFT JOIN dm ON dm.settlementdate = g.settlementdate AND dm.regionid = r.regionid
       WHERE r.regionid IS NOT NULL),
x AS (SELECT *, strftime(settlementdate, '%Y-%m') AS month,
             CASE WHEN maxcapacity IS NOT NULL AND maxcapacity <> 0
                  THEN coalesce(scadavalue, 0) / maxcapacity END AS ratio FROM ui),
rk AS (SELECT *, row_number() OVER (PARTITION BY month, duid
                   ORDER BY totaldemand DESC NULLS LAST, settlementdate) AS rank_,
                 count(*) OVER (PARTITION BY month, duid) AS n_ FROM x)
"""

UNIT_INTERVALS_SQL = "WITH " + _UNIT_INTERVALS_CTE.replace(",\nx AS", ",\nx_unused AS") + """
SELECT duid, settlementdate, regionid, maxcapacity, scadavalue, trading_totalcleared,
       dispatch_rrp, trading_rrp, totaldemand FROM ui
"""

_STATS = {
    "capacity_factor": "avg(ratio)",
    "volume": "coalesce(sum(scadavalue), 0) / 12.0",
    "trading_vwap": ("coalesce(sum(CASE WHEN trading_rrp IS NOT NULL THEN trading_totalcleared"
                     " * trading_rrp END), 0) / NULLIF(sum(trading_totalcleared), 0)"),
    "dispatch_vwap": ("coalesce(sum(CASE WHEN dispatch_rrp IS NOT NULL THEN scadavalue"
                      " * dispatch_rrp END), 0) / NULLIF(sum(scadavalue), 0)"),
    "nodal_peak_capacity_factor": "max(ratio) FILTER (WHERE rank_ = 1)",
    "nodal_90th_percentile_capacity_factor": "avg(ratio) FILTER (WHERE rank_ <= ceil(n_ / 10.0))",
}


def _stats_sql(pairs: list[tuple[str, str]]) -> str:
    cols = ",\n       ".join(f"{_STATS[k]} AS {alias}" for k, alias in pairs)
    return f"WITH {_UNIT_INTERVALS_CTE}\nSELECT month, duid,\n       {cols}\nFROM rk GROUP BY month, duid\n"


PLANT_STATS_SQL = _stats_sql([(k, k) for k in _STATS])
CAPACITY_FACTOR_SQL = _stats_sql([("capacity_factor", "capacity_factor")])
ENERGY_VOLUME_SQL = _stats_sql([("volume", "volume_mwh")])
DISPATCH_VWAP_SQL = _stats_sql([("dispatch_vwap", "dispatch_vwap")])
TRADING_VWAP_SQL = _stats_sql([("trading_vwap", "trading_vwap")])
PEAK_CAPACITY_FACTOR_SQL = _stats_sql([("nodal_peak_capacity_factor", "peak_capacity_factor")])
TOP_DECILE_CAPACITY_FACTOR_SQL = _stats_sql(
    [("nodal_90th_percentile_capacity_factor", "top_decile_capacity_factor")])


PLANT_REVENUE_SQL = f"""
WITH ps AS ({PLANT_STATS_SQL}),
rc AS ({REGISTRY_CLEAN_SQL})
SELECT ps.month, ps.duid, rc.fuel_source_primary, rc.region, rc.participant, ps.volume,
       ps.volume * ps.dispatch_vwap AS dispatch_revenue,
       ps.volume * ps.trading_vwap AS trading_revenue
FROM ps LEFT JOIN rc ON ps.duid = rc.duid
"""
