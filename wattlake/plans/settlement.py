"""Settlement, resampling and regional price jobs.

``settlement_cost`` compares each unit's revenue under 5-minute settlement
(every interval at its own price) with 30-minute settlement (mean output of
the half hour at the mean price of the half hour).  It is two aggregation
levels: (unit, half-hour bin), then unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.time import as_datetime, ceil_to, market_day_of_end, ts_lit, window_end
from wattlake.operators.asof import asof_join
from wattlake.operators.grid import fill_time_grid
from wattlake.operators.resample import resample_mean
from wattlake.operators.select import first_per_key, prefer_intervention
from wattlake.plans.temporal import SQL_ARCHIVE_FIELDS, scada_dedup
from wattlake.sources.tables import read_table


def settlement_cost(spark: SparkSession, data_dir: str, start="2024-07-29 00:00",
                    end="2024-08-03 00:00") -> DataFrame:
    """Revenue and energy per unit under 5-minute and 30-minute settlement.

    Output is zero-filled on the grid start..end (both ends), the unit's
    region is the one registered at each stamp, and only stamps with a price
    for that region count.
    """
    s, e = as_datetime(start), window_end(end)
    scada = read_table(spark, data_dir, "unit_scada")
    grid = fill_time_grid(scada, s, e, seen_after=s, seen_until=e)
    summary = read_table(spark, data_dir, "unit_summary")
    region = first_per_key(summary.select("duid", "start_date", "regionid", "source_file"),
                           ["duid", "start_date"], [("source_file", True)])
    rows = asof_join(grid, region.select("duid", "start_date", "regionid"), ["duid"],
                     "settlementdate", "start_date", right_cols=["regionid"])
    in_window = (F.col("settlementdate") >= ts_lit(s)) & (F.col("settlementdate") <= ts_lit(e))
    price = prefer_intervention(read_table(spark, data_dir, "region_price").where(in_window)
                                .select("settlementdate", "regionid", "intervention", "rrp"))
    rows = rows.join(price.select("settlementdate", "regionid", "rrp"),
                     ["settlementdate", "regionid"], "inner")
    mw, rrp = F.col("scadavalue"), F.col("rrp")
    per_bin = rows.withColumn("_bin", ceil_to(F.col("settlementdate"), 30)).groupBy(
        "duid", "_bin").agg(F.sum(mw * rrp / F.lit(12.0)).alias("_dispatch"),
                            F.avg(mw).alias("_mw"), F.avg(rrp).alias("_rrp"))
    return per_bin.groupBy("duid").agg(
        F.sum("_dispatch").alias("dispatch_cost"),
        F.sum(F.col("_mw") * F.col("_rrp") / F.lit(2.0)).alias("trading_cost"),
        F.sum(F.col("_mw") / F.lit(2.0)).alias("energy_mwh"))


SETTLEMENT_COST_SQL = f"""
WITH units AS (SELECT DISTINCT duid FROM unit_scada
               WHERE settlementdate > TIMESTAMP '2024-07-29 00:00:00'
                 AND settlementdate <= TIMESTAMP '2024-08-03 00:00:00'),
grid AS (SELECT duid, g.t AS settlementdate FROM units,
         (SELECT unnest(generate_series(TIMESTAMP '2024-07-29 00:00:00',
                 TIMESTAMP '2024-08-03 00:00:00', INTERVAL 5 MINUTE)) AS t) g),
s AS (SELECT settlementdate, duid, scadavalue, source_file, {SQL_ARCHIVE_FIELDS}
      FROM unit_scada),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settlementdate, duid
        ORDER BY _period, _chunk, source_file, scadavalue NULLS FIRST) AS rn FROM s) WHERE rn = 1),
f AS (SELECT g.settlementdate, g.duid, coalesce(d.scadavalue, 0.0) AS mw
      FROM grid g LEFT JOIN d ON g.duid = d.duid AND g.settlementdate = d.settlementdate),
u AS (SELECT * FROM (SELECT duid, start_date, regionid, row_number() OVER (
        PARTITION BY duid, start_date ORDER BY source_file) AS rn FROM unit_summary) WHERE rn = 1),
r AS (SELECT f.settlementdate, f.duid, f.mw, u.regionid
      FROM f ASOF LEFT JOIN u ON f.duid = u.duid AND f.settlementdate >= u.start_date),
p AS (SELECT * FROM (SELECT settlementdate, regionid, rrp, row_number() OVER (
        PARTITION BY settlementdate, regionid ORDER BY intervention DESC, rrp NULLS FIRST) AS rn
      FROM region_price) WHERE rn = 1),
j AS (SELECT r.duid, r.mw, p.rrp,
             to_timestamp(ceil(epoch(r.settlementdate) / 1800) * 1800)::TIMESTAMP AS bin
      FROM r JOIN p ON r.settlementdate = p.settlementdate AND r.regionid = p.regionid),
b AS (SELECT duid, bin, sum(mw * rrp / 12.0) AS dc, avg(mw) AS m, avg(rrp) AS q
      FROM j GROUP BY duid, bin)
SELECT duid, sum(dc) AS dispatch_cost, sum(m * q / 2.0) AS trading_cost,
       sum(m / 2.0) AS energy_mwh
FROM b GROUP BY duid
"""


def half_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit output per right-closed 30-minute bin; empty bins between a unit's
    first and last bin appear with NULL."""
    scada = scada_dedup(spark, data_dir)
    return resample_mean(scada, ["duid"], "settlementdate", "scadavalue", "totalcleared")


RESAMPLE_LOAD_SQL = """
WITH s AS (SELECT settlementdate, duid, scadavalue, source_file,
  regexp_extract(replace(replace(source_file, '%2523', '#'), '%23', '#'), '(\\d{6})010000$', 1)
    AS _period,
  CASE WHEN replace(replace(source_file, '%2523', '#'), '%23', '#') LIKE 'PUBLIC_ARCHIVE#%'
       THEN CAST(regexp_extract(replace(replace(source_file, '%2523', '#'), '%23', '#'),
                                '#FILE(\\d+)#', 1) AS BIGINT) ELSE 1 END AS _chunk
  FROM unit_scada),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settlementdate, duid
        ORDER BY _period, _chunk, source_file, scadavalue NULLS FIRST) AS rn FROM s) WHERE rn = 1),
b AS (SELECT duid, to_timestamp(ceil(epoch(settlementdate) / 1800) * 1800)::TIMESTAMP AS bin,
             scadavalue FROM d),
m AS (SELECT duid, bin, avg(scadavalue) AS totalcleared FROM b GROUP BY duid, bin),
span AS (SELECT duid, min(bin) AS lo, max(bin) AS hi FROM m GROUP BY duid),
g AS (SELECT duid, unnest(generate_series(lo, hi, INTERVAL 30 MINUTE)) AS bin FROM span)
SELECT g.duid, g.bin AS settlementdate, m.totalcleared
FROM g LEFT JOIN m ON g.duid = m.duid AND g.bin = m.bin
"""


def half_hour_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean regional price per right-closed 30-minute bin, from the preferred run."""
    price = prefer_intervention(read_table(spark, data_dir, "region_price").select(
        "settlementdate", "regionid", "intervention", "rrp"))
    return resample_mean(price, ["regionid"], "settlementdate", "rrp", "rrp")


RESAMPLE_PRICE_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settlementdate, regionid
    ORDER BY intervention DESC, rrp NULLS FIRST) AS rn FROM region_price) WHERE rn = 1),
b AS (SELECT regionid, to_timestamp(ceil(epoch(settlementdate) / 1800) * 1800)::TIMESTAMP AS bin,
             rrp FROM p),
m AS (SELECT regionid, bin, avg(rrp) AS rrp FROM b GROUP BY regionid, bin),
span AS (SELECT regionid, min(bin) AS lo, max(bin) AS hi FROM m GROUP BY regionid),
g AS (SELECT regionid, unnest(generate_series(lo, hi, INTERVAL 30 MINUTE)) AS bin FROM span)
SELECT g.regionid, g.bin AS settlementdate, m.rrp
FROM g LEFT JOIN m ON g.regionid = m.regionid AND g.bin = m.bin
"""


def demand_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand-weighted regional price per right-closed 30-minute bin."""
    price = prefer_intervention(read_table(spark, data_dir, "region_price").select(
        "settlementdate", "regionid", "intervention", "rrp")).drop("intervention")
    demand = prefer_intervention(read_table(spark, data_dir, "region_summary").select(
        "settlementdate", "regionid", "intervention", "totaldemand")).drop("intervention")
    rows = price.join(demand, ["settlementdate", "regionid"], "inner")
    # Demand counts only beside a price; a bin without any stays, with a null price.
    weight = F.when(F.col("rrp").isNotNull(), F.col("totaldemand"))
    binned = rows.withColumn("_bin", ceil_to(F.col("settlementdate"), 30))
    out = binned.groupBy("regionid", "_bin").agg(
        F.try_divide(F.sum(F.col("rrp") * weight), F.sum(weight))
        .alias("price"))
    return out.select("regionid", F.col("_bin").alias("settlementdate"), "price")


DEMAND_WEIGHTED_PRICE_SQL = """
WITH p AS (SELECT * FROM (SELECT settlementdate, regionid, rrp, row_number() OVER (
    PARTITION BY settlementdate, regionid ORDER BY intervention DESC, rrp NULLS FIRST) AS rn
    FROM region_price) WHERE rn = 1),
d AS (SELECT * FROM (SELECT settlementdate, regionid, totaldemand, row_number() OVER (
    PARTITION BY settlementdate, regionid ORDER BY intervention DESC, totaldemand NULLS FIRST)
    AS rn FROM region_summary) WHERE rn = 1),
j AS (SELECT p.regionid, to_timestamp(ceil(epoch(p.settlementdate) / 1800) * 1800)::TIMESTAMP
             AS bin, rrp, totaldemand
      FROM p JOIN d ON p.settlementdate = d.settlementdate AND p.regionid = d.regionid)
SELECT regionid, bin AS settlementdate,
       sum(rrp * totaldemand) / nullif(sum(totaldemand) FILTER (rrp IS NOT NULL), 0) AS price
FROM j GROUP BY regionid, bin
"""


def net_site_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net output per station and interval: generation minus scheduled load."""
    scada = scada_dedup(spark, data_dir)
    summary = read_table(spark, data_dir, "unit_summary").select(
        "duid", "start_date", "stationid", "dispatchtype", "source_file")
    latest = first_per_key(summary, ["duid"], [("start_date", False), ("source_file", True)])
    rows = scada.join(latest.select("duid", "stationid", "dispatchtype"), "duid", "inner")
    signed = F.when(F.col("dispatchtype") == "LOAD", -F.col("scadavalue")).otherwise(
        F.col("scadavalue"))
    return rows.groupBy("stationid", "settlementdate").agg(F.sum(signed).alias("net_mw"))


NET_SITE_OUTPUT_SQL = """
WITH s AS (SELECT settlementdate, duid, scadavalue, source_file,
  regexp_extract(replace(replace(source_file, '%2523', '#'), '%23', '#'), '(\\d{6})010000$', 1)
    AS _period,
  CASE WHEN replace(replace(source_file, '%2523', '#'), '%23', '#') LIKE 'PUBLIC_ARCHIVE#%'
       THEN CAST(regexp_extract(replace(replace(source_file, '%2523', '#'), '%23', '#'),
                                '#FILE(\\d+)#', 1) AS BIGINT) ELSE 1 END AS _chunk
  FROM unit_scada),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settlementdate, duid
        ORDER BY _period, _chunk, source_file, scadavalue NULLS FIRST) AS rn FROM s) WHERE rn = 1),
u AS (SELECT * FROM (SELECT duid, stationid, dispatchtype, row_number() OVER (
        PARTITION BY duid ORDER BY start_date DESC, source_file, stationid, dispatchtype) AS rn
      FROM unit_summary) WHERE rn = 1)
SELECT u.stationid, d.settlementdate,
       sum(CASE WHEN u.dispatchtype = 'LOAD' THEN -d.scadavalue ELSE d.scadavalue END) AS net_mw
FROM d JOIN u ON d.duid = u.duid GROUP BY u.stationid, d.settlementdate
"""


def regulation_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each unit earns per market day for the regulation it had enabled, upward and downward.

    Each interval counts once, by its intervention run where there is one.  An interval
    without a region or a price earns nothing and is counted in ``unpriced``.
    """
    load = first_per_key(read_table(spark, data_dir, "dispatch_load").select(
        "duid", "settlementdate", "intervention", "raisereg", "lowerreg"), ["duid", "settlementdate"], [("intervention", False)])
    units = read_table(spark, data_dir, "unit_summary").select("duid", "start_date", "source_file", "regionid")
    regions = first_per_key(units, ["duid", "start_date"], [("source_file", True)]).drop("source_file")
    price = first_per_key(read_table(spark, data_dir, "region_price").select(
        "regionid", "settlementdate", "intervention", "raiseregrrp", "lowerregrrp"),
        ["regionid", "settlementdate"], [("intervention", False)]).drop("intervention").withColumn("priced", F.lit(True))
    placed = asof_join(load, regions, ["duid"], "settlementdate", "start_date")
    return placed.join(price, ["regionid", "settlementdate"], "left").groupBy(
        "duid", market_day_of_end(F.col("settlementdate")).alias("market_day")).agg(
        F.sum(F.col("raisereg") * F.col("raiseregrrp") / 12).alias("raise_revenue"),
        F.sum(F.col("lowerreg") * F.col("lowerregrrp") / 12).alias("lower_revenue"),
        F.count_if(F.isnull("priced")).alias("unpriced"))


REGULATION_REVENUE_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY duid, settlementdate
      ORDER BY intervention DESC, raisereg NULLS FIRST, lowerreg NULLS FIRST) AS rn FROM dispatch_load) WHERE rn = 1),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY duid, start_date
      ORDER BY source_file, regionid NULLS FIRST) AS rn FROM unit_summary) WHERE rn = 1),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY regionid, settlementdate
      ORDER BY intervention DESC, raiseregrrp NULLS FIRST, lowerregrrp NULLS FIRST) AS rn FROM region_price) WHERE rn = 1),
r AS (SELECT d.*, u.regionid FROM d ASOF LEFT JOIN u ON d.duid = u.duid AND d.settlementdate >= u.start_date)
SELECT r.duid, CAST(r.settlementdate - INTERVAL 4 HOUR - INTERVAL 1 MICROSECOND AS DATE) AS market_day,
       sum(raisereg * raiseregrrp / 12) AS raise_revenue, sum(lowerreg * lowerregrrp / 12) AS lower_revenue,
       count(*) FILTER (WHERE p.regionid IS NULL) AS unpriced
FROM r LEFT JOIN p ON r.regionid = p.regionid AND r.settlementdate = p.settlementdate
GROUP BY 1, 2
"""
