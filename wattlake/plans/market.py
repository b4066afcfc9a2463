"""Market summaries: daily price extremes per region and daily energy by region and fuel.

Both are single aggregates over market days (04:00 to 04:00, so the 04:00
stamp closes the previous day).  Prices come from the preferred dispatch run.
Energy comes from deduplicated unit output, placed in the region the unit was
registered in at each interval (an as-of join) and labelled with the fuel
from the cleaned registry, which joins as a small lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.time import market_day_of_end
from wattlake.operators.select import prefer_intervention
from wattlake.plans.reads import clean_registry
from wattlake.plans.temporal import SQL_ARCHIVE_FIELDS, scada_with_region
from wattlake.sources.tables import read_table

HIGH_PRICE = 300.0   # $/MWh at or above which an interval counts as high-priced


def price_extremes_daily(spark: SparkSession, data_dir: str, high: float = HIGH_PRICE) -> DataFrame:
    """Per region and market day: intervals, high-priced and negative-priced intervals,
    and the highest, lowest and mean price."""
    price = prefer_intervention(read_table(spark, data_dir, "region_price").select(
        "settlementdate", "regionid", "intervention", "rrp"))
    rrp = F.col("rrp")
    return price.groupBy("regionid", market_day_of_end(F.col("settlementdate")).alias("market_day")).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count(F.when(rrp >= F.lit(high), 1)).alias("high_intervals"),
        F.count(F.when(rrp < 0, 1)).alias("negative_intervals"),
        F.max(rrp).alias("max_rrp"), F.min(rrp).alias("min_rrp"), F.avg(rrp).alias("mean_rrp"))


PRICE_EXTREMES_DAILY_SQL = """
WITH p AS (SELECT * FROM (SELECT settlementdate, regionid, rrp, row_number() OVER (
    PARTITION BY settlementdate, regionid ORDER BY intervention DESC, rrp NULLS FIRST) AS rn
    FROM region_price) WHERE rn = 1)
SELECT regionid, CAST(settlementdate - INTERVAL 4 HOUR - INTERVAL 1 MICROSECOND AS DATE) AS market_day,
       count(*) AS intervals, count(*) FILTER (WHERE rrp >= 300) AS high_intervals,
       count(*) FILTER (WHERE rrp < 0) AS negative_intervals,
       max(rrp) AS max_rrp, min(rrp) AS min_rrp, avg(rrp) AS mean_rrp
FROM p GROUP BY regionid, CAST(settlementdate - INTERVAL 4 HOUR - INTERVAL 1 MICROSECOND AS DATE)
"""


def regional_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, fuel and market day: units metered and energy in MWh.

    Intervals whose unit has no registered region are left out; a unit the
    registry does not list has a NULL fuel.
    """
    rows = scada_with_region(spark, data_dir).where(F.col("regionid").isNotNull())
    registry = clean_registry(read_table(spark, data_dir, "unit_registry"))
    fuel = registry.select("duid", "fuel_source_primary") if \
        "fuel_source_primary" in registry.columns else \
        registry.select("duid", F.lit(None).cast("string").alias("fuel_source_primary"))
    labelled = rows.join(fuel, "duid", "left")
    return labelled.groupBy("regionid", "fuel_source_primary",
                            market_day_of_end(F.col("settlementdate")).alias("market_day")).agg(
        F.count_distinct("duid").alias("units"),
        (F.coalesce(F.sum("scadavalue"), F.lit(0.0)) / F.lit(12.0)).alias("energy_mwh"))


_REGISTRY_COLUMNS = ["participant", "station_name", "region", "dispatch_type", "category",
                     "classification", "fuel_source_primary", "fuel_source_descriptor",
                     "technology_type_primary", "technology_type_descriptor", "aggregation",
                     "reg_cap_mw", "max_cap_mw"]
_MARKED = ",\n       ".join(
    f"coalesce(nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), ''), '-') AS {c}"
    for c in _REGISTRY_COLUMNS)

REGIONAL_FUEL_MIX_SQL = f"""
WITH s AS (SELECT settlementdate, duid, scadavalue, source_file, {SQL_ARCHIVE_FIELDS}
           FROM unit_scada),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settlementdate, duid
        ORDER BY _period, _chunk, source_file, scadavalue NULLS FIRST) AS rn FROM s) WHERE rn = 1),
u AS (SELECT * FROM (SELECT duid, start_date, regionid, row_number() OVER (
        PARTITION BY duid, start_date ORDER BY source_file) AS rn FROM unit_summary) WHERE rn = 1),
r AS (SELECT d.settlementdate, d.duid, d.scadavalue, u.regionid
      FROM d ASOF LEFT JOIN u ON d.duid = u.duid AND d.settlementdate >= u.start_date),
m AS (SELECT regexp_replace(duid, '^\\s+|\\s+$', '', 'g') AS duid,
       {_MARKED}
      FROM unit_registry),
g AS (SELECT duid, fuel_source_primary FROM (SELECT *, row_number() OVER (PARTITION BY duid
        ORDER BY station_name, {", ".join(_REGISTRY_COLUMNS)}) AS rn FROM m) WHERE rn = 1)
SELECT r.regionid, g.fuel_source_primary,
       CAST(r.settlementdate - INTERVAL 4 HOUR - INTERVAL 1 MICROSECOND AS DATE) AS market_day,
       count(DISTINCT r.duid) AS units, coalesce(sum(r.scadavalue), 0) / 12.0 AS energy_mwh
FROM r LEFT JOIN g ON r.duid = g.duid
WHERE r.regionid IS NOT NULL
GROUP BY r.regionid, g.fuel_source_primary, CAST(r.settlementdate - INTERVAL 4 HOUR - INTERVAL 1 MICROSECOND AS DATE)
"""
