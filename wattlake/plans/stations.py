"""Station lookups and unit output views: name search, station output, target tracking.

Registry lookups are small dimension tables.  They are joined to the fact
tables as semi joins; adaptive execution broadcasts the lookup side only when
its measured size is under the session's broadcast threshold, and otherwise
plans a shuffle join, so no broadcast depends on an unchecked size.  Filters
on unit and time are applied to the fact scan before any deduplication, which
is valid because both are part of the deduplication key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.text import strip
from wattlake.functions.time import ts_lit
from wattlake.operators.select import dedup_by_archive
from wattlake.plans.temporal import SQL_ARCHIVE_FIELDS
from wattlake.sources.tables import read_table

STATION_PATTERN = "Ridge"


def name_matches(name: Column, pattern: str, regex: bool = False) -> Column:
    """Case-sensitive match of a name: a literal substring, or a regular expression."""
    return name.rlike(pattern) if regex else name.contains(pattern)


def stations_named(registry: DataFrame, pattern: str, regex: bool = False) -> DataFrame:
    """Registry rows whose stripped station name contains ``pattern``; one row per match."""
    name = strip(F.col("station_name"))
    return registry.where(name_matches(name, pattern, regex)).select(
        name.alias("station_name"), strip(F.col("duid")).alias("duid"))


def search_names(spark: SparkSession, data_dir: str, pattern: str = STATION_PATTERN) -> DataFrame:
    """Stations whose name contains a pattern, with their units."""
    return stations_named(read_table(spark, data_dir, "unit_registry"), pattern)


SEARCH_NAMES_SQL = """
SELECT trim(station_name) AS station_name, trim(duid) AS duid FROM unit_registry
WHERE contains(trim(station_name), 'Ridge')
"""


def output_of_units(scada: DataFrame, units: DataFrame, start, end) -> DataFrame:
    """Deduplicated output of the listed units for (start, end]."""
    window = (F.col("settlementdate") > ts_lit(start)) & (F.col("settlementdate") <= ts_lit(end))
    rows = scada.where(window).join(units.select("duid").distinct(), "duid", "left_semi")
    return dedup_by_archive(rows.select("settlementdate", "duid", "scadavalue", "source_file"),
                            ["settlementdate", "duid"])


def station_output(spark: SparkSession, data_dir: str, pattern: str = STATION_PATTERN,
                   start="2024-07-30 00:00", end="2024-07-31 00:00") -> DataFrame:
    """Output series of every unit of the stations whose name contains ``pattern``."""
    units = search_names(spark, data_dir, pattern)
    scada = read_table(spark, data_dir, "unit_scada")
    return output_of_units(scada, units, start, end).select("duid", "settlementdate",
                                                            "scadavalue")


STATION_OUTPUT_SQL = f"""
WITH u AS (SELECT DISTINCT trim(duid) AS duid FROM unit_registry
           WHERE contains(trim(station_name), 'Ridge')),
s AS (SELECT settlementdate, duid, scadavalue, source_file, {SQL_ARCHIVE_FIELDS}
      FROM unit_scada),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settlementdate, duid
        ORDER BY _period, _chunk, source_file, scadavalue NULLS FIRST) AS rn FROM s) WHERE rn = 1)
SELECT d.duid, d.settlementdate, d.scadavalue FROM d JOIN u ON d.duid = u.duid
WHERE d.settlementdate > TIMESTAMP '2024-07-30 00:00:00'
  AND d.settlementdate <= TIMESTAMP '2024-07-31 00:00:00'
"""


def tracking_deviation(scada: DataFrame, targets: DataFrame) -> DataFrame:
    """Per unit and day, readings with both values and their mean absolute deviation.

    Both inputs are already one row per (settlementdate, duid), so the join is
    one-to-one; it and the daily aggregate shuffle on keys that spread a busy
    unit over its intervals.  The day is that of the interval's start.
    """
    joined = scada.join(targets, ["settlementdate", "duid"])
    both = F.col("scadavalue").isNotNull() & F.col("totalcleared").isNotNull()
    day = F.to_date(F.col("settlementdate") - F.expr("INTERVAL 5 MINUTES"))
    return joined.groupBy("duid", day.alias("day")).agg(
        F.count(F.when(both, 1)).alias("n"),
        F.avg(F.when(both, F.abs(F.col("scadavalue") - F.col("totalcleared")))).alias(
            "mean_abs_dev"))


def scada_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each unit's metered output strays from its normal-run dispatch target, per day."""
    scada = dedup_by_archive(read_table(spark, data_dir, "unit_scada").select(
        "settlementdate", "duid", "scadavalue", "source_file"), ["settlementdate", "duid"])
    targets = dedup_by_archive(
        read_table(spark, data_dir, "dispatch_load").where(F.col("intervention") == 0).select(
            "settlementdate", "duid", "totalcleared", "source_file"),
        ["settlementdate", "duid"])
    return tracking_deviation(scada.drop("source_file"), targets.drop("source_file"))


SCADA_VS_TARGET_SQL = f"""
WITH s AS (SELECT settlementdate, duid, scadavalue, source_file, {SQL_ARCHIVE_FIELDS}
           FROM unit_scada),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settlementdate, duid
        ORDER BY _period, _chunk, source_file, scadavalue NULLS FIRST) AS rn FROM s) WHERE rn = 1),
l AS (SELECT settlementdate, duid, totalcleared, source_file, {SQL_ARCHIVE_FIELDS}
      FROM dispatch_load WHERE intervention = 0),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settlementdate, duid
        ORDER BY _period, _chunk, source_file, totalcleared NULLS FIRST) AS rn FROM l)
      WHERE rn = 1)
SELECT d.duid, CAST(d.settlementdate - INTERVAL 5 MINUTE AS DATE) AS day,
       count(CASE WHEN d.scadavalue IS NOT NULL AND t.totalcleared IS NOT NULL THEN 1 END) AS n,
       avg(CASE WHEN d.scadavalue IS NOT NULL AND t.totalcleared IS NOT NULL
                THEN abs(d.scadavalue - t.totalcleared) END) AS mean_abs_dev
FROM d JOIN t ON d.settlementdate = t.settlementdate AND d.duid = t.duid
GROUP BY d.duid, CAST(d.settlementdate - INTERVAL 5 MINUTE AS DATE)
"""
