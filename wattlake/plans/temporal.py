"""Version selection, carry-in and as-of jobs over the market tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.time import as_datetime, window_end
from wattlake.operators.asof import asof_join
from wattlake.operators.carry_in import carry_in_by_key, carry_in_global
from wattlake.operators.grid import fill_time_grid
from wattlake.operators.select import (dedup_by_archive, first_per_key, highest_version,
                                       prefer_intervention)
from wattlake.sources.tables import CATALOGUE, read_table

# DuckDB expressions that read archive period and chunk from an archive name.
SQL_ARCHIVE_FIELDS = """
  regexp_extract(replace(replace(source_file, '%2523', '#'), '%23', '#'), '(\\d{6})010000$', 1)
    AS _period,
  CASE WHEN replace(replace(source_file, '%2523', '#'), '%23', '#') LIKE 'PUBLIC_ARCHIVE#%'
       THEN CAST(regexp_extract(replace(replace(source_file, '%2523', '#'), '%23', '#'),
                                '#FILE(\\d+)#', 1) AS BIGINT)
       ELSE 1 END AS _chunk"""


def scada_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit output with republished rows removed: one value per unit and interval."""
    scada = read_table(spark, data_dir, "unit_scada").select(
        "settlementdate", "duid", "scadavalue", "source_file")
    return dedup_by_archive(scada, ["settlementdate", "duid"])


DEDUP_PRIMARY_KEY_SQL = f"""
WITH s AS (SELECT settlementdate, duid, scadavalue, source_file, {SQL_ARCHIVE_FIELDS}
           FROM unit_scada),
r AS (SELECT *, row_number() OVER (PARTITION BY settlementdate, duid
        ORDER BY _period, _chunk, source_file, scadavalue NULLS FIRST) AS rn FROM s)
SELECT settlementdate, duid, scadavalue, source_file FROM r WHERE rn = 1
"""


def unit_detail_highest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit detail with the highest numeric version per unit and effective date."""
    detail = read_table(spark, data_dir, "unit_detail").select(
        "duid", "effectivedate", "versionno", "registeredcapacity", "maxcapacity", "source_file")
    return highest_version(detail, ["duid", "effectivedate"]).drop("source_file")


HIGHEST_VERSION_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY duid, effectivedate
    ORDER BY versionno DESC, source_file, registeredcapacity NULLS FIRST,
             maxcapacity NULLS FIRST) AS rn FROM unit_detail)
SELECT duid, effectivedate, versionno, registeredcapacity, maxcapacity FROM r WHERE rn = 1
"""


def auto_key(columns: Sequence[str], version_col: str = "versionno") -> list[str]:
    """Key columns implied by a frame's columns: the union of the primary keys of
    every catalogued table whose whole key is present, minus the version.  Where no
    table's whole key is left, every column that is part of some key counts."""
    present = set(columns)
    key: list[str] = []
    for sp in CATALOGUE.values():
        if set(sp.key) <= present:
            key += [c for c in sp.key if c not in key and c != version_col]
    key = key or [c for sp in CATALOGUE.values() for c in sp.key if c in present and c != version_col]
    if not key:
        raise ValueError(f"none of the columns {list(columns)} is part of a table's key")
    return [c for c in columns if c in key]


def bid_prices_highest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest price-offer version per present key; ties to the latest offer, then archive."""
    prices = read_table(spark, data_dir, "bid_prices").select(
        "settlementdate", "duid", "bidtype", "direction", "versionno", "offerdate",
        "priceband1", "priceband5", "priceband10", "source_file")
    key = auto_key([c for c in prices.columns if c != "source_file"])
    out = first_per_key(prices, key, [("versionno", False), ("offerdate", False),
                                      ("source_file", True)])
    return out.select(*[c for c in prices.columns if c != "source_file"])


HIGHEST_VERSION_AUTO_KEY_SQL = """
WITH r AS (SELECT *, row_number() OVER (
    PARTITION BY settlementdate, duid, bidtype, direction
    ORDER BY versionno DESC, offerdate DESC, source_file, priceband1 NULLS FIRST,
             priceband5 NULLS FIRST, priceband10 NULLS FIRST) AS rn FROM bid_prices)
SELECT settlementdate, duid, bidtype, direction, versionno, offerdate,
       priceband1, priceband5, priceband10 FROM r WHERE rn = 1
"""


def region_price_preferred_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price per region and interval: the intervention run where present."""
    price = read_table(spark, data_dir, "region_price").select(
        "settlementdate", "regionid", "intervention", "rrp")
    return prefer_intervention(price)


PREFER_INTERVENTION_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY settlementdate, regionid
    ORDER BY intervention DESC, rrp NULLS FIRST) AS rn FROM region_price)
SELECT settlementdate, regionid, intervention, rrp FROM r WHERE rn = 1
"""


def unit_detail_carry_in(spark: SparkSession, data_dir: str, start="2024-07-01 00:00") -> DataFrame:
    """Unit detail from ``start`` on, plus every row tied at each unit's latest earlier date."""
    detail = read_table(spark, data_dir, "unit_detail").select(
        "duid", "effectivedate", "versionno", "source_file")
    return carry_in_by_key(detail, ["duid"], "effectivedate", start)


CARRY_IN_BY_KEY_SQL = """
WITH latest AS (SELECT duid, max(effectivedate) AS m FROM unit_detail
                WHERE effectivedate < TIMESTAMP '2024-07-01 00:00:00' GROUP BY duid)
SELECT duid, effectivedate, versionno, source_file, false AS carried_in FROM unit_detail
WHERE effectivedate >= TIMESTAMP '2024-07-01 00:00:00'
UNION ALL
SELECT u.duid, u.effectivedate, u.versionno, u.source_file, true AS carried_in
FROM unit_detail u JOIN latest l ON u.duid = l.duid AND u.effectivedate = l.m
"""


def unit_detail_carry_in_global(spark: SparkSession, data_dir: str,
                                start="2024-07-01 00:00") -> DataFrame:
    """Unit detail from ``start`` on, plus the one latest earlier row of the whole table."""
    detail = read_table(spark, data_dir, "unit_detail").select(
        "duid", "effectivedate", "versionno", "source_file")
    return carry_in_global(detail, "effectivedate", start,
                           tie_break=[("versionno", False), ("duid", True), ("source_file", True)])


CARRY_IN_GLOBAL_SQL = """
SELECT duid, effectivedate, versionno, source_file FROM unit_detail
WHERE effectivedate >= TIMESTAMP '2024-07-01 00:00:00'
UNION ALL
SELECT * FROM (
  SELECT duid, effectivedate, versionno, source_file FROM unit_detail
  WHERE effectivedate < TIMESTAMP '2024-07-01 00:00:00'
  ORDER BY effectivedate DESC, versionno DESC, duid, source_file LIMIT 1)
"""


def scada_with_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metered reading with the unit's capacity record in force at its time."""
    scada = read_table(spark, data_dir, "unit_scada").select("settlementdate", "duid",
                                                            "scadavalue")
    cap = unit_detail_highest_version(spark, data_dir).select(
        "duid", "effectivedate", "registeredcapacity", "maxcapacity")
    return asof_join(scada, cap, ["duid"], "settlementdate", "effectivedate",
                     right_cols=["registeredcapacity", "maxcapacity"],
                     right_time_as="effectivedate").select(
        "settlementdate", "duid", "scadavalue", "effectivedate", "registeredcapacity",
        "maxcapacity")


JOIN_ASOF_BACKWARD_SQL = """
WITH hv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY duid, effectivedate
      ORDER BY versionno DESC, source_file, registeredcapacity NULLS FIRST,
               maxcapacity NULLS FIRST) AS rn FROM unit_detail) WHERE rn = 1)
SELECT s.settlementdate, s.duid, s.scadavalue, h.effectivedate, h.registeredcapacity,
       h.maxcapacity
FROM unit_scada s ASOF LEFT JOIN hv h
  ON s.duid = h.duid AND s.settlementdate >= h.effectivedate
"""


def telemetry_next_price(spark: SparkSession, data_dir: str, region="STH1",
                         variable=2) -> DataFrame:
    """Each generator-output sample with the next interval's normal-run price of a region."""
    tele = read_table(spark, data_dir, "telemetry_4s").where(
        F.col("variablenumber") == variable).select("timestamp", "elementnumber", "value")
    price = read_table(spark, data_dir, "region_price").where(
        (F.col("regionid") == region) & (F.col("intervention") == 0)).select(
        "settlementdate", "rrp")
    return asof_join(tele, price, [], "timestamp", "settlementdate", direction="forward",
                     right_cols=["rrp"], right_time_as="settlementdate", bucket_minutes=60)


JOIN_ASOF_FORWARD_SQL = """
WITH t AS (SELECT timestamp, elementnumber, value FROM telemetry_4s WHERE variablenumber = 2),
p AS (SELECT settlementdate, min(rrp) AS rrp FROM region_price
      WHERE regionid = 'STH1' AND intervention = 0 GROUP BY settlementdate)
SELECT t.timestamp, t.elementnumber, t.value,
       (SELECT min(settlementdate) FROM p WHERE p.settlementdate >= t.timestamp) AS settlementdate,
       (SELECT rrp FROM p WHERE p.settlementdate = (SELECT min(settlementdate) FROM p
                                                   WHERE p.settlementdate >= t.timestamp)) AS rrp
FROM t
"""


def scada_time_grid(spark: SparkSession, data_dir: str, start="2024-07-31 00:00",
                    end="2024-08-01 00:00") -> DataFrame:
    """Every unit seen in (start, end] at every 5-minute point of [start, end)."""
    s, e = as_datetime(start), window_end(end)
    scada = read_table(spark, data_dir, "unit_scada")
    return fill_time_grid(scada, s, e - dt.timedelta(minutes=5), seen_after=s, seen_until=e)


FILL_TIME_GRID_SQL = f"""
WITH units AS (SELECT DISTINCT duid FROM unit_scada
               WHERE settlementdate > TIMESTAMP '2024-07-31 00:00:00'
                 AND settlementdate <= TIMESTAMP '2024-08-01 00:00:00'),
grid AS (SELECT duid, g.t AS settlementdate FROM units,
         (SELECT unnest(generate_series(TIMESTAMP '2024-07-31 00:00:00',
                 TIMESTAMP '2024-07-31 23:55:00', INTERVAL 5 MINUTE)) AS t) g),
s AS (SELECT settlementdate, duid, scadavalue, source_file, {SQL_ARCHIVE_FIELDS}
      FROM unit_scada),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settlementdate, duid
        ORDER BY _period, _chunk, source_file, scadavalue NULLS FIRST) AS rn FROM s) WHERE rn = 1)
SELECT g.settlementdate, g.duid, coalesce(d.scadavalue, 0.0) AS scadavalue
FROM grid g LEFT JOIN d ON g.duid = d.duid AND g.settlementdate = d.settlementdate
"""


def unit_summary_first_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit registration records, one per (unit, start date), from the earliest archive name."""
    summary = read_table(spark, data_dir, "unit_summary")
    return first_per_key(summary, ["duid", "start_date"], [("source_file", True)])


def scada_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated unit output with the region the unit was registered in at the time."""
    scada = scada_dedup(spark, data_dir).select("settlementdate", "duid", "scadavalue")
    region = unit_summary_first_archive(spark, data_dir).select("duid", "start_date", "regionid")
    return asof_join(scada, region, ["duid"], "settlementdate", "start_date",
                     right_cols=["regionid"])


UNIT_REGION_ASOF_SQL = f"""
WITH s AS (SELECT settlementdate, duid, scadavalue, source_file, {SQL_ARCHIVE_FIELDS}
           FROM unit_scada),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settlementdate, duid
        ORDER BY _period, _chunk, source_file, scadavalue NULLS FIRST) AS rn FROM s) WHERE rn = 1),
u AS (SELECT * FROM (SELECT duid, start_date, regionid, row_number() OVER (
        PARTITION BY duid, start_date ORDER BY source_file) AS rn FROM unit_summary) WHERE rn = 1)
SELECT d.settlementdate, d.duid, d.scadavalue, u.regionid
FROM d ASOF LEFT JOIN u ON d.duid = u.duid AND d.settlementdate >= u.start_date
"""
