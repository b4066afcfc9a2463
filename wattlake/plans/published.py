"""Jobs on published prices, price limits, rebids, curtailment and registration records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.time import as_datetime, market_day_of_end, ts_lit, window_end
from wattlake.operators.joins import join_equi
from wattlake.operators.select import first_per_key
from wattlake.sources.archives import with_archive_order
from wattlake.sources.tables import read_table

FIVE_MINUTE_START = "2021-10-01 00:00:00"    # trading intervals after this stamp last five minutes


def _window(start, end) -> tuple:
    s, e = as_datetime(start), window_end(end)
    if e <= s:
        raise ValueError(f"the window from {start!r} to {end!r} ends before it starts")
    return s, e


def trading_price_window(spark: SparkSession, data_dir: str, start="2021-09-29", end="2021-10-02") -> DataFrame:
    """Published trading prices for (start, end], with the length of each interval.

    Bounds may be text, dates or stamps; an end date covers its whole day.
    """
    s, e = _window(start, end)
    stamp = F.col("settlementdate")
    return read_table(spark, data_dir, "trading_price").where((stamp > ts_lit(s)) & (stamp <= ts_lit(e))).select(
        "settlementdate", "regionid", "rrp", "raiseregrrp", "lowerregrrp", "price_status",
        F.when(stamp <= ts_lit(FIVE_MINUTE_START), 30).otherwise(5).cast("long").alias("interval_minutes"))


TRADING_PRICE_WINDOW_SQL = """
SELECT settlementdate, regionid, rrp, raiseregrrp, lowerregrrp, price_status,
       CAST(CASE WHEN settlementdate <= TIMESTAMP '2021-10-01 00:00:00' THEN 30 ELSE 5 END AS BIGINT)
         AS interval_minutes
FROM trading_price
WHERE settlementdate > TIMESTAMP '2021-09-29 00:00:00' AND settlementdate <= TIMESTAMP '2021-10-03 00:00:00'
"""


def price_thresholds_in_force(spark: SparkSession, data_dir: str, start="2024-07-10", end="2024-08-02") -> DataFrame:
    """Price cap and floor versions that take effect in a window, and the one in force at its start.

    Archives repeat the history; a version is read from the earliest archive that holds it.
    """
    s, e = _window(start, end)
    rows = with_archive_order(read_table(spark, data_dir, "price_thresholds").where(
        F.col("effectivedate") < ts_lit(e))).select(
        "effectivedate", "versionno", "_archive_period", "_archive_chunk", "voll", "marketpricefloor")
    versions = first_per_key(rows, ["effectivedate", "versionno"], [("_archive_period", True), ("_archive_chunk", True)])
    columns = ["effectivedate", "versionno", "voll", "marketpricefloor"]
    early = F.col("effectivedate") < ts_lit(s)
    carried = versions.where(early).agg(F.max(F.struct(*columns)).alias("last")).where(
        "last IS NOT NULL").select("last.*", F.lit(True).alias("carried_in"))
    return versions.where(~early).select(*columns, F.lit(False).alias("carried_in")).unionByName(carried)


PRICE_THRESHOLDS_IN_FORCE_SQL = """
WITH n AS (SELECT *, replace(replace(source_file, '%2523', '#'), '%23', '#') AS name FROM price_thresholds
           WHERE effectivedate < TIMESTAMP '2024-08-03 00:00:00'),
v AS (SELECT * FROM (SELECT effectivedate, versionno, voll, marketpricefloor, row_number() OVER (
        PARTITION BY effectivedate, versionno
        ORDER BY regexp_extract(name, '(\\d{6})010000$', 1),
                 coalesce(try_cast(regexp_extract(name, '#FILE(\\d+)#', 1) AS BIGINT), 1),
                 voll NULLS FIRST, marketpricefloor NULLS FIRST) AS rn FROM n) WHERE rn = 1)
SELECT effectivedate, versionno, voll, marketpricefloor, false AS carried_in FROM v
WHERE effectivedate >= TIMESTAMP '2024-07-10 00:00:00'
UNION ALL
(SELECT effectivedate, versionno, voll, marketpricefloor, true FROM v
 WHERE effectivedate < TIMESTAMP '2024-07-10 00:00:00' ORDER BY effectivedate DESC, versionno DESC LIMIT 1)
"""


def rebid_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how late each unit changes its offers, per market day and service.

    An interval is rebid when its earliest and latest offers differ, so every count
    comes from pre-aggregated minima and maxima; busy units are reduced before the shuffle.
    """
    key = ["duid", "settlementdate", "bidtype"]
    rows = read_table(spark, data_dir, "bid_volumes").select(*key, "offerdate", "interval_datetime")
    day_begins = F.col("settlementdate") + F.make_dt_interval(hours=F.lit(4))
    offers = rows.groupBy(*key, "offerdate").agg(F.lit(1)).groupBy(*key).agg(
        F.count("*").alias("offers"), F.min("offerdate").alias("first_offer"), F.max("offerdate").alias("last_offer"),
        F.count_if(F.col("offerdate") >= day_begins).alias("late_offers"))
    intervals = rows.groupBy(*key, "interval_datetime").agg(
        (F.min("offerdate") < F.max("offerdate")).alias("rebid")).groupBy(*key).agg(
        F.count("*").alias("intervals"), F.count_if("rebid").alias("intervals_rebid"))
    return offers.join(intervals, key)


REBID_ACTIVITY_SQL = """
WITH i AS (SELECT duid, settlementdate, bidtype, interval_datetime, count(DISTINCT offerdate) AS n
           FROM bid_volumes GROUP BY ALL)
SELECT o.*, i.intervals, i.intervals_rebid FROM
  (SELECT duid, settlementdate, bidtype, count(DISTINCT offerdate) AS offers, min(offerdate) AS first_offer,
          max(offerdate) AS last_offer,
          count(DISTINCT offerdate) FILTER (offerdate >= settlementdate + INTERVAL 4 HOUR) AS late_offers
   FROM bid_volumes GROUP BY ALL) o
JOIN (SELECT duid, settlementdate, bidtype, count(*) AS intervals, count(*) FILTER (n > 1) AS intervals_rebid
      FROM i GROUP BY ALL) i USING (duid, settlementdate, bidtype)
"""


def curtailed_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy that capped wind and solar units could have made but were not dispatched for, per market day."""
    load = read_table(spark, data_dir, "dispatch_load").select(
        "duid", "settlementdate", "intervention", "semidispatchcap", "availability", "totalcleared")
    capped = first_per_key(load, ["duid", "settlementdate"], [("intervention", False)]).where("semidispatchcap = 1")
    known = F.col("availability").isNotNull() & F.col("totalcleared").isNotNull()
    lost = F.greatest(F.col("availability") - F.col("totalcleared"), F.lit(0.0))
    return capped.groupBy("duid", market_day_of_end(F.col("settlementdate")).alias("market_day")).agg(
        F.count("*").alias("capped_intervals"), F.sum(F.when(known, F.col("availability") / 12)).alias("available_mwh"),
        F.sum(F.when(known, lost / 12)).alias("curtailed_mwh"))


CURTAILED_ENERGY_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY duid, settlementdate
    ORDER BY intervention DESC, semidispatchcap NULLS FIRST, availability NULLS FIRST,
             totalcleared NULLS FIRST) AS rn FROM dispatch_load) WHERE rn = 1 AND semidispatchcap = 1)
SELECT duid, CAST(settlementdate - INTERVAL 4 HOUR - INTERVAL 1 MICROSECOND AS DATE) AS market_day,
       count(*) AS capped_intervals,
       sum(availability / 12) FILTER (totalcleared IS NOT NULL) AS available_mwh,
       sum(greatest(availability - totalcleared, 0) / 12)
         FILTER (availability IS NOT NULL AND totalcleared IS NOT NULL) AS curtailed_mwh
FROM d GROUP BY 1, 2
"""


def registration_with_technical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's registration records beside its technical records for the same connection point."""
    key = ["duid", "connectionpointid"]
    joined = join_equi(read_table(spark, data_dir, "unit_summary"), read_table(spark, data_dir, "unit_detail"),
                       key, key, "left")
    return joined.select(*key, "start_date", "end_date", "regionid", "effectivedate", "versionno", "maxcapacity",
                         "dispatchtype_x", "dispatchtype_y", "starttype_x", "starttype_y", "source_file_x",
                         "source_file_y")


REGISTRATION_WITH_TECHNICAL_SQL = """
SELECT s.duid, s.connectionpointid, s.start_date, s.end_date, s.regionid, d.effectivedate, d.versionno,
       d.maxcapacity, s.dispatchtype AS dispatchtype_x, d.dispatchtype AS dispatchtype_y,
       s.starttype AS starttype_x, d.starttype AS starttype_y, s.source_file AS source_file_x,
       d.source_file AS source_file_y
FROM unit_summary s LEFT JOIN unit_detail d
  ON s.duid IS NOT DISTINCT FROM d.duid AND s.connectionpointid IS NOT DISTINCT FROM d.connectionpointid
"""
