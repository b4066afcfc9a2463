"""Data-quality audits and archive bookkeeping over the whole store.

Every audit is a handful of partial aggregates; none collects a group.
Edge stamps use ranked windows filtered to the top three, which Spark runs
as a per-partition group limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.functions.time import (MICROS_PER_MINUTE, as_datetime, epoch_micros, floor_to,
                                     on_grid, ts_lit, window_end)
from wattlake.sources.archives import archive_fields, period_start
from wattlake.sources.scan import scope_bounds
from wattlake.sources.tables import spec, read_table

MANIFEST_TABLES = ["region_price", "region_summary", "interconnector_flow", "unit_scada",
                   "dispatch_load", "bid_volumes", "bid_prices", "unit_detail", "unit_summary"]


def manifest_of(names: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Classify archive names: scheme, table, archive period and chunk."""
    f = archive_fields(F.col(name_col))
    return names.select(name_col, f["scheme"].alias("scheme"), f["table_name"].alias("table_name"),
                        f["archive_period"].alias("archive_period"), f["chunk"].alias("chunk"),
                        *[c for c in names.columns if c != name_col])


def archive_manifest(spark: SparkSession, data_dir: str, tables=MANIFEST_TABLES) -> DataFrame:
    """Every distinct archive name across the tables, classified, with its row count."""
    names = None
    for t in tables:
        one = read_table(spark, data_dir, t).select("source_file")
        names = one if names is None else names.unionByName(one)
    counts = names.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    return manifest_of(counts)


ARCHIVE_MANIFEST_SQL = """
WITH n AS (
  SELECT source_file FROM region_price UNION ALL SELECT source_file FROM region_summary
  UNION ALL SELECT source_file FROM interconnector_flow UNION ALL SELECT source_file FROM unit_scada
  UNION ALL SELECT source_file FROM dispatch_load UNION ALL SELECT source_file FROM bid_volumes
  UNION ALL SELECT source_file FROM bid_prices UNION ALL SELECT source_file FROM unit_detail
  UNION ALL SELECT source_file FROM unit_summary),
c AS (SELECT source_file, count(*) AS n_rows,
             replace(replace(source_file, '%2523', '#'), '%23', '#') AS nm FROM n GROUP BY 1)
SELECT source_file,
  CASE WHEN regexp_matches(nm, '^PUBLIC_DVD_(.+)_(\\d{6})010000$') THEN 'dvd'
       WHEN regexp_matches(nm, '^PUBLIC_ARCHIVE#([^#]+)#FILE(\\d+)#(\\d{6})010000$') THEN 'archive'
       ELSE 'unknown' END AS scheme,
  CASE WHEN regexp_matches(nm, '^PUBLIC_DVD_(.+)_(\\d{6})010000$')
         THEN regexp_extract(nm, '^PUBLIC_DVD_(.+)_(\\d{6})010000$', 1)
       WHEN regexp_matches(nm, '^PUBLIC_ARCHIVE#([^#]+)#FILE(\\d+)#(\\d{6})010000$')
         THEN regexp_extract(nm, '^PUBLIC_ARCHIVE#([^#]+)#FILE(\\d+)#(\\d{6})010000$', 1) END
    AS table_name,
  CASE WHEN regexp_matches(nm, '^PUBLIC_DVD_(.+)_(\\d{6})010000$')
         THEN regexp_extract(nm, '^PUBLIC_DVD_(.+)_(\\d{6})010000$', 2)
       WHEN regexp_matches(nm, '^PUBLIC_ARCHIVE#([^#]+)#FILE(\\d+)#(\\d{6})010000$')
         THEN regexp_extract(nm, '^PUBLIC_ARCHIVE#([^#]+)#FILE(\\d+)#(\\d{6})010000$', 3) END
    AS archive_period,
  CASE WHEN regexp_matches(nm, '^PUBLIC_DVD_(.+)_(\\d{6})010000$') THEN 1::BIGINT
       WHEN regexp_matches(nm, '^PUBLIC_ARCHIVE#([^#]+)#FILE(\\d+)#(\\d{6})010000$')
         THEN CAST(regexp_extract(nm, '^PUBLIC_ARCHIVE#([^#]+)#FILE(\\d+)#(\\d{6})010000$', 2)
                   AS BIGINT) END AS chunk,
  n_rows
FROM c
"""


def telemetry_file_names(telemetry: DataFrame) -> DataFrame:
    """Telemetry rows carry no archive name; each 5-minute file is named by its
    slot start, ``FCAS_<yyyyMMddHHmm>``, with its archive month."""
    slot = floor_to(F.col("timestamp"), 5)
    return telemetry.select(
        F.concat(F.lit("FCAS_"), F.date_format(slot, "yyyyMMddHHmm")).alias("source_file"),
        F.date_format(slot, "yyyyMM").alias("archive_period")).distinct()


def scope_archives(spark: SparkSession, data_dir: str, start="2024-08-01 00:00",
                   end="2024-08-02 00:00",
                   tables=("unit_scada", "unit_detail", "unit_summary", "telemetry_4s")) -> DataFrame:
    """Archive files a window read must open, per table and its scope rule."""
    s, e = as_datetime(start), window_end(end)
    out = None
    for t in tables:
        sp = spec(t)
        rows = read_table(spark, data_dir, t)
        if "source_file" in rows.columns:
            files = rows.select("source_file").distinct().withColumn(
                "archive_period", archive_fields(F.col("source_file"))["archive_period"])
        else:
            files = telemetry_file_names(rows)
        lo, hi = scope_bounds(sp, s, e)
        p0 = period_start(F.col("archive_period"))
        if sp.scope == "all":
            inside = (p0 >= ts_lit(lo)) & (p0 <= ts_lit(hi))
        else:
            inside = (p0 <= ts_lit(hi)) & (p0 + F.make_ym_interval(months=F.lit(1)) > ts_lit(lo))
        picked = files.where(inside).select(F.lit(t).alias("table_name"), "source_file")
        out = picked if out is None else out.unionByName(picked)
    return out


# Window 2024-08-01 00:00 to 2024-08-02 00:00: range scope opens archives of July and
# August (one day of look-back), all-history opens 2015-01 to August, end-only and
# telemetry (no look-back) open August.
SCOPE_ARCHIVES_SQL = """
WITH f AS (
  SELECT 'unit_scada' AS table_name, source_file FROM (SELECT DISTINCT source_file FROM unit_scada)
  UNION ALL
  SELECT 'unit_detail', source_file FROM (SELECT DISTINCT source_file FROM unit_detail)
  UNION ALL
  SELECT 'unit_summary', source_file FROM (SELECT DISTINCT source_file FROM unit_summary)
  UNION ALL
  SELECT DISTINCT 'telemetry_4s', 'FCAS_' || strftime(
      to_timestamp(floor(epoch(timestamp) / 300) * 300)::TIMESTAMP, '%Y%m%d%H%M')
  FROM telemetry_4s),
p AS (SELECT table_name, source_file,
             CASE WHEN table_name = 'telemetry_4s' THEN substr(source_file, 6, 6)
                  ELSE regexp_extract(replace(replace(source_file, '%2523', '#'), '%23', '#'),
                                      '^PUBLIC_(?:DVD_.+_|ARCHIVE#.+#FILE\\d+#)(\\d{6})010000$', 1)
             END AS period
      FROM f)
SELECT table_name, source_file FROM p
WHERE (table_name = 'unit_scada' AND period BETWEEN '202407' AND '202408')
   OR (table_name = 'unit_detail' AND period BETWEEN '201501' AND '202408')
   OR (table_name IN ('unit_summary', 'telemetry_4s') AND period = '202408')
"""


def coverage_report(spark: SparkSession, data_dir: str, start="2024-07-25 00:00",
                    end="2024-08-10 00:00") -> DataFrame:
    """Per table: granules the window [start, end) needs, how many have data, and
    whether coverage is partial (some but not all)."""
    s, e = as_datetime(start), window_end(end)
    months = []
    cur = dt.datetime(s.year, s.month, 1)
    while cur < e:
        months.append(cur.strftime("%Y%m"))
        cur = dt.datetime(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    needed_months = spark.createDataFrame([(m,) for m in months], "granule string")
    parts = []
    for t in ("unit_scada", "region_price"):
        present = read_table(spark, data_dir, t).select(
            archive_fields(F.col("source_file"))["archive_period"].alias("granule")).distinct()
        parts.append(_coverage(t, needed_months, present))
    slot_width = 5 * MICROS_PER_MINUTE
    n_slots = int((e - s).total_seconds() // 300) + (1 if (e - s).total_seconds() % 300 else 0)
    slots = spark.range(n_slots).select(F.col("id").alias("granule"))
    tele = read_table(spark, data_dir, "telemetry_4s").where(
        (F.col("timestamp") >= ts_lit(s)) & (F.col("timestamp") < ts_lit(e)))
    present = tele.select(F.floor((epoch_micros(F.col("timestamp")) - F.lit(
        (s - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))) / F.lit(slot_width))
        .cast("long").alias("granule")).distinct()
    parts.append(_coverage("telemetry_4s", slots, present))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COVERAGE_REPORT_SQL = """
WITH months AS (SELECT DISTINCT strftime(m, '%Y%m') AS g FROM (SELECT unnest(generate_series(
        TIMESTAMP '2024-07-01 00:00:00', TIMESTAMP '2024-08-09 23:59:59', INTERVAL 1 MONTH)) AS m)),
arch AS (SELECT 'unit_scada' AS table_name,
                regexp_extract(source_file, '(\\d{6})010000$', 1) AS g FROM unit_scada
         UNION SELECT 'region_price', regexp_extract(source_file, '(\\d{6})010000$', 1)
         FROM region_price),
monthly AS (SELECT t.table_name, count(*) AS expected,
                   count(*) FILTER (WHERE a.g IS NOT NULL) AS present
            FROM (SELECT * FROM months, (VALUES ('unit_scada'), ('region_price')) v(table_name)) t
            LEFT JOIN (SELECT DISTINCT table_name, g FROM arch) a
              ON a.table_name = t.table_name AND a.g = t.g
            GROUP BY t.table_name),
slots AS (SELECT 'telemetry_4s' AS table_name, 4608 AS expected,
                 count(DISTINCT floor((epoch_us(timestamp)
                       - epoch_us(TIMESTAMP '2024-07-25 00:00:00')) / 300000000)) AS present
          FROM telemetry_4s
          WHERE timestamp >= TIMESTAMP '2024-07-25 00:00:00'
            AND timestamp < TIMESTAMP '2024-08-10 00:00:00')
SELECT table_name, CAST(expected AS BIGINT) AS expected, CAST(present AS BIGINT) AS present,
       present > 0 AND present < expected AS partial
FROM (SELECT * FROM monthly UNION ALL SELECT * FROM slots)
"""


def _coverage(table: str, needed: DataFrame, present: DataFrame) -> DataFrame:
    joined = needed.join(present.withColumn("_has", F.lit(1)), "granule", "left")
    agg = joined.agg(F.count(F.lit(1)).alias("expected"), F.count("_has").alias("present"))
    return agg.select(F.lit(table).alias("table_name"), "expected", "present",
                      ((F.col("present") > 0) & (F.col("present") < F.col("expected")))
                      .alias("partial"))


def archive_boundary_profile(spark: SparkSession, data_dir: str,
                             tables=("unit_scada", "region_price"),
                             time_col: str = "settlementdate", edge: int = 3) -> DataFrame:
    """Per archive file: rows, time range, and the first and last distinct stamps."""
    out = None
    for t in tables:
        rows = read_table(spark, data_dir, t).select(
            F.lit(t).alias("table_name"), "source_file", F.col(time_col).alias("_t"))
        counts = rows.groupBy("table_name", "source_file").agg(
            F.count(F.lit(1)).alias("rows"), F.min("_t").alias("min_time"),
            F.max("_t").alias("max_time"))
        stamps = rows.where(F.col("_t").isNotNull()).select("table_name", "source_file",
                                                            "_t").distinct()
        key = Window.partitionBy("table_name", "source_file")
        first = stamps.withColumn("_r", F.row_number().over(key.orderBy(F.col("_t").asc()))) \
            .where(F.col("_r") <= edge).groupBy("table_name", "source_file").agg(
                F.array_sort(F.collect_list("_t")).alias("first_stamps"))
        last = stamps.withColumn("_r", F.row_number().over(key.orderBy(F.col("_t").desc()))) \
            .where(F.col("_r") <= edge).groupBy("table_name", "source_file").agg(
                F.array_sort(F.collect_list("_t")).alias("last_stamps"))
        one = counts.join(first, ["table_name", "source_file"], "left") \
            .join(last, ["table_name", "source_file"], "left")
        out = one if out is None else out.unionByName(one)
    return out.select("table_name", "source_file", "rows", "min_time", "max_time",
                      "first_stamps", "last_stamps")


ARCHIVE_BOUNDARY_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
  WITH d AS (SELECT DISTINCT source_file, settlementdate AS t FROM {t}
             WHERE settlementdate IS NOT NULL),
  r AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY t) AS a,
               row_number() OVER (PARTITION BY source_file ORDER BY t DESC) AS z FROM d),
  e AS (SELECT source_file, list(t ORDER BY t) FILTER (WHERE a <= 3) AS first_stamps,
               list(t ORDER BY t) FILTER (WHERE z <= 3) AS last_stamps FROM r GROUP BY source_file),
  c AS (SELECT source_file, count(*) AS rows, min(settlementdate) AS min_time,
               max(settlementdate) AS max_time FROM {t} GROUP BY source_file)
  SELECT '{t}' AS table_name, c.source_file, c.rows, c.min_time, c.max_time,
         e.first_stamps, e.last_stamps
  FROM c LEFT JOIN e ON c.source_file = e.source_file)""" for t in ("unit_scada", "region_price"))


def bidtype_set_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit and market day: bid types offered, with those missing from and extra
    to the unit's usual set (types present on at least half of its market days)."""
    vol = read_table(spark, data_dir, "bid_volumes").select("duid", "settlementdate", "bidtype")
    per_type = vol.groupBy("duid", "settlementdate", "bidtype").agg(F.count(F.lit(1)).alias("_n"))
    per_day = per_type.groupBy("duid", "settlementdate").agg(
        F.array_sort(F.collect_list("bidtype")).alias("bidtypes"), F.sum("_n").alias("rows"))
    days = per_day.groupBy("duid").agg(F.count(F.lit(1)).alias("_days"))
    type_days = per_type.groupBy("duid", "bidtype").agg(F.count(F.lit(1)).alias("_tdays"))
    usual = type_days.join(days, "duid").where(F.col("_tdays") * 2 >= F.col("_days")) \
        .groupBy("duid").agg(F.array_sort(F.collect_list("bidtype")).alias("_usual"))
    out = per_day.join(usual, "duid", "left").withColumn(
        "_usual", F.coalesce(F.col("_usual"), F.array().cast("array<string>")))
    return out.select("duid", "settlementdate", "bidtypes", F.col("rows").cast("long"),
                      F.array_sort(F.array_except("_usual", "bidtypes")).alias("missing"),
                      F.array_sort(F.array_except("bidtypes", "_usual")).alias("extra"))


BIDTYPE_SET_AUDIT_SQL = """
WITH t AS (SELECT duid, settlementdate, bidtype, count(*) AS n FROM bid_volumes
           GROUP BY duid, settlementdate, bidtype),
d AS (SELECT duid, settlementdate, list_sort(list(bidtype)) AS bidtypes, sum(n) AS rows
      FROM t GROUP BY duid, settlementdate),
days AS (SELECT duid, count(*) AS nd FROM d GROUP BY duid),
td AS (SELECT duid, bidtype, count(*) AS ntd FROM t GROUP BY duid, bidtype),
u AS (SELECT td.duid, list_sort(list(td.bidtype)) AS usual FROM td JOIN days USING (duid)
      WHERE td.ntd * 2 >= days.nd GROUP BY td.duid)
SELECT d.duid, d.settlementdate, d.bidtypes, CAST(d.rows AS BIGINT) AS rows,
       list_sort(list_filter(coalesce(u.usual, []), lambda x: NOT list_contains(d.bidtypes, x)))
         AS missing,
       list_sort(list_filter(d.bidtypes, lambda x: NOT list_contains(coalesce(u.usual, []), x)))
         AS extra
FROM d LEFT JOIN u ON d.duid = u.duid
"""


def series_regularity_audit(spark: SparkSession, data_dir: str, step_minutes: int = 5) -> DataFrame:
    """Per unit: readings, first and last stamp, repeated stamps, off-grid stamps and
    gaps between consecutive on-grid stamps.

    Gaps are counted without ordering a unit's stamps: a step between
    consecutive distinct on-grid stamps is longer than one interval exactly
    when a stamp's predecessor on the grid is absent, so gaps are the on-grid
    stamps (other than the first) whose predecessor is missing, found with an
    anti join on (unit, stamp - step).
    """
    scada = read_table(spark, data_dir, "unit_scada").select("duid", "settlementdate")
    summary = scada.groupBy("duid").agg(
        F.count(F.lit(1)).alias("rows"), F.min("settlementdate").alias("first_time"),
        F.max("settlementdate").alias("last_time"),
        F.count_distinct("settlementdate").alias("_distinct"))
    stamps = scada.where(F.col("settlementdate").isNotNull()).distinct() \
        .withColumn("_on", on_grid(F.col("settlementdate"), step_minutes))
    grid_stats = stamps.groupBy("duid").agg(
        F.sum(F.when(~F.col("_on"), 1).otherwise(0)).alias("off_grid"),
        F.min(F.when(F.col("_on"), F.col("settlementdate"))).alias("_first_on"))
    on = stamps.where(F.col("_on")).select("duid", "settlementdate")
    prev = on.select("duid", (F.col("settlementdate") + F.make_dt_interval(
        mins=F.lit(step_minutes))).alias("settlementdate"))
    lonely = on.join(prev, ["duid", "settlementdate"], "left_anti")
    gaps = lonely.join(grid_stats.select("duid", "_first_on"), "duid") \
        .where(F.col("settlementdate") != F.col("_first_on")) \
        .groupBy("duid").agg(F.count(F.lit(1)).alias("gaps"))
    out = summary.join(grid_stats, "duid", "left").join(gaps, "duid", "left")
    return out.select("duid", F.col("rows").cast("long"), "first_time", "last_time",
                      (F.col("rows") - F.col("_distinct")).cast("long").alias("duplicate_stamps"),
                      F.coalesce(F.col("off_grid"), F.lit(0)).cast("long").alias("off_grid"),
                      F.coalesce(F.col("gaps"), F.lit(0)).cast("long").alias("gaps"))


SERIES_REGULARITY_SQL = """
WITH d AS (SELECT DISTINCT duid, settlementdate FROM unit_scada),
o AS (SELECT duid, settlementdate FROM d WHERE epoch_us(settlementdate) % 300000000 = 0),
st AS (SELECT duid, settlementdate, lag(settlementdate) OVER (PARTITION BY duid
        ORDER BY settlementdate) AS prev FROM o),
g AS (SELECT duid, count(*) FILTER (WHERE prev IS NOT NULL
        AND settlementdate - prev > INTERVAL 5 MINUTE) AS gaps FROM st GROUP BY duid),
f AS (SELECT duid, count(*) FILTER (WHERE epoch_us(settlementdate) % 300000000 <> 0) AS off_grid
      FROM d GROUP BY duid),
b AS (SELECT duid, count(*) AS rows, min(settlementdate) AS first_time,
             max(settlementdate) AS last_time, count(DISTINCT settlementdate) AS nd
      FROM unit_scada GROUP BY duid)
SELECT b.duid, b.rows, b.first_time, b.last_time, b.rows - b.nd AS duplicate_stamps,
       coalesce(f.off_grid, 0) AS off_grid, coalesce(g.gaps, 0) AS gaps
FROM b LEFT JOIN f ON b.duid = f.duid LEFT JOIN g ON b.duid = g.duid
"""

KEY_AUDIT_TABLES = {
    "unit_scada": ["settlementdate", "duid"],
    "unit_detail": ["duid", "effectivedate", "versionno"],
}


def key_overlap_audit(spark: SparkSession, data_dir: str, tables=None) -> DataFrame:
    """Per table: distinct keys, keys on several rows, keys in several archive files,
    and keys whose rows disagree on a column other than the archive name.

    Disagreement is found by comparing the smallest and largest payload per
    key (NULL equal to NULL), so each measure is a partial aggregate.
    """
    out = None
    for t, key in (tables or KEY_AUDIT_TABLES).items():
        df = read_table(spark, data_dir, t)
        payload = [c for c in df.columns if c not in key and c != "source_file"]
        row = F.struct(*[F.col(c) for c in payload])
        per_key = df.groupBy(*key).agg(
            F.count(F.lit(1)).alias("_n"), F.min("source_file").alias("_f0"),
            F.max("source_file").alias("_f1"), F.min(row).alias("_p0"), F.max(row).alias("_p1"))
        one = per_key.agg(
            F.count(F.lit(1)).alias("keys"),
            F.sum(F.when(F.col("_n") > 1, 1).otherwise(0)).alias("repeated_keys"),
            F.sum(F.when(F.col("_f0") != F.col("_f1"), 1).otherwise(0)).alias("cross_file_keys"),
            F.sum(F.when(~F.col("_p0").eqNullSafe(F.col("_p1")), 1).otherwise(0))
            .alias("conflicting_keys"))
        one = one.select(F.lit(t).alias("table_name"),
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                           for c in ("keys", "repeated_keys", "cross_file_keys",
                                     "conflicting_keys")])
        out = one if out is None else out.unionByName(one)
    return out


KEY_OVERLAP_SQL = """
WITH s AS (SELECT settlementdate, duid, count(*) AS n, count(DISTINCT source_file) AS nf,
                  count(DISTINCT coalesce(CAST(scadavalue AS VARCHAR), '<null>')) AS nv
           FROM unit_scada GROUP BY 1, 2),
u AS (SELECT duid, effectivedate, versionno, count(*) AS n, count(DISTINCT source_file) AS nf,
             count(DISTINCT row(registeredcapacity, maxcapacity, dispatchtype, connectionpointid,
                   agccapability, starttype, normallyonflag, lastchanged)) AS nv
      FROM unit_detail GROUP BY 1, 2, 3)
SELECT 'unit_scada' AS table_name, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS repeated_keys,
       count(*) FILTER (WHERE nf > 1) AS cross_file_keys,
       count(*) FILTER (WHERE nv > 1) AS conflicting_keys FROM s
UNION ALL
SELECT 'unit_detail', count(*), count(*) FILTER (WHERE n > 1), count(*) FILTER (WHERE nf > 1),
       count(*) FILTER (WHERE nv > 1) FROM u
"""
