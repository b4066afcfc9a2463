"""Operators on small hand-built rows, checked against brute force or hand-computed values."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from wattlake.functions.infer import infer_types
from wattlake.functions.time import parse_stamp
from wattlake.operators.asof import asof_join
from wattlake.operators.grid import fill_time_grid
from wattlake.operators.resample import resample_mean
from wattlake.operators.select import dedup_by_archive, highest_version, prefer_intervention
from wattlake.sources.archives import archive_chunk, archive_fields, archive_period
from wattlake.sources.vintages import union_vintages

T0 = dt.datetime(2024, 8, 1)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# ---------------------------------------------------------------- as-of joins

def brute_asof(left, right, direction):
    """Brute-force as-of join: for each (key, t) pick the matching right row.

    Right rows with the same key and time are reduced to the smallest value,
    the tie rule of the operator.
    """
    out = []
    for k, t in left:
        cands = [(rt, v) for rk, rt, v in right if rk == k and
                 (rt <= t if direction == "backward" else rt >= t)]
        if not cands:
            out.append((k, t, None, None))
            continue
        best_t = max(c[0] for c in cands) if direction == "backward" else min(c[0] for c in cands)
        vals = [v for rt, v in cands if rt == best_t]
        non_null = [v for v in vals if v is not None]
        val = None if None in vals else min(non_null)
        out.append((k, t, best_t, val))
    return sorted(out, key=repr)


rows_left = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 4000)),
                     min_size=1, max_size=25)
rows_right = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 4000),
                                st.one_of(st.none(), st.integers(0, 5))), max_size=15)


@settings(max_examples=12, deadline=None)
@given(left=rows_left, right=rows_right, direction=st.sampled_from(["backward", "forward"]),
       bucket=st.sampled_from([None, 30]))
def test_asof_join_matches_brute_force(spark, left, right, direction, bucket):
    lrows = [(k, at(m)) for k, m in left]
    rrows = [(k, at(m), None if v is None else float(v)) for k, m, v in right]
    ldf = spark.createDataFrame(lrows, "k string, t timestamp_ntz")
    rdf = spark.createDataFrame(rrows, "k string, rt timestamp_ntz, v double")
    out = asof_join(ldf, rdf, ["k"], "t", "rt", direction=direction, right_cols=["v"],
                    right_time_as="rt", bucket_minutes=bucket)
    got = sorted([tuple(r) for r in out.select("k", "t", "rt", "v").collect()], key=repr)
    assert got == brute_asof(lrows, rrows, direction)


def test_asof_null_field_does_not_reach_back(spark):
    right = spark.createDataFrame([("a", at(0), 5.0), ("a", at(10), None)],
                                  "k string, rt timestamp_ntz, v double")
    left = spark.createDataFrame([("a", at(20))], "k string, t timestamp_ntz")
    row = asof_join(left, right, ["k"], "t", "rt", right_cols=["v"]).first()
    assert row["v"] is None


# ---------------------------------------------------------------- carry-in


# ---------------------------------------------------------------- version and run selection

def test_highest_version_is_numeric(spark):
    df = spark.createDataFrame([("U1", T0, 9, 250.0, "f"), ("U1", T0, 10, 800.0, "f"),
                                ("U1", T0, 2, 100.0, "f")],
                               "duid string, effectivedate timestamp_ntz, versionno long, "
                               "maxcapacity double, source_file string")
    row = highest_version(df, ["duid", "effectivedate"]).first()
    assert (row["versionno"], row["maxcapacity"]) == (10, 800.0)


def test_prefer_intervention_takes_intervention_run(spark):
    df = spark.createDataFrame([(T0, "R1", 0, 110.0), (T0, "R1", 1, 112.0), (at(5), "R1", 0, 90.0)],
                               "settlementdate timestamp_ntz, regionid string, "
                               "intervention long, rrp double")
    got = sorted((r["settlementdate"], r["rrp"]) for r in prefer_intervention(df).collect())
    assert got == [(T0, 112.0), (at(5), 90.0)]


def test_dedup_keeps_earliest_archive(spark):
    late = "PUBLIC_ARCHIVE#DISPATCH_UNIT_SCADA#FILE02#202408010000"
    early = "PUBLIC_ARCHIVE#DISPATCH_UNIT_SCADA#FILE01#202408010000"
    july = "PUBLIC_DVD_DISPATCH_UNIT_SCADA_202407010000"
    df = spark.createDataFrame([(at(5), "U1", 2.0, late), (at(5), "U1", 1.0, early),
                                (at(5), "U1", 1.0, early), (T0, "U1", 7.0, late),
                                (T0, "U1", 8.0, july)],
                               "settlementdate timestamp_ntz, duid string, scadavalue double, "
                               "source_file string")
    out = dedup_by_archive(df, ["settlementdate", "duid"])
    got = sorted((r["settlementdate"], r["scadavalue"]) for r in out.collect())
    assert got == [(T0, 8.0), (at(5), 1.0)]


def test_dedup_spreads_a_hot_key_over_tasks(spark):
    """A unit holding most rows is reduced map-side: the plan has a partial aggregate."""
    rows = [(at(5 * (i % 50)), "HOT", float(i), "PUBLIC_DVD_X_202407010000") for i in range(400)]
    rows += [(at(5), f"U{i}", 1.0, "PUBLIC_DVD_X_202407010000") for i in range(20)]
    df = spark.createDataFrame(rows, "settlementdate timestamp_ntz, duid string, "
                                     "scadavalue double, source_file string").repartition(8)
    out = dedup_by_archive(df, ["settlementdate", "duid"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
    assert out.where(F.col("duid") == "HOT").count() == 50


# ---------------------------------------------------------------- grids and resampling

def one_reading_each(spark):
    return spark.range(20).select(F.concat(F.lit("U"), "id").alias("duid"), F.lit(at(5)).alias("settlementdate"),
                                  F.lit(60.0).alias("scadavalue"), F.lit("A").alias("source_file"))


def test_time_grid_is_sorted_by_as_many_tasks_as_there_are_shuffle_partitions(spark):
    """Points are few bytes once compressed, so adaptive execution would join them into few large tasks."""
    grid = fill_time_grid(one_reading_each(spark), at(0), at(30 * 1440))
    tasks = grid.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) == 8 and sum(r["count"] for r in tasks) == 20 * (30 * 288 + 1)


def test_points_of_a_bin_lie_together_without_another_shuffle(spark):
    grid = fill_time_grid(one_reading_each(spark), at(0), at(30 * 1440), bin_minutes=30)
    rows = grid.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("duid", "bin_end")))
    assert rows.select(F.spark_partition_id()).distinct().count() == 8
    found = {r["settlementdate"]: (r["bin_end"], r["n"]) for r in rows.where("duid = 'U1'").collect()}
    assert len(found) == 30 * 288 + 1 and found[at(0)] == (at(0), 1)
    assert found[at(5)] == found[at(30)] == (at(30), 6) and found[at(35)] == (at(60), 6)


def test_fill_time_grid_zero_fills_and_drops_off_grid(spark):
    df = spark.createDataFrame([
        (at(5), "U1", 3.0, "PUBLIC_DVD_X_202407010000"),
        (at(7), "U1", 9.0, "PUBLIC_DVD_X_202407010000"),      # off the 5-minute grid
        (at(10), "U1", None, "PUBLIC_DVD_X_202407010000"),
        (at(15), "U2", 4.0, "PUBLIC_DVD_X_202407010000")],
        "settlementdate timestamp_ntz, duid string, scadavalue double, source_file string")
    out = fill_time_grid(df, at(0), at(15), seen_after=at(0), seen_until=at(15))
    got = sorted((r["duid"], r["settlementdate"], r["scadavalue"]) for r in out.collect())
    expected = sorted([("U1", at(m), {5: 3.0}.get(m, 0.0)) for m in (0, 5, 10, 15)] +
                      [("U2", at(m), {15: 4.0}.get(m, 0.0)) for m in (0, 5, 10, 15)])
    assert got == expected


def test_resample_is_right_closed_and_fills_gaps(spark):
    df = spark.createDataFrame([("U1", at(m), float(m)) for m in (5, 10, 30, 35, 95)] +
                               [("U1", at(40), None)],
                               "duid string, settlementdate timestamp_ntz, scadavalue double")
    out = resample_mean(df, ["duid"], "settlementdate", "scadavalue", "totalcleared")
    got = sorted((r["settlementdate"], r["totalcleared"]) for r in out.collect())
    assert got == [(at(30), 15.0), (at(60), 35.0), (at(90), None), (at(120), 95.0)]


# ---------------------------------------------------------------- scalar functions

def test_parse_stamp_formats_and_truncation(spark):
    texts = ["2024/08/01 00:05:00", "2024/08/01 00:05:00.250", "2024-08-01 00:05:00",
             " 2024/08/01 00:05:00 ", "2024/08/01", "2024", "01/08/2024 00:05:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_stamp(F.col("s"))).collect()]
    assert got == [at(5), at(5) + dt.timedelta(milliseconds=250), at(5), at(5),
                   None, None, None, None]


def test_infer_types(spark):
    df = spark.createDataFrame([("2024/08/01 00:05:00", "1.5", "1d", None),
                                ("2024-08-01 00:10:00", "-2", "NaN", None)],
                               "a string, b string, c string, d string")
    assert infer_types(df) == {"a": "timestamp", "b": "double", "c": "string", "d": "string"}


def test_archive_fields_both_schemes(spark):
    names = ["PUBLIC_DVD_DISPATCHPRICE_202407010000",
             "PUBLIC_ARCHIVE#DISPATCHPRICE#FILE03#202408010000",
             "PUBLIC_ARCHIVE%23DISPATCHPRICE%23FILE01%23202408010000.zip",
             "PUBLIC_ARCHIVE%2523DISPATCHPRICE%2523FILE02%2523202408010000",
             "README.txt"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    f = archive_fields(F.col("n"))
    got = [tuple(r) for r in df.select(f["scheme"], f["table_name"], f["archive_period"],
                                       f["chunk"]).collect()]
    assert got == [("dvd", "DISPATCHPRICE", "202407", 1), ("archive", "DISPATCHPRICE", "202408", 3),
                   ("archive", "DISPATCHPRICE", "202408", 1),
                   ("archive", "DISPATCHPRICE", "202408", 2), ("unknown", None, None, None)]


def test_union_vintages_gives_typed_nulls(spark):
    old = spark.createDataFrame([(110.0, "R1")], "rrp double, regionid string")
    new = spark.createDataFrame([("R2", 120.0, 5.0)], "regionid string, rrp double, raise1 double")
    out = union_vintages([old, new])
    assert out.schema["raise1"].dataType.simpleString() == "double"
    assert sorted(tuple(r) for r in out.collect()) == [(110.0, "R1", None), (120.0, "R2", 5.0)]


# ---------------------------------------------------------------- randomised carry-in


def test_fast_period_and_chunk_agree_with_full_parse(spark):
    names = ["PUBLIC_DVD_DISPATCHPRICE_202407010000", "PUBLIC_DVD_BIDPEROFFER_D_201912010000.zip",
             "PUBLIC_ARCHIVE#DISPATCHPRICE#FILE03#202408010000",
             "PUBLIC_ARCHIVE%23BIDPEROFFER%23FILE12%23202501010000.CSV",
             "PUBLIC_ARCHIVE%2523X%2523FILE02%2523202408010000", "PUBLIC_DAILY_202408010000",
             "README.txt", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    full = archive_fields(F.col("n"))
    rows = df.select(full["archive_period"].alias("p"), full["chunk"].alias("c"),
                     archive_period(F.col("n")).alias("fp"), archive_chunk(F.col("n")).alias("fc"))
    for r in rows.collect():
        assert (r["p"], r["c"]) == (r["fp"], r["fc"])


@settings(max_examples=10, deadline=None)
@given(left=st.lists(st.integers(0, 6000), min_size=1, max_size=20),
       right=st.lists(st.tuples(st.integers(0, 6000), st.integers(0, 5)), max_size=20),
       direction=st.sampled_from(["backward", "forward"]))
def test_asof_join_without_key_spans_blocks(spark, left, right, direction):
    """Times spread over several days, so neighbours often sit in another block."""
    lrows = [("k", at(m)) for m in left]
    rrows = [("k", at(m), float(v)) for m, v in right]
    ldf = spark.createDataFrame([(t,) for _, t in lrows], "t timestamp_ntz")
    rdf = spark.createDataFrame([(t, v) for _, t, v in rrows], "rt timestamp_ntz, v double")
    out = asof_join(ldf, rdf, [], "t", "rt", direction=direction, right_cols=["v"],
                    right_time_as="rt", bucket_minutes=600)
    got = sorted([("k", *tuple(r)) for r in out.select("t", "rt", "v").collect()], key=repr)
    assert got == brute_asof(lrows, rrows, direction)


def brute_resample(rows, width):
    """Mean of non-NULL values per key and right-closed bin, every bin from first to last."""
    bins: dict = {}
    for k, m, v in rows:
        end = -(-m // width) * width          # the bin end at or after the stamp
        bins.setdefault(k, {}).setdefault(end, []).append(v)
    out = []
    for k, per in bins.items():
        for end in range(min(per), max(per) + 1, width):
            vals = [v for v in per.get(end, []) if v is not None]
            out.append((k, at(end), sum(vals) / len(vals) if vals else None))
    return sorted(out, key=repr)


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(1, 600).map(lambda m: 5 * m),
                               st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=30))
def test_resample_matches_brute_force(spark, rows):
    data = [(k, at(m), None if v is None else float(v)) for k, m, v in rows]
    df = spark.createDataFrame(data, "duid string, settlementdate timestamp_ntz, scadavalue double")
    out = resample_mean(df, ["duid"], "settlementdate", "scadavalue", "mean")
    got = sorted([tuple(r) for r in out.select("duid", "settlementdate", "mean").collect()],
                 key=repr)
    expected = brute_resample([(k, m, v) for k, m, v in rows], 30)
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    for g, e in zip(got, expected):
        assert (g[2] is None and e[2] is None) or g[2] == pytest.approx(e[2])


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(1, 4)),
                               st.sampled_from(["f1", "f2", "f3"]), st.integers(0, 9)),
                     min_size=1, max_size=30))
def test_first_per_key_matches_brute_force(spark, rows):
    """Highest version first (NULL last), then smallest file, then smallest value."""
    from wattlake.operators.select import first_per_key

    df = spark.createDataFrame(rows, "k string, versionno long, source_file string, v long")
    out = first_per_key(df, ["k"], [("versionno", False), ("source_file", True)])
    got = sorted((tuple(r) for r in out.select("k", "versionno", "source_file", "v").collect()),
                 key=repr)
    expected = []
    for key in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == key]
        expected.append(min(group, key=lambda r: (r[1] is None, -(r[1] or 0), r[2], r[3])))
    assert got == sorted(expected, key=repr)
