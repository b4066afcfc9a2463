"""Plain CSV readers on files written by the test (values made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import types as T

from wattlake.sources.csvfiles import (latest_snapshot, read_header_csv, read_lookup_csv, read_telemetry_csv,
                                       write_daily_csv)


def write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_telemetry_rows_and_rejects(spark, scratch):
    folder = f"{scratch}/tele-{uuid.uuid4().hex[:8]}"
    path = write(folder, "FCAS_202408010005.csv",
                 "2024/08/01 00:00:04,101,2,55.5,0\n"
                 "2024/08/01 00:00:08,101,2,,0\n"
                 "2024/08/01,101,2,56,0\n"
                 "2024-08-01 00:00:12,102,1, -3.25 ,1\n")
    good, rejects = read_telemetry_csv(spark, [path])
    got = sorted(tuple(r) for r in good.collect())
    assert got == [(dt.datetime(2024, 8, 1, 0, 0, 4), 101, 2, 55.5, 0),
                   (dt.datetime(2024, 8, 1, 0, 0, 8), 101, 2, None, 0),
                   (dt.datetime(2024, 8, 1, 0, 0, 12), 102, 1, -3.25, 1)]
    assert [r["timestamp_text"] for r in rejects.collect()] == ["2024/08/01"]


def test_lookup_reads_only_the_latest_snapshot(spark, scratch):
    folder = f"{scratch}/elements-{uuid.uuid4().hex[:8]}"
    write(folder, "elements_20240101.csv", "101,OLD NAME,GEN\n")
    write(folder, "elements_20240701.csv", "101, UNIT ONE ,GEN\n102,\tLINK\t,IC\n")
    latest = latest_snapshot(spark, folder, "*.csv")
    assert latest.endswith("elements_20240701.csv")
    rows = read_lookup_csv(spark, latest, ["elementnumber", "emsname", "elementtype"]).collect()
    assert sorted(tuple(r) for r in rows) == [("101", "UNIT ONE", "GEN"), ("102", "LINK", "IC")]


def test_header_csv_binds_by_name(spark, scratch):
    folder = f"{scratch}/header-{uuid.uuid4().hex[:8]}"
    a = write(folder, "a.csv", "DUID,VALUE,NOTE\nU1,1.5,\"x, y\"\nU2,2,plain\n")
    b = write(folder, "b.csv", "value,duid\n3,U3\n")
    schema = T.StructType([T.StructField("duid", T.StringType()),
                           T.StructField("value", T.DoubleType()),
                           T.StructField("note", T.StringType())])
    rows = read_header_csv(spark, [a, b], schema).select("duid", "value", "note").collect()
    assert sorted(tuple(r) for r in rows) == [("U1", 1.5, "x, y"), ("U2", 2.0, "plain"),
                                              ("U3", 3.0, None)]


def test_daily_files_are_written_once_and_read_back_exactly(spark, scratch):
    folder = f"{scratch}/daily-{uuid.uuid4().hex[:8]}"
    late, early = dt.datetime(2024, 8, 1, 4), dt.datetime(2024, 8, 1, 4, 0, 0, 1)
    kind = "settlementdate timestamp_ntz, duid string, value double"
    first = [(late, ' a "b",\n c ', 0.1 + 0.2), (late, "", None), (late, "", None), (late, None, -1e-300)]
    second = [(early, "U1", 1.5)]
    write_daily_csv(spark.createDataFrame(first, kind), folder)
    changed = [(late, "changed", 9.0)]
    write_daily_csv(spark.createDataFrame(changed + second, kind).select("value", "duid", "settlementdate"), folder)

    def stored():
        rows = read_header_csv(spark, [folder], spark.createDataFrame([], kind).schema)
        assert rows.select("file_path").distinct().count() == 2
        return sorted((tuple(r)[1:] for r in rows.collect()), key=repr)

    assert stored() == sorted(first + second, key=repr)
    write_daily_csv(spark.createDataFrame(changed, kind), folder, rebuild=True)
    assert stored() == sorted(changed + second, key=repr)
