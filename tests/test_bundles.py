"""Ingest of zipped daily reports and telemetry files, from files that the tests write."""

from __future__ import annotations

import datetime as dt
import io
import os
import tracemalloc
import uuid
import zipfile

import pyarrow as pa
import pytest

from wattlake.sources import bundles
from wattlake.sources.tables import CATALOGUE

SECTIONS = {"UNIT_SOLUTION": CATALOGUE["dispatch_load"], "DREGION": CATALOGUE["region_summary"]}
LOAD = ("I,DISPATCH,UNIT_SOLUTION,1,DUID,SETTLEMENTDATE,TOTALCLEARED\n"
        'D,DISPATCH,UNIT_SOLUTION,1,"A ""1""\n",2024/08/01 04:05:00,12.5\n'
        "D,DISPATCH,UNIT_SOLUTION,1,,2024/08/01 04:10:00,\n")
# Named by its group, since the table's field is empty.
SUMMARY = "I,DREGION,,1,SETTLEMENTDATE,REGIONID,SOURCE_FILE\nD,DREGION,,1,2024/08/01 04:05:00,\"\",elsewhere\n"
OTHER = "I,DISPATCH,PRICE,1,RRP\nD,DISPATCH,PRICE,1,5\n"


def _write(folder: str, name: str, *members: tuple[str, str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(f"{folder}/{name}.zip", "w") as archive:
        for member, text in members:
            archive.writestr(member, text)


@pytest.fixture
def folder(scratch):
    return f"{scratch}/bundles-{uuid.uuid4().hex[:8]}"


def test_sections_in_any_order_fill_their_tables_and_gaps_are_recorded(spark, folder):
    _write(f"{folder}/in", "PUBLIC_DAILY_20240801", ("a.csv", "C,START\n" + OTHER + SUMMARY + LOAD + "C,END\n"))
    _write(f"{folder}/in", "PUBLIC_DAILY_20240802", ("a.csv", LOAD))
    _write(f"{folder}/in", "PUBLIC_DAILY_20240803", ("a.csv", SUMMARY.split("\n")[0]))
    _write(f"{folder}/in", "PUBLIC_DAILY_20240804", ("a.csv", ""))
    open(f"{folder}/in/PUBLIC_DAILY_20240805.zip", "w").close()
    first = bundles.ingest_daily_reports(spark, f"{folder}/in", f"{folder}/store", SECTIONS)
    assert sorted((r["market_day"].day, r["table_name"], r["rows"], r["missing"]) for r in first.collect()) == [
        (1, "DREGION", 1, False), (1, "UNIT_SOLUTION", 2, False), (2, "DREGION", 0, True), (2, "UNIT_SOLUTION", 2, False),
        (3, "DREGION", 0, False), (3, "UNIT_SOLUTION", 0, True), (4, "DREGION", 0, True), (4, "UNIT_SOLUTION", 0, True),
        (5, "DREGION", 0, True), (5, "UNIT_SOLUTION", 0, True)]

    def loads():
        rows = bundles.read_daily_table(spark, f"{folder}/store", "UNIT_SOLUTION", SECTIONS["UNIT_SOLUTION"])
        return sorted(((r["duid"], r["settlementdate"], r["totalcleared"], r["initialmw"], r["source_file"], r["source_row"])
                       for r in rows.where("market_day = '2024-08-01'").collect()), key=repr)
    expected = [('A "1"\n', dt.datetime(2024, 8, 1, 4, 5), 12.5, None, "PUBLIC_DAILY_20240801", 0),
                (None, dt.datetime(2024, 8, 1, 4, 10), None, None, "PUBLIC_DAILY_20240801", 1)]
    assert loads() == expected
    summary = bundles.read_daily_table(spark, f"{folder}/store", "DREGION", SECTIONS["DREGION"]).collect()
    assert [(r["regionid"], r["source_file"], r["totaldemand"]) for r in summary] == [("", "elsewhere", None)]

    assert bundles.ingest_daily_reports(spark, f"{folder}/in", f"{folder}/store", SECTIONS, run=2).count() == 0
    again = bundles.ingest_daily_reports(spark, f"{folder}/in", f"{folder}/store", SECTIONS, run=3, rebuild=True)
    assert again.count() == 10 and loads() == expected
    assert bundles.daily_ledger(spark, f"{folder}/store").count() == 10


def test_telemetry_lines_without_a_time_of_day_are_kept_apart(spark, folder):
    _write(f"{folder}/in", "FCAS_202408010000",
           ("FCAS_202408010000.csv", "2024/08/01 00:00:00, 7 ,2, 1.5 ,0\n2024/08/01,8,2,3.0,1\n\n2024/08/01 00:00:04,7,2,,\n"),
           ("FCAS_202408010005.csv", ""))
    first = bundles.ingest_telemetry_files(spark, f"{folder}/in", f"{folder}/store")
    assert sorted((r["slot_start"].minute, r["stored"], r["rejected"]) for r in first.collect()) == [(0, 2, 1), (5, 0, 0)]
    samples = bundles.read_telemetry(spark, f"{folder}/store").drop("day").collect()
    assert sorted((r["timestamp"].second, *tuple(r)[1:]) for r in samples) == [
        (0, 7, 2, 1.5, 0, "FCAS_202408010000.csv"), (4, 7, 2, None, None, "FCAS_202408010000.csv")]
    assert [tuple(r)[:3] for r in bundles.read_rejected(spark, f"{folder}/store").collect()] == [
        ("FCAS_202408010000.csv", 1, "2024/08/01,8,2,3.0,1")]
    _write(f"{folder}/in", "FCAS_202408010030", ("FCAS_202408010030.csv", "2024/08/01 00:30:00,7,2,1,0\n"))
    second = bundles.ingest_telemetry_files(spark, f"{folder}/in", f"{folder}/store", run=2)
    assert [(r["slot_start"].minute, r["stored"]) for r in second.collect()] == [(30, 1)]
    assert bundles.read_telemetry(spark, f"{folder}/store").count() == 3


def test_an_empty_folder_stores_nothing(spark, folder):
    assert bundles.ingest_daily_reports(spark, f"{folder}/in", f"{folder}/store", SECTIONS).count() == 0
    assert bundles.ingest_telemetry_files(spark, f"{folder}/in", f"{folder}/store").count() == 0
