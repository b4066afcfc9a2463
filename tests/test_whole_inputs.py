"""Readers keep everything: wide headers, many part files, empty files, padded text and whole days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from wattlake.functions.infer import infer_types
from wattlake.plans.published import trading_price_window
from wattlake.plans.settlement import demand_weighted_price
from wattlake.plans.temporal import auto_key
from wattlake.sources.csvfiles import read_header_csv
from wattlake.sources.export import export_csv, read_csv_text
from wattlake.streaming.scada import stream_half_hour_output, stream_scada_dedup


def test_a_header_csv_of_any_width_is_read(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(",".join([*(f"c{k}" for k in range(90)), "last"]) + "\n" + "1," * 90 + "7\n")
    schema = T.StructType([T.StructField("last", T.LongType())])
    assert read_header_csv(spark, [str(tmp_path / "wide.csv")], schema).first()["last"] == 7


def test_streams_read_tables_of_many_part_files(spark, tmp_path):
    start = dt.datetime(2024, 7, 28)
    rows = [(start + dt.timedelta(minutes=5 * k), "U", float(k), "PUBLIC_DVD_X_202407010000") for k in range(1, 7)]
    rows += [(start + dt.timedelta(minutes=35), "U", None, "PUBLIC_DVD_X_202407010000")]
    spark.createDataFrame(rows, "settlementdate timestamp_ntz, duid string, scadavalue double, source_file string") \
        .repartition(3).write.parquet(f"{tmp_path}/unit_scada.parquet")
    assert stream_scada_dedup(spark, str(tmp_path)).count() == 7
    means = stream_half_hour_output(spark, str(tmp_path)).collect()
    assert [(r["settlementdate"], r["totalcleared"]) for r in means] == [(start + dt.timedelta(minutes=30), 3.5)]


def test_exported_text_keeps_blanks_quotes_and_line_breaks(spark, tmp_path):
    texts = ["  padded ", 'a "quoted" word', "two\nlines", "a,b"]
    path = export_csv(spark.createDataFrame([(t,) for t in texts], "note string"), str(tmp_path), "notes")
    assert sorted(r["note"] for r in read_csv_text(spark, path, ["note"]).collect()) == sorted(texts)


def test_empty_text_is_no_number_and_tabs_are_blanks(spark):
    frame = spark.createDataFrame([("1", "\t2 ", None), ("", "3.5", None)], "a string, b string, c string")
    assert infer_types(frame) == {"a": "string", "b": "double", "c": "string"}


def test_a_bin_without_demand_has_a_null_price(spark, tmp_path):
    stamp = dt.datetime(2024, 7, 28, 0, 5)
    spark.createDataFrame([(stamp, "R", 0, 50.0)], "settlementdate timestamp_ntz, regionid string, intervention long, "
                          "rrp double").write.parquet(f"{tmp_path}/region_price.parquet")
    spark.createDataFrame([(stamp, "R", 0, None)], "settlementdate timestamp_ntz, regionid string, intervention long, "
                          "totaldemand double").write.parquet(f"{tmp_path}/region_summary.parquet")
    assert [r["price"] for r in demand_weighted_price(spark, str(tmp_path)).collect()] == [None]


def test_an_inverted_price_window_is_refused(spark, data_root):
    with pytest.raises(ValueError, match="ends before it starts"):
        trading_price_window(spark, f"{data_root}/sf0.001", "2021-10-02", "2021-09-29")


def test_version_key_of_a_narrow_frame():
    assert auto_key(["duid", "versionno", "maxcapacity"]) == ["duid"]
    with pytest.raises(ValueError, match="part of a table's key"):
        auto_key(["versionno", "price"])
