"""Jobs without a SQL statement of their result: checked by invariants, round trips and
comparison with their batch counterparts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from wattlake.plans import audits, plant, settlement, temporal
from wattlake.sources.export import export_region_prices
from wattlake.streaming.scada import stream_half_hour_output, stream_scada_dedup


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_stream_dedup_equals_batch_dedup(spark, data_dir, scratch):
    """Files of a day each arrive in two lots; the stream is stopped in between."""
    base = f"{scratch}/stream-dedup-{uuid.uuid4().hex[:8]}"
    table = f"{base}/in/unit_scada.parquet"
    rows = spark.read.parquet(f"{data_dir}/unit_scada.parquet").orderBy(F.hash("source_file", "duid"))
    days = sorted(r[0] for r in rows.select(F.to_date("settlementdate")).distinct().collect())
    for lot in (days[:3], days[3:]):
        for day in lot:     # the last published copies come first
            rows.where(F.to_date("settlementdate") == day).orderBy(F.desc("source_file")).coalesce(1).write.mode(
                "append").parquet(table)
        streamed = stream_scada_dedup(spark, f"{base}/in", out_dir=f"{base}/out", max_files_per_trigger=1)
        batch = temporal.scada_dedup(spark, f"{base}/in").select(*streamed.columns)
        assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert stream_scada_dedup(spark, f"{base}/in", out_dir=f"{base}/out").count() == batch.count()


def test_stream_half_hour_equals_batch_resample(spark, data_dir, scratch):
    out = f"{scratch}/stream-half-{uuid.uuid4().hex[:8]}"
    streamed = stream_half_hour_output(spark, data_dir, out_dir=out)
    batch = settlement.half_hour_load(spark, data_dir).where(F.col("totalcleared").isNotNull())
    got = {(r[0], r[1]): r[2] for r in streamed.collect()}
    expected = {(r[0], r[1]): r[2] for r in batch.collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def test_csv_export_round_trip(spark, data_dir, scratch):
    text = export_region_prices(spark, data_dir, base_dir=f"{scratch}/export-{uuid.uuid4().hex[:8]}")
    rows = text.collect()
    assert rows
    stamp = rows[0]["settlementdate"]
    assert dt.datetime.strptime(stamp, "%Y/%m/%d %H:%M:%S")
    typed = {(dt.datetime.strptime(r[0], "%Y/%m/%d %H:%M:%S"), r[1], float(r[2])) for r in rows}
    source = spark.read.parquet(f"{data_dir}/region_price.parquet").where(
        (F.col("intervention") == 0) & (F.col("settlementdate") > F.lit("2024-07-31 00:00:00")
                                        .cast("timestamp_ntz"))
        & (F.col("settlementdate") <= F.lit("2024-07-31 06:00:00").cast("timestamp_ntz")))
    assert typed == {tuple(r) for r in source.select("settlementdate", "regionid", "rrp").collect()}


def test_plant_revenue_is_volume_times_price(spark, data_dir):
    rows = plant.plant_revenue(spark, data_dir).collect()
    assert rows
    for r in rows:
        d = r.asDict()
        if d.get("dispatch_vwap") is not None:
            assert d["dispatch_revenue"] == pytest.approx(d["volume"] * d["dispatch_vwap"])


def test_bidtype_audit_sets_are_consistent(spark, data_dir):
    for r in audits.bidtype_set_audit(spark, data_dir).collect():
        assert not set(r["missing"]) & set(r["bidtypes"])
        assert set(r["extra"]) <= set(r["bidtypes"])


def test_boundary_profile_counts_every_row(spark, data_dir):
    prof = audits.archive_boundary_profile(spark, data_dir)
    total = prof.where(F.col("table_name") == "unit_scada").agg(F.sum("rows")).first()[0]
    assert total == spark.read.parquet(f"{data_dir}/unit_scada.parquet").count()
    for r in prof.collect():
        assert len(r["first_stamps"]) <= 3 and len(r["last_stamps"]) <= 3


def test_coverage_report_flags_partial_tables(spark, data_dir):
    for r in audits.coverage_report(spark, data_dir).collect():
        assert 0 <= r["present"] <= r["expected"]
        assert r["partial"] == (0 < r["present"] < r["expected"])


def test_unit_interval_options(spark, data_dir):
    default = plant.unit_intervals(spark, data_dir, "2024-07-31 00:00", "2024-08-01 00:00")
    aligned = plant.unit_intervals(spark, data_dir, "2024-07-31 00:00", "2024-08-01 00:00",
                                   aligned=True)
    stamps = default.agg(F.min("settlementdate"), F.max("settlementdate")).first()
    shifted = aligned.agg(F.min("settlementdate"), F.max("settlementdate")).first()
    assert stamps[0] == dt.datetime(2024, 7, 31) and stamps[1] == dt.datetime(2024, 7, 31, 23, 55)
    assert shifted[0] == dt.datetime(2024, 7, 31, 0, 5) and shifted[1] == dt.datetime(2024, 8, 1)
    normal = plant.unit_intervals(spark, data_dir, "2024-07-31 00:00", "2024-08-01 00:00",
                                  price_run="normal")
    # Repeated normal-run rows of one interval resolve to the smallest price.
    prices = spark.read.parquet(f"{data_dir}/region_price.parquet").where(
        F.col("intervention") == 0).groupBy("settlementdate", "regionid").agg(
        F.min("rrp").alias("normal_rrp"))
    mismatched = normal.join(prices, ["settlementdate", "regionid"]).where(
        ~F.col("dispatch_rrp").eqNullSafe(F.col("normal_rrp")))
    assert mismatched.count() == 0
    hourly = plant.unit_intervals(spark, data_dir, "2024-07-31 00:00", "2024-08-01 00:00",
                                  load_minutes=60)
    minutes = {r[0].minute for r in hourly.where(F.col("trading_totalcleared").isNotNull())
               .select("settlementdate").distinct().collect()}
    assert minutes <= {0}
