"""Feather round trip: a window of market rows written and read back exactly."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.sources.feather import FORMAT, FeatherDataSource, cache_archives, read_feather, write_feather
from wattlake.sources.tables import CATALOGUE


def test_feather_round_trip(spark, data_root, scratch):
    folder = f"{scratch}/feather-{uuid.uuid4().hex[:8]}"
    source = spark.read.parquet(f"{data_root}/odd/region_price.parquet").repartition(3)
    write_feather(source, folder)
    names = os.listdir(folder)
    assert names and all(n.endswith(".feather") and not n.startswith(".") for n in names)
    back = read_feather(spark, folder, CATALOGUE["region_price"].schema)
    assert back.exceptAll(source.select(*back.columns)).count() == 0
    assert source.select(*back.columns).exceptAll(back).count() == 0


def test_feather_read_gives_missing_columns_as_nulls(spark, data_root, scratch):
    folder = f"{scratch}/feather-{uuid.uuid4().hex[:8]}"
    older = spark.read.parquet(f"{data_root}/sf0.001/region_price.parquet").drop("raise1secrrp")
    write_feather(older.coalesce(1), folder)
    back = read_feather(spark, folder, CATALOGUE["region_price"].schema)
    assert back.where(F.col("raise1secrrp").isNotNull()).count() == 0
    assert back.count() == older.count()


def test_a_large_file_is_read_by_several_tasks(spark, scratch):
    """No task holds a whole file: its record batches are dealt out."""
    folder = f"{scratch}/feather-{uuid.uuid4().hex[:8]} 100%25"
    os.makedirs(folder)
    with pa.ipc.new_file(f"{folder}/one.feather", pa.schema([("id", pa.int64())])) as writer:
        for k in range(200):
            writer.write_batch(pa.record_batch({"id": pa.array(range(10 * k, 10 * k + 10), pa.int64())}))
    back = read_feather(spark, folder, T.StructType([T.StructField("id", T.LongType())]))
    tasks = back.groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in tasks) == 2000 and max(n for _, n in tasks) < 2000
    assert back.distinct().count() == 2000


def test_archives_get_one_complete_file_each_and_are_written_once(spark, scratch):
    folder = f"{scratch}/feather-{uuid.uuid4().hex[:8]}"
    rows = spark.range(5000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'A#1' WHEN 1 THEN 'b/2' END AS source_file", "IF(id % 2 = 0, '', NULL) AS text")
    cache_archives(rows, folder)
    names = sorted(n for n in os.listdir(folder) if not n.endswith(".crc"))
    assert names == ["A%231.feather", "b%2F2.feather", "unnamed.feather"]
    back = read_feather(spark, folder, rows.schema)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    assert pa.ipc.open_file(f"{folder}/{names[0]}").read_all().num_rows == 1667

    before = {n: os.stat(f"{folder}/{n}").st_mtime_ns for n in names}
    cache_archives(rows.withColumn("id", -rows["id"]).union(rows.limit(1).selectExpr("id", "'new'", "text")), folder)
    assert {n: os.stat(f"{folder}/{n}").st_mtime_ns for n in names} == before
    assert read_feather(spark, folder, rows.schema).count() == 5001
    cache_archives(rows.withColumn("id", -rows["id"]), folder, rebuild=True)
    assert read_feather(spark, folder, rows.schema).where("id > 0").count() == 0


def test_a_failed_job_leaves_nothing(spark, scratch):
    folder = f"{scratch}/feather-{uuid.uuid4().hex[:8]}"
    spark.dataSource.register(FeatherDataSource)
    # Made up: the last row of the second archive fails after the first has been written.
    rows = spark.range(20000).selectExpr("id", "IF(id < 15000, 'a', 'b') AS source_file").repartition(1).sortWithinPartitions(
        "source_file", "id").selectExpr("IF(id = 19999, raise_error('made up'), id) AS id", "source_file")
    with pytest.raises(Exception, match="made up"):
        rows.write.format(FORMAT).mode("append").option("file_column", "source_file").save(folder)
    assert not os.path.isdir(folder) or os.listdir(folder) == []
