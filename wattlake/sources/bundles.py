"""Ingest of zipped files whose lines go to different places.

Daily reports hold several tables: each section of a report, told by its header
line, fills the store of its own table.  Telemetry zips hold a file for every five
minutes: samples go to the store, and lines whose stamp can't be read are kept beside
them.  In both, a zip is read and parsed once, and what it lacked is on record.

Stores are partitioned by day and by the zip the rows came from, and written with
dynamic overwrite: converting a zip again replaces its own rows and no others.  The
ledger is written last.  A zip that it doesn't list is converted by the next run, so
a stopped run leaves nothing half done and nothing is stored twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.functions.time import parse_stamp
from wattlake.sources.csvfiles import TELEMETRY_COLUMNS
from wattlake.sources.files import list_files
from wattlake.sources.reports import typed_value
from wattlake.sources.tables import TELEMETRY_4S, TableSpec
from wattlake.sources.zipped import BATCH_ROWS, STRUCTURAL_FIELDS, zip_records

LEDGER = "_ledger"
PARTITIONS = ["market_day", "report"]
DAILY_LEDGER = "report string, market_day date, table_name string, rows bigint, missing boolean, run bigint"
TELEMETRY_LEDGER = ("bundle string, file string, slot_start timestamp_ntz, stored bigint, rejected bigint, "
                    "run bigint")

# Lines of zips: ``name`` is that of the zip, ``part`` the section or file that a line stands
# in, ``line`` its number there from 0 on.  Line -1 says that the part is there, with or without lines.
LINES = "name string, part string, line bigint, fields array<string>"
_LINES = pa.schema([("name", pa.string()), ("part", pa.string()), ("line", pa.int64()), ("fields", pa.list_(pa.string()))])

Row = tuple[str, int, list[str | None] | None]


def _zip_parts(spark: SparkSession, paths: list[str], rows_of: Callable[[pa.Buffer], Iterator[Row]]) -> DataFrame:
    """Lines of the zips as ``rows_of`` finds them in a zip's content, one task per zip."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("name").to_pylist(), batch.column("content")):
                held: list[tuple] = []
                for row in rows_of(content.as_buffer()):
                    held.append((name, *row))
                    if len(held) == BATCH_ROWS:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), _LINES.types)), schema=_LINES)
                        held = []
                if held:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), _LINES.types)), schema=_LINES)

    if not paths:
        return spark.createDataFrame([], LINES)
    zips = spark.read.format("binaryFile").load(paths).select(_named("path").alias("name"), "content")
    return zips.mapInArrow(read, LINES)


def _ledger(spark: SparkSession, store: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(f"{store}/{LEDGER}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _named(path: str) -> Column:
    return F.regexp_extract(path, r"([^/]+?)(\.[A-Za-z]+)?$", 1)


def _pending(spark: SparkSession, input_dir: str, pattern: str, done: DataFrame, rebuild: bool) -> list[str]:
    """Paths of the zips that the ledger (``name``) doesn't list; only these reach the driver's plan."""
    paths = list_files(spark, input_dir, pattern)
    if rebuild or not paths:
        return paths
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    return [r["path"] for r in files.join(done, _named("path") == done["name"], "left_anti").collect()]


def _day_of(name: Column) -> Column:
    """The day in a report's name (its first eight digits in a row)."""
    return F.to_date(F.regexp_extract(name, r"(\d{8})", 1), "yyyyMMdd")


def ingest_daily_reports(spark: SparkSession, input_dir: str, store: str, sections: Mapping[str, TableSpec], *,
                         run: int = 1, rebuild: bool = False, pattern: str = "*.zip") -> DataFrame:
    """Convert the zipped daily reports that the store lacks; returns this run's ledger rows.

    ``sections`` maps the name in a section's header line (its table, or where that
    is empty its group) to the table it fills, ``<store>/<section>``.  Sections may
    come in any order; others are passed over.  A column that a header doesn't name
    is null, save ``source_file``, which is then the report's name.  The ledger has
    a row per report and section: ``rows`` counts the data lines stored, ``missing``
    is true where the report lacks the section.  An empty report lacks all of them.
    """
    columns = {name: [f.name for f in table.schema.fields] for name, table in sections.items()}

    def rows_of(content: pa.Buffer) -> Iterator[Row]:
        for _, records in zip_records(content):
            part, places, line = None, [], 0
            for record in records:
                kind = (record[0] or "").strip().upper() if record else ""
                if kind == "I":
                    part, line = next((name for name in record[2:0:-1] if name), None), 0
                    if part in columns:
                        header = [(name or "").strip().lower() for name in record]
                        places = [header.index(c, STRUCTURAL_FIELDS) if c in header[STRUCTURAL_FIELDS:] else None
                                  for c in columns[part]]
                        yield part, -1, None
                elif kind == "D" and part in columns:
                    yield part, line, [record[k] if k is not None and k < len(record) else None for k in places]
                    line += 1

    done = _ledger(spark, store, DAILY_LEDGER).select(F.col("report").alias("name")).distinct()
    paths = _pending(spark, input_dir, pattern, done, rebuild)
    lines = _zip_parts(spark, paths, rows_of).withColumnRenamed("name", "report").persist(StorageLevel.DISK_ONLY)

    def convert(name: str) -> None:
        values = [typed_value(F.get("fields", k), f.dataType).alias(f.name)
                  for k, f in enumerate(sections[name].schema.fields)]
        rows = lines.where((F.col("part") == name) & (F.col("line") >= 0)).select(
            *values, F.col("line").alias("source_row"), _day_of(F.col("report")).alias("market_day"), "report")
        if "source_file" in columns[name]:
            rows = rows.withColumn("source_file", F.coalesce("source_file", "report"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(
            f"{store}/{name}")

    # Tables are separate datasets, so they are written at the same time, from the lines parsed once.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(convert, sections))
    counts = lines.groupBy("report", F.col("part").alias("table_name")).agg(
        F.count_if(F.col("line") >= 0).alias("rows"))
    expected = spark.createDataFrame([(p, name) for p in paths for name in sections], "path string, table_name string")
    found = expected.select(_named("path").alias("report"), "table_name").join(
        counts, ["report", "table_name"], "left").select(
        "report", _day_of(F.col("report")).alias("market_day"), "table_name",
        F.coalesce("rows", F.lit(0)).alias("rows"), F.isnull("rows").alias("missing"), F.lit(run).cast("long").alias("run"))
    if paths:
        found.write.mode("append").parquet(f"{store}/{LEDGER}")
    lines.unpersist()
    return daily_ledger(spark, store).where(F.col("run") == run)


def daily_ledger(spark: SparkSession, store: str) -> DataFrame:
    """What each converted report held, as of its last conversion."""
    rows = _ledger(spark, store, DAILY_LEDGER)
    return rows.groupBy("report", "market_day", "table_name").agg(
        F.max(F.struct("run", "rows", "missing")).alias("last")).select(
        "report", "market_day", "table_name", "last.rows", "last.missing", "last.run")


def read_daily_table(spark: SparkSession, store: str, section: str, table: TableSpec) -> DataFrame:
    """The rows stored from a section, with the day and the name of their report."""
    schema = T.StructType([*table.schema.fields, T.StructField("source_row", T.LongType()),
                           T.StructField("market_day", T.DateType()), T.StructField("report", T.StringType())])
    return spark.read.schema(schema).parquet(f"{store}/{section}")


SLOT = "yyyyMMddHHmm"


def ingest_telemetry_files(spark: SparkSession, input_dir: str, store: str, *, run: int = 1, rebuild: bool = False,
                           pattern: str = "*.zip") -> DataFrame:
    """Convert the telemetry zips that the store lacks; returns this run's ledger rows.

    Each member of a zip is a file of five columns without header, named by the
    first instant of its slot as ``yyyyMMddHHmm``.  Values may be padded.  A line
    whose stamp has no time of day, or can't be read at all, is rejected and kept as
    text.  Samples and rejected lines are written by one job, so that both show
    or neither does.  The ledger has a row per file.
    """
    def rows_of(content: pa.Buffer) -> Iterator[Row]:
        for member, records in zip_records(content):
            yield member, -1, None
            yield from ((member, k, record) for k, record in enumerate(r for r in records if r))

    done = _ledger(spark, store, TELEMETRY_LEDGER).select(F.col("bundle").alias("name")).distinct()
    paths = _pending(spark, input_dir, pattern, done, rebuild)
    slot = F.to_timestamp_ntz(F.regexp_extract("part", r"(\d{12})", 1), F.lit(SLOT))
    lines = _zip_parts(spark, paths, rows_of).select(
        F.col("name").alias("bundle"), F.col("part").alias("file"), "line", slot.alias("slot_start"), "fields")
    lines = lines.withColumn("stamp", parse_stamp(F.get("fields", 0))).withColumn(
        "rejected", F.isnull("stamp")).persist(StorageLevel.DISK_ONLY)
    values = [F.col("stamp").alias(TELEMETRY_COLUMNS[0]) if k == 0 else
              typed_value(F.get("fields", k), TELEMETRY_4S.schema[c].dataType).alias(c)
              for k, c in enumerate(TELEMETRY_COLUMNS)]
    rows = lines.where("line >= 0").select(
        *values, F.when(F.col("rejected"), F.array_join("fields", ",", "")).alias("text"), "file",
        F.col("line").alias("source_row"), "rejected", F.to_date("slot_start").alias("day"), "bundle")
    counts = lines.groupBy("bundle", "file", "slot_start").agg(
        F.count_if((F.col("line") >= 0) & ~F.col("rejected")).alias("stored"),
        F.count_if((F.col("line") >= 0) & F.col("rejected")).alias("rejected"), F.lit(run).cast("long").alias("run"))
    if paths:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "rejected", "day", "bundle").parquet(f"{store}/lines")
        counts.write.mode("append").parquet(f"{store}/{LEDGER}")
    lines.unpersist()
    return telemetry_ledger(spark, store).where(F.col("run") == run)


def telemetry_ledger(spark: SparkSession, store: str) -> DataFrame:
    """What each converted file held, as of its last conversion."""
    return _ledger(spark, store, TELEMETRY_LEDGER).groupBy("bundle", "file", "slot_start").agg(
        F.max(F.struct("run", "stored", "rejected")).alias("last")).select(
        "bundle", "file", "slot_start", "last.stored", "last.rejected", "last.run")


def _telemetry_lines(spark: SparkSession, store: str) -> DataFrame:
    schema = T.StructType([*TELEMETRY_4S.schema.fields, *T.StructType.fromDDL(
        "text string, file string, source_row bigint, rejected boolean, day date, bundle string").fields])
    return spark.read.schema(schema).parquet(f"{store}/lines")


def read_telemetry(spark: SparkSession, store: str) -> DataFrame:
    """Stored samples with their day and file."""
    return _telemetry_lines(spark, store).where("NOT rejected").select(*TELEMETRY_COLUMNS, "day", "file")


def read_rejected(spark: SparkSession, store: str) -> DataFrame:
    """Lines without a readable stamp, as text, with their file and line number."""
    return _telemetry_lines(spark, store).where("rejected").select("file", "source_row", "text", "day")
