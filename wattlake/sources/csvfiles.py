"""Plain CSV inputs: headerless telemetry files, headerless lookups and header CSVs.

* Telemetry files have five columns and no header.  Stamps are parsed per
  row; a row whose stamp does not parse goes to a rejects DataFrame instead
  of failing the read.
* Lookup files have no header and are kept as text.  A lookup republished
  as dated snapshots is read from its latest snapshot only, found from the
  file listing (names only, no content).
* Header CSVs may differ in column order or set between files.  Each file is
  read whole by one task, its first line is its header, and columns are
  bound by name through the same header binding the market reports use.
  A table can be kept this way as one file per market day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.functions.time import market_day_of_end, parse_stamp
from wattlake.sources.export import KEEP_TEXT
from wattlake.sources.reports import bind_columns, report_csv

TELEMETRY_COLUMNS = ("timestamp", "elementnumber", "variablenumber", "value", "valuequality")


def read_telemetry_csv(spark: SparkSession, paths: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Typed 4-second samples and the rows whose stamp or numbers did not parse."""
    schema = T.StructType([T.StructField(f"_{c}", T.StringType()) for c in TELEMETRY_COLUMNS])
    raw = spark.read.schema(schema).option("header", False).csv(list(paths)) \
        .withColumn("file_path", F.col("_metadata.file_path"))
    typed = raw.select(
        parse_stamp(F.col("_timestamp")).alias("timestamp"),
        F.trim("_elementnumber").try_cast("long").alias("elementnumber"),
        F.trim("_variablenumber").try_cast("long").alias("variablenumber"),
        F.trim("_value").try_cast("double").alias("value"),
        F.trim("_valuequality").try_cast("long").alias("valuequality"),
        *[F.col(f"_{c}") for c in TELEMETRY_COLUMNS], "file_path")
    ok = (F.col("timestamp").isNotNull() & F.col("elementnumber").isNotNull()
          & F.col("variablenumber").isNotNull())
    good = typed.where(ok).select(*TELEMETRY_COLUMNS)
    rejects = typed.where(~ok).select(
        "file_path", *[F.col(f"_{c}").alias(f"{c}_text") for c in TELEMETRY_COLUMNS])
    return good, rejects


def latest_snapshot(spark: SparkSession, folder: str, pattern: str = "*") -> str | None:
    """Path of the snapshot file with the greatest name in a folder (a listing only)."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
               .option("recursiveFileLookup", True).load(folder).select("path"))
    named = listing.select("path", F.regexp_extract("path", r"([^/]*)$", 1).alias("name"))
    row = named.agg(F.max_by("path", "name").alias("path")).first()
    return row["path"] if row else None


def read_lookup_csv(spark: SparkSession, paths: Sequence[str] | str,
                    columns: Sequence[str]) -> DataFrame:
    """A headerless lookup as text columns, stripped of white space of any script.

    Quoted values may hold commas, quotes and line breaks.  An empty value is NULL; one
    that held only white space is empty text.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.schema(schema).options(header=False, multiLine=True, escape='"', emptyValue="").csv(
        [paths] if isinstance(paths, str) else list(paths))
    return df.select(*[F.regexp_replace(F.nullif(F.col(c), F.lit("")), r"(?U)^\s+|\s+$", "").alias(c) for c in columns])


def read_header_csv(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Rows of header CSVs bound by each file's own header, cast to ``schema``.

    A column a file lacks is a typed NULL.  A field with nothing in it is NULL, one
    that holds ``""`` is empty text.  Each row keeps its file path.
    The widest line sets how many fields are read.
    """
    width = spark.read.text(list(paths)).agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    raw = report_csv(spark, paths, width)
    lines = raw.select(F.col("_metadata.file_path").alias("file_path"),
                       F.monotonically_increasing_id().alias("line_id"),
                       F.array(*[F.col(f"_c{i}") for i in range(width)]).alias("fields"))
    # One header per file: its first line.  The per-file table is one row per file.
    first = lines.groupBy("file_path").agg(F.min("line_id").alias("header_id"))
    headers = lines.join(first.withColumnRenamed("header_id", "line_id"),
                         ["file_path", "line_id"], "left_semi").select(
        "file_path", F.transform("fields", lambda x: F.upper(F.trim(x))).alias("header"))
    data = lines.join(first, "file_path").where(F.col("line_id") > F.col("header_id"))
    return bind_columns(data.join(headers, "file_path"), schema, keep=("file_path",))


def days_written(spark: SparkSession, folder: str) -> DataFrame:
    """Market days that a folder of daily CSV files holds (a listing only)."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path")
    except AnalysisException:   # nothing was written there yet
        return spark.createDataFrame([], "market_day date")
    return files.select(F.regexp_extract("path", r"/market_day=([0-9-]+)/", 1).try_cast("date").alias("market_day")).distinct()


def write_daily_csv(rows: DataFrame, folder: str, time_col: str = "settlementdate", rebuild: bool = False) -> None:
    """Keep rows as CSV files with a header, one per market day, under ``<folder>/market_day=<day>``.

    Days that the folder holds already are left alone, unless ``rebuild`` replaces
    them.  A day's file shows up only when the whole write commits.  Rows without a
    stamp belong to no market day and are refused.
    """
    dated = rows.withColumn("market_day", F.coalesce(
        market_day_of_end(F.col(time_col)), F.raise_error(F.lit(f"a row without {time_col} has no market day")).cast("date")))
    if not rebuild:
        dated = dated.join(days_written(rows.sparkSession, folder), "market_day", "left_anti")
    (dated.repartition("market_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("market_day").option("header", True).option("timestampNTZFormat", "yyyy/MM/dd HH:mm:ss.SSSSSS")
        .options(**KEEP_TEXT).csv(folder))
