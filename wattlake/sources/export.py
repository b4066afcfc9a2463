"""Exporting named results as CSV folders.

Each result is written to its own folder under a base folder, with a header,
stamps as ``yyyy/MM/dd HH:mm:ss`` and NULLs as empty fields.  Doubles are
written in their shortest round-trip form, so reading the file back gives
the same values.  Writing one result replaces only that result's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.functions.time import ts_lit
from wattlake.session import scratch_dir
from wattlake.sources.tables import read_table

STAMP_FORMAT = "yyyy/MM/dd HH:mm:ss"
# Text is written and read as it is: outer blanks stay and a quote is doubled.
KEEP_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def export_csv(df: DataFrame, base_dir: str, name: str) -> str:
    """Write ``df`` as the CSV result ``name`` under ``base_dir``; returns its folder."""
    path = f"{base_dir.rstrip('/')}/{name}"
    (df.write.mode("overwrite").option("header", True)
       .option("timestampNTZFormat", STAMP_FORMAT).option("timestampFormat", STAMP_FORMAT)
       .options(**KEEP_TEXT)
       .csv(path))
    return path


def read_csv_text(spark: SparkSession, path: str, columns) -> DataFrame:
    """A written CSV result read back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.option("header", True).option("multiLine", True).options(**KEEP_TEXT).schema(schema).csv(path)


def export_region_prices(spark: SparkSession, data_dir: str, base_dir: str | None = None,
                         start="2024-07-31 00:00", end="2024-07-31 06:00") -> DataFrame:
    """Export normal-run regional prices for (start, end] and return the file as text."""
    price = read_table(spark, data_dir, "region_price")
    rows = price.where((F.col("intervention") == 0) & (F.col("settlementdate") > ts_lit(start))
                       & (F.col("settlementdate") <= ts_lit(end))).select(
        "settlementdate", "regionid", "rrp")
    path = export_csv(rows, base_dir or scratch_dir(spark, "export"), "region_prices")
    return read_csv_text(spark, path, rows.columns)
