"""Structured Streaming forms of unit-output dedup and half-hour resampling.

Both read unit output as a file stream, keep event-time state bounded by a
watermark, checkpoint their progress, and append to an output table, so a
stopped query restarts where it left off.  The watermark is set on a
TIMESTAMP copy of the zone-less stamp (Spark does not accept NTZ there), made
from its microseconds, so the session's time zone plays no part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.time import epoch_micros, from_epoch_micros
from wattlake.operators.select import first_per_key
from wattlake.plans.temporal import DEDUP_PRIMARY_KEY_SQL
from wattlake.session import scratch_dir
from wattlake.sources.archives import with_archive_order
from wattlake.sources.tables import UNIT_SCADA, table_path


def scada_stream(spark: SparkSession, data_dir: str, table: str = "unit_scada",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of a table, one file or a folder of part files, as they arrive."""
    reader = spark.readStream.schema(UNIT_SCADA.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern that matches only the table's own path: as a plain path, a stream takes no single file.
    return reader.parquet(table_path(data_dir, table)[:-1] + "[t]").withColumn(
        "_event", F.timestamp_micros(epoch_micros(F.col("settlementdate"))))


def run_available(df: DataFrame, sink: str, checkpoint: str, mode: str = "append",
                  batch_fn=None) -> None:
    """Process everything available, then stop; progress is kept in ``checkpoint``."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode) \
        .trigger(availableNow=True)
    if batch_fn is not None:
        query = writer.foreachBatch(batch_fn).start()
    else:
        query = writer.format("parquet").option("path", sink).start()
    query.awaitTermination()


def _update_table(table: str, rows_of: Callable[[DataFrame], DataFrame]):
    """Append what each micro-batch changed to a table, under its batch id.

    A batch that is run again after a failure replaces its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (rows_of(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table))
    return write


def latest_updates(spark: SparkSession, table: str, schema: str, keys: list[str]) -> DataFrame:
    """One row per key of a table of updates: that of the last batch."""
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(table)
    return first_per_key(rows, keys, [("batch_id", False)]).drop("batch_id")


def best_readings(stream: DataFrame, watermark: str = "1 day") -> DataFrame:
    """The reading that counts for each unit and interval, as batch dedup picks it.

    State holds one reading per key, the best so far, until the watermark has
    passed its stamp, so the order in which copies arrive makes no difference.
    """
    ordered = with_archive_order(stream).withWatermark("_event", watermark)
    return ordered.groupBy("settlementdate", "duid", "_event").agg(F.min(F.struct(
        "_archive_period", "_archive_chunk", "source_file", "scadavalue")).alias("best"))


def stream_scada_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None, watermark: str = "1 day",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Unit output without republished rows, from a checkpointed stream.

    Each micro-batch appends the keys whose reading it set or bettered.  Started again
    with the same ``out_dir``, the stream goes on with files that are new.
    """
    base = out_dir or scratch_dir(spark, "scada-dedup")
    columns = ["settlementdate", "duid", "best.scadavalue"]
    run_available(best_readings(scada_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger), watermark),
                  None, f"{base}/checkpoint", mode="update",
                  batch_fn=_update_table(f"{base}/table", lambda batch: batch.select(columns)))
    return latest_updates(spark, f"{base}/table", "settlementdate timestamp_ntz, duid string, scadavalue double",
                          ["settlementdate", "duid"])


STREAM_SCADA_DEDUP_SQL = f"SELECT settlementdate, duid, scadavalue FROM ({DEDUP_PRIMARY_KEY_SQL})"


def half_hour_windows(stream: DataFrame, watermark: str = "1 day") -> DataFrame:
    """Per unit, tumbling 30-minute windows over (stamp - 1 microsecond), so a stamp at
    :30 falls in the window ending :30.  State holds the distinct readings of open
    windows with their archive, at most a few per stamp, so republished copies
    count once and each stamp's value is picked as the batch dedup picks it."""
    shifted = with_archive_order(stream).withWatermark("_event", watermark).withColumn(
        "_w", F.window(F.col("_event") - F.expr("INTERVAL 1 MICROSECOND"), "30 minutes"))
    reading = F.struct("settlementdate", "_archive_period", "_archive_chunk", "source_file",
                       "scadavalue")
    return shifted.groupBy("duid", "_w").agg(F.collect_set(reading).alias("_readings"))


def _means(batch: DataFrame) -> DataFrame:
    readings = batch.select("duid", F.col("_w.end").alias("_end"), F.explode("_readings").alias("r"))
    # Earliest archive first, then the smallest value with NULL first: the batch pick.
    pick = F.struct("r._archive_period", "r._archive_chunk", "r.source_file", "r.scadavalue")
    per_stamp = readings.groupBy("duid", "_end", F.col("r.settlementdate").alias("t")).agg(
        F.min(pick)["scadavalue"].alias("v"))
    means = per_stamp.groupBy("duid", "_end").agg(F.avg("v").alias("totalcleared")).where("totalcleared IS NOT NULL")
    return means.select("duid", from_epoch_micros(F.unix_micros("_end")).alias("settlementdate"), "totalcleared")


def stream_half_hour_output(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            watermark: str = "1 day") -> DataFrame:
    """Half-hour mean output per unit from a checkpointed stream.

    Each micro-batch appends the windows it updated under its batch id
    (replacing that batch's folder if it is re-run after a failure); the
    current result keeps the latest batch's value per unit and window.
    """
    base = out_dir or scratch_dir(spark, "half-hour")
    run_available(half_hour_windows(scada_stream(spark, data_dir), watermark), None,
                  f"{base}/checkpoint", mode="update", batch_fn=_update_table(f"{base}/table", _means))
    return latest_updates(spark, f"{base}/table", "duid string, settlementdate timestamp_ntz, totalcleared double",
                          ["duid", "settlementdate"])


# The streamed result equals the batch half-hour means without gap filling: one row
# per unit and bin that holds readings, each stamp's value picked as dedup picks it.
STREAM_HALF_HOUR_OUTPUT_SQL = """
WITH s AS (SELECT settlementdate, duid, scadavalue, source_file,
  regexp_extract(replace(replace(source_file, '%2523', '#'), '%23', '#'), '(\\d{6})010000$', 1)
    AS _period,
  CASE WHEN replace(replace(source_file, '%2523', '#'), '%23', '#') LIKE 'PUBLIC_ARCHIVE#%'
       THEN CAST(regexp_extract(replace(replace(source_file, '%2523', '#'), '%23', '#'),
                                '#FILE(\\d+)#', 1) AS BIGINT) ELSE 1 END AS _chunk
  FROM unit_scada),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settlementdate, duid
        ORDER BY _period, _chunk, source_file, scadavalue NULLS FIRST) AS rn FROM s) WHERE rn = 1)
SELECT duid, to_timestamp(ceil(epoch(settlementdate) / 1800) * 1800)::TIMESTAMP AS settlementdate,
       avg(scadavalue) AS totalcleared
FROM d GROUP BY 1, 2 HAVING avg(scadavalue) IS NOT NULL
"""
