"""Streaming ingest: convert report files as they land, each exactly once.

A file stream over the landing folder lists new files; each micro-batch
converts its files with the batch ingest (``sources.ingest.convert_batch``),
which replaces each file's own store partition and records it in the ledger.
The stream checkpoint remembers which files were seen, so a restarted query
picks up only files that arrived since, and a micro-batch re-run after a
failure rewrites the same partitions without duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.sources import ingest as ing

# The fixed schema of Spark's binaryFile source; a file stream must be given it.
BINARY_FILE_SCHEMA = ("path string, modificationTime timestamp, length bigint, "
                      "content binary")


def ingest_stream(spark: SparkSession, landing: str, store: str, checkpoint: str,
                  pattern: str = "*.txt") -> None:
    """Convert every file available in ``landing``, then stop."""
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
             .load(landing).select("path"))

    def convert(batch: DataFrame, batch_id: int) -> None:
        inputs = ing.classify(batch.withColumnRenamed("path", "file_path"))
        todo = ing.as_input_files(inputs)
        if todo:
            ing.convert_batch(spark, todo, store, run=batch_id + 1)

    query = (files.writeStream.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).foreachBatch(convert).start())
    query.awaitTermination()


def converted_files(spark: SparkSession, store: str) -> DataFrame:
    """Each converted file once, with the micro-batch (1-based) that converted it."""
    ledger = ing.read_ledger(spark, store)
    return ledger.groupBy("source_file").agg(F.min("run").alias("batch"))
