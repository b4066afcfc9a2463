"""Feather (Arrow IPC file) results: read with ``mapInArrow``, write with a Python data source.

Reading emits the record batches of each file, aligned to a declared schema (a
column a file lacks becomes NULL), so the result never depends on which files a
folder happens to hold.  A large file is read by several tasks, and each of them
holds one record batch at a time.

Writing runs on executors: tasks stream their Arrow batches into a hidden folder of
the job, one file per task or one per value of a column.  Only when all tasks are done
are the files moved into place, so a failed job leaves nothing to see, and neither
does a task that was run twice.  Files are read and written through ``pyarrow.fs``,
which reaches local, HDFS and object-store paths.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from wattlake.session import scratch_dir, shuffle_partitions
from wattlake.sources.files import list_files
from wattlake.sources.tables import CATALOGUE, read_table

FORMAT = "wattlake_feather"
BATCHES_READ = 32       # record batches of a file that one task reads in one go
NO_NAME = "unnamed"     # the file of rows without an archive name


def _aligned(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    columns = []
    for field in schema:
        if field.name in batch.schema.names:
            columns.append(batch.column(field.name).cast(field.type))
        else:
            columns.append(pa.nulls(batch.num_rows, field.type))
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _opened(path: str) -> pa.NativeFile:
    """A file that Spark has listed; its path is plain text, not an encoded address."""
    from pyarrow import fs

    folder, name = path.rsplit("/", 1)
    system, root = fs.FileSystem.from_uri(quote(folder, safe="/:@"))
    return system.open_input_file(f"{root}/{name}")


def read_feather(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                 pattern: str = "*.feather") -> DataFrame:
    """Rows of the Feather files under ``path``, in the declared schema."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", True)
             .load(path if isinstance(path, str) else list(path)).select("path"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (p for batch in batches for p in batch.column("path").to_pylist()):
            with _opened(file) as source:
                starts = list(range(0, pa.ipc.open_file(source).num_record_batches, BATCHES_READ))
            yield pa.RecordBatch.from_arrays(
                [pa.array([file] * len(starts), pa.string()), pa.array(starts, pa.int64())], ["path", "first"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, first in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            with _opened(file) as source:
                reader = pa.ipc.open_file(source)
                for i in range(first, min(first + BATCHES_READ, reader.num_record_batches)):
                    yield _aligned(reader.get_batch(i), arrow_schema)

    # A fixed number of partitions, as these few rows stand for far more data than their size tells.
    return files.mapInArrow(split, "path string, first long").repartition(
        shuffle_partitions(spark), "path", "first").mapInArrow(decode, schema)


@dataclass
class WrittenFiles(WriterCommitMessage):
    files: list[tuple[str, str]]    # where a file lies, and the name it gets


class _FeatherWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, file_col: str | None):
        self.folder = folder.rstrip("/")
        self.file_col = file_col
        self.job = uuid.uuid4().hex

    def _hidden(self) -> tuple:
        """The file system, the folder and the job's own folder in it."""
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(self.folder)
        return system, root, f"{root}/.{self.job}"

    def _runs(self, batch: pa.RecordBatch, part: str) -> Iterator[tuple[str, pa.RecordBatch]]:
        """A batch's rows by the name of the file they go to; rows of one file are neighbours."""
        if self.file_col is None:
            yield part, batch
            return
        ends = pc.run_end_encode(batch.column(self.file_col).fill_null(NO_NAME))
        start = 0
        for end, name in zip(ends.run_ends.to_pylist(), ends.values.to_pylist()):
            yield quote(name, safe=""), batch.slice(start, end - start)
            start = end

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        from pyspark import TaskContext

        system, _, hidden = self._hidden()
        context = TaskContext.get()
        part = f"part-{context.partitionId() if context else 0:05d}-{self.job}"
        folder = f"{hidden}/{uuid.uuid4().hex}"     # another attempt of the task writes elsewhere
        files: list[tuple[str, str]] = []
        with ExitStack() as last:
            for batch in iterator:
                for name, rows in self._runs(batch, part):
                    if not files or files[-1][1] != name:
                        last.close()
                        if not files:
                            system.create_dir(folder, recursive=True)
                        files.append((f"{folder}/{len(files)}", name))
                        sink = last.enter_context(system.open_output_stream(files[-1][0]))
                        writer = last.enter_context(pa.ipc.new_file(sink, batch.schema))
                    writer.write_batch(rows)
        return WrittenFiles(files)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        system, root, hidden = self._hidden()
        for path, name in (file for m in messages if m for file in m.files):
            system.move(path, f"{root}/{name}.feather")
        self._clean(system, hidden)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        system, _, hidden = self._hidden()
        self._clean(system, hidden)

    @staticmethod
    def _clean(system, hidden: str) -> None:
        """Remove the folder that this job made for its unfinished files."""
        from pyarrow import fs

        if system.get_file_info(hidden).type == fs.FileType.Directory:
            system.delete_dir(hidden)


class FeatherDataSource(DataSource):
    """``df.write.format("wattlake_feather").mode("append").save(folder)``.

    With the option ``file_column`` each of its values gets a file, named after it;
    equal values must be neighbours in one partition.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: T.StructType, overwrite: bool) -> _FeatherWriter:
        if overwrite:
            raise ValueError("Feather results are written with mode('append')")
        return _FeatherWriter(self.options["path"], self.options.get("file_column"))


def write_feather(df: DataFrame, folder: str) -> None:
    """Write ``df`` as Feather files, one per task, into ``folder``."""
    df.sparkSession.dataSource.register(FeatherDataSource)
    df.write.format(FORMAT).mode("append").save(folder)


def cache_archives(df: DataFrame, folder: str, archive_col: str = "source_file", rebuild: bool = False) -> None:
    """Write one Feather file per archive, each with all of the archive's rows.

    Archives that have a file already are skipped unless ``rebuild`` is set, which
    replaces them.  A file is written by one task, batch by batch.
    """
    spark = df.sparkSession
    if not rebuild:
        names = [unquote(path.rsplit("/", 1)[1].removesuffix(".feather")) for path in list_files(spark, folder, "*.feather")]
        done = spark.createDataFrame([(n,) for n in names], "name string")
        df = df.join(done, F.coalesce(archive_col, F.lit(NO_NAME)) == done["name"], "left_anti")
    spark.dataSource.register(FeatherDataSource)
    df.repartition(archive_col).sortWithinPartitions(archive_col).write.format(FORMAT).mode("append").option(
        "file_column", archive_col).save(folder)


CACHED_TABLES = ["unit_scada", "dispatch_load"]


def feather_cache(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert the archives of two tables to Feather; what each file holds, read back from it."""
    base, found = out_dir or scratch_dir(spark, "feather"), None
    for table in CACHED_TABLES:
        rows = read_table(spark, data_dir, table)
        cache_archives(rows, f"{base}/{table}")
        filled = sum(F.isnotnull(c).cast("long") for c in rows.columns)
        one = read_feather(spark, f"{base}/{table}", rows.schema).groupBy("source_file").agg(
            F.count("*").alias("rows"), F.min("settlementdate").alias("first_time"),
            F.max("settlementdate").alias("last_time"), F.sum(filled).alias("filled")).select(
            F.lit(table).alias("table_name"), "source_file", "rows", "first_time", "last_time", "filled")
        found = one if found is None else found.unionByName(one)
    return found


FEATHER_CACHE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, source_file, count(*) AS rows, min(settlementdate) AS first_time,
       max(settlementdate) AS last_time, {" + ".join(f"count({c})" for c in CATALOGUE[table].schema.names)} AS filled
FROM {table} GROUP BY source_file""" for table in CACHED_TABLES)
