"""Listing files in any storage that Spark reaches, empty ones included.

Spark's own readers pass over files without content, so a report that arrived
empty would never be seen.
"""

from __future__ import annotations

from fnmatch import fnmatch

from pyspark.sql import SparkSession


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Paths of the files under a folder whose names match, in name order; none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    if system.exists(path):
        files = system.listFiles(path, True)
        while files.hasNext():
            file = files.next().getPath()
            if fnmatch(file.getName(), pattern):
                found.append(file.toString())
    return sorted(found)
