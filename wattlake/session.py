"""Session settings and the shared scratch location.

Jobs that must write intermediate tables (ingest stores, exported results,
streaming checkpoints) put them under the cluster's shared checkpoint folder,
read from the session as ``spark.checkpoint.dir``.  A temporary folder stands in
for it only under a local master, where one machine does all the work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "wattlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library relies on.

    Market stamps are zone-less, so the session zone is pinned to UTC; this
    keeps any timestamp text formatting free of daylight-saving shifts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder for working tables, which every executor can reach.

    It is the session's ``spark.checkpoint.dir``, or the folder the running
    context already checkpoints to.  A local master has no other machines, so
    there an unset folder becomes a temporary one; any other master gets an
    error rather than files that only one machine can see.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="wattlake-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(frame: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage with a reliable checkpoint."""
    spark = frame.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return frame.checkpoint()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared working folder."""
    return f"{shared_root(spark)}/wattlake-{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
