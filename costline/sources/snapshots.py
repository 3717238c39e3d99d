"""Writing tables as immutable snapshots in the shared work folder.

Parquet tables are never updated in place: every job that changes a table
writes a new snapshot directory and returns it read back, which also cuts the
lineage of the plan that produced it. The work folder is the cluster's shared
checkpoint folder (``spark.checkpoint.dir``); callers may pass another root.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for snapshots")
    return root.rstrip("/")


def run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def snapshot_path(spark: SparkSession, table: str, root: str | None = None,
                  run: str | None = None) -> str:
    base = (root or f"{work_root(spark)}/costline").rstrip("/")
    return f"{base}/{table}/{run or run_id()}"


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and return it read back.

    The write fails if ``path`` exists, so a snapshot is never overwritten.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
