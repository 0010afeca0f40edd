"""Stored tables by name, and the shared folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


#: Session setting: how many partitions nested or marked-up tables are dealt out to when read.
SCAN_PARTITIONS = "metaforge.scan.partitions"


def read_table(spark: SparkSession, data_dir: str, name: str, spread_on: str | None = None) -> DataFrame:
    """Read one stored Parquet table ``<data_dir>/<name>.parquet``.

    Tables are read in the splits that their files give. For files of a few large row
    groups, the setting ``metaforge.scan.partitions`` (unset by default) shuffles tables
    with a ``spread_on`` column (a unique one) into that many partitions first.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions), spread_on) if spread_on and partitions else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must be set, since executors and the driver need one folder
    that survives the loss of any machine. Only a local-mode session without the
    setting gets a fresh private folder, which is then also made its checkpoint dir.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="metaforge-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/metaforge/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, safe against lost
    executors, and of known size, so that Spark broadcasts it only where it is small."""
    path = f"{run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: So many rows of a short key take about 150 MB in each process.
MOST_SENT_ROWS = 1_000_000


def sent_list(df: DataFrame, job: str) -> DataFrame:
    """A list of keys to join with a far larger table: written once, and sent to every task
    unless it is very long, so that the large table is not shuffled."""
    rows = written(df, job)
    return F.broadcast(rows) if rows.count() <= MOST_SENT_ROWS else rows
