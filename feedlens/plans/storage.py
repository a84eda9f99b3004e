"""Where jobs keep intermediate and output tables, and how they write them.

Jobs that must cut lineage or stage data write under the folder the cluster names
in ``spark.checkpoint.dir`` (shared storage visible to every executor).

Output tables are versioned and nothing is ever deleted: each run writes a new
folder ``<table>/run=<id>``, where ids sort by time, and readers take the newest run.
A run that stops before its write commits leaves no visible files, so rerunning a job
after a stop yields the same table with no duplicates, and earlier runs stay
available.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Where none is configured, a local session (whose driver and executors are one
    process) gets a new temporary folder; a cluster session raises, because a folder on
    one machine would be out of the executors' reach.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set: configure a shared folder for checkpoints")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedlens-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/feedlens/{name}-{uuid.uuid4().hex}"


def new_run_id() -> str:
    """An id that sorts by creation time and is unique across concurrent writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str, run_id: str | None = None, key: str = "run") -> DataFrame:
    """Write ``df`` as a new version ``<table_dir>/<key>=<id>`` and return that version.

    A run is recorded under ``_commits`` once all its data is written.
    """
    version = run_id or new_run_id()
    path = f"{table_dir.rstrip('/')}/{key}={version}"
    df.write.mode("errorifexists").parquet(path)
    spark = df.sparkSession
    if key == "run":
        commit = spark.range(1).select(F.lit(version).alias("version"))
        commit.coalesce(1).write.mode("append").parquet(f"{table_dir.rstrip('/')}/_commits")
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed version of a versioned table, also when it has no rows."""
    root = table_dir.rstrip("/")
    newest = spark.read.parquet(f"{root}/_commits").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{root}/run={newest}")


# Jobs write their tables through this name.
write_table = write_version


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and return it with a fresh lineage.

    Iterative jobs call this each round so plans stay small and a lost executor
    recomputes from the last checkpoint, not from the first round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Cuts lineage like a checkpoint, but stored by column and compressed, so later reads
    fetch only the columns they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
