"""Session helpers: a tuned SparkSession for local use and the shared work folder for checkpoints and tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "mpilake", shuffle_partitions: int = 8) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off.

    On a cluster the master and shuffle partition count come from the submit configuration; these defaults
    only suit a single machine.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only when it is unset (a local or test session) is a fresh
    temporary folder created and registered, so that checkpoints and staged tables have a home.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="mpilake-")
            spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's tables (never reused, never deleted here)."""
    # The checkpoint folder is already specific to this application; each run gets its own sub folder.
    root = checkpoint_root(spark)
    path = os.path.join(root.rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def table_path(tables_dir: str, name: str) -> str:
    """Location of one named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df, purpose: str):
    """Write a frame as Parquet to a new shared work folder and return it as read from there.

    Later steps then neither compute it again nor depend on the executors that made it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
