"""Session settings and shared storage locations.

Every job computes calendar days, hours and rendered times in UTC, so the
session time zone is pinned to UTC before a table is read.  Jobs that write
intermediate tables (streaming sinks, checkpoints) place them under the
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

PLACES = 200
"""Fewest shuffle partitions that rows are hashed to where a task must hold all of its rows; Spark joins small ones.
To so many it writes rows straight away; with more, a task holds its rows before it writes them."""


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (days, hours and text are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of equal ``keys`` in one place, and in enough places for a large
    table even where the session sets few shuffle partitions."""
    places = max(PLACES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.hint("rebalance", places, *keys)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, as in a local test session, a new local folder
    is created and registered as the checkpoint folder.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="hortiflux-")
        spark.conf.set(_CHECKPOINT_KEY, path)
        spark.sparkContext.setCheckpointDir(path)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
