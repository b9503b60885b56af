"""Tables whose parts (days, batches) are replaced by newer versions of them.

A write adds a version and deletes nothing.  It counts once the list of parts
that it replaces is written, so readers never see half of one.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PLACES = 1024
"""Shuffle partitions that parts are hashed to; with many, a small part seldom shares a large one's and is not split with it."""


def replace_parts(df: DataFrame, path: str, part: str, emptied: DataFrame | None = None, order: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the new content of the parts it has rows for, and leave those in
    column ``part`` of ``emptied`` without rows.

    Rows are gathered by part and sorted by ``order``, and large parts are split
    by their measured size: small parts nearly always get one file, and no large part is left to one task.
    """
    version = time.time_ns()
    rows = f"{path}/rows/version={version}"
    df.limit(0).write.parquet(f"{path}/columns/version={version}")
    df.hint("rebalance", _PLACES, part).sortWithinPartitions(part, *order).write.partitionBy(part).parquet(rows)
    parts = df.sparkSession.read.schema(df.schema).parquet(rows).select(part)
    if emptied is not None:
        parts = parts.union(emptied.select(part))
    parts.distinct().write.parquet(f"{path}/parts/version={version}")


def read_parts(spark: SparkSession, path: str, part: str) -> DataFrame:
    """The rows of every part's newest version."""
    newest = spark.read.parquet(f"{path}/parts").groupBy(part).agg(F.max("version").alias("version"))
    schema = spark.read.parquet(f"{path}/columns").schema  # rows may have no file at all
    return spark.read.schema(schema).parquet(f"{path}/rows").join(newest, [part, "version"]).drop("version")


def has_parts(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/parts/*/_SUCCESS")
    return bool(folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder))
