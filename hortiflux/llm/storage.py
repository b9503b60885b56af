"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflux.session import new_run_dir

MOST_BROADCAST = 64 << 20
"""Most bytes of file names that are sent to every executor."""


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later steps start from the committed files: nothing is computed twice, and
    a lost executor costs only the tasks that it was running.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, number: str) -> DataFrame:
    """``df`` with a unique number per row that stays the same however often it is read.

    A table as read from Parquet files is not written again: its rows are
    numbered by their file and place.  Any other DataFrame, and a table whose file
    names are too many to broadcast, is written first.
    """
    if df._jdf.queryExecution().analyzed().getClass().getSimpleName() == "LogicalRelation":
        path, file, place = (free_name(df, n) for n in ("row_path", "row_file", "row_place"))
        placed = df.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(place))
        files = sorted(r[0] for r in placed.select(path).distinct().collect())
        if sum(map(len, files)) <= MOST_BROADCAST:
            listed = df.sparkSession.createDataFrame(list(enumerate(files)), f"{file} bigint, {path} string")
            return placed.join(F.broadcast(listed), path).select(*df.columns, (F.shiftleft(file, 36) + F.col(place)).alias(number))
    return written(df.withColumn(number, F.monotonically_increasing_id()), "numbered")
