"""Declared schemas and readers for the input tables.

Tables are Parquet files named ``<name>.parquet`` inside one folder.  They are
read with declared schemas (no inference), so a reader only asks Parquet for
the columns a job projects and pushes its filters into the scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hortiflux.session import new_run_dir, use_utc

SENSOR_MESSAGES = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])
"""Raw records of the telemetry topic: (partition, offset) identifies a record."""

SENSOR_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_ts", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.StringType()),
])
"""Documents dropped into per-site landing folders, one row per file."""

STORE_CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("cell_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
"""Export of the legacy wide-column store: one row per cell version."""

LABELLED_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("line", T.StringType()),
])
"""LIBSVM text lines of historical climate data, split into train and test."""

GREENHOUSES = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("farm_id", T.StringType()),
    T.StructField("greenhouse_id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("crop", T.StringType()),
    T.StructField("area_m2", T.DoubleType()),
    T.StructField("commissioned", T.DateType()),
])
"""The site dimension: one row per greenhouse."""

SCHEMAS = {
    "sensor_messages": SENSOR_MESSAGES,
    "live_messages": SENSOR_MESSAGES,
    "sensor_files": SENSOR_FILES,
    "store_cells": STORE_CELLS,
    "labelled_points": LABELLED_POINTS,
    "greenhouses": GREENHOUSES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, in a UTC session."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _status(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.getFileStatus(hadoop_path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    return _status(spark, path)[1].isDirectory()


def content_mark(spark: SparkSession, path: str) -> str:
    """A short text that changes with the name, size or time of any file of a table."""
    fs, status = _status(spark, path)
    files = fs.listStatus(status.getPath()) if status.isDirectory() else [status]
    marks = sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in files)
    return hashlib.sha256("\n".join(marks).encode()).hexdigest()[:16]


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream: a folder of Parquet files (new files are new
    data), or a single Parquet file."""
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder or "/")


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared storage and read it back, so that
    later steps start from files that outlive any executor."""
    path = new_run_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
