"""Jobs over landing-folder documents: classification, ordering and replay
onto the topic in file-number order per folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hortiflux.operators.sequence import dense_sequence
from hortiflux.session import new_run_dir
from hortiflux.sources import landing
from hortiflux.sources.tables import read_table
from hortiflux.sources.topic import publish, read_published

FILE_ORDER = ("file_number", "file_name")
"""Files of a folder in numeric order; equal numbers (data_07, data_7) by name."""


def files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_files")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing file with its file number and status."""
    c = landing.classify_files(files(spark, tables_dir))
    return c.select("file_path", "folder", "file_name", "file_number", "status", "content")


def order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validly named files numbered 1, 2, ... per folder in numeric order."""
    f = files(spark, tables_dir).select(
        "folder", "file_name", landing.file_number(F.col("file_name")).alias("file_number"))
    named = f.where(F.col("file_number").isNotNull())
    numbered = dense_sequence(named, FILE_ORDER, name="position", start=1,
                              partition_by=("folder",))
    return numbered.select("folder", "file_name", "file_number", "position")


def replay_records(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted files as topic records (msg_key = folder, payload = content,
    seq 0, 1, ... per folder in file order), and rejects with their reason."""
    accepted = classified.where(F.col("status") == landing.OK).select(
        "file_path", F.col("folder").alias("msg_key"), "file_number", "file_name",
        F.col("content").alias("payload"))
    numbered = dense_sequence(accepted, FILE_ORDER, name="seq", partition_by=("msg_key",))
    rejected = classified.where(F.col("status") != landing.OK).select(
        "file_path", F.col("status").alias("reason"))
    return numbered.select("file_path", "msg_key", "seq", "file_number", "payload"), rejected


def replay_sensor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish accepted landing documents as keyed records in file order and read
    them back; rejects go to a quarantine folder beside them."""
    run = new_run_dir(spark, "replay")
    publish_files(landing.classify_files(files(spark, tables_dir)), f"{run}/topic", f"{run}/quarantine")
    return read_published(spark, f"{run}/topic", "file_path string, file_number bigint").select(
        "file_path", "msg_key", "seq", "file_number", "payload")


def publish_files(classified: DataFrame, out_dir: str, quarantine_dir: str) -> None:
    """Write accepted records keyed by folder in seq order per key, and the
    rejects with their reason, to two new folders."""
    accepted, rejected = replay_records(classified)
    publish(accepted, out_dir)
    rejected.write.parquet(quarantine_dir)
