"""Watch for sites that fall silent: stretches in which none of a site's records reaches the topic.

The state is one row per unbroken stretch of activity, so its size follows the
outages.  Records that arrive late, out of order or twice change nothing but
what they show to have been activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hortiflux.operators.spans import merge_spans
from hortiflux.session import new_run_dir
from hortiflux.sources.tables import stream_table, table_path
from hortiflux.streaming.batches import Snapshots, each_batch, run_available_now

GAP = 3600
"""Seconds of silence that are no outage yet."""

ACTIVITY = "site string, first bigint, last bigint"


def start_outage_watch(stream: DataFrame, work_dir: str, checkpoint: str, trigger: dict, gap: int = GAP) -> StreamingQuery:
    """Keep each site's stretches of activity; ``read_outages`` tells the outages after any batch."""
    activity = Snapshots(f"{work_dir}/activity", ACTIVITY)
    micros = gap * 1_000_000

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        signs = batch.select(F.col("msg_key").alias("site"), F.unix_micros("broker_ts").alias("t"))
        # Records of one gap's length are never an outage apart, so a busy site is reduced before it is sorted.
        new = signs.groupBy("site", F.floor(F.col("t") / micros)).agg(F.min("t").alias("first"), F.max("t").alias("last"))
        known = activity.before(batch.sparkSession, batch_id)
        activity.save(merge_spans(known.union(new.select("site", "first", "last")), "site", micros), batch_id)

    return (stream.select("msg_key", "broker_ts").writeStream.foreachBatch(each_batch(per_batch))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_outages(spark: SparkSession, work_dir: str, gap: int = GAP) -> DataFrame:
    """Every outage so far; an open one, with silent_until NULL, counts up to the topic's newest record."""
    activity = Snapshots(f"{work_dir}/activity", ACTIVITY).before(spark, 1 << 62)
    newest = activity.agg(F.max("last").alias("newest"))  # one row
    back = F.lead("first").over(Window.partitionBy("site").orderBy("first"))
    silent = activity.withColumn("back", back).join(newest).withColumn("length", F.coalesce("back", "newest") - F.col("last"))
    return silent.where(F.col("length") > gap * 1_000_000).select(
        "site", F.timestamp_micros("last").alias("silent_from"), F.timestamp_micros("back").alias("silent_until"),
        (F.col("length") / 1_000_000).alias("seconds"))


def site_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of more than an hour in which a site's records stopped reaching the topic."""
    run = new_run_dir(spark, "outages")
    stream = stream_table(spark, table_path(tables_dir, "sensor_messages"), "sensor_messages")
    run_available_now(lambda t: start_outage_watch(stream, f"{run}/work", f"{run}/checkpoint", t))
    return read_outages(spark, f"{run}/work")
