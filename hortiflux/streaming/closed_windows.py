"""Scoring of event-time windows that arrival time closes, with an outcome that no batch order changes.

The watermark is the greatest arrival time (``broker_ts``) of the topic less a
delay.  It moves with the broker's clock, so device clocks cannot close a window
early.  Whether a reading is late depends on its own arrival alone: late is one
whose window had ended ``delay`` before it arrived.  An on-time reading that is
delivered after its window was scored, as happens when a topic partition lags,
has the window scored again.

Tables under the job's folder: ``readings`` (on-time ones, by ten minutes of
event time), ``late`` (dropped ones), ``progress`` (the watermark after each
batch) and ``scored`` (windows as scored by each batch; the newest counts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hortiflux import METRICS
from hortiflux.functions.event_time import window_start
from hortiflux.operators import outliers, records, store
from hortiflux.session import new_run_dir
from hortiflux.sources.tables import stream_table, table_path
from hortiflux.streaming.batches import (
    days_of, decode_stream, folders_between, has_files, new_records, read_batches, read_days, run_available_now, write_batch, write_days,
)

LENGTH = 10
DELAY = 60
PERIOD = 600
"""Seconds of a window, of the delay, and of event time that share a folder of readings."""

SCORES = [f"{m}_flag" for m in METRICS] + [f"{m}_masked" for m in METRICS]
SCORED_SCHEMA = ("kafka_partition int, kafka_offset bigint, site string, ts timestamp, window_start timestamp, "
                 + ", ".join(f"{c} {'int' if c.endswith('_flag') else 'double'}" for c in SCORES))


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(ts)


def start_score_closed_windows(stream: DataFrame, work_dir: str, checkpoint: str, trigger: dict,
                               length: int = LENGTH, delay: int = DELAY) -> StreamingQuery:
    """Score each site's windows once the watermark has passed their end.

    A batch reads the stored readings of the windows that it closes or amends:
    those between the old watermark and the new one, and those its own readings
    fall into.
    """
    size, wait = length * 1_000_000, delay * 1_000_000

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        closed = None
        if has_files(spark, f"{work_dir}/progress"):
            progress = read_batches(spark, f"{work_dir}/progress", "closed bigint, batch_id int")
            closed = progress.where(F.col("batch_id") < batch_id).agg(F.max("closed")).first()[0]
        newest = batch.agg(F.max(_micros("broker_ts"))).first()[0] - wait
        closes = newest if closed is None else max(closed, newest)

        readings = records.readings(batch).withColumn("window_start", window_start(F.col("ts"), length))
        ends = _micros("window_start") + size
        is_late = ends <= _micros("broker_ts") - wait
        write_batch(readings.where(is_late), f"{work_dir}/late", batch_id)
        on_time = readings.where(~is_late).withColumn("period", F.floor(_micros("window_start") / (PERIOD * 1_000_000)))
        write_days(on_time, f"{work_dir}/readings", batch_id, "period")

        touched = on_time.where(ends <= closes).select("site", "window_start", "period").distinct()
        periods = set(days_of(touched, "period"))
        if closed is not None:
            periods |= folders_between(spark, f"{work_dir}/readings", "period", (closed - size) // (PERIOD * 1_000_000), closes // (PERIOD * 1_000_000))
        stored = read_days(on_time, f"{work_dir}/readings", "period", sorted(periods)).where(ends <= closes)
        again = stored.join(touched, ["site", "window_start", "period"], "left_semi")
        if closed is not None:
            newly = stored.where(ends > closed)
            again = newly.unionByName(again.where(ends <= closed))
        scored = outliers.score(again, by=("site", "window_start"), strategy="window")
        write_batch(scored.select(*records.RECORD_KEY, "site", "ts", "window_start", *SCORES), f"{work_dir}/scored", batch_id)
        write_batch(spark.createDataFrame([(closes,)], "closed bigint").coalesce(1), f"{work_dir}/progress", batch_id)

    return (stream.writeStream.foreachBatch(new_records(per_batch, checkpoint, decode_stream))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_closed_windows(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every on-time reading of a closed window, as last scored."""
    if not has_files(spark, f"{work_dir}/scored"):
        return spark.createDataFrame([], SCORED_SCHEMA)
    scored = read_batches(spark, f"{work_dir}/scored", f"{SCORED_SCHEMA}, batch_id int")
    return store.latest(scored, key=records.RECORD_KEY, order=("batch_id",)).drop("batch_id")


def late_readings(spark: SparkSession, work_dir: str) -> int:
    """How many readings were dropped because they arrived too late."""
    return read_batches(spark, f"{work_dir}/late").count() if has_files(spark, f"{work_dir}/late") else 0


def score_event_windows_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags of every on-time reading in the 10-second event-time windows that arrival time has closed."""
    run = new_run_dir(spark, "closed-windows")
    stream = stream_table(spark, table_path(tables_dir, "live_messages"), "live_messages")
    run_available_now(lambda t: start_score_closed_windows(stream, f"{run}/work", f"{run}/checkpoint", t))
    return read_closed_windows(spark, f"{run}/work")
