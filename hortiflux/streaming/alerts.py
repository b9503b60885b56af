"""Alerts without waiting: each reading is judged on arrival by what was known before it.

A reading's basis, per metric, is the latest earlier 10-second arrival window of
its site that has a value.  A batch judges its own readings and, where it
completes or amends a window, the later ones that may rest on it.  Bases are
found among windows, not readings: every window takes over the last one before
it that has a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hortiflux import METRICS
from hortiflux.functions.event_time import window_start
from hortiflux.operators import outliers, records, store
from hortiflux.session import new_run_dir
from hortiflux.sources.tables import stream_table, table_path
from hortiflux.streaming.batches import (
    Snapshots, decode_stream, folders_between, new_records, read_batches, read_days, run_available_now, write_days,
)

LENGTH, PERIOD = 10, 600
"""Seconds of an arrival window, and of arrival time that share a folder."""

BASIS = "struct<" + ", ".join(f"{m}: struct<mean: double, std: double>" for m in METRICS) + ">"
LATEST = f"site string, first timestamp, arrived timestamp, basis {BASIS}"
FLAGS = [f"{m}_flag" for m in METRICS]
OUTPUT = ["kafka_partition", "kafka_offset", "broker_ts", "site", "ts", *FLAGS]


def _spread(metric: str) -> Column:
    """Mean and deviation of a window's values; NULL without any.  Equal values have deviation 0 exactly."""
    std = F.when(F.max(metric) > F.min(metric), F.stddev_samp(metric)).otherwise(0.0)
    return F.when(F.count(metric) > 0, F.struct(F.avg(metric).alias("mean"), std.alias("std"))).alias(metric)


def with_basis(readings: DataFrame, starts: DataFrame) -> DataFrame:
    """Add to each reading (site, arrived, metrics) the basis of its window.

    ``starts`` gives, per site, the basis of its first window here, NULL if
    nothing came before.  The join is by window, and a window's basis is the
    last one before it, so a busy site is reduced before it is sorted.
    """
    earlier = Window.partitionBy("site").orderBy("arrived").rowsBetween(Window.unboundedPreceding, -1)
    windows = readings.groupBy("site", "arrived").agg(*[_spread(m) for m in METRICS]).join(starts.select("site", "basis"), "site", "left")
    basis = F.struct(*[F.coalesce(F.last(m, ignorenulls=True).over(earlier), F.col(f"basis.{m}")).alias(m) for m in METRICS])
    return readings.join(windows.select("site", "arrived", basis.alias("basis")), ["site", "arrived"])


def _flag(metric: str) -> Column:
    mean, std, value = F.col(f"basis.{metric}.mean"), F.col(f"basis.{metric}.std"), F.col(metric)
    band = outliers.DEFAULT_K * std
    outside = (std > 0) & ((value < mean - band) | (value > mean + band))
    return F.when(F.col(f"basis.{metric}").isNotNull(), F.coalesce(outside, F.lit(False)).cast("int")).alias(f"{metric}_flag")


def _look_back(spark: SparkSession, like: DataFrame, path: str, late: DataFrame) -> DataFrame:
    """For sites with a window ``least`` that lies before their newest one: the last window judged up to it, and its basis.

    Folders are read from the newest on, twice as many each time, until every site is found.
    """
    newest = late.agg(F.max(F.unix_seconds("least"))).first()[0] // PERIOD
    folders = sorted(folders_between(spark, path, "period", -(1 << 62), newest), reverse=True)
    found, size = None, 1
    while folders and not late.isEmpty():
        rows = read_days(like, path, "period", folders[:size]).join(late, "site").where("arrived <= least")
        last = F.max_by(F.struct("arrived", "basis"), F.struct("arrived", "batch_id"))
        here = rows.groupBy("site").agg(last.alias("w")).select("site", "w.arrived", "w.basis").persist()
        found = here if found is None else found.union(here)
        late, folders, size = late.join(here, "site", "left_anti"), folders[size:], 2 * size
    return found


def start_alerts(stream: DataFrame, work_dir: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Judge each reading as it arrives; a record delivered behind newer ones corrects the verdicts after it."""
    latest = Snapshots(f"{work_dir}/latest", LATEST)
    judged_dir, readings_dir = f"{work_dir}/judged", f"{work_dir}/readings"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = records.readings(batch).withColumn("arrived", window_start(F.col("broker_ts"), LENGTH)).withColumn(
            "period", F.floor(F.unix_seconds("arrived") / PERIOD))
        known = latest.before(spark, batch_id)
        if new.isEmpty():
            return
        write_days(new, readings_dir, batch_id, "period")
        like = new.select("*", F.lit(None).cast(BASIS).alias("basis"), *[F.lit(0).alias(f) for f in FLAGS])

        # Where to begin per site: at its newest window, whose basis is known, or at an older one that got a record.
        touched = new.groupBy("site").agg(F.min("arrived").alias("least")).join(known, "site", "left").persist()
        is_late = F.col("least").between(F.col("first"), F.col("arrived")) & (F.col("least") > F.col("first")) & (F.col("least") < F.col("arrived"))
        newest = F.col("least") >= F.col("arrived")
        starts = touched.where(~F.coalesce(is_late, F.lit(False))).select(
            "site", F.when(newest, F.col("arrived")).otherwise(F.col("least")).alias("begin"), F.when(newest, F.col("basis")).alias("basis"))
        late = touched.where(is_late).select("site", "least")
        if not late.isEmpty():
            starts = starts.union(_look_back(spark, like, judged_dir, late))
        starts = starts.persist()

        first = starts.agg(F.min(F.unix_seconds("begin"))).first()[0] // PERIOD
        periods = sorted(folders_between(spark, readings_dir, "period", first, 1 << 62))
        rows = read_days(new, readings_dir, "period", periods).drop("batch_id").join(starts.select("site", "begin"), "site").where("arrived >= begin")
        judged = with_basis(rows.drop("begin"), starts).select("*", *[_flag(m) for m in METRICS])
        write_days(judged.select(like.columns), judged_dir, batch_id, "period")

        own = read_days(like, judged_dir, "period", periods).where(F.col("batch_id") == batch_id)
        ends = own.groupBy("site").agg(F.min("arrived").alias("first"), F.max("arrived").alias("arrived"), F.max_by("basis", "arrived").alias("basis"))
        both = known.withColumn("new", F.lit(0)).union(ends.withColumn("new", F.lit(1)))
        latest.save(both.groupBy("site").agg(F.min("first").alias("first"), F.max("arrived").alias("arrived"),
                                             F.max_by("basis", F.struct("arrived", "new")).alias("basis")), batch_id)
        starts.unpersist()
        touched.unpersist()

    return (stream.writeStream.foreachBatch(new_records(per_batch, checkpoint, decode_stream))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every reading with its newest verdict: 1 outside its basis, 0 inside, NULL without a basis."""
    judged = read_batches(spark, f"{work_dir}/judged").select(*OUTPUT, "batch_id")
    return store.latest(judged, key=records.RECORD_KEY, order=("batch_id",)).select(*OUTPUT)


def alert_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live reading judged by its site's last completed 10-second arrival window."""
    run = new_run_dir(spark, "alerts")
    stream = stream_table(spark, table_path(tables_dir, "live_messages"), "live_messages")
    run_available_now(lambda t: start_alerts(stream, f"{run}/work", f"{run}/checkpoint", t))
    return read_alerts(spark, f"{run}/work")
