"""Zoomable charts: a few points per time bucket, at several resolutions, that keep every extreme value.

Each bucket keeps its first, last, lowest and highest point.  Coarser buckets
follow from finer ones, so readings are aggregated once.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hortiflux.functions.event_time import window_start
from hortiflux.sources.tables import stored

LEVELS = {"10 minutes": 600, "hour": 3600, "day": 86_400}
"""Bucket length of each level in seconds, finest first."""

COLUMNS = ("site", "level", "bucket", "n", "first_ts", "first_val", "last_ts", "last_val",
           "low_ts", "low_val", "low_flag", "high_ts", "high_val", "high_flag")


PYRAMID_SCHEMA = ("site string, bucket timestamp, n bigint, first_ts timestamp, first_val double, last_ts timestamp, last_val double, "
                  "low_ts timestamp, low_val double, low_flag int, high_ts timestamp, high_val double, high_flag int, level string, period string")


def _extremes(low: Column, high: Column, first: Column, last: Column) -> list[Column]:
    """Aggregates over points (ts, val, flag); ties go to the earliest."""
    def value(p: Column) -> Column:
        return p["val"] + F.lit(0.0)  # -0.0 counts as 0.0

    return [F.min_by(first, first["ts"]).alias("first"), F.max_by(last, last["ts"]).alias("last"),
            F.min_by(low, F.struct(value(low), low["ts"])).alias("low"),
            F.max_by(high, F.struct(value(high), -F.unix_micros(high["ts"]))).alias("high")]


def pyramid(rows: DataFrame, metric: str) -> DataFrame:
    """All levels of one metric of the scored table (one row per site and second); nulls are left out."""
    p = F.struct("ts", F.col(metric).alias("val"), F.col(f"{metric}_flag").alias("flag"))
    points = rows.where(F.col(metric).isNotNull()).select("site", "ts", p.alias("p"))
    finest, *coarser = LEVELS
    p = F.col("p")
    made = {finest: stored(points.groupBy("site", window_start(F.col("ts"), LEVELS[finest]).alias("bucket")).agg(
        F.count("*").alias("n"), *_extremes(p, p, p, p)), "pyramid-buckets")}
    for level in coarser:
        made[level] = made[finest].groupBy("site", window_start(F.col("bucket"), LEVELS[level]).alias("bucket")).agg(
            F.sum("n").alias("n"), *_extremes(F.col("low"), F.col("high"), F.col("first"), F.col("last")))
    fields = [F.col(f"{place}.{field}").alias(f"{place}_{field}") for place in ("first", "last", "low", "high")
              for field in ("ts", "val", "flag") if f"{place}_{field}" in COLUMNS]
    return reduce(DataFrame.unionByName, [b.select("site", F.lit(level).alias("level"), "bucket", "n", *fields) for level, b in made.items()])


def _period(level: Column, bucket: Column) -> Column:
    """The folder of a bucket: its day, month or year, so that folders of all levels hold about as many buckets."""
    return (F.when(level == "10 minutes", F.date_format(bucket, "yyyy-MM-dd"))
            .when(level == "hour", F.date_format(bucket, "yyyy-MM")).otherwise(F.date_format(bucket, "yyyy")))


def write_pyramid(levels: DataFrame, path: str) -> None:
    """Write a pyramid to a new folder, by level and period and within them by site."""
    placed = levels.withColumn("period", _period(F.col("level"), F.col("bucket")))
    (placed.hint("rebalance", "level", "period").sortWithinPartitions("level", "period", "site", "bucket")
     .write.partitionBy("level", "period").parquet(path))


def read_level(spark: SparkSession, path: str, site: str, level: str, start: datetime, stop: datetime) -> DataFrame:
    """One site's buckets that start in [start, stop), read from the folders of that level and period only."""
    first, last = (_period(F.lit(level), F.lit(t)) for t in (start, stop))
    return (spark.read.option("basePath", path).schema(PYRAMID_SCHEMA).parquet(path)
            .where((F.col("level") == level) & F.col("period").between(first, last) & (F.col("site") == site)
                   & (F.col("bucket") >= F.lit(start)) & (F.col("bucket") < F.lit(stop))).select(*COLUMNS))


def chart_points(spark: SparkSession, path: str, site: str, start: datetime, stop: datetime, most: int = 2000) -> DataFrame:
    """The points (ts, val) to draw for a period: at the finest level that gives at most ``most`` of them, or the
    coarsest.  They include every bucket's extremes."""
    seconds = (stop - start).total_seconds()
    level = next((name for name, length in LEVELS.items() if 4 * (seconds / length + 1) <= most), "day")
    places = F.array(*[F.struct(F.col(f"{p}_ts").alias("ts"), F.col(f"{p}_val").alias("val")) for p in ("first", "low", "high", "last")])
    return read_level(spark, path, site, level, start, stop).select(F.explode(places).alias("p")).select("p.*").distinct().orderBy("ts")
