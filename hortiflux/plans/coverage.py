"""Coverage, lateness and distribution reports over the readings.

These jobs size watermarks, show sensor uptime and feed long-range charts.
All are aggregations with map-side partial aggregation; the only window
function runs over the distinct seconds of one site-day, at most 86,400 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hortiflux import METRICS
from hortiflux.functions.event_time import seconds_between, utc_day, utc_hour
from hortiflux.operators import records
from hortiflux.plans.topic import readings

RESET_CLOCK_CUTOFF_SECONDS = 86_400
"""Readings dated before 1970-01-02 00:00:00 UTC come from reset device clocks."""

PERCENTILE_ACCURACY = 10_000
"""``percentile_approx`` accuracy: rank error at most 1/10,000 of the count."""

DISTINCT_SKETCH_LG_K = 12
"""log2 of the HLL sketch size for distinct counts (about 1.6% error; exact for
small groups, which the sketch keeps as a list of hashed coupons)."""


def _clock_ok() -> F.Column:
    return F.unix_seconds(F.col("ts")) >= RESET_CLOCK_CUTOFF_SECONDS


def collision_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-seconds holding two or more readings, and which one the store keeps."""
    r = readings(spark, tables_dir)
    kept = F.max_by(F.struct(*records.RECORD_KEY), F.struct(*records.ARRIVAL_ORDER))
    g = r.groupBy("site", "ts").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(F.struct(*METRICS)).alias("distinct_values"),
        kept.alias("_kept"))
    return g.where(F.col("readings") >= 2).select(
        "site", "ts", "readings", "distinct_values",
        F.col("_kept.kafka_partition").alias("kept_partition"),
        F.col("_kept.kafka_offset").alias("kept_offset"))


def late_arrivals(spark: SparkSession, tables_dir: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Per site and UTC day: readings, those that arrived more than the
    threshold after their event time, and the largest lag."""
    r = readings(spark, tables_dir).where(_clock_ok())
    lag = seconds_between(F.col("broker_ts"), F.col("ts"))
    return r.groupBy("site", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(lag > threshold_seconds, F.lit(1))).alias("late"),
        F.max(lag).alias("max_lag_s"))


def site_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC day: readings, distinct seconds, first and last time,
    and the longest silence between consecutive distinct seconds."""
    r = readings(spark, tables_dir).withColumn("day", utc_day(F.col("ts")))
    per_second = r.groupBy("site", "day", "ts").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("site", "day").orderBy("ts")
    gaps = per_second.withColumn(
        "_gap", F.unix_seconds(F.col("ts")) - F.unix_seconds(F.lag("ts").over(w)))
    return gaps.groupBy("site", "day").agg(
        F.sum("_n").alias("n"), F.count(F.lit(1)).alias("seconds"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("max_gap_s"))


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC hour: readings and min, mean and max of each metric."""
    r = readings(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in METRICS:
        aggs += [F.min(m).alias(f"{m}_min"), F.avg(m).alias(f"{m}_mean"), F.max(m).alias(f"{m}_max")]
    return r.groupBy("site", utc_hour(F.col("ts")).alias("hour")).agg(*aggs)


def approx_metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each metric per site and UTC day."""
    r = readings(spark, tables_dir)
    aggs = []
    for m in METRICS:
        aggs.append(F.percentile_approx(m, [0.05, 0.5, 0.95], PERCENTILE_ACCURACY).alias(f"_{m}"))
    g = r.groupBy("site", utc_day(F.col("ts")).alias("day")).agg(*aggs)
    cols = ["site", "day"]
    for m in METRICS:
        for i, p in enumerate((5, 50, 95)):
            cols.append(F.get(F.col(f"_{m}"), i).alias(f"{m}_p{p}"))
    return g.select(*cols)


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of arrival lag per site."""
    r = readings(spark, tables_dir).where(_clock_ok())
    lag = seconds_between(F.col("broker_ts"), F.col("ts"))
    g = r.groupBy("site").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(lag, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("_q"))
    return g.select("site", "n", *[F.get(F.col("_q"), i).alias(f"lag_p{p}")
                                   for i, p in enumerate((50, 95, 99))])


def approx_distinct_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct seconds with readings per site and UTC day (HLL sketch)."""
    r = readings(spark, tables_dir)
    g = r.groupBy("site", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg(F.unix_seconds(F.col("ts")), DISTINCT_SKETCH_LG_K).alias("_sketch"))
    return g.select("site", "day", "n", F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_seconds"))
