"""Jobs that review stored data: charts at several resolutions, robust weekly bounds, the migration of the
legacy store, outdoor sensors against their neighbours, temperature forecasts, and upkeep of the scored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hortiflux import METRICS
from hortiflux.functions.event_time import utc_day, utc_hour
from hortiflux.models import backtest
from hortiflux.operators import charts, records
from hortiflux.plans import scoring, store
from hortiflux.plans.topic import readings
from hortiflux.session import new_run_dir
from hortiflux.sources.tables import read_table, stored
from hortiflux.sources.versions import read_parts, replace_parts

SKETCH_SIZE = 2048
"""Items that a quantile sketch keeps per level; its ranks are then off by about 0.2% of n."""


def chart_pyramid(spark: SparkSession, tables_dir: str, metric: str = "int_temp") -> DataFrame:
    """First, last, lowest and highest point of each site per ten minutes, hour and day."""
    rows = scoring.read_scored(spark, scoring.stored_scores(spark, tables_dir))
    path = f"{new_run_dir(spark, 'pyramid')}/{metric}"
    charts.write_pyramid(charts.pyramid(rows, metric), path)
    return spark.read.schema(charts.PYRAMID_SCHEMA).parquet(path).select(*charts.COLUMNS)


# ------------------------------------------------------------ robust bounds


def _by_metric(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per non-null value: keys, metric and value."""
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS]))
    return rows.select(*keys, values.alias("m")).select(*keys, "m.*").where("value IS NOT NULL")


def daily_sketches(rows: DataFrame) -> DataFrame:
    """A mergeable quantile sketch of every site, UTC day and metric."""
    return _by_metric(rows.withColumn("day", utc_day(F.col("ts"))), "site", "day").groupBy("site", "day", "metric").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def robust_bounds(sketches: DataFrame, period: Column, name: str) -> DataFrame:
    """Quartiles and Tukey's outlier bounds of any grouping of days, from their sketches alone."""
    merged = sketches.groupBy("site", period.alias(name), "metric").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quartiles = merged.select("site", name, "metric", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(q) for q, rank in (("q1", 0.25), ("q3", 0.75))])
    return quartiles.withColumns({"lower": F.expr("q1 - 1.5 * (q3 - q1)"), "upper": F.expr("q3 + 1.5 * (q3 - q1)")})


def _week(day: Column) -> Column:
    return F.to_date(F.date_trunc("week", day))


def weekly_robust_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly quartile bounds of each site and metric, and how many readings lie outside them."""
    rows = stored(readings(spark, tables_dir).select("site", "ts", *METRICS), "readings")
    bounds = stored(robust_bounds(stored(daily_sketches(rows), "daily-sketches"), _week(F.col("day")), "week"), "weekly-bounds")
    values = _by_metric(rows.withColumn("week", _week(utc_day(F.col("ts")))), "site", "week")
    outside = (values.join(bounds.select("site", "week", "metric", "lower", "upper"), ["site", "week", "metric"])
               .groupBy("site", "week", "metric").agg(F.count_if(F.col("value") < F.col("lower")).alias("below"), F.count_if(F.col("value") > F.col("upper")).alias("above")))
    return bounds.join(outside, ["site", "week", "metric"]).select(
        "site", "week", "metric", "n", "q1", "q3", "lower", "upper", "below", "above")


# ------------------------------------------------------------ legacy store


def compare_readings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every row key of either side with both sides' values and an outcome: only_store, only_topic, same or different.

    The legacy writer stored a missing metric as 0.0, so a null of the new side
    counts as 0.0; a null of the old side equals nothing.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("row_key", F.struct("site", "ts", *METRICS).alias(name))

    equal = F.lit(True)
    for m in METRICS:
        equal = equal & F.coalesce(F.col(f"store.{m}") == F.coalesce(f"topic.{m}", F.lit(0.0)), F.lit(False))
    outcome = (F.when(F.col("topic").isNull(), "only_store").when(F.col("store").isNull(), "only_topic")
               .when(equal, "same").otherwise("different"))
    return side(old, "store").join(side(new, "topic"), "row_key", "full").select(
        "row_key", F.coalesce("store.site", "topic.site").alias("site"), utc_day(F.coalesce("store.ts", "topic.ts")).alias("day"),
        outcome.alias("outcome"), "store", "topic")


def reconcile_legacy_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and day, how the legacy store's readings agree with the topic's; rows that
    do not agree are written to a table of differences."""
    compared = stored(compare_readings(
        store.import_store_cells(spark, tables_dir), scoring.read_scored(spark, scoring.stored_scores(spark, tables_dir))), "compared")
    stored(compared.where("outcome != 'same'"), "differences")
    return compared.groupBy("site", "day").agg(*[
        F.count_if(F.col("outcome") == name).alias(name) for name in ("only_store", "only_topic", "same", "different")])


# --------------------------------------------------------- outdoor sensors


def _median(values: Column) -> Column:
    """Median of a sorted array; the mean of the middle two when even."""
    last = F.size(values) - 1
    return (F.get(values, F.floor(last / 2).cast("int")) + F.get(values, F.ceil(last / 2).cast("int"))) / 2


def neighbour_deviations(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Per farm, site and hour, the outside temperature's median less that of its neighbours' medians, where
    there are two neighbours or more.  A farm has few sites, so its hour fits one row."""
    hourly = (rows.where("ext_temp IS NOT NULL").join(sites.select("site", "farm_id"), "site")
              .groupBy("farm_id", "site", utc_hour(F.col("ts")).alias("hour")).agg(F.median("ext_temp").alias("value")))
    farms = hourly.where("farm_id IS NOT NULL").groupBy("farm_id", "hour").agg(F.collect_list(F.struct("site", "value")).alias("all"))
    each = farms.where(F.size("all") > 2).select("farm_id", "hour", "all", F.explode("all").alias("own"))
    others = F.array_sort(F.transform(F.filter("all", lambda o: o["site"] != F.col("own.site")), lambda o: o["value"]))
    return each.select("farm_id", "own.site", "hour", (F.col("own.value") - _median(others)).alias("deviation"))


def cross_check_farm_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and day, how far its outside temperature lies from that of its farm's other greenhouses."""
    found = neighbour_deviations(readings(spark, tables_dir), read_table(spark, tables_dir, "greenhouses"))
    return found.groupBy("farm_id", "site", utc_day(F.col("hour")).alias("day")).agg(
        F.count("*").alias("hours"), F.avg("deviation").alias("mean_deviation"), F.max(F.abs("deviation")).alias("max_deviation"))


# -------------------------------------------------------------- forecasts


def backtest_temperature_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each day's inside temperature is forecast by a model of the days before."""
    rows = readings(spark, tables_dir).where("ts >= TIMESTAMP '1970-01-02 00:00:00'").select(
        "site", utc_day(F.col("ts")).alias("day"), F.col("ext_temp").alias("x"), F.col("int_temp").alias("y"))
    rows = stored(rows, "daily-pairs")
    sums = stored(backtest.daily_sums(rows), "daily-sums")
    return backtest.forecast_errors(rows, backtest.models_before(sums))


# ----------------------------------------------------------- scored table


def compact(spark: SparkSession, path: str) -> None:
    """Rewrite the scored table with the rows that readers see, in few large files.

    Rows stay in the batch of their arrival, which is replaced as a whole once
    written: readers see the old files or the new ones, and a later write of a
    batch still competes by arrival.
    """
    rows = read_parts(spark, path, "batch")
    visible = scoring.resolve_scored(rows.drop("batch"))
    replace_parts(visible.withColumn("batch", utc_day(F.col("broker_ts"))).select(rows.columns), path, "batch",
                  emptied=rows.select("batch").distinct(), order=("site", "ts"))


def compact_scored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the stored scored table; per UTC day, the rows kept and the readings that newer ones replaced."""
    rows = scoring.stored_readings(spark, tables_dir)
    path = scoring.stored_scores(spark, tables_dir, rows)
    compact(spark, path)
    kept = scoring.read_scored(spark, path).groupBy(utc_day(F.col("ts")).alias("day")).agg(F.count("*").alias("kept"))
    every = rows.groupBy("day").agg(F.count("*").alias("n"))
    return every.join(kept, "day").select("day", "kept", (F.col("n") - F.col("kept")).alias("replaced"))
