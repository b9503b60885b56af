"""Outlier scoring jobs and the reports built on scored readings.

The flagship job scores each reading against the mean and sample standard
deviation of its site and UTC day, separately per metric.  Other jobs change
the group (10-second tumbling windows, sliding windows) or the treatment of
missing values, or summarise the scored rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hortiflux import METRICS
from hortiflux.functions.event_time import utc_day
from hortiflux.functions.row_keys import build_row_key
from hortiflux.operators import outliers, records, series, store
from hortiflux.plans.topic import messages, readings
from hortiflux.session import dealt_out, new_run_dir, shared_dir
from hortiflux.sources.tables import content_mark, read_table, stored, table_path
from hortiflux.sources.versions import has_parts, read_parts, replace_parts

FLAGS = [f"{m}_flag" for m in METRICS]
MASKED = [f"{m}_masked" for m in METRICS]
TEN_SECONDS = 10
SCORED_ORDER = records.ARRIVAL_ORDER


# ------------------------------------------------------------- daily groups


def daily_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.with_day(readings(spark, tables_dir))


def stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily readings from files, for jobs that read them more than once: payloads are parsed only once."""
    return stored(daily_readings(spark, tables_dir), "readings")


def scored_daily(spark: SparkSession, tables_dir: str, k: float = outliers.DEFAULT_K,
                 zero_missing: bool = False, parts: bool = False, rows: DataFrame | None = None) -> DataFrame:
    """Readings with day, bounds, flags and masked values of their site-day; of the daily readings ``rows`` where given."""
    r = daily_readings(spark, tables_dir) if rows is None else rows
    if zero_missing:
        r = outliers.zero_missing(r)
    return outliers.score(r, by=("site", "day"), k=k, strategy="join", parts=parts)


def score_daily_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each reading outside mean +/- 1.5 sample deviations of its site and UTC day."""
    run = new_run_dir(spark, "daily-scores")
    write_daily_scores(spark, tables_dir, f"{run}/scored").write.parquet(f"{run}/rejected")
    return read_parts(spark, f"{run}/scored", "day").select(
        *records.RECORD_KEY, "site", "ts", "row_key", *METRICS, *FLAGS, *MASKED)


def score_missing_as_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily scoring where a missing metric value reads as 0.0 and enters the statistics."""
    s = scored_daily(spark, tables_dir, zero_missing=True)
    return s.select(*records.RECORD_KEY, "site", "ts", *METRICS, *FLAGS, *MASKED)


def window_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC day: reading count and, per metric, count, mean,
    variance, deviation and outlier bounds."""
    stats = outliers.statistics(daily_readings(spark, tables_dir), by=("site", "day"))
    cols = ["site", "day", "n"]
    for m in METRICS:
        cols += [f"{m}_{s}" for s in ("n", "mean", "var", "std", "lower", "upper")]
    return stats.select(*cols)


def attach_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with the bounds of its own site-day."""
    b = outliers.attach_bounds(daily_readings(spark, tables_dir), by=("site", "day"))
    return b.select(*records.RECORD_KEY, "site", "ts", *METRICS,
                    *[f"{m}_{s}" for m in METRICS for s in ("lower", "upper")])


def flag_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = scored_daily(spark, tables_dir, parts=True)
    return s.select(*records.RECORD_KEY, *[f"{m}_low" for m in METRICS])


def flag_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = scored_daily(spark, tables_dir, parts=True)
    return s.select(*records.RECORD_KEY, *[f"{m}_high" for m in METRICS])


def flag_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_daily(spark, tables_dir).select(*records.RECORD_KEY, *FLAGS)


def mask_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_daily(spark, tables_dir).select(*records.RECORD_KEY, *MASKED)


# -------------------------------------------------------- 10-second windows


def ten_second_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.with_window(readings(spark, tables_dir), TEN_SECONDS)


def window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per site and 10-second event-time window."""
    return ten_second_readings(spark, tables_dir).groupBy("site", "window_start").agg(
        F.count(F.lit(1)).alias("n"))


def _ten_second_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.statistics(ten_second_readings(spark, tables_dir), by=("site", "window_start"))


def window_mean_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _ten_second_stats(spark, tables_dir)
    return s.select("site", "window_start",
                    *[c for m in METRICS for c in (f"{m}_mean", f"{m}_var")])


def window_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _ten_second_stats(spark, tables_dir)
    return s.select("site", "window_start", *[f"{m}_std" for m in METRICS])


def window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _ten_second_stats(spark, tables_dir)
    return s.select("site", "window_start",
                    *[c for m in METRICS for c in (f"{m}_lower", f"{m}_upper")])


def score_ten_second_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring over 10-second tumbling event-time windows per site.

    Windows are short, so each group is small and bounded: one shuffle by
    (site, window) with window aggregates replaces aggregate-and-join.
    """
    s = outliers.score(ten_second_readings(spark, tables_dir), by=("site", "window_start"),
                       strategy="window")
    return s.select(*records.RECORD_KEY, "site", "ts", "window_start", *FLAGS, *MASKED)


def sliding_window_outliers(spark: SparkSession, tables_dir: str, length_seconds: int = 3600,
                            slide_seconds: int = 600) -> DataFrame:
    """Scoring in overlapping windows: one verdict per reading and window."""
    s = outliers.score_sliding(readings(spark, tables_dir), length_seconds, slide_seconds)
    return s.select(*records.RECORD_KEY, "window_start", "site", "ts", *FLAGS)


# ------------------------------------------------------------ scored table


def scored_for_store(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Daily-scored rows with everything the scored table keeps, plus arrival time."""
    s = scored_daily(spark, tables_dir, rows=stored_readings(spark, tables_dir) if rows is None else rows)
    return s.select("site", "ts", build_row_key(F.col("site"), F.col("ts")).alias("row_key"),
                    "broker_ts", *records.RECORD_KEY, *METRICS, *FLAGS, *MASKED)


def resolve_scored(scored: DataFrame) -> DataFrame:
    """Visible state of the scored table: per (site, ts) the last arrival.

    A second of a site has few readings.  So rows are dealt out by it before they are
    sorted and reduced, and no task sorts all that it has read from a file.
    """
    columns = [c for c in scored.columns if c not in ("site", "ts")]
    return store.latest(dealt_out(scored, "site", "ts"), key=("site", "ts"), order=SCORED_ORDER, columns=columns)


def resolved_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_scored(scored_for_store(spark, tables_dir)).select(*store.SCORED_COLUMNS)


def write_scored_batches(scored: DataFrame, path: str) -> None:
    """Write scored rows as batches by UTC day of arrival.

    A batch that is written again is replaced as a whole, also where it has
    fewer rows or days than before; other batches stay.  Rows are sorted by
    site and time, so that a reader of one site and period skips most of them.
    """
    replace_parts(scored.withColumn("batch", utc_day(F.col("broker_ts"))), path, "batch", order=("site", "ts"))


def _in_period(rows: DataFrame, start: datetime | None, stop: datetime | None) -> DataFrame:
    """The rows of start <= ts < stop; a bound of None is no bound."""
    if start is not None:
        rows = rows.where(F.col("ts") >= F.lit(start))
    if stop is not None:
        rows = rows.where(F.col("ts") < F.lit(stop))
    return rows


def read_scored(spark: SparkSession, path: str, site: str | None = None,
                start: datetime | None = None, stop: datetime | None = None) -> DataFrame:
    """The scored table as readers see it: one row per site and second, of one
    site and of start <= ts < stop where given."""
    rows = _in_period(read_parts(spark, path, "batch").drop("batch"), start, stop)
    if site is not None:
        rows = rows.where(F.col("site") == F.lit(site))
    return resolve_scored(rows).select(*store.SCORED_COLUMNS)


def scored_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the scored table of these messages lies in the shared folder; other messages have another place."""
    return f"{shared_dir(spark)}/scored-{content_mark(spark, table_path(tables_dir, 'sensor_messages'))}"


def stored_scores(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None) -> str:
    """The folder of the scored table, which is written first if no earlier job has done so."""
    path = scored_path(spark, tables_dir)
    if not has_parts(spark, path):
        write_scored_batches(scored_for_store(spark, tables_dir, rows), path)
    return path


def scan_scored_range(spark: SparkSession, tables_dir: str, site: str = "f1g1",
                      start: datetime = datetime(2025, 4, 8, tzinfo=timezone.utc),
                      stop: datetime | None = datetime(2025, 4, 15, tzinfo=timezone.utc)) -> DataFrame:
    """One site's rows of the stored scored table in a period, in time order."""
    return read_scored(spark, stored_scores(spark, tables_dir), site, start, stop).orderBy("ts")


def upsert_scored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily-scored readings in arrival-day batches into the scored table
    and return its visible state."""
    path = scored_path(spark, tables_dir)
    write_scored_batches(scored_for_store(spark, tables_dir), path)
    return read_scored(spark, path)


def write_daily_scores(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Score, write the scored rows partitioned by day (rerunning a day replaces
    that day), and return the count of rejected records per status."""
    dec = records.decode_records(messages(spark, tables_dir), keep_payload="none", keep_raw_timestamp=False)
    dec = stored(dec.select(*records.RECORD_KEY, "broker_ts", "site", "status", "ts", *METRICS), "decoded")
    r = outliers.with_day(records.readings(dec))
    s = outliers.score(r, by=("site", "day"))
    rows = s.select("day", *records.RECORD_KEY, "site", "ts",
                    build_row_key(F.col("site"), F.col("ts")).alias("row_key"), *METRICS, *FLAGS, *MASKED)
    replace_parts(rows, path, "day", order=("site", "ts"))
    return dec.where(F.col("status") != "ok").groupBy("status").count()


def encode_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved scored rows exported as six legacy text cells per row key."""
    s = scored_for_store(spark, tables_dir)
    latest = store.latest(s, key=("row_key",), order=SCORED_ORDER,
                          columns=[*METRICS, *MASKED, "broker_ts", *records.RECORD_KEY])
    return store.encode_cells(latest)


# ---------------------------------------------------------------- series


def select_series(spark: SparkSession, tables_dir: str, metric: str = "int_temp") -> DataFrame:
    return series.select_series(resolved_scored(spark, tables_dir), metric)


def filter_outliers(spark: SparkSession, tables_dir: str, metric: str = "int_temp") -> DataFrame:
    return series.filter_outliers(resolved_scored(spark, tables_dir), metric)


def fill_inlier_sentinel(spark: SparkSession, tables_dir: str, metric: str = "int_temp",
                         sentinel: float = series.DEFAULT_SENTINEL) -> DataFrame:
    return series.fill_inlier_sentinel(resolved_scored(spark, tables_dir), metric, sentinel)


def collect_series(spark: SparkSession, tables_dir: str, metric: str = "int_temp",
                   start: datetime | None = None, stop: datetime | None = None) -> DataFrame:
    """Each site's points of start <= ts < stop in one row; a long history should be read in parts."""
    return series.collect_series(_in_period(resolved_scored(spark, tables_dir), start, stop), metric)


def chart_payload(spark: SparkSession, tables_dir: str, metric: str = "int_temp",
                  start: datetime | None = None, stop: datetime | None = None) -> DataFrame:
    return series.chart_payload(collect_series(spark, tables_dir, metric, start, stop))


# --------------------------------------------------------------- reports


def outlier_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC day: readings and outliers per metric."""
    s = scored_daily(spark, tables_dir)
    return s.groupBy("site", "day").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f"{m}_flag").cast("bigint").alias(f"{m}_outliers") for m in METRICS])


def outlier_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of too high or too low readings per site, day and metric."""
    return outliers.episodes(scored_daily(spark, tables_dir, parts=True), by=("site", "day"), order=("ts", *records.ARRIVAL_ORDER))


def top_outlier_sites(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The sites with the highest share of readings flagged on any metric."""
    s = scored_daily(spark, tables_dir)
    any_flag = F.greatest(*[F.col(f) for f in FLAGS])
    per_site = s.groupBy("site").agg(F.count(F.lit(1)).alias("n"),
                                     F.sum(any_flag).cast("bigint").alias("flagged"))
    per_site = per_site.withColumn("rate", F.col("flagged") / F.col("n"))
    ranked = per_site.orderBy(F.col("rate").desc(), F.col("n").desc(), F.col("site").asc()).limit(top)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("rate").desc(), F.col("n").desc(), F.col("site").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "site", "n", "flagged", "rate")


def farm_outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers per farm and crop; unlisted sites form the (null, null) group."""
    s = scored_daily(spark, tables_dir)
    per_site = s.groupBy("site").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f"{m}_flag").cast("bigint").alias(f"{m}_outliers") for m in METRICS])
    sites = read_table(spark, tables_dir, "greenhouses").select("site", "farm_id", "crop")
    joined = per_site.join(sites, on="site", how="left")
    return joined.groupBy("farm_id", "crop").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("n").alias("n"),
        *[F.sum(f"{m}_outliers").alias(f"{m}_outliers") for m in METRICS])
