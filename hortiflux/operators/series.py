"""Chart series: value and outlier series of one metric per site.

A chart shows all points of one metric in time order, and the outliers as a
second series.  Points are first gathered and sorted per site and day
(bounded pieces, sorted in parallel), then the day pieces are concatenated in
day order, so no single sort runs over a site's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hortiflux.functions.event_time import format_chart_time, utc_day

DEFAULT_METRIC = "int_temp"
DEFAULT_SENTINEL = 100.0
"""Value shown for inliers in the optional full outlier series."""


def select_series(scored: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """``site, ts, value`` of one metric, one row per scored row."""
    return scored.select("site", "ts", F.col(metric).alias("value"))


def filter_outliers(scored: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Only the points flagged on ``metric``; an outlier of exactly 0 is kept."""
    return scored.where(F.col(f"{metric}_flag") == 1).select(
        "site", "ts", F.col(metric).alias("value"))


def fill_inlier_sentinel(scored: DataFrame, metric: str = DEFAULT_METRIC,
                         sentinel: float = DEFAULT_SENTINEL) -> DataFrame:
    """Every point, with inlier values replaced by ``sentinel``."""
    value = F.when(F.col(f"{metric}_flag") == 1, F.col(metric)).otherwise(F.lit(sentinel))
    return scored.select("site", "ts", value.alias("chart_value"))


def _points(ts: Column, value: Column) -> Column:
    return F.struct(ts.alias("t"), value.alias("v"))


def _gather(points: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group: time-sorted arrays of all points and of outliers."""
    day = points.withColumn("_day", utc_day(F.col("t")))
    pieces = day.groupBy(*by, "_day").agg(
        F.sort_array(F.collect_list(F.struct("t", "v"))).alias("_all"),
        F.sort_array(F.collect_list(F.when(
            F.col("flag") == 1, F.struct("t", F.col("ov").alias("v"))))).alias("_out"))
    whole = pieces.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("_day", "_all", "_out"))).alias("_days"))
    return whole.select(
        *by,
        F.flatten(F.transform("_days", lambda d: d["_all"])).alias("_all"),
        F.flatten(F.transform("_days", lambda d: d["_out"])).alias("_out"))


def collect_series(scored: DataFrame, metric: str = DEFAULT_METRIC,
                   by: tuple[str, ...] = ("site",), outlier_value: Column | None = None) -> DataFrame:
    """Per site: ``times, vals`` of all points and ``out_times, out_vals`` of
    outliers, ascending by time, nulls kept as elements.  The outlier series
    shows ``outlier_value`` when given, else the metric value."""
    points = scored.select(*by, F.col("ts").alias("t"), F.col(metric).alias("v"),
                           F.col(f"{metric}_flag").alias("flag"),
                           (F.col(metric) if outlier_value is None else outlier_value).alias("ov"))
    g = _gather(points, list(by))
    return g.select(
        *by,
        F.transform("_all", lambda p: p["t"]).alias("times"),
        F.transform("_all", lambda p: p["v"]).alias("vals"),
        F.transform("_out", lambda p: p["t"]).alias("out_times"),
        F.transform("_out", lambda p: p["v"]).alias("out_vals"))


def _json_times(times: Column) -> Column:
    return F.to_json(F.transform(times, format_chart_time))


def _json_values(values: Column) -> Column:
    return F.to_json(values)


def chart_payload(series: DataFrame, by: tuple[str, ...] = ("site",),
                  value_name: str = "vals") -> DataFrame:
    """JSON arrays for a chart: ``timestamps``, values, ``timestamps_outliers``
    and outlier values (``<value_name>_out``); an empty series is ``[]``."""
    out_name = "vals_out" if value_name == "vals" else f"{value_name}_out"
    return series.select(
        *by,
        _json_times(F.col("times")).alias("timestamps"),
        _json_values(F.col("vals")).alias(value_name),
        _json_times(F.col("out_times")).alias("timestamps_outliers"),
        _json_values(F.col("out_vals")).alias(out_name))
