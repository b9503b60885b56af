"""Outlier scoring against the statistics of a reading's own window.

For the non-null values of one metric in one group (a site and a day, a site
and a 10-second window, ...)::

    mean  = sum(v) / n
    var   = sum((v - mean)^2) / (n - 1), or 0 when n = 1
    std   = sqrt(var)
    flag  = 1 if std > 0 and (v < mean - k*std or v > mean + k*std), else 0
            (values within a relative 1e-12 of a bound count as on it)
    masked = v if flag = 1 else 0.0   (never -0.0)

A row counts towards its own statistics, so no value can lie more than
``(n - 1) / sqrt(n)`` deviations from the mean: a group of four or fewer values
can never flag anything at ``k = 1.5``, and a constant group flags nothing.
Flags require ``n - 1 > k * sqrt(n)``, so rounding in the mean and deviation
cannot flag a value that lies exactly on the bound in exact arithmetic.

Two physical strategies give the same numbers:

- ``"join"``: aggregate the statistics per group (partial aggregation on the
  map side, so a hot site costs no more than any other), then join them back
  on the group key.  The statistics side holds one row per group, so it is
  hashed and the readings pass it unsorted: a task holds statistics, not
  readings.  Use it for long windows (days), where one group can hold a large
  share of all rows.
- ``"window"``: one shuffle by group and window aggregates.  Cheaper when
  groups are short (seconds) and therefore bounded in size.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hortiflux import METRICS
from hortiflux.functions.event_time import utc_day, window_start
from hortiflux.session import dealt_out

DEFAULT_K = 1.5
"""Width of the band, in sample standard deviations."""

TIE_MARGIN = 1e-12
"""A value within this relative distance of a bound counts as on the bound (not
flagged): rounding in the mean and deviation, which depends on summation
order, cannot then decide a value that lies on the bound in exact arithmetic."""


# ---------------------------------------------------------------- grouping


def with_day(df: DataFrame, ts: str = "ts", name: str = "day") -> DataFrame:
    """Add the UTC calendar day of ``ts``."""
    return df.withColumn(name, utc_day(F.col(ts)))


def with_window(df: DataFrame, length_seconds: int, ts: str = "ts",
                name: str = "window_start") -> DataFrame:
    """Add the start of the epoch-aligned tumbling window holding ``ts``."""
    return df.withColumn(name, window_start(F.col(ts), length_seconds))


def with_sliding_windows(df: DataFrame, length_seconds: int, slide_seconds: int,
                         ts: str = "ts", name: str = "window_start") -> DataFrame:
    """One row per reading and half-open window ``[start, start + length)``
    holding it, with starts on multiples of the slide since the epoch."""
    step = slide_seconds * 1_000_000
    length = length_seconds * 1_000_000
    t = F.unix_micros(F.col(ts))
    first = (F.floor((t - length) / step) + 1) * step
    last = F.floor(t / step) * step
    starts = F.sequence(first, last, F.lit(step))
    return df.withColumn(name, F.explode(F.transform(starts, lambda s: F.timestamp_micros(s))))


# -------------------------------------------------------------- statistics


def _finish_statistics(df: DataFrame, metrics: Sequence[str], k: float) -> DataFrame:
    cols = {}
    for m in metrics:
        var = F.when(F.col(f"{m}_n") == 1, F.lit(0.0)).otherwise(F.col(f"{m}_var"))
        cols[f"{m}_var"] = var
    df = df.withColumns(cols)
    cols = {}
    for m in metrics:
        std = F.sqrt(F.col(f"{m}_var"))
        cols[f"{m}_std"] = std
        cols[f"{m}_lower"] = F.col(f"{m}_mean") - F.lit(k) * std
        cols[f"{m}_upper"] = F.col(f"{m}_mean") + F.lit(k) * std
    return df.withColumns(cols)


def statistics(readings: DataFrame, by: Sequence[str], metrics: Sequence[str] = METRICS,
               k: float = DEFAULT_K) -> DataFrame:
    """Per group: ``n`` readings and, per metric, ``_n``, ``_mean``, ``_var``,
    ``_std``, ``_lower`` and ``_upper`` over the non-null values (all but
    ``_n`` NULL when there are none).  One aggregation, partial on the map side."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in metrics:
        aggs += [F.count(m).alias(f"{m}_n"), F.avg(m).alias(f"{m}_mean"),
                 F.var_samp(m).alias(f"{m}_var")]
    stats = readings.groupBy(*by).agg(*aggs)
    return _finish_statistics(stats, metrics, k)


def _window_statistics(readings: DataFrame, by: Sequence[str], metrics: Sequence[str],
                       k: float) -> DataFrame:
    w = Window.partitionBy(*by)
    cols = {}
    for m in metrics:
        cols[f"{m}_n"] = F.count(m).over(w)
        cols[f"{m}_mean"] = F.avg(m).over(w)
        cols[f"{m}_var"] = F.var_samp(m).over(w)
    return _finish_statistics(readings.withColumns(cols), metrics, k)


def _bound_columns(metrics: Sequence[str]) -> list[str]:
    return [f"{m}_{s}" for m in metrics for s in ("n", "std", "lower", "upper")]


def attach_bounds(readings: DataFrame, by: Sequence[str], metrics: Sequence[str] = METRICS,
                  k: float = DEFAULT_K, strategy: str = "join") -> DataFrame:
    """Every reading with the deviation and bounds of its own group, none
    dropped or repeated."""
    if strategy == "window":
        out = _window_statistics(readings, by, metrics, k)
        return out.drop(*[f"{m}_{s}" for m in metrics for s in ("mean", "var")])
    stats = statistics(readings, by, metrics, k).select(*by, *_bound_columns(metrics))
    return readings.join(dealt_out(stats, *by).hint("shuffle_hash"), on=list(by), how="inner")


# ------------------------------------------------------------------- flags


def can_flag(n: Column, std: Column, k: float = DEFAULT_K) -> Column:
    """Whether a group of ``n`` values with deviation ``std`` can hold an
    outlier at all: it must be spread out and large enough that
    ``(n - 1) / sqrt(n) > k``."""
    return (std > 0) & ~F.isnan(std) & ((n - 1) > F.lit(k) * F.sqrt(n))


def _margin(lower: Column, upper: Column) -> Column:
    return F.lit(TIE_MARGIN) * (F.abs(lower) + F.abs(upper))


def low_flag(value: Column, lower: Column, upper: Column, possible: Column) -> Column:
    """1 when the value lies strictly below the lower bound of its group."""
    below = value < lower - _margin(lower, upper)
    return F.when(value.isNotNull() & possible & below, 1).otherwise(0)


def high_flag(value: Column, lower: Column, upper: Column, possible: Column) -> Column:
    """1 when the value lies strictly above the upper bound of its group."""
    above = value > upper + _margin(lower, upper)
    return F.when(value.isNotNull() & possible & above, 1).otherwise(0)


def masked(value: Column, flag: Column) -> Column:
    """The value of an outlier, else 0.0; adding +0.0 turns -0.0 into 0.0."""
    return F.when(flag == 1, value + F.lit(0.0)).otherwise(F.lit(0.0))


def with_flags(bounded: DataFrame, metrics: Sequence[str] = METRICS,
               parts: bool = False, k: float = DEFAULT_K) -> DataFrame:
    """Add ``<m>_flag`` and ``<m>_masked`` (and ``<m>_low``/``<m>_high`` when
    ``parts``) to rows carrying their group's count, deviation and bounds."""
    cols = {}
    for m in metrics:
        v = F.col(m)
        possible = can_flag(F.col(f"{m}_n"), F.col(f"{m}_std"), k)
        lower, upper = F.col(f"{m}_lower"), F.col(f"{m}_upper")
        low = low_flag(v, lower, upper, possible)
        high = high_flag(v, lower, upper, possible)
        if parts:
            cols[f"{m}_low"] = low
            cols[f"{m}_high"] = high
        cols[f"{m}_flag"] = (low + high).cast("int")
        cols[f"{m}_masked"] = masked(v, low + high)
    return bounded.withColumns(cols)


def score(readings: DataFrame, by: Sequence[str], metrics: Sequence[str] = METRICS,
          k: float = DEFAULT_K, strategy: str = "join", parts: bool = False) -> DataFrame:
    """Flag and mask each reading against its own group's statistics."""
    return with_flags(attach_bounds(readings, by, metrics, k, strategy), metrics, parts, k)


def moments(metric: str) -> Column:
    """Count, mean and sum of squared deviations of a group, which merge with those of other groups."""
    return F.struct(F.count(metric).alias("n"), F.coalesce(F.avg(metric), F.lit(0.0)).alias("mean"),
                    F.coalesce(F.var_pop(metric) * F.count(metric), F.lit(0.0)).alias("squares")).alias(metric)


def merged_moments(groups: Column) -> Column:
    """The moments of several groups together, from an array of theirs."""
    def add(a: Column, b: Column) -> Column:
        n, gap = a["n"] + b["n"], b["mean"] - a["mean"]
        share = F.coalesce(F.try_divide(b["n"], n), F.lit(0.0))
        return F.struct(n.alias("n"), (a["mean"] + gap * share).alias("mean"),
                        (a["squares"] + b["squares"] + gap * gap * a["n"] * share).alias("squares"))

    none = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    return F.aggregate(groups, none, add)


def finish_moments(groups: DataFrame, metrics: Sequence[str] = METRICS, k: float = DEFAULT_K) -> DataFrame:
    """Replace the moments in each metric's column by its statistics and bounds, as ``statistics`` gives them."""
    stats = groups.select(*[c for c in groups.columns if c not in metrics], *[c for m in metrics for c in (
        F.col(f"{m}.n").alias(f"{m}_n"), F.when(F.col(f"{m}.n") > 0, F.col(f"{m}.mean")).alias(f"{m}_mean"),
        F.when(F.col(f"{m}.n") > 1, F.col(f"{m}.squares") / (F.col(f"{m}.n") - 1)).alias(f"{m}_var"))])
    return _finish_statistics(stats, metrics, k)


def sliding_statistics(readings: DataFrame, length_seconds: int, slide_seconds: int, metrics: Sequence[str] = METRICS,
                       k: float = DEFAULT_K) -> DataFrame:
    """``statistics`` of each site's overlapping windows.

    Readings are aggregated once, into panes that tile every window; a window
    merges the moments of its few panes.
    """
    pane = gcd(length_seconds, slide_seconds)
    panes = (with_window(readings, pane, name="pane").groupBy("site", "pane")
             .agg(F.count(F.lit(1)).alias("readings"), *[moments(m) for m in metrics]))
    windows = with_sliding_windows(panes, length_seconds, slide_seconds, ts="pane").groupBy("site", "window_start").agg(
        F.sum("readings").alias("n"), *[F.collect_list(m).alias(m) for m in metrics])
    merged = windows.select("site", "window_start", "n", *[merged_moments(F.col(m)).alias(m) for m in metrics])
    return finish_moments(merged, metrics, k)


def score_sliding(readings: DataFrame, length_seconds: int, slide_seconds: int, metrics: Sequence[str] = METRICS,
                  k: float = DEFAULT_K) -> DataFrame:
    """Flag each reading in every sliding window that holds it."""
    stats = sliding_statistics(readings, length_seconds, slide_seconds, metrics, k).select("site", "window_start", *_bound_columns(metrics))
    rows = with_sliding_windows(readings, length_seconds, slide_seconds)
    return with_flags(rows.join(stats, ["site", "window_start"]), metrics, k=k)


def zero_missing(readings: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Compatibility mode: a missing or non-numeric value reads as 0.0."""
    return readings.fillna(0.0, subset=list(metrics))


def episodes(scored: DataFrame, by: Sequence[str], order: Sequence[str], metrics: Sequence[str] = METRICS) -> DataFrame:
    """Maximal runs of consecutive readings flagged on the same side, numbered 1, 2, ...
    per group and metric; ``scored`` has the parts of the flags (see ``with_flags``).

    Only non-null values count as readings.  ``peak`` is the greatest value of a
    high episode and the least of a low one.
    """
    sides = F.array(*[F.struct(
        F.lit(m).alias("metric"), F.col(m).alias("value"),
        F.when(F.col(f"{m}_high") == 1, "high").when(F.col(f"{m}_low") == 1, "low").alias("side")) for m in metrics])
    values = scored.select(*by, *order, F.explode(sides).alias("m")).select(*by, *order, "m.*").where("value IS NOT NULL")
    in_order = Window.partitionBy(*by, "metric").orderBy(*order)
    begins = F.col("side").isNotNull() & ~F.col("side").eqNullSafe(F.col("before"))
    runs = (values.withColumn("before", F.lag("side").over(in_order))
            .withColumn("episode", F.sum(begins.cast("bigint")).over(in_order)).where("side IS NOT NULL"))
    return runs.groupBy(*by, "metric", "episode", "side").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n"),
        F.max("value").alias("highest"), F.min("value").alias("lowest")).select(
        *by, "metric", "episode", "side", "start_ts", "end_ts", "n",
        F.when(F.col("side") == "high", F.col("highest")).otherwise(F.col("lowest")).alias("peak"))
