"""Forecasts of each day by a degree-2 model of the days before it, from stored daily sums.

The sums of powers and products of one site and day are all that later days need
of it, so a new day is tested and added without reading earlier readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORIGIN, UNIT = 15.0, 20.0
"""Temperatures are counted from 15 C in steps of 20 C, so that high powers stay near 1."""

LEAST_ROWS = 30
_SUMS = {"s1": "u", "s2": "u * u", "s3": "u * u * u", "s4": "u * u * u * u", "t0": "v", "t1": "u * v", "t2": "u * u * v"}


def _scaled(readings: DataFrame) -> DataFrame:
    return readings.where("x IS NOT NULL AND y IS NOT NULL").selectExpr(
        "site", "day", "x", f"(x - {ORIGIN}D) / {UNIT}D AS u", f"y - {ORIGIN}D AS v")


def daily_sums(readings: DataFrame) -> DataFrame:
    """Per site and day of readings (site, day, x, y): n, the sums, and up to three different x."""
    days = _scaled(readings).groupBy("site", "day").agg(
        F.count("*").alias("n"), *[F.expr(f"sum({e})").alias(name) for name, e in _SUMS.items()],
        F.slice(F.array_sort(F.collect_set(F.col("x") + 0.0)), 1, 3).alias("values"))
    return days


def models_before(sums: DataFrame) -> DataFrame:
    """Per site and day, train_n and the coefficients a, b, c of the model of all earlier days, NULL
    with too few readings or too few different x."""
    before = Window.partitionBy("site").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = sums.select("site", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("train_n"),
                        *[F.sum(name).over(before).alias(name) for name in _SUMS],
                        F.size(F.array_distinct(F.flatten(F.collect_list("values").over(before)))).alias("different"))
    means = known.select("site", "day", "train_n", "different", *[F.try_divide(name, "train_n").alias(name) for name in _SUMS])
    central = means.selectExpr(
        "*", "s2 - s1 * s1 AS m2", "s3 - 3 * s1 * s2 + 2 * s1 * s1 * s1 AS m3", "s4 - 4 * s1 * s3 + 6 * s1 * s1 * s2 - 3 * s1 * s1 * s1 * s1 AS m4",
        "t1 - s1 * t0 AS c1", "t2 - 2 * s1 * t1 + s1 * s1 * t0 - (s2 - s1 * s1) * t0 AS c2")
    enough = (F.col("train_n") >= LEAST_ROWS) & (F.col("different") >= 3)
    curve = central.withColumn("c", F.when(enough, F.expr("try_divide(c2 * m2 - c1 * m3, m2 * (m4 - m2 * m2) - m3 * m3)")))
    slope = curve.withColumn("k", F.expr("(c1 - c * m3) / m2"))  # around the mean of u
    return slope.selectExpr("site", "day", "train_n", "t0 - c * m2 - k * s1 + c * s1 * s1 AS a", "k - 2 * c * s1 AS b", "c")


def forecast_errors(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Per site and day: train_n, n, rmse and bias (mean of y less its forecast) of the day's readings."""
    error = F.expr("v - a - b * u - c * u * u")
    return _scaled(readings).join(models, ["site", "day"]).groupBy("site", "day", "train_n").agg(
        F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias")).select(
        "site", "day", "train_n", "n", "rmse", "bias")
