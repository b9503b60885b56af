"""One degree-2 least-squares model per group, all fitted by the same few aggregations.

Values are centred on their group's mean and scaled to its range before powers
are summed, so that large offsets cost no precision.  Sums are partial on the
map side: a group with a large share of all rows burdens no task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflux.sources.tables import stored


def quadratic_fits(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Per ``group``: n, intercept, linear, quadratic, rmse and r2 of y over x.

    Rows without x or y don't count.  With fewer than three distinct x there is no
    unique fit and all but n is NULL; r2 is also NULL when y doesn't vary.
    """
    rows = stored(df.select(group, F.col(x).alias("x"), F.col(y).alias("y")).where("x IS NOT NULL AND y IS NOT NULL"), "fitted")
    ranges = rows.groupBy(group).agg(
        F.count("*").alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"), F.min("x").alias("low"), F.max("x").alias("high"),
        (F.max("y") > F.min("y")).alias("varies"))
    centred = (rows.join(ranges, group).withColumn("scale", F.when(F.col("high") > F.col("low"), F.col("high") - F.col("low")).otherwise(1.0))
               .withColumn("u", F.expr("(x - mx) / scale")).withColumn("v", F.expr("y - my")))
    moments = centred.groupBy(group, "n", "mx", "my", "scale", "varies").agg(
        F.expr("count_if(x > low AND x < high) > 0").alias("curved"),
        F.expr("avg(u * u)").alias("u2"), F.expr("avg(u * u * u)").alias("u3"), F.expr("avg(u * u * u * u)").alias("u4"),
        F.expr("avg(u * v)").alias("uv"), F.expr("avg(u * u * v)").alias("u2v"), F.expr("avg(v * v)").alias("v2"))
    fits = (moments.withColumn("c", F.expr("CASE WHEN curved THEN try_divide(u2v * u2 - uv * u3, u2 * (u4 - u2 * u2) - u3 * u3) END"))
            .withColumn("b", F.expr("try_divide(uv - c * u3, u2)")).withColumn("a", F.expr("-c * u2")))
    errors = centred.select(group, "u", "v").join(fits.select(group, "a", "b", "c"), group).groupBy(group).agg(
        F.expr("avg(power(v - a - b * u - c * u * u, 2))").alias("error"))
    return fits.join(errors, group).select(
        group, "n", F.expr("my + a - b * mx / scale + c * mx * mx / (scale * scale)").alias("intercept"),
        F.expr("b / scale - 2 * c * mx / (scale * scale)").alias("linear"), F.expr("c / (scale * scale)").alias("quadratic"),
        F.sqrt("error").alias("rmse"), F.expr("CASE WHEN varies THEN 1 - try_divide(error, v2) END").alias("r2"))
