"""Disjoint spans per key: intervals of numbers that are merged where they lie close together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, key: str, gap: int) -> DataFrame:
    """``key``, first and last of as few spans as possible; spans at most ``gap`` apart become one.

    Merging is the same in whatever order and how often spans are added.
    """
    before = Window.partitionBy(key).orderBy("first", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = (reached.isNull() | (F.col("first") > reached + gap)).cast("int")
    return (spans.withColumn("begins", begins).withColumn("island", F.sum("begins").over(before))
            .groupBy(key, "island").agg(F.min("first").alias("first"), F.max("last").alias("last")).select(key, "first", "last"))
