"""Which offsets of a topic have been read: unbroken intervals per topic partition.

Offsets arrive in any order and more than once.  The ledger keeps them as
disjoint intervals, so its size follows the gaps between them and not the
number of records.  Columns: kafka_partition, first, last (both included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hortiflux.operators.spans import merge_spans

SCHEMA = "kafka_partition int, first bigint, last bigint"
SPAN_BITS = 10
SPAN = 1 << SPAN_BITS
"""Offsets that are compared with the ledger together."""


def _span(offset: str) -> F.Column:
    return F.shiftright(offset, SPAN_BITS)


def merge(intervals: DataFrame) -> DataFrame:
    """The same offsets in as few intervals as possible; intervals may touch or overlap."""
    return merge_spans(intervals, "kafka_partition", 1)


def intervals_of(records: DataFrame) -> DataFrame:
    """The offsets of distinct records as intervals that end at multiples of ``SPAN``."""
    in_span = Window.partitionBy("kafka_partition", "span").orderBy("kafka_offset")
    return (records.select("kafka_partition", "kafka_offset", _span("kafka_offset").alias("span"))
            .withColumn("island", F.col("kafka_offset") - F.row_number().over(in_span))
            .groupBy("kafka_partition", "span", "island").agg(F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"))
            .select("kafka_partition", "first", "last"))


def unseen(records: DataFrame, seen: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """The records whose offsets lie in no interval of ``seen``.  ``offsets`` has the
    offsets of these records, where they are cheaper to read than from the records.

    Only the intervals near the records' own offsets meet them, a few for each
    ``SPAN`` offsets, however long the intervals are.
    """
    spans = (records if offsets is None else offsets).select("kafka_partition", _span("kafka_offset").alias("span")).distinct()
    near = (spans.join(seen, "kafka_partition").where((F.col("first") < (F.col("span") + 1) * SPAN) & (F.col("last") >= F.col("span") * SPAN))
            .select(F.col("kafka_partition").alias("seen_partition"), F.col("span").alias("seen_span"), "first", "last"))
    known = ((F.col("kafka_partition") == F.col("seen_partition")) & (_span("kafka_offset") == F.col("seen_span"))
             & F.col("kafka_offset").between(F.col("first"), F.col("last")))
    return records.join(near, known, "left_anti")
