"""Dense running numbers over a total order, computed in parallel.

A global ``row_number()`` without a partition runs in a single task, and one
partitioned by a hot key runs a third of the data in one task.  Instead the
rows are range-partitioned on (key, order), so each partition holds one
contiguous slice of the order; each partition numbers its own rows, and a
running total of the slice sizes per key gives each slice its first number.
The slice table holds one row per partition and key it touches, so it is
bounded by the partition count plus the number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hortiflux.sources.tables import stored

_LOCAL_BITS = 33
"""``monotonically_increasing_id`` puts the partition index above bit 33 and the
row's position within its partition below."""


def dense_sequence(df: DataFrame, order: Sequence[str], name: str = "seq", start: int = 0,
                   partition_by: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in ascending ``order``,
    restarting for each value of ``partition_by`` when given.

    ``order`` must identify rows within a key (no ties), which makes the
    numbering deterministic, so a recomputed task or a retried batch gets the
    same numbers.  The range-partitioned rows are written to the shared
    storage, so that the slice sizes and the numbered rows come from one
    partitioning (range bounds are sampled once).
    """
    keys = list(partition_by)
    full_order = [*keys, *order]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *full_order).sortWithinPartitions(*full_order)
    local = ranged.select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"))
    local = stored(local.withColumn(
        "_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _LOCAL_BITS)), "ordered")
    slices = local.groupBy("_part", *keys).agg(
        F.count(F.lit(1)).alias("_size"), F.min("_local").alias("_from"))
    earlier = (Window.partitionBy(*keys) if keys else Window).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slices.select(
        "_part", *keys, "_from",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_first"))
    if not keys:
        offsets = F.broadcast(offsets)
    numbered = local.join(offsets, on=["_part", *keys], how="inner")
    return numbered.withColumn(
        name, F.lit(start).cast("bigint") + F.col("_first") + F.col("_local") - F.col("_from")
    ).drop("_part", "_mono", "_local", "_first", "_from")
