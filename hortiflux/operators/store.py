"""The scored table and its legacy wide-column layout.

The legacy store keeps, per row key, cells addressed by family and qualifier:
family ``d`` holds a metric's value and family ``o`` its masked value (the
value when it was an outlier, else zero).  Its layout maps qualifier ``it`` to
outside temperature, ``et`` to inside temperature and ``um`` to inside
humidity.  A key can carry several versions of a cell; the newest wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflux import METRICS
from hortiflux.functions.row_keys import (
    build_row_key, number_text, parse_number, row_key_site, row_key_time,
)
from hortiflux.operators.outliers import masked

LEGACY_QUALIFIERS = {"it": "ext_temp", "et": "int_temp", "um": "int_hum"}
"""Legacy qualifier of each metric: it = outside temperature, et = inside
temperature, um = inside humidity."""

VALUE_FAMILY, MASK_FAMILY = "d", "o"
CELL_KEY = ("row_key", "family", "qualifier")


def latest(df: DataFrame, key: Sequence[str], order: Sequence[str],
           columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order`` tuple.

    An aggregation with ``max_by``, so rows are reduced on the map side and a
    key with many versions never gathers them in one place.
    """
    columns = [c for c in (columns or df.columns) if c not in key]
    picked = F.max_by(F.struct(*columns), F.struct(*order)).alias("_latest")
    return df.groupBy(*key).agg(picked).select(*key, "_latest.*")


def latest_cells(cells: DataFrame) -> DataFrame:
    """Newest version of every (row_key, family, qualifier), with the number
    of distinct versions.  Values stay text."""
    return cells.groupBy(*CELL_KEY).agg(
        F.max("cell_ts").alias("cell_ts"),
        F.max_by("value", "cell_ts").alias("value"),
        F.count_distinct("cell_ts").alias("versions"),
    )


def split_keys(cells: DataFrame) -> DataFrame:
    """Every distinct row key with its site and time; NULL for malformed keys."""
    keys = cells.select("row_key").distinct()
    return keys.select("row_key", row_key_site(F.col("row_key")).alias("site"),
                       row_key_time(F.col("row_key")).alias("ts"))


def decode_cells(cells: DataFrame) -> DataFrame:
    """One typed row per well-formed key: ``d_it .. o_um`` as doubles.

    Newest versions are picked and pivoted in one aggregation by row key, so
    only rows of families d and o and qualifiers it, et, um are shuffled.
    """
    wanted = cells.where(
        F.col("family").isin(VALUE_FAMILY, MASK_FAMILY)
        & F.col("qualifier").isin(*LEGACY_QUALIFIERS)
        & row_key_time(F.col("row_key")).isNotNull())
    aggs = []
    for family in (VALUE_FAMILY, MASK_FAMILY):
        for qualifier in LEGACY_QUALIFIERS:
            hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
            aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("cell_ts")))
                        .alias(f"{family}_{qualifier}"))
    pivoted = wanted.groupBy("row_key").agg(*aggs)
    names = [f"{f}_{q}" for f in (VALUE_FAMILY, MASK_FAMILY) for q in LEGACY_QUALIFIERS]
    return pivoted.select(
        "row_key", row_key_site(F.col("row_key")).alias("site"),
        row_key_time(F.col("row_key")).alias("ts"),
        *[parse_number(F.col(n)).alias(n) for n in names])


def import_cells(decoded: DataFrame) -> DataFrame:
    """Legacy rows to the scored layout: values from family d, flags from
    family o (not null and not zero), masked values from the flags."""
    cols = [F.col("row_key"), F.col("site"), F.col("ts")]
    for q, m in LEGACY_QUALIFIERS.items():
        cols.append(F.col(f"{VALUE_FAMILY}_{q}").alias(m))
    for q, m in LEGACY_QUALIFIERS.items():
        o = F.col(f"{MASK_FAMILY}_{q}")
        cols.append(F.when(o.isNotNull() & (o != 0.0), 1).otherwise(0).alias(f"{m}_flag"))
    for q, m in LEGACY_QUALIFIERS.items():
        o = F.col(f"{MASK_FAMILY}_{q}")
        flag = F.when(o.isNotNull() & (o != 0.0), 1).otherwise(0)
        cols.append(masked(o, flag).alias(f"{m}_masked"))
    return decoded.select(*cols)


def encode_cells(scored: DataFrame) -> DataFrame:
    """Six text cells per row key: family d holds values, family o masked
    values; a null metric gives no cell for its qualifier."""
    cells = F.array(*[
        F.struct(F.lit(family).alias("family"), F.lit(q).alias("qualifier"),
                 F.col(m if family == VALUE_FAMILY else f"{m}_masked").alias("number"),
                 F.col(m).isNotNull().alias("present"))
        for family in (VALUE_FAMILY, MASK_FAMILY) for q, m in LEGACY_QUALIFIERS.items()
    ])
    exploded = scored.select("row_key", F.explode(cells).alias("c"))
    return exploded.where("c.present").select(
        "row_key", "c.family", "c.qualifier", number_text(F.col("c.number")).alias("value"))


def with_row_key(readings: DataFrame) -> DataFrame:
    return readings.withColumn("row_key", build_row_key(F.col("site"), F.col("ts")))


SCORED_COLUMNS = (
    "site", "ts", "row_key", "kafka_partition", "kafka_offset", *METRICS,
    *[f"{m}_flag" for m in METRICS], *[f"{m}_masked" for m in METRICS],
)
"""Columns of the scored table (the resolved view adds nothing)."""
