"""Jobs over the legacy wide-column store export: version resolution, row-key
parsing, decoding, range scans, migration and the chart query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hortiflux import METRICS
from hortiflux.functions.row_keys import ROW_KEY_PATTERN, row_key_millis
from hortiflux.operators import series, store
from hortiflux.session import new_run_dir
from hortiflux.sources.tables import read_table
from hortiflux.sources.versions import read_parts, replace_parts

DEFAULT_SITE = "f1g1"
DEFAULT_START_MS = 1_744_070_400_000
"""2025-04-08 00:00:00 UTC."""
DEFAULT_STOP_MS = 1_744_675_200_000
"""2025-04-15 00:00:00 UTC."""

DECODED_COLUMNS = ("row_key", "site", "ts", "d_it", "d_et", "d_um", "o_it", "o_et", "o_um")


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_cells")


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of every cell, with its number of versions."""
    return store.latest_cells(cells(spark, tables_dir))


def split_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct row key with its site and time (NULL when malformed)."""
    return store.split_keys(cells(spark, tables_dir))


def decode_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per well-formed key, newest cells pivoted into columns."""
    return store.decode_cells(cells(spark, tables_dir)).select(*DECODED_COLUMNS)


def _site_range(spark: SparkSession, tables_dir: str, site: str, start_ms: int,
                stop_ms: int | None) -> DataFrame:
    """Cells of one site's well-formed keys in ``[start_ms, stop_ms)``.

    The site and time bounds are applied to the raw cells, before the
    shuffle; ``row_key >= site + '_'`` reaches the Parquet scan as a pushed
    filter so row groups of other sites are skipped.
    """
    c = cells(spark, tables_dir).where(F.col("row_key").startswith(f"{site}_"))
    ms = row_key_millis(F.col("row_key"))
    key_site = F.regexp_extract(F.col("row_key"), ROW_KEY_PATTERN, 1)
    cond = (key_site == F.lit(site)) & (ms >= F.lit(start_ms))
    if stop_ms is not None:
        cond = cond & (ms < F.lit(stop_ms))
    return c.where(cond)


def scan_from_key(spark: SparkSession, tables_dir: str, site: str = DEFAULT_SITE,
                  start_ms: int = DEFAULT_START_MS) -> DataFrame:
    """One site's decoded rows from an inclusive start time on, in time order."""
    d = store.decode_cells(_site_range(spark, tables_dir, site, start_ms, None))
    return d.select(*DECODED_COLUMNS).orderBy("ts")


def scan_key_range(spark: SparkSession, tables_dir: str, site: str = DEFAULT_SITE,
                   start_ms: int = DEFAULT_START_MS, stop_ms: int = DEFAULT_STOP_MS) -> DataFrame:
    """One site's decoded rows in ``[start, stop)``, in time order."""
    d = store.decode_cells(_site_range(spark, tables_dir, site, start_ms, stop_ms))
    return d.select(*DECODED_COLUMNS).orderBy("ts")


def import_store_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy rows migrated to the typed scored layout, from the table that this job writes."""
    run = new_run_dir(spark, "imported")
    write_imported(spark, tables_dir, f"{run}/scored").write.parquet(f"{run}/skipped_keys")
    return read_parts(spark, f"{run}/scored", "day").drop("day")


def write_imported(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write imported rows to a scored table, replacing the UTC days they touch, and return
    the malformed keys that were skipped."""
    imported = store.import_cells(decode_cells(spark, tables_dir)).withColumn("day", F.to_date("ts"))
    replace_parts(imported, path, "day")
    keys = store.split_keys(cells(spark, tables_dir))
    return keys.where(F.col("ts").isNull()).select("row_key")


def chart_site_series(spark: SparkSession, tables_dir: str, site: str = DEFAULT_SITE,
                      start_ms: int = DEFAULT_START_MS, qualifier: str = "it") -> DataFrame:
    """Chart series of one site from the store: newest d values from a start
    time on, and the points whose o value is a non-zero number."""
    d = store.decode_cells(_site_range(spark, tables_dir, site, start_ms, None))
    value = F.col(f"d_{qualifier}")
    out = F.col(f"o_{qualifier}")
    points = d.where(value.isNotNull()).select(
        "site", "ts", value.alias("v"), out.alias("o"),
        F.when(out.isNotNull() & (out != 0.0), 1).otherwise(0).alias("v_flag"))
    payload = series.chart_payload(series.collect_series(points, "v", outlier_value=F.col("o")))
    sites = spark.createDataFrame([(site,)], "site string")
    empty = F.lit("[]")
    return sites.join(payload, on="site", how="left").select(
        "site", *[F.coalesce(F.col(c), empty).alias(c) for c in
                  ("timestamps", "vals", "timestamps_outliers", "vals_out")])


def scored_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imported legacy rows in the scored-table column order (for charts)."""
    i = store.import_cells(decode_cells(spark, tables_dir))
    return i.select("site", "ts", "row_key", *METRICS,
                    *[f"{m}_flag" for m in METRICS], *[f"{m}_masked" for m in METRICS])

