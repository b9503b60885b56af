"""Jobs over the telemetry topic: validation, readings and record-level views.

Each job is a function ``(spark, tables_dir)`` returning a DataFrame; the
``tables_dir`` folder holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hortiflux import METRICS
from hortiflux.functions.event_time import format_chart_time, utc_day
from hortiflux.functions.payload import BAD_TIMESTAMP, MALFORMED, OK, encode_document
from hortiflux.functions.row_keys import build_row_key as row_key_expr
from hortiflux.operators import records
from hortiflux.operators.sequence import dense_sequence
from hortiflux.session import new_run_dir
from hortiflux.sources.tables import read_table, stored
from hortiflux.sources.topic import publish, read_published


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_messages")


def decoded(spark: SparkSession, tables_dir: str, keep_payload: str = "none",
            keep_raw_timestamp: bool = True) -> DataFrame:
    """Every distinct record, validated and decoded."""
    return records.decode_records(messages(spark, tables_dir), keep_payload=keep_payload,
                                  keep_raw_timestamp=keep_raw_timestamp)


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of all valid records."""
    return records.readings(decoded(spark, tables_dir, keep_raw_timestamp=False))


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every distinct record: ok, malformed or bad_timestamp."""
    return decoded(spark, tables_dir, keep_raw_timestamp=False).select(
        *records.RECORD_KEY, "site", "status")


def extract_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings: site, UTC event time and the three metrics by sensor position."""
    return readings(spark, tables_dir).select(
        *records.RECORD_KEY, "broker_ts", "site", "ts", *METRICS)


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamp text and parsed instant of every well-formed record."""
    return records.timestamps(decoded(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be scored, with reason and raw payload, from the
    quarantine table (partitioned by reason) that this job writes."""
    rejected = records.rejects(decoded(spark, tables_dir, keep_payload="rejected", keep_raw_timestamp=False))
    return stored(rejected, "quarantine", "reason")


def message_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC day of arrival: deliveries, distinct records, records by
    status, and ok records missing each metric."""
    dec = records.decode_records(messages(spark, tables_dir), keep_payload="none", copies=True,
                                 keep_raw_timestamp=False)
    dec = dec.withColumn("day", utc_day(F.col("broker_ts")))
    is_ok = F.col("status") == OK

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return dec.groupBy("site", "day").agg(
        F.sum("copies").alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        count_if(is_ok).alias("ok"),
        count_if(F.col("status") == MALFORMED).alias("malformed"),
        count_if(F.col("status") == BAD_TIMESTAMP).alias("bad_timestamp"),
        *[count_if(is_ok & F.col(m).isNull()).alias(f"null_{m}") for m in METRICS])


def assign_sequence(spark: SparkSession, tables_dir: str, start: int = 0) -> DataFrame:
    """Dense numbers 0, 1, 2, ... for all distinct records in arrival order."""
    keys = records.distinct_records(
        messages(spark, tables_dir).select(*records.ARRIVAL_ORDER))
    numbered = dense_sequence(keys, records.ARRIVAL_ORDER, name="seq", start=start)
    return numbered.select("seq", *records.RECORD_KEY)


def format_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading times rendered ``dd-MM-yyyy HH:mm:ss`` in UTC."""
    return readings(spark, tables_dir).select(
        *records.RECORD_KEY, format_chart_time(F.col("ts")).alias("ts_text"))


def build_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store row key of each reading: site, underscore, epoch milliseconds."""
    return readings(spark, tables_dir).select(
        *records.RECORD_KEY, row_key_expr(F.col("site"), F.col("ts")).alias("row_key"))


def assemble_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three metrics of each reading as one array, in fixed order."""
    return readings(spark, tables_dir).select(
        *records.RECORD_KEY, F.array(*[F.col(m) for m in METRICS]).alias("metrics"))


def encode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid reading serialised back into a canonical document."""
    r = readings(spark, tables_dir)
    return r.select(*records.RECORD_KEY, "site",
                    encode_document(F.col("ts"), {m: F.col(m) for m in METRICS}).alias("payload"))


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings as canonical documents keyed by site, numbered per key in
    event-time order (ties by arrival)."""
    r = readings(spark, tables_dir).select(
        F.col("site").alias("msg_key"), "ts", *records.ARRIVAL_ORDER,
        encode_document(F.col("ts"), {m: F.col(m) for m in METRICS}).alias("payload"))
    numbered = dense_sequence(r, ("ts", *records.ARRIVAL_ORDER), name="seq",
                              partition_by=("msg_key",))
    return numbered.select("msg_key", "seq", *records.RECORD_KEY, "payload")


def publish_clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean records, keyed by site and in order, and read them back."""
    path = new_run_dir(spark, "clean-topic")
    publish(clean_records(spark, tables_dir), path)
    return read_published(spark, path, "kafka_partition int, kafka_offset bigint").select(
        "msg_key", "seq", *records.RECORD_KEY, "payload")


def read_local_times(spark: SparkSession, tables_dir: str, zone: str = "Europe/Paris") -> DataFrame:
    """Readings of sensors whose clocks show local time: instant, row key and chart time.

    A time that occurs twice, when clocks go back, is the earlier instant; one
    that clocks skip has none.
    """
    shown = F.col("ts")
    instant = F.to_utc_timestamp(shown, zone)
    r = readings(spark, tables_dir).select(*records.RECORD_KEY, "site", F.when(F.from_utc_timestamp(instant, zone) == shown, instant).alias("ts"))
    return r.select("*", row_key_expr(F.col("site"), F.col("ts")).alias("row_key"),
                    format_chart_time(F.from_utc_timestamp("ts", zone)).alias("chart_time"))


def orphan_site_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites that send but are not listed, and listed sites that never send."""
    keys = records.distinct_records(messages(spark, tables_dir).select(
        *records.RECORD_KEY, "msg_key"))
    senders = keys.groupBy(F.col("msg_key").alias("site")).agg(F.count(F.lit(1)).alias("records"))
    listed = read_table(spark, tables_dir, "greenhouses").select("site")
    unlisted = senders.join(listed, on="site", how="left_anti").select(
        "site", F.lit("unlisted").alias("kind"), "records")
    silent = listed.join(senders.select("site"), on="site", how="left_anti").select(
        "site", F.lit("silent").alias("kind"), F.lit(0).cast("bigint").alias("records"))
    return unlisted.unionByName(silent)
