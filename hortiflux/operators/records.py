"""Topic records: validation, deduplication and typed readings.

A record is identified by ``(kafka_partition, kafka_offset)``; a consumer
replay delivers identical copies of it.  Payloads are decoded *before* copies
are removed, so the deduplicating shuffle moves narrow typed rows instead of
raw JSON.  Only rejected records keep their raw payload, for quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflux import METRICS, SENSOR_POSITIONS
from hortiflux.functions.payload import BAD_TIMESTAMP, MALFORMED, OK, decode
from hortiflux.session import dealt_out

RECORD_KEY = ("kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("broker_ts", "kafka_partition", "kafka_offset")
"""Arrival order of records: broker time, then partition and offset."""


def distinct_records(messages: DataFrame, copies: bool = False) -> DataFrame:
    """One row per record; repeated deliveries are identical and kept once.

    Copies of a record agree in every column, so whole rows are deduplicated:
    a hash aggregation with all columns as keys, partial on the map side,
    and one that the optimizer cannot narrow differently in different
    branches of a plan, so a plan reading the records twice shares its
    shuffle.  With ``copies``, a ``copies`` column counts the deliveries.
    """
    if not copies:
        return messages.distinct()
    return messages.groupBy(*messages.columns).agg(F.count(F.lit(1)).alias("copies"))


def decode_records(messages: DataFrame, keep_payload: str = "rejected",
                   positions: dict[str, int] | None = None, copies: bool = False,
                   keep_raw_timestamp: bool = True) -> DataFrame:
    """Validate and decode every distinct record.

    Columns: kafka_partition, kafka_offset, broker_ts, site (the message key),
    status, raw_timestamp, ts and one column per metric, plus ``payload``
    when ``keep_payload`` is ``"rejected"`` (NULL for ok records) or ``"all"``.
    A bad payload never fails the job; it is marked ``malformed`` or
    ``bad_timestamp``.  With ``copies``, a ``copies`` column counts deliveries.

    Records are dealt out by their key first, so that no task holds a large
    share of them, and then sorted by it, so that copies lie side by side.  A
    sort holds each row of a task once; hashing would hold it twice, before and
    after merging.  Spark sorts because the status is text, which it cannot
    update in place.  Filters on the status stay above the aggregation instead
    of being pushed down into a second JSON parse, and plans that read the
    records twice compute the same shuffle.
    """
    positions = positions or SENSOR_POSITIONS
    renamed = messages.select("kafka_partition", "kafka_offset", "broker_ts",
                              F.col("msg_key").alias("site"), "payload")
    decoded = decode(renamed, "payload", positions, keep=("payload",))
    keys = [*RECORD_KEY, "site"]
    if keep_raw_timestamp:
        keys.append("raw_timestamp")
    if keep_payload == "rejected":
        decoded = decoded.withColumn("payload", F.when(F.col("status") != F.lit(OK), F.col("payload")))
    if keep_payload in ("rejected", "all"):
        keys.append("payload")
    values = ["broker_ts", "status", "ts", *positions]
    aggs = [F.any_value(v).alias(v) for v in values]
    if copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = dealt_out(decoded.select(*keys, *values), *RECORD_KEY).groupBy(*keys).agg(*aggs)
    cols = [*RECORD_KEY, "broker_ts", "site", "status",
            F.col("raw_timestamp") if keep_raw_timestamp else F.lit(None).cast("string").alias("raw_timestamp"),
            "ts", *positions]
    if keep_payload in ("rejected", "all"):
        cols.append("payload")
    if copies:
        cols.append("copies")
    return out.select(*cols)


def readings(decoded: DataFrame) -> DataFrame:
    """Typed readings of the valid records: site, event time and metrics."""
    return decoded.where(F.col("status") == F.lit(OK)).select(
        *RECORD_KEY, "broker_ts", "site", "ts", *METRICS)


def readings_once(decoded: DataFrame) -> DataFrame:
    """``readings`` of records that come straight from the parser.

    Other records drop out as empty arrays: the optimizer would move a filter, and
    those that follow it, below the parser and so parse each payload several times.
    """
    row = F.struct(*RECORD_KEY, "broker_ts", "site", "ts", *METRICS)
    return decoded.select(F.explode(F.when(F.col("status") == F.lit(OK), F.array(row))).alias("r")).select("r.*")


def rejects(decoded: DataFrame) -> DataFrame:
    """Records that cannot be scored, with the reason and the raw payload."""
    return decoded.where(F.col("status").isin(MALFORMED, BAD_TIMESTAMP)).select(
        *RECORD_KEY, "broker_ts", F.col("site").alias("msg_key"),
        F.col("status").alias("reason"), "payload")


def timestamps(decoded: DataFrame) -> DataFrame:
    """Raw and parsed timestamp of every record whose payload is well formed."""
    return decoded.where(F.col("status") != F.lit(MALFORMED)).select(
        *RECORD_KEY, "raw_timestamp", "ts")
