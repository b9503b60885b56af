"""Decoding and encoding of sensor documents.

A document looks like
``{"record":{"sdata":[{"timestamp":"2025-04-07 12:00:01","sensors":[{"id":0,"value":8.5},...]}]}}``.
Only ``sdata[0]`` is current; a metric is identified by its position in
``sensors``.  Decoding declares just the fields it reads, so the JSON parser
skips everything else (notes, stale entries, device info).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hortiflux import SENSOR_POSITIONS
from hortiflux.functions.event_time import format_document_time, parse_event_time

ENTRY = "struct<timestamp: variant, sensors: array<struct<value: double>>>"
"""The fields read from an entry.  ``timestamp`` stays a variant so that its
JSON type can be checked."""

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                "maxStringLen": "2147483647", "maxNumLen": "2147483647"}
"""Strict JSON (no single quotes, no bare NaN or Infinity) of any length."""

OK, MALFORMED, BAD_TIMESTAMP = "ok", "malformed", "bad_timestamp"


def single_object(text: Column, schema: str) -> Column:
    """The fields of ``schema`` from a text that is exactly one JSON object, else NULL.

    The parser stops after the first complete value.  So the text is read as
    the only element of an array that more JSON follows: anything after the
    object is then a second element or an error.  A text that closes that array
    itself, and goes on with a member of its own, must also parse as a member's
    value, which no such text does.
    """
    whole = F.concat(F.lit('{"text":['), text, F.lit('],"read":true}'))
    parsed = F.from_json(whole, f"struct<text: array<{schema}>, read: boolean>", JSON_OPTIONS)
    member = F.from_json(F.concat(F.lit('{"text":'), text, F.lit(',"read":true}')), "struct<read: boolean>", JSON_OPTIONS)
    alone = F.when(text.rlike(r'\]\s*,\s*"'), member["read"]).otherwise(True)
    return F.when(parsed["read"] & (F.size(parsed["text"]) == 1) & alone, F.get(parsed["text"], 0))


def parse_document(payload: Column) -> Column:
    """The current entry ``record.sdata[0]`` of a payload, or NULL when the
    payload is null, not one JSON object, or has no object there.

    One value of an unexpected type makes the parser give up its whole array;
    see ``parse_tolerantly`` for those documents.
    """
    return F.get(single_object(payload, f"struct<record: struct<sdata: array<{ENTRY}>>>")["record"]["sdata"], 0)


def parse_tolerantly(payload: Column) -> Column:
    """Like ``parse_document``, but slower and judging every value alone: a later
    entry or another sensor of an unexpected type changes nothing."""
    first = F.get(single_object(payload, "struct<record: struct<sdata: array<variant>>>")["record"]["sdata"], 0)
    entry = F.try_variant_get(first, "$", "struct<timestamp: variant, sensors: variant>")
    sensors = F.try_variant_get(entry["sensors"], "$", "array<variant>")

    def number(sensor: Column) -> Column:
        value = F.try_variant_get(sensor, "$.value", "variant")
        is_number = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)")
        return F.struct(F.when(is_number, F.try_variant_get(value, "$", "double")).alias("value"))

    return F.when(entry.isNotNull(), F.struct(entry["timestamp"].alias("timestamp"), F.transform(sensors, number).alias("sensors")))


def raw_timestamp(current: Column) -> Column:
    """The timestamp of the current entry as text; NULL when absent or not a JSON string."""
    ts = current["timestamp"]
    return F.when(
        F.schema_of_variant(ts) == F.lit("STRING"),
        F.variant_get(ts, "$", "string"),
    )


def finite(value: Column) -> Column:
    """The value, or NULL when it is NaN or infinite."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def sensor_value(current: Column, position: int) -> Column:
    """Finite numeric value at ``position`` of the current entry's sensors, else NULL."""
    return finite(F.get(current["sensors"], position)["value"])


def decode(df: DataFrame, payload: str = "payload", positions: dict[str, int] | None = None,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``status, raw_timestamp, ts`` and one column per metric to ``df``.

    The document is parsed once per row: each step reads the previous step's
    columns, and the optimizer keeps the JSON parse in its own projection
    rather than repeating it for every field it feeds.
    """
    positions = positions or SENSOR_POSITIONS
    base = [c for c in df.columns if c != payload or payload in keep]
    step = df.select(*base, F.col(payload).alias("_text"), parse_document(F.col(payload)).alias("_doc"))
    incomplete = F.col("_text").isNotNull() & F.col("_doc")["sensors"].isNull()
    step = step.select(*base, F.when(incomplete, parse_tolerantly(F.col("_text"))).otherwise(F.col("_doc")).alias("_doc"))
    step = step.select(
        *base, (F.col("_doc").isNull()).alias("_malformed"),
        raw_timestamp(F.col("_doc")).alias("raw_timestamp"),
        *[sensor_value(F.col("_doc"), pos).alias(name) for name, pos in positions.items()])
    step = step.withColumn("ts", parse_event_time(F.col("raw_timestamp")))
    st = (F.when(F.col("_malformed"), F.lit(MALFORMED))
          .when(F.col("ts").isNull(), F.lit(BAD_TIMESTAMP)).otherwise(F.lit(OK)))
    return step.select(*base, st.alias("status"), "raw_timestamp", "ts", *positions)


def encode_document(ts: Column, metrics: dict[str, Column], width: int = 5) -> Column:
    """A canonical document holding one reading.

    Sensors sit at their positions (``SENSOR_POSITIONS``); other positions hold
    ``null``.  Null values are written, not left out, so the positions survive.
    """
    by_position = {SENSOR_POSITIONS[name]: col for name, col in metrics.items()}
    sensors = F.array(*[
        F.struct(by_position.get(i, F.lit(None).cast("double")).alias("value"))
        for i in range(width)
    ])
    doc = F.struct(
        F.struct(F.array(F.struct(
            format_document_time(ts).alias("timestamp"),
            sensors.alias("sensors"),
        )).alias("sdata")).alias("record")
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})
