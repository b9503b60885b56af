"""Decoding of sensor documents, including malformed input (made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from hortiflux.functions.payload import decode, encode_document

GOOD = ('{"record":{"device":"n1","sdata":[{"timestamp":"2015-09-04 12:23:48","sensors":'
        '[{"id":0,"value":18.5},{"value":1},{"value":2},{"value":24.0},{"value":61}]},'
        '{"timestamp":"2015-09-04 12:00:00","sensors":[]}]}}')


def doc(ts='"2015-09-04 12:23:48"', sensors='[{"value":1.5},{"value":1},{"value":2},{"value":2.5},{"value":3}]'):
    return '{"record":{"sdata":[{"timestamp":%s,"sensors":%s}]}}' % (ts, sensors)


CASES = [
    ("good", GOOD, "ok", (18.5, 24.0, 61.0)),
    ("pretty", "\n  {\n \"record\" : {\"sdata\" : [ {\"timestamp\":\"2015-09-04 12:23:48\",\n"
               " \"sensors\":[{\"value\":1}]} ] } }\n", "ok", (1.0, None, None)),
    ("four sensors", doc(sensors='[{"value":1},{"value":2},{"value":3},{"value":4}]'), "ok", (1.0, 4.0, None)),
    ("odd values", doc(sensors='[{"value":"21.5"},{"value":1},{"value":2},{"value":"NaN"},{"value":true}]'),
     "ok", (None, None, None)),
    ("null value", doc(sensors='[{"value":null},{"value":1},{"value":2},{"value":1e400},{"value":-0.0}]'),
     "ok", (None, None, -0.0)),
    ("unpadded", doc(ts='"2015-9-4 1:2:3"'), "ok", (1.5, 2.5, 3.0)),
    ("underscore", doc(ts='"2015-09-04_12:23:48"'), "ok", (1.5, 2.5, 3.0)),
    ("iso", doc(ts='"2015-09-04T12:23:48Z"'), "bad_timestamp", None),
    ("impossible", doc(ts='"2015-02-30 00:00:00"'), "bad_timestamp", None),
    ("second 60", doc(ts='"2015-02-03 00:00:60"'), "bad_timestamp", None),
    ("number time", doc(ts="20150904"), "bad_timestamp", None),
    ("no time", '{"record":{"sdata":[{"sensors":[]}]}}', "bad_timestamp", None),
    ("empty time", doc(ts='""'), "bad_timestamp", None),
    ("truncated", '{"record":{"sdata":[{"timestamp":"2015-09-04 12:23:48","sens', "malformed", None),
    ("empty object", "{}", "malformed", None),
    ("empty", "", "malformed", None),
    ("null", None, "malformed", None),
    ("trailing text", GOOD + " x", "malformed", None),
    ("second object", GOOD + ' {"a":1}', "malformed", None),
    ("second object after a comma", GOOD + ', {"a":1}', "malformed", None),
    ("brackets that close early", GOOD + '], [{"a":1}', "malformed", None),
    ("later entry not an object", GOOD.replace('"sensors":[]}]', '"sensors":[]}, 7]'), "ok", (18.5, 24.0, 61.0)),
    ("one sensor not an object", doc(sensors='[{"value":1.5},7,null,{"value":2.5},{"value":3}]'), "ok", (1.5, 2.5, 3.0)),
    ("texts beside a bad sensor", doc(sensors='[{"value":"1.5"},7,{"value":2},{"value":true},{"value":1e400}]'), "ok", (None, None, None)),
    ("sensors not an array", doc(sensors='{"value":1}'), "ok", (None, None, None)),
    ("entry is text", '{"record":{"sdata":["{}"]}}', "malformed", None),
    ("repeated field", doc().replace('{"record"', '{"a":1,"a":2,"record"'), "ok", (1.5, 2.5, 3.0)),
    ("time ends in a line break", doc(ts='"2015-09-04 12:23:48\\n"'), "bad_timestamp", None),
    ("array", "[1, 2]", "malformed", None),
    ("entry not object", '{"record":{"sdata":[5]}}', "malformed", None),
    ("no entries", '{"record":{"sdata":[]}}', "malformed", None),
]


def test_decode_cases(spark):
    df = spark.createDataFrame([(c[0], c[1]) for c in CASES], "name string, payload string")
    out = {r["name"]: r for r in decode(df).collect()}
    for name, _, status, metrics in CASES:
        row = out[name]
        assert row["status"] == status, name
        if metrics is not None:
            got = (row["ext_temp"], row["int_temp"], row["int_hum"])
            assert got == metrics, name
    assert out["good"]["ts"] == dt.datetime(2015, 9, 4, 12, 23, 48)
    assert out["unpadded"]["ts"] == dt.datetime(2015, 9, 4, 1, 2, 3)
    assert out["number time"]["raw_timestamp"] is None
    assert out["iso"]["raw_timestamp"] == "2015-09-04T12:23:48Z" and out["iso"]["ts"] is None


def test_encode_round_trip(spark):
    rows = [(dt.datetime(2025, 4, 7, 9, 5, 3), 8.5, None, -0.5), (dt.datetime(1970, 1, 1, 0, 0, 5), 0.0, 21.25, 61.0)]
    df = spark.createDataFrame(rows, "ts timestamp, ext_temp double, int_temp double, int_hum double")
    enc = df.select("*", encode_document(F.col("ts"), {m: F.col(m) for m in ("ext_temp", "int_temp", "int_hum")})
                    .alias("payload"))
    back = decode(enc.select(F.col("ts").alias("ts0"), F.col("ext_temp").alias("e0"),
                             F.col("int_temp").alias("i0"), F.col("int_hum").alias("h0"), "payload"))
    for r in back.collect():
        assert r["status"] == "ok"
        assert (r["ts"], r["ext_temp"], r["int_temp"], r["int_hum"]) == (r["ts0"], r["e0"], r["i0"], r["h0"])
