"""Row keys, cell versions and the legacy layout (keys and cells made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from hortiflux.functions.event_time import parse_event_time
from hortiflux.functions.row_keys import build_row_key, parse_number, row_key_site, row_key_time
from hortiflux.operators import store

SAMPLE_TIMES = {
    "2015-09-04_12:23:48": "f1g1_1441369428000",
    "2015-09-06_17:44:53": "f1g1_1441561493000",
    "2015-09-08_20:44:57": "f1g1_1441745097000",
    "2015-10-07_16:30:00": "f1g1_1444235400000",
}


def test_row_keys_round_trip(spark):
    df = spark.createDataFrame([(t,) for t in SAMPLE_TIMES], "text string")
    keyed = df.select("text", build_row_key(F.lit("f1g1"), parse_event_time(F.col("text"))).alias("k"))
    assert {r["text"]: r["k"] for r in keyed.collect()} == SAMPLE_TIMES
    back = keyed.select("text", row_key_site(F.col("k")).alias("site"), row_key_time(F.col("k")).alias("ts"),
                        parse_event_time(F.col("text")).alias("ts0"))
    for r in back.collect():
        assert r["site"] == "f1g1" and r["ts"] == r["ts0"]


def test_malformed_and_odd_keys(spark):
    keys = ["f1g1-1441369428000", "f1g1_", "f1g1_x1441369428000", "_1441369428000",
            "f1g1_1441369428", "f1g1_-1000", "a_b_1000", "f1g1_99999999999999999999"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    out = {r["k"]: (r["site"], r["ts"]) for r in df.select(
        "k", row_key_site(F.col("k")).alias("site"), row_key_time(F.col("k")).alias("ts")).collect()}
    for bad in keys[:4] + keys[-1:]:
        assert out[bad] == (None, None), bad
    assert out["f1g1_1441369428"] == ("f1g1", dt.datetime(1970, 1, 17, 16, 22, 49, 428000))
    assert out["f1g1_-1000"] == ("f1g1", dt.datetime(1969, 12, 31, 23, 59, 59))
    assert out["a_b_1000"][0] == "a_b"


def test_number_text(spark):
    values = ["21.5", "0.0", "-0.0", "1.2E-4", "NaN", "null", "n/a", "", "1e400", "0x10", "7"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["x"] for r in df.select("v", parse_number(F.col("v")).alias("x")).collect()}
    assert got["21.5"] == 21.5 and got["1.2E-4"] == 1.2e-4 and got["7"] == 7.0
    assert str(got["-0.0"]) == "-0.0"
    for bad in ["NaN", "null", "n/a", "", "1e400", "0x10"]:
        assert got[bad] is None, bad


CELL_SCHEMA = "row_key string, family string, qualifier string, cell_ts timestamp, value string"


def test_latest_versions_and_decode(spark):
    t = dt.datetime(2025, 4, 8)
    rows = [
        ("f1g1_1744070400000", "d", "it", t, "1.0"),
        ("f1g1_1744070400000", "d", "it", t + dt.timedelta(seconds=5), "2.0"),
        ("f1g1_1744070400000", "d", "it", t + dt.timedelta(seconds=5), "2.0"),
        ("f1g1_1744070400000", "o", "it", t, "-0.0"),
        ("f1g1_1744070400000", "d", "et", t + dt.timedelta(seconds=9), "NaN"),
        ("f1g1_1744070400000", "d", "et", t, "20.0"),
        ("f1g1_1744070400000", "meta", "src", t, "node-1"),
        ("f1g1_", "d", "it", t, "3.0"),
    ]
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    latest = {(r["row_key"], r["family"], r["qualifier"]): r for r in store.latest_cells(cells).collect()}
    assert latest[("f1g1_1744070400000", "d", "it")]["value"] == "2.0"
    assert latest[("f1g1_1744070400000", "d", "it")]["versions"] == 2
    decoded = store.decode_cells(cells).collect()
    assert len(decoded) == 1
    d = decoded[0]
    assert d["d_it"] == 2.0 and d["d_et"] is None and d["o_it"] == 0.0 and d["d_um"] is None
    imported = store.import_cells(store.decode_cells(cells)).first()
    assert imported["ext_temp_flag"] == 0 and str(imported["ext_temp_masked"]) == "0.0"


def test_cells_round_trip(spark):
    scored = spark.createDataFrame(
        [("f1g1_1000", 1.5, None, -0.25, 1.5, 0.0, 0.0), ("f2g1_2000", 1.2e-4, 22.0, 60.0, 0.0, 22.0, 0.0)],
        "row_key string, ext_temp double, int_temp double, int_hum double, "
        "ext_temp_masked double, int_temp_masked double, int_hum_masked double")
    cells = store.encode_cells(scored).withColumn("cell_ts", F.current_timestamp())
    assert cells.where("row_key = 'f1g1_1000' AND qualifier = 'et'").count() == 0
    back = {r["row_key"]: r for r in store.decode_cells(cells).collect()}
    assert back["f1g1_1000"]["d_it"] == 1.5 and back["f1g1_1000"]["d_um"] == -0.25
    assert back["f2g1_2000"]["d_it"] == 1.2e-4 and back["f2g1_2000"]["o_et"] == 22.0


def test_scan_prunes_to_one_site(spark, small):
    from hortiflux.plans import store as store_jobs
    rows = store_jobs.scan_key_range(spark, small).collect()
    assert all(r["site"] == "f1g1" for r in rows)
    ms = [int(r["row_key"].rsplit("_", 1)[1]) for r in rows]
    assert all(store_jobs.DEFAULT_START_MS <= m < store_jobs.DEFAULT_STOP_MS for m in ms)
    assert ms == sorted(ms)
    empty = store_jobs.scan_key_range(spark, small, stop_ms=store_jobs.DEFAULT_START_MS)
    assert empty.count() == 0
