"""Rows at the edge of what the formats allow, made up for the test."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from hortiflux.functions.payload import single_object
from hortiflux.functions.row_keys import row_key_site, row_key_time
from hortiflux.models import regression as reg
from hortiflux.operators import outliers
from hortiflux.plans import scoring
from hortiflux.sources.topic import publish, read_published
from hortiflux.sources.versions import read_parts, replace_parts


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a":["x"],"b":[2]}\n', True), ('{"a":1},{"a":2}', False), ('{"a":1}],"x":[0', False), ('{"a":1}] , "x":[{}', False),
    ('{"a":1}],"read":true}', False), ('{"a":1},"read":true}', False), ('{"a":1}]}', False), ('{"a":1} x', False), ("[]", False), ("", False)])
def test_only_one_whole_object_is_json(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(single_object(F.col("t"), "struct<a: string>").isNotNull()).first()
    assert row[0] == valid


def test_keys_far_from_today(spark):
    keys = [("s_253402300800000", 253402300800000), ("s_-99999999999999", -99999999999999), ("s_9223372036854776", None), ("a_b_+7", 7)]
    df = spark.createDataFrame(keys, "k string, ms bigint")
    got = df.select("ms", F.unix_millis(row_key_time(F.col("k"))).alias("found"), row_key_site(F.col("k")).alias("site")).collect()
    assert all(r["found"] == r["ms"] and (r["site"] is None) == (r["ms"] is None) for r in got)


def test_line_breaks_are_no_part_of_numbers(spark):
    rows = [(1, "train", "1\n 1:2"), (2, "train", "1 1:2\n"), (3, "train", "1 1:2")]
    valid, rejected = reg.scan_points(spark.createDataFrame(rows, "point_id bigint, dataset string, line string"))
    assert [r["point_id"] for r in valid.collect()] == [3] and rejected.count() == 2


def test_equal_labels_have_no_r2(spark):
    found = reg.metrics(spark.createDataFrame([(2.0, 0.5), (2.0, -0.5)], "label double, residual double")).first()
    assert tuple(found) == (2, 0.5, None)


def test_empty_keys_stay_empty(spark, scratch):
    publish(spark.createDataFrame([("", 0, "a"), ("b", 0, "b")], "msg_key string, seq bigint, payload string"), f"{scratch}/t")
    assert {r["msg_key"] for r in read_published(spark, f"{scratch}/t").collect()} == {"", "b"}


def test_a_large_part_is_written_by_several_tasks(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    rows = spark.range(200_000).selectExpr("IF(id % 50 = 0, 'small', 'large') AS day", "'f1g1' AS site", "rand(1) AS v").repartition(8)
    replace_parts(rows, f"{scratch}/t", "day")
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {day: len(glob.glob(f"{scratch}/t/rows/version=*/day={day}/*.parquet")) for day in ("large", "small")}
    assert files["large"] >= 4 and files["small"] <= 2 and read_parts(spark, f"{scratch}/t", "day").count() == 200_000


@pytest.mark.parametrize("length, slide", [(3600, 600), (60, 25)])
def test_panes_give_the_statistics_of_whole_windows(spark, length, slide):
    start = dt.datetime(2025, 4, 7)
    rows = [("s", start + dt.timedelta(seconds=i * i % 9000), float(i * 37 % 11) if i % 5 else None, 0.1, None) for i in range(300)]
    readings = spark.createDataFrame(rows, "site string, ts timestamp, ext_temp double, int_temp double, int_hum double")
    whole = outliers.statistics(outliers.with_sliding_windows(readings, length, slide), ["site", "window_start"])
    panes = {r["window_start"]: r for r in outliers.sliding_statistics(readings, length, slide).select(whole.columns).collect()}
    expected = whole.collect()
    assert len(panes) == len(expected) > 2
    for r in expected:
        assert tuple(panes[r["window_start"]])[2:] == pytest.approx(tuple(r)[2:], abs=1e-12)


def test_scans_read_the_table_that_is_stored(spark, small, monkeypatch):
    written = scoring.upsert_scored_readings(spark, small).where("site = 'f1g1' AND ts >= '2025-04-08' AND ts < '2025-04-15'")
    monkeypatch.setattr(scoring, "scored_for_store", None)
    found = scoring.scan_scored_range(spark, small)
    assert found.count() == written.count() > 0 and found.exceptAll(written).count() == 0
