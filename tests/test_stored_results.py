"""Jobs that store their results, and reports over them, on small rows made up for the test."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hortiflux.models import regression as reg
from hortiflux.models.site_fits import quadratic_fits
from hortiflux.operators.outliers import episodes
from hortiflux.plans import history, scoring, topic
from hortiflux.sources.tables import SENSOR_MESSAGES
from hortiflux.sources.topic import publish, read_published
from hortiflux.sources.versions import read_parts, replace_parts


def messages(spark, folder, rows):
    """A topic with one record for each (site, timestamp text, inside temperature)."""
    payload = '{"record":{"sdata":[{"timestamp":"%s","sensors":[null,null,null,{"value":%s}]}]}}'
    records = [(0, i, dt.datetime(2025, 4, 7), site, payload % (ts, value)) for i, (site, ts, value) in enumerate(rows)]
    spark.createDataFrame(records, SENSOR_MESSAGES).write.parquet(f"{folder}/sensor_messages.parquet")
    return folder


def test_newer_parts_replace_older_ones(spark, scratch):
    def table(rows):
        return spark.createDataFrame(rows, "day string, v int")

    replace_parts(table([("a", 1), ("a", 2), ("b", 3), ("c", 4)]), f"{scratch}/t", "day")
    replace_parts(table([("a", 5)]), f"{scratch}/t", "day", emptied=table([("b", 0)]))
    assert sorted((r["day"], r["v"]) for r in read_parts(spark, f"{scratch}/t", "day").collect()) == [("a", 5), ("c", 4)]
    replace_parts(table([]), f"{scratch}/empty", "day")
    assert read_parts(spark, f"{scratch}/empty", "day").count() == 0


def test_local_times_follow_the_zone(spark, scratch):
    cases = [("2025-4-7_12:00:01", dt.datetime(2025, 4, 7, 10, 0, 1), "07-04-2025 12:00:01"),
             ("2025-01-07 12:00:01", dt.datetime(2025, 1, 7, 11, 0, 1), "07-01-2025 12:00:01"),
             ("2025-03-30 02:30:00", None, None),  # clocks go from 2 to 3
             ("2025-10-26 02:30:00", dt.datetime(2025, 10, 26, 0, 30), "26-10-2025 02:30:00")]  # happens twice
    folder = messages(spark, scratch, [("f_1", text, 1) for text, _, _ in cases])
    found = {r["kafka_offset"]: r for r in topic.read_local_times(spark, folder).collect()}
    for i, (_, instant, shown) in enumerate(cases):
        assert (found[i]["ts"], found[i]["chart_time"]) == (instant, shown)
        assert found[i]["row_key"] == (instant and f"f_1_{int(instant.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)}")


def test_episodes_are_unbroken_runs(spark):
    readings = [(1.0, ""), (9.0, "high"), (None, ""), (8.0, "high"), (0.0, "low"), (-1.0, "low"), (1.0, ""), (9.5, "high")]
    rows = [("s", i, v, int(side == "high"), int(side == "low")) for i, (v, side) in enumerate(readings)]
    df = spark.createDataFrame(rows, "site string, ts int, m double, m_high int, m_low int")
    found = sorted(tuple(r)[2:] for r in episodes(df, ["site"], ["ts"], ["m"]).collect())
    assert found == [(1, "high", 1, 3, 2, 9.0), (2, "low", 4, 5, 2, -1.0), (3, "high", 7, 7, 1, 9.5)]


def test_scan_reads_one_site_and_period(spark, scratch, small):
    path = f"{scratch}/scored"
    scoring.write_scored_batches(scoring.scored_for_store(spark, small), path)
    a, b, c = (dt.datetime(2025, 4, d, tzinfo=dt.timezone.utc) for d in (8, 10, 15))
    whole = {tuple(r) for r in scoring.read_scored(spark, path).where("site = 'f1g1' AND ts >= '2025-04-08' AND ts < '2025-04-15'").collect()}
    parts = [[tuple(r) for r in scoring.read_scored(spark, path, "f1g1", *period).collect()] for period in ((a, b), (b, c))]
    assert parts[0] and parts[1] and len(parts[0]) + len(parts[1]) == len(whole) and set(parts[0] + parts[1]) == whole
    assert scoring.read_scored(spark, path, "f1g1", c, a).count() == 0


def test_quadratic_fit_of_each_group(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(1000, 3, 200)
    y = 5 - 0.3 * x + 0.01 * x * x + rng.normal(0, 1, 200)
    rows = [("noisy", float(a), float(b)) for a, b in zip(x, y)] + [("two", 1.0, 1.0), ("two", 2.0, 3.0), ("two", 2.0, 4.0), ("two", None, 1.0)]
    rows += [("flat", float(i), 7.0) for i in range(4)] + [("one", 1.0, 1.0), ("none", None, 1.0)]
    found = {r["g"]: r for r in quadratic_fits(spark.createDataFrame(rows, "g string, x double, y double"), "g", "x", "y").collect()}
    assert set(found) == {"noisy", "two", "flat", "one"}
    fit = np.polynomial.Polynomial.fit(x, y, 2)
    error = np.sqrt(np.mean((y - fit(x)) ** 2))
    assert tuple(found["noisy"])[2:5] == pytest.approx(fit.convert().coef, rel=1e-6)
    assert found["noisy"]["rmse"] == pytest.approx(error, rel=1e-9)
    assert found["noisy"]["r2"] == pytest.approx(1 - error ** 2 / np.var(y), rel=1e-6)
    assert tuple(found["two"])[1:] == (3, None, None, None, None, None) and tuple(found["one"])[1:] == (1, None, None, None, None, None)
    assert tuple(found["flat"])[2:6] == pytest.approx((7, 0, 0, 0), abs=1e-9) and found["flat"]["r2"] is None


def test_models_are_ranked_by_error(spark):
    def predicted(*rows):
        return spark.createDataFrame(list(rows), "label double, prediction double")

    found = {r["model"]: tuple(r)[1:] for r in reg.compare({
        "far": predicted((1.0, 3.0), (3.0, 5.0)), "b": predicted((1.0, 2.0), (3.0, 2.0)), "a": predicted((1.0, 0.0), (3.0, 4.0))}).collect()}
    assert found == {"a": (2, 1.0, 0.0, 1), "b": (2, 1.0, 0.0, 2), "far": (2, 2.0, -3.0, 3)}
    none = reg.compare({"a": predicted((1.0, 1.0)).where("false")}).first()
    assert tuple(none) == ("a", 0, None, None, None)


def test_convergence_ends_at_the_exact_minimum(spark, small):
    found = history.regression_convergence(spark, small).first()
    rows = history.predict_training(spark, small).collect()
    label, prediction = (np.array([r[c] for r in rows]) for c in ("label", "prediction"))
    assert found["iterations"] == len(found["objective_history"]) - 1 <= 100
    assert found["start_objective"] == pytest.approx(np.var(label) / 2)
    assert found["final_objective"] == pytest.approx(np.mean((label - prediction) ** 2) / 2, rel=1e-3)


def test_published_keys_stay_text_and_in_order(spark, scratch):
    rows = [("007", i, f"p{i}") for i in range(50)] + [("1e3", 0, "x")]
    publish(spark.createDataFrame(rows[::-1], "msg_key string, seq bigint, payload string"), f"{scratch}/t")
    found = read_published(spark, f"{scratch}/t")
    assert {r["msg_key"] for r in found.collect()} == {"007", "1e3"}
    files = found.where("msg_key = '007'").groupBy(F.input_file_name().alias("file")).agg(F.min("seq").alias("a"), F.max("seq").alias("b"), F.count("*").alias("n"))
    spans = [(r["a"], r["b"], r["n"]) for r in files.orderBy("file").collect()]
    assert spans == sorted(spans) and all(b - a + 1 == n for a, b, n in spans)
