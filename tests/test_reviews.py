"""Review jobs against direct computations, on the small tables and on rows made up for the test."""

import datetime as dt
import statistics
from collections import defaultdict
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from hortiflux import METRICS
from hortiflux.models import cross_products
from hortiflux.models import regression as reg
from hortiflux.operators import charts
from hortiflux.plans import history, reviews, scoring, topic
from hortiflux.sources.tables import read_table

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def readings(spark, small):
    return topic.extract_readings(spark, small).collect()


def test_pyramid_keeps_every_extreme(spark, small, scratch):
    rows = scoring.read_scored(spark, scoring.stored_scores(spark, small)).where("int_temp IS NOT NULL")
    buckets = defaultdict(list)
    for r in rows.collect():
        seconds = int(r["ts"].replace(tzinfo=UTC).timestamp())
        for level, length in charts.LEVELS.items():
            buckets[r["site"], level, seconds // length * length].append(r)
    found = reviews.chart_pyramid(spark, small).collect()
    assert len(found) == len(buckets)
    for r in found:
        points = sorted(buckets[r["site"], r["level"], int(r["bucket"].replace(tzinfo=UTC).timestamp())], key=lambda p: p["ts"])
        low, high = min(points, key=lambda p: p["int_temp"]), max(points, key=lambda p: p["int_temp"])
        assert r["n"] == len(points)
        assert (r["first_ts"], r["first_val"], r["last_ts"], r["last_val"]) == (points[0]["ts"], points[0]["int_temp"], points[-1]["ts"], points[-1]["int_temp"])
        assert (r["low_ts"], r["low_val"], r["low_flag"]) == (low["ts"], low["int_temp"], low["int_temp_flag"])
        assert (r["high_ts"], r["high_val"], r["high_flag"]) == (high["ts"], high["int_temp"], high["int_temp_flag"])

    charts.write_pyramid(charts.pyramid(rows, "int_temp"), f"{scratch}/p")
    start, stop = dt.datetime(2025, 4, 8, tzinfo=UTC), dt.datetime(2025, 4, 10, tzinfo=UTC)
    values = [r["int_temp"] for r in rows.where("site = 'f1g1' AND ts >= '2025-04-08' AND ts < '2025-04-10'").collect()]
    for most in (2000, 250):
        drawn = [r["val"] for r in charts.chart_points(spark, f"{scratch}/p", "f1g1", start, stop, most).collect()]
        assert len(drawn) <= most and (min(drawn), max(drawn)) == (min(values), max(values))
    plan = charts.read_level(spark, f"{scratch}/p", "f1g1", "hour", start, stop)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(level" in plan and "EqualTo(site,f1g1)" in plan


def test_weekly_quartiles_and_counts(spark, small, readings):
    groups = defaultdict(list)
    for r in readings:
        day = r["ts"].date()
        for m in METRICS:
            if r[m] is not None:
                groups[r["site"], day - dt.timedelta(days=day.weekday()), m].append(r[m])
    found = reviews.weekly_robust_bounds(spark, small).collect()
    assert len(found) == len(groups)
    for r in found:
        values = sorted(groups[r["site"], r["week"], r["metric"]])
        n = len(values)
        for q, share in ((r["q1"], 0.25), (r["q3"], 0.75)):
            least, most = values.index(q) + 1, n - values[::-1].index(q)
            assert least - 0.01 * n - 1 <= ceil(share * n) <= most + 0.01 * n + 1
        assert r["n"] == n and r["below"] == sum(v < r["lower"] for v in values) and r["above"] == sum(v > r["upper"] for v in values)


def test_sketches_of_many_values_stay_accurate(spark):
    rows = spark.range(200_000).selectExpr("'s' AS site", "timestamp_seconds(id * 3) AS ts", "CAST(id * 7919 % 200000 AS DOUBLE) AS ext_temp",
                                           "CAST(NULL AS DOUBLE) AS int_temp", "CAST(1 AS DOUBLE) AS int_hum")
    found = {r["metric"]: r for r in reviews.robust_bounds(reviews.daily_sketches(rows), F.lit(0), "all").collect()}
    assert set(found) == {"ext_temp", "int_hum"} and found["int_hum"]["lower"] == 1
    assert abs(found["ext_temp"]["q1"] - 50_000) < 2000 and abs(found["ext_temp"]["q3"] - 150_000) < 2000


def test_readings_of_both_stores_are_paired(spark, small):
    at = dt.datetime(2025, 4, 7)
    schema = "row_key string, site string, ts timestamp, " + ", ".join(f"{m} double" for m in METRICS)
    old = [("a", "s", at, 1.0, 0.0, -0.0), ("b", "s", at, 1.0, None, 3.0), ("c", "s", at, 1.0, 2.0, 3.0), ("d", "s", at, 1.0, 2.0, 3.0)]
    new = [("a", "s", at, 1.0, None, 0.0), ("b", "s", at, 1.0, None, 3.0), ("c", "s", at, 1.0, 2.5, 3.0), ("e", "t", at, 1.0, 2.0, 3.0)]
    found = reviews.compare_readings(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert {r["row_key"]: r["outcome"] for r in found} == {"a": "same", "b": "different", "c": "different", "d": "only_store", "e": "only_topic"}
    sums = reviews.reconcile_legacy_store(spark, small).agg(F.sum(F.expr("only_topic + same + different"))).first()[0]
    assert sums == scoring.read_scored(spark, scoring.stored_scores(spark, small)).count()


def test_sensors_are_compared_with_their_neighbours(spark, small, readings):
    farm = {r["site"]: r["farm_id"] for r in read_table(spark, small, "greenhouses").collect()}
    hourly = defaultdict(lambda: defaultdict(list))
    for r in readings:
        if r["ext_temp"] is not None and r["site"] in farm:
            hourly[farm[r["site"]], r["ts"].replace(minute=0, second=0)][r["site"]].append(r["ext_temp"])
    expected = defaultdict(list)
    for (_, hour), sites in hourly.items():
        medians = {site: statistics.median(values) for site, values in sites.items()}
        for site, value in medians.items():
            if len(medians) > 2:
                expected[site, hour.date()].append(value - statistics.median(v for s, v in medians.items() if s != site))
    found = {(r["site"], r["day"]): tuple(r)[3:] for r in reviews.cross_check_farm_sensors(spark, small).collect()}
    assert found.keys() == expected.keys()
    for key, deviations in expected.items():
        assert found[key] == pytest.approx((len(deviations), statistics.fmean(deviations), max(map(abs, deviations))), abs=1e-9)


def test_forecasts_know_earlier_days_only(spark, small, readings):
    days = defaultdict(lambda: defaultdict(list))
    for r in readings:
        if r["ext_temp"] is not None and r["int_temp"] is not None and r["ts"] >= dt.datetime(1970, 1, 2):
            days[r["site"]][r["ts"].date()].append((r["ext_temp"], r["int_temp"]))
    found = {(r["site"], r["day"]): r for r in reviews.backtest_temperature_models(spark, small).collect()}
    assert len(found) == sum(map(len, days.values()))
    tested = 0
    for site, own in days.items():
        earlier = []
        for day in sorted(own):
            r, (x, y) = found[site, day], np.array(own[day]).T
            assert (r["train_n"], r["n"]) == (len(earlier), len(x))
            if len(earlier) < 30 or len({a for a, _ in earlier}) < 3:
                assert r["rmse"] is None and r["bias"] is None
            else:
                error = y - np.polynomial.Polynomial.fit(*np.array(earlier).T, 2)(x)
                assert (r["rmse"], r["bias"]) == pytest.approx((np.sqrt(np.mean(error ** 2)), error.mean()), rel=1e-6, abs=1e-6)
                tested += 1
            earlier += own[day]
    assert tested > 20


def test_penalty_is_chosen_as_by_separate_fits(spark, small):
    found = {r["strength"]: r for r in history.tune_elastic_net(spark, small).collect()}
    points = history.points(spark, small)
    expanded = reg.expand(points, 3).where("dataset = 'train'").withColumn("fold", F.pmod("point_id", F.lit(5))).cache()
    for strength in (0.01, 0.3):
        squares = 0.0
        for fold in range(5):
            model = reg.fit(expanded.where(F.col("fold") != fold), 3, reg_param=strength, elastic_net=0.8, max_iter=10_000, tol=1e-12)
            squares += model.predict(expanded.where(F.col("fold") == fold)).agg(F.sum((F.col("label") - F.col("prediction")) ** 2)).first()[0]
        assert found[strength]["cv_rmse"] == pytest.approx((squares / expanded.count()) ** 0.5, rel=1e-4)
    assert [s for s, r in found.items() if r["chosen"]] == [min(found, key=lambda s: found[s]["cv_rmse"])]


def test_parts_merge_into_a_full_fit(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(50, 3, (400, 2))
    y = 2 + x @ [1.5, -0.5] + rng.normal(0, 1, 400)
    df = spark.createDataFrame([(i % 4, float(a), 7.0, float(b), float(c)) for i, ((a, b), c) in enumerate(zip(x, y))], "part int, a double, same double, b double, y double")
    parts = cross_products.read_moments(cross_products.cross_products(df, F.col("part"), [F.col(c) for c in ("a", "same", "b", "y")]))
    whole = cross_products.merged(list(parts.values()))
    intercept, weights = cross_products.elastic_net_path(whole, [0.0], 0.8)[0.0]
    exact = np.linalg.lstsq(np.column_stack([np.ones(400), x]), y)[0]
    assert (intercept, weights[0], weights[2]) == pytest.approx(tuple(exact), rel=1e-8) and weights[1] == 0
    residual = y - np.column_stack([np.ones(400), x]) @ exact
    assert cross_products.squared_error(whole, intercept, weights) == pytest.approx(residual @ residual)


def test_compaction_changes_nothing_that_readers_see(spark, small, scratch):
    path = f"{scratch}/scored"
    scored = scoring.scored_for_store(spark, small)
    scoring.write_scored_batches(scored, path)
    before = {tuple(r) for r in scoring.read_scored(spark, path).collect()}
    for _ in range(2):
        reviews.compact(spark, path)
        assert {tuple(r) for r in scoring.read_scored(spark, path).collect()} == before
        assert reviews.read_parts(spark, path, "batch").count() == len(before)
    day = scored.select(F.to_date("broker_ts").alias("d")).groupBy("d").count().orderBy(F.desc("count")).first()["d"]
    scoring.write_scored_batches(scored.where(F.to_date("broker_ts") == F.lit(day)), path)
    assert {tuple(r) for r in scoring.read_scored(spark, path).collect()} == before
    report = reviews.compact_scored_table(spark, small)
    assert report.agg(F.sum("kept"), F.sum(F.expr("kept + replaced"))).first()[:] == (len(before), scored.count())
