"""Jobs over rows made up for the test, with expected values written by hand."""

import datetime as dt
import json

import numpy as np
import pytest

from hortiflux.plans import coverage, history, scoring, topic
from hortiflux.sources.tables import LABELLED_POINTS, SENSOR_MESSAGES

DAY = dt.datetime(2025, 4, 7)
INSIDE = [20.0, 20.0, 20.5, 19.5, 20.0, 20.0, 0.0]
"""Mean 17.143 and deviation 7.565, so only 0.0 lies below 5.80; none lies above 28.5."""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One site with seven readings a minute apart, each arriving two seconds late."""
    path = str(tmp_path_factory.mktemp("tables"))
    payload = '{"record":{"sdata":[{"timestamp":"2025-04-07 00:0%d:05","sensors":[{"value":%s},{},{},{"value":%s},{"value":%s}]}]}}'
    rows = [(0, i, DAY + dt.timedelta(minutes=i, seconds=7), "f1g1", payload % (i, i, v, "null" if i == 1 else 50)) for i, v in enumerate(INSIDE)]
    spark.createDataFrame(rows, SENSOR_MESSAGES).write.parquet(f"{path}/sensor_messages.parquet")
    lines = ["1 1:0 2:5", "3 1:1 2:5", "7 1:2 2:5", "13 1:3 2:5", "21 1:4 2:5"]
    points = [(i, "train", line) for i, line in enumerate(lines)] + [(9, "test", "43 1:6 2:5")]
    spark.createDataFrame(points, LABELLED_POINTS).write.parquet(f"{path}/labelled_points.parquet")
    return path


def minute(i):
    return DAY + dt.timedelta(minutes=i, seconds=5)


def test_vectors_and_chart_times(spark, folder):
    vectors = [list(r)[-1] for r in topic.assemble_vector(spark, folder).orderBy("kafka_offset").collect()]
    assert vectors[:2] == [[0.0, 20.0, 50.0], [1.0, 20.0, None]]
    assert "07-04-2025 00:06:05" in list(topic.format_event_time(spark, folder).orderBy("kafka_offset").collect()[6])


def test_series_and_charts(spark, folder):
    series = [tuple(r) for r in scoring.select_series(spark, folder).orderBy("ts").collect()]
    assert series == [("f1g1", minute(i), v) for i, v in enumerate(INSIDE)]
    assert [tuple(r) for r in scoring.filter_outliers(spark, folder).collect()] == [("f1g1", minute(6), 0.0)]
    assert [r["chart_value"] for r in scoring.fill_inlier_sentinel(spark, folder).orderBy("ts").collect()] == [100.0] * 6 + [0.0]
    chart = [json.loads(text) for text in scoring.chart_payload(spark, folder).first()[1:]]
    assert chart == [[f"07-04-2025 00:0{i}:05" for i in range(7)], INSIDE, ["07-04-2025 00:06:05"], [0.0]]
    part = scoring.chart_payload(spark, folder, start=minute(2), stop=minute(4)).first()
    assert json.loads(part[2]) == [20.5, 19.5] and json.loads(part[3]) == []


def test_approximate_reports(spark, folder):
    lag = coverage.approx_arrival_lag_quantiles(spark, folder).first().asDict()
    assert [v for k, v in lag.items() if isinstance(v, float)] == pytest.approx([2.0] * 3)
    assert 7 in list(coverage.approx_distinct_seconds(spark, folder).first())
    found = coverage.approx_metric_quantiles(spark, folder).first().asDict()
    assert set(found.values()) >= {0.0, 20.0, 20.5}


def test_regression_jobs(spark, folder):
    """The label is 1 + x + x * x; the second feature never varies."""
    scaled = {r["point_id"]: r["scaled"] for r in history.minmax_scale(spark, folder).collect()}
    assert scaled[1] == [0.25, 0.5] and scaled[9] == [1.5, 0.5]
    preview = history.preview_rows(spark, folder, 3).collect()
    assert [r["point_id"] for r in preview] == [0, 1, 2]
    assert [r["prediction"] for r in preview] == pytest.approx([1, 3, 7], abs=1e-6)


def test_exact_fits_take_no_steps(spark, small):
    steps = {}
    for r in history.regression_trace(spark, small).orderBy("iteration").collect():
        steps.setdefault(r["model"], []).append((r["total_iterations"], r["objective"]))
    assert steps["least_squares"] == [(0, 0.0)]
    net = [objective for _, objective in steps["elastic_net"]]
    assert len(net) > 1 and net == sorted(net, reverse=True)


def test_components_are_those_of_numpy(spark, small):
    rows = history.pca_project(spark, small).collect()
    terms = {r["point_id"]: (r["dataset"], r["terms"]) for r in history.polynomial_features(spark, small).collect()}
    train = np.array([t for d, t in terms.values() if d == "train"])
    low, high = train.min(axis=0), train.max(axis=0)
    _, vectors = np.linalg.eigh(np.cov(((train - low) / (high - low)).T))
    found = np.array([r["pca"] for r in rows])
    expected = ((np.array([terms[r["point_id"]][1] for r in rows]) - low) / (high - low)) @ vectors[:, ::-1][:, :5]
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found, expected * signs, rtol=1e-6, atol=1e-6)
