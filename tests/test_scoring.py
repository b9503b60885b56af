"""Outlier scoring on hand-computed windows and its laws."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hortiflux.operators import outliers

SCHEMA = ("kafka_partition int, kafka_offset bigint, site string, ts timestamp, "
          "ext_temp double, int_temp double, int_hum double")
T0 = dt.datetime(2015, 9, 4, 12, 0, 0)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def five_readings(spark):
    ext = [-5.0, -4.0, -3.0, -2.0, -1.0]
    it = [20.0, 20.0, 20.0, 20.0, 0.0]
    hum = [60.0, 60.0, 60.0, 60.0, 70.0]
    rows = [(0, i, "f1g1", T0 + dt.timedelta(seconds=i), ext[i], it[i], hum[i]) for i in range(5)]
    return frame(spark, rows)


@pytest.mark.parametrize("strategy", ["join", "window"])
def test_hand_computed_window(spark, strategy):
    r = outliers.with_window(five_readings(spark), 10)
    stats = outliers.statistics(r, by=("site", "window_start")).first()
    assert stats["n"] == 5
    assert stats["int_temp_mean"] == pytest.approx(16.0)
    assert stats["int_temp_var"] == pytest.approx(80.0)
    assert stats["int_temp_lower"] == pytest.approx(2.583592, abs=1e-6)
    assert stats["int_temp_upper"] == pytest.approx(29.416408, abs=1e-6)
    assert stats["int_hum_lower"] == pytest.approx(55.291796, abs=1e-6)
    assert stats["ext_temp_var"] == pytest.approx(2.5)
    scored = outliers.score(r, by=("site", "window_start"), strategy=strategy).orderBy("kafka_offset").collect()
    assert [x["ext_temp_flag"] for x in scored] == [0, 0, 0, 0, 0]
    assert [x["int_temp_flag"] for x in scored] == [0, 0, 0, 0, 1]
    assert [x["int_hum_flag"] for x in scored] == [0, 0, 0, 0, 1]
    # negative inliers are stored as +0.0, never -0.0
    assert all(math.copysign(1.0, x["ext_temp_masked"]) == 1.0 for x in scored)
    # an outlier of exactly 0 keeps its flag; its masked value is 0.0
    assert scored[4]["int_temp_masked"] == 0.0 and scored[4]["int_temp_flag"] == 1
    assert scored[4]["int_hum_masked"] == 70.0


def _flags(spark, values, k=outliers.DEFAULT_K):
    rows = [(0, i, "s", T0, float(v) if v is not None else None, 0.0, 0.0) for i, v in enumerate(values)]
    r = outliers.with_day(frame(spark, rows))
    out = outliers.score(r, by=("site", "day"), k=k).orderBy("kafka_offset")
    return [x["ext_temp_flag"] for x in out.collect()]


def test_edge_cases(spark):
    assert _flags(spark, [5.0]) == [0]                       # one row: deviation 0
    assert _flags(spark, [0, 0, 0, 4]) == [0, 0, 0, 0]       # upper bound exactly 4
    assert _flags(spark, [0.1] * 10) == [0] * 10             # constant window
    assert _flags(spark, [20.5, 20.7, 20.7, 20.7]) == [0] * 4  # four values never flag
    assert _flags(spark, [1, 1, 1, 1, 1, 1, 1, 1, 1, 50, None]) == [0] * 9 + [1, 0]


def test_single_value_statistics(spark):
    r = outliers.with_day(frame(spark, [(0, 1, "s", T0, 3.0, None, 1.0)]))
    s = outliers.statistics(r, by=("site", "day")).first()
    assert s["ext_temp_var"] == 0.0 and s["ext_temp_std"] == 0.0
    assert s["int_temp_n"] == 0 and s["int_temp_mean"] is None and s["int_temp_std"] is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-50, 50, allow_nan=False).map(lambda x: round(x, 1))),
                min_size=1, max_size=30),
       st.floats(1.5, 4.0))
def test_laws(spark, values, k):
    base = _flags(spark, values)
    wider = _flags(spark, values, k=k)
    assert len(base) == len(values)
    assert all(w <= b for w, b in zip(wider, base))          # a larger k never adds a flag
    present = [v for v in values if v is not None]
    if len(present) <= 4 or len(set(present)) == 1:
        assert sum(base) == 0


def test_strategies_agree(spark, small):
    from hortiflux.plans import topic
    r = outliers.with_window(topic.readings(spark, small), 10)
    a = outliers.score(r, by=("site", "window_start"), strategy="join")
    b = outliers.score(r, by=("site", "window_start"), strategy="window")
    cols = ["kafka_partition", "kafka_offset", "ext_temp_flag", "int_temp_flag", "int_hum_flag"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert a.count() == b.count()


def test_no_reading_both_low_and_high(spark, small):
    from hortiflux.plans import scoring
    s = scoring.scored_daily(spark, small, parts=True)
    both = s.where(" OR ".join(f"({m}_low = 1 AND {m}_high = 1)" for m in ("ext_temp", "int_temp", "int_hum")))
    assert both.count() == 0


def test_sliding_windows_cover_each_reading_six_times(spark):
    r = frame(spark, [(0, 1, "s", dt.datetime(2025, 4, 7, 12, 34, 56), 1.0, 1.0, 1.0)])
    w = outliers.with_sliding_windows(r, 3600, 600).select("window_start").collect()
    starts = sorted(x[0] for x in w)
    assert len(starts) == 6
    assert starts[0] == dt.datetime(2025, 4, 7, 11, 40) and starts[-1] == dt.datetime(2025, 4, 7, 12, 30)
    assert F is not None
