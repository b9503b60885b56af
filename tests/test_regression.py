"""LIBSVM parsing, polynomial terms and the least-squares fits (lines made up for the test)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hortiflux.models import regression as reg

PLANTED = ["5.75 1:1 2:1", "6.0 1:1 2:2", "6.75 1:1 2:3", "17.25 1:2 2:1", "18.0 1:2 2:2",
           "19.25 1:2 2:3", "34.75 1:3 2:1", "36.0 1:3 2:2", "37.75 1:3 2:3"]
"""label = 1 + 2a + 3a^2 - b + 0.5ab + 0.25b^2"""


def lines(spark, train, test=()):
    rows = [(i, "train", l) for i, l in enumerate(train)]
    rows += [(1000 + i, "test", l) for i, l in enumerate(test)]
    return spark.createDataFrame(rows, "point_id bigint, dataset string, line string")


def test_parse_lines(spark):
    raw = ["", "   ", "# comment", "1.5\t1:2\t2:3", "  2.5 1:1 3:4  ", "nan 1:1", "3 0:1",
           "4 2:1 1:1", "5 1=2", "6 1:1 1:2", "7", "8 1:x", "9 1:1e2"]
    valid, rejected = reg.scan_points(lines(spark, raw))
    got = {r["point_id"]: r for r in valid.collect()}
    assert set(got) == {3, 4, 10, 12}
    assert got[3]["label"] == 1.5 and got[3]["feat_idx"] == [1, 2] and got[3]["feat_val"] == [2.0, 3.0]
    assert got[10]["feat_idx"] == [] and got[12]["feat_val"] == [100.0]
    assert {r["point_id"] for r in rejected.collect()} == {5, 6, 7, 8, 9, 11}


def test_terms_order(spark):
    df = spark.createDataFrame([([2.0, 3.0, 5.0],)], "x array<double>")
    assert df.select(reg.terms(F.col("x"), 3)).first()[0] == [2, 4, 3, 6, 9, 5, 10, 15, 25]
    assert reg.term_names(2) == ["x1", "x1*x1", "x2", "x1*x2", "x2*x2"]


def test_planted_polynomial(spark):
    valid, _ = reg.scan_points(lines(spark, PLANTED, ["57 1:4"]))
    d = reg.training_width(valid)
    assert d == 2
    e = reg.expand(valid, d)
    model = reg.fit(e.where("dataset = 'train'"), d)
    coef = {r["term"]: r["coefficient"] for r in model.coefficients(spark).collect()}
    expected = {"x1": 2.0, "x1*x1": 3.0, "x2": -1.0, "x1*x2": 0.5, "x2*x2": 0.25, "intercept": 1.0}
    for k, v in expected.items():
        assert coef[k] == pytest.approx(v, abs=1e-9)
    pred = model.predict(e)
    m = reg.metrics(reg.residuals(pred.where("dataset = 'train'"))).first()
    assert m["rmse"] == pytest.approx(0.0, abs=1e-9) and m["r2"] == pytest.approx(1.0, abs=1e-9)
    test_row = pred.where("dataset = 'test'").first()
    assert test_row["prediction"] == pytest.approx(57.0, abs=1e-9)


def test_wider_test_point_is_left_out(spark):
    valid, _ = reg.scan_points(lines(spark, PLANTED, ["57 1:4", "3 3:1"]))
    e = reg.expand(valid, reg.training_width(valid))
    assert e.where("dataset = 'test'").count() == 1


def _elastic_net_oracle(x, y, reg_param, alpha, iters=20000):
    """Coordinate descent on the standardised elastic-net objective."""
    n = len(y)
    mx, sx = x.mean(0), x.std(0)
    my, sy = y.mean(), y.std()
    z = (x - mx) / sx
    t = (y - my) / sy
    lam = reg_param / sy
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        for j in range(len(w)):
            r = t - z @ w + z[:, j] * w[j]
            rho = z[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - lam * alpha, 0) / (1 + lam * (1 - alpha))
    coef = w * sy / sx
    return coef, my - coef @ mx


def test_elastic_net_matches_objective_minimiser(spark):
    rng = np.random.default_rng(1)
    a = rng.uniform(0, 3, 200)
    b = rng.uniform(0, 2, 200)
    y = 1 + 2 * a + 0.5 * b * b + rng.normal(0, 0.3, 200)
    rows = [f"{yy:.6f} 1:{aa:.6f} 2:{bb:.6f}" for yy, aa, bb in zip(y, a, b)]
    valid, _ = reg.scan_points(lines(spark, rows))
    e = reg.expand(valid, 2)
    model = reg.fit(e, 2, reg_param=0.3, elastic_net=0.8, max_iter=10000, tol=1e-12)
    got = {r["term"]: r["coefficient"] for r in model.coefficients(spark).collect()}
    pts = np.array([[p["label"], *p["terms"]] for p in e.select("label", "terms").collect()])
    coef, intercept = _elastic_net_oracle(pts[:, 1:], pts[:, 0], 0.3, 0.8)
    for name, c in zip(reg.term_names(2), coef):
        assert got[name] == pytest.approx(c, rel=1e-4, abs=1e-4), name
    assert got["intercept"] == pytest.approx(intercept, rel=1e-4, abs=1e-4)


def test_jobs_on_tables(spark, small):
    from hortiflux.plans import history
    n_points = history.scan_libsvm(spark, small).count()
    preds = history.historical_regression(spark, small)
    assert preds.count() == n_points
    resid = history.regression_residuals(spark, small)
    s = resid.agg(F.sum("residual"), F.count("*"), F.max(F.abs("label"))).first()
    assert abs(s[0]) <= 1e-6 * s[1] * s[2]
    assert history.preview_rows(spark, small).count() == 20
    scaled = history.minmax_scale(spark, small).where("dataset = 'train'").select(F.explode("scaled"))
    lo, hi = scaled.agg(F.min("col"), F.max("col")).first()
    assert lo >= 0.0 and hi <= 1.0
