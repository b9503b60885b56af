"""Jobs over historical climate data: LIBSVM parsing, polynomial features,
the degree-2 least-squares model, its report and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hortiflux.models import cross_products
from hortiflux.models import regression as reg
from hortiflux.models.site_fits import quadratic_fits
from hortiflux.plans.topic import readings
from hortiflux.session import new_run_dir
from hortiflux.sources.tables import read_table, stored

ELASTIC_NET_REG = 0.3
ELASTIC_NET_MIX = 0.8
"""Penalty strength and L1 share of the regularised variant."""


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid points, parsed once into a table that every pass of a fit reads."""
    valid, _ = reg.scan_points(read_table(spark, tables_dir, "labelled_points"))
    return stored(valid, "points")


def scan_libsvm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid LIBSVM lines as labelled sparse vectors, one per point_id; rejected
    lines go to a quarantine table."""
    rejected_lines(spark, tables_dir)
    return points(spark, tables_dir)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are neither blank, comments nor valid points, from the quarantine table."""
    _, rejected = reg.scan_points(read_table(spark, tables_dir, "labelled_points"))
    return stored(rejected, "rejected-lines")


def _expanded(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    p = points(spark, tables_dir)
    d = reg.training_width(p)
    return reg.expand(p, d), d


def polynomial_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree-1 and degree-2 terms of every point of either set."""
    e, _ = _expanded(spark, tables_dir)
    return e.select("point_id", "dataset", "terms")


def _fit(spark: SparkSession, tables_dir: str, **kw) -> tuple[DataFrame, reg.PolynomialFit]:
    e, d = _expanded(spark, tables_dir)
    train = e.where(F.col("dataset") == reg.TRAIN)
    return e, reg.fit(train, d, **kw)


def regression_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient per term and the intercept of the exact least-squares fit."""
    _, model = _fit(spark, tables_dir)
    return model.coefficients(spark)


def elastic_net_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the fit with an elastic-net penalty (0.3, L1 share 0.8)."""
    _, model = _fit(spark, tables_dir, reg_param=ELASTIC_NET_REG, elastic_net=ELASTIC_NET_MIX,
                    max_iter=10_000, tol=1e-12)
    return model.coefficients(spark)


STRENGTHS = [0.0, 0.001, 0.01, 0.1, 0.3, 1.0]
FOLDS = 5


def tune_elastic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated error of each penalty strength; the model of the best one, fitted on all
    training points, is saved.  The points are read once, into one cross-product matrix per fold."""
    e, d = _expanded(spark, tables_dir)
    train = e.where(F.col("dataset") == reg.TRAIN)
    variables = [*[F.get("terms", i) for i in range(len(reg.term_names(d)))], F.col("label")]
    folds = cross_products.read_moments(stored(cross_products.cross_products(train, F.pmod("point_id", F.lit(FOLDS)), variables), "folds"))
    errors = cross_products.cross_validated(folds, STRENGTHS, ELASTIC_NET_MIX)
    best = min(errors, key=lambda strength: (errors[strength], strength))
    if folds:
        reg.fit(train, d, reg_param=best, elastic_net=ELASTIC_NET_MIX, max_iter=10_000, tol=1e-12).save(f"{new_run_dir(spark, 'tuned')}/model")
    n = sum(m.n for m in folds.values())
    return spark.createDataFrame([(strength, n, error, strength == best) for strength, error in errors.items()],
                                 "strength double, n bigint, cv_rmse double, chosen boolean")


def regression_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Iteration count and objective history of the exact fit (which solves
    the normal equations, so it takes no iterations) and of the iterative
    elastic-net fit."""
    _, exact = _fit(spark, tables_dir)
    _, net = _fit(spark, tables_dir, reg_param=ELASTIC_NET_REG, elastic_net=ELASTIC_NET_MIX,
                  max_iter=10_000, tol=1e-12)
    return exact.trace(spark, "least_squares").unionByName(net.trace(spark, "elastic_net"))


def _predicted(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    e, model = _fit(spark, tables_dir)
    return model.predict(e.where(F.col("dataset") == dataset))


def predict_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predicted(spark, tables_dir, reg.TRAIN).select("point_id", "label", "terms", "prediction")


def predict_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predicted(spark, tables_dir, reg.TEST).select("point_id", "label", "prediction")


def regression_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.residuals(_predicted(spark, tables_dir, reg.TRAIN))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.metrics(regression_residuals(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` training points by point_id, with predictions."""
    p = predict_training(spark, tables_dir)
    return p.select("point_id", "label", "prediction").orderBy("point_id").limit(n)


def historical_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the exact degree-2 fit for every valid point of either set, from
    the folder where the job also leaves its model, report and rejected lines."""
    run = new_run_dir(spark, "regression")
    run_historical_regression(spark, tables_dir, run)
    return spark.read.parquet(f"{run}/predictions")


def regression_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the degree-2 fit converges when solved step by step."""
    e, d = _expanded(spark, tables_dir)
    return reg.convergence(e.where(F.col("dataset") == reg.TRAIN), d)


def compare_regression_models(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Exact, penalised and principal-component fits ranked by their error on the test points."""
    e, d = _expanded(spark, tables_dir)
    train, test = e.where(F.col("dataset") == reg.TRAIN), e.where(F.col("dataset") == reg.TEST)
    projected = reg.pca_project(e.drop("x", "terms", "features"), d, k).select("dataset", "label", F.col("pca_v").alias("features"))
    components = reg.fit(projected.where(F.col("dataset") == reg.TRAIN), d)
    return reg.compare({
        "least_squares": reg.fit(train, d).predict(test),
        "elastic_net": reg.fit(train, d, reg_param=ELASTIC_NET_REG, elastic_net=ELASTIC_NET_MIX, max_iter=10_000, tol=1e-12).predict(test),
        "components": components.predict(projected.where(F.col("dataset") == reg.TEST))})


def site_temperature_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, how the inside temperature follows the outside one."""
    return quadratic_fits(readings(spark, tables_dir), "site", "ext_temp", "int_temp")


def run_historical_regression(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """The full job: quarantine rejects, fit, save the model, write predictions and
    the report (coefficients, RMSE, R squared) to a new folder; returns the report."""
    _, rejected = reg.scan_points(read_table(spark, tables_dir, "labelled_points"))
    rejected.write.parquet(f"{out_dir}/rejected_lines")
    valid = points(spark, tables_dir)
    d = reg.training_width(valid)
    e = reg.expand(valid, d)
    model = reg.fit(e.where(F.col("dataset") == reg.TRAIN), d)
    model.save(f"{out_dir}/model")
    predicted = model.predict(e)
    predicted.select("point_id", "dataset", "label", "prediction").write.parquet(
        f"{out_dir}/predictions")
    model.coefficients(spark).write.parquet(f"{out_dir}/coefficients")
    m = reg.metrics(reg.residuals(predicted.where(F.col("dataset") == reg.TRAIN))).first()
    coefficients = {r.term: r.coefficient for r in model.coefficients(spark).collect()}
    spark.createDataFrame([m]).write.parquet(f"{out_dir}/metrics")
    return {"coefficients": coefficients, "rmse": m.rmse, "r2": m.r2, "n": m.n}


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = points(spark, tables_dir)
    d = reg.training_width(p)
    return reg.minmax_scale(p, d).select("point_id", "dataset", "scaled")


def pca_project(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Min-max-scaled degree-2 terms projected onto ``k`` principal components."""
    p = points(spark, tables_dir)
    d = reg.training_width(p)
    return reg.pca_project(p, d, k).select("point_id", "dataset", "pca")
