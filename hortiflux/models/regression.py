"""Degree-2 polynomial least squares on historical climate data.

Points come from LIBSVM lines.  The width ``d`` is the largest feature index
among training points; absent features are 0 and test points with a larger
index are left out.  The degree-1 and degree-2 terms are, for j = 1..d in
turn, ``xj`` and then ``xi*xj`` for i = 1..j (for d = 3: x1, x1*x1, x2,
x1*x2, x2*x2, x3, x1*x3, x2*x3, x3*x3), built as column expressions.

Fitting uses ``pyspark.ml.regression.LinearRegression``: the exact fit solves
the normal equations from one distributed aggregation of the terms' cross
products; the elastic-net fit runs the iterative (OWL-QN) solver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import MinMaxScaler, PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hortiflux.sources.libsvm import parse_lines

TRAIN, TEST = "train", "test"


def scan_points(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid points (point_id, dataset, label, feat_idx, feat_val), one per
    point_id, and rejected lines (point_id, dataset, line)."""
    parsed = parse_lines(lines.dropDuplicates(["point_id"]))
    valid = parsed.where("valid").select("point_id", "dataset", "label", "feat_idx", "feat_val")
    rejected = parsed.where(~F.col("valid")).select("point_id", "dataset", "line")
    return valid, rejected


def training_width(points: DataFrame) -> int:
    """The largest feature index among training points (0 when none)."""
    row = points.where(F.col("dataset") == TRAIN).agg(F.max(F.array_max("feat_idx"))).first()
    return int(row[0] or 0)


def dense(points: DataFrame, d: int) -> DataFrame:
    """Add ``x``: features 1..d as a dense array, absent ones 0.  Points with
    an index above ``d`` are left out."""
    within = points.where(F.coalesce(F.array_max("feat_idx"), F.lit(0)) <= d)
    lookup = F.map_from_arrays("feat_idx", "feat_val")
    x = F.transform(F.sequence(F.lit(1), F.lit(max(d, 1))),
                    lambda j: F.coalesce(F.element_at(lookup, j), F.lit(0.0)))
    if d == 0:
        x = F.array().cast("array<double>")
    return within.withColumn("x", x)


def term_names(d: int) -> list[str]:
    names = []
    for j in range(1, d + 1):
        names.append(f"x{j}")
        names += [f"x{i}*x{j}" for i in range(1, j + 1)]
    return names


def terms(x: Column, d: int) -> Column:
    """The degree-1 and degree-2 terms of ``x`` as an array, in ``term_names`` order."""
    out = []
    for j in range(d):
        out.append(F.get(x, j))
        out += [F.get(x, i) * F.get(x, j) for i in range(j + 1)]
    return F.array(*out).cast("array<double>")


def expand(points: DataFrame, d: int) -> DataFrame:
    """Points with ``terms`` (array) and ``features`` (vector) of width ``d``."""
    t = dense(points, d).withColumn("terms", terms(F.col("x"), d))
    return t.withColumn("features", array_to_vector("terms"))


@dataclass
class PolynomialFit:
    """A fitted model with the width and term names it was fitted on."""
    d: int
    names: list[str]
    model: LinearRegressionModel

    def coefficients(self, spark) -> DataFrame:
        rows = list(zip(self.names, [float(c) for c in self.model.coefficients]))
        rows.append(("intercept", float(self.model.intercept)))
        return spark.createDataFrame(rows, "term string, coefficient double")

    def trace(self, spark, label: str) -> DataFrame:
        s = self.model.summary
        history = list(s.objectiveHistory) or [0.0]
        rows = [(label, int(s.totalIterations), i, float(v)) for i, v in enumerate(history)]
        return spark.createDataFrame(
            rows, "model string, total_iterations int, iteration int, objective double")

    def predict(self, expanded: DataFrame) -> DataFrame:
        return self.model.transform(expanded)

    def save(self, path: str) -> None:
        self.model.write().save(path)


def fit(train: DataFrame, d: int, reg_param: float = 0.0, elastic_net: float = 0.0,
        max_iter: int = 100, tol: float = 1e-6, solver: str = "auto") -> PolynomialFit:
    """Least squares with an intercept on the expanded training points.

    One distributed aggregation builds the normal equations (the terms' cross
    products); without a penalty they are solved exactly, and with an
    elastic-net penalty the standardised objective is minimised iteratively
    (OWL-QN) on those aggregated equations, without further passes over the
    data.  With more terms than the equations may have, or with ``solver``
    "l-bfgs", the fit iterates over the data instead.
    """
    lr = LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                          regParam=reg_param, elasticNetParam=elastic_net, solver=solver,
                          maxIter=max_iter, tol=tol, standardization=True, fitIntercept=True)
    return PolynomialFit(d, term_names(d), lr.fit(train))


def convergence(train: DataFrame, d: int, max_iter: int = 100) -> DataFrame:
    """Steps and objective (half the mean squared residual) of the unpenalised fit by
    limited-memory BFGS, from coefficients 0 and the mean label on."""
    history = fit(train, d, max_iter=max_iter, tol=1e-10, solver="l-bfgs").model.summary.objectiveHistory
    scale = train.agg(F.coalesce(F.var_samp("label"), F.lit(0.0))).first()[0]  # the solver works on labels of unit variance
    history = [float(v) * scale for v in history] or [0.0]
    return train.sparkSession.createDataFrame(
        [(len(history) - 1, history[0], history[-1], history)],
        "iterations int, start_objective double, final_objective double, objective_history array<double>")


def compare(predicted: dict[str, DataFrame]) -> DataFrame:
    """Models ranked by their error on the points (label, prediction) each has predicted."""
    errors = [m.agg(F.count("*").alias("n"), F.sum((F.col("label") - F.col("prediction")) ** 2).alias("squares"),
                    F.var_pop("label").alias("variance")).withColumn("model", F.lit(name)) for name, m in predicted.items()]
    scored = reduce(DataFrame.unionByName, errors).select(
        "model", "n", F.sqrt(F.try_divide("squares", "n")).alias("rmse"),
        (1 - F.try_divide("squares", F.col("variance") * F.col("n"))).alias("r2"))
    rank = F.row_number().over(Window.orderBy("rmse", "model"))  # one row per model
    return scored.withColumn("rank", F.when(F.col("n") > 0, rank))


def residuals(predicted: DataFrame) -> DataFrame:
    return predicted.select("point_id", "label", "prediction",
                            (F.col("label") - F.col("prediction")).alias("residual"))


def metrics(resid: DataFrame) -> DataFrame:
    """n, RMSE (dividing by n) and R squared of residual rows, in one aggregation.
    Without rows the errors are NULL, and so is R squared when all labels are equal."""
    g = resid.agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.col("residual") ** 2).alias("ssr"),
                  F.var_pop("label").alias("var_y"))
    return g.select("n", F.sqrt(F.try_divide("ssr", "n")).alias("rmse"),
                    (F.lit(1.0) - F.try_divide("ssr", F.col("var_y") * F.col("n"))).alias("r2"))


def minmax_scale(points: DataFrame, d: int) -> DataFrame:
    """Dense features rescaled with the training minimum and maximum (0.5 for
    a constant feature); test values may fall outside [0, 1]."""
    x = dense(points, d).withColumn("features", array_to_vector("x"))
    scaler = MinMaxScaler(inputCol="features", outputCol="scaled_v").fit(
        x.where(F.col("dataset") == TRAIN))
    return scaler.transform(x).withColumn("scaled", vector_to_array("scaled_v"))


def pca_project(points: DataFrame, d: int, k: int = 5) -> DataFrame:
    """Project min-max-scaled degree-2 terms onto ``k`` principal components
    fitted on the training points."""
    t = expand(points, d)
    train = t.where(F.col("dataset") == TRAIN)
    scaler = MinMaxScaler(inputCol="features", outputCol="scaled").fit(train)
    scaled = scaler.transform(t)
    if k > len(term_names(d)):
        raise ValueError(f"{len(term_names(d))} terms have no {k} components")
    pca = PCA(k=k, inputCol="scaled", outputCol="pca_v").fit(scaled.where(F.col("dataset") == TRAIN))
    return pca.transform(scaled).withColumn("pca", vector_to_array("pca_v"))
