"""Linear models from stored cross products, without reading the points again.

For each part of the data (a fold, a month) one row holds the number of points,
the mean of every variable and the scatter matrix: sums of products of
deviations from the means.  Rows of several parts merge into that of all their
points, so a model can be fitted, refitted with a new part, penalised or tested
on a part from a few rows.  The last variable is the label.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_ROUNDING = 1e-10
"""Deviations below this share of the mean are rounding errors of a constant."""


class Moments(NamedTuple):
    n: int
    mean: np.ndarray
    scatter: np.ndarray


def cross_products(points: DataFrame, part: Column, variables: list[Column]) -> DataFrame:
    """One row per part: part, n, mean and scatter (by rows), from a single pass that sums on the map side."""
    size = len(variables)
    names = [f"v{i}" for i in range(size)]
    values = points.select(part.alias("part"), *[v.alias(name) for v, name in zip(variables, names)])
    pairs = {(i, j): F.covar_pop(names[i], names[j]) * F.count("*") for i in range(size) for j in range(i, size)}
    return values.groupBy("part").agg(
        F.count("*").alias("n"), F.array(*[F.avg(name) for name in names]).alias("mean"),
        F.array(*[pairs[min(i, j), max(i, j)] for i in range(size) for j in range(size)]).alias("scatter"))


def read_moments(stored: DataFrame) -> dict:
    """The rows of ``cross_products`` by part; there are as many as parts."""
    return {r["part"]: Moments(r["n"], np.array(r["mean"]), np.array(r["scatter"]).reshape(len(r["mean"]), -1)) for r in stored.collect()}


def merged(parts: list[Moments]) -> Moments:
    """The moments of all points of some parts."""
    def add(a: Moments, b: Moments) -> Moments:
        n, gap = a.n + b.n, b.mean - a.mean
        return Moments(n, a.mean + gap * b.n / n, a.scatter + b.scatter + np.outer(gap, gap) * a.n * b.n / n)
    return reduce(add, parts)


def _minimise(cross: np.ndarray, target: np.ndarray, lasso: float, ridge: float, start: np.ndarray) -> np.ndarray:
    """The v with the least v'(cross)v / 2 - target'v + lasso |v| + ridge v'v / 2, by coordinate descent.

    Once descent has found which coefficients are zero and the others' signs,
    these follow from linear equations.
    """
    v = start.copy()
    for _ in range(1000):
        for _ in range(50):
            for j in range(len(v)):
                rest = target[j] - cross[j] @ v + cross[j, j] * v[j]
                v[j] = np.sign(rest) * max(abs(rest) - lasso, 0) / (cross[j, j] + ridge)
        used = v != 0
        exact = np.zeros(len(v))
        exact[used] = np.linalg.lstsq(cross[np.ix_(used, used)] + ridge * np.eye(used.sum()), target[used] - lasso * np.sign(v[used]))[0]
        if (np.sign(exact) == np.sign(v)).all() and (np.abs(target - cross @ exact)[~used] <= lasso + 1e-12).all():
            return exact
    return v


def elastic_net_path(moments: Moments, strengths: list[float], l1_share: float) -> dict[float, tuple[float, np.ndarray]]:
    """Intercept and coefficients for each penalty strength, each fit starting from that of the next stronger one.

    Variables and label are measured in their standard deviations, as in
    ``regression.fit``; a variable that does not vary gets coefficient 0.
    """
    deviation = np.sqrt(np.maximum(np.diag(moments.scatter), 0) / moments.n)
    deviation[deviation <= _ROUNDING * np.abs(moments.mean)] = 0
    spread, of_label = deviation[:-1], deviation[-1]
    fits, varies = {}, spread > 0
    scale = np.where(varies, spread, 1)
    cross = moments.scatter[:-1, :-1][np.ix_(varies, varies)] / moments.n / np.outer(scale[varies], scale[varies])
    target = moments.scatter[:-1, -1][varies] / moments.n / scale[varies] / (of_label or 1)
    v = np.zeros(int(varies.sum()))
    for strength in sorted(strengths, reverse=True):
        weights = np.zeros(len(spread))
        if of_label > 0 and len(v):
            if strength:
                v = _minimise(cross, target, l1_share * strength / of_label, (1 - l1_share) * strength / of_label, v)
            else:
                v = np.linalg.lstsq(cross, target)[0]
            weights[varies] = v * of_label / scale[varies]
        fits[strength] = float(moments.mean[-1] - weights @ moments.mean[:-1]), weights
    return fits


def squared_error(moments: Moments, intercept: float, weights: np.ndarray) -> float:
    """Sum of squared residuals of a model over the points of ``moments``."""
    residual = np.append(-weights, 1.0)
    return float(residual @ moments.scatter @ residual + moments.n * (residual @ moments.mean - intercept) ** 2)


def cross_validated(folds: dict, strengths: list[float], l1_share: float) -> dict[float, float]:
    """Root mean squared error of each strength, where every fold is predicted by a model of the others;
    NaN with fewer than two folds."""
    if len(folds) < 2:
        return dict.fromkeys(strengths, float("nan"))
    squares = dict.fromkeys(strengths, 0.0)
    for held_out, moments in folds.items():
        for strength, fit in elastic_net_path(merged([m for f, m in folds.items() if f != held_out]), strengths, l1_share).items():
            squares[strength] += squared_error(moments, *fit)
    n = sum(m.n for m in folds.values())
    return {strength: float(np.sqrt(max(total, 0) / n)) for strength, total in squares.items()}
