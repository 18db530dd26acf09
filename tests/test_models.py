"""Regression fits against closed forms computed with NumPy, and the error metrics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.operators.models import fit_lasso, fit_ols, fit_polynomial, fit_ridge, metrics

FEATS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(3)
    n = 800
    X = np.column_stack([rng.normal(1800, 600, n), rng.integers(1, 6, n), rng.normal(34e6, 3e5, n)])
    y = 0.02 + 2e-6 * X[:, 0] + 0.004 * X[:, 1] + 3e-8 * X[:, 2] - 1.0 + rng.normal(0, 0.1, n)
    rows = [tuple(map(float, r)) + (float(t),) for r, t in zip(X, y)]
    return spark.createDataFrame(rows, "a double, b double, c double, y double"), X, y


def test_ols_matches_lstsq(data):
    df, X, y = data
    fit = fit_ols(df, FEATS, "y")
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(y)), X]), y, rcond=None)
    assert fit.intercept == pytest.approx(coef[0], rel=1e-6)
    assert fit.coefficients == pytest.approx(list(coef[1:]), rel=1e-6)


def test_ridge_matches_closed_form(data):
    df, X, y = data
    fit = fit_ridge(df, FEATS, "y", alpha=1.0)
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc / len(y) + np.eye(3), Xc.T @ yc / len(y))
    assert fit.coefficients == pytest.approx(list(w), rel=1e-8)
    assert fit.intercept == pytest.approx(y.mean() - X.mean(0) @ w, rel=1e-8)


def test_lasso_matches_coordinate_descent(data):
    df, X, y = data
    alpha = 1.0
    fit = fit_lasso(df, FEATS, "y", alpha)
    Xc, yc = X - X.mean(0), y - y.mean()
    C, c = Xc.T @ Xc / len(y), Xc.T @ yc / len(y)
    w = np.zeros(3)
    for _ in range(20000):
        for j in range(3):
            rho = c[j] - C[j] @ w + C[j, j] * w[j]
            w[j] = np.sign(rho) * max(abs(rho) - alpha, 0.0) / C[j, j]
    assert fit.coefficients == pytest.approx(list(w), rel=1e-4, abs=1e-12)


def test_polynomial_invariant_to_affine_rescaling(spark, data):
    df, X, y = data
    terms, predict = fit_polynomial(df, FEATS, "y", 2)
    assert terms == 9
    moved = df.withColumn("c", F.col("c") / 1e6 - 30).withColumn("a", F.col("a") * 3 + 7)
    _, predict2 = fit_polynomial(moved, FEATS, "y", 2)
    p1 = [r[0] for r in predict(df, "p").select("p").collect()]
    p2 = [r[0] for r in predict2(moved, "p").select("p").collect()]
    assert p1 == pytest.approx(p2, rel=1e-6, abs=1e-9)


def test_metrics_hand_values(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "y double, p double")
    r = metrics(df, "y", "p").collect()[0]
    assert r["rmse"] == pytest.approx(1.0)
    assert r["explained_variance"] == pytest.approx(1.0)
    assert r["r2"] == pytest.approx(-0.5)
