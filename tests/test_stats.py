"""Test statistics and p-values against published values for small samples."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.operators import stats
from lotline.operators.stats import Contrast

A = [1, 2, 3, 4, 5]


def _t_tail(t: float, df: int) -> float:
    """Two-sided tail of Student's t by numerical integration of its density."""
    x = np.linspace(abs(t), 400.0, 2_000_001)
    dens = np.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi) \
        * (1 + x * x / df) ** (-(df + 1) / 2)
    return 2 * float(np.trapezoid(dens, x))
B = [2, 4, 6, 8, 10, 12]


@pytest.fixture(scope="module")
def two_groups(spark):
    rows = [("a", float(v)) for v in A] + [("b", float(v)) for v in B]
    return spark.createDataFrame(rows, "g string, y double")


def _contrast():
    return [Contrast(("ab",), F.col("g") == "a", F.col("g") == "b")]


def test_levene_median(spark, two_groups):
    r = stats.levene(two_groups, F.col("y"), _contrast(), [("k", "string")]).collect()[0]
    assert r["w"] == pytest.approx(4.230174, rel=1e-6)
    assert (r["df1"], r["df2"]) == (1.0, 9.0)
    assert r["p_value"] == pytest.approx(0.069848, rel=1e-5)


def test_welch(spark, two_groups):
    mom = stats.contrast_moments(two_groups, F.col("y"), _contrast(), [("k", "string")])
    r = stats.welch(mom).collect()[0]
    assert r["t"] == pytest.approx(-2.376354, rel=1e-6)
    assert r["df"] == pytest.approx(6.972256, rel=1e-6)
    assert r["p_value"] == pytest.approx(0.049284, rel=1e-4)


def test_student(spark, two_groups):
    mom = stats.contrast_moments(two_groups, F.col("y"), _contrast(), [("k", "string")])
    r = stats.student(mom).collect()[0]
    assert r["t"] == pytest.approx(-2.215647, rel=1e-6)
    assert r["df"] == 9.0
    assert r["p_value"] == pytest.approx(0.053946, rel=1e-4)


def test_small_or_constant_sides_give_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 2.0)], "g string, y double")
    mom = stats.contrast_moments(df, F.col("y"), _contrast(), [("k", "string")])
    r = stats.welch(mom).collect()[0]
    assert r["t"] is None and r["p_value"] is None and (r["n1"], r["n2"]) == (1, 2)
    const = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0), ("b", 2.0)], "g string, y double")
    r = stats.welch(stats.contrast_moments(const, F.col("y"), _contrast(), [("k", "string")])).collect()[0]
    assert r["t"] is None
    lev = stats.levene(const, F.col("y"), _contrast(), [("k", "string")]).collect()[0]
    assert lev["w"] is None


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (4.0, 4.0, 5.0), (None, 9.0, 5.0), (7.0, None, 5.0)],
                               "x double, y double, c double")
    got = {(r["col_a"], r["col_b"]): r for r in stats.correlation_pairs(df, ["x", "y", "c"]).collect()}
    assert got[("x", "y")]["r"] == pytest.approx(0.928571, rel=1e-5)
    assert got[("x", "y")]["n"] == 3
    assert got[("c", "x")]["r"] is None


def test_correlations_do_not_store_the_rows(spark, monkeypatch):
    df = spark.range(100).selectExpr("1e6 + id AS x", "1e6 + id * id AS y")
    monkeypatch.setattr(type(df), "persist", lambda *_: pytest.fail("the rows were stored"))
    for near in ({"x": 1e6, "y": 1e6}, None):
        row, = stats.correlation_pairs(df, ["x", "y"], near).collect()
        assert row["n"] == 100 and row["r"] == pytest.approx(np.corrcoef(np.arange(100), np.arange(100) ** 2)[0, 1], abs=1e-12)


def test_correlation_t(spark):
    df = spark.createDataFrame([("v", 12, 0.5), ("w", 5, 1.0)], "column_name string, n bigint, r double")
    rows = {r["column_name"]: r for r in stats.correlation_t(df).collect()}
    assert rows["v"]["t"] == pytest.approx(0.5 * (10 / 0.75) ** 0.5)
    assert rows["v"]["p_value"] == pytest.approx(_t_tail(rows["v"]["t"], 10), rel=1e-6)
    assert rows["w"]["t"] is None and rows["w"]["p_value"] is None
