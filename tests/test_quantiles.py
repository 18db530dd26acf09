"""Exact quantiles by bracket narrowing agree with NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.operators.quantiles import Series, exact_quantiles


def test_hand_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    counts, q = exact_quantiles(df, [Series("x", F.col("x"))], [0.25, 0.5, 0.75])
    assert counts["x"] == 4
    assert q["x"] == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}


def test_empty_and_single(spark):
    df = spark.createDataFrame([(1, None), (2, 7.0)], "g int, x double")
    counts, q = exact_quantiles(df, [Series("none", F.col("x"), F.col("g") == 1),
                                     Series("one", F.col("x"), F.col("g") == 2)], [0.25, 0.5])
    assert counts == {"none": 0, "one": 1}
    assert q["none"][0.5] is None and q["one"][0.25] == 7.0


@pytest.mark.parametrize("accuracy,max_inside", [(10000, 20000), (50, 30)])
def test_groups_ties_and_narrowing(spark, accuracy, max_inside):
    rng = np.random.default_rng(7)
    n = 5000
    groups = rng.integers(0, 3, n)
    values = np.where(rng.random(n) < 0.3, np.round(rng.normal(0, 1, n), 1), rng.standard_cauchy(n))
    rows = [(int(g), float(v)) for g, v in zip(groups, values)]
    df = spark.createDataFrame(rows, "g int, x double").repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    series = [Series(g, F.col("x"), F.col("g") == g) for g in range(3)]
    counts, q = exact_quantiles(df, series, probs, accuracy=accuracy, max_inside=max_inside)
    for g in range(3):
        mine = values[groups == g]
        assert counts[g] == len(mine)
        for p in probs:
            assert q[g][p] == pytest.approx(float(np.quantile(mine, p)), rel=1e-12, abs=1e-12)
