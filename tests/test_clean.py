"""Sparsity rules, fills, IQR fences, code mapping and bins on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotline.functions.codes import AREA_EDGES, county, cut
from lotline.operators import clean, profile


def test_outliers_refit_column_by_column(spark):
    a = [1, 2, 3, 4, 5, 6, 7, 100]
    b = [10, 11, 12, 13, 14, 15, 21, 1000]
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(zip(a, b))], "id int, a double, b double")
    kept = clean.remove_outliers_iqr(df, ["a", "b"], k=1.5)
    assert kept.count() == 6


def test_zero_iqr_removes_everything_and_null_drops(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (5.0,), (9.0,), (None,)], "x double")
    assert clean.remove_outliers_iqr(df, ["x"], k=2.99).count() == 0
    assert clean.remove_outliers_iqr(df, ["x"], k=2.99, inclusive=True).count() == 4


def test_fences_from_reference_column(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 50.0), (3.0, 2.0), (4.0, None)], "ref double, x double")
    # Fences from ref (q1 1.75, q3 3.25, k 1): (0.25, 4.75); x = 50 and NULL drop out.
    assert clean.remove_outliers_iqr(df, ["x"], k=1.0, fence_col="ref").count() == 2


def test_sparse_threshold_rounds_half_to_even(spark):
    df = spark.createDataFrame([(i, None if i < 3 else 1.0) for i in range(5)], "id int, x double")
    rep = {r["column_name"]: r for r in clean.sparse_column_report(df, 0.5).collect()}
    assert rep["x"]["threshold"] == 2 and rep["x"]["kept"] is True


def test_handle_missing_values_keeps_keys(spark):
    rows = [(1, None, None, 1.0), (2, 1.0, None, 1.0), (3, 1.0, None, None), (4, 1.0, 2.0, 1.0)]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double")
    out = clean.handle_missing_values(df, 0.5, 0.75, keys=["id"])
    assert out.columns == ["id", "a", "c"]
    assert sorted(r["id"] for r in out.collect()) == [2, 4]


def test_fill_constants_and_median(spark):
    df = spark.createDataFrame([(1, None, None), (2, 4.0, "x"), (3, 1.0, None), (4, 2.0, None), (5, 10.0, None)],
                               "id int, v double, t string")
    filled = clean.fill_median(df, ["v"]).orderBy("id").collect()
    assert filled[0]["v"] == 3.0
    const = clean.fill_constants(df, {"t": "None"}).orderBy("id").collect()
    assert [r["t"] for r in const] == ["None", "x", "None", "None", "None"]
    with pytest.raises(ValueError):
        clean.fill_constants(df, {"missing": 1})


def test_county_and_cut(spark):
    df = spark.createDataFrame([(6037.0,), (6059.0,), (6111.0,), (None,)], "fips double")
    assert [r[0] for r in df.select(county("fips")).collect()] == ["Los Angeles", "Orange", "Ventura", "Ventura"]
    areas = spark.createDataFrame([(0.0,), (1000.0,), (1000.5,), (10000.0,), (10001.0,), (None,)], "a double")
    got = [r[0] for r in areas.select(cut("a", AREA_EDGES)).collect()]
    assert got == [None, "(0, 1000]", "(1000, 2000]", "(4000, 10000]", None, None]


def test_binned_counts_lower_first_edge(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)], "x double")
    rows = profile.value_counts_binned(df, ["x"]).orderBy("bin").collect()
    assert [r["num_rows"] for r in rows] == [2, 1, 1, 1, 1, 1, 1, 1, 1, 1]
    assert rows[0]["lo"] == pytest.approx(-0.01)
    const = profile.value_counts_binned(spark.createDataFrame([(0.0,), (0.0,)], "x double"), ["x"]).collect()
    assert sum(r["num_rows"] for r in const) == 2


def test_nulls_by_row_distribution(spark):
    df = spark.createDataFrame([(1, None, None), (2, 1.0, None), (3, 1.0, 1.0), (4, 2.0, 2.0)], "id int, a double, b double")
    got = {r["num_cols_missing"]: r["num_rows"] for r in profile.nulls_by_row(df).collect()}
    assert got == {2: 1, 1: 1, 0: 2}
