"""Histograms and scatter panels against pandas, on hand-built rows and on the analysed table."""

from __future__ import annotations

import numpy as np
import pytest

from lotline.operators.plots import histograms, scatter_panels
from lotline.plans import explore, modelling


def test_histogram_edges_constant_and_missing(spark):
    df = spark.createDataFrame([(float(v), 7, None) for v in range(11)] + [(None, 7, None)], "a double, b int, c double")
    got = {(r["column_name"], r["bin"]): r for r in histograms(df, ["a", "b", "c"]).collect()}
    assert [got["a", b]["num_rows"] for b in range(1, 11)] == [1] * 9 + [2]
    assert (got["a", 1]["lo"], got["a", 10]["hi"]) == (0.0, 10.0)
    assert (got["b", 1]["lo"], got["b", 1]["num_rows"], got["b", 6]["num_rows"]) == (6.5, 0, 12)
    assert not any(name == "c" for name, _ in got)
    assert histograms(df.limit(0), ["a"]).count() == 0


def test_panels_share_axes_and_drop_rows_without_a_panel(spark):
    rows = [("k", "p", 0.0, 0.0), ("k", "p", 10.0, 1.0), ("k", "q", 10.0, 0.5), ("k", None, 20.0, 0.0)]
    df = spark.createDataFrame(rows, "g string, panel string, x double, y double")
    got = {(r["panel"], r["x_bin"], r["y_bin"]): r["num_rows"] for r in scatter_panels(df, "y", [("x", "panel")], "g", 4).collect()}
    assert got == {("p", 1, 1): 1, ("p", 3, 4): 1, ("q", 3, 3): 1}
    assert scatter_panels(df.limit(0), "y", [("x", "panel")], "g").count() == 0


def _bins(values, lo, hi, n):
    return np.minimum(np.floor(n * (values - lo) / (hi - lo)).astype(int) + 1, n)


def test_error_panels_equal_pandas(spark, tiny):
    train = modelling.saved_model_splits(spark, tiny).where("split = 'train'").toPandas()
    got = explore.error_scatter_panels(spark, tiny).toPandas()
    for plot, part in got.groupby(["x_column", "panel_column"]):
        if plot[1] == "month_bin":
            assert part["num_rows"].sum() == len(train)
    train["panel"] = "(" + (3 * ((train["transactiondate"].str[5:7].astype(int) - 1) // 3)).astype(str)
    train["x_bin"] = _bins(train["tax_value"], train["tax_value"].min(), train["tax_value"].max(), 50)
    train["y_bin"] = _bins(train["logerror"], train["logerror"].min(), train["logerror"].max(), 50)
    want = train.groupby(["panel", "county", "x_bin", "y_bin"])["logerror"].agg(["size", "mean"])
    part = got[(got["x_column"] == "tax_value") & (got["panel_column"] == "month_bin")]
    part = part.assign(panel=part["panel"].str.split(",").str[0]).set_index(["panel", "county", "x_bin", "y_bin"]).loc[want.index]
    assert len(part) == len(want) and (part["num_rows"] == want["size"]).all()
    assert part["mean_logerror"].to_numpy() == pytest.approx(want["mean"].to_numpy())


def test_analysed_table_histograms_hold_every_row(spark, tiny):
    rows = modelling.wrangle_clean(spark, tiny).toPandas()
    got = explore.analysed_table_histograms(spark, tiny).toPandas()
    assert (got.groupby("column_name")["num_rows"].sum() == len(rows)).all()
    assert "transactiondate" in set(got["column_name"]) and "id" not in set(got["column_name"])
    sizes = rows["sq_footage"]
    want = np.bincount(_bins(sizes, sizes.min(), sizes.max(), 10), minlength=11)[1:]
    assert got[got["column_name"] == "sq_footage"].sort_values("bin")["num_rows"].tolist() == want.tolist()


def test_correlations_equal_pandas(spark, tiny):
    cols = ["logerror", *explore._feature_columns(spark, tiny)]
    rows = explore._sales(spark, tiny, cols[1:]).select(*cols).toPandas().astype(float)
    want = rows.corr()
    for r in explore.correlation_matrix(spark, tiny).collect():
        a, b = rows[r["col_a"]], rows[r["col_b"]]
        both = a.notna() & b.notna()
        assert r["n"] == both.sum()
        if r["n"] < 2 or a[both].nunique() == 1 or b[both].nunique() == 1:
            assert r["r"] is None
        else:
            assert r["r"] == pytest.approx(want.loc[r["col_a"], r["col_b"]], abs=1e-8)
