"""Regression trees and the lasso on cross products against plain searches over the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from lotline.operators.cross_products import cross_products
from lotline.operators.trees import grow_tree
from lotline.plans import modelling


def plain_tree(x, y, names, levels, least):
    """Predictions of the rows after each round, by trying every value of every group."""
    groups, out = [np.arange(len(y))], []
    for level in range(levels + 1):
        predicted = np.empty(len(y))
        for g in groups:
            predicted[g] = y[g].mean()
        out.append(predicted)
        after = []
        for g in groups:
            best = None
            for f in np.argsort(names):
                for cut in np.unique(x[g, f]):
                    low = x[g, f] <= cut
                    if min(low.sum(), (~low).sum()) >= least:
                        error = sum(((p - p.mean()) ** 2).sum() for p in (y[g][low], y[g][~low]))
                        if best is None or error < best[0] - 1e-12:
                            best = error, low
            after += [g] if best is None else [g[best[1]], g[~best[1]]]
        groups = after
    return out


def test_tree_equals_a_plain_search(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 6, 300), rng.normal(0, 1, 300).round(1), np.full(300, 2.0), rng.integers(0, 6, 300)]).astype(float)
    x[:, 3] = -x[:, 0]
    y = (0.3 * x[:, 0] - (x[:, 1] > 0.4) + rng.normal(0, 0.5, 300)).round(4)
    names = ["d", "b", "c", "a"]
    df = spark.createDataFrame([(k, *map(float, r), float(v)) for k, (r, v) in enumerate(zip(x, y))],
                               "k int, d double, b double, c double, a double, y double").repartition(5)
    odd = spark.createDataFrame([(-1, None, 1.0, 1.0, 1.0, 5.0), (-2, 1.0, float("nan"), 1.0, 1.0, 5.0), (-3, 1.0, 1.0, 1.0, 1.0, None)], df.schema)
    trees = grow_tree(df.union(odd), names, "y", 4)
    got = np.array(sorted(df.select("k", *[t.predict().alias(f"p{i}") for i, t in enumerate(trees)]).collect()))[:, 1:].T
    for mine, want in zip(got, plain_tree(x, y, np.array(names), 4, 15), strict=True):
        assert mine == pytest.approx(want, abs=1e-12)
    # a and d split alike, mirrored; the first by name is taken.
    assert "a" in _features(trees[-1]) and "d" not in _features(trees[-1])


def _features(tree):
    return [] if tree.parts is None else [tree.feature, *_features(tree.parts[0]), *_features(tree.parts[1])]


def test_tree_without_rows_or_splits(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0)], "x double, y double")
    assert grow_tree(df.filter("false"), ["x"], "y", 2) == []
    trees = grow_tree(df, ["x"], "y", 2)
    assert [(t.mean, t.parts) for t in trees] == [(3.0, None)] * 3


def test_lasso_meets_its_optimality_conditions(spark):
    rng = np.random.default_rng(5)
    x = rng.normal([1e3, 0, 5], [50, 1e-3, 1], (400, 3))
    x[:, 2] += x[:, 0] / 50
    y = 0.01 * x[:, 0] + 0.2 * x[:, 2] + rng.normal(0, 0.3, 400)
    df = spark.createDataFrame([("t", *map(float, r), 7.0, float(v)) for r, v in zip(x, y)], "part string, a double, b double, c double, one double, y double")
    sums = cross_products(df, ["a", "b", "c", "one", "y"], "part")["t"]
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    for alpha in (0.001, 0.1, 10.0):
        fit = sums.fit_lasso(["a", "b", "c", "one"], "y", alpha)
        assert fit.features == ["a", "b", "c"]
        weights = np.array(fit.coefficients) * x.std(axis=0)
        slope = z.T @ (y - fit.intercept - x @ np.array(fit.coefficients)) / 400
        assert all(s == pytest.approx(alpha * np.sign(w), abs=1e-8) if w else abs(s) <= alpha + 1e-8 for s, w in zip(slope, weights))


def test_tuned_models_on_the_train_rows(spark, tiny):
    rows = modelling.saved_model_splits(spark, tiny).select("split", *modelling.FEATURES, "logerror").toPandas()
    fitted = (rows.split == "train").to_numpy()
    x, y = rows.loc[fitted, modelling.FEATURES].to_numpy(dtype=float), rows.loc[fitted, "logerror"].to_numpy(dtype=float)
    got = {(r.model, r.setting): r for r in modelling.tune_error_models(spark, tiny).collect()}
    assert set(got) == {("lasso", a) for a in (0.0001, 0.0003, 0.001)} | {("tree", float(k)) for k in range(7)}
    for k, p in enumerate(plain_tree(x, y, np.array(modelling.FEATURES), 6, fitted.sum() * 0.05)):
        assert got["tree", k].rmse_train == pytest.approx(np.sqrt(np.mean((y - p) ** 2)), abs=1e-12)
    validate = rows.loc[rows.split == "validate", "logerror"]
    assert got["tree", 0].rmse_validate == pytest.approx(np.sqrt(np.mean((validate - y.mean()) ** 2)), abs=1e-12)
    chosen = [r for r in got.values() if r.selected]
    assert len(chosen) == 1 and chosen[0].rmse_validate <= min(r.rmse_validate for r in got.values()) + 1e-9
    assert [r for r in got.values() if r.rmse_test is not None] == chosen
