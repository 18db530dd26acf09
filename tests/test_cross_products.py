"""Regressions from cross products, and the jobs on them, against NumPy fits on the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.operators.cross_products import CrossProducts, add_features, cross_products
from lotline.plans import clustering, modelling
from lotline.sources.tables import read_table

COLUMNS = ["a", "b", "c", "twice_a", "one", "y"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    a, b, c = rng.normal(34e6, 2e5, 900), rng.integers(1, 6, 900), rng.normal(0, 1e-3, 900)
    y = 3e-7 * a + 0.02 * b + rng.normal(0, 0.1, 900)
    return np.column_stack([a, b, c, 2 * a + 1e3 * b, np.full(900, 7.5), y])


@pytest.fixture(scope="module")
def sums(spark, rows):
    data = [("fit" if k % 3 else "test", *map(float, r)) for k, r in enumerate(rows)]
    data += [("fit", None, *map(float, rows[0][1:])), (None, *map(float, rows[0]))]
    return cross_products(spark.createDataFrame(data, "part string, " + ", ".join(f"{c} double" for c in COLUMNS)).repartition(3), COLUMNS, "part")


def lstsq(rows, features):
    x = np.column_stack([np.ones(len(rows)), rows[:, [COLUMNS.index(f) for f in features]]])
    return np.linalg.lstsq(x, rows[:, -1], rcond=None)[0]


def rmse(rows, features, weights):
    x = np.column_stack([np.ones(len(rows)), rows[:, [COLUMNS.index(f) for f in features]]])
    return float(np.sqrt(np.mean((rows[:, -1] - x @ weights) ** 2)))


def test_group_fits_equal_numpy(rows, sums):
    fitted, test = rows[np.arange(900) % 3 > 0], rows[::3]
    assert sums["fit"].n == 600 and sums["test"].n == 300 and sums[None].n == 1
    for features in ([], ["a"], ["c", "b"], ["a", "b", "c"]):
        fit, want = sums["fit"].fit(features, "y"), lstsq(fitted, features)
        assert [fit.intercept, *fit.coefficients] == pytest.approx(list(want), rel=1e-6)
        assert sums["test"].rmse(fit, "y") == pytest.approx(rmse(test, features, want), rel=1e-9)
    both, want = sums["fit"] + sums["test"], np.cov(rows.T, bias=True) * 900
    assert both.products == pytest.approx(want, rel=1e-6, abs=1e-6 * abs(want).max() ** .5)


def test_dependent_features_are_noticed(sums):
    fit = sums["fit"]
    assert fit.fit(["a", "b", "twice_a"], "y") is None and fit.fit(["one"], "y") is None and sums[None].fit(["a"], "y") is None
    assert fit.fit(["a", "twice_a"], "y") is not None


def test_features_are_added_as_a_plain_search_does(rows, sums):
    fitted, test, chosen, errors = rows[np.arange(900) % 3 > 0], rows[::3], [], []
    best = rmse(test, [], lstsq(fitted, []))
    while True:
        errors.append(best)
        left = [f for f in ("a", "b", "c", "twice_a") if f not in chosen and not {"a", "b", "twice_a"} <= {f, *chosen}]
        error, name = min(((round(rmse(test, [*chosen, f], lstsq(fitted, [*chosen, f])), 9), f) for f in left), default=(np.inf, ""))
        if error >= round(best, 9):
            break
        best, chosen = error, [*chosen, name]
    steps = add_features(sums["fit"], sums["test"], COLUMNS[:-1], "y")
    assert [s[1] for s in steps] == pytest.approx(errors, abs=1e-8)
    assert steps[-1][0].features == chosen


def test_no_rows(spark):
    assert cross_products(spark.createDataFrame([], "part string, x double"), ["x"], "part") == {}


def numpy_splits(spark, folder, features):
    rows = modelling.saved_model_splits(spark, folder).select("id", "split", *features, "logerror").toPandas()
    return {s: part for s, part in rows.groupby("split")}


def error_of(train, other, features):
    x, z = (np.column_stack([np.ones(len(p)), (p[features] - train[features].mean()) / train[features].std()]) for p in (train, other))
    w = np.linalg.lstsq(x, train["logerror"], rcond=None)[0]
    return float(np.sqrt(np.mean((other["logerror"] - z @ w) ** 2)))


def test_selected_features_on_the_train_rows(spark, tiny):
    parts = numpy_splits(spark, tiny, modelling.CANDIDATE_FEATURES)
    rows = sorted(modelling.select_error_features(spark, tiny).collect())
    chosen = [r.feature for r in rows][1:]
    assert rows[0].feature is None and [r.step for r in rows] == list(range(len(rows)))
    for k, r in enumerate(rows):
        assert r.rmse_validate == pytest.approx(error_of(parts["train"], parts["validate"], chosen[:k]), rel=1e-9)
        if k:
            others = [error_of(parts["train"], parts["validate"], [*chosen[:k - 1], f]) for f in modelling.CANDIDATE_FEATURES if f not in chosen[:k]]
            assert r.rmse_validate < rows[k - 1].rmse_validate and all(r.rmse_validate <= e * (1 + 1e-9) for e in others)
        assert (r.rmse_test is None) == (k < len(rows) - 1)
    assert rows[-1].rmse_test == pytest.approx(error_of(parts["train"], parts["test"], chosen), rel=1e-9)


def test_cluster_models_equal_numpy_fits(spark, tiny):
    parts = numpy_splits(spark, tiny, modelling.FEATURES)
    cluster = dict(clustering.kmeans_lloyd_fixed_start(spark, tiny).select("id", "cluster_index").collect())
    train, validate = (parts[s].assign(cluster=parts[s]["id"].map(cluster)) for s in ("train", "validate"))
    rows = {r.cluster: r for r in clustering.cluster_error_models(spark, tiny).collect()}
    squares = 0.0
    for k, own in validate.groupby("cluster"):
        r, fitted = rows.pop(f"cluster_{k}"), train[train.cluster == k]
        x = np.column_stack([np.ones(len(fitted)), (fitted[modelling.FEATURES] - train[modelling.FEATURES].mean()) / train[modelling.FEATURES].std()])
        unique = len(fitted) and np.linalg.matrix_rank(x) == x.shape[1]
        want = error_of(fitted if unique else train, own, modelling.FEATURES)
        assert (r.n_train, r.n_validate) == (len(fitted), len(own))
        assert r.rmse_cluster == pytest.approx(want, rel=1e-6)
        assert r.rmse_overall == pytest.approx(error_of(train, own, modelling.FEATURES), rel=1e-8)
        squares += r.rmse_cluster ** 2 * r.n_validate
    assert set(rows) == {"all"} and rows["all"].n_validate == len(validate)
    assert rows["all"].rmse_baseline == pytest.approx(float(np.sqrt(np.mean((validate.logerror - train.logerror.mean()) ** 2))), rel=1e-9)
    assert rows["all"].rmse_cluster == pytest.approx((squares / len(validate)) ** .5, rel=1e-9)


def test_a_cluster_with_few_rows_cannot_be_fitted():
    few = CrossProducts(["x", "z", "y"], 2, np.zeros(3), np.array([[2., 2., 1.], [2., 2., 1.], [1., 1., 3.]]))
    assert few.fit(["x", "z"], "y") is None and few.fit(["x"], "y").coefficients == [0.5]


def test_scores_of_homes_sold_or_not(spark, odd):
    fit = dict(modelling.ols_error_model(spark, odd).collect())
    scores = {r.id: r for r in modelling.score_parcels(spark, odd).collect()}
    homes = {r.id: r for r in modelling.single_unit_homes(read_table(spark, odd, "parcels")).collect()}
    assert set(scores) == set(homes) and any(s.predicted_logerror is None for s in scores.values())
    for k, h in homes.items():
        if h.latitude is None or h.longitude is None:
            assert scores[k].predicted_logerror is None
            continue
        want = fit["intercept"] + sum(fit[t] * h[c] for t, c in zip(modelling.FEATURES, [
            "calculatedfinishedsquarefeet", "bedroomcnt", "bathroomcnt", "latitude", "longitude"]))
        assert scores[k].predicted_logerror == pytest.approx(want, abs=1e-9)


def test_pick_per_key(spark):
    from lotline.operators.relational import pick_per_key
    df = spark.createDataFrame([(1, 7, None, "a"), (2, 7, 5.0, "b"), (3, 7, 5.0, "c"), (4, 8, None, "d"), (5, None, 1.0, "e")],
                               "id long, k long, year double, other string")
    assert sorted(r.other for r in pick_per_key(df, "k", ["year"], "id").collect()) == ["c", "d", "e"]
    assert sorted(r.other for r in pick_per_key(df, "k", ["year"], "id", keep="first").collect()) == ["a", "d", "e"]
    assert pick_per_key(df.filter(F.lit(False)), "k", [], "id").count() == 0
