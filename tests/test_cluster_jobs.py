"""Clustering and model jobs on the smallest tables against brute-force NumPy runs."""

from __future__ import annotations

import numpy as np
import pytest

from lotline.plans import clustering, modelling
from lotline.sources.tables import read_table

FEATS = ["latitude", "longitude", "calculatedfinishedsquarefeet"]


def _rows(spark, tiny):
    pdf = (read_table(spark, tiny, "parcels").select("id", *FEATS).dropna()
           .orderBy("id").toPandas())
    return pdf["id"].to_numpy(), pdf[FEATS].to_numpy(float)


def _lloyd(x, c, rounds=300):
    prev = None
    for _ in range(rounds):
        a = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        if prev is not None and (a == prev).all():
            break
        c = np.array([x[a == j].mean(0) if (a == j).any() else c[j] for j in range(len(c))])
        prev = a
    return a, c


def test_fixed_start_lloyd_matches_numpy(spark, tiny):
    ids, x = _rows(spark, tiny)
    lo, hi = x.min(0), x.max(0)
    z = np.where(hi > lo, (x - lo) / np.where(hi > lo, hi - lo, 1), 0.0)
    want, _ = _lloyd(z, z[:5].copy())
    got = dict(clustering.kmeans_lloyd_fixed_start(spark, tiny).select("id", "cluster_index").collect())
    agree = np.mean([got[i] == w for i, w in zip(ids, want)])
    assert agree == 1.0


def test_inertia_curve_matches_numpy(spark, tiny):
    _, x = _rows(spark, tiny)
    got = dict(clustering.kmeans_inertia_curve(spark, tiny).collect())
    for k in (2, 5, 11):
        a, c = _lloyd(x, x[:k].copy())
        assert got[k] == pytest.approx(((x - c[a]) ** 2).sum(), rel=1e-9)


def test_ols_and_baseline_on_the_train_rows(spark, tiny):
    rows = modelling.saved_model_splits(spark, tiny).select("split", *modelling.FEATURES, "logerror").toPandas()
    train = rows[rows.split == "train"]
    X = np.column_stack([np.ones(len(train)), train[modelling.FEATURES].to_numpy(float)])
    coef, *_ = np.linalg.lstsq(X, train.logerror.to_numpy(float), rcond=None)
    got = dict(modelling.ols_error_model(spark, tiny).collect())
    assert [got[t] for t in ["intercept", *modelling.FEATURES]] == pytest.approx(list(coef), rel=1e-6, abs=1e-12)
    base = {r["split"]: r for r in modelling.baseline_mean_error(spark, tiny).collect()}
    mean = train.logerror.mean()
    for split, part in rows.groupby("split"):
        y = part.logerror.to_numpy(float)
        assert base[split]["n"] == len(y)
        assert base[split]["rmse"] == pytest.approx(float(np.sqrt(np.mean((y - mean) ** 2))), rel=1e-12)
        assert base[split]["r2"] == pytest.approx(1 - np.sum((y - mean) ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-9)


def test_kmeans_clusters_is_a_fixed_point_with_ordered_labels(spark, tiny):
    ids, x = _rows(spark, tiny)
    lo, hi = x.min(0), x.max(0)
    z = np.where(hi > lo, (x - lo) / np.where(hi > lo, hi - lo, 1), 0.0)
    labels = dict(clustering.kmeans_clusters(spark, tiny).collect())
    lab = np.array([int(labels[i].split("_")[1]) for i in ids])
    assert sorted(set(lab)) == [0, 1, 2, 3, 4]
    means = np.array([z[lab == j].mean(0) for j in range(5)])
    assert [tuple(m) for m in means] == sorted(tuple(m) for m in means)
    d = ((z[:, None, :] - means[None]) ** 2).sum(-1)
    assert (np.argmin(d, axis=1) == lab).mean() > 0.999
    cent = {r["cluster"]: r for r in clustering.cluster_centroids(spark, tiny).collect()}
    assert sum(r["n"] for r in cent.values()) == len(ids)
    for j in range(5):
        assert cent[f"cluster_{j}"]["latitude"] == pytest.approx(x[lab == j, 0].mean(), rel=1e-12)


def test_overlay_cells_add_up_to_centres(spark, tiny):
    rows = clustering.cluster_overlay(spark, tiny).collect()
    cells = [r for r in rows if r["kind"] == "cell"]
    centres = {r["cluster_index"]: r for r in rows if r["kind"] == "centre"}
    for k, c in centres.items():
        assert sum(r["num_rows"] for r in cells if r["cluster_index"] == k) == c["num_rows"]
    assert all(1 <= r["lat_bin"] <= 50 and 1 <= r["lon_bin"] <= 50 for r in cells)
