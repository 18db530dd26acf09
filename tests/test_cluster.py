"""Lloyd rounds and k-means fixed points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lotline.operators.cluster import _add_up_clusters, fixed_point_clusters, lloyd, nearest


def _blobs(spark, seed=1):
    rng = np.random.default_rng(seed)
    centres = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])
    pts = np.vstack([c + rng.normal(0, 0.5, (100, 2)) for c in centres])
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id int, x double, y double"), pts


def test_lloyd_matches_numpy(spark):
    df, pts = _blobs(spark)
    start = [list(pts[0]), list(pts[1]), list(pts[150])]
    run = lloyd(df, ["x", "y"], {"r": start})["r"]
    c = np.array(start)
    for _ in range(300):
        a = np.argmin(((pts[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        new = np.array([pts[a == j].mean(0) if (a == j).any() else c[j] for j in range(3)])
        if np.allclose(new, c, rtol=0, atol=0):
            break
        c = new
    assert run.converged
    assert np.allclose(np.array(sorted(run.centres)), np.array(sorted(c.tolist())), rtol=1e-12)
    inertia = ((pts - c[a]) ** 2).sum()
    assert abs(run.inertia - inertia) / inertia < 1e-9


def test_fixed_point_each_row_nearest_own_mean(spark):
    df, _ = _blobs(spark, seed=2)
    centres = fixed_point_clusters(df, ["x", "y"], 3)
    assert centres == sorted(centres)
    labelled = df.withColumn("c", nearest(["x", "y"], centres))
    means = {r["c"]: [r["mx"], r["my"]] for r in labelled.groupBy("c").agg(F.avg("x").alias("mx"), F.avg("y").alias("my")).collect()}
    assert np.allclose(np.array([means[j] for j in range(3)]), np.array(centres))
    assert len(means) == 3


def test_features_may_have_any_name(spark):
    df = spark.createDataFrame([(float(k), float(k % 2 * 9), 1.0) for k in range(20)], "a double, run double, c double")
    run = lloyd(df, ["a", "run", "c"], {"x": [[0.0, 0.0, 1.0], [1.0, 9.0, 1.0], [99.0, 99.0, 1.0]]})["x"]
    assert run.converged and run.sizes == [10, 10, 0] and run.centres[2] == [99.0, 99.0, 1.0]


def test_a_task_returns_one_row_of_sums_per_run_and_cluster():
    batch = pa.record_batch([pa.array([1 << 40, 2, 3]), pa.array([0.0, 1.0, 5.0])], names=["tag", "x0"])
    rows = [r for part in _add_up_clusters([np.array([[0.0], [2.0]]), np.array([[4.0]])])(iter([batch, batch])) for r in part.to_pylist()]
    # The point at 1 is as far from both centres and goes to the first.
    assert [tuple(r.values()) for r in rows] == [(0, 0, 4, 2, 4, 2.0, 2.0), (0, 1, 2, 0, 6, 18.0, 10.0), (1, 0, 6, 2, 10, 52.0, 12.0)]
