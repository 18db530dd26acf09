"""Nearest neighbours against all distances, with crowded points, ties and far-off rows."""

from __future__ import annotations

import numpy as np
import pytest

from lotline.operators import neighbours
from lotline.operators.neighbours import nearest_rows
from lotline.operators.relational import materialize


@pytest.mark.parametrize("features", [["x", "y"], ["x"], []])
def test_nearest_rows_match_all_distances(spark, features):
    rng = np.random.default_rng(5)
    points = np.vstack([rng.normal(size=(150, 2)), np.zeros((40, 2)), rng.integers(0, 3, (60, 2)), [[400.0, -90.0]]])
    table = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "id int, x double, y double")
    got = nearest_rows(spark, table.where("id % 3 = 0 or id = 250"), table.where("id % 3 = 1"), "id", features, 4).collect()
    places = points[:, [["x", "y"].index(f) for f in features]]
    want = set()
    for i in (i for i in range(len(points)) if i % 3 == 0 or i == 250):
        near = sorted((float(np.sqrt(((places[i] - places[j]) ** 2).sum())), j) for j in range(1, len(points), 3))[:4]
        want |= {(i, rank, j) for rank, (_, j) in enumerate(near, 1)}
    assert {(r.id, r.rank, r.other) for r in got} == want and len(got) == len(want)


def test_fewer_others_than_asked_for(spark):
    rows = spark.createDataFrame([(1, 0.0), (2, 50.0)], "id int, x double")
    assert nearest_rows(spark, rows, rows.where("id = 2"), "id", ["x"], 5).count() == 2
    assert nearest_rows(spark, rows, rows.where("id = 3"), "id", ["x"], 5).count() == 0
    assert nearest_rows(spark, rows.where("id = 3"), rows, "id", ["x"], 5).count() == 0


def test_only_rows_without_neighbours_are_copied(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(neighbours, "materialize", lambda s, df, purpose: plans.append(df._jdf.queryExecution().optimizedPlan()) or materialize(s, df, purpose))
    table = spark.range(60).selectExpr("id", "double(id * id % 17) AS x", "double(id % 11) AS y")
    assert nearest_rows(spark, table.where("id % 4 = 0"), table.where("id % 4 > 0"), "id", ["x", "y"], 3).count() == 45

    def steps(plan):
        return [plan] + [s for i in range(plan.children().size()) for s in steps(plan.children().apply(i))]

    copied = [s.child().output().mkString(" ") for plan in plans for s in steps(plan) if s.nodeName() == "Generate"]
    assert copied and not any("other#" in columns for columns in copied)
