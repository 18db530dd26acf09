"""Shapes and laws of report jobs that have no reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotline.operators import stats
from lotline.operators.stats import Contrast
from lotline.plans import explore, modelling
from lotline.plans.sales import sales


def test_bedroom_tests_match_the_operators(spark, tiny):
    got = {r["test"]: r for r in explore.bedroom_error_tests(spark, tiny).collect()}
    s = sales(spark, tiny, ["fips", "bedroomcnt"])
    beds = F.col("bedroomcnt")
    mom = stats.contrast_moments(s, F.col("logerror"), [Contrast(("x",), beds <= 4, beds > 4)], [("k", "string")])
    want = stats.student(mom).collect()[0]
    assert got["student"]["statistic"] == pytest.approx(want["t"])
    assert (got["levene"]["threshold"], got["student"]["threshold"]) == (5, 4)
    assert got["levene"]["n1"] + got["levene"]["n2"] == s.where(beds.isNotNull()).count()


def test_driver_tests_report(spark, tiny):
    rows = explore.explore_driver_tests(spark, tiny).collect()
    keys = {(r["question"], r["contrast"], r["test"]) for r in rows}
    assert ("levene_area_thresholds", "1000", "levene") in keys
    assert ("county_pair_welch", "Los Angeles|Orange", "welch") in keys
    assert ("month_half_tests", "student", "student") in keys
    for r in rows:
        if r["p_value"] is not None:
            assert 0.0 <= r["p_value"] <= 1.0 and r["reject"] == (r["p_value"] < 0.05)
        if r["test"] != "levene":
            assert r["df2"] is None


def test_model_selection_picks_lowest_validation_error(spark, tiny):
    rows = modelling.model_error_selection(spark, tiny).collect()
    assert {r["model"] for r in rows} == {"baseline", "ols", "lasso", "tweedie", "poly2", "poly3"}
    chosen = [r for r in rows if r["selected"]]
    assert len(chosen) == 1
    best = min(rows, key=lambda r: (r["rmse_validate"], r["model"]))
    assert chosen[0]["model"] == best["model"] and chosen[0]["rmse_test"] is not None
