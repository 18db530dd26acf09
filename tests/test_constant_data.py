"""Constant values have no spread, the largest value stays in its bin, and parcels without a key stay."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lotline.operators import features, models, profile, stats
from lotline.operators.stats import Contrast
from lotline.plans import acquire


@pytest.fixture(scope="module")
def constant(spark):
    return spark.range(1003).repartition(7).select("id", F.lit(0.1).alias("y"), (F.col("id") % 3).alias("g"))


def _contrast():
    return [Contrast(("all",), F.col("g") == 0, F.col("g") != 0)]


@pytest.mark.parametrize("test", [stats.welch, stats.student])
def test_mean_tests_are_null(constant, test):
    row = test(stats.contrast_moments(constant, F.col("y"), _contrast(), [("k", "string")])).first()
    assert (row["t"], row["df"], row["p_value"]) == (None, None, None)


def test_levene_is_null(constant):
    row = stats.levene(constant, F.col("y"), _contrast(), [("k", "string")]).first()
    assert (row["w"], row["p_value"]) == (None, None)


def test_scaler_and_explained_variance(constant):
    assert features.fit_standard(constant, ["y"]).params["y"][1] == 1.0
    row = models.metrics(constant.withColumn("p", F.col("y") + F.rand(1)), "y", "p").first()
    assert (row["explained_variance"], row["r2"]) == (None, None)


def test_binned_counts_hold_every_value(spark):
    # Ranges for which adding up tenths ends just below the largest value.
    values = [(0.07 * k, 1.1 * k + 0.3, 49.08 + 0.01 * k) for k in range(1, 200)]
    df = spark.createDataFrame(values, "a double, b double, c double")
    totals = profile.value_counts_binned(df).groupBy("column_name").agg(F.sum("num_rows")).collect()
    assert sorted(tuple(r) for r in totals) == [("a", 199), ("b", 199), ("c", 199)]
    assert profile.binned_edges(0.1, 0.7)[-1] == 0.7


def test_parcels_missing_from_the_key_list_stay(spark, tiny, tmp_path):
    for name in os.listdir(tiny):
        if name != "unique_properties.parquet":
            (tmp_path / name).symlink_to(os.path.join(tiny, name))
    keys = spark.read.parquet(f"{tiny}/unique_properties.parquet")
    keys.filter("parcelid % 2 = 0").write.parquet(str(tmp_path / "unique_properties.parquet"))
    assert acquire.first_sale_frame(spark, str(tmp_path)).count() == acquire.first_sale_frame(spark, tiny).count() > 0
