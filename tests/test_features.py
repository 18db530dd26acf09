"""Splits and scalers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotline.operators.features import exact_size_split, fit_min_max, fit_standard, hash_split


def test_hash_split_is_repeatable_and_partition_free(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in hash_split(df, ["k"]).collect()}
    b = {r["k"]: r["split"] for r in hash_split(df.repartition(13), ["k"]).collect()}
    assert a == b and len(a) == 5000
    share = sum(1 for v in a.values() if v == "train") / 5000
    assert 0.55 < share < 0.65


def test_exact_sizes(spark):
    df = spark.range(0, 67490).withColumnRenamed("id", "k")
    got = {r["split"]: r["count"] for r in exact_size_split(spark, df, "k").groupBy("split").count().collect()}
    assert got == {"train": 40494, "validate": 13498, "test": 13498}


def test_min_max_and_standard(spark):
    train = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0), (3.0, 4.0)], "x double, c double")
    mm = fit_min_max(train, ["x", "c"])
    out = mm.apply(spark.createDataFrame([(5.0, 4.0), (2.0, None)], "x double, c double")).collect()
    assert (out[0]["x"], out[0]["c"]) == (2.0, 0.0)
    assert out[1]["c"] is None
    back = mm.inverse(mm.apply(train)).collect()
    assert [r["x"] for r in back] == [1.0, 2.0, 3.0]
    st = fit_standard(train, ["x"])
    z = [r["x"] for r in st.apply(train).orderBy("x").collect()]
    assert z == pytest.approx([-1.224745, 0.0, 1.224745], rel=1e-6)


def test_scaler_without_train_values_gives_nulls(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r["x"] for r in fit_min_max(df, ["x"]).apply(df.withColumn("x", F.lit(1.0))).collect()] == [None, None]
