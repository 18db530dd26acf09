"""Per-key selection, ordering and column checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotline.operators.relational import drop_columns, first_per_key, global_positions, latest_per_key


@pytest.fixture(scope="module")
def dated(spark):
    rows = [(1, "k", "2017-01-01"), (2, "k", "2017-03-01"), (3, "k", "2017-03-01"), (4, "j", None)]
    return spark.createDataFrame(rows, "id int, key string, d string").withColumn("d", F.to_date("d"))


def test_latest_keeps_ties_first_keeps_one(dated):
    latest = sorted(r["id"] for r in latest_per_key(dated, "key", "d").collect())
    assert latest == [2, 3]
    first = {r["key"]: r["id"] for r in first_per_key(dated, "key", ["d", "id"]).collect()}
    assert first["k"] == 1


def test_global_positions_equal_a_total_order(spark):
    df = spark.range(0, 3000).select((F.col("id") % 17).alias("g"), F.col("id")).repartition(9)
    order = [F.col("g").desc(), F.col("id").asc()]
    got = {r["id"]: r["pos"] for r in global_positions(spark, df, order).collect()}
    want = {r["id"]: r["pos"] for r in df.withColumn("pos", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_drop_unknown_column_fails(dated):
    with pytest.raises(ValueError, match="nope"):
        drop_columns(dated, ["nope"])


def test_last_per_key_and_unknown_choice(dated):
    last = {r["key"]: r["id"] for r in first_per_key(dated, "key", ["d", "id"], keep="last").collect()}
    assert last == {"k": 3, "j": 4}
    with pytest.raises(ValueError, match="keep"):
        first_per_key(dated, "key", ["d"], keep="middle")
