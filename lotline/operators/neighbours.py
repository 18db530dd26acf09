"""Exact nearest neighbours between two tables, by joins on a grid that grows coarser."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.operators.relational import materialize


def nearest_rows(spark: SparkSession, rows: DataFrame, others: DataFrame, key: str, features: list[str], k: int) -> DataFrame:
    """The ``k`` rows of ``others`` nearest to each row of ``rows``, or all if there are fewer.

    Both tables have ``key`` (unique) and the numeric ``features``, none missing and of similar spread.
    Returns ``key``, rank from 1, other (the neighbour's key) and distance (Euclidean); equal distances
    go by the smaller key.

    A row meets the others in all grid cells that its surroundings touch: everything within a radius, half as
    long as a cell is wide. Its neighbours are final once ``k`` others are nearer than that. Rows without
    enough neighbours go on to a radius twice as long, so crowded places are settled in small cells. Only rows
    still without neighbours are copied to several cells, never the others. Of many others at one point
    only the first ``k`` can ever count.
    """
    at_point = Window.partitionBy(*features).orderBy(key)
    others = materialize(spark, others.select(key, *features).withColumn("__nth", F.row_number().over(at_point))
                         .where(F.col("__nth") <= k).select(F.col(key).alias("other"), *[F.col(f).alias(f"__{f}") for f in features]),
                         "neighbour_points")
    pending = rows.select(key, *features)
    count = others.count()
    ends = pending.unionByName(others.toDF(key, *features)).agg(*[(F.max(f) - F.min(f)).alias(f) for f in features], F.lit(0.0).alias("__none")).first()
    span = max(x or 0.0 for x in ends)
    radius = 2.0 * max(1, count) ** (-1.0 / max(1, len(features)))
    order = Window.partitionBy(key).orderBy("distance", "other")
    squares = [(F.col(f) - F.col(f"__{f}")) * (F.col(f) - F.col(f"__{f}")) for f in features]
    cells = ["__cell", *[f"__c{i}" for i in range(len(features))]]
    found = []
    while True:
        last = radius > span
        width = 2 * radius
        placed = others.select("*", F.lit(0).alias("__cell"), *[F.floor(F.col(f"__{f}") / width).alias(f"__c{i}") for i, f in enumerate(features)])
        near = pending.withColumn("__cell", F.lit(0))
        for i, f in enumerate(features):
            near = near.withColumn(f"__c{i}", F.explode(F.sequence(F.floor((F.col(f) - radius) / width), F.floor((F.col(f) + radius) / width))))
        pairs = near.join(placed, cells).select(key, "other", F.sqrt(reduce(lambda a, b: a + b, squares, F.lit(0.0))).alias("distance"))
        if not last:
            # A little less than the radius, since cell borders are rounded.
            pairs = pairs.where(F.col("distance") < radius * (1 - 1e-9))
        ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(key, "rank", "other", "distance")
        if last:
            return reduce(DataFrame.unionByName, found, materialize(spark, ranked, "neighbours"))
        enough = F.count(F.lit(1)).over(Window.partitionBy(key)) == k
        found.append(materialize(spark, ranked.withColumn("__enough", enough).where("__enough").drop("__enough"), "neighbours"))
        pending = materialize(spark, pending.join(found[-1].where("rank = 1").select(key), key, "left_anti"), "rows_without_neighbours")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, found)
        radius *= 2
