"""Regression trees with exact splits, grown one level at a time.

Every value that occurs may be a split point. Rows are first summed per group, feature and value; the sums
are then sorted over all tasks and added up in order, so no task needs a whole group, however large. The
driver gets one split per group and level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.operators.relational import materialize

# Sums of the target are exact in this type, so equal splits tie whatever the order of the rows.
EXACT = "decimal(28,18)"


@dataclass
class Group:
    """Rows of a tree that share a prediction, or two groups split at ``feature`` <= ``cut``."""

    mean: float
    feature: str | None = None
    cut: float | None = None
    parts: tuple[Group, Group] | None = None

    def groups(self) -> list[Group]:
        """The groups that are not split, in order."""
        return [self] if self.parts is None else [g for part in self.parts for g in part.groups()]

    def choose(self, values: dict[int, float | int]) -> Column:
        """For each row the value of its group; ``values`` has one for the id() of every group."""
        if self.parts is None:
            return F.lit(values[id(self)])
        low, high = (part.choose(values) for part in self.parts)
        return F.when(F.col(self.feature) <= F.lit(self.cut), low).otherwise(high)

    def predict(self) -> Column:
        """The mean target of the row's group."""
        return self.choose({id(g): g.mean for g in self.groups()})


def _best_splits(rows: DataFrame, features: list[str], target: str, least: int) -> dict[int, tuple]:
    """For each ``group`` the split with the least squared error: feature, cut and the means of both parts."""
    cells = (rows.select("group", F.col(target).cast(EXACT).alias("y"), F.inline(F.array(*[
                F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])))
             .groupBy("group", "feature", "value").agg(F.count("*").alias("n"), F.sum("y").alias("y")))
    # Each task holds one range of the order. Its sums per group and feature start from those of the tasks before.
    ranges = materialize(rows.sparkSession, cells.repartitionByRange("group", "feature", "value")
                         .withColumn("range", F.spark_partition_id()), "tree_cells")
    same = Window.partitionBy("group", "feature")
    earlier = same.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("group", "feature", "range").agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
              .select("group", "feature", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                      F.coalesce(F.sum("y").over(earlier), F.lit(0)).alias("y_before"),
                      F.sum("n").over(same).alias("n_all"), F.sum("y").over(same).alias("y_all")))
    inside = Window.partitionBy("group", "feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    low_n, low_y = F.col("n_before") + F.sum("n").over(inside), F.col("y_before") + F.sum("y").over(inside)
    splits = (ranges.join(F.broadcast(starts), ["group", "feature", "range"])
              .select("group", "feature", "value", low_n.alias("n_low"), (F.col("n_all") - low_n).alias("n_high"),
                      low_y.cast("double").alias("y_low"), (F.col("y_all") - low_y).cast("double").alias("y_high"))
              .filter((F.col("n_low") >= least) & (F.col("n_high") >= least))
              .withColumns({"low": F.col("y_low") / F.col("n_low"), "high": F.col("y_high") / F.col("n_high")}))
    # The squared error falls by n_low * n_high / n * (low - high)^2; n is the same for all splits of a group.
    gain = F.col("n_low").cast("double") * F.col("n_high") * F.pow(F.col("low") - F.col("high"), F.lit(2))
    best = splits.groupBy("group").agg(F.min(F.struct((-gain).alias("order"), "feature", "value", "low", "high")).alias("best"))
    return {r["group"]: tuple(r["best"])[1:] for r in best.collect()}


def grow_tree(train: DataFrame, features: list[str], target: str, levels: int, share: float = 0.05) -> list[Group]:
    """Trees after 0 to ``levels`` rounds, in each of which every group is split in two where it can be.

    A split is ``feature`` <= a value that occurs in the group, chosen for the least squared error around
    both parts' means; ties go to the first feature by name, then the smallest value. Both parts hold at least
    ``share`` of all rows, so there are at most 1 / share groups. Rows with a null or NaN are left out; the
    target must be below 1e10 in size. Without rows there is no tree: the list is empty.
    """
    known = [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in [*features, target]]
    for condition in known:
        train = train.filter(condition)
    n, mean = train.agg(F.count("*"), F.avg(F.col(target).cast("double"))).first()
    if not n:
        return []
    # The smallest whole number of rows that is no less than the share, whatever the product's rounding.
    least = max(1, -int(-round(share * n, 6) // 1))
    trees = [Group(mean)]
    for _ in range(levels):
        tree = trees[-1]
        groups = tree.groups()
        numbered = train.withColumn("group", tree.choose({id(g): k for k, g in enumerate(groups)}))
        splits = _best_splits(numbered.select("group", *features, target), features, target, least)
        trees.append(_split(tree, {id(groups[k]): s for k, s in splits.items()}))
    return trees


def _split(tree: Group, splits: dict[int, tuple]) -> Group:
    """A copy of ``tree`` whose groups named in ``splits`` are split."""
    if tree.parts is not None:
        return Group(tree.mean, tree.feature, tree.cut, tuple(_split(part, splits) for part in tree.parts))
    if id(tree) not in splits:
        return Group(tree.mean)
    feature, cut, low, high = splits[id(tree)]
    return Group(tree.mean, feature, cut, (Group(low), Group(high)))
