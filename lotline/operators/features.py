"""Splits and scalers. Fitted steps have a fit half that returns small parameters and an apply half
that is plain column arithmetic, so training statistics are reused on every split."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.hashing import SPLIT_SEED, split_label, unit_hash
from lotline.operators.relational import global_positions
from lotline.operators.stats import exact_variance


def hash_split(df: DataFrame, keys: list[str], seed: int = SPLIT_SEED, train: float = 0.6,
               validate: float = 0.8, col: str = "split") -> DataFrame:
    """Label rows train / validate / test from a hash of their keys: repeatable, independent of
    partitioning and order, and adding rows never moves existing ones."""
    return df.withColumn(col, split_label(unit_hash(*keys, seed=seed), train, validate))


def exact_size_split(spark: SparkSession, df: DataFrame, key: str, seed: int = SPLIT_SEED,
                     first: float = 0.8, second: float = 0.75, col: str = "split") -> DataFrame:
    """Split with the exact sizes of an 80/20 split followed by a 75/25 split of the first part.

    Rows are ordered by their key hash (then key) and cut at floor(0.75 floor(0.8 n)) and
    floor(0.8 n). Positions come from a range-partitioned sort, not a single-partition window.
    """
    n = df.count()
    a = math.floor(first * n)
    t = math.floor(second * a)
    pos = global_positions(spark, df.withColumn("__u", unit_hash(key, seed=seed)),
                           [F.col("__u").asc(), F.col(key).asc()], "__pos")
    return (pos.withColumn(col, F.when(F.col("__pos") <= t, "train")
                           .when(F.col("__pos") <= a, "validate").otherwise("test"))
            .drop("__u", "__pos"))


@dataclass
class ScalerParams:
    """Per column (offset, scale): scaled = (x - offset) / scale; None offsets give all-NULL columns."""

    params: dict[str, tuple[float | None, float]]

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: ((F.col(c).cast("double") - F.lit(o)) / F.lit(s)) if o is not None
                               else F.lit(None).cast("double") for c, (o, s) in self.params.items()})

    def inverse(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: (F.col(c) * F.lit(s) + F.lit(o)) if o is not None
                               else F.lit(None).cast("double") for c, (o, s) in self.params.items()})

    def frame(self, spark: SparkSession) -> DataFrame:
        """The parameters as a small frame (column_name, offset, scale)."""
        return spark.createDataFrame([(c, o, float(s)) for c, (o, s) in self.params.items()],
                                     "column_name string, offset double, scale double")


def fit_min_max(df: DataFrame, cols: list[str]) -> ScalerParams:
    """Min-max parameters: offset = min, scale = max - min (1 for a constant column)."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)]).collect()[0]
    out = {}
    for i, c in enumerate(cols):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        out[c] = (lo, (hi - lo) if lo is not None and hi > lo else 1.0)
    return ScalerParams(out)


def fit_standard(df: DataFrame, cols: list[str]) -> ScalerParams:
    """Standard parameters: offset = mean, scale = population std (1 when it is 0)."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[exact_variance(F.col(c).cast("double"), F.stddev_pop(F.col(c).cast("double"))).alias(f"s{i}") for i, c in enumerate(cols)]).collect()[0]
    out = {}
    for i, c in enumerate(cols):
        m, s = row[f"m{i}"], row[f"s{i}"]
        out[c] = (m, s if m is not None and s and s > 0 else 1.0)
    return ScalerParams(out)


def scale_splits(df: DataFrame, cols: list[str], kind: str = "min_max", split_col: str = "split",
                 fit_on: str = "train") -> tuple[ScalerParams, DataFrame]:
    """Fit a scaler on the rows of one split and apply it to every row; values are not clipped."""
    fit = fit_min_max if kind == "min_max" else fit_standard
    params = fit(df.where(F.col(split_col) == fit_on), cols)
    return params, params.apply(df)
