"""Tables behind charts: equal-width histograms of any columns and scatter grids in panels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def extremes(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float] | None]:
    """Smallest and largest value of each column in one pass; None for a column without values."""
    row = df.agg(*[f(c).cast("double").alias(f"{f.__name__}_{i}") for i, c in enumerate(cols) for f in (F.min, F.max)]).first()
    return {c: None if row[2 * i] is None else (row[2 * i], row[2 * i + 1]) for i, c in enumerate(cols)}


def equal_width_bin(col: str, lo: float, hi: float, bins: int) -> Column:
    """Bin 1..bins of a value between ``lo`` and ``hi``: left edges belong to their bin, ``hi`` to the
    last one. With ``lo`` = ``hi`` every value is in bin 1; a missing value has no bin."""
    if lo == hi:
        return F.when(F.col(col).isNotNull(), F.lit(1))
    at = F.floor(F.lit(float(bins)) * (F.col(col).cast("double") - F.lit(lo)) / F.lit(hi - lo)).cast("int") + 1
    return F.when(F.col(col).isNotNull(), F.least(at, F.lit(bins)))


def histograms(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """column_name, bin, lo, hi, num_rows of equal-width bins between each column's extremes.

    Empty bins are listed with 0. A constant column gets a range of 1 around its value; a column without
    values has no bins. All columns are counted in one pass, combined before the shuffle.
    """
    edges, placed = [], []
    for c, ends in extremes(df, cols).items():
        if ends is None:
            continue
        lo, hi = ends if ends[0] < ends[1] else (ends[0] - 0.5, ends[1] + 0.5)
        at = [lo + i * (hi - lo) / bins for i in range(bins)] + [hi]
        edges += [(c, i + 1, at[i], at[i + 1]) for i in range(bins)]
        placed += [F.lit(c), equal_width_bin(c, lo, hi, bins)]
    frame = df.sparkSession.createDataFrame(edges, "column_name string, bin int, lo double, hi double")
    if not placed:
        return frame.withColumn("num_rows", F.lit(0).cast("bigint"))
    counts = (df.select(F.stack(F.lit(len(placed) // 2), *placed)).toDF("column_name", "bin")
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("num_rows")))
    return (frame.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lo", "hi", F.coalesce("num_rows", F.lit(0)).alias("num_rows")))


def scatter_panels(df: DataFrame, y: str, plots: list[tuple[str, str]], colour: str, cells: int = 50) -> DataFrame:
    """Scatter plots of ``y`` against a column, split into panels, as counts and means per grid cell.

    ``plots`` lists (x column, panel column); rows without a panel are left out of that plot. Axes run
    between the extremes of all rows, so that panels compare. Returns x_column, panel_column, panel, the
    ``colour`` group, x_bin, y_bin, num_rows and the mean of ``y``. All plots are made in one pass.
    """
    ends = extremes(df, list(dict.fromkeys([y, *[x for x, _ in plots]])))
    plots = [(x, p) for x, p in plots if ends[x] and ends[y]]
    kind = f"x_column string, panel_column string, panel string, {colour} string, x_bin int, y_bin int, num_rows bigint, mean_{y} double"
    if not plots:
        return df.sparkSession.createDataFrame([], kind)
    points = [F.struct(F.lit(x).alias("x_column"), F.lit(p).alias("panel_column"), F.col(p).alias("panel"),
                       equal_width_bin(x, *ends[x], cells).alias("x_bin")) for x, p in plots]
    keys = ["x_column", "panel_column", "panel", colour, "x_bin", "y_bin"]
    return (df.select(colour, y, equal_width_bin(y, *ends[y], cells).alias("y_bin"), F.inline(F.array(*points)))
            .dropna(subset=["panel", "x_bin", "y_bin"])
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("num_rows"), F.avg(y).alias(f"mean_{y}")))
