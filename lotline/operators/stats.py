"""Two-sample tests (Welch, Student, median-centred Levene) and Pearson correlations.

Every test reduces the full table to a few moments per cohort in one aggregate pass: all contrasts
of a family are conditional aggregates of the same pass. The statistic, degrees of freedom and
p-value are then column expressions on the small result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.distributions import f_upper_p, t_two_sided_p
from lotline.operators.quantiles import Series, exact_quantiles


@dataclass(frozen=True)
class Contrast:
    """Two cohorts of one table; ``key`` holds the values of the output key columns."""

    key: tuple
    side1: Column
    side2: Column


def exact_variance(value: Column, variance: Column) -> Column:
    """A variance aggregate that is exactly zero for constant values.

    Merging partial variances can leave a tiny remainder instead, which tests would take for spread.
    """
    return F.when(F.min(value) == F.max(value), variance * 0).otherwise(variance)


def _side(value: Column, cond: Column) -> Column:
    return F.when(cond, value.cast("double"))


def value_sums(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Per key, what the mean tests need of its values: n, mean, squares (squared deviations from that
    mean), least and greatest. Keys without values drop out."""
    v = F.col(value).cast("double")
    return (df.where(v.isNotNull()).groupBy(*keys)
            .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("squares"),
                 F.min(v).alias("least"), F.max(v).alias("greatest")))


def summed_contrast_moments(sums: DataFrame, contrasts: list[Contrast], key_schema: list[tuple[str, str]],
                            near: float = 0.0) -> DataFrame:
    """The columns of :func:`contrast_moments`, from rows that hold the sums of many values (:func:`value_sums`).

    ``near`` is a number near the values' mean. It matters only where that mean is far from zero beside
    the values' spread, and then saves digits.
    """
    off, aggs, structs = F.col("mean") - near, [], []
    for i, c in enumerate(contrasts):
        for side, cond in ((1, c.side1), (2, c.side2)):
            aggs += [F.sum(F.when(cond, F.col("n"))).alias(f"n{side}_{i}"), F.sum(F.when(cond, F.col("n") * off)).alias(f"s{side}_{i}"),
                     F.sum(F.when(cond, F.col("squares") + F.col("n") * off * off)).alias(f"q{side}_{i}"),
                     (F.min(F.when(cond, F.col("least"))) == F.max(F.when(cond, F.col("greatest")))).alias(f"same{side}_{i}")]
        fields = [F.lit(k).cast(t).alias(name) for k, (name, t) in zip(c.key, key_schema)]
        for side in (1, 2):
            n, s, q = (F.col(f"{x}{side}_{i}") for x in "nsq")
            spread = F.when(F.col(f"same{side}_{i}"), 0.0).otherwise(F.greatest(q - s * s / n, F.lit(0.0)))
            fields += [F.coalesce(n, F.lit(0)).cast("long").alias(f"n{side}"), (near + s / n).alias(f"mean{side}"),
                       F.when(n > 1, spread / (n - 1)).alias(f"var{side}")]
        structs.append(F.struct(*fields))
    return sums.agg(*aggs).select(F.inline(F.array(*structs)))


def contrast_moments(df: DataFrame, value: Column, contrasts: list[Contrast], key_schema: list[tuple[str, str]],
                     values2: list[Column] | None = None, values1: list[Column] | None = None) -> DataFrame:
    """key columns, n1, mean1, var1, n2, mean2, var2 (sample variances) of each contrast, from one pass.

    ``values1`` / ``values2`` optionally give a per-contrast value expression for each side.
    """
    aggs, structs = [], []
    for i, c in enumerate(contrasts):
        v1 = values1[i] if values1 else value
        v2 = values2[i] if values2 else value
        s1, s2 = _side(v1, c.side1), _side(v2, c.side2)
        aggs += [F.count(s1).alias(f"n1_{i}"), F.avg(s1).alias(f"m1_{i}"), exact_variance(s1, F.var_samp(s1)).alias(f"v1_{i}"),
                 F.count(s2).alias(f"n2_{i}"), F.avg(s2).alias(f"m2_{i}"), exact_variance(s2, F.var_samp(s2)).alias(f"v2_{i}")]
        keys = [F.lit(k).cast(t).alias(n) for k, (n, t) in zip(c.key, key_schema)]
        structs.append(F.struct(*keys, F.col(f"n1_{i}").alias("n1"), F.col(f"m1_{i}").alias("mean1"),
                                F.col(f"v1_{i}").alias("var1"), F.col(f"n2_{i}").alias("n2"),
                                F.col(f"m2_{i}").alias("mean2"), F.col(f"v2_{i}").alias("var2")))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def _enough() -> Column:
    return (F.col("n1") >= 2) & (F.col("n2") >= 2)


def welch(moments: DataFrame) -> DataFrame:
    """Add Welch's t, Welch-Satterthwaite df and the two-sided p-value."""
    a = F.col("var1") / F.col("n1")
    b = F.col("var2") / F.col("n2")
    ok = _enough() & ((F.col("var1") > 0) | (F.col("var2") > 0))
    t = F.when(ok, (F.col("mean1") - F.col("mean2")) / F.sqrt(a + b))
    dfree = F.when(ok, (a + b) * (a + b) / (a * a / (F.col("n1") - 1) + b * b / (F.col("n2") - 1)))
    return (moments.withColumn("t", t).withColumn("df", dfree)
            .withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df"))))


def student(moments: DataFrame) -> DataFrame:
    """Add the pooled-variance t, its df (n1 + n2 - 2) and the two-sided p-value."""
    dfree = F.col("n1") + F.col("n2") - 2
    sp2 = ((F.col("n1") - 1) * F.col("var1") + (F.col("n2") - 1) * F.col("var2")) / dfree
    ok = _enough() & (sp2 > 0)
    t = F.when(ok, (F.col("mean1") - F.col("mean2")) / F.sqrt(sp2 * (1.0 / F.col("n1") + 1.0 / F.col("n2"))))
    return (moments.withColumn("t", t).withColumn("df", F.when(ok, dfree.cast("double")))
            .withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df"))))


def levene(df: DataFrame, value: Column, contrasts: list[Contrast], key_schema: list[tuple[str, str]]) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test of each contrast: key columns, n1, n2, w, df1, df2,
    p_value. Exact cohort medians come first, then one pass of moments of |y - median|."""
    series = []
    for i, c in enumerate(contrasts):
        series += [Series((i, 1), value, c.side1), Series((i, 2), value, c.side2)]
    _, med = exact_quantiles(df, series, [0.5])
    z1, z2 = [], []
    for i, _c in enumerate(contrasts):
        m1, m2 = med[(i, 1)][0.5], med[(i, 2)][0.5]
        z1.append(F.abs(value - F.lit(m1)) if m1 is not None else F.lit(None).cast("double"))
        z2.append(F.abs(value - F.lit(m2)) if m2 is not None else F.lit(None).cast("double"))
    mom = contrast_moments(df, value, contrasts, key_schema, values2=z2, values1=z1)
    n1, n2 = F.col("n1"), F.col("n2")
    big_n = n1 + n2
    zbar = (n1 * F.col("mean1") + n2 * F.col("mean2")) / big_n
    num = n1 * F.pow(F.col("mean1") - zbar, 2) + n2 * F.pow(F.col("mean2") - zbar, 2)
    den = (n1 - 1) * F.col("var1") + (n2 - 1) * F.col("var2")
    ok = _enough() & (den > 0)
    w = F.when(ok, (big_n - 2) * num / den)
    keys = [n for n, _ in key_schema]
    return (mom.withColumn("w", w)
            .withColumn("df1", F.when(ok, F.lit(1.0)))
            .withColumn("df2", F.when(ok, (big_n - 2).cast("double")))
            .withColumn("p_value", f_upper_p(F.col("w"), F.col("df1"), F.col("df2")))
            .select(*keys, "n1", "n2", "w", "df1", "df2", "p_value"))


def variance_between_groups(df: DataFrame, value: str, groupings: dict[str, Column], name: str) -> DataFrame:
    """One-way analysis of variance of ``value`` for each named grouping of the same rows.

    Columns: ``name``, num_groups, df1, df2, share_explained, f and p_value. Null forms a group. Each task
    adds up its rows per group before anything is shuffled, so a group with most rows stays cheap.
    """
    long = df.where(F.col(value).isNotNull()).select(value, F.inline(F.array(*[
        F.struct(F.lit(g).alias(name), c.alias("__group")) for g, c in groupings.items()])))
    groups = value_sums(long, value, [name, "__group"]).withColumn("squares", F.when(F.col("least") < F.col("greatest"), F.col("squares")).otherwise(0.0)).persist()
    whole = groups.where(F.col(name) == next(iter(groupings))).agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n"), F.min("least"), F.max("greatest")).first()
    # Groups of equal values have that value as their mean only up to rounding.
    off = F.lit(0.0) if whole[1] == whole[2] else F.col("mean") - F.lit(whole[0])
    sums = groups.groupBy(name).agg(F.count(F.lit(1)).alias("num_groups"), F.sum("n").alias("n"), F.sum("squares").alias("within"),
                                    F.sum(F.col("n") * off * off).alias("between"))
    df1, df2 = F.col("num_groups") - 1, F.col("n") - F.col("num_groups")
    f = F.try_divide(F.try_divide("between", df1.cast("double")), F.try_divide("within", df2.cast("double")))
    return (sums.withColumn("df1", df1).withColumn("df2", df2).withColumn("f", f)
            .select(name, "num_groups", "df1", "df2", F.try_divide("between", F.col("between") + F.col("within")).alias("share_explained"),
                    "f", f_upper_p(F.col("f"), F.col("df1"), F.col("df2")).alias("p_value")))


def pearson(x: str, y: str) -> tuple[Column, Column]:
    """(n, r) over rows where both are present; r is NULL below two rows or when either column is
    constant there. Constancy is tested exactly (min = max): merged variance states can leave a
    rounding residue instead of an exact zero."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    n = F.regr_count(F.col(y), F.col(x))
    varies = ((F.min(F.when(both, F.col(x))) < F.max(F.when(both, F.col(x))))
              & (F.min(F.when(both, F.col(y))) < F.max(F.when(both, F.col(y)))))
    r = F.try_divide(F.regr_sxy(F.col(y), F.col(x)),
                     F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x))))
    return n, F.when((n >= 2) & varies, r)


def correlation_pairs(df: DataFrame, cols: list[str], near: dict[str, float | None] | None = None) -> DataFrame:
    """Pearson r of every unordered pair of columns (col_a < col_b by code point), pairwise complete.

    Null and NaN count as missing. Each task turns its batches into a few matrix products with masks for
    missing values and returns one row of sums per pair, so no row is ever copied per pair. ``near`` has a
    number near each column's mean; distances from it keep the sums of squares precise. Without it, a pass
    of its own takes the means. Rows are never stored. r is NULL below two rows or when either column is constant over the pair's rows.
    """
    names = sorted(cols)
    one, other = np.triu_indices(len(names), 1)
    base = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(f"c{i}") for i, c in enumerate(names)])
    if near is None:
        near = dict(zip(names, base.agg(*[F.avg(c) for c in base.columns]).first()))
    centre = np.array([near.get(c) or 0.0 for c in names])
    sums = ["n", "x", "y", "xx", "yy", "xy"]
    ends = ["x_lo", "x_hi", "y_lo", "y_hi"]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = (len(names), len(names))
        n, x, xx, xy = (np.zeros(size) for _ in range(4))
        lo, hi = np.full(size, np.inf), np.full(size, -np.inf)
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            here = ~np.isnan(values)
            mask, moved = here.astype(float), np.where(here, values - centre, 0.0)
            n += mask.T @ mask
            x += moved.T @ mask
            xx += (moved * moved).T @ mask
            xy += moved.T @ moved
            for j in range(len(names)):
                with_j = values[here[:, j]]
                lo[:, j] = np.fmin(lo[:, j], np.fmin.reduce(with_j, axis=0, initial=np.inf))
                hi[:, j] = np.fmax(hi[:, j], np.fmax.reduce(with_j, axis=0, initial=-np.inf))
        columns = [one, other, n[one, other], x[one, other], x[other, one], xx[one, other], xx[other, one],
                   xy[one, other], lo[one, other], hi[one, other], lo[other, one], hi[other, one]]
        yield pa.record_batch([pa.array(c) for c in columns], names=["a", "b", *sums, *ends])

    schema = "a long, b long, " + ", ".join(f"{c} double" for c in [*sums, *ends])
    # One row per pair of columns, however many rows the table has.
    rows = (base.mapInArrow(partial, schema).groupBy("a", "b")
            .agg(*[F.sum(c).alias(c) for c in sums], *[(F.min if c.endswith("lo") else F.max)(c).alias(c) for c in ends]).collect())
    found = {(r["a"], r["b"]): r for r in rows}
    out = []
    for pair in zip(one.tolist(), other.tolist()):
        s, r = found.get(pair), None
        if s and s["n"] >= 2 and s["x_lo"] < s["x_hi"] and s["y_lo"] < s["y_hi"]:
            spread = (s["xx"] - s["x"] ** 2 / s["n"]) * (s["yy"] - s["y"] ** 2 / s["n"])
            if spread > 0:
                r = max(-1.0, min(1.0, (s["xy"] - s["x"] * s["y"] / s["n"]) / spread ** 0.5))
        out.append((names[pair[0]], names[pair[1]], int(s["n"]) if s else 0, r))
    return df.sparkSession.createDataFrame(out, "col_a string, col_b string, n bigint, r double")


def correlations_with(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """column_name, n and r of each column with the target, each on the rows where both are present.

    The columns are stacked into (column, x, y) rows so that one grouped aggregate computes every
    correlation with a handful of buffers per column.
    """
    pairs = [c for name in cols for c in (F.lit(name), F.col(name).cast("double"))]
    long = (df.select(F.col(target).cast("double").alias("__y"), F.stack(F.lit(len(cols)), *pairs))
            .toDF("__y", "column_name", "__x")
            .where(F.col("__x").isNotNull() & F.col("__y").isNotNull()))
    n, r = pearson("__x", "__y")
    got = long.groupBy("column_name").agg(n.cast("bigint").alias("n"), r.alias("r"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(got, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "r"))


def correlation_t(frame: DataFrame) -> DataFrame:
    """Add t = r sqrt((n - 2)/(1 - r^2)), df = n - 2 and the two-sided p-value (NULL for |r| = 1)."""
    ok = F.col("r").isNotNull() & (F.abs(F.col("r")) < 1) & (F.col("n") > 2)
    t = F.when(ok, F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r"))))
    return (frame.withColumn("t", t).withColumn("df", (F.col("n") - 2).cast("double"))
            .withColumn("p_value", F.when(ok, t_two_sided_p(F.col("t"), F.col("df")))))
