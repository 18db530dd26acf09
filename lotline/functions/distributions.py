"""p-values of t and F statistics as Spark expressions.

Both come from the regularised incomplete beta function I(x; a, b) of Apache Commons Math, which
ships with Spark, called through ``try_reflect``; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I(x; a, b), or NULL where it is undefined."""
    return F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double"),
    ).cast("double")


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    return F.when(t.isNotNull() & (df > 0),
                  regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5)))


def f_upper_p(w: Column, df1: Column, df2: Column) -> Column:
    """Upper-tail p-value of an F(df1, df2) statistic."""
    return F.when(w.isNotNull() & (df1 > 0) & (df2 > 0),
                  regularized_beta(df2 / (df2 + df1 * w), df2 / 2.0, df1 / 2.0))
