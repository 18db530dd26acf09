"""Missing values and outliers: sparsity rules, fills and IQR fences."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.quantiles import Series, exact_quantiles
from lotline.operators.relational import require_columns


def half_even_round(x: float) -> int:
    """Round to the nearest integer, halves to even (2.5 gives 2), as Python's ``round`` does."""
    return int(round(x))


def sparse_column_report(df: DataFrame, prop: float = 0.5, exclude: Iterable[str] = ()) -> DataFrame:
    """Per column: non-null count, the threshold round(prop * rows) and whether the column is kept.

    One aggregate pass over the frame; the result is one row per column.
    """
    exclude = set(exclude)
    cols = [c for c in df.columns if c not in exclude]
    row = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(c)).alias(c) for c in cols]).collect()[0]
    threshold = half_even_round(prop * row["__n"])
    spark = df.sparkSession
    data = [(c, int(row[c]), threshold, int(row[c]) >= threshold) for c in cols]
    return spark.createDataFrame(data, "column_name string, non_null bigint, threshold bigint, kept boolean")


def columns_kept(df: DataFrame, prop: float = 0.5, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the columns that pass the sparsity rule, in table order."""
    rep = sparse_column_report(df, prop, exclude).collect()
    kept = {r["column_name"] for r in rep if r["kept"]}
    return [c for c in df.columns if c in kept]


def present_count(cols: Iterable[str]) -> Column:
    """Number of the listed columns that are not NULL in a row."""
    terms = [F.col(c).isNotNull().cast("int") for c in cols]
    return sum(terms[1:], terms[0]) if terms else F.lit(0)


def null_count(cols: Iterable[str]) -> Column:
    """Number of the listed columns that are NULL in a row."""
    terms = [F.col(c).isNull().cast("int") for c in cols]
    return sum(terms[1:], terms[0]) if terms else F.lit(0)


def drop_sparse_rows(df: DataFrame, prop: float, cols: list[str]) -> DataFrame:
    """Keep rows with at least round(prop * len(cols)) non-null values among ``cols``."""
    need = half_even_round(prop * len(cols))
    return df.where(present_count(cols) >= need)


def handle_missing_values(df: DataFrame, prop_required_column: float = 0.5,
                          prop_required_row: float = 0.70, keys: Iterable[str] = ()) -> DataFrame:
    """Drop sparse columns, then rows that are sparse over the surviving columns.

    ``keys`` are always kept and are not counted by either rule.
    """
    keys = list(keys)
    kept = columns_kept(df, prop_required_column, exclude=keys)
    out = df.select(*keys, *[c for c in kept if c not in keys])
    return drop_sparse_rows(out, prop_required_row, kept)


def fill_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fill NULL with a constant per column (the column keeps its type)."""
    require_columns(df, values, "filling")
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items()})


def column_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of each column's non-null values (None for an empty column)."""
    _, q = exact_quantiles(df, [Series(c, F.col(c)) for c in cols], [0.5])
    return {c: q[c][0.5] for c in cols}


def fill_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULL with the column's median; a column with no values stays NULL."""
    med = column_medians(df, cols)
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(med[c]).cast(types[c])) for c in cols
                           if med[c] is not None})


def iqr_fences(df: DataFrame, col: str, k: float) -> tuple[float, float] | None:
    """(q1 - k IQR, q3 + k IQR) of a column over the frame, or None when it has no values."""
    _, q = exact_quantiles(df, [Series(col, F.col(col))], [0.25, 0.75])
    q1, q3 = q[col][0.25], q[col][0.75]
    if q1 is None:
        return None
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def remove_outliers_iqr(df: DataFrame, cols: list[str], k: float = 2.99, fence_col: str | None = None,
                        inclusive: bool = False, spark: SparkSession | None = None,
                        persist: bool = True) -> DataFrame:
    """Keep rows inside IQR fences, column by column.

    For each column in turn the quartiles are recomputed over the rows still kept (of ``fence_col``
    when given, else of the column itself) and rows outside ``q1 - k IQR < x < q3 + k IQR`` are
    dropped, as are rows where the column is NULL. Bounds are strict unless ``inclusive``; with a
    zero IQR and strict bounds no row survives. Each step adds one literal predicate to the plan; the
    quartile passes scan a persisted copy of the input.
    """
    require_columns(df, cols + ([fence_col] if fence_col else []), "outlier removal")
    base = df.persist() if persist else df
    cond = F.lit(True)
    for c in cols:
        fences = iqr_fences(base.where(cond), fence_col or c, k)
        if fences is None:
            cond = cond & F.lit(False)
            continue
        lo, hi = fences
        x = F.col(c)
        inside = (x >= lo) & (x <= hi) if inclusive else (x > lo) & (x < hi)
        cond = cond & x.isNotNull() & inside
    return base.where(cond)
