"""Profiling: shapes, column info, missing values, summaries, extremes and value counts.

Each report is one aggregate pass (or a few) over the whole table, turned into long form with
``inline``; rows never reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.operators.clean import null_count
from lotline.operators.quantiles import Series, exact_quantiles, long_values
from lotline.operators.relational import rank_within
from lotline.sources.tables import numeric_columns, text_columns


def _long(df: DataFrame, aggs: list, structs: list) -> DataFrame:
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """One row: table name, number of stored rows, number of columns."""
    return df.agg(F.count(F.lit(1)).alias("num_rows")).select(
        F.lit(name).alias("table_name"), "num_rows", F.lit(len(df.columns)).alias("num_cols"))


def column_info(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, type name and non-null count."""
    fields = df.schema.fields
    aggs = [F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)]
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"c{i}").alias("non_null")) for i, f in enumerate(fields)]
    return _long(df, aggs, structs)


def nulls_by_col(df: DataFrame) -> DataFrame:
    """Per column: rows where it is NULL and their percentage of all rows."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.count_if(F.col(c).isNull()).alias(f"m{i}")
                                               for i, c in enumerate(cols)]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("num_rows_missing"),
                        F.try_divide(F.col(f"m{i}") * 100.0, F.col("__n")).alias("percent_rows_missing"))
               for i, c in enumerate(cols)]
    return _long(df, aggs, structs)


def nulls_by_row(df: DataFrame) -> DataFrame:
    """Distribution of rows by how many of their columns are NULL."""
    k = len(df.columns)
    return (df.select(null_count(df.columns).alias("num_cols_missing"))
            .groupBy("num_cols_missing").agg(F.count(F.lit(1)).alias("num_rows"))
            .select(F.col("num_cols_missing").cast("int"),
                    (F.col("num_cols_missing") * 100.0 / k).alias("percent_cols_missing"),
                    "num_rows"))


def column_min_max(df: DataFrame) -> DataFrame:
    """Per column: min and max of its non-null values, numeric or text (text by code point)."""
    structs, aggs = [], []
    for i, f in enumerate(df.schema.fields):
        text = isinstance(f.dataType, T.StringType)
        aggs += [F.min(f.name).alias(f"lo{i}"), F.max(f.name).alias(f"hi{i}")]
        num_lo = F.lit(None).cast("double") if text else F.col(f"lo{i}").cast("double")
        num_hi = F.lit(None).cast("double") if text else F.col(f"hi{i}").cast("double")
        txt_lo = F.col(f"lo{i}") if text else F.lit(None).cast("string")
        txt_hi = F.col(f"hi{i}") if text else F.lit(None).cast("string")
        structs.append(F.struct(F.lit(f.name).alias("column_name"), num_lo.alias("min_num"),
                                num_hi.alias("max_num"), txt_lo.alias("min_text"), txt_hi.alias("max_text")))
    return _long(df, aggs, structs)


def describe_numeric(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every numeric column.

    The columns are stacked into (column, value) rows, so the moments are one grouped aggregate
    and the quartiles come from :func:`exact_quantiles` over the same long form.
    """
    cols = cols if cols is not None else numeric_columns(df)
    spark = df.sparkSession
    series = [Series(c, F.col(c)) for c in cols]
    mom = {r["s"]: r for r in long_values(df, series).groupBy("s").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("m"), F.stddev_samp("v").alias("sd"),
        F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    _, q = exact_quantiles(df, series, [0.25, 0.5, 0.75])
    rows = []
    for i, c in enumerate(cols):
        m = mom.get(i)
        rows.append((c, int(m["n"]) if m else 0, m["m"] if m else None, m["sd"] if m else None,
                     m["lo"] if m else None, q[c][0.25], q[c][0.5], q[c][0.75], m["hi"] if m else None))
    return spark.createDataFrame(rows, "column_name string, count bigint, mean double, std double, "
                                       "min double, q25 double, q50 double, q75 double, max double")


def value_counts_text(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per text column, each distinct non-null value with its row count, ranked most frequent first
    (ties by value in code-point order)."""
    cols = cols if cols is not None else text_columns(df)
    spark = df.sparkSession
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                         for c in cols])).alias("e")).select("e.*")
    counts = (long.where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("num_rows")))
    return rank_within(spark, counts, "column_name",
                       [F.col("num_rows").desc(), F.col("value").asc()], "rank")


def binned_edges(mn: float, mx: float, bins: int = 10) -> list[float]:
    """Edges of equal-width right-closed bins: the lowest edge is lowered by 0.1% of the range; a
    constant column is first widened by 0.1% of its value (0.001 at zero)."""
    if mn == mx:
        d = 0.001 * abs(mn) if mn != 0 else 0.001
        mn, mx = mn - d, mx + d
        return [mn + i * (mx - mn) / bins for i in range(bins + 1)]
    edges = [mn + i * (mx - mn) / bins for i in range(bins + 1)]
    edges[0] -= 0.001 * (mx - mn)
    edges[-1] = mx  # the sum above can round to just below the largest value
    return edges


def value_counts_binned(df: DataFrame, cols: list[str] | None = None, bins: int = 10) -> DataFrame:
    """Counts of every numeric column in ``bins`` equal-width right-closed bins, empty bins shown.

    One pass finds each column's extremes; the edges are computed from them on the driver. The
    columns are then stacked into (column, value) rows that meet their column's edges (a small
    broadcast table); a row's bin is one plus the number of inner edges below it, and one grouped
    count gives every column's bins.
    """
    cols = cols if cols is not None else numeric_columns(df)
    spark = df.sparkSession
    series = [Series(c, F.col(c)) for c in cols]
    long = long_values(df, series)
    ext = {r["s"]: (r["lo"], r["hi"]) for r in long.groupBy("s").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    edge_rows, listing = [], []
    for i, c in enumerate(cols):
        if i not in ext:
            continue
        edges = binned_edges(ext[i][0], ext[i][1], bins)
        edge_rows.append((i, edges))
        listing += [(i, c, b, edges[b - 1], edges[b]) for b in range(1, bins + 1)]
    schema = "s int, column_name string, bin int, lo double, hi double, num_rows bigint"
    if not edge_rows:
        return spark.createDataFrame([], schema).drop("s")
    edges_df = F.broadcast(spark.createDataFrame(edge_rows, "s int, e array<double>"))
    v, e = F.col("v"), F.col("e")
    inner = [(v > e[k]).cast("int") for k in range(1, bins)]
    counts = (long.join(edges_df, "s")
              .where((v > e[0]) & (v <= e[bins]))
              .select("s", (sum(inner[1:], inner[0]) + 1).alias("bin"))
              .groupBy("s", "bin").agg(F.count(F.lit(1)).alias("num_rows")))
    frame = spark.createDataFrame(listing, "s int, column_name string, bin int, lo double, hi double")
    return (frame.join(counts, ["s", "bin"], "left")
            .select("column_name", "bin", "lo", "hi", F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows")))


def summarize(df: DataFrame, head_rows: int = 5, order_by: str | None = None) -> dict[str, DataFrame]:
    """The full profile of a table: first rows, column info, numeric summary, value counts of the
    text columns, binned counts of the others, and missing values by column and by row."""
    head = df.orderBy(order_by).limit(head_rows) if order_by else df.limit(head_rows)
    return {
        "head": head,
        "info": column_info(df),
        "describe": describe_numeric(df),
        "value_counts": value_counts_text(df),
        "value_counts_binned": value_counts_binned(df),
        "nulls_by_col": nulls_by_col(df),
        "nulls_by_row": nulls_by_row(df),
    }


def summary_table(spark: SparkSession, df: DataFrame, order_by: str = "id", head_rows: int = 5) -> DataFrame:
    """:func:`summarize` as one long table (section, column_name, item, value), values as text."""
    parts = summarize(df, head_rows, order_by)
    head = parts["head"]
    head_long = head.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(order_by).cast("string").alias("item"),
                 F.col(c).cast("string").alias("value")) for c in head.columns])).alias("e")).select("e.*")
    pieces = [head_long.withColumn("section", F.lit("head"))]
    pieces.append(parts["info"].select(F.lit("info").alias("section"), "column_name",
                                       F.col("data_type").alias("item"), F.col("non_null").cast("string").alias("value")))
    d = parts["describe"]
    for stat in ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]:
        pieces.append(d.select(F.lit("describe").alias("section"), "column_name", F.lit(stat).alias("item"),
                               F.col(stat).cast("string").alias("value")))
    pieces.append(parts["value_counts"].select(F.lit("value_counts").alias("section"), "column_name",
                                               F.col("value").alias("item"), F.col("num_rows").cast("string").alias("value")))
    pieces.append(parts["value_counts_binned"].select(
        F.lit("value_counts_binned").alias("section"), "column_name",
        F.format_string("(%s, %s]", F.col("lo").cast("string"), F.col("hi").cast("string")).alias("item"),
        F.col("num_rows").cast("string").alias("value")))
    pieces.append(parts["nulls_by_col"].select(F.lit("nulls_by_col").alias("section"), "column_name",
                                               F.lit("num_rows_missing").alias("item"),
                                               F.col("num_rows_missing").cast("string").alias("value")))
    pieces.append(parts["nulls_by_row"].select(F.lit("nulls_by_row").alias("section"), F.lit(None).cast("string").alias("column_name"),
                                               F.col("num_cols_missing").cast("string").alias("item"),
                                               F.col("num_rows").cast("string").alias("value")))
    out = pieces[0].select("section", "column_name", "item", "value")
    for p in pieces[1:]:
        out = out.unionByName(p.select("section", "column_name", "item", "value"))
    return out
