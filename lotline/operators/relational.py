"""Projections, filters, joins, de-duplication, ordering and appends."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lotline.session import new_folder


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop named columns; naming a column the frame lacks is an error (Spark would ignore it)."""
    cols = list(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns: {', '.join(missing)}")
    return df.drop(*cols)


def require_columns(df: DataFrame, cols: Iterable[str], step: str = "") -> None:
    """Fail, naming the columns, when any of ``cols`` is absent."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        where = f" for {step}" if step else ""
        raise ValueError(f"column(s) needed{where} are missing: {', '.join(missing)}")


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by mapping; names the frame lacks are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Keep the numeric columns (``'numeric'``), the string columns (``'text'``) or all but the string
    columns (``'not_text'``), in table order."""
    def keep(f: T.StructField) -> bool:
        if kind == "numeric":
            return isinstance(f.dataType, T.NumericType)
        if kind == "text":
            return isinstance(f.dataType, T.StringType)
        if kind == "not_text":
            return not isinstance(f.dataType, T.StringType)
        raise ValueError(f"unknown column kind {kind!r}")
    return df.select(*[f.name for f in df.schema.fields if keep(f)])


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def not_equal_keep_null(col: str | Column, value) -> Column:
    """``col != value`` where a missing value counts as different (and so is kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return ~c.eqNullSafe(F.lit(value))


def filter_cohort(df: DataFrame, condition: str | Column) -> DataFrame:
    """Select a cohort by a SQL expression or a Column."""
    return df.where(F.expr(condition) if isinstance(condition, str) else condition)


def join_lookups(df: DataFrame, lookups: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Attach a description per code by left joins, keeping rows whose code is NULL or unmatched.

    ``lookups`` maps a name to ``(lookup frame, code column, description column)``. Lookups are small
    code tables; the planner broadcasts them after measuring their size, and falls back to a
    shuffled join if one ever grows past the broadcast threshold.
    """
    out = df
    for _, (lk, code, desc) in lookups.items():
        out = out.join(lk.select(F.col(code).alias(f"__k_{code}"), F.col(desc)),
                       F.col(code) == F.col(f"__k_{code}"), "left").drop(f"__k_{code}")
    return out


def first_per_key(df: DataFrame, key: str, order: list[Column | str], keep: str = "first") -> DataFrame:
    """Exactly one row per key: the first or the last by ``order`` (which must make rows unique within
    a key); missing order values come first.

    Implemented as a ``min`` or ``max`` over a struct of the order columns followed by the rest of the
    row, so the aggregate combines map-side and a key with a large share of rows never lands in one task.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c != key]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
                      F.struct(*rest).alias("__row"))
    pick = F.min if keep == "first" else F.max
    return (df.groupBy(key).agg(pick(packed).alias("__m"))
            .select(key, "__m.__row.*"))


def pick_per_key(df: DataFrame, key: str, order: list[str], row_id: str, keep: str = "last") -> DataFrame:
    """Exactly one whole row per key: the first or the last by ``order``, then by ``row_id``.

    Only these narrow columns are compared. The chosen rows are then looked up by ``row_id``, which no two
    rows share, so wide rows move once and no key gathers its rows. Missing order values come first.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    pick = F.min if keep == "first" else F.max
    chosen = df.groupBy(key).agg(pick(F.struct(*order, row_id)).alias("__pick")).select(F.col(f"__pick.{row_id}").alias(row_id))
    return df.join(chosen, row_id, "left_semi")


def latest_per_key(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Every row on its key's latest date; ties on that date are all kept; NULL dates never match."""
    latest = (df.where(F.col(date_col).isNotNull())
              .groupBy(key).agg(F.max(date_col).alias("__latest")))
    return (df.join(latest, (df[key] == latest[key]) & (df[date_col] == latest["__latest"]), "inner")
            .drop(latest[key]).drop("__latest"))


def append_rows(first: DataFrame, other: DataFrame) -> DataFrame:
    """Append by column name, keeping duplicates; missing columns are NULL."""
    return first.unionByName(other, allowMissingColumns=True)


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a new table in the shared work folder and read it back.

    Cuts the lineage, so a lost executor re-reads the table instead of recomputing the plan, and
    makes repeated scans of an expensive result cheap.
    """
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def global_positions(spark: SparkSession, df: DataFrame, order: list[Column], pos_col: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in a total order, without a single-partition window.

    Rows are range-partitioned on the order and sorted inside each partition, so partition p holds a
    contiguous run of positions. The sorted rows are written once (so both uses below see the same
    partitioning); the per-partition counts give each partition's offset, and each row adds its
    index within its partition. ``order`` must be a total order (end it with a unique key).
    """
    n = partitions or max(spark.sparkContext.defaultParallelism,
                          int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__idx", F.monotonically_increasing_id()))
    stored = materialize(spark, ranged, "positions")
    counts = {r["__pid"]: r["c"] for r in stored.groupBy("__pid").agg(F.count("*").alias("c")).collect()}
    offsets, acc = [], 0
    for pid in sorted(counts):
        offsets.append((pid, acc))
        acc += counts[pid]
    off = spark.createDataFrame(offsets, "__pid int, __off bigint")
    base = F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return (stored.join(F.broadcast(off), "__pid")
            .withColumn(pos_col, F.col("__off") + (F.col("__idx") - base) + 1)
            .drop("__pid", "__off", "__idx"))


def rank_within(spark: SparkSession, df: DataFrame, group_col: str, order: list[Column],
                rank_col: str = "rank") -> DataFrame:
    """1-based rank of rows inside each group by ``order`` (a total order within the group).

    Built on :func:`global_positions` over (group, order), so a group with very many rows is spread
    over many tasks; the first position of each group is an aggregate joined back.
    """
    positioned = global_positions(spark, df, [F.col(group_col).asc_nulls_first(), *order], "__gpos")
    first = positioned.groupBy(group_col).agg(F.min("__gpos").alias("__first"))
    return (positioned.join(first, group_col)
            .withColumn(rank_col, F.col("__gpos") - F.col("__first") + 1)
            .drop("__gpos", "__first"))


def small_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Rank rows of a frame known to be small (a report of a few hundred rows) with one window."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def link_report(values: DataFrame, targets: DataFrame, links: list[str]) -> DataFrame:
    """How many rows find their partner: link, num_rows, num_null, num_matched, num_unmatched and
    num_unknown_values (distinct values without a partner) for each of ``links``.

    ``values`` has (link, value) for every row that refers to another table, ``targets`` the same for
    every row referred to. Rows are counted per value before they meet the targets, so a value that many
    rows share is one row in the join. A link without rows is reported with zeros.
    """
    counted = values.groupBy("link", "value").agg(F.count(F.lit(1)).alias("n"))
    known = targets.select("link", "value", F.lit(True).alias("known")).distinct()
    missing, found = F.col("value").isNull(), F.col("known").isNotNull()
    sums = (counted.join(known, ["link", "value"], "left").groupBy("link")
            .agg(F.sum("n").alias("num_rows"), F.sum(F.when(missing, F.col("n"))).alias("num_null"),
                 F.sum(F.when(found, F.col("n"))).alias("num_matched"),
                 F.sum(F.when(~missing & ~found, F.col("n"))).alias("num_unmatched"),
                 F.count_if(~missing & ~found).alias("num_unknown_values")))
    listing = values.sparkSession.createDataFrame([(x,) for x in links], "link string")
    return listing.join(sums, "link", "left").na.fill(0)
