"""Reading corpus tables, cutting lineage, numbering rows and connected components on Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.session import brief_shuffles, new_folder, work_dir

# A numbered range of keys holds about this many rows, until there are so many ranges.
ROWS_PER_BLOCK = 1_000
MOST_BLOCKS = 100_000
# Keys with fewer rows than this are never joined apart from the others.
FREQUENT_ROWS = 1_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Compute a narrow table once and keep it in the shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation and plans stay short.
    """
    context = df.sparkSession.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(f"{work_dir(df.sparkSession)}/checkpoints")
    with brief_shuffles(df.sparkSession):
        return df.select("*").checkpoint()


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write a wide table as Parquet to a new shared folder and read it back."""
    path = new_folder(df.sparkSession, purpose)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_known(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Add ``maybe``: false only where ``column`` has no equal in the one column of ``keys``.

    Keys are hashed into 2**24 bits, so the table that is broadcast has at most 2**18 rows however many
    keys there are. It spares rows that need no join, texts above all, from being shuffled for it.
    """
    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(1 << 24))

    bit = F.lit(1).cast("long")
    words = (keys.select(place(keys.columns[0]).alias("p"))
             .groupBy(F.shiftright("p", 6).alias("__word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(p & 63 as int)))").alias("__bits")))
    marked = df.withColumn("__place", place(column)).withColumn("__word", F.shiftright("__place", 6))
    held = F.expr("shiftright(__bits, cast(__place & 63 as int))").bitwiseAND(bit) == 1
    return (marked.join(F.broadcast(words), "__word", "left").withColumn("maybe", F.coalesce(held, F.lit(False)))
            .drop("__place", "__word", "__bits"))


def join_facts(rows: DataFrame, facts: DataFrame, key: str, count: str, how: str = "inner") -> DataFrame:
    """Join of ``rows`` with ``facts``, which has each key once and in ``count`` its number of rows.

    ``how`` is "inner", or "left" to keep rows without facts.

    Keys that hold over a thousandth of all rows are broadcast, fewer than a thousand facts, so that their
    rows stay where they are. Only the other keys are dealt over tasks.
    """
    facts = store(facts, "joined_facts")
    total = facts.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    often = F.col(count) > max(FREQUENT_ROWS, total // 1_000)
    frequent = facts.filter(often)
    if frequent.isEmpty():
        return rows.join(facts, key, how)
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(facts.filter(~often), key, how)
    return rows.join(F.broadcast(frequent), key).unionByName(others)


def spread_key(*columns: str | Column) -> Column:
    """A uniform 31-bit number that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(77)), 33)


def number_rows(df: DataFrame, groups: list[str], key: str, ties: str, total: int, name: str = "rank",
                weight: str | None = None, part: str | None = None) -> DataFrame:
    """Number the rows of each group from 0 in the order of ``key``, then ``ties``.

    With ``weight``, the number is the sum of that column over the rows before. ``key`` must be a
    uniform 31-bit number (``spread_key``): equal ranges of it then hold about equally many rows, so
    ranges are sorted apart and only one sum per range is added up, however large a group is. Where many
    rows share one key, the column ``part`` (from 0, below 2**20) splits their range; it then goes before the key.
    """
    blocks = min(MOST_BLOCKS, max(1, total // ROWS_PER_BLOCK))
    amount = F.col(weight) if weight else F.lit(1)
    block = (F.col(key) * F.lit(blocks) / F.lit(2**31)).cast("int")
    df = df.withColumn("__block", block.cast("long") * F.lit(1 << 20) + F.col(part) if part else block)
    sums = df.groupBy(*groups, "__block").agg(F.sum(amount).cast("long").alias("__sum"))
    before = Window.partitionBy(*groups).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(g).alias(f"__{g}") for g in groups], F.col("__block").alias("__b"),
                       F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"))
    same = F.col("__block") == F.col("__b")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"__{g}"))
    inside = (Window.partitionBy(*groups, "__block").orderBy(key, ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("__inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return (df.join(sums, same)
            .withColumn(name, (F.col("__before") + F.col("__inside")).cast("long"))
            .drop("__block", "__b", "__sum", "__before", "__inside", *[f"__{g}" for g in groups]))


def components(edges: DataFrame) -> DataFrame:
    """Connected components: (node, component) for every node of (a, b), the smallest node as name.

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller ones,
    are linked to the smallest node it knows. No node's neighbours are ever gathered; only minima are
    aggregated and joined back, so a hub with a large share of all edges is split like any join key.
    """
    edges = settle(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct())
    mark = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = settle(small.select("a", F.col("m").alias("b"))
                       .union(small.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                       .distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
