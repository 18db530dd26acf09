"""Mixing sources to target weights by words.

Each source's documents get a hash-random order. The words before each document in that order are
added up range by range, and the source is cut where its budget ends: first come whole passes over the
source, then a last pass that stops within the document in which the rest of the budget runs out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.llm.tables import number_rows, settle, spread_key, table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2


def count_words(text) -> F.Column:
    """Number of runs of anything but white space; 0 for null."""
    plain = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    return F.coalesce(F.size(F.array_remove(F.split(plain, " "), "")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most_passes: int = MOST_PASSES) -> DataFrame:
    """Add each source's ``target`` to (source, source_size).

    Sources in code point order, null last, take the weights in turn and split ``share`` times all words.
    None gets more than ``most_passes`` times its words; what is above goes to the others by weight until
    none is above. That ends at one level of words per unit of weight: with the sources ordered by the
    level at which each is full, it is the first that the next source does not fall short of. The
    windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    whole = Window.partitionBy()
    full = Window.orderBy("full_at", F.col("source").isNull(), "source")
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    turn = (F.row_number().over(order) - 1) % len(weights)
    return (sources
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
            .withColumn("most", F.col("source_size") * float(most_passes))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(whole) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
                        .over(whole)["level"])
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .select("source", "source_size", "target"))


def mix_sources(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``taken`` to (doc_id, source, size): how many of its words the mix takes, repeats counted.

    ``targets`` has source, source_size and target. Each source's taken words add up to its rounded
    target. The order depends on doc_id and ``seed`` alone, so reruns agree. Null is a source of its
    own; documents without words, and all documents of a source without words, give 0.
    """
    keyed = sized.withColumn("__key", spread_key("doc_id", F.lit(seed)))
    placed = number_rows(keyed, ["source"], "__key", "doc_id", keyed.count(), name="words_before", weight="size")
    t = targets.select(F.col("source").alias("__source"), "source_size", "target")
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.floor(budget / F.col("source_size")), F.lit(0))
    rest = budget - passes * F.col("source_size")
    return (placed.join(t, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("taken", (passes * F.col("size") + F.greatest(
                F.lit(0), F.least(F.col("size"), rest - F.col("words_before")))).cast("long"))
            .drop("__source", "__key", "words_before"))


def size_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words) of every document, computed once."""
    return settle(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))


def source_sizes(sized: DataFrame) -> DataFrame:
    """Words of each source."""
    return sized.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by the default weights takes."""
    sized = size_documents(table(spark, folder, "documents"))
    return mix_sources(sized, source_targets(source_sizes(sized))).select(
        "doc_id", "size", "source_size", "target", "taken")
