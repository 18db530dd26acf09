"""Balanced label propagation: linked documents gather in shards of equal size.

Documents that share a link (here: the same text) should lie in one shard. Linked documents start in
random shards. In each round every link ranks the shards by how many of its documents they hold, and
documents elsewhere ask for a place in its leading shards. A shard admits whole links in a hashed order
until its quota is reached. Documents without links then fill the places left, so that in the end every
shard holds its quota exactly. Links are never expanded into pairs, and a link with more documents than
a shard can hold asks for as many shards at once as it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.llm.tables import MOST_BLOCKS, ROWS_PER_BLOCK, join_facts, number_rows, settle, spread_key, table

SHARDS = 40
ROUNDS = 6


def _move(placed: DataFrame, quotas: DataFrame, shards: int, total: int) -> DataFrame:
    """One round: (doc_id, link, shard) with ``moved`` marking the documents that changed shards."""
    loads = placed.groupBy("shard").count()
    rooms = F.broadcast(quotas.join(loads, "shard", "left").select(
        "shard", F.greatest(F.lit(0), F.col("quota") - F.coalesce("count", F.lit(0))).alias("room")))
    cells = placed.groupBy("link", "shard").count().join(rooms, "shard")
    by_size = Window.partitionBy("link").orderBy(F.desc("count"), F.xxhash64("link", "shard"))
    by_room = Window.partitionBy("link").orderBy(F.desc(F.col("room") > 0), F.desc("count"), F.xxhash64("link", "shard"))
    link = Window.partitionBy("link")
    # The leading cell stays. Its link's other documents ask for it while it has room, and beyond what
    # an average shard has left they ask for the next cells as well.
    need = F.ceil((F.sum("count").over(link) - F.max("count").over(link)) / F.lit(max(1, total // shards)))
    cells = (cells.withColumn("place", F.row_number().over(by_size)).withColumn("turn", F.row_number().over(by_room))
             .withColumn("wanted", F.greatest(need, F.lit(1))))
    # At most one entry for each shard, in the order of turns.
    leading = F.sort_array(F.collect_list(F.when((F.col("room") > 0) & (F.col("turn") <= F.col("wanted")), F.struct(
        "turn", F.col("shard").alias("target"), F.col("count").alias("there")))).over(link))
    here = cells.select(F.struct("link", "shard").alias("cell"), F.col("count").alias("here"), "wanted", "place",
                        leading.alias("leading"))
    asks = (join_facts(placed.withColumn("cell", F.struct("link", "shard")), here, "cell", "here")
            .withColumn("choice", F.get("leading", F.pmod(F.xxhash64("doc_id"), "wanted").cast("int")))
            .select("doc_id", "link", "shard", "place", "here", "choice.target", "choice.there")
            .withColumn("asks", F.coalesce((F.col("place") > 1) & (F.col("target") != F.col("shard"))
                                           & (F.col("there") >= F.col("here")), F.lit(False)))
            .withColumn("turn", F.pmod(F.xxhash64("link"), F.lit(1024)) * 64 + F.pmod(F.xxhash64("doc_id"), F.lit(64))))
    # Admission by turns: a table of at most 65,536 counts for each shard, added up in order.
    turns = asks.filter("asks").groupBy("target", "turn").count()
    until = Window.partitionBy("target").orderBy("turn")
    admitted = (turns.withColumn("until", F.sum("count").over(until)).join(rooms, F.col("target") == rooms["shard"])
                .filter("until <= room").groupBy("target").agg(F.max("turn").alias("last")))
    asks = asks.join(F.broadcast(admitted), "target", "left")
    moved = F.col("asks") & F.coalesce(F.col("turn") <= F.col("last"), F.lit(False))
    return asks.select("doc_id", "link", F.when(moved, F.col("target")).otherwise(F.col("shard")).alias("shard"),
                       moved.alias("moved"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to (doc_id, link, ...): counts of any two shards differ by one at most.

    Documents with the same ``link`` are linked; a null link links with nothing. ``slot`` numbers the
    documents of a shard from 0 without gaps. doc_id must be unique. An empty table gives no rows. Columns
    that are already called ``shard`` or ``slot`` are replaced; others go along unchanged.
    """
    docs = docs.drop("shard", "slot")
    spark = docs.sparkSession
    total = docs.count()
    quotas = settle(spark.range(shards).select(
        F.col("id").cast("int").alias("shard"),
        (F.lit(total // shards) + (F.col("id") < total % shards).cast("int")).alias("quota")))
    linked = docs.select("doc_id", "link").filter("link is not null")
    shared = linked.groupBy("link").agg(F.count("*").alias("copies")).filter("copies > 1")
    placed = settle(join_facts(linked, shared, "link", "copies").select(
        "doc_id", "link", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("moved")))
    for _ in range(rounds if not placed.isEmpty() else 0):
        placed = settle(_move(placed.drop("moved"), quotas, shards, total))
        if placed.filter("moved").isEmpty():
            break

    # Seats: links side by side, so that a shard that is over its quota gives up few whole links. A link's
    # documents in a shard are numbered in parts when there are many.
    placed = placed.select("doc_id", "shard", F.struct("link", "shard").alias("cell"), F.col("link").bitwiseAND(2**31 - 1).alias("key"))
    parts = F.ceil(F.col("here") / F.lit(max(ROWS_PER_BLOCK, total // MOST_BLOCKS)))
    placed = (join_facts(placed, placed.groupBy("cell").agg(F.count("*").alias("here")), "cell", "here")
              .select("doc_id", "shard", "key", F.pmod(F.xxhash64("doc_id"), parts).alias("part")))
    seated = (number_rows(placed, ["shard"], "key", "doc_id", total, "slot", part="part")
              .join(F.broadcast(quotas), "shard").filter("slot < quota"))
    seated = settle(seated.select("doc_id", "shard", "slot"))
    free = (quotas.join(seated.groupBy("shard").count(), "shard", "left")
            .select("shard", F.coalesce("count", F.lit(0)).alias("used"), "quota")
            .withColumn("until", F.sum(F.col("quota") - F.col("used")).over(Window.orderBy("shard")))
            .withColumn("since", F.col("until") - F.col("quota") + F.col("used")).filter("until > since"))
    others = docs.join(seated, "doc_id", "left_anti").select("doc_id", spread_key("doc_id").alias("key"))
    filled = (number_rows(others, [], "key", "doc_id", total)
              .join(F.broadcast(free), (F.col("rank") >= F.col("since")) & (F.col("rank") < F.col("until")))
              .select("doc_id", "shard", (F.col("used") + F.col("rank") - F.col("since")).alias("slot")))
    return docs.join(seated.union(filled), "doc_id")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; copies of one text lie together as far as they fit."""
    text = F.col("text")
    docs = settle(table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.when(text.isNotNull(), F.xxhash64(text)).alias("link")))
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
