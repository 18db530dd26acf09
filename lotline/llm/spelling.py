"""Grouping of spelling variants: words one letter apart, found by two-way index search over the vocabulary.

If two words differ by one letter, either their first halves or their last halves agree. A search therefore
matches one half exactly and allows one error in the other, once from each end. Words are dealt over blocks
by the half that must agree, so a block's index holds every word that its queries can find. A half that very
many words share is dealt over several blocks, each asked by all of its queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.tables import settle
from lotline.llm.word_index import WordIndex

# Rows in a block, about, and words that share a half before it is dealt over several blocks.
BLOCK_ROWS = 40_000


def count_words(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n) for each different word of (word) with enough letters and occurrences."""
    return (words.select(F.col("word").cast("string")).filter(F.char_length("word") >= min_length)
            .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count))


def _halves(counts: DataFrame) -> DataFrame:
    """Each word as a query and as an indexed word, from both ends: (half, exact, query, text, n).

    ``text`` runs from the end where letters must agree, and ``half`` has those letters and the end. A query
    of other length may split elsewhere, so an indexed word has a row for each split that can find it.
    """
    ends = counts.select("n", F.explode(F.create_map(F.lit("<"), "word", F.lit(">"), F.reverse("word"))).alias("end", "text"))
    size = F.char_length("text")

    def split(length: Column) -> Column:
        """Letters that a word of this length must match: the shorter half first, the longer one last."""
        return F.floor((length + F.when(F.col("end") == "<", 0).otherwise(1)) / 2).cast("int")

    asked = ends.withColumn("exact", split(size)).withColumn("query", F.lit(True))
    held = (ends.withColumn("exact", F.explode(F.array_distinct(F.array(split(size - 1), split(size), split(size + 1)))))
            .withColumn("query", F.lit(False)))
    return asked.unionByName(held).select(
        F.concat("end", F.col("text").substr(F.lit(1), F.col("exact"))).alias("half"), "end", "exact", "query", "text", "n")


def near_words(counts: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(word, near, n): all pairs of words of (word, n) that are one letter apart, in both orders, with the count of ``near``."""
    halves = settle(_halves(counts))
    rows = halves.count()
    large = (halves.filter("not query").groupBy("half").agg(F.ceil(F.count("*") / max(block_rows, rows // 1_000)).cast("int").alias("parts"))
             .filter("parts > 1"))
    # Fewer than a thousand halves can be that large.
    parts = F.coalesce("parts", F.lit(1))
    dealt = halves.join(F.broadcast(large), "half", "left").withColumn("part", F.explode(
        F.when(F.col("query"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("text"), parts).cast("int")))))
    blocks = rows // block_rows + 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            asks = rows.column("query").to_numpy()
            known = dict(zip(rows.filter(pa.array(~asks)).column("text").to_pylist(), rows.filter(pa.array(~asks)).column("n").to_pylist()))
            words, counts_ = list(known), np.fromiter(known.values(), np.int64, len(known))
            asked = rows.filter(pa.array(asks))
            texts = asked.column("text").to_pylist()
            for query, found in WordIndex(words).one_error_after(texts, asked.column("exact").to_numpy()):
                yield pa.record_batch([pa.array([texts[k] for k in query.tolist()], pa.string()),
                                       pa.array([words[k] for k in found.tolist()], pa.string()), pa.array(counts_[found]),
                                       pa.array([end] * len(query), pa.string())], names=["word", "near", "n", "end"])

        held, last, end = [], None, "<"
        for batch in batches:
            block, ends = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist())
            cuts = np.flatnonzero((block[1:] != block[:-1]) | (ends[1:] != ends[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(block)]):
                if a < b and (block[a], ends[a]) != last:
                    if held:
                        yield from pairs()
                    held, last, end = [], (block[a], ends[a]), str(ends[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield from pairs()

    found = (dealt.select(F.pmod(F.xxhash64("half", "part"), F.lit(blocks)).alias("block"), "end", "query", "exact", "text", "n")
             .repartition("block").sortWithinPartitions("block", "end")
             .mapInArrow(search, "word string, near string, n long, end string"))
    forward = F.col("end") == "<"
    return found.select(F.when(forward, F.col("word")).otherwise(F.reverse("word")).alias("word"),
                        F.when(forward, F.col("near")).otherwise(F.reverse("near")).alias("near"), "n").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps of (word, form) from each word end. Steps must not lead in a circle."""
    ends = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = settle(ends.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ends = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return ends


def group_spellings(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the different words of (word), which has a row per occurrence.

    Words with fewer than ``min_length`` letters or ``min_count`` occurrences are left out, as are nulls.
    ``n_near`` counts the words that one inserted, deleted or replaced letter leads to. The most frequent of
    them, the first in code-point order among equals, is the word's ``form`` if it occurs at least ``ratio``
    times as often; ``root`` is the last form reached from there, or the word itself. Letters are code points.
    """
    counts = settle(count_words(words, min_length, min_count))
    best = F.min(F.struct((-F.col("n")).alias("n"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    named = settle(counts.join(near, "word", "left").withColumn("stands", -F.col("best.n") >= ratio * F.col("n")).select(
        "word", F.when(F.col("stands"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("stands"), -F.col("best.n")).alias("form_n")))
    roots = follow_forms(named.filter("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
