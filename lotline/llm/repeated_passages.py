"""Removal of word passages that an earlier document already holds, by a compacted de Bruijn graph.

Every window of ``WINDOW`` words is an edge, from its words but the last to its words but the first, and a
document is a walk over edges. Passages that documents share are edges that several walks use.

1. Each task shortens its documents' walks to stretches. All edges of a stretch have the same anchor, the
   least hash among the shorter word groups in a window; equal edges have equal anchors wherever they stand.
2. Where all documents take the same stretch at an anchor, nothing branches, and the stretch is one path.
3. The other stretches, each different one once, are split into their edges. Joins find the edges that all
   walks enter and leave in one way, and unite neighbours among them into paths again.
4. A path is used from end to end by every document that uses it, so it has one source: the document, word
   and second digest of its first use. Later uses with the same digest are removed.

Rows are stretches of some twenty words; single edges occur only where texts part or meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.llm.tables import join_facts, mark_known, settle, store, table
from lotline.llm.text import mix, running_sums, slices, span_hashes, text_bytes, word_hashes, word_spans

WINDOW = 50
# Words in the groups whose least hash is a window's anchor.
ANCHOR = 16
STRETCH = "anchor long, path long, digest int, doc_id long, begin long, length long"


def find_stretches(texts: pa.Array, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The stretches of all texts: anchor, text, first word in all texts, number of edges.

    The last three arrays are sums for hashes and digests of word runs, and the texts' first words.
    """
    raw, offsets = text_bytes(texts)
    starts, ends, of_text = word_spans(raw, offsets)
    words = word_hashes(raw, starts, ends)
    sums, digests = running_sums(words), running_sums(mix(words ^ np.uint64(0x5DEECE66D)))
    at = np.arange(max(0, len(words) - window + 1))
    text = np.searchsorted(of_text, at, side="right") - 1
    whole = at + window <= of_text[text + 1]
    if not whole.any():
        none = np.zeros(0, np.int64)
        return none, none, none, none, sums, digests, of_text
    groups = np.arange(len(words) - anchor + 1)
    least, have, width = span_hashes(sums, groups, groups + anchor), 1, window - anchor + 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    at, text, least = at[whole], text[whole], least[whole]
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])]))
    return least[first].view(np.int64), text[first], at[first], np.diff(np.append(first, len(at))), sums, digests, of_text


def short_digests(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """32 bits of each word run's digest, which confirm its 64-bit hash."""
    return (span_hashes(sums, starts, ends) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _stretches(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, texts in slices(batch.column(1)):
                anchors, text, begin, length, sums, digests, of_text = find_stretches(texts, window, anchor)
                end = begin + length + window - 1
                yield pa.record_batch([
                    pa.array(anchors), pa.array(span_hashes(sums, begin, end).view(np.int64)),
                    pa.array(short_digests(digests, begin, end)), pa.array(ids[first + text]),
                    pa.array(begin - of_text[text]), pa.array(length)], names=["anchor", "path", "digest", "doc_id", "begin", "length"])

    return docs.mapInArrow(run, STRETCH)


def _edges(docs: DataFrame, branching: DataFrame, window: int, anchor: int) -> DataFrame:
    """(path, doc_id, edges, digests) with the edges of each stretch in ``branching``, in order.

    ``branching`` names each stretch by its first use (path, doc_id, begin).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, texts in slices(batch.column(1)):
                _, text, begin, length, sums, digests, of_text = find_stretches(texts, window, anchor)
                cuts = np.concatenate([[0], np.cumsum(length)])
                at = np.arange(cuts[-1]) + np.repeat(begin - cuts[:-1], length)
                edges = pa.array(span_hashes(sums, at, at + window).view(np.int64))
                checks = pa.array(short_digests(digests, at, at + window))
                cuts = pa.array(cuts.astype(np.int32))
                yield pa.record_batch([
                    pa.array(span_hashes(sums, begin, begin + length + window - 1).view(np.int64)), pa.array(ids[first + text]),
                    pa.array(begin - of_text[text]), pa.ListArray.from_arrays(cuts, edges), pa.ListArray.from_arrays(cuts, checks)],
                    names=["path", "doc_id", "begin", "edges", "digests"])

    use = F.xxhash64("path", "doc_id", "begin")
    found = docs.mapInArrow(run, "path long, doc_id long, begin long, edges array<long>, digests array<int>")
    found = mark_known(found.withColumn("use", use), "use", branching.select(use)).filter("maybe").drop("use", "maybe")
    return found.join(branching, ["path", "doc_id", "begin"]).drop("begin")


def compact_edges(stretches: DataFrame) -> DataFrame:
    """(path, from, to, source): unbranched runs of edges inside each stretch and the first document with them.

    An edge that no other stretch has belongs to its own stretch's document. For the others, the edges before
    and after tell whether all ways through them are one.
    """
    stretches = store(stretches, "passage_edges")
    edges = stretches.select("path", "doc_id", "edges", "digests", F.posexplode("edges").alias("place", "edge")).select(
        "path", "doc_id", "place", "edge", F.get("digests", "place").alias("digest"),
        F.hash(F.get("edges", F.col("place") - 1), F.get("edges", F.col("place") + 1)).alias("way"))
    facts = store(edges.groupBy("edge").agg(F.count("*").alias("uses"), F.min(F.struct("doc_id", "digest")).alias("first"),
                                            (F.min("way") == F.max("way")).alias("one_way")).filter("uses > 1"), "passage_joints")
    marked = mark_known(edges.drop("way"), "edge", facts.select("edge"))
    several = join_facts(marked.filter("maybe"), facts, "edge", "uses", "left").select(
        "path", "place", F.coalesce("first.doc_id", "doc_id").alias("source"), F.coalesce("one_way", F.lit(True)).alias("one_way"),
        F.coalesce(F.col("digest") == F.col("first.digest"), F.lit(True)).alias("same"))
    single = marked.filter("not maybe").select("path", "place", F.col("doc_id").alias("source"), F.lit(True).alias("one_way"), F.lit(True).alias("same"))
    along = Window.partitionBy("path").orderBy("place")
    goes_on = (F.col("one_way") & F.lag("one_way", 1, False).over(along) & (F.lag("place").over(along) == F.col("place") - 1)
               & (F.lag("source").over(along) == F.col("source")))
    runs = several.union(single).filter("same").withColumn("new", F.when(goes_on, 0).otherwise(1))
    return (runs.withColumn("run", F.sum("new").over(along)).groupBy("path", "run")
            .agg(F.min("place").cast("long").alias("from"), (F.max("place") + 1).cast("long").alias("to"), F.min("source").alias("source"))
            .drop("run"))


def repeated_spans(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, spans) with the word spans (a, b) of each document that repeat an earlier one; spans may overlap."""
    stretches = store(_stretches(docs, window, anchor), "passage_stretches")
    # Most anchors stand in one document alone; nothing at them can repeat.
    met = store(stretches.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most")
                .select("anchor"), "passage_anchors")
    stretches = mark_known(stretches, "anchor", met).filter("maybe").drop("maybe")
    paths = store(stretches.groupBy("anchor", "path").agg(
        F.count("*").alias("uses"), F.min(F.struct("doc_id", "begin", "digest", "length")).alias("source"), F.max("doc_id").alias("last")), "passage_paths")
    anchors = (paths.groupBy("anchor").agg(F.count("*").alias("ways"), F.min("source.doc_id").alias("least"), F.max("last").alias("most"))
               .filter("least < most").select("anchor", "ways"))
    shared = store(join_facts(paths, anchors, "anchor", "ways").drop("anchor"), "passage_ways")
    branching = shared.filter("ways > 1").select("path", "source.doc_id", "source.begin")
    split = compact_edges(_edges(docs, branching, window, anchor))
    whole = shared.filter("ways = 1").select("path", F.lit(0).cast("long").alias("from"), F.col("source.length").alias("to"),
                                             F.col("source.doc_id").alias("source"))
    # One row for each different stretch that some document repeats, with all its paths from earlier documents.
    judged = (whole.union(split).join(shared.select("path", "uses", "last", F.col("source.digest").alias("check")), "path").filter("source < last")
              .groupBy("path", "uses", "check").agg(F.collect_list(F.struct("from", "to", "source")).alias("runs")))
    return (join_facts(stretches.drop("anchor", "length"), judged, "path", "uses").filter("digest = check")
            .select("doc_id", "begin", F.explode("runs").alias("run")).filter("run.source < doc_id")
            .groupBy("doc_id").agg(F.collect_list(F.struct(
                (F.col("begin") + F.col("run.from")).alias("a"),
                (F.col("begin") + F.col("run.to") + window - 1).alias("b"))).alias("spans")))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, kept, n_words, n_removed) for each whole text of (doc_id, text).

    A word is removed if a window of ``window`` words over it also starts in a document with a smaller
    doc_id; ``kept`` has the other words, joined by one space. Windows are judged on the input, and none
    crosses documents. Words are runs of characters other than ASCII white space and count as they are
    written. A null or empty text has no words; a text with fewer words than a window keeps them all.
    Repeated doc_ids count as one document. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spans = settle(repeated_spans(docs.filter("doc_id is not null"), window, anchor))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or "").encode().split()
                stay, at = [], 0
                for span in sorted(found or (), key=lambda s: s["a"]):
                    stay += words[at:max(at, span["a"])]
                    at = max(at, span["b"])
                stay += words[at:]
                kept.append(b" ".join(stay).decode())
                counts.append(len(words))
                removed.append(len(words) - len(stay))
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                  names=["doc_id", "kept", "n_words", "n_removed"])

    marked = mark_known(docs, "doc_id", spans.select("doc_id"))
    changed = marked.filter("maybe").drop("maybe").join(spans, "doc_id", "left")
    others = marked.filter("not maybe").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return changed.unionByName(others).mapInArrow(run, "doc_id long, kept string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier ones, and a digest of the words that stay."""
    return remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
