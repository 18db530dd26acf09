"""Exact Jaccard join of documents as word-shingle sets, by pivots, regions and windows.

Jaccard distance is a metric. The join narrows it down in three steps, each of which keeps every linked pair.

1. The sets with one shingle are the first pivots: a document lies nearest to the pivots that it holds, all at
   the same distance. Order all pivots, rare ones first. A document within the threshold of another misses at
   most a known share of its shingles, so copying a document into the regions of its first pivots, one more
   than it may miss, puts every linked pair into a common region.
2. Inside a region all shingles are dealt into 64 parts or more by their hash. In each part, two sets differ by at
   least the difference of their sizes, which are their distances to the empty set; if these sum to more than
   linked sets may differ by, the pair is no link. The other pairs unite the sets into groups of close ones.
3. Each document's text goes to its group once. There documents serve as pivots of Voronoi regions, windows by
   the triangle inequality copy those near a border, and regions are joined recursively, on whole texts.

No pair is ever a row: blocks return only edges that unite what belongs together. Groups beyond a task's
memory are cut into parts that meet two at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.tables import components, join_facts, mark_known, settle, store, table
from lotline.llm.text import shingle_sets, slices

# The shingles held by most documents, at most this many, are ordered last.
COMMON = 1_000_000
# Sets in a block of close ones, and shingles in a block of texts, half of the most.
BLOCK_SETS = 1_000
BLOCK_SHINGLES = 500_000
# Sets that are compared without further regions, and pivots of a larger region.
WHOLE_REGION = 100
PIVOTS = 12
# A set's shingles are dealt into 2 ** PARTS_BITS parts, or more for long texts, which then have about this many each.
PARTS_BITS = 6
PART_SHINGLES = 16
PROFILE = "doc_id long, n_shingles long, set_id long, parts binary, pivots array<long>"


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of the shingles that most documents hold, ``COMMON`` at most.

    The order only decides how small regions are, never what is linked. Shingles are counted over all
    documents; a task leaves out those that it meets once in some millions.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= 2
            return pa.record_batch([pa.array(values[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])

        held, size = [], 0
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                held += shingle_sets(texts, words)
                size = size + sum(map(len, held[-len(texts):]))
                if size > 4_000_000:
                    yield report()
                    held, size = [], 0
        if held:
            yield report()

    counts = settle(docs.select(F.col("text").cast("string")).mapInArrow(count, "shingle long, n long")
                    .groupBy("shingle").agg(F.sum("n").alias("n")).filter("n >= 8"))
    # The smallest count from which on the list is short enough, by a table of powers of two.
    least, kept = 8, 0
    for r in counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect():
        kept += r["count"]
        if kept > COMMON:
            least = 2 ** (r["power"] + 1)
            break
    rows = counts.filter(F.col("n") >= least).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def profile_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's set size, an id that equal sets share, and its first pivots in the common order."""
    common = common_shingles(docs, words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                sizes, ids, parts, pivots = [], [], [], []
                for shingles in shingle_sets(texts, words):
                    n = len(shingles)
                    sizes.append(n)
                    ids.append(int.from_bytes(blake2b(shingles, digest_size=8).digest(), "little", signed=True) if n else None)
                    bits = max(PARTS_BITS, (n // PART_SHINGLES).bit_length())
                    part = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
                    parts.append(np.minimum(part, 255).astype(np.uint8).tobytes())
                    if len(common) and n:
                        place = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                        shingles = shingles[np.argsort(common[place] == shingles, kind="stable")]
                    pivots.append(shingles[:n - -(-percent * n // 100) + 1 if n else 0].view(np.int64))
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array(sizes, pa.int64()),
                                       pa.array(ids, pa.int64()), pa.array(parts, pa.binary()),
                                       pa.array(pivots, pa.list_(pa.int64()))],
                                      names=["doc_id", "n_shingles", "set_id", "parts", "pivots"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PROFILE)


def spanning_edges(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that unite what is connected among ``count`` members; ``near(one, others)`` tells whom one reaches."""
    left, edges = np.arange(count), []
    while len(left) > 1:
        root, left, todo = int(left[0]), left[1:], [int(left[0])]
        while todo and len(left):
            met = near(todo.pop(), left)
            found, left = left[met].tolist(), left[~met]
            edges += [(root, other) for other in found]
            todo += found
    return edges


def _deal(members: DataFrame, group: str, weight: Column, most: int) -> DataFrame:
    """Add ``one`` and ``other``, so that any two members of a group meet in a block of at most about twice ``most``.

    A group within that size is one block; a larger one is cut into parts, of which each two form a block.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("rows"), F.ceil(F.sum(weight) / most).cast("int").alias("cuts"))
    dealt = (join_facts(members, sizes, group, "rows").withColumn("own", F.pmod(F.xxhash64("set_id"), "cuts").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))))
    return dealt.select(*members.columns, F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other"))


def _join_blocks(dealt: DataFrame, group: str, columns: list[str], join: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """(a, b) set ids for the edges that ``join`` finds among the rows of each block; the first column is set_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            ids = rows.column("set_id").to_numpy()
            found = np.array(join(rows), dtype=np.int64).reshape(-1, 2)
            return pa.record_batch([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], names=["a", "b"])

        held, last = [], None
        for batch in batches:
            keys = np.stack([c.to_numpy() for c in batch.columns[-3:]])
            cuts = (np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a < b and tuple(keys[:, a].tolist()) != last:
                    if held:
                        yield edges()
                    held, last = [], tuple(keys[:, a].tolist())
                held.append(batch.slice(a, b - a))
        if held:
            yield edges()

    keys = [group, "one", "other"]
    return dealt.select(*columns, *keys).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def close_sets(members: DataFrame, percent: int) -> DataFrame:
    """(a, b) edges between sets of (pivot, set_id, n, parts) that their sizes in each part do not rule out."""

    def join(rows: pa.Table) -> list[tuple[int, int]]:
        parts, n = rows.column("parts").to_pylist(), rows.column("n").to_numpy()
        width = np.fromiter(map(len, parts), np.int64, len(parts))
        place, tables = np.zeros(len(parts), np.int64), {}
        for w in np.unique(width).tolist():
            own = np.flatnonzero(width == w)
            place[own] = np.arange(len(own))
            whole = np.frombuffer(b"".join(parts[k] for k in own.tolist()), np.uint8).reshape(-1, w).astype(np.int16)
            # Parts are dealt by the first bits of a hash, so two neighbours make one part of half as many.
            tables[w] = {w: whole, w // 2: whole[:, ::2] + whole[:, 1::2]}

        def near(one: int, others: np.ndarray) -> np.ndarray:
            met, own = np.zeros(len(others), dtype=bool), int(width[one])
            fits = 100 * np.minimum(n[one], n[others]) >= percent * np.maximum(n[one], n[others])
            # Sets of fitting sizes have equally many parts, or one has twice as many.
            for w in {own // 2, own, 2 * own} & tables.keys():
                at, common = np.flatnonzero(fits & (width[others] == w)), min(w, own)
                apart = np.abs(tables[own][common][place[one]] - tables[w][common][place[others[at]]]).sum(axis=1)
                # With union u and intersection i: apart <= u - i, u + i = both sizes and 100 i >= percent u.
                met[at] = (100 + percent) * apart <= (100 - percent) * (n[one] + n[others[at]])
            return met

        return spanning_edges(len(n), near)

    return _join_blocks(_deal(members, "pivot", F.lit(1), BLOCK_SETS), "pivot", ["set_id", "n", "parts"], join)


def linked_members(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges that unite the linked sets, found by Voronoi regions that are joined recursively.

    Some members serve as pivots, and each set goes to the region of its nearest pivot. If two sets are within
    the linking distance, one's distance to the other's pivot exceeds that to its own by twice as much at most;
    every set within that window is copied into the region. Regions that no longer shrink are compared whole.
    """
    size = np.fromiter(map(len, sets), np.int64, len(sets))
    _, ids, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    cuts, reach = np.concatenate([[0], np.cumsum(size)]), 2 * (1 - percent / 100) + 1e-9
    held = np.zeros(len(count), dtype=bool)

    def shared(one: int, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
        own = ids[cuts[one]:cuts[one + 1]]
        held[own] = True
        both = np.add.reduceat(held[flat], starts, dtype=np.int64)
        held[own] = False
        return both

    def region(members: np.ndarray) -> list[tuple[int, int]]:
        flat = np.concatenate([ids[cuts[k]:cuts[k + 1]] for k in members])
        starts = np.cumsum(size[members]) - size[members]
        if len(members) > WHOLE_REGION:
            pivots = members[::-(-len(members) // PIVOTS)]
            both = np.stack([shared(p, flat, starts) for p in pivots])
            apart = 1 - both / (size[pivots][:, None] + size[members] - both)
            inside = apart <= apart.min(axis=0) + reach
            if inside.sum() < 2 * len(members) and inside.sum(axis=1).max() < 0.8 * len(members):
                return [edge for chosen in inside if chosen.sum() > 1 for edge in region(members[chosen])]

        def near(one: int, others: np.ndarray) -> np.ndarray:
            if len(others) < 0.7 * len(state["left"]):
                state.update(left=others, flat=np.concatenate([ids[cuts[k]:cuts[k + 1]] for k in members[others]]),
                             starts=np.cumsum(size[members[others]]) - size[members[others]])
            both = shared(int(members[one]), state["flat"], state["starts"])[np.searchsorted(state["left"], others)]
            return 100 * both >= percent * (size[members[one]] + size[members[others]] - both)

        state = {"left": np.arange(len(members)), "flat": flat, "starts": starts}
        return [(int(members[a]), int(members[b])) for a, b in spanning_edges(len(members), near)]

    return region(np.arange(len(sets)))


def link_sets(docs: DataFrame, profile: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of all set ids that have a link to another set."""
    # Dealt by pivot once; the regions' marks and the choice of their members both use that.
    # The filter, which the join implies, keeps both uses alike, so that Spark shuffles once for both.
    entries = profile.select("set_id", F.explode("pivots").alias("pivot")).filter("pivot is not null").repartition("pivot")
    # Near copies share many pivots. Regions with the same members have the same mark, and one of them will do.
    # A set that several documents have counts as often in each of its regions, so marks stay comparable.
    code = F.xxhash64("set_id", F.lit(5))
    mark = [F.min("set_id").alias("least"), F.max("set_id").alias("most"), F.count("*").alias("rows"),
            F.sum(F.shiftrightunsigned(code, 32)).alias("high"), F.sum(code.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")]
    shared = (entries.groupBy("pivot").agg(*mark).filter("least < most")
              .groupBy("least", "most", "rows", "high", "low").agg(F.min("pivot").alias("pivot")).select("pivot"))
    members = store(entries.join(shared, "pivot").distinct(), "similarity_regions")
    sets = store(profile.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("parts").alias("parts"))
                 .join(members.select("set_id").distinct(), "set_id"), "similarity_sets")
    close = components(close_sets(members.join(sets.drop("doc_id"), "set_id"), percent))

    def join(rows: pa.Table) -> list[tuple[int, int]]:
        found = [s for _, texts in slices(rows.column("text")) for s in shingle_sets(texts, words)]
        return linked_members(found, percent)

    # Every link lies within a group of close sets, so each text goes to one group.
    dealt = settle(_deal(close.withColumnsRenamed({"node": "set_id", "component": "near"}).join(sets.drop("parts"), "set_id"),
                         "near", F.col("n"), BLOCK_SHINGLES).select("doc_id", "set_id", "near", "one", "other"))
    texts = mark_known(docs.select("doc_id", "text"), "doc_id", dealt.select("doc_id")).filter("maybe").join(dealt, "doc_id")
    return components(_join_blocks(texts, "near", ["set_id", "text"], join))


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document of (doc_id, text).

    Two documents link when their sets of lower-cased ``words``-word shingles have a Jaccard similarity of
    at least ``percent`` hundredths. ``component_id`` is the smallest doc_id reachable by links, itself
    included. A text with fewer words is one shingle; one without words, or null, links with nothing.
    """
    profile = settle(profile_documents(docs, words, percent))
    groups = link_sets(docs, profile, words, percent)
    placed = (profile.select("doc_id", "n_shingles", "set_id").join(groups, F.col("set_id") == F.col("node"), "left")
              .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("part")))
    least = placed.filter("part is not null").groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "part", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 in 100 of their four-word shingles."""
    return join_similar(table(spark, folder, "documents"), words=4, percent=85)
