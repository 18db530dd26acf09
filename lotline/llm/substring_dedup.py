"""Removal of byte strings that an earlier document already holds, whole texts, any alignment.

Every string of ``LENGTH`` bytes has an anchor: the smallest hash among its 24-byte pieces. Equal strings
have equal anchors, and neighbouring strings mostly share theirs, so runs of them travel as one unit.

1. Anchors are counted; those of one text only need no further look.
2. The other anchors' units are gathered by anchor, each different unit once with its first document.
3. Where the units of an anchor differ, a suffix array over them sets equal strings side by side, which
   gives each string's first document. The units of a frequent anchor are dealt over several arrays; the
   strings of these arrays then meet by their hashes.
4. Back in its document, a string is removed if its first document is an earlier one.

Copies of a whole text are settled by the text's first document alone. Nothing is gathered by document
but its own spans, and a passage that a large share of documents holds is one unit, not one row for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.suffix_array import prefix_ranks
from lotline.llm.tables import mark_known, settle, store, table
from lotline.llm.text import fast_span_hashes, prefix_hashes, slices, span_hashes, text_bytes

LENGTH = 50
PIECE = 24
# Strings in a unit, at most; anchors in a bucket, about; bytes under one suffix array, about.
UNIT_STRINGS = 64
BUCKET_BYTES = 32 << 20
ARRAY_BYTES = 1 << 18
# Anchors with more different units than this are dealt over several suffix arrays.
ARRAY_UNITS = 1_000
# Anchors are looked up by this many hashed places, which bounds the table that is broadcast.
ANCHOR_PLACES = 1 << 18
# Texts that are cut into units at a time, which takes a hundred times as much memory.
UNIT_SLICE = 512 << 10
# A task recalls about this many texts, whose copies it then skips.
RECALLED_TEXTS = 500_000


def find_units(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Units of all texts: anchor, hash of the bytes, text, first byte in all texts, number of strings.

    The last array holds the texts' offsets. Anchors have 40 bits; a chance match costs only time.
    """
    raw, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    strings = np.maximum(sizes - length + 1, 0)
    if not strings.any():
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, offsets
    sums = prefix_hashes(raw)
    least = fast_span_hashes(sums, PIECE)
    width, have = length - PIECE + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    # Strings that would cross into the next text are left out.
    text = np.repeat(np.arange(len(texts)), strings)
    starts = np.arange(len(text)) + np.repeat(offsets[:-1] - np.cumsum(strings) + strings, strings)
    least = least[starts]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])])
    run = np.flatnonzero(new)
    place = np.arange(len(starts)) - np.repeat(run, np.diff(np.append(run, len(starts))))
    first = np.flatnonzero(place % UNIT_STRINGS == 0)
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    units = span_hashes(sums, begin, begin + count + length - 1)
    return (least[first] >> np.uint64(24)).astype(np.int64), units.view(np.int64), text[first], begin, count, offsets


def shared_anchors(docs: DataFrame, buckets: int, length: int) -> DataFrame:
    """(key, anchors) with the anchors of each text of (key, text) that another text has as well.

    Each anchor is there once for a text, however many copies of the text there are.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        seen: set[int] = set()
        for batch in batches:
            if len(seen) > RECALLED_TEXTS:
                seen.clear()
            new = []
            for key in batch.column(0).to_pylist():
                new.append(key not in seen)
                seen.add(key)
            batch = batch.filter(pa.array(new, pa.bool_()))
            keys = batch.column(0).to_numpy()
            for start, large in slices(batch.column(1)):
                found = [(at, *find_units(texts, length)) for at, texts in slices(large, UNIT_SLICE)]
                anchors = np.concatenate([f[1] for f in found])
                text = np.concatenate([start + f[0] + f[3] for f in found])
                order = np.lexsort((anchors, text, anchors % buckets))
                anchors, text = anchors[order], text[order]
                fresh = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])])[:len(anchors)]
                anchors, text = anchors[fresh], text[fresh]
                cuts = np.searchsorted(anchors % buckets, np.arange(buckets + 1)).tolist()
                rows = [(b, anchors[i:j], keys[text[i:j]]) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
                yield pa.record_batch([
                    pa.array([r[0] for r in rows], pa.int32()),
                    pa.array([r[1].view(np.uint8).reshape(-1, 8)[:, :5].tobytes() for r in rows], pa.binary()),
                    pa.array([pack(r[2].tobytes()) for r in rows], pa.binary())], names=["bucket", "anchors", "keys"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress

        def shared() -> pa.RecordBatch:
            short = np.frombuffer(b"".join(h[0] for h in held), np.uint8).reshape(-1, 5)
            anchors = np.zeros((len(short), 8), np.uint8)
            anchors[:, :5] = short
            anchors = anchors.view(np.int64).ravel()
            keys = np.frombuffer(b"".join(unpack(h[1]) for h in held), np.int64)
            order = np.argsort(anchors, kind="stable")
            anchors, keys = anchors[order], keys[order]
            group = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
            mixed = np.minimum.reduceat(keys, group) != np.maximum.reduceat(keys, group)
            keep = np.repeat(mixed, np.diff(np.append(group, len(anchors))))
            anchors, keys = anchors[keep], keys[keep]
            owner = np.mod(keys, buckets)
            order = np.lexsort((anchors, keys, owner))
            anchors, keys, owner = anchors[order], keys[order], owner[order]
            # A bucket has all rows of its anchors, so copies sent by several tasks meet here.
            once = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (keys[1:] != keys[:-1])])[:len(keys)]
            anchors, keys, owner = anchors[once], keys[once], owner[once]
            cuts = np.searchsorted(owner, np.arange(buckets + 1)).tolist()
            rows = [(b, keys[i:j].tobytes(), anchors[i:j].tobytes()) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
            owners, keys, anchors = zip(*rows) if rows else ((), (), ())
            return pa.record_batch([pa.array(owners, pa.int32()), pa.array(keys, pa.binary()), pa.array(anchors, pa.binary())],
                                   names=["owner", "keys", "anchors"])

        bucket, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket and held:
                    yield shared()
                    held = []
                bucket = row["bucket"]
                held.append((row["anchors"], row["keys"]))
        if held:
            yield shared()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> pa.RecordBatch:
            keys, anchors = (np.frombuffer(b"".join(h[k] for h in held), np.int64) for k in (0, 1))
            order = np.argsort(keys, kind="stable")
            keys, anchors = keys[order], anchors[order]
            cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            return pa.record_batch([pa.array(keys[cuts]), pa.array([[a.tobytes()] for a in np.split(anchors, cuts[1:])], pa.list_(pa.binary()))],
                                   names=["key", "anchors"])

        owner, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["owner"] != owner and held:
                    yield texts()
                    held = []
                owner = row["owner"]
                held.append((row["keys"], row["anchors"]))
        if held:
            yield texts()

    sent = docs.select("key", "text").mapInArrow(send, "bucket int, anchors binary, keys binary")
    # Buckets send the anchors of many texts at once, not a row for each text.
    found = (sent.repartition(buckets, "bucket").sortWithinPartitions("bucket")
             .mapInArrow(match, "owner int, keys binary, anchors binary"))
    return (found.repartition(buckets, "owner").sortWithinPartitions("owner")
            .mapInArrow(gather, "key long, anchors array<binary>"))


@dataclass(frozen=True)
class Strings:
    """All strings of some units in ascending order: unit, place in it, and where each group of equal ones starts."""

    unit: np.ndarray
    place: np.ndarray
    groups: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.groups, len(self.unit)))


def sort_strings(units: list[bytes], length: int) -> Strings:
    """The strings of ``length`` bytes of the units, by the suffix array of all units joined."""
    size = np.fromiter(map(len, units), np.int64, len(units))
    strings = size - length + 1
    unit = np.repeat(np.arange(len(units)), strings)
    place = np.arange(len(unit)) - np.repeat(np.cumsum(strings) - strings, strings)
    # Suffixes whose first bytes reach into the next unit are no strings.
    ranks = prefix_ranks(np.frombuffer(b"".join(units), np.uint8), length)[(np.cumsum(size) - size)[unit] + place]
    order = np.argsort(ranks, kind="stable")
    ranks = ranks[order]
    return Strings(unit[order], place[order], np.flatnonzero(np.concatenate([[True], ranks[1:] != ranks[:-1]])[:len(ranks)]))


def first_documents(strings: Strings, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of a unit as (unit, first, end, smallest document with an equal string)."""
    least = np.repeat(np.minimum.reduceat(docs[strings.unit], strings.groups), strings.sizes())
    order = np.lexsort((strings.place, strings.unit))
    unit, place, least = strings.unit[order], strings.place[order], least[order]
    start = np.flatnonzero(np.concatenate([[True], (unit[1:] != unit[:-1]) | (least[1:] != least[:-1])]))
    return unit[start], place[start], place[np.append(start[1:], len(unit)) - 1] + 1, least[start]


def deal_units(different: DataFrame, counted: DataFrame, array_units: int) -> DataFrame:
    """Add ``part`` and ``dealt`` to units: those of a frequent anchor have parts of about ``array_units``."""

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(ANCHOR_PLACES))

    # Anchors that share a place with a frequent one are dealt as well, which costs only time.
    parts = counted.groupBy(place("anchor").alias("place")).agg(F.ceil(F.max("n") / array_units).cast("int").alias("parts"))
    return (different.withColumn("place", place("anchor")).join(F.broadcast(parts), "place", "left")
            .select("anchor", F.coalesce(F.pmod(F.xxhash64("unit"), "parts"), F.lit(0)).cast("int").alias("part"),
                    F.col("parts").isNotNull().alias("dealt"), "unit", "doc_id", "bytes"))


def judge_units(different: DataFrame, counted: DataFrame, length: int, array_units: int = ARRAY_UNITS) -> DataFrame:
    """(unit, from, to, first): strings of each unit and a document that holds them, the first one among others.

    ``different`` has each unit once as (anchor, unit, doc_id, bytes) with its first document; ``counted``
    has (anchor, n), the number of units of every anchor with more than ``array_units``.
    """

    names = ["unit", "from", "to", "first", "string", "units", "places"]

    def rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        count = len(columns["first"])
        kinds = [pa.int64()] * 5 + [pa.list_(pa.int64())] * 2
        return pa.record_batch([columns[n] if n in columns else pa.nulls(count, kind) for n, kind in zip(names, kinds)], names=names)

    def judge(differ: list[tuple[int, int, bytes, bool]]) -> Iterator[pa.RecordBatch]:
        ids, docs, units, dealt = zip(*differ)
        ids, docs, dealt = np.array(ids, np.int64), np.array(docs, np.int64), np.array(dealt, bool)
        strings = sort_strings(units, length)
        unit, begin, end, first = first_documents(strings, docs)
        yield rows({"unit": pa.array(ids[unit]), "from": pa.array(begin), "to": pa.array(end), "first": pa.array(first)})
        # Equal strings have one anchor, so either all or none of them are dealt.
        across = dealt[strings.unit[strings.groups]]
        if across.any():
            sizes, inside = strings.sizes(), np.repeat(across, strings.sizes())
            size = np.fromiter(map(len, units), np.int64, len(units))
            start = strings.groups[across]
            at = (np.cumsum(size) - size)[strings.unit[start]] + strings.place[start]
            hashes = span_hashes(prefix_hashes(np.frombuffer(b"".join(units), np.uint8)), at, at + length)
            cuts = pa.array(np.concatenate([[0], np.cumsum(sizes[across])]), pa.int32())
            least = np.minimum.reduceat(docs[strings.unit], strings.groups)[across]
            yield rows({"first": pa.array(least), "string": pa.array(hashes.view(np.int64)),
                        "units": pa.ListArray.from_arrays(cuts, pa.array(ids[strings.unit[inside]])),
                        "places": pa.ListArray.from_arrays(cuts, pa.array(strings.place[inside]))})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone: list[tuple[int, int, int]] = []
        differ: list[tuple[int, int, bytes, bool]] = []
        held: list[tuple[int, int, bytes, bool]] = []
        size, group = 0, None

        def end_group() -> None:
            nonlocal size, held
            if len(held) == 1 and not held[0][3]:
                unit, doc, string, _ = held[0]
                alone.append((unit, len(string) - length + 1, doc))
            else:
                differ.extend(held)
                size += sum(len(h[2]) for h in held)
            held = []

        def whole_units() -> pa.RecordBatch:
            unit, end, first = (pa.array(c, pa.int64()) for c in (zip(*alone) if alone else ((), (), ())))
            alone.clear()
            return rows({"unit": unit, "from": pa.array(np.zeros(len(unit), np.int64)), "to": end, "first": first})

        for batch in batches:
            for anchor, part, dealt, unit, doc, string in zip(*(c.to_pylist() for c in batch.columns)):
                if (anchor, part) != group:
                    end_group()
                    group = anchor, part
                    if size > ARRAY_BYTES:
                        yield from judge(differ)
                        differ, size = [], 0
                held.append((unit, doc, string, dealt))
            yield whole_units()
        end_group()
        if differ:
            yield from judge(differ)
        yield whole_units()

    judged = store(deal_units(different, counted, array_units).repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(
        compare, "unit long, from long, to long, first long, string long, units array<long>, places array<long>"), "judged_units")
    # A string of several arrays has one row for each, however many units hold it.
    strings = judged.filter("string is not null")
    least = strings.groupBy("string").agg(F.min("first").alias("least"), F.max("first").alias("most")).filter("least < most")
    earlier = (strings.join(least, "string").filter("least < first")
               .select("least", F.explode(F.arrays_zip("units", "places")).alias("at"))
               .select("at.units", "at.places", F.col("at.places") + 1, "least"))
    return judged.filter("string is null").select("unit", "from", "to", "first").union(earlier)


def remove_repeats(docs: DataFrame, length: int = LENGTH, array_units: int = ARRAY_UNITS, as_text: bool = False) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for each text of (doc_id, text) as UTF-8 bytes.

    A byte is removed if a string of ``length`` bytes over it also starts in a document with a smaller
    doc_id; ``kept`` has the other bytes. Strings are judged on the input. A null text is an empty one;
    texts shorter than ``length`` stay as they are. doc_id must be unique and not null. Anchors with more
    than ``array_units`` different units are shared out among tasks; the result is the same. ``kept`` is
    binary, as a cut may split a character; with ``as_text`` it is a string without such remains.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.xxhash64("text").alias("key"))
    sizes = settle(docs.select("doc_id", "key", F.octet_length("text").alias("size")))
    firsts = settle(sizes.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.sum("size").alias("size")))
    total = firsts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shared = shared_anchors(docs, int(total // BUCKET_BYTES) + 1, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at, texts in slices(batch.column(1), UNIT_SLICE):
                anchors, units, text, begin, count, offsets = find_units(texts, length)
                wanted = np.zeros(len(anchors), dtype=bool)
                cuts = np.searchsorted(text, np.arange(len(texts) + 1))
                for k in range(len(texts)):
                    known = np.frombuffer(b"".join(batch.column(2)[at + k].as_py()), np.int64)
                    wanted[cuts[k]:cuts[k + 1]] = np.isin(anchors[cuts[k]:cuts[k + 1]], known)
                raw = text_bytes(texts)[0].tobytes()
                anchors, units, text, begin, count = (x[wanted] for x in (anchors, units, text, begin, count))
                yield pa.record_batch([
                    pa.array(anchors), pa.array(units), pa.array(ids[at + text]), pa.array(begin - offsets[text]),
                    pa.array([raw[b:b + n + length - 1] for b, n in zip(begin.tolist(), count.tolist())], pa.binary())],
                    names=["anchor", "unit", "doc_id", "begin", "bytes"])

    wanted = settle(firsts.select("key", "doc_id").join(shared, "key").select("doc_id", "anchors"))
    found = (mark_known(docs.select("doc_id", "text"), "doc_id", wanted.select("doc_id")).filter("maybe")
             .join(wanted, "doc_id").select("doc_id", "text", "anchors")
             .mapInArrow(cut, "anchor long, unit long, doc_id long, begin long, bytes binary"))
    found = store(found, "repeated_units")

    different = found.groupBy("unit").agg(F.min("doc_id").alias("doc_id"), F.min("anchor").alias("anchor"), F.first("bytes").alias("bytes"))
    counted = (found.select("anchor", "unit").distinct().groupBy("anchor").agg(F.count("*").alias("n"))
               .filter(F.col("n") > array_units))
    judged = judge_units(different, counted, length, array_units)
    spans = (found.select("unit", "doc_id", "begin").join(judged, "unit").filter("first < doc_id")
             .groupBy("doc_id").agg(F.collect_list(F.struct((F.col("begin") + F.col("from")).alias("a"),
                                                            (F.col("begin") + F.col("to") + length - 1).alias("b"))).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, original, spans_ in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                raw = text.encode()
                merged: list[list[int]] = []
                if not original and len(raw) >= length:
                    merged = [[0, len(raw)]]
                for a, b in sorted((s["a"], s["b"]) for s in spans_ or ()) if original else ():
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], b)
                    else:
                        merged.append([a, b])
                edges = [0, *(e for m in merged for e in m), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((kept, len(raw), len(raw) - len(kept), len(merged)))
            kept, *counts = zip(*out) if out else ((), (), (), ())
            kept = pa.array([k.decode(errors="ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            yield pa.record_batch([batch.column(0), kept, *(pa.array(c, pa.int64()) for c in counts)],
                                  names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    copies = sizes.join(firsts.select("key", F.col("doc_id").alias("first")), "key").filter("doc_id <> first")
    changed = settle(spans.select("doc_id", F.lit(True).alias("original"), "spans").unionByName(
        copies.select("doc_id", F.lit(False).alias("original")), allowMissingColumns=True))
    marked = mark_known(docs.select("doc_id", "text"), "doc_id", changed.select("doc_id"))
    kind = "string" if as_text else "binary"
    cut_ = (marked.filter("maybe").join(changed, "doc_id", "left")
            .select("doc_id", "text", F.coalesce("original", F.lit(True)).alias("original"), "spans")
            .mapInArrow(remove, f"doc_id long, kept {kind}, n_bytes long, n_removed long, n_spans long"))
    none = F.lit(0).cast("long")
    return cut_.union(marked.filter(~F.col("maybe")).select(
        "doc_id", F.col("text").cast(kind), F.octet_length("text").cast("long"), none, none))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what stays."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
