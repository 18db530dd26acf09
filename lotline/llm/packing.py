"""Packing of documents into token sequences of several lengths, none of which needs padding.

Each task packs the documents of its own part of the table, so nothing is shuffled. A document longer
than the longest context gives whole windows; its rest, like every shorter document, is routed to the
smallest context that holds it. Windows are opened from the longest context down, each by one document;
the gap is filled with the longest shorter documents that fit, and what then is left with the start of
another document, whose rest stays in the pool. So every sequence fills its context exactly. Only a
task's very last documents may leave a window open; that one is cut into shorter powers of two.

Sequences of one context form steps with equally many tokens; sequences are dealt to a step by
attention cost (the sum of squared piece lengths), dearest first, to the cheapest step with room. Those
that do not fill a step wait for later ones, so only a task's last step of each context may be smaller.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.tables import table
from lotline.llm.text import slices
from lotline.llm.tokens import encoder, vocabulary_path

CONTEXTS = (512, 1024, 2048, 4096)
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "context int, step long")
Piece = tuple[int, int, int]  # length, document, first token


def fill_windows(pool: list[Piece], contexts: tuple[int, ...] = CONTEXTS, last: bool = False,
                 ) -> tuple[list[list[Piece]], list[Piece]]:
    """Pack pieces into windows that are exactly full; returns the windows and the pieces left over.

    With ``last``, the pieces left over are cut into windows of shorter powers of two as well.
    """
    longest = contexts[-1]
    windows: list[list[Piece]] = []
    waiting: list[Piece] = []
    for length, doc, start in pool:
        while length >= longest:
            windows.append([(longest, doc, start)])
            length, start = length - longest, start + longest
        if length:
            waiting.append((length, doc, start))
    waiting.sort()
    while waiting:
        window = [waiting.pop()]
        gap = next(c for c in contexts if c >= window[0][0]) - window[0][0]
        while gap and waiting:
            fits = bisect_right(waiting, (gap, float("inf"), 0))
            if fits:
                window.append(waiting.pop(fits - 1))
            else:
                length, doc, start = waiting.pop()
                window.append((gap, doc, start))
                insort(waiting, (length - gap, doc, start + gap))
            gap -= window[-1][0]
        if not gap:
            windows.append(window)
        elif not last:
            return windows, window
        else:
            room, window = 0, window[::-1]
            rest = sum(p[0] for p in window)
            while window:
                if not room:
                    room = 1 << (rest.bit_length() - 1)
                    rest -= room
                    windows.append([])
                length, doc, start = window.pop()
                taken = min(room, length)
                windows[-1].append((taken, doc, start))
                room -= taken
                if length > taken:
                    window.append((length - taken, doc, start + taken))
    return windows, []


def balance_steps(windows: list[list[Piece]], step_tokens: int, last: bool = False) -> list[tuple[int, int] | None]:
    """Give each window its context and step; steps of a context hold equally many windows.

    Windows that do not fill a step get None; with ``last``, those of a context form a smaller step.
    """
    by_context: dict[int, list[tuple[int, int]]] = {}
    for at, window in enumerate(windows):
        by_context.setdefault(sum(p[0] for p in window), []).append((sum(p[0] ** 2 for p in window), at))
    placed: list[tuple[int, int] | None] = [None] * len(windows)
    steps = 0
    for context, costs in sorted(by_context.items()):
        room = max(1, step_tokens // context)
        full = len(costs) // room * room
        for part in (costs[:full], costs[full:] if last else []):
            heap = [(0, steps + k, room) for k in range(-(-len(part) // room))]
            steps += len(heap)
            for cost, at in sorted(part, reverse=True):
                total, step, free = heapq.heappop(heap)
                placed[at] = (context, step)
                if free > 1:
                    heapq.heappush(heap, (total + cost, step, free - 1))
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, contexts: tuple[int, ...] = CONTEXTS,
                   step_tokens: int = 16 * 4096) -> DataFrame:
    """Pack every document of (doc_id, text) into full sequences; one row per piece of a document.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers. ``start`` is its place in the
    document, ``offset`` in its sequence. Every document, also an empty or null text, ends with
    ``end_id``. Other columns are ignored; a null doc_id stays null; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        first = TaskContext.get().partitionId() << 33
        sequences = steps = 0
        held: dict[int, tuple[int | None, np.ndarray]] = {}
        pool: list[Piece] = []
        waiting: list[list[Piece]] = []

        def rows(windows: list[list[Piece]], last: bool = False) -> pa.RecordBatch:
            nonlocal sequences, steps, waiting
            out = []
            windows = waiting + windows
            placed = balance_steps(windows, step_tokens, last)
            waiting = [window for window, place in zip(windows, placed) if place is None]
            for window, place in zip(windows, placed):
                if place is None:
                    continue
                context, step = place
                offset = 0
                for length, doc, start in window:
                    doc_id, ids = held[doc]
                    out.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids),
                                first + sequences, offset, context, first + steps + step))
                    offset += length
                sequences += 1
            steps += max((place[1] for place in placed if place), default=-1) + 1
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3 + [pa.int32(), pa.int64()]
            columns = list(zip(*out)) if out else [()] * len(types)
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        count = 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for at, texts in slices(batch.column(1)):
                ids, offsets = encode(texts, end_id)
                for k in range(len(texts)):
                    held[count] = (doc_ids[at + k], ids[offsets[k]:offsets[k + 1]])
                    pool.append((int(offsets[k + 1] - offsets[k]), count, 0))
                    count += 1
                windows, pool = fill_windows(pool, contexts)
                yield rows(windows)
                held = {doc: (held[doc][0], held[doc][1].copy()) for doc in {p[1] for window in (pool, *waiting) for p in window}}
        yield rows(fill_windows(pool, contexts, last=True)[0], last=True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(table(spark, folder, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "context", "step")
