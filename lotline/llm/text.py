"""Vectorised access to the words of Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Functions take slices of about a megabyte, so a task's memory does not depend on its input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Split a text column into runs of rows of about ``max_bytes`` (one row at least).

    Yields the first row's index and the run as large_string; nulls become empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = column.chunk(0) if column.num_chunks else pa.array([], pa.large_string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    at, done = 0, 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield at, column.slice(at, stop - at)
        at, done = stop, int(ends[stop - 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large_string array as one array, and the texts' offsets in it."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and each text's offset in the list of words."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def _power_table(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, kept for the next slice."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def prefix_hashes(raw: np.ndarray, fold: bool = False) -> np.ndarray:
    """Running polynomial sums over the bytes, from which ``span_hashes`` takes any span's hash."""
    values = _VALUES[_FOLD] if fold else _VALUES
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(values[raw] * _power_table(_BASE, len(raw)), out=sums[1:])
    return sums


def running_sums(values: np.ndarray) -> np.ndarray:
    """As ``prefix_hashes``, over any 64-bit values instead of bytes: hashes of runs of words, for example."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; equal spans have equal hashes wherever they stand."""
    down = _power_table(_BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def fast_span_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """A weaker 64-bit hash of the span of ``length`` values at every place, good for comparing sizes."""
    out = sums[length:] - sums[:-length]
    out *= _power_table(_BASE_INVERSE, len(out))
    out ^= out >> np.uint64(29)
    out *= np.uint64(0x94D049BB133111EB)
    return out


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hash of every word; ``fold`` makes A-Z equal to a-z."""
    return span_hashes(prefix_hashes(raw, fold), starts, ends)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's set of lower-cased word shingles as sorted distinct 64-bit hashes.

    A text with fewer words has its whole sequence as its one shingle; one without words, none.
    """
    raw, offsets = text_bytes(texts)
    starts, ends, of_text = word_spans(raw, offsets)
    hashes = word_hashes(raw, starts, ends, fold=True)
    rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        rolled = mix(rolled + hashes[k:k + len(rolled)] + np.uint64(k + 1))
    sets = []
    for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        else:
            short = np.zeros(min(1, b - a), dtype=np.uint64)
            for k in range(a, b):
                short = mix(short + hashes[k:k + 1] + np.uint64(k - a + 1))
            sets.append(mix(short + np.uint64(b - a)))
    return sets
