"""FM-index over a delimited word list, searched for words with one error behind an exact beginning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# States are followed for about this many queries at a time, which bounds memory.
QUERIES = 20_000


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these lengths, each element's run and its place in it."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)


class WordIndex:
    """Suffix order of distinct words, written backwards and delimited, with the letters before each suffix.

    An interval of suffix ranks stands for all words that begin with the letters read so far; one more
    letter narrows it by two binary searches. The index of the words written backwards does the same from
    their ends, so a pair of indexes searches in both directions.
    """

    def __init__(self, words: list[str]) -> None:
        self.count = len(words)
        length = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("\0".join(w[::-1] for w in [*words, ""]).encode("utf-32-le"), np.uint32)
        self.alphabet = np.unique(points)
        letters = np.searchsorted(self.alphabet, points).astype(np.int64)
        self.size = len(letters)
        self.starts = np.cumsum(length + 1) - length - 1
        # Delimiters differ, in word order, so that suffixes differ within a word's length.
        rank = letters + self.count
        rank[letters == 0] = np.arange(self.count)
        order, step = np.argsort(rank, kind="stable"), 1
        while True:
            later = np.zeros(self.size, np.int64)
            later[:-step or None] = rank[step:] if step < self.size else 0
            key = rank * (self.size + len(self.alphabet) + self.count + 1) + later
            order = np.argsort(key, kind="stable")
            key = key[order]
            new = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])[:self.size]
            rank = np.empty(self.size, np.int64)
            rank[order] = new
            if not self.size or new[-1] == self.size - 1:
                break
            step *= 2
        self.suffixes = order
        self.before = letters[order - 1]
        # Sorted (letter, rank) pairs: a binary search counts a letter up to a rank and all smaller letters.
        self.places = np.sort(self.before * (self.size + 1) + np.arange(self.size))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letters of each word as a row, padded, and the lengths; letters that no word has are -1."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        row, column = _spread(length)
        out = np.full((len(words), int(length.max(initial=0)) + 1), -1, np.int64)
        out[row, column] = np.where(self.alphabet[at] == points, at, -1)
        return out, length

    def narrow(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter; empty ones have equal ends."""
        base = np.maximum(letter, 0) * (self.size + 1)
        low, high = np.searchsorted(self.places, base + low), np.searchsorted(self.places, base + high)
        return low, np.where(letter > 0, high, low)

    def letters_in(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for the letters that may follow: those that stand in a short interval, else all."""
        wide = high - low > len(self.alphabet)
        run, place = _spread(np.where(wide, 0, high - low))
        found = np.unique(run * len(self.alphabet) + self.before[low[run] + place])
        rest = np.flatnonzero(wide)
        run = np.concatenate([found // len(self.alphabet), np.repeat(rest, len(self.alphabet) - 1)])
        letter = np.concatenate([found % len(self.alphabet), np.tile(np.arange(1, len(self.alphabet)), len(rest))])
        return run[letter > 0], letter[letter > 0]

    def one_error_after(self, words: list[str], exact: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, indexed word) wherever the first ``exact`` letters agree and the rest differs by one letter
        that is inserted, deleted or replaced. A pair may come more than once."""
        for first in range(0, len(words) if self.count else 0, QUERIES):
            part = slice(first, first + QUERIES)
            query, found = self._search(*self.encode(words[part]), exact[part])
            yield query + first, found

    def _search(self, letters: np.ndarray, length: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        query = np.arange(len(letters))
        low, high = np.zeros(len(query), np.int64), np.full(len(query), self.count)
        pending = []
        for at in range(letters.shape[1]):
            free = (at >= exact[query]) & (at <= length[query])
            q, lo, hi = query[free], low[free], high[free]
            run, letter = self.letters_in(lo, hi)
            new_low, new_high = self.narrow(lo[run], hi[run], letter)
            other = (at < length[q[run]]) & (letter != letters[q[run], at])
            left_out = at < length[q]
            pending += [(q[run], new_low, new_high, np.full(len(run), at)),
                        (q[run][other], new_low[other], new_high[other], np.full(other.sum(), at + 1)),
                        (q[left_out], lo[left_out], hi[left_out], np.full(left_out.sum(), at + 1))]
            low, high = self.narrow(low, high, letters[query, at])
            alive = low < high
            query, low, high = query[alive], low[alive], high[alive]
        query, low, high, at = (np.concatenate(c) for c in zip(*pending))
        done = []
        while len(query):
            ended = at == length[query]
            run, place = _spread(np.where(ended, high - low, 0))
            row = low[run] + place
            whole = self.before[row] == 0
            done.append((query[run[whole]], np.searchsorted(self.starts, self.suffixes[row[whole]])))
            query, low, high, at = (x[~ended] for x in (query, low, high, at))
            low, high = self.narrow(low, high, letters[query, at])
            alive = low < high
            query, low, high, at = query[alive], low[alive], high[alive], at[alive] + 1
        none = np.zeros(0, np.int64)
        return tuple(np.concatenate([none, *c]) for c in zip(*done)) if done else (none, none)
