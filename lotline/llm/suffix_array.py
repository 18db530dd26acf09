"""Suffix arrays by prefix doubling on whole arrays.

Suffixes are first ranked by as many symbols as fit one number. Two ranks side by side then rank them by
twice as many symbols, until all differ or the wanted length is reached.
"""

from __future__ import annotations

import numpy as np


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Places of the keys among the distinct ones, from 1."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(keys)])
    return ranks


def prefix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """Rank of each suffix of some bytes by its first ``length`` ones; equal beginnings share a rank.

    A suffix that ends comes before those that go on.
    """
    here = np.bincount(text, minlength=256) > 0
    symbols = np.cumsum(here)[text]
    base, known, keys = int(here.sum()) + 1, 1, symbols.copy()
    while known < min(length, len(text)) and base ** (known + 1) < 2 ** 63:
        keys *= base
        keys[:-known] += symbols[known:]
        known += 1
    ranks = _ranks(keys)
    while known < length and ranks.max(initial=0) < len(text):
        step = min(known, length - known)
        keys = ranks * (len(text) + 1)
        keys[:-step] += ranks[step:]
        ranks = _ranks(keys)
        known += step
    return ranks


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order."""
    return np.argsort(prefix_ranks(np.frombuffer(text, np.uint8), len(text))).tolist()
