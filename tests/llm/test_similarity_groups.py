"""Exact links inside groups of close sets, against comparing all pairs, on made-up sets and texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lotline.llm import similarity_join


def united(edges, count):
    root = list(range(count))
    for _ in range(count):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_voronoi_regions_keep_every_link(percent, monkeypatch):
    monkeypatch.setattr(similarity_join, "WHOLE_REGION", 6)
    rng = np.random.default_rng(percent)
    sets = []
    for _ in range(14):
        base = rng.integers(0, 5_000, 60)
        for _ in range(rng.integers(1, 40)):
            changed = base.copy()
            changed[rng.integers(0, 60, rng.integers(0, 14))] = rng.integers(0, 5_000, 1)
            sets.append(np.unique(changed).astype(np.uint64))
    pairs = []
    for a, one in enumerate(sets):
        for b in range(a):
            both = len(np.intersect1d(one, sets[b]))
            if 100 * both >= percent * (len(one) + len(sets[b]) - both):
                pairs.append((b, a))
    edges = similarity_join.linked_members(sets, percent)
    assert set(map(tuple, map(sorted, edges))) and united(edges, len(sets)) == united(pairs, len(sets))


def test_groups_cut_into_blocks_keep_every_link(spark, monkeypatch):
    rng, rows = random.Random(3), []
    base = [f"w{k}" for k in range(60)]
    for k in range(150):
        words = list(base)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(60)] = f"x{rng.randint(0, 99)}"
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    whole = sorted(similarity_join.join_similar(docs, words=3).collect())
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 20)
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 900)
    assert sorted(similarity_join.join_similar(docs, words=3).collect()) == whole
    sets = {d: {tuple(t.split()[i:i + 3]) for i in range(58)} for d, t in rows}
    pairs = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert [r.component_id for r in whole] == united(pairs, len(rows))
