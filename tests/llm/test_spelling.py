"""Words one letter apart and their groups, against a plain search over all deletions, on made-up words."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lotline.llm.spelling import follow_forms, group_spellings, near_words
from lotline.llm.word_index import WordIndex


def apart_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_groups(occurrences: list[str]) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(occurrences).items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if apart_by_one(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = top if top and n[top] >= 10 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None
    return out


def made_up_words() -> list[str]:
    rng = random.Random(4)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(5, 9))) for _ in range(300)]
    out = [w for w in words for _ in range(rng.choice([1, 2, 3, 30, 400]))]
    return out + ["aaaaaaaaaaaa" * 4] * 2 + ["zzzzzzz", "😀😀😀😀😀😀😀", "😀😀😀😀😀😀"] * 3


def test_groups_equal_a_plain_search(spark):
    words = made_up_words()
    df = spark.createDataFrame([(w, k) for k, w in enumerate([*words, None, ""])], "word string, n int")
    rows = group_spellings(df).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == plain_groups(words)
    assert len({r.word for r in rows}) == len(rows)


def test_halves_dealt_over_several_blocks_lose_no_pair(spark):
    words = sorted(set(made_up_words()))
    counts = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    pairs = sorted((r.word, r.near) for r in near_words(counts, block_rows=20).collect())
    assert pairs == sorted((a, b) for a in words for b in words if apart_by_one(a, b))


@pytest.mark.parametrize("words", [[], ["a"], ["ab", "b", "abc", "ba", "aab"]])
def test_index_search(words):
    found = defaultdict(set)
    for query, word in WordIndex(words).one_error_after(["ab", "xb", ""], np.array([1, 0, 0])):
        for q, w in zip(query.tolist(), word.tolist()):
            found[q].add(words[w])
    assert found[0] == {w for w in words if w[:1] == "a" and apart_by_one("ab", w)}
    assert found[1] == {w for w in words if apart_by_one("xb", w)}
    assert found[2] == {w for w in words if len(w) == 1}


def test_no_words_and_long_chains(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).collect() == []
    steps = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(9)], "word string, form string")
    assert {r.word: r.root for r in follow_forms(steps).collect()} == {f"w{k}": "w9" for k in range(9)}
