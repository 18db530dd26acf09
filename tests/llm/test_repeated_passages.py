"""Removal of repeated word passages against a plain search over all windows, on made-up texts."""

from __future__ import annotations

import random

from lotline.llm.repeated_passages import remove_repeated_passages


def plain_removal(texts: dict[int, str | None], window: int) -> dict[int, tuple[str, int, int]]:
    first: dict[tuple[str, ...], int] = {}
    words = {d: [w.decode() for w in (t or "").encode().split()] for d, t in texts.items()}
    for d in sorted(texts):
        for k in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][k:k + window]), d)
    out = {}
    for d, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k:k + window])] < d:
                gone.update(range(k, k + window))
        out[d] = " ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone)
    return out


def removed(df, **settings):
    return {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in remove_repeated_passages(df, **settings).collect()}


def test_same_words_go_as_in_a_plain_search(corpus):
    texts = {r.doc_id: r.text for r in corpus.select("doc_id", "text").collect()}
    assert removed(corpus) == plain_removal(texts, 50)


def test_short_windows_over_few_words_branch_everywhere(spark):
    rng = random.Random(11)
    texts = {k: " ".join(rng.choice("abc") for _ in range(rng.randint(0, 60))) for k in range(80)}
    texts |= {k: "a " * rng.randint(5, 40) for k in range(80, 100)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    for window, anchor in ((6, 3), (5, 5), (9, 1)):
        assert removed(df, window=window, anchor=anchor) == plain_removal(texts, window)


def test_no_rows_and_repeated_rows(spark, empty):
    assert removed(empty) == {}
    text = " ".join(map(str, range(70)))
    df = spark.createDataFrame([(1, text), (1, text), (2, text), (3, None)], "doc_id long, text string")
    assert removed(df) == {1: (text, 70, 0), 2: ("", 70, 70), 3: ("", 0, 0)}
