"""A small corpus made up for these tests: copies, near copies, shared passages, nulls and odd texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Row

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, shard string, size string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgéß") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    texts: list[str | None] = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(60, 250))) for _ in range(40)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(60))
    texts += [texts[0]] * 9 + [texts[1]] * 2
    for k in range(12):  # near copies: one or two words differ
        words = texts[2].split()
        words[rng.randrange(len(words))] = f"edit{k}"
        texts.append(" ".join(words).upper() if k % 5 == 0 else " ".join(words))
    texts += [f"{texts[3 + k]} {passage} {texts[9 + k][:200]}" for k in range(5)]
    texts += [None, None, "", "", " \t\n", "one", "One two", "one two", "x" * 5_000, "same " * 3_000, "ab" * 40,
              "a\x00b <|endoftext|> c", "line\nline\n\nline\r\nline", "日本語 テキスト 😀", "don't it's WE'LL  *** a|b"]
    return texts


@pytest.fixture(scope="session")
def corpus(spark):
    rows = [Row(k * 3 + 1, text, None if k % 7 == 0 else "en", None if k % 11 == 0 else f"s{k % 4 if k % 3 else 0}",
                None, "clash", "clash", "clash") for k, text in enumerate(made_up_texts())]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts(corpus):
    return {r.doc_id: r.text or "" for r in corpus.select("doc_id", "text").collect()}
