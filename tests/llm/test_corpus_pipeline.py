"""Each stage of the corpus pipeline on made-up documents with odd rows."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline


def texts_of(df):
    return {r.doc_id: r.text for r in df.select("doc_id", "text").collect()}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_take_no_rows(spark, corpus, empty, tiny, name, stage):
    got = stage(spark, corpus, tiny)
    assert got.columns == corpus.columns and {r.bucket for r in got.collect()} == {"clash"}
    assert stage(spark, empty, tiny).count() == 0


def test_one_near_copy_stays(spark, corpus, texts, tiny):
    kept = texts_of(corpus_pipeline.drop_near_copies(spark, corpus, tiny))
    assert Counter(kept.values())[texts[1]] == 1 and min(d for d, t in texts.items() if t == texts[1]) in kept
    assert all(d in kept for d, t in texts.items() if not t.split())


def test_cut_texts_keep_their_own_characters(spark, tiny):
    passage = "é" * 40
    rows = [(1, f"a{passage}", 41), (2, f"� b {passage}z", 45), (3, passage, 40), (4, None, None), (5, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, docs, tiny).collect()}
    assert got == {1: rows[0][1:], 2: ("� b z", 5), 4: ("", 0), 5: ("", 0)}


def test_mix_repeats_whole_documents(spark, corpus, texts, tiny):
    rows = corpus_pipeline.mix_to_weights(spark, corpus, tiny).collect()
    assert all(r.text == texts[r.doc_id] and r.text.split() for r in rows)
    assert max(Counter(r.doc_id for r in rows).values()) == 2


def test_packing_takes_odd_documents(spark, corpus, texts, tiny):
    assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, corpus, tiny).select("doc_id").collect()} == set(texts)
