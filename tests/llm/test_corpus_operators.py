"""Every corpus operator against a plain rerun in Python on a small made-up corpus, and on no rows."""

from __future__ import annotations

import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotline.llm import (embedding_join, mixing, packing, quality_model, quality_rules, sharding, similarity_join,
                         substring_dedup, token_files, toxicity)
from lotline.llm.suffix_array import suffix_array
from lotline.llm.tables import settle, store
from lotline.llm.tokens import vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def ids(texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return {d: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for d, t in texts.items()}


def groups_of(links, nodes):
    """Smallest reachable node of each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_shards_are_even_and_keep_copies_together(corpus, texts):
    docs = corpus.select("doc_id", F.xxhash64("text").alias("link"))
    rows = sharding.shard_documents(docs, shards=6).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r.slot)
    assert len(by_shard) == 6 and max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    used = defaultdict(set)
    for r in rows:
        used[texts[r.doc_id]].add(r.shard)
    assert sum(len(s) - 1 for s in used.values()) <= 1


def test_a_group_larger_than_a_shard_uses_few_shards(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 150, F.lit(7)).cast("long").alias("link"))
    rows = sharding.shard_documents(docs, shards=8).collect()
    assert Counter(r.shard for r in rows) == Counter({s: 50 for s in range(8)})
    assert len({r.shard for r in rows if r.link == 7}) <= 5


def test_a_link_with_a_third_of_all_documents(spark):
    link = F.when(F.col("id") < 4_000, F.lit(7)).when(F.col("id") < 8_000, F.floor(F.col("id") / 4))
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), link.cast("long").alias("link"), F.lit("old").alias("shard"),
                                      F.lit("old").alias("slot"), F.lit("kept").alias("count"))
    rows = sharding.shard_documents(docs, shards=8).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(8) for k in range(1_500)]
    assert sorted(r.doc_id for r in rows) == list(range(12_000)) and {r["count"] for r in rows} == {"kept"}
    used = defaultdict(Counter)
    for r in rows:
        used[r.link][r.shard] += 1
    assert sum(n for _, n in used.pop(7).most_common(3)) > 2_800 and used.pop(None)
    assert sum(len(shards) == 1 for shards in used.values()) > 900


def test_packed_pieces_cover_every_document_without_padding(corpus, ids):
    rows = packing.pack_documents(corpus, vocabulary_path()).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {d: [i for _, part in sorted(p) for i in part] for d, p in pieces.items()} == ids
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096 and ends[-1] & (ends[-1] - 1) == 0


def test_steps_are_full_but_for_the_last_of_a_context(spark, corpus, ids):
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "7")
    try:
        rows = packing.pack_documents(corpus.coalesce(1), vocabulary_path(), contexts=(128, 256), step_tokens=1024).collect()
    finally:
        spark.conf.set(batch, before)
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    sizes = defaultdict(list)
    for (context, _), n in Counter((c, s) for c, s, _ in {(r.context, r.step, r.sequence_id) for r in rows}).items():
        sizes[context].append(n)
    assert len(sizes[256]) > 3
    assert all(sorted(n)[1:] == [1024 // context] * (len(n) - 1) and max(n) <= 1024 // context for context, n in sizes.items())


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_give_back_all_ids_in_order(spark, corpus, ids, tmp_path, bits):
    token_files.write_token_files(corpus, str(tmp_path / "t"), vocabulary_path(), bits=bits)
    start = 0
    for r in token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("doc_id").collect():
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids[r.doc_id])
        start += len(ids[r.doc_id])
    assert start == sum(map(len, ids.values()))


def test_planes_round_trip():
    values = np.random.default_rng(1).integers(0, 2**32, 1001, dtype=np.uint32)
    for bits in (False, True):
        assert (token_files.from_planes(token_files.to_planes(values, bits), len(values)) == values).all()


def test_mix_meets_each_budget(corpus, texts):
    sized = mixing.size_documents(corpus)
    rows = mixing.mix_sources(sized, mixing.source_targets(mixing.source_sizes(sized))).collect()
    assert {r.doc_id: r.size for r in rows} == {d: len(WORD.findall(t)) for d, t in texts.items()}
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r.size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    target, left = {}, set(order)
    while True:  # hand the excess on by weight until none is above
        rest = 1.5 * sum(sizes.values()) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        over = {s for s in left if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in over} if over else share
        left -= over
        if not over or not left:
            break
    for source in order:
        mine = [r for r in rows if r.source == source]
        assert mine[0].target == pytest.approx(target[source])
        assert abs(sum(r.taken for r in mine) - target[source]) <= 0.5
        assert all(0 <= r.taken <= 2 * r.size for r in mine)


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_similar_documents(corpus, texts, words, percent):
    sets = {}
    for d, t in texts.items():
        w = WORD.findall(t.translate(LOWER))
        sets[d] = {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert len(links) > 60
    least = groups_of(links, sets)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.join_similar(corpus, words, percent).collect()}
    assert got == {d: (len(s), least[d]) for d, s in sets.items()}


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(2)
    for size in [0, 1, 2, *range(3, 60)] * 5:
        text = bytes(rng.integers(0, rng.integers(1, 5), size).tolist())
        assert suffix_array(text) == sorted(range(size), key=lambda i: text[i:])


def test_strings_are_sorted_within_their_units():
    units = [b"abcabcab", b"xbcab", b"abcab"]
    strings = substring_dedup.sort_strings(units, 4)
    found = [units[u][p:p + 4] for u, p in zip(strings.unit, strings.place)]
    assert found == sorted(u[k:k + 4] for u in units for k in range(len(u) - 3))
    assert [found[k] for k in strings.groups] == sorted(set(found))
    runs = zip(*(x.tolist() for x in substring_dedup.first_documents(strings, np.array([7, 5, 3]))))
    assert list(runs) == [(0, 0, 2, 3), (0, 2, 3, 7), (0, 3, 5, 3), (1, 0, 1, 5), (1, 1, 2, 3), (2, 0, 2, 3)]


@pytest.mark.parametrize("array_units", [substring_dedup.ARRAY_UNITS, 2])
def test_repeated_strings_are_removed(corpus, texts, array_units):
    seen, want = set(), {}
    for d in sorted(texts):
        raw = texts[d].encode()
        own = {raw[i:i + 50] for i in range(len(raw) - 49)}
        gone = bytearray(len(raw))
        for i in range(len(raw) - 49):
            if raw[i:i + 50] in seen:
                gone[i:i + 50] = b"\1" * 50
        seen |= own
        want[d] = (bytes(b for b, g in zip(raw, gone) if not g), len(raw), sum(gone), len(re.findall(b"\1+", gone)))
    rows = substring_dedup.remove_repeats(corpus, array_units=array_units).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows} == want
    assert sum(w[2] for w in want.values()) > 5_000


@pytest.mark.parametrize("keep", [settle, lambda df: store(df, "counts")])
def test_written_tables_leave_no_shuffle_files(spark, keep):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}

    before = shuffle_files()
    counts = keep(spark.range(1_000).groupBy((F.col("id") % 10).alias("k")).count())
    assert sorted(map(tuple, counts.collect())) == [(k, 100) for k in range(10)]
    # Files are removed in the background.
    for _ in range(100):
        if not shuffle_files() - before:
            break
        time.sleep(0.1)
    assert not shuffle_files() - before


def test_units_of_a_frequent_anchor_are_spread(spark):
    units = spark.range(3_000).select(F.when(F.col("id") < 2_900, 1).otherwise(F.col("id")).alias("anchor"), F.col("id").alias("unit"),
                                      F.col("id").alias("doc_id"), F.lit(b"made up").alias("bytes"))
    counted = spark.createDataFrame([(1, 2_900)], "anchor long, n long")
    groups = Counter((r.anchor, r.part) for r in substring_dedup.deal_units(units, counted, 100).collect())
    assert sum(groups.values()) == 3_000 and len(groups) == 129 and max(groups.values()) < 200


def test_copies_do_not_repeat_shared_anchors(spark):
    text = " ".join(f"word{k * k}" for k in range(60))
    docs = spark.createDataFrame([(1, text)] * 40 + [(2, text + " end")], "key long, text string").repartition(4)
    rows = substring_dedup.shared_anchors(docs, 3, 50).collect()
    found = {r.key: np.frombuffer(b"".join(r.anchors), np.int64).tolist() for r in rows}
    assert found.keys() == {1, 2} and set(found[1]) <= set(found[2])
    assert all(a and len(a) == len(set(a)) for a in found.values())


def test_base_counts(corpus, texts):
    for r in quality_rules.base_counts(corpus).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(s) for s in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_quality_rules_are_column_expressions(corpus, capsys):
    labels = corpus.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    quality_rules.judge_quality(corpus, labels).explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Arrow" not in plan and "Python" not in plan


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 16))
    x = np.concatenate([base, base[:20] + 0.1 * rng.normal(size=(20, 16)), base[:5], 3 * base[5:8]]).astype(np.float32)
    odd = [None, [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = list(enumerate([*x.astype(float).tolist(), *odd]))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = [(a, b) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.9)) if a != b]
    least, count = groups_of(links, range(len(rows))), Counter(a for a, _ in links)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_join.link_vectors(vectors).collect()}
    assert got == {k: (count[k], least[k]) for k in range(len(rows))}


def test_vectors_visit_few_caps():
    x = np.random.default_rng(5).normal(size=(2_000, 64))
    homes, visited = embedding_join.make_caps(64, 50_000).visited(x / np.linalg.norm(x, axis=1, keepdims=True))
    assert all(home in caps for home, caps in zip(homes, visited)) and np.mean([len(v) for v in visited]) < 10


def test_crowded_caps_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "HOME_VALUES", 0)
    rng = np.random.default_rng(6)
    x = np.repeat(rng.normal(size=(3, 8)), 1_500, axis=0) + 0.25 * rng.normal(size=(4_500, 8))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    count = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in embedding_join.link_vectors(vectors).collect()}
    missed = sum(int(count[k]) - n for k, n in got.items())
    assert all(n <= count[k] for k, n in got.items()) and missed <= 0.001 * count.sum()


def test_vectors_of_each_length_link_among_themselves(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [2.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 0.0]), (5, [3.0, 0.0]), (6, [1.0]), (7, [2.0]),
            (8, [-1.0]), (9, [1.0] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_join.link_vectors(vectors).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (1, 6), 7: (1, 6), 8: (0, 8), 9: (0, 9)}


def _accuracy(scores, labels):
    """Share of pairs of unlike labels that the scores put in the right order."""
    good, bad = [s for s, y in zip(scores, labels) if y], [s for s, y in zip(scores, labels) if not y]
    return np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])


def test_toxicity_on_held_out_documents(spark, data_root):
    rows = toxicity.scored_documents(spark, f"{data_root}/sf0.1").join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").filter("held_out").collect()
    assert _accuracy([r.score for r in rows], [r.toxic for r in rows]) > 0.85


def test_quality_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = quality_model.fit_quality(docs, quality_model.ratings_from_labels(labels.filter("doc_id % 4 <> 0")))
    rows = quality_model.grade_documents(docs, model).join(labels.filter("doc_id % 4 = 0"), "doc_id").collect()
    assert list(model.thresholds) == sorted(model.thresholds)
    assert _accuracy([r.at_least[0] for r in rows], [r.quality for r in rows]) > 0.97
    assert all(r.at_least[0] >= r.at_least[1] for r in rows)


def test_odd_texts_get_scores(spark, corpus, texts):
    labels = spark.createDataFrame([(1, 1, 0), (4, 0, 1), (7, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for few in (labels, labels.limit(0)):
        scores = toxicity.score_toxicity(corpus, toxicity.fit_toxicity(corpus, few)).collect()
        assert len(scores) == len(texts) and all(0 <= r.score <= 1 for r in scores)
        graded = quality_model.grade_documents(corpus, quality_model.fit_quality(corpus, quality_model.ratings_from_labels(few)))
        assert graded.count() == len(texts)
        judged = quality_rules.judge_quality(corpus, few).collect()
        assert len(judged) == len(texts) and all(isinstance(r.kept, bool) for r in judged)


def test_without_labels_documents_are_neither_toxic_nor_poor(corpus, texts):
    none = corpus.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).limit(0)
    scores = toxicity.score_toxicity(corpus, toxicity.fit_toxicity(corpus, none)).collect()
    assert len(scores) == len(texts) and all(r.score < toxicity.DECISION for r in scores)
    judged = quality_rules.judge_quality(corpus, none).collect()
    assert all(r.kept != r.base_failed for r in judged) and sum(r.kept for r in judged) > 40


def test_likeness_is_the_mean_log_ratio(spark):
    """Against counts in Python; the bins come from Spark's own hash of each word and pair."""
    texts = {1: "a b a c", 2: "b c d", 3: "d d  d e", 4: "", 5: None, 6: "a"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    trusted, bins = {1, 6, 99}, 50
    hashed = F.xxhash64("text")

    def numbers(column, values):
        return {r[0]: r[1] for r in spark.createDataFrame([(v,) for v in sorted(values)], "text string").select("text", column).collect()}

    words = {d: (t or "").split() for d, t in texts.items()}
    single = numbers(F.pmod(hashed, F.lit(bins)), {w for ws in words.values() for w in ws})
    pairs = {f"{a} {b}" for ws in words.values() for a, b in zip(ws, ws[1:])} | {w for ws in words.values() for w in ws[-1:]}
    double = numbers(F.pmod(F.xxhash64(F.get(F.split("text", " "), F.lit(0)), F.get(F.split("text", " "), F.lit(1))), F.lit(bins)), pairs)
    grams = {d: [single[w] for w in ws] + [double[" ".join(ws[k:k + 2])] for k in range(len(ws))] for d, ws in words.items()}
    every, good = Counter(b for g in grams.values() for b in g), Counter(b for d in trusted & grams.keys() for b in grams[d])
    ratio = {b: np.log((good[b] + 0.5) / (good.total() + 0.5 * bins) / ((every[b] + 0.5) / (every.total() + 0.5 * bins))) for b in every}
    ratios = quality_rules.log_ratios(docs, spark.createDataFrame([(d,) for d in trusted], "doc_id long"), bins)
    got = {r.doc_id: r.likeness for r in quality_rules.likeness(docs, ratios, bins).collect()}
    assert got == {d: pytest.approx(np.mean([ratio[b] for b in g]), abs=1e-8) for d, g in grams.items() if g}


def test_no_rows_give_no_rows(spark, empty, tmp_path):
    sized = mixing.size_documents(empty)
    token_files.write_token_files(empty, str(tmp_path / "none"), vocabulary_path())
    for result in (sharding.shard_documents(empty.select("doc_id", F.lit(1).cast("long").alias("link"))),
                   packing.pack_documents(empty, vocabulary_path()), token_files.read_token_files(spark, str(tmp_path / "none")),
                   mixing.mix_sources(sized, mixing.source_targets(mixing.source_sizes(sized))),
                   similarity_join.join_similar(empty), substring_dedup.remove_repeats(empty), quality_rules.base_counts(empty),
                   embedding_join.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.count() == 0


def test_word_encoder_equals_the_library(texts):
    from tokenizers import Tokenizer

    from lotline.llm.tokens import WordEncoder
    tokenizer = Tokenizer.from_file(vocabulary_path())
    values = [*texts.values(), "Σ ΣΑΣ É é İI ß½ á x y \x1c \x85", "abc<|startoftext|>d 'S x'D 12a3"]
    got, offsets = WordEncoder(vocabulary_path()).encode(pa.array(values, pa.large_string()))
    assert [got[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        tokenizer.encode(v, add_special_tokens=False).ids for v in values]
