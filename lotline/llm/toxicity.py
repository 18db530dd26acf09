"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text's windows more.

One dictionary is filled with text that sets toxic documents apart, the other with ordinary text. A
window is a word between fixed border bytes, so a dictionary that holds the word replaces it as a whole.
The difference of a window's two compressed lengths is near zero for ordinary words and several bytes
for toxic ones, also for new endings of known stems. Thresholds on these differences, weighted by a
logistic fit on labelled documents that did not fill the dictionaries, give the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.quality_rules import words_of
from lotline.llm.tables import table
from lotline.llm.text import slices

# Labelled documents that the dictionaries and the calibration are fitted on, at most.
FIT_ROWS = 16_000
TOXIC_BYTES, ORDINARY_BYTES = 16 << 10, 32 << 10
DECISION = 0.3
BORDERS = (b"\x01\x02\x03", b"\x03\x02\x01")
CUTS = np.arange(1, 11)
REMEMBERED_WORDS = 500_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, and the weights of a document's features; the last weight is the constant."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = ()


class WindowLengths:
    """Differences of compressed lengths, each different word compressed once."""

    def __init__(self, model: ToxicityModel) -> None:
        self._compress = [zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            write_content_size=False, write_dict_id=False, write_checksum=False).compress
            for d in (model.ordinary or b"\0" * 8, model.toxic or b"\0" * 8)]
        self._known: dict[bytes, int] = {}

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text and cut: how many windows differ by the cut or more, damped, and their share."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts).cast(pa.large_binary()).cast(pa.large_string()))
        coded = split.flatten().dictionary_encode()
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        known, (ordinary, toxic), (before, behind) = self._known, self._compress, BORDERS
        words = coded.dictionary.cast(pa.large_binary()).to_pylist()
        for word in words:
            if word not in known:
                window = before + word + behind
                known[word] = len(ordinary(window)) - len(toxic(window)) if word else 0
        gains = np.fromiter((known[w] for w in words), dtype=np.int64, count=len(words))
        gains = gains[coded.indices.to_numpy(zero_copy_only=False)]
        ends = np.asarray(split.offsets.to_numpy(zero_copy_only=False), dtype=np.int64)
        ends = ends - ends[0]
        size = np.maximum(np.diff(ends), 1)
        columns = []
        for cut in CUTS:
            over = np.concatenate([[0], np.cumsum(gains >= cut)])[ends]
            count = np.diff(over)
            columns += [count > 0, np.log1p(count), np.sqrt(count / size)]
        return np.stack([*columns, np.ones(len(texts))], axis=1).astype(np.float64)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last column is the constant."""
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w = w - change
        if np.abs(change).max() < 1e-8:
            break
    return w


def _dictionaries(labelled: DataFrame) -> ToxicityModel:
    """Fill the dictionaries from (text, toxic): words, the most telling last, where matches are cheapest."""
    words = F.array_distinct(words_of(F.translate("text", _UPPER, _LOWER)))
    counts = (labelled.select("toxic", F.explode(words).alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    n = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    odds = math.log((n[1] - n[0] + 1) / (n[0] + 1))

    def joined(chosen: DataFrame, order: Column, size: int) -> bytes:
        # A word takes over six bytes with its borders, so this many words fill the dictionary.
        rows = chosen.orderBy(order.desc(), "word").limit(size // 6).select("word").collect()
        return b"".join(BORDERS[0] + r[0].encode() + BORDERS[1] for r in reversed(rows))[-size:]

    telling = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5)) + odds > 3
    return ToxicityModel(joined(counts.filter((F.col("bad") >= 5) & telling), F.col("bad"), TOXIC_BYTES),
                         joined(counts.filter("good >= 2").filter(~telling), F.col("good"), ORDINARY_BYTES))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents, the first in a hashed order.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null are left out. Half of the documents fill
    the dictionaries, the other half calibrates the weights. Without labels nothing is known to be toxic, and
    every score is next to 0.
    """
    chosen = (labels.select("doc_id", F.col("toxic").cast("int")).dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    model = _dictionaries(labelled.filter(half == 0))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = WindowLengths(model)
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                x = lengths.features(texts)
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array(list(x))], names=["toxic", "x"])

    fitted = labelled.filter(half == 1).select("toxic", "text").mapInArrow(measure, "toxic int, x array<double>").toPandas()
    if not len(fitted):
        return ToxicityModel(model.toxic, model.ordinary, (0.0,) * (3 * len(CUTS)) + (-30.0,))
    # Rows come in any order; sorting them makes the sums, and so the fit, the same in every run.
    x, y = np.stack(fitted["x"].to_list()), fitted["toxic"].to_numpy()
    order = np.lexsort(np.vstack([x.T, y]))
    return ToxicityModel(model.toxic, model.ordinary, tuple(np.round(fit_logistic(x[order], y[order]), 6).tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score from 0 to 1) for each whole text of (doc_id, text); null counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, weights = WindowLengths(model), np.array(model.weights)
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                z = np.clip(lengths.features(texts) @ weights, -30, 30)
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array(1 / (1 + np.exp(-z)))],
                                      names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A quarter of the documents, by a checksum of the id, is never fitted on."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(docs, table(spark, folder, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))
