"""Quality classifier: ordinal regression of graded ratings on hashed text.

All grades share one weight for each hashed feature; ordered thresholds split the resulting scale into
grades (a cumulative link model with the logistic link). A document gets its expected grade and the
probability of reaching each grade, by which a corpus is selected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.tables import settle, table
from lotline.llm.text import prefix_hashes, slices, span_hashes, text_bytes, word_spans

BINS = 1 << 17
# Rated documents that the model is fitted on, at most.
FIT_ROWS = 8_000
PASSES = 60
# Tasks that the rated documents are dealt over.
FIT_TASKS = 4
GRADES = 3
KEEP_FROM = 0.5


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights as float32 bytes, and the ascending thresholds between grades."""

    weights: bytes
    thresholds: tuple[float, ...]


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature bins of all texts in a row, and each text's offset: three for every word.

    They stand for the word in lower case, its last three bytes, and whether it repeats the word before.
    """
    raw, offsets = text_bytes(texts)
    starts, ends, of_text = word_spans(raw, offsets)
    words = span_hashes(prefix_hashes(raw, fold=True), starts, ends)
    tails = span_hashes(prefix_hashes(raw), np.maximum(starts, ends - 3), ends)
    repeats = np.zeros(len(words), dtype=np.uint64)
    repeats[1:] = words[1:] == words[:-1]
    bins = np.stack([words % np.uint64(BINS // 2), BINS // 2 + 2 + tails % np.uint64(BINS // 2 - 2), BINS // 2 + repeats], axis=1)
    return bins.astype(np.int32).ravel(), of_text * 3


def text_scores(bins: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each text's mean weight, scaled by the square root of its number of features; 0 without any."""
    sums = np.concatenate([[0.0], np.cumsum(weights[bins], dtype=np.float64)])
    return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.sqrt(np.maximum(np.diff(offsets), 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _cuts(values: np.ndarray) -> np.ndarray:
    """The thresholds: the first one, then sums with the exponentials of the other values, so that order always holds."""
    return np.cumsum(np.concatenate([values[BINS:BINS + 1], np.exp(values[BINS + 1:])]))


def likelihood_gradient(bins: np.ndarray, offsets: np.ndarray, grades: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Gradient of the texts' negative log likelihood by ``values``: feature weights, then threshold values."""
    cuts, rows = _cuts(values), np.arange(len(grades))
    count = np.diff(offsets)
    score = text_scores(bins, offsets, values[:BINS])
    below = np.column_stack([np.zeros(len(score)), _sigmoid(cuts[None, :] - score[:, None]), np.ones(len(score))])
    at, low = below[rows, grades + 1], below[rows, grades]
    chance = np.maximum(at - low, 1e-9)
    gradient = np.zeros_like(values)
    gradient[:BINS] = np.bincount(bins, weights=np.repeat((1 - at - low) / np.sqrt(np.maximum(count, 1)), count), minlength=BINS)
    by_cut = np.array([(low * (1 - low) / chance)[grades == k + 1].sum() - (at * (1 - at) / chance)[grades == k].sum() for k in range(len(cuts))])
    gradient[BINS:] = np.cumsum(by_cut[::-1])[::-1]
    gradient[BINS + 1:] *= np.exp(values[BINS + 1:])
    return gradient


def fit_ordinal(gradient: Callable[[np.ndarray], np.ndarray], counts: np.ndarray, passes: int = PASSES, penalty: float = 2e-5) -> OrdinalModel:
    """Maximise the likelihood by Adam; ``gradient`` sums ``likelihood_gradient`` over all rated texts.

    ``counts`` has the number of texts of each grade, from which the thresholds start.
    """
    total = counts.sum()
    share = (np.cumsum(counts + 1.0) / (total + len(counts)))[:-1]
    first = np.log(share / (1 - share))
    values = np.concatenate([np.zeros(BINS), first[:1], np.log(np.maximum(np.diff(first), 1e-3))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, passes + 1 if total else 1):
        now = gradient(values) / total
        now[:BINS] += penalty * values[:BINS]
        mean = 0.9 * mean + 0.1 * now
        square = 0.99 * square + 0.01 * now ** 2
        values -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return OrdinalModel(values[:BINS].astype(np.float32).tobytes(), tuple(_cuts(values).tolist()))


def fit_quality(docs: DataFrame, ratings: DataFrame, rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on at most ``rows`` rated documents, the first in a hashed order.

    ``ratings`` has doc_id and grade (0 to 2); rows with a null are left out. Without ratings all grades
    are equally likely, so nothing is rejected. Texts become features once, which stay with the tasks; in
    each pass every task returns one gradient in single precision, so the driver never holds a text's features.
    """
    chosen = (ratings.select("doc_id", F.col("grade").cast("int")).dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                bins, offsets = hashed_features(texts)
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array([bins[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                                      names=["grade", "bins"])

    prepared = settle(rated.select("grade", "text").repartition(FIT_TASKS).mapInArrow(features, "grade int, bins binary"))
    counts = np.zeros(GRADES)
    for grade, count in prepared.groupBy("grade").count().collect():
        counts[grade] = count

    def gradient(values: np.ndarray) -> np.ndarray:
        sent = values.astype(np.float32).tobytes()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now = np.frombuffer(sent, np.float32).astype(np.float64)
            total = np.zeros(len(now))
            for batch in batches:
                grades = batch.column(0).to_numpy()
                ends = np.cumsum([0, *pc.divide(pc.binary_length(batch.column(1)), 4).to_pylist()])
                total += likelihood_gradient(np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int32), ends, grades, now)
            yield pa.record_batch([pa.array([total.astype(np.float32).tobytes()])], names=["gradient"])

        gradients = prepared.mapInArrow(run, "gradient binary").collect()
        return np.sum([np.frombuffer(r.gradient, np.float32) for r in gradients], axis=0, dtype=np.float64)

    return fit_ordinal(gradient, counts)


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """(doc_id, expected_grade, at_least) for each whole text of (doc_id, text).

    ``at_least[k - 1]`` is the probability of grade k or more. A null or empty text has no features and
    gets the probabilities of the thresholds alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, cuts = np.frombuffer(model.weights, dtype=np.float32), np.array(model.thresholds)
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                tail = _sigmoid(text_scores(*hashed_features(texts), weights)[:, None] - cuts[None, :])
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array(tail.sum(axis=1)), pa.array(list(tail))],
                                      names=["doc_id", "expected_grade", "at_least"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, expected_grade double, at_least array<double>")


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from two marks: 0 poor text, 1 sound but toxic text, 2 sound text."""
    return labels.select("doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, the chances of its being sound and of being sound and not toxic,
    and whether it is kept."""
    docs = table(spark, folder, "documents")
    model = fit_quality(docs, ratings_from_labels(table(spark, folder, "labels")))
    return grade_documents(docs, model).select(
        "doc_id", "expected_grade", F.col("at_least")[0].alias("p_sound"), F.col("at_least")[1].alias("p_best"),
        (F.col("at_least")[0] >= KEEP_FROM).alias("kept"))
