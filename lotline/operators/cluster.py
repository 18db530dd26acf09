"""k-means clustering: MLlib fits, exact Lloyd iterations and labelling.

A Lloyd round is one aggregate pass over a persisted frame: tasks assign whole batches of rows to
their nearest centres (ties to the lower index) and return sums per cluster. Centres are a handful of numbers kept on the driver, so the plan never grows with the
number of rounds and a lost executor only recomputes one pass. Several independent runs (for
example one per k) share each pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.features import ScalerParams


def sq_distance(features: list[str], centre: list[float]) -> Column:
    """Squared Euclidean distance of a row to a centre."""
    terms = [F.pow(F.col(f) - F.lit(float(c)), 2) for f, c in zip(features, centre)]
    return sum(terms[1:], terms[0])


def nearest(features: list[str], centres: list[list[float]]) -> Column:
    """0-based index of the nearest centre; ties go to the lower index."""
    d = F.array(*[sq_distance(features, c) for c in centres])
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def nearest_distance(features: list[str], centres: list[list[float]]) -> Column:
    """Squared distance to the nearest centre."""
    return F.array_min(F.array(*[sq_distance(features, c) for c in centres]))


@dataclass
class LloydRun:
    """State of one Lloyd run."""

    centres: list[list[float]]
    previous: list[list[float]] | None = None
    rounds: int = 0
    converged: bool = False
    sizes: list[int] = field(default_factory=list)
    inertia: float | None = None
    members: dict[int, tuple[int, int, int]] | None = None


def _add_up_clusters(all_centres: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's part of a round: what its points add to each cluster of each run.

    Batches have a hash of each point and its features. ``high`` and ``low`` add up hashes of the members, 24 bits
    each, so that 2**39 members fit; with the count they tell whether the members changed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros((3, len(c)), dtype=np.int64) for c in all_centres]
        sums = [np.zeros((1 + c.shape[1], len(c))) for c in all_centres]
        for batch in batches:
            tag, *points = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            tag = tag.view(np.uint64)
            high, low = ((tag >> np.uint64(40)).astype(float), (tag & np.uint64(0xFFFFFF)).astype(float))
            for centres, count, total in zip(all_centres, counts, sums):
                distances = sum((x - c[:, None]) ** 2 for x, c in zip(points, centres.T))
                # A missing distance is never the smallest; of equal ones the first counts.
                cluster = np.where(np.isnan(distances), np.inf, distances).argmin(axis=0)
                nearest_ = distances[cluster, np.arange(len(cluster))]
                count += [np.bincount(cluster, w, len(centres)).astype(np.int64) for w in (None, high, low)]
                total += [np.bincount(cluster, w, len(centres)) for w in (nearest_, *points)]
        for k, (count, total) in enumerate(zip(counts, sums)):
            at = np.flatnonzero(count[0])
            yield pa.record_batch([pa.array(np.full(len(at), k)), pa.array(at), *(pa.array(c[at]) for c in (*count, *total))],
                                  names=["run", "cluster", "n", "high", "low", "inertia", *[f"x{i}" for i in range(len(total) - 1)]])

    return run


def lloyd(df: DataFrame, features: list[str], starts: dict, max_rounds: int = 300) -> dict:
    """Run Lloyd's algorithm from each set of starting centres until no assignment changes or
    ``max_rounds`` assignments were made. Empty clusters keep their centre.

    ``starts`` maps a run key to its starting centres; returns the final :class:`LloydRun` per key,
    with the sizes of the final assignment and its inertia (sum of squared distances of rows to
    the centres of their clusters). Each round is one pass: tasks compare whole batches of rows with the
    centres of each active run and return one row of sums per run and cluster, which a grouped aggregate
    adds up. A round whose clusters have the same members as before, by their number and summed hashes, is
    the last.
    """
    runs = {key: LloydRun([list(map(float, c)) for c in cs]) for key, cs in starts.items()}
    points = df.select(F.xxhash64(*features).alias("tag"), *[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)])
    columns = {"n": "long", "high": "long", "low": "long", "inertia": "double", **{f"x{i}": "double" for i in range(len(features))}}
    schema = "run long, cluster long, " + ", ".join(f"{c} {kind}" for c, kind in columns.items())
    while True:
        active = [r for r in runs.values() if not r.converged and r.rounds < max_rounds]
        if not active:
            break
        stats = (points.mapInArrow(_add_up_clusters([np.array(r.centres) for r in active]), schema)
                 .groupBy("run", "cluster").agg(*[F.sum(c).alias(c) for c in columns]).collect())
        for k, run in enumerate(active):
            got = {r["cluster"]: r for r in stats if r["run"] == k}
            members = {j: (r["n"], r["high"], r["low"]) for j, r in got.items()}
            run.rounds += 1
            run.sizes = [int(got[j]["n"]) if j in got else 0 for j in range(len(run.centres))]
            run.inertia = sum(r["inertia"] for r in got.values())
            if members == run.members:
                run.converged = True
                continue
            run.members, run.previous = members, run.centres
            run.centres = [[got[j][f"x{i}"] / got[j]["n"] for i in range(len(features))] if j in got else list(run.centres[j])
                           for j in range(len(run.centres))]
    _final_inertia(df, features, [r for r in runs.values() if not r.converged])
    return runs


def _final_inertia(df: DataFrame, features: list[str], runs: list[LloydRun]) -> None:
    """For runs stopped by the round limit: distances of rows to the moved centres of the clusters
    they were last assigned to."""
    if not runs:
        return
    aggs = []
    for i, run in enumerate(runs):
        a = nearest(features, run.previous)
        d = F.array(*[sq_distance(features, c) for c in run.centres])
        aggs.append(F.sum(F.element_at(d, a + 1)).alias(f"in{i}"))
    row = df.agg(*aggs).collect()[0]
    for i, run in enumerate(runs):
        run.inertia = row[f"in{i}"]


def first_rows_as_centres(df: DataFrame, features: list[str], k: int, order: str = "id") -> list[list[float]]:
    """The feature values of the k rows that come first by ``order``."""
    rows = df.orderBy(order).limit(k).select(*features).collect()
    return [[float(r[f]) for f in features] for r in rows]


def fit_mllib_centres(df: DataFrame, features: list[str], k: int, seed: int = 321, max_iter: int = 300) -> list[list[float]]:
    """Centres from MLlib's k-means (k-means|| initialisation)."""
    vec = VectorAssembler(inputCols=features, outputCol="__v").transform(df)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="__v").fit(vec)
    return [list(map(float, c)) for c in model.clusterCenters()]


def fixed_point_clusters(df: DataFrame, features: list[str], k: int, seed: int = 321,
                         max_rounds: int = 300) -> list[list[float]]:
    """Centres of a fixed point of within-cluster squared distance, numbered by ascending centre.

    MLlib's k-means gives the starting centres; exact Lloyd rounds then run until no assignment
    changes. Centres are renumbered in ascending order before each refinement, so that ties go to
    the lower final label; the loop ends when the order is stable.
    """
    centres = sorted(fit_mllib_centres(df, features, k, seed))
    for _ in range(20):
        run = lloyd(df, features, {"r": centres}, max_rounds)["r"]
        ordered = sorted(run.centres)
        if ordered == run.centres and run.converged:
            return run.centres
        centres = ordered
    raise RuntimeError("the k-means refinement did not settle; allow more rounds")


def cluster_labels(features: list[str], centres: list[list[float]], prefix: str = "cluster_") -> Column:
    """Label of the nearest centre as text: '<prefix><index>'."""
    return F.concat(F.lit(prefix), nearest(features, centres).cast("string"))


def scaled_features(df: DataFrame, params: ScalerParams, names: dict[str, str]) -> DataFrame:
    """Add scaled copies of the feature columns under new names (originals are kept)."""
    return df.withColumns({names[c]: (F.col(c).cast("double") - F.lit(o)) / F.lit(s)
                           for c, (o, s) in params.params.items()})
