"""Near-duplicate vectors by spherical caps.

Random directions on the sphere are the centres of caps. A vector's home is the cap whose direction it is
closest to; it also visits every cap whose direction is closer than that less some slack. A pair is compared
where one vector is at home and the other at least a visitor, by its cosine in double precision. Close vectors
have similar inner products with all directions, so few visits do, and only they are sent between tasks.

The slack is set so that, of simulated pairs just at the wanted cosine, all but one in a thousand meet; closer
pairs are missed less. Directions do not depend on the vectors, so this holds for any of them. Equal vectors
are joined as one. Caps return counts and one edge for each vector, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.tables import components, settle, table

COSINE = 0.9
SIMULATED_PAIRS = 20_000
MISSED = 0.001
MOST_CAPS = 4_096
# Components of the vectors at home that a task holds, about, and cosines that it takes at a time.
HOME_VALUES = 2 << 20
COSINES = 2 << 20


@dataclass(frozen=True)
class Caps:
    """Unit directions, and how much less than its largest inner product a vector's others may be."""

    directions: np.ndarray
    slack: float = 0.0

    def visited(self, vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The home of each unit vector, and all caps that it visits, its home included."""
        products = vectors @ self.directions.T
        near = products >= products.max(axis=1, keepdims=True) - self.slack
        return products.argmax(axis=1).astype(np.int32), [np.flatnonzero(row).astype(np.int32) for row in near]


def make_caps(dimensions: int, vectors: int, cosine: float = COSINE, seed: int = 11) -> Caps:
    """Caps for about ``vectors`` vectors: more of them share the comparisons out, but take more visits."""
    rng = np.random.default_rng(seed)

    def scaled(x: np.ndarray) -> np.ndarray:
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)

    directions = scaled(rng.normal(size=(int(np.clip(np.sqrt(vectors) / 8, 16, MOST_CAPS)), dimensions)))
    short = []
    for _ in range(0, SIMULATED_PAIRS, 1_000):
        x = scaled(rng.normal(size=(1_000, dimensions)))
        away = rng.normal(size=x.shape)
        away = scaled(away - (away * x).sum(axis=1, keepdims=True) * x)
        one, other = x @ directions.T, (cosine * x + np.sqrt(1 - cosine ** 2) * away) @ directions.T
        row = np.arange(len(x))
        # What either vector falls short of its best direction at the other's home; one visit is enough.
        short.append(np.minimum(one.max(axis=1) - one[row, other.argmax(axis=1)], other.max(axis=1) - other[row, one.argmax(axis=1)]))
    return Caps(directions, float(np.quantile(np.concatenate(short), 1 - MISSED, method="higher")) + 1e-9)


def _unit(batch: pa.Array, dimensions: int) -> np.ndarray:
    raw = b"".join(batch.to_pylist())
    x = np.frombuffer(raw, dtype=np.float32 if len(raw) == 4 * dimensions * len(batch) else np.float64)
    x = x.reshape(-1, dimensions).astype(np.float64)
    # Scaling by the largest component first keeps very large and very small vectors in range.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class _Home:
    """The vectors at home in one cap, which its visitors pass by in any number."""

    def __init__(self, rows: pa.Table, dimensions: int, caps: int) -> None:
        self.ids, self.copies = (rows.column(c).to_numpy() for c in ("id", "copies"))
        self.unit = _unit(rows.column("x"), dimensions)
        visited = rows.column("visited").combine_chunks()
        self.visits = np.zeros((len(self.ids), caps), dtype=bool)
        self.visits[np.repeat(np.arange(len(visited)), visited.value_lengths().to_numpy()), visited.flatten().to_numpy()] = True
        self.label, self.count = self.ids.copy(), np.zeros(len(self.ids), dtype=np.int64)

    def meet(self, ids: np.ndarray, copies: np.ndarray, unit: np.ndarray, homes: np.ndarray, cosine: float) -> Iterator[tuple[int, int, int]]:
        """(vector, a vector it reaches, its links found here) for visitors, and edges that unite their groups."""
        linked = (self.unit @ unit.T >= cosine) & (self.ids[:, None] != ids[None, :])
        own, at = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        if not len(at):
            return
        linked, ids, copies = linked[np.ix_(own, at)], ids[at], copies[at]
        self.count[own] += linked @ copies
        # A visitor counts the link at its own home, if the other vector comes there.
        counts = self.copies[own] @ (linked & ~self.visits[np.ix_(own, homes[at])])
        before, label, most = self.label[own], ids, np.iinfo(np.int64).max
        near = before
        while True:
            least = np.minimum(label, np.where(linked, near[:, None], most).min(axis=0))
            nearest = np.minimum(near, np.where(linked, least[None, :], most).min(axis=1))
            if (least == label).all() and (nearest == near).all():
                break
            label, near = least, nearest
        self.label[own] = near
        yield from zip(ids.tolist(), label.tolist(), counts.tolist())
        yield from {(a, b, 0) for a, b in zip(before.tolist(), near.tolist()) if a != b}

    def found(self) -> Iterator[tuple[int, int, int]]:
        """(vector, a vector it reaches, its links) for the vectors at home that have links."""
        at = np.flatnonzero(self.count)
        yield from zip(self.ids[at].tolist(), self.label[at].tolist(), self.count[at].tolist())


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of (vec_id, embedding).

    ``n_links`` counts the other vectors at ``cosine`` or more; ``component_id`` is the smallest vec_id
    reachable by links, itself included. Null and zero vectors and those with null or non-finite
    components link with nothing; others link with vectors of their own length.
    """
    # Single precision components are kept as such on the way; their cosines are taken in double.
    single = dict(vectors.dtypes)["embedding"] == "array<float>"
    cells = F.col("embedding").cast("array<float>" if single else "array<double>")
    usable = (F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))) & F.exists("x", lambda v: v != 0))
    valid = vectors.select("vec_id", cells.alias("x")).filter(F.coalesce(usable, F.lit(False)))
    lengths = valid.groupBy(F.size("x").alias("d")).count().filter("count > 1").orderBy("d").collect()
    known = [_link_equal_lengths(valid.filter(F.size("x") == n.d), n.d, single, cosine) for n in lengths]
    if not known:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return vectors.select("vec_id").join(reduce(DataFrame.union, known), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _link_equal_lengths(valid: DataFrame, dimensions: int, single: bool, cosine: float) -> DataFrame:
    """(vec_id, n_links, component_id) for vectors (vec_id, x) that all have ``dimensions`` components."""
    spark = valid.sparkSession
    # -0.0 and 0.0 are one value; equal vectors share a key.
    same = settle(valid.select(
        "vec_id", F.transform("x", lambda v: F.when(v == 0, F.lit(0.0).cast("float" if single else "double")).otherwise(v)).alias("x")).select("vec_id", "x", F.xxhash64("x").alias("key")))
    distinct = settle(same.groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"),
                                              F.min_by("x", "vec_id").alias("x")))
    caps = spark.sparkContext.broadcast(make_caps(dimensions, distinct.count(), cosine))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.ascontiguousarray(batch.column(2).flatten().to_numpy(zero_copy_only=False)).reshape(-1, dimensions)
            rows = pa.array([v.tobytes() for v in x], pa.binary())
            home, visited = caps.value.visited(_unit(rows, dimensions))
            yield pa.record_batch([batch.column(0), batch.column(1), rows, pa.array(home), pa.array(visited, pa.list_(pa.int32()))],
                                  names=["id", "copies", "x", "home", "visited"])

    coded = settle(distinct.select("id", "copies", "x").mapInArrow(decode, "id long, copies long, x binary, home int, visited array<int>"))
    at_home = coded.select(F.col("home").alias("cap"), F.lit(False).alias("visitor"), "id", "copies", "x", "home", "visited")
    visitors = coded.select(F.explode("visited").alias("cap"), F.lit(True).alias("visitor"), "id", "copies", "x", "home",
                            F.lit(None).cast("array<int>").alias("visited"))
    # In a crowded cap, blocks of those at home meet blocks of visitors, each two in a cell of their own.
    most = max(1_000, HOME_VALUES // dimensions)
    crowded = (coded.select(F.explode("visited").alias("cap"), "home").groupBy("cap")
               .agg(F.ceil(F.count_if(F.col("home") == F.col("cap")) / most).cast("int").alias("homes"), F.ceil(F.count("*") / (4 * most)).cast("int").alias("guests"))
               .filter("homes > 1 or guests > 1"))
    placed = (at_home.unionByName(visitors).join(F.broadcast(crowded), "cap", "left")
              .withColumns({"homes": F.greatest(F.coalesce("homes", F.lit(1)), F.lit(1)), "guests": F.coalesce("guests", F.lit(1))}))
    own = F.pmod(F.xxhash64("id"), F.when(F.col("visitor"), F.col("guests")).otherwise(F.col("homes"))).cast("int")
    placed = (placed.withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(F.col("visitor"), F.col("homes")).otherwise(F.col("guests")) - 1)))
              .select("cap", F.when(F.col("visitor"), F.col("other")).otherwise(F.col("own")).alias("block"),
                      F.when(F.col("visitor"), F.col("own")).otherwise(F.col("other")).alias("guests"), "visitor", "id", "copies", "x", "home", "visited"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else ((), (), ())
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "n"])

        # Each cell begins with the vectors at home.
        cell, held, home = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(4)])
            cuts = (np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a == b:
                    continue
                *now, visitor = keys[:, a].tolist()
                if now != cell:
                    if home is not None:
                        yield out(list(home.found()))
                    cell, held, home = now, [], None
                if not visitor:
                    held.append(batch.slice(a, b - a))
                    continue
                if held:
                    home, held = _Home(pa.Table.from_batches(held), dimensions, len(caps.value.directions)), []
                if home is None:
                    continue
                step = max(1, COSINES // len(home.ids))
                for k in range(a, b, step):
                    rows = pa.Table.from_batches([batch.slice(k, min(step, b - k))])
                    ids, copies, homes = (rows.column(c).to_numpy() for c in ("id", "copies", "home"))
                    yield out(list(home.meet(ids, copies, _unit(rows.column("x"), dimensions), homes, cosine)))
        if home is not None:
            yield out(list(home.found()))

    cells = ["cap", "block", "guests"]
    links = settle(placed.repartition(*cells).sortWithinPartitions(*cells, "visitor")
                   .mapInArrow(verify, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")))
    groups = components(links.select("a", "b"))
    counts = links.groupBy("a").agg(F.sum("n").alias("n"))
    per_vector = (distinct.select("key", "id", "copies").join(counts, F.col("id") == F.col("a"), "left")
                  .join(groups, F.col("id") == F.col("node"), "left")
                  .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component", "id").alias("component_id")))
    return same.select("vec_id", "key").join(per_vector, "key").drop("key")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors; the first vector of each group is kept."""
    return link_vectors(table(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
