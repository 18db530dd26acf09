"""Exact, linearly interpolated quantiles without holding a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's memory, which does
not survive a group holding a large share of the rows. This operator finds the exact order
statistics by narrowing instead. The series are first put in long form, one (series, value) row per
present value, so every pass is a compact grouped aggregate whatever the number of series.

1. A sketch pass computes each series' count and approximate quantiles; for each wanted rank this
   gives a value bracket that should contain it.
2. Each row meets the brackets of its series (a small broadcast table) and is classed below, inside
   or above. Counting below and inside proves or refutes that a bracket holds the wanted ranks; a
   refuted side is widened, so the result never depends on the sketch's error bound.
3. While a bracket holds too many rows, another sketch pass over the rows inside narrows it.
4. The distinct values inside each bracket are counted and collected (few by construction), and
   the order statistics are read off their running counts.

When the sketch bound already guarantees small brackets (moderate n), steps 2 and 4 share one pass.
Quantile q(p) is the value at position p(n - 1) of the n sorted non-null values, interpolated
linearly between the two neighbouring ranks, as in NumPy's default and SQL ``quantile_cont``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Hashable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEG, POS = float("-inf"), float("inf")


@dataclass(frozen=True)
class Series:
    """One set of values: ``value`` over the rows where ``where`` holds (all rows when None)."""

    key: Hashable
    value: Column
    where: Column | None = None

    def masked(self) -> Column:
        v = self.value.cast("double")
        return v if self.where is None else F.when(self.where, v)


@dataclass
class _Target:
    series: int
    r0: int
    r1: int
    lo: float = NEG
    hi: float = POS
    below: int = 0
    inside: int = 0


def long_values(df: DataFrame, series: list[Series]) -> DataFrame:
    """(s, v): one row per present value of each series; s is the series' position."""
    pairs = [c for i, s in enumerate(series) for c in (F.lit(i), s.masked())]
    return df.select(F.stack(F.lit(len(series)), *pairs)).toDF("s", "v").where(F.col("v").isNotNull())


def exact_quantiles(df: DataFrame, series: list[Series], probs: list[float], *,
                    accuracy: int = 10000, max_inside: int = 20000
                    ) -> tuple[dict[Hashable, int], dict[Hashable, dict[float, float | None]]]:
    """Exact quantiles of several series of one frame.

    Returns ``(counts, quantiles)``: the non-null count of each series key, and for each key a map from
    p to q(p), or None for an empty series.
    """
    if not series:
        return {}, {}
    spark = df.sparkSession
    long = long_values(df, series)
    margin = 2.0 / accuracy
    sketch_ps = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-margin, margin)})
    first = {r["s"]: r for r in long.groupBy("s").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", sketch_ps, accuracy).alias("a")).collect()}
    counts = {s.key: int(first[i]["n"]) if i in first else 0 for i, s in enumerate(series)}

    targets: list[_Target] = []
    owner: dict[tuple[int, float], int] = {}
    for i, s in enumerate(series):
        n = counts[s.key]
        if n == 0:
            continue
        approx = dict(zip(sketch_ps, first[i]["a"]))
        for p in probs:
            pos = p * (n - 1)
            r0 = int(math.floor(pos))
            r1 = min(r0 + 1, n - 1) if pos > r0 else r0
            owner[(i, p)] = len(targets)
            targets.append(_Target(i, r0, r1, approx[min(1.0, max(0.0, p - margin))],
                                   approx[min(1.0, max(0.0, p + margin))]))

    values: dict[int, list[tuple[float, int]]] = {}
    n_max = max(counts.values())
    if targets and 6.0 * n_max / accuracy <= max_inside:
        values = _classify_and_collect(spark, long, targets)
        if not all(_holds(t) for t in targets):
            values = {}
    if targets and not values:
        for _ in range(64):
            _count_brackets(spark, long, targets)
            widened = False
            for t in targets:
                if t.lo != NEG and t.below > t.r0:
                    t.lo, widened = NEG, True
                if t.hi != POS and t.below + t.inside - 1 < t.r1:
                    t.hi, widened = POS, True
            if widened:
                continue
            wide = [t for t in targets if t.inside > max_inside and t.lo < t.hi]
            if not wide or not _narrow(long, wide, accuracy):
                break
        else:
            raise RuntimeError("quantile brackets did not converge")
        values = _collect_inside(spark, long, targets)

    out: dict[Hashable, dict[float, float | None]] = {}
    for i, s in enumerate(series):
        res: dict[float, float | None] = {}
        for p in probs:
            if counts[s.key] == 0:
                res[p] = None
                continue
            j = owner[(i, p)]
            t = targets[j]
            v0, v1 = _value_at(values.get(j, []), t.below, t.r0), _value_at(values.get(j, []), t.below, t.r1)
            frac = p * (counts[s.key] - 1) - t.r0
            res[p] = v0 if t.r1 == t.r0 or frac == 0 else v0 + (v1 - v0) * frac
        out[s.key] = res
    return counts, out


def _holds(t: _Target) -> bool:
    return t.below <= t.r0 and t.r1 <= t.below + t.inside - 1


def _brackets(spark, targets: list[_Target]) -> DataFrame:
    rows = [(j, t.series, t.lo, t.hi) for j, t in enumerate(targets)]
    return F.broadcast(spark.createDataFrame(rows, "t int, s int, lo double, hi double"))


def _classify_and_collect(spark, long: DataFrame, targets: list[_Target]) -> dict[int, list[tuple[float, int]]]:
    """One pass: per target the rows below its bracket and the distinct values inside with counts."""
    v, lo, hi = F.col("v"), F.col("lo"), F.col("hi")
    side = F.when(v < lo, -1).when(v > hi, 1).otherwise(0)
    rows = (long.join(_brackets(spark, targets), "s")
            .select("t", side.alias("side"), F.when(side == 0, v).alias("v"))
            .where(F.col("side") <= 0)
            .groupBy("t", "side", "v").agg(F.count(F.lit(1)).alias("c")).collect())
    values: dict[int, list[tuple[float, int]]] = {}
    for t in targets:
        t.below, t.inside = 0, 0
    for r in rows:
        t = targets[r["t"]]
        if r["side"] < 0:
            t.below = int(r["c"])
        else:
            t.inside += int(r["c"])
            values.setdefault(r["t"], []).append((r["v"], int(r["c"])))
    return values


def _count_brackets(spark, long: DataFrame, targets: list[_Target]) -> None:
    v, lo, hi = F.col("v"), F.col("lo"), F.col("hi")
    rows = (long.join(_brackets(spark, targets), "s").groupBy("t")
            .agg(F.count_if(v < lo).alias("b"), F.count_if((v >= lo) & (v <= hi)).alias("i")).collect())
    got = {r["t"]: r for r in rows}
    for j, t in enumerate(targets):
        t.below = int(got[j]["b"]) if j in got else 0
        t.inside = int(got[j]["i"]) if j in got else 0


def _narrow(long: DataFrame, wide: list[_Target], accuracy: int) -> bool:
    """Shrink wide brackets with a sketch of the rows inside them; False when none moved."""
    margin = 2.0 / accuracy
    aggs = []
    for j, t in enumerate(wide):
        k = max(t.inside - 1, 1)
        p_lo = min(1.0, max(0.0, (t.r0 - t.below) / k - margin))
        p_hi = min(1.0, max(0.0, (t.r1 - t.below) / k + margin))
        inside = (F.col("s") == t.series) & (F.col("v") >= t.lo) & (F.col("v") <= t.hi)
        aggs.append(F.percentile_approx(F.when(inside, F.col("v")), [p_lo, p_hi], accuracy).alias(f"a{j}"))
    row = long.agg(*aggs).collect()[0]
    moved = False
    for j, t in enumerate(wide):
        lo, hi = row[f"a{j}"]
        if (lo, hi) != (t.lo, t.hi):
            t.lo, t.hi, moved = lo, hi, True
    return moved


def _collect_inside(spark, long: DataFrame, targets: list[_Target]) -> dict[int, list[tuple[float, int]]]:
    v = F.col("v")
    rows = (long.join(_brackets(spark, targets), "s").where((v >= F.col("lo")) & (v <= F.col("hi")))
            .groupBy("t", "v").agg(F.count(F.lit(1)).alias("c")).collect())
    values: dict[int, list[tuple[float, int]]] = {}
    for r in rows:
        values.setdefault(r["t"], []).append((r["v"], int(r["c"])))
    return values


def _value_at(pairs: list[tuple[float, int]], below: int, rank: int) -> float:
    acc = below
    for v, c in sorted(pairs):
        acc += c
        if acc > rank:
            return v
    raise RuntimeError("rank outside the collected bracket")
