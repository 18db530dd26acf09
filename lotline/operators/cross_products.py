"""Least squares from cross products: one pass over the rows, then any number of fits on small matrices.

The count, means and centred cross products of some columns are all that a linear fit and its error need.
Groups are added up in the same pass, so every group, every split and every choice of features costs no
further pass. A fit notices when its features do not determine the coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.models import LinearFit

# A feature whose spread is at most this share of what the other features leave open depends on them.
DEPENDENT = 1e-9
# Spread below this share of the mean is rounding.
ROUNDING = 1e-12


@dataclass(frozen=True)
class CrossProducts:
    """Number of rows, means of the columns and sums of products of their distances from the means."""

    columns: list[str]
    n: int
    means: np.ndarray
    products: np.ndarray

    def __add__(self, other: CrossProducts) -> CrossProducts:
        n = self.n + other.n
        if not self.n or not other.n:
            return self if self.n else other
        apart = other.means - self.means
        return CrossProducts(self.columns, n, self.means + apart * (other.n / n),
                             self.products + other.products + np.outer(apart, apart) * (self.n * other.n / n))

    def _places(self, names: list[str]) -> list[int]:
        return [self.columns.index(c) for c in names]

    def left_open(self, feature: str, chosen: list[str]) -> float:
        """Share of a feature's variance that the chosen ones leave unexplained; 0 for a constant feature."""
        at, = self._places([feature])
        total = self.products[at, at]
        if total <= self.n * (ROUNDING * self.means[at]) ** 2:
            return 0.0
        others = [k for k in self._places(chosen) if self.products[k, k] > 0]
        scale = np.sqrt(self.products[others, others])
        with_feature = self.products[others, at] / scale
        weights = np.linalg.lstsq(self.products[np.ix_(others, others)] / np.outer(scale, scale), with_feature, rcond=None)[0]
        return max(0.0, 1.0 - float(with_feature @ weights) / total)

    def fit(self, features: list[str], target: str) -> LinearFit | None:
        """Ordinary least squares with an intercept, or None if the rows do not determine it."""
        if not self.n or any(self.left_open(f, features[:k]) <= DEPENDENT for k, f in enumerate(features)):
            return None
        x, (y,) = self._places(features), self._places([target])
        scale = np.sqrt(self.products[x, x])
        weights = np.linalg.solve(self.products[np.ix_(x, x)] / np.outer(scale, scale), self.products[x, y] / scale) / scale
        return LinearFit(features, float(self.means[y] - self.means[x] @ weights), [float(w) for w in weights])

    def fit_lasso(self, features: list[str], target: str, alpha: float, tolerance: float = 1e-13) -> LinearFit:
        """Minimise half the mean squared error + alpha * sum |w_j|, the weights being those of standardised features.

        The fit is returned in the features' own units. Constant features are left out.
        """
        features = [f for f in features if self.left_open(f, []) > 0]
        x, (y,) = self._places(features), self._places([target])
        spread = np.sqrt(self.products[x, x] / self.n)
        between = self.products[np.ix_(x, x)] / self.n / np.outer(spread, spread)
        with_target = self.products[x, y] / self.n / spread
        weights = np.zeros(len(x))
        for _ in range(100_000):
            before = weights.copy()
            for j in range(len(x)):
                alone = with_target[j] - between[j] @ weights + weights[j]
                weights[j] = np.sign(alone) * max(abs(alone) - alpha, 0.0)
            if np.abs(weights - before).max(initial=0.0) <= tolerance:
                break
        weights = weights / spread
        return LinearFit(features, float(self.means[y] - self.means[x] @ weights), [float(w) for w in weights])

    def squared_error(self, fit: LinearFit, target: str) -> float:
        """Sum of squared errors of a fit over the rows, whichever rows it was fitted on."""
        x, (y,) = self._places(fit.features), self._places([target])
        weights = np.array(fit.coefficients)
        around = self.products[y, y] - 2 * weights @ self.products[x, y] + weights @ self.products[np.ix_(x, x)] @ weights
        return max(0.0, float(around + self.n * (self.means[y] - fit.intercept - self.means[x] @ weights) ** 2))

    def rmse(self, fit: LinearFit, target: str) -> float | None:
        return (self.squared_error(fit, target) / self.n) ** 0.5 if self.n else None


def cross_products(df: DataFrame, columns: list[str], by: str) -> dict[str | None, CrossProducts]:
    """The cross products of ``columns`` for each value of ``by`` (as text), from one pass.

    Rows with a null or NaN in any of the columns are left out. Each task adds up its rows as matrix
    products; Spark adds up the tasks, so the driver gets one number per group and pair of columns.
    """
    k = len(columns)
    rows = df.select(F.col(by).cast("string").alias("by"), *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(f"c{i}") for i, c in enumerate(columns)]
                     ).dropna(subset=[f"c{i}" for i in range(k)])
    one = rows.first()
    if one is None:
        return {}
    # Distances from any one row keep the sums precise.
    origin = np.array(one[1:], dtype=float)
    upper = np.triu_indices(k + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str | None, np.ndarray] = {}
        for batch in batches:
            values = np.column_stack([np.ones(batch.num_rows), *(c.to_numpy() for c in batch.columns[1:])])
            values[:, 1:] -= origin
            groups = batch.column(0).dictionary_encode()
            codes = groups.indices.fill_null(len(groups.dictionary)).to_numpy()
            for code in np.unique(codes).tolist():
                own = values[codes == code]
                name = groups.dictionary[code].as_py() if code < len(groups.dictionary) else None
                sums[name] = sums.get(name, 0.0) + own.T @ own
        yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array([s[upper].tolist() for s in sums.values()], pa.list_(pa.float64()))],
                              names=["by", "sums"])

    added = (rows.mapInArrow(add_up, "by string, sums array<double>").select("by", F.posexplode("sums").alias("place", "value"))
             .groupBy("by", "place").agg(F.sum("value").alias("value")).collect())
    out = {}
    for name in {r["by"] for r in added}:
        flat = np.zeros(len(upper[0]))
        for r in added:
            if r["by"] == name:
                flat[r["place"]] = r["value"]
        total = np.zeros((k + 1, k + 1))
        total[upper] = flat
        total = total + np.triu(total, 1).T
        n, means = total[0, 0], total[0, 1:] / total[0, 0]
        out[name] = CrossProducts(columns, int(n), means + origin, total[1:, 1:] - np.outer(means, means) * n)
    return out


def add_features(train: CrossProducts, validate: CrossProducts, candidates: list[str], target: str) -> list[tuple[LinearFit, float]]:
    """Fits that start with the mean and add, each time, the feature that lowers the error on ``validate`` most.

    Returns each fit with its root mean squared error there. Equal candidates go by name; one that depends
    on the chosen features and a constant is passed over. Ends when no candidate lowers the error.
    """
    steps = [(train.fit([], target), validate.rmse(train.fit([], target), target))]
    while True:
        fit, least = steps[-1]
        best = None
        for name in sorted(set(candidates) - set(fit.features)):
            wider = train.fit([*fit.features, name], target)
            error = None if wider is None else validate.rmse(wider, target)
            # Fits over the same space differ by rounding alone.
            if error is not None and error < least * (1 - 1e-12):
                best, least = (wider, error), error
        if best is None:
            return steps
        steps.append(best)
