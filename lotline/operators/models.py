"""Regression fits and error metrics.

Linear fits run on MLlib (its normal-equation solver aggregates the Gram matrix in one distributed
pass) or, for the L2-penalised fit, on the covariance matrix of the features from one aggregate
pass, solved on the driver: both reduce the data to a few numbers per feature pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.stats import exact_variance


@dataclass
class LinearFit:
    """Intercept and coefficients in the units of the features."""

    features: list[str]
    intercept: float
    coefficients: list[float]

    def predict(self) -> Column:
        expr = F.lit(self.intercept)
        for c, w in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(w)) * F.col(c)
        return expr

    def rows(self) -> list[tuple[str, float]]:
        return [("intercept", float(self.intercept))] + [(c, float(w)) for c, w in zip(self.features, self.coefficients)]


def save_fit(spark: SparkSession, fit: LinearFit, path: str) -> None:
    """Write a fit as a small table (place, term, coefficient), the intercept first."""
    rows = [(k, term, w) for k, (term, w) in enumerate(fit.rows())]
    spark.createDataFrame(rows, "place int, term string, coefficient double").coalesce(1).write.parquet(path)


def load_fit(spark: SparkSession, path: str) -> LinearFit:
    """Read a fit that ``save_fit`` wrote."""
    (_, _, intercept), *terms = sorted(map(tuple, spark.read.parquet(path).collect()))
    return LinearFit([t for _, t, _ in terms], intercept, [w for _, _, w in terms])


def _assembled(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="__features", handleInvalid="error").transform(df)


def fit_ols(df: DataFrame, features: list[str], target: str) -> LinearFit:
    """Ordinary least squares. The solver standardises features internally, which leaves an
    unpenalised solution unchanged and keeps the normal equations well conditioned."""
    m = LinearRegression(featuresCol="__features", labelCol=target, solver="normal", regParam=0.0,
                         standardization=True, fitIntercept=True).fit(_assembled(df, features))
    return LinearFit(features, m.intercept, list(m.coefficients.toArray()))


def fit_lasso(df: DataFrame, features: list[str], target: str, alpha: float = 1.0,
              max_iter: int = 1000, tol: float = 1e-12) -> LinearFit:
    """Minimise (1/2n) sum (y - b - x.w)^2 + alpha sum |w_j| on the unscaled features; the
    intercept is not penalised."""
    m = LinearRegression(featuresCol="__features", labelCol=target, solver="normal", regParam=alpha,
                         elasticNetParam=1.0, standardization=False, fitIntercept=True,
                         maxIter=max_iter, tol=tol).fit(_assembled(df, features))
    return LinearFit(features, m.intercept, list(m.coefficients.toArray()))


def covariance_stats(df: DataFrame, features: list[str], target: str):
    """Means, population covariance of the features and their covariance with the target, from one
    aggregate pass over rows where all are present."""
    cols = features + [target]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(a, cols[j]).alias(f"c_{i}_{j}"))
    row = df.agg(*aggs).collect()[0]
    k = len(cols)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"] or 0.0
    means = np.array([row[f"m_{i}"] for i in range(k)], dtype=float)
    return int(row["n"]), means, cov


def fit_ridge(df: DataFrame, features: list[str], target: str, alpha: float = 1.0) -> LinearFit:
    """Minimise (1/2n) sum (y - b - x.w)^2 + (alpha/2) sum w_j^2 on the unscaled features.

    This is the Tweedie model with power 0 and identity link, whose deviance is the squared error.
    The optimum solves (Cov(x) + alpha I) w = Cov(x, y), b = mean(y) - mean(x).w exactly.
    """
    _, means, cov = covariance_stats(df, features, target)
    k = len(features)
    w = np.linalg.solve(cov[:k, :k] + alpha * np.eye(k), cov[:k, k])
    return LinearFit(features, float(means[k] - means[:k] @ w), list(w))


def fit_polynomial(df: DataFrame, features: list[str], target: str, degree: int):
    """Least squares on all products of the features of total degree 1..degree.

    Features are first standardised with training statistics: an affine map of the inputs maps the
    space of polynomials of a degree onto itself, so predictions are unchanged, while the normal
    equations stay well conditioned. Returns (number of terms, a function adding a prediction).
    """
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)]).collect()[0]
    shift = {c: (stats[f"m{i}"], stats[f"s{i}"] or 1.0) for i, c in enumerate(features)}

    def prepare(frame: DataFrame) -> DataFrame:
        z = frame.withColumns({f"__z_{c}": (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in shift.items()})
        z = VectorAssembler(inputCols=[f"__z_{c}" for c in features], outputCol="__z").transform(z)
        return PolynomialExpansion(degree=degree, inputCol="__z", outputCol="__features").transform(z)

    m = LinearRegression(featuresCol="__features", labelCol=target, solver="normal", regParam=0.0,
                         standardization=True, fitIntercept=True).fit(prepare(df))

    def predict(frame: DataFrame, out: str = "prediction") -> DataFrame:
        return m.setPredictionCol(out).transform(prepare(frame)).drop("__z", "__features",
                                                                      *[f"__z_{c}" for c in features])
    return m.numFeatures, predict


def metrics(df: DataFrame, y: str, p: str, group: list[str] | None = None) -> DataFrame:
    """n, RMSE, explained variance (1 - Var(y - p)/Var(y), population) and R^2 per group."""
    r = F.col(y) - F.col(p)
    aggs = [F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(r * r)).alias("rmse"),
            F.var_pop(r).alias("__vr"), exact_variance(F.col(y), F.var_pop(y)).alias("__vy"),
            F.sum(r * r).alias("__ss_res")]
    out = df.groupBy(*(group or [])).agg(*aggs)
    return (out.withColumn("explained_variance", F.when(F.col("__vy") > 0, 1 - F.col("__vr") / F.col("__vy")))
            .withColumn("r2", F.when(F.col("__vy") > 0, 1 - F.col("__ss_res") / (F.col("__vy") * F.col("n"))))
            .drop("__vr", "__vy", "__ss_res"))
