"""Parcel clusters by location and finished area, and whether the error depends on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators import stats
from lotline.operators.cluster import (cluster_labels, first_rows_as_centres, fixed_point_clusters, lloyd,
                                       nearest, scaled_features)
from lotline.operators.cross_products import CrossProducts, cross_products
from lotline.operators.features import fit_min_max
from lotline.operators.stats import Contrast
from lotline.plans.explore import grid_bins
from lotline.plans.modelling import FEATURES, TARGET, saved_model_splits
from lotline.plans.sales import scored_records
from lotline.sources.tables import read_table

CLUSTER_FEATURES = ["latitude", "longitude", "calculatedfinishedsquarefeet"]
SCALED = {c: f"s_{c}" for c in CLUSTER_FEATURES}
K = 5


def cluster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel records with every clustering feature present, with min-max scaled copies of the
    features (scaled over these rows; a constant feature becomes 0). Persisted for the rounds."""
    rows = (read_table(spark, data_dir, "parcels").select("id", *CLUSTER_FEATURES)
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                   & F.col("calculatedfinishedsquarefeet").isNotNull()))
    params = fit_min_max(rows, CLUSTER_FEATURES)
    return scaled_features(rows, params, SCALED).persist()


def _scaled_names():
    return [SCALED[c] for c in CLUSTER_FEATURES]


def lloyd_fixed_start_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rows with cluster_index from Lloyd rounds started at the 5 rows of smallest id."""
    rows = cluster_rows(spark, data_dir)
    feats = _scaled_names()
    start = first_rows_as_centres(rows, feats, K)
    run = lloyd(rows, feats, {"r": start})["r"]
    final = run.centres if run.converged else run.previous
    return rows.withColumn("cluster_index", nearest(feats, final))


def kmeans_lloyd_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster row with its cluster index after Lloyd rounds from fixed starting centres."""
    return lloyd_fixed_start_frame(spark, data_dir).select("id", "cluster_index")


def kmeans_clusters_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cluster_rows(spark, data_dir)
    feats = _scaled_names()
    centres = fixed_point_clusters(rows, feats, K)
    return rows.withColumn("cluster", cluster_labels(feats, centres))


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster row with its label cluster_0..cluster_4 of a k-means fixed point, labels in
    ascending order of the scaled centres."""
    return kmeans_clusters_frame(spark, data_dir).select("id", "cluster")


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and centre (member means in original units) of each k-means cluster."""
    return (kmeans_clusters_frame(spark, data_dir).groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in CLUSTER_FEATURES]))


def kmeans_inertia_curve(spark: SparkSession, data_dir: str, ks=range(2, 12)) -> DataFrame:
    """Within-cluster sum of squares for k = 2..11 on the unscaled features; all k run side by side,
    one aggregate pass per round."""
    rows = cluster_rows(spark, data_dir)
    first = first_rows_as_centres(rows, CLUSTER_FEATURES, max(ks))
    runs = lloyd(rows, CLUSTER_FEATURES, {k: first[:k] for k in ks})
    return spark.createDataFrame([(int(k), float(runs[k].inertia)) for k in ks], "k int, inertia double")


def cluster_overlay(spark: SparkSession, data_dir: str, cells: int = 50) -> DataFrame:
    """Row counts per grid cell and cluster, and each cluster's centre in original units."""
    rows = lloyd_fixed_start_frame(spark, data_dir)
    cell = (grid_bins(rows, cells=cells).groupBy("cluster_index", "lat_bin", "lon_bin")
            .agg(F.count(F.lit(1)).alias("num_rows"))
            .select(F.lit("cell").alias("kind"), "cluster_index", "lat_bin", "lon_bin", "num_rows",
                    F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude")))
    centre = (rows.groupBy("cluster_index")
              .agg(F.count(F.lit(1)).alias("num_rows"), F.avg("latitude").alias("latitude"),
                   F.avg("longitude").alias("longitude"))
              .select(F.lit("centre").alias("kind"), "cluster_index", F.lit(None).cast("int").alias("lat_bin"),
                      F.lit(None).cast("int").alias("lon_bin"), "num_rows", "latitude", "longitude"))
    return cell.unionByName(centre)


def cluster_error_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error regressions per cluster of homes, compared on validate with the overall one and the plain mean.

    One row per cluster with validate rows, and one named 'all'. A cluster whose train rows do not determine
    the coefficients uses the overall regression.
    """
    clusters = lloyd_fixed_start_frame(spark, data_dir).select("id", "cluster_index")
    rows = (saved_model_splits(spark, data_dir).select("id", "split", *FEATURES, TARGET).join(clusters, "id")
            .withColumn("part", F.concat_ws(" ", "split", "cluster_index")))
    sums = cross_products(rows, [*FEATURES, TARGET], "part")
    none = CrossProducts([*FEATURES, TARGET], 0, np.zeros(len(FEATURES) + 1), np.zeros((len(FEATURES) + 1,) * 2))
    parts = [(f"cluster_{k}", sums.get(f"train {k}", none), sums.get(f"validate {k}", none)) for k in range(K)]
    train = sum((t for _, t, _ in parts), none)
    mean, overall = train.fit([], TARGET), train.fit(FEATURES, TARGET)
    if overall is None:
        raise ValueError("the train rows do not determine the overall regression")
    out, errors, seen = [], np.zeros(3), 0
    for name, own, validate in parts:
        if validate.n:
            found = np.array([validate.squared_error(fit, TARGET) for fit in (mean, overall, own.fit(FEATURES, TARGET) or overall)])
            out.append((name, own.n, validate.n, *np.sqrt(found / validate.n).tolist()))
            errors, seen = errors + found, seen + validate.n
    out.append(("all", train.n, seen, *(np.sqrt(errors / seen).tolist() if seen else [None] * 3)))
    return spark.createDataFrame(out, "cluster string, n_train bigint, n_validate bigint, rmse_baseline double, "
                                      "rmse_overall double, rmse_cluster double")


def _welch_each_vs_rest(df: DataFrame, group: str, labels: list, key_type: str) -> DataFrame:
    g = F.col(group)
    cons = [Contrast((lab,), g == lab, g != lab) for lab in labels]
    return stats.welch(stats.contrast_moments(df, F.col("logerror"), cons, [(group, key_type)]))


def cluster_target_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch test of each fixed-start cluster's sale errors against all other clustered sales."""
    clusters = lloyd_fixed_start_frame(spark, data_dir).select(F.col("id").alias("parcel_row_id"), "cluster_index")
    parcels = read_table(spark, data_dir, "parcels").select("parcelid", F.col("id").alias("parcel_row_id"))
    recs = scored_records(read_table(spark, data_dir, "predictions")).select("parcelid", "logerror")
    sales = (recs.join(parcels.join(clusters, "parcel_row_id"), "parcelid")
            .select("cluster_index", "logerror").persist())
    labels = sorted(r[0] for r in sales.select("cluster_index").distinct().collect())
    tests = _welch_each_vs_rest(sales, "cluster_index", labels, "int")
    overall = sales.agg(F.avg("logerror").alias("__all"))
    return (tests.crossJoin(F.broadcast(overall))
            .select("cluster_index", "n1", "n2", F.col("mean1").alias("mean_logerror"),
                    F.abs(F.col("mean1") - F.col("__all")).alias("difference"), "t", "df", "p_value"))


def cluster_error_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the training homes by location and size, then compare each cluster's mean error with
    the training mean (distance and Welch test against the rest)."""
    feats = ["latitude", "longitude", "sq_footage"]
    names = {c: f"s_{c}" for c in feats}
    train = saved_model_splits(spark, data_dir).where(F.col("split") == "train").select(*feats, "logerror")
    params = fit_min_max(train, feats)
    rows = scaled_features(train, params, names).persist()
    scaled = [names[c] for c in feats]
    centres = fixed_point_clusters(rows, scaled, K)
    labelled = rows.withColumn("cluster", cluster_labels(scaled, centres)).persist()
    labels = [f"cluster_{j}" for j in range(len(centres))]
    tests = _welch_each_vs_rest(labelled, "cluster", labels, "string")
    profile = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in feats])
    overall = labelled.agg(F.avg("logerror").alias("__all"))
    return (profile.join(tests, "cluster").crossJoin(F.broadcast(overall))
            .select("cluster", "n", *feats, F.col("mean1").alias("mean_logerror"),
                    F.abs(F.col("mean1") - F.col("__all")).alias("difference"), "t", "p_value"))
