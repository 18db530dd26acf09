"""Cleaning the extract into the analysed table, splitting, scaling and the error models."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.codes import county
from lotline.operators import clean
from lotline.operators.features import exact_size_split as sized_split
from lotline.operators.features import fit_min_max, fit_standard, hash_split
from lotline.operators.cross_products import add_features, cross_products
from lotline.operators.models import fit_lasso, fit_ols, fit_polynomial, fit_ridge, load_fit, metrics, save_fit
from lotline.operators.relational import materialize, rename_columns, require_columns
from lotline.operators.trees import grow_tree
from lotline.plans import sql_text as Q
from lotline.plans.acquire import cached_latest_sale, default_cache_dir
from lotline.sources.cache import complete_copy
from lotline.session import new_folder
from lotline.sources.tables import numeric_columns, read_table

# Land-use codes of single-unit homes.
SINGLE_UNIT_LAND_USE = [261, 262, 263, 264, 265, 266, 279]
# Columns the cleaned table does not carry.
CLEAN_DROP = ["parcelid", "calculatedbathnbr", "finishedsquarefeet12", "fullbathcnt", "heatingorsystemtypeid",
              "propertycountylandusecode", "propertyzoningdesc", "censustractandblock"]
# Fill values for the columns that stay sparse after the sparsity rules.
CLEAN_FILL = {"unitcnt": 1, "heatingorsystemdesc": "None", "lotsizesquarefeet": 7313, "buildingqualitytypeid": 6.0}
CLEAN_OUTLIER_COLUMNS = ["calculatedfinishedsquarefeet", "taxvaluedollarcnt", "bedroomcnt", "bathroomcnt"]
CLEAN_RENAME = {"bedroomcnt": "bedrooms", "bathroomcnt": "bathrooms", "calculatedfinishedsquarefeet": "sq_footage",
                "taxvaluedollarcnt": "tax_value", "yearbuilt": "yr_built"}
CLEAN_COLUMNS = ["id", "prediction_id", "bathrooms", "bedrooms", "buildingqualitytypeid", "sq_footage", "fips",
                 "latitude", "longitude", "lotsizesquarefeet", "propertylandusetypeid", "rawcensustractandblock",
                 "regionidcity", "regionidcounty", "regionidzip", "roomcnt", "unitcnt", "yr_built",
                 "structuretaxvaluedollarcnt", "tax_value", "assessmentyear", "landtaxvaluedollarcnt", "taxamount",
                 "logerror", "transactiondate", "heatingorsystemdesc", "propertylandusedesc", "county"]
KEYS = ["id", "prediction_id"]
FEATURES = ["sq_footage", "bedrooms", "bathrooms", "latitude", "longitude"]
TARGET = "logerror"
# Settings tried for the error models: penalties of the lasso, rounds of splits of the tree.
LASSO_PENALTIES = [0.0001, 0.0003, 0.001]
TREE_LEVELS = 6
# Numeric features of the cleaned table that may explain the error, apart from codes and region numbers.
CANDIDATE_FEATURES = [*FEATURES, "lotsizesquarefeet", "buildingqualitytypeid", "roomcnt", "yr_built", "tax_value", "taxamount"]


def single_unit_homes(records: DataFrame) -> DataFrame:
    """Records of homes for one household, with rooms and a plausible area."""
    return records.where(F.col("propertylandusetypeid").isin(SINGLE_UNIT_LAND_USE)
                         & (F.col("bedroomcnt") > 0) & (F.col("bathroomcnt") > 0)
                         & (F.col("calculatedfinishedsquarefeet") > 350)
                         & ((F.col("unitcnt") <= 1) | F.col("unitcnt").isNull()))


def clean_extract(extract: DataFrame, col_prop: float = 0.5, row_prop: float = 0.7, k: float = 2.99) -> DataFrame:
    """The analysed table of single-unit homes from the latest-sale extract, in the fixed order:
    filters, sparsity drops, county, column drops, fills, IQR outliers, complete rows, renames."""
    x = single_unit_homes(extract)
    x = clean.handle_missing_values(x, col_prop, row_prop, keys=KEYS)
    source_names = {v: k_ for k_, v in CLEAN_RENAME.items()}
    needed = [source_names.get(c, c) for c in CLEAN_COLUMNS if c != "county"]
    require_columns(x, needed, "the cleaned table (dropped as too sparse)")
    x = x.withColumn("county", county("fips"))
    x = x.drop(*[c for c in CLEAN_DROP if c in x.columns])
    x = clean.fill_constants(x, CLEAN_FILL)
    # Keeps the rows in memory as they are now, so that no pass over them repeats the rules above.
    x = clean.remove_outliers_iqr(x, CLEAN_OUTLIER_COLUMNS, k)
    x = x.dropna(how="any")
    return rename_columns(x, CLEAN_RENAME).select(*CLEAN_COLUMNS)


def wrangle_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table, built from the saved extract when a complete copy exists, and written as
    a table."""
    extract, _ = cached_latest_sale(spark, data_dir)
    return materialize(spark, clean_extract(extract), "clean")


def model_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned rows labelled by a seeded hash of (id, prediction_id), written as three tables (one
    folder per split) and read back with every cleaned column plus ``split``. Like the cleaned
    table, they start from the saved extract when a complete copy exists."""
    extract, _ = cached_latest_sale(spark, data_dir)
    labelled = hash_split(clean_extract(extract), KEYS)
    path = out_dir or new_folder(spark, "model_splits")
    labelled.write.partitionBy("split").parquet(path)
    return spark.read.parquet(path)


def saved_model_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled cleaned rows from a complete saved copy for this data folder, built and saved
    on the first call. Like the extract it derives from, the copy never expires; the analyses that
    start from the splits share it instead of cleaning again."""
    folder = default_cache_dir(spark, data_dir, "model_splits")
    found = complete_copy(spark, folder)
    if found is None:
        found = f"{folder}/copy-{uuid.uuid4().hex}"
        model_splits(spark, data_dir, found)
    return spark.read.parquet(found)


def prepare_model_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and split label of every cleaned row."""
    return model_splits(spark, data_dir).select("id", "prediction_id", "split")


def _parcel_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return hash_split(read_table(spark, data_dir, "parcels"), ["id"])


def train_validate_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel record labelled train / validate / test (about 60/20/20) by a hash of its id."""
    return _parcel_splits(spark, data_dir).select("id", "split")


def exact_size_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel record labelled with the exact sizes of an 80/20 then 75/25 split."""
    parcels = read_table(spark, data_dir, "parcels").select("id")
    return sized_split(spark, parcels, "id").select("id", "split")


def _scaled_parcels(spark: SparkSession, data_dir: str, kind: str):
    df = _parcel_splits(spark, data_dir)
    cols = numeric_columns(df, exclude=("id", "parcelid"))
    fit = fit_min_max if kind == "min_max" else fit_standard
    params = fit(df.where(F.col("split") == "train"), cols)
    return params, params.apply(df).select("id", "split", *cols), cols


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric parcel features scaled to the train range, the same map applied to all splits."""
    return _scaled_parcels(spark, data_dir, "min_max")[1]


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric parcel features standardised with train mean and population deviation."""
    return _scaled_parcels(spark, data_dir, "standard")[1]


def scale_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled parcel features mapped back to original units with the fitted parameters."""
    params, scaled, cols = _scaled_parcels(spark, data_dir, "min_max")
    return params.inverse(scaled).select("id", *cols)


def _train_validate_test(spark: SparkSession, data_dir: str):
    rows = saved_model_splits(spark, data_dir).select(*KEYS, "split", *FEATURES, TARGET).persist()
    return rows, rows.where(F.col("split") == "train")


def baseline_mean_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, explained variance and R^2 of predicting the training mean, on each split."""
    rows, train = _train_validate_test(spark, data_dir)
    mean = train.agg(F.avg(TARGET)).collect()[0][0]
    return metrics(rows.withColumn("__p", F.lit(mean)), TARGET, "__p", ["split"]).select(
        "split", "n", "rmse", "explained_variance", "r2")


def _coefficients(spark, fit) -> DataFrame:
    return spark.createDataFrame(fit.rows(), "term string, coefficient double")


def ols_error_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of the error on the five features, fitted on train."""
    _, train = _train_validate_test(spark, data_dir)
    return _coefficients(spark, fit_ols(train, FEATURES, TARGET))


def lasso_error_model(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """L1-penalised coefficients (penalty 1.0 on the unscaled features), fitted on train."""
    _, train = _train_validate_test(spark, data_dir)
    return _coefficients(spark, fit_lasso(train, FEATURES, TARGET, alpha))


def tweedie_error_model(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Tweedie fit with power 0 and identity link (squared-error deviance), L2 penalty 1.0."""
    _, train = _train_validate_test(spark, data_dir)
    return _coefficients(spark, fit_ridge(train, FEATURES, TARGET, alpha))


def polynomial_error_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on all polynomial terms up to degree 2 and 3: terms, train and validate RMSE."""
    rows, train = _train_validate_test(spark, data_dir)
    out = []
    for degree in (2, 3):
        terms, predict = fit_polynomial(train, FEATURES, TARGET, degree)
        scored = predict(rows.where(F.col("split") != "test"), "__p")
        m = {r["split"]: r["rmse"] for r in metrics(scored, TARGET, "__p", ["split"]).collect()}
        out.append((degree, int(terms), m.get("train"), m.get("validate")))
    return spark.createDataFrame(out, "degree int, num_terms int, rmse_train double, rmse_validate double")


def model_error_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline and five regressions on train, compare on validate, report the best on test."""
    rows, train = _train_validate_test(spark, data_dir)
    mean = train.agg(F.avg(TARGET)).collect()[0][0]
    scored = rows.withColumn("p_baseline", F.lit(mean))
    for name, fit in (("ols", fit_ols(train, FEATURES, TARGET)),
                      ("lasso", fit_lasso(train, FEATURES, TARGET, 1.0)),
                      ("tweedie", fit_ridge(train, FEATURES, TARGET, 1.0))):
        scored = scored.withColumn(f"p_{name}", fit.predict())
    for degree in (2, 3):
        _, predict = fit_polynomial(train, FEATURES, TARGET, degree)
        scored = predict(scored, f"p_poly{degree}")
    models = ["baseline", "ols", "lasso", "tweedie", "poly2", "poly3"]
    long = scored.select("split", TARGET, F.inline(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(f"p_{m}").alias("p")) for m in models])))
    per = {(r["model"], r["split"]): r for r in metrics(long, TARGET, "p", ["model", "split"]).collect()}
    valid = sorted(models, key=lambda m: ((per.get((m, "validate")) or {"rmse": float("inf")})["rmse"]
                                           if per.get((m, "validate")) and per[(m, "validate")]["rmse"] is not None
                                           else float("inf"), m))
    best = valid[0]
    base_test = per.get(("baseline", "test"))
    out = []
    for m in models:
        v = per.get((m, "validate"))
        t = per.get((m, "test"))
        sel = m == best
        gain = (1 - t["rmse"] / base_test["rmse"]) if sel and t and base_test and base_test["rmse"] else None
        out.append((m, v["rmse"] if v else None, v["explained_variance"] if v else None, v["r2"] if v else None,
                    sel, t["rmse"] if sel and t else None, t["r2"] if sel and t else None, gain))
    return spark.createDataFrame(out, "model string, rmse_validate double, explained_variance_validate double, "
                                      "r2_validate double, selected boolean, rmse_test double, r2_test double, gain double")


def select_error_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add home features to the error regression one at a time, the most helpful on validate first.

    One row per step, from the plain mean at step 0; the last one has the error on test as well.
    """
    sums = cross_products(saved_model_splits(spark, data_dir), [*CANDIDATE_FEATURES, TARGET], "split")
    if not {"train", "validate"} <= set(sums):
        raise ValueError("choosing features needs train and validate rows")
    steps = add_features(sums["train"], sums["validate"], CANDIDATE_FEATURES, TARGET)
    rmse_test = sums["test"].rmse(steps[-1][0], TARGET) if "test" in sums else None
    return spark.createDataFrame(
        [(k, fit.features[-1] if k else None, error, rmse_test if k == len(steps) - 1 else None) for k, (fit, error) in enumerate(steps)],
        "step int, feature string, rmse_validate double, rmse_test double")


def tune_error_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of lasso fits and regression trees of several settings; the best on validate is tried on test once.

    A tree of setting 0 predicts the plain mean. Errors within 1e-9 of the lowest count as equal.
    """
    rows, train = _train_validate_test(spark, data_dir)
    sums = cross_products(rows, [*FEATURES, TARGET], "split")
    if not {"train", "validate"} <= set(sums):
        raise ValueError("comparing settings needs train and validate rows")
    errors = {}
    for alpha in LASSO_PENALTIES:
        fit = sums["train"].fit_lasso(FEATURES, TARGET, alpha)
        errors["lasso", alpha] = {split: own.rmse(fit, TARGET) for split, own in sums.items()}
    trees = grow_tree(train, FEATURES, TARGET, TREE_LEVELS)
    missed = rows.groupBy("split").agg(*[
        F.sqrt(F.avg(F.pow(F.col(TARGET) - tree.predict(), F.lit(2)))).alias(str(k)) for k, tree in enumerate(trees)]).collect()
    for k in range(len(trees)):
        errors["tree", float(k)] = {r["split"]: r[str(k)] for r in missed}
    rows.unpersist()
    lowest = min(e["validate"] for e in errors.values())
    best = min(key for key, e in errors.items() if e["validate"] <= lowest + 1e-9)
    return spark.createDataFrame(
        [(*key, e["train"], e["validate"], key == best, e.get("test") if key == best else None) for key, e in errors.items()],
        "model string, setting double, rmse_train double, rmse_validate double, selected boolean, rmse_test double")


def score_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted error of every single-unit home, sold or not, written as a table.

    The regression is fitted on the train rows and saved; the saved one is then applied to the parcel
    records. A home without both coordinates has no prediction.
    """
    model = new_folder(spark, "error_model")
    _, train = _train_validate_test(spark, data_dir)
    save_fit(spark, fit_ols(train, FEATURES, TARGET), model)
    homes = rename_columns(single_unit_homes(read_table(spark, data_dir, "parcels")), CLEAN_RENAME)
    scores = homes.select("id", "parcelid", load_fit(spark, model).predict().alias("predicted_logerror"))
    return materialize(spark, scores, "parcel_scores")


# ---------------------------------------------------------------- reference SQL (DuckDB)
_U = "(('0x' || substr(md5('123|' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"
_SPLIT = f"CASE WHEN {_U} < 0.6 THEN 'train' WHEN {_U} < 0.8 THEN 'validate' ELSE 'test' END"

TRAIN_VALIDATE_TEST_SPLIT_SQL = f"SELECT id, {_SPLIT} AS split FROM parcels"

EXACT_SIZE_SPLIT_SQL = f"""
WITH o AS (SELECT id, row_number() OVER (ORDER BY {_U}, id) AS pos, count(*) OVER () AS n FROM parcels)
SELECT id, CASE WHEN pos <= floor(0.75 * floor(0.8 * n)) THEN 'train' WHEN pos <= floor(0.8 * n) THEN 'validate'
                ELSE 'test' END AS split
FROM o"""

_FEATS = Q.FEATURE_COLS


def _scaled_sql(kind: str, inverse: bool = False) -> str:
    if kind == "min_max":
        fit = ", ".join(f"CAST(min({c}) FILTER (WHERE split = 'train') AS DOUBLE) AS o_{c}, "
                        f"CAST(max({c}) FILTER (WHERE split = 'train') AS DOUBLE) - "
                        f"CAST(min({c}) FILTER (WHERE split = 'train') AS DOUBLE) AS r_{c}" for c in _FEATS)
    else:
        fit = ", ".join(f"avg({c}) FILTER (WHERE split = 'train') AS o_{c}, "
                        f"stddev_pop({c}) FILTER (WHERE split = 'train') AS r_{c}" for c in _FEATS)
    scaled = [f"CASE WHEN r_{c} > 0 THEN ({c} - o_{c}) / r_{c} ELSE {c} - o_{c} END" for c in _FEATS]
    if inverse:
        body = ", ".join(f"CASE WHEN r_{c} > 0 THEN ({e}) * r_{c} + o_{c} ELSE ({e}) + o_{c} END AS {c}"
                         for c, e in zip(_FEATS, scaled))
        head = "id"
    else:
        body = ", ".join(f"{e} AS {c}" for c, e in zip(_FEATS, scaled))
        head = "id, split"
    return f"""
WITH s AS (SELECT *, {_SPLIT} AS split FROM parcels), f AS (SELECT {fit} FROM s)
SELECT {head}, {body} FROM s, f"""


MIN_MAX_SCALE_SQL = _scaled_sql("min_max")
STANDARD_SCALE_SQL = _scaled_sql("standard")
SCALE_ROUND_TRIP_SQL = _scaled_sql("min_max", inverse=True)
