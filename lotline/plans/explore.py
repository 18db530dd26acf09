"""What drives the estimate error: tests, correlations and error profiles over the sales."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.codes import AREA_EDGES, COUNTIES, county, cut
from lotline.functions.dates import MONTH_BINS
from lotline.operators import stats
from lotline.operators.plots import histograms, scatter_panels
from lotline.operators.quantiles import Series, exact_quantiles
from lotline.operators.relational import small_rank
from lotline.operators.stats import Contrast
from lotline.plans import sql_text as Q
from lotline.plans.acquire import ACQUIRE_LATEST_SALE_SQL, latest_sale_frame
from lotline.plans.modelling import saved_model_splits, wrangle_clean
from lotline.functions.dates import month_bin, parse_sale_date
from lotline.plans.sales import sales, scored_records
from lotline.sources.tables import numeric_columns, read_table

AREA_THRESHOLDS = [1000, 2000, 3000, 4000]
# County pairs compared by the mean tests; side 1 is the first of each pair.
COUNTY_PAIRS = [("Los Angeles", "Orange"), ("Ventura", "Orange"), ("Los Angeles", "Ventura")]


def _sales(spark, data_dir, cols=("calculatedfinishedsquarefeet", "fips")):
    return sales(spark, data_dir, list(cols))


def _summed_sales(spark: SparkSession, data_dir: str, column: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """Sums of the sales' errors per parcel record (and per ``by``), with one parcel ``column``.

    Sales are summed before they meet the parcel table, so the join sees at most one row per parcel and
    ``by``, however many sales a parcel has.
    """
    recs = scored_records(read_table(spark, data_dir, "predictions")).withColumn("month_bin", month_bin(F.month("sale_date")))
    sums = stats.value_sums(recs, "logerror", ["parcelid", *by])
    return sums.join(read_table(spark, data_dir, "parcels").select("parcelid", column), "parcelid")


# ---------------------------------------------------------------- contrast families
def area_contrasts(area: Column) -> list[Contrast]:
    return [Contrast((t,), area <= t, area > t) for t in AREA_THRESHOLDS]


def county_rest_contrasts(cty: Column) -> list[Contrast]:
    return [Contrast((c,), cty == c, cty != c) for c in COUNTIES]


def county_pair_contrasts(cty: Column) -> list[Contrast]:
    return [Contrast((a, b), cty == a, cty == b) for a, b in COUNTY_PAIRS]


def present_counties(df: DataFrame, cty: Column) -> list[str]:
    return [r[0] for r in df.select(cty.alias("c")).distinct().collect()]


def levene_by_area(df: DataFrame, area: Column) -> DataFrame:
    return stats.levene(df, F.col("logerror"), area_contrasts(area), [("threshold", "int")])


def welch_by_area(df: DataFrame, area: Column) -> DataFrame:
    mom = stats.contrast_moments(df, F.col("logerror"), area_contrasts(area), [("threshold", "int")])
    return stats.welch(mom)


def levene_county_vs_rest(df: DataFrame, cty: Column) -> DataFrame:
    here = set(present_counties(df, cty))
    cons = [c for c in county_rest_contrasts(cty) if c.key[0] in here]
    return stats.levene(df, F.col("logerror"), cons, [("county", "string")])


def welch_county_pairs(df: DataFrame, cty: Column) -> DataFrame:
    mom = stats.contrast_moments(df, F.col("logerror"), county_pair_contrasts(cty), [("county_a", "string"), ("county_b", "string")])
    return stats.welch(mom)


def month_half_frame(df: DataFrame, month: Column) -> DataFrame:
    half = [Contrast(("levene",), month <= 6, month > 6)]
    lev = stats.levene(df, F.col("logerror"), half, [("test", "string")]).select(
        "test", "n1", "n2", F.col("w").alias("statistic"), "df1", "df2", "p_value")
    mom = stats.contrast_moments(df, F.col("logerror"), [Contrast(("student",), month <= 6, month > 6)], [("test", "string")])
    stu = stats.student(mom).select("test", "n1", "n2", F.col("t").alias("statistic"),
                                    F.col("df").alias("df1"), F.lit(None).cast("double").alias("df2"), "p_value")
    return lev.unionByName(stu)


# ---------------------------------------------------------------- queries over sales
def levene_area_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal error variance of smaller vs larger homes at four area thresholds (Levene, medians)."""
    s = _sales(spark, data_dir).persist()
    return levene_by_area(s, F.col("calculatedfinishedsquarefeet"))


def welch_area_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal mean error of smaller vs larger homes at four area thresholds (Welch)."""
    area = F.col("calculatedfinishedsquarefeet")
    mom = stats.summed_contrast_moments(_summed_sales(spark, data_dir, area), area_contrasts(area), [("threshold", "int")])
    return stats.welch(mom).select("threshold", "n1", "n2", "t", "df", "p_value", "mean1", "mean2")


def county_levene_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal error variance of each county against all others (Levene, medians)."""
    s = _sales(spark, data_dir).persist()
    return levene_county_vs_rest(s, F.col("county"))


def county_pair_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal mean error between pairs of counties (Welch)."""
    sums = _summed_sales(spark, data_dir, county("fips").alias("county"))
    mom = stats.summed_contrast_moments(sums, county_pair_contrasts(F.col("county")), [("county_a", "string"), ("county_b", "string")])
    return stats.welch(mom).select(
        "county_a", "county_b", "n1", "n2", "t", "df", "p_value")


def month_half_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levene and Student tests of January-June against July-December sales."""
    s = _sales(spark, data_dir).persist()
    return month_half_frame(s, F.col("month"))


def county_within_month_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch tests of county pairs within each quarter of the sale year."""
    s = _summed_sales(spark, data_dir, county("fips").alias("county"), ("month_bin",)).persist()
    cty, mb = F.col("county"), F.col("month_bin")
    cons = [Contrast((b, a, c), (mb == b) & (cty == a), (mb == b) & (cty == c))
            for b in MONTH_BINS for a, c in COUNTY_PAIRS]
    mom = stats.summed_contrast_moments(s, cons, [("month_bin", "string"), ("county_a", "string"), ("county_b", "string")])
    here = s.select("month_bin").distinct()
    return (stats.welch(mom).join(here, "month_bin", "left_semi")
            .select("month_bin", "county_a", "county_b", "n1", "n2", "t", "df", "p_value"))


def _group_error(df: DataFrame, group: list[str], overall_over: list[str] | None = None) -> DataFrame:
    per = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg("logerror").alias("mean_logerror"))
    if overall_over:
        ref = df.groupBy(*overall_over).agg(F.avg("logerror").alias("__ref"))
        per = per.join(ref, overall_over)
    else:
        per = per.crossJoin(F.broadcast(df.agg(F.avg("logerror").alias("__ref"))))
    return per.withColumn("difference", F.abs(F.col("mean_logerror") - F.col("__ref"))).drop("__ref")


def month_county_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean error per county within each quarter, against the quarter's mean.

    Sales are summed per (parcel, quarter) before they meet the parcel table, so the join shuffles
    at most four rows per parcel however many sales a parcel has; each parcel record then counts
    its parcel's sums once.
    """
    recs = scored_records(read_table(spark, data_dir, "predictions"))
    per_parcel = (recs.withColumn("month_bin", month_bin(F.month("sale_date")))
                  .groupBy("parcelid", "month_bin")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("logerror").alias("total")))
    parcels = read_table(spark, data_dir, "parcels").select("parcelid", county("fips").alias("county"))
    sums = per_parcel.join(parcels, "parcelid")
    per = sums.groupBy("month_bin", "county").agg(F.sum("n").alias("n"), F.sum("total").alias("__t"))
    ref = sums.groupBy("month_bin").agg((F.sum("total") / F.sum("n")).alias("__ref"))
    return (per.join(ref, "month_bin")
            .select("month_bin", "county", F.col("n").cast("bigint").alias("n"),
                    (F.col("__t") / F.col("n")).alias("mean_logerror"),
                    F.abs(F.col("__t") / F.col("n") - F.col("__ref")).alias("difference")))


def county_error_deviation(spark: SparkSession, data_dir: str, k: float = 2.99) -> DataFrame:
    """For each parcel's latest sale, outliers removed once on the error, each county's mean error and
    its distance from the overall mean."""
    rows = (latest_sale_frame(spark, data_dir).where(F.col("logerror").isNotNull())
            .select("logerror", county("fips").alias("county")).persist())
    _, q = exact_quantiles(rows, [Series("e", F.col("logerror"))], [0.25, 0.75])
    q1, q3 = q["e"][0.25], q["e"][0.75]
    if q1 is None:
        return spark.createDataFrame([], "county string, n bigint, mean_logerror double, difference double")
    iqr = q3 - q1
    kept = rows.where((F.col("logerror") > q1 - k * iqr) & (F.col("logerror") < q3 + k * iqr))
    return _group_error(kept, ["county"]).select("county", "n", "mean_logerror", "difference")


def _bin_profile(df: DataFrame, bin_col: str, bins: list[str]) -> DataFrame:
    spark = df.sparkSession
    df = df.where(F.col(bin_col).isNotNull()).persist()
    counts, med = exact_quantiles(df, [Series(b, F.col("logerror"), F.col(bin_col) == b) for b in bins], [0.5])
    meds = spark.createDataFrame([(b, med[b][0.5]) for b in bins if counts[b] > 0], f"{bin_col} string, median double")
    prof = _group_error(df, [bin_col])
    return prof.join(meds, bin_col).select(bin_col, "n", "mean_logerror", "median", "difference")


def area_bin_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per finished-area bin: sales, mean and median error, distance from the overall mean."""
    s = _sales(spark, data_dir).withColumn("area_bin", cut("calculatedfinishedsquarefeet", AREA_EDGES))
    labels = [f"({lo}, {hi}]" for lo, hi in zip(AREA_EDGES[:-1], AREA_EDGES[1:])]
    return _bin_profile(s.select("area_bin", "logerror"), "area_bin", labels)


def month_bin_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter of the sale year: sales, mean and median error, distance from the overall mean."""
    s = _sales(spark, data_dir, ())
    return _bin_profile(s.select("month_bin", "logerror"), "month_bin", MONTH_BINS)


def _feature_columns(spark, data_dir) -> list[str]:
    return numeric_columns(read_table(spark, data_dir, "parcels"), exclude=("id", "parcelid"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric sale features, each pair on rows where both are present."""
    cols = _feature_columns(spark, data_dir)
    s = _sales(spark, data_dir, cols).select("logerror", *cols)
    # Means over the plain tables are near those over the sales, and need no join.
    near = {}
    for name, own in (("parcels", cols), ("predictions", ["logerror"])):
        near |= read_table(spark, data_dir, name).agg(*[F.avg(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(c) for c in own]).first().asDict()
    return stats.correlation_pairs(s, ["logerror", *cols], near)


def correlation_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric sale features ranked by their correlation with the error (NULL last, ties by name)."""
    cols = _feature_columns(spark, data_dir)
    s = _sales(spark, data_dir, cols).select("logerror", *cols)
    corr = stats.correlations_with(s, ["logerror", *cols], "logerror")
    ranked = small_rank(corr, [F.col("r").desc_nulls_last(), F.col("column_name").asc()])
    return ranked.select("column_name", "n", "r", F.col("rank").cast("int"))


CORRELATION_FEATURES = ["calculatedfinishedsquarefeet", "bedroomcnt", "bathroomcnt", "latitude", "longitude"]


def correlation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test of no correlation between the error and area, bedrooms, bathrooms, latitude, longitude."""
    s = _sales(spark, data_dir, CORRELATION_FEATURES)
    corr = stats.correlations_with(s, CORRELATION_FEATURES, "logerror")
    return stats.correlation_t(corr).select("column_name", "n", "r", "t", "df", "p_value")


# Codes, flags and regions of a home, whose values have no order.
CATEGORIES = ["airconditioningtypeid", "architecturalstyletypeid", "buildingclasstypeid", "buildingqualitytypeid", "decktypeid", "fips",
              "hashottuborspa", "heatingorsystemtypeid", "propertycountylandusecode", "propertylandusetypeid", "propertyzoningdesc",
              "regionidcity", "regionidneighborhood", "regionidzip", "storytypeid", "taxdelinquencyflag", "typeconstructiontypeid"]


def category_error_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the latest sales' error each code, flag or region of a home explains, with an F test.

    A missing value is a value of its own; texts that differ in case or outer blanks are the same.
    """
    rows = latest_sale_frame(spark, data_dir).where(F.col("logerror").isNotNull()).select("logerror", *CATEGORIES)
    texts = {name for name, kind in rows.dtypes if kind == "string"}
    return stats.variance_between_groups(
        rows, "logerror", {c: F.lower(F.trim(c)) if c in texts else F.col(c).cast("string") for c in CATEGORIES}, "attribute")


# ---------------------------------------------------------------- distribution summaries
def group_boxplot(df: DataFrame, group: str, key_type: str = "string") -> DataFrame:
    """Per group of a (group, logerror) frame: n, exact quartiles, 1.5 IQR whiskers and the number of
    rows outside them. Quartiles come from one narrowing run over all groups; whiskers and outlier
    counts from one more pass with the fences as literals."""
    spark = df.sparkSession
    y = F.col("logerror")
    here = sorted(r[0] for r in df.select(group).where(F.col(group).isNotNull()).distinct().collect())
    counts, q = exact_quantiles(df, [Series(g, y, F.col(group) == g) for g in here], [0.25, 0.5, 0.75])
    aggs, rows = [], []
    for i, g in enumerate(here):
        q1, q3 = q[g][0.25], q[g][0.75]
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        mine = F.col(group) == g
        aggs += [F.min(F.when(mine & (y >= lo), y)).alias(f"lw{i}"),
                 F.max(F.when(mine & (y <= hi), y)).alias(f"uw{i}"),
                 F.count_if(mine & ((y < lo) | (y > hi))).alias(f"o{i}")]
    w = df.agg(*aggs).collect()[0] if aggs else None
    for i, g in enumerate(here):
        rows.append((g, counts[g], q[g][0.25], q[g][0.5], q[g][0.75], w[f"lw{i}"], w[f"uw{i}"], int(w[f"o{i}"])))
    return spark.createDataFrame(rows, f"{group} {key_type}, n bigint, q1 double, median double, q3 double, "
                                       "lower_whisker double, upper_whisker double, num_outliers bigint")


def county_error_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county: quartiles, 1.5 IQR whiskers and the number of sales outside them."""
    s = _sales(spark, data_dir, ("fips",)).select("logerror", "county").persist()
    return group_boxplot(s, "county")


def bedroom_error_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bedroom count: quartiles, whiskers and outliers of the sales' error (the table behind a
    violin plot of the error by bedrooms)."""
    s = (_sales(spark, data_dir, ("fips", "bedroomcnt")).where(F.col("bedroomcnt").isNotNull())
         .select("logerror", "bedroomcnt").persist())
    return group_boxplot(s, "bedroomcnt", "double")


def bedroom_error_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the error depend on the number of bedrooms? Levene (medians) of at most 5 bedrooms
    against more than 5, and Student's pooled t of at most 4 against more than 4, over the sales."""
    s = _sales(spark, data_dir, ("fips", "bedroomcnt")).select("logerror", "bedroomcnt").persist()
    beds = F.col("bedroomcnt")
    lev = stats.levene(s, F.col("logerror"), [Contrast(("levene", 5), beds <= 5, beds > 5)],
                       [("test", "string"), ("threshold", "int")])
    lev = lev.select("test", "threshold", "n1", "n2", F.col("w").alias("statistic"), "df1", "df2", "p_value")
    mom = stats.contrast_moments(s, F.col("logerror"), [Contrast(("student", 4), beds <= 4, beds > 4)],
                                 [("test", "string"), ("threshold", "int")])
    stu = stats.student(mom).select("test", "threshold", "n1", "n2", F.col("t").alias("statistic"),
                                    F.col("df").alias("df1"), F.lit(None).cast("double").alias("df2"), "p_value")
    return lev.unionByName(stu)


def approx_county_boxplot(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per county: exact count and approximate quartiles (rank error at most n / accuracy)."""
    s = _sales(spark, data_dir, ("fips",))
    return (s.groupBy("county").agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx("logerror", [0.25, 0.5, 0.75], accuracy).alias("q"))
            .select("county", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))


def county_error_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the error per county on a 200-point grid, Scott's bandwidth,
    scaled by the county's share of all sales.

    The grid is evaluated inside the aggregate: each sale adds its kernel to every grid point of its
    county as one sum per point, so no sale-by-point rows are ever materialised or shuffled.
    """
    s = _sales(spark, data_dir, ("fips",)).select("logerror", "county").persist()
    # One row per county (three labels at most): the bandwidth and grid are parameters.
    stats_rows = s.groupBy("county").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("logerror").alias("sd"),
                                         F.min("logerror").alias("lo"), F.max("logerror").alias("hi")).collect()
    total_n = sum(r["n"] for r in stats_rows)
    params = []
    for r in stats_rows:
        if r["n"] >= 2 and r["sd"] is not None and r["sd"] > 0:
            h = r["sd"] * r["n"] ** -0.2
            a = r["lo"] - 3 * h
            params.append((r["county"], float(total_n), h, a, (r["hi"] + 3 * h - a) / (points - 1)))
    st = spark.createDataFrame(params, "county string, total_n double, h double, a double, step double")
    joined = s.join(F.broadcast(st), "county")
    u = [(F.col("a") + F.lit(j) * F.col("step") - F.col("logerror")) / F.col("h") for j in range(points)]
    sums = joined.groupBy("county", "total_n", "h", "a", "step").agg(
        *[F.sum(F.exp(-0.5 * uj * uj)).alias(f"k{j}") for j, uj in enumerate(u)])
    norm = 1.0 / math.sqrt(2 * math.pi)
    return sums.select("county", F.inline(F.array(*[
        F.struct(F.lit(j).alias("point"), (F.col("a") + F.lit(j) * F.col("step")).alias("x"),
                 (F.col(f"k{j}") * norm / (F.col("total_n") * F.col("h"))).alias("density"))
        for j in range(points)])))


def grid_bins(df: DataFrame, lat: str = "latitude", lon: str = "longitude", cells: int = 50) -> DataFrame:
    """Add lat_bin and lon_bin: equal-width bins 1..cells between the axis extremes of the frame,
    left-closed with the last bin closed; a constant axis puts every row in bin 1."""
    ext = df.agg(F.min(lat), F.max(lat), F.min(lon), F.max(lon)).collect()[0]

    def b(col, lo, hi):
        if lo is None or hi == lo:
            return F.lit(1)
        raw = F.floor((F.col(col) - F.lit(lo)) * F.lit(float(cells)) / F.lit(hi - lo)).cast("int") + 1
        return F.least(raw, F.lit(cells))
    return df.withColumn("lat_bin", b(lat, ext[0], ext[1])).withColumn("lon_bin", b(lon, ext[2], ext[3]))


def location_error_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean error of sales per cell of a 50 x 50 latitude-longitude grid."""
    s = (_sales(spark, data_dir, ("latitude", "longitude"))
         .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
         .select("latitude", "longitude", "logerror").persist())
    return (grid_bins(s).groupBy("lat_bin", "lon_bin")
            .agg(F.count(F.lit(1)).alias("num_rows"), F.avg("logerror").alias("mean_logerror")))


def error_scatter_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training homes' error against size and tax value, by county, in panels per sale quarter or
    size class, on a 50 x 50 grid shared by all panels."""
    train = (saved_model_splits(spark, data_dir).where(F.col("split") == "train")
             .select("logerror", "sq_footage", "tax_value", "county", cut("sq_footage", AREA_EDGES).alias("area_bin"),
                     month_bin(F.month(parse_sale_date("transactiondate"))).alias("month_bin")))
    return scatter_panels(train, "logerror", [("sq_footage", "month_bin"), ("tax_value", "month_bin"), ("tax_value", "area_bin")],
                          "county")


def analysed_table_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of every numeric column of the cleaned table and of its sale dates (in days
    since 1970-01-01)."""
    rows = wrangle_clean(spark, data_dir)
    rows = rows.withColumn("transactiondate", F.unix_date(parse_sale_date("transactiondate")))
    return histograms(rows, numeric_columns(rows, exclude=("id", "prediction_id")))


# ---------------------------------------------------------------- tests on the training rows
def driver_tests(df: DataFrame, area: Column, cty: Column, month: Column, alpha: float = 0.05) -> DataFrame:
    """The size, county and month test families on one table, as one long report."""
    parts = []
    lev = levene_by_area(df, area)
    parts.append(lev.select(F.lit("levene_area_thresholds").alias("question"), F.col("threshold").cast("string").alias("contrast"),
                            F.lit("levene").alias("test"), "n1", "n2", F.col("w").alias("statistic"), "df1", "df2", "p_value"))
    wel = welch_by_area(df, area)
    parts.append(wel.select(F.lit("welch_area_thresholds").alias("question"), F.col("threshold").cast("string").alias("contrast"),
                            F.lit("welch").alias("test"), "n1", "n2", F.col("t").alias("statistic"),
                            F.col("df").alias("df1"), F.lit(None).cast("double").alias("df2"), "p_value"))
    cl = levene_county_vs_rest(df, cty)
    parts.append(cl.select(F.lit("county_levene_one_vs_rest").alias("question"), F.col("county").alias("contrast"),
                           F.lit("levene").alias("test"), "n1", "n2", F.col("w").alias("statistic"), "df1", "df2", "p_value"))
    cp = welch_county_pairs(df, cty)
    parts.append(cp.select(F.lit("county_pair_welch").alias("question"),
                           F.concat_ws("|", "county_a", "county_b").alias("contrast"),
                           F.lit("welch").alias("test"), "n1", "n2", F.col("t").alias("statistic"),
                           F.col("df").alias("df1"), F.lit(None).cast("double").alias("df2"), "p_value"))
    mh = month_half_frame(df, month)
    parts.append(mh.select(F.lit("month_half_tests").alias("question"), F.col("test").alias("contrast"),
                           "test", "n1", "n2", "statistic", "df1", "df2", "p_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("reject", F.col("p_value") < alpha)


def explore_driver_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the error differs by home size, county and sale month, on the training rows."""
    train = (saved_model_splits(spark, data_dir).where(F.col("split") == "train")
             .withColumn("month", F.month(F.to_date("transactiondate")))
             .select("sq_footage", "county", "month", "logerror").persist())
    return driver_tests(train, F.col("sq_footage"), F.col("county"), F.col("month"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
MONTH_COUNTY_ERROR_SQL = f"""
WITH {Q.sales_cte(["fips"])},
g AS (SELECT month_bin, county, count(*) AS n, avg(logerror) AS mean_logerror FROM sales GROUP BY ALL),
m AS (SELECT month_bin, avg(logerror) AS ref FROM sales GROUP BY ALL)
SELECT g.month_bin, g.county, g.n, g.mean_logerror, abs(g.mean_logerror - m.ref) AS difference
FROM g JOIN m USING (month_bin)"""

COUNTY_ERROR_DEVIATION_SQL = f"""
WITH x AS ({ACQUIRE_LATEST_SALE_SQL}),
r AS (SELECT logerror, {Q.COUNTY} AS county FROM x WHERE logerror IS NOT NULL),
f AS (SELECT quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.75) AS q3 FROM r),
k AS (SELECT r.* FROM r, f WHERE logerror > q1 - 2.99 * (q3 - q1) AND logerror < q3 + 2.99 * (q3 - q1))
SELECT county, count(*) AS n, avg(logerror) AS mean_logerror,
       abs(avg(logerror) - (SELECT avg(logerror) FROM k)) AS difference
FROM k GROUP BY county"""

_AREA_BIN = ("CASE WHEN calculatedfinishedsquarefeet > 0 AND calculatedfinishedsquarefeet <= 1000 THEN '(0, 1000]' "
             "WHEN calculatedfinishedsquarefeet > 1000 AND calculatedfinishedsquarefeet <= 2000 THEN '(1000, 2000]' "
             "WHEN calculatedfinishedsquarefeet > 2000 AND calculatedfinishedsquarefeet <= 3000 THEN '(2000, 3000]' "
             "WHEN calculatedfinishedsquarefeet > 3000 AND calculatedfinishedsquarefeet <= 4000 THEN '(3000, 4000]' "
             "WHEN calculatedfinishedsquarefeet > 4000 AND calculatedfinishedsquarefeet <= 10000 THEN '(4000, 10000]' END")

AREA_BIN_ERROR_PROFILE_SQL = f"""
WITH {Q.sales_cte(["fips", "calculatedfinishedsquarefeet"])},
b AS (SELECT {_AREA_BIN} AS area_bin, logerror FROM sales),
k AS (SELECT * FROM b WHERE area_bin IS NOT NULL)
SELECT area_bin, count(*) AS n, avg(logerror) AS mean_logerror, quantile_cont(logerror, 0.5) AS median,
       abs(avg(logerror) - (SELECT avg(logerror) FROM k)) AS difference
FROM k GROUP BY area_bin"""

MONTH_BIN_ERROR_PROFILE_SQL = f"""
WITH {Q.sales_cte(["fips"])}
SELECT month_bin, count(*) AS n, avg(logerror) AS mean_logerror, quantile_cont(logerror, 0.5) AS median,
       abs(avg(logerror) - (SELECT avg(logerror) FROM sales)) AS difference
FROM sales GROUP BY month_bin"""


def _corr_sql(a: str, b: str) -> str:
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS n, "
            f"CASE WHEN regr_count({b}, {a}) >= 2 AND NOT isnan(corr({b}, {a})) THEN corr({b}, {a}) END AS r FROM s")


_CORR_COLS = sorted(["logerror", *Q.FEATURE_COLS])
CORRELATION_MATRIX_SQL = f"""
WITH {Q.sales_cte(["fips", *[c for c in Q.FEATURE_COLS if c != "fips"]])},
s AS MATERIALIZED (SELECT logerror, {', '.join(Q.FEATURE_COLS)} FROM sales)
{Q.union_all([_corr_sql(a, b) for i, a in enumerate(_CORR_COLS) for b in _CORR_COLS[i + 1:]])}"""

CORRELATION_WITH_TARGET_SQL = f"""
WITH {Q.sales_cte(["fips", *[c for c in Q.FEATURE_COLS if c != "fips"]])},
s AS MATERIALIZED (SELECT logerror, {', '.join(Q.FEATURE_COLS)} FROM sales),
c AS ({Q.union_all([f"SELECT '{c}' AS column_name, regr_count(logerror, {c}) AS n, "
                    f"CASE WHEN regr_count(logerror, {c}) >= 2 AND NOT isnan(corr(logerror, {c})) "
                    f"THEN corr(logerror, {c}) END AS r FROM s" for c in ["logerror", *Q.FEATURE_COLS]])})
SELECT column_name, n, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, column_name) AS INTEGER) AS rank FROM c"""

COUNTY_ERROR_BOXPLOT_SQL = f"""
WITH {Q.sales_cte(["fips"])},
q AS (SELECT county, count(*) AS n, quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.5) AS median,
             quantile_cont(logerror, 0.75) AS q3 FROM sales GROUP BY county)
SELECT q.county, q.n, q.q1, q.median, q.q3,
       min(s.logerror) FILTER (WHERE s.logerror >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(s.logerror) FILTER (WHERE s.logerror <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE s.logerror < q.q1 - 1.5 * (q.q3 - q.q1) OR s.logerror > q.q3 + 1.5 * (q.q3 - q.q1))
         AS num_outliers
FROM sales s JOIN q USING (county)
GROUP BY q.county, q.n, q.q1, q.median, q.q3"""

COUNTY_ERROR_DENSITY_SQL = f"""
WITH {Q.sales_cte(["fips"])},
st AS (SELECT county, count(*) AS n, stddev_samp(logerror) AS sd, min(logerror) AS lo, max(logerror) AS hi
       FROM sales GROUP BY county),
g AS (SELECT county, sd * pow(n, -0.2) AS h, lo - 3 * sd * pow(n, -0.2) AS a,
             (hi + 3 * sd * pow(n, -0.2) - (lo - 3 * sd * pow(n, -0.2))) / 199 AS step
      FROM st WHERE n >= 2 AND sd > 0),
pts AS (SELECT county, CAST(j AS INTEGER) AS point, a + j * step AS x, h FROM g, range(200) t(j))
SELECT p.county, p.point, p.x,
       sum(exp(-0.5 * ((p.x - s.logerror) / p.h) * ((p.x - s.logerror) / p.h))) / sqrt(2 * pi())
         / ((SELECT count(*) FROM sales) * p.h) AS density
FROM pts p JOIN sales s USING (county)
GROUP BY p.county, p.point, p.x, p.h"""

LOCATION_ERROR_GRID_SQL = f"""
WITH {Q.sales_cte(["fips", "latitude", "longitude"])},
l AS (SELECT * FROM sales WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
e AS (SELECT min(latitude) AS a0, max(latitude) AS a1, min(longitude) AS o0, max(longitude) AS o1 FROM l)
SELECT CAST(CASE WHEN a1 = a0 THEN 1 ELSE least(floor((latitude - a0) * 50.0 / (a1 - a0)) + 1, 50) END AS INTEGER) AS lat_bin,
       CAST(CASE WHEN o1 = o0 THEN 1 ELSE least(floor((longitude - o0) * 50.0 / (o1 - o0)) + 1, 50) END AS INTEGER) AS lon_bin,
       count(*) AS num_rows, avg(logerror) AS mean_logerror
FROM l, e GROUP BY ALL"""

BEDROOM_ERROR_BOXPLOT_SQL = f"""
WITH {Q.sales_cte(["fips", "bedroomcnt"])},
b AS (SELECT bedroomcnt, logerror FROM sales WHERE bedroomcnt IS NOT NULL),
q AS (SELECT bedroomcnt, count(*) AS n, quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.5) AS median,
             quantile_cont(logerror, 0.75) AS q3 FROM b GROUP BY bedroomcnt)
SELECT q.bedroomcnt, q.n, q.q1, q.median, q.q3,
       min(b.logerror) FILTER (WHERE b.logerror >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(b.logerror) FILTER (WHERE b.logerror <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE b.logerror < q.q1 - 1.5 * (q.q3 - q.q1) OR b.logerror > q.q3 + 1.5 * (q.q3 - q.q1))
         AS num_outliers
FROM b JOIN q USING (bedroomcnt)
GROUP BY q.bedroomcnt, q.n, q.q1, q.median, q.q3"""
