"""Profiles, projections, filters and orderings of the parcel and prediction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.codes import AREA_EDGES, bin_table, cut
from lotline.functions.dates import month_bin
from lotline.operators import clean, profile
from lotline.operators.quantiles import Series, exact_quantiles
from lotline.operators.relational import (filter_cohort as where_cohort, global_positions, join_lookups, link_report,
                                          not_equal_keep_null, select_by_type, small_rank)
from lotline.plans.acquire import lookups
from lotline.plans.sales import dated_records, distinct_errors, undated_records
from lotline.session import new_folder
from lotline.plans import sql_text as Q
from lotline.sources.tables import LOOKUPS, SCHEMAS as _SCHEMAS, TABLE_NAMES, read_table


def _parcels(spark, data_dir):
    return read_table(spark, data_dir, "parcels")


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of every table of the data set."""
    parts = [profile.table_shape(n, read_table(spark, data_dir, n)) for n in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The code columns of parcels and the lookup table that each refers to.
CODE_LINKS = [("parcels", code, name) for name, (code, _) in LOOKUPS.items()]
TABLE_LINKS = [("predictions", "parcelid", "parcels"), ("parcels", "parcelid", "unique_properties"),
               ("unique_properties", "parcelid", "parcels"), *CODE_LINKS]


def check_table_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each table that find their parcel, key-list entry or code description, to be read before
    joining. A record delivered twice counts once; a value found several times matches a row once."""
    def name(link):
        return F.lit(".".join(link))

    def keys(table, *links):
        read = read_table(spark, data_dir, table)
        read = read.dropDuplicates(["id"]) if table == "predictions" else read
        pairs = [c for link in links for c in (name(link), F.col(link[1]).cast("bigint"))]
        return read.select(F.stack(F.lit(len(links)), *pairs)).toDF("link", "value")

    sold, listed, held = TABLE_LINKS[:3]
    values = keys("predictions", sold).union(keys("parcels", listed, *CODE_LINKS)).union(keys("unique_properties", held))
    targets = keys("parcels", sold, held).union(keys("unique_properties", listed))
    for link in CODE_LINKS:
        targets = targets.union(keys(link[2], link))
    parts = F.split("link", "[.]")
    return link_report(values, targets, [".".join(link) for link in TABLE_LINKS]).select(
        parts[0].alias("from_table"), parts[1].alias("column_name"), parts[2].alias("to_table"),
        "num_rows", "num_null", "num_matched", "num_unmatched", "num_unknown_values")


def _link_sql(from_table: str, column: str, to_table: str) -> str:
    rows = "(SELECT DISTINCT ON (id) * FROM predictions)" if from_table == "predictions" else from_table
    known = f"{column} IN (SELECT {column} FROM {to_table})"
    return f"""SELECT '{from_table}' AS from_table, '{column}' AS column_name, '{to_table}' AS to_table, count(*) AS num_rows,
count(*) - count({column}) AS num_null, count(*) FILTER ({known}) AS num_matched,
count(*) FILTER ({column} IS NOT NULL AND NOT {known}) AS num_unmatched,
count(DISTINCT {column}) FILTER (NOT {known}) AS num_unknown_values FROM {rows}"""


CHECK_TABLE_LINKS_SQL = " UNION ALL ".join(_link_sql(*link) for link in TABLE_LINKS)


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcels column with its position, type and non-null count."""
    return profile.column_info(_parcels(spark, data_dir))


def nulls_by_col(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per parcels column, as a count and a percentage of rows."""
    return profile.nulls_by_col(_parcels(spark, data_dir))


def nulls_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many parcel records miss 0, 1, 2, ... of their columns."""
    return profile.nulls_by_row(_parcels(spark, data_dir))


def column_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest value of every parcels column."""
    return profile.column_min_max(_parcels(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of each numeric parcels column."""
    return profile.describe_numeric(_parcels(spark, data_dir))


def value_counts_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each distinct value of every text column of parcels, ranked."""
    return profile.value_counts_text(_parcels(spark, data_dir))


def value_counts_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width right-closed bins per numeric parcels column, empty bins shown."""
    return profile.value_counts_binned(_parcels(spark, data_dir))


def summarize_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profile of parcels as one long table (section, column_name, item, value)."""
    return profile.summary_table(spark, _parcels(spark, data_dir), order_by="id")


def sparse_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which parcels columns are at least half filled."""
    return clean.sparse_column_report(_parcels(spark, data_dir), 0.5)


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel records that keep at least 75% of the half-filled columns, with their filled count."""
    parcels = _parcels(spark, data_dir)
    kept = clean.columns_kept(parcels, 0.5)
    need = clean.half_even_round(0.75 * len(kept))
    return (parcels.select("id", clean.present_count(kept).cast("int").alias("num_present"))
            .where(F.col("num_present") >= need))


def fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot size and building quality with missing values filled by each column's median."""
    parcels = _parcels(spark, data_dir).select("id", "lotsizesquarefeet", "buildingqualitytypeid")
    return clean.fill_median(parcels, ["lotsizesquarefeet", "buildingqualitytypeid"])


OUTLIER_COLUMNS = ["calculatedfinishedsquarefeet", "taxvaluedollarcnt", "bedroomcnt", "bathroomcnt"]


def remove_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel records inside IQR fences (k = 2.99) on area, value, bedrooms and bathrooms in turn."""
    parcels = _parcels(spark, data_dir).select("id", *OUTLIER_COLUMNS)
    return clean.remove_outliers_iqr(parcels, OUTLIER_COLUMNS, 2.99)


def remove_outliers_by_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel records whose structure and land values lie inside fences from the total value."""
    cols = ["taxvaluedollarcnt", "structuretaxvaluedollarcnt", "landtaxvaluedollarcnt"]
    parcels = _parcels(spark, data_dir).select("id", *cols)
    return clean.remove_outliers_iqr(parcels, cols[1:], 2.99, fence_col="taxvaluedollarcnt")


def approx_outlier_removal(spark: SparkSession, data_dir: str, k: float = 2.99,
                           accuracy: int = 10000) -> DataFrame:
    """Prediction records inside IQR fences on the error from approximate quartiles (rank error at
    most n / accuracy), for inputs too large for exact ones. One sketch pass, then a filter."""
    recs = distinct_errors(read_table(spark, data_dir, "predictions")).select("id", "logerror")
    q1, q3 = recs.agg(F.percentile_approx("logerror", [0.25, 0.75], accuracy)).collect()[0][0] or (None, None)
    if q1 is None:
        return recs.where(F.lit(False))
    iqr = q3 - q1
    return recs.where((F.col("logerror") > q1 - k * iqr) & (F.col("logerror") < q3 + k * iqr))


def select_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels projected onto its numeric columns, in table order."""
    return select_by_type(_parcels(spark, data_dir), "numeric")


def filter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel records outside Orange County (fips 6059); a missing code counts as outside."""
    return where_cohort(_parcels(spark, data_dir), not_equal_keep_null("fips", 6059)).select("id", "fips")


def enrich_parcel_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parcel record with the descriptions of its seven codes, unmatched codes kept."""
    codes = [code for code, _ in LOOKUPS.values()]
    descs = [desc for _, desc in LOOKUPS.values()]
    base = _parcels(spark, data_dir).select("id", "parcelid", *codes)
    return join_lookups(base, lookups(spark, data_dir)).select("id", "parcelid", *codes, *descs)


def sort_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prediction records with their position by error, largest first, missing last."""
    recs = read_table(spark, data_dir, "predictions").select("id", "logerror").dropDuplicates(["id"])
    return global_positions(spark, recs, [F.col("logerror").desc_nulls_last(), F.col("id").asc()], "pos")


def top_abs_errors(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n records with the largest absolute error (ties by id), ranked. A distributed top-k:
    each partition keeps its own n best before the final merge."""
    recs = distinct_errors(read_table(spark, data_dir, "predictions"))
    top = recs.orderBy(F.abs("logerror").desc(), F.col("id").asc()).limit(n)
    ranked = small_rank(top, [F.abs("logerror").desc(), F.col("id").asc()])
    return ranked.select("id", "parcelid", "logerror", F.col("rank").cast("int"))


def parse_sale_dates(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Distinct records with a valid sale date, its month and quarter bin. Records without a valid
    date are written, one per id with the raw text, to a quarantine table."""
    preds = read_table(spark, data_dir, "predictions")
    bad = undated_records(preds).select("id", "parcelid", "transactiondate")
    bad.write.parquet(quarantine_dir or new_folder(spark, "sale_date_quarantine"))
    return (dated_records(preds)
            .select("id", "sale_date", F.month("sale_date").alias("month"))
            .withColumn("month_bin", month_bin(F.col("month"))))


def area_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel records per finished-area bin, all bins shown."""
    binned = (_parcels(spark, data_dir).select(cut("calculatedfinishedsquarefeet", AREA_EDGES).alias("bin_label"))
              .where(F.col("bin_label").isNotNull())
              .groupBy("bin_label").agg(F.count(F.lit(1)).alias("num_rows")))
    bins = spark.createDataFrame(bin_table(AREA_EDGES), "bin_label string, lo double, hi double")
    return (bins.join(binned, "bin_label", "left")
            .select("bin_label", "lo", "hi", F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows")))


def error_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of the error, left-closed with the last closed, empty bins shown."""
    recs = distinct_errors(read_table(spark, data_dir, "predictions"))
    ext = recs.agg(F.min("logerror").alias("lo"), F.max("logerror").alias("hi")).collect()[0]
    lo, hi = ext["lo"], ext["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, num_rows bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    edges = [lo + i * (hi - lo) / bins for i in range(bins + 1)]
    x = F.col("logerror")
    idx = F.lit(1)
    for b in range(1, bins):
        idx = idx + (x >= F.lit(edges[b])).cast("int")
    counts = recs.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("num_rows"))
    frame = spark.createDataFrame([(b, edges[b - 1], edges[b]) for b in range(1, bins + 1)],
                                  "bin int, lo double, hi double")
    return (frame.join(counts, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows")))


def logerror_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quartiles and median of the error over distinct records."""
    recs = distinct_errors(read_table(spark, data_dir, "predictions"))
    counts, q = exact_quantiles(recs, [Series("e", F.col("logerror"))], [0.25, 0.5, 0.75])
    r = q["e"]
    return spark.createDataFrame([(counts["e"], r[0.25], r[0.5], r[0.75])],
                                 "n bigint, q1 double, median double, q3 double")


def approx_logerror_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Percentiles 1..99 of the error from one sketch pass (rank error at most n / accuracy)."""
    recs = distinct_errors(read_table(spark, data_dir, "predictions"))
    ps = [round(i / 100, 2) for i in range(1, 100)]
    return (recs.agg(F.percentile_approx("logerror", ps, accuracy).alias("v"))
            .select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("v").alias("value")))))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TABLE_SHAPES_SQL = Q.union_all([
    f"SELECT '{t}' AS table_name, count(*) AS num_rows, CAST({len(_SCHEMAS[t].split(', '))} AS INTEGER) AS num_cols FROM {t}"
    for t in TABLE_NAMES])

COLUMN_INFO_SQL = Q.union_all([
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, '{Q.TYPE_NAMES[t]}' AS data_type, "
    f"count({c}) AS non_null FROM parcels" for i, (c, t) in enumerate(Q.PARCEL_FIELDS)])

NULLS_BY_COL_SQL = Q.union_all([
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS num_rows_missing, "
    f"100.0 * (count(*) - count({c})) / count(*) AS percent_rows_missing FROM parcels" for c in Q.PARCEL_COLS])

NULLS_BY_ROW_SQL = f"""
SELECT CAST(k AS INTEGER) AS num_cols_missing, 100.0 * k / {len(Q.PARCEL_COLS)} AS percent_cols_missing,
       count(*) AS num_rows
FROM (SELECT {' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in Q.PARCEL_COLS)} AS k FROM parcels)
GROUP BY k"""

COLUMN_MIN_MAX_SQL = Q.union_all([
    (f"SELECT '{c}' AS column_name, NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, "
     f"min({c}) AS min_text, max({c}) AS max_text FROM parcels") if c in Q.TEXT_COLS else
    (f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_num, CAST(max({c}) AS DOUBLE) AS max_num, "
     f"NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM parcels") for c in Q.PARCEL_COLS])

DESCRIBE_NUMERIC_SQL = Q.union_all([
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM parcels" for c in Q.NUMERIC_COLS])

VALUE_COUNTS_TEXT_SQL = f"""
SELECT column_name, value, num_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY num_rows DESC, value) AS rank
FROM ({Q.union_all([f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS num_rows FROM parcels "
                    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in Q.TEXT_COLS])})"""


def _binned_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, CAST(b.bin AS INTEGER) AS bin, b.lo, b.hi,
       (SELECT count(*) FROM parcels WHERE {c} > b.lo AND {c} <= b.hi) AS num_rows
FROM (
  SELECT i AS bin,
         CASE WHEN i = 1 AND spread THEN a + (i - 1) * (z - a) / 10 - 0.001 * (z - a)
              ELSE a + (i - 1) * (z - a) / 10 END AS lo,
         a + i * (z - a) / 10 AS hi
  FROM (SELECT CASE WHEN mn = mx THEN mn - (CASE WHEN mn = 0 THEN 0.001 ELSE 0.001 * abs(mn) END) ELSE mn END AS a,
               CASE WHEN mn = mx THEN mx + (CASE WHEN mn = 0 THEN 0.001 ELSE 0.001 * abs(mn) END) ELSE mx END AS z,
               mn < mx AS spread
        FROM (SELECT CAST(min({c}) AS DOUBLE) AS mn, CAST(max({c}) AS DOUBLE) AS mx FROM parcels)
        WHERE mn IS NOT NULL), range(1, 11) t(i)) b"""


VALUE_COUNTS_BINNED_SQL = Q.union_all([_binned_sql(c) for c in Q.NUMERIC_COLS])

SPARSE_COLUMN_REPORT_SQL = Q.union_all([
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, CAST(round_even(0.5 * count(*), 0) AS BIGINT) AS threshold, "
    f"count({c}) >= round_even(0.5 * count(*), 0) AS kept FROM parcels" for c in Q.PARCEL_COLS])

DROP_SPARSE_ROWS_SQL = f"""
WITH cnt AS ({Q.union_all([f"SELECT '{c}' AS column_name, count({c}) AS nn, count(*) AS n FROM parcels" for c in Q.PARCEL_COLS])}),
kept AS (SELECT column_name FROM cnt WHERE nn >= round_even(0.5 * n, 0)),
present AS ({Q.union_all([f"SELECT id, '{c}' AS column_name FROM parcels WHERE {c} IS NOT NULL" for c in Q.PARCEL_COLS])})
SELECT p.id, CAST(count(*) AS INTEGER) AS num_present
FROM present p JOIN kept USING (column_name)
GROUP BY p.id
HAVING count(*) >= (SELECT round_even(0.75 * count(*), 0) FROM kept)"""

FILL_MEDIANS_SQL = """
SELECT id,
       coalesce(lotsizesquarefeet, (SELECT quantile_cont(lotsizesquarefeet, 0.5) FROM parcels)) AS lotsizesquarefeet,
       coalesce(buildingqualitytypeid, (SELECT quantile_cont(buildingqualitytypeid, 0.5) FROM parcels)) AS buildingqualitytypeid
FROM parcels"""


def _iqr_chain(cols: list[str], fence_of, select: str, k: float = 2.99) -> str:
    ctes = [f"s0 AS (SELECT {select} FROM parcels)"]
    for i, c in enumerate(cols, 1):
        f = fence_of(c)
        ctes.append(f"f{i} AS (SELECT quantile_cont({f}, 0.25) AS q1, quantile_cont({f}, 0.75) AS q3 FROM s{i - 1})")
        ctes.append(f"s{i} AS (SELECT s{i - 1}.* FROM s{i - 1}, f{i} WHERE {c} > q1 - {k} * (q3 - q1) "
                    f"AND {c} < q3 + {k} * (q3 - q1))")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM s{len(cols)}"


REMOVE_OUTLIERS_IQR_SQL = _iqr_chain(OUTLIER_COLUMNS, lambda c: c, "id, " + ", ".join(OUTLIER_COLUMNS))
REMOVE_OUTLIERS_BY_REFERENCE_SQL = _iqr_chain(
    ["structuretaxvaluedollarcnt", "landtaxvaluedollarcnt"], lambda c: "taxvaluedollarcnt",
    "id, taxvaluedollarcnt, structuretaxvaluedollarcnt, landtaxvaluedollarcnt")

SELECT_NUMERIC_COLUMNS_SQL = f"SELECT {', '.join(Q.NUMERIC_COLS)} FROM parcels"

FILTER_COHORT_SQL = "SELECT id, fips FROM parcels WHERE fips IS DISTINCT FROM 6059"

_descs, _joins = Q.lookup_joins("p")
ENRICH_PARCEL_CODES_SQL = f"""
SELECT p.id, p.parcelid, {', '.join('p.' + code for code, _ in LOOKUPS.values())}, {_descs}
FROM parcels p
{_joins}"""

SORT_BY_ERROR_SQL = """
SELECT id, logerror, row_number() OVER (ORDER BY logerror DESC NULLS LAST, id) AS pos
FROM (SELECT DISTINCT id, logerror FROM predictions)"""

TOP_ABS_ERRORS_SQL = """
SELECT id, parcelid, logerror, CAST(rank AS INTEGER) AS rank
FROM (SELECT id, parcelid, logerror, row_number() OVER (ORDER BY abs(logerror) DESC, id) AS rank
      FROM (SELECT DISTINCT id, parcelid, logerror FROM predictions WHERE logerror IS NOT NULL))
WHERE rank <= 100"""

PARSE_SALE_DATES_SQL = f"""
WITH {Q.RECS}
SELECT id, sale_date, CAST(month(sale_date) AS INTEGER) AS month, {Q.MONTH_BIN} AS month_bin FROM recs"""

AREA_BIN_COUNTS_SQL = """
SELECT b.bin_label, b.lo, b.hi, count(p.id) AS num_rows
FROM (VALUES ('(0, 1000]', 0.0, 1000.0), ('(1000, 2000]', 1000.0, 2000.0), ('(2000, 3000]', 2000.0, 3000.0),
             ('(3000, 4000]', 3000.0, 4000.0), ('(4000, 10000]', 4000.0, 10000.0)) b(bin_label, lo, hi)
LEFT JOIN parcels p ON p.calculatedfinishedsquarefeet > b.lo AND p.calculatedfinishedsquarefeet <= b.hi
GROUP BY b.bin_label, b.lo, b.hi"""

ERROR_HISTOGRAM_SQL = """
WITH r AS (SELECT DISTINCT id, logerror FROM predictions WHERE logerror IS NOT NULL),
e AS (SELECT CASE WHEN min(logerror) = max(logerror) THEN min(logerror) - 0.5 ELSE min(logerror) END AS lo,
             CASE WHEN min(logerror) = max(logerror) THEN max(logerror) + 0.5 ELSE max(logerror) END AS hi FROM r),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 10 AS blo, lo + i * (hi - lo) / 10 AS bhi
      FROM e, range(1, 11) t(i) WHERE lo IS NOT NULL)
SELECT b.bin, b.blo AS lo, b.bhi AS hi,
       (SELECT count(*) FROM r WHERE r.logerror >= b.blo AND (r.logerror < b.bhi OR b.bin = 10)) AS num_rows
FROM b"""

LOGERROR_QUARTILES_SQL = """
SELECT count(logerror) AS n, quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.5) AS median,
       quantile_cont(logerror, 0.75) AS q3
FROM (SELECT DISTINCT id, logerror FROM predictions WHERE logerror IS NOT NULL)"""
