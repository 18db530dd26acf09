"""Extracts: each parcel with its latest sale, or its first sale in a date range, plus the code
descriptions of its seven lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.plans import sql_text as Q
from lotline.operators.relational import first_per_key, join_lookups, latest_per_key, materialize, pick_per_key
from lotline.plans.sales import dated_records, valid_records
from lotline.session import lasting_folder
from lotline.sources.cache import read_through_csv
from lotline.sources.tables import LOOKUPS, PARCELS_DDL, read_table

PARCEL_COLUMNS = [c.split()[0] for c in PARCELS_DDL.split(", ")]
DESCRIPTION_COLUMNS = [desc for _, desc in LOOKUPS.values()]
EXTRACT_COLUMNS = PARCEL_COLUMNS + ["prediction_id", "logerror", "transactiondate"] + DESCRIPTION_COLUMNS
EXTRACT_DDL = (PARCELS_DDL + ", prediction_id BIGINT, logerror DOUBLE, transactiondate STRING, "
               + ", ".join(f"{d} STRING" for d in DESCRIPTION_COLUMNS))


def lookups(spark: SparkSession, data_dir: str) -> dict:
    return {name: (read_table(spark, data_dir, name), code, desc) for name, (code, desc) in LOOKUPS.items()}


def located_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel records with both coordinates present."""
    return (read_table(spark, data_dir, "parcels")
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def latest_sale_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-sale extract as a lazy frame (see :func:`acquire_latest_sale`)."""
    # The latest date per parcel does not depend on repeated deliveries, so it is a map-side
    # combined max over the raw rows; only the rows on that date are de-duplicated.
    recs = valid_records(read_table(spark, data_dir, "predictions"))
    latest = (latest_per_key(recs, "parcelid", "sale_date").dropDuplicates(["id"])
              .select("parcelid", F.col("id").alias("prediction_id"), "logerror", "transactiondate"))
    paired = located_parcels(spark, data_dir).join(latest, "parcelid", "inner")
    return join_lookups(paired, lookups(spark, data_dir)).select(*EXTRACT_COLUMNS)


def acquire_latest_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located parcel record with every sale on its parcel's latest sale date, and the seven
    code descriptions (NULL for a NULL or unknown code). Written as a table and read back."""
    return materialize(spark, latest_sale_frame(spark, data_dir), "latest_sale_extract")


def first_sale_frame(spark: SparkSession, data_dir: str, start: str = "2017-01-01",
                     end: str = "2017-12-31") -> DataFrame:
    """One row per parcel number: its earliest sale in [start, end] (then smallest record id),
    paired with its located parcel record of smallest id. Parcels that the key list lacks stay.

    Every sale of a parcel pairs with the same located records, so the earliest pair is the earliest
    sale with the smallest record; both are found with map-side-combined ``min`` aggregates, never
    a window over a parcel's rows. Repeated deliveries are copies and cannot change a minimum, so
    no de-duplication shuffle is needed.
    """
    recs = (valid_records(read_table(spark, data_dir, "predictions"))
            .where(F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    first = first_per_key(recs.select("parcelid", "sale_date", "id", "logerror", "transactiondate"),
                          "parcelid", ["sale_date", "id"])
    first = first.select("parcelid", F.col("id").alias("prediction_id"), "logerror", "transactiondate")
    keys = read_table(spark, data_dir, "unique_properties").select("parcelid").distinct()
    parcels = pick_per_key(located_parcels(spark, data_dir), "parcelid", [], "id", keep="first")
    paired = parcels.join(first, "parcelid", "inner").join(keys, "parcelid", "left")
    return join_lookups(paired, lookups(spark, data_dir)).select(*EXTRACT_COLUMNS)


def acquire_first_sale_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located parcel's earliest 2017 sale with error and code descriptions, one row per parcel
    number. Written as a table and read back."""
    return materialize(spark, first_sale_frame(spark, data_dir), "first_sale_extract")


def parcel_master_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parcel master as a lazy frame (see :func:`build_parcel_master`)."""
    current = pick_per_key(read_table(spark, data_dir, "parcels"), "parcelid", ["assessmentyear"], "id")
    # Sales are de-duplicated on their evenly spread ids and summed up before they meet the parcels.
    sold = (dated_records(read_table(spark, data_dir, "predictions")).groupBy("parcelid")
            .agg(F.count(F.lit(1)).alias("num_sales"), F.max(F.struct("sale_date", "id", "logerror")).alias("last")))
    return current.join(sold, "parcelid", "left").select(
        *PARCEL_COLUMNS, F.coalesce("num_sales", F.lit(0)).cast("long").alias("num_sales"), F.col("last.id").alias("prediction_id"),
        F.col("last.logerror").alias("logerror"), F.col("last.sale_date").alias("last_sale_date"))


def build_parcel_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per parcel number, sold or not: the latest assessment, the number of sales and the last
    one. Written as a table and read back.

    Of several records the one with the latest assessment year stands, then the greatest id. The last sale is
    that of the latest date, then of the greatest id; its error stays missing if it has none.
    """
    return materialize(spark, parcel_master_frame(spark, data_dir), "parcel_master")


def default_cache_dir(spark: SparkSession, data_dir: str, name: str = "latest_sale") -> str:
    """Cache folder of an extract of one data folder, under the shared work folder."""
    return lasting_folder(spark, f"cache/{name}", data_dir)


def cached_latest_sale(spark: SparkSession, data_dir: str, cache_dir: str | None = None) -> tuple[DataFrame, bool]:
    """The latest-sale extract through the read-through CSV cache; returns (frame, hit)."""
    folder = cache_dir or default_cache_dir(spark, data_dir)
    return read_through_csv(spark, folder, lambda: latest_sale_frame(spark, data_dir), EXTRACT_DDL)


def extract_cache_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-sale extract, served from its saved CSV copy when a complete one exists."""
    return cached_latest_sale(spark, data_dir)[0]


# ---------------------------------------------------------------- reference SQL (DuckDB)
_descs, _joins = Q.lookup_joins("p")

ACQUIRE_LATEST_SALE_SQL = f"""
WITH {Q.RECS},
latest AS (SELECT parcelid, max(sale_date) AS md FROM recs GROUP BY parcelid),
ls AS (SELECT r.* FROM recs r JOIN latest l ON r.parcelid = l.parcelid AND r.sale_date = l.md)
SELECT p.*, ls.id AS prediction_id, ls.logerror, ls.transactiondate, {_descs}
FROM parcels p JOIN ls ON ls.parcelid = p.parcelid
{_joins}
WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL"""

ACQUIRE_FIRST_SALE_IN_RANGE_SQL = f"""
WITH {Q.RECS},
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY sale_date, id) AS rn
                          FROM recs WHERE sale_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31') WHERE rn = 1),
located AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY id) AS rn
                           FROM parcels WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE rn = 1)
SELECT p.* EXCLUDE (rn), f.id AS prediction_id, f.logerror, f.transactiondate, {_descs}
FROM located p JOIN firsts f ON f.parcelid = p.parcelid
LEFT JOIN unique_properties u ON u.parcelid = p.parcelid
{_joins}"""

BUILD_PARCEL_MASTER_SQL = f"""
WITH {Q.RECS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY sale_date DESC, id DESC) AS rn,
                  count(*) OVER (PARTITION BY parcelid) AS num_sales FROM recs),
current AS (SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY assessmentyear DESC NULLS LAST, id DESC) AS rn FROM parcels)
SELECT c.* EXCLUDE (rn), coalesce(r.num_sales, 0) AS num_sales, r.id AS prediction_id, r.logerror, r.sale_date AS last_sale_date
FROM current c LEFT JOIN ranked r ON r.parcelid = c.parcelid AND r.rn = 1
WHERE c.rn = 1"""

EXTRACT_CACHE_RESTART_SQL = ACQUIRE_LATEST_SALE_SQL
