"""What earlier or similar sales nearby say about a home's estimate error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.operators.neighbours import nearest_rows
from lotline.operators.relational import materialize, pick_per_key
from lotline.plans import sql_text as Q
from lotline.plans.acquire import BUILD_PARCEL_MASTER_SQL, parcel_master_frame
from lotline.plans.modelling import SINGLE_UNIT_LAND_USE, single_unit_homes
from lotline.plans.sales import dated_records
from lotline.sources.tables import read_table

HISTORY_DAYS = 90
COMPARABLES = 5
LIKENESS = ["latitude", "longitude", "calculatedfinishedsquarefeet"]


def local_error_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every sale, the number and mean error of the sales in its zip code in the 90 days before it.

    Written as a table and read back. Sales of the same day never count, so models may use the columns
    without seeing the future. Sales are summed per zip code and day first; the moving sums then run over
    one row a day, and a zip code with a large share of all sales has no more days than others.
    """
    parcels = read_table(spark, data_dir, "parcels").select("id", "parcelid", "assessmentyear", "regionidzip")
    zips = pick_per_key(parcels, "parcelid", ["assessmentyear"], "id").select("parcelid", "regionidzip")
    sold = materialize(spark, dated_records(read_table(spark, data_dir, "predictions")).join(zips, "parcelid", "left")
                       .select("id", "parcelid", "sale_date", "logerror", "regionidzip"), "sales_with_zip")
    daily = (sold.where(F.col("regionidzip").isNotNull()).groupBy("regionidzip", "sale_date")
             .agg(F.count("logerror").alias("n"), F.sum("logerror").alias("total")))
    before = Window.partitionBy("regionidzip").orderBy(F.unix_date("sale_date")).rangeBetween(-HISTORY_DAYS, -1)
    history = daily.select("regionidzip", "sale_date", F.sum("n").over(before).alias("num_earlier"), F.sum("total").over(before).alias("__total"))
    return materialize(spark, sold.join(history, ["regionidzip", "sale_date"], "left").select(
        "id", "parcelid", "sale_date", "logerror", "regionidzip", F.coalesce("num_earlier", F.lit(0)).cast("long").alias("num_earlier"),
        F.try_divide("__total", "num_earlier").alias("mean_earlier_logerror")), "local_error_history")


def find_comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five sold homes most like each unsold single-unit home in place and size, with their errors.

    Written as a table and read back. Latitude, longitude and finished area count in units of their
    spread over all homes.
    """
    homes = materialize(spark, single_unit_homes(parcel_master_frame(spark, data_dir)).dropna(subset=["latitude", "longitude"])
                        .select("parcelid", *LIKENESS, "num_sales", "logerror", "last_sale_date"), "located_homes")
    spread = homes.agg(*[F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(c) for c in LIKENESS]).first()
    used = [c for c in LIKENESS if spread[c]]
    scaled = homes.select("parcelid", "num_sales", "logerror", *[(F.col(c) / F.lit(spread[c])).alias(c) for c in used])
    has_error = "num_sales > 0 AND logerror IS NOT NULL"
    pairs = nearest_rows(spark, scaled.where("num_sales = 0"), scaled.where(has_error), "parcelid", used, COMPARABLES)
    sold = homes.where(has_error).select(F.col("parcelid").alias("comparable_parcelid"), "logerror", "last_sale_date")
    return materialize(spark, pairs.withColumnRenamed("other", "comparable_parcelid").join(sold, "comparable_parcelid").select(
        "parcelid", "rank", "comparable_parcelid", "distance", "logerror", "last_sale_date"), "comparable_sales")


# ---------------------------------------------------------------- reference SQL (DuckDB)
LOCAL_ERROR_HISTORY_SQL = f"""
WITH {Q.RECS},
zips AS (SELECT parcelid, regionidzip FROM parcels
         QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY assessmentyear DESC NULLS LAST, id DESC) = 1),
sold AS (SELECT r.id, r.parcelid, r.sale_date, r.logerror, z.regionidzip FROM recs r LEFT JOIN zips z ON z.parcelid = r.parcelid)
SELECT *, CASE WHEN regionidzip IS NULL THEN 0 ELSE count(logerror) OVER earlier END AS num_earlier,
       CASE WHEN regionidzip IS NOT NULL THEN avg(logerror) OVER earlier END AS mean_earlier_logerror
FROM sold
WINDOW earlier AS (PARTITION BY regionidzip ORDER BY sale_date RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

_SCALED = ", ".join(f"CASE WHEN stddev_pop({c}) OVER () > 0 THEN {c} / stddev_pop({c}) OVER () ELSE 0 END AS x{i}" for i, c in enumerate(LIKENESS))

FIND_COMPARABLE_SALES_SQL = f"""
WITH homes AS (
  SELECT parcelid, num_sales, logerror, last_sale_date, {_SCALED}
  FROM ({BUILD_PARCEL_MASTER_SQL})
  WHERE propertylandusetypeid IN ({", ".join(map(str, SINGLE_UNIT_LAND_USE))}) AND bedroomcnt > 0 AND bathroomcnt > 0
    AND calculatedfinishedsquarefeet > 350 AND (unitcnt <= 1 OR unitcnt IS NULL) AND latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT u.parcelid, s.parcelid AS comparable_parcelid, sqrt((u.x0 - s.x0) ** 2 + (u.x1 - s.x1) ** 2 + (u.x2 - s.x2) ** 2) AS distance,
         s.logerror, s.last_sale_date
  FROM homes u, homes s WHERE u.num_sales = 0 AND s.num_sales > 0 AND s.logerror IS NOT NULL)
SELECT parcelid, row_number() OVER (PARTITION BY parcelid ORDER BY distance, comparable_parcelid) AS rank, comparable_parcelid, distance,
       logerror, last_sale_date
FROM pairs QUALIFY rank <= {COMPARABLES}"""
