"""The sales every analysis starts from.

A sale is a distinct prediction record (repeated deliveries share an id and are copies) whose
transaction date is a real calendar date. The analyses pair each sale with every parcel record of
its parcel number; records whose parcel is unknown drop out.

Scale notes: de-duplication shuffles on the record id, which is evenly spread. The join to parcels
shuffles on the parcel number, where one parcel may hold a large share of all sales; adaptive
execution splits that skewed partition (or broadcasts the parcel side when it measures small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.codes import county
from lotline.functions.dates import month_bin, parse_sale_date
from lotline.sources.tables import read_table


def valid_records(predictions: DataFrame, require_error: bool = False) -> DataFrame:
    """Prediction rows with a valid date (repeated deliveries still present): id, parcelid,
    logerror, transactiondate (text) and sale_date. With ``require_error``, only rows whose error
    is present. The NULL checks reach the Parquet scan."""
    keep = F.col("transactiondate").isNotNull()
    if require_error:
        keep = keep & F.col("logerror").isNotNull()
    return (predictions.select("id", "parcelid", "logerror", "transactiondate")
            .where(keep)
            .withColumn("sale_date", parse_sale_date("transactiondate"))
            .where(F.col("sale_date").isNotNull()))


def dated_records(predictions: DataFrame, require_error: bool = False) -> DataFrame:
    """Distinct prediction records with a valid date (see :func:`valid_records`).

    Filters come before the de-duplication, so copies are dropped after the fewest rows remain
    (copies share every value, so the order is safe).
    """
    return valid_records(predictions, require_error).dropDuplicates(["id"])


def undated_records(predictions: DataFrame) -> DataFrame:
    """Distinct prediction records without a usable date, with their raw text (the quarantine)."""
    return (predictions.select("id", "parcelid", "logerror", "transactiondate")
            .where(parse_sale_date("transactiondate").isNull())
            .dropDuplicates(["id"]))


def scored_records(predictions: DataFrame) -> DataFrame:
    """Dated records whose error is present."""
    return dated_records(predictions, require_error=True)


def distinct_errors(predictions: DataFrame) -> DataFrame:
    """Distinct prediction records with a present error, whatever their date: id, parcelid, logerror."""
    return (predictions.select("id", "parcelid", "logerror")
            .where(F.col("logerror").isNotNull())
            .dropDuplicates(["id"]))


def sales(spark: SparkSession, data_dir: str, parcel_cols: list[str]) -> DataFrame:
    """Scored sales paired with every parcel record of their parcel.

    Columns: the sale's id, parcelid, logerror, transactiondate, sale_date, month, month_bin, then
    ``parcel_cols`` of the parcel record (``parcel_row_id`` is the record's own id) and county.
    """
    recs = scored_records(read_table(spark, data_dir, "predictions"))
    wanted = [c for c in parcel_cols if c not in ("parcelid", "id")]
    parcels = read_table(spark, data_dir, "parcels").select(
        "parcelid", F.col("id").alias("parcel_row_id"), *wanted)
    out = recs.join(parcels, "parcelid").withColumn("month", F.month("sale_date")).withColumn("month_bin", month_bin(F.col("month")))
    if "fips" in wanted:
        out = out.withColumn("county", county("fips"))
    return out
