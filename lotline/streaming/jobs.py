"""Streaming jobs over arriving prediction records.

Every job reads the records in arrival order, drops repeated deliveries by id with streaming
state (kept in the checkpoint, so a restart resumes without losing or double counting anything),
and keeps its result in a table. Late records are never dropped: there is no watermark, because a
repeated delivery may arrive however late. Sessions built by :mod:`lotline.session` keep that
state in RocksDB, which spills to local disk instead of executor memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.codes import county
from lotline.functions.dates import parse_sale_date
from lotline.operators.relational import latest_per_key
from lotline.plans import sql_text as Q
from lotline.session import file_version, lasting_folder, list_folder, new_folder, path_exists
from lotline.sources.tables import read_table
from lotline.streaming.sources import (epoch_writer, latest_state, predictions_source, prediction_stream,
                                       run_available)


def _dated(stream: DataFrame) -> DataFrame:
    return stream.withColumn("sale_date", parse_sale_date("transactiondate"))


def _folders(spark: SparkSession, name: str, out_dir: str | None, checkpoint: str | None):
    base = new_folder(spark, f"streams/{name}")
    return out_dir or f"{base}/table", checkpoint or f"{base}/checkpoint"


def lasting_folders(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Result table and checkpoint of a job over a data folder, the same at every start.

    A job that was stopped goes on where it was, and one that had finished reads new files only. A
    table in a single file that has been replaced is another input and starts anew. One run of a job
    over a folder at a time.
    """
    source = predictions_source(data_dir)
    base = lasting_folder(spark, f"streams/{name}", source + file_version(spark, source))
    return f"{base}/table", f"{base}/checkpoint"


def ingest_stream(spark: SparkSession, source: str, out_dir: str | None = None, checkpoint: str | None = None,
                  max_files_per_trigger: int | None = None) -> tuple[str, str]:
    """Append valid records to a sales table and the others to a quarantine table, once per id.

    Returns (sales folder, quarantine folder). Both are file sinks, whose commit log makes each
    micro-batch land exactly once even when it is re-run after a stop.
    """
    out, ckpt = _folders(spark, "ingest", out_dir, checkpoint)
    stream = _dated(prediction_stream(spark, source, max_files_per_trigger))
    good = (stream.where(F.col("sale_date").isNotNull()).dropDuplicates(["id"])
            .select("id", "parcelid", "logerror", F.col("sale_date").alias("transactiondate")))
    bad = (stream.where(F.col("sale_date").isNull()).dropDuplicates(["id"])
           .select("id", "parcelid", "logerror", "transactiondate"))
    run_available(spark, good.writeStream.format("parquet").option("path", f"{out}/sales").outputMode("append"),
                  f"{ckpt}/sales")
    run_available(spark, bad.writeStream.format("parquet").option("path", f"{out}/quarantine").outputMode("append"),
                  f"{ckpt}/quarantine")
    return f"{out}/sales", f"{out}/quarantine"


def ingest_predictions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean sales table after ingesting the prediction records as a stream."""
    sales_dir, _ = ingest_stream(spark, predictions_source(data_dir), *lasting_folders(spark, data_dir, "ingest"))
    return spark.read.parquet(sales_dir).select("id", "parcelid", "logerror", "transactiondate")


def running_aggregate(spark: SparkSession, stream: DataFrame, keys: list[str], aggs: list,
                      schema: str, name: str, out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run a keyed streaming aggregate in update mode into an epoch table and return its final state."""
    out, ckpt = _folders(spark, name, out_dir, checkpoint)
    agg = stream.groupBy(*keys).agg(*aggs)
    run_available(spark, agg.writeStream.outputMode("update").foreachBatch(epoch_writer(out)), ckpt)
    return latest_state(spark, out, schema, keys)


def monthly_error_stats(spark: SparkSession, source: str, **kw) -> DataFrame:
    recs = (_dated(prediction_stream(spark, source, kw.pop("max_files_per_trigger", None)))
            .where(F.col("sale_date").isNotNull()).dropDuplicates(["id"])
            .withColumn("month", F.date_format("sale_date", "yyyy-MM")))
    return running_aggregate(spark, recs, ["month"],
                             [F.count(F.lit(1)).alias("num_records"), F.avg("logerror").alias("mean_logerror")],
                             "month string, num_records bigint, mean_logerror double", "monthly", **kw)


def stream_monthly_error_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running record count and mean error per calendar month of the arriving records."""
    out, checkpoint = lasting_folders(spark, data_dir, "monthly")
    return monthly_error_stats(spark, predictions_source(data_dir), out_dir=out, checkpoint=checkpoint)


def county_error(spark: SparkSession, source: str, parcels: DataFrame, **kw) -> DataFrame:
    """Sales are summed per parcel as they arrive, so a parcel with a large share of them meets the
    parcel table as one row."""
    recs = (_dated(prediction_stream(spark, source, kw.pop("max_files_per_trigger", None)))
            .where(F.col("sale_date").isNotNull() & F.col("logerror").isNotNull())
            .dropDuplicates(["id"]).select("id", "parcelid", "logerror"))
    sums = running_aggregate(spark, recs, ["parcelid"], [F.count(F.lit(1)).alias("n"), F.sum("logerror").alias("total")],
                             "parcelid bigint, n bigint, total double", "county", **kw)
    return (sums.join(parcels.select("parcelid", county("fips").alias("county")), "parcelid").groupBy("county")
            .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_logerror")))


def stream_county_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and mean error per county of arriving sales, joined to the fixed parcel table."""
    out, checkpoint = lasting_folders(spark, data_dir, "county")
    return county_error(spark, predictions_source(data_dir), read_table(spark, data_dir, "parcels"), out_dir=out, checkpoint=checkpoint)


def parcel_last_sale(spark: SparkSession, source: str, **kw) -> DataFrame:
    recs = (_dated(prediction_stream(spark, source, kw.pop("max_files_per_trigger", None)))
            .where(F.col("sale_date").isNotNull()).dropDuplicates(["id"]))
    return running_aggregate(spark, recs, ["parcelid"],
                             [F.count(F.lit(1)).alias("num_records"), F.max("sale_date").alias("last_sale_date")],
                             "parcelid bigint, num_records bigint, last_sale_date date", "parcel_last", **kw)


def stream_parcel_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running record count and latest sale date per parcel; the per-parcel aggregate combines
    map-side, so a parcel holding a large share of records stays cheap."""
    out, checkpoint = lasting_folders(spark, data_dir, "parcel_last")
    return parcel_last_sale(spark, predictions_source(data_dir), out_dir=out, checkpoint=checkpoint)


# ---------------------------------------------------------------- merge of arriving batches
LATEST_SCHEMA = "parcelid bigint, id bigint, logerror double, transactiondate date"


def _latest_version(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    best = None
    for v in list_folder(spark, table_dir):
        if not v.startswith("version="):
            continue
        for a in list_folder(spark, f"{table_dir}/{v}"):
            path = f"{table_dir}/{v}/{a}"
            if path_exists(spark, f"{path}/_SUCCESS"):
                n = int(v.split("=", 1)[1])
                if best is None or n > best[0]:
                    best = (n, path)
                break
    return best


def merge_latest(spark: SparkSession, state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of dated records into a latest-sales table keyed by parcel.

    Parcels absent from the batch keep their rows; for the others, the union of old rows and new
    distinct records keeps every record on the latest date. A later date replaces, an equal date
    joins, an earlier one changes nothing; merging the same batch again changes nothing.
    """
    touched = batch.select("parcelid").distinct()
    untouched = state.join(touched, "parcelid", "left_anti")
    candidates = (state.join(touched, "parcelid", "left_semi").unionByName(batch)
                  .dropDuplicates(["parcelid", "id"]))
    return untouched.unionByName(latest_per_key(candidates, "parcelid", "transactiondate"))


def upsert_stream(spark: SparkSession, source: str, table_dir: str | None = None, checkpoint: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a latest-sales table current by merging each arriving micro-batch into it.

    Version N of the table is written (copy on write) from version N-1 and batch N, in a new attempt
    folder; a batch re-run after a stop rebuilds the same version from the same inputs. Returns the
    latest complete version.
    """
    out, ckpt = _folders(spark, "upsert", table_dir, checkpoint)

    def merge(batch: DataFrame, epoch: int) -> None:
        rows = (batch.withColumn("transactiondate", parse_sale_date("transactiondate"))
                .where(F.col("transactiondate").isNotNull())
                .select("parcelid", "id", "logerror", "transactiondate"))
        prev = _latest_version(spark, out)
        if prev is not None and prev[0] >= epoch + 1:
            return
        state = (spark.read.schema(LATEST_SCHEMA).parquet(prev[1]) if prev is not None
                 else spark.createDataFrame([], LATEST_SCHEMA))
        merge_latest(spark, state, rows).write.parquet(f"{out}/version={epoch + 1:012d}/attempt={uuid.uuid4().hex}")

    stream = prediction_stream(spark, source, max_files_per_trigger)
    run_available(spark, stream.writeStream.foreachBatch(merge), ckpt)
    last = _latest_version(spark, out)
    if last is None:
        return spark.createDataFrame([], LATEST_SCHEMA)
    return spark.read.schema(LATEST_SCHEMA).parquet(last[1])


def upsert_latest_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel's latest sales after merging the arriving prediction batches."""
    return upsert_stream(spark, predictions_source(data_dir), *lasting_folders(spark, data_dir, "upsert"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The final state of each stream equals a batch query over the whole table.
INGEST_PREDICTIONS_STREAM_SQL = f"""
WITH {Q.RECS}
SELECT id, parcelid, logerror, sale_date AS transactiondate FROM recs"""

STREAM_MONTHLY_ERROR_STATS_SQL = f"""
WITH {Q.RECS}
SELECT strftime(sale_date, '%Y-%m') AS month, count(*) AS num_records, avg(logerror) AS mean_logerror
FROM recs GROUP BY 1"""

STREAM_COUNTY_ERROR_SQL = f"""
WITH {Q.sales_cte(["fips"])}
SELECT county, count(*) AS n, avg(logerror) AS mean_logerror FROM sales GROUP BY county"""

STREAM_PARCEL_LAST_SALE_SQL = f"""
WITH {Q.RECS}
SELECT parcelid, count(*) AS num_records, max(sale_date) AS last_sale_date FROM recs GROUP BY parcelid"""

UPSERT_LATEST_SALE_SQL = f"""
WITH {Q.RECS},
latest AS (SELECT parcelid, max(sale_date) AS md FROM recs GROUP BY parcelid)
SELECT r.parcelid, r.id, r.logerror, r.sale_date AS transactiondate
FROM recs r JOIN latest l ON r.parcelid = l.parcelid AND r.sale_date = l.md"""
