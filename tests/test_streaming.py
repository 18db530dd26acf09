"""Streaming jobs: the final state after a stop and restart equals the batch result over all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotline.operators.relational import latest_per_key
from lotline.plans.sales import dated_records, undated_records
from lotline.session import list_folder, new_folder, path_exists
from lotline.sources.tables import read_table
from lotline.streaming import jobs


@pytest.fixture()
def landing(spark, tiny):
    """The prediction table cut into three files in arrival order, the last one held back."""
    preds = read_table(spark, tiny, "predictions").withColumn("__pos", F.monotonically_increasing_id())
    n = preds.count()
    folder = new_folder(spark, "test_landing")
    chunks = [preds.where((F.col("__pos") >= lo) & (F.col("__pos") < hi)).drop("__pos")
              for lo, hi in [(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n + 1)]]
    for c in chunks[:2]:
        c.coalesce(1).write.mode("append").parquet(folder)

    def release_last():
        chunks[2].coalesce(1).write.mode("append").parquet(folder)
    return folder, release_last, preds.drop("__pos")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_ingest_resumes_without_loss_or_duplicates(spark, landing):
    folder, release_last, preds = landing
    out, ckpt = new_folder(spark, "t_ingest"), new_folder(spark, "t_ingest_ckpt")
    jobs.ingest_stream(spark, folder, out, ckpt, max_files_per_trigger=1)
    release_last()
    sales_dir, quarantine_dir = jobs.ingest_stream(spark, folder, out, ckpt, max_files_per_trigger=1)
    cols = ["id", "parcelid", "logerror", "transactiondate"]
    want = dated_records(preds).select("id", "parcelid", "logerror", F.col("sale_date").alias("transactiondate"))
    assert _rows(spark.read.parquet(sales_dir), cols) == _rows(want, cols)
    bad = spark.read.parquet(quarantine_dir)
    assert bad.count() == bad.select("id").distinct().count() == undated_records(preds).count()


def test_monthly_stats_resume(spark, landing):
    folder, release_last, preds = landing
    out, ckpt = new_folder(spark, "t_month"), new_folder(spark, "t_month_ckpt")
    jobs.monthly_error_stats(spark, folder, out_dir=out, checkpoint=ckpt, max_files_per_trigger=1)
    release_last()
    got = jobs.monthly_error_stats(spark, folder, out_dir=out, checkpoint=ckpt, max_files_per_trigger=1)
    want = (dated_records(preds).groupBy(F.date_format("sale_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("num_records"), F.avg("logerror").alias("mean_logerror")))
    g = {r["month"]: (r["num_records"], r["mean_logerror"]) for r in got.collect()}
    w = {r["month"]: (r["num_records"], r["mean_logerror"]) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][0] == w[k][0] and g[k][1] == pytest.approx(w[k][1], rel=1e-12)


def test_upsert_matches_batch_and_reruns_are_harmless(spark, landing):
    folder, release_last, preds = landing
    table, ckpt = new_folder(spark, "t_upsert"), new_folder(spark, "t_upsert_ckpt")
    jobs.upsert_stream(spark, folder, table, ckpt, max_files_per_trigger=1)
    release_last()
    got = jobs.upsert_stream(spark, folder, table, ckpt, max_files_per_trigger=1)
    again = jobs.upsert_stream(spark, folder, table, ckpt, max_files_per_trigger=1)
    recs = dated_records(preds).select("parcelid", "id", "logerror", F.col("sale_date").alias("transactiondate"))
    want = latest_per_key(recs, "parcelid", "transactiondate")
    cols = ["parcelid", "id", "logerror", "transactiondate"]
    assert _rows(got, cols) == _rows(want, cols) == _rows(again, cols)


@pytest.mark.parametrize("job, keys", [
    (jobs.ingest_predictions_stream, ["id", "transactiondate"]), (jobs.stream_monthly_error_stats, ["month", "num_records"]),
    (jobs.stream_county_error, ["county", "n"]), (jobs.stream_parcel_last_sale, ["parcelid", "num_records", "last_sale_date"]),
    (jobs.upsert_latest_sale, ["parcelid", "id", "transactiondate"])])
def test_jobs_go_on_where_they_stopped(spark, tiny, landing, job, keys):
    folder, release_last, preds = landing
    data, whole = new_folder(spark, "test_arriving"), new_folder(spark, "test_arrived")
    parcels = read_table(spark, tiny, "parcels")
    for target in (data, whole):
        parcels.write.parquet(f"{target}/parcels.parquet")
    spark.read.parquet(folder).write.parquet(f"{data}/predictions.parquet")
    preds.write.parquet(f"{whole}/predictions.parquet")
    job(spark, data).count()
    table, checkpoint = next(f for f in (jobs.lasting_folders(spark, data, n) for n in ("ingest", "monthly", "county", "parcel_last", "upsert"))
                             if path_exists(spark, f[1]))
    log = f"{checkpoint}/sales/commits" if job is jobs.ingest_predictions_stream else f"{checkpoint}/commits"
    first = set(list_folder(spark, log))
    preds.join(spark.read.parquet(folder), "id", "left_anti").write.mode("append").parquet(f"{data}/predictions.parquet")
    assert _rows(job(spark, data), keys) == _rows(job(spark, whole), keys)
    assert first < set(list_folder(spark, log))
