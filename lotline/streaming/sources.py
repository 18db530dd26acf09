"""Prediction records as a stream, and tables kept by streaming queries.

The stream reads Parquet files of prediction records in arrival (file) order with the declared
schema. Results are written by micro-batch: each batch's rows go to a new attempt folder of its
epoch, and readers take one complete attempt (one holding ``_SUCCESS``) per epoch. A batch that is
re-run after a stop writes another identical attempt, so reruns never double anything and nothing
written earlier is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.session import list_folder, path_exists
from lotline.sources.tables import PREDICTIONS_DDL, table_path


def prediction_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of prediction records from a folder of Parquet files, or from one table file."""
    reader = spark.readStream.schema(PREDICTIONS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if source.endswith(".parquet"):
        parent = source.rsplit("/", 1)[0]
        return reader.option("basePath", parent).parquet(source + "*")
    return reader.parquet(source)


def predictions_source(data_dir: str) -> str:
    """The prediction table of a data folder, as a stream source."""
    return table_path(data_dir, "predictions")


def epoch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``out_dir/epoch=N/attempt=<new id>``."""
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.parquet(f"{out_dir}/epoch={epoch:012d}/attempt={uuid.uuid4().hex}")
    return write


def complete_attempts(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    """(epoch, path) of one complete attempt per epoch, in epoch order."""
    found = []
    for e in list_folder(spark, out_dir):
        if not e.startswith("epoch="):
            continue
        for a in list_folder(spark, f"{out_dir}/{e}"):
            path = f"{out_dir}/{e}/{a}"
            if a.startswith("attempt=") and path_exists(spark, f"{path}/_SUCCESS"):
                found.append((int(e.split("=", 1)[1]), path))
                break
    return found


def read_epochs(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Every complete epoch's rows with an ``epoch`` column."""
    parts = complete_attempts(spark, out_dir)
    if not parts:
        return spark.createDataFrame([], schema + ", epoch int")
    paths = [p for _, p in parts]
    return (spark.read.schema(schema).option("basePath", out_dir).parquet(*paths)
            .withColumn("epoch", F.regexp_extract(F.col("_metadata.file_path"), r"epoch=(\d+)", 1).cast("int")))


def latest_state(spark: SparkSession, out_dir: str, schema: str, keys: list[str]) -> DataFrame:
    """The final value of every key of an update-mode aggregate: its row from the latest epoch.

    A ``max`` over (epoch, row) per key, combined map-side, so a key updated in every epoch costs
    one small partial row per task.
    """
    rows = read_epochs(spark, out_dir, schema)
    values = [c.split()[0] for c in schema.split(", ") if c.split()[0] not in keys]
    return (rows.groupBy(*keys).agg(F.max(F.struct("epoch", *values)).alias("__last"))
            .select(*keys, *[F.col(f"__last.{v}").alias(v) for v in values]))


def run_available(spark: SparkSession, query_builder, checkpoint: str, state_partitions: int | None = None):
    """Start a streaming write with a checkpoint, process everything available, and wait.

    Stateful operators get ``state_partitions`` partitions (default: the cluster's parallelism, so
    state scales with the cluster, not with a batch-oriented shuffle setting). The count is recorded
    in the checkpoint at the first start and kept on every restart; the session's own setting is
    restored once the query has started.
    """
    n = state_partitions or spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    q.awaitTermination()
    return q
