"""Session helpers: a local session for tests and tools, and the shared folder for written tables."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime sizes (a small side is
# broadcast only when measured below the threshold), splits skewed join partitions such as a parcel
# holding a large share of all sales, and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming de-duplication keeps every id seen; RocksDB keeps that state on local disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(app: str = "lotline", cores: int = 8, shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build or reuse a local session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.setdefault("spark.driver.memory", "8g")
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: the session's checkpoint folder.

    ``spark.checkpoint.dir`` names a folder every executor can reach. Only a local session may leave it
    unset and then uses its warehouse folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jdir.get() if jdir.isDefined() else None
    if not d and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
    return d.rstrip("/")


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries built and run inside remove their shuffle files when they end.

    Else these stay on the executors' disks until the driver happens to collect its garbage. Only for queries
    whose result is written down, since running the same frame again would shuffle anew.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared work folder (not created yet)."""
    return f"{work_dir(spark)}/lotline/{purpose}/{uuid.uuid4().hex}"


def lasting_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder under the shared work folder that a job over ``source`` uses at each of its runs."""
    return f"{work_dir(spark)}/lotline/{purpose}-{hashlib.md5(source.rstrip('/').encode()).hexdigest()[:16]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def file_version(spark: SparkSession, path: str) -> str:
    """When a single file was written and its length; empty for a folder, to which files may be added."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return ""
    return f"{fs.getFileStatus(p).getModificationTime()}-{fs.getFileStatus(p).getLen()}"


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))
