"""Relational database source: a table read in parallel key ranges.

Credentials travel as reader options (``user``, ``password``), never inside the connection URL, so
they stay out of plans and logs that print the URL. The key range is split into ``num_partitions``
strides of ``partition_column``; Spark issues one query per stride, and the first and last strides
are open-ended, so every row is read exactly once whatever the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str, user: str, password: str, partition_column: str,
                 lower_bound: int, upper_bound: int, num_partitions: int,
                 driver: str | None = None, fetch_size: int = 10000) -> dict[str, str]:
    """The reader options of a partitioned JDBC read."""
    if "password=" in url.lower() or "user=" in url.lower():
        raise ValueError("pass credentials as options, not inside the connection URL")
    opts = {
        "url": url, "dbtable": table, "user": user, "password": password,
        "partitionColumn": partition_column, "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound), "numPartitions": str(num_partitions),
        "fetchsize": str(fetch_size),
    }
    if driver:
        opts["driver"] = driver
    return opts


def read_jdbc(spark: SparkSession, url: str, table: str, user: str, password: str,
              partition_column: str, lower_bound: int, upper_bound: int, num_partitions: int,
              schema_ddl: str | None = None, driver: str | None = None) -> DataFrame:
    """Read a database table in parallel ranges of ``partition_column``.

    ``schema_ddl`` overrides the column types Spark maps from the database, so the frame has the
    declared types of the table.
    """
    reader = spark.read.format("jdbc").options(**jdbc_options(
        url, table, user, password, partition_column, lower_bound, upper_bound, num_partitions, driver))
    if schema_ddl:
        reader = reader.option("customSchema", schema_ddl)
    return reader.load()


def key_bounds(spark: SparkSession, url: str, table: str, user: str, password: str, key: str,
               driver: str | None = None) -> tuple[int, int]:
    """(min, max) of the key, asked of the database in one small query."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    opts = {"url": url, "dbtable": q, "user": user, "password": password}
    if driver:
        opts["driver"] = driver
    row = spark.read.format("jdbc").options(**opts).load().collect()[0]
    return int(row[0] or 0), int(row[1] or 0)
