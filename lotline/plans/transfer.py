"""Moving the parcel table through other formats: CSV folders and relational databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.session import new_folder
from lotline.sources.csv import read_csv, write_csv
from lotline.sources.jdbc import key_bounds, read_jdbc
from lotline.sources.tables import PARCELS_DDL, read_table


def csv_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write parcels to a new CSV folder with a header and read it back with the declared schema."""
    target = folder or new_folder(spark, "parcels_csv")
    write_csv(read_table(spark, data_dir, "parcels"), target)
    return read_csv(spark, target, PARCELS_DDL)


def load_parcels_jdbc(spark: SparkSession, url: str, user: str, password: str, table: str = "parcels",
                      num_partitions: int = 8, driver: str | None = None) -> DataFrame:
    """Load the parcel table from a database in ``num_partitions`` parallel ranges of ``id``, with
    credentials passed as options and the declared column types."""
    lo, hi = key_bounds(spark, url, table, user, password, "id", driver)
    return read_jdbc(spark, url, table, user, password, "id", lo, hi + 1, num_partitions,
                     schema_ddl=PARCELS_DDL, driver=driver).select(*[c.split()[0] for c in PARCELS_DDL.split(", ")])


# Reference SQL (DuckDB): the round trip returns the table unchanged.
CSV_ROUND_TRIP_SQL = "SELECT * FROM parcels"
