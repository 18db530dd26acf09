"""Read-through cache: serve a saved copy when a complete one exists, else build and save it.

Each attempt writes into its own new sub-folder; Spark's commit protocol writes ``_SUCCESS`` only
once every file of the job is in place, so a copy cut short by a stop never counts as complete and is
never read. Nothing is deleted: an incomplete attempt is simply ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotline.session import list_folder, path_exists
from lotline.sources.csv import read_csv, write_csv


def complete_copy(spark: SparkSession, cache_dir: str) -> str | None:
    """Path of the first complete saved copy in the cache folder, or None."""
    for name in list_folder(spark, cache_dir):
        if name.startswith("copy-") and path_exists(spark, f"{cache_dir}/{name}/_SUCCESS"):
            return f"{cache_dir}/{name}"
    return None


def read_through_csv(spark: SparkSession, cache_dir: str, build: Callable[[], DataFrame],
                     schema) -> tuple[DataFrame, bool]:
    """Return ``(frame, hit)``. On a hit the saved copy is read and ``build`` is never called. On a
    miss the built frame is written in full as compressed CSV and the written copy is read back, so a hit and
    a miss return the same rows. The copy never expires."""
    found = complete_copy(spark, cache_dir)
    if found is not None:
        return read_csv(spark, found, schema), True
    target = f"{cache_dir}/copy-{uuid.uuid4().hex}"
    # One task reads a whole file anyway, so compressed files lose nothing.
    write_csv(build(), target, compression="gzip")
    return read_csv(spark, target, schema), False
