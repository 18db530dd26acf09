"""CSV folders with a header line that read back exactly what was written.

Spark's CSV writer trims blanks around values by default and escapes quotes with a backslash; these
options keep text byte for byte (blanks, quotes, commas, line breaks) and keep NULL apart from the
empty string. Doubles are written in their shortest exact form, so they read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "encoding": "UTF-8",
    # Values may hold line breaks, so a file is read by one task; files of bounded size spread over tasks.
    "maxRecordsPerFile": "200000",
}

# The CSV parser reports an unquoted empty field (how NULL is written) as this marker and a quoted
# empty field ("") as the empty string, so the two stay apart when read back.
NULL_MARKER = "\u0000null\u0000"

READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write a frame as a CSV folder with a header line; ``compression`` may be "gzip"."""
    df.write.mode(mode).options(**WRITE_OPTIONS, compression=compression).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV folder with a declared schema (never inferred)."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
