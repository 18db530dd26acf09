"""CSV round trips, the read-through cache and the JDBC reader options."""

from __future__ import annotations

import os

import pytest

from lotline.session import new_folder
from lotline.sources.cache import read_through_csv
from lotline.sources.csv import read_csv, write_csv
from lotline.sources.jdbc import jdbc_options

SCHEMA = "id bigint, txt string, x double"
# Made-up text values for the test: separators, quotes, blanks, line breaks and non-ASCII.
ODD_ROWS = [(1, 'a, "quoted" value', 0.1), (2, "trailing blank ", 1e-300), (3, "", None),
            (4, None, -0.0), (5, "line\nbreak", 123456789.123456789), (6, "dash – here", 2.5),
            (7, "x" * 700, float("1e300")), (8, "back\\slash \\\"", 3.0)]


def test_csv_round_trip_is_exact(spark):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    path = new_folder(spark, "test_csv")
    write_csv(df, path)
    back = read_csv(spark, path, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_cache_hit_equals_miss_and_ignores_partial_copies(spark):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    folder = new_folder(spark, "test_cache")
    partial = f"{folder}/copy-0000-partial"
    df.write.csv(partial)
    os.remove(os.path.join(partial.replace("file:", ""), "_SUCCESS"))
    calls = []

    def build():
        calls.append(1)
        return df

    first, hit1 = read_through_csv(spark, folder, build, SCHEMA)
    second, hit2 = read_through_csv(spark, folder, build, SCHEMA)
    assert (hit1, hit2) == (False, True) and len(calls) == 1
    assert sorted(first.collect()) == sorted(second.collect()) == sorted(df.collect())


def test_jdbc_keeps_credentials_out_of_the_url():
    opts = jdbc_options("jdbc:mysql://db/z", "parcels", "u", "p", "id", 1, 100, 8)
    assert opts["user"] == "u" and opts["password"] == "p" and "p" not in opts["url"].split("/")[-1]
    assert (opts["partitionColumn"], opts["numPartitions"]) == ("id", "8")
    with pytest.raises(ValueError):
        jdbc_options("jdbc:mysql://db/z?user=u&password=p", "parcels", "u", "p", "id", 1, 100, 8)


def test_saved_copy_is_compressed(spark, tmp_path):
    build = lambda: spark.createDataFrame([(k, "plain text " * 50) for k in range(200)], "id long, note string")
    frame, _ = read_through_csv(spark, str(tmp_path), build, "id long, note string")
    assert sorted(map(tuple, frame.collect())) == sorted(map(tuple, build().collect()))
    assert sum(f.stat().st_size for f in tmp_path.glob("copy-*/part-*")) < 20_000
