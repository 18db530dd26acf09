"""Compare a Spark result with the rows of a reference SQL query run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from lotline.sources.tables import TABLE_NAMES


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder as a view under its own name."""
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def compare(spark_df, sql: str, folder: str, rel: float = 1e-7, abs_tol: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when they agree), as a multiset
    of rows over the Spark frame's columns, doubles compared with a tolerance."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    ref_df = duck(folder).sql(sql).df()
    missing = [c for c in cols if c not in ref_df.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    want = [tuple(_norm(v) for v in row) for row in ref_df[cols].itertuples(index=False, name=None)]
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if not _close(a, b, rel, abs_tol):
                problems.append(f"{c}: {a!r} != {b!r} in {g} vs {w}")
                break
        if len(problems) > 5:
            break
    return problems
