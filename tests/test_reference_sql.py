"""Every query that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from lotline.plans import acquire, explore, modelling, neighbourhood, profiling, transfer
from lotline.plans.oracle import ORACLE_SQL
from lotline.streaming import jobs
from tests.compare import compare

MODULES = [profiling, acquire, transfer, modelling, explore, neighbourhood, jobs]


def query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, tiny, name):
    problems = compare(query(name)(spark, tiny), ORACLE_SQL[name], tiny)
    assert not problems, problems


@pytest.mark.parametrize("name", ["acquire_latest_sale", "acquire_first_sale_in_range", "value_counts_text",
                                  "remove_outliers_iqr", "county_error_boxplot", "sort_by_error", "build_parcel_master",
                                  "stream_parcel_last_sale", "upsert_latest_sale", "drop_sparse_rows",
                                  "local_error_history", "find_comparable_sales"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    problems = compare(query(name)(spark, odd), ORACLE_SQL[name], odd)
    assert not problems, problems
