"""The cleaned table equals a brute-force pandas run of the same steps on the same extract."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from lotline.plans.acquire import cached_latest_sale
from lotline.plans.modelling import CLEAN_COLUMNS, CLEAN_DROP, CLEAN_FILL, CLEAN_RENAME, clean_extract, wrangle_clean


def brute_force(extract: pd.DataFrame) -> pd.DataFrame:
    x = extract[extract.propertylandusetypeid.isin([261, 262, 263, 264, 265, 266, 279])
                & (extract.bedroomcnt > 0) & (extract.bathroomcnt > 0)
                & (extract.calculatedfinishedsquarefeet > 350)
                & ((extract.unitcnt <= 1) | extract.unitcnt.isna())]
    keys = ["id", "prediction_id"]
    rest = [c for c in x.columns if c not in keys]
    need_col = round(0.5 * len(x))
    kept = [c for c in rest if x[c].notna().sum() >= need_col]
    x = x[keys + kept]
    x = x[x[kept].notna().sum(axis=1) >= round(0.7 * len(kept))].copy()
    x["county"] = np.where(x.fips == 6037, "Los Angeles", np.where(x.fips == 6059, "Orange", "Ventura"))
    x = x.drop(columns=[c for c in CLEAN_DROP if c in x.columns])
    for c, v in CLEAN_FILL.items():
        x[c] = x[c].fillna(v)
    for c in ["calculatedfinishedsquarefeet", "taxvaluedollarcnt", "bedroomcnt", "bathroomcnt"]:
        q1, q3 = np.quantile(x[c].dropna(), [0.25, 0.75])
        x = x[(x[c] > q1 - 2.99 * (q3 - q1)) & (x[c] < q3 + 2.99 * (q3 - q1))]
    x = x.dropna(how="any").rename(columns=CLEAN_RENAME)
    return x[CLEAN_COLUMNS]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_clean_table_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    extract, _ = cached_latest_sale(spark, data_dir)
    want = brute_force(extract.toPandas())
    got = wrangle_clean(spark, data_dir).toPandas()
    assert list(got.columns) == CLEAN_COLUMNS
    key = ["id", "prediction_id"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want) > 0
    for c in CLEAN_COLUMNS:
        if got[c].dtype.kind in "fciu" and want[c].dtype.kind in "fciu":
            assert np.allclose(got[c].to_numpy(float), want[c].to_numpy(float), rtol=1e-12, equal_nan=True), c
        else:
            assert list(got[c].astype(str)) == list(want[c].astype(str)), c


def test_rows_are_kept_in_memory_after_the_rules(spark, tiny, capsys):
    clean_extract(cached_latest_sale(spark, tiny)[0]).explain()
    kept = re.findall(r"InMemoryRelation \[([^\]]*)\]", capsys.readouterr().out)
    # Dropped columns are gone and the county is there, so no pass over the rows works them out again.
    assert len(kept) == 1 and "parcelid#" not in kept[0] and "bedroomcnt#" in kept[0]
