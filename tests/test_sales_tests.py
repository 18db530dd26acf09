"""The tests of what drives the error, against pandas and NumPy over the same sales."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from lotline.operators import stats
from lotline.operators.stats import Contrast
from lotline.plans import clustering, explore
from pyspark.sql import functions as F

PAIRS = [("Los Angeles", "Orange"), ("Ventura", "Orange"), ("Los Angeles", "Ventura")]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def sold(folder):
    """Every sale beside each record of its parcel."""
    recs = pd.read_parquet(f"{folder}/predictions.parquet").drop_duplicates("id")
    written = recs.transactiondate.where(recs.transactiondate.str.fullmatch(r"\d{4}-\d\d-\d\d", na=False))
    recs["month"] = pd.to_datetime(written, format="%Y-%m-%d", errors="coerce").dt.month
    recs = recs.dropna(subset=["month", "logerror", "parcelid"])
    parcels = pd.read_parquet(f"{folder}/parcels.parquet").dropna(subset=["parcelid"]).rename(columns={"id": "parcel_row_id"})
    both = recs.merge(parcels, on="parcelid")
    both["county"] = both.fips.map({6037: "Los Angeles", 6059: "Orange"}).fillna("Ventura")
    return both


def _p(t, df):
    """Two-sided p-value: one minus the integral of Student's density between -t and t."""
    x = np.linspace(0, abs(t), 200_001)
    log_scale = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    return 1 - 2 * np.trapezoid(np.exp(log_scale - (df + 1) / 2 * np.log1p(x * x / df)), x)


def _welch(a, b):
    if min(len(a), len(b)) < 2 or a.nunique() == b.nunique() == 1:
        return len(a), len(b), None, None, None
    u, v = a.var() / len(a), b.var() / len(b)
    t, df = (a.mean() - b.mean()) / math.sqrt(u + v), (u + v) ** 2 / (u ** 2 / (len(a) - 1) + v ** 2 / (len(b) - 1))
    return len(a), len(b), t, df, _p(t, df)


def _levene(a, b):
    if min(len(a), len(b)) < 2:
        return len(a), len(b), None, None, None, None
    x, y = (a - a.median()).abs(), (b - b.median()).abs()
    n, mean = len(a) + len(b), pd.concat([x, y]).mean()
    w = (n - 2) * (len(a) * (x.mean() - mean) ** 2 + len(b) * (y.mean() - mean) ** 2) / (((x - x.mean()) ** 2).sum() + ((y - y.mean()) ** 2).sum())
    return len(a), len(b), w, 1.0, float(n - 2), _p(math.sqrt(w), n - 2)


def _same(got, want, keys):
    """``want`` maps each key to the other columns' values, in order."""
    got = {tuple(r)[:keys]: tuple(r)[keys:] for r in got.collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        for g, w in zip(got[key], values, strict=True):
            assert g == (w if w is None else pytest.approx(w, rel=1e-7, abs=1e-9)), key


def test_area_thresholds(spark, folder, sold):
    area, error = sold.calculatedfinishedsquarefeet, sold.logerror
    sides = {(t,): (error[area <= t], error[area > t]) for t in (1000, 2000, 3000, 4000)}
    _same(explore.welch_area_thresholds(spark, folder),
          {k: (*_welch(a, b), a.mean() if len(a) else None, b.mean() if len(b) else None) for k, (a, b) in sides.items()}, 1)
    _same(explore.levene_area_thresholds(spark, folder), {k: _levene(a, b) for k, (a, b) in sides.items()}, 1)


def test_counties(spark, folder, sold):
    of = {c: sold.logerror[sold.county == c] for c in sorted({c for p in PAIRS for c in p})}
    _same(explore.county_pair_welch(spark, folder), {(a, b): _welch(of[a], of[b]) for a, b in PAIRS}, 2)
    _same(explore.county_levene_one_vs_rest(spark, folder),
          {(c,): _levene(of[c], sold.logerror[sold.county != c]) for c in of if len(of[c])}, 1)


def test_quarters_and_halves(spark, folder, sold):
    want = {}
    for low in (0, 3, 6, 9):
        part = sold[(sold.month > low) & (sold.month <= low + 3)]
        want |= {(f"({low}, {low + 3}]", a, b): _welch(part.logerror[part.county == a], part.logerror[part.county == b])
                 for a, b in PAIRS if len(part)}
    _same(explore.county_within_month_welch(spark, folder), want, 3)

    a, b = sold.logerror[sold.month <= 6], sold.logerror[sold.month > 6]
    df = len(a) + len(b) - 2
    t = (a.mean() - b.mean()) / math.sqrt(((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / df * (1 / len(a) + 1 / len(b)))
    _same(explore.month_half_tests(spark, folder),
          {("levene",): _levene(a, b), ("student",): (len(a), len(b), t, df, None, _p(t, df))}, 1)


def test_correlations_with_the_error(spark, folder, sold):
    want = {}
    for c in ("calculatedfinishedsquarefeet", "bedroomcnt", "bathroomcnt", "latitude", "longitude"):
        both = sold[[c, "logerror"]].dropna().astype(float)
        n, r = len(both), np.corrcoef(both[c], both.logerror)[0, 1]
        t = r * math.sqrt((n - 2) / (1 - r * r))
        want[(c,)] = n, r, t, n - 2, _p(t, n - 2)
    _same(explore.correlation_test(spark, folder), want, 1)


def _upper_f(f, df1, df2):
    """Upper tail of the F distribution, as a ratio of integrals that have no poles."""
    def area(end):
        x = np.linspace(0, end, 400_001)[1:-1]
        logs = (df2 - 1) * np.log(np.sin(x)) + (df1 - 1) * np.log(np.cos(x))
        return logs.max(), np.exp(logs - logs.max()).sum() * end
    (a, part), (b, whole) = area(math.asin(math.sqrt(df2 / (df2 + df1 * f)))), area(math.pi / 2)
    return part / whole * math.exp(a - b)


def test_categories(spark, folder):
    rows = explore.latest_sale_frame(spark, folder).select("logerror", *explore.CATEGORIES).toPandas().dropna(subset=["logerror"])
    got = {r.attribute: r for r in explore.category_error_drivers(spark, folder).collect()}
    assert got.keys() == set(explore.CATEGORIES)
    for c in explore.CATEGORIES:
        value = rows[c].map(lambda v: v.strip(" ").lower() if isinstance(v, str) else v)
        means = rows.groupby(value.astype(object).where(value.notna(), "missing")).logerror.transform("mean")
        groups = value.nunique() + value.isna().any()
        between, total = ((means - rows.logerror.mean()) ** 2).sum(), ((rows.logerror - rows.logerror.mean()) ** 2).sum()
        r = got[c]
        assert (r.num_groups, r.df1, r.df2) == (groups, groups - 1, len(rows) - groups), c
        assert r.share_explained == pytest.approx(between / total, rel=1e-9, abs=1e-12)
        if groups == 1 or groups == len(rows):
            assert r.f is None and r.p_value is None
        else:
            f = between / r.df1 / ((total - between) / r.df2)
            assert r.f == pytest.approx(f, rel=1e-7)
            assert r.p_value == pytest.approx(_upper_f(f, r.df1, r.df2), abs=1e-3)


def test_clusters_against_the_rest(spark, folder, sold):
    clusters = clustering.kmeans_lloyd_fixed_start(spark, folder).distinct().toPandas()
    rows = sold.merge(clusters, left_on="parcel_row_id", right_on="id")
    want = {}
    for c, part in rows.groupby("cluster_index"):
        n1, n2, t, df, p = _welch(part.logerror, rows.logerror[rows.cluster_index != c])
        want[(c,)] = n1, n2, part.logerror.mean(), abs(part.logerror.mean() - rows.logerror.mean()), t, df, p
    _same(clustering.cluster_target_test(spark, folder), want, 1)


def test_summed_values_give_the_moments_of_single_ones(spark):
    rows = [(k, float(v)) for k, v in [(1, 1e6), (1, 1e6 + 1), (1, 1e6 + 4), (2, 1e6 + 2), (3, 7), (3, 7), (4, 7), (5, 1)]] + [(6, None)]
    df = spark.createDataFrame(rows, "k int, v double")
    contrasts = [Contrast((1,), F.col("k") < 3, F.col("k").isin(3, 4)), Contrast((2,), F.col("k") == 5, F.col("k") == 6)]
    got = stats.summed_contrast_moments(stats.value_sums(df, "v", ["k"]), contrasts, [("id", "int")], near=1e6).collect()
    want = stats.contrast_moments(df, F.col("v"), contrasts, [("id", "int")]).collect()
    for g, w in zip(got, want, strict=True):
        for a, b in zip(g, w, strict=True):
            assert a == (b if b is None else pytest.approx(b, rel=1e-9))
    assert got[0].var2 == 0
