import math

import numpy as np
import pytest

from passcast.functions.cleaning import digamma_scalar
from passcast.operators.mutual_info import mutual_information
from passcast.plans import relevance
from tests.helpers import assert_same_rows, duck_rows

CASES = {
    "describe_features": (relevance.run_describe_features, relevance.DESCRIBE_FEATURES_SQL),
    "impute_median": (relevance.run_impute_median, relevance.IMPUTE_MEDIAN_SQL),
    "standardize_features": (relevance.run_standardize_features, relevance.STANDARDIZE_FEATURES_SQL),
    "pearson_with_label": (relevance.run_pearson_with_label, relevance.PEARSON_WITH_LABEL_SQL),
    "spearman_with_label": (relevance.run_spearman_with_label, relevance.SPEARMAN_WITH_LABEL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    fn, sql = CASES[name]
    cols, rows = duck_rows(base, sql)
    assert_same_rows(fn(spark, base), rows, cols, tol=1e-6)


def brute_force_mi(x, y, k=3):
    """O(n^2) nearest-neighbour mutual information, for checking."""
    x, y = np.asarray(x, float), np.asarray(y)
    classes, counts = np.unique(y, return_counts=True)
    keep = np.isin(y, classes[counts > 1])
    x, y = x[keep], y[keep]
    n = len(x)
    psi_k, psi_nc, psi_m = [], [], []
    for i in range(n):
        same = x[(y == y[i])]
        nc = len(same)
        ke = min(k, nc - 1)
        d = np.sort(np.abs(same - x[i]))[1:]
        r = d[ke - 1]
        m = int(np.sum(np.abs(x - x[i]) < r))
        psi_k.append(digamma_scalar(ke))
        psi_nc.append(digamma_scalar(nc))
        psi_m.append(digamma_scalar(max(m, 1)))
    return max(0.0, digamma_scalar(n) + np.mean(psi_k) - np.mean(psi_nc) - np.mean(psi_m))


def test_mutual_information_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    n = 1500
    y = rng.integers(0, 2, n)
    a = rng.normal(size=n) + 1.5 * y          # informative
    b = rng.normal(size=n)                    # noise
    c = np.where(y == 1, rng.exponential(1.0, n), rng.exponential(2.5, n))
    rows = [(f"s{i}", int(y[i]), float(a[i]), float(b[i]), float(c[i])) for i in range(n)]
    rows.append(("lonely", 2, 0.0, 0.0, 0.0))  # a one-row class is left out
    df = spark.createDataFrame(rows, "id string, label int, a double, b double, c double")
    got = {r.feature: r.mutual_info for r in mutual_information(
        df, ["a", "b", "c"], "label", block=50, partitions=7).collect()}
    mask = y >= 0
    for name, col in [("a", a), ("b", b), ("c", c)]:
        expect = brute_force_mi(col[mask], y[mask])
        assert got[name] >= 0
        assert math.isclose(got[name], expect, abs_tol=1e-6), (name, got[name], expect)
    assert got["a"] > 0.2


def test_combined_ranking_laws(spark, data_root):
    out = relevance.run_combined_ranking(spark, f"{data_root}/sf0.01").collect()
    assert len(out) == 10
    assert sorted(r["rank"] for r in out) == list(range(1, 11))
    for r in out:
        assert r.combined_score is None or 0 <= r.combined_score <= 1
        assert r.mutual_info is None or r.mutual_info >= 0
    assert math.isclose(sum(r.forest_importance for r in out), 1.0, abs_tol=1e-6)


def test_logistic_baseline_beats_majority(spark, data_root):
    base = f"{data_root}/sf0.01"
    row = relevance.run_logistic_baseline(spark, base).first()
    labels = [r.label_pass for r in relevance.run_impute_median(spark, base).collect()]
    majority = max(labels.count(0), labels.count(1)) / len(labels)
    assert row.n_rows == len(labels)
    assert row.accuracy >= majority - 0.01


def test_quantiles_are_actual_values(spark, data_root):
    base = f"{data_root}/sf0.01"
    q = {r.feature: r for r in relevance.run_feature_quantiles_approx(spark, base).collect()}
    d = {r.feature: r for r in relevance.run_describe_features(spark, base).collect()}
    for f, r in q.items():
        assert d[f].min <= r.p25 <= r.median <= r.p75 <= d[f].max


def test_quantile_ranks_within_one_percent(spark, data_root):
    base = f"{data_root}/odd"
    mart = relevance.marts.feature_table(spark, base)
    q = {r.feature: r for r in relevance.feature_quantiles_approx(mart).collect()}
    pdf = mart.select(*relevance.NUMERIC_FEATURES).toPandas()
    for f, r in q.items():
        col = np.sort(pdf[f].dropna().to_numpy(dtype=float))
        n = len(col)
        for value, p in [(r.p25, 0.25), (r.median, 0.5), (r.p75, 0.75)]:
            lo, hi = np.searchsorted(col, value, "left"), np.searchsorted(col, value, "right")
            assert lo < hi  # an actual value
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_constant_columns_do_not_raise(spark):
    from passcast.operators import stats
    # Made-up rows: feature "c" is constant, "x" varies, and "y" is a constant label.
    rows = [(float(i), 5.0, i % 2, 1) for i in range(20)]
    df = spark.createDataFrame(rows, "x double, c double, label int, y int")
    p = {r.feature: r.pearson for r in stats.pearson_with(df, ["x", "c"], "label").collect()}
    s = {r.feature: r.spearman for r in stats.spearman_with_binary(df, ["x", "c"], "label").collect()}
    assert p["c"] is None and s["c"] is None and p["x"] is not None and s["x"] is not None
    flat = {r.feature: r.pearson for r in stats.pearson_with(df, ["x"], "y").collect()}
    assert flat["x"] is None
    z = stats.standardize(df, ["x", "c"], ["label"]).collect()
    assert all(r.c == 0.0 for r in z)
    d = {r.feature: r for r in stats.describe(df, ["c"]).collect()}
    assert d["c"].skewness is None and d["c"].kurtosis is None and d["c"].std == 0.0
