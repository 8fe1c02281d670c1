"""Distribution tests and summaries against brute-force numpy versions on small built rows.

Rows include nulls, heavy ties, a group with a single row and values in
another group than the two compared, so edge cases of the distributed
rank and quantile plans are exercised.
"""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import stats
from tallyspark.plans.density import kde_curves
from tallyspark.plans.ranks import cumulative_before, exact_quantiles, global_index


def _values():
    rng = np.random.default_rng(7)
    g0 = np.round(rng.lognormal(5.5, 0.6, 300), 1)
    g1 = np.round(rng.lognormal(5.4, 0.7, 260), 1)
    g1[:40] = g0[:40]  # values shared across groups: ties in the pooled ranking
    g0[50:90] = 250.0  # a heavy tie inside one group
    rows = [(0, float(v)) for v in g0] + [(1, float(v)) for v in g1]
    rows += [(0, None), (1, None), (2, 10.0), (2, None)]  # nulls and a one-row third group
    return pd.DataFrame(rows, columns=["gender", "value"])


@pytest.fixture(scope="module")
def values(spark):
    pdf = _values()
    rows = [(int(g), None if pd.isna(v) else float(v)) for g, v in pdf.itertuples(index=False)]
    return pdf, spark.createDataFrame(rows, "gender int, value double").repartition(5)


def _phi(z):
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def test_summary_by_matches_pandas(values):
    pdf, df = values
    got = {r["gender"]: r for r in stats.summary_by(df, "value", "gender").collect()}
    for g, part in pdf.dropna().groupby("gender"):
        v = part["value"].to_numpy()
        r = got[g]
        assert r["n"] == len(v)
        assert r["mean"] == pytest.approx(v.mean())
        if len(v) >= 2:
            assert r["std"] == pytest.approx(v.std(ddof=1))
        else:
            assert r["std"] is None
        for name, q in [("q25", 0.25), ("median", 0.5), ("q75", 0.75)]:
            assert r[name] == pytest.approx(np.quantile(v, q))
        assert (r["min"], r["max"]) == (v.min(), v.max())


def test_exact_quantiles_without_groups(spark):
    v = np.array([5.0, 1.0, 1.0, 1.0, 9.0, 2.5, 7.0, 7.0, 3.0])
    df = spark.createDataFrame([(float(x),) for x in v] + [(None,)], "x double").repartition(4)
    qs = [0.0, 0.1, 0.5, 0.9, 1.0]
    got = exact_quantiles(df, "x", qs).collect()[0]
    for q in qs:
        assert got[f"q{int(round(q * 100))}"] == pytest.approx(np.quantile(v, q))


def test_cumulative_before_matches_pandas(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 400), "k": rng.permutation(400), "c": rng.integers(0, 5, 400)})
    df = spark.createDataFrame(pdf).repartition(7)
    got = cumulative_before(df, "k", ["c"], ["g"], num_partitions=6).toPandas().sort_values(["g", "k"])
    want = pdf.sort_values(["g", "k"]).copy()
    want["before_c"] = want.groupby("g")["c"].cumsum() - want["c"]
    assert got["before_c"].tolist() == want["before_c"].tolist()


def test_global_index_is_dense_and_ordered(spark):
    words = ["pear", "apple", "fig", "banana", "cherry", "date", "elder"]
    df = spark.createDataFrame([(w,) for w in words], "w string").repartition(3)
    got = {r["w"]: r["idx"] for r in global_index(df, "w", "idx", num_partitions=4).collect()}
    assert got == {w: i + 1 for i, w in enumerate(sorted(words))}


def test_mann_whitney_matches_brute_force(values):
    pdf, df = values
    a = pdf[(pdf.gender == 0)].value.dropna().to_numpy()
    b = pdf[(pdf.gender == 1)].value.dropna().to_numpy()
    pooled = np.concatenate([a, b])
    ranks = pd.Series(pooled).rank(method="average").to_numpy()
    n0, n1 = len(a), len(b)
    u0 = ranks[:n0].sum() - n0 * (n0 + 1) / 2
    _, t = np.unique(pooled, return_counts=True)
    n = n0 + n1
    sigma = math.sqrt(n0 * n1 / 12 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1))))
    z = (abs(u0 - n0 * n1 / 2) - 0.5) / sigma
    r = stats.mann_whitney(df, "value", "gender").collect()[0]
    assert (r["n0"], r["n1"]) == (n0, n1)
    assert r["u0"] == pytest.approx(u0)
    assert r["u_min"] == pytest.approx(min(u0, n0 * n1 - u0))
    assert r["z"] == pytest.approx(z)
    assert r["p_two_sided"] == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-5)


def test_ks_two_sample_matches_brute_force(values):
    pdf, df = values
    a = np.sort(pdf[(pdf.gender == 0)].value.dropna().to_numpy())
    b = np.sort(pdf[(pdf.gender == 1)].value.dropna().to_numpy())
    grid = np.unique(np.concatenate([a, b]))
    d = np.max(np.abs(np.searchsorted(a, grid, "right") / len(a) - np.searchsorted(b, grid, "right") / len(b)))
    t = math.sqrt(len(a) * len(b) / (len(a) + len(b))) * d
    q = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * t * t) for k in range(1, 200))
    r = stats.ks_two_sample(df, "value", "gender").collect()[0]
    assert r["d"] == pytest.approx(d)
    assert r["p_value"] == pytest.approx(min(max(q, 0.0), 1.0), rel=1e-6)


@pytest.mark.parametrize("t,expected", [(1.0, 0.2699996716735), (1.3581, 0.05), (0.5, 0.963945), (2.0, 0.000670925)])
def test_kolmogorov_sf_known_values(spark, t, expected):
    got = spark.range(1).select(stats.kolmogorov_sf(F.lit(t))).first()[0]
    assert got == pytest.approx(expected, rel=1e-4)


def test_anderson_darling_matches_brute_force(values):
    pdf, df = values
    got = stats.anderson_darling(df, "value", "gender").collect()
    for g, part in pdf.dropna().groupby("gender"):
        x = np.sort(part["value"].to_numpy())
        n = len(x)
        if n < 2:
            continue
        z = (x - x.mean()) / x.std(ddof=1)
        i = np.arange(1, n + 1)
        lcdf = np.log([_phi(v) for v in z])
        lsf = np.log([0.5 * math.erfc(v / math.sqrt(2.0)) for v in z])
        a2 = -n - np.sum((2 * i - 1) * (lcdf + lsf[::-1])) / n
        rows = [r for r in got if r["gender"] == g]
        assert len(rows) == 5
        assert rows[0]["a2"] == pytest.approx(a2, rel=1e-5)
        crit = {r["level_pct"]: r["critical"] for r in rows}
        assert crit[5.0] == pytest.approx(0.787 / (1 + 4 / n - 25 / n ** 2))


def _dagostino_k2(v):
    n = len(v)
    m = v.mean()
    m2, m3, m4 = ((v - m) ** 2).mean(), ((v - m) ** 3).mean(), ((v - m) ** 4).mean()
    g1, b2 = m3 / m2 ** 1.5, m4 / m2 ** 2
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2 / (w2 - 1))
    zs = delta * math.asinh(y / alpha)
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (b2 - e) / math.sqrt(var)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / sb1 ** 2))
    zk = ((1 - 2 / (9 * a)) - np.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))) / math.sqrt(2 / (9 * a))
    return g1, b2, zs ** 2 + zk ** 2


def test_normal_test_matches_brute_force(values):
    pdf, df = values
    got = {r["gender"]: r for r in stats.normal_test(df, "value", "gender").collect()}
    for g, part in pdf.dropna().groupby("gender"):
        v = part["value"].to_numpy()
        if len(v) < 8:
            assert got[g]["k2"] is None
            continue
        g1, b2, k2 = _dagostino_k2(v)
        assert got[g]["skew"] == pytest.approx(g1)
        assert got[g]["kurtosis"] == pytest.approx(b2)
        assert got[g]["k2"] == pytest.approx(k2, rel=1e-6)
        assert got[g]["p_value"] == pytest.approx(math.exp(-k2 / 2), rel=1e-6)


def test_normal_test_accepts_normal_sample(spark):
    rng = np.random.default_rng(11)
    df = spark.createDataFrame([(0, float(x)) for x in rng.normal(10, 2, 2000)], "g int, v double")
    r = stats.normal_test(df, "v", "g").collect()[0]
    assert r["p_value"] > 0.01


def test_iqr_filter_keeps_values_inside_fences(spark):
    v = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 100.0, -50.0]
    df = spark.createDataFrame([(x,) for x in v], "x double")
    q1, q3 = np.quantile(v, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    got = sorted(r["x"] for r in stats.iqr_filter(df, "x").collect())
    assert got == sorted(x for x in v if lo <= x <= hi)


def test_kde_matches_direct_sum(values):
    pdf, df = values
    curves = kde_curves(df, "value", ["gender"], points=50).toPandas()
    for g, part in pdf.dropna().groupby("gender"):
        v = part["value"].to_numpy()
        c = curves[curves.gender == g].sort_values("point_index")
        if len(v) < 2:
            assert c.empty
            continue
        h = v.std(ddof=1) * len(v) ** -0.2
        r = v.max() - v.min()
        grid = np.linspace(v.min() - r / 2, v.max() + r / 2, 50)
        dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(c["x"].to_numpy(), grid)
        np.testing.assert_allclose(c["density"].to_numpy(), dens, rtol=1e-9)
        assert np.trapezoid(c["density"].to_numpy(), grid) == pytest.approx(1.0, abs=0.01)


def test_approx_quantiles_within_rank_error(values):
    pdf, df = values
    got = stats.approx_quantiles(df, "value", "gender", pcts=(10, 50, 90), accuracy=10000).collect()
    for r in got:
        v = np.sort(pdf[pdf.gender == r["gender"]].value.dropna().to_numpy())
        n = len(v)
        lo = np.searchsorted(v, r["value_at"], "left")
        hi = np.searchsorted(v, r["value_at"], "right")
        target = r["pct"] / 100.0 * n
        assert lo - 1 - n / 10000 <= target <= hi + 1 + n / 10000


def test_kde_with_hot_group_and_null_keys_matches_direct_sum(spark):
    rng = np.random.default_rng(11)
    hot = np.round(rng.normal(100.0, 15.0, 3000), 2)  # one group holds most rows
    rows = [("hot", float(v)) for v in hot] + [("hot", float(v)) for v in hot[:500]]  # repeated values
    rows += [("small", 1.0), ("small", 3.0), ("small", 3.0)]
    rows += [("flat", 5.0), ("flat", 5.0)]  # s = 0: no curve
    rows += [(None, 7.0), (None, 9.0), ("small", None)]  # null keys and values are ignored
    df = spark.createDataFrame(rows, "grp string, value double").repartition(7)
    curves = kde_curves(df, "value", ["grp"], points=40).toPandas()
    assert set(curves["grp"]) == {"hot", "small"}
    kept = pd.DataFrame([r for r in rows if r[0] is not None and r[1] is not None], columns=["grp", "value"])
    for g in ("hot", "small"):
        v = kept.loc[kept.grp == g, "value"].to_numpy()
        c = curves[curves.grp == g].sort_values("point_index")
        h = v.std(ddof=1) * len(v) ** -0.2
        r = v.max() - v.min()
        grid = np.linspace(v.min() - r / 2, v.max() + r / 2, 40)
        dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        assert c["point_index"].tolist() == list(range(40))
        np.testing.assert_allclose(c["density"].to_numpy(), dens, rtol=1e-9)
