"""Distribution tests and summaries of a numeric column split by a group column.

All heavy lifting is aggregation: moments in one pass, ranks through the
range-partitioned cumulative counts of :mod:`tallyspark.plans.ranks`
(no single-partition window), kernel densities through partitioned numpy
partial sums.  Closed-form test statistics are evaluated on the one-row
(or few-row) results.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.normal import erfc, norm_sf
from tallyspark.plans.density import kde_curves
from tallyspark.plans.ranks import cumulative_before, exact_quantiles
from tallyspark.sources.sinks import store_once

# Anderson-Darling critical values for the normal case at significance
# levels 15, 10, 5, 2.5 and 1 percent (before the small-sample adjustment).
AD_LEVELS = [15.0, 10.0, 5.0, 2.5, 1.0]
AD_CRITICAL = [0.576, 0.656, 0.787, 0.918, 1.092]
Z_975 = 1.959964


def summary_by(df: DataFrame, value: str, group: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles (linear interpolation) and max per group."""
    vals = df.where(F.col(value).isNotNull())
    base = vals.groupBy(group).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"), F.max(value).alias("max"))
    qs = exact_quantiles(vals, value, [0.25, 0.5, 0.75], [group], names=["q25", "median", "q75"])
    return base.join(qs, group).select(
        group, "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", "q25", "median", "q75", "max")


def iqr_filter(df: DataFrame, value: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies within the interquartile fences (quartiles over all rows)."""
    q = exact_quantiles(df, value, [0.25, 0.75], names=["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select((F.col("q1") - k * iqr).alias("_lo"), (F.col("q3") + k * iqr).alias("_hi"))
    return df.where(F.col(value).between(fences.select("_lo").scalar(), fences.select("_hi").scalar()))


def _skewtest_z(n, g1):
    y = g1 * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + F.sqrt(2 * (beta2 - 1))
    delta = 1 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2 / (w2 - 1))
    ya = y / alpha
    return delta * F.log(ya + F.sqrt(ya * ya + 1))


def _kurtosistest_z(n, b2):
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - e) / F.sqrt(var)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + F.sqrt(1 + 4.0 / (sb1 * sb1)))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * F.sqrt(2 / (a - 4.0))
    term2 = F.cbrt((1 - 2 / a) / denom)
    return (term1 - term2) / F.sqrt(2 / (9.0 * a))


def normal_test(df: DataFrame, value: str, group: str) -> DataFrame:
    """D'Agostino-Pearson omnibus test per group: skew, kurtosis, K2 and p = exp(-K2/2)."""
    m = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(value).alias("n"), F.skewness(value).alias("g1"), (F.kurtosis(value) + 3).alias("b2"))
    n = F.col("n").cast("double")
    k2 = _skewtest_z(n, F.col("g1")) ** 2 + _kurtosistest_z(n, F.col("b2")) ** 2
    ok = F.col("n") >= 8
    return m.select(group, "n", F.when(ok, F.col("g1")).alias("skew"), F.when(ok, F.col("b2")).alias("kurtosis"),
                    F.when(ok, k2).alias("k2")).withColumn("p_value", F.exp(-F.col("k2") / 2))


def log_values(df: DataFrame, value: str, floor: float = 1.0) -> DataFrame:
    """ln(value) for values above ``floor``."""
    return df.where(F.col(value) > floor).withColumn(value, F.log(F.col(value)))


def anderson_darling(df: DataFrame, value: str, group: str) -> DataFrame:
    """A-squared statistic against a fitted normal per group, with critical values at five levels.

    With tied values each distinct value v (count t, c values below it)
    contributes t(2c+t) ln F(z) + t(2n-2c-t) ln(1-F(z)), the exact sum of
    the per-position terms.
    """
    vals = df.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("_v"))
    moments = store_once(vals.groupBy(group).agg(F.count("_v").alias("n"), F.avg("_v").alias("_mu"),
                                                 F.stddev_samp("_v").alias("_sd")), "moments")
    counts = vals.groupBy(group, "_v").agg(F.count(F.lit(1)).alias("_t"))
    cum = cumulative_before(counts, "_v", ["_t"], [group]).join(moments, group)
    # One tail in a column of its own gives both probabilities: the tail's polynomial is long.
    cum = cum.withColumn("_z", F.try_divide(F.col("_v") - F.col("_mu"), F.col("_sd"))).withColumn("_tail", norm_sf(F.abs("_z")))
    far, near = F.log("_tail"), F.log1p(-F.col("_tail"))
    below, above = F.when(F.col("_z") < 0, far).otherwise(near), F.when(F.col("_z") < 0, near).otherwise(far)
    t, c, n = F.col("_t").cast("double"), F.col("before__t").cast("double"), F.col("n").cast("double")
    term = t * (2 * c + t) * below + t * (2 * n - 2 * c - t) * above
    a2 = cum.groupBy(group).agg(F.first("n").alias("n"), F.sum(term).alias("_s")) \
        .select(group, "n", (-F.col("n") - F.col("_s") / F.col("n")).alias("a2"))
    levels = F.array(*[F.struct(F.lit(lv).alias("level_pct"), F.lit(cv).alias("cv"))
                       for lv, cv in zip(AD_LEVELS, AD_CRITICAL)])
    nn = F.col("n").cast("double")
    out = a2.withColumn("_l", F.explode(levels)).select(
        group, F.col("_l.level_pct").alias("level_pct"), "n", "a2",
        (F.col("_l.cv") / (1 + 4 / nn - 25 / (nn * nn))).alias("critical"))
    return out.withColumn("reject", F.col("a2") > F.col("critical"))


def _pooled_counts(df: DataFrame, value: str, group: str, g0, g1) -> DataFrame:
    vals = df.where(F.col(value).isNotNull() & F.col(group).isin(g0, g1))
    return vals.groupBy(F.col(value).cast("double").alias("_v")).agg(
        F.count(F.when(F.col(group) == g0, True)).alias("_t0"),
        F.count(F.when(F.col(group) == g1, True)).alias("_t1"))


def ks_two_sample(df: DataFrame, value: str, group: str, g0=0, g1=1) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and asymptotic p-value (one row); null if a group is empty."""
    counts = _pooled_counts(df, value, group, g0, g1)
    totals = counts.agg(F.sum("_t0").alias("n0"), F.sum("_t1").alias("n1"))
    n0, n1 = totals.select("n0").scalar(), totals.select("n1").scalar()
    cum = cumulative_before(counts, "_v", ["_t0", "_t1"])
    c0 = F.col("before__t0") + F.col("_t0")
    c1 = F.col("before__t1") + F.col("_t1")
    res = cum.agg(F.sum("_t0").alias("n0"), F.sum("_t1").alias("n1"), F.max(F.abs(F.try_divide(c0, n0) - F.try_divide(c1, n1))).alias("d"))
    m = F.try_divide(F.col("n0") * F.col("n1"), F.col("n0") + F.col("n1"))
    return (res.select(F.col("n0").cast("bigint").alias("n0"), F.col("n1").cast("bigint").alias("n1"),
                       F.col("d"), m.alias("_m"))
            .withColumn("p_value", kolmogorov_sf(F.sqrt(F.col("_m")) * F.col("d"))).drop("_m"))


def kolmogorov_sf(t):
    """Q(t) = 2 sum_{k>=1} (-1)^(k-1) exp(-2 k^2 t^2), clipped to [0, 1].

    For t < 1 the same function is evaluated through its Jacobi theta form
    1 - sqrt(2 pi)/t sum_{k>=1} exp(-(2k-1)^2 pi^2 / (8 t^2)), which converges
    where the alternating series does not.
    """
    alt = F.lit(2.0) * F.aggregate(
        F.sequence(F.lit(1), F.lit(100)), F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(-2.0 * k * k * t * t))
    theta = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / t * F.aggregate(
        F.sequence(F.lit(1), F.lit(50)), F.lit(0.0),
        lambda acc, k: acc + F.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8.0 * t * t)))
    q = F.when(t <= 0, F.lit(1.0)).when(t < 1, theta).otherwise(alt)
    return F.when(t.isNotNull(), F.least(F.greatest(q, F.lit(0.0)), F.lit(1.0)))


def mann_whitney(df: DataFrame, value: str, group: str, g0=0, g1=1) -> DataFrame:
    """Rank-sum U with average ranks for ties, tie-corrected normal approximation (one row).

    z and the p-values are null if a group is empty or all values are equal.
    """
    cum = cumulative_before(_pooled_counts(df, value, group, g0, g1), "_v", ["_t0", "_t1"])
    t = (F.col("_t0") + F.col("_t1")).cast("double")
    before = (F.col("before__t0") + F.col("before__t1")).cast("double")
    avg_rank = before + (t + 1) / 2
    res = cum.agg(F.sum("_t0").cast("double").alias("n0"), F.sum("_t1").cast("double").alias("n1"),
                  F.sum(F.col("_t0") * avg_rank).alias("r0"), F.sum(t * t * t - t).alias("ties"))
    n0, n1 = F.col("n0"), F.col("n1")
    n = n0 + n1
    u0 = F.col("r0") - n0 * (n0 + 1) / 2
    sigma = F.sqrt(n0 * n1 / 12 * ((n + 1) - F.try_divide("ties", n * (n - 1))))
    out = res.select(n0.cast("bigint").alias("n0"), n1.cast("bigint").alias("n1"), u0.alias("u0"),
                     (n0 * n1 - u0).alias("u1"), F.least(u0, n0 * n1 - u0).alias("u_min"),
                     F.try_divide(F.abs(u0 - n0 * n1 / 2) - 0.5, sigma).alias("z"))
    p2 = F.when(F.col("z").isNotNull(), F.least(erfc(F.col("z") / F.lit(math.sqrt(2.0))), F.lit(1.0)))
    return out.withColumn("p_two_sided", p2).withColumn("p_one_sided", p2 / 2)


def density_by(df: DataFrame, value: str, group_cols, points: int = 1000) -> DataFrame:
    return kde_curves(df, value, group_cols, points)


def approx_quantiles(df: DataFrame, value: str, group: str, pcts=(1, 5, 10, 25, 50, 75, 90, 95, 99),
                     accuracy: int = 10000) -> DataFrame:
    """Sketch quantiles per group: each value's rank is within n/accuracy of the target rank."""
    pct_list = list(pcts)
    q = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.percentile_approx(value, [p / 100.0 for p in pct_list], accuracy).alias("_q"))
    return q.select(group, F.posexplode("_q").alias("_i", "value_at")).select(
        group, F.element_at(F.array(*[F.lit(p) for p in pct_list]), F.col("_i") + 1).alias("pct"), "value_at")
