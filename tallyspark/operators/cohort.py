"""Cohort retention and cohort revenue over the subscriber panel.

Cohort = subscription_month; the offset of a row is the number of month
boundaries from the cohort month to month_of.  Each job reduces the panel to
one row per (cohort, customer, offset) with map-side partial aggregation,
then counts; the (cohort x offset) grid is generated by exploding a
``sequence`` per cohort, so no cross join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_offset
from tallyspark.functions.text import norm
from tallyspark.operators.panel import paying
from tallyspark.plans.spelling import relabel, with_norm

HORIZON = 23


def _offset_grid(cohorts: DataFrame, horizon: int) -> DataFrame:
    return cohorts.withColumn("month_offset", F.explode(F.sequence(F.lit(1), F.lit(horizon))))


def _retention(rows: DataFrame, active: Column, horizon: int, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["subscription_month"]
    per = (rows.withColumn("month_offset", month_offset("month_of", "subscription_month").cast("int"))
           .groupBy(*keys, "customer_id", "month_offset")
           .agg(F.max(F.when(active, 1).otherwise(0)).alias("_a")))
    sizes = per.groupBy(*keys).agg(F.count_distinct("customer_id").alias("cohort_size"))
    kept = per.where((F.col("_a") == 1) & F.col("month_offset").between(1, horizon))
    retained = kept.groupBy(*keys, "month_offset").agg(F.count(F.lit(1)).alias("retained"))
    grid = _offset_grid(sizes, horizon)
    out = grid.join(retained, [*keys, "month_offset"], "left").fillna(0, ["retained"])
    return out.withColumn("retention", F.col("retained") / F.col("cohort_size"))


def cohort_retention(panel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Share of each cohort open k months later, k = 1..horizon, zeros included."""
    return _retention(panel, F.col("open_subscriber") == 1, horizon) \
        .select("subscription_month", "month_offset", "cohort_size", "retained", "retention")


def _with_acquisition_row(panel: DataFrame) -> DataFrame:
    acquired = panel.where(F.col("new_subscriber") == 1).select("customer_id")
    return panel.join(acquired, "customer_id", "left_semi")


def paying_cohort_retention(panel: DataFrame, horizon: int = HORIZON, signup_type: str | None = None) -> DataFrame:
    """Retention counting open-or-billed rows, over customers that have an acquisition row.

    With ``signup_type`` only rows of that signup type are kept (numerator
    and denominator), while acquisition may lie anywhere.
    """
    rows = _with_acquisition_row(panel)
    if signup_type is not None:
        rows = rows.where(norm("signup_type") == signup_type.strip().lower())
    return _retention(rows, paying(), horizon) \
        .select("subscription_month", "month_offset", "cohort_size", "retained", "retention")


def cohort_revenue(panel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Average revenue per cohort and average open-row revenue at each offset."""
    rows = panel.withColumn("month_offset", month_offset("month_of", "subscription_month").cast("int"))
    per_cohort = rows.groupBy("subscription_month").agg(F.avg("revenue").alias("avg_revenue"))
    per_offset = (rows.where((F.col("open_subscriber") == 1) & F.col("month_offset").between(1, horizon))
                  .groupBy("subscription_month", "month_offset").agg(F.avg("revenue").alias("avg_open_revenue")))
    grid = _offset_grid(per_cohort, horizon)
    return grid.join(per_offset, ["subscription_month", "month_offset"], "left") \
        .select("subscription_month", "avg_revenue", "month_offset", "avg_open_revenue")


def segment_retention_profile(panel: DataFrame, channel: str = "Inside Sales", horizon: int = HORIZON) -> DataFrame:
    """Typical retention curve per signup type and product within one channel.

    Retention is computed per segment (cohort, product, signup type), then
    averaged over the cohorts where it is non-zero.
    """
    rows = with_norm(panel.where(norm("channel") == channel.strip().lower()), "product", "signup_type", "channel")
    # channel__n is constant after the filter; keeping it as a grouping key
    # (rather than a literal) lets the spelling lookup stay an equi-join.
    keys = ["subscription_month", "product__n", "signup_type__n", "channel__n"]
    r = _retention(rows, paying(), horizon, keys)
    prof = (r.groupBy("signup_type__n", "product__n", "channel__n", "month_offset")
            .agg(F.avg(F.when(F.col("retention") > 0, F.col("retention"))).alias("avg_retention")))
    return relabel(prof, rows, "signup_type", "product", "channel") \
        .select("signup_type", "product", "channel", "month_offset", "avg_retention")


def cohort_revenue_retention(panel: DataFrame, horizon: int = 23) -> DataFrame:
    """Revenue of each signup cohort by months since signup, and its share of the first month's.

    Months after the newest month in the panel are left out; they are not losses.
    """
    offset = (F.year("month_of") - F.year("subscription_month")) * 12 + F.month("month_of") - F.month("subscription_month")
    sums = panel.groupBy("subscription_month", offset.alias("month_offset")).agg(F.sum("revenue").alias("revenue"))
    seen = F.least(F.lit(horizon), F.floor(F.months_between(
        F.trunc(panel.agg(F.max("month_of")).scalar(), "month"), F.trunc("subscription_month", "month"))).cast("int"))
    grid = (sums.select("subscription_month").distinct().withColumn("_last", seen).where("_last >= 0")
            .select("subscription_month", F.explode(F.sequence(F.lit(0), "_last")).alias("month_offset")))
    first = sums.where("month_offset = 0").select("subscription_month", F.col("revenue").alias("_first"))
    return (grid.join(sums, ["subscription_month", "month_offset"], "left").join(first, "subscription_month", "left")
            .select("subscription_month", "month_offset", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    F.try_divide(F.coalesce("revenue", F.lit(0.0)), "_first").alias("revenue_retention")))
