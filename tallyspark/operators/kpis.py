"""Monthly subscriber KPIs and the active-base roll-forward.

All month-level figures come from one pass: the panel is reduced to one row
per (month, customer) holding row sums and 0/1 distinct flags, then summed
per month.  Month-to-month carry uses ``lag`` over the month-level result,
which has one row per calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.panel import paying
from tallyspark.plans.distinct import distinct_counts


def _ratio(num, den):
    return F.when((den.isNull()) | (den == 0), F.lit(None).cast("double")).otherwise(num / den)


def _month_base(panel: DataFrame) -> DataFrame:
    new, open_, net = F.col("new_subscriber"), F.col("open_subscriber"), F.col("net_attrition")
    conds = {
        "available": F.lit(True),
        "trial": (new == 0) & (F.col("subscription_month") > F.col("month_of")),
        "resubscribed": net == 1,
        "churned": net == -1,
        "new_churned": (new == 1) & (net == -1),
        "paying": paying(),
    }
    sums = {
        "new_subscribers": new.cast("long"),
        "active": open_.cast("long"),
        "resub_rows": F.when(net == 1, 1).otherwise(0).cast("long"),
        "churn_rows": F.when(net == -1, 1).otherwise(0).cast("long"),
        "total_revenue": F.col("revenue"),
        "new_revenue": F.when(new == 1, F.col("revenue")),
        "nonnew_revenue": F.when(new == 0, F.col("revenue")),
        "open_nonnew_revenue": F.when((new == 0) & (open_ == 1), F.col("revenue")),
    }
    return distinct_counts(panel, ["month_of"], conds, sums=sums)


def monthly_kpis(panel: DataFrame) -> DataFrame:
    """Available, trial, new, repeat, resubscribed, paying, active, churn counts, revenue split and ARPC."""
    b = _month_base(panel)
    repeat = (F.col("active") - F.col("new_subscribers") + F.col("churned"))
    return b.select(
        "month_of", "available", "trial", F.col("new_subscribers").cast("bigint").alias("new_subscribers"),
        repeat.cast("bigint").alias("repeat_customers"), "resubscribed", "paying",
        F.col("active").cast("bigint").alias("active"), "new_churned", "churned",
        "total_revenue", "new_revenue", F.col("nonnew_revenue").alias("repeat_revenue"),
        _ratio(F.col("total_revenue"), F.col("paying")).alias("arpc"),
        _ratio(F.col("new_revenue"), F.col("new_subscribers")).alias("arpc_new"),
        _ratio(F.col("nonnew_revenue"), repeat).alias("arpc_repeat"))


def active_base_rollforward(panel: DataFrame) -> DataFrame:
    """Roll the open base forward: active = new + last month's open, implied churn and ARPU."""
    b = _month_base(panel)
    w = Window.orderBy("month_of")
    carried = F.coalesce(F.lag("active").over(w), F.lit(0))
    b = b.withColumn("carried", carried.cast("bigint"))
    active = F.col("new_subscribers") + F.col("carried")
    return b.select(
        "month_of", "available", "trial", F.col("new_subscribers").cast("bigint").alias("new_subscribers"),
        "carried", active.cast("bigint").alias("active"), "resubscribed", "churned", "new_churned",
        (F.col("churned") - F.col("new_churned")).alias("repeat_churned"),
        (F.col("available") - (active + F.col("resubscribed")) - F.col("trial")).cast("bigint").alias("implied_churn"),
        "total_revenue", "new_revenue", F.col("open_nonnew_revenue").alias("repeat_revenue"),
        _ratio(F.col("total_revenue"), active + F.col("resubscribed")).alias("arpu"),
        _ratio(F.col("new_revenue"), F.col("new_subscribers")).alias("arpu_new"),
        _ratio(F.col("open_nonnew_revenue"), F.col("carried")).alias("arpu_repeat"))


def rollforward_reconciliation(panel: DataFrame) -> DataFrame:
    """Gap of the identity open_now = open_prev + new + resubscribed - churned, per month."""
    b = panel.groupBy("month_of").agg(
        F.sum("open_subscriber").cast("bigint").alias("open_now"),
        F.sum("new_subscriber").cast("bigint").alias("new_subscribers"),
        F.count(F.when(F.col("net_attrition") == 1, True)).alias("resubscribed"),
        F.count(F.when(F.col("net_attrition") == -1, True)).alias("churned"))
    w = Window.orderBy("month_of")
    b = b.withColumn("open_prev", F.lag("open_now").over(w))
    return b.where(F.col("open_prev").isNotNull()).select(
        "month_of", "open_prev", "new_subscribers", "resubscribed", "churned", "open_now",
        (F.col("open_now") - (F.col("open_prev") + F.col("new_subscribers") + F.col("resubscribed")
                              - F.col("churned"))).alias("gap"))
