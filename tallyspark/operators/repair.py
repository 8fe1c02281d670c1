"""Panel repairs.  Each returns a new panel (same rows, same columns).

The repairs never mutate their input: the working copy is a separate
table, and the repaired panel is written as another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_index
from tallyspark.operators.panel import PANEL_COLUMNS
from tallyspark.sources.sinks import store_once


def _targets(panel: DataFrame) -> DataFrame:
    """Customers open in some month but never billed."""
    return (panel.groupBy("customer_id")
            .agg(F.sum("revenue").alias("_rev"), F.sum("open_subscriber").alias("_open"))
            .where((F.col("_rev") == 0) & (F.col("_open") > 0))
            .select("customer_id", F.lit(True).alias("_target")))


def _month_product_average(panel: DataFrame) -> DataFrame:
    """Mean positive revenue per (month, product): one row per month and product."""
    return (panel.where(F.col("revenue") > 0).groupBy("month_of", "product")
            .agg(F.avg("revenue").alias("_avg")))


def impute_zero_revenue(panel: DataFrame, reference: DataFrame | None = None) -> DataFrame:
    """Fill zero revenue on open months of never-billed customers with the month x product mean.

    ``reference`` supplies targets and averages (default: ``panel`` itself).
    The averages are stored first: Spark then knows that they are few and doesn't
    shuffle the panel by month and product.  Targets grow with the customers and are merged.
    """
    ref = panel if reference is None else reference
    out = (panel.join(_targets(ref).hint("merge"), "customer_id", "left")
           .join(store_once(_month_product_average(ref), "month-product-means"), ["month_of", "product"], "left"))
    fill = (F.col("_target").isNotNull() & (F.col("revenue") == 0) & (F.col("open_subscriber") == 1)
            & F.col("_avg").isNotNull())
    return out.withColumn("revenue", F.when(fill, F.col("_avg")).otherwise(F.col("revenue"))).select(*PANEL_COLUMNS)


def repair_open_flag(panel: DataFrame) -> DataFrame:
    """Mark a month open when revenue was collected and no cancel or resubscribe happened."""
    fix = (F.col("revenue") > 0) & (F.col("net_attrition") == 0)
    return panel.withColumn("open_subscriber", F.when(fix, F.lit(1)).otherwise(F.col("open_subscriber"))) \
        .select(*PANEL_COLUMNS)


def repair_new_flag(panel: DataFrame) -> DataFrame:
    """Set the new-subscriber flag on the row of the subscription month."""
    fix = F.col("month_of") == F.col("subscription_month")
    return panel.withColumn("new_subscriber", F.when(fix, F.lit(1)).otherwise(F.col("new_subscriber"))) \
        .select(*PANEL_COLUMNS)


def zero_revenue_while_churned(panel: DataFrame) -> DataFrame:
    """Zero revenue in months after a cancellation and up to (not including) the next resubscription.

    Per customer, ordered by month: the latest cancellation strictly before
    the row's month and the latest resubscription up to and including it.
    The row is inside a churn spell when the cancellation exists and no
    resubscription follows it.

    The window runs over one row per (customer, month) carrying whether any
    row of that month cancels or resubscribes, so a customer's window input
    is bounded by the number of months however many raw rows the customer
    has; the spell flag is then joined back to the rows.  The spells are about
    as many as the rows, so they are merged and never sent to all executors.
    """
    months = panel.groupBy("customer_id", "month_of").agg(
        F.max((F.col("net_attrition") == -1).cast("int")).alias("_cancel"),
        F.max((F.col("net_attrition") == 1).cast("int")).alias("_resub"))
    m = month_index("month_of")
    by_customer = Window.partitionBy("customer_id").orderBy(m)
    before = by_customer.rangeBetween(Window.unboundedPreceding, -1)
    upto = by_customer.rangeBetween(Window.unboundedPreceding, 0)
    last_cancel = F.max(F.when(F.col("_cancel") == 1, m)).over(before)
    last_resub = F.max(F.when(F.col("_resub") == 1, m)).over(upto)
    churned = last_cancel.isNotNull() & (last_resub.isNull() | (last_resub <= last_cancel))
    spells = months.select(F.col("customer_id").alias("_cid"), F.col("month_of").alias("_month"),
                           churned.alias("_churned"))
    on = panel["customer_id"].eqNullSafe(spells["_cid"]) & panel["month_of"].eqNullSafe(spells["_month"])
    return (panel.join(spells.hint("merge"), on, "left")
            .withColumn("revenue", F.when(F.col("_churned"), F.lit(0.0)).otherwise(F.col("revenue")))
            .select(*PANEL_COLUMNS))


def full_repair(panel: DataFrame) -> DataFrame:
    """Imputation, open flag, new flag and churn-spell zeroing, in that order."""
    step1 = impute_zero_revenue(panel, reference=panel)
    return zero_revenue_while_churned(repair_new_flag(repair_open_flag(step1)))
