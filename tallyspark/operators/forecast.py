"""Orders that each customer will place soon, from its own pace so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.sinks import store_once


def repeat_orders(orders: DataFrame, horizon: int = 90, prior_days: int = 180) -> DataFrame:
    """Forecast the orders of the next ``horizon`` days, as of the latest order date and ``horizon`` days before it.

    A customer's pace is its repeat orders over the days since its first one,
    joined with ``prior_days`` days at the pace of all customers, so that a
    short history says little.  All paces are then multiplied by how far the
    same forecast, made one horizon earlier, fell short of the orders that
    followed; this takes up customers who left.  Only orders up to the date of
    a forecast are used.  Repeated rows count once.

    One aggregate per customer holds all that is needed.
    """
    dated = orders.distinct().select("customer_id", F.to_date("order_ts").alias("day")).where(F.col("day").isNotNull())
    end = orders.agg(F.to_date(F.max("order_ts")))
    back = lambda k: F.date_sub(F.col("end"), horizon * k)
    customers = store_once(
        dated.withColumn("end", end.scalar()).groupBy("customer_id", "end")
        .agg(F.min("day").alias("first"), *[F.count_if(F.col("day") <= back(k)).alias(f"n{k}") for k in range(3)]), "customer-paces")
    # One row per customer and date: its orders until then, until one horizon later and the days since the first.
    dates = customers.select("customer_id", F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), back(k).alias("as_of"), F.col(f"n{k}").alias("n"), F.datediff(back(k), "first").alias("days"),
                 (F.col(f"n{k - 1}") - F.col(f"n{k}") if k else F.lit(None).cast("long")).alias("actual_orders")) for k in range(3)]))
    ).where("n > 0")
    overall = dates.groupBy("k").agg(F.coalesce(F.try_divide(F.sum(F.col("n") - 1), F.sum("days")), F.lit(0.0)).alias("pace"))
    paced = dates.join(F.broadcast(overall), "k").withColumn(  # three rows
        "expected", horizon * (F.col("n") - 1 + F.col("pace") * prior_days) / (F.col("days") + prior_days))
    short = paced.where("k > 0").groupBy((F.col("k") - 1).alias("k")).agg(F.try_divide(F.sum("actual_orders"), F.sum("expected")).alias("factor"))
    return paced.where("k < 2").join(F.broadcast(short), "k", "left").select(
        "as_of", "customer_id", (F.col("expected") * F.coalesce("factor", F.lit(1.0))).alias("expected_orders"), "actual_orders")


def forecast_error(forecast: DataFrame) -> DataFrame:
    """For each date whose outcome is known: orders expected and placed, and the mean absolute error by customer."""
    return forecast.where(F.col("actual_orders").isNotNull()).groupBy("as_of").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("expected_orders").alias("expected_orders"), F.sum("actual_orders").alias("actual_orders"),
        F.avg(F.abs(F.col("expected_orders") - F.col("actual_orders"))).alias("mean_absolute_error"))
