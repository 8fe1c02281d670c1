"""Jobs over the customer order table (``customer_orders``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import customers, forecast, stats
from tallyspark.sources.sinks import load_judged, replace_table
from tallyspark.sources.tables import read_table

log = logging.getLogger(__name__)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.typed_orders(read_table(spark, data_dir, "customer_orders"))


def _distinct(spark, data_dir) -> DataFrame:
    return load_orders(spark, data_dir).dropDuplicates()


def customer_orders_ingest(spark, data_dir):
    """Typed, de-duplicated orders stored as ``customer_orders_clean``; rejects quarantined."""
    return load_judged(customers.judge_rows(load_orders(spark, data_dir)), "customer_orders", data_dir)


def gender_consistency_check(spark, data_dir):
    """Customers with two genders; the check is recorded as failed when any exist."""
    out = customers.gender_consistency(load_orders(spark, data_dir))
    violations = out.count()
    check = spark.range(1).select(F.lit("gender_consistency").alias("check_name"),
                                  F.lit(violations > 0).alias("failed"), F.lit(violations).cast("bigint").alias("violations"))
    replace_table(check, "gender_consistency_result", data_dir)
    if violations:
        log.warning("gender consistency check failed: %d customers carry more than one gender", violations)
    return out


def order_dataset_span(spark, data_dir):
    return customers.dataset_span(load_orders(spark, data_dir))


def customer_view(spark, data_dir):
    return customers.customer_view(load_orders(spark, data_dir))


def customer_view_first(spark, data_dir):
    return customers.first_customers(customers.customer_view(load_orders(spark, data_dir)), 20)


def weekly_orders(spark, data_dir):
    return customers.weekly_orders(load_orders(spark, data_dir))


def value_summary_by_gender(spark, data_dir):
    return stats.summary_by(_distinct(spark, data_dir), "value", "gender")


def _normal_variants(df: DataFrame) -> DataFrame:
    raw = stats.normal_test(df, "value", "gender").withColumn("variant", F.lit("raw"))
    iqr = stats.normal_test(stats.iqr_filter(df.where(F.col("value").isNotNull()), "value"), "value", "gender") \
        .withColumn("variant", F.lit("iqr"))
    logv = stats.normal_test(stats.log_values(df, "value"), "value", "gender").withColumn("variant", F.lit("log"))
    return raw.unionByName(iqr).unionByName(logv).select("variant", "gender", "n", "skew", "kurtosis", "k2", "p_value")


def value_normal_test(spark, data_dir):
    return _normal_variants(_distinct(spark, data_dir))


def value_anderson_darling(spark, data_dir):
    return stats.anderson_darling(_distinct(spark, data_dir), "value", "gender")


def value_ks_two_sample(spark, data_dir):
    return stats.ks_two_sample(_distinct(spark, data_dir), "value", "gender")


def value_mann_whitney(spark, data_dir):
    return stats.mann_whitney(_distinct(spark, data_dir), "value", "gender")


def gender_value_significance(spark, data_dir, alpha: float = 0.05):
    df = _distinct(spark, data_dir)
    normal = _normal_variants(df).where(F.col("variant").isin("raw", "log")).select(
        F.concat(F.lit("normal_"), "variant", F.lit("_g"), F.col("gender").cast("string")).alias("test"),
        F.col("k2").alias("statistic"), "p_value")
    ks = stats.ks_two_sample(df, "value", "gender").select(F.lit("ks").alias("test"), F.col("d").alias("statistic"),
                                                           "p_value")
    mw = stats.mann_whitney(df, "value", "gender").select(F.lit("mann_whitney").alias("test"),
                                                          F.col("u_min").alias("statistic"),
                                                          F.col("p_two_sided").alias("p_value"))
    return normal.unionByName(ks).unionByName(mw).withColumn("reject", F.col("p_value") < alpha)


def value_density_by_gender(spark, data_dir):
    df = _distinct(spark, data_dir).where(F.col("value").isNotNull())
    both = df.select("gender", F.lit("raw").alias("scale"), "value").unionByName(
        stats.log_values(df, "value").select("gender", F.lit("log").alias("scale"), "value"))
    return stats.density_by(both, "value", ["scale", "gender"]).select("scale", "gender", "point_index", "x", "density")


def approx_value_quantiles(spark, data_dir):
    return stats.approx_quantiles(_distinct(spark, data_dir), "value", "gender")


def customer_interorder_gaps(spark, data_dir):
    return customers.interorder_gaps(read_table(spark, data_dir, "customer_orders"))


def customer_rfm_segments(spark, data_dir):
    return customers.rfm_segments(load_orders(spark, data_dir))


def repeat_order_forecast(spark, data_dir):
    """The forecast; how far it was off on the last 90 days is stored as ``repeat_order_forecast_error``."""
    found = replace_table(forecast.repeat_orders(load_orders(spark, data_dir)), "repeat_order_forecast", data_dir)
    replace_table(forecast.forecast_error(found), "repeat_order_forecast_error", data_dir)
    return found
