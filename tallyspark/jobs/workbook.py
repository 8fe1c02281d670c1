"""Jobs over the order workbook sheets (``order_sheet``, ``user_sheet``, ``user_order_sheet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import commerce
from tallyspark.sources.exchange import exchange_as_text
from tallyspark.sources.sinks import new_version, replace_table, store_once
from tallyspark.sources.tables import read_table


def _sheets(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "order_sheet"), read_table(spark, data_dir, "user_sheet"),
            read_table(spark, data_dir, "user_order_sheet"))


def _model(spark: SparkSession, data_dir: str):
    orders_raw, users_raw, bridge_raw = _sheets(spark, data_dir)
    orders, _ = commerce.load_orders(orders_raw)
    users, _ = commerce.load_users(users_raw)
    return orders, users, commerce.load_bridge(bridge_raw), bridge_raw


def order_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three sheets into typed tables, quarantine key violations, report counts."""
    orders_raw, users_raw, bridge_raw = _sheets(spark, data_dir)
    orders, orders_rej = commerce.load_orders(orders_raw, store_once(commerce.key_groups(orders_raw, "order_id"), "order-keys"))
    users, users_rej = commerce.load_users(users_raw, store_once(commerce.key_groups(users_raw, "user_id"), "user-keys"))
    stored_orders = replace_table(orders, "orders", data_dir)
    stored_users = replace_table(users, "users", data_dir)
    stored_bridge = replace_table(commerce.load_bridge(bridge_raw), "user_orders", data_dir)
    quarantine = (orders_rej.select(F.lit("order_sheet").alias("sheet"), F.col("order_id").alias("key"), "reason",
                                    F.to_json(F.struct(*orders_raw.columns)).alias("row"))
                  .unionByName(users_rej.select(F.lit("user_sheet").alias("sheet"), F.col("user_id").alias("key"),
                                                "reason", F.to_json(F.struct(*users_raw.columns)).alias("row"))))
    stored_q = replace_table(quarantine, "workbook_quarantine", data_dir)
    read_counts = (orders_raw.select(F.lit("order_sheet").alias("sheet"))
                   .unionByName(users_raw.select(F.lit("user_sheet").alias("sheet")))
                   .unionByName(bridge_raw.select(F.lit("user_order_sheet").alias("sheet")))
                   .groupBy("sheet").agg(F.count(F.lit(1)).alias("rows")).withColumn("measure", F.lit("read")))
    loaded = (stored_orders.select(F.lit("order_sheet").alias("sheet"))
              .unionByName(stored_users.select(F.lit("user_sheet").alias("sheet")))
              .unionByName(stored_bridge.select(F.lit("user_order_sheet").alias("sheet")))
              .groupBy("sheet").agg(F.count(F.lit(1)).alias("rows")).withColumn("measure", F.lit("loaded")))
    rejected = stored_q.groupBy("sheet").agg(F.count(F.lit(1)).alias("rows")).withColumn("measure", F.lit("rejected"))
    replace_table(read_counts.unionByName(loaded).unionByName(rejected), "workbook_load_report", data_dir)
    return stored_orders


def order_key_check(spark, data_dir):
    orders_raw, users_raw, _ = _sheets(spark, data_dir)
    return commerce.key_check(orders_raw, "order_sheet", "order_id").unionByName(
        commerce.key_check(users_raw, "user_sheet", "user_id"))


def monthly_sales(spark, data_dir):
    orders, _ = commerce.load_orders(read_table(spark, data_dir, "order_sheet"))
    return commerce.monthly_sales(orders)


def repeat_buyer_share(spark, data_dir):
    return commerce.repeat_buyer_share(read_table(spark, data_dir, "user_sheet"),
                                       read_table(spark, data_dir, "user_order_sheet"))


def registration_conversion(spark, data_dir):
    orders, users, bridge, _ = _model(spark, data_dir)
    return commerce.registration_conversion(orders, users, bridge)


def conversion_within_30_days(spark, data_dir):
    orders, users, bridge, _ = _model(spark, data_dir)
    return commerce.registration_conversion(orders, users, bridge, within_days=30)


def order_user_fact(spark, data_dir):
    orders, users, bridge, _ = _model(spark, data_dir)
    return replace_table(commerce.order_user_fact(orders, users, bridge), "order_user_fact", data_dir)


def link_integrity_report(spark, data_dir):
    orders, users, _, bridge_raw = _model(spark, data_dir)
    return commerce.link_integrity_report(orders, users, bridge_raw)


def orders_before_registration(spark, data_dir):
    orders, users, bridge, _ = _model(spark, data_dir)
    return commerce.orders_before_registration(commerce.order_user_fact(orders, users, bridge))


def acquisition_source_value(spark, data_dir):
    orders, users, bridge, _ = _model(spark, data_dir)
    return commerce.acquisition_source_value(orders, users, bridge)


def order_text_exchange(spark, data_dir):
    """The accepted orders, written as comma-separated text for other systems and read back from it."""
    orders, _ = commerce.load_orders(read_table(spark, data_dir, "order_sheet"))
    return exchange_as_text(orders, new_version(spark, "order_text", data_dir))


def orders_underway(spark, data_dir):
    orders, _ = commerce.load_orders(read_table(spark, data_dir, "order_sheet"))
    return commerce.orders_underway(orders)


def sales_breakdown(spark, data_dir):
    orders, users, bridge, _ = _model(spark, data_dir)
    return commerce.sales_breakdown(orders, users, bridge)
