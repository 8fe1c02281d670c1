"""Explicit schemas of the raw tables and typed readers.

Reading under a declared schema keeps the scan column-pruned and lets
predicates reach the Parquet reader; nothing is inferred at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUBSCRIBER_MONTHS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("subscription_month", T.DateType()),
    T.StructField("month_of", T.DateType()),
    T.StructField("new_subscriber", T.IntegerType()),
    T.StructField("open_subscriber", T.IntegerType()),
    T.StructField("net_attrition", T.IntegerType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("product", T.StringType()),
    T.StructField("signup_type", T.StringType()),
    T.StructField("channel", T.StringType()),
])

ORDER_SHEET = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("order_amount", T.LongType()),
    T.StructField("order_date", T.DoubleType()),
    T.StructField("delivery_date", T.DoubleType()),
])

USER_SHEET = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("date_registered", T.DoubleType()),
])

USER_ORDER_SHEET = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
])

IMPRESSIONS = T.StructType([
    T.StructField("recommendation_id", T.LongType()),
    T.StructField("tasker_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("hourly_rate", T.DoubleType()),
    T.StructField("num_completed_tasks", T.IntegerType()),
    T.StructField("hired", T.IntegerType()),
    T.StructField("category", T.StringType()),
])

CUSTOMER_ORDERS_RAW = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
])

NEWS_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS = {
    "subscriber_months": SUBSCRIBER_MONTHS,
    "order_sheet": ORDER_SHEET,
    "user_sheet": USER_SHEET,
    "user_order_sheet": USER_ORDER_SHEET,
    "impressions": IMPRESSIONS,
    "customer_orders": CUSTOMER_ORDERS_RAW,
    "news_posts": NEWS_POSTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False,
                   **options: str) -> DataFrame:
    """Read CSV files with a header line under ``schema``; a value that doesn't fit its type fails the job.

    An empty field is null and a quoted empty field is an empty text.  Quotes
    within quotes are doubled.  ``multi_line`` allows line breaks inside quotes;
    each file is then read by one task.  ``options`` go to Spark's CSV reader.
    """
    settings = {"header": True, "enforceSchema": False, "mode": "FAILFAST", "escape": '"', "multiLine": multi_line}
    return spark.read.schema(schema).options(**(settings | options)).csv(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
