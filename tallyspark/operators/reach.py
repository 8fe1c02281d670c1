"""Distinct subscribers over any span of months, from one stored summary per month.

A summary is a theta sketch of the month's open customers: an even sample of
their hashed ids.  Sketches can be united and intersected, so questions about
several months need neither the panel nor a new count.  With 2^13 ids the
standard error is about 1.1 %, and smaller sets are counted exactly.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.sources.sinks import store_once

SUMMARY = "month_of date, digest string, customers binary"


def month_summaries(panel: DataFrame, folder: str, lg_k: int = 13) -> DataFrame:
    """(month_of, customers) for each month of ``panel``, from the summaries kept in ``folder``.

    A summary is kept under a digest of the month's rows.  Only months that
    are new or have changed are summarised and added; the others stay as they are.
    """
    spark = panel.sparkSession
    rows = panel.where(F.col("month_of").isNotNull()).select("month_of", "customer_id", (F.col("open_subscriber") == 1).alias("open"))
    # Sums of hashes don't depend on the order of rows.
    digests = store_once(rows.groupBy("month_of").agg(F.concat_ws("-", F.count(F.lit(1)), F.sum(
        F.xxhash64("customer_id", "open").cast("decimal(38,0)")), F.lit(lg_k)).alias("digest")), "month-digests")
    try:
        kept = spark.read.schema(SUMMARY).parquet(folder)
        missing = digests.join(kept, ["month_of", "digest"], "left_anti")
    except AnalysisException as absent:
        if absent.getCondition() != "PATH_NOT_FOUND":
            raise
        kept, missing = None, digests
    missing = store_once(missing, "new-months")
    if kept is None or not missing.isEmpty():
        customers = F.theta_sketch_agg(F.when(F.col("open"), F.col("customer_id")), lg_k)
        (rows.join(F.broadcast(missing), "month_of")  # one short row per month
         .groupBy("month_of", "digest").agg(customers.alias("customers")).write.mode("append").parquet(folder))
    kept = spark.read.schema(SUMMARY).parquet(folder)
    return kept.join(digests, ["month_of", "digest"]).groupBy("month_of").agg(F.any_value("customers").alias("customers"))


def reach(summaries: DataFrame) -> DataFrame:
    """For each pair of months: customers open at any time from one to the other, and those open in both.

    There is one row per month, so the pairs depend on the calendar alone.
    """
    start = summaries.select(F.col("month_of").alias("from_month"), F.col("customers").alias("first"))
    end = summaries.select(F.col("month_of").alias("to_month"), F.col("customers").alias("last"))
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    pairs = start.join(end, F.col("from_month") <= F.col("to_month")).select(
        "from_month", "to_month", "last", size(F.theta_intersection("first", "last")).alias("kept"))
    so_far = Window.partitionBy("from_month").orderBy("to_month")
    return pairs.select("from_month", "to_month", size(F.theta_union_agg("last").over(so_far)).alias("reached"), "kept")
