"""Streaming versions of monthly sales, weekly orders, tasker conversion and corpus loading.

Each ``streaming_*`` function takes ``(spark, data_dir)``, brings the stream
up to date with everything in ``data_dir`` (resuming from saved progress)
and returns the current result.  ``files_per_trigger`` bounds the files of a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import serial_to_date, week_label
from tallyspark.operators import commerce, customers, text
from tallyspark.operators.market import tasker_stats
from tallyspark.streaming.ledger import Ledger, read_or_none, run_until_caught_up, stream_table

FILES = 64


def _keep_sums(stream: DataFrame, ledger: Ledger, key: str, sums_of, mode: str = "append") -> DataFrame | None:
    """Add ``sums_of(batch)``, rows of ``key`` and counts, to the stored sums; return the newest."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        delta, old = sums_of(batch), ledger.result_before(batch_id)
        both = delta if old is None else old.unionByName(delta)
        ledger.write_result(both.groupBy(key).agg(*[F.sum(c).alias(c) for c in delta.columns if c != key]), batch_id)

    run_until_caught_up(stream, ledger, handle, mode)
    return ledger.latest_result()


def order_states(rows: DataFrame) -> DataFrame:
    """What is known of each order that new distinct ``rows`` (order_id, yearmonth, amount, sale) touch.

    ``at`` is the time of the batch that a row came in, alike for all its rows.
    """
    marked = rows.select("order_id", F.struct(F.unix_millis(F.current_timestamp()).alias("at"), "yearmonth", "amount", "sale").alias("row"))
    return marked.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("row.at").cast("decimal(15,0)")).alias("times"),
        F.min("row").alias("first"), F.max("row").alias("last")).withColumn("now", F.unix_millis(F.current_timestamp()))


def order_changes(states: DataFrame) -> DataFrame:
    """What a batch changes: +1 for the first row of an order, -1 when a second one contradicts it."""
    # The clock may have been set back, so a row from before this batch can have either time.
    old = F.when(F.col("first.at") == F.col("now"), F.col("last")).otherwise(F.col("first"))
    all_new = (F.col("first.at") == F.col("now")) & (F.col("last.at") == F.col("now"))
    one_old = ~all_new & (F.col("times") == old["at"] + (F.col("rows") - 1) * F.col("now"))
    sign = F.when(all_new & (F.col("rows") == 1), 1).when(one_old & (F.col("rows") > 1), -1)
    return states.select(old.alias("row"), sign.alias("sign")).where("sign IS NOT NULL AND row.sale").select("row.yearmonth", "row.amount", "sign")


def streaming_monthly_sales(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES) -> DataFrame:
    """Monthly delivered/shipping sales kept current; late rows and conflicting re-exports handled.

    An order counts while all its rows are equal.  A later row with different
    content takes the order out of its month again.
    """
    ledger = Ledger(spark, "monthly_order_sales", data_dir, "order_sheet")
    rows = stream_table(spark, data_dir, "order_sheet", files_per_trigger).where(F.col("order_id").isNotNull()).dropDuplicates()
    states = order_states(rows.select(
        "order_id", F.trunc(serial_to_date("order_date"), "month").alias("yearmonth"), F.col("order_amount").alias("amount"),
        F.coalesce(commerce.is_sale(), F.lit(False)).alias("sale")))

    def sums(batch: DataFrame) -> DataFrame:
        return order_changes(batch).groupBy("yearmonth").agg(
            F.sum("sign").alias("total_volume"), F.coalesce(F.sum(F.col("sign") * F.col("amount")), F.lit(0)).alias("total_value"),
            F.coalesce(F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))), F.lit(0)).alias("with_amount"))

    res = _keep_sums(states, ledger, "yearmonth", sums, "update")
    if res is None:
        return spark.createDataFrame([], "yearmonth date, total_volume bigint, total_value bigint")
    return res.where("total_volume > 0").select("yearmonth", "total_volume",
                                                F.when(F.col("with_amount") > 0, F.col("total_value")).alias("total_value"))


def streaming_weekly_orders(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES) -> DataFrame:
    """Weekly order counts (weeks with orders) kept current; repeats across batches count once."""
    ledger = Ledger(spark, "weekly_orders", data_dir, "customer_orders")
    orders = customers.typed_orders(stream_table(spark, data_dir, "customer_orders", files_per_trigger)).dropDuplicates()
    week = week_label(F.to_date("order_ts")).alias("plot_date")
    res = _keep_sums(orders.where(F.col("order_ts").isNotNull()), ledger, "plot_date",
                     lambda batch: batch.groupBy(week).agg(F.count(F.lit(1)).alias("num_orders")))
    return res if res is not None else spark.createDataFrame([], "plot_date date, num_orders bigint")


def streaming_tasker_conversion(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES) -> DataFrame:
    """Per-tasker shown, hires and conversion kept current; repeats across batches count once."""
    ledger = Ledger(spark, "tasker_conversion", data_dir, "impressions")
    rows = stream_table(spark, data_dir, "impressions", files_per_trigger)
    # A stream compares rows by their bits, and those of -0.0 and 0.0 differ; the sum makes both 0.0.
    shown = rows.withColumn("hourly_rate", F.col("hourly_rate") + F.lit(0.0)).dropDuplicates()
    res = _keep_sums(shown, ledger, "tasker_id", lambda batch: tasker_stats(batch, distinct=True).select("tasker_id", "shown", "hires"))
    if res is None:
        return spark.createDataFrame([], "tasker_id bigint, shown bigint, hires bigint, conversion_pct double")
    return res.withColumn("conversion_pct", F.lit(100.0) * F.col("hires") / F.col("shown"))


def streaming_corpus_load(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES) -> DataFrame:
    """Posts parsed as their files arrive, each file once; labels ranked over all topics seen."""
    ledger = Ledger(spark, "corpus_load", data_dir, "news_posts")
    posts_path = f"{ledger.root}/posts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        text.parse_posts(batch).write.mode("overwrite").parquet(f"{posts_path}/batch_id={batch_id}")

    run_until_caught_up(stream_table(spark, data_dir, "news_posts", files_per_trigger).dropDuplicates(["post_id"]), ledger, handle)
    posts = read_or_none(spark, posts_path)
    if posts is None:
        return spark.createDataFrame([], "post_id bigint, split string, topic string, label int, body string, "
                                         "header_found boolean")
    return posts.join(text.topic_labels(posts), "topic").select("post_id", "split", "topic", "label", "body", "header_found")
