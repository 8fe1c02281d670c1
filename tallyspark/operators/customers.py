"""Customer order table: quality checks, customer view and weekly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import week_label
from tallyspark.plans.ranks import cumulative_before
from tallyspark.sources.sinks import store_once


def typed_orders(raw: DataFrame) -> DataFrame:
    """Order times as session-zone timestamps (the export stores local wall-clock times)."""
    return raw.select("customer_id", "gender", F.col("order_ts").cast("timestamp").alias("order_ts"), "value")


def judge_rows(orders: DataFrame) -> DataFrame:
    """Distinct rows with ``copies`` and ``reason``, which is null for accepted rows."""
    reason = (F.when(F.col("order_ts").isNull(), "null_order_ts")
              .when(F.col("value").isNull(), "null_value")
              .when(~F.coalesce(F.col("gender").isin(0, 1), F.lit(False)), "bad_gender"))
    return orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("reason", reason)


def gender_consistency(orders: DataFrame) -> DataFrame:
    """Customers recorded with two or more distinct genders."""
    return (orders.groupBy("customer_id")
            .agg(F.count_distinct("gender").alias("genders"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("genders") >= 2))


def dataset_span(orders: DataFrame) -> DataFrame:
    """Customers, rows, distinct rows and the first and last order time (one row)."""
    rows = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_n"))
    return rows.agg(
        F.count_distinct("customer_id").alias("customers"), F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_orders"), F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"))


def customer_view(orders: DataFrame) -> DataFrame:
    """Per customer: largest gender value, most recent order time, number of distinct orders."""
    return (orders.dropDuplicates().groupBy("customer_id")
            .agg(F.max("gender").alias("gender"), F.max("order_ts").alias("most_recent_order_ts"),
                 F.count("order_ts").alias("order_count")))


def first_customers(view: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` smallest customer ids of the view (a top-k, planned as TakeOrderedAndProject)."""
    return view.orderBy("customer_id").limit(n)


def weekly_orders(orders: DataFrame) -> DataFrame:
    """Orders per Monday-to-Sunday week labelled by the Sunday before it; empty weeks are 0."""
    weeks = (orders.dropDuplicates().where(F.col("order_ts").isNotNull())
             .select(week_label(F.to_date("order_ts")).alias("plot_date")))
    counts = weeks.groupBy("plot_date").agg(F.count(F.lit(1)).alias("num_orders"))
    span = counts.agg(F.min("plot_date").alias("lo"), F.max("plot_date").alias("hi"))
    spine = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("plot_date"))
    return spine.join(counts, "plot_date", "left").select("plot_date", F.coalesce("num_orders", F.lit(0)).alias("num_orders"))


def interorder_gaps(orders: DataFrame) -> DataFrame:
    """Days between consecutive orders of each customer; repeated rows count once.

    Orders are first counted by date, so a customer's window holds one row per
    day at most; several orders on a day are gaps of 0.
    """
    days = (orders.distinct().groupBy("customer_id", F.to_date("order_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("gender").alias("gender")))
    dated = F.col("day").isNotNull()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    days = days.withColumn("next_gap", F.when(dated, F.date_diff(following, "day")))
    parts = days.select("customer_id", "gender", "day", F.inline(F.array(
        F.struct(F.col("n").alias("orders"), F.when(dated & (F.col("n") > 1), F.lit(0)).alias("gap"), (F.col("n") - 1).alias("times")),
        F.struct(F.lit(0).cast("long").alias("orders"), F.col("next_gap").alias("gap"), F.lit(1).cast("long").alias("times")))))
    gap, times = F.col("gap").cast("long"), F.when(F.col("gap").isNotNull(), F.col("times"))
    sums = parts.groupBy("customer_id").agg(
        F.max("gender").alias("gender"), F.sum("orders").alias("order_count"), F.min("gap").alias("min_gap"),
        F.percentile("gap", F.lit(0.5), F.col("times")).alias("median_gap"), F.max("gap").alias("max_gap"),
        F.sum(times).alias("g"), F.sum(gap * times).alias("s"), F.sum(gap * gap * times).alias("q"), F.max("day").alias("last"))
    g, s, q = F.col("g").cast("double"), F.col("s").cast("double"), F.col("q").cast("double")
    latest = orders.agg(F.to_date(F.max("order_ts"))).scalar()
    return sums.select("customer_id", "gender", "order_count", "min_gap", "median_gap", (s / g).alias("mean_gap"), "max_gap",
                       F.sqrt(F.try_divide(g * q - s * s, g * (g - 1))).alias("std_gap"),
                       F.date_diff(latest, "last").alias("days_since_last"))


def rfm_segments(orders: DataFrame, levels: int = 5) -> DataFrame:
    """Scores from 1 to ``levels`` for how recently, how often and for how much each customer ordered.

    A score is 1 + floor(levels * share of customers that are strictly worse),
    so equal customers get equal scores.  The shares come from running counts
    over the different values; what goes back to the customers is the least
    value of each score, ``3 * levels`` numbers at most.
    """
    latest = orders.agg(F.to_date(F.max("order_ts"))).scalar()
    customers = store_once(orders.distinct().groupBy("customer_id").agg(
        F.date_diff(latest, F.to_date(F.max("order_ts"))).alias("recency_days"), F.count(F.lit(1)).alias("order_count"),
        F.round(F.sum("value"), 2).alias("total_value")), "customer-measures")
    measures = {"recency": -F.col("recency_days").cast("double"), "frequency": F.col("order_count").cast("double"),
                "value": F.col("total_value")}
    counts = (customers.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), c.alias("v")) for m, c in measures.items()])))
              .groupBy("measure", "v").agg(F.count(F.lit(1)).alias("n")))
    everyone = customers.agg(F.count(F.lit(1))).scalar()
    score = (F.lit(1) + F.floor(F.lit(levels) * F.col("before_n") / everyone)).cast("int")
    steps = (cumulative_before(counts, "v", ["n"], ["measure"]).groupBy("measure", score.alias("score"))
             .agg(F.min("v").alias("least")).agg(F.collect_list(F.struct("measure", "score", "least"))).scalar())
    reached = lambda m, v: F.array_max(F.transform(
        F.filter("_steps", lambda s: (s["measure"] == m) & (s["least"] <= v)), lambda s: s["score"]))
    scores = [f"{m}_score" for m in measures]
    return (customers.withColumn("_steps", steps).withColumns({s: reached(m, measures[m]) for s, m in zip(scores, measures)})
            .drop("_steps").withColumn("segment", F.concat(*[F.col(s).cast("string") for s in scores])))
