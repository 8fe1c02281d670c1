"""Order workbook model: orders, users and the user-order bridge.

The sheets declare a primary key that the export does not enforce.  The
key rule used throughout: rows with a null key are rejected, exact copies
count once, and a key still carried by differing rows is rejected as a
whole.  It is computed with a single aggregation per key (min and max of
the row struct agree exactly when the key has one distinct row), which
combines map-side and needs no window or self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import serial_to_date
from tallyspark.plans.spelling import relabel, with_norm
from tallyspark.sources.sinks import store_once

DELIVERED_OR_SHIPPING = ["order: delivered", "order: shipping"]
RETURNED = "order: returned"


def _status(col: str = "status"):
    return F.lower(F.trim(F.col(col)))


def key_groups(df: DataFrame, key: str) -> DataFrame:
    """One row per key with the least and the greatest of its rows, which are equal if all are."""
    rest = F.struct(*[c for c in df.columns if c != key])
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(rest).alias("_lo"), F.max(rest).alias("_hi"))


def accept_by_key(df: DataFrame, key: str, groups: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted: one row per valid key, rejected rows with ``reason``).

    ``groups`` is a stored result of :func:`key_groups`, for callers that use both parts.
    """
    g = key_groups(df, key) if groups is None else groups
    ok = F.col("_lo").eqNullSafe(F.col("_hi"))
    accepted = g.where(ok).select(key, "_lo.*").select(*df.columns)
    conflicting = g.where(~ok).select(key)
    rejected = (df.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
                .unionByName(df.join(conflicting, key, "left_semi").withColumn("reason", F.lit("conflicting_key"))))
    return accepted, rejected


def load_orders(order_sheet: DataFrame, groups: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed orders (serial dates -> dates) and rejected rows."""
    acc, rej = accept_by_key(order_sheet, "order_id", groups)
    typed = acc.select("order_id", "status", "product_type", "region_name", "order_amount",
                       serial_to_date("order_date").alias("order_date"),
                       serial_to_date("delivery_date").alias("delivery_date"))
    return typed, rej


def load_users(user_sheet: DataFrame, groups: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    acc, rej = accept_by_key(user_sheet, "user_id", groups)
    return acc.select("user_id", "source", serial_to_date("date_registered").alias("date_registered")), rej


def load_bridge(user_order_sheet: DataFrame) -> DataFrame:
    return user_order_sheet.select("order_id", "user_id").distinct()


def key_check(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Row count, null keys, keys on several rows and keys on differing rows."""
    rest = [c for c in df.columns if c != key]
    per_key = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*rest)).alias("_lo"),
                                   F.max(F.struct(*rest)).alias("_hi")))
    return per_key.agg(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
        F.sum("_n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_n") >= 2), True)).alias("duplicated_keys"),
        F.count(F.when(F.col(key).isNotNull() & ~F.col("_lo").eqNullSafe(F.col("_hi")), True)).alias("conflicting_keys"))


def is_sale(statuses=DELIVERED_OR_SHIPPING):
    """Column: whether an order's status is one of ``statuses``, compared trimmed and in lower case."""
    return _status().isin(list(statuses))


def monthly_sales(orders: DataFrame, statuses=DELIVERED_OR_SHIPPING) -> DataFrame:
    """Order count and value per calendar month for the given statuses."""
    return (orders.where(is_sale(statuses))
            .groupBy(F.trunc("order_date", "month").alias("yearmonth"))
            .agg(F.count(F.lit(1)).alias("total_volume"), F.sum("order_amount").alias("total_value")))


def repeat_buyer_share(user_sheet: DataFrame, bridge: DataFrame) -> DataFrame:
    """Percentage of registered users linked to two or more distinct orders (0 when none)."""
    users = user_sheet.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    per_user = bridge.select("user_id", "order_id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("_orders"))
    joined = users.join(per_user, "user_id", "left")
    return joined.agg(F.coalesce(
        F.lit(100.0) * F.count(F.when(F.col("_orders") >= 2, True)) / F.count(F.lit(1)),
        F.lit(0.0)).alias("proportion"))


def order_user_fact(orders: DataFrame, users: DataFrame, bridge: DataFrame) -> DataFrame:
    """One row per (order, user) link whose order and user both exist."""
    return (bridge.join(orders, "order_id").join(users, "user_id")
            .select("order_id", "user_id", "status", "order_amount", "order_date", "delivery_date", "source",
                    F.col("date_registered").alias("registration_date"),
                    F.datediff("order_date", "date_registered").alias("days_to_order")))


def registration_conversion(orders: DataFrame, users: DataFrame, bridge: DataFrame,
                            within_days: int | None = None) -> DataFrame:
    """Per registration month: non-returned order links per 100 registrations, and users who ordered.

    ``within_days`` keeps only orders placed from the registration date up to
    that many days later (both ends included).
    """
    pairs = order_user_fact(orders, users, bridge).where(_status() != RETURNED)
    if within_days is not None:
        pairs = pairs.where(F.col("order_date").between(
            F.col("registration_date"), F.date_add("registration_date", within_days)))
    month = F.trunc("registration_date", "month").alias("yearmonth")
    conv = pairs.groupBy(month).agg(F.count(F.lit(1)).alias("_pairs"),
                                    F.count_distinct("user_id").alias("_users"))
    regs = users.groupBy(F.trunc("date_registered", "month").alias("yearmonth")).agg(
        F.count(F.lit(1)).alias("registrations"))
    return conv.join(regs, "yearmonth").select(
        "yearmonth", "registrations",
        (F.lit(100.0) * F.col("_pairs") / F.col("registrations")).alias("conversion_rate"),
        (F.lit(100.0) * F.col("_users") / F.col("registrations")).alias("user_conversion_rate"))


def link_integrity_report(orders: DataFrame, users: DataFrame, user_order_sheet: DataFrame) -> DataFrame:
    """Counts of bridge rows and orders that break the links between the three sheets."""
    raw = user_order_sheet.select("order_id", "user_id")
    pairs = raw.groupBy("order_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    order_ids = orders.select("order_id")
    user_ids = users.select("user_id")
    linked = pairs.select("order_id").distinct()
    checks = [
        pairs.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("count"))
        .select(F.lit("repeated_link_rows").alias("check_name"), "count"),
        pairs.join(order_ids, "order_id", "left_anti").agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit("link_unknown_order").alias("check_name"), "count"),
        pairs.join(user_ids, "user_id", "left_anti").agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit("link_unknown_user").alias("check_name"), "count"),
        order_ids.join(linked, "order_id", "left_anti").agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit("order_without_link").alias("check_name"), "count"),
        pairs.join(order_ids, "order_id", "left_semi").groupBy("order_id").agg(F.count(F.lit(1)).alias("_u"))
        .agg(F.count(F.when(F.col("_u") >= 2, True)).alias("count"))
        .select(F.lit("order_many_users").alias("check_name"), "count"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def orders_before_registration(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date") < F.col("registration_date")).select(
        "order_id", "user_id", "order_date", "registration_date",
        F.datediff("registration_date", "order_date").alias("days_early"))


def acquisition_source_value(orders: DataFrame, users: DataFrame, bridge: DataFrame) -> DataFrame:
    """What the registrations from each source are worth: buyers, sales, sales value and share returned."""
    sale, back = is_sale(), _status() == RETURNED
    per_user = (bridge.join(orders.select("order_id", "status", "order_amount"), "order_id").groupBy("user_id")
                .agg(F.count_if(sale).alias("sales"), F.count_if(back).alias("returns"),
                     F.sum(F.when(sale, F.col("order_amount"))).alias("amount")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    sources = (with_norm(users, "source").join(per_user, "user_id", "left").groupBy("source__n")
               .agg(F.count(F.lit(1)).alias("registrations"), F.count_if(F.col("sales") > 0).alias("buyers"),
                    total("sales").alias("sales"), total("amount").alias("sales_value"), total("returns").alias("returns")))
    return relabel(sources, users, "source").select(
        "source", "registrations", "buyers", "sales", "sales_value",
        F.try_divide("returns", F.col("sales") + F.col("returns")).alias("returned_share"),
        (F.col("sales_value") / F.col("registrations")).alias("value_per_registration"))


def orders_underway(orders: DataFrame) -> DataFrame:
    """Orders placed but not yet delivered on each day in each region, their value and the age of the oldest.

    Orders are first counted by region, order date and delivery date.  From
    there on the work depends on the length of the calendar, not on the
    number of orders: each count adds to its first day and is taken off on
    the day of delivery, and running sums give the days between.
    """
    waiting = _status().isin("order: shipping", "order: processing")
    until = F.coalesce("delivery_date", F.when(waiting, F.lit("9999-12-31").cast("date")))
    spans = store_once(orders.groupBy("region_name", "order_date", until.alias("until"))
                       .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("order_amount"), F.lit(0)).alias("amount")), "order-spans")
    span = spans.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    none = F.lit(0).cast("long")
    calendar = spans.select("region_name").distinct().select("region_name", F.explode(F.sequence(
        span.select("first").scalar(), span.select("last").scalar())).alias("day"), none.alias("n"), none.alias("amount"),
        F.lit(None).cast("date").alias("until"))
    changes = spans.where(F.col("until") > F.col("order_date")).select("region_name", F.inline(F.array(
        F.struct(F.col("order_date").alias("day"), "n", "amount", "until"),
        F.struct(F.col("until").alias("day"), (-F.col("n")).alias("n"), (-F.col("amount")).alias("amount"),
                 F.lit(None).cast("date").alias("until")))))
    days = calendar.unionByName(changes).groupBy("region_name", "day").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.max("until").alias("until"))
    by_day = Window.partitionBy("region_name").orderBy("day")
    # A day's orders become the oldest ones once all earlier orders are delivered, if some of them are still underway then.
    earlier = F.max("until").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("earlier", F.coalesce(earlier, "day"))
    leads = F.when(F.col("until") > F.col("earlier"), F.greatest("earlier", "day"))
    marked = (days.select("region_name", F.inline(F.array(
        F.struct("day", "n", "amount", F.lit(None).cast("date").alias("oldest")),
        F.struct(leads.alias("day"), none.alias("n"), none.alias("amount"), F.col("day").alias("oldest")))))
        .where(F.col("day") <= span.select("last").scalar())
        .groupBy("region_name", "day").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.max("oldest").alias("oldest")))
    totals = marked.select("day", "region_name", F.sum("n").over(by_day).alias("orders"), F.sum("amount").over(by_day).alias("order_value"),
                           F.last("oldest", ignorenulls=True).over(by_day).alias("oldest"))
    return totals.select("day", "region_name", "orders", "order_value",
                         F.when(F.col("orders") > 0, F.datediff("day", "oldest")).alias("oldest_days"))


def sales_breakdown(orders: DataFrame, users: DataFrame, bridge: DataFrame) -> DataFrame:
    """Sales by product, region and the buyer's source, with subtotals for every combination of the three.

    An order whose users came from different sources has none.  Subtotals are
    taken from the finest split, which no longer grows with the orders.
    """
    source = F.when((F.min("source__n") == F.max("source__n")) & (F.count("source__n") == F.count(F.lit(1))), F.min("source__n"))
    sources = bridge.join(with_norm(users, "source"), "user_id").groupBy("order_id").agg(source.alias("source__n"))
    keys = ["product_type__n", "region_name__n", "source__n"]
    finest = store_once(
        with_norm(orders.where(is_sale()), "product_type", "region_name").join(sources, "order_id", "left").groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("order_amount"), F.lit(0)).alias("amount")), "sales-cells")
    total = finest.agg(F.sum("amount").alias("amount")).scalar()
    cells = finest.cube(*keys).agg(
        *[(F.grouping(k) == 0).alias(by) for k, by in zip(keys, ["by_product", "by_region", "by_source"])],
        F.sum("n").alias("sales"), F.sum("amount").alias("sales_value")).withColumn("value_share", F.try_divide("sales_value", total))
    named = relabel(relabel(cells, orders, "product_type", "region_name"), users, "source")
    return named.select("by_product", "by_region", "by_source", "product_type", "region_name", "source", "sales", "sales_value", "value_share")
