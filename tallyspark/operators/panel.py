"""Subscriber-month panel: acquisition mix, churn, lifetime, revenue profiles, checks.

Input is a panel with one row per customer per month (``subscriber_months``
columns).  Text keys (channel, signup type, product) are grouped trimmed and
case-blind and shown in their most common trimmed spelling.  "Paying" means
``open_subscriber = 1 or revenue > 0``.  Distinct counts use the two-level
plan of :mod:`tallyspark.plans.distinct` (one row per group and customer
first), so no Expand multiplies the panel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_index, month_offset
from tallyspark.functions.text import norm
from tallyspark.plans.distinct import distinct_counts
from tallyspark.plans.spelling import relabel, with_norm
from tallyspark.sources.sinks import store_once

PRODUCTS = {"simple_start": "simple start", "essentials": "essentials", "plus": "plus"}
SIGNUP_TYPES = {"appstore": "appstore", "buy_now": "buy now", "retail": "retail", "trial": "trial",
                "wholesale": "wholesale"}
PANEL_COLUMNS = ["customer_id", "subscription_month", "month_of", "new_subscriber", "open_subscriber",
                 "net_attrition", "revenue", "product", "signup_type", "channel"]


def paying(df: DataFrame | None = None):
    return (F.col("open_subscriber") == 1) | (F.coalesce(F.col("revenue"), F.lit(0.0)) > 0)


def _date(d: str | dt.date) -> F.Column:
    return F.lit(str(d)).cast("date")


def _new_rows(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("new_subscriber") == 1)


def _pivot_counts(rows: DataFrame, group_cols: Sequence[str], col: str, values: dict[str, str]) -> DataFrame:
    """Distinct customers per group whose row has ``norm(col)`` equal to each value."""
    conds = {name: norm(col) == v for name, v in values.items()}
    return distinct_counts(rows, group_cols, conds)


# ---------------------------------------------------------------- acquisition

def acquisition_by_channel(panel: DataFrame) -> DataFrame:
    """New subscribers (distinct customers) per month and acquisition channel."""
    rows = with_norm(_new_rows(panel), "channel")
    agg = rows.groupBy("month_of", "channel__n").agg(F.count_distinct("customer_id").alias("new_subscriptions"))
    return relabel(agg, rows, "channel").select("month_of", "channel", "new_subscriptions")


def acquisition_by_signup_type(panel: DataFrame) -> DataFrame:
    """New subscribers per month, one column per signup type."""
    return _pivot_counts(_new_rows(panel), ["month_of"], "signup_type", SIGNUP_TYPES) \
        .select("month_of", *SIGNUP_TYPES)


def first_product_by_month(panel: DataFrame) -> DataFrame:
    """New subscribers per month split by the product taken at subscription."""
    return _pivot_counts(_new_rows(panel), ["month_of"], "product", PRODUCTS).select("month_of", *PRODUCTS)


def product_share_for_signup(panel: DataFrame, signup_type: str = "Wholesale", product: str = "Plus") -> DataFrame:
    """Monthly product mix of one signup type's new subscribers and the share of one product."""
    rows = _new_rows(panel).where(norm("signup_type") == signup_type.strip().lower())
    mix = _pivot_counts(rows, ["month_of"], "product", PRODUCTS)
    total = F.col("simple_start") + F.col("essentials") + F.col("plus")
    target = [k for k, v in PRODUCTS.items() if v == product.strip().lower()][0]
    return mix.select("month_of", *PRODUCTS,
                      F.when(total == 0, None).otherwise(F.lit(100.0) * F.col(target) / total).alias(f"pct_{target}"))


def first_product_totals(panel: DataFrame) -> DataFrame:
    """Distinct new subscribers by product over the whole panel (one row)."""
    rows = _new_rows(panel).select("customer_id", norm("product").alias("p")).distinct()
    return rows.agg(*[F.count(F.when(F.col("p") == v, True)).alias(k) for k, v in PRODUCTS.items()])


def new_subs_for_product_by_channel(panel: DataFrame, product: str = "Plus") -> DataFrame:
    """New subscribers of one product per acquisition channel."""
    rows = with_norm(_new_rows(panel).where(norm("product") == product.strip().lower()), "channel")
    agg = rows.groupBy("channel__n").agg(F.count_distinct("customer_id").alias("new_customers"))
    return relabel(agg, rows, "channel").select("channel", F.lit(product).alias("product"), "new_customers")


def early_cohort_mix(panel: DataFrame, cutoff: str | dt.date = "2016-12-01") -> DataFrame:
    """New subscribers acquired before ``cutoff`` by product and signup type."""
    rows = with_norm(_new_rows(panel).where(F.col("subscription_month") < _date(cutoff)), "product", "signup_type")
    agg = rows.groupBy("product__n", "signup_type__n").agg(F.count_distinct("customer_id").alias("new_customers"))
    return relabel(agg, rows, "product", "signup_type").select("product", "signup_type", "new_customers")


def _top_per(rows: DataFrame, outer: str, inner: str) -> DataFrame:
    """For each ``outer`` group, the ``inner`` value with most distinct new customers (ties: smallest)."""
    rows = with_norm(rows, outer, inner)
    agg = rows.groupBy(f"{outer}__n", f"{inner}__n").agg(F.count_distinct("customer_id").alias("new_customers"))
    labelled = relabel(agg, rows, outer, inner)
    best = labelled.groupBy(outer).agg(
        F.min(F.struct((-F.col("new_customers")).alias("k"), F.col(inner).alias("v"))).alias("b"))
    return best.select(outer, F.col("b.v").alias(inner), (-F.col("b.k")).alias("new_customers"))


def top_channel_per_product(panel: DataFrame, cutoff: str | dt.date = "2016-12-01") -> DataFrame:
    """Channel that brought the most customers acquired before ``cutoff``, per product."""
    rows = _new_rows(panel).where((F.col("subscription_month") < _date(cutoff)) & F.col("channel").isNotNull())
    return _top_per(rows, "product", "channel").select("product", "channel", "new_customers")


def top_product_per_channel(panel: DataFrame) -> DataFrame:
    """Product most often taken by new subscribers in each channel."""
    rows = _new_rows(panel).where(F.col("channel").isNotNull())
    return _top_per(rows, "channel", "product").select("channel", "product", "new_customers")


def channel_signup_matrix(panel: DataFrame) -> DataFrame:
    """New subscribers per channel, one column per signup type."""
    rows = with_norm(_new_rows(panel), "channel")
    agg = _pivot_counts(rows, ["channel__n"], "signup_type", SIGNUP_TYPES)
    return relabel(agg, rows, "channel").select("channel", *SIGNUP_TYPES)


def product_pivot_for_channel(panel: DataFrame, channel: str = "Acct Assisted Sales") -> DataFrame:
    """New subscribers per month and product within one channel."""
    rows = _new_rows(panel).where(norm("channel") == channel.strip().lower())
    return _pivot_counts(rows, ["month_of"], "product", PRODUCTS).select("month_of", *PRODUCTS)


def new_subs_by_channel_signup(panel: DataFrame) -> DataFrame:
    """New subscribers per channel and signup type."""
    rows = with_norm(_new_rows(panel), "channel", "signup_type")
    agg = rows.groupBy("channel__n", "signup_type__n").agg(F.count_distinct("customer_id").alias("new_customers"))
    return relabel(agg, rows, "channel", "signup_type").select("channel", "signup_type", "new_customers")


# ---------------------------------------------------------------- migration and churn

def product_migration(panel: DataFrame) -> DataFrame:
    """Moves from the product taken at acquisition into each other product later on.

    The acquisition row is the earliest new-subscriber month (smallest product
    name on ties); a move is a later row in a different product.  One
    aggregate per customer replaces the theta self-join of the naive form.
    """
    acq = (_new_rows(panel).groupBy("customer_id")
           .agg(F.min(F.struct("month_of", F.col("product").isNull(), norm("product").alias("name"), "product")).alias("a"))
           .select("customer_id", F.col("a.month_of").alias("acq_month"), F.col("a.product").alias("start_product")))
    moves = (panel.select("customer_id", "month_of", norm("product").alias("p"))
             .join(acq, "customer_id")
             .where((F.col("month_of") > F.col("acq_month")) & (F.col("p") != norm("start_product")))
             .select("customer_id", norm("start_product").alias("product__n"), "p").distinct())
    agg = moves.groupBy("product__n").agg(
        F.count(F.lit(1)).alias("total_customers"),
        *[F.count(F.when(F.col("p") == v, True)).alias(f"{k.replace('_', '')}_changed_customers")
          for k, v in PRODUCTS.items()])
    starts = acq.select(F.col("start_product").alias("product"))
    return relabel(agg, starts, "product").select(
        "product", "total_customers", "simplestart_changed_customers", "essentials_changed_customers",
        "plus_changed_customers")


def churn_by(panel: DataFrame, dims: Sequence[str] = ("product",), net: bool = False) -> DataFrame:
    """Ever-customers and churners per group; ``net`` subtracts resubscribers."""
    dims = list(dims)
    rows = with_norm(panel, *dims)
    ever = (F.col("open_subscriber") == 1) | (F.coalesce(F.col("revenue"), F.lit(0.0)) > 0) | (F.col("new_subscriber") == 1)
    conds = {"total_customers": ever, "churned": F.col("net_attrition") == -1}
    if net:
        conds["resubscribed"] = F.col("net_attrition") == 1
    agg = distinct_counts(rows, [f"{d}__n" for d in dims], conds)
    attrited = F.col("churned") - F.col("resubscribed") if net else F.col("churned")
    agg = agg.select(*[f"{d}__n" for d in dims], "total_customers", attrited.alias("attrited"))
    return relabel(agg, rows, *dims).select(*dims, "total_customers", "attrited")


def lifetime_by_product(panel: DataFrame) -> DataFrame:
    """Lifetime in months from subscription to last cancellation, for customers that ended cancelled."""
    qual = (panel.groupBy("customer_id")
            .agg(F.sum("net_attrition").alias("net"), F.sum("open_subscriber").alias("opens"))
            .where((F.col("net") == -1) & (F.col("opens") > 0)).select("customer_id"))
    pairs = (panel.join(qual, "customer_id", "left_semi")
             .groupBy("customer_id", "product")
             .agg(F.min("subscription_month").alias("start"),
                  F.max(F.when(F.col("net_attrition") == -1, F.col("month_of"))).alias("last"))
             .where(F.col("last").isNotNull())
             .withColumn("months", month_offset("last", "start")))
    return pairs.groupBy("product").agg(
        F.avg("months").alias("avg_months_life"),
        F.min("months").cast("int").alias("min_months_life"),
        F.max("months").cast("int").alias("max_months_life"))


def product_usage_trend(panel: DataFrame) -> DataFrame:
    """Monthly users and revenue per product among active rows."""
    active = panel.where((F.col("open_subscriber") == 1) | (F.coalesce(F.col("revenue"), F.lit(0.0)) > 0)
                         | (F.col("net_attrition") != 0))
    per = (active.groupBy("month_of", norm("product").alias("p"), "customer_id")
           .agg(F.sum("revenue").alias("rev")))
    aggs = [F.count(F.when(F.col("p") == v, True)).alias(f"{k}_users") for k, v in PRODUCTS.items()]
    aggs += [F.coalesce(F.sum(F.when(F.col("p") == v, F.col("rev"))), F.lit(0.0)).alias(f"{k}_revenue")
             for k, v in PRODUCTS.items()]
    return per.groupBy("month_of").agg(*aggs)


def winback_by_signup_type(panel: DataFrame) -> DataFrame:
    """Per signup type: eligible (ever open) customers that cancelled and that came back."""
    eligible = (panel.groupBy("customer_id").agg(F.sum("open_subscriber").alias("o"))
                .where(F.col("o") >= 1).select("customer_id"))
    rows = with_norm(panel.join(eligible, "customer_id", "left_semi"), "signup_type")
    agg = distinct_counts(rows, ["signup_type__n"], {"churned": F.col("net_attrition") == -1,
                                                      "returned": F.col("net_attrition") == 1})
    agg = agg.where((F.col("churned") > 0) | (F.col("returned") > 0))
    return relabel(agg, rows, "signup_type").select("signup_type", "churned", "returned")


# ---------------------------------------------------------------- checks and lists

def open_customers_by_month(panel: DataFrame) -> DataFrame:
    return (panel.where(F.col("open_subscriber") == 1).groupBy("month_of")
            .agg(F.count_distinct("customer_id").alias("open_customers")))


def pre_subscription_rows(panel: DataFrame, signup_type: str | None = None) -> DataFrame:
    """Rows dated before the customer's subscription month (trial months and the like)."""
    out = panel.where(F.col("subscription_month") > F.col("month_of"))
    if signup_type is not None:
        out = out.where(norm("signup_type") == signup_type.strip().lower())
    return out.select(*PANEL_COLUMNS)


def revenue_after_single_churn(panel: DataFrame, pivot: str | dt.date = "2017-01-01") -> DataFrame:
    """Customers with exactly one cancellation before ``pivot``, paid after it and never cancelled again."""
    p = _date(pivot)
    g = panel.groupBy("customer_id").agg(
        F.count(F.when((F.col("net_attrition") == -1) & (F.col("month_of") < p), True)).alias("before"),
        F.sum(F.when(F.col("month_of") > p, F.col("revenue"))).alias("revenue_after"),
        F.count(F.when((F.col("net_attrition") == -1) & (F.col("month_of") > p), True)).alias("after"))
    return g.where((F.col("before") == 1) & (F.col("revenue_after") > 0) & (F.col("after") == 0)) \
        .select("customer_id", "revenue_after")


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("customer_id", "month_of")) -> DataFrame:
    """Key values occurring on two or more rows, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def churn_event_customers(panel: DataFrame) -> DataFrame:
    """customer_id of every cancellation row (repeats kept)."""
    return panel.where(F.col("net_attrition") == -1).select("customer_id")


def never_converted_trials(panel: DataFrame, signup_type: str = "Trial") -> DataFrame:
    rows = panel.where(norm("signup_type") == signup_type.lower())
    return (rows.groupBy("customer_id")
            .agg(F.sum("open_subscriber").alias("o"), F.sum("new_subscriber").alias("n"))
            .where((F.col("o") == 0) & (F.col("n") == 0)).select("customer_id"))


def long_lived_trials(panel: DataFrame, signup_type: str = "Trial") -> DataFrame:
    rows = panel.where(norm("signup_type") == signup_type.lower())
    return (rows.groupBy("customer_id").agg(F.sum("open_subscriber").cast("bigint").alias("open_months"))
            .where(F.col("open_months") > 1))


def zero_revenue_open_customers(panel: DataFrame) -> DataFrame:
    """Customers open in some month but never billed (non-null revenue sum exactly 0)."""
    return (panel.groupBy("customer_id")
            .agg(F.sum("revenue").alias("rev"), F.sum("open_subscriber").cast("bigint").alias("open_months"))
            .where((F.col("rev") == 0) & (F.col("open_months") > 0)).select("customer_id", "open_months"))


def customer_history(panel: DataFrame, customer_id: int | None = None) -> DataFrame:
    """One customer's rows plus the customer's total revenue on each row.

    Without ``customer_id`` the smallest customer id of the panel is shown.
    """
    if customer_id is None:
        target = panel.agg(F.min("customer_id").alias("customer_id"))
        rows = panel.join(target, "customer_id", "left_semi")
    else:
        rows = panel.where(F.col("customer_id") == F.lit(customer_id))
    total = rows.groupBy("customer_id").agg(F.sum("revenue").alias("total_revenue"))
    return rows.join(total, "customer_id").select(*PANEL_COLUMNS, "total_revenue")


def anomalous_flag_rows(panel: DataFrame) -> DataFrame:
    """Rows with revenue although no status flag is set."""
    return panel.where((F.col("net_attrition") == 0) & (F.col("open_subscriber") == 0)
                       & (F.col("new_subscriber") == 0) & (F.col("revenue") > 0)).select(*PANEL_COLUMNS)


def flag_profile(panel: DataFrame) -> DataFrame:
    """Revenue and distinct customers per (new, open, net attrition) combination."""
    keys = ["new_subscriber", "open_subscriber", "net_attrition"]
    return distinct_counts(panel, keys, {"customers": F.lit(True)}, sums={"total_revenue": F.col("revenue")}) \
        .select(*keys, "total_revenue", "customers")


# ---------------------------------------------------------------- revenue profiles

def yearly_customers_by_channel(panel: DataFrame) -> DataFrame:
    rows = with_norm(panel.withColumn("year", F.year("month_of")), "channel")
    agg = rows.groupBy("year", "channel__n").agg(F.count_distinct("customer_id").alias("customers"))
    return relabel(agg, rows, "channel").select("year", "channel", "customers")


def yearly_distinct_avg_revenue(panel: DataFrame) -> DataFrame:
    """Mean of the distinct positive monthly revenue values per year and product."""
    rows = with_norm(panel.where(F.col("revenue") > 0).withColumn("year", F.year("month_of")), "product")
    agg = (rows.select("year", "product__n", "revenue").distinct()
           .groupBy("year", "product__n").agg(F.avg("revenue").alias("avg_distinct_revenue")))
    return relabel(agg, rows, "product").select("year", "product", "avg_distinct_revenue")


def avg_revenue_by(panel: DataFrame, dims: Sequence[str], signup_types: Sequence[str] | None = None,
                   exclude_product: str | None = None) -> DataFrame:
    """Average positive revenue per group of ``dims`` (``year`` = year of month_of)."""
    rows = panel.where(F.col("revenue") > 0)
    if signup_types is not None:
        rows = rows.where(norm("signup_type").isin([s.strip().lower() for s in signup_types]))
    if exclude_product is not None:
        rows = rows.where(norm("product") != exclude_product.strip().lower())
    if "year" in dims:
        rows = rows.withColumn("year", F.year("month_of"))
    text = [d for d in dims if d in ("channel", "signup_type", "product")]
    rows = with_norm(rows, *text)
    keys = [f"{d}__n" if d in text else d for d in dims]
    agg = rows.groupBy(*keys).agg(F.avg("revenue").alias("avg_revenue"))
    return relabel(agg, rows, *text).select(*dims, "avg_revenue")


def approx_monthly_distinct_customers(panel: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct open and paying customers per month, by sketches.

    Sketches merge map-side, so the plan never shuffles customer ids.  A
    sketch of 2^14 slots is off by about 0.8 %, and it lists its members
    singly while there are few, so small counts are exact.
    """
    def estimate(active):
        customers = F.when(active, F.col("customer_id"))
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(customers, lg_k)), F.lit(0)).cast("bigint")

    return panel.groupBy("month_of").agg(estimate(F.col("open_subscriber") == 1).alias("open_customers"),
                                         estimate(paying()).alias("paying_customers"))


def churn_reason_mix(panel: DataFrame) -> DataFrame:
    """Churned months by the product and channel of the month before, beside the open months by their own.

    The window runs over one row per customer and month.
    """
    months = with_norm(panel, "product", "channel").groupBy("customer_id", "month_of").agg(
        F.min("product__n").alias("p"), F.min("channel__n").alias("c"),
        F.max((F.col("net_attrition") == -1).cast("int")).alias("churned"),
        F.max((F.col("open_subscriber") == 1).cast("int")).alias("open"))
    before = F.lag(F.struct("month_of", "p", "c")).over(Window.partitionBy("customer_id").orderBy("month_of"))
    months = months.withColumn("before", before)
    last = F.when(F.col("before.month_of") == F.add_months("month_of", -1), F.col("before"))
    counted = months.select(F.inline(F.array(
        F.struct(last["p"].alias("product__n"), last["c"].alias("channel__n"), F.col("churned"), F.lit(0).alias("open")),
        F.struct(F.col("p").alias("product__n"), F.col("c").alias("channel__n"), F.lit(0).alias("churned"), F.col("open")))))
    mix = (counted.where("churned = 1 OR open = 1").groupBy("product__n", "channel__n")
           .agg(F.sum("churned").alias("churned"), F.sum("open").alias("open_months")))
    totals = mix.agg(F.sum("churned").alias("c"), F.sum("open_months").alias("o"))
    mix = mix.withColumns({"churned_share": F.try_divide("churned", totals.select("c").scalar()),
                           "open_share": F.try_divide("open_months", totals.select("o").scalar())})
    return relabel(mix, panel, "product", "channel").select(
        "product", "channel", "churned", "churned_share", "open_months", "open_share")


def monthly_revenue_bridge(panel: DataFrame) -> DataFrame:
    """How revenue moves from each month to the next: new, returned, expanded, reduced and lost.

    Only months in which a customer has revenue enter its window; a loss is
    booked in the first month present after them.
    """
    revenue = (panel.groupBy("customer_id", "month_of").agg(F.sum("revenue").alias("r"))
               .where(F.col("month_of").isNotNull() & (F.col("r") != 0)))
    # One row per month: small enough for a window over all of them.
    by_month = Window.partitionBy(F.lit(0)).orderBy("month_of")
    months = store_once(panel.where(F.col("month_of").isNotNull()).select("month_of").distinct()
                        .withColumns({"previous": F.lag("month_of").over(by_month), "following": F.lead("month_of").over(by_month)}),
                        "months")
    own = Window.partitionBy("customer_id").orderBy("month_of")
    steps = (revenue.withColumns({"last": F.lag(F.struct("month_of", "r")).over(own), "next": F.lead("month_of").over(own)})
             .join(months, "month_of"))
    went_on = F.col("last.month_of") == F.col("previous")
    change = F.col("r") - F.col("last.r")
    kind = (F.when(F.col("last").isNull(), "new_revenue").when(~went_on, "returned_revenue")
            .when(change > 0, "expansion").otherwise("contraction"))
    lost = F.col("following").isNotNull() & ~F.col("next").eqNullSafe(F.col("following"))
    booked = steps.select(F.inline(F.array(
        F.struct("month_of", kind.alias("kind"), F.when(went_on, change).otherwise(F.col("r")).alias("amount"), F.col("r").alias("closing")),
        F.struct(F.when(lost, F.col("following")).alias("month_of"), F.lit("lost_revenue").alias("kind"),
                 (-F.col("r")).alias("amount"), F.lit(0.0).alias("closing")))))
    kinds = ["new_revenue", "returned_revenue", "expansion", "contraction", "lost_revenue"]
    sums = booked.where(F.col("month_of").isNotNull()).groupBy("month_of").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("amount"))).alias(k) for k in kinds], F.sum("closing").alias("closing"))
    filled = months.join(sums, "month_of", "left").na.fill(0.0, [*kinds, "closing"])
    return filled.select("month_of", F.lag("closing", 1, 0.0).over(by_month).alias("opening"), *kinds, "closing")


def subscriber_survival(panel: DataFrame) -> DataFrame:
    """Share of subscribers not yet cancelled k months after their start, by starting product (Kaplan-Meier).

    One aggregate per customer; the rest works on one row per product and month offset.
    """
    opened = F.when(F.col("open_subscriber") == 1, F.struct("month_of", F.col("product").isNull(), norm("product").alias("p")))
    customers = panel.groupBy("customer_id").agg(
        F.min(opened).alias("start"), F.max("month_of").alias("latest"),
        F.collect_set(F.when(F.col("net_attrition") == -1, F.col("month_of"))).alias("left")).where(F.col("start").isNotNull())
    gone = F.array_min(F.filter("left", lambda m: m > F.col("start.month_of")))
    spans = customers.select(F.col("start.p").alias("product__n"), gone.isNotNull().cast("long").alias("gone"),
                             month_offset(F.coalesce(gone, "latest"), "start.month_of").alias("month_offset"))
    ends = spans.groupBy("product__n", "month_offset").agg(F.count(F.lit(1)).alias("n"), F.sum("gone").alias("gone"))
    longest = ends.groupBy("product__n").agg(F.max("month_offset").alias("longest"), F.collect_list(
        F.struct("month_offset", "n", "gone")).alias("ends"))
    total = lambda ends, field: F.aggregate(ends, F.lit(0).cast("long"), lambda s, e: s + e[field])
    grid = longest.select("product__n", "ends", F.explode(F.sequence(F.lit(0), "longest")).alias("month_offset")).select(
        "product__n", "month_offset",
        total(F.filter("ends", lambda e: e["month_offset"] >= F.col("month_offset")), "n").alias("at_risk"),
        total(F.filter("ends", lambda e: e["month_offset"] == F.col("month_offset")), "gone").alias("cancelled"))
    so_far = Window.partitionBy("product__n").orderBy("month_offset")
    survival = grid.withColumn("survival", F.product(1 - F.col("cancelled") / F.col("at_risk")).over(so_far))
    return relabel(survival, panel, "product").select("product", "month_offset", "at_risk", "cancelled", "survival")


def subscription_periods(panel: DataFrame) -> DataFrame:
    """Each customer's unbroken runs of open months: length, gap before, revenue, first product and how it ended.

    Windows run over one row per customer and calendar month, however often
    a row is repeated.
    """
    is_open = F.col("open_subscriber") == 1
    months = (panel.where(F.col("month_of").isNotNull()).groupBy("customer_id", F.trunc("month_of", "month").alias("month"))
              .agg(F.coalesce(F.bool_or(is_open), F.lit(False)).alias("open"), F.sum("revenue").alias("revenue"),
                   F.coalesce(F.bool_or(F.col("net_attrition") == -1), F.lit(False)).alias("cancelled"),
                   F.min(F.when(is_open, F.col("product"))).alias("product")))
    own = Window.partitionBy("customer_id").orderBy("month")
    after = F.lead(F.struct("month", "cancelled")).over(own)
    opened = months.withColumn("after", after).where("open").withColumn(
        "run", month_index("month") - F.row_number().over(own))
    runs = opened.groupBy("customer_id", "run").agg(
        F.min("month").alias("start_month"), F.max("month").alias("end_month"), F.count(F.lit(1)).cast("int").alias("months"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"), F.min_by("product", "month").alias("start_product"),
        F.max_by("after", "month").alias("after"))
    latest = panel.agg(F.trunc(F.max("month_of"), "month")).scalar()
    left = (F.col("after.month") == F.add_months("end_month", 1)) & F.col("after.cancelled")
    by_start = Window.partitionBy("customer_id").orderBy("start_month")
    return runs.select(
        "customer_id", F.row_number().over(by_start).alias("period"), "start_month", "end_month", "months",
        (month_offset("start_month", F.lag("end_month").over(by_start)) - 1).alias("gap_months"), "revenue", "start_product",
        F.when(F.col("end_month") == latest, "running").when(left, "cancelled").otherwise("unexplained").alias("ended"))
