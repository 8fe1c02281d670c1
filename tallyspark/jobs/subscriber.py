"""Jobs over the subscriber-month panel (table ``subscriber_months``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import cohort, kpis, panel, reach, repair
from tallyspark.session import source_tag, state_path
from tallyspark.sources.sinks import replace_table
from tallyspark.sources.tables import read_table

WORKING_TABLE = "panel_working"
IMPUTED_TABLE = "panel_imputed"
CLEAN_TABLE = "panel_clean"


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_months")


def acquisition_by_channel(spark, data_dir):
    return panel.acquisition_by_channel(load_panel(spark, data_dir))


def acquisition_by_signup_type(spark, data_dir):
    return panel.acquisition_by_signup_type(load_panel(spark, data_dir))


def first_product_by_month(spark, data_dir):
    return panel.first_product_by_month(load_panel(spark, data_dir))


def plus_share_wholesale(spark, data_dir):
    return panel.product_share_for_signup(load_panel(spark, data_dir), "Wholesale", "Plus")


def first_product_totals(spark, data_dir):
    return panel.first_product_totals(load_panel(spark, data_dir))


def plus_new_subs_by_channel(spark, data_dir):
    return panel.new_subs_for_product_by_channel(load_panel(spark, data_dir), "Plus")


def early_cohort_mix(spark, data_dir):
    return panel.early_cohort_mix(load_panel(spark, data_dir), "2016-12-01")


def top_channel_per_product(spark, data_dir):
    return panel.top_channel_per_product(load_panel(spark, data_dir), "2016-12-01")


def channel_signup_matrix(spark, data_dir):
    return panel.channel_signup_matrix(load_panel(spark, data_dir))


def product_pivot_for_channel(spark, data_dir):
    return panel.product_pivot_for_channel(load_panel(spark, data_dir), "Acct Assisted Sales")


def top_product_per_channel(spark, data_dir):
    return panel.top_product_per_channel(load_panel(spark, data_dir))


def new_subs_by_channel_signup(spark, data_dir):
    return panel.new_subs_by_channel_signup(load_panel(spark, data_dir))


def product_migration(spark, data_dir):
    return panel.product_migration(load_panel(spark, data_dir))


def churn_by_product(spark, data_dir):
    return panel.churn_by(load_panel(spark, data_dir), ["product"])


def net_churn_by_signup_product(spark, data_dir):
    return panel.churn_by(load_panel(spark, data_dir), ["signup_type", "product"], net=True)


def lifetime_by_product(spark, data_dir):
    return panel.lifetime_by_product(load_panel(spark, data_dir))


def product_usage_trend(spark, data_dir):
    return panel.product_usage_trend(load_panel(spark, data_dir))


def cohort_retention(spark, data_dir):
    return cohort.cohort_retention(load_panel(spark, data_dir))


def paying_cohort_retention(spark, data_dir):
    return cohort.paying_cohort_retention(load_panel(spark, data_dir))


def buy_now_cohort_retention(spark, data_dir):
    return cohort.paying_cohort_retention(load_panel(spark, data_dir), signup_type="Buy Now")


def cohort_revenue(spark, data_dir):
    return cohort.cohort_revenue(load_panel(spark, data_dir))


def segment_retention_profile(spark, data_dir):
    return cohort.segment_retention_profile(load_panel(spark, data_dir), "Inside Sales")


def winback_by_signup_type(spark, data_dir):
    return panel.winback_by_signup_type(load_panel(spark, data_dir))


def monthly_kpis(spark, data_dir):
    return kpis.monthly_kpis(load_panel(spark, data_dir))


def active_base_rollforward(spark, data_dir):
    return kpis.active_base_rollforward(load_panel(spark, data_dir))


def rollforward_reconciliation(spark, data_dir):
    return kpis.rollforward_reconciliation(load_panel(spark, data_dir))


def open_customers_by_month(spark, data_dir):
    return panel.open_customers_by_month(load_panel(spark, data_dir))


def pre_subscription_rows(spark, data_dir):
    return panel.pre_subscription_rows(load_panel(spark, data_dir))


def revenue_after_single_churn(spark, data_dir):
    return panel.revenue_after_single_churn(load_panel(spark, data_dir), "2017-01-01")


def panel_duplicate_keys(spark, data_dir):
    return panel.duplicate_keys(load_panel(spark, data_dir), ["customer_id", "month_of"])


def churn_event_customers(spark, data_dir):
    return panel.churn_event_customers(load_panel(spark, data_dir))


def never_converted_trials(spark, data_dir):
    return panel.never_converted_trials(load_panel(spark, data_dir))


def long_lived_trials(spark, data_dir):
    return panel.long_lived_trials(load_panel(spark, data_dir))


def zero_revenue_open_customers(spark, data_dir):
    return panel.zero_revenue_open_customers(load_panel(spark, data_dir))


def customer_history(spark, data_dir, customer_id: int | None = None):
    return panel.customer_history(load_panel(spark, data_dir), customer_id)


def anomalous_flag_rows(spark, data_dir):
    return panel.anomalous_flag_rows(load_panel(spark, data_dir))


def flag_profile(spark, data_dir):
    return panel.flag_profile(load_panel(spark, data_dir))


def yearly_customers_by_channel(spark, data_dir):
    return panel.yearly_customers_by_channel(load_panel(spark, data_dir))


def yearly_distinct_avg_revenue(spark, data_dir):
    return panel.yearly_distinct_avg_revenue(load_panel(spark, data_dir))


def avg_revenue_by_segment_year(spark, data_dir):
    return panel.avg_revenue_by(load_panel(spark, data_dir), ["year", "channel", "signup_type", "product"])


def avg_revenue_by_month_segment(spark, data_dir):
    return panel.avg_revenue_by(load_panel(spark, data_dir), ["month_of", "signup_type", "product"],
                                signup_types=["Buy Now", "Wholesale", "Trial"], exclude_product="Simple Start")


def approx_monthly_distinct_customers(spark, data_dir):
    return panel.approx_monthly_distinct_customers(load_panel(spark, data_dir))


# ---------------------------------------------------------------- working tables and repairs

def panel_snapshot(spark, data_dir, table: str = WORKING_TABLE):
    """Copy the raw panel into the working table (replacing an earlier copy); the source is only read."""
    return replace_table(load_panel(spark, data_dir), table, data_dir)


def impute_zero_revenue(spark, data_dir):
    working = panel_snapshot(spark, data_dir, f"{IMPUTED_TABLE}_source")
    return replace_table(repair.impute_zero_revenue(working), IMPUTED_TABLE, data_dir)


def repair_open_flag(spark, data_dir):
    return repair.repair_open_flag(load_panel(spark, data_dir))


def repair_new_flag(spark, data_dir):
    return repair.repair_new_flag(load_panel(spark, data_dir))


def zero_revenue_while_churned(spark, data_dir):
    return repair.zero_revenue_while_churned(load_panel(spark, data_dir))


def panel_full_repair(spark, data_dir):
    """All repairs in order; the cleaned panel is stored for later reports."""
    working = panel_snapshot(spark, data_dir, f"{CLEAN_TABLE}_source")
    return replace_table(repair.full_repair(working), CLEAN_TABLE, data_dir)


def churn_reason_mix(spark, data_dir):
    return panel.churn_reason_mix(load_panel(spark, data_dir))


def cohort_revenue_retention(spark, data_dir):
    return cohort.cohort_revenue_retention(load_panel(spark, data_dir))


def monthly_revenue_bridge(spark, data_dir):
    return panel.monthly_revenue_bridge(load_panel(spark, data_dir))


def subscriber_survival(spark, data_dir):
    return panel.subscriber_survival(load_panel(spark, data_dir))


def subscription_periods(spark, data_dir):
    return panel.subscription_periods(load_panel(spark, data_dir))


def subscriber_reach(spark, data_dir):
    """Answered from monthly summaries, which stay in the shared folder for the next run."""
    folder = state_path(spark, "tables", source_tag(data_dir), "month_summaries")
    return reach.reach(reach.month_summaries(load_panel(spark, data_dir), folder))
