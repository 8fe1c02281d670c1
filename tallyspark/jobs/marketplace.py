"""Jobs over marketplace impressions (table ``impressions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import choice, logit, market
from tallyspark.plans.density import kde_curves
from tallyspark.sources.sinks import load_judged
from tallyspark.sources.tables import read_table


def load_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions")


def impressions_ingest(spark, data_dir):
    """Accepted rows stored as ``impressions_clean``; rejects with reasons in a quarantine table."""
    return load_judged(market.judge_rows(load_impressions(spark, data_dir)), "impressions", data_dir)


def impressions_overview(spark, data_dir):
    return market.overview(load_impressions(spark, data_dir))


def set_size_distribution(spark, data_dir):
    return market.set_size_distribution(load_impressions(spark, data_dir))


def most_least_shown_taskers(spark, data_dir):
    return market.extremes(market.tasker_stats(load_impressions(spark, data_dir)), "shown")


def most_least_hired_taskers(spark, data_dir):
    return market.extremes(market.tasker_stats(load_impressions(spark, data_dir)), "hires")


def tasker_conversion(spark, data_dir):
    return market.tasker_stats(load_impressions(spark, data_dir))


def perfect_converters(spark, data_dir):
    return market.perfect_converters(market.tasker_stats(load_impressions(spark, data_dir)))


def set_hire_summary(spark, data_dir):
    return market.set_hire_summary(load_impressions(spark, data_dir))


def hire_rate_by_position(spark, data_dir):
    return market.hire_rate_by_position(load_impressions(spark, data_dir))


def hired_profile_by_category(spark, data_dir):
    return market.hired_profile_by_category(load_impressions(spark, data_dir))


def category_stats(spark, data_dir):
    return market.category_stats(load_impressions(spark, data_dir))


def hired_density_curves(spark, data_dir):
    rows = load_impressions(spark, data_dir).dropDuplicates()
    grp = F.when(F.col("hired") == 1, "hired").when(F.col("hired") == 0, "not_hired")
    long = rows.select(grp.alias("grp"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in market.MEASURES])).alias("_m")) \
        .where(F.col("grp").isNotNull()).select("grp", "_m.measure", "_m.v")
    return kde_curves(long, "v", ["measure", "grp"]).select("measure", "grp", "point_index", "x", "density")


def hire_logit(spark, data_dir):
    return logit.fit_hire_logit(load_impressions(spark, data_dir))


def hire_odds_effects(spark, data_dir):
    return logit.odds_effects(logit.fit_hire_logit(load_impressions(spark, data_dir)))


def rate_suggestions(spark, data_dir):
    imp = load_impressions(spark, data_dir)
    return market.rate_suggestions(imp, logit.fit_hire_logit(imp))


def hot_tasker_share(spark, data_dir, k: int = 10):
    return market.hot_taskers(market.tasker_stats(load_impressions(spark, data_dir)), k)


def tasker_rate_band_conversion(spark, data_dir):
    return market.rate_band_conversion(load_impressions(spark, data_dir))


def tasker_hires_vs_expected(spark, data_dir):
    return market.hires_vs_expected(load_impressions(spark, data_dir))


def tasker_tenure_conversion(spark, data_dir):
    return market.tenure_conversion(load_impressions(spark, data_dir))


def hire_choice_model(spark, data_dir):
    return choice.fit_hire_choice(load_impressions(spark, data_dir))
