"""Marketplace impressions: exposure, hiring and conversion of taskers.

One row per tasker shown in a recommendation set.  Most jobs work on the
distinct rows (the log repeats some rows).  A featured tasker can hold a
large share of all rows; per-tasker aggregates are partial-aggregated
map-side, so that tasker never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.sources.sinks import store_once

MEASURES = ["position", "hourly_rate", "num_completed_tasks"]


def judge_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows with ``copies`` and ``reason``, which is null for accepted rows.

    Row rules: keys and position present, position >= 1, hired 0/1, rate and
    task count not negative.  Set rules on the remaining rows: one category
    per set and at most one hire per set.
    """
    reason = (F.when(F.col("recommendation_id").isNull(), "null_recommendation_id")
              .when(F.col("tasker_id").isNull(), "null_tasker_id")
              .when(F.col("position").isNull(), "null_position")
              .when(F.col("position") < 1, "bad_position")
              .when(~F.coalesce(F.col("hired").isin(0, 1), F.lit(False)), "bad_hired")
              .when(F.col("hourly_rate") < 0, "negative_hourly_rate")
              .when(F.col("num_completed_tasks") < 0, "negative_completed_tasks"))
    tagged = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("_row_reason", reason)
    # Least and greatest values are the same with repeats, so sets are judged from the raw rows, without a shuffle of them all.
    hire = F.when(F.col("hired") == 1, F.struct(*raw.columns))
    sets = (raw.where(reason.isNull()).groupBy("recommendation_id")
            .agg(F.min("category").alias("_first"), F.max("category").alias("_last"), F.min(hire).alias("_hire"), F.max(hire).alias("_other_hire"))
            .select("recommendation_id",
                    F.when(F.col("_first") != F.col("_last"), "mixed_categories").when(F.col("_hire") != F.col("_other_hire"), "several_hires")
                    .alias("_set_reason")))
    return tagged.join(sets, "recommendation_id", "left").select(
        *raw.columns, "copies", F.coalesce("_row_reason", "_set_reason").alias("reason"))


def overview(imp: DataFrame) -> DataFrame:
    """Rows, sets, rows without a set id, taskers, mean and median set size (one row).

    Row-level and set-level figures come from two aggregates of the same
    distinct rows, combined by a union and a final max (no join).
    """
    rows = imp.dropDuplicates()
    row_level = rows.agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("recommendation_id").isNull(), True)).alias("null_set_rows"),
        F.count_distinct("tasker_id").alias("taskers"),
        F.lit(None).cast("bigint").alias("sets"), F.lit(None).cast("double").alias("mean_set_size"),
        F.lit(None).cast("double").alias("median_set_size"))
    sizes = rows.where(F.col("recommendation_id").isNotNull()).groupBy("recommendation_id") \
        .agg(F.count("position").alias("size"))
    set_level = sizes.agg(
        F.lit(None).cast("bigint").alias("rows"), F.lit(None).cast("bigint").alias("null_set_rows"),
        F.lit(None).cast("bigint").alias("taskers"), F.count(F.lit(1)).alias("sets"),
        F.avg("size").alias("mean_set_size"), F.median("size").cast("double").alias("median_set_size"))
    both = row_level.unionByName(set_level)
    return both.agg(*[F.max(c).alias(c) for c in ["rows", "sets", "null_set_rows", "taskers", "mean_set_size",
                                                  "median_set_size"]])


def _share_table(per_set: DataFrame, key: str) -> DataFrame:
    dist = per_set.groupBy(key).agg(F.count(F.lit(1)).alias("sets"))
    total = per_set.agg(F.count(F.lit(1))).scalar()
    return dist.select(key, "sets", (F.col("sets") / total).alias("share"))


def set_size_distribution(imp: DataFrame) -> DataFrame:
    per_set = (imp.dropDuplicates().where(F.col("recommendation_id").isNotNull())
               .groupBy("recommendation_id").agg(F.count("position").alias("set_size")))
    return _share_table(per_set, "set_size")


def set_hire_summary(imp: DataFrame) -> DataFrame:
    per_set = (imp.dropDuplicates().where(F.col("recommendation_id").isNotNull())
               .groupBy("recommendation_id").agg(F.coalesce(F.sum("hired"), F.lit(0)).cast("bigint").alias("hires")))
    return _share_table(per_set, "hires")


def tasker_stats(imp: DataFrame, distinct: bool = False) -> DataFrame:
    """Per tasker: shown (rows), hires (sum of hired), conversion in percent.

    Repeated rows count once; ``distinct`` says that ``imp`` has none, which saves a shuffle of all rows.
    """
    return ((imp if distinct else imp.dropDuplicates()).where(F.col("tasker_id").isNotNull()).groupBy("tasker_id")
            .agg(F.count(F.lit(1)).alias("shown"), F.coalesce(F.sum("hired"), F.lit(0)).cast("bigint").alias("hires"))
            .withColumn("conversion_pct", F.lit(100.0) * F.col("hires") / F.col("shown")))


def extremes(per_tasker: DataFrame, measure: str) -> DataFrame:
    """Taskers at the maximum ('most') and at the minimum ('least') of ``measure``, ties kept."""
    bounds = per_tasker.agg(F.max(measure).alias("_hi"), F.min(measure).alias("_lo"))
    most = per_tasker.join(bounds.select(F.col("_hi").alias(measure)), measure, "left_semi") \
        .select(F.lit("most").alias("extreme"), "tasker_id", measure)
    least = per_tasker.join(bounds.select(F.col("_lo").alias(measure)), measure, "left_semi") \
        .select(F.lit("least").alias("extreme"), "tasker_id", measure)
    return most.unionByName(least)


def perfect_converters(per_tasker: DataFrame) -> DataFrame:
    return per_tasker.where((F.col("hires") == F.col("shown")) & (F.col("shown") >= 1)).select("tasker_id", "shown")


def hire_rate_by_position(imp: DataFrame) -> DataFrame:
    return (imp.dropDuplicates().where(F.col("position").isNotNull()).groupBy("position")
            .agg(F.count(F.lit(1)).alias("shown"), F.coalesce(F.sum("hired"), F.lit(0)).cast("bigint").alias("hires"))
            .withColumn("hire_rate", F.col("hires") / F.col("shown")))


def hired_profile_by_category(imp: DataFrame) -> DataFrame:
    return (imp.dropDuplicates().where(F.col("hired") == 1).groupBy("category")
            .agg(F.count(F.lit(1)).alias("hires"), F.avg("position").alias("avg_position"),
                 F.avg("hourly_rate").alias("avg_hourly_rate"), F.avg("num_completed_tasks").alias("avg_completed_tasks")))


def _long_measures(imp: DataFrame) -> DataFrame:
    """Unpivot the three measures to (category, hired, measure, v)."""
    return imp.dropDuplicates().select(
        "category", "hired",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
                            for m in MEASURES])).alias("_m")).select("category", "hired", "_m.measure", "_m.v")


def category_stats(imp: DataFrame) -> DataFrame:
    """n, median, mean, min, max of each measure per category for hired, not hired and all rows.

    The three groups come from one pass: each row is tagged with its own
    group and with 'all'.  Medians use Spark's exact percentile, whose state
    is one counter per distinct value (measures here are positions, task
    counts and rates shown to the cent).
    """
    grp = F.when(F.col("hired") == 1, "hired").when(F.col("hired") == 0, "not_hired")
    long = _long_measures(imp).withColumn("grp", F.explode(F.array(grp, F.lit("all")))).where(F.col("grp").isNotNull())
    return long.groupBy("category", "grp", "measure").agg(
        F.count("v").alias("n"), F.median("v").alias("median"), F.avg("v").alias("mean"),
        F.min("v").alias("min"), F.max("v").alias("max"))


def hot_taskers(per_tasker: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most shown taskers with their share of all impressions and hires."""
    total_shown = per_tasker.agg(F.sum("shown")).scalar()
    total_hires = per_tasker.agg(F.sum("hires")).scalar()
    top = per_tasker.orderBy(F.col("shown").desc(), F.col("tasker_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("shown").desc(), F.col("tasker_id").asc())))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "tasker_id", "shown", "hires",
        (F.col("shown") / total_shown).alias("shown_share"),
        F.when(total_hires > 0, F.col("hires") / total_hires).alias("hire_share"))


def rate_suggestions(imp: DataFrame, coefficients: DataFrame | None = None, cutoff: int = 5,
                     cut_pct: float = 10.0) -> DataFrame:
    """Suggest a lower hourly rate to taskers whose median position is below the top ``cutoff``.

    Per tasker: times shown, median position, share of shows below the
    cutoff, mean rate shown, and a suggested rate ``cut_pct`` percent lower
    for those usually shown below the cutoff.  When logit coefficients are
    given, ``rate_step_per_place`` is the rate drop the model values like
    moving up one place (b_position / b_rate), when both slopes are negative.
    """
    rows = imp.dropDuplicates().where(F.col("tasker_id").isNotNull() & F.col("position").isNotNull())
    per = rows.groupBy("tasker_id").agg(
        F.count(F.lit(1)).alias("shown"), F.median("position").alias("median_position"),
        F.avg(F.when(F.col("position") > cutoff, 1.0).otherwise(0.0)).alias("share_below_cutoff"),
        F.avg("hourly_rate").alias("avg_hourly_rate"))
    below = F.col("median_position") > cutoff
    out = per.withColumn("suggest_lower_rate", below).withColumn(
        "suggested_rate", F.when(below, F.round(F.col("avg_hourly_rate") * (1 - cut_pct / 100.0), 2))
        .otherwise(F.col("avg_hourly_rate")))
    if coefficients is not None:
        b = coefficients.groupBy().pivot("term", ["position", "hourly_rate"]).agg(F.first("coef"))
        step = b.select(F.when((F.col("position") < 0) & (F.col("hourly_rate") < 0),
                               F.col("position") / F.col("hourly_rate")).alias("s")).scalar()
        out = out.withColumn("rate_step_per_place", step)
    return out


def rate_band_conversion(imp: DataFrame, width: float = 5.0) -> DataFrame:
    """Hire rate by category and band of the hourly rate shown; repeated rows count once."""
    low = (F.floor(F.col("hourly_rate") / width) * width).cast("double")
    per_tasker = (imp.where(F.col("hourly_rate").isNotNull()).distinct()
                  .groupBy("category", low.alias("band_low"), "tasker_id")
                  .agg(F.count(F.lit(1)).alias("shown"), F.sum("hired").alias("hires")))
    return (per_tasker.groupBy("category", "band_low")
            .agg(F.sum("shown").alias("shown"), F.count("tasker_id").alias("taskers"), F.sum("hires").alias("hires"))
            .withColumn("hire_rate", F.col("hires") / F.col("shown")))


def hires_vs_expected(imp: DataFrame) -> DataFrame:
    """Each tasker's hires beside what its display positions alone would bring; repeated rows count once."""
    cells = store_once(imp.where(F.col("tasker_id").isNotNull() & F.col("position").isNotNull()).distinct()
                       .groupBy("tasker_id", "position")
                       .agg(F.count(F.lit(1)).alias("shown"), F.coalesce(F.sum("hired"), F.lit(0)).alias("hires")), "tasker-positions")
    # Stored, so that Spark knows how small it is and needn't shuffle by position.
    rates = store_once(cells.groupBy("position").agg((F.sum("hires") / F.sum("shown")).alias("rate")), "position-rates")
    return (cells.join(rates, "position").groupBy("tasker_id")
            .agg(F.sum("shown").alias("shown"), F.sum("hires").alias("hires"),
                 F.sum(F.col("shown") * F.col("rate")).alias("expected_hires"))
            .withColumn("hire_ratio", F.try_divide("hires", "expected_hires")))


def tenure_conversion(imp: DataFrame, width: float = 5.0) -> DataFrame:
    """Hire rate by tasks completed so far and band of the hourly rate, beside the hires usual at the same rate.

    Bands of tasks start at 0, 1, 2, 4, 8 and so on.  Rows with a null
    ``rate_low`` cover all rates.  Repeated rows count once; rows without a
    rate or a number of tasks are left out.
    """
    tasks = F.col("num_completed_tasks").cast("long")
    low = F.when(tasks == 0, F.lit(0)).otherwise(F.expr("shiftleft(1L, length(bin(num_completed_tasks)) - 1)"))
    cells = store_once(
        imp.where(F.col("hourly_rate").isNotNull() & (tasks >= 0)).distinct()
        .groupBy(low.cast("long").alias("tasks_low"), (F.floor(F.col("hourly_rate") / width) * width).cast("double").alias("rate_low"),
                 "tasker_id")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("hired"), F.lit(0)).alias("hired")), "tenure-cells")
    usual = store_once(cells.groupBy("rate_low").agg((F.sum("hired") / F.sum("n")).alias("usual")), "rate-bands")
    joined = cells.join(usual, "rate_low").select("tasks_low", "rate_low", "tasker_id", "n", "hired", "usual")
    keys = [F.col("tasks_low"), F.col("rate_low")]
    return (joined.groupingSets([keys, keys[:1]], *keys)
            .agg(F.sum("n").alias("shown"), F.count_distinct("tasker_id").alias("taskers"), F.sum("hired").alias("hires"),
                 (F.sum("hired") / F.sum("n")).alias("hire_rate"), F.sum(F.col("n") * F.col("usual")).alias("expected_hires")))
