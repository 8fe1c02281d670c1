"""Logistic model of hiring and the odds effects derived from it.

Fitted with Spark ML's GeneralizedLinearRegression (binomial family, logit
link, no penalty): iteratively reweighted least squares whose normal
equations are aggregated on the executors, so only a 4x4 system reaches the
driver.  Standard errors come from the inverse Fisher information.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.normal import erfc
from tallyspark.sources.sinks import store_once

FEATURES = ["position", "num_completed_tasks", "hourly_rate"]
Z_975 = 1.959964


def fit_hire_logit(imp: DataFrame, features=FEATURES, label: str = "hired") -> DataFrame:
    """Coefficient table: term, coef, std_err, z, p_value, ci_low, ci_high, n."""
    rows = imp.dropDuplicates().dropna(subset=[label, *features])
    # Stored, since every iteration of the fit reads them.
    measures = store_once(rows.select(F.col(label).cast("double").alias("_y"), *[F.col(f).cast("double") for f in features]), "hire-measures")
    data = VectorAssembler(inputCols=list(features), outputCol="_x").transform(measures)
    glr = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="_x", labelCol="_y",
                                      regParam=0.0, maxIter=100, tol=1e-10, fitIntercept=True)
    model = glr.fit(data)
    summary = model.summary
    ses = list(summary.coefficientStandardErrors)
    coefs = [float(c) for c in model.coefficients] + [float(model.intercept)]
    n = summary.numInstances
    terms = list(features) + ["intercept"]
    spark = imp.sparkSession
    table = spark.createDataFrame([(t, c, float(s), int(n)) for t, c, s in zip(terms, coefs, ses)],
                                  "term string, coef double, std_err double, n bigint")
    z = F.col("coef") / F.col("std_err")
    return table.select(
        "term", "coef", "std_err", z.alias("z"),
        erfc(F.abs(z) / F.lit(math.sqrt(2.0))).alias("p_value"),
        (F.col("coef") - Z_975 * F.col("std_err")).alias("ci_low"),
        (F.col("coef") + Z_975 * F.col("std_err")).alias("ci_high"), "n")


def odds_effects(coefficients: DataFrame, steps=(("position", 1.0), ("hourly_rate", 5.0))) -> DataFrame:
    """Percent change in hiring odds when a measure falls by ``step``: (exp(-b step) - 1) * 100."""
    step_map = F.create_map(*[x for term, step in steps for x in (F.lit(term), F.lit(float(step)))])
    picked = coefficients.where(F.col("term").isin([t for t, _ in steps]))
    return picked.select("term", step_map[F.col("term")].alias("step"), "coef") \
        .withColumn("odds_change_pct", (F.exp(-F.col("coef") * F.col("step")) - 1) * 100)
