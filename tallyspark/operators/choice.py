"""Which tasker of a set is hired: a conditional logit model.

The chance that a row is the one hired is exp(u) over the sum of exp(u) in its
set, with u linear in the measures.  Each Newton step sums up the sets on the
executors; ten numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.logit import FEATURES
from tallyspark.sources.sinks import store_once


def choice_sets(imp: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows of the sets with a choice, as differences ``d0``, ``d1`` ... from the hired row of the set.

    A set counts if it has at least two rows, one hired and all others not.
    Repeated rows count once, and rows with a null in a used column not at all.
    """
    used = ["recommendation_id", "hired", *features]
    rows = imp.distinct().dropna(subset=used).select("recommendation_id", "hired", *[F.col(f).cast("double").alias(f) for f in features])
    hired = F.col("hired") == 1
    chosen = (rows.groupBy("recommendation_id")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(hired).alias("hires"), F.count_if(F.col("hired") == 0).alias("others"),
                   F.max(F.when(hired, F.struct(*features))).alias("chosen"))
              .where("hires = 1 AND others = n - 1 AND n > 1").select("recommendation_id", "chosen"))
    return rows.join(chosen, "recommendation_id").select(
        "recommendation_id", *[(F.col(f) - F.col("chosen")[f]).alias(f"d{i}") for i, f in enumerate(features)])


def likelihood(rows: DataFrame, b: np.ndarray, scale: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log likelihood at ``b``, its gradient and the information matrix, with differences in units of ``scale``."""
    d = [F.col(f"d{i}") / float(s) for i, s in enumerate(scale)]
    pairs = [(i, j) for i in range(len(d)) for j in range(i, len(d))]
    weight = F.exp(sum((x * float(c) for x, c in zip(d, b)), F.lit(0.0)))
    sets = rows.groupBy("recommendation_id").agg(
        F.sum(weight).alias("w"), *[F.sum(weight * x).alias(f"m{i}") for i, x in enumerate(d)],
        *[F.sum(weight * d[i] * d[j]).alias(f"s{i}{j}") for i, j in pairs])
    mean = lambda i: F.col(f"m{i}") / F.col("w")
    total = sets.agg(F.sum(-F.log("w")), *[F.sum(-mean(i)) for i in range(len(d))],
                     *[F.sum(F.col(f"s{i}{j}") / F.col("w") - mean(i) * mean(j)) for i, j in pairs]).first()
    information = np.zeros((len(d), len(d)))
    for (i, j), value in zip(pairs, total[1 + len(d):]):
        information[i, j] = information[j, i] = value
    return total[0], np.array(total[1:1 + len(d)]), information


def fit_hire_choice(imp: DataFrame, features: Sequence[str] = FEATURES, price: str = "hourly_rate", steps: int = 50) -> DataFrame:
    """Coefficients by maximum likelihood, with what one more unit of each measure is worth in ``price``.

    A measure that never differs within a set has no estimate; its figures
    are null, as all are if there is no set with a choice.
    """
    rows = store_once(choice_sets(imp, features), "choice-sets")
    n_sets, *squares = rows.agg(F.count_distinct("recommendation_id"), *[F.avg(F.col(f"d{i}") ** 2) for i in range(len(features))]).first()
    varied = [i for i, s in enumerate(squares) if s]
    coef, error = {}, {}
    if varied:
        scale = np.sqrt([squares[i] for i in varied])
        data = rows.select("recommendation_id", *[F.col(f"d{i}").alias(f"d{at}") for at, i in enumerate(varied)])
        b = np.zeros(len(varied))
        value, gradient, information = likelihood(data, b, scale)
        for _ in range(steps):
            step = np.linalg.pinv(information) @ gradient
            if gradient @ step < 1e-16:
                break
            following = likelihood(data, b + step, scale)
            while not following[0] >= value - 1e-9 * abs(value) and np.abs(step).max() > 1e-9:  # too far, or beyond all numbers
                step = step / 2
                following = likelihood(data, b + step, scale)
            b, (value, gradient, information) = b + step, following
        errors = np.sqrt(np.diag(np.linalg.pinv(information)))
        coef = {features[i]: float(c) for i, c in zip(varied, b / scale)}
        error = {features[i]: float(e) for i, e in zip(varied, errors / scale)}
    table = imp.sparkSession.createDataFrame([(f, coef.get(f), error.get(f), coef.get(price), n_sets) for f in features],
                                             "term string, coef double, std_err double, price double, sets bigint")
    return table.select("term", "coef", "std_err", F.try_divide("coef", "std_err").alias("z"),
                        F.try_divide(-F.col("coef"), F.col("price")).alias("rate_equivalent"), "sets")
