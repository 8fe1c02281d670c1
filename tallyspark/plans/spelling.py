"""Case-blind grouping of text keys with a display spelling per group.

Rows are grouped on ``lower(trim(x))``; each group is shown in its most
common trimmed spelling among the rows considered (ties: smallest string).
The spelling table is an aggregate over distinct spellings, and it is joined
to the *result* (already aggregated), never to the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import norm
from tallyspark.sources.sinks import store_once


def spelling_map(rows: DataFrame, col: str, times: str | None = None) -> DataFrame:
    """(``_norm``, ``_label``) for every non-null key of ``rows[col]``; a row counts ``times`` times, or once."""
    trimmed = F.trim(F.col(col))
    counts = (rows.where(F.col(col).isNotNull())
              .groupBy(F.lower(trimmed).alias("_norm"), trimmed.alias("_spelling"))
              .agg((F.sum(times) if times else F.count(F.lit(1))).alias("_n")))
    best = counts.groupBy("_norm").agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("_spelling").alias("s"))).alias("_best"))
    return best.select("_norm", F.col("_best.s").alias("_label"))


def with_norm(rows: DataFrame, *cols: str) -> DataFrame:
    """Add ``<col>__n`` = grouping key for each column."""
    return rows.withColumns({f"{c}__n": norm(c) for c in cols})


def relabel(result: DataFrame, rows: DataFrame, *cols: str) -> DataFrame:
    """Replace grouping keys ``<col>__n`` of ``result`` by display spellings named ``col``.

    ``rows`` are the rows the result was aggregated from; a null key stays null.
    For several keys, ``rows`` are counted once by the spellings that occur together.
    """
    out, times = result, None
    if len(cols) > 1:
        times = "_times"
        rows = store_once(rows.groupBy(*cols).agg(F.count(F.lit(1)).alias(times)), "spellings")
    for c in cols:
        m = spelling_map(rows, c, times).withColumnRenamed("_norm", f"{c}__n").withColumnRenamed("_label", c)
        out = out.join(m, on=f"{c}__n", how="left").drop(f"{c}__n")
    return out
