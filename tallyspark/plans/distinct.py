"""Conditional distinct counts without Catalyst's Expand.

``count(distinct case when c_i then id end)`` for N conditions makes Spark
duplicate every input row N times.  Here the rows are first reduced to one
row per (group, id) carrying one 0/1 flag per condition (map-side partial
aggregation), then the flags are summed per group.  Row-level sums can ride
along in the first step, so mixed KPIs need one pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_counts(rows: DataFrame, group_cols: Sequence[str], conds: Mapping[str, Column],
                    key: str = "customer_id", sums: Mapping[str, Column] | None = None) -> DataFrame:
    """Per group: ``name`` = distinct ``key`` with a row meeting ``conds[name]``.

    ``sums`` are summed over all rows (nulls skipped, null when nothing qualifies).
    """
    sums = dict(sums or {})
    flags = [F.max(F.when(c, 1).otherwise(0)).alias(n) for n, c in conds.items()]
    partial = [F.sum(e).alias(n) for n, e in sums.items()]
    per_key = rows.groupBy(*group_cols, key).agg(*flags, *partial)
    out = per_key.groupBy(*group_cols).agg(
        *[F.sum(n).cast("bigint").alias(n) for n in conds],
        *[F.sum(n).alias(n) for n in sums],
    )
    return out
