"""Distributed global ranks and exact quantiles.

A window without PARTITION BY moves every row into one task.  Instead the
(value, count) table is range-partitioned on the ordering key, each
partition computes running sums locally (numpy, Arrow batches), the result is
stored with its partition numbers, and a
per-partition total table -- one row per partition and group present in it,
so about (partitions + groups) rows -- supplies the offsets.  That table is
stored too: Spark then knows its size, and while it is small sends it to the
rows instead of shuffling them by a key of few values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.sources.sinks import store_once


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def cumulative_before(df: DataFrame, order_col: str, count_cols: Sequence[str],
                      group_cols: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add ``before_<c>``: sum of ``c`` over rows of the same group ordered before this row.

    ``df`` must hold at most one row per (group, order value); group keys must be non-null.
    """
    keys = [*group_cols, order_col]
    ranged = (df.repartitionByRange(_partitions(df, num_partitions), *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id()))
    group_cols = list(group_cols)
    count_cols = list(count_cols)
    local_names = [f"_local_{c}" for c in count_cols]
    schema = T.StructType(ranged.schema.fields + [T.StructField(n, T.LongType()) for n in local_names])

    def local_running(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key = None
        carry = np.zeros(len(count_cols), dtype=np.int64)
        for pdf in batches:
            if pdf.empty:
                continue
            vals = pdf[count_cols].to_numpy(dtype=np.int64)
            if group_cols:
                key = pd.MultiIndex.from_frame(pdf[group_cols]) if len(group_cols) > 1 else pd.Index(pdf[group_cols[0]])
                codes = pd.factorize(key)[0]
                incl = pd.DataFrame(vals).groupby(codes, sort=False).cumsum().to_numpy(dtype=np.int64)
                first_key = key[0]
                same = codes == codes[0]
            else:
                incl = np.cumsum(vals, axis=0)
                first_key = None
                same = np.ones(len(pdf), dtype=bool)
            before = incl - vals
            if carry_key is not None and (not group_cols or first_key == carry_key):
                before[same] += carry
            last_incl = before[-1] + vals[-1]
            carry_key = key[-1] if group_cols else True
            carry = last_incl
            out = pdf.copy()
            for i, n in enumerate(local_names):
                out[n] = before[:, i]
            yield out

    # Range bounds are sampled anew each time the plan runs, so both readers must see one stored run.
    local = store_once(ranged.mapInPandas(local_running, schema), "running-sums")
    totals = local.groupBy("_pid", *group_cols).agg(*[F.sum(c).alias(f"_tot_{c}") for c in count_cols])
    w = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group_cols, *[
        F.coalesce(F.sum(f"_tot_{c}").over(w), F.lit(0)).alias(f"_off_{c}") for c in count_cols])
    joined = local.join(store_once(offsets, "offsets"), on=["_pid", *group_cols], how="inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_local_{c}") + F.col(f"_off_{c}")).alias(f"before_{c}") for c in count_cols],
    )


def global_index(df: DataFrame, order_col: str, name: str = "idx", num_partitions: int | None = None) -> DataFrame:
    """1-based position of each row in ``order_col`` order (values must be unique)."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = cumulative_before(ones, order_col, ["_one"], num_partitions=num_partitions)
    return ranked.withColumn(name, (F.col("before__one") + 1).cast("int")).drop("_one", "before__one")


def exact_quantiles(values: DataFrame, value_col: str, qs: Sequence[float],
                    group_cols: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """Linear-interpolated quantiles (position q(n-1) of the sorted values) per group.

    Only the values themselves are shuffled, collapsed to (value, count) first;
    no group is ever gathered into one task.
    """
    names = list(names or [f"q{int(round(q * 100))}" for q in qs])
    group_cols = list(group_cols)
    counts = (values.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_t")))
    cum = cumulative_before(counts, value_col, ["_t"], group_cols)
    sizes = cum.groupBy(*group_cols).agg(F.sum("_t").alias("_n"))
    cum = cum.join(store_once(sizes, "group-sizes"), on=group_cols, how="inner") if group_cols else cum.withColumn("_n", sizes.select("_n").scalar())
    lo_hi = {}
    for q, n in zip(qs, names):
        pos = F.lit(q) * (F.col("_n") - 1)
        lo_hi[n] = (pos, F.floor(pos), F.ceil(pos))
    hit = None
    cols = []
    for n, (pos, lo, hi) in lo_hi.items():
        in_lo = (F.col("before__t") <= lo) & (lo < F.col("before__t") + F.col("_t"))
        in_hi = (F.col("before__t") <= hi) & (hi < F.col("before__t") + F.col("_t"))
        cols += [F.when(in_lo, F.col(value_col)).alias(f"{n}__lo"), F.when(in_hi, F.col(value_col)).alias(f"{n}__hi"),
                 pos.alias(f"{n}__pos")]
        cond = in_lo | in_hi
        hit = cond if hit is None else (hit | cond)
    picked = cum.where(hit).select(*group_cols, *cols)
    aggs = []
    for n in names:
        aggs += [F.max(f"{n}__lo").alias(f"{n}__lo"), F.max(f"{n}__hi").alias(f"{n}__hi"), F.max(f"{n}__pos").alias(f"{n}__pos")]
    red = picked.groupBy(*group_cols).agg(*aggs)
    out = [F.col(g) for g in group_cols]
    for n in names:
        lo, hi, pos = F.col(f"{n}__lo"), F.col(f"{n}__hi"), F.col(f"{n}__pos")
        out.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(n))
    return red.select(*out)
