"""Gaussian kernel density curves evaluated exactly on a fixed grid.

Values are collapsed to (value, weight) by Spark and joined to their group's
grid parameters (one small row per group, computed by an aggregation); every
partition then adds its kernel contributions to the grid with numpy in
bounded chunks and emits one partial row per grid point, and a final groupBy
sums the partials.  Cost is O(distinct values x grid points), spread over all
tasks; nothing passes through the driver.  The parameter table is stored
first, so Spark knows its size when it picks a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.sources.sinks import store_once

CHUNK = 2048
#: Groups whose sums a task holds before it passes them on.
HELD_GROUPS = 500


def kde_curves(values: DataFrame, value_col: str, group_cols: Sequence[str], points: int = 1000) -> DataFrame:
    """Rows (group..., point_index, x, density).

    Grid: ``points`` evenly spaced from min - r/2 to max + r/2 (r = max - min);
    bandwidth h = s * n^(-1/5) with s the sample standard deviation.  Groups
    with n < 2 or s = 0 give no rows; null values and null group keys are ignored.
    """
    group_cols = list(group_cols)
    clean = values.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).cast("double").alias("_v"))
    for g in group_cols:
        clean = clean.where(F.col(g).isNotNull())
    rng = F.col("hi") - F.col("lo")
    params = store_once(clean.groupBy(*group_cols)
              .agg(F.count("_v").alias("n"), F.stddev_samp("_v").alias("s"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
              .where((F.col("n") >= 2) & (F.col("s") > 0))
              .select(*group_cols, F.col("n").cast("double").alias("_n"),
                      (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("_h"),
                      (F.col("lo") - rng / 2.0).alias("_lo"), (F.col("hi") + rng / 2.0).alias("_hi")), "density-grids")
    weighted = clean.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_w")) \
        .join(params.select(*group_cols, "_h", "_lo", "_hi"), on=group_cols, how="inner")
    field_types = {f.name: f.dataType for f in values.schema.fields}
    out_schema = T.StructType([T.StructField(g, field_types[g]) for g in group_cols] + [
        T.StructField("point_index", T.IntegerType()), T.StructField("x", T.DoubleType()),
        T.StructField("partial", T.DoubleType())])

    def rows(sums: dict[tuple, tuple[np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
        for key, (grid, acc) in sums.items():
            yield pd.DataFrame({**dict(zip(group_cols, key)), "point_index": np.arange(points, dtype=np.int32),
                                "x": grid, "partial": acc})

    def contribute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
        for pdf in batches:
            for key, part in (pdf.groupby(group_cols, sort=False) if group_cols else [((), pdf)]):
                if part.empty:
                    continue
                h, lo, hi = (float(part[c].iloc[0]) for c in ("_h", "_lo", "_hi"))
                if key not in sums:
                    if len(sums) >= HELD_GROUPS:
                        yield from rows(sums)
                        sums.clear()
                    sums[key] = np.linspace(lo, hi, points), np.zeros(points)
                grid, acc = sums[key]
                v, w = part["_v"].to_numpy(dtype=float), part["_w"].to_numpy(dtype=float)
                for i in range(0, len(v), CHUNK):
                    d = (grid[None, :] - v[i:i + CHUNK, None]) / h
                    acc += (w[i:i + CHUNK, None] * np.exp(-0.5 * d * d)).sum(axis=0)
        yield from rows(sums)

    partials = weighted.mapInPandas(contribute, out_schema)
    summed = partials.groupBy(*group_cols, "point_index").agg(F.max("x").alias("x"), F.sum("partial").alias("_s"))
    return (summed.join(params.select(*group_cols, "_n", "_h"), on=group_cols, how="inner")
            .select(*group_cols, "point_index", "x",
                    (F.col("_s") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density")))
