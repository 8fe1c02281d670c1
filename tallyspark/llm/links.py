"""Pairs inside large groups, and the components that links form."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tiled(rows: DataFrame, keys: Sequence[str], spread_by: str, tile_rows: int) -> DataFrame:
    """Split groups of over ``tile_rows`` rows so that any two rows of a group still meet.

    Adds ``tile`` (the row's own tile), ``tile_a`` and ``tile_b``.  A group
    of up to ``tile_rows`` rows is tile pair (0, 0).  A larger one is dealt
    into tiles by the hash of ``spread_by`` and each of its rows is repeated
    once per tile, so that each pair of tiles makes a small group of its own.
    """
    sizes = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > tile_rows)
             .withColumn("_tiles", F.ceil(2 * F.col("_rows") / tile_rows).cast("int")).drop("_rows"))
    n = F.coalesce("_tiles", F.lit(1))
    return (rows.join(sizes, list(keys), "left")
            .withColumn("tile", F.pmod(F.xxhash64(F.lit("tile"), spread_by), n).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), (n - 1).cast("int"))))
            .withColumn("tile_a", F.least("tile", "_other")).withColumn("tile_b", F.greatest("tile", "_other"))
            .drop("_tiles", "_other"))


def spanning_links(near, n: int) -> list[tuple[int, int]]:
    """Links that keep 0..n-1 as connected as all links would.

    ``near(i, others)`` says which of the positions ``others`` link with ``i``.
    Each position is reached once, so a group gives fewer than n links.
    """
    left, found = np.arange(n), []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            i = queue.pop()
            hit = near(i, left)
            reached, left = left[hit], left[~hit]
            found += [(i, int(j)) for j in reached]
            queue += reached.tolist()
    return found


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for each node in ``links``; component is the smallest node reachable.

    Alternates two steps until no link changes: every larger neighbour of a
    node is linked to the smallest one, then every smaller neighbour is.
    The number of rounds grows with the logarithm of the longest chain.
    Each round's links are written to the shared checkpoint folder.  Null
    ends and loops are ignored.
    """
    now = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
           .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint())
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        now = (small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
               .unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
