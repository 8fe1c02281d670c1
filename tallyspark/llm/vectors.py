"""Near-duplicate vectors: an exact range join in metric space.

On the unit sphere a cosine of at least c is a distance of at most
r = sqrt(2 - 2c).  Each vector lives in the cell of its nearest pivot.  By the
triangle inequality a vector can only have a neighbour in another cell if it
is at most 2r further from that cell's pivot than from its own, and no
further from it than that cell's radius plus r; it is copied to those cells.
Every vector then finds all its neighbours in its own cell.  Vectors that lie
in all directions would be copied to nearly every cell, so these share one.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.llm.links import components, spanning_links, tiled
from tallyspark.llm.storage import stored

#: Distinct vectors per pivot, and the most pivots; they travel to all tasks (64 x 768 doubles: 0.4 MB).
ROWS_PER_PIVOT = 20_000
MAX_PIVOTS = 64
#: Vectors whose copies tell whether pivots save comparisons.
TRIAL_ROWS = 2000
#: Vectors that one task compares with each other; larger cells are split into tiles.
TILE_ROWS = 8192
#: Rows that are compared with all others at once.
BLOCK = 512
SLACK = 1e-9


def unit(vectors: pa.Array) -> np.ndarray:
    """Rows of length 1, in double precision."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def in_cells(distinct: DataFrame, radius: float, n_pivots: int) -> DataFrame:
    """``distinct`` with ``cell`` and ``home``: each vector in its own cell and wherever it may have a neighbour.

    Pivots are vectors of the most common length; all others share cell 0.
    """
    length = distinct.groupBy("length").count().orderBy(F.desc("count"), "length").first()[0]
    chosen = (distinct.where(F.col("length") == length).orderBy(F.xxhash64("vec"), "v").limit(n_pivots).select("vec")
              .collect())
    pivots = unit(pa.array([r[0] for r in chosen]))

    def distances(vectors: pa.Array) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * unit(vectors) @ pivots.T))

    def own(batches):
        for batch in batches:
            d = distances(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(d.argmin(axis=1), pa.int32()), pa.array(d.min(axis=1))],
                                             names=["cell", "d"])

    usual = distinct.where(F.col("length") == length)
    reach = np.full(len(pivots), -np.inf)
    for cell, d in usual.select("vec").mapInArrow(own, "cell int, d double").groupBy("cell").agg(F.max("d")).collect():
        reach[cell] = d

    def copy(batches):
        for batch in batches:
            d = distances(batch.column("vec"))
            home = d.argmin(axis=1)
            near = (d <= d.min(axis=1, keepdims=True) + 2 * radius + SLACK) & (d <= reach + radius + SLACK)
            near[np.arange(len(d)), home] = True
            row, cell = np.nonzero(near)
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(row)).columns, pa.array(cell, pa.int32()), pa.array(home[row] == cell)],
                names=[*batch.schema.names, "cell", "home"])

    schema = StructType([*distinct.schema.fields, *StructType.fromDDL("cell int, home boolean").fields])
    others = distinct.where(F.col("length") != length).withColumn("cell", F.lit(0)).withColumn("home", F.lit(True))
    return usual.mapInArrow(copy, schema).unionByName(others)


def pivots_pay(distinct: DataFrame, radius: float, n_pivots: int) -> bool:
    """Whether ``n_pivots`` cells need fewer comparisons than one, judged by the copies of some vectors.

    With c copies of each vector, p cells take c * c / p times the comparisons of one cell.
    """
    copies = in_cells(distinct.limit(TRIAL_ROWS), radius, n_pivots).count() / TRIAL_ROWS
    return copies ** 2 < n_pivots


def near_rows(x: np.ndarray, y: np.ndarray, min_cosine: float) -> np.ndarray:
    """For each two rows of ``x`` and ``y``, of length 1, whether their cosine is at least ``min_cosine``.

    Single precision settles all pairs but those within its error of the limit, which double precision decides.
    """
    error = (x.shape[1] + 4) * 2.0 ** -23
    near, short = np.empty((len(x), len(y)), bool), y.astype(np.float32).T
    for at in range(0, len(x), BLOCK):
        rough = x[at:at + BLOCK].astype(np.float32) @ short
        near[at:at + BLOCK] = rough >= min_cosine - error
        for i in np.flatnonzero(near[at:at + BLOCK].any(axis=1)):
            open_ = np.flatnonzero(near[at + i] & (rough[i] <= min_cosine + error))
            near[at + i, open_] = (y[open_] * x[at + i]).sum(axis=1) >= min_cosine
    return near


def compare_cells(cells: DataFrame, min_cosine: float) -> DataFrame:
    """Rows (a, null, n): vector a has n neighbours here; and (a, b, null): links that span each cell."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        x = unit(table.column("vec").combine_chunks())
        v, copies, home, tile = (table.column(c).to_numpy() for c in ("v", "copies", "home", "tile"))
        if table.column("tile_a")[0] == table.column("tile_b")[0]:
            near = near_rows(x, x, min_cosine)
            np.fill_diagonal(near, False)
            linked = np.flatnonzero(near.any(axis=1))
            near = near[np.ix_(linked, linked)]
        else:  # pairs within a tile belong to that tile's own group
            a, b = (np.flatnonzero(tile == table.column(c)[0].as_py()) for c in ("tile_a", "tile_b"))
            across = near_rows(x[a], x[b], min_cosine)
            in_a, in_b = across.any(axis=1), across.any(axis=0)
            linked = np.concatenate([a[in_a], b[in_b]])
            near, n_a = np.zeros((len(linked), len(linked)), bool), in_a.sum()
            near[:n_a, n_a:] = across[np.ix_(in_a, in_b)]
            near[n_a:, :n_a] = near[:n_a, n_a:].T
        v, copies, home = v[linked], copies[linked], home[linked]
        pairs = np.array(spanning_links(lambda i, others: near[i, others], len(v)), np.int64).reshape(-1, 2)
        counts = near @ copies
        counted = home & (counts > 0)
        a = pa.array(np.concatenate([v[counted], v[pairs[:, 0]]]))
        b = pa.concat_arrays([pa.nulls(int(counted.sum()), pa.int64()), pa.array(v[pairs[:, 1]])])
        n = pa.concat_arrays([pa.array(counts[counted]), pa.nulls(len(pairs), pa.int64())])
        return pa.table({"a": a, "b": b, "n": n})

    return (tiled(cells, ["label", "length", "cell"], "v", TILE_ROWS)
            .groupBy("label", "length", "cell", "tile_a", "tile_b").applyInArrow(compare, "a long, b long, n long"))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93, n_pivots: int | None = None) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Two vectors link when their labels are equal and not null and their
    cosine, in double precision, is at least ``min_cosine``.  ``n_links``
    counts the other rows that a row links with.  ``component_id`` is the
    smallest id reachable over links, itself included; ``kept`` marks the rows
    that carry it.  Vectors that are null, empty or zero, or hold a null or
    non-finite component, and rows without a label, link with nothing.  Only
    vectors of equal length are compared.  Equal vectors are compared once,
    however many rows share them.
    """
    vec = F.col("embedding")
    usable = (F.col("label").isNotNull() & F.exists(vec, lambda x: x != 0)
              & F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select("vec_id", F.when(usable, F.col("label").cast("string")).alias("label"),
                          F.when(usable, vec).alias("vec"))
    found = rows.where("vec IS NOT NULL").groupBy("label", "vec")
    distinct = stored(found.agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
                      .withColumn("length", F.size("vec")).withColumn("v", F.monotonically_increasing_id()), "vectors")
    n = distinct.count()
    if n == 0:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    vecs, radius = distinct.drop("first"), sqrt(max(0.0, 2 - 2 * min_cosine))
    pivots = min(MAX_PIVOTS, n_pivots or 1 + n // ROWS_PER_PIVOT)
    if n_pivots is None and pivots > 1 and not pivots_pay(vecs, radius, pivots):
        pivots = 1
    cells = in_cells(vecs, radius, pivots)
    compared = stored(compare_cells(cells, min_cosine), "vector-links")
    counts = compared.where("b IS NULL").groupBy(F.col("a").alias("v")).agg(F.sum("n").alias("others"))
    member = components(compared.where("b IS NOT NULL")).withColumnRenamed("node", "v")
    placed = distinct.join(member, "v", "left").withColumn("component", F.coalesce("component", "v"))
    least = placed.groupBy("component").agg(F.min("first").alias("least"))
    result = (placed.join(least, "component").join(counts, "v", "left")
              .select("label", "vec", "least", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (rows.join(result, ["label", "vec"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("least", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
