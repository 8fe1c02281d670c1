"""Add columns that Python computes from whole values, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 512


def quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` less the columns whose names equal one of ``names`` in any case."""
    taken = {n.lower() for n in names}
    return df.select(*[quoted(c) for c in df.columns if c.lower() not in taken])


def add_columns(df: DataFrame, inputs: Sequence[str], fields: str,
                compute: Callable[..., Sequence[Sequence]], at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Append the columns ``fields`` (a DDL string), replacing columns of the same names.

    ``compute`` gets one list per input column for at most ``at_once`` rows and
    returns one list per new column.  The other columns pass through as
    Arrow data.  No row moves, so there is no shuffle.
    """
    added = StructType.fromDDL(fields)
    rest = without(df, added.names)
    n_rest = len(rest.columns)
    replaced = [c for c in inputs if c not in rest.columns]
    source = df.select(*[quoted(c) for c in [*rest.columns, *replaced]])
    at = [[*rest.columns, *replaced].index(c) for c in inputs]
    kinds = list(to_arrow_schema(added).types)
    names = [*rest.columns, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                values = compute(*[part.column(i).to_pylist() for i in at])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:n_rest], *[pa.array(v, k) for v, k in zip(values, kinds)]], names=names)

    return source.mapInArrow(run, StructType([*rest.schema.fields, *added.fields]))


def beside(df: DataFrame, added: Sequence[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``work``, which adds or uses columns named ``added``, and return only ``df``'s own columns.

    Columns of ``df`` that carry one of those names are set aside meanwhile.
    """
    taken = {n.lower() for n in added}
    aside = {c: f"_aside_{i}" if c.lower() in taken else c for i, c in enumerate(df.columns)}
    done = work(df.select(*[quoted(c).alias(n) for c, n in aside.items()]))
    return done.select(*[quoted(n).alias(c) for c, n in aside.items()])
