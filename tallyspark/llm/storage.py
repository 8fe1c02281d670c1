"""Intermediate tables in the cluster's shared folder.

Writing a table cuts the lineage: when an executor is lost, later steps read
the stored files again instead of repeating the work behind them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import state_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under ``spark.checkpoint.dir`` that no other run uses."""
    return state_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark drops an action's shuffle files as soon as the action ends."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the stored table."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    with shuffle_files_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
