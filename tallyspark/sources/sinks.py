"""Writers for working tables.  Every load goes to a folder of its own, and the table's view moves on to it."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import __version__
from tallyspark.session import source_tag, state_path


def new_version(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A new folder for working table ``name`` under the shared checkpoint root; later ones sort last.

    With ``source`` (the input folder the table was derived from) the table
    sits in a sub-folder tagged by that input, so tables built from
    different inputs stay apart.
    """
    parts = ("tables", source_tag(source), name) if source else ("tables", name)
    return state_path(spark, *parts, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def replace_table(df: DataFrame, name: str, source: str | None = None) -> DataFrame:
    """Write ``df`` as the newest version of Parquet table ``name`` and return the stored table.

    The table lives under ``spark.checkpoint.dir``, the shared folder every
    executor can reach, and the temporary view of the same name moves on to
    it.  Running a job twice leaves one copy in the view, while results of
    the first run can still be read.  The returned DataFrame reads the stored
    files, so later steps start from a cut lineage and a lost executor only
    re-reads them.
    """
    spark = df.sparkSession
    path = new_version(spark, name, source)
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def input_state(table: DataFrame) -> str:
    """A short digest of the files behind ``table``: their paths, sizes and times of change."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    n, total = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{n} {total}".encode()).hexdigest()[:16]


def derived_table(build: Callable[[], DataFrame], name: str, source: str, state: str) -> DataFrame:
    """Working table ``name``, built by ``build()`` only if none was built yet from the same ``state`` of the input.

    A note with the stored table's folder is written last, so that a build
    that was stopped is done again.  Other versions of the library build
    their own tables.  The temporary view ``name`` shows the returned table.
    """
    spark = SparkSession.active()
    notes = state_path(spark, "tables", source_tag(source), "derived", f"{name}-{__version__}-{state}")
    try:
        known = spark.read.schema("path string").parquet(notes).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    if known is None:
        path = new_version(spark, name, source)
        build().write.parquet(path)
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(notes)
    else:
        path = known.path
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def load_judged(judged: DataFrame, name: str, source: str | None = None) -> DataFrame:
    """Store judged rows in one pass and return the accepted ones.

    ``judged`` holds distinct rows with ``copies``, how often each was read,
    and ``reason``, which is null for accepted rows.  Three tables follow:
    ``<name>_clean`` has the accepted rows, ``<name>_quarantine`` the rejected
    ones with their reasons, and ``<name>_load_report`` the numbers of rows
    read, repeated, accepted and rejected.
    """
    spark = judged.sparkSession
    path = new_version(spark, name, source)
    tagged = judged.withColumn("accepted", F.col("reason").isNull())
    tagged.write.partitionBy("accepted").parquet(path)
    stored = spark.read.schema(tagged.schema).parquet(path)
    clean = stored.where("accepted").drop("copies", "reason", "accepted")
    clean.createOrReplaceTempView(f"{name}_clean")
    stored.where("NOT accepted").drop("copies", "accepted").createOrReplaceTempView(f"{name}_quarantine")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    replace_table(stored.agg(F.lit(name).alias("table_name"), total("copies").alias("read"),
                             total(F.col("copies") - 1).alias("repeated"), F.count_if("accepted").alias("accepted"),
                             F.count_if(~F.col("accepted")).alias("rejected")), f"{name}_load_report", source)
    return clean


def store_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own and return the stored table.

    For results that several later steps must see alike, such as rows with
    the number of the partition that they fell into.
    """
    spark = df.sparkSession
    path = state_path(spark, "working", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
