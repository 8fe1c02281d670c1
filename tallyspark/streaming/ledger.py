"""Batch-keyed result folders and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import source_tag, state_path
from tallyspark.sources.tables import SCHEMAS, table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class Ledger:
    """State of one streaming job under ``<checkpoint root>/streams/<job>/<source tag>``."""

    def __init__(self, spark: SparkSession, job: str, data_dir: str, table: str):
        self.spark = spark
        self.root = state_path(spark, "streams", job, source_tag(table_path(data_dir, table)))
        self.checkpoint = f"{self.root}/checkpoint"
        self.result_path = f"{self.root}/result"
        self.versions_path = f"{self.root}/versions"

    def _version(self, before: int | None = None) -> DataFrame | None:
        """The newest result, or the newest one from before a batch; it may be empty."""
        written = read_or_none(self.spark, self.versions_path)
        if written is None:
            return None
        if before is not None:
            written = written.where(F.col("version") < before)
        last = written.agg(F.max("version")).first()[0]
        return None if last is None else self.spark.read.parquet(f"{self.result_path}/version={last}")

    def result_before(self, batch_id: int) -> DataFrame | None:
        return self._version(batch_id)

    def write_result(self, df: DataFrame, batch_id: int) -> None:
        """Store a batch's result, then note its version, so a half-written one is never read."""
        df.write.mode("overwrite").parquet(f"{self.result_path}/version={batch_id}")
        noted = self.spark.range(1).select(F.lit(batch_id).cast("long").alias("version"))
        noted.write.mode("overwrite").parquet(f"{self.versions_path}/batch={batch_id}")

    def latest_result(self) -> DataFrame | None:
        return self._version()


def stream_table(spark: SparkSession, data_dir: str, table: str, files_per_trigger: int) -> DataFrame:
    """The table in ``data_dir`` as a file stream under the declared schema.

    The table may be one Parquet file, a folder of part files, or several of
    either whose names begin with the table's name.
    """
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{data_dir.rstrip('/')}/{table}*.parquet"))


def run_until_caught_up(stream: DataFrame, ledger: Ledger, handle: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint.

    What the stream remembers lies in RocksDB, on the executors' disks and in
    the checkpoint, so a batch looks up its own keys only and memory doesn't
    limit the history.
    """
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", ledger.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        conf.set(STATE_STORE, before)
