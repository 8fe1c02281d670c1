"""Session helpers: where jobs keep durable state and tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir``.

    Streaming progress, saved models and lineage cuts live here, so they
    survive the loss of any executor.  The setting must be made by whoever
    starts the session; the library never invents a local folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set on this session")
    return root.rstrip("/")


def state_path(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the checkpoint root."""
    return "/".join([checkpoint_root(spark), *parts])


def source_tag(path: str) -> str:
    """Short stable tag of an input location, so state of different inputs never mixes."""
    key = path if "://" in path else os.path.abspath(path)
    return hashlib.sha1(key.rstrip("/").encode()).hexdigest()[:12]
