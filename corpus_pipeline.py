"""From raw documents to token ids, in five stages that are each stored before the next begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm import bpe, mixing, quality, secret_scan, simhash
from tallyspark.llm.jobs import tokenizer_file
from tallyspark.llm.storage import stored


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality.keep_good_documents(docs, "v1")


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHashes over 4-word shingles link at 4 bits or fewer."""
    return simhash.drop_near_duplicates(docs, 4, 4)


def secrets_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced."""
    return secret_scan.redact_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice as often as those of the largest."""
    return mixing.mixed_documents(docs, max_repeats=2.0)


def encoding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids in place of the text."""
    return bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.json")).drop("text")


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("secret scans", secrets_stage),
    ("source mixing", mixing_stage),
    ("token encoding", encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
