"""Ready-to-run jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

Tokenizer files come from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (bpe, collocations, decontamination, lexical_search, mixing, ngram_model, quality, repeats,
                            secret_scan, simhash, source_quality, token_tree, vectors)


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*columns)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing every repeated 400-byte passage leaves of each document."""
    done = repeats.remove_repeats(documents(spark, data_dir, "doc_id", "text"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return done.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of all documents with the verdicts of the base and the current policy."""
    ledger = quality.rule_ledger(documents(spark, data_dir, "doc_id", "text")).drop("text")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"), "failed_rules")


def secret_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in each document: counts by kind, and all spans."""
    found = secret_scan.scan_secrets(documents(spark, data_dir, "doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"),
                        F.sha2(secret_scan.spans_text(("assign", "access", "hex")), 256).alias("base_sha256"),
                        secret_scan.spans_text().alias("spans"))


def token_counts_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document before and after its secrets are replaced, encoding only what changed."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    counted = token_tree.count_tokens(documents(spark, data_dir, "doc_id", "text"), ranks)
    found = secret_scan.scan_secrets(counted.withColumnRenamed("n_tokens", "n_tokens_before"), ranks)
    edited = token_tree.apply_edits(found.withColumn("edits", secret_scan.redactions("secrets", "[SECRET]")), ranks)
    return edited.select("doc_id", "n_tokens_before", "n_tokens", F.size("edits").cast("long").alias("n_edits"),
                         "n_encoded_chars", F.size("leaf_chars").cast("long").alias("n_leaves"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn so that no source repeats over four times as often as another, and none is left out."""
    docs = documents(spark, data_dir, "doc_id", "source", "text")
    return mixing.mix_sources(docs, max_repeats=4.0).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and n-gram model scores of all documents, learnt from nine tenths of them."""
    return ngram_model.held_out_scores(documents(spark, data_dir, "doc_id", "text")).drop("text").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document and the text decoded from them, as digests."""
    done = bpe.round_trip(documents(spark, data_dir, "doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    return done.select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of at least 0.93."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 0.93)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of each document over 4-word shingles, and its group at 4 differing bits."""
    return simhash.simhash_groups(documents(spark, data_dir, "doc_id", "text"), 4, 4).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def ranked_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.rank_documents(documents(spark, data_dir, "doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 10 words of benchmark items, and in which items."""
    found = decontamination.find_test_passages(documents(spark, data_dir, "doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language that occur at least 100 times."""
    return collocations.collocations(documents(spark, data_dir, "lang", "text"))


def source_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens of each source and the shares that quality rules reject."""
    return source_quality.source_quality(documents(spark, data_dir, "source", "text"))
