"""Word vectors from factorised co-occurrence counts.

Each word is described by how much more often than by chance it stands near
each of the most frequent words.  These rows are projected on the directions
in which they differ most.  The rows stay on the executors; the Spark driver
holds only products between the ``contexts`` columns, whatever the number of
words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.text import build_vocabulary
from tallyspark.sources.sinks import store_once

CONTEXTS = 1000
#: Rows of products that are added up together.
BLOCK = 50


def neighbours(tokens: DataFrame, window: int) -> DataFrame:
    """(word, context) for every two tokens of a post that are at most ``window`` apart, in both orders."""
    near = F.transform("tokens", lambda word, i: F.struct(word.alias("word"), F.concat(
        F.slice("tokens", F.greatest(i - window, F.lit(0)) + 1, F.least(i, F.lit(window))), F.slice("tokens", i + 2, window)).alias("near")))
    return tokens.select(F.inline(near)).select("word", F.explode("near").alias("context"))


def association_rows(tokens: DataFrame, vocabulary: DataFrame, window: int, contexts: int) -> DataFrame:
    """(word, columns, strengths): for each word of ``vocabulary`` with any, its ties to the most frequent words."""
    known = store_once(vocabulary.orderBy(F.desc("count"), "word").limit(contexts).select("word", "count"), "context-words")
    top = [r.word for r in known.orderBy(F.desc("count"), "word").collect()]  # at most ``contexts`` words
    columns = known.sparkSession.createDataFrame(list(enumerate(top)), "column int, context string")
    # Without the hint Spark sends out the neighbours, which it can't know to outnumber the columns by far.
    pairs = neighbours(tokens, window).join(F.broadcast(columns), "context").groupBy("word", "column").agg(F.count(F.lit(1)).alias("n"))
    pairs = store_once(pairs.join(vocabulary.select("word"), "word", "left_semi"), "word-pairs")
    by_word, by_column = pairs.groupBy("word").agg(F.sum("n").alias("of_word")), pairs.groupBy("column").agg(F.sum("n").alias("of_column"))
    total = pairs.agg(F.sum("n").alias("total")).first().total or 0
    strength = F.log1p(F.col("n") * F.lit(float(total)) / (F.col("of_word") * F.col("of_column")))
    return (pairs.join(by_word, "word").join(by_column, "column").groupBy("word")
            .agg(F.sort_array(F.collect_list(F.struct("column", strength.alias("strength")))).alias("row"))
            .select("word", F.col("row.column").alias("columns"), F.col("row.strength").alias("strengths")))


def dense(batch: pa.RecordBatch, width: int) -> np.ndarray:
    rows = np.zeros((batch.num_rows, width))
    columns, strengths = batch.column("columns"), batch.column("strengths")
    rows[np.repeat(np.arange(batch.num_rows), np.diff(columns.offsets.to_numpy())), columns.flatten().to_numpy()] = strengths.flatten().to_numpy()
    return rows


def products(rows: DataFrame, width: int) -> np.ndarray:
    """Sums over all words of the products of each two columns, added up on the executors."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = dense(batch.slice(at, 1000), width)
                total += part.T @ part
        for at in range(0, width, BLOCK):
            yield pa.record_batch([pa.array([at]), pa.array([total[at:at + BLOCK].tobytes()])], names=["at", "sums"])

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"at": table.column("at")[:1], "sums": [sum(np.frombuffer(s) for s in table.column("sums").to_pylist()).tobytes()]})

    found = rows.mapInArrow(multiply, "at long, sums binary").groupBy("at").applyInArrow(add, "at long, sums binary").collect()
    found.sort(key=lambda r: r["at"])
    return np.concatenate([np.frombuffer(r.sums) for r in found]).reshape(width, width) if found else np.zeros((width, width))


def train_word_vectors(tokens: DataFrame, size: int = 200, window: int = 5, min_count: int = 5, contexts: int = CONTEXTS) -> DataFrame:
    """(word, vector) for each word that occurs at least ``min_count`` times in ``tokens`` (post_id, tokens).

    Words that stand near the same words get vectors that point the same way.
    A word without neighbours gets zeros, and so do places beyond the number
    of directions in which words differ.
    """
    vocabulary = store_once(build_vocabulary(tokens, min_count), "vocabulary")
    rows = store_once(association_rows(tokens, vocabulary, window, contexts), "word-rows")
    strengths, directions = np.linalg.eigh(products(rows, contexts))
    strengths, directions = strengths[::-1][:size], directions[:, ::-1][:, :size]
    # The sign of a direction is open; this choice makes reruns agree.
    directions = directions * np.where(np.take_along_axis(directions, np.abs(directions).argmax(0)[None], 0) < 0, -1, 1)
    used = strengths > 1e-9 * max(strengths[0], 1e-300)
    scale = np.where(used, np.where(used, strengths, 1) ** -0.25, 0.0)
    projection = np.zeros((contexts, size))
    projection[:, :len(scale)] = directions * scale

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = (dense(batch, contexts) @ projection).astype(np.float32)
            offsets = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * size)
            yield pa.record_batch([batch.column("word"), pa.ListArray.from_arrays(offsets, pa.array(vectors.ravel()))], names=["word", "vector"])

    found = rows.mapInArrow(project, "word string, vector array<float>")
    # Spark takes vectors for much smaller than they are and would send them all through its driver.
    return vocabulary.select("word").join(found.hint("merge"), "word", "left").select(
        "word", F.coalesce("vector", F.array_repeat(F.lit(0.0).cast("float"), size)).alias("vector"))


def word_codes(vectors: DataFrame, n: int = 4) -> DataFrame:
    """(word, codes): names of the ``n`` largest coordinates of each word's vector, with their signs.

    Words that are used alike have codes in common, so that a code stands for a kind of word.
    """
    largest = F.slice(F.sort_array(F.transform("vector", lambda x, i: F.struct(F.abs(x).alias("size"), F.concat(
        F.when(x < 0, "-").otherwise("+"), i.cast("string")).alias("code"))), asc=False), 1, n)
    return vectors.select("word", F.transform(F.filter(largest, lambda c: c["size"] > 0), lambda c: c["code"]).alias("codes"))
