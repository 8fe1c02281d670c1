"""Rank all documents for each of many search items, adding up what the items share only once.

A document's score for an item is the sum of the scores of the item's terms.
Items of a block are written as sums over a common graph: terms that the same
many items hold come first in each item, and neighbours that stand together in
two items or more become one node, level by level, until no pair repeats.
Tasks then work on some documents at a time: each node is one addition of two
rows of numbers, however many items need it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.columns import ROWS_AT_ONCE
from tallyspark.llm.storage import stored

#: Terms, with repeats, of the items that are scored in one pass over the documents.
BLOCK_TERMS = 200_000
#: Numbers that a task holds as partial sums.
SUMS_HELD = 4_000_000

#: ASCII other than letters and digits separates terms; A-Z count as a-z.
FOLDED = bytes(ord(" ") if c < 128 and not chr(c).isalnum() else c + 32 if 65 <= c <= 90 else c for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLDED).split()


class SharedSums:
    """Items as sums over shared nodes.

    The first nodes are the leaves: a term of ``terms`` taken ``copies``
    times.  Each of ``levels`` adds nodes, of two earlier ones each.  What
    is left of an item is its run of ``parts`` from ``starts`` on.  Items need
    at least one term.
    """

    def __init__(self, items: list[list[bytes]]):
        found = [np.unique(np.array(t, object), return_counts=True) for t in items]
        self.vocabulary = {w: i for i, w in enumerate(sorted(set().union(*(w.tolist() for w, _ in found))))}
        item = np.repeat(np.arange(len(items)), [len(w) for w, _ in found])
        term = np.array([self.vocabulary[w] for own, _ in found for w in own], np.int64)
        copies = np.concatenate([n for _, n in found]) if found else np.zeros(0, np.int64)
        # Copies go by powers of two, so that items with the same terms share them whatever their counts.
        powers = [1 << b for b in range(int(copies.max(initial=1)).bit_length())]
        item, term, copies = np.concatenate([np.stack([item, term, np.full(len(item), p)])[:, copies & p > 0] for p in powers], 1)
        leaves, leaf = np.unique(np.stack([term, copies], 1), axis=0, return_inverse=True)
        leaf = leaf.ravel()
        # Leaves of the same items get the same number of items and the same signature, and so stand side by side.
        digest = np.array([xxhash.xxh3_64_intdigest(i.to_bytes(8, "little")) for i in range(len(items))], np.uint64)
        signature = np.zeros(len(leaves), np.uint64)
        np.bitwise_xor.at(signature, leaf, digest[item])
        order = np.lexsort([signature, -np.bincount(leaf, minlength=len(leaves))])
        self.terms, self.copies = leaves[order].T if len(leaves) else np.zeros((2, 0), np.int64)
        node = np.argsort(order)[leaf]
        rows = np.lexsort([node, item])
        item, node, self.n_nodes, self.levels = item[rows], node[rows], len(leaves), []
        while len(pairs := np.stack([node[:-1], node[1:]], 1)[item[1:] == item[:-1]]):
            at = np.flatnonzero(item[1:] == item[:-1])
            pairs, kind, n = np.unique(pairs, axis=0, return_inverse=True, return_counts=True)
            held = np.zeros(len(node) + 1, np.int64)
            held[at + 1] = n[kind.ravel()]
            # Of pairs that overlap, the one that more items hold is joined.
            chosen = (held[at + 1] > 1) & (held[at + 1] > held[at]) & (held[at + 1] >= np.append(held[2:], 0)[at])
            if not chosen.any():
                break
            used, joined = np.unique(kind.ravel()[chosen], return_inverse=True)
            node[at[chosen]] = self.n_nodes + joined
            item, node = np.delete(item, at[chosen] + 1), np.delete(node, at[chosen] + 1)
            self.levels.append(pairs[used])
            self.n_nodes += len(used)
        self.parts, self.starts = node, np.flatnonzero(np.diff(item, prepend=-1))

    def totals(self, leaves: np.ndarray) -> np.ndarray:
        """The sum of each item (rows) for each document (columns), from the scores of the leaves."""
        sums = np.empty((self.n_nodes, leaves.shape[1]), np.int64)
        sums[:len(leaves)] = leaves
        at = len(leaves)
        for pairs in self.levels:
            np.add(sums[pairs[:, 0]], sums[pairs[:, 1]], out=sums[at:at + len(pairs)])
            at += len(pairs)
        return np.add.reduceat(sums[self.parts], self.starts)


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): terms in each document with any, and how often those of ``vocabulary`` occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                split = [terms_of(t) for t in part.column(1).to_pylist()]
                sizes = np.fromiter(map(len, split), np.int64, len(split))
                known = np.concatenate([np.fromiter(map(vocabulary.get, s, repeat(-1)), np.int64, len(s)) for s in split])
                keys = (np.repeat(np.arange(len(split)), sizes) * len(vocabulary) + known)[known >= 0]
                keys, n = np.unique(keys, return_counts=True)
                ends = np.searchsorted(keys, np.arange(len(split) + 1) * len(vocabulary)).astype(np.int32)
                lists = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), lists((keys % max(len(vocabulary), 1)).astype(np.int32)), lists(n)],
                    names=["doc_id", "n", "terms", "counts"]).filter(pa.array(sizes > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


def best(found: list[np.ndarray], most: int) -> list[np.ndarray]:
    """Of rows (item, score, missing id, id) the ``most`` first ones of each item."""
    item, score, missing, doc = found
    order = np.lexsort([doc, missing, -score, item])
    item = item[order]
    first = np.flatnonzero(np.diff(item, prepend=-1))
    rank = np.arange(len(item)) - np.repeat(first, np.diff(first, append=len(item)))
    return [a[order][rank < most] for a in found]


def score_documents(counted: DataFrame, shared: SharedSums, weights: np.ndarray, n_docs: int, n_terms: int, most: int) -> DataFrame:
    """(item, doc_id, score): each task's ``most`` best documents for each item, by the item's place in ``shared``."""
    at_once = max(1, SUMS_HELD // (shared.n_nodes + len(shared.parts)))

    def flat(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4
        least = np.ones(len(shared.starts), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                n = part.column("n").to_numpy()
                column = np.repeat(np.arange(len(n)), np.diff(part.column("terms").offsets.to_numpy()))
                term, count = flat(part.column("terms")), flat(part.column("counts"))
                length = 100 - 25 + 25 * n * n_docs // n_terms
                scores = np.zeros((len(weights), len(n)), np.int64)
                scores[term, column] = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[column]))
                totals = shared.totals(scores[shared.terms] * shared.copies[:, None])
                item, column = np.nonzero(totals >= least[:, None])
                if len(item):
                    ids = part.column("doc_id")
                    new = [item, totals[item, column], ids.is_null().to_numpy(zero_copy_only=False).astype(np.int64)[column],
                           ids.fill_null(0).to_numpy()[column]]
                    held = best([np.concatenate(x) for x in zip(held, new)], most)
                    full = np.flatnonzero(np.bincount(held[0], minlength=len(least)) == most)
                    least[full] = held[1][np.searchsorted(held[0], full, side="right") - 1]
        item, score, missing, doc = held
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc, mask=missing > 0), pa.array(score)], names=["item", "doc_id", "score"])

    return counted.mapInArrow(run, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` best rows of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    A term's weight falls with the number of documents that have it; its share
    of the score grows with its count in the document, less so in long ones.
    All is exact whole-number arithmetic.  Equal scores go by ascending
    doc_id, missing ids last; repeated rows of ``docs`` are ranked each.

    Null texts and texts without terms match nothing.  Repeated rows of
    ``items`` count once; different texts with one id are ranked apart.
    Items are taken in blocks, each with one pass over all documents.
    """
    spark = docs.sparkSession
    sized = items.select(F.col("item_id"), "text", F.length("text").alias("size")).where("size > 0").distinct()
    blocks = 1 + (sized.agg(F.sum("size")).first()[0] or 0) // (6 * BLOCK_TERMS)
    ranked = []
    for block in range(blocks):
        rows = [(r.item_id, t) for r in sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
                if (t := terms_of(r.text))]
        if not rows:
            continue
        shared = SharedSums([t for _, t in rows])
        counted = stored(count_terms(docs, shared.vocabulary), "term-counts")
        n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        held_by = np.zeros(len(shared.vocabulary), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a block's terms
            held_by[term] = n
        weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
        names = spark.createDataFrame(list(enumerate(i for i, _ in rows)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked.append(score_documents(counted, shared, weights, n_docs, n_terms, most).join(F.broadcast(names), "item")
                      .withColumn("item", F.col("item") + F.lit(block << 32)))
    if not ranked:
        return items.sparkSession.createDataFrame([], items.select("item_id").schema).selectExpr(
            "item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    found = ranked[0]
    for more in ranked[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
