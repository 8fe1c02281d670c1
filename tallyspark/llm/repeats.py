"""Remove long passages that occur more than once anywhere in a corpus.

Suffixes are compared by hashes of their prefixes.  Each round hashes a longer
prefix anew and drops suffixes whose hash is unique, until the prefix is as long
as the passages sought.  Here the prefixes grow from 145 to 385 to 400 bytes.

To rank every byte position would take many times the corpus in shuffles.  So
the first round ranks one suffix for a whole run of passages: every 400-byte
passage has an anchor, the position in its middle half whose 8 bytes hash
lowest, and equal passages have equal anchors.  The passages around one anchor
(128 on average) all hold the same 145 bytes, so if those occur once, none of
the passages repeats.  If the whole run recurs, all of them do.  Only runs in
between, at the edges of a repeat, go on to a longer prefix and shorter runs.
The result is the same as from all positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.columns import add_columns
from tallyspark.llm.storage import stored

#: Bytes of a passage.
PASSAGE = 400
#: An anchor lies 72 to 327 bytes after the start of its passages.
NEAREST, RUN = 72, 256
#: Passage starts for which anchors are found in one go.
PIECE = 1 << 20
NODES = "text_key binary, anchor int, low int, high int, rank long, whole_1 long, whole_2 long"


def anchored_runs(data: bytes) -> Iterator[tuple[int, int, int]]:
    """(anchor, low, high): the passages that start from low to high share the anchor."""
    starts = len(data) - PASSAGE + 1
    for at in range(0, starts, PIECE):
        n = min(PIECE, starts - at)
        part = data[at + NEAREST:at + n + PASSAGE - 1]
        words = np.ndarray((n + RUN - 1,), "<u8", part, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
        words ^= words >> np.uint64(29)
        words *= np.uint64(0xBF58476D1CE4E5B9)
        # The position in the low bits makes the leftmost of equal words the lowest.
        words = words & np.uint64(0xFFFFFFFFFF000000) | np.arange(len(words), dtype=np.uint64)
        rows = np.full(-(-len(words) // RUN) * RUN, np.iinfo(np.uint64).max, np.uint64)
        rows[:len(words)] = words
        rows = rows.reshape(-1, RUN)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        anchors = (np.minimum(behind[:n], ahead[RUN - 1:RUN - 1 + n]) & np.uint64(0xFFFFFF)).astype(np.int64)
        lows = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
        highs = np.append(lows[1:] - 1, n - 1)
        yield from zip((anchors[lows] + at + NEAREST).tolist(), (lows + at).tolist(), (highs + at).tolist())


def ranked(data: bytes, first: int, anchor: int, low: int, high: int, size: int) -> Iterator[tuple[int, ...]]:
    """(anchor, low, high, rank, whole_1, whole_2) of the runs of at most ``size`` starts within low..high.

    ``data`` begins at byte ``first`` of its text.  ``rank`` stands for the
    bytes that all passages of such a run share, which is a prefix of the
    suffix at the run's last possible start; ``whole`` for the run's full bytes.
    """
    for step in range((anchor - high - NEAREST) // size, (anchor - low - NEAREST) // size + 1):
        near = NEAREST + step * size
        far = near + size - 1
        a, b = max(low, anchor - far), min(high, anchor - near)
        shared = xxhash.xxh3_64_intdigest(data[anchor - near - first:anchor - far + PASSAGE - first], step)
        whole = xxhash.xxh3_128_digest(data[a - first:b + PASSAGE - first], (anchor - a) * 512 + anchor - b)
        yield (anchor, a, b, shared - (1 << 63), int.from_bytes(whole[:8], "big", signed=True),
               int.from_bytes(whole[8:], "big", signed=True))


def as_batch(keys: list[bytes], rows: list[tuple[int, ...]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 6
    kinds = [pa.int32()] * 3 + [pa.int64()] * 3
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                      names=["text_key", "anchor", "low", "high", "rank", "whole_1", "whole_2"])


def first_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of whole texts (text_key, text)."""
    for batch in batches:
        keys, rows = [], []
        for key, text in zip(batch.column(0), batch.column(1)):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            for run in anchored_runs(data):
                rows += ranked(data, 0, *run, RUN)
            keys += [key.as_py()] * (len(rows) - len(keys))
            if len(rows) > 50_000:
                yield as_batch(keys, rows)
                keys, rows = [], []
        yield as_batch(keys, rows)


def next_ranks(size: int):
    """Split runs (text_key, anchor, low, high, first, data) into runs of ``size`` starts."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                keys, rows = [], []
                for key, anchor, low, high, first, data in zip(*[c.to_pylist() for c in batch.slice(at, 2000).columns]):
                    rows += ranked(data, first, anchor, low, high, size)
                    keys += [key] * (len(rows) - len(keys))
                yield as_batch(keys, rows)
    return split


def settle(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that repeat as a whole, and one of each kind of run whose shared bytes repeat in another run."""
    same = (F.min("whole_1") == F.max("whole_1")) & (F.min("whole_2") == F.max("whole_2"))
    # Stored first, so that Spark can split the runs of a very common rank between tasks when it joins.
    ranks = stored(nodes.groupBy("rank").agg(F.count(F.lit(1)).alias("n"), same.alias("same")).where("n > 1").drop("n"), "ranks")
    repeated = stored(nodes.join(ranks, "rank"), "repeated-runs")
    mixed = repeated.where("NOT same")
    key = ["rank", "whole_1", "whole_2"]
    kinds = stored(mixed.groupBy(*key).agg(F.count(F.lit(1)).alias("n"),
                                           F.min(F.struct("text_key", "anchor", "low", "high")).alias("one")), "run-kinds")
    again = mixed.join(kinds.where("n > 1").select(*key), key, "left_semi")
    whole = repeated.where("same").select("text_key", "low", "high").unionByName(again.select("text_key", "low", "high"))
    return whole, kinds.select("one.*")


def run_texts(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """``runs`` with their own bytes (``data``, from byte ``first``), each taken from one copy of its text."""
    one = texts.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    wanted = (runs.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "low", "high")).alias("runs"))
              .join(one, "text_key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, runs in zip(*batch.columns):
                data, own = text.as_buffer().to_pybytes(), runs.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(own), pa.binary()),
                     *[pa.array([r[c] for r in own], pa.int32()) for c in ("anchor", "low", "high", "low")],
                     pa.array([data[r["low"]:r["high"] + PASSAGE] for r in own], pa.binary())],
                    names=["text_key", "anchor", "low", "high", "first", "data"])

    t, w = texts.alias("t"), wanted.alias("w")
    matched = t.join(w, (F.col("t.text_key") == F.col("w.text_key")) & F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")))
    return matched.select("t.text_key", "t.text", "w.runs").mapInArrow(
        cut, "text_key binary, anchor int, low int, high int, first int, data binary")


def repeated_passages(texts: DataFrame) -> DataFrame:
    """(text_key, runs): for each text with repeats, the first and last starts of repeated passages."""
    whole, left = settle(stored(texts.select("text_key", "text").mapInArrow(first_ranks, NODES), "runs"))
    found = [whole]
    data = stored(run_texts(texts, left), "run-texts")
    whole, left = settle(stored(data.mapInArrow(next_ranks(16), NODES), "runs"))
    found.append(whole)
    d, r = data.alias("d"), left.alias("r")
    inside = ((F.col("d.text_key") == F.col("r.text_key")) & (F.col("d.anchor") == F.col("r.anchor"))
              & (F.col("r.low") >= F.col("d.low")) & (F.col("r.high") <= F.col("d.high")))
    single = d.join(r, inside).select("r.text_key", "r.anchor", "r.low", "r.high", "d.first", "d.data")
    found.append(settle(stored(single.mapInArrow(next_ranks(1), NODES), "runs"))[0])
    return (reduce(DataFrame.unionByName, found).distinct()
            .groupBy("text_key").agg(F.collect_list(F.struct("low", "high")).alias("runs")))


def cut_out(texts: list[str | None], runs: list[list[dict] | None]) -> list[list]:
    kept, removed, sizes = [], [], []
    for text, own in zip(texts, runs):
        data, spans = (text or "").encode("utf-8", "surrogatepass"), []
        for r in sorted(own or [], key=lambda r: r["low"]):
            start, end = r["low"], r["high"] + PASSAGE
            if spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], end)
            else:
                spans.append({"start": start, "end": end})
        bounds = [0, *[x for s in spans for x in (s["start"], s["end"])], len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        removed.append(spans)
        sizes.append(len(data))
    return [kept, removed, sizes]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, kept, removed) for each row of ``docs`` (doc_id, text).

    Every byte that a 400-byte passage covers which also starts anywhere else,
    in the same text or another, is removed.  Passages may overlap, don't cross
    texts, and are judged on the texts as given.  ``kept`` holds the remaining
    bytes, which may split a character; ``removed`` the (start, end) bytes of
    each removed stretch.  A null text counts as empty; repeated rows repeat
    each other's text.
    """
    texts = docs.select("doc_id", "text", F.substring(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16).alias("text_key"))
    found = stored(repeated_passages(texts), "repeats")
    return add_columns(texts.join(found, "text_key", "left").drop("text_key"), ["text", "runs"],
                       "kept binary, removed array<struct<start: int, end: int>>, n_bytes long", cut_out).drop("text", "runs")
