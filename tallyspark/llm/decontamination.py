"""Find and remove passages of test items in training documents, with DataFrame operations only.

Every run of ``size`` words of a test item is a window.  A window that occurs
in a document covers one of the document's half windows, if these are taken at
steps of about half a window.  So the hashes of all half windows of the items
form a set, which Spark sends to all tasks if it is small enough, and only the
half windows at those steps are looked up in it.  Around each one found, all
whole windows are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.columns import beside
from tallyspark.llm.storage import stored

#: What separates words, before and after A-Z became a-z.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Words in a block of a document.
BLOCK = 4096
#: Bytes of test windows, or of their hashes, up to which they are sent to all tasks; beyond it the joins shuffle.
SENT_BYTES = 64 << 20


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z as a-z and all other letters as they are; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(text), BETWEEN + "+"), "")


def runs_of(words: Column, size: Column | int, step: int = 1) -> Column:
    """Runs of ``size`` words as structs of ``start`` (from 0) and ``run``, at every ``step`` words."""
    last = F.size(words) - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice(words, i + 1, size).alias("run")))


def half(size: int) -> tuple[int, int]:
    """Words of a half window, and the step at which every window of ``size`` words covers one."""
    return (size + 1) // 2, size - (size + 1) // 2 + 1


def sent_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """``df``, marked to be sent to all tasks if its rows have at most ``SENT_BYTES`` in all."""
    return F.broadcast(df) if (df.agg(F.sum(row_bytes)).first()[0] or 0) <= SENT_BYTES else df


def test_windows(items: DataFrame, size: int = 10) -> DataFrame:
    """(run, items): each different window of ``items`` (item_id, text) with the ids that have it, as strings.

    An item of fewer words than ``size``, but at least one, is a window of its
    own.  An item without words has none; one without an id is called "".
    """
    split = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words_of(F.col("text")).alias("words"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("words").alias("run")))
    found = F.when(F.size("words") < size, whole).otherwise(runs_of(F.col("words"), size))
    return (split.where(F.size("words") > 0).select("item", F.explode(found).alias("w")).groupBy("w.run")
            .agg(F.sort_array(F.collect_set("item")).alias("items")))


def probes(words: Column, size: int) -> Column:
    """Half windows of ``words`` at steps, each with the words of all windows of ``size`` words that cover it."""
    own, step = half(size)
    before = lambda h: F.least(h["start"], F.lit(step - 1))
    return F.transform(runs_of(words, own, step), lambda h: F.struct(
        F.xxhash64(h["run"], F.lit(size)).alias("hash"), F.lit(size).alias("size"), (h["start"] - before(h)).alias("start"),
        F.slice(words, h["start"] - before(h) + 1, before(h) + size).alias("around")))


def find_test_passages(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) the words that lie in a window of ``items`` (item_id, text).

    Returns doc_id, text_key (XXH64 of the text), n_words, n_hit, ``spans``
    (maximal runs of hit words: start and end, from 0, end exclusive) and
    ``items`` (sorted ids of the items found).  A null text has no words.
    Repeated rows give one row each.
    """
    windows = stored(test_windows(items, size), "test-windows")
    sizes = [r[0] for r in windows.select(F.size("run")).distinct().collect()]  # at most ``size`` numbers
    own_half = F.floor((F.size("run") + 1) / 2).cast("int")
    hashes = stored(windows.select(F.size("run").alias("size"), F.inline(runs_of(F.col("run"), own_half)))
                    .select(F.xxhash64("run", "size").alias("hash"), F.lit(True).alias("known")).distinct(), "test-hashes")

    split = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.array(words_of(F.col("text"))).alias("only"))
    # A lambda's variable is computed once; a column's expression may be put in its place and computed for each block.
    blocks = F.flatten(F.transform("only", lambda words: F.transform(
        F.sequence(F.lit(0), F.size(words), F.lit(BLOCK)),
        lambda at: F.struct(at.alias("at"), F.size(words).alias("n_words"), F.slice(words, at + 1, BLOCK + size - 1).alias("words")))))
    # A row of size 0 stands for the document itself, so that documents without hits stay too.
    itself = F.array(F.struct(F.col("text_key").alias("hash"), F.lit(0).alias("size"), F.lit(0).alias("start"),
                              F.array().cast("array<string>").alias("around")))
    looked_up = (split.select("doc_id", "text_key", F.explode(blocks).alias("block")).select("doc_id", "text_key", "block.*")
                 .select("doc_id", "text_key", "n_words", "at", F.inline(F.concat(
                     F.when(F.col("at") == 0, itself).otherwise(F.slice(itself, 1, 0)), *[probes(F.col("words"), k) for k in sizes])))
                 .join(sent_if_small(hashes, F.lit(16)), "hash", "left").where("size = 0 OR known").drop("hash", "known"))
    seen = stored(looked_up, "looked-up")
    found = (seen.where("size > 0").select("doc_id", "text_key", "size", F.col("at") + F.col("start"),
                                           F.inline(runs_of(F.col("around"), F.col("size"))))
             .toDF("doc_id", "text_key", "size", "at", "start", "run")
             .join(sent_if_small(windows, F.octet_length(F.array_join(F.concat("run", "items"), " ")) + 100), "run"))
    hit = F.struct((F.col("at") + F.col("start")).alias("start"), "size")
    by_document = (seen.where("size = 0").select("doc_id", "text_key", "n_words", F.lit(None).alias("hit"), F.lit(None).alias("items"))
                   .unionByName(found.select("doc_id", "text_key", F.lit(None).alias("n_words"), hit.alias("hit"), "items"))
                   .groupBy("doc_id", "text_key")
                   .agg(F.count("n_words").alias("rows"), F.max("n_words").cast("long").alias("n_words"), F.collect_set("hit").alias("hits"),
                        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    words_hit = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["size"] - 1))))
    edges = lambda step: F.sort_array(F.array_except("hit", F.transform("hit", lambda w: w + step)))
    return (by_document.withColumn("hit", words_hit).withColumn("starts", edges(1)).withColumn("ends", edges(-1))
            .select("doc_id", "text_key", "n_words", F.size("hit").cast("long").alias("n_hit"),
                    F.zip_with("starts", "ends", lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))).alias("spans"),
                    "items", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("row")).drop("row"))


def without_words(text: Column, spans: Column) -> Column:
    """``text`` less the words in ``spans`` and what stands before each of them."""
    pieces = F.regexp_extract_all(text, F.lit(f"{BETWEEN}*{WORD}+|{BETWEEN}+$"), F.lit(0))
    kept = F.transform(F.array(pieces), lambda p: F.flatten(F.zip_with(
        F.concat(F.array(F.lit(0)), spans["end"]), F.concat(spans["start"], F.array(F.size(p))),
        lambda a, b: F.slice(p, a + 1, b - a))))
    return F.array_join(F.flatten(kept), "")


def remove_test_passages(docs: DataFrame, items: DataFrame, size: int = 10, most_hit: float = 0.5) -> DataFrame:
    """``docs`` less the words found in ``items``; documents with over ``most_hit`` of their words hit go.

    Rows keep all their columns, and rows without hits their exact text.
    """
    def cut(d: DataFrame) -> DataFrame:
        keyed = d.withColumn("_key", F.xxhash64("text"))
        found = stored(find_test_passages(d, items, size).where("n_hit > 0").distinct()
                       .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_found"), "n_words", "n_hit", "spans"), "test-passages")
        joined = keyed.join(found, (F.col("_key") == F.col("_found")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        return (joined.where(F.col("n_hit").isNull() | (F.col("n_hit") <= most_hit * F.col("n_words")))
                .withColumn("text", F.when(F.col("n_hit").isNull(), F.col("text")).otherwise(without_words(F.col("text"), F.col("spans")))))

    return beside(docs, ["_key", "_id", "_found", "n_words", "n_hit", "spans"], cut)
