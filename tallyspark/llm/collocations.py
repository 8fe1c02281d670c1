"""Find phrases whose words stand together far more often than chance, with counting quotient filters.

Frequent words get numbers, and a phrase is a number too: that of its first
words, itself a frequent phrase, followed by that of its last word.  A
reversible shuffle of these bits spreads phrases evenly.  The high part of the
result, the quotient, is then kept only as a count of entries for each of its
values, and the rest, the remainder, in full: a filter holds exact counts in
little more than the remainders.  Each task fills filters for some of the
text, Spark brings the filters of equal key ranges together, and they are
merged in order.  A phrase of n words is counted only where its first and its
last n - 1 words are frequent, since it can't be frequent elsewhere.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.columns import ROWS_AT_ONCE
from tallyspark.llm.ngram_model import read_arrays, write_arrays
from tallyspark.llm.storage import new_folder, shuffle_files_freed, stored

#: Distinct words, and phrases, that a task counts before it passes them on.
HELD_WORDS, HELD = 300_000, 3_000_000
#: Entries, at most, in the files that hold the numbers of words or phrases, and in one merged filter.
FILE_ENTRIES = 4_000_000

#: A-Z count as a-z; all that ends a piece of text becomes a line feed.
FOLDED = bytes(10 if chr(c) in ".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Stands between pieces; no word can be a full stop.
END = "."


def words_and_ends(texts: list[str | None]) -> pa.Array:
    """The words of all texts in order, with ``END`` after each piece."""
    folded = "\n".join([*(t or "" for t in texts), ""]).encode("utf-8", "surrogatepass").translate(FOLDED).replace(b"\n", b" . ")
    return pc.ascii_split_whitespace(pa.array([folded.strip()], pa.large_string())).flatten()


def by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """(lang, words and ends) for some texts (lang, text) of one language at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            texts = defaultdict(list)
            for lang, text in zip(*[c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns]):
                texts[lang].append(text)
            for lang, own in texts.items():
                yield lang, words_and_ends(own)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) of a task's texts, each word once as far as ``HELD_WORDS`` allows."""
    held: dict[str, list[tuple[pa.Array, np.ndarray]]] = defaultdict(list)

    def add_up() -> int:
        for lang, own in held.items():
            words, n = zip(*own)
            coded = pa.concat_arrays(words).dictionary_encode()
            held[lang] = [(coded.dictionary, np.bincount(coded.indices.to_numpy(), np.concatenate(n)).astype(np.int64))]
        return sum(len(words) for [(words, _)] in held.values())

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, [(words, n)] in held.items():
            table = pa.table({"lang": pa.repeat(lang, len(words)), "word": words.cast(pa.large_binary()).cast(pa.binary()), "n": n})
            yield from table.filter(pc.not_equal(words, END)).to_batches(50_000)
        held.clear()

    n_held = 0
    for lang, text in by_lang(batches):
        words, n = text.value_counts().flatten()
        held[lang].append((words, n.to_numpy()))
        n_held += len(words)
        if n_held > 2 * HELD_WORDS:
            n_held = add_up()
            if n_held > HELD_WORDS:
                yield from rows()
                n_held = 0
    add_up()
    yield from rows()


def word_keys(lang: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each word in its language: the first finds its place, the second tells it from others."""
    start = lang.encode("utf-8", "surrogatepass") + b" "
    both = b"".join(xxhash.xxh3_128_digest(start + w) for w in words)
    first, second = np.frombuffer(both, np.uint64).reshape(-1, 2).T
    return first, second


def shuffle_bits(keys: np.ndarray, width: int, back: bool = False) -> np.ndarray:
    """A reversible shuffle of numbers of ``width`` bits."""
    half, mask = np.uint64((width + 1) // 2), np.uint64((1 << width) - 1)
    factors = [0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93]
    if back:
        factors = [pow(f, -1, 1 << 64) for f in reversed(factors)]
    keys = keys ^ (keys >> half)
    for factor in factors:
        keys = keys * np.uint64(factor) & mask
        keys = keys ^ (keys >> half)
    return keys


def pack_filter(keys: np.ndarray, counts: np.ndarray, width: int) -> dict[str, bytes]:
    """A filter of distinct sorted keys below 2^width: entries by quotient, remainders, and counts (of 255 on apart)."""
    quotient_bits = min(width, max(0, len(keys).bit_length() - 1))
    rest = width - quotient_bits
    runs = np.bincount((keys >> np.uint64(rest)).astype(np.int64) if rest < 64 else np.zeros(len(keys), np.int64), minlength=1 << quotient_bits)
    size = -(-rest // 8)
    large = np.flatnonzero(counts >= 255)
    return {"runs": runs.astype(np.min_scalar_type(int(runs.max(initial=0)))).tobytes(),
            "remainders": (keys & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes(),
            "counts": np.minimum(counts, 255).astype(np.uint8).tobytes(), "large": counts[large].astype(np.int64).tobytes()}


def unpack_filter(packed: dict[str, bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys and the counts of a filter."""
    counts = np.frombuffer(packed["counts"], np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(packed["large"], np.int64)
    quotient_bits = min(width, max(0, len(counts).bit_length() - 1))
    rest = width - quotient_bits
    runs = np.frombuffer(packed["runs"], np.dtype(f"u{len(packed['runs']) >> quotient_bits}"))
    keys = np.zeros((len(counts), 8), np.uint8)
    size = -(-rest // 8)
    keys[:, :size] = np.frombuffer(packed["remainders"], np.uint8).reshape(-1, size) if size else 0
    keys = keys.view("<u8").ravel().astype(np.uint64)
    return (keys | np.repeat(np.arange(len(runs), dtype=np.uint64), runs) << np.uint64(rest) if quotient_bits else keys), counts


class Numbers:
    """Numbers of words or phrases, from 1; 0 means not frequent.  The files ``name``-i hold the sorted keys of range i."""

    def __init__(self, folder: str, name: str, width: int, file_bits: int, most: int):
        self.folder, self.name, self.width, self.file_bits, self.most = folder, name, width, file_bits, most
        self.bits = (most << file_bits).bit_length()

    def __call__(self, keys: np.ndarray, check: np.ndarray | None = None) -> np.ndarray:
        out = np.zeros(len(keys), np.int64)
        part = (keys >> np.uint64(self.width - self.file_bits)).astype(np.int64) if self.file_bits else np.zeros(len(keys), np.int64)
        for i in np.unique(part).tolist():
            held = open_file(self.folder, f"{self.name}-{i}")
            if not len(held.get("key", ())):
                continue
            rows = np.flatnonzero(part == i)
            at = np.searchsorted(held["key"], keys[rows])
            for _ in range(1 if check is None else 2):  # two words may share their first hash
                near = np.minimum(at, len(held["key"]) - 1)
                same = held["key"][near] == keys[rows] if check is None else (held["key"][near] == keys[rows]) & (held["check"][near] == check[rows])
                out[rows[same]] = i * self.most + near[same] + 1
                at = at + 1
        return out


@lru_cache(maxsize=64)
def open_file(folder: str, name: str) -> dict[str, np.ndarray]:
    return read_arrays(folder, name)


def number_words(frequent: DataFrame, folder: str) -> tuple[DataFrame, Numbers]:
    """(id, lang, phrase, a) of frequent words (lang, word, n), and their numbers."""
    file_bits = (frequent.count() // FILE_ENTRIES).bit_length()

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [xxhash.xxh3_128_digest(l.encode("utf-8", "surrogatepass") + b" " + w)
                    for l, w in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            first = np.frombuffer(b"".join(keys), np.uint64)[::2]
            part = (first >> np.uint64(64 - file_bits)).astype(np.int64) if file_bits else np.zeros(len(first), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary()), pa.array(part)], names=["lang", "word", "n", "key", "part"])

    def write(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table.column("key").to_pylist()), np.uint64).reshape(-1, 2)
        order = np.lexsort([keys[:, 1], keys[:, 0]])
        write_arrays(folder, f"words-{table.column('part')[0].as_py()}", {"key": keys[order, 0], "check": keys[order, 1]})
        return table.take(pa.array(order)).drop_columns("key").append_column("place", pa.array(np.arange(len(order))))

    placed = stored(frequent.select("lang", "word", "n").mapInArrow(add_keys, "lang string, word binary, n long, key binary, part long")
                    .groupBy("part").applyInArrow(write, "lang string, word binary, n long, part long, place long"), "frequent-words")
    most = (placed.agg(F.max("place")).first()[0] or 0) + 1
    return (placed.select((F.col("part") * most + F.col("place") + 1).alias("id"), "lang", F.col("word").cast("string").alias("phrase"),
                          F.col("n").alias("a")), Numbers(folder, "words", 64, file_bits, most))


def encode(texts: DataFrame, words: Numbers) -> DataFrame:
    """(ids): the numbers of the words of some texts in order, 8 bytes each or 4 if they fit; 0 for other words and ends."""
    kind = np.uint32 if words.bits <= 32 else np.uint64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, own in by_lang(batches):
            coded = own.dictionary_encode()
            ids = words(*word_keys(lang, coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False))).astype(kind)
            ids[coded.dictionary.index(END).as_py()] = 0
            yield pa.record_batch([pa.array([ids[coded.indices.to_numpy()].tobytes()], pa.binary())], names=["ids"])

    return texts.mapInArrow(run, "ids binary")


def phrase_keys(levels: list[Numbers], ids: np.ndarray) -> np.ndarray:
    """Shuffled keys of all phrases one word longer than ``levels`` has, if their first and last words are frequent."""
    words, start, at = levels[0], ids, np.arange(len(ids))
    for level, longer in enumerate([*levels[1:], None], 1):
        # ``start`` numbers the frequent phrases of ``level`` words that begin at the places ``at``.
        at, start = at[start > 0], start[start > 0]
        follows = np.flatnonzero(np.diff(at) == 1)
        at, start = at[follows], start[follows]
        last = at + level
        keys = shuffle_bits(start.astype(np.uint64) << np.uint64(words.bits) | ids[last].astype(np.uint64), levels[level - 1].bits + words.bits)
        if longer is None:
            return keys
        start = longer(keys)
    return start


def number_phrases(found: DataFrame, levels: list[Numbers], folder: str, width: int) -> tuple[DataFrame, Numbers]:
    """(id, first, last, a) of frequent phrases (key, a) one word longer than those of ``levels``, and their numbers.

    Few phrases are frequent, so they fill far fewer files than there were ranges to count in.
    """
    words, name = levels[0], f"phrases-{len(levels) + 1}"
    file_bits = min(width, (found.count() // FILE_ENTRIES).bit_length())

    def write(table: pa.Table) -> pa.Table:
        part, keys = table.column("part")[0].as_py(), table.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        write_arrays(folder, f"{name}-{part}", {"key": keys})
        plain = shuffle_bits(keys, width, back=True)
        return pa.table({"part": np.full(len(keys), part), "place": np.arange(len(keys)),
                         "first": (plain >> np.uint64(words.bits)).astype(np.int64),
                         "last": (plain & np.uint64((1 << words.bits) - 1)).astype(np.int64), "a": table.column("a").to_numpy()[order]})

    part = F.shiftrightunsigned("key", width - file_bits) if file_bits else F.lit(0).cast("long")
    placed = stored(found.withColumn("part", part).groupBy("part")
                    .applyInArrow(write, "part long, place long, first long, last long, a long"), "numbered-phrases")
    most = (placed.agg(F.max("place")).first()[0] or 0) + 1
    return (placed.select((F.col("part") * most + F.col("place") + 1).alias("id"), "first", "last", "a"),
            Numbers(folder, name, width, file_bits, most))


def count_phrases(encoded: DataFrame, levels: list[Numbers], folder: str, n_words: int, least: int) -> tuple[DataFrame, Numbers]:
    """(id, first, last, a) of frequent phrases one word longer than those of ``levels``, and their numbers."""
    words = levels[0]
    width = levels[-1].bits + words.bits
    if width > 64:
        raise ValueError("the numbers of frequent phrases and words don't fit in 64 bits together; raise the least count")
    range_bits = min(width, (n_words // FILE_ENTRIES).bit_length())
    kind, rest = np.uint32 if words.bits <= 32 else np.uint64, width - range_bits

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n_waiting = [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            keys, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
            waiting.clear()
            part = (keys >> np.uint64(rest)).astype(np.int64) if rest < 64 else np.zeros(len(keys), np.int64)
            cuts = np.searchsorted(part, np.arange((1 << range_bits) + 1))
            for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                if b > a:
                    packed = pack_filter(keys[a:b] & np.uint64((1 << rest) - 1), n[a:b], rest)
                    yield pa.record_batch([pa.array([i]), *[pa.array([v], pa.binary()) for v in packed.values()]], names=["part", *packed])

        for batch in batches:
            for ids in batch.column(0):
                waiting.append(phrase_keys(levels, np.frombuffer(ids.as_py(), kind)))
                n_waiting += len(waiting[-1])
                if n_waiting > HELD:
                    yield from rows()
                    n_waiting = 0
        yield from rows()

    def merge(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        filters = [unpack_filter(row, rest) for row in table.drop_columns("part").to_pylist()]
        keys, n = (np.concatenate(x) for x in zip(*filters))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        n = np.add.reduceat(n[order], first)
        keys = keys[first][n >= least] | (np.uint64(part) << np.uint64(rest) if range_bits else np.uint64(0))
        return pa.table({"key": keys.view(np.int64), "a": n[n >= least]})

    found = stored(encoded.mapInArrow(fill, "part long, runs binary, remainders binary, counts binary, large binary")
                   .groupBy("part").applyInArrow(merge, "key long, a long"), "frequent-phrases")
    return number_phrases(found, levels, folder, width)


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """(lang, size, phrase, a) of all phrases of up to ``longest`` words that occur at least ``least`` times, and (lang, n).

    ``phrase`` has its words joined by spaces, ``a`` is its number of
    occurrences, and n that of all words in a language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    counted = stored(texts.mapInArrow(count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    folder = new_folder(docs.sparkSession, "phrase-numbers")
    totals = stored(counted.groupBy("lang").agg(F.sum("n").alias("n")), "lang-words")
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    words, numbers = number_words(counted.where(F.col("n") >= least), folder)
    encoded = stored(encode(texts, numbers), "word-numbers")
    levels, phrases = [numbers], [words.withColumn("size", F.lit(1))]
    last = words.select(F.col("id").alias("last"), F.col("phrase").alias("word"))
    for size in range(2, longest + 1):
        found, numbers = count_phrases(encoded, levels, folder, n_words, least)
        levels.append(numbers)
        before = phrases[-1].select(F.col("id").alias("first"), "lang", "phrase")
        phrases.append(stored(found.join(before, "first").join(last, "last").select(
            "id", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "a", F.lit(size).alias("size")), "phrases"))
    return reduce(DataFrame.unionByName, phrases).drop("id"), totals


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language in ``docs`` (lang, text): lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``longest`` words that occurs a >= ``least`` times is cut
    in two where its parts, with l and r occurrences, make it least
    surprising: score = floor(1000 a n / (l r)), with n words in the language.
    Of equal cuts the first counts.  A phrase that never occurs outside a
    longer one is left out.  Equal scores go by ``a`` and then by phrase.

    Phrases don't go beyond ``. , ; : ! ?`` or the end of a line or text.  A
    null language is "und"; a null text has no words; repeated rows count each.
    """
    found, totals = frequent_phrases(docs, least, longest)
    counts = stored(found, "phrase-counts")
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, n: F.array_join(F.slice("words", start, n), " ")
    shorter = F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1))
    inside = (phrases.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    alone = phrases.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    side = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
    cuts = (alone.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
            .join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(totals, "lang"))
    score = F.expr("CAST(1000 AS DECIMAL(4, 0)) * CAST(a AS DECIMAL(16, 0)) * CAST(n AS DECIMAL(16, 0)) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    scored = (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
