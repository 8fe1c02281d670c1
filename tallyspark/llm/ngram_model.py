"""Score texts with a word n-gram model kept as memory-mapped tries.

A word is predicted from the two before it.  Counts of all pairs and triples of
words are split evenly over files by hash.  A file keeps its sorted hashes in
Elias-Fano form: where the entries of each leading part start (starts only grow,
so one bit for each part and each entry is enough), and 32 more bits of each.
How far longer contexts are trusted depends on how often they occur, and is
fitted to the training texts.

Words that were never seen are spelled by a model of the 6-byte strings in the
distinct words, in tries that each hold some first bytes.  The files lie in the
shared folder; each worker maps them and reads only what it needs, so no model
is sent around or held whole in memory.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.columns import ROWS_AT_ONCE, add_columns
from tallyspark.llm.storage import new_folder, shuffle_files_freed, stored

ORDER = 6
END = b"\n"
#: Strings or word n-grams, and distinct words, that a task holds before it passes their counts on.
HELD, HELD_WORDS = 2_000_000, 300_000
#: Probabilities are stored as 16-bit logarithms: steps of 1/2,000 in the natural logarithm, down to e^-32.
STEPS = 2000.0
#: Remembered scores of strings in a worker: 2^20 places of 12 bytes.
PLACES = 20
#: Distinct strings in a trie; more tries are made beyond it, up to one for each first byte.
TRIE_STRINGS = 4_000_000
#: Training words for each file of word n-grams; there are at least 16 files.
FILE_WORDS = 2_000_000
#: Steps of 1/20 in the logarithm of a ratio; a class of context has ``RATIOS`` of them.
RATIOS = 4002


class Starts:
    """A growing sequence 0 = s[0] <= s[1] <= ... in Elias-Fano form: one bit per entry and per step."""

    def __init__(self, bits: np.ndarray, before: np.ndarray):
        self.bits, self.before = bits, before

    @classmethod
    def of(cls, values: np.ndarray) -> Starts:
        marks = np.zeros(-(-(int(values[-1]) + len(values)) // 64) * 64, np.uint8)
        marks[values + np.arange(len(values))] = 1
        bits = np.packbits(marks, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(bits).astype(np.int64)
        return cls(bits, np.cumsum(ones) - ones)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, i, side="right") - 1
        left, bits = (i - self.before[word]).astype(np.uint8), self.bits[word]
        at = np.zeros(len(i), np.uint8)
        for size in (32, 16, 8, 4, 2, 1):
            low = np.bitwise_count(bits & np.uint64((1 << size) - 1))
            skip = (left >= low) * np.uint8(size)
            left -= low * (skip > 0)
            bits = bits >> skip
            at += skip
        return word * 64 + at - i

    def runs(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """s[i] and s[i + 1]: the next entry's bit mostly stands in the same 64 bits, behind one zero for each step."""
        start = self[i]
        place = start + i + 1
        rest = np.where(place & 63, self.bits[np.minimum(place >> 6, len(self.bits) - 1)] >> (place & 63).astype(np.uint64), np.uint64(0))
        end = start + np.bitwise_count(~rest & (rest - np.uint64(1)))
        far = np.flatnonzero(rest == 0)
        end[far] = self[i[far] + 1]
        return start, end


def quantise(p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.minimum(-np.log(p) * STEPS, 65535).round().astype(np.uint16)


def restore(code: np.ndarray) -> np.ndarray:
    """Probabilities of codes; the last code stands for zero."""
    return np.where(code == 65535, 0.0, np.exp(code / -STEPS))


def build_trie(grams: list[np.ndarray], counts: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Level arrays from sorted strings (as big-endian numbers) of 1 to ``ORDER`` bytes.

    ``seen`` is a node's share of its parent's followers and ``rest`` the
    weight that its own followers leave to shorter contexts (Witten-Bell).
    """
    levels: dict[str, np.ndarray] = {}
    keys = grams[-1]
    nodes = [keys]
    for k in range(ORDER - 1, 0, -1):
        nodes.insert(0, np.union1d(grams[k - 1], nodes[0] >> 8))
    above = None
    for k, own in enumerate(nodes, 1):
        n = np.zeros(len(own))
        n[np.searchsorted(own, grams[k - 1])] = counts[k - 1]
        levels[f"symbol_{k}"] = (own & 255).astype(np.uint8)
        if above is not None:
            parent = np.searchsorted(above, own >> 8)
            followers = np.bincount(parent, n > 0, len(above))
            total = np.bincount(parent, n, len(above)) + followers
            starts = Starts.of(np.concatenate([[0], np.cumsum(np.bincount(parent, minlength=len(above)))]))
            levels[f"bits_{k}"], levels[f"before_{k}"] = starts.bits, starts.before
            levels[f"seen_{k}"] = quantise(n / np.maximum(total, 1)[parent])
            levels[f"rest_{k}"] = quantise(np.where(total > 0, followers / np.maximum(total, 1), 1.0))
        above = own
    return levels


def find_files(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    return pa.fs.FileSystem.from_uri(folder) if urlparse(folder).scheme else (pa.fs.LocalFileSystem(), folder)


def write_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """One file of named arrays.  A repeated task writes anew and then replaces the whole file."""
    files, path = find_files(folder)
    files.create_dir(path, recursive=True)
    row = pa.record_batch([pa.array([a.tobytes()], pa.large_binary()) for a in arrays.values()],
                          names=[f"{k}:{a.dtype.str}" for k, a in arrays.items()])
    draft = f"{path}/{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out, pa.ipc.new_file(out, row.schema) as writer:
        writer.write_batch(row)
    files.move(draft, f"{path}/{name}")


def read_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """Arrays of a file, mapped from a local or mounted folder and read from any other store; {} if there is none."""
    files, path = find_files(folder)
    if files.get_file_info(f"{path}/{name}").type == pa.fs.FileType.NotFound:
        return {}
    source = pa.memory_map(f"{path}/{name}") if isinstance(files, pa.fs.LocalFileSystem) else files.open_input_file(f"{path}/{name}")
    row = pa.ipc.open_file(source).get_batch(0)
    found = {}
    for about, column in zip(row.schema.names, row.columns):
        name, kind = about.split(":")
        # The column's own buffer is the mapped file; a value taken out of the column would be a copy in memory.
        _, ends, data = column.buffers()
        size = int(np.frombuffer(ends, np.int64, 2)[1])
        found[name] = np.frombuffer(data, kind, size // np.dtype(kind).itemsize) if size else np.zeros(0, kind)
    return found


class TrieModel:
    """Looks strings up in the tries of a model folder."""

    def __init__(self, folder: str):
        self.folder, self.tries = folder, {}
        roots = read_arrays(folder, "roots")
        self.roots, self.n_tries, self.file_bits = roots["p"], int(roots["n_tries"][0]), int(roots["file_bits"][0])
        self.keys = np.full(1 << PLACES, -1, np.int64)
        self.scores = np.zeros(1 << PLACES, np.float32)

    def trie(self, number: int) -> dict[str, np.ndarray]:
        if number not in self.tries:
            self.tries[number] = read_arrays(self.folder, f"trie-{number}")
        return self.tries[number]

    def child(self, trie: dict, k: int, node: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The child of each node with this symbol on level k, or -1: a successor search among its own children."""
        low, end = Starts(trie[f"bits_{k}"], trie[f"before_{k}"]).runs(node)
        high, symbols = end, trie[f"symbol_{k}"]
        for _ in range(int(np.max(end - low, initial=0)).bit_length()):
            middle = (low + high) // 2
            less = (middle < high) & (symbols[np.minimum(middle, len(symbols) - 1)] < symbol)
            low, high = np.where(less, middle + 1, low), np.where(less, high, np.maximum(middle, low))
        found = (low < end) & (symbols[np.minimum(low, len(symbols) - 1)] == symbol)
        return np.where(found, low, -1)

    def probability(self, grams: np.ndarray, k: int = ORDER) -> np.ndarray:
        """P(last byte | the k - 1 bytes before) of distinct strings of k bytes."""
        if k == 1:
            return self.roots[grams]
        shorter, back = np.unique(grams & ((1 << 8 * (k - 1)) - 1), return_inverse=True)
        lower = self.probability(shorter, k - 1)[back]
        first = grams >> 8 * (k - 1)
        number = first % self.n_tries
        order = np.argsort(number, kind="stable")
        p = lower.copy()
        for part in np.split(order, np.flatnonzero(np.diff(number[order])) + 1) if len(grams) else []:
            trie = self.trie(int(number[part[0]]))
            if not trie:
                continue
            roots = trie["symbol_1"]
            node = np.minimum(np.searchsorted(roots, first[part]), len(roots) - 1)
            node = np.where(roots[node] == first[part], node, -1)
            for level in range(2, k):
                node, part = node[node >= 0], part[node >= 0]
                node = self.child(trie, level, node, grams[part] >> 8 * (k - level) & 255)
            node, part = node[node >= 0], part[node >= 0]
            if len(part):
                last = self.child(trie, k, node, grams[part] & 255)
                seen = np.where(last >= 0, restore(trie[f"seen_{k}"][np.maximum(last, 0)]), 0.0)
                p[part] = seen + restore(trie[f"rest_{k}"][node]) * lower[part]
        return p

    def places(self, grams: np.ndarray) -> np.ndarray:
        return (grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PLACES)).astype(np.int64)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each string's last byte; strings met before are remembered."""
        place = self.places(grams)
        out = self.scores[place]
        missed = np.flatnonzero(self.keys[place] != grams)
        if len(missed):
            new, back = np.unique(grams[missed], return_inverse=True)
            scores = np.log10(self.probability(new)).astype(np.float32)
            out[missed] = scores[back]
            # Of strings that share a place the last one stays.
            place = self.places(new)
            self.keys[place], self.scores[place] = new, scores
        return out


def byte_strings(words: list[bytes]) -> np.ndarray:
    """The ``ORDER`` bytes that end at each byte of each word and at its end; every word starts anew."""
    gap = ORDER - 1
    data = END * gap + (END * gap).join(words) + END * gap + b"\0\0"
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    blocks = sizes + gap
    strings = np.ndarray((int(blocks.sum()),), ">u8", data, 0, (1,)) >> np.uint64(64 - 8 * ORDER)
    offset = np.arange(len(strings)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return strings[offset <= np.repeat(sizes, blocks)].astype(np.int64)


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def split_words(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts in a row, A-Z as a-z, and their number by text; null counts as empty."""
    # A new array, since ascii_lower mixes up the strings of a slice.
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pa.array([t or "" for t in texts], pa.large_string())))
    words = lists.flatten()
    some = pc.not_equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)  # space at either end leaves empty strings
    ends = np.concatenate([[0], np.cumsum(some)])[lists.offsets.to_numpy()]
    return words.filter(pa.array(some)), np.diff(ends)


def tokenised(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, the place among them of each text's words and end, and the number of these by text."""
    found, sizes = split_words(texts)
    coded = found.dictionary_encode()
    words = [*coded.dictionary.cast(pa.large_binary()).to_pylist(), b""]
    sizes = sizes + 1
    places = np.full(int(sizes.sum()), len(words) - 1, np.int64)
    inner = np.ones(len(places), bool)
    inner[np.cumsum(sizes) - 1] = False
    places[inner] = coded.indices.to_numpy()
    return words, places, sizes


def word_keys(words: list[bytes]) -> np.ndarray:
    """The signed 64-bit XXH3 values that stand for words; the end of a text is the empty word."""
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)
    return (digests ^ np.uint64(1 << 63)).view(np.int64)


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit keys of ordered pairs of keys."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_ngrams(keys: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the pair and the triple that end at each word of some texts; ends stand before a text's first word.

    The last byte is zero: 56 bits tell n-grams apart and take less room.
    """
    keys = keys.view(np.uint64)
    one, two = np.roll(keys, 1), np.roll(keys, 2)
    two[np.cumsum(sizes) - sizes] = keys[-1]
    return tuple(k & np.uint64(~255 & (1 << 64) - 1) for k in (joined(one, keys), joined(joined(two, one), keys)))


def packed(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(d, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for d in data])


def tallied(arrays: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct sorted values and their counts, for about ``HELD`` values at a time."""
    waiting, n_waiting = [], 0
    for values in arrays:
        waiting.append(values)
        n_waiting += len(values)
        if n_waiting > HELD:
            whole, waiting, n_waiting = np.concatenate(waiting), [], 0
            yield np.unique(whole, return_counts=True)
    if waiting:
        yield np.unique(np.concatenate(waiting), return_counts=True)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n): each word of a task's texts once, as far as ``HELD_WORDS`` allows; the end is the empty word."""
    words: Counter = Counter()

    def rows() -> Iterator[pa.RecordBatch]:
        found = list(words.items())
        words.clear()
        for at in range(0, len(found), 50_000):
            part = found[at:at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in part], pa.binary()), pa.array([n for _, n in part], pa.int64())],
                                             names=["word", "n"])

    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            texts = batch.column(0).slice(at, ROWS_AT_ONCE).to_pylist()
            found = split_words(texts)[0].value_counts()
            for word, n in zip(found.field(0).cast(pa.large_binary()).to_pylist(), found.field(1).to_pylist()):
                words[word] += n
            words[b""] += len(texts)
            if len(words) > HELD_WORDS:
                yield from rows()
    yield from rows()


def count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, n) of the byte strings in distinct words."""
    lists = (batch.column(0).slice(at, 10_000).to_pylist() for batch in batches for at in range(0, batch.num_rows, 10_000))
    for keys, n in tallied(map(byte_strings, lists)):
        for at in range(0, len(keys), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(keys[at:at + 100_000]), pa.array(n[at:at + 100_000])], names=["key", "n"])


def ngram_counter(file_bits: int):
    """A function that gives (part, keys, counts) of a task's word n-grams, packed for each file."""
    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                words, places, sizes = tokenised(batch.column(0).slice(at, ROWS_AT_ONCE).to_pylist())
                yield from word_ngrams(word_keys(words)[places], sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in tallied(ngrams(batches)):
            cuts = np.searchsorted(keys, np.arange(1 << file_bits, dtype=np.uint64) << np.uint64(64 - file_bits)).tolist()
            for part, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(keys)])):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int64()), pa.array([packed(keys[a:b])], pa.binary()),
                     pa.array([packed(n[a:b].astype(np.uint32))], pa.binary())],
                    names=["part", "keys", "counts"])

    return count


def split_keys(keys: np.ndarray, file_bits: int, lead_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading part of keys within their file, and the 32 bits after it."""
    rest = keys << np.uint64(file_bits)
    return (rest >> np.uint64(64 - lead_bits)).astype(np.int64), (rest << np.uint64(lead_bits) >> np.uint64(32)).astype(np.uint32)


def ngram_arrays(keys: np.ndarray, n: np.ndarray, file_bits: int) -> dict[str, np.ndarray]:
    """A file of word n-grams from sorted keys; counts from 255 on stand apart."""
    lead_bits = max(1, len(keys).bit_length() - 1)
    lead, symbol = split_keys(keys, file_bits, lead_bits)
    starts = Starts.of(np.concatenate([[0], np.cumsum(np.bincount(lead, minlength=1 << lead_bits))]))
    large = np.flatnonzero(n >= 255)
    return {"bits_word": starts.bits, "before_word": starts.before, "symbol_word": symbol, "n": np.minimum(n, 255).astype(np.uint8),
            "large": large, "large_n": n[large], "lead_bits": np.array([lead_bits])}


def train(texts: DataFrame) -> tuple[str, int, int]:
    """Write a model of column ``text`` and return its folder, the number of tokens and of distinct tokens."""
    words = stored(texts.select("text").mapInArrow(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")),
                   "word-counts")
    folder = new_folder(texts.sparkSession, "ngram-model")
    n_tokens, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    file_bits = max(4, (n_tokens // FILE_WORDS).bit_length())

    def key_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = word_keys(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(keys >> 56 & 255), pa.array(keys), batch.column(1)], names=["part", "key", "n"])

    def write_ngrams(table: pa.Table) -> pa.Table:
        keys, n = merged(unpacked(table.column("keys").to_pylist(), np.uint64),
                         unpacked(table.column("counts").to_pylist(), np.uint32).astype(np.int64))
        write_arrays(folder, f"ngrams-{table.column('part')[0].as_py()}", ngram_arrays(keys, n, file_bits))
        return pa.table({"n": [len(keys)]})

    def write_words(table: pa.Table) -> pa.Table:
        keys, n = merged(table.column("key").to_numpy(), table.column("n").to_numpy())
        write_arrays(folder, f"words-{table.column('part')[0].as_py()}", {"key": keys, "n": n})
        return pa.table({"n": [len(keys)]})

    def write_trie(table: pa.Table) -> pa.Table:
        size, key, n = (table.column(c).to_numpy() for c in ("size", "key", "n"))
        levels = [merged(key[size == k], n[size == k]) for k in range(1, ORDER + 1)]
        write_arrays(folder, f"trie-{table.column('number')[0].as_py()}", build_trie(*map(list, zip(*levels))))
        return pa.table({"n": [len(key)]})

    with shuffle_files_freed(texts.sparkSession):
        (words.mapInArrow(key_words, "part long, key long, n long").groupBy("part").applyInArrow(write_words, "n long")
         .agg(F.sum("n")).collect())
        (texts.select("text").mapInArrow(ngram_counter(file_bits), "part long, keys binary, counts binary")
         .groupBy("part").applyInArrow(write_ngrams, "n long").agg(F.sum("n")).collect())
    strings = words.select("word").mapInArrow(count_strings, "key long, n long")
    ends = F.explode(F.array(*[F.struct(F.lit(k).alias("size"), F.col("key").bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("key"))
                               for k in range(1, ORDER + 1)])).alias("end")
    sizes = stored(strings.select("n", ends).groupBy("end").agg(F.sum("n").alias("n")).select("end.*", "n"), "string-counts")
    n_tries = min(256, 1 + sizes.where(F.col("size") == ORDER).count() // TRIE_STRINGS)
    number = F.expr("CAST(shiftright(key, 8 * (size - 1)) AS INT)") % n_tries
    sizes.withColumn("number", number).groupBy("number").applyInArrow(write_trie, "n long").agg(F.sum("n")).collect()
    single = np.zeros(256)
    for key, n in sizes.where("size = 1").select("key", "n").collect():  # at most 256 rows
        single[key] = n
    kinds = np.count_nonzero(single)
    write_arrays(folder, "roots", {"p": (single + (kinds or 1) / 256) / (single.sum() + (kinds or 1)),
                                   "n_tries": np.array([n_tries]), "file_bits": np.array([file_bits])})
    write_arrays(folder, "weights", {"weights": fit_weights(texts, folder, n_tokens, n_distinct).ravel()})
    return folder, n_tokens, n_distinct


def fit_weights(texts: DataFrame, folder: str, n_tokens: int, n_distinct: int) -> np.ndarray:
    """Weights by length and frequency of a context that predict the training texts best.

    One pass over all of them notes, for each word, how much better than the
    word alone the pair and the triple that end there predict it.  Equal notes
    are counted on the executors.  The weights of pairs follow from these
    counts, and then those of triples, which are compared with weighted pairs.
    The Spark driver gets at most ``RATIOS`` counts for each class of context.
    """
    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Scorer(folder, n_tokens, n_distinct)
        texts = (batch.column(0).slice(at, 2 * ROWS_AT_ONCE).to_pylist() for batch in batches for at in range(0, batch.num_rows, 2 * ROWS_AT_ONCE))
        for notes, n in tallied(map(own.notes, texts)):
            yield pa.record_batch([pa.array(notes), pa.array(n)], names=["note", "n"])

    def fitted(classes: DataFrame) -> np.ndarray:
        counts = classes.groupBy("class").agg(F.sum("n")).collect()
        found, n = np.array(counts, np.int64).reshape(-1, 2).T
        order = np.argsort(found)  # sums in one order, so that a model is the same however its texts lie
        kind, ratio, n = found[order] // RATIOS, ratio_of(found[order] % RATIOS), n[order]
        weights = np.full(32, 0.1)
        for _ in range(30):
            own = weights[kind]
            share = np.bincount(kind, n * own * ratio / (own * ratio + 1 - own), 32)
            weights = (share + 0.1) / (np.bincount(kind, n, 32) + 1)
        return weights

    seen = stored(texts.select("text").mapInArrow(note, "note long, n long").groupBy("note").agg(F.sum("n").alias("n")), "context-notes")
    pairs = fitted(seen.select(F.expr(f"note div {33 * RATIOS}").alias("class"), "n"))

    def beyond_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, triple = np.divmod(batch.column("note").to_numpy(), 33 * RATIOS)
            weight = pairs[pair // RATIOS]
            gain = np.log(weight * ratio_of(pair % RATIOS) + 1 - weight)
            with np.errstate(divide="ignore"):
                step = ratio_step(np.log(ratio_of(triple % RATIOS)) - gain)
            yield pa.record_batch([pa.array(triple // RATIOS * RATIOS + step), batch.column("n")], names=["class", "n"])

    known = seen.where(F.col("note") % (33 * RATIOS) < 32 * RATIOS)
    return np.stack([pairs, fitted(known.mapInArrow(beyond_pairs, "class long, n long"))])


def ratio_step(log_ratio: np.ndarray) -> np.ndarray:
    """Logarithms of ratios in steps of 1/20 from 1 on, with 2001 for equal; 0 stands for a ratio of zero."""
    return np.where(np.isneginf(log_ratio), 0, np.clip(np.round(20 * log_ratio), -2000, 2000) + 2001).astype(np.int64)


def ratio_of(step: np.ndarray) -> np.ndarray:
    return np.where(step == 0, 0.0, np.exp((step - 2001) / 20))


def frequency(n: np.ndarray) -> np.ndarray:
    """The class of a context that occurs n times: the binary logarithm, rounded down."""
    return np.minimum(np.log2(np.maximum(n, 1)).astype(np.int64), 31)


def blended(lower: np.ndarray, weights: np.ndarray, n: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Log probabilities from those of shorter contexts and the share n / context of a longer one."""
    weight = weights[frequency(context)]
    with np.errstate(divide="ignore"):
        seen = np.log(weight * n / np.maximum(context, 1))
    return np.where(context > 0, np.logaddexp(np.log1p(-weight) + lower, seen), lower)


class Scorer:
    """Scores lists of texts with the model in ``folder``."""

    def __init__(self, folder: str, n_tokens: int, n_distinct: int):
        self.folder, self.model = folder, TrieModel(folder)
        self.n_tokens, self.n_distinct = n_tokens, max(n_distinct, 1)
        self.total = n_tokens + 0.1 * (n_distinct + 1)
        self.weights = read_arrays(folder, "weights").get("weights", np.zeros(64)).reshape(2, 32)
        self.files: dict[str, dict[str, np.ndarray]] = {}

    def by_file(self, name: str, part: np.ndarray) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
        """Rows of each part, with the arrays of its file if there is one."""
        order = np.argsort(part, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            own = f"{name}-{part[rows[0]]}"
            if own not in self.files:
                self.files[own] = read_arrays(self.folder, own)
            if self.files[own]:
                yield rows, self.files[own]

    def word_counts(self, keys: np.ndarray) -> np.ndarray:
        n = np.zeros(len(keys), np.int64)
        for rows, held in self.by_file("words", keys >> 56 & 255):
            at = np.minimum(np.searchsorted(held["key"], keys[rows]), len(held["key"]) - 1)
            n[rows] = np.where(held["key"][at] == keys[rows], held["n"][at], 0)
        return n

    def ngram_counts(self, keys: np.ndarray) -> np.ndarray:
        keys, back = np.unique(keys, return_inverse=True)
        n = np.zeros(len(keys), np.int64)
        for rows, held in self.by_file("ngrams", (keys >> np.uint64(64 - self.model.file_bits)).astype(np.int64)):
            at = self.model.child(held, "word", *split_keys(keys[rows], self.model.file_bits, int(held["lead_bits"][0])))
            rows, at = rows[at >= 0], at[at >= 0]
            n[rows] = held["n"][at]
            large = held["n"][at] == 255
            n[rows[large]] = held["large_n"][np.searchsorted(held["large"], at[large])]
        return n[back]

    def spelled(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word's bytes and end."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        return np.add.reduceat(self.model.log10(byte_strings(words)).astype(float), np.cumsum(sizes) - sizes) * np.log(10)

    def single(self, n: np.ndarray, spelled: np.ndarray, n_tokens: int) -> np.ndarray:
        """Log probabilities without context: counts, and a share for new words that goes by their spelling."""
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(n), np.log(self.n_distinct) + spelled) - np.log(n_tokens + self.n_distinct)

    def contexts(self, keys: np.ndarray, n: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For pairs and triples, the count of each and of its context."""
        pairs, triples = map(self.ngram_counts, word_ngrams(keys, sizes))
        before = np.roll(pairs, 1)
        before[np.cumsum(sizes) - sizes] = n[-1]  # as many texts start as end
        return [(pairs, np.roll(n, 1)), (triples, before)]

    def notes(self, texts: list[str | None]) -> np.ndarray:
        """For each word of training texts with a known context: the classes of its contexts, and how well they predict it.

        A note joins the class and ratio step of the pair and those of the
        triple, both against the word alone; class 32 stands for a triple
        whose context is new.  Each word is left out of the counts that
        predict it.
        """
        words, places, sizes = tokenised(texts)
        keys = word_keys(words)
        n = self.word_counts(keys)
        alone = self.single(np.maximum(n - 1, 0), self.spelled(words), self.n_tokens - 1)[places]
        parts = []
        for count, context in self.contexts(keys[places], n[places], sizes):
            count, context = np.maximum(count - 1, 0), np.maximum(context - 1, 0)
            with np.errstate(divide="ignore"):
                step = ratio_step(np.log(count / np.maximum(context, 1)) - alone)
            parts.append(np.where(context > 0, frequency(context) * RATIOS + step, 32 * RATIOS))
        pair, triple = parts
        return (pair * 33 * RATIOS + triple)[pair < 32 * RATIOS]

    def __call__(self, texts: list[str | None]) -> list[list]:
        words, places, sizes = tokenised(texts)
        keys = word_keys(words)
        n = self.word_counts(keys)
        scores = self.single(n, self.spelled(words), self.n_tokens)[places]
        for weights, (count, context) in zip(self.weights, self.contexts(keys[places], n[places], sizes)):
            scores = blended(scores, weights, count, context)
        add = lambda values: np.add.reduceat(values, np.cumsum(sizes) - sizes).tolist()
        return [sizes.tolist(), add((n > 0)[places].astype(np.int64)), add(np.log10((n + 0.1) / self.total)[places]),
                add(scores / np.log(10))]


@lru_cache(maxsize=1)
def scorer(folder: str, n_tokens: int, n_distinct: int) -> Scorer:
    """One scorer in a worker process."""
    return Scorer(folder, n_tokens, n_distinct)


def score_texts(docs: DataFrame, folder: str, n_tokens: int, n_distinct: int) -> DataFrame:
    """``docs`` with n_tokens, n_known, base_score and score of each whole text.

    Tokens are the words, A-Z as a-z, and one end.  ``base_score`` adds up
    log10((c + 0.1) / (N + 0.1 (V + 1))) over them; ``score`` is the log10
    probability of the same words, each after the two before it.  A null or empty text
    is its end alone.
    """
    return add_columns(docs, ["text"], "n_tokens long, n_known long, base_score double, score double",
                       lambda texts: scorer(folder, n_tokens, n_distinct)(texts), 2 * ROWS_AT_ONCE)


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Score all rows of ``docs`` (doc_id, text) with a model of nine tenths of them.

    ``held_out`` marks the others: those whose CRC-32 of ``doc_id`` as text is
    a multiple of 10.  A missing id counts as an empty text, so it is held out.
    """
    marked = docs.withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0)
    folder, n_tokens, n_distinct = train(marked.where("NOT held_out"))
    return score_texts(marked, folder, n_tokens, n_distinct).withColumn("train_tokens", F.lit(n_tokens).cast("long"))
