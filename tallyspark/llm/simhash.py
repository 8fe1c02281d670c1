"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

Two fingerprints that differ in at most t of their 64 bits must agree well on
some part of them: if part i allows d_i differing bits and the sum of all
(d_i + 1) is t + 1, then at least one part differs in no more than d_i bits.
Bits that tend to agree with each other carry less information, so they share
a part, and the d_i are chosen to make as few candidates as possible.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.columns import add_columns, beside
from tallyspark.llm.links import components, spanning_links, tiled
from tallyspark.llm.storage import stored

BITS = 64
#: Cost of shuffling one probe against comparing one pair, for choosing the parts.
PROBE_COST = 500.0
#: Most fingerprints with the same probe value that one task compares; more are split into tiles.
TILE_ROWS = 8192
#: Probes that are compared in one call.
BUCKET_ROWS = 50_000


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Signed 64-bit SimHash of word shingles; 0 for a text without words.

    A-Z count as a-z.  A text of fewer words than a shingle is one shingle.
    Bit i is 1 if it is set in over half of the shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(shingle_words, len(words))
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[k - 1:].tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        block = hashes[at:at + 4096]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def add_simhash(docs: DataFrame, shingle_words: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with ``simhash`` (long) over each whole text."""
    return add_columns(docs, [text], "simhash long", lambda texts: ([simhash(t, shingle_words) for t in texts],))


def bit_agreement(prints: DataFrame) -> np.ndarray:
    """Matrix A: how often two random fingerprints agree in bit i (diagonal) or in both bits i and j.

    Each task adds up its own 64 x 64 counts, so at most 4,096 sums reach the driver.
    """
    def count(batches):
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            both += bits.astype(np.float32).T @ bits.astype(np.float32)
            n += len(bits)
        if n:
            i, j = np.indices(both.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(both.ravel()),
                 pa.array(np.full(both.size, float(n)))], names=["i", "j", "ones", "n"])

    sums = prints.mapInArrow(count, "i int, j int, ones double, n double").groupBy("i", "j").agg(F.sum("ones"), F.sum("n"))
    p11 = np.zeros((BITS, BITS))
    for i, j, ones, n in sums.collect():
        p11[i, j] = ones / n
    p1 = np.diag(p11)
    p10, p01 = p1[:, None] - p11, p1[None, :] - p11
    agree = p11 ** 2 + p10 ** 2 + p01 ** 2 + (1 - p11 - p10 - p01) ** 2
    agree[np.diag_indices(BITS)] = p1 ** 2 + (1 - p1) ** 2
    return agree


def group_bits(agree: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of equal size, each bit to the part whose last bit it agrees with most."""
    single = np.diag(agree)
    tied = agree / np.outer(single, single)
    left, out = set(range(BITS)), []
    for part in range(parts):
        size = (BITS - sum(map(len, out))) // (parts - part)
        group = [max(left, key=lambda b: (single[b], -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (tied[group[-1], b], -b)))
            left.remove(group[-1])
        out.append(group)
    return out


def within(agree: np.ndarray, group: list[int], most: int) -> list[float]:
    """Chance that two random fingerprints differ in at most 0, 1, ..., ``most`` bits of ``group``."""
    chance = np.zeros(most + 1)
    chance[0] = 1.0
    for k, bit in enumerate(group):
        same = agree[bit, bit] if k == 0 else min(1.0, agree[group[k - 1], bit] / agree[group[k - 1], group[k - 1]])
        chance = chance * same + np.concatenate([[0], chance[:-1]]) * (1 - same)
    return np.cumsum(chance).tolist()


def allocate(agree: np.ndarray, n: int, max_bits: int) -> list[tuple[list[int], int]]:
    """(bits, allowed difference) of each part that gives probes, by the least estimated work.

    For each number of parts, dynamic programming spreads the allowance
    ``max_bits - parts + 1`` over the parts; -1 leaves a part out.
    """
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(1, max_bits + 2):
        groups = group_bits(agree, parts)
        most = max_bits - parts + 1
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for group in groups:
            chance, after = within(agree, group, max_bits), {}
            for spent, (cost, plan) in plans.items():
                for allowed in range(-1, max_bits + 1):
                    probes = sum(comb(len(group), d) for d in range(allowed + 1))
                    if probes > 3000:
                        break
                    work = n * probes * PROBE_COST + n * n / 2 * chance[allowed] * probes if allowed >= 0 else 0.0
                    step = (cost + work, [*plan, (group, allowed)])
                    now = spent + allowed
                    if now not in after or step[0] < after[now][0]:
                        after[now] = step
            plans = after
        if most in plans and plans[most][0] < best[0]:
            best = plans[most]
    return [(group, allowed) for group, allowed in best[1] if allowed >= 0]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def probes(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """(part, value, fp): each fingerprint's bits in a part, and all values within the allowed difference."""
    rows = []
    for part, (group, allowed) in enumerate(plan):
        mask = signed(sum(1 << b for b in group))
        for d in range(allowed + 1):
            rows += [F.struct(F.lit(part).alias("part"),
                              F.col("fp").bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(signed(sum(1 << b for b in flips)))).alias("value"))
                     for flips in combinations(group, d)]
    return prints.select("fp", F.inline(F.array(*rows)))


def verified_links(found: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): fingerprints that share a probe value and differ in at most ``max_bits`` bits.

    A value shared by over 32 fingerprints gives only links that span its groups.
    """
    def compare(table: pa.Table) -> pa.Table:
        columns = [table.column(c).to_numpy() for c in ("part", "value", "tile_a", "tile_b")]
        order = np.lexsort(columns)
        fps = table.column("fp").to_numpy()[order].view(np.uint64)
        new = np.ones(len(fps), bool)
        new[1:] = np.any([np.diff(c[order]) != 0 for c in columns], axis=0)
        starts = np.flatnonzero(new)
        sizes = np.diff([*starts, len(fps)])
        run, small = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes <= 32, sizes)
        pairs = []
        for step in range(1, 32):
            near = ((run[step:] == run[:-step]) & small[step:]
                    & (np.bitwise_count(fps[step:] ^ fps[:-step]) <= max_bits))
            at = np.flatnonzero(near)
            pairs.append(np.stack([at, at + step], axis=1))
        for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
            own = fps[start:start + size]
            links = spanning_links(lambda i, others: np.bitwise_count(own[others] ^ own[i]) <= max_bits, size)
            pairs.append(np.array(links, np.int64).reshape(-1, 2) + start)
        at = np.concatenate(pairs)
        return pa.table({"a": fps[at[:, 0]].view(np.int64), "b": fps[at[:, 1]].view(np.int64)})

    dealt = tiled(found, ["part", "value"], "fp", TILE_ROWS)
    buckets = max(1, found.count() // BUCKET_ROWS)
    return (dealt.withColumn("bucket", F.pmod(F.xxhash64("part", "value", "tile_a", "tile_b"), F.lit(buckets)))
            .groupBy("bucket").applyInArrow(compare, "a long, b long"))


def fingerprint_groups(fingerprints: DataFrame, max_bits: int = 4, doc_id: str = "doc_id") -> DataFrame:
    """(simhash, component_id, chosen): one row per different fingerprint of ``fingerprints`` (``doc_id``, ``simhash``).

    Fingerprints link when they differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id reachable over links.  It is null if no
    document of the component has an id.  ``chosen`` marks the fingerprint of
    the document with that id, or else the smallest fingerprint.
    """
    firsts = stored(fingerprints.groupBy(F.col("simhash").alias("fp")).agg(F.min(doc_id).alias("first")), "simhash")
    prints = firsts.select("fp")
    n = firsts.count()
    if n < 2:
        placed = firsts.withColumn("component", F.col("fp"))
    else:
        links = verified_links(probes(prints, allocate(bit_agreement(prints), n, max_bits)), max_bits)
        member = components(links).withColumnRenamed("node", "fp")
        placed = firsts.join(member, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = placed.groupBy("component").agg(F.min(F.struct(F.col("first").isNull(), "first", "fp")).alias("least"))
    return placed.join(least, "component").select(F.col("fp").alias("simhash"), F.col("least.first").alias("component_id"),
                                                  (F.col("least.fp") == F.col("fp")).alias("chosen"))


def near_duplicate_groups(fingerprints: DataFrame, max_bits: int = 4, doc_id: str = "doc_id") -> DataFrame:
    """Rows of ``fingerprints`` (``doc_id``, ``simhash``) with the ``component_id`` of their fingerprint.

    Equal fingerprints are searched for once, however many documents share
    them.  Documents without an id count as links; a component of only such
    documents has a null ``component_id``.
    """
    return fingerprints.join(fingerprint_groups(fingerprints, max_bits, doc_id).drop("chosen"), "simhash", "left")


def add_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_key, simhash) for each row of ``docs`` (doc_id, text), stored."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return stored(add_simhash(keyed, shingle_words).drop("text"), "fingerprints")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, text_key, simhash, component_id) for each row of ``docs`` (doc_id, text)."""
    return near_duplicate_groups(add_fingerprints(docs, shingle_words), max_bits)


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Repeated rows of that document are dropped too.  If different texts carry
    the same id, each is judged by its own text.  A document without an id
    stays only if its whole group has none, and then one text of the group does.
    """
    prints = add_fingerprints(docs, shingle_words)
    # Joined by id too: a fingerprint that many documents share is no hot key then.
    first = stored(fingerprint_groups(prints, max_bits).where("chosen")
                   .select(F.col("component_id").alias("doc_id"), "simhash"), "chosen-fingerprints")
    chosen = (prints.join(first, ["doc_id", "simhash"]).groupBy("doc_id", "simhash")
              .agg(F.min("text_key").alias("_text_key"), F.count(F.lit(1)).alias("_copies")).drop("simhash"))
    # Without ids, equal fingerprints are merged before the join for the same reason.
    nameless = (prints.where("doc_id IS NULL").groupBy("simhash").agg(F.min("text_key").alias("_text_key"))
                .join(first.where("doc_id IS NULL").select("simhash"), "simhash").drop("simhash"))

    def pick(d: DataFrame) -> DataFrame:
        kept = d.withColumn("_text_key", F.xxhash64("text")).join(chosen, ["doc_id", "_text_key"])
        return (kept.where("_copies = 1").unionByName(kept.where("_copies > 1").dropDuplicates(["doc_id", "_text_key"]))
                .unionByName(d.where("doc_id IS NULL").withColumn("_text_key", F.xxhash64("text"))
                             .dropDuplicates(["_text_key"]).join(nameless, "_text_key"), allowMissingColumns=True))

    return beside(docs, ["_text_key", "_copies"], pick)
