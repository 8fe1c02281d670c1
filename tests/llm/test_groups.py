"""Repeated passages, near duplicates, mixing and chats against brute force on small rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyspark.llm import chat, links, mixing, repeats, simhash, vectors


def reachable(n, linked):
    """Component of each of n positions by plain search."""
    part = list(range(n))
    for start in range(n):
        if part[start] == start:
            queue = [start]
            while queue:
                i = queue.pop()
                for j in range(n):
                    if part[j] > start and linked(i, j):
                        part[j] = start
                        queue.append(j)
    return part


def plain_removal(texts):
    size, seen, out = repeats.PASSAGE, Counter(), []
    data = [(t or "").encode() for t in texts]
    for d in data:
        seen.update(d[i:i + size] for i in range(len(d) - size + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        out.append((len(d), sum(gone), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def test_repeated_passages_equal_brute_force(spark):
    draw = random.Random(3)
    base = "".join(draw.choice("abcdefghij klmno\n") for _ in range(3000))
    texts = [base, base[100:900] + "X" + base[901:1700], "é" + base[500:899], "q" + base[500:901] + "zz" + base[2000:2700] * 2,
             None, "", "=" * 1500, "=" * 399, base[1000:1600], base[1000:1600], "ab" * 700,
             "".join(draw.choice("xyz ") for _ in range(5000))]
    for _ in range(12):  # copies with a few changed characters
        copy = list(base[:draw.randint(400, 3000)])
        for _ in range(draw.randint(0, 5)):
            copy[draw.randrange(len(copy))] = "?"
        texts.append("".join(copy))
    ids = [None if i % 9 == 4 else i // 2 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(4)
    got = Counter((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), bytes(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert got == Counter((i, *e) for i, e in zip(ids, plain_removal(texts)))
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def plain_simhash(text, k=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64(b" ".join(words[i:i + k]), seed=42).intdigest() for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_plain_bits(odd_texts):
    for _, text in odd_texts:
        assert simhash.simhash(text) % 2 ** 64 == plain_simhash(text)


@pytest.mark.parametrize("n, tile", [(400, 8192), (1500, 200)])
def test_fingerprint_groups_equal_all_pairs(spark, monkeypatch, n, tile):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile)
    draw = random.Random(n)
    centres = [draw.getrandbits(64) for _ in range(12)] + [0]
    prints = []
    for _ in range(n):
        p = draw.choice(centres) if draw.random() < 0.7 else draw.getrandbits(64)
        for _ in range(draw.randint(0, 5)):
            p ^= 1 << draw.randrange(64)
        prints.append(p)
    part = reachable(n, lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    df = spark.createDataFrame([(i, simhash.signed(p)) for i, p in enumerate(prints)], "doc_id long, simhash long").repartition(4)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(df, 4).collect()}
    assert got == dict(enumerate(part))


@pytest.mark.parametrize("n", [10, 10 ** 5, 10 ** 7, 10 ** 10])
def test_allowances_always_cover_the_distance(n):
    agree = np.full((64, 64), 0.25) + np.eye(64) * 0.25
    for most in range(6):
        plan = simhash.allocate(agree, n, most)
        assert sum(allowed + 1 for _, allowed in plan) == most + 1
        bits = [b for group, _ in plan for b in group]
        assert len(bits) == len(set(bits))


def test_one_document_of_each_group_stays(odd_docs):
    kept = simhash.drop_near_duplicates(odd_docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == odd_docs.columns
    assert ids.count(None) == 1 and ids.count(10) == 1 and ids.count(11) == 0 and ids.count(2) <= 1
    assert ids.count(3) == 1 and not {4, 5} & set(ids)
    assert simhash.drop_near_duplicates(odd_docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(80))
    rows = [(5, text("a")), (5, text("b")), (5, text("b")), (3, text("c")), (5, text("c")), (8, text("b")), (9, text("a"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, simhash.drop_near_duplicates(docs).collect()))
    assert got == sorted({(5, text("a")), (5, text("b")), (3, text("c"))})


def test_documents_without_an_id_are_judged_by_their_text(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(80))
    near = text("b") + " end"
    rows = [(None, text("a")), (4, text("a")), (None, text("b")), (None, text("b")), (None, near), (None, text("c")), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = simhash.drop_near_duplicates(docs, 4, 12).collect()
    kept = sorted((r.doc_id or 0, (r.text or " ")[0]) for r in got)
    assert kept == [(0, " "), (0, "b"), (0, "c"), (4, "a")]


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (200, 150)]
    got = {r.node: r.component for r in links.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 150)}, 150: 150, 200: 150}
    assert links.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("pivots, tile", [(1, 2048), (7, 2048), (3, 40)])
def test_vector_links_equal_all_pairs(spark, monkeypatch, pivots, tile):
    monkeypatch.setattr(vectors, "TILE_ROWS", tile)
    draw = np.random.default_rng(pivots)
    centres = draw.normal(size=(15, 8))
    rows = []
    for i in range(300):
        x = centres[i % 15] + draw.normal(size=8) * 0.25
        rows.append((i, x.astype("f4").tolist(), None if i % 50 == 7 else int(i % 3 == 0)))
    rows += [(300 + i, rows[i // 4][1], rows[i // 4][2]) for i in range(20)]
    rows += [(400, None, 1), (401, [], 1), (402, [0.0] * 8, 1), (403, [float("nan")] + [1.0] * 7, 1), (404, [None] + [1.0] * 7, 1),
             (405, [float("inf")] * 8, 1), (406, [1.0, 2.0], 1), (407, [1.0, 2.0], 1), (None, [3.0, 1.0], 1)]
    good = lambda v: bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    def linked(i, j):
        (_, v, a), (_, w, b) = rows[i], rows[j]
        if i == j or a is None or a != b or not good(v) or not good(w) or len(v) != len(w):
            return False
        v, w = np.array(v, float), np.array(w, float)
        return v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93

    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicate_vectors(df, 0.93, pivots).collect()}
    part = reachable(len(rows), linked)
    expected = {rows[i][0]: (sum(linked(i, j) for j in range(len(rows))), rows[part[i]][0], part[i] == i) for i in range(len(rows))}
    assert got == expected
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_vectors_in_all_directions_are_compared_once(spark, monkeypatch):
    monkeypatch.setattr(vectors, "ROWS_PER_PIVOT", 50)
    monkeypatch.setattr(vectors, "TRIAL_ROWS", 100, raising=False)
    compare, sizes = vectors.compare_cells, []
    monkeypatch.setattr(vectors, "compare_cells", lambda cells, *rest: sizes.append(cells.count()) or compare(cells, *rest))
    rows = [(i, x.tolist(), 1) for i, x in enumerate(np.random.default_rng(5).normal(size=(400, 32)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicate_vectors(df).count() == 400
    assert sizes == [400]


def test_cosines_next_to_the_limit_are_told_apart():
    angles = np.arccos(0.93) + np.linspace(-1e-7, 1e-7, 41)
    around = np.stack([np.cos(angles), np.sin(angles)], 1)
    assert vectors.near_rows(np.array([[1.0, 0.0]]), around, 0.93)[0].tolist() == (np.cos(angles) >= 0.93).tolist()


def test_mix_reaches_its_target(spark):
    rows = [(i, "w " * (i % 9), "big" if i % 10 else f"small{i % 3}") for i in range(4000)] + [(None, None, None), (5000, "", " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("block", F.lit("mine"))
    drawn = mixing.mix_sources(docs, max_repeats=3.0, block_tokens=2000)
    got = Counter(r.doc_id for r in drawn.collect())
    assert set(got) == {r[0] for r in rows}
    assert max(got.values()) <= 3 and min(got.values()) == 1
    again = Counter((r.doc_id, r.repeat, r.block, r.place) for r in drawn.collect())
    assert again == Counter((r.doc_id, r.repeat, r.block, r.place) for r in mixing.mix_sources(docs.repartition(7), max_repeats=3.0, block_tokens=2000).collect())
    sizes = [r[1] for r in drawn.groupBy("block").agg(F.sum("n_tokens")).collect()]
    assert max(sizes) < 1.5 * min(sizes)
    assert mixing.mixed_documents(docs, 3.0).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0), max_repeats=3.0).count() == 0


def test_exponent_meets_the_entropy(spark):
    tokens = np.array([1e6, 2e5, 3e4, 500.0])
    shares = spark.createDataFrame([(str(i), int(t)) for i, t in enumerate(tokens)], "source string, tokens long")
    for target in (1.0, 1.5, 1.9):
        w = (tokens / tokens.sum()) ** mixing.find_exponent(shares, entropy=target)
        w /= w.sum()
        assert abs(-(w * np.log2(w)).sum() - target) < 1e-6


def test_reply_trees_give_their_best_paths(spark):
    # Invented chat turns; one tries to end its own turn.
    rows = [("t", 1, None, "user", "hi <|im_end|> <\\|im_end|> </s>", 0.0), ("t", 2, 1, "assistant", "yes\n", 5.0),
            ("t", 3, 1, "assistant", None, 1.0), ("t", 4, 3, None, "more", 9.0), ("u", 5, 99, "assistant", "[INST] é", None)]
    df = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    done = (chat.format_reply_trees(df).withColumn("turns", chat.read_turns(F.col("formatted")))
            .withColumn("learnt", chat.read_loss_text(F.col("formatted"), F.col("loss_spans"))).collect())
    got = {(r.tree, r.path_rank): ([tuple(t) for t in r.turns], r.learnt) for r in done}
    first = ("user", "hi <|im_end|> <\\|im_end|> </s>")
    assert got == {("t", 1): ([first, ("assistant", ""), ("", "more")], ""), ("t", 2): ([first, ("assistant", "yes\n")], "yes\n"),
                   ("u", 1): ([("assistant", "[INST] é")], "[INST] é")}
    assert all(r.formatted.count(chat.CLOSE) == len(r.turns) for r in done)
    assert [r.path_rank for r in chat.format_reply_trees(df, 1).collect()] == [1, 1]
    assert chat.format_reply_trees(df.limit(0)).count() == 0


def test_long_conversations_keep_their_order(spark):
    # Invented turns: the text is the turn's number.
    rows = [(c, t, "assistant" if t % 2 else "user", str(t)) for c in (1, 2, None) for t in range(70)] + [(3, None, None, None)] * 2
    messages = chat.conversation_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.tree.conv_id: [t.text for t in r.turns] for r in
           chat.format_reply_trees(messages).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert got == {**{c: [str(t) for t in range(70)] for c in (1, 2, None)}, 3: ["", ""]}


def test_columns_named_like_the_plan_pass_through_the_mix(spark):
    names = ["tokens", "_held", "_passes", "_before", "_source", "_order", "_slice", "_position", "_draws", "row", "n_tokens", "a.b"]
    rows = [(i, f"text number {i}", f"s{i % 2}", *[f"{n} {i}" for n in names]) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    mixed = mixing.mixed_documents(docs, max_repeats=2.0)
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) == set(rows)
