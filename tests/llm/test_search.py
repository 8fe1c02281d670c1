"""Lexical search, test passages and phrases against brute force on small rows."""

import random
import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest

from tallyspark.llm import collocations, decontamination, lexical_search


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts(odd_texts):
    draw = random.Random(11)
    words = ["The", "of", "and", "É", "été", "x1", "a-b", "end.", "no,", "42", *(f"w{i}" for i in range(12))]
    weights = [8, 6, 5, *[1] * (len(words) - 3)]
    made = [(i, " ".join(draw.choices(words, weights, k=draw.randint(1, 80)))) for i in range(100, 220)]
    return [*odd_texts, *made, *made[:5]]


@pytest.fixture(scope="module")
def items(texts):
    own = [t for i, t in texts if i and i >= 100]
    return [(1, own[3]), (2, own[3][:90]), (3, "the of AND the"), (4, None), (5, "--"), (6, "nothing alike here"), (None, own[7]),
            (3, "the of AND the"), (7, "one two"), (8, own[3].upper()), (9, "x" * 300_000)]


def test_ranks_equal_plain_scores(spark, texts, items, monkeypatch):
    monkeypatch.setattr(lexical_search, "SUMS_HELD", 2000)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5).cache()
    asked = spark.createDataFrame(items[:-1], "item_id long, text string")
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(t))
    held = [(i, c, sum(c.values())) for i, c in ((i, Counter(terms(t))) for i, t in texts) if c]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    known = Counter(w for _, c, _ in held for w in c)
    expected = []
    for item, text in set(items[:-1]):
        scores = []
        for doc, c, n in held:
            m = 75 + 25 * n * n_docs // n_terms
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * known[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m))
                        for w in terms(text) if w in c)
            scores += [(-score, doc is None, doc or 0)] if score else []
        expected += [(item, rank, None if no_id else doc, -score) for rank, (score, no_id, doc) in enumerate(sorted(scores)[:20], 1)]
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, asked).collect()), key=key) == sorted(expected, key=key)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 50)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, asked).collect()), key=key) == sorted(expected, key=key)


def test_items_with_the_same_terms_share_their_sums():
    common = [f"t{i}".encode() for i in range(40)]
    shared = lexical_search.SharedSums([[*common, f"own{i}".encode()] for i in range(100)])
    plain = 100 * 40
    assert shared.n_nodes - len(shared.terms) + len(shared.parts) - 100 < plain / 10


def test_no_documents_or_no_items_give_no_ranks(spark, texts, items):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(docs, asked.limit(0)).count() == 0


def plain_hits(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    words, hit, found = split(text), set(), set()
    for item, t in items:
        own = split(t)
        k = min(10, len(own))
        runs = {tuple(own[i:i + k]) for i in range(len(own) - k + 1)} if k else set()
        for i in range(len(words) - k + 1):
            if tuple(words[i:i + k]) in runs:
                hit |= set(range(i, i + k))
                found.add("" if item is None else str(item))
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("block, sent", [(4096, 64 << 20), (12, -1)])
def test_passages_equal_plain_search(spark, texts, items, monkeypatch, block, sent):
    monkeypatch.setattr(decontamination, "BLOCK", block)
    monkeypatch.setattr(decontamination, "SENT_BYTES", sent)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = Counter((r.doc_id, r.n_words, tuple(w for s in r.spans for w in range(s.start, s.end)), tuple(r["items"]), r.n_hit)
                  for r in decontamination.find_test_passages(docs, asked).collect())
    expected = Counter()
    for doc, text in texts:
        n, hit, found = plain_hits(text, items)
        expected[doc, n, tuple(hit), tuple(found), len(hit)] += 1
    assert got == expected and any(k[4] for k in expected)


def test_passages_are_cut_and_columns_stay(spark, odd_docs):
    docs = spark.createDataFrame([(1, "Keep this, then A b-c d e f g h i j k. And keep THAT!", "mine"), (2, "a b c d e f g h i j x", "mine"),
                                  (3, "Clean  text.", "mine"), (None, None, None)], "doc_id long, text string, n_words string")
    items = spark.createDataFrame([(1, "a b c d e f g h i j k")], "item_id long, text string")
    left = decontamination.remove_test_passages(docs, items, most_hit=0.8)
    assert left.columns == docs.columns
    assert Counter(map(tuple, left.collect())) == Counter([(1, "Keep this, then. And keep THAT!", "mine"), (3, "Clean  text.", "mine"), (None, None, None)])
    assert decontamination.remove_test_passages(odd_docs, items.limit(0)).count() == odd_docs.count()
    assert decontamination.remove_test_passages(odd_docs.limit(0), items).count() == 0


@pytest.mark.parametrize("least", [3, 12])
def test_phrases_equal_plain_counts(spark, texts, monkeypatch, least):
    monkeypatch.setattr(collocations, "HELD", 500)
    monkeypatch.setattr(collocations, "HELD_WORDS", 50)
    monkeypatch.setattr(collocations, "FILE_ENTRIES", 7)
    rows = [(None if (i or 0) % 3 == 0 else "en" if (i or 0) % 3 == 1 else "und", t) for i, t in texts]
    f, n = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    inside = {(lang, w[i:i + k]) for (lang, w), a in candidates.items() for k in range(2, len(w)) for i in range(len(w) - k + 1)
              if a >= candidates[lang, w[i:i + k]]}
    found = defaultdict(list)
    for (lang, w), a in candidates.items():
        if (lang, w) not in inside:
            score, k = min((1000 * a * n[lang] // (f[lang, w[:k]] * f[lang, w[k:]]), k) for k in range(1, len(w)))
            found[lang].append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]]))
    expected = [(lang, rank, p.decode(), -a, l, r, n[lang], -score) for lang, own in found.items()
                for rank, (score, a, p, l, r) in enumerate(sorted(own)[:30], 1)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    assert sorted(map(tuple, collocations.collocations(docs, least, most=30).collect())) == sorted(expected) and expected
    assert collocations.collocations(docs.limit(0), least).count() == 0


def test_words_end_at_every_ascii_blank_and_mark():
    text = "".join(f"aB{chr(c)}É" for c in range(128)) + " "
    pieces = [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text))]
    assert collocations.words_and_ends([text]).to_pylist() == [w for piece in pieces for w in [*piece, "."]]
    assert collocations.words_and_ends([None, ""]).to_pylist() == [".", "."]


def test_a_task_counts_each_word_once():
    batch = pa.record_batch([pa.array(["en", "fr", "en"] * 700), pa.array(["One two. one", None, "two"] * 700)], names=["lang", "text"])
    counted = pa.Table.from_batches(collocations.count_words(iter([batch, batch])))
    assert sorted(map(tuple, map(dict.values, counted.to_pylist()))) == [("en", b"one", 2800), ("en", b"two", 2800)]
    assert list(collocations.count_words(iter([]))) == []


def test_numbers_fill_files_by_frequent_phrases_not_by_all_words(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(collocations, "FILE_ENTRIES", 50)
    docs = spark.createDataFrame([("en", f"one two rare{i} three four") for i in range(300)], "lang string, text string")
    frequent = spark.createDataFrame([("en", w.encode(), 300) for w in ("one", "two", "three", "four")], "lang string, word binary, n long")
    words, numbers = collocations.number_words(frequent, str(tmp_path))
    pairs, pair_numbers = collocations.count_phrases(collocations.encode(docs, numbers), [numbers], str(tmp_path), 1500, 100)
    names = {r.id: r.phrase for r in words.collect()}
    assert sorted((names[r.first], names[r.last], r.a) for r in pairs.collect()) == [("one", "two", 300), ("three", "four", 300)]
    assert len(list(tmp_path.glob("phrases-2-*"))) == 1 and pair_numbers.file_bits == 0


def test_filters_keep_all_keys_and_counts():
    draw = np.random.default_rng(5)
    for width in (1, 2, 9, 33, 50, 63):
        keys = np.unique(draw.integers(0, 1 << width, 3000).astype(np.uint64))
        mixed = collocations.shuffle_bits(keys, width)
        assert len(np.unique(mixed)) == len(keys) and int(mixed.max()) < 1 << width
        assert (collocations.shuffle_bits(mixed, width, back=True) == keys).all()
        counts = draw.integers(1, 600, len(keys))
        again, n = collocations.unpack_filter(collocations.pack_filter(keys, counts, width), width)
        assert (again == keys).all() and (n == counts).all()
