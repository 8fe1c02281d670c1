"""The n-gram model against plain counts, its own probabilities, and held-out text."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyspark.llm import ngram_model as model


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.fixture(scope="module")
def rows(odd_texts):
    draw = random.Random(19)
    common = ["the", "of", "and", "to"]
    ends = ["ing", "tion", "er", "ed", "ly"]
    word = lambda: draw.choice(common) if draw.random() < 0.5 else "th" + "".join(draw.choices(ends, k=draw.randint(2, 5)))
    return [*odd_texts, *[(i, " ".join(word() for _ in range(draw.randint(1, 60)))) for i in range(100, 500)]]


def test_base_scores_equal_plain_counts(spark, rows):
    out = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0
    counts = Counter(w for i, t in rows if not out(i) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    plain = Counter()
    for i, t in rows:
        own = tokens(t)
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        plain[i, out(i), len(own), sum(w in counts for w in own), n, round(base, 6)] += 1
    scored = model.held_out_scores(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert plain == Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scored)


def test_the_model_beats_word_frequencies_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    scored = [r for r in model.held_out_scores(docs).select("held_out", "base_score", "score").collect() if r.held_out]
    assert len(scored) > 50 and sum(r.score for r in scored) > sum(r.base_score for r in scored)


def test_probabilities_add_up_to_one(spark, rows, monkeypatch):
    monkeypatch.setattr(model, "TRIE_STRINGS", 500)
    folder, *_ = model.train(spark.createDataFrame(rows, "doc_id long, text string"))
    own = model.TrieModel(folder)
    assert own.n_tries > 1
    for context in (b" the ", b"\n" * 5, b"zzzzz", b"\xff\xfe\xfd\xfc\xfb", b"thing"):
        strings = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)])
        assert abs(own.probability(strings).sum() - 1) < 2e-3
        assert np.allclose(own.log10(strings), np.log10(own.probability(strings)), rtol=1e-5)


def test_texts_in_order_score_above_the_same_words_shuffled(spark):
    # Made-up sentences: every word is followed by one of two others.
    draw = random.Random(29)
    names = [f"name{i}" for i in range(200)]

    def text():
        at = draw.randrange(200)
        return [names[at := (at * 2 + draw.randrange(2)) % 200] for _ in range(50)]

    built = model.train(spark.createDataFrame([(" ".join(text()),) for _ in range(400)], "text string"))
    new = [text() for _ in range(50)]
    shuffled = [draw.sample(t, len(t)) for t in new]
    *_, scores = model.Scorer(*built)([" ".join(t) for t in new + shuffled])
    assert all(a > b + 30 for a, b in zip(scores[:50], scores[50:]))


def test_word_ngram_counts_equal_plain_counts(spark, rows, monkeypatch):
    monkeypatch.setattr(model, "HELD", 1000)
    own = model.Scorer(*model.train(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)))
    texts = [t for _, t in rows]
    plain = [Counter(), Counter()]
    grams = [[], []]
    for t in texts:
        w = [None, None, *tokens(t)]
        for k in (0, 1):
            found = list(zip(*[w[1 - k + i:] for i in range(k + 2)]))
            plain[k].update(found)
            grams[k] += found
    words, places, sizes = model.tokenised(texts)
    for k, keys in enumerate(model.word_ngrams(model.word_keys(words)[places], sizes)):
        assert own.ngram_counts(keys).tolist() == [plain[k][g] for g in grams[k]]
        assert own.ngram_counts(keys + np.uint64(1 << 40)).sum() == 0


def test_growing_sequences_are_read_back():
    draw = np.random.default_rng(1)
    for most in (1, 3, 300):
        values = np.concatenate([[0], np.cumsum(draw.integers(0, most, 5000))])
        assert (model.Starts.of(values)[np.arange(len(values))] == values).all()


def test_forgotten_words_are_looked_up_again(spark, rows, monkeypatch):
    built = model.train(spark.createDataFrame(rows, "doc_id long, text string"))
    batches = [["the of and to a b c d"], ["e f g h i j k l"], ["the e m n o p q"], ["of the", None]]
    fresh = [model.Scorer(*built)(b) for b in batches]
    monkeypatch.setattr(model, "HELD_WORDS", 3)
    one = model.Scorer(*built)
    assert [one(b) for b in batches] == fresh


def test_an_empty_table_gives_no_scores(spark):
    assert model.held_out_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_words_are_split_as_bytes_are():
    texts = [None, "", " ", "\x0b a\tB\r\n", "Ä\x85ä\u00a0x Y", "x\x1cy  x", "\0 a", "A" * 70_000]
    words, places, sizes = model.tokenised(texts)
    split = [[*(t or "").encode().lower().split(), b""] for t in texts]
    assert [words[i] for i in places] == [w for t in split for w in t]
    assert sizes.tolist() == [len(t) for t in split]


def test_words_are_counted_over_all_slices_of_a_batch():
    texts = [f"w{i} x Y{i % 3}" for i in range(2 * model.ROWS_AT_ONCE + 5)]
    counted = {}
    for rows in model.count_words([pa.record_batch([pa.array(texts)], names=["text"])]):
        counted |= dict(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()))
    assert counted == Counter(w for t in texts for w in [*t.lower().encode().split(), b""])


def test_starts_are_read_in_runs():
    steps = np.random.default_rng(1)
    for largest in (2, 5, 200):
        values = np.concatenate([[0], np.cumsum(steps.integers(0, largest, 700))])
        start, end = model.Starts.of(values).runs(np.arange(700))
        assert (start == values[:-1]).all() and (end == values[1:]).all()


def test_all_training_texts_shape_the_weights(spark):
    # Made-up words; the order of the texts and their parts must not matter.
    draw = random.Random(31)
    texts = [(" ".join(draw.choices("abcdefgh", k=8)),) for _ in range(3000)]
    one, other = (model.Scorer(*model.train(spark.createDataFrame(rows, "text string").repartition(n))).weights
                  for rows, n in ((texts, 1), (texts[::-1], 5)))
    assert (one == other).all()
