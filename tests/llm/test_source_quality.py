"""Shares rejected by quality rules, against plain counts."""

import math
import os
from collections import defaultdict

import pytest

from tallyspark.llm.source_quality import RULES, source_quality

def failed(text):
    words = (text or "").split()
    lines = [line.strip() for line in (text or "").split("\n") if line.strip()]
    n = len(words)
    rules = {"word_count": n < 50 or n > 100_000}
    if n:
        chars = sum(map(len, words))
        rules |= {"word_length": chars < 3 * n or chars > 10 * n, "symbols": 10 * text.count("#") > n,
                  "letters": 10 * sum(any(c.isalpha() for c in w) for w in words) < 8 * n,
                  "repeated_lines": 10 * (len(lines) - len(set(lines))) > 3 * len(lines)}
    return n, {rule for rule, hit in rules.items() if hit}


def plain(rows):
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for source, text in rows:
        n, rules = failed(text)
        for rule in [*RULES, "any"]:
            hit = bool(rules) if rule == "any" else rule in rules
            sums[source, rule] = [a + b for a, b in zip(sums[source, rule], (1, n, hit, hit * n))]
    return {k: (d, t, r, r / d, rt / t if t else None) for k, (d, t, r, rt) in sums.items()}


def assert_same(docs):
    found = {(r.source, r.rule): tuple(r)[2:] for r in source_quality(docs).collect()}
    wanted = plain([(r.source, r.text) for r in docs.select("source", "text").collect()])
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        assert all(a == b or a is not None and b is not None and math.isclose(a, b) for a, b in zip(found[key], values)), key


def test_odd_texts(spark, odd_docs):
    prose = " ".join(["some", "plain", "words"] * 20)
    more = [("a", prose), ("a", prose + " #" * 7), ("a", "\n".join([prose, prose, "x"])), ("a", " \u00a0" + prose.replace(" ", "\u2003")),
            ("b", "1 2 3 " * 30 + prose), ("b", "a b " * 40), ("c", None), ("c", " \u3000\x1c\n"), ("d", "7" * 200_000), ("d", "word " * 100_001)]
    assert_same(odd_docs.select("source", "text").union(spark.createDataFrame(more, "source string, text string")))
    assert source_quality(odd_docs.limit(0)).collect() == []


def test_sample_documents(spark):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    assert_same(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")))
