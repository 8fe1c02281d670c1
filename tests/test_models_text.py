"""Logistic hiring model and the text pipeline against plain numpy / Python versions.

The message texts below are made up for the test.
"""

import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import logit, text


@pytest.fixture(scope="module")
def impressions(spark):
    rng = np.random.default_rng(5)
    n = 3000
    pos = rng.integers(1, 16, n)
    tasks = rng.integers(0, 300, n)
    rate = np.round(rng.uniform(20, 90, n), 2)
    eta = 1.2 - 0.25 * pos + 0.004 * tasks - 0.02 * rate
    hired = (rng.uniform(size=n) < 1 / (1 + np.exp(-eta))).astype(int)
    rows = [(i, int(p), int(t), float(r), int(h)) for i, (p, t, r, h) in enumerate(zip(pos, tasks, rate, hired))]
    odd = rows[:25] + [(n + 1, None, 5, 30.0, 1), (n + 2, 3, 5, None, 0)]  # exact repeats and rows with nulls
    df = spark.createDataFrame(rows + odd, "row_id long, position int, num_completed_tasks int, hourly_rate double, "
                                           "hired int").repartition(6)
    x = np.column_stack([pos, tasks, rate, np.ones(n)]).astype(float)
    return df, x, hired.astype(float)


def _newton_logit(x, y):
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        info = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(info, x.T @ (y - p))
        b += step
        if np.abs(step).max() < 1e-12:
            break
    p = 1 / (1 + np.exp(-x @ b))
    cov = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
    return b, np.sqrt(np.diag(cov))


def test_hire_logit_matches_newton(impressions):
    df, x, y = impressions
    b, se = _newton_logit(x, y)
    got = {r["term"]: r for r in logit.fit_hire_logit(df).collect()}
    for i, term in enumerate(["position", "num_completed_tasks", "hourly_rate", "intercept"]):
        assert got[term]["coef"] == pytest.approx(b[i], rel=1e-5, abs=1e-8)
        assert got[term]["std_err"] == pytest.approx(se[i], rel=1e-4)
        assert got[term]["z"] == pytest.approx(b[i] / se[i], rel=1e-4)
        assert got[term]["ci_low"] == pytest.approx(b[i] - 1.959964 * se[i], rel=1e-4, abs=1e-8)
        assert got[term]["n"] == len(y)


def test_odds_effects_follow_coefficients(spark):
    coefs = spark.createDataFrame([("position", 0.3), ("hourly_rate", -0.01), ("intercept", 1.0)], "term string, coef double")
    got = {r["term"]: r["odds_change_pct"] for r in logit.odds_effects(coefs).collect()}
    assert got == pytest.approx({"position": (np.exp(-0.3) - 1) * 100, "hourly_rate": (np.exp(0.05) - 1) * 100})


POSTS = [
    (1, "news/train/sci.space/1", "From: a@b\nSubject: orbit\n\nThe shuttle orbit decays quickly.\n  \n"
                                  "Orbit decays, so the shuttle burns fuel!\n"),
    (2, "news/train/rec.autos/2", "From: c@d\nSubject: cars\n\nFast cars and fast roads in 1999 models.\n"),
    (3, "news/test/sci.space/3", "No header line here\nstill no header"),
    (4, "news/train/rec.autos/4", "From: c@d\nSubject: cars\n\nFast cars and fast roads in 1999 models.\n"),
    (5, "news/test/rec.autos/5", "Subject: x\n\t\n\n"),
]


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame(POSTS, "post_id long, file_path string, content string").repartition(3)


def test_parse_posts_splits_header_and_body(posts):
    got = {r["post_id"]: r for r in text.parse_posts(posts).collect()}
    assert got[1]["body"] == "The shuttle orbit decays quickly. Orbit decays, so the shuttle burns fuel!"
    assert (got[1]["split"], got[1]["topic"], got[1]["header_found"]) == ("train", "sci.space", True)
    assert got[3]["body"] == "No header line here still no header"
    assert got[3]["header_found"] is False
    assert got[5]["body"] == ""


def test_labels_are_ranks_of_topics(posts):
    got = {r["topic"]: r["label"] for r in text.load_corpus(posts).collect()}
    assert got == {"rec.autos": 0, "sci.space": 1}


def _rake(body, stops):
    words = [w for w in re.split(r"\s+", re.sub("[" + re.escape(string.punctuation) + "]", " ", body).lower()) if w]
    phrases, cur = [], []
    for w in words:
        if w in stops:
            if cur:
                phrases.append(cur)
            cur = []
        else:
            cur.append(w)
    if cur:
        phrases.append(cur)
    freq, degree = {}, {}
    for ph in phrases:
        for w in ph:
            freq[w] = freq.get(w, 0) + 1
            degree[w] = degree.get(w, 0) + len(ph)
    out = {}
    for i, ph in enumerate(phrases):
        key = " ".join(ph)
        score = sum(degree[w] / freq[w] for w in ph)
        occ, _, first = out.get(key, (0, score, i))
        out[key] = (occ + 1, score, first)
    return out


def test_rake_phrases_match_plain_python(posts):
    stops = set(text.default_stop_words())
    parsed = text.parse_posts(posts)
    bodies = {r["post_id"]: r["body"] for r in parsed.collect()}
    got = {}
    for r in text.rake_phrases(parsed).collect():
        got.setdefault(r["post_id"], {})[r["phrase"]] = (r["occurrences"], r["score"])
    for pid, body in bodies.items():
        want = _rake(body, stops)
        assert set(got.get(pid, {})) == set(want)
        for ph, (occ, score, _) in want.items():
            assert got[pid][ph][0] == occ
            assert got[pid][ph][1] == pytest.approx(score)


def test_rake_clean_tokens_keep_high_scoring_phrases(posts):
    stops = set(text.default_stop_words())
    parsed = text.parse_posts(posts)
    got = {r["post_id"]: r["tokens"] for r in text.rake_clean_tokens(parsed, min_score=1.5).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    body = [r["body"] for r in parsed.collect() if r["post_id"] == 2][0]
    kept = sorted((-s, first, ph) for ph, (_, s, first) in _rake(body, stops).items() if s > 1.5)
    want = [re.sub(r"\d", "", w) for _, _, ph in kept for w in ph.split(" ") if w not in stops]
    assert got[2] == [w for w in want if w]
    assert got[5] == []


def test_vocabulary_and_encoding(spark):
    tokens = spark.createDataFrame(
        [(1, ["b", "a", "a", "c"]), (2, ["a", "b", "z"]), (3, []), (4, ["c", "c"])], "post_id long, tokens array<string>")
    vocab = {r["word"]: (r["count"], r["idx"]) for r in text.build_vocabulary(tokens, min_count=2).collect()}
    assert vocab == {"a": (3, 1), "b": (2, 2), "c": (3, 3)}
    enc = {r["post_id"]: r["token_ids"] for r in text.encode_tokens(tokens, text.build_vocabulary(tokens, 2)).collect()}
    assert enc == {1: [2, 1, 1, 3], 2: [1, 2, 0], 3: [], 4: [3, 3]}
    padded = {r["post_id"]: r["token_ids"] for r in text.encode_tokens(tokens, text.build_vocabulary(tokens, 2), 3).collect()}
    assert padded == {1: [1, 1, 3], 2: [1, 2, 0], 3: [0, 0, 0], 4: [0, 3, 3]}


def test_one_hot_labels(posts):
    got = {r["post_id"]: r["one_hot"] for r in text.one_hot_labels(text.load_corpus(posts)).collect()}
    assert got[1] == [0.0, 1.0]
    assert got[2] == [1.0, 0.0]


def test_duplicate_posts_group_exact_copies(posts):
    got = {r["post_id"]: (r["canonical_post_id"], r["copies"], r["topics"]) for r in text.duplicate_posts(posts).collect()}
    assert got == {2: (2, 2, ["rec.autos"]), 4: (2, 2, ["rec.autos"])}


def test_train_validation_split_is_stable(spark):
    corpus = spark.range(5000).select(F.col("id").alias("post_id"), F.lit("train").alias("split"))
    a = {r["post_id"]: r["part"] for r in text.train_validation_split(corpus).collect()}
    b = {r["post_id"]: r["part"] for r in text.train_validation_split(corpus.repartition(7)).collect()}
    assert a == b
    share = sum(p == "validation" for p in a.values()) / len(a)
    assert 0.17 < share < 0.23


def test_words_of_posts_never_become_rows(posts, capsys):
    text.rake_clean_tokens(text.parse_posts(posts)).explain()
    plan = capsys.readouterr().out
    assert "posexplode" not in plan and "Window" not in plan


def test_posts_are_dealt_out_before_a_task_gathers_them(spark, posts, capsys):
    tokens = spark.createDataFrame([(1, ["a", "b"])], "post_id long, tokens array<string>")
    vocabulary = spark.createDataFrame([("a", 1)], "word string, idx int")
    for gathered in (text.rake_clean_tokens(text.parse_posts(posts)), text.encode_tokens(tokens, vocabulary)):
        gathered.explain()
        plan = capsys.readouterr().out
        assert plan.index("partial_collect_list") < plan.rindex("Exchange hashpartitioning(post_id")


def test_each_row_of_a_repeated_or_missing_id_gets_its_tokens(spark):
    corpus = spark.createDataFrame([(1, "alpha beta gamma"), (1, None), (None, "alpha beta gamma"), (2, None)], "post_id long, body string")
    got = sorted(text.rake_clean_tokens(corpus).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, ["alpha", "beta", "gamma"])] * 2 + [(2, []), (None, [])]


def test_each_row_of_a_repeated_or_missing_id_is_encoded(spark):
    tokens = spark.createDataFrame([(1, ["a", "c"]), (2, []), (2, []), (3, ["c"]), (3, []), (None, ["a"])], "post_id long, tokens array<string>")
    vocabulary = spark.createDataFrame([("a", 1)], "word string, idx int")
    got = sorted(map(tuple, text.encode_tokens(tokens, vocabulary).collect()), key=str)
    assert got == [(1, [1, 0]), (2, []), (2, []), (3, [0]), (3, [0]), (None, [])]
