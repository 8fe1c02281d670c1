"""Ranks over many rows, statistics of degenerate groups, and streams over tables stored as folders."""

import math

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.normal import erfc
from tallyspark.jobs import customers, subscriber
from tallyspark.operators import models, repair, stats, text, word_vectors
from tallyspark.plans.ranks import global_index
from tallyspark.streaming import jobs as streaming


def test_index_is_unique_over_many_words(spark):
    n = 400_000
    words = spark.range(n).select(F.sha1(F.col("id").cast("string")).alias("word"), F.col("id").alias("more"))
    got = global_index(words, "word").agg(F.count_distinct("idx"), F.min("idx"), F.max("idx"), F.count("more")).first()
    assert tuple(got) == (n, 1, n, n)


def test_erfc_is_exact_to_twelve_digits(spark):
    x = [i / 50 for i in range(-300, 1300)]
    rows = spark.createDataFrame([(v,) for v in x], "x double").select("x", erfc(F.col("x")).alias("y")).collect()
    assert all(math.isclose(r.y, math.erfc(r.x), rel_tol=1e-12) for r in rows)


@pytest.mark.parametrize("rows", [[], [(0, 1.0)], [(0, 1.0), (0, 2.0)], [(0, 5.0), (1, 5.0), (1, 5.0)]],
                         ids=["empty", "single", "one group", "all equal"])
def test_tests_of_degenerate_groups_give_null(spark, rows):
    df = spark.createDataFrame(rows, "g int, v double")
    whitney = stats.mann_whitney(df, "v", "g").first()
    assert whitney.z is None and whitney.p_two_sided is None
    smirnov = stats.ks_two_sample(df, "v", "g").first()
    assert (smirnov.d is None) == (smirnov.p_value is None) == (len({g for g, _ in rows}) < 2)
    if len(rows) != 2:
        assert all(r.a2 is None and r.reject is None for r in stats.anderson_darling(df, "v", "g").collect())


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    orders = spark.read.parquet(f"{sf0001}/customer_orders.parquet")
    orders.repartition(3).write.parquet(str(tmp_path / "customer_orders.parquet"))
    # The stream reports no weeks without orders.
    expected = sorted(tuple(r) for r in customers.weekly_orders(spark, sf0001).collect() if r[1])
    for _ in range(2):  # the second call resumes from the first
        assert sorted(map(tuple, streaming.streaming_weekly_orders(spark, str(tmp_path)).collect())) == expected


def test_distinct_customers_by_sketch(spark, sf001):
    panel = subscriber.load_panel(spark, sf001)
    exact = {r.month_of: (r.o, r.p) for r in panel.groupBy("month_of").agg(
        F.count_distinct(F.when(F.col("open_subscriber") == 1, F.col("customer_id"))).alias("o"),
        F.count_distinct(F.when((F.col("open_subscriber") == 1) | (F.col("revenue") > 0), F.col("customer_id"))).alias("p")).collect()}
    for r in subscriber.approx_monthly_distinct_customers(spark, sf001).collect():
        for got, true in zip((r.open_customers, r.paying_customers), exact[r.month_of]):
            assert got == true if true < 100 else abs(got - true) <= 0.05 * true


def test_confusion_matrix_of_known_predictions(spark):
    pred = spark.createDataFrame([(0, 0), (0, 1), (0, 1), (1, 1)], "label int, prediction int")
    names = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "label int, topic string")
    got = {(r.topic, r.predicted_topic): (r.posts, r.support, r.share) for r in models.confusion_matrix(pred, names).collect()}
    assert len(got) == 9
    assert got["a", "b"] == (2, 3, 2 / 3) and got["b", "b"] == (1, 1, 1.0) and got["b", "a"] == (0, 1, 0.0) and got["c", "c"] == (0, 0, None)


def test_churn_spells_are_not_sent_to_all_executors(spark, sf0001, capsys):
    repair.zero_revenue_while_churned(subscriber.load_panel(spark, sf0001)).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_neither_neighbours_nor_vectors_are_sent_to_all_executors(spark, capsys, monkeypatch):
    store = word_vectors.store_once
    monkeypatch.setattr(word_vectors, "store_once", lambda df, name: df.explain() or store(df, name))
    tokens = spark.createDataFrame([(1, ["a", "b"] * 5)], "post_id long, tokens array<string>")
    vectors = word_vectors.train_word_vectors(store(tokens, "tokens"), 2, contexts=2)
    assert "BuildLeft" not in capsys.readouterr().out
    vectors.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_stored_tokens_and_vectors_are_not_sent_to_all_executors(spark, capsys):
    tokens = word_vectors.store_once(spark.createDataFrame([(1, ["a", "b"])], "post_id long, tokens array<string>"), "tokens")
    vectors = word_vectors.store_once(spark.createDataFrame([("a", [1.0])], "word string, vector array<float>"), "vectors")
    posts = word_vectors.store_once(spark.createDataFrame([(1, 0)], "post_id long, label int"), "posts")
    vocabulary = word_vectors.store_once(spark.createDataFrame([("a", 1)], "word string, idx int"), "vocabulary")
    for joined in (text.with_tokens(posts, tokens), models.embedding_matrix(vocabulary, vectors, 1)):
        joined.explain()
        assert "Broadcast" not in capsys.readouterr().out


def test_posts_are_not_sent_to_all_executors_to_learn_their_batch(spark, capsys):
    posts = models.store_once(spark.createDataFrame([(1, ["a"], ["+1"])], "post_id long, tokens array<string>, codes array<string>"), "posts")
    models.with_batches(posts).explain()
    assert "BuildLeft" not in capsys.readouterr().out
