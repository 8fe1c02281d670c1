"""Word vectors and topic classification on invented posts whose topics have words of their own."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tallyspark.jobs import news
from tallyspark.operators import models
from tallyspark.operators.softmax import SoftmaxRegression, SoftmaxRegressionModel
from tallyspark.operators.word_vectors import neighbours, train_word_vectors

TOPICS = [["orbit", "shuttle", "fuel", "moon"], ["engine", "wheel", "road", "tyre"]]
SHARED = ["new", "old"]
MAJORITY = 2 / 3


@pytest.fixture(scope="module")
def posts(spark):
    draw = random.Random(1)
    rows = [(i, i % 3 // 2, draw.choices(TOPICS[i % 3 // 2] + SHARED, k=12)) for i in range(90)]
    return spark.createDataFrame(rows + [(90, 0, ["rare"])], "post_id long, label int, tokens array<string>").coalesce(2)


@pytest.fixture(scope="module")
def coded(posts):
    return models.with_codes(posts, train_word_vectors(posts)).cache()


def test_word_vectors_cover_the_frequent_words(spark, posts):
    vectors = train_word_vectors(posts)
    got = {r.word: r.vector for r in vectors.collect()}
    words = sorted([*TOPICS[0], *TOPICS[1], *SHARED])
    assert sorted(got) == words
    assert all(len(v) == models.VECTOR_SIZE and any(v) for v in got.values())
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate([*words, "unseen"], 1)], "word string, idx int")
    matrix = {r.idx: r.vector for r in models.embedding_matrix(vocabulary, vectors).collect()}
    assert sorted(matrix) == list(range(len(words) + 2))
    assert not any(matrix[0]) and not any(matrix[len(words) + 1])
    assert all(matrix[i] == got[w] for i, w in enumerate(words, 1))


def test_words_used_alike_lie_close_together(spark):
    # Made-up posts: cat and dog never meet, but stand among the same words; so do car and bus.
    draw = random.Random(7)
    around = {"cat": "fur paw tail", "dog": "fur paw tail", "car": "road wheel fuel", "bus": "road wheel fuel"}
    rows = []
    for i in range(200):
        word, near = draw.choice([*around.items()])
        rows.append((i, [*draw.choices(near.split(), k=3), word, *draw.choices(near.split(), k=3)]))
    got = {r.word: np.array(r.vector) for r in train_word_vectors(spark.createDataFrame(rows, "post_id long, tokens array<string>")).collect()}
    cosine = lambda a, b: got[a] @ got[b] / np.linalg.norm(got[a]) / np.linalg.norm(got[b])
    assert min(cosine("cat", "dog"), cosine("car", "bus")) > 0.7 > 0.5 > max(cosine("cat", "car"), cosine("dog", "bus"))


def test_neighbours_are_all_tokens_within_the_window(spark):
    tokens = spark.createDataFrame([(1, list("abcdc")), (2, []), (3, ["z"])], "post_id long, tokens array<string>")
    expected = [(a, b) for i, a in enumerate("abcdc") for j, b in enumerate("abcdc") if 0 < abs(i - j) <= 2]
    assert sorted(map(tuple, neighbours(tokens, 2).collect())) == sorted(expected)


def test_no_tokens_give_no_vectors(spark):
    assert train_word_vectors(spark.createDataFrame([(1, [])], "post_id long, tokens array<string>")).count() == 0


def test_classifier_beats_the_majority(coded, tmp_path):
    model = models.train_classifier(coded, str(tmp_path / "classifier"), num_features=256)
    rows = models.predict(model, coded).collect()
    assert all(sum(r.probability) == pytest.approx(1) and r.prediction == r.probability.index(max(r.probability)) for r in rows)
    assert sum(r.label == r.prediction for r in rows) / len(rows) > 0.95 > MAJORITY


@pytest.fixture(scope="module")
def examples(spark):
    """Points of three labels in the plane, some as sparse vectors, in mini-batches of 10."""
    draw = np.random.default_rng(3)
    labels = draw.integers(0, 3, 200).tolist()
    points = [(draw.normal([2 * (l == 1), 2 * (l == 2)], 0.6)).tolist() for l in labels]
    rows = [(l, Vectors.dense(p) if i % 2 else Vectors.sparse(2, [0, 1], p), i // 10) for i, (l, p) in enumerate(zip(labels, points))]
    return spark.createDataFrame(rows, ["label", "features", "batch"]).repartition(3)


def test_gradient_steps_equal_plain_numpy(examples):
    fitted = SoftmaxRegression(maxIter=2, steps=2, stepSize=0.1, regParam=0.01).fit(examples)
    rows = examples.collect()
    x, y = np.array([[*r.features.toArray(), 1] for r in rows]), np.array([r.label for r in rows])
    step = np.array([r.batch % 2 for r in rows])
    weights = mean = square = np.zeros((3, 3))
    for time in range(1, 5):
        own = step == (time - 1) % 2
        p = np.exp(x[own] @ weights)
        p /= p.sum(axis=1, keepdims=True)
        gradient = x[own].T @ (p - np.eye(3)[y[own]]) / own.sum() + 0.01 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        weights = weights - 0.1 * (mean / (1 - 0.9 ** time)) / (np.sqrt(square / (1 - 0.999 ** time)) + 1e-8)
    assert np.allclose(fitted.weights, weights)


def test_a_stopped_run_goes_on_where_it_was(spark, examples, tmp_path):
    whole = SoftmaxRegression(maxIter=4).fit(examples)
    path = str(tmp_path / "run")
    SoftmaxRegression(maxIter=2, runPath=path).fit(examples)
    resumed = SoftmaxRegression(maxIter=4, runPath=path).fit(examples)
    assert np.allclose(resumed.weights, whole.weights)
    history = sorted((r["round"], r.loss) for r in resumed.history(spark).collect())
    assert [r for r, _ in history] == [1, 2, 3, 4] and history[-1][1] < history[0][1]


def test_a_saved_estimator_and_model_load_again(examples, tmp_path):
    estimator = SoftmaxRegression(maxIter=2, stepSize=0.2)
    estimator.save(str(tmp_path / "estimator"))
    assert SoftmaxRegression.load(str(tmp_path / "estimator")).getStepSize() == 0.2
    model = estimator.fit(examples)
    model.save(str(tmp_path / "model"))
    again = SoftmaxRegressionModel.load(str(tmp_path / "model"))
    assert (again.weights == model.weights).all()
    key = lambda r: (r.label, r.batch, tuple(r.features.toArray()))
    assert sorted(again.transform(examples).collect(), key=key) == sorted(model.transform(examples).collect(), key=key)


def test_report_equals_hand_computed_figures(spark):
    pred = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1)], "label int, prediction int")
    names = spark.createDataFrame([(0, "space"), (1, "cars")], "label int, topic string")
    got = {r.name: (r.precision, r.recall, r.f1, r.support) for r in models.classification_report(pred, names).collect()}
    assert got["space"] == pytest.approx((1, 1 / 2, 2 / 3, 2))
    assert got["cars"] == pytest.approx((2 / 3, 1, 4 / 5, 2))
    assert got["weighted avg"] == pytest.approx((5 / 6, 3 / 4, 11 / 15, 4))


def test_tuning_chooses_the_best_setting(posts, tmp_path):
    rows = models.tune_classifier(posts, str(tmp_path / "tuned"), num_features=256, regs=(1e-4, 10.0)).collect()
    assert [r.reg_param for r in rows if r.chosen] == [1e-4]
    assert next(r.mean_f1 for r in rows if r.chosen) == max(r.mean_f1 for r in rows) > MAJORITY
    assert models.PipelineModel.load(str(tmp_path / "tuned")).stages[-1].getRegParam() == 1e-4


def test_training_lowers_the_loss(coded):
    # One label in ten is wrong, so that the first round can't reach the lowest loss.
    noisy = coded.withColumn("label", F.expr("if(post_id % 10 = 1, 1 - label, label)"))
    history = models.training_history(noisy.where("post_id % 5 > 0"), noisy.where("post_id % 5 = 0"), 3, num_features=256).collect()
    loss = {(r.part, r.round): r.loss for r in history}
    assert sorted(loss) == [(p, r) for p in ("train", "validation") for r in (1, 2, 3)]
    assert loss["train", 3] < loss["train", 2] < loss["train", 1]
    assert all(MAJORITY < r.accuracy <= 1 for r in history if r.round == 3)


def test_tokens_are_built_again_only_when_the_posts_change(spark, tmp_path):
    # Made-up posts.
    write = lambda n: spark.createDataFrame([(i, f"news/train/t{i % 2}/{i}", "From: x\n\nlong winding mountain road") for i in range(n)],
                                            "post_id long, file_path string, content string").write.mode("overwrite").parquet(str(tmp_path / "news_posts.parquet"))
    write(3)
    first = news._tokens(spark, str(tmp_path))[1]
    assert news._tokens(spark, str(tmp_path))[1].inputFiles() == first.inputFiles()
    write(4)
    assert news._tokens(spark, str(tmp_path))[1].count() == 4
