"""Orders survive the way through text, and mini-batches cover each training post once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.jobs import news
from tallyspark.operators.text import minibatches
from tallyspark.sources.exchange import exchange_as_text, write_text

# Made up for the test: every character that could break a line or a field.
TEXTS = ["a,b", 'say "hi"', '"', "\\", "\\n", "\\\\n", "\n\n\r\n", "a\\\nb\\\r", " both ends\t", "", None, "\\N", "žluťoučký 🐎", "#", "'", "\\\""]


def test_text_exchange_keeps_every_value(spark, tmp_path):
    rows = [(i, t, None if i % 3 else i, dt.date(1999, 12, 31) if i % 2 else None) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id long, note string, amount long, day date")
    assert sorted(map(tuple, exchange_as_text(df, str(tmp_path / "a")).collect()), key=lambda r: r[0]) == rows
    assert exchange_as_text(df.limit(0), str(tmp_path / "b")).collect() == []
    write_text(df.where("id = 1").coalesce(1), str(tmp_path / "c"))
    part, = (tmp_path / "c").glob("part-*")
    assert part.read_text() == 'id,note,amount,day\n1,"say ""hi""",,1999/12/31\n'


def test_positions_follow_from_ids_and_seed(spark):
    posts = spark.range(1000).withColumnRenamed("id", "post_id")
    places = lambda df, seed: {r.post_id: (r.position, r.batch) for r in minibatches(df, 40, seed).collect()}
    got = places(posts, 1)
    assert sorted(p for p, _ in got.values()) == list(range(1, 1001))
    assert all(b == (p - 1) // 40 + 1 for p, b in got.values())
    assert places(posts.repartition(13), 1) == got != places(posts, 2)
    assert abs(minibatches(posts, 40, 1).agg(F.corr("position", "post_id")).first()[0]) < 0.1


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_minibatches_hold_each_training_post(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = news.training_minibatches(spark, folder).collect()
    encoded = {r.post_id: (r.label, r.token_ids) for r in news.encode_tokens(spark, folder).collect()}
    train = {r.post_id for r in news.news_corpus_load(spark, folder).where("split = 'train'").collect()}
    assert sorted(r.position for r in rows) == list(range(1, len(train) + 1))
    assert {r.post_id: (r.label, r.token_ids) for r in rows} == {i: encoded[i] for i in train}
