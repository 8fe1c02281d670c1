"""Labelled text files: written, read back as a table and as a stream."""

import os
from collections import Counter

import pytest

from tallyspark.jobs import news
from tallyspark.sources.folders import read_text_folder, write_text_folder

# Made-up messages with unusual texts and topics.
POSTS = [(1, "train", "a b", "x\r\ny\n\n "), (2, "train", "x=y", ""), (3, "test", "100%", " é z\x85"), (4, "test", "%20", "\n"),
         (5, "train", ".dot", "same"), (6, "train", "_low", "same"), (7, "train", "[a]{b}*?", "\t"), (8, "_s", "k=", None), (9, "train", "a:b", "x" * 100_000)]
KIND = "post_id long, split string, topic string, content string"


def arrived(stream, name):
    stream.writeStream.trigger(availableNow=True).format("memory").queryName(name).start().awaitTermination()
    return stream.sparkSession.table(name)


def test_files_come_back_unchanged(spark, tmp_path):
    root = str(tmp_path / "posts")
    assert write_text_folder(spark.createDataFrame(POSTS, KIND).repartition(3), root) == len(POSTS)
    expected = Counter((i, s, t, c or "") for i, s, t, c in POSTS)
    assert Counter(map(tuple, read_text_folder(spark, root).collect())) == expected
    assert Counter(map(tuple, arrived(read_text_folder(spark, root, stream=True), "all_posts").collect())) == expected


def test_a_stream_goes_on_with_new_files(spark, tmp_path):
    root, out = str(tmp_path / "posts"), str(tmp_path / "out")
    run = lambda: (read_text_folder(spark, root, stream=True).writeStream.trigger(availableNow=True)
                   .option("checkpointLocation", str(tmp_path / "progress")).start(out, format="parquet").awaitTermination())
    for some in (POSTS[:4], POSTS[4:]):
        write_text_folder(spark.createDataFrame(some, KIND), root)
        run()
    assert Counter(r.post_id for r in spark.read.parquet(out).collect()) == Counter(p[0] for p in POSTS)


def test_names_that_no_folder_can_have_fail(spark, tmp_path):
    with pytest.raises(Exception, match="no folder can be called"):
        write_text_folder(spark.createDataFrame([(1, "train", "a/b", "")], KIND), str(tmp_path))


def test_an_empty_folder_has_no_posts(spark, tmp_path):
    os.makedirs(tmp_path / "posts")
    assert read_text_folder(spark, str(tmp_path / "posts")).count() == 0


def test_all_posts_pass_through_the_folder(spark, sf0001):
    posts = {r.post_id: (*r.file_path.split("/")[1:3], r.content) for r in news.load_posts(spark, sf0001).collect()}
    for table in (news.news_folder_load(spark, sf0001), spark.table("news_folder_stream")):
        assert {r.post_id: (r.split, r.topic, r.content) for r in table.collect()} == posts
