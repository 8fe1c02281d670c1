"""Jobs over the labelled news posts (table ``news_posts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import models, text
from tallyspark.operators.word_vectors import train_word_vectors
from tallyspark.session import source_tag, state_path
from tallyspark.sources.folders import read_text_folder, write_text_folder
from tallyspark.sources.sinks import derived_table, input_state, new_version, replace_table, store_once
from tallyspark.sources.tables import read_table, table_path


CORPUS_TABLE = "news_corpus"
TOKENS_TABLE = "news_tokens"
VECTORS_TABLE = "word_vectors"
PREDICTIONS_TABLE = "topic_predictions"


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_posts")


def _corpus(spark, data_dir) -> DataFrame:
    return text.load_corpus(load_posts(spark, data_dir))


def _model_dir(spark, data_dir, name: str) -> str:
    return state_path(spark, "models", source_tag(table_path(data_dir, "news_posts")), name)


def news_corpus_load(spark, data_dir):
    return replace_table(_corpus(spark, data_dir), CORPUS_TABLE, data_dir)


def news_folder_load(spark, data_dir):
    """Posts written as one text file each, below folders for split and topic, and read back from there.

    The same files also run as a stream into the table ``news_folder_stream``,
    as they would when messages keep arriving.  Every run has a folder of its
    own.  Posts without an id, or without split and topic in their path, have
    no place in it.
    """
    part = lambda i: F.regexp_extract("file_path", text.PATH_PATTERN, i)
    posts = load_posts(spark, data_dir).select(part(1).alias("split"), part(2).alias("topic"), "post_id", "content")
    root = new_version(spark, "news_folder", data_dir)
    write_text_folder(posts.where("split != '' AND topic != '' AND post_id IS NOT NULL"), f"{root}/files")
    stream = read_text_folder(spark, f"{root}/files", stream=True)
    (stream.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{root}/progress")
     .start(f"{root}/stream", format="parquet").awaitTermination())
    spark.read.schema(stream.schema).parquet(f"{root}/stream").createOrReplaceTempView("news_folder_stream")
    return read_text_folder(spark, f"{root}/files")


def rake_phrases(spark, data_dir):
    return text.rake_phrases(text.parse_posts(load_posts(spark, data_dir))) \
        .select("post_id", "phrase", "occurrences", "score")


def rake_clean_text(spark, data_dir):
    return text.rake_clean_tokens(text.parse_posts(load_posts(spark, data_dir)))


def _tokens(spark, data_dir):
    """The loaded corpus and its cleaned tokens, built once for each state of the posts and then read again."""
    state = input_state(load_posts(spark, data_dir))
    corpus = derived_table(lambda: _corpus(spark, data_dir), CORPUS_TABLE, data_dir, state)
    return corpus, derived_table(lambda: text.rake_clean_tokens(corpus), TOKENS_TABLE, data_dir, state)


def _train_tokens(corpus, tokens):
    return tokens.join(corpus.where(F.col("split") == "train").select("post_id"), "post_id", "left_semi")


def build_vocabulary(spark, data_dir):
    corpus, tokens = _tokens(spark, data_dir)
    return text.build_vocabulary(_train_tokens(corpus, tokens))


def encode_tokens(spark, data_dir, pad_to: int | None = None):
    corpus, tokens = _tokens(spark, data_dir)
    vocab = text.build_vocabulary(_train_tokens(corpus, tokens))
    return text.encode_tokens(tokens, vocab, pad_to).join(corpus.select("post_id", "label"), "post_id") \
        .select("post_id", "label", "token_ids")


def one_hot_labels(spark, data_dir):
    return text.one_hot_labels(_corpus(spark, data_dir))


def corpus_stats(spark, data_dir):
    corpus, tokens = _tokens(spark, data_dir)
    return text.corpus_stats(corpus, tokens, text.build_vocabulary(_train_tokens(corpus, tokens)))


def train_validation_split(spark, data_dir, fraction: float = 0.2, seed: int = 42):
    return text.train_validation_split(text.parse_posts(load_posts(spark, data_dir)), fraction, seed)


def duplicate_posts(spark, data_dir):
    return text.duplicate_posts(load_posts(spark, data_dir))


def _word_vectors(spark, data_dir):
    """The vectors learned from the training posts, stored and read back, with the corpus and its tokens."""
    corpus, tokens = _tokens(spark, data_dir)
    learn = lambda: train_word_vectors(_train_tokens(corpus, tokens), models.VECTOR_SIZE)
    return derived_table(learn, VECTORS_TABLE, data_dir, input_state(load_posts(spark, data_dir))), corpus, tokens


def word_embeddings(spark, data_dir):
    return _word_vectors(spark, data_dir)[0]


def embedding_matrix(spark, data_dir):
    vectors, corpus, tokens = _word_vectors(spark, data_dir)
    return models.embedding_matrix(text.build_vocabulary(_train_tokens(corpus, tokens)), vectors)


def _labelled_tokens(spark, data_dir):
    """The corpus, and its labelled posts with tokens and the codes of their word vectors."""
    vectors, corpus, tokens = _word_vectors(spark, data_dir)
    # Stored, so that no task joins posts, counts their words and gathers the codes all at once.
    posts = store_once(text.with_tokens(corpus.select("post_id", "split", "label"), tokens), "labelled-posts")
    return corpus, store_once(models.with_codes(posts, vectors), "coded-posts")


def _classify(spark, data_dir, docs: DataFrame) -> DataFrame:
    """Train on the training posts, save and reload the model, store test-post predictions."""
    model = models.train_classifier(docs.where(F.col("split") == "train"), _model_dir(spark, data_dir, "topic_classifier"))
    return replace_table(models.predict(model, docs.where(F.col("split") == "test")), PREDICTIONS_TABLE, data_dir)


def topic_classifier(spark, data_dir):
    _, docs = _labelled_tokens(spark, data_dir)
    return _classify(spark, data_dir, docs)


def topic_classification_report(spark, data_dir):
    corpus, docs = _labelled_tokens(spark, data_dir)
    pred = _classify(spark, data_dir, docs)
    return models.classification_report(pred, corpus.select("label", "topic").distinct())


def tune_topic_classifier(spark, data_dir):
    corpus, tokens = _tokens(spark, data_dir)
    docs = text.with_tokens(corpus.select("post_id", "split", "label"), tokens)
    return models.tune_classifier(docs.where(F.col("split") == "train"), _model_dir(spark, data_dir, "tuned_classifier"))


def training_history(spark, data_dir, rounds: int = 8):
    corpus, docs = _labelled_tokens(spark, data_dir)
    parts = text.train_validation_split(corpus)
    train = docs.join(parts.where(F.col("part") == "train").select("post_id"), "post_id", "left_semi")
    val = docs.join(parts.where(F.col("part") == "validation").select("post_id"), "post_id", "left_semi")
    return models.training_history(train, val, rounds)


def topic_confusion_matrix(spark, data_dir):
    corpus, docs = _labelled_tokens(spark, data_dir)
    return models.confusion_matrix(_classify(spark, data_dir, docs), corpus.select("label", "topic").distinct())


def training_minibatches(spark, data_dir, batch_size: int = 40, seed: int = 42):
    corpus, tokens = _tokens(spark, data_dir)
    train = _train_tokens(corpus, tokens)
    encoded = text.encode_tokens(train, text.build_vocabulary(train)).join(corpus.select("post_id", "label"), "post_id")
    # Only ids are shuffled into order; the sequences join by id afterwards.
    places = text.minibatches(train.select("post_id"), batch_size, seed)
    return places.join(encoded, "post_id").select("post_id", "position", "batch", "label", "token_ids")
