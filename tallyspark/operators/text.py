"""News posts: corpus loading, RAKE key phrases, token cleaning, vocabulary, encodings.

Text is cut and cleaned by Spark's string and higher-order array functions.
Key phrases are scored post by post, since they depend on nothing outside it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, chain, zip_longest
from operator import add

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import WS_RUN, is_blank, strip_ws
from tallyspark.plans.ranks import cumulative_before, global_index
from tallyspark.sources.sinks import store_once

PATH_PATTERN = r"^news/([^/]+)/([^/]+)/"


def default_stop_words() -> list[str]:
    """Spark ML's built-in English stop-word list (lower case)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def parse_posts(posts: DataFrame) -> DataFrame:
    """post_id, split, topic, body and header_found from raw message files.

    The header ends at the first empty or white-space-only line; the body is
    every later non-blank line, stripped, joined with single spaces.  Without
    such a line the body is built from all lines and the post is flagged.
    """
    lines = F.split(F.col("content"), "\n", -1)
    first_blank = F.array_position(F.transform(lines, lambda l: is_blank(l)), True)
    body_lines = F.when(first_blank > 0, F.slice(lines, first_blank + 1, F.greatest(F.size(lines) - first_blank, F.lit(0)))) \
        .otherwise(lines)
    kept = F.filter(body_lines, lambda l: ~is_blank(l))
    body = F.array_join(F.transform(kept, lambda l: strip_ws(l)), " ")
    return posts.select(
        "post_id",
        F.regexp_extract("file_path", PATH_PATTERN, 1).alias("split"),
        F.regexp_extract("file_path", PATH_PATTERN, 2).alias("topic"),
        body.alias("body"),
        (first_blank > 0).alias("header_found"),
    )


def topic_labels(parsed: DataFrame) -> DataFrame:
    """(topic, label): 0-based rank of each distinct topic in code-point order.

    Stored, so that Spark knows its size and doesn't shuffle whole posts by topic to join it.
    """
    topics = parsed.select("topic").distinct()
    return store_once(global_index(topics, "topic", "label").withColumn("label", F.col("label") - 1), "topic-labels")


def load_corpus(posts: DataFrame) -> DataFrame:
    parsed = parse_posts(posts)
    return parsed.join(topic_labels(parsed), "topic").select("post_id", "split", "topic", "label", "body",
                                                             "header_found")


def _words(body) -> F.Column:
    cleaned = F.lower(F.regexp_replace(body, r"\p{Punct}", " "))
    return F.filter(F.split(cleaned, WS_RUN), lambda w: w != "")


def scored_phrases(copies: list[list[str]], stops: frozenset[str]) -> list[tuple[str, int, float, int]]:
    """(phrase, occurrences, score, place of its first word) for the key phrases of one post.

    Phrases are maximal runs of words that are not in ``stops``.  A word
    weighs as much as the phrases around it are long on average, and a phrase
    as much as its words.  Rows that share an id are read side by side.
    """
    words = copies[0] if len(copies) == 1 else [
        w for side in zip_longest(*copies) for w in sorted((w for w in side if w is not None), key=lambda w: (w not in stops, w))]
    length, times, found, start = Counter(), Counter(), {}, 0
    for end in [*(i for i, w in enumerate(words) if w in stops), len(words)]:
        phrase = words[start:end]
        for w in phrase:
            length[w] += len(phrase)
            times[w] += 1
        if phrase:
            found.setdefault(" ".join(phrase), [0, phrase, start])[0] += 1
        start = end + 1
    # One addition after the other, in the order of the words: equal phrases then score the same to the last digit.
    return [(text, n, reduce(add, (length[w] / times[w] for w in sorted(phrase))), first) for text, (n, phrase, first) in found.items()]


def post_phrases(corpus: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """(post_id, copies, phrases): the key phrases of each post with occurrences, score and first_pos.

    ``copies`` is the number of rows with the id.  A post's words never become
    rows, so a task holds little more than the texts themselves.
    """
    stops = frozenset(stop_words if stop_words is not None else default_stop_words())

    @F.arrow_udf("array<struct<phrase: string, occurrences: bigint, score: double, first_pos: int>>")
    def phrases(posts: pa.Array) -> pa.Array:
        found = [scored_phrases(post.as_py(), stops) if len(post) else [] for post in posts]
        rows = list(chain.from_iterable(found))
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.float64(), pa.int32()))]
        return pa.ListArray.from_arrays(pa.array([0, *accumulate(map(len, found))], pa.int32()),
                                        pa.StructArray.from_arrays(columns, ["phrase", "occurrences", "score", "first_pos"]))

    # Dealt out first: a task would else gather all texts that it reads, and one task reads a whole row group.
    posts = (corpus.select("post_id", "body").repartition("post_id").groupBy("post_id")
             .agg(F.collect_list("body").alias("bodies"), F.count(F.lit(1)).cast("int").alias("copies")))
    return posts.select("post_id", "copies", phrases(F.transform("bodies", _words)).alias("phrases"))


def rake_phrases(corpus: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """(post_id, phrase, occurrences, score, first_pos) with RAKE degree/frequency scores."""
    return post_phrases(corpus, stop_words).select("post_id", F.inline("phrases"))


def rake_clean_tokens(corpus: DataFrame, stop_words: Sequence[str] | None = None, min_score: float = 5.0) -> DataFrame:
    """Tokens of each post's phrases scoring above ``min_score``, best first, digits removed; a row for each of ``corpus``."""
    best = F.array_sort(F.transform(F.filter("phrases", lambda p: p["score"] > min_score), lambda p: F.struct(
        (-p["score"]).alias("k"), p["first_pos"].alias("p"), p["phrase"].alias("ph"))))
    words = F.flatten(F.transform(best, lambda s: F.split(s["ph"], " ")))
    no_digit = F.transform(words, lambda w: F.regexp_replace(w, r"\p{Nd}", ""))
    tokens = F.when(F.col("post_id").isNotNull(), F.filter(no_digit, lambda w: w != "")).otherwise(F.array().cast("array<string>"))
    return post_phrases(corpus, stop_words).select("post_id", F.explode(F.array_repeat(tokens, F.col("copies"))).alias("tokens"))


def with_tokens(posts: DataFrame, tokens: DataFrame) -> DataFrame:
    """``posts`` with their ``tokens``.

    Stored tokens take far more memory than their files tell Spark, which would send them all through its driver.
    """
    return posts.join(tokens.hint("merge"), "post_id")


def build_vocabulary(tokens: DataFrame, min_count: int = 5) -> DataFrame:
    """word, count, idx: words seen at least ``min_count`` times, 1-based index in code-point order."""
    counts = (tokens.select(F.explode("tokens").alias("word")).groupBy("word")
              .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count))
    return global_index(counts, "word", "idx").select("word", "count", "idx")


def encode_tokens(tokens: DataFrame, vocab: DataFrame, pad_to: int | None = None) -> DataFrame:
    """Replace tokens by vocabulary indexes (0 when unknown), optionally left-padded/truncated."""
    exploded = tokens.select("post_id", F.posexplode_outer("tokens").alias("pos", "word"))
    # Stored, so that Spark knows its size and doesn't shuffle and sort all tokens by word to join a small one.
    looked = exploded.join(store_once(vocab.select("word", "idx"), "vocabulary"), "word", "left").select("post_id", "pos", "idx")
    found = F.when(F.col("pos").isNotNull() & F.col("post_id").isNotNull(), F.struct("pos", F.coalesce("idx", F.lit(0)).alias("i")))
    # Dealt out by post first, since a task would else gather all tokens that it reads.
    ids = looked.repartition("post_id").groupBy("post_id").agg(
        F.transform(F.array_sort(F.collect_list(found)), lambda s: s["i"]).alias("_ids"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).cast("int").alias("_copies"))
    out = ids.select("post_id", F.explode(F.array_repeat("_ids", F.col("_copies"))).alias("token_ids"))
    if pad_to is not None:
        n = F.size("token_ids")
        out = out.withColumn("token_ids", F.when(
            n >= pad_to, F.slice("token_ids", F.greatest(n - pad_to + 1, F.lit(1)), pad_to))
            .otherwise(F.concat(F.array_repeat(F.lit(0), F.lit(pad_to) - n), "token_ids")))
    return out


def one_hot_labels(corpus: DataFrame) -> DataFrame:
    k = corpus.agg(F.count_distinct("topic")).scalar()
    with_k = corpus.select("post_id", "label", k.cast("int").alias("_k"))
    return with_k.select("post_id", "label", F.transform(
        F.sequence(F.lit(0), F.col("_k") - 1), lambda i: F.when(i == F.col("label"), 1.0).otherwise(0.0)).alias("one_hot"))


def corpus_stats(corpus: DataFrame, tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    vsize = vocab.agg(F.count(F.lit(1))).scalar()
    return (with_tokens(corpus, tokens).groupBy("split").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("topic").alias("topics"),
        F.max(F.size("tokens")).cast("int").alias("max_tokens"),
        F.count(F.when(~F.col("header_found"), True)).alias("missing_header"))
        .withColumn("vocabulary_size", vsize))


def train_validation_split(corpus: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Deterministic hold-out: a post goes to validation when its seeded hash falls below the fraction."""
    bucket = F.pmod(F.xxhash64(F.col("post_id"), F.lit(seed)), F.lit(1_000_000))
    return corpus.where(F.col("split") == "train").select(
        "post_id", F.when(bucket < int(fraction * 1_000_000), "validation").otherwise("train").alias("part"))


def minibatches(encoded: DataFrame, batch_size: int = 40, seed: int = 42) -> DataFrame:
    """Add ``position`` (from 1, in shuffled order) and ``batch``; the order follows from post ids and seed alone."""
    keyed = encoded.withColumns({"_order": F.xxhash64(F.lit(seed), "post_id"), "_one": F.lit(1).cast("long")})
    placed = cumulative_before(keyed, "_order", ["_one"]).withColumn("position", F.col("before__one") + 1)
    return (placed.withColumn("batch", F.floor((F.col("position") - 1) / batch_size) + 1)
            .drop("_order", "_one", "before__one"))


def duplicate_posts(posts: DataFrame) -> DataFrame:
    """Posts whose exact content also appears under another post.

    Posts are grouped on (SHA-256, length) of the content, so only a short
    digest is shuffled rather than the text itself.
    """
    keyed = posts.select("post_id", F.regexp_extract("file_path", PATH_PATTERN, 2).alias("topic"),
                         F.sha2(F.col("content"), 256).alias("_h"), F.length("content").alias("_l"))
    groups = (keyed.groupBy("_h", "_l")
              .agg(F.min("post_id").alias("canonical_post_id"), F.count(F.lit(1)).alias("copies"),
                   F.array_sort(F.collect_set("topic")).alias("topics"))
              .where(F.col("copies") >= 2))
    return keyed.join(groups, ["_h", "_l"]).select("post_id", "canonical_post_id", "copies", "topics")

