"""Topic classification of posts: features, training, tuning, prediction and reports.

A post's features are its tokens and the codes of their word vectors, hashed
and weighted by how rare they are.  The classifier is a Spark ML pipeline that
ends in softmax regression, trained in mini-batches.  Models are saved under a
folder the caller names and reloaded before use, so a lost driver or executor
never loses a model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, Normalizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.softmax import SoftmaxRegression
from tallyspark.operators.text import minibatches
from tallyspark.operators.word_vectors import train_word_vectors, word_codes
from tallyspark.sources.sinks import store_once

VECTOR_SIZE = 200


def embedding_matrix(vocab: DataFrame, vectors: DataFrame, vector_size: int = VECTOR_SIZE) -> DataFrame:
    """Rows idx 0..|vocab|: row 0 is the all-zero vector for unknown and padding."""
    # Stored vectors take far more memory than their files tell Spark, which would send them all through its driver.
    rows = vocab.join(vectors.hint("merge"), "word", "left").select(
        "idx", "word", F.coalesce("vector", F.array_repeat(F.lit(0.0).cast("float"), vector_size)).alias("vector"))
    zero = vocab.agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit(0).alias("idx"), F.lit(None).cast("string").alias("word"),
        F.array_repeat(F.lit(0.0).cast("float"), vector_size).alias("vector"))
    return zero.unionByName(rows)


def with_codes(posts: DataFrame, vectors: DataFrame) -> DataFrame:
    """``posts`` (post_id, tokens) with ``codes``: those of the vectors of all its tokens, repeats included."""
    words = posts.select("post_id", F.explode("tokens").alias("word")).groupBy("post_id", "word").agg(F.count(F.lit(1)).cast("int").alias("n"))
    codes = (words.join(word_codes(vectors), "word").groupBy("post_id")
             .agg(F.flatten(F.flatten(F.collect_list(F.array_repeat("codes", F.col("n"))))).alias("codes")))
    return posts.join(codes.hint("merge"), "post_id", "left").withColumn("codes", F.coalesce("codes", F.array().cast("array<string>")))


def with_batches(posts: DataFrame, batch_size: int = 40, seed: int = 42) -> DataFrame:
    """``posts`` with ``batch``, the shuffled mini-batch of each."""
    batches = minibatches(posts.select("post_id"), batch_size, seed).select("post_id", "batch")
    # Spark takes the batches for larger than the posts and would send all posts, with tokens and codes, through its driver.
    return posts.join(batches.hint("merge"), "post_id")


def feature_stages(num_features: int = 1 << 14) -> list:
    """Stages that turn ``tokens`` and ``codes`` into ``features`` of length 1."""
    return [HashingTF(inputCol="tokens", outputCol="_tokens", numFeatures=num_features),
            HashingTF(inputCol="codes", outputCol="_codes", numFeatures=1 << 10),
            VectorAssembler(inputCols=["_tokens", "_codes"], outputCol="_counts"),
            IDF(inputCol="_counts", outputCol="_weighted", minDocFreq=1), Normalizer(inputCol="_weighted", outputCol="features")]


def train_classifier(train: DataFrame, model_path: str, num_features: int = 1 << 14, **params) -> PipelineModel:
    """Fit on training posts (post_id, label, tokens, codes), save (replacing) and reload the pipeline."""
    model = Pipeline(stages=[*feature_stages(num_features), SoftmaxRegression(**params)]).fit(store_once(with_batches(train), "training-posts"))
    model.write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def predict(model: PipelineModel, posts: DataFrame) -> DataFrame:
    return model.transform(posts).select("post_id", "label", F.col("prediction").cast("int").alias("prediction"), "probability")


def classification_report(pred: DataFrame, names: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per label plus the support-weighted average.

    ``names`` maps label -> name.  The confusion counts are one aggregation
    over the predictions; the per-label rows are few.
    """
    true_side = pred.groupBy(F.col("label").alias("lbl")).agg(
        F.count(F.lit(1)).alias("support"), F.count(F.when(F.col("label") == F.col("prediction"), True)).alias("correct"))
    pred_side = pred.groupBy(F.col("prediction").alias("lbl")).agg(F.count(F.lit(1)).alias("predicted"))
    per = true_side.join(pred_side, "lbl", "full").select(
        F.col("lbl").cast("int").alias("label"), F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("correct", F.lit(0)).alias("correct"), F.coalesce("predicted", F.lit(0)).alias("predicted"))
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support"))
    per = per.withColumns({"precision": precision, "recall": recall})
    f1 = F.when(F.col("precision").isNotNull() & F.col("recall").isNotNull()
                & ((F.col("precision") + F.col("recall")) > 0),
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    per = per.withColumn("f1", f1).join(names.select("label", F.col("topic").alias("name")), "label", "left")
    weighted = per.agg(
        F.lit("weighted avg").alias("name"), F.lit(None).cast("int").alias("label"),
        (F.sum(F.coalesce("precision", F.lit(0.0)) * F.col("support")) / F.sum("support")).alias("precision"),
        (F.sum(F.coalesce("recall", F.lit(0.0)) * F.col("support")) / F.sum("support")).alias("recall"),
        (F.sum(F.coalesce("f1", F.lit(0.0)) * F.col("support")) / F.sum("support")).alias("f1"),
        F.sum("support").cast("bigint").alias("support"))
    cols = ["name", "label", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(weighted.select(*cols))


def tune_classifier(train: DataFrame, model_path: str, folds: int = 2, regs=(1e-6, 1e-4), seed: int = 42,
                    num_features: int = 1 << 14, **params) -> DataFrame:
    """Cross-validated search over the regularisation strength; saves the best model, trained on all posts.

    Word vectors and features are learned once for each fold, from its
    training posts only, and serve all settings.  Returns one row per setting:
    reg_param, mean F1 over folds, and whether it was chosen.
    """
    posts = store_once(with_batches(train).withColumn("_fold", F.pmod(F.xxhash64("post_id", F.lit(seed)), F.lit(folds))), "folds")
    measure = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")
    scores: dict[float, list[float]] = {reg: [] for reg in regs}

    def featured(learn: DataFrame, *others: DataFrame) -> tuple[list, list[DataFrame]]:
        vectors = store_once(train_word_vectors(learn.select("post_id", "tokens"), VECTOR_SIZE), "fold-vectors")
        coded = [store_once(with_codes(d, vectors), "fold-posts") for d in (learn, *others)]
        model = Pipeline(stages=feature_stages(num_features)).fit(coded[0])
        return model.stages, [store_once(model.transform(d).select("label", "batch", "features"), "fold-features") for d in coded]

    for fold in range(folds):
        _, (learn, held_out) = featured(posts.where(F.col("_fold") != fold), posts.where(F.col("_fold") == fold))
        for reg in regs:
            fitted = SoftmaxRegression(regParam=reg, **params).fit(learn)
            scores[reg].append(measure.evaluate(fitted.transform(held_out).withColumn("label", F.col("label").cast("double"))))
    means = {reg: sum(found) / folds for reg, found in scores.items()}
    best = max(means, key=means.get)
    stages, (features,) = featured(posts)
    PipelineModel([*stages, SoftmaxRegression(regParam=best, **params).fit(features)]).write().overwrite().save(model_path)
    return train.sparkSession.createDataFrame([(r, m, r == best) for r, m in means.items()], "reg_param double, mean_f1 double, chosen boolean")


def training_history(train: DataFrame, validation: DataFrame, rounds: int = 8, num_features: int = 1 << 14, **params) -> DataFrame:
    """(round, part, loss, accuracy): mean log loss and accuracy after each epoch of one training run.

    With ``runPath`` a run that was stopped goes on from its last whole epoch.
    """
    posts = with_batches(train).withColumn("_held_out", F.lit(False)).unionByName(
        validation.withColumns({"batch": F.lit(0).cast("long"), "_held_out": F.lit(True)}))
    posts = store_once(posts, "history-posts")
    features = Pipeline(stages=feature_stages(num_features)).fit(posts.where("NOT _held_out")).transform(posts)
    fitted = SoftmaxRegression(maxIter=rounds, validationIndicatorCol="_held_out", **params).fit(features)
    return fitted.history(train.sparkSession)


def confusion_matrix(pred: DataFrame, names: DataFrame) -> DataFrame:
    """Posts for every pair of true and predicted label, pairs that never occur included.

    ``names`` has one (label, topic) row per label; the list of labels is small by nature.
    """
    counts = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("posts"))
    support = pred.groupBy("label").agg(F.count(F.lit(1)).alias("support"))
    targets = names.agg(F.collect_list(F.struct(F.col("label").alias("prediction"), F.col("topic").alias("predicted_topic")))).scalar()
    pairs = names.select("label", "topic", F.inline(targets))
    return (pairs.join(counts, ["label", "prediction"], "left").join(support, "label", "left")
            .na.fill(0, ["posts", "support"]).withColumn("share", F.try_divide("posts", "support"))
            .select("label", "prediction", "topic", "predicted_topic", "posts", "support", "share"))
