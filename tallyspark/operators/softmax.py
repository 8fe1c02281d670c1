"""Softmax regression trained in mini-batches, as a Spark ML estimator that can stop and go on.

An epoch takes every mini-batch once, in ``steps`` updates: each one adds up
the gradients of its batches on the executors and moves the weights by Adam.
The weights, one for each feature and label, are carried from epoch to epoch
and are the only thing that the Spark driver holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasProbabilityCol, HasRegParam,
                                     HasStepSize, HasValidationIndicatorCol)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.sinks import new_version

#: ``numbers`` are doubles, 8 bytes each.
STATE = "epoch int, kind string, label int, numbers binary"


def slots_and_values(features: Column) -> tuple[Column, Column]:
    """The places and values of a vector's entries; a dense vector has all places."""
    raw = F.unwrap_udt(features)
    return F.when(raw["type"] == 0, raw["indices"]).otherwise(F.sequence(F.lit(0), F.size(raw["values"]) - 1)), raw["values"]


def chances(weights: np.ndarray, slots: pa.ListArray, values: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of all labels for each row, and the row, slot and value of each entry; the last weight is always on."""
    n = np.diff(slots.offsets.to_numpy())
    row = np.concatenate([np.repeat(np.arange(len(n)), n), np.arange(len(n))])
    slot = np.concatenate([slots.flatten().to_numpy(), np.full(len(n), len(weights) - 1)])
    value = np.concatenate([values.flatten().to_numpy(), np.ones(len(n))])
    scores = np.stack([np.bincount(row, value * own[slot], len(n)) for own in weights.T], 1)
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True), row, slot, value


def added_up(examples: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """The gradient of the log loss over all ``examples`` (label, slots, values), and their number."""
    sent = examples.sparkSession.sparkContext.broadcast(weights)

    def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros_like(sent.value), 0
        for batch in batches:
            wrong, row, slot, value = chances(sent.value, batch.column("slots"), batch.column("values"))
            wrong[np.arange(len(wrong)), batch.column("label").to_numpy()] -= 1
            total += np.stack([np.bincount(slot, value * own[row], len(total)) for own in wrong.T], 1)
            n += len(wrong)
        if n:
            yield pa.record_batch([pa.array(np.arange(total.shape[1])), pa.array([own.tobytes() for own in total.T]),
                                   pa.array(np.full(total.shape[1], n))], names=["label", "gradient", "n"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(g) for g in table.column("gradient").to_pylist())
        return pa.table({"label": table.column("label")[:1], "gradient": [total.tobytes()], "n": [sum(table.column("n").to_pylist())]})

    kind = "label long, gradient binary, n long"
    found = examples.mapInArrow(gradient, kind).groupBy("label").applyInArrow(add, kind).collect()  # a row for each label
    sent.destroy()
    found.sort(key=lambda r: r.label)
    return (np.stack([np.frombuffer(r.gradient) for r in found], 1), found[0].n) if found else (np.zeros_like(weights), 0)


class SoftmaxParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol, HasMaxIter, HasRegParam, HasStepSize,
                    HasValidationIndicatorCol):
    """Parameters of the estimator and its model; maxIter is the number of epochs."""

    batchCol = Param(Params._dummy(), "batchCol", "column with the number of a row's mini-batch", TypeConverters.toString)
    steps = Param(Params._dummy(), "steps", "updates in each epoch", TypeConverters.toInt)
    runPath = Param(Params._dummy(), "runPath", "folder with the state after each epoch; a run goes on from what it holds",
                    TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol="label", featuresCol="features", batchCol="batch", predictionCol="prediction",
                         probabilityCol="probability", maxIter=5, steps=4, regParam=1e-4, stepSize=0.1)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """What a run has stored so far; no rows if it hasn't begun."""
    try:
        return spark.read.schema(STATE).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STATE)


class SoftmaxRegression(Estimator, SoftmaxParams, DefaultParamsWritable, DefaultParamsReadable):
    """Fits softmax regression to whole-number labels from 0 on.

    Rows marked by ``validationIndicatorCol`` are only measured.  With
    ``runPath`` the state after each epoch is kept there, and a run that was
    stopped, or is given more epochs, goes on from it; it must get the same
    rows.  Rows without label, features or batch are left out.
    """

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> SoftmaxRegressionModel:
        spark, get = dataset.sparkSession, self.getOrDefault
        run = get(self.runPath) if self.isSet(self.runPath) else new_version(spark, "softmax-runs")
        held_out = F.col(get(self.validationIndicatorCol)) if self.isSet(self.validationIndicatorCol) else F.lit(False)
        slots, values = slots_and_values(F.col(get(self.featuresCol)))
        folder = new_version(spark, "softmax-examples")
        (dataset.select(F.col(get(self.labelCol)).cast("int").alias("label"), slots.alias("slots"), values.alias("values"),
                        F.unwrap_udt(get(self.featuresCol))["size"].alias("size"), F.coalesce(held_out, F.lit(False)).cast("int").alias("held_out"),
                        F.pmod(F.col(get(self.batchCol)), F.lit(get(self.steps))).cast("int").alias("step"))
         .where("label IS NOT NULL AND slots IS NOT NULL AND step IS NOT NULL").write.partitionBy("held_out", "step").parquet(folder))
        examples = spark.read.parquet(folder)
        n_labels, size = examples.agg(F.max("label"), F.max(F.coalesce("size", F.size("values")))).first()
        if n_labels is None:
            raise ValueError("no rows with label, features and batch")
        state = read_state(spark, run)
        epoch = state.agg(F.max("epoch")).first()[0] or 0
        shape = (size + 1, n_labels + 1)
        held = {k: np.zeros(shape) for k in ("weights", "mean", "square")}
        for row in state.where((F.col("epoch") == epoch) & F.col("kind").isin(*held)).collect():
            held[row.kind][:, row.label] = np.frombuffer(row.numbers)
        while epoch < get(self.maxIter):
            for step in range(get(self.steps)):
                gradient, n = added_up(examples.where((F.col("held_out") == 0) & (F.col("step") == step)), held["weights"])
                self._update(held, gradient / max(n, 1), epoch * get(self.steps) + step + 1)
            epoch += 1
            self._keep(spark, run, epoch, held, examples)
        return self._copyValues(SoftmaxRegressionModel(held["weights"], run))

    def _update(self, held: dict[str, np.ndarray], gradient: np.ndarray, time: int) -> None:
        """Move the weights by Adam, with its usual decay rates of 0.9 and 0.999."""
        gradient = gradient + self.getOrDefault(self.regParam) * held["weights"]
        held["mean"] = 0.9 * held["mean"] + 0.1 * gradient
        held["square"] = 0.999 * held["square"] + 0.001 * gradient ** 2
        step = held["mean"] / (1 - 0.9 ** time) / (np.sqrt(held["square"] / (1 - 0.999 ** time)) + 1e-8)
        held["weights"] = held["weights"] - self.getOrDefault(self.stepSize) * step

    def _keep(self, spark: SparkSession, run: str, epoch: int, held: dict[str, np.ndarray], examples: DataFrame) -> None:
        """Store an epoch's weights and measures in one file, which is there whole or not at all."""
        weights = held["weights"]

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                p, label = chances(weights, batch.column("slots"), batch.column("values"))[0], batch.column("label").to_numpy()
                right = p[np.arange(len(p)), label]
                yield pa.record_batch([batch.column("held_out"), pa.array(-np.log(np.maximum(right, 1e-15))),
                                       pa.array((p.argmax(axis=1) == label).astype(float))], names=["held_out", "loss", "hit"])

        measured = (examples.select("held_out", "label", "slots", "values").mapInArrow(measure, "held_out int, loss double, hit double")
                    .groupBy("held_out").agg(F.avg("loss"), F.avg("hit")).collect())
        rows = [(epoch, "validation" if r[0] else "train", None, np.array(r[1:]).tobytes()) for r in measured]
        rows += [(epoch, kind, i, own.tobytes()) for kind, values in held.items() for i, own in enumerate(values.T)]
        spark.createDataFrame(rows, STATE).coalesce(1).write.mode("append").parquet(run)


class SoftmaxRegressionModel(Model, SoftmaxParams, MLWritable, MLReadable):
    """Adds the probabilities of all labels and the likeliest label, of equal ones the smallest."""

    def __init__(self, weights: np.ndarray | None = None, run: str | None = None):
        super().__init__()
        self.weights, self.run = weights, run

    def history(self, spark: SparkSession) -> DataFrame:
        """(round, part, loss, accuracy): mean log loss and share of right labels after each epoch of the run."""
        rows = read_state(spark, self.run).where("kind IN ('train', 'validation')").collect()  # two for each epoch
        return spark.createDataFrame([(r.epoch, r.kind, *np.frombuffer(r.numbers).tolist()) for r in rows],
                                     "round int, part string, loss double, accuracy double")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.weights

        @F.arrow_udf("array<double>")
        def probabilities(slots: pa.Array, values: pa.Array) -> pa.Array:
            p = chances(weights, slots, values)[0]
            return pa.ListArray.from_arrays(pa.array(np.arange(len(p) + 1, dtype=np.int32) * p.shape[1]), pa.array(p.ravel()))

        p = self.getOrDefault(self.probabilityCol)
        return (dataset.withColumn(p, probabilities(*slots_and_values(F.col(self.getOrDefault(self.featuresCol)))))
                .withColumn(self.getOrDefault(self.predictionCol), (F.array_position(p, F.array_max(p)) - 1).cast("double")))

    def write(self) -> MLWriter:
        return SoftmaxWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return SoftmaxReader()


class SoftmaxWriter(MLWriter):
    def __init__(self, model: SoftmaxRegressionModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"run": self.model.run})
        rows = [(i, own.tobytes()) for i, own in enumerate(self.model.weights.T)]
        self.sparkSession.createDataFrame(rows, "label int, weights binary").coalesce(1).write.parquet(f"{path}/weights")


class SoftmaxReader(MLReader):
    def load(self, path: str) -> SoftmaxRegressionModel:
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        rows = self.sparkSession.read.parquet(f"{path}/weights").orderBy("label").collect()
        model = SoftmaxRegressionModel(np.array([np.frombuffer(r.weights) for r in rows]).T, about["run"])
        model._resetUid(about["uid"])
        DefaultParamsReader.getAndSetParams(model, about)
        return model
