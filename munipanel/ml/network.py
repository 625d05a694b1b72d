"""A multilayer perceptron fitted on counted rows.

``MultilayerPerceptronClassifier`` takes no weights, so it has to pass over every row in every
iteration. Rows with categories for inputs repeat a lot: here equal inputs are one row with their number
per label, which weighs its loss and gradient. Both are summed over the partitions of the cached rows, and only
the network's weights travel. The result is MLlib's own model, which scores and is saved like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: MLlib's defaults: the relative fall of the loss that ends a fit, and the step of plain gradient descent.
TOLERANCE, STEP = 1e-6, 0.03
_BLOCKS = pa.schema([("x", pa.binary()), ("n", pa.binary())])
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def by_inputs(rows: DataFrame, classes: int) -> DataFrame:
    """One row per different ``features`` with ``n``, an array of what the rows of each label stand for together."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    counts = [F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).cast("double") for k in range(classes)]
    return rows.repartition(cores, "features").groupBy("features").agg(F.array(*counts).alias("n"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.record_batch([pa.array([c.flatten().to_numpy().tobytes()], pa.binary()) for c in batch.columns], schema=_BLOCKS)


def loss_and_gradient(weights: np.ndarray, layers: Sequence[int], x: np.ndarray, label: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The cross-entropy of counted rows and its gradient by the weights, both summed, in one array.

    A row of ``x`` has one label with its count, or a row of several. Weights are in MLlib's order: per layer the
    matrix, inputs first, then the biases.
    """
    parts, at = [], 0
    for a, b in zip(layers, layers[1:]):
        parts.append((weights[at : at + a * b].reshape(a, b), weights[at + a * b : at + (a + 1) * b]))
        at += (a + 1) * b
    counts = np.zeros((len(x), layers[-1]))
    np.put_along_axis(counts, label.astype(int).reshape(len(x), -1), n.reshape(len(x), -1), axis=1)
    values = [x]
    for matrix, bias in parts[:-1]:
        value = values[-1] @ matrix
        value += bias
        np.exp(-np.clip(value, -500, 500, out=value), out=value)
        value += 1
        values.append(np.reciprocal(value, out=value))
    scores = values[-1] @ parts[-1][0] + parts[-1][1]
    scores -= scores.max(axis=1, keepdims=True)
    logs = scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))
    delta = np.exp(logs) * counts.sum(axis=1, keepdims=True) - counts
    gradient = [delta.sum(axis=0), (values[-1].T @ delta).ravel()]
    for (matrix, _), value, before in zip(reversed(parts[1:]), reversed(values), reversed(values[:-1])):
        delta = delta @ matrix.T
        delta *= value
        delta *= 1 - value
        gradient += [delta.sum(axis=0), (before.T @ delta).ravel()]
    return np.concatenate([[-(counts * logs).sum()], *reversed(gradient)])


def _descend(objective: Objective, weights: np.ndarray, max_iter: int) -> np.ndarray:
    """Plain gradient descent."""
    for _ in range(max_iter):
        weights = weights - STEP * objective(weights)[1]
    return weights


def minimise(objective: Objective, weights: np.ndarray, max_iter: int, memory: int = 10) -> np.ndarray:
    """Limited-memory BFGS; each step meets the Wolfe conditions, so the curvature stays positive."""
    loss, gradient = objective(weights)
    losses, steps = [loss], []
    for _ in range(max_iter):
        direction, along = -gradient, []
        for s, y in reversed(steps):
            along.append((s @ direction) / (s @ y))
            direction = direction - along[-1] * y
        if steps:
            s, y = steps[-1]
            direction = direction * ((s @ y) / (y @ y))
        for (s, y), a in zip(steps, reversed(along)):
            direction = direction + (a - (y @ direction) / (s @ y)) * s
        slope = gradient @ direction
        if slope >= 0:
            break
        low, high, length = 0.0, np.inf, 1.0 if steps else 1 / np.linalg.norm(direction)
        for _ in range(20):
            new_loss, new_gradient = objective(weights + length * direction)
            if not new_loss <= loss + 1e-4 * length * slope:
                high = length
            elif new_gradient @ direction < 0.9 * slope:
                low = length
            else:
                break
            length = (low + high) / 2 if high < np.inf else 2 * length
        else:
            break
        steps = [*steps, (length * direction, new_gradient - gradient)][-memory:]
        weights, loss, gradient = weights + length * direction, new_loss, new_gradient
        if max(losses[-20:]) - loss <= TOLERANCE * losses[0]:
            break
        losses.append(loss)
    return weights


def _network(spark: SparkSession, layers: Sequence[int], seed: int, weights: np.ndarray | None = None) -> MultilayerPerceptronClassificationModel:
    """MLlib's network with these weights, or as it is before its first step."""
    start = MultilayerPerceptronClassifier(layers=list(layers), maxIter=0, seed=seed, featuresCol="features", labelCol="label")
    if weights is not None:
        start.setInitialWeights(Vectors.dense(weights))
    return start.fit(spark.createDataFrame([(Vectors.dense([0.0] * layers[0]), 0.0)], ["features", "label"]))


def fit_counted(rows: DataFrame, layers: Sequence[int], max_iter: int, seed: int, solver: str) -> MultilayerPerceptronClassificationModel:
    """The network fitted on ``features`` and ``label`` of rows that stand for ``n`` each, by ``l-bfgs`` or ``gd``."""
    layers = list(layers)
    flat = by_inputs(rows, layers[-1]).select(vector_to_array("features", "float32").alias("x"), "n")
    blocks = flat.mapInArrow(_packed, "x binary, n binary").rdd
    # Each partition sends one gradient, so there are as many as cores and not more.
    blocks = blocks.coalesce(rows.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)

    def summed(weights: np.ndarray) -> np.ndarray:
        def one(block) -> np.ndarray:
            x = np.frombuffer(block.x, np.float32).reshape(-1, layers[0]).astype(float)
            return loss_and_gradient(weights, layers, x, np.tile(np.arange(layers[-1]), len(x)), np.frombuffer(block.n))

        return blocks.map(one).reduce(np.add)

    total = rows.agg(F.sum("n")).first()[0]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        both = summed(weights) / total
        return both[0], both[1:]

    start = _network(rows.sparkSession, layers, seed).weights.toArray()
    weights = (minimise if solver == "l-bfgs" else _descend)(objective, start, max_iter)
    blocks.unpersist()
    return _network(rows.sparkSession, layers, seed, weights)
