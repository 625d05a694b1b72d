"""Fits on counted rows equal fits on every single row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from munipanel.jobs import common
from munipanel.ml import students
from munipanel.ml.network import by_inputs, fit_counted, loss_and_gradient


def test_gradient_by_differences():
    r = np.random.default_rng(1)
    layers, x, label, n = (4, 3, 2, 3), r.random((20, 4)), r.integers(0, 3, 20), r.integers(1, 9, 20)
    weights = r.normal(size=students.n_weights(layers))
    both = loss_and_gradient(weights, layers, x, label, n)
    assert np.allclose(both, loss_and_gradient(weights, layers, np.repeat(x, n, axis=0), np.repeat(label, n), np.ones(n.sum())))
    for i, step in enumerate(np.eye(len(weights)) * 1e-6):
        up, down = (loss_and_gradient(weights + s, layers, x, label, n)[0] for s in (step, -step))
        assert (up - down) / 2e-6 == pytest.approx(both[1 + i], abs=1e-5)


def test_equal_inputs_are_one_row_whatever_their_label(spark):
    r = np.random.default_rng(2)
    rows = [(tuple(r.integers(0, 2, 3).tolist()), int(r.integers(0, 3)), int(r.integers(1, 9))) for _ in range(300)]
    df = spark.createDataFrame([(Vectors.dense(x), float(y), n) for x, y, n in rows], ["features", "label", "n"])
    want = {x: [sum(n for a, y, n in rows if a == x and y == k) for k in range(3)] for x, _, _ in rows}
    got = by_inputs(df, 3).collect()
    assert len(got) == len(want) and {tuple(row.features.toArray().astype(int).tolist()): row.n for row in got} == want


@pytest.mark.parametrize("solver", students.SOLVERS)
def test_a_counted_row_weighs_as_much_as_its_copies(spark, solver):
    corners = [(Vectors.dense(a, b), float(a != b), 3 + a + 4 * b) for a in (0.0, 1.0) for b in (0.0, 1.0)]
    counted = spark.createDataFrame(corners, ["features", "label", "n"])
    single = spark.createDataFrame([(x, y, 1.0) for x, y, n in corners for _ in range(int(n))], ["features", "label", "n"])
    first, second = (fit_counted(rows, (2, 4, 2), 60, 42, solver) for rows in (counted, single))
    assert np.allclose(first.weights.toArray(), second.weights.toArray(), atol=1e-3)
    if solver == "l-bfgs":
        assert first.transform(single).filter("prediction != label").isEmpty()


def test_preprocessing_of_counted_sittings(spark, small):
    """Copies of sittings add no rows to learn from, and features are those that every single sitting gives."""
    scores = common.scores(spark, small)
    counted = students.alike(scores).filter("split = 'train'").persist()
    copies = scores.union(scores)
    assert students.alike(copies).filter("split = 'train'").count() == counted.count() < scores.count()
    train = students.with_assignment(scores).filter("split = 'train'")
    idx, vec = ([f"{c}_{end}" for c in students.CATEGORIES] for end in ("idx", "vec"))
    plain = Pipeline(stages=[
        StringIndexer(inputCols=students.CATEGORIES, outputCols=idx, stringOrderType="frequencyDesc", handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=[*vec, *students.FLAGS], outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="want", withMean=False, withStd=True),
    ]).fit(train).transform(train.limit(500)).select(*students.CATEGORIES, *students.FLAGS, students.LABEL, "want")
    for row in students.preprocessing(counted).transform(plain.drop(*idx, *vec)).select("features", "want").collect():
        assert np.allclose(row.features.toArray(), row.want.toArray(), rtol=1e-6)
    assert counted.agg(F.sum("n")).first()[0] == train.count()
