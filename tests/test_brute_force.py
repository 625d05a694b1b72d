"""Metrics without a SQL form, checked against direct Python computations on built rows."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from munipanel.ml.clustering import wcss
from munipanel.ml.metrics import binary_auc, silhouette
from munipanel.operators.profiling import equal_width_histogram


def sq(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def brute_silhouette(points, labels):
    total = 0.0
    for i, (p, c) in enumerate(zip(points, labels)):
        own = [sq(p, q) for j, (q, d) in enumerate(zip(points, labels)) if d == c and j != i]
        if not own:
            continue  # a single-member cluster scores 0
        a = sum(own) / len(own)
        b = min(
            sum(sq(p, q) for q, d in zip(points, labels) if d == other)
            / sum(1 for d in labels if d == other)
            for other in set(labels) - {c}
        )
        total += (b - a) / max(a, b)
    return total / len(points)


@pytest.fixture()
def clustered(spark):
    rng = random.Random(7)
    points, labels = [], []
    for c, centre in enumerate([(0, 0), (5, 5), (0, 6)]):
        for _ in range(12 if c else 1):  # cluster 0 has a single member
            points.append((centre[0] + rng.gauss(0, 1), centre[1] + rng.gauss(0, 1)))
            labels.append(c)
    rows = [(Vectors.dense(list(p)), c) for p, c in zip(points, labels)]
    return spark.createDataFrame(rows, ["features", "cluster"]), points, labels


def test_silhouette_matches_definition(clustered):
    df, points, labels = clustered
    assert silhouette(df) == pytest.approx(brute_silhouette(points, labels), rel=1e-9)


def test_wcss_matches_definition(clustered):
    df, points, labels = clustered
    want = 0.0
    for c in set(labels):
        members = [p for p, d in zip(points, labels) if d == c]
        centre = [sum(x) / len(members) for x in zip(*members)]
        want += sum(sq(p, centre) for p in members)
    assert wcss(df) == pytest.approx(want, rel=1e-9)


def test_roc_area_counts_ties_as_half(spark):
    rng = random.Random(3)
    rows = [(float(rng.randint(0, 5)) / 5, float(rng.random() < 0.4)) for _ in range(300)]
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    df = spark.createDataFrame(rows, "prob_1 double, label double")
    roc, pr = binary_auc(df, "prob_1")
    assert roc == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-9)
    assert 0.0 <= pr <= 1.0


def test_roc_area_is_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.3, 1.0), (0.9, 1.0)], "prob_1 double, label double")
    assert binary_auc(df, "prob_1") == (None, None)


def test_histogram_matches_direct_binning(spark):
    rng = random.Random(11)
    values = [rng.randint(1, 499) for _ in range(2000)]
    lo, hi, bins = min(values), max(values), 50
    width = (hi - lo) / bins
    want = [0] * bins
    for v in values:
        i = bins - 1
        for b in range(bins):
            if lo + b * width <= v < lo + (b + 1) * width:
                i = b
                break
        want[i] += 1
    df = spark.createDataFrame([(v,) for v in values], "x int").repartition(6)
    rows = equal_width_histogram(df, "x", bins).collect()
    assert [r["n"] for r in rows] == want
    assert rows[0]["mean"] == pytest.approx(sum(values) / len(values))
    assert df.select(F.count("x")).first()[0] == sum(want)
