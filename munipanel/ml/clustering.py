"""K-means clustering with exact cluster statistics.

The sweep fits one model per k and scores it with the within-cluster sum of
squares and Spark's closed-form silhouette for squared Euclidean distance,
which costs O(n·k) instead of all pairs. Clusters are renumbered by a
centroid coordinate through a literal map (k entries), so numbering needs no
join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munipanel.ml.metrics import silhouette
from munipanel.ml.tuning import parallel_map

SEED = 42


def scaler_model(df: DataFrame, cols: Sequence[str]) -> PipelineModel:
    """Assembler plus a scaler to mean 0 and sample sd 1, fitted on ``df``."""
    assembler = VectorAssembler(inputCols=list(cols), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    return PipelineModel(stages=[assembler, scaler.fit(assembler.transform(df))])


def wcss(assigned: DataFrame, features: str = "features", cluster: str = "cluster") -> float:
    """Sum of squared distances of rows to the mean of their cluster (exact, two passes)."""
    dim = len(assigned.select(features).first()[0])
    arr = vector_to_array(F.col(features))
    cols = [arr[i].alias(f"x{i}") for i in range(dim)]
    flat = assigned.select(F.col(cluster).alias("c"), *cols)
    # sum over clusters of sum(x²) - n·mean² per dimension, from one aggregation
    stats = flat.groupBy("c").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f"x{i}").alias(f"s{i}") for i in range(dim)],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{i}")).alias(f"q{i}") for i in range(dim)],
    )
    terms = [F.col(f"q{i}") - F.col(f"s{i}") * F.col(f"s{i}") / F.col("n") for i in range(dim)]
    total = stats.select(sum(terms[1:], terms[0]).alias("w")).agg(F.sum("w")).first()[0]
    return float(max(total or 0.0, 0.0))


@dataclass
class SweepResult:
    rows: list[tuple]  # (k, wcss, silhouette, chosen)
    models: dict[int, KMeansModel]
    best_k: int


def kmeans_sweep(
    scaled: DataFrame,
    ks: Sequence[int] = range(2, 9),
    max_iter: int = 40,
    seed: int = SEED,
    cost: str = "centroid",
) -> SweepResult:
    """One k-means fit per k, with WCSS and exact silhouette; the best silhouette is chosen.

    ``cost="centroid"`` measures WCSS to the fitted centroids (the model's
    training cost); ``cost="mean"`` to the mean of each cluster's members.
    Ties on silhouette go to the smaller k.
    """
    def one(k: int):
        model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(scaled)
        assigned = model.transform(scaled).withColumnRenamed("prediction", "cluster")
        w = float(model.summary.trainingCost) if cost == "centroid" else wcss(assigned)
        # A fit that found a single cluster (fewer distinct points than k) has no silhouette.
        found = assigned.select("cluster").distinct().limit(2).count()
        return [k, w, silhouette(assigned) if found > 1 else None], model

    results = parallel_map(one, list(ks))
    rows = [r for r, _ in results]
    models = {r[0]: m for r, m in results}
    best = max(
        range(len(rows)),
        key=lambda i: (rows[i][2] is not None, rows[i][2] if rows[i][2] is not None else 0.0, -rows[i][0]),
    )
    out = [(k, w, s, i == best) for i, (k, w, s) in enumerate(rows)]
    return SweepResult(out, models, rows[best][0])


def renumber(model: KMeansModel, order_dim: int) -> F.Column:
    """Cluster id mapped so clusters are numbered by ascending centroid coordinate ``order_dim``."""
    centers = model.clusterCenters()
    order = sorted(range(len(centers)), key=lambda c: (float(centers[c][order_dim]), c))
    pairs = []
    for new, old in enumerate(order):
        pairs += [F.lit(old), F.lit(new)]
    return F.element_at(F.create_map(*pairs), F.col("prediction"))


def renumber_by(assigned: DataFrame, value: str, cluster: str = "prediction") -> F.Column:
    """Cluster id mapped so clusters are numbered by the ascending mean of ``value``."""
    means = assigned.groupBy(cluster).agg(F.avg(value).alias("m")).collect()
    order = sorted(means, key=lambda r: (r["m"] if r["m"] is not None else float("inf"), r[cluster]))
    pairs = []
    for new, r in enumerate(order):
        pairs += [F.lit(r[cluster]), F.lit(new)]
    return F.element_at(F.create_map(*pairs), F.col(cluster))
