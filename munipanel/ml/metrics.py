"""Model evaluation as aggregations: regression errors, confusion counts, class reports, AUC.

Regression metrics for many models and splits come from one grouped
aggregation over the union of their predictions instead of one job per
metric. Classification metrics are derived from confusion counts, which are
tiny (classes x classes) whatever the test size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(
    pred: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """n, MAE, MSE, RMSE and R² (NULL when the labels are constant), optionally per group."""
    err = F.col(prediction) - F.col(label)
    g = pred.groupBy(*by) if by else pred
    out = g.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.col(label)).alias("_var"),
    )
    sst = F.col("_var") * F.col("n")
    return out.select(
        *by,
        "n",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
    )


def confusion_counts(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Long confusion counts: ``actual, predicted, n``."""
    return pred.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def confusion_matrix(counts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Actual-by-predicted counts with one column per label, zero-filled, and row totals.

    ``counts`` holds ``actual, predicted, n`` with label names. Every label in
    ``labels`` gets a row, in that order.
    """
    spark = counts.sparkSession
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], "ord int, actual string")
    wide = counts.groupBy("actual").pivot("predicted", list(labels)).agg(F.sum("n"))
    cols = [F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("bigint").alias(f"pred_{v}") for v in labels]
    out = frame.join(wide, "actual", "left").select("ord", "actual", *cols)
    total = sum((F.col(f"pred_{v}") for v in labels[1:]), F.col(f"pred_{labels[0]}"))
    return out.withColumn("total", total).orderBy("ord").drop("ord")


def _per_class(counts: DataFrame) -> DataFrame:
    support = counts.groupBy(F.col("actual").alias("band")).agg(F.sum("n").alias("support"))
    predicted = counts.groupBy(F.col("predicted").alias("band")).agg(F.sum("n").alias("col_total"))
    correct = counts.filter(F.col("actual") == F.col("predicted")).select(
        F.col("actual").alias("band"), F.col("n").alias("correct")
    )
    joined = support.join(predicted, "band", "full").join(correct, "band", "left")
    c = F.coalesce(F.col("correct"), F.lit(0))
    return joined.select(
        "band",
        c.alias("correct"),
        F.coalesce(F.try_divide(c.cast("double"), F.col("col_total")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(c.cast("double"), F.col("support")), F.lit(0.0)).alias("recall"),
        F.coalesce(F.col("support"), F.lit(0)).cast("bigint").alias("support"),
    )


def class_report(counts: DataFrame) -> DataFrame:
    """Per class: precision, recall (0 when the denominator is 0) and support."""
    return _per_class(counts).select("band", "precision", "recall", "support").orderBy("band")


def weighted_metrics(counts: DataFrame) -> DataFrame:
    """n, accuracy and support-weighted precision, recall and F1 from confusion counts."""
    p, r, w = F.col("precision"), F.col("recall"), F.col("support")
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    n = F.sum(w)
    return _per_class(counts).agg(
        n.cast("bigint").alias("n"),
        F.try_divide(F.sum("correct").cast("double"), n).alias("accuracy"),
        F.try_divide(F.sum(p * w), n).alias("precision"),
        F.try_divide(F.sum(r * w), n).alias("recall"),
        F.try_divide(F.sum(f1 * w), n).alias("f1"),
    )


def binary_auc(pred: DataFrame, score: str, label: str = "label") -> tuple[float | None, float | None]:
    """Exact areas under the ROC and precision-recall curves (no binning).

    ROC area equals the probability that a random positive outscores a
    random negative, ties counting one half. None when a class is absent.
    """
    counts = pred.agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    ).first()
    if not counts["pos"] or not counts["neg"]:
        return None, None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, numBins=0)
    roc = ev.setMetricName("areaUnderROC").evaluate(pred)
    pr = ev.setMetricName("areaUnderPR").evaluate(pred)
    return roc, pr


def silhouette(assigned: DataFrame, features: str = "features", cluster: str = "cluster") -> float:
    """Mean silhouette with squared Euclidean distance (Spark's exact closed form)."""
    ev = ClusteringEvaluator(
        featuresCol=features, predictionCol=cluster, metricName="silhouette",
        distanceMeasure="squaredEuclidean",
    )
    return ev.evaluate(assigned)
