"""MLlib building blocks: feature stages, estimators, model reports and the model store.

Thin, named constructors over ``pyspark.ml`` with the defaults the jobs use,
plus helpers that turn fitted models into small DataFrames (coefficients,
importances, centroids) and save or load a whole ``PipelineModel``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    Bucketizer,
    Imputer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munipanel.functions import round_half_up
from munipanel.ml.features import approx_medians, fill_with, null_counts

SEED = 42

# ---------------------------------------------------------------- feature preparation


def drop_empty_features(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Drops the features that are 100% NULL (one aggregation); returns the frame and kept names."""
    total = df.count()
    nulls = null_counts(df, cols)
    kept = [c for c in cols if nulls[c] < total]
    dropped = [c for c in cols if c not in kept]
    return df.drop(*dropped), kept


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fills NULLs with each column's lower median (sketch; truncated for integer columns)."""
    return fill_with(df, approx_medians(df, cols))


def impute_mode(df: DataFrame, col: str) -> DataFrame:
    """Fills NULLs with the most frequent non-NULL value; ties go to the smallest."""
    mode = df.select(F.mode(col, deterministic=True)).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), mode))


def bucketize(df: DataFrame, col: str, splits: Sequence[float], out: str | None = None) -> DataFrame:
    """Fixed splits ``[lo, hi)`` with the last bucket closed; out-of-range values are an error."""
    return Bucketizer(splits=list(splits), inputCol=col, outputCol=out or f"{col}_bucket").transform(df)


def string_index(cols: Sequence[str], order: str = "frequencyDesc") -> StringIndexer:
    """Category-to-index stage; NULL and unseen values get one extra index."""
    return StringIndexer(
        inputCols=list(cols), outputCols=[f"{c}_idx" for c in cols],
        stringOrderType=order, handleInvalid="keep",
    )


def one_hot(cols: Sequence[str]) -> OneHotEncoder:
    """Sparse indicators of indexed columns, keeping the slot for NULL and unseen values."""
    return OneHotEncoder(
        inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols], handleInvalid="keep"
    )


def assemble_features(cols: Sequence[str], out: str = "raw_features") -> VectorAssembler:
    """Concatenates numbers and vectors in order; NULL becomes NaN."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep")


def standard_scale(center: bool = True, inp: str = "raw_features", out: str = "features") -> StandardScaler:
    """Divides by the sample sd; centres too when ``center`` (dense input)."""
    return StandardScaler(inputCol=inp, outputCol=out, withMean=center, withStd=True)


def feature_pipeline(
    numeric: Sequence[str], categorical: Sequence[str] = (), label: str | None = None,
    center: bool = True, impute: bool = False,
) -> Pipeline:
    """Indexing, encoding, assembling and scaling as one estimator, to fit on training rows.

    With ``label`` a double ``label`` column is added (alphabetical index for
    text labels, a plain cast otherwise is left to the caller).
    """
    stages = []
    numeric = list(numeric)
    if impute and numeric:
        filled = [f"{c}_f" for c in numeric]
        stages.append(Imputer(inputCols=numeric, outputCols=filled, strategy="median"))
        numeric = filled
    if label:
        stages.append(StringIndexer(inputCol=label, outputCol="label", stringOrderType="alphabetAsc"))
    if categorical:
        stages += [string_index(categorical), one_hot(categorical)]
    stages.append(assemble_features([*[f"{c}_vec" for c in categorical], *numeric]))
    stages.append(standard_scale(center))
    return Pipeline(stages=stages)


# ---------------------------------------------------------------- estimators


def linear_regression(reg: float = 0.1, l1: float = 0.0, max_iter: int = 50) -> LinearRegression:
    return LinearRegression(regParam=reg, elasticNetParam=l1, maxIter=max_iter)


def tree_regression(depth: int = 10, min_leaf: int = 5, seed: int = SEED) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(maxDepth=depth, minInstancesPerNode=min_leaf, seed=seed)


def forest_regression(trees: int = 80, depth: int = 10, seed: int = SEED) -> RandomForestRegressor:
    return RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=seed)


def tree_classifier(depth: int = 3, seed: int = SEED) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=depth, seed=seed)


def logistic_regression(max_iter: int = 20) -> LogisticRegression:
    return LogisticRegression(maxIter=max_iter)


def mlp_classifier(layers: Sequence[int], max_iter: int = 40, seed: int = SEED) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(layers=list(layers), maxIter=max_iter, blockSize=128, seed=seed)


def kmeans(k: int, max_iter: int = 60, seed: int = SEED) -> KMeans:
    return KMeans(k=k, maxIter=max_iter, seed=seed)


# ---------------------------------------------------------------- model reports


def linear_coefficients(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """Named coefficients of a linear model, then its intercept."""
    rows = [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())]
    rows.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def feature_importance(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """Named tree importances with ``rank`` (largest first, ties by name)."""
    rows = [(n, float(v)) for n, v in zip(names, model.featureImportances.toArray())]
    rows.sort(key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(rows)], "feature string, importance double, rank int")


def predict_with_error(model, df: DataFrame, keys: Sequence[str], digits: int = 1) -> DataFrame:
    """Batch scoring: keys, actual (``label``), prediction and the rounded absolute error."""
    out = model.transform(df)
    return out.select(
        *keys, F.col("label").alias("actual"), "prediction",
        round_half_up(F.abs(F.col("label") - F.col("prediction")), digits).alias("abs_error"),
    )


def cluster_centroids(spark: SparkSession, model, names: Sequence[str], digits: int = 3) -> DataFrame:
    """Cluster centres in the model's (scaled) space, rounded."""
    rows = [(i, *[float(round(v, digits)) for v in c]) for i, c in enumerate(model.clusterCenters())]
    schema = "cluster int, " + ", ".join(f"c_{n} double" for n in names)
    return spark.createDataFrame(rows, schema)


def cluster_export(assigned: DataFrame, path: str) -> None:
    """Writes cluster assignments (keys, cluster, features) to ``path``, replacing it."""
    assigned.write.mode("overwrite").parquet(path)


def compare_models(metric_frames: dict[str, DataFrame]) -> DataFrame:
    """One table of metric frames, each tagged with its model name."""
    out = None
    for name, frame in metric_frames.items():
        tagged = frame.select(F.lit(name).alias("model"), "*")
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------- model store


def save(model: PipelineModel, path: str) -> None:
    """Saves a fitted pipeline (preprocessing included), replacing the previous copy."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    """Loads a saved pipeline for scoring in a fresh job."""
    return PipelineModel.load(path)
