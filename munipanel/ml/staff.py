"""Employee attrition, salary and segmentation models on the staff table.

Preparation removes exact repeats, salaries at or above three sample
standard deviations over the mean, and fills missing ages, salaries and
departments. Thresholds, medians and the modal department stay in the plan
as scalar subqueries.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munipanel.ml.features import hash_split
from munipanel.operators.quantiles import DEFAULT_ACCURACY

COLUMNS = ["id", "edad", "salario", "antiguedad", "dept", "satisfaccion", "abandono"]
NUMERIC = ["edad", "salario", "antiguedad", "satisfaccion"]
SEED = 42
# Satisfaction split points: low [1.0, 2.5), middle [2.5, 3.5), high [3.5, 5.1].
SATISFACTION_SPLITS = [1.0, 2.5, 3.5, 5.1]


def prepare(staff: DataFrame, k_sigma: float = 3.0) -> DataFrame:
    """Cleaned staff rows: no exact repeats, no extreme or missing salary, gaps filled."""
    unique = staff.dropDuplicates(COLUMNS)
    limit = unique.select(F.avg("salario") + F.lit(k_sigma) * F.stddev_samp("salario")).scalar()
    kept = unique.filter(F.col("salario") < limit)
    # Both medians and the modal department come from one pass over the kept rows.
    fills = kept.select(
        F.struct(
            F.percentile_approx("edad", 0.5, DEFAULT_ACCURACY).alias("age"),
            F.percentile_approx("salario", 0.5, DEFAULT_ACCURACY).alias("pay"),
            F.mode("dept", deterministic=True).alias("dept"),
        )
    ).scalar()
    return kept.withColumn("_fills", fills).select(
        "id",
        F.coalesce("edad", F.col("_fills.age").cast("int")).alias("edad"),
        F.coalesce("salario", F.floor("_fills.pay").cast("double")).alias("salario"),
        "antiguedad",
        F.coalesce("dept", F.col("_fills.dept")).alias("dept"),
        "satisfaccion",
        "abandono",
    )


def satisfaction_band(staff: DataFrame) -> DataFrame:
    """``satisf_grupo`` 0/1/2 from fixed split points; NULL stays NULL, out of range is an error."""
    x = F.col("satisfaccion")
    lo, mid, hi, top = SATISFACTION_SPLITS
    band = (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when((x >= lo) & (x < mid), F.lit(0.0))
        .when((x >= mid) & (x < hi), F.lit(1.0))
        .when((x >= hi) & (x <= top), F.lit(2.0))
        .otherwise(F.raise_error(F.concat(F.lit("satisfaction out of range: "), x.cast("string"))).cast("double"))
    )
    return staff.select("id", "satisfaccion", band.alias("satisf_grupo"))


def split(staff: DataFrame, seed: int = SEED) -> DataFrame:
    """75/25 train-test split decided by a hash of the employee id."""
    return hash_split(staff, ["id"], 0.75, seed)


def _dept_indexer() -> StringIndexer:
    return StringIndexer(
        inputCol="dept", outputCol="dept_idx", stringOrderType="frequencyDesc", handleInvalid="keep"
    )


def _assembler(cols: list[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep")


def _scored(model: PipelineModel, test: DataFrame) -> DataFrame:
    out = model.transform(test)
    return out.select(
        "id",
        F.col("label").cast("double").alias("label"),
        F.col("prediction").cast("double").alias("prediction"),
        vector_to_array("probability")[1].alias("prob_1"),
    )


def attrition_tree(prepared: DataFrame, depth: int = 3, seed: int = SEED) -> DataFrame:
    """Held-out attrition predictions of a shallow tree: ``id, label, prediction, prob_1``.

    Spark's tree learner rejects NaN features, so a remaining gap takes the
    training median, as for the logistic model.
    """
    data = split(prepared, seed).withColumn("label", F.col("abandono").cast("double"))
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    filled = [f"{c}_f" for c in NUMERIC]
    # The tree needs a bin for every department, and one for those that only the test rows have.
    bins = max(32, data.select("dept").distinct().count() + 1)
    pipe = Pipeline(stages=[
        Imputer(inputCols=NUMERIC, outputCols=filled, strategy="median"),
        _dept_indexer(),
        _assembler([*filled, "dept_idx"]),
        DecisionTreeClassifier(maxDepth=depth, seed=seed, maxBins=bins),
    ])
    return _scored(pipe.fit(train), test)


def attrition_logistic(prepared: DataFrame, max_iter: int = 20, seed: int = SEED) -> DataFrame:
    """Held-out attrition predictions of logistic regression on standardised features.

    Remaining gaps (satisfaction is not filled by preparation) take the
    training median so the linear model never sees a NaN.
    """
    data = split(prepared, seed).withColumn("label", F.col("abandono").cast("double"))
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    filled = [f"{c}_f" for c in NUMERIC]
    pipe = Pipeline(stages=[
        Imputer(inputCols=NUMERIC, outputCols=filled, strategy="median"),
        _dept_indexer(),
        _assembler([*filled, "dept_idx"], "raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(maxIter=max_iter),
    ])
    return _scored(pipe.fit(train), test)


def salary_regression(prepared: DataFrame, max_iter: int = 20, seed: int = SEED) -> DataFrame:
    """Held-out salary predictions: ``id, salario_real, prediction, abs_error`` (0 dp)."""
    data = split(prepared, seed).withColumn("label", F.col("salario"))
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    inputs = ["edad", "antiguedad", "satisfaccion"]
    filled = [f"{c}_f" for c in inputs]
    pipe = Pipeline(stages=[
        Imputer(inputCols=inputs, outputCols=filled, strategy="median"),
        _dept_indexer(),
        _assembler([*filled, "dept_idx"], "raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LinearRegression(maxIter=max_iter),
    ])
    out = pipe.fit(train).transform(test)
    return out.select(
        "id",
        F.col("label").alias("salario_real"),
        "prediction",
        F.round(F.abs(F.col("label") - F.col("prediction")), 0).alias("abs_error"),
    )


def cluster_features(prepared: DataFrame) -> DataFrame:
    """The attrition features standardised on all rows (``features``), gaps filled with medians."""
    filled = [f"{c}_f" for c in NUMERIC]
    pipe = Pipeline(stages=[
        Imputer(inputCols=NUMERIC, outputCols=filled, strategy="median"),
        _dept_indexer(),
        _assembler([*filled, "dept_idx"], "raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ])
    return pipe.fit(prepared).transform(prepared)
