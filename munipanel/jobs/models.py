"""Model jobs: municipal score regression, municipal clustering, staff models, student bands.

Queries that share fitted models (the grids, the chosen model, the sweep)
reuse them within one Spark application through a small per-folder cache,
so asking for the coefficients and then the metrics does not refit.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from munipanel.functions import round_half_up, rounded_mean
from munipanel.jobs import common
from munipanel.ml import clustering as CL
from munipanel.ml import score_model as SM
from munipanel.ml import staff as ST
from munipanel.ml import students as STU
from munipanel.ml.metrics import binary_auc, class_report, confusion_matrix
from munipanel.ml.metrics import regression_metrics, silhouette, weighted_metrics
from munipanel.ml.features import approx_medians, fill_with, null_counts
from munipanel.ml.tuning import parallel_map
from munipanel.operators.profiling import null_profile
from munipanel.operators.relational import top_k_per_group
from munipanel.plans.analyses import latest_snapshot_rows
from munipanel.plans.gold import gold_panel
from munipanel.plans.silver import global_score, typed_scores
from munipanel.session import folder_tag, job_path, shared_root
from munipanel.sources.files import parquet_sink

_CACHE: dict[tuple, tuple[int, object]] = {}


def _cached(spark: SparkSession, folder: str, name: str, build):
    """What ``build`` returns, kept until the folder's files change or a job works on another folder."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), name)
    state = common.source_state(spark, folder)
    for old in [k for k, (was, _) in _CACHE.items() if k[:2] != key[:2] or (k == key and was != state)]:
        _release(_CACHE.pop(old)[1])
    if key not in _CACHE:
        _CACHE[key] = state, build()
    return _CACHE[key][1]


def _release(entry: object) -> None:
    """Free the rows that an entry, or one of its attributes, keeps in the executors."""
    for part in [entry] if isinstance(entry, DataFrame) else getattr(entry, "__dict__", {}).values():
        if isinstance(part, DataFrame) and part.is_cached:
            part.unpersist()


def _model_path(spark: SparkSession, folder: str, name: str) -> str:
    """Models are kept per source folder, so no job scores with a model of other data."""
    return job_path(spark, "models", folder_tag(folder), name)


def _load(path: str, fit) -> PipelineModel:
    """The model saved at ``path``; ``fit`` saves one there if there is none yet."""
    try:
        return PipelineModel.load(path)
    except (AnalysisException, Py4JJavaError) as error:
        if "does not exist" not in str(error):
            raise
    fit()
    return PipelineModel.load(path)


def _save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    """An empty result with the job's schema, for inputs too small to fit a model on."""
    return spark.createDataFrame([], schema)


SCORE_METRICS = "model string, split string, n bigint, r2 double, rmse double, mae double"


# ---------------------------------------------------------------- municipal score model


def _score_models(spark: SparkSession, folder: str) -> SM.ScoreModels:
    def build():
        rows = SM.model_rows(common.panel_table(spark, folder))
        return SM.ScoreModels(SM.prepare_features(rows))

    return _cached(spark, folder, "score_models", build)


def regression_feature_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate's NULL count, median and fate (kept, all_null, collinear)."""
    report = _score_models(spark, folder).report
    return spark.createDataFrame(report.rows, SM.REPORT_SCHEMA)


def score_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Default and tuned linear and tree models: n, R², RMSE and MAE per split; saves the best."""
    sm = _score_models(spark, folder)
    if not sm.usable:
        return _empty(spark, SCORE_METRICS)
    names = ["linear_default", "tree_default", "linear_tuned", "tree_tuned"]
    metrics = sm.compare(names).select("model", "split", "n", "r2", "rmse", "mae")
    _save(sm.chosen, _model_path(spark, folder, "score"))
    return metrics.orderBy("model", "split")


def linear_grid(spark: SparkSession, folder: str) -> DataFrame:
    schema = "reg_param double, elastic_net double, train_r2 double, test_r2 double, test_rmse double, chosen boolean"
    if not _score_models(spark, folder).usable:
        return _empty(spark, schema)
    rows, _ = _score_models(spark, folder).linear_grid
    return spark.createDataFrame([(float(a), float(b), *rest) for a, b, *rest in rows], schema)


def tree_grid(spark: SparkSession, folder: str) -> DataFrame:
    schema = "max_depth int, min_leaf int, train_r2 double, test_r2 double, test_rmse double, chosen boolean"
    if not _score_models(spark, folder).usable:
        return _empty(spark, schema)
    rows, _ = _score_models(spark, folder).tree_grid
    return spark.createDataFrame(rows, schema)


def forest_settings_search(spark: SparkSession, folder: str) -> DataFrame:
    """Seven forest settings (trees x depth): train and test R², test RMSE, the best marked."""
    schema = "num_trees int, max_depth int, train_r2 double, test_r2 double, test_rmse double, chosen boolean"
    if not _score_models(spark, folder).usable:
        return _empty(spark, schema)
    rows, _ = _score_models(spark, folder).forest_search
    return spark.createDataFrame(rows, schema)


def _importances(spark: SparkSession, model: PipelineModel, kept: list[str]) -> DataFrame:
    values = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(kept, [float(v) for v in values])), "feature string, importance double")
    order = [F.col("importance").desc(), F.col("feature")]
    # One row per kept feature: the ranking window is tiny.
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).orderBy("rank")


def forest_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Forest of 80 trees (depth <= 10): importances with its test R² and RMSE; saves the forest."""
    sm = _score_models(spark, folder)
    if not sm.usable:
        return _empty(spark, "feature string, importance double, rank int, test_r2 double, test_rmse double")
    forest = sm.forest
    test = sm.compare(["forest"]).filter(F.col("split") == "test").first()
    _save(forest, _model_path(spark, folder, "forest"))
    imp = _importances(spark, forest, sm.report.kept)
    return imp.withColumns(
        {"test_r2": F.lit(test["r2"]).cast("double"), "test_rmse": F.lit(test["rmse"]).cast("double")}
    )


def linear_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the default linear model on standardised features, then the intercept."""
    sm = _score_models(spark, folder)
    if not sm.usable:
        return _empty(spark, "term string, coefficient double")
    lr = sm.linear_default.stages[-1]
    rows = list(zip(sm.report.kept, [float(c) for c in lr.coefficients.toArray()]))
    rows.append(("(intercept)", float(lr.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importances of the regression tree refitted with the grid's chosen setting."""
    sm = _score_models(spark, folder)
    if not sm.usable:
        return _empty(spark, "feature string, importance double, rank int")
    return _importances(spark, sm.tree_tuned, sm.report.kept)


def _saved_chosen(spark: SparkSession, folder: str) -> PipelineModel:
    sm = _score_models(spark, folder)
    path = _model_path(spark, folder, "score")
    _save(sm.chosen, path)
    return PipelineModel.load(path)


def predict_with_error(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows scored by the saved chosen model: actual, prediction, absolute error (1 dp)."""
    sm = _score_models(spark, folder)
    if not sm.usable:
        return _empty(
            spark, "COD_MPIO string, ANO int, COLE_DEPTO_UBICACION string, actual double, prediction double, abs_error double"
        )
    scored = _saved_chosen(spark, folder).transform(sm.test_rows())
    return scored.select(
        "COD_MPIO", "ANO", "COLE_DEPTO_UBICACION",
        F.col("label").alias("actual"),
        "prediction",
        round_half_up(F.abs(F.col("label") - F.col("prediction")), 1).alias("abs_error"),
    )


def regression_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, MSE, RMSE and R² of the chosen model's held-out predictions."""
    sm = _score_models(spark, folder)
    if not sm.usable:
        return _empty(spark, "n bigint, mae double, mse double, rmse double, r2 double")
    scored = _saved_chosen(spark, folder).transform(sm.test_rows())
    return regression_metrics(scored).select("n", "mae", "mse", "rmse", "r2")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    sm = _score_models(spark, folder)
    if not sm.usable:
        return _empty(spark, "model string, split string, r2 double, rmse double, mae double")
    names = ["linear_default", "tree_default", "linear_tuned", "tree_tuned", "forest"]
    return sm.compare(names).select("model", "split", "r2", "rmse", "mae").orderBy("model", "split")


def model_store_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the chosen model with its preprocessing, reloads it and compares predictions."""
    sm = _score_models(spark, folder)
    if not sm.usable:
        return _empty(spark, "COD_MPIO string, ANO int, before double, after double, same boolean")
    test = sm.test_rows()
    path = _model_path(spark, folder, "score_roundtrip")
    _save(sm.chosen, path)
    reloaded = PipelineModel.load(path)
    # Score each row with the in-memory model, then feed the same row's raw
    # feature columns to the reloaded one, so no join is needed to pair them.
    before = sm.chosen.transform(test).select(*test.columns, F.col("prediction").alias("before"))
    both = reloaded.transform(before)
    return both.select(
        "COD_MPIO", "ANO", "before", F.col("prediction").alias("after"),
        (F.col("before") == F.col("prediction")).alias("same"),
    )


def small_sample_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality-years with too few sittings for a reliable mean, scored by the saved model.

    These panel rows took no part in fitting and are scored as they are, gaps included.
    """
    if not _score_models(spark, folder).usable:
        return _empty(
            spark, "COD_MPIO string, ANO int, COLE_DEPTO_UBICACION string, n_estudiantes bigint, avg_punt_global double, prediction double"
        )
    rows = common.panel_table(spark, folder).filter(~SM.has_reliable_score())
    scored = _saved_chosen(spark, folder).transform(rows)
    return scored.select(*SM.ROW_KEYS, "n_estudiantes", "avg_punt_global", "prediction")


def score_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Every municipality's mean score for the year after the latest exams, from the saved score model.

    The latest exam rollup is moved on by a year and joined with what is known of that year. ``gaps`` counts
    the candidate features that are missing; the model fills those it uses with its medians.
    """
    schema = "COD_MPIO string, COLE_DEPTO_UBICACION string, ANO int, last_punt double, gaps int, prediction double, change double"
    if not _score_models(spark, folder).usable:
        return _empty(spark, schema)
    model = _load(_model_path(spark, folder, "score"), lambda: score_regression_job(spark, folder))
    scores = common.scores(spark, folder)
    latest = scores.agg(F.max("ANO")).first()[0]
    moved = scores.filter(F.col("ANO") == latest).withColumn("ANO", F.lit(latest + 1))
    rows = gold_panel(moved, common.access(spark, folder), common.education(spark, folder), common.welfare(spark, folder))
    gaps = sum((F.col(c).isNull().cast("int") for c in SM.CANDIDATES), F.lit(0))
    projected = model.transform(rows).select(
        "COD_MPIO", "COLE_DEPTO_UBICACION", "ANO", F.col("avg_punt_global").alias("last_punt"), gaps.alias("gaps"), "prediction",
        (F.col("prediction") - F.col("avg_punt_global")).alias("change"),
    )
    path = job_path(spark, "projections", folder_tag(folder), str(latest + 1))
    parquet_sink(projected, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- municipal clustering

CLUSTER_FEATURES = [
    "pct_internet_icfes", "accesos_per_capita_5_16", "idx_privacion", "pct_grupo_A",
    "COBERTURA_NETA", "avg_punt_global",
]


class _Clusters:
    def __init__(self, spark: SparkSession, folder: str):
        snap = latest_snapshot_rows(common.panel_table(spark, folder))
        total = snap.count()
        nulls = null_counts(snap, CLUSTER_FEATURES)
        self.features = [c for c in CLUSTER_FEATURES if nulls[c] < total]
        self.year = snap.select(F.max("ANO")).first()[0]
        raw = snap.select(
            "COD_MPIO", "COLE_DEPTO_UBICACION", "n_estudiantes", "pct_rural_colegio",
            *[F.col(c).alias(f"raw_{c}") for c in CLUSTER_FEATURES],
            *[F.col(c).cast("double").alias(c) for c in self.features],
        )
        # Too small to cluster: fewer than two snapshot rows or no usable feature.
        self.usable = total >= 2 and bool(self.features) and "avg_punt_global" in self.features
        if not self.usable:
            return
        filled = fill_with(raw, approx_medians(raw, self.features))
        self.scaler = CL.scaler_model(filled, self.features)
        self.scaled = self.scaler.transform(filled).persist()
        self.sweep = CL.kmeans_sweep(self.scaled)
        self.k = self.sweep.best_k
        self.model = self.sweep.models[self.k]
        order_dim = self.features.index("avg_punt_global")
        self.assigned = self.model.transform(self.scaled).withColumn(
            "cluster", CL.renumber(self.model, order_dim).cast("int")
        ).persist()


def _clusters(spark: SparkSession, folder: str) -> _Clusters:
    return _cached(spark, folder, "clusters", lambda: _Clusters(spark, folder))


def kmeans_sweep(spark: SparkSession, folder: str) -> DataFrame:
    schema = "k int, wcss double, silhouette double, chosen boolean"
    c = _clusters(spark, folder)
    return spark.createDataFrame(c.sweep.rows, schema) if c.usable else _empty(spark, schema)


def municipal_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Assignments with keys and filled features; written by k and year; model saved with its scaler."""
    c = _clusters(spark, folder)
    if not c.usable:
        return _empty(spark, "COD_MPIO string, COLE_DEPTO_UBICACION string, cluster int, "
                      + ", ".join(f"{f} double" for f in CLUSTER_FEATURES))
    out = c.assigned.select(
        "COD_MPIO", "COLE_DEPTO_UBICACION", "cluster",
        *[F.col(f) if f in c.features else F.lit(None).cast("double").alias(f) for f in CLUSTER_FEATURES],
    )
    parquet_sink(out, job_path(spark, "clusters", folder_tag(folder), f"k{c.k}_ano{c.year}"))
    _save(PipelineModel(stages=[*c.scaler.stages, c.model]), _model_path(spark, folder, "municipal_kmeans"))
    return out


def cluster_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Internet share and mean score of every clustered municipality, with a bubble size of at most 2,000."""
    schema = "COD_MPIO string, COLE_DEPTO_UBICACION string, cluster int, pct_internet_icfes double, avg_punt_global double, n_estudiantes bigint, size bigint"
    c = _clusters(spark, folder)
    if not c.usable or "pct_internet_icfes" not in c.features:
        return _empty(spark, schema)
    points = c.assigned.filter("pct_internet_icfes is not null and avg_punt_global is not null")
    size = F.when(F.col("n_estudiantes").isNotNull(), F.least("n_estudiantes", F.lit(2000)))
    return points.withColumn("size", size.cast("long")).select("COD_MPIO", "COLE_DEPTO_UBICACION", "cluster", "pct_internet_icfes", "avg_punt_global", "n_estudiantes", "size")


def rural_connectivity_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Rural municipalities of the lowest-scoring cluster with internet in under half the homes, most students to connect first."""
    schema = "rank int, COD_MPIO string, COLE_DEPTO_UBICACION string, n_estudiantes bigint, pct_internet_icfes double, avg_punt_global double, idx_privacion double, students_short double"
    c = _clusters(spark, folder)
    return connectivity_targets(c.assigned) if c.usable else _empty(spark, schema)


def connectivity_targets(assigned: DataFrame) -> DataFrame:
    """Of clustered municipalities with their unfilled measures (``raw_``), those to connect first, ranked."""
    key = ["COD_MPIO", "COLE_DEPTO_UBICACION"]
    found = assigned.filter("cluster = 0 and pct_rural_colegio >= 0.5 and raw_pct_internet_icfes < 0.5").dropDuplicates(key)
    found = found.withColumn("students_short", (0.5 - F.col("raw_pct_internet_icfes")) * F.col("n_estudiantes"))
    # One row per municipality of a country, so one task can rank them.
    rank = F.row_number().over(Window.orderBy(F.desc("students_short"), *key))
    measures = [F.col(f"raw_{m}").alias(m) for m in ("pct_internet_icfes", "avg_punt_global", "idx_privacion")]
    return found.select(rank.alias("rank"), *key, "n_estudiantes", *measures, "students_short")


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    c = _clusters(spark, folder)
    if not c.usable:
        return _empty(spark, "k int, silhouette double, wcss double")
    row = (int(c.k), float(silhouette(c.assigned)), CL.wcss(c.assigned))
    return spark.createDataFrame([row], "k int, silhouette double, wcss double")


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    c = _clusters(spark, folder)
    if not c.usable:
        return _empty(spark, "cluster int, n bigint, pct_of_total double, avg_punt double, pct_internet double, "
                      "accesos_pc double, idx_privacion double, pct_grupo_A double, cobertura double")
    total = c.assigned.count()

    def mean(col: str, scale: float, digits: int) -> F.Column:
        if col not in c.features:
            return F.lit(None).cast("double")
        return rounded_mean(F.col(col) * F.lit(scale), digits)

    return (
        c.assigned.groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("n"),
            round_half_up(F.count(F.lit(1)) * 100.0 / F.lit(total), 2).alias("pct_of_total"),
            mean("avg_punt_global", 1.0, 2).alias("avg_punt"),
            mean("pct_internet_icfes", 100.0, 2).alias("pct_internet"),
            mean("accesos_per_capita_5_16", 1.0, 4).alias("accesos_pc"),
            mean("idx_privacion", 1.0, 2).alias("idx_privacion"),
            mean("pct_grupo_A", 100.0, 2).alias("pct_grupo_A"),
            mean("COBERTURA_NETA", 100.0, 2).alias("cobertura"),
        )
        .orderBy("cluster")
    )


def cluster_top_members(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster the 8 rows with most exam takers, with their unfilled snapshot values."""
    c = _clusters(spark, folder)
    if not c.usable:
        return _empty(spark, "cluster int, rank int, COD_MPIO string, COLE_DEPTO_UBICACION string, "
                      "avg_punt_global double, pct_internet_icfes double, idx_privacion double, n_estudiantes bigint")
    order = [F.col("n_estudiantes").desc(), F.col("COD_MPIO").asc_nulls_last()]
    ranked = top_k_per_group(c.assigned, "cluster", order, 8)
    return ranked.select(
        "cluster", F.col("rank").cast("int"), "COD_MPIO", "COLE_DEPTO_UBICACION",
        F.col("raw_avg_punt_global").alias("avg_punt_global"),
        F.col("raw_pct_internet_icfes").alias("pct_internet_icfes"),
        F.col("raw_idx_privacion").alias("idx_privacion"),
        "n_estudiantes",
    ).orderBy("cluster", "rank")


def cluster_centroids(spark: SparkSession, folder: str) -> DataFrame:
    c = _clusters(spark, folder)
    if not c.usable:
        return _empty(spark, "cluster int, " + ", ".join(f"c_{f} double" for f in CLUSTER_FEATURES))
    arr = vector_to_array("features")
    aggs = []
    for f in CLUSTER_FEATURES:
        if f in c.features:
            aggs.append(rounded_mean(arr[c.features.index(f)], 3).alias(f"c_{f}"))
        else:
            aggs.append(F.lit(None).cast("double").alias(f"c_{f}"))
    return c.assigned.groupBy("cluster").agg(*aggs).orderBy("cluster")


# ---------------------------------------------------------------- staff


def _staff(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared staff table, kept in executors because every fitting step reads it again."""
    return _cached(spark, folder, "staff", lambda: ST.prepare(common.raw(spark, folder, common.STAFF)).persist())


def staff_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned staff table, written with before/after NULL reports."""
    raw = common.raw(spark, folder, common.STAFF)
    prepared = ST.prepare(raw)
    parquet_sink(null_profile(raw), job_path(spark, "reports", "staff_nulls_before"), single_file=True)
    path = job_path(spark, "staff", folder_tag(folder), "prepared")
    parquet_sink(prepared, path)
    table = spark.read.parquet(path)
    parquet_sink(null_profile(table), job_path(spark, "reports", "staff_nulls_after"), single_file=True)
    return table.select(*ST.COLUMNS)


def staff_satisfaction_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return ST.satisfaction_band(_staff(spark, folder))


def staff_attrition_tree(spark: SparkSession, folder: str) -> DataFrame:
    return ST.attrition_tree(_staff(spark, folder))


def staff_attrition_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return ST.attrition_logistic(_staff(spark, folder))


def staff_binary_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC and PR areas and accuracy of both attrition classifiers on held-out rows."""
    prepared = _staff(spark, folder)

    def one(item):
        name, fit = item
        scored = fit(prepared).persist()
        roc, pr = binary_auc(scored, "prob_1")
        acc = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        scored.unpersist()
        return (name, roc, pr, acc)

    rows = parallel_map(one, [("tree", ST.attrition_tree), ("logistic", ST.attrition_logistic)])
    return spark.createDataFrame(rows, "model string, auc_roc double, auc_pr double, accuracy double")


def staff_salary_regression(spark: SparkSession, folder: str) -> DataFrame:
    return ST.salary_regression(_staff(spark, folder))


def _staff_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """The standardised staff table, checkpointed: tasks report the metrics of all steps behind them to the driver, in every pass of a fit."""

    def build():
        shared_root(spark)
        return ST.cluster_features(_staff(spark, folder)).checkpoint().persist()

    return _cached(spark, folder, "staff_scaled", build)


def staff_kmeans_sweep(spark: SparkSession, folder: str) -> DataFrame:
    sweep = _cached(
        spark, folder, "staff_sweep", lambda: CL.kmeans_sweep(_staff_scaled(spark, folder), cost="mean")
    )
    return spark.createDataFrame(sweep.rows, "k int, wcss double, silhouette double, chosen boolean")


def staff_cluster_profile(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Three employee clusters numbered by mean salary, with their profile and silhouette."""
    scaled = _staff_scaled(spark, folder)
    model = KMeans(k=k, seed=ST.SEED, maxIter=40).fit(scaled)
    pred = model.transform(scaled)
    assigned = pred.withColumn("cluster", CL.renumber_by(pred, "salario").cast("int")).persist()
    sil = float(silhouette(assigned))
    out = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        rounded_mean("edad", 1).alias("edad_prom"),
        rounded_mean("salario", 0).alias("salario_prom"),
        rounded_mean("antiguedad", 1).alias("antig_prom"),
        rounded_mean("satisfaccion", 2).alias("satisf_prom"),
        rounded_mean("abandono", 2).alias("tasa_abandono"),
    )
    return out.withColumn("silhouette", F.lit(sil)).orderBy("cluster")


# ---------------------------------------------------------------- student score bands


def student_sample_split(spark: SparkSession, folder: str) -> DataFrame:
    return STU.sample_split(common.scores(spark, folder))


def _alike(spark: SparkSession, folder: str) -> DataFrame:
    return _cached(spark, folder, "students_alike", lambda: STU.alike(common.scores(spark, folder)).persist())


def _search(spark: SparkSession, folder: str):
    return _cached(spark, folder, "mlp_search", lambda: STU.mlp_search(_alike(spark, folder)))


def mlp_search(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _search(spark, folder)
    schema = "layers string, n_weights bigint, accuracy double, f1 double, seconds double, chosen boolean"
    return spark.createDataFrame(rows, schema)


def _final(spark: SparkSession, folder: str):
    def build():
        _, shape = _search(spark, folder)
        model = STU.final_network(_alike(spark, folder), shape)
        _save(model, _model_path(spark, folder, "student_band"))
        return model

    return _cached(spark, folder, "student_final", build)


def _split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts per split from one scoring pass over all different sittings (a few rows)."""

    def build():
        return STU.band_counts(_final(spark, folder), _alike(spark, folder), by=["split"]).persist()

    return _cached(spark, folder, "student_counts", build)


def _test_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _split_counts(spark, folder).filter(F.col("split") == "test").drop("split")


def student_band_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test accuracy and weighted precision, recall and F1 of the final network."""
    counts = _split_counts(spark, folder)
    out = None
    for split in ("train", "test"):
        m = weighted_metrics(counts.filter(F.col("split") == split).drop("split"))
        m = m.select(F.lit(split).alias("split"), "*")
        out = m if out is None else out.unionByName(m)
    return out


def band_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return confusion_matrix(_test_counts(spark, folder), STU.BANDS)


def band_class_report(spark: SparkSession, folder: str) -> DataFrame:
    return class_report(_test_counts(spark, folder))


def band_classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return weighted_metrics(_test_counts(spark, folder))


def student_risk_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Band probabilities of the sittings without a global score, from the saved student network."""
    model = _load(_model_path(spark, folder, "student_band"), lambda: _final(spark, folder))
    raw = common.raw(spark, folder, common.EXAMS)
    waiting = typed_scores(raw.filter(global_score(raw).isNull())).dropDuplicates(["ESTU_CONSECUTIVO"])
    path = job_path(spark, "screening", folder_tag(folder))
    parquet_sink(STU.band_probabilities(model, waiting), path)
    return spark.read.parquet(path)


def low_score_alert(spark: SparkSession, folder: str) -> DataFrame:
    """How many students of the lowest band each tenth of the held-out students holds, ranked by risk; saves the model."""
    fitted = STU.low_score_model(common.scores(spark, folder))
    if fitted is None:
        return _empty(spark, "tenth int, n bigint, n_low bigint, low_share double, reached double, min_risk double")
    model, test = fitted
    _save(model, _model_path(spark, folder, "low_score"))
    return STU.risk_tenths(STU.low_score_risk(model, test))
