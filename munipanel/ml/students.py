"""Score-band classifier for individual exam sittings (multilayer perceptron).

Inputs are ten school and household categories (indexed by training
frequency, NULL and unseen values to one extra index, one-hot encoded) and
the two household technology flags, divided by their sample standard
deviation. The label is the score band indexed alphabetically. Indexing,
encoding and scaling are fitted on training rows only and saved with the
network as one ``PipelineModel``. Sittings that agree in all inputs and the band
are counted once and learnt from as one weighted row, so a fit grows with the number of
different sittings and not with all of them.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, IndexToString, OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from munipanel.functions import unit_hash
from munipanel.ml.metrics import weighted_metrics
from munipanel.ml.network import fit_counted
from munipanel.ml.tuning import parallel_map, spread_for_iteration
from munipanel.operators.ranking import global_rank

CATEGORIES = [
    "COLE_AREA_UBICACION", "COLE_NATURALEZA", "COLE_BILINGUE", "COLE_CALENDARIO", "COLE_JORNADA",
    "COLE_CARACTER", "COLE_GENERO", "ESTU_GENERO", "FAMI_ESTRATOVIVIENDA", "COD_DEPTO",
]
FLAGS = ["TIENE_INTERNET_BIN", "TIENE_COMPUTADOR_BIN"]
LABEL = "RANGO_PUNT_GLOBAL"
BANDS = ["ALTO", "BAJO", "MEDIO"]
SHAPES = [(32,), (64,), (64, 32)]
SEED = 42
#: The first one learns faster. Where few rows say little about the band, it learns them by heart; plain gradient steps do not.
SOLVERS = ("l-bfgs", "gd")


def sample_split(scores: DataFrame, sample: float = 0.1, train: float = 0.8, seed: int = SEED) -> DataFrame:
    """One row per sitting id: ``in_sample`` (about 10%) and ``split`` (about 80% train).

    Both come from independent hashes of the seed and the id alone, so
    repeated rows land together and reruns agree.
    """
    ids = scores.select("ESTU_CONSECUTIVO").distinct()
    return ids.select(
        "ESTU_CONSECUTIVO",
        (unit_hash(seed, "sample", "ESTU_CONSECUTIVO") < sample).alias("in_sample"),
        F.when(unit_hash(seed, "split", "ESTU_CONSECUTIVO") < train, F.lit("train"))
        .otherwise(F.lit("test"))
        .alias("split"),
    )


def with_assignment(scores: DataFrame, sample: float = 0.1, train: float = 0.8, seed: int = SEED) -> DataFrame:
    """Sittings with their ``in_sample`` and ``split``, computed from the id per row (no join)."""
    return scores.withColumns(
        {
            "in_sample": unit_hash(seed, "sample", "ESTU_CONSECUTIVO") < sample,
            "split": F.when(unit_hash(seed, "split", "ESTU_CONSECUTIVO") < train, F.lit("train"))
            .otherwise(F.lit("test")),
        }
    )


def alike(scores: DataFrame, seed: int = SEED) -> DataFrame:
    """The sittings counted (``n``) by the model's inputs, the band, ``in_sample``, ``split`` and ``kept_out``.

    ``kept_out`` marks the fifth on which solvers are compared.
    """
    kept_out = unit_hash(seed, "solver", "ESTU_CONSECUTIVO") >= 0.8
    by = [*CATEGORIES, *FLAGS, LABEL, "in_sample", "split", "kept_out"]
    return with_assignment(scores, seed=seed).withColumn("kept_out", kept_out).groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def by_frequency(counted: DataFrame, cols: Sequence[str]) -> list[list[str]]:
    """Per column its values, most frequent first and equally frequent ones by name; each row stands for ``n``."""
    values = F.inline(F.array(*[F.struct(F.lit(i).alias("at"), F.col(c).alias("value")) for i, c in enumerate(cols)]))
    found = counted.select("n", values).filter("value is not null").groupBy("at", "value").agg(F.sum("n").alias("n")).collect()
    ordered = sorted(found, key=lambda row: (-row.n, row.value))
    return [[row.value for row in ordered if row["at"] == i] for i in range(len(cols))]


def preprocessing(train: DataFrame) -> PipelineModel:
    """Fits label and category indexers, the encoder and the scaler on counted training rows."""
    idx = [f"{c}_idx" for c in CATEGORIES]
    vec = [f"{c}_vec" for c in CATEGORIES]
    indexers = [
        StringIndexerModel.from_labels(values, c, i, handleInvalid="keep")
        for values, c, i in zip(by_frequency(train, CATEGORIES), CATEGORIES, idx, strict=True)
    ]
    model = Pipeline(stages=[
        StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="alphabetAsc"),
        *indexers,
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=[*vec, *FLAGS], outputCol="raw_features", handleInvalid="keep"),
    ]).fit(train)
    # The sample variance of all sittings, from the sums that their counts weigh.
    summary = Summarizer.metrics("mean", "normL2").summary(F.col("raw_features"), F.col("n").cast("double"))
    sums, n = model.transform(train).agg(summary, F.sum("n")).first()
    variance = (sums.normL2.toArray() ** 2 - n * sums["mean"].toArray() ** 2) / max(n - 1, 1)
    factors = [v**-0.5 if v > 1e-12 else 0.0 for v in variance.tolist()]
    scaler = ElementwiseProduct(scalingVec=Vectors.dense(factors), inputCol="raw_features", outputCol="features")
    return PipelineModel(stages=[*model.stages, scaler])


def layers_for(width: int, hidden: Sequence[int], classes: int = 3) -> list[int]:
    return [width, *hidden, classes]


def n_weights(layers: Sequence[int]) -> int:
    """Weights and biases of a fully connected network: sum of (a + 1)·b over layer pairs."""
    return sum((a + 1) * b for a, b in zip(layers[:-1], layers[1:]))


def named_predictions(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``actual`` and ``predicted`` band names of scored rows, plus the ``keep`` columns."""
    labels = model.stages[0].labels
    out = model.transform(df)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_name.transform(out).select(*keep, F.col(LABEL).alias("actual"), "predicted")


def band_counts(model: PipelineModel, counted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Confusion counts ``actual, predicted, n`` of counted rows, optionally per group."""
    scored = named_predictions(model, counted, keep=[*by, "n"])
    return scored.groupBy(*by, "actual", "predicted").agg(F.sum("n").alias("n"))


def mlp_search(counted: DataFrame, shapes: Sequence[Sequence[int]] = SHAPES, max_iter: int = 40,
               seed: int = SEED) -> tuple[list[tuple], tuple[int, ...]]:
    """Fits each hidden-layer shape on the tuning sample of ``alike``; returns rows and the chosen shape."""
    rows_in = counted.filter(F.col("in_sample"))
    train, test = rows_in.filter(F.col("split") == "train"), rows_in.filter(F.col("split") == "test")
    prep = preprocessing(train)
    train_p = spread_for_iteration(prep.transform(train).select("features", "label", "n")).persist()
    width = len(train_p.select("features").first()[0])

    def one(hidden: Sequence[int]) -> tuple:
        layers = layers_for(width, hidden)
        start = time.monotonic()
        model = PipelineModel(stages=[*prep.stages, fit_counted(train_p, layers, max_iter, seed, SOLVERS[0])])
        m = weighted_metrics(band_counts(model, test)).first()
        seconds = time.monotonic() - start
        return ("-".join(str(x) for x in layers), n_weights(layers), m["accuracy"], m["f1"], seconds)

    # Shapes train side by side; each one's seconds is its own wall time.
    results = parallel_map(one, list(shapes))
    train_p.unpersist()
    best = max(range(len(results)), key=lambda i: (round(results[i][3] or 0.0, 4), -i))
    rows = [(*r, i == best) for i, r in enumerate(results)]
    return rows, tuple(shapes[best])


def best_solver(prepared: DataFrame, layers: Sequence[int], max_iter: int, seed: int = SEED) -> str:
    """The solver whose network names the band of a fifth of the training rows best, fitted on the others."""
    def accuracy(solver: str) -> float:
        net = fit_counted(prepared.filter("not kept_out"), layers, max_iter, seed, solver)
        right = F.sum(F.when(F.col("prediction") == F.col("label"), F.col("n")).otherwise(0))
        return net.transform(prepared.filter("kept_out")).agg(F.try_divide(right, F.sum("n"))).first()[0] or 0.0

    return max(zip(parallel_map(accuracy, SOLVERS), [-i for i in range(len(SOLVERS))], SOLVERS))[2]


def final_network(counted: DataFrame, hidden: Sequence[int], max_iter: int = 80, seed: int = SEED) -> PipelineModel:
    """Refits the chosen shape on the 80% split of all sittings, counted by ``alike``."""
    train = counted.filter(F.col("split") == "train")
    prep = preprocessing(train)
    train_p = spread_for_iteration(prep.transform(train).select("features", "label", "kept_out", "n")).persist()
    layers = layers_for(len(train_p.select("features").first()[0]), hidden)
    train_p.count()
    net = fit_counted(train_p, layers, max_iter, seed, best_solver(train_p, layers, max_iter, seed))
    train_p.unpersist()
    return PipelineModel(stages=[*prep.stages, net])


def band_probabilities(model: PipelineModel, sittings: DataFrame) -> DataFrame:
    """``ESTU_CONSECUTIVO, COD_MPIO, ANO``, the probability of each band and the likeliest band.

    The model's first stage indexes the known band, which these sittings do not have yet.
    """
    labels = model.stages[0].labels
    scored = PipelineModel(stages=model.stages[1:]).transform(sittings).withColumn("p", vector_to_array("probability"))
    share = {band: F.col("p")[labels.index(band)] if band in labels else F.lit(0.0) for band in ("BAJO", "MEDIO", "ALTO")}
    return scored.select(
        "ESTU_CONSECUTIVO", "COD_MPIO", "ANO", *[p.alias(f"prob_{band}") for band, p in share.items()],
        F.element_at(F.array(*map(F.lit, labels)), F.array_position("p", F.array_max("p")).cast("int")).alias("predicted"),
    )


# ---------------------------------------------------------------- early warning

LOW_BAND = "BAJO"


def low_score_model(scores: DataFrame, seed: int = SEED) -> tuple[PipelineModel, DataFrame] | None:
    """Learns the risk of the lowest band on the training split; returns the model and the test rows.

    Low and other rows have the same total weight, so a rare band counts as much as the rest.
    None where the training rows do not hold both.
    """
    data = with_assignment(scores, seed=seed)
    train = data.filter(F.col("split") == "train").groupBy(*CATEGORIES, *FLAGS, LABEL).agg(F.count(F.lit(1)).alias("n"))
    train = train.withColumn("low", (F.col(LABEL) == LOW_BAND).cast("double")).persist()
    counts = train.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum(F.col("low") * F.col("n")), F.lit(0.0)).alias("low")).first()
    if not 0 < counts.low < counts.n:
        train.unpersist()
        return None
    # The first stage indexes the band, which is not asked for here.
    prep = PipelineModel(stages=preprocessing(train).stages[1:])
    weight = F.col("n") * F.when(F.col("low") == 1, counts.n / (2 * counts.low)).otherwise(counts.n / (2 * (counts.n - counts.low)))
    rows = spread_for_iteration(prep.transform(train).select("features", "low", weight.alias("weight"))).persist()
    fit = LogisticRegression(featuresCol="features", labelCol="low", weightCol="weight", maxIter=50, regParam=1e-4).fit(rows)
    rows.unpersist()
    train.unpersist()
    return PipelineModel(stages=[*prep.stages, fit]), data.filter(F.col("split") == "test")


def low_score_risk(model: PipelineModel, sittings: DataFrame) -> DataFrame:
    """``ESTU_CONSECUTIVO, low, risk`` of each row."""
    low = (F.col(LABEL) == LOW_BAND).cast("double").alias("low")
    return model.transform(sittings).select("ESTU_CONSECUTIVO", low, vector_to_array("probability")[1].alias("risk"))


def risk_tenths(risks: DataFrame) -> DataFrame:
    """Rows ranked by ``risk``, highest first, in ten parts of equal size, with the ``low`` ones in each.

    Many students share all inputs and so their risk; a hash of the sitting tells them apart, and no task
    has to rank all of them.
    """
    ranked = global_rank(risks.select("low", "risk", F.xxhash64("ESTU_CONSECUTIVO").alias("tie")), F.desc("risk"), F.col("tie"))
    total = ranked.count()
    tenth = F.call_function("div", 10 * F.col("rank") + (total - 1), F.lit(max(total, 1))).cast("int")
    tenths = ranked.groupBy(tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("low").cast("bigint").alias("n_low"), F.min("risk").alias("min_risk")
    )
    # Ten rows at most.
    so_far, everywhere = Window.orderBy("tenth"), Window.partitionBy()
    return tenths.select(
        "tenth", "n", "n_low", (F.col("n_low") / F.col("n")).alias("low_share"),
        F.try_divide(F.sum("n_low").over(so_far), F.sum("n_low").over(everywhere)).alias("reached"), "min_risk",
    )
