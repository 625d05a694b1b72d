"""Quality rules: base rules on word counts and repetition, then robust multivariate outliers.

Each text gets a vector of four transformed statistics (mean word length,
symbols, repeated lines, repeated word windows). For every language and source
the minimum covariance determinant estimates the centre and spread of the
central three quarters of its texts; a text whose Mahalanobis distance from
that centre is too large is rejected.

The estimate covers all texts that pass the base rules. They are first summed up
on a fixed grid of at most ``GRID`` cells per group, so a source that holds most
of the corpus costs one group no more memory than a small one. The grid covers every
possible value, as a word of a language written without spaces is a whole clause, and each
cell stands for the mean of its texts.

Defined results: a NULL or empty text has no words and fails the base rules;
repeated rows are judged alike; NULL languages or sources form groups of their
own; a group under ``MIN_GROUP`` texts takes the estimate of its language, a
language under it that of all texts, and with fewer texts in all only the base
rules decide. Other columns of the input are passed through unread.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from munipanel.llm.tables import DOCUMENTS, read_table, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"

#: Texts needed for an estimate of their own.
MIN_GROUP = 100
#: Share of the texts whose covariance determinant is minimised.
CENTRAL_SHARE = 0.75
#: Mahalanobis distance squared beyond which a text is rejected (chi-squared, 4 dimensions, 0.9999).
MAX_DISTANCE2 = 23.5
#: Per statistic: lowest and highest grid value, grid steps, and the least standard deviation
#: assumed, which keeps texts acceptable where nearly all of a group share one value.
AXES = {
    "word_length": (0.0, math.log(2**31), 660, 0.10),
    "symbols": (0.0, 1.0, 32, 0.06),
    "repeated_lines": (0.0, 1.0, 16, 0.12),
    "repeated_words": (0.0, 1.0, 16, 0.12),
}
GRID = math.prod(steps for _, _, steps, _ in AXES.values())
_LEAST = np.array([least for _, _, _, least in AXES.values()])

STATISTICS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")]
)


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside a window of three words that occurs twice or more in the text."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    hit = np.isin(windows, again)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(hit)] |= hit
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The statistics of one text, in the order of ``STATISTICS``."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    data = text.encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, WHITE_SPACE))),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


@F.arrow_udf(STATISTICS)
def text_statistics(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(x.as_py()) for x in texts], np.int64).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], STATISTICS.names)


def base_failed(s: Column) -> Column:
    return (s.n_words < MIN_WORDS) | (100 * s.n_repeat_words > MAX_REPEATED_PERCENT * s.n_words)


def _axes(s: Column) -> list[Column]:
    """The transformed statistic vector; shares are of characters, lines and words."""
    chars = F.greatest(s.word_chars, F.lit(1))
    return [
        F.log(chars / F.greatest(s.n_words, F.lit(1))),
        F.sqrt(s.n_symbols / chars),
        s.n_dup_lines / F.greatest(s.n_lines, F.lit(1)),
        s.n_repeat_words / F.greatest(s.n_words, F.lit(1)),
    ]


def robust_estimate(points: np.ndarray, weights: np.ndarray, starts: int = 20, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the weighted points by the minimum covariance determinant.

    Concentration steps run from the coordinate medians and from ``starts`` random
    points; each refits on the nearest ``CENTRAL_SHARE`` of the weight until the
    determinant stops falling, and the smallest determinant wins.
    """
    share = weights.sum() * CENTRAL_SHARE
    least = np.diag(_LEAST**2)

    def nearest(centre: np.ndarray, inverse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        away = points - centre
        order = np.argsort(np.einsum("ij,jk,ik->i", away, inverse, away), kind="stable")
        taken = np.clip(share - (np.cumsum(weights[order]) - weights[order]), 0, weights[order])
        part = np.zeros(len(points))
        part[order] = taken
        centre = part @ points / share
        away = points - centre
        return centre, (away * part[:, None]).T @ away / share

    ranked = [np.argsort(points[:, k], kind="stable") for k in range(points.shape[1])]
    half = weights.sum() / 2
    medians = np.array([points[o[np.searchsorted(np.cumsum(weights[o]), half)], k] for k, o in enumerate(ranked)])
    picks = np.random.default_rng(seed).choice(len(points), starts, p=weights / weights.sum())
    best = None
    for centre in [medians, *points[np.unique(picks)]]:
        inverse, last = np.linalg.inv(least), math.inf
        for _ in range(30):
            centre, spread = nearest(centre, inverse)
            size = np.linalg.det(spread + least)
            inverse = np.linalg.inv(spread + least)
            if size >= last * (1 - 1e-9):
                break
            last = size
        if best is None or size < best[0]:
            best = size, centre, spread
    # The covariance of the central share of a normal sample is too small by a known factor.
    cut = 5.385  # chi-squared with 4 degrees of freedom at 0.75
    inside = 1 - math.exp(-cut / 2) * (1 + cut / 2 + cut * cut / 8)
    return best[1], best[2] * CENTRAL_SHARE / inside + least


def _fit_group(cells: pd.DataFrame) -> pd.DataFrame:
    n = cells["n"].to_numpy(float)
    centre, spread = robust_estimate(cells[list(AXES)].to_numpy(float) / n[:, None], n)
    first = cells.iloc[0]
    return pd.DataFrame(
        {"level": [first["level"]], "lang": [first["lang"]], "source": [first["source"]],
         "centre": [centre], "inverse": [np.linalg.inv(spread).ravel()]}
    )


def fit_outlier_model(measured: DataFrame) -> DataFrame:
    """One row per (lang, source) of ``measured`` with the estimate that judges its texts.

    ``measured`` has the columns lang, source and statistics.
    """
    values = _axes(F.col("statistics"))
    steps = [F.round((x - low) * (n / (high - low))).cast("int") for x, (low, high, n, _) in zip(values, AXES.values(), strict=True)]
    cells = stored(
        measured.filter(~base_failed(F.col("statistics")))
        .groupBy("lang", "source", F.array(*steps).alias("cell"))
        .agg(F.count("*").alias("n"), *(F.sum(x).alias(name) for name, x in zip(AXES, values, strict=True))),
        "quality-cells",
    )
    levels = F.explode(
        F.array(
            F.struct(F.lit(0).alias("level"), "lang", "source"),
            F.struct(F.lit(1).alias("level"), "lang", F.lit(None).cast("string").alias("source")),
            F.struct(F.lit(2).alias("level"), F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source")),
        )
    ).alias("of")
    sums = ["n", *AXES]
    by_level = cells.select(levels, "cell", *sums).groupBy("of", "cell").agg(*(F.sum(x).alias(x) for x in sums)).select("of.*", *sums)
    key = ["level", "lang", "source"]
    large = by_level.groupBy(*key).agg(F.sum("n").alias("texts")).filter(F.col("texts") >= MIN_GROUP).drop("texts")
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in key]
    fitted = stored(
        by_level.alias("a").join(large.alias("b"), same, "left_semi")
        .groupBy(*key)
        .applyInPandas(_fit_group, "level int, lang string, source string, centre array<double>, inverse array<double>"),
        "quality-estimates",
    )
    groups = cells.select("lang", "source").distinct()
    own, language, every = (
        fitted.filter(F.col("level") == k).select(
            F.col("lang").alias(f"lang{k}"), F.col("source").alias(f"source{k}"), F.struct("centre", "inverse").alias(f"fit{k}")
        )
        for k in range(3)
    )
    return stored(
        groups.join(own, F.col("lang").eqNullSafe(F.col("lang0")) & F.col("source").eqNullSafe(F.col("source0")), "left")
        .join(language, F.col("lang").eqNullSafe(F.col("lang1")), "left")
        .join(every, F.lit(True), "left")
        .select(F.col("lang").alias("fit_lang"), F.col("source").alias("fit_source"), F.coalesce("fit0", "fit1", "fit2").alias("fit")),
        "quality-model",
    )


def judge(measured: DataFrame, model: DataFrame) -> DataFrame:
    """``measured`` with base_failed, distance2 (NULL without an estimate) and kept."""
    joined = measured.join(
        model, F.col("lang").eqNullSafe(F.col("fit_lang")) & F.col("source").eqNullSafe(F.col("fit_source")), "left"
    )
    away = [x - F.col("fit.centre")[k] for k, x in enumerate(_axes(F.col("statistics")))]
    n = len(away)
    distance2 = sum(away[i] * away[j] * F.col("fit.inverse")[i * n + j] for i in range(n) for j in range(n))
    return (
        joined.withColumn("base_failed", base_failed(F.col("statistics")))
        .withColumn("distance2", distance2)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance2") <= MAX_DISTANCE2, F.lit(True)))
        .drop("fit_lang", "fit_source", "fit")
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: doc_id, lang, source, statistics, base_failed, distance2, kept."""
    measured = stored(
        docs.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("statistics")), "quality-statistics"
    )
    return judge(measured, fit_outlier_model(measured))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and are no outliers, with all their columns."""
    statistics = text_statistics(F.col("text")).alias("statistics")
    model = fit_outlier_model(docs.select("lang", "source", statistics))
    judged = judge(docs.select("lang", "source", F.struct("*").alias("document"), statistics), model)
    return judged.filter("kept").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its word statistics, whether it fails the base rules and whether it is kept."""
    report = quality_report(read_table(spark, folder, DOCUMENTS))
    s = F.col("statistics")
    return report.select(
        "doc_id", s.n_words.alias("n_words"), s.word_chars.alias("word_chars"), s.n_symbols.alias("n_symbols"),
        s.n_dup_lines.alias("n_dup_lines"), s.n_repeat_words.alias("n_repeat_words"), "base_failed", "kept", "distance2",
    )
