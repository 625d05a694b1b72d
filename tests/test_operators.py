"""Profiles, quantile buckets, funnels, metrics and feature pruning on small built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from munipanel.ml.features import hash_split, prune_collinear
from munipanel.ml.metrics import class_report, confusion_matrix, regression_metrics, weighted_metrics
from munipanel.operators.profiling import (
    duplicate_profile,
    equal_width_histogram,
    filter_funnel,
    null_profile,
)
from munipanel.operators.quantiles import quantile_cuts, with_quantile_bucket
from munipanel.operators.relational import top_k_per_group
from munipanel.sources.files import partitioned_sink

# Published band confusion counts (rows: actual ALTO, BAJO, MEDIO; columns: predicted).
GOLDEN = {
    "ALTO": [40657, 259, 124016],
    "BAJO": [627, 22336, 117036],
    "MEDIO": [20957, 15867, 557059],
}
BANDS = ["ALTO", "BAJO", "MEDIO"]


def golden_counts(spark):
    rows = [(a, p, n) for a, ns in GOLDEN.items() for p, n in zip(BANDS, ns)]
    return spark.createDataFrame(rows, "actual string, predicted string, n bigint")


def test_exact_quantiles_of_one_to_ten(spark):
    df = spark.range(1, 11).select(F.col("id").cast("double").alias("x"))
    cuts = df.select(quantile_cuts(df, "x", [0.2, 0.25, 0.5, 0.75, 0.8])).first()[0]
    assert cuts == [2.0, 3.0, 5.0, 8.0, 8.0]


def test_bucket_ties_go_up_and_repeated_cuts_leave_gaps(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 1, 1, 1, 2, 3]], "x double")
    got = sorted(r[0] for r in with_quantile_bucket(df, "x", [0.25, 0.5, 0.75], "q").select("q").collect())
    # cuts are 1, 1, 1: every value is at or above all three, so only bucket 3 is used
    assert got == [3] * 8


def test_null_profile_counts_null_not_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, None)], "x double, s string")
    got = [tuple(r) for r in null_profile(df).collect()]
    assert got == [("s", 2, 66.67), ("x", 1, 33.33)]


def test_duplicate_profile(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", 1), ("c", 2), ("c", 2)], "k string, v int")
    row = duplicate_profile(df).first()
    assert tuple(row) == (6, 3, 3, 2, 5)


def test_duplicate_profile_tells_rows_apart_without_holding_them(spark, capsys):
    df = spark.createDataFrame([("a", None, 0.0), (None, "a", 0.0), ("a", "", 0.0), ("a", None, -0.0), ("a", None, None)], "x string, y string, z double")
    profile = duplicate_profile(df)
    assert tuple(profile.first()) == (5, 4, 1, 1, 2)
    profile.explain()
    plan = capsys.readouterr().out
    assert "keys=[h1" in plan and "keys=[x" not in plan


def test_filter_funnel_chains_and_charges_first_failure(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0, 5, 600, 10]], "v int")
    rules = [("present", F.col("v").isNotNull()), ("positive", F.col("v") > 0), ("small", F.col("v") < 500)]
    got = [tuple(r) for r in filter_funnel(df, rules).orderBy("step").collect()]
    assert got == [
        (1, "present", 5, 1, 4, 20.0),
        (2, "positive", 4, 1, 3, 20.0),
        (3, "small", 3, 1, 2, 20.0),
    ]


def test_histogram_bounds_and_constant_input(spark):
    df = spark.createDataFrame([(v,) for v in [0, 10, 10, 100]], "x int")
    rows = equal_width_histogram(df, "x", 10).collect()
    assert [r["n"] for r in rows] == [1, 2, 0, 0, 0, 0, 0, 0, 0, 1]
    assert rows[-1]["bin_hi"] == pytest.approx(100.0)
    same = equal_width_histogram(spark.createDataFrame([(7,), (7,)], "x int"), "x", 5).collect()
    assert [r["n"] for r in same] == [2, 0, 0, 0, 0]


def test_golden_confusion_metrics(spark):
    counts = golden_counts(spark)
    m = weighted_metrics(counts).first()
    assert round(m["accuracy"], 4) == 0.6899
    assert round(m["precision"], 4) == 0.6715
    assert round(m["f1"], 4) == 0.6335
    report = {r["band"]: r for r in class_report(counts).collect()}
    assert [round(report[b]["precision"], 4) for b in BANDS] == [0.6532, 0.5807, 0.6980]
    assert [round(report[b]["recall"], 4) for b in BANDS] == [0.2465, 0.1595, 0.9380]


def test_confusion_matrix_zero_fills_and_totals(spark):
    counts = spark.createDataFrame([("ALTO", "ALTO", 3), ("BAJO", "MEDIO", 2)], "actual string, predicted string, n bigint")
    got = [tuple(r) for r in confusion_matrix(counts, BANDS).collect()]
    assert got == [("ALTO", 3, 0, 0, 3), ("BAJO", 0, 0, 2, 2), ("MEDIO", 0, 0, 0, 0)]


def test_regression_metrics_constant_label(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0)], "label double, prediction double")
    row = regression_metrics(df).first()
    assert row["mae"] == 1.0 and row["rmse"] == 1.0 and row["r2"] is None


def test_prune_collinear_independent_pairs():
    between = {("A", "B"): 0.9, ("A", "C"): 0.1, ("B", "C"): 0.95}
    target = {"A": 0.8, "B": 0.6, "C": 0.4}
    decision = prune_collinear(["A", "B", "C"], between, target)
    assert decision.dropped == {"B": "A", "C": "B"}


def test_hash_split_is_reproducible_and_partition_independent(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = {r["k"]: r["split"] for r in hash_split(df, ["k"]).collect()}
    b = {r["k"]: r["split"] for r in hash_split(df.repartition(7), ["k"]).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.75 < share < 0.85


def test_top_k_per_group_matches_a_full_sort_with_a_hot_group(spark):
    # One group holds most rows and is spread over many input partitions.
    rows = [("hot", i, f"k{i:04d}") for i in range(900)] + [("cold", i, f"c{i:03d}") for i in range(5)]
    df = spark.createDataFrame(rows, "g string, v int, key string").repartition(9)
    order = [F.col("v").desc(), F.col("key")]
    got = {(r["g"], r["rank"]): r["v"] for r in top_k_per_group(df, "g", order, 3).collect()}
    assert got == {("hot", 1): 899, ("hot", 2): 898, ("hot", 3): 897, ("cold", 1): 4, ("cold", 2): 3, ("cold", 3): 2}


def test_partitioned_sink_writes_few_files(spark, tmp_path):
    rows = spark.range(0, 9600, 1, 12).select("id", (F.col("id") % 8 + 2015).cast("int").alias("ANO"))
    partitioned_sink(rows, str(tmp_path / "t"), ["ANO"])
    assert len(list((tmp_path / "t").glob("ANO=*/*.parquet"))) == 8
    assert spark.read.parquet(str(tmp_path / "t")).count() == 9600
