"""General operators and model helpers on small built rows, checked by brute force."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from munipanel.ml import estimators as M
from munipanel.operators import frames as O
from munipanel.sources import files
from munipanel.sources.files import duplicate_files, ingest_sources

ROWS = [
    ("a", 1, 10.0), ("a", 2, 20.0), ("a", 3, None), ("b", 4, 40.0),
    ("b", 4, 40.0), (None, 5, 50.0), ("c", None, 1000.0),
]
SCHEMA = "g string, k int, x double"


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_filters(df):
    assert O.filter_present(df, ["g", "k"]).count() == 5
    assert O.filter_range(df, "x", 10, 50).count() == 3
    assert O.filter_range(df, "x", 10, 50, "both").count() == 5
    assert O.filter_domain(df, "g", ["a", "c"]).count() == 4
    assert O.dedup_rows(df).count() == 6


def test_sigma_filter_matches_python(spark):
    values = [float(v) for v in range(1, 40)] + [10_000.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    limit = statistics.mean(values) + 1.0 * statistics.stdev(values)
    got = sorted(r[0] for r in O.sigma_filter(df, "x", 1.0).collect())
    assert got == sorted(v for v in values if v < limit)


def test_except_all_is_a_multiset_difference(spark):
    a = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    b = spark.createDataFrame([("a",), (None,)], "v string")
    assert sorted(r[0] for r in O.except_all(a, b).collect()) == ["a", "b"]


def test_lenient_cast(spark):
    df = spark.createDataFrame([("55.7", "8.5"), ("x", "bad")], "a string, b string")
    got = [tuple(r) for r in O.lenient_cast(df, {"a": "int", "b": "double"}).collect()]
    assert got == [(55, 8.5), (None, None)]


def test_group_stats_and_distinct_counts(df):
    got = {r["g"]: r for r in O.group_stats(df, ["g"], "x").collect()}
    assert got["a"]["n"] == 3 and got["a"]["mean"] == 15.0 and got["a"]["median"] == 10.0
    counts = {r["g"]: r["n_k"] for r in O.distinct_counts(df, ["g"], ["k"]).collect()}
    assert counts == {"a": 3, "b": 1, None: 1, "c": 0}


def test_pivot_mean_fixed_columns(df):
    got = [tuple(r) for r in O.pivot_mean(df.filter(F.col("g").isNotNull()), ["g"], "k", [1, 4], "x").collect()]
    assert got == [("a", 10.0, None), ("b", None, 40.0), ("c", None, None)]


def test_top_k_share_of_the_top_k(spark):
    df = spark.createDataFrame([("t1", 50), ("t2", 30), ("t3", 20), ("t1", 50)], "t string, v long")
    got = {r["t"]: r["pct"] for r in O.top_k_share(df, "t", "v", 2).collect()}
    assert got == pytest.approx({"t1": 100 * 100 / 130, "t2": 100 * 30 / 130})


def test_key_split_is_disjoint_and_complete(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("id"))
    train, test = O.train_test_split(df, (0.75, 0.25), key=["id"])
    a = {r[0] for r in train.collect()}
    b = {r[0] for r in test.collect()}
    assert not a & b and len(a | b) == 500


def test_quantiles_exact_and_sketch(spark):
    df = spark.range(1, 11).select(F.col("id").cast("double").alias("x"))
    exact = O.quantiles(df, ["x"], [0.25, 0.5], exact=True).first()["quantiles"]
    sketch = O.quantiles(df, ["x"], [0.25, 0.5]).first()["quantiles"]
    assert exact == sketch == [3.0, 5.0]


def test_impute_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "d string")
    assert sorted(r[0] for r in M.impute_mode(df, "d").collect()) == ["a", "a", "a", "b", "b"]


def test_string_index_and_one_hot_keep_an_extra_slot(spark):
    # Categories a, b, b, c and a NULL: b is most frequent, NULL takes the extra index.
    df = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,)], "c string")
    indexed = M.string_index(["c"]).fit(df).transform(df)
    assert [r["c_idx"] for r in indexed.collect()] == [1.0, 0.0, 0.0, 2.0, 3.0]
    encoded = M.one_hot(["c"]).fit(indexed).transform(indexed)
    assert encoded.first()["c_vec"].size == 4


def test_model_store_roundtrip(spark, tmp_path):
    df = spark.createDataFrame([(float(i), 2.0 * i + 1.0) for i in range(20)], "x double, label double")
    pipe = M.feature_pipeline(["x"])
    pipe.setStages([*pipe.getStages(), M.linear_regression(reg=0.0)])
    model = pipe.fit(df)
    M.save(model, str(tmp_path / "m"))
    again = M.load(str(tmp_path / "m"))
    a = [r["prediction"] for r in model.transform(df).collect()]
    b = [r["prediction"] for r in again.transform(df).collect()]
    assert a == b
    assert a[3] == pytest.approx(7.0)


def test_duplicate_files_reports_identical_contents(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"same bytes")
    (tmp_path / "b.txt").write_bytes(b"same bytes")
    (tmp_path / "c.txt").write_bytes(b"other bytes")
    rows = duplicate_files(spark, str(tmp_path)).collect()
    assert len(rows) == 1
    assert rows[0]["n_files"] == 2 and rows[0]["bytes"] == 10
    assert [p.rsplit("/", 1)[-1] for p in rows[0]["paths"]] == ["a.txt", "b.txt"]
    assert sorted(p.name for p in tmp_path.iterdir()) == ["a.txt", "b.txt", "c.txt"]


@pytest.mark.parametrize("whole_file", [0, 1 << 20])
def test_duplicate_files_of_any_length(spark, tmp_path, monkeypatch, whole_file):
    monkeypatch.setattr(files, "WHOLE_FILE", whole_file)
    content = random.Random(1).randbytes(300_000)
    for name, data in (("a [1].bin", content), ("b%20{2}.bin", content), ("c.bin", content[:-1] + bytes([content[-1] ^ 1])), ("d.bin", content[1:])):
        (tmp_path / name).write_bytes(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        row, = duplicate_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (row.bytes, row.n_files) == (300_000, 2)
    assert [p.rsplit("/", 1)[1] for p in row.paths] == ["a [1].bin", "b%20{2}.bin"]


def test_files_of_different_lengths_are_not_read(spark, tmp_path):
    for n in (1, 2, 3):
        (tmp_path / f"{n}.bin").write_bytes(b"x" * n)
    assert duplicate_files(spark, str(tmp_path)).inputFiles() == []


def test_csv_ingest_keeps_quoted_newlines_commas_and_quotes(spark, tmp_path):
    # A made-up export: one school name holds a comma, a newline and a doubled quote.
    src = tmp_path / "raw"
    src.mkdir()
    (src / "part.csv").write_text(
        'PERIODO,COLE_NOMBRE_ESTABLECIMIENTO,PUNT_GLOBAL\n'
        '20191,"Colegio ""San José"", sede\nnorte",287\n'
        '20192,Liceo Ñandú ,\n',
        encoding="utf-8",
    )
    out = ingest_sources(spark, {"exams": str(src)}, str(tmp_path / "bronze"), fmt="csv")
    audit = out.first()
    assert (audit["source"], audit["rows_written"], audit["columns"]) == ("exams", 2, 3)
    rows = sorted(spark.read.parquet(str(tmp_path / "bronze" / "exams")).collect(), key=lambda r: r["PERIODO"])
    assert rows[0]["COLE_NOMBRE_ESTABLECIMIENTO"] == 'Colegio "San José", sede\nnorte'
    assert rows[0]["PUNT_GLOBAL"] == "287"
    assert rows[1]["COLE_NOMBRE_ESTABLECIMIENTO"] == "Liceo Ñandú "
    assert rows[1]["PUNT_GLOBAL"] is None
    again = ingest_sources(spark, {"exams": str(src)}, str(tmp_path / "bronze"), fmt="csv").first()
    assert again["rows_written"] == 2


def test_grouping_and_sampling_operators(spark, df):
    assert O.select_columns(df, ["x", "missing"], ["g"]).columns == ["x", "g"]
    assert "grp" in O.rename_columns(df, {"g": "grp", "absent": "x2"}).columns
    typed = O.typed_table(spark, [(1, None)], "a int, b string")
    assert typed.first()["b"] is None
    counts = O.min_support(O.distinct_counts(df, ["g"], ["k"]), "n_k", 2).collect()
    assert [r["g"] for r in counts] == ["a"]
    means = {r["g"]: r["avg_x"] for r in O.column_means(df, ["x"], ["g"]).collect()}
    assert means["a"] == 15.0 and means["c"] == 1000.0
    share = {r["g"]: r["big"] for r in O.conditional_share(df, ["g"], {"big": F.col("x") > 15}).collect()}
    assert share["a"] == pytest.approx(1 / 3)
    sums = {r["g"]: (r["total"], r["big"]) for r in O.conditional_sum(df, ["g"], "x", {"big": F.col("x") > 15}).collect()}
    assert sums["a"] == (30.0, 20.0)
    assert O.distinct_values(df, ["g"]).count() == 4
    trend = O.period_trend(df, "k", {"n": F.count(F.lit(1))}).collect()
    assert [r["k"] for r in trend] == [None, 1, 2, 3, 4, 5]
    top = O.top_groups(df, "g", "x", min_n=2, k=1).collect()
    assert [(r["g"], r["avg"], r["n"]) for r in top] == [("b", 40.0, 2)]
    assert O.random_rows(df, 3).count() == 3
    keys = {(r["g"], r["k"]) for r in O.sample_rows(df, 0.5, key=["g", "k"]).collect()}
    again = {(r["g"], r["k"]) for r in O.sample_rows(df.repartition(3), 0.5, key=["g", "k"]).collect()}
    assert keys == again


def test_feature_operators(spark, df, tmp_path):
    kept_df, kept = M.drop_empty_features(df.withColumn("empty", F.lit(None).cast("double")), ["x", "empty"])
    assert kept == ["x"] and "empty" not in kept_df.columns
    filled = M.impute_median(df, ["x", "k"]).collect()
    assert all(r["x"] is not None and r["k"] is not None for r in filled)
    banded = M.bucketize(df.filter(F.col("x") < 100), "x", [0.0, 25.0, 100.0]).collect()
    assert sorted(r["x_bucket"] for r in banded) == [0.0, 0.0, 1.0, 1.0, 1.0]
    assert M.kmeans(3).getK() == 3 and M.tree_classifier().getMaxDepth() == 3
    assert M.logistic_regression().getMaxIter() == 20 and M.tree_regression().getMaxDepth() == 10
    assert M.mlp_classifier([4, 3, 2]).getLayers() == [4, 3, 2]
    M.cluster_export(df.select("g", "k"), str(tmp_path / "clusters"))
    assert spark.read.parquet(str(tmp_path / "clusters")).count() == len(ROWS)
