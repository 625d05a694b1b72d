"""Laws of the model jobs: metric ranges, disjoint splits, exact reload, cluster numbering."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from munipanel.jobs import models
from munipanel.ml.students import n_weights


def test_linear_grid_choice_and_zero_penalty(spark, small):
    rows = models.linear_grid(spark, small).collect()
    assert len(rows) == 12 and sum(r["chosen"] for r in rows) == 1
    zero = [r["test_r2"] for r in rows if r["reg_param"] == 0.0]
    assert max(zero) - min(zero) < 1e-6
    best = max(r["test_r2"] for r in rows)
    assert [r for r in rows if r["chosen"]][0]["test_r2"] == best


def test_tree_grid_train_fit_grows_with_depth(spark, small):
    rows = models.tree_grid(spark, small).collect()
    assert len(rows) == 15 and sum(r["chosen"] for r in rows) == 1
    for leaf in (1, 5, 10):
        fits = [r["train_r2"] for r in sorted(rows, key=lambda r: r["max_depth"]) if r["min_leaf"] == leaf]
        assert all(b >= a - 1e-9 for a, b in zip(fits, fits[1:]))


def test_model_store_roundtrip_is_identical(spark, small):
    rows = models.model_store_roundtrip(spark, small).collect()
    assert rows and all(r["same"] for r in rows)


def test_predictions_agree_with_errors_and_metrics(spark, small):
    pred = models.predict_with_error(spark, small).collect()
    for r in pred:
        err = Decimal(repr(abs(r["actual"] - r["prediction"]))).quantize(Decimal("0.1"), ROUND_HALF_UP)
        assert r["abs_error"] == float(err)
    m = models.regression_metrics_job(spark, small).first()
    assert m["n"] == len(pred)
    assert m["rmse"] == pytest.approx(math.sqrt(m["mse"]))


def test_feature_report_fills_every_kept_feature(spark, small):
    report = models.regression_feature_report(spark, small).collect()
    assert [r["position"] for r in report] == list(range(1, 13))
    sm = models._score_models(spark, small)
    prepared = sm.report.prepared
    nulls = prepared.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in sm.report.kept]).first()
    assert all(v == 0 for v in nulls)


def test_kmeans_sweep_and_chosen_clustering(spark, small):
    sweep = models.kmeans_sweep(spark, small).collect()
    assert [r["k"] for r in sweep] == list(range(2, 9))
    assert sum(r["chosen"] for r in sweep) == 1
    assert all(-1 <= r["silhouette"] <= 1 and r["wcss"] >= 0 for r in sweep)
    chosen = [r for r in sweep if r["chosen"]][0]
    sil = models.cluster_silhouette(spark, small).first()
    assert sil["k"] == chosen["k"]
    assert sil["silhouette"] == pytest.approx(chosen["silhouette"])
    assigned = models.municipal_clustering(spark, small)
    sizes = {r["cluster"]: r["count"] for r in assigned.groupBy("cluster").count().collect()}
    assert sorted(sizes) == list(range(chosen["k"]))
    centroids = [r["c_avg_punt_global"] for r in models.cluster_centroids(spark, small).collect()]
    assert centroids == sorted(centroids)


def test_staff_preparation(spark, small):
    rows = models.staff_prepare(spark, small).collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert all(r["edad"] is not None and r["salario"] is not None and r["dept"] is not None for r in rows)


def test_clustering_passes_over_staff_carry_no_earlier_steps(spark, small):
    """Each task of a pass reports the metrics of every step behind its input to the driver."""
    scaled = models._staff_scaled(spark, small)
    assert scaled.count() > 0
    assert b"ShuffledRowRDD" not in scaled.rdd.toDebugString()


def test_staff_classifiers(spark, small):
    auc = {r["model"]: r for r in models.staff_binary_auc(spark, small).collect()}
    assert set(auc) == {"tree", "logistic"}
    for r in auc.values():
        assert 0 <= r["auc_roc"] <= 1 and 0 <= r["auc_pr"] <= 1 and 0 <= r["accuracy"] <= 1
    tree = models.staff_attrition_tree(spark, small).collect()
    assert all((r["prediction"] == 1.0) == (r["prob_1"] > 0.5) for r in tree)


def test_student_sample_split_shares(spark, small):
    rows = models.student_sample_split(spark, small).collect()
    n = len(rows)
    sample = sum(r["in_sample"] for r in rows) / n
    train = sum(r["split"] == "train" for r in rows) / n
    assert abs(sample - 0.1) <= 3 * math.sqrt(0.09 / n)
    assert abs(train - 0.8) <= 3 * math.sqrt(0.16 / n)


def test_mlp_weight_count():
    assert n_weights([76, 32, 3]) == 77 * 32 + 33 * 3


def test_saved_model_scores_rows_with_gaps(spark, small):
    sm = models._score_models(spark, small)
    gaps = sm.test_rows().withColumns({c: F.lit(None).cast("double") for c in sm.report.kept})
    filled = sm.test_rows().withColumns({c: F.lit(sm.report.medians[c]).cast("double") for c in sm.report.kept})
    saved = models._saved_chosen(spark, small)
    got, want = ([r[0] for r in saved.transform(x).select("prediction").collect()] for x in (gaps, filled))
    assert got and got == want and not any(map(math.isnan, got))


def test_fits_of_another_folder_are_released(spark, small, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/t.parquet")
    kept = models._cached(spark, small, "kept", lambda: spark.range(5).persist())
    assert models._cached(spark, small, "kept", lambda: None) is kept and kept.is_cached
    assert models._cached(spark, str(tmp_path), "other", lambda: 1) == 1
    assert not kept.storageLevel.useMemory
    assert not [key for key in models._CACHE if key[1] == small]
