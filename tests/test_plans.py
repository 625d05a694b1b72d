"""Physical-plan properties: pruned scans, pushed filters, no Python in the hot path."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from munipanel.functions import half_up_ratio
from munipanel.jobs import common, feeds, layers, questions
from munipanel.plans.analyses import internet_quartile_profile
from munipanel.plans.gold import rollup_access
from munipanel.plans.silver import silver_scores


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_scan_reads_only_used_columns_and_pushes_not_null(spark, small):
    raw = common.raw(spark, small, common.EXAMS)
    plan = plan_text(silver_scores(raw).groupBy("ANO").count())
    assert "COLE_NOMBRE_ESTABLECIMIENTO" not in plan
    assert "IsNotNull(PUNT_GLOBAL)" in plan


def test_flagship_prunes_unused_joins(spark, small):
    plan = plan_text(internet_quartile_profile(common.panel(spark, small)))
    # Only the score rollup and the row-multiplying education join remain.
    assert "NO_DE_ACCESOS" not in plan
    assert "HOGAR" not in plan


@pytest.mark.parametrize(
    "job",
    [
        questions.internet_quartile_profile,
        questions.driver_ranking,
        questions.score_histogram,
        questions.panel_corr_matrix,
        feeds.api_records,
        feeds.forecast_flatten,
    ],
)
def test_no_python_evaluation_in_plans(spark, small, job):
    plan = plan_text(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_panel_rollups_use_hash_aggregation_only(spark, small):
    df = common.panel(spark, small)
    df.write.format("noop").mode("overwrite").save()
    plan = plan_text(df)
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The municipal-grain sides are measured small at run time and broadcast.
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan


def test_means_of_huge_groups_are_exact(spark):
    row = spark.sql("SELECT 250000125L AS s, 2000001L AS n").select(half_up_ratio(F.col("s"), F.col("n"), 2)).first()
    assert row[0] == 125.0


def test_a_speed_that_is_no_number_is_left_out_of_the_mean(spark):
    reports = spark.sql("""
        SELECT '05001' AS COD_MPIO, 2020 AS ANO, 'P' AS PROVEEDOR, 'FIBRA' AS TECNOLOGIA, 'RESIDENCIAL' AS SEGMENTO,
               1L AS NUM_ACCESOS, v AS VELOCIDAD_BAJADA, v AS VELOCIDAD_SUBIDA
        FROM VALUES (double('NaN')), (10.0D) AS t(v)""")
    assert rollup_access(reports).first()["avg_velocidad_bajada"] == 10.0


def test_a_layer_of_another_folder_leaves_the_first_readable(spark, small, tmp_path):
    first = layers.silver_education(spark, small)
    n = first.count()
    other = str(tmp_path)
    spark.read.parquet(f"{small}/school_indicators.parquet").limit(5).write.parquet(f"{other}/school_indicators.parquet")
    layers.silver_education(spark, other)
    assert first.count() == n
