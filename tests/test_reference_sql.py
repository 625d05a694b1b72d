"""Each job against its reference SQL on the same tables (DuckDB)."""

from __future__ import annotations

import os

import pytest

from munipanel.jobs import feeds, layers, models, questions
from munipanel.plans.reference_sql import reference_queries
from tests.compare import assert_same_rows
from tests.conftest import duck

JOBS = {
    "silver_scores": layers.silver_scores,
    "silver_access": layers.silver_access,
    "silver_welfare": layers.silver_welfare,
    "silver_education": layers.silver_education,
    "gold_panel": layers.gold_panel,
    "verify_scores_write": layers.verify_scores_write,
    "scores_filter_funnel": layers.scores_filter_funnel,
    "access_filter_funnel": layers.access_filter_funnel,
    "welfare_filter_funnel": layers.welfare_filter_funnel,
    "education_filter_funnel": layers.education_filter_funnel,
    "internet_quartile_profile": questions.internet_quartile_profile,
    "panel_describe": questions.panel_describe,
    "access_duplicate_profile": questions.access_duplicate_profile,
    "score_band_counts": questions.score_band_counts,
    "internet_flag_counts": questions.internet_flag_counts,
    "department_score_top": questions.department_score_top,
    "access_yearly_totals": questions.access_yearly_totals,
    "welfare_group_mix": questions.welfare_group_mix,
    "coverage_trend": questions.coverage_trend,
    "digital_gap_trend": questions.digital_gap_trend,
    "privation_scatter": questions.privation_scatter,
    "api_records": feeds.api_records,
    "api_records_upsert": feeds.api_records_upsert,
    "forecast_flatten": feeds.forecast_flatten,
    "forecast_stream_ingest": feeds.forecast_stream_ingest,
    "duplicate_pages": feeds.duplicate_pages,
    "staff_null_profile": questions.staff_null_profile,
    "exam_repeat_profile": questions.exam_repeat_profile,
    "stratum_area_scores": questions.stratum_area_scores,
    "rural_urban_pivot": questions.rural_urban_pivot,
    "access_restatements": questions.access_restatements,
    "api_score_revisions": feeds.api_score_revisions,
    "rural_urban_by_quartile": questions.rural_urban_by_quartile,
    "poverty_within_quartiles": questions.poverty_within_quartiles,
    "internet_extremes_contrast": questions.internet_extremes_contrast,
    "driver_ranking": questions.driver_ranking,
    "coverage_connectivity": questions.coverage_connectivity,
    "connectivity_anomalies": questions.connectivity_anomalies,
    "anomaly_contrast": questions.anomaly_contrast,
    "anomaly_hotspots": questions.anomaly_hotspots,
    "deprivation_quintiles": questions.deprivation_quintiles,
    "speed_quartiles": questions.speed_quartiles,
    "rural_urban_gap_by_year": questions.rural_urban_gap_by_year,
    "top_bottom_municipalities": questions.top_bottom_municipalities,
    "department_ranking_latest": questions.department_ranking_latest,
    "panel_corr_matrix": questions.panel_corr_matrix,
    "computer_effect_by_subject": questions.computer_effect_by_subject,
    "internet_zone_scores": questions.internet_zone_scores,
    "technology_share": questions.technology_share,
    "forecast_city_summary": feeds.forecast_city_summary,
    "rain_ranking": feeds.rain_ranking,
    "forecast_daily": feeds.forecast_daily,
    "forecast_hourly": feeds.forecast_hourly,
    "api_department_top": feeds.api_department_top,
    "api_school_type_scores": feeds.api_school_type_scores,
    "api_stratum_scores": feeds.api_stratum_scores,
    "api_students_per_period": feeds.api_students_per_period,
    "access_null_profile": questions.access_null_profile,
    "score_histogram": questions.score_histogram,
    "staff_duplicate_profile": questions.staff_duplicate_profile,
    "staff_prepare": models.staff_prepare,
    "staff_satisfaction_buckets": models.staff_satisfaction_buckets,
    "education_header_slugs": layers.education_header_slugs,
    "panel_coverage_gaps": questions.panel_coverage_gaps,
}


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, small, name):
    got = JOBS[name](spark, small).collect()
    want = duck(small).sql(reference_queries()[name]).fetchall()
    assert_same_rows(got, want)


@pytest.mark.parametrize(
    "name",
    ["gold_panel", "internet_quartile_profile", "driver_ranking", "anomaly_contrast", "api_records", "forecast_flatten"],
)
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the scale folders")
    got = JOBS[name](spark, odd).collect()
    want = duck(odd).sql(reference_queries()[name]).fetchall()
    assert_same_rows(got, want)
