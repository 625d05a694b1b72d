"""Analysis jobs: each reads the raw tables of a folder and returns one result frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munipanel.jobs import common
from munipanel.operators.profiling import describe_columns, duplicate_profile, null_profile
from munipanel.plans import analyses as A
from munipanel.plans import explore as E
from munipanel.plans import background, within
from munipanel.plans.silver import typed_access

# ---------------------------------------------------------------- panel questions


def internet_quartile_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.internet_quartile_profile(common.panel_table(spark, folder))


def rural_urban_by_quartile(spark: SparkSession, folder: str) -> DataFrame:
    return A.rural_urban_by_quartile(common.panel_table(spark, folder))


def rural_urban_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return A.rural_urban_pivot(common.panel_table(spark, folder))


def poverty_within_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.poverty_within_quartiles(common.panel_table(spark, folder))


def internet_extremes_contrast(spark: SparkSession, folder: str) -> DataFrame:
    return A.internet_extremes_contrast(common.panel_table(spark, folder))


def driver_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return A.driver_ranking(common.panel_table(spark, folder))


def coverage_connectivity(spark: SparkSession, folder: str) -> DataFrame:
    return A.coverage_connectivity(common.panel_table(spark, folder))


def connectivity_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return A.connectivity_anomalies(common.panel_table(spark, folder))


def anomaly_contrast(spark: SparkSession, folder: str) -> DataFrame:
    return A.anomaly_contrast(common.panel_table(spark, folder))


def anomaly_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return A.anomaly_hotspots(common.panel_table(spark, folder))


def deprivation_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.deprivation_quintiles(common.panel_table(spark, folder))


def speed_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.speed_quartiles(common.panel_table(spark, folder))


def rural_urban_gap_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.rural_urban_gap_by_year(common.panel_table(spark, folder))


def digital_gap_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.digital_gap_trend(common.panel_table(spark, folder))


def top_bottom_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_bottom_municipalities(common.panel_table(spark, folder))


def department_ranking_latest(spark: SparkSession, folder: str) -> DataFrame:
    return A.department_ranking_latest(common.panel_table(spark, folder))


def panel_corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return A.corr_matrix(common.panel_table(spark, folder))


def panel_describe(spark: SparkSession, folder: str) -> DataFrame:
    return describe_columns(common.panel_table(spark, folder), A.DESCRIBED)


def panel_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return A.panel_coverage_gaps(common.panel_table(spark, folder))


def privation_scatter(spark: SparkSession, folder: str) -> DataFrame:
    return A.privation_scatter(common.panel_table(spark, folder))


# ---------------------------------------------------------------- student, report and registry level


def computer_effect_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    return E.computer_effect_by_subject(common.scores(spark, folder))


def stratum_area_scores(spark: SparkSession, folder: str) -> DataFrame:
    return E.stratum_area_scores(common.scores(spark, folder))


def exam_repeat_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repetition among raw exam sittings (the silver layer keeps repeats)."""
    return duplicate_profile(common.raw(spark, folder, common.EXAMS))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return E.score_histogram(common.scores(spark, folder))


def department_score_top(spark: SparkSession, folder: str) -> DataFrame:
    return E.department_score_top(common.scores(spark, folder))


def internet_zone_scores(spark: SparkSession, folder: str) -> DataFrame:
    return E.internet_zone_scores(common.scores(spark, folder))


def internet_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return E.internet_flag_counts(common.scores(spark, folder))


def score_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    return E.score_band_counts(common.scores(spark, folder))


def access_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return E.access_yearly_totals(common.access(spark, folder))


def technology_share(spark: SparkSession, folder: str) -> DataFrame:
    return E.technology_share(common.access(spark, folder))


def welfare_group_mix(spark: SparkSession, folder: str) -> DataFrame:
    return E.welfare_group_mix(common.welfare(spark, folder))


def coverage_trend(spark: SparkSession, folder: str) -> DataFrame:
    return E.coverage_trend(common.education(spark, folder))


def access_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return E.access_restatements(typed_access(common.raw(spark, folder, common.ACCESS)))


def access_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return null_profile(typed_access(common.raw(spark, folder, common.ACCESS)))


def access_duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_profile(common.raw(spark, folder, common.ACCESS))


def staff_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return null_profile(common.raw(spark, folder, common.STAFF))


def staff_duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition over all staff columns and over all columns except the id."""
    staff = common.raw(spark, folder, common.STAFF)
    everything = duplicate_profile(staff).select(F.lit("all_columns").alias("scope"), "*")
    no_id = duplicate_profile(staff, [c for c in staff.columns if c != "id"]).select(
        F.lit("without_id").alias("scope"), "*"
    )
    return everything.unionByName(no_id)


# ---------------------------------------------------------------- within municipalities


def internet_effect_within(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a municipality's scores rise with its own household internet share, beside the plain correlation."""
    return within.internet_effect_within(common.scores(spark, folder))


def school_spread(spark: SparkSession, folder: str) -> DataFrame:
    """How far the schools of each municipality and year lie apart in mean score."""
    return within.school_spread(common.raw(spark, folder, common.EXAMS))


# ---------------------------------------------------------------- years and household background


def municipality_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """First and last mean score and internet share of each municipality, with yearly trends."""
    return background.municipality_trajectory(common.scores(spark, folder))


def pandemic_gap_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Whether scores since 2020 changed more where fewer households had internet."""
    return background.pandemic_gap_shift(common.scores(spark, folder))


def rural_gap_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """What household background explains of each year's urban-rural score gap."""
    return background.rural_gap_decomposition(common.scores(spark, folder))


def school_value_added(spark: SparkSession, folder: str) -> DataFrame:
    """Schools against students of equal background elsewhere."""
    return background.school_value_added(common.raw(spark, folder, common.EXAMS))


def household_poverty(spark: SparkSession, folder: str) -> DataFrame:
    """Households with many deprivations at once, per municipality."""
    return background.household_poverty(common.raw(spark, folder, common.PEOPLE))
