"""Loading the raw tables of a source folder and building the layers in one plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from munipanel.plans.gold import gold_panel
from munipanel.plans.silver import silver_access, silver_education, silver_scores, silver_welfare
from munipanel.session import shared_root, table_path

EXAMS = "exam_results"
ARRIVALS = "exam_arrivals"
ACCESS = "access_reports"
PEOPLE = "registry_people"
SCHOOLS = "school_indicators"
API_PAGES = "exam_api_pages"
WEATHER = "weather_payloads"
STAFF = "staff_records"

REGISTRY_SOURCES = [EXAMS, ACCESS, PEOPLE, SCHOOLS]


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The raw table ``name`` of a source folder (one Parquet copy per source)."""
    return spark.read.parquet(table_path(folder, name))


def scores(spark: SparkSession, folder: str) -> DataFrame:
    return silver_scores(raw(spark, folder, EXAMS))


def access(spark: SparkSession, folder: str) -> DataFrame:
    return silver_access(raw(spark, folder, ACCESS))


def welfare(spark: SparkSession, folder: str) -> DataFrame:
    return silver_welfare(raw(spark, folder, PEOPLE))


def education(spark: SparkSession, folder: str) -> DataFrame:
    return silver_education(raw(spark, folder, SCHOOLS))


def panel(spark: SparkSession, folder: str) -> DataFrame:
    """The gold panel built from the raw tables as one lazy plan."""
    return gold_panel(
        scores(spark, folder),
        access(spark, folder),
        education(spark, folder),
        welfare(spark, folder),
    )


def source_state(spark: SparkSession, folder: str) -> int:
    """A number that changes when a file of ``folder`` is added, removed or replaced."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return hash(tuple(sorted(map(tuple, files.select("path", "length", "modificationTime").collect()))))


_PANELS: dict[tuple[str, str], tuple[int, DataFrame]] = {}


def panel_table(spark: SparkSession, folder: str) -> DataFrame:
    """The gold panel, computed once per application and state of the folder's files, and checkpointed.

    Analyses run several passes over the panel (quantile cuts, correlations,
    the grouping itself). A reliable checkpoint in the shared folder means the
    raw exam and access tables are scanned once, the passes read the small
    municipal-grain panel, and a lost executor costs a re-read of the
    checkpoint files rather than a recomputation from the raw tables.
    """
    key = (spark.sparkContext.applicationId, folder.rstrip("/"))
    state = source_state(spark, folder)
    if key not in _PANELS or _PANELS[key][0] != state:
        shared_root(spark)
        _PANELS[key] = state, panel(spark, folder).checkpoint(eager=True)
    return _PANELS[key][1]
