"""Layer jobs: raw to bronze, bronze to silver, silver to gold, with their audits.

Each job reads the raw tables of a source folder and writes its layer under
the session's shared folder (see ``munipanel.session``), replacing the
previous copy made from the same source folder. The returned DataFrame is the table as read back, so a caller
sees exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munipanel.jobs import common
from munipanel.operators.profiling import filter_funnel
from munipanel.plans import silver as S
from munipanel.plans.explore import per_year_check
from munipanel.plans.gold import PANEL_COLUMNS
from munipanel.session import folder_tag, job_path, table_path
from munipanel.sources.files import duplicate_files as files_duplicates
from munipanel.sources.files import (
    ingest_sources,
    parquet_scan,
    parquet_sink,
    partitioned_sink,
)

def _write_and_read_back(
    spark: SparkSession, df: DataFrame, path: str, by: list[str] | None
) -> DataFrame:
    if by:
        partitioned_sink(df, path, by)
    else:
        parquet_sink(df, path)
    return parquet_scan(spark, path, schema=df.schema).select(*df.columns)


def _report(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Keeps a small audit table (funnel, read-back check) next to the layer."""
    parquet_sink(df, job_path(spark, "reports", name), single_file=True)


# ---------------------------------------------------------------- bronze


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Copies the four raw registry sources unchanged into the bronze layer.

    One row per source: ``source, rows_written, columns`` counted on the copy.
    """
    return _ingest(spark, folder).select("source", "rows_written", "columns")


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: rows and columns written, files, sizes in MiB, ratio and seconds."""
    out = _ingest(spark, folder)
    return out.select(
        F.col("source").alias("dataset"),
        F.col("rows_written").alias("n_rows"),
        F.col("columns").alias("n_cols"),
        "n_files",
        "source_mb",
        "target_mb",
        F.try_divide(F.col("source_mb"), F.when(F.col("target_mb") > 0, F.col("target_mb"))).alias("ratio"),
        "seconds",
    )


def _ingest(spark: SparkSession, folder: str) -> DataFrame:
    sources = {name: table_path(folder, name) for name in common.REGISTRY_SOURCES}
    return ingest_sources(spark, sources, job_path(spark, "bronze", folder_tag(folder)), fmt="parquet")


# ---------------------------------------------------------------- silver


def silver_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Writes silver exam sittings partitioned by year and returns them as read back."""
    raw = common.raw(spark, folder, common.EXAMS)
    path = job_path(spark, "silver", folder_tag(folder), common.EXAMS)
    table = _write_and_read_back(spark, S.silver_scores(raw), path, ["ANO"])
    _report(spark, "scores_by_year", per_year_check(table, "PUNT_GLOBAL"))
    return table.select(*S.SCORE_COLUMNS)


def verify_scores_write(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and mean global score (1 dp) per year of the silver exam table as written."""
    table = silver_scores(spark, folder)
    return per_year_check(table, "PUNT_GLOBAL", 1)


def silver_access(spark: SparkSession, folder: str) -> DataFrame:
    """Writes silver access reports partitioned by year and returns them as read back."""
    typed = S.typed_access(common.raw(spark, folder, common.ACCESS))
    _report(spark, "access_funnel", filter_funnel(typed, S.access_rules()))
    path = job_path(spark, "silver", folder_tag(folder), common.ACCESS)
    table = _write_and_read_back(spark, S.silver_access(common.raw(spark, folder, common.ACCESS)), path, ["ANO"])
    check = table.groupBy("ANO").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("COD_MPIO").alias("n_mpio")
    )
    _report(spark, "access_by_year", check)
    return table.select(*S.ACCESS_COLUMNS)


def silver_welfare(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the welfare profile (one row per municipality) and returns it as read back."""
    raw = common.raw(spark, folder, common.PEOPLE)
    _report(spark, "welfare_funnel", filter_funnel(S.typed_people(raw), S.welfare_rules()))
    path = job_path(spark, "silver", folder_tag(folder), common.PEOPLE)
    table = _write_and_read_back(spark, S.silver_welfare(raw), path, None)
    dupes = table.groupBy("COD_MPIO").count().filter(F.col("count") > 1)
    _report(spark, "welfare_repeated_keys", dupes)
    return table


def silver_education(spark: SparkSession, folder: str) -> DataFrame:
    """Writes typed school indicators partitioned by year and returns them as read back."""
    raw = common.raw(spark, folder, common.SCHOOLS)
    _report(spark, "education_funnel", filter_funnel(S.typed_education(raw), S.education_rules()))
    path = job_path(spark, "silver", folder_tag(folder), common.SCHOOLS)
    table = _write_and_read_back(spark, S.silver_education(raw), path, ["ANO"])
    _report(spark, "education_rows", table.agg(F.count(F.lit(1)).alias("n")))
    return table.select(*[c for c in S.EDUCATION_COLUMNS if c in table.columns])


def education_header_slugs(spark: SparkSession, folder: str) -> DataFrame:
    """Each school-indicator header with its ASCII slug and whether it collides."""
    headers = common.raw(spark, folder, common.SCHOOLS).columns
    schema = "position int, raw_name string, slug string, collides boolean"
    return spark.createDataFrame(S.header_slugs(headers), schema)


# ---------------------------------------------------------------- gold


def gold_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the municipality-by-year panel partitioned by year and returns it as read back."""
    path = job_path(spark, "gold", folder_tag(folder), "panel")
    table = _write_and_read_back(spark, common.panel(spark, folder), path, ["ANO"])
    _report(spark, "panel_by_year", table.groupBy("ANO").count())
    return table.select(*PANEL_COLUMNS)


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-identical files among the source folder's table files, reported only."""
    return files_duplicates(spark, folder, "*.parquet")


# ---------------------------------------------------------------- funnels and profiles


def scores_filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    raw = common.raw(spark, folder, common.EXAMS)
    return filter_funnel(raw, S.score_rules(raw))


def access_filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return filter_funnel(S.typed_access(common.raw(spark, folder, common.ACCESS)), S.access_rules())


def welfare_filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return filter_funnel(S.typed_people(common.raw(spark, folder, common.PEOPLE)), S.welfare_rules())


def education_filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return filter_funnel(S.typed_education(common.raw(spark, folder, common.SCHOOLS)), S.education_rules())
