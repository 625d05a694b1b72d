"""Jobs over fetched API pages, landing exam rows and weather forecast payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from munipanel.jobs import common
from munipanel.plans import arrivals
from munipanel.plans import feeds as P
from munipanel.session import folder_tag, job_path, table_path
from munipanel.sources import api_pages, forecasts
from munipanel.sources.files import parquet_sink
from munipanel.streaming import ingest

RECORDS_VIEW = "api_records"
FORECAST_VIEW = "forecast_steps"


# Version of the stored stream tables and their progress. Raise it when the
# parsing or merge rules change, so a deployment starts new state instead of
# resuming tables built by the old rules.
STREAM_STATE_VERSION = "v3"


def _stream(spark: SparkSession, name: str, folder: str) -> tuple[str, dict]:
    """Where the stream over a table keeps its state, and the arguments that say what it reads.

    State is kept per source folder. Files that are added to a table's own folder go on with it.
    A stream passes over paths that it has read, so a table that is a single file has its
    state kept by that file's size and time as well: once the file is replaced, the stream begins anew.
    """
    path = table_path(folder, name)
    table = spark.read.parquet(path)
    files, state = table.inputFiles(), ""
    where = {"landing": path, "glob": "*.parquet", "schema": table.schema}
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        where |= {"landing": folder, "glob": f"{name}.parquet"}
        state = str(spark.read.format("binaryFile").load(path).select("length", "modificationTime").first())
    return job_path(spark, "streams", name, STREAM_STATE_VERSION, folder_tag(folder + state)), where


# ---------------------------------------------------------------- API pages


def records(spark: SparkSession, folder: str) -> DataFrame:
    return api_pages.api_records(common.raw(spark, folder, common.API_PAGES))


def api_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed exam records from the fetched pages, written, quarantined and exposed as a view."""
    pages = common.raw(spark, folder, common.API_PAGES)
    parquet_sink(api_pages.quarantine(pages), job_path(spark, "api", folder_tag(folder), "quarantine"))
    path = job_path(spark, "api", folder_tag(folder), "records")
    parquet_sink(api_pages.api_records(pages), path)
    table = spark.read.parquet(path).select(*api_pages.RECORD_COLUMNS)
    table.createOrReplaceTempView(RECORDS_VIEW)
    return table


def api_records_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Pages streamed in fetch order and merged by sitting; resumable from its checkpoint."""
    root, where = _stream(spark, common.API_PAGES, folder)
    return ingest.api_records_upsert(
        spark, **where, table=f"{root}/table", checkpoint=f"{root}/checkpoint", quarantine=f"{root}/quarantine"
    )


def api_score_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return api_pages.score_revisions(common.raw(spark, folder, common.API_PAGES))


def duplicate_pages(spark: SparkSession, folder: str) -> DataFrame:
    return api_pages.duplicate_pages(common.raw(spark, folder, common.API_PAGES))


def api_department_top(spark: SparkSession, folder: str) -> DataFrame:
    return P.api_department_top(records(spark, folder))


def api_school_type_scores(spark: SparkSession, folder: str) -> DataFrame:
    return P.api_school_type_scores(records(spark, folder))


def api_stratum_scores(spark: SparkSession, folder: str) -> DataFrame:
    return P.api_stratum_scores(records(spark, folder))


def api_students_per_period(spark: SparkSession, folder: str) -> DataFrame:
    return P.api_students_per_period(records(spark, folder))


# ---------------------------------------------------------------- landing exam rows


def score_rollup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Students and mean score per municipality and year, kept current while exam rows land."""
    root, where = _stream(spark, common.ARRIVALS, folder)
    return ingest.score_rollup_stream(spark, **where, table=f"{root}/table", checkpoint=f"{root}/checkpoint")


def late_exam_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per exam period, what an incremental load that closes each period would miss."""
    return arrivals.late_exam_rows(common.raw(spark, folder, common.ARRIVALS))


# ---------------------------------------------------------------- forecasts


def steps(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.forecast_flatten(common.raw(spark, folder, common.WEATHER))


def forecast_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened forecast rows, with unusable payloads quarantined and a named view."""
    payloads = common.raw(spark, folder, common.WEATHER)
    parquet_sink(forecasts.quarantine(payloads), job_path(spark, "forecast", "quarantine"))
    flat = forecasts.forecast_flatten(payloads)
    flat.createOrReplaceTempView(FORECAST_VIEW)
    return flat


def forecast_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast payloads streamed into the flattened table; resumable from its checkpoint."""
    root, where = _stream(spark, common.WEATHER, folder)
    return ingest.forecast_stream_ingest(
        spark, **where, table=f"{root}/table", checkpoint=f"{root}/checkpoint", quarantine=f"{root}/quarantine"
    )


def forecast_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.forecast_city_summary(steps(spark, folder))


def rain_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return P.rain_ranking(steps(spark, folder))


def forecast_daily(spark: SparkSession, folder: str) -> DataFrame:
    return P.forecast_daily(steps(spark, folder))


def forecast_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return P.forecast_hourly(steps(spark, folder))
