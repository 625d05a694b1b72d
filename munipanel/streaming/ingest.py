"""Incremental ingestion with Structured Streaming.

Both streams read a landing folder of Parquet files as they arrive and handle
each micro-batch with ``foreachBatch``. Every batch writes its output to a
folder named by the batch id with ``mode("overwrite")``: if the job dies after
writing but before the checkpoint commits the batch, the restarted query
replays that batch id and replaces the same folder, so nothing is doubled and
nothing is skipped. Progress (offsets and commits) lives in the checkpoint
folder; the stored tables are the union of their batch folders.

* Forecasts: a flattened step is appended unless its (city, issued, ts) is
  stored from a response received no later. A response that was received first
  but landed late is appended too, and the table is read as the first received
  copy of each step (no watermark, no lateness bound).
* API pages: each batch stores its best copy per sitting; the table is read
  as the newest copy per sitting over all batches (see ``merged_table``), so most batches
  cost a write of their own size.
* Exam arrivals: each batch stores its count and score sum per municipality and year; the
  table is read as the sums over all batches, so a row counts fully however late it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from munipanel.plans import arrivals
from munipanel.sources import api_pages, forecasts
from munipanel.streaming.merged_table import MergedTable

BATCH = "batch_id"
DAY = "issued_day"


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH}={batch_id}"


def _stored(spark: SparkSession, root: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException:
        return None


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _landing(spark: SparkSession, folder: str, glob: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


# ---------------------------------------------------------------- forecasts


def forecast_stream_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    quarantine: str,
    glob: str = "*.parquet",
    max_files: int | None = None,
    schema=None,
) -> DataFrame:
    """Streams forecast responses from ``landing`` into the flattened table at ``table``.

    Returns the stored table (``city, issued, ts, temp_c, rh_pct, wind_ms,
    rain_p``) after all available files are processed.
    """
    if schema is None:
        schema = spark.read.parquet(landing).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = forecasts.first_received(forecasts.forecast_steps(batch)).withColumn(DAY, F.to_date("issued"))
        forecasts.quarantine(batch).write.mode("overwrite").parquet(_batch_dir(quarantine, batch_id))
        stored_schema = T.StructType(
            [*fresh.schema.fields, T.StructField(BATCH, T.LongType())]
        )
        stored = _stored(spark, table, stored_schema)
        if stored is not None:
            # Only the issue days present in this batch can hold a matching key;
            # the filter prunes the stored table to those day partitions. A
            # batch covers a handful of issue days, so the list is short.
            days = [r[0] for r in fresh.select(DAY).distinct().collect()]
            touched = F.col(DAY).isin([d for d in days if d is not None])
            if None in days:
                touched = touched | F.col(DAY).isNull()
            earlier = stored.filter(touched & (F.col(BATCH) != batch_id))
            same_step = [fresh[k].eqNullSafe(earlier[k]) for k in forecasts.FORECAST_KEYS]
            not_later = F.struct(*[earlier[c] for c in forecasts.ARRIVAL]) <= F.struct(*[fresh[c] for c in forecasts.ARRIVAL])
            fresh = fresh.join(earlier, [*same_step, not_later], "left_anti")
        fresh.write.mode("overwrite").partitionBy(DAY).parquet(_batch_dir(table, batch_id))

    _run(_landing(spark, landing, glob, schema, max_files), handle, checkpoint)
    return forecasts.first_received(spark.read.parquet(table)).select(*forecasts.FORECAST_COLUMNS)


# ---------------------------------------------------------------- API pages


def api_records_upsert(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    quarantine: str,
    glob: str = "*.parquet",
    max_files: int | None = None,
    schema=None,
) -> DataFrame:
    """Streams fetched pages from ``landing`` and merges them by sitting into ``table``.

    The newest fetch of each sitting wins (ties: larger page id), whatever the
    batch boundaries, and replaying a batch changes nothing. Returns the
    merged record table.
    """
    if schema is None:
        schema = spark.read.parquet(landing).schema
    stored = _best_copies(spark, table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        api_pages.quarantine(batch).write.mode("overwrite").parquet(_batch_dir(quarantine, batch_id))
        stored.add(api_pages.clean_records(api_pages.page_records(batch)).select(*stored.schema.names), batch_id)

    _run(_landing(spark, landing, glob, schema, max_files), handle, checkpoint)
    return stored.read().select(*api_pages.RECORD_COLUMNS)


def _best_copies(spark: SparkSession, table: str) -> MergedTable:
    pages = spark.createDataFrame([], "page_id long, fetched_at timestamp, http_status int, body string")
    schema = api_pages.latest_per_sitting(api_pages.clean_records(api_pages.page_records(pages)), keep_fetch=True).schema
    return MergedTable(spark, table, schema, lambda rows: api_pages.latest_per_sitting(rows, keep_fetch=True))


# ---------------------------------------------------------------- exam arrivals


def score_rollup_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    glob: str = "*.parquet",
    max_files: int | None = None,
    schema=None,
) -> DataFrame:
    """Streams exam rows from ``landing`` into students and mean score per municipality and year.

    No year ever closes, and neither the order of files nor a replayed batch
    changes the result.
    """
    if schema is None:
        schema = spark.read.parquet(landing).schema
    stored = MergedTable(spark, table, arrivals.score_sums(spark.createDataFrame([], schema)).schema, arrivals.added_sums)
    _run(
        _landing(spark, landing, glob, schema, max_files),
        lambda batch, batch_id: stored.add(arrivals.score_sums(batch), batch_id),
        checkpoint,
    )
    return arrivals.mean_scores(stored.read())
