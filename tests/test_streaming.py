"""Stream ingests: batch boundaries, restarts and replayed batches do not change the result."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from munipanel.sources import api_pages, forecasts
from munipanel.streaming import ingest
from tests.compare import assert_same_rows


def land_in_parts(src: str, order: str, parts: int) -> tuple[str, list[str]]:
    """Copies a table into a new landing folder as ``parts`` files in ``order`` order.

    Returns the folder and the file paths; files get increasing modification
    times so the stream sees them in arrival order.
    """
    table = pq.read_table(src).sort_by(order)
    folder = tempfile.mkdtemp(prefix="landing-")
    staged = tempfile.mkdtemp(prefix="staged-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return folder, paths


def arrive(path: str, folder: str, when: int) -> None:
    target = os.path.join(folder, os.path.basename(path))
    os.replace(path, target)
    os.utime(target, (when, when))


def run_forecast(spark, folder, root, schema):
    return ingest.forecast_stream_ingest(
        spark, folder, f"{root}/table", f"{root}/checkpoint", f"{root}/quarantine", schema=schema
    )


def test_forecast_stream_survives_restart_and_replay(spark, small):
    src = os.path.join(small, "weather_payloads.parquet")
    schema = spark.read.parquet(src).schema
    folder, parts = land_in_parts(src, "received_at", 4)
    root = tempfile.mkdtemp(prefix="forecast-stream-")
    arrive(parts[0], folder, 1_000_000)
    arrive(parts[1], folder, 1_000_010)
    run_forecast(spark, folder, root, schema).collect()
    # A stop after the writes but before the commit: the last batch is replayed.
    commits = os.path.join(root, "checkpoint", "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    arrive(parts[2], folder, 1_000_020)
    arrive(parts[3], folder, 1_000_030)
    got = run_forecast(spark, folder, root, schema).collect()
    want = forecasts.forecast_flatten(spark.read.parquet(src)).collect()
    assert_same_rows(got, want)
    again = run_forecast(spark, folder, root, schema).collect()
    assert_same_rows(again, want)


def test_api_upsert_matches_batch_whatever_the_boundaries(spark, small):
    src = os.path.join(small, "exam_api_pages.parquet")
    schema = spark.read.parquet(src).schema
    folder, parts = land_in_parts(src, "fetched_at", 3)
    root = tempfile.mkdtemp(prefix="api-stream-")
    for i, p in enumerate(parts):
        arrive(p, folder, 2_000_000 + 10 * i)
        got = ingest.api_records_upsert(
            spark, folder, f"{root}/table", f"{root}/checkpoint", f"{root}/quarantine", schema=schema
        ).collect()
    want = api_pages.api_records(spark.read.parquet(src)).collect()
    assert_same_rows(got, want)


def test_quarantine_keeps_unusable_pages(spark):
    # Made-up pages for the test: one good, one rate-limited, one truncated body.
    rows = [
        (1, 0, "2026-02-01 00:00:00", 200, '[{"estu_consecutivo": " sb1 ", "periodo": "20191", "punt_global": "250"}]'),
        (2, 50, "2026-02-01 00:00:01", 429, '{"error": "rate limited"}'),
        (3, 100, "2026-02-01 00:00:02", 200, '[{"estu_consecutivo": "sb2"'),
    ]
    df = spark.createDataFrame(rows, "page_id long, request_offset long, fetched_at string, http_status int, body string")
    df = df.withColumn("fetched_at", df["fetched_at"].cast("timestamp"))
    bad = {r["page_id"]: r["reason"] for r in api_pages.quarantine(df).collect()}
    assert bad == {2: "http_429", 3: "unparseable"}
    recs = api_pages.api_records(df).collect()
    assert [(r["estu_consecutivo"], r["ANO"], r["punt_global"]) for r in recs] == [("SB1", 2019, 250)]


def test_first_received_forecast_wins_when_it_lands_last(spark, small):
    src = os.path.join(small, "weather_payloads.parquet")
    schema = spark.read.parquet(src).schema
    folder, parts = land_in_parts(src, "received_at", 3)
    root = tempfile.mkdtemp(prefix="late-forecast-")
    for i, path in enumerate(reversed(parts)):
        arrive(path, folder, 3_000_000 + 10 * i)
        got = run_forecast(spark, folder, root, schema).collect()
    assert_same_rows(got, forecasts.forecast_flatten(spark.read.parquet(src)).collect())


def test_late_forecast_replaces_a_later_one(spark):
    # Made-up responses for the test: the one received first lands in the second run.
    def response(fetch_id, received, temp):
        step = f'{{"at": "2026-01-01 03:00:00", "temp_c": {temp}, "rh_pct": 50, "wind_ms": 1.0, "rain_p": 0.0}}'
        payload = f'{{"place": "X", "issued": "2026-01-01 00:00:00", "steps": [{step}]}}'
        return spark.sql(f"SELECT {fetch_id}L AS fetch_id, timestamp'{received}' AS received_at, '{payload}' AS payload")

    folder, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="late-forecast-")
    for row, temp in ((response(2, "2026-01-02", 20.0), 20.0), (response(1, "2026-01-01", 10.0), 10.0)):
        row.write.mode("append").parquet(folder)
        assert [r["temp_c"] for r in run_forecast(spark, folder, root, row.schema).collect()] == [temp]


def test_text_after_the_closing_bracket_spoils_a_page(spark):
    # Made-up pages for the test.
    good = '[{"estu_consecutivo": "a", "periodo": "20191", "punt_global": "250"}]'
    df = spark.createDataFrame([(1, 200, good + " trailing"), (2, 200, "\n" + good + " \n")], "page_id long, http_status int, body string")
    df = df.selectExpr("*", "timestamp'2026-02-01' AS fetched_at")
    assert [r["page_id"] for r in api_pages.quarantine(df).collect()] == [1]
    assert api_pages.api_records(df).count() == 1
