"""Exam rows as they land: running scores whatever the batches, and late rows per period."""

from __future__ import annotations

import os
import random
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from munipanel.jobs import feeds
from munipanel.plans.arrivals import LATE_EXAM_ROWS_SQL, SCORE_ROLLUP_SQL, late_exam_rows
from munipanel.streaming import ingest, merged_table
from munipanel.streaming.merged_table import MergedTable
from tests.conftest import data_dir
from tests.test_streaming import arrive, land_in_parts

COLUMNS = "arrival_id long, arrived_at timestamp_ntz, PERIODO string, ESTU_CONSECUTIVO string, COLE_COD_MCPIO_UBICACION string, PUNT_GLOBAL string"


def by_sql(folder, query):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW exam_arrivals AS SELECT * FROM read_parquet('{folder}/exam_arrivals.parquet')")
    return in_order(con.execute(query).fetchall())


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_jobs_equal_sql(spark, tables):
    folder = os.path.join(data_dir(), tables)
    assert in_order(feeds.late_exam_rows(spark, folder).collect()) == by_sql(folder, LATE_EXAM_ROWS_SQL)
    assert in_order(feeds.score_rollup_stream(spark, folder).collect()) == by_sql(folder, SCORE_ROLLUP_SQL)


# ---------------------------------------------------------------- late rows


def test_rows_of_the_same_moment_are_not_late_to_each_other(spark):
    # Made-up arrivals: (moment, period, sitting, score).
    landed = [
        (1, "20191", "a", "250"), (1, "2020-1", "b", "250"), (2, "20191", "c", "300"), (2, "20191", "a", "250"), (2, "20191", "d", "ABS"),
        (2, "20201", "e", "100"), (3, "2020", "f", "100"), (3, None, "g", None), (3, "20201", "h", "499"), (9, "20191", "c", "300"),
    ]
    rows = spark.createDataFrame(landed, "moment int, PERIODO string, ESTU_CONSECUTIVO string, PUNT_GLOBAL string")
    rows = rows.withColumn("arrived_at", F.timestamp_seconds("moment"))
    got = {r["period"]: tuple(r)[1:] for r in late_exam_rows(rows).collect()}
    assert got == {"20191": (5, 4, 3, 1, 80.0), "20201": (3, 0, 0, 0, 0.0), None: (2, 0, 0, 0, 0.0)}


def test_late_rows_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(9)
    periods = ["20191", "20192", "2020-1", "20202", "x", None]
    landed = [(r.randint(0, 12), r.choice(periods), str(r.randint(0, 60)), r.choice(["250", "0", "500", "", None])) for _ in range(300)]
    df = spark.createDataFrame(landed, "moment int, PERIODO string, ESTU_CONSECUTIVO string, PUNT_GLOBAL string").withColumn("arrived_at", F.timestamp_seconds("moment"))
    read = {p: (p or "").replace("-", "") if p not in ("x", None) else None for p in periods}
    want = {}
    for period in set(read.values()):
        own = [row for row in landed if read[row[1]] == period]
        late = [row for row in own if period and any(o[0] < row[0] and (read[o[1]] or "") > period for o in landed)]
        on_time = {row[2] for row in own if row not in late and row[3] == "250"}
        late_valid = [row for row in late if row[3] == "250"]
        want[period] = len(own), len(late), len(late_valid), len({row[2] for row in late_valid} - on_time)
    assert {row["period"]: tuple(row)[1:5] for row in late_exam_rows(df).collect()} == want


def test_no_rows(spark):
    assert late_exam_rows(spark.createDataFrame([], COLUMNS)).count() == 0


# ---------------------------------------------------------------- running scores


def test_running_scores_survive_any_order_restarts_and_replays(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_table.MergedTable.__init__, "__defaults__", (2,))
    landing, parts = land_in_parts(os.path.join(tiny, "exam_arrivals.parquet"), "arrival_id", 7)
    schema = spark.read.parquet(os.path.join(tiny, "exam_arrivals.parquet")).schema
    random.Random(2).shuffle(parts)

    def run():
        return ingest.score_rollup_stream(spark, landing, f"{tmp_path}/table", f"{tmp_path}/checkpoint", max_files=1, schema=schema)

    for at, part in enumerate(parts):
        arrive(part, landing, 4_000_000 + 10 * at)
        if at % 2 == 0:
            continue
        run()
        # A stop after the last batch was stored but before its progress was: it is replayed.
        commits = tmp_path / "checkpoint" / "commits"
        last = max(int(n) for n in os.listdir(commits) if n.isdigit())
        for name in (f"{last}", f".{last}.crc"):
            (commits / name).unlink(missing_ok=True)
    want = by_sql(tiny, SCORE_ROLLUP_SQL)
    assert in_order(run().collect()) == want
    assert in_order(run().collect()) == want


def test_a_replaced_table_file_is_read_anew(spark, tiny, tmp_path):
    for name, job, batch in (("exam_api_pages", feeds.api_records_upsert, feeds.api_records), ("weather_payloads", feeds.forecast_stream_ingest, feeds.forecast_flatten)):
        target = tmp_path / f"{name}.parquet"
        for scale in ("sf0.001", "sf0.01"):
            shutil.copyfile(os.path.join(data_dir(), scale, f"{name}.parquet"), target)
            assert in_order(job(spark, str(tmp_path)).collect()) == in_order(batch(spark, str(tmp_path)).collect())


# ---------------------------------------------------------------- merged tables


def newest(rows):
    return rows.groupBy("id").agg(F.max("v").alias("v"))


def test_stored_copies_stay_bounded_over_many_batches(spark, tmp_path):
    schema = spark.createDataFrame([], "id long, v long").schema
    table = MergedTable(spark, str(tmp_path), schema, newest, batches=3)
    assert table.read().count() == 0
    for batch_id in range(20):
        early = table.read()
        for _ in range(1 + batch_id % 2):  # every second batch is replayed
            table.add(spark.range(5).selectExpr("id", f"{batch_id}L + id % 2 AS v"), batch_id)
        assert early.count() == (5 if batch_id else 0)
        assert {r["v"] for r in table.read().collect()} == {batch_id, batch_id + 1}
        assert spark.read.parquet(f"{tmp_path}/batches").count() <= 6 * 5
    assert sorted(os.listdir(tmp_path / "base")) == ["0", "1"]


def test_a_merge_that_stopped_half_way_is_done_again(spark, tmp_path):
    schema = spark.createDataFrame([], "id long, v long").schema
    table = MergedTable(spark, str(tmp_path), schema, newest, batches=2)
    for batch_id in range(4):
        table.add(spark.range(batch_id + 1).selectExpr("id", f"{batch_id}L AS v"), batch_id)
    # Half of the next base is there, but no pointer to it yet.
    spark.range(1).selectExpr("id", "100L AS v").write.mode("overwrite").parquet(table._base(4))
    assert table.read().count() == 4
    table.add(spark.range(5).selectExpr("id", "4L AS v"), 4)
    assert {tuple(r) for r in table.read().collect()} == {(i, 4) for i in range(5)}
