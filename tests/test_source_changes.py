"""Source tables of several files, and tables that change while a session runs."""

from __future__ import annotations

from munipanel.functions.parsing import lenient_integer
from munipanel.jobs import common, feeds
from munipanel.ml import staff


def test_streams_read_tables_of_several_files(spark, tiny, tmp_path):
    folder = str(tmp_path)
    for name in (common.API_PAGES, common.WEATHER):
        common.raw(spark, tiny, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for stream, batch in ((feeds.api_records_upsert, feeds.api_records), (feeds.forecast_stream_ingest, feeds.forecast_flatten)):
        got, expected = stream(spark, folder), batch(spark, folder)
        columns = sorted(expected.columns)
        assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, expected.select(columns).collect()))


def test_source_state_follows_the_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/t.parquet")
    before = common.source_state(spark, str(tmp_path))
    assert common.source_state(spark, str(tmp_path)) == before
    spark.range(4).write.mode("overwrite").parquet(f"{tmp_path}/t.parquet")
    assert common.source_state(spark, str(tmp_path)) != before


def test_an_integer_with_a_trailing_newline_is_not_one(spark):
    rows = spark.createDataFrame([("287",), ("287\n",)], "x string").select(lenient_integer("x").alias("n")).collect()
    assert [r.n for r in rows] == [287, None]


def test_attrition_tree_takes_many_departments(spark):
    rows = [(i, 20 + i % 40, 1000.0 + i, i % 10, f"d{i % 40}", 3.0, i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "id long, edad int, salario double, antiguedad int, dept string, satisfaccion double, abandono int")
    assert staff.attrition_tree(table).count() > 0
