"""Multi-line CSV read by many tasks: nothing inside quotes changes, wherever a file is cut."""

from __future__ import annotations

import csv
import random

import pytest

from munipanel.operators.profiling import rows_not_shared
from munipanel.sources.csv_ranges import multiline_csv
from munipanel.sources.files import ingest_sources

HEADER = ["a b", "b`c", "c.d"]
BITS = ["a", '"', "\n", ",", " ", "\\", "é", "\r", "\r\n", "x" * 30, "'", "\t"]


@pytest.fixture
def small_ranges(spark):
    """Cuts files into ranges of so many bytes for one test."""
    settings = {"spark.sql.files.maxPartitionBytes": None, "spark.sql.files.openCostInBytes": None}
    before = {k: spark.conf.get(k) for k in settings}

    def cut(size: str) -> None:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "100b")

    yield cut
    for k, v in before.items():
        spark.conf.set(k, v)


def write(path, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerow(HEADER)
        out.writerows(rows)
    return str(path)


def table(df):
    return sorted(tuple(x or "" for x in row) for row in df.collect())


@pytest.mark.parametrize("size", ["128m", "5k", "700b"])
def test_fields_survive_any_cut(spark, tmp_path, small_ranges, size):
    # Made-up fields for the test, one of them longer than several ranges.
    r = random.Random(size)
    rows = [["".join(r.choices(BITS, k=r.randint(0, 6))) for _ in HEADER] for _ in range(700)]
    rows[350][1] = "\n".join(['long, "line"'] * 1000)
    write(tmp_path / "one.csv", rows[:500])
    write(tmp_path / "two.csv", rows[500:])
    small_ranges(size)
    got = multiline_csv(spark, str(tmp_path))
    assert got.columns == HEADER
    assert table(got) == sorted(map(tuple, rows))


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path, small_ranges):
    path = write(tmp_path / "large.csv", [["one\ntwo", "x", str(i)] for i in range(2000)])
    small_ranges("4k")
    df = multiline_csv(spark, path)
    tasks = {row.task for row in df.selectExpr("`c.d`", "spark_partition_id() AS task").collect()}
    assert len(tasks) > 3 and df.count() == 2000


def test_line_ends_and_odd_files(spark, tmp_path):
    rows = [["1", "two\r\nlines", " x "], ["2", "", ""]]
    assert table(multiline_csv(spark, write(tmp_path / "crlf.csv", rows, "\r\n"))) == sorted(map(tuple, rows))
    assert multiline_csv(spark, write(tmp_path / "header.csv", [])).count() == 0
    (tmp_path / "cut.csv").write_text('a,b\n1,2\n\n3,"never closed\n4,5')
    assert table(multiline_csv(spark, str(tmp_path / "cut.csv"))) == [("1", "2"), ("3", "never closed\n4,5")]


def test_ingest_replaces_an_earlier_copy(spark, tmp_path):
    path = write(tmp_path / "source.csv", [["1", "two\nlines", ""], ["1", "two\nlines", ""]])
    for _ in range(2):
        audit = ingest_sources(spark, {"source": path}, str(tmp_path / "bronze")).first()
        assert (audit["rows_written"], audit["columns"]) == (2, 3)


def test_rows_not_shared_counts_repeats_and_places(spark):
    left = spark.createDataFrame([("a", None), ("a", ""), ("b", "x"), ("", "c")], "p string, `q.r` string")
    right = spark.createDataFrame([("a", ""), ("b", "x"), ("b", "x"), ("c", "")], "p string, `q.r` string")
    # Surplus: one ("a", ""), one ("b", "x"), ("", "c") and ("c", "").
    assert rows_not_shared(left, right).first()["differing"] == 4
    assert rows_not_shared(left, left).first()["differing"] == 0
