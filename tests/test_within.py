"""Change within municipalities and spread between schools, against SQL and by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from munipanel.jobs import common, questions
from munipanel.plans.within import INTERNET_EFFECT_SQL, SCHOOL_SPREAD_SQL, internet_effect_within, school_spread
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [(questions.internet_effect_within, INTERNET_EFFECT_SQL), (questions.school_spread, SCHOOL_SPREAD_SQL)])
def test_jobs_equal_sql(spark, tables, job, sql):
    folder = os.path.join(data_dir(), tables)
    assert_same_rows(job(spark, folder).collect(), duck(folder).sql(sql).fetchall())


def points(spark, rows):
    return spark.createDataFrame(rows, "COD_MPIO string, ANO int, TIENE_INTERNET_BIN double, PUNT_GLOBAL double")


def test_within_takes_off_years_and_municipalities(spark):
    # By hand: a year adds 50 points to all, municipality b lies 100 lower, and 0.1 more internet brings 2 points.
    rows = [("a", 2020, 0.5, 300.0), ("a", 2021, 0.7, 354.0), ("b", 2020, 0.9, 200.0), ("b", 2021, 0.9, 250.0)]
    got = {row.scope: row for row in internet_effect_within(points(spark, rows)).collect()}
    assert got["pooled"].slope < 0 < got["within"].slope == pytest.approx(20)
    assert got["within"].r == pytest.approx(1) and (got["within"].n, got["within"].n_mpio) == (4, 2)


def test_a_better_year_changes_nothing_within(spark, small):
    scores = common.scores(spark, small)
    easier = scores.withColumn("PUNT_GLOBAL", F.col("PUNT_GLOBAL") + F.when(F.col("ANO") == 2019, 40).otherwise(0))
    one, other = ({row.scope: row for row in internet_effect_within(s).collect()} for s in (scores, easier))
    assert one["within"].r == pytest.approx(other["within"].r) and one["pooled"].r != pytest.approx(other["pooled"].r)


def test_constant_shares_have_no_relation(spark):
    got = internet_effect_within(points(spark, [("a", 2020, 0.1, 1.0), ("a", 2021, 0.3, 2.0), ("b", 2020, 0.2, 7.0), ("b", 2021, 0.4, 1.0)])).collect()
    assert got[0].r is not None and (got[1].r, got[1].slope) == (None, None)
    assert [(row.n, row.r) for row in internet_effect_within(points(spark, [])).collect()] == [(0, None), (0, None)]


def test_school_spread_by_hand(spark):
    columns = "COLE_COD_MCPIO_UBICACION string, PERIODO string, COLE_NOMBRE_ESTABLECIMIENTO string, PUNT_GLOBAL string"
    rows = [("5001", "20191", "José", "100"), ("05001", "2019-2", "JOSE", "300"), ("5001", "20191", None, "400"), ("5001", "20191", None, "400"),
            ("5001", "20191", "x", "500"), ("5001", "20201", "a", "250"), ("5001", "20201", "b", "250"), (None, "20201", "a", "ABS")]
    got = {row.ANO: tuple(row)[2:] for row in school_spread(spark.createDataFrame(rows, columns)).collect()}
    # 2019: schools of mean 200 and 400 around 300; between 40,000 of 60,000.
    assert got == {2019: (4, 2, 200.0, 400.0, 200.0, 0.6667), 2020: (2, 2, 250.0, 250.0, 0.0, None)}
