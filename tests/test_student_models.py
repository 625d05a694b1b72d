"""Student models and scoring with saved ones: the laws that their results keep."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from munipanel.jobs import common, models
from munipanel.ml import students
from munipanel.operators.ranking import global_rank
from munipanel.plans.silver import global_score


def test_global_rank_equals_sorting(spark):
    r = random.Random(1)
    rows = [(r.choice([0.5, 0.5, 0.5, r.random()]), i, "x") for i in range(3000)]
    df = spark.createDataFrame(rows, "risk double, id long, `a.b` string").repartition(7)
    ranked = global_rank(df, F.desc("risk"), F.col("id"), name="place")
    assert ranked.columns == [*df.columns, "place"]
    got = [(row.risk, row.id) for row in ranked.orderBy("place").collect()]
    assert got == sorted(((risk, i) for risk, i, _ in rows), key=lambda x: (-x[0], x[1]))
    assert sorted(row.place for row in ranked.collect()) == list(range(1, 3001))
    assert global_rank(df.limit(0), F.col("id")).count() == 0


@pytest.mark.parametrize("n", [0, 3, 10, 47])
def test_tenths_by_hand(spark, n):
    rows = [(str(i), float(i % 3 == 0), 1 - i / 100) for i in range(n)]
    got = students.risk_tenths(spark.createDataFrame(rows, "ESTU_CONSECUTIVO string, low double, risk double")).orderBy("tenth").collect()
    want, total, seen = [], sum(low for _, low, _ in rows), 0
    for tenth in range(1, 11):
        part = [rows[i - 1] for i in range(1, n + 1) if -(-10 * i // n) == tenth]
        if part:
            low = sum(x[1] for x in part)
            seen += low
            want.append((tenth, len(part), low, low / len(part), seen / total, part[-1][2]))
    assert [tuple(row) for row in got] == want


def test_early_warning_finds_low_scores(spark, small):
    rows = models.low_score_alert(spark, small).orderBy("tenth").collect()
    test = students.with_assignment(common.scores(spark, small)).filter("split = 'test'")
    n, low = test.agg(F.count("*"), F.count_if(F.col(students.LABEL) == "BAJO")).first()
    assert sum(row.n for row in rows) == n and max(row.n for row in rows) - min(row.n for row in rows) <= 1
    assert sum(row.n_low for row in rows) == low and rows[-1].reached == 1
    assert all(a.min_risk >= b.min_risk and a.reached <= b.reached for a, b in zip(rows, rows[1:]))
    assert rows[0].low_share > low / n
    model = PipelineModel.load(models._model_path(spark, small, "low_score"))
    assert students.risk_tenths(students.low_score_risk(model, test)).agg(F.sum("n_low")).first()[0] == low


def test_students_without_a_score_are_screened(spark, small):
    classifier = {row.split: row for row in models.student_band_classifier(spark, small).collect()}
    scores = common.scores(spark, small)
    majority = students.with_assignment(scores).filter("split = 'test'").groupBy(students.LABEL).count().agg(F.max("count") / F.sum("count")).first()[0]
    assert classifier["test"].accuracy >= majority - 1e-12
    assert classifier["train"].n + classifier["test"].n == scores.count()

    raw = common.raw(spark, small, common.EXAMS)
    waiting = {row[0] for row in raw.filter(global_score(raw).isNull()).select("ESTU_CONSECUTIVO").distinct().collect()}
    rows = models.student_risk_screening(spark, small).collect()
    assert len(rows) == len(waiting) and {row.ESTU_CONSECUTIVO for row in rows} == waiting
    for row in rows:
        shares = {"BAJO": row.prob_BAJO, "MEDIO": row.prob_MEDIO, "ALTO": row.prob_ALTO}
        assert min(shares.values()) >= 0 and abs(sum(shares.values()) - 1) < 1e-9
        assert shares[row.predicted] == max(shares.values())


def test_next_year_is_projected_by_the_saved_model(spark, small):
    panel = common.panel_table(spark, small)
    latest = panel.agg(F.max("ANO")).first()[0]
    want = {(row.COD_MPIO, row.COLE_DEPTO_UBICACION): row.avg_punt_global for row in panel.filter(F.col("ANO") == latest).collect()}
    rows = models.score_projection(spark, small).collect()
    assert {(row.COD_MPIO, row.COLE_DEPTO_UBICACION): row.last_punt for row in rows} == want
    for row in rows:
        assert row.ANO == latest + 1 and row.prediction == row.prediction and 0 <= row.gaps <= 12
        assert abs(row.change - (row.prediction - row.last_punt)) < 1e-9


def test_models_are_kept_per_source_folder(spark, small, tiny):
    assert models._model_path(spark, small, "score") != models._model_path(spark, tiny, "score")


def test_a_missing_model_is_fitted_once(spark, tmp_path):
    with pytest.raises(ValueError, match="asked"):
        models._load(str(tmp_path / "none"), lambda: (_ for _ in ()).throw(ValueError("asked")))
