"""Trajectories, the pandemic's gap and household background, against SQL and by hand."""

from __future__ import annotations

import os

import pytest

from munipanel.jobs import models, questions
from munipanel.jobs.models import connectivity_targets
from munipanel.plans import background as B
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

JOBS = [
    (questions.municipality_trajectory, B.MUNICIPALITY_TRAJECTORY_SQL), (questions.pandemic_gap_shift, B.PANDEMIC_GAP_SQL),
    (questions.rural_gap_decomposition, B.RURAL_GAP_SQL), (questions.school_value_added, B.SCHOOL_VALUE_ADDED_SQL),
    (questions.household_poverty, B.HOUSEHOLD_POVERTY_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_jobs_equal_sql(spark, tables, job, sql):
    folder = os.path.join(data_dir(), tables)
    want = duck(folder).sql(sql)
    got = job(spark, folder)
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.fetchall())


def sittings(spark, rows):
    columns = "COD_MPIO string, ANO int, PUNT_GLOBAL int, TIENE_INTERNET_BIN int, COLE_AREA_UBICACION string, FAMI_ESTRATOVIVIENDA string, TIENE_COMPUTADOR_BIN int"
    return spark.createDataFrame([(*r, *("URBANO", None, 0)[len(r) - 4 :]) for r in rows], columns)


def test_trajectory_by_hand(spark):
    rows = [("a", 2018, 200, 0), ("a", 2018, 301, 1), ("a", 2021, 280, 1), ("b", 2019, 100, 0), (None, 2019, 1, 1), ("b", None, 1, 1)]
    got = {r.COD_MPIO: tuple(r)[1:] for r in B.municipality_trajectory(sittings(spark, rows)).collect()}
    assert got == {"a": (2, 2018, 2021, 250.5, 280.0, 0.5, 1.0, 9.8333, 0.1667), "b": (1, 2019, 2019, 100.0, 100.0, 0.0, 0.0, None, None)}


def test_equal_backgrounds_explain_nothing(spark):
    rows = [("a", 2020, y, i, area) for area, more in (("URBANO", 50), ("RURAL", 0)) for i, y in ((0, 200 + more), (1, 260 + more))]
    (got,) = B.rural_gap_decomposition(sittings(spark, [*rows, ("a", 2020, 400, 1, "URBANO", "6")])).collect()
    assert (got.n_urban, got.n_rural, got.dropped) == (2, 2, 1)
    assert (got.gap, got.background, got.remaining) == (pytest.approx(50), pytest.approx(0), pytest.approx(50))


def test_connectivity_targets_by_hand(spark):
    columns = "COD_MPIO string, COLE_DEPTO_UBICACION string, cluster int, n_estudiantes long, pct_rural_colegio double, raw_pct_internet_icfes double, raw_avg_punt_global double, raw_idx_privacion double"
    rows = [("a", "X", 0, 100, 0.5, 0.25, 200.0, None), ("a", "X", 0, 100, 0.5, 0.25, 200.0, None), ("b", "X", 0, 400, 0.9, 0.25, 210.0, 1.0),
            ("c", "X", 0, 90, 0.4, 0.1, 1.0, 1.0), ("d", "X", 0, 90, None, 0.1, 1.0, 1.0), ("e", "X", 1, 90, 0.9, 0.1, 1.0, 1.0), ("f", "X", 0, 90, 0.9, 0.5, 1.0, 1.0)]
    got = connectivity_targets(spark.createDataFrame(rows, columns)).collect()
    assert [tuple(r) for r in got] == [(1, "b", "X", 400, 0.25, 210.0, 1.0, 100.0), (2, "a", "X", 100, 0.25, 200.0, None, 25.0)]


def test_cluster_points_follow_the_clustering(spark, small):
    points, rows = models.cluster_scatter(spark, small).collect(), models.municipal_clustering(spark, small).collect()
    assert sorted((p.COD_MPIO or "", p.cluster, p.avg_punt_global) for p in points) == sorted((r.COD_MPIO or "", r.cluster, r.avg_punt_global) for r in rows)
    assert all(p["size"] == min(p.n_estudiantes, 2000) for p in points)
    targets = models.rural_connectivity_targets(spark, small).collect()
    assert {t.COD_MPIO for t in targets} <= {r.COD_MPIO for r in rows if r.cluster == 0}
