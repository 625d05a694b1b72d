"""Edge cases of the column functions, with ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from munipanel.functions import (
    band,
    decimal_comma,
    fill_category,
    flag_equals,
    fold_upper,
    lenient_integer,
    pad_code,
    pearson,
    percent_fraction,
    period_year,
    rounded_mean,
    slugify,
    trim_fold_upper,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_integer(spark, ansi):
    got = one_column(spark, ["55.7", "-3.9", "1,234", "1e2", "", "99999999999", "ABS", "+5", None, "287"],
                     lenient_integer)
    assert got == [55, -3, None, None, None, None, None, 5, None, 287]


def test_lenient_integer_long(spark, ansi):
    got = one_column(spark, ["99999999999", "1.234"], lambda c: lenient_integer(c, "bigint"))
    assert got == [99999999999, 1]


def test_decimal_comma(spark, ansi):
    got = one_column(spark, ["8,00", "55", "1.234,5", "abc", "", None, "55,2"], decimal_comma)
    assert got == [8.0, 55.0, None, None, None, None, 55.2]


def test_percent_fraction(spark, ansi):
    got = one_column(spark, ["56.11%", "104%", "50", "56,11%", "", "NULL", None], percent_fraction)
    assert got[:3] == pytest.approx([0.5611, 1.04, 0.5])
    assert got[3:] == [None, None, None, None]


def test_fold_upper_keeps_other_accents_and_blanks(spark):
    got = one_column(spark, ["Bogotá", "Nariño", "São", "la huhu ", None], fold_upper)
    assert got == ["BOGOTA", "NARINO", "SÃO", "LA HUHU ", None]
    assert one_column(spark, ["  Villa Tená "], trim_fold_upper) == ["VILLA TENA"]


def test_pad_code(spark):
    got = one_column(spark, ["5001", "", "123456", None, "05001"], lambda c: pad_code(c, 5))
    assert got == ["05001", "00000", "12345", None, "05001"]


def test_fill_category_and_flag(spark):
    got = one_column(spark, ["Si", "Sí", "No", None, "SI", ""], lambda c: flag_equals(fill_category(c)))
    assert got == [1, 0, 0, 0, 1, 0]
    assert one_column(spark, [None], fill_category) == ["SIN INFORMACION"]


def test_period_year(spark, ansi):
    assert one_column(spark, ["20191", "2019-2", "abcd", None], period_year) == [2019, 2019, None, None]


def test_band_edges(spark):
    bands = one_column(spark, [1, 199, 200, 299, 300, 499, None],
                       lambda c: band(c, [200, 300], ["BAJO", "MEDIO", "ALTO"]), "int")
    assert bands == ["BAJO", "BAJO", "MEDIO", "MEDIO", "ALTO", "ALTO", None]


def test_slugify():
    assert slugify("AÑO") == "ANO"
    assert slugify("Básica, media-alta") == "BASICA_MEDIA_ALTA"
    assert slugify("TAMAÑO PROMEDIO DE GRUPO") == "TAMANO_PROMEDIO_DE_GRUPO"


def test_pearson_pairwise_zero_filled_and_constant(spark, ansi):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (None, 10.0)], "x double, y double")
    row = df.agg(
        pearson("x", "y").alias("pairwise"),
        pearson(F.coalesce("x", F.lit(0.0)), "y").alias("zero"),
        pearson(F.lit(1.0), "y").alias("constant"),
    ).first()
    assert row["pairwise"] == pytest.approx(1.0)
    assert row["zero"] == pytest.approx(-0.632456, abs=1e-6)
    assert row["constant"] is None


def test_rounded_mean_is_exact_half_up(spark):
    # 43.72 and 43.73 average to 43.725 exactly; a binary double sum can land just below.
    df = spark.createDataFrame([(43.72,), (43.73,)] * 7, "x double").repartition(5)
    assert df.agg(rounded_mean("x", 2)).first()[0] == 43.73
