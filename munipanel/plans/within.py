"""What means over municipalities hide: change within a municipality, and spread between its schools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munipanel.functions import fold_upper, lenient_integer, pad_code, period_year
from munipanel.plans.reference_sql import SILVER_SCORES_CTE
from munipanel.plans.silver import score_rules

# ---------------------------------------------------------------- internet share and score

#: A mean square below this is rounding noise of a constant.
_NOISE = 1e-20


def _minus_mean(value: str, key: str) -> Column:
    return F.col(value) - F.avg(value).over(Window.partitionBy(key))


def _relation(points: DataFrame, scope: str) -> DataFrame:
    n = F.count(F.lit(1))
    sxx, syy, sxy = F.regr_sxx("y", "x"), F.regr_syy("y", "x"), F.regr_sxy("y", "x")
    x_varies, y_varies = sxx > _NOISE * n, syy > _NOISE * n
    return points.agg(
        n.alias("n"), F.count_distinct("COD_MPIO").alias("n_mpio"),
        F.when(x_varies & y_varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy))))).alias("r"),
        F.when(x_varies, F.try_divide(sxy, sxx)).alias("slope"),
    ).select(F.lit(scope).alias("scope"), "*")


def internet_effect_within(scores: DataFrame) -> DataFrame:
    """Correlation and slope of mean score on household internet share, over municipality-years.

    ``pooled`` takes the points as they are. ``within`` first takes off what all municipalities
    of a year share, then what all years of a municipality share, so what is left is whether a municipality's
    scores rise when its own share does.
    """
    points = scores.filter(F.col("COD_MPIO").isNotNull() & F.col("ANO").isNotNull()).groupBy("COD_MPIO", "ANO").agg(
        F.avg("TIENE_INTERNET_BIN").alias("x"), F.avg("PUNT_GLOBAL").alias("y")
    )
    within = points
    for key in ("ANO", "COD_MPIO"):
        within = within.withColumns({v: _minus_mean(v, key) for v in ("x", "y")})
    return _relation(points, "pooled").union(_relation(within, "within"))


INTERNET_EFFECT_SQL = f"""WITH {SILVER_SCORES_CTE}, pooled AS (
    SELECT COD_MPIO, ANO, avg(TIENE_INTERNET_BIN) AS x, avg(PUNT_GLOBAL) AS y FROM silver_scores
    WHERE COD_MPIO IS NOT NULL AND ANO IS NOT NULL GROUP BY ALL
), by_year AS (
    SELECT COD_MPIO, x - avg(x) OVER (PARTITION BY ANO) AS x, y - avg(y) OVER (PARTITION BY ANO) AS y FROM pooled
), within AS (
    SELECT COD_MPIO, x - avg(x) OVER (PARTITION BY COD_MPIO) AS x, y - avg(y) OVER (PARTITION BY COD_MPIO) AS y FROM by_year
)
SELECT 'pooled' AS scope, count(*) AS n, count(DISTINCT COD_MPIO) AS n_mpio, corr(y, x) AS r, regr_slope(y, x) AS slope FROM pooled
UNION ALL
SELECT 'within', count(*), count(DISTINCT COD_MPIO), corr(y, x), regr_slope(y, x) FROM within
"""

# ---------------------------------------------------------------- schools


def school_spread(raw: DataFrame) -> DataFrame:
    """Per municipality and year, how far its schools' mean scores lie apart, over valid sittings.

    ``between_share`` is the part of the scores' spread that lies between schools. Sittings are added up
    per school first, so the larger groups only ever see one row per school.
    """
    for _, rule in score_rules(raw):
        raw = raw.filter(rule)
    score = lenient_integer("PUNT_GLOBAL").cast("long")
    schools = raw.groupBy(
        pad_code("COLE_COD_MCPIO_UBICACION", 5).alias("COD_MPIO"), period_year("PERIODO").alias("ANO"),
        fold_upper("COLE_NOMBRE_ESTABLECIMIENTO").alias("school"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("s"), F.sum((score * score).cast("decimal(38,0)")).alias("squares"))
    n, s = F.col("n").cast("decimal(18,0)"), F.col("s").cast("decimal(18,0)")
    # Squares inside a school in whole numbers, and between schools from scores around 250: equal scores add exactly nothing.
    inside = (n * F.col("squares").cast("decimal(20,0)") - s * s).cast("double") / F.col("n")
    around = (F.col("s") - 250 * F.col("n")).cast("double")
    totals = schools.groupBy("COD_MPIO", "ANO").agg(
        F.sum("n").alias("n_estudiantes"), F.count(F.lit(1)).alias("n_schools"), F.min(s / n).alias("low"), F.max(s / n).alias("high"),
        F.sum(inside).alias("inside"), (F.sum(around * around / F.col("n")) - F.pow(F.sum(around), F.lit(2)) / F.sum("n")).alias("between"),
    )
    between = F.greatest("between", F.lit(0.0))
    return totals.select(
        "COD_MPIO", "ANO", "n_estudiantes", "n_schools",
        *[F.round(c, 2).cast("double").alias(name) for c, name in ((F.col("low"), "min_school"), (F.col("high"), "max_school"), (F.col("high") - F.col("low"), "gap"))],
        F.round(F.try_divide(between, between + F.col("inside")), 4).alias("between_share"),
    )


SCHOOL_SPREAD_SQL = r"""
WITH typed AS (
    SELECT CASE WHEN length(COLE_COD_MCPIO_UBICACION) > 5 THEN left(COLE_COD_MCPIO_UBICACION, 5)
                ELSE lpad(COLE_COD_MCPIO_UBICACION, 5, '0') END AS COD_MPIO,
           try_cast(left(PERIODO, 4) AS INTEGER) AS ANO,
           upper(translate(COLE_NOMBRE_ESTABLECIMIENTO, 'ÁÉÍÓÚÜÑáéíóúüñ', 'AEIOUUNaeiouun')) AS school,
           CASE WHEN regexp_full_match(PUNT_GLOBAL, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(regexp_extract(PUNT_GLOBAL, '^[+-]?[0-9]+') AS INTEGER) END AS score
    FROM exam_results
), valid AS (
    SELECT *, avg(score) OVER (PARTITION BY COD_MPIO, ANO) AS mean FROM typed WHERE score > 0 AND score < 500
), schools AS (
    SELECT COD_MPIO, ANO, count(*) AS n, avg(score) AS school_mean, count(*) * pow(avg(score) - any_value(mean), 2) AS between_schools,
           sum(pow(score - mean, 2)) AS spread
    FROM valid GROUP BY COD_MPIO, ANO, school
)
SELECT COD_MPIO, ANO, sum(n)::BIGINT AS n_estudiantes, count(*) AS n_schools, floor(min(school_mean) * 100 + 0.5 + 1e-9) / 100 AS min_school,
       floor(max(school_mean) * 100 + 0.5 + 1e-9) / 100 AS max_school, floor((max(school_mean) - min(school_mean)) * 100 + 0.5 + 1e-9) / 100 AS gap,
       CASE WHEN sum(spread) > 1e-12 THEN round(sum(between_schools) / sum(spread), 4) END AS between_share
FROM schools GROUP BY COD_MPIO, ANO
"""
