"""Change over the years, and what household background explains of scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munipanel.functions import fold_upper, lenient_integer, pad_code, period_year
from munipanel.functions.stats import half_up_ratio
from munipanel.functions.text import fill_category, flag_equals
from munipanel.operators.quantiles import labelled, with_quantile_bucket
from munipanel.plans.analyses import QUARTILE_LABELS, QUARTILES
from munipanel.plans.reference_sql import SILVER_SCORES_CTE, TYPED_PEOPLE_CTE
from munipanel.plans.silver import INDICATORS, score_rules, typed_people, welfare_rules


def _rounded(value: Column, digits: int) -> Column:
    """``value`` rounded half-up, after binary noise in far decimals is taken off half-way values."""
    return F.round(F.round(value, 10), digits)


def _count_where(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


# ---------------------------------------------------------------- over the years


def municipality_trajectory(scores: DataFrame) -> DataFrame:
    """Per municipality the first and last year's mean score and household internet share, and their yearly trend.

    The trend is the least-squares slope over the years that have sittings, each counting once.
    """
    years = scores.filter(F.col("COD_MPIO").isNotNull() & F.col("ANO").isNotNull()).groupBy("COD_MPIO", "ANO").agg(
        F.count(F.lit(1)).alias("n"), F.sum("PUNT_GLOBAL").alias("punt"), F.sum("TIENE_INTERNET_BIN").alias("internet")
    )
    year = F.struct("n", "punt", "internet")
    ends = years.groupBy("COD_MPIO").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"), F.min("ANO").alias("first_year"), F.max("ANO").alias("last_year"),
        F.min_by(year, "ANO").alias("first"), F.max_by(year, "ANO").alias("last"),
        *[F.when(F.count(F.lit(1)) > 1, F.regr_slope(F.col(v) / F.col("n"), F.col("ANO").cast("double"))).alias(f"slope_{v}") for v in ("punt", "internet")],
    )
    return ends.select(
        "COD_MPIO", "n_years", "first_year", "last_year",
        *[half_up_ratio(F.col(f"{end}.{v}"), F.col(f"{end}.n"), d).alias(f"{end}_{v}") for v, d in (("punt", 2), ("internet", 4)) for end in ("first", "last")],
        *[_rounded(F.col(f"slope_{v}"), 4).alias(f"trend_{v}") for v in ("punt", "internet")],
    )


MUNICIPALITY_TRAJECTORY_SQL = f"""WITH {SILVER_SCORES_CTE}, years AS (
    SELECT COD_MPIO, ANO, avg(PUNT_GLOBAL) AS punt, avg(TIENE_INTERNET_BIN) AS internet FROM silver_scores
    WHERE COD_MPIO IS NOT NULL AND ANO IS NOT NULL GROUP BY ALL
)
SELECT COD_MPIO, count(*)::INTEGER AS n_years, min(ANO) AS first_year, max(ANO) AS last_year,
       round(arg_min(punt, ANO) + 1e-10, 2) AS first_punt, round(arg_max(punt, ANO) + 1e-10, 2) AS last_punt,
       round(arg_min(internet, ANO) + 1e-10, 4) AS first_internet, round(arg_max(internet, ANO) + 1e-10, 4) AS last_internet,
       CASE WHEN count(*) > 1 THEN round(round(regr_slope(punt, ANO), 10), 4) END AS trend_punt,
       CASE WHEN count(*) > 1 THEN round(round(regr_slope(internet, ANO), 10), 4) END AS trend_internet
FROM years GROUP BY COD_MPIO
"""


def pandemic_gap_shift(scores: DataFrame, first_after: int = 2020) -> DataFrame:
    """Change of municipal mean scores from before ``first_after`` to since then, by earlier household internet quartile.

    ``excess`` compares a quartile's change with that of the best connected one, so a negative value is a wider gap.
    """
    before, after = F.col("ANO") < first_after, F.col("ANO") >= first_after
    towns = scores.filter(F.col("COD_MPIO").isNotNull()).groupBy("COD_MPIO").agg(
        F.avg(F.when(before, F.col("TIENE_INTERNET_BIN"))).alias("x"),
        F.avg(F.when(before, F.col("PUNT_GLOBAL"))).alias("before"), F.avg(F.when(after, F.col("PUNT_GLOBAL"))).alias("after"),
    ).filter("before is not null and after is not null")
    quartiles = with_quantile_bucket(towns, "x", QUARTILES, "q").groupBy("q").agg(
        F.count(F.lit(1)).alias("n_mpio"), F.avg("before").alias("before"), F.avg("after").alias("after")
    ).withColumn("change", F.col("after") - F.col("before"))
    # At most four rows are left.
    best = F.max(F.when(F.col("q") == 3, F.col("change"))).over(Window.partitionBy(F.lit(0)))
    return quartiles.withColumn("excess", F.col("change") - best).select(
        labelled(F.col("q"), QUARTILE_LABELS).alias("q_internet_lbl"), "n_mpio", _rounded(F.col("before"), 2).alias("avg_before"),
        _rounded(F.col("after"), 2).alias("avg_after"), *[_rounded(F.col(c), 2).alias(c) for c in ("change", "excess")],
    )


PANDEMIC_GAP_SQL = f"""WITH {SILVER_SCORES_CTE}, towns AS (
    SELECT COD_MPIO, avg(TIENE_INTERNET_BIN) FILTER (ANO < 2020) AS x, avg(PUNT_GLOBAL) FILTER (ANO < 2020) AS b, avg(PUNT_GLOBAL) FILTER (ANO >= 2020) AS a
    FROM silver_scores WHERE COD_MPIO IS NOT NULL GROUP BY COD_MPIO HAVING b IS NOT NULL AND a IS NOT NULL
), cuts AS (SELECT quantile_disc(x, 0.25) AS c1, quantile_disc(x, 0.5) AS c2, quantile_disc(x, 0.75) AS c3 FROM towns
), quartiles AS (
    SELECT (x >= c1)::INT + (x >= c2)::INT + (x >= c3)::INT AS q, count(*) AS n, avg(b) AS b, avg(a) AS a FROM towns, cuts GROUP BY q
)
SELECT ['Q1 (bajo)', 'Q2', 'Q3', 'Q4 (alto)'][q + 1] AS q_internet_lbl, n AS n_mpio, round(round(b, 10), 2) AS avg_before, round(round(a, 10), 2) AS avg_after,
       round(round(a - b, 10), 2) AS change, round(round(a - b - (SELECT a - b FROM quartiles WHERE q = 3), 10), 2) AS excess
FROM quartiles
"""

# ---------------------------------------------------------------- household background


def rural_gap_decomposition(scores: DataFrame) -> DataFrame:
    """Each year's urban-rural score gap, split into what household background explains and what remains.

    A background is stratum, internet and computer at home. ``background`` weighs the two areas' different mixes with
    the backgrounds' mean scores, ``remaining`` the score differences between students of equal background.
    """
    area = F.col("COLE_AREA_UBICACION")
    profiles = scores.filter(area.isin("URBANO", "RURAL")).groupBy("ANO", "FAMI_ESTRATOVIVIENDA", "TIENE_INTERNET_BIN", "TIENE_COMPUTADOR_BIN").agg(
        *[c for name, a in (("u", "URBANO"), ("r", "RURAL")) for c in (
            _count_where(area == a).alias(f"n{name}"), F.avg(F.when(area == a, F.col("PUNT_GLOBAL"))).alias(name))]
    )
    nu, nr, u, r = (F.when((F.col("nu") > 0) & (F.col("nr") > 0), F.col(c)) for c in ("nu", "nr", "u", "r"))
    urban, rural = F.sum(nu), F.sum(nr)
    return profiles.groupBy("ANO").agg(
        urban.alias("n_urban"), rural.alias("n_rural"), (F.sum(nu * u) / urban - F.sum(nr * r) / rural).alias("gap"),
        (F.sum(nu * (u + r)) / urban / 2 - F.sum(nr * (u + r)) / rural / 2).alias("background"),
        (F.sum(nu * (u - r)) / urban / 2 + F.sum(nr * (u - r)) / rural / 2).alias("remaining"),
        (F.sum(F.col("nu") + F.col("nr")) - urban - rural).alias("dropped"),
    ).filter("n_urban is not null")


RURAL_GAP_SQL = f"""WITH {SILVER_SCORES_CTE}, sittings AS (
    SELECT ANO, COLE_AREA_UBICACION = 'URBANO' AS urban, PUNT_GLOBAL AS y, struct_pack(a := FAMI_ESTRATOVIVIENDA, b := TIENE_INTERNET_BIN, c := TIENE_COMPUTADOR_BIN) AS profile
    FROM silver_scores WHERE COLE_AREA_UBICACION IN ('URBANO', 'RURAL')
), marked AS (
    SELECT *, count(*) FILTER (urban) OVER same > 0 AND count(*) FILTER (NOT urban) OVER same > 0 AS used FROM sittings WINDOW same AS (PARTITION BY ANO, profile)
), years AS (
    SELECT ANO, count(*) FILTER (used AND urban) AS n_urban, count(*) FILTER (used AND NOT urban) AS n_rural,
           avg(y) FILTER (used AND urban) - avg(y) FILTER (used AND NOT urban) AS gap, count(*) FILTER (NOT used) AS dropped
    FROM marked GROUP BY ANO HAVING bool_or(used)
), profiles AS (
    SELECT m.ANO, count(*) FILTER (urban) / any_value(n_urban) AS u, count(*) FILTER (NOT urban) / any_value(n_rural) AS r,
           avg(y) FILTER (urban) AS yu, avg(y) FILTER (NOT urban) AS yr
    FROM marked m JOIN years ON m.ANO IS NOT DISTINCT FROM years.ANO WHERE used GROUP BY m.ANO, profile
), parts AS (SELECT ANO, sum((u - r) * (yu + yr) / 2) AS background, sum((yu - yr) * (u + r) / 2) AS remaining FROM profiles GROUP BY ANO)
SELECT years.ANO, n_urban, n_rural, gap, background, remaining, dropped FROM years JOIN parts ON parts.ANO IS NOT DISTINCT FROM years.ANO
"""


def school_value_added(raw: DataFrame) -> DataFrame:
    """How far each school's students lie above students of equal background, year and area at other schools.

    Sittings are added up per school and background first. A sitting whose background no other school has is left out.
    """
    for _, rule in score_rules(raw):
        raw = raw.filter(rule)
    score = lenient_integer("PUNT_GLOBAL").cast("long")
    profile = {
        "year": period_year("PERIODO"), "area": F.col("COLE_AREA_UBICACION"), "stratum": F.col("FAMI_ESTRATOVIVIENDA"),
        "internet": flag_equals(fill_category("FAMI_TIENEINTERNET")), "computer": flag_equals(fill_category("FAMI_TIENECOMPUTADOR")),
    }
    school = {"COD_MPIO": pad_code("COLE_COD_MCPIO_UBICACION", 5), "school": fold_upper("COLE_NOMBRE_ESTABLECIMIENTO")}
    cells = raw.select(*[c.alias(n) for n, c in (school | profile).items()], score.alias("y")).groupBy(*school, *profile).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("squares")
    )
    totals = cells.groupBy(*[F.col(c).alias(f"all_{c}") for c in profile]).agg(F.sum("n").alias("all_n"), F.sum("s").alias("all_s"))
    same = F.lit(True)
    for c in profile:
        same &= F.col(c).eqNullSafe(F.col(f"all_{c}"))
    n, s = F.col("n"), F.col("s")
    cells = cells.join(totals, same).filter("all_n > n").withColumn("e", (F.col("all_s") - s) / (F.col("all_n") - n))
    over = s / n - F.col("e")
    inside = (n * F.col("squares") - s * s) / n
    rows, added = F.sum("n"), F.sum(n * over)
    spread = F.greatest(F.sum(inside + n * over * over) - added * added / rows, F.lit(0.0))
    return cells.groupBy(*school).agg(
        rows.alias("n"), (F.sum("s") / rows).alias("avg_punt"), (F.sum(n * F.col("e")) / rows).alias("expected"), (added / rows).alias("value_added"),
        F.when(rows > 1, F.sqrt(F.try_divide(spread, rows - 1) / rows)).alias("se"),
    )


SCHOOL_VALUE_ADDED_SQL = r"""WITH typed AS (
    SELECT lpad(COLE_COD_MCPIO_UBICACION, 5, '0') AS COD_MPIO,
           upper(translate(COLE_NOMBRE_ESTABLECIMIENTO, 'ÁÉÍÓÚÜÑáéíóúüñ', 'AEIOUUNaeiouun')) AS school,
           struct_pack(a := try_cast(left(PERIODO, 4) AS INTEGER), b := COLE_AREA_UBICACION, c := FAMI_ESTRATOVIVIENDA,
                       d := coalesce(upper(FAMI_TIENEINTERNET) = 'SI', false), e := coalesce(upper(FAMI_TIENECOMPUTADOR) = 'SI', false)) AS profile,
           CASE WHEN regexp_full_match(PUNT_GLOBAL, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(regexp_extract(PUNT_GLOBAL, '^[+-]?[0-9]+') AS INTEGER) END AS y
    FROM exam_results
), sums AS (
    SELECT *, count(*) OVER p - count(*) OVER own AS others, sum(y) OVER p - sum(y) OVER own AS other_sum FROM typed WHERE y > 0 AND y < 500
    WINDOW p AS (PARTITION BY profile), own AS (PARTITION BY profile, COD_MPIO, school)
), expected AS (SELECT COD_MPIO, school, y, other_sum / others AS e FROM sums WHERE others > 0)
SELECT COD_MPIO, school, count(*) AS n, avg(y) AS avg_punt, avg(e) AS expected, avg(y - e) AS value_added, stddev_samp(y - e) / sqrt(count(*)) AS se
FROM expected GROUP BY COD_MPIO, school
"""


def household_poverty(people: DataFrame, poor_from: int = 5) -> DataFrame:
    """Per municipality how many households suffer ``poor_from`` deprivations or more at once, and how many they suffer.

    A household is deprived in an indicator if any member's row says so; each counts once, whatever its size.
    """
    people = typed_people(people)
    for _, rule in welfare_rules():
        people = people.filter(rule)
    deprived = [F.max(F.when(F.col(i) == 1, 1).otherwise(0)) for i in INDICATORS]
    homes = people.groupBy("CORTE", "COD_MPIO", "HOGAR").agg(sum(deprived[1:], deprived[0]).alias("deprivations"))
    poor = F.col("deprivations") >= poor_from
    towns = homes.groupBy("COD_MPIO").agg(
        F.count(F.lit(1)).alias("n_hogares"), _count_where(poor).alias("n_poor"),
        (F.avg(F.when(poor, F.col("deprivations"))) / len(INDICATORS)).alias("intensity"),
    ).withColumn("incidence", F.col("n_poor") / F.col("n_hogares"))
    adjusted = F.coalesce(F.col("incidence") * F.col("intensity"), F.lit(0.0))
    return towns.select("COD_MPIO", "n_hogares", "n_poor", "incidence", "intensity", adjusted.alias("adjusted"))


HOUSEHOLD_POVERTY_SQL = f"""WITH {TYPED_PEOPLE_CTE}, long AS (
    SELECT CORTE, COD_MPIO, HOGAR, unnest([{", ".join(f"{{'i': {k}, 'v': {i}}}" for k, i in enumerate(INDICATORS))}]) AS x
    FROM typed_people WHERE COD_MPIO <> '' AND Grupo IN ('A', 'B', 'C', 'D')
), homes AS (
    SELECT COD_MPIO, count(DISTINCT x.i) FILTER (x.v = 1) AS d FROM long GROUP BY CORTE, COD_MPIO, HOGAR
)
SELECT COD_MPIO, count(*) AS n_hogares, count(*) FILTER (d >= 5) AS n_poor, count(*) FILTER (d >= 5) / count(*) AS incidence,
       avg(d) FILTER (d >= 5) / 15 AS intensity, coalesce(sum(d) FILTER (d >= 5), 0) / 15 / count(*) AS adjusted
FROM homes GROUP BY COD_MPIO
"""
