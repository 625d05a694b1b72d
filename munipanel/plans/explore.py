"""Exploratory summaries over the silver tables (student, report and registry level)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munipanel.functions import rounded_mean
from munipanel.operators.frames import pivot_mean
from munipanel.operators.profiling import equal_width_histogram
from munipanel.operators.relational import stack_wide
from munipanel.plans.silver import SUBJECTS, WELFARE_GROUPS


def score_histogram(scores: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of the global score with the overall mean."""
    return equal_width_histogram(scores, "PUNT_GLOBAL", bins)


def department_score_top(scores: DataFrame, min_n: int = 1000, k: int = 20) -> DataFrame:
    """Best departments by mean global score (1 dp) among those with at least ``min_n`` sittings."""
    depts = scores.groupBy("COLE_DEPTO_UBICACION").agg(
        rounded_mean("PUNT_GLOBAL", 1).alias("avg_punt"),
        F.count(F.lit(1)).alias("n"),
    )
    return (
        depts.filter(F.col("n") >= min_n)
        .orderBy(F.col("avg_punt").desc(), F.col("COLE_DEPTO_UBICACION").asc_nulls_last())
        .limit(k)
    )


def internet_zone_scores(scores: DataFrame) -> DataFrame:
    """Mean global score (1 dp) by household internet answer and school area."""
    rows = scores.filter(
        F.col("FAMI_TIENEINTERNET").isin("SI", "NO", "SIN INFORMACION")
        & F.col("COLE_AREA_UBICACION").isin("URBANO", "RURAL")
    )
    return (
        rows.groupBy("FAMI_TIENEINTERNET", "COLE_AREA_UBICACION")
        .agg(
            rounded_mean("PUNT_GLOBAL", 1).alias("avg_punt"),
            F.count(F.lit(1)).alias("n"),
        )
        .orderBy("FAMI_TIENEINTERNET", "COLE_AREA_UBICACION")
    )


AREAS = ["URBANO", "RURAL"]


def stratum_area_scores(scores: DataFrame) -> DataFrame:
    """Mean global score (1 dp) by household housing stratum (rows) and school area (columns).

    Strata are compared upper-cased; sittings without one form a row of their own
    with a NULL stratum. An empty cell is NULL.
    """
    rows = scores.withColumn("stratum", F.upper("FAMI_ESTRATOVIVIENDA")).filter(
        F.col("COLE_AREA_UBICACION").isin(AREAS)
    )
    return pivot_mean(rows, ["stratum"], "COLE_AREA_UBICACION", AREAS, "PUNT_GLOBAL", 1)


def computer_effect_by_subject(scores: DataFrame) -> DataFrame:
    """Subject means (2 dp) without and with a household computer, and their difference."""
    flag = F.col("TIENE_COMPUTADOR_BIN")
    aggs = [F.count_if(flag == 0).alias("n_without"), F.count_if(flag == 1).alias("n_with")]
    for s in SUBJECTS:
        score = F.col(f"PUNT_{s}")
        aggs.append(rounded_mean(F.when(flag == 0, score), 2).alias(f"{s}__avg_without"))
        aggs.append(rounded_mean(F.when(flag == 1, score), 2).alias(f"{s}__avg_with"))
    wide = scores.agg(*aggs)
    rows = [
        F.struct(
            F.lit(s).alias("subject"),
            F.col(f"`{s}__avg_without`").alias("avg_without"),
            F.col(f"`{s}__avg_with`").alias("avg_with"),
        )
        for s in SUBJECTS
    ]
    out = wide.select("n_without", "n_with", F.inline(F.array(*rows)))
    return out.select(
        "subject",
        "avg_without",
        "avg_with",
        (F.col("avg_with") - F.col("avg_without")).alias("diff"),
        "n_without",
        "n_with",
    )


def internet_flag_counts(scores: DataFrame) -> DataFrame:
    """Frequency of each cleaned internet answer with its 0/1 flag."""
    return (
        scores.groupBy("FAMI_TIENEINTERNET", "TIENE_INTERNET_BIN")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), "FAMI_TIENEINTERNET")
    )


def score_band_counts(scores: DataFrame) -> DataFrame:
    """Number of valid sittings per global-score band."""
    return scores.groupBy("RANGO_PUNT_GLOBAL").agg(F.count(F.lit(1)).alias("n")).orderBy("RANGO_PUNT_GLOBAL")


def access_yearly_totals(access: DataFrame) -> DataFrame:
    """Reported accesses summed per year (quarterly stocks summed as reported)."""
    return access.groupBy("ANO").agg(F.sum("NUM_ACCESOS").alias("total")).orderBy("ANO")


def technology_share(access: DataFrame, k: int = 8) -> DataFrame:
    """The k technologies with most accesses, each as a percent of those k together."""
    totals = access.groupBy("TECNOLOGIA").agg(F.sum("NUM_ACCESOS").alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col("TECNOLOGIA").asc_nulls_last()).limit(k)
    together = top.select(F.sum("total")).scalar()
    return top.select(
        "TECNOLOGIA", "total", (F.lit(100.0) * F.col("total") / together).alias("pct")
    ).orderBy(F.col("total").desc(), F.col("TECNOLOGIA").asc_nulls_last())


def welfare_group_mix(welfare: DataFrame) -> DataFrame:
    """Mean share of people in each welfare group across municipalities, in percent (1 dp)."""
    wide = welfare.agg(
        *[
            rounded_mean(F.col(f"pct_grupo_{g}") * 100.0, 1).alias(f"{g}__pct")
            for g in WELFARE_GROUPS
        ]
    )
    return stack_wide(wide, "grupo", WELFARE_GROUPS, ["pct"])


def coverage_trend(education: DataFrame) -> DataFrame:
    """Unweighted mean net coverage per year, overall and by level, in percent (2 dp)."""
    levels = {
        "cobertura_neta": "COBERTURA_NETA",
        "primaria": "COBERTURA_NETA_PRIMARIA",
        "secundaria": "COBERTURA_NETA_SECUNDARIA",
        "media": "COBERTURA_NETA_MEDIA",
    }
    return (
        education.groupBy("ANO")
        .agg(*[rounded_mean(F.col(src) * 100.0, 2).alias(dst) for dst, src in levels.items()])
        .orderBy("ANO")
    )


def per_year_check(table: DataFrame, measure: str, digits: int = 1) -> DataFrame:
    """Rows and the rounded mean of ``measure`` per year of a written table."""
    return (
        table.groupBy("ANO")
        .agg(
            F.count(F.lit(1)).alias("n"),
            rounded_mean(measure, digits).alias("avg_punt"),
        )
        .orderBy("ANO")
    )


# The grain of one access report: a count restated later shares all of these.
ACCESS_GRAIN = ["ANO", "TRIMESTRE", "PROVEEDOR", "COD_MPIO", "SEGMENTO", "TECNOLOGIA"]


def access_restatements(typed_access: DataFrame) -> DataFrame:
    """Per year: report cells whose count was restated with a different value.

    Over typed reports with a readable count: ``cells`` distinct report cells,
    ``restated_cells`` those holding two or more different counts,
    ``restated_rows`` the rows in them and ``count_spread`` the summed
    difference between each restated cell's largest and smallest count.
    """
    cells = (
        typed_access.filter(F.col("NUM_ACCESOS").isNotNull())
        .groupBy(*ACCESS_GRAIN)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("NUM_ACCESOS").alias("values"),
            (F.max("NUM_ACCESOS") - F.min("NUM_ACCESOS")).alias("spread"),
        )
    )
    restated = F.col("values") > 1
    return (
        cells.groupBy("ANO")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.count_if(restated).alias("restated_cells"),
            F.coalesce(F.sum(F.when(restated, F.col("rows"))), F.lit(0)).cast("bigint").alias("restated_rows"),
            F.coalesce(F.sum(F.when(restated, F.col("spread"))), F.lit(0)).cast("bigint").alias("count_spread"),
        )
        .orderBy("ANO")
    )
