"""Gold layer: the municipality-by-year panel.

The exam and access tables are rolled up to municipality-year before any join
(aggregate-before-join), so the joins only ever see municipal-grain frames.
The rollups are skew-proof: a capital holding a large share of all sittings is
folded by map-side partial aggregation, and the exact median works on a
value-to-count map whose size is bounded by the 499 possible scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munipanel.functions import half_up_ratio, round_half_up, safe_ratio, sum_where
from munipanel.operators.relational import panel_join

PANEL_KEYS = ["COD_MPIO", "ANO"]

EDUCATION_MEASURES = [
    "POBLACION_5_16", "TASA_MATRICULACION_5_16", "COBERTURA_NETA", "COBERTURA_NETA_PRIMARIA",
    "COBERTURA_NETA_SECUNDARIA", "COBERTURA_NETA_MEDIA", "DESERCION", "APROBACION",
    "REPROBACION", "REPITENCIA", "TAMANO_PROMEDIO_DE_GRUPO", "SEDES_CONECTADAS_A_INTERNET",
]

# Welfare profile columns and their names in the panel.
WELFARE_MEASURES = {
    "n_personas": "sisben_n_personas",
    "n_hogares": "sisben_n_hogares",
    "fex_total": "sisben_poblacion_expandida",
    "idx_privacion": "idx_privacion",
    "pct_grupo_A": "pct_grupo_A",
    "pct_grupo_B": "pct_grupo_B",
    "pct_grupo_C": "pct_grupo_C",
    "pct_grupo_D": "pct_grupo_D",
    "pct_rural": "pct_rural_sisben",
}

PANEL_COLUMNS = [
    "COD_MPIO", "ANO", "COLE_DEPTO_UBICACION", "n_estudiantes", "avg_punt_global",
    "sd_punt_global", "med_punt_global", "avg_punt_lectura", "avg_punt_matematicas",
    "avg_punt_naturales", "avg_punt_sociales", "avg_punt_ingles", "pct_internet_icfes",
    "pct_computador_icfes", "pct_rural_colegio", "pct_colegio_oficial", "total_accesos",
    "n_proveedores", "avg_velocidad_bajada", "avg_velocidad_subida", "n_tecnologias",
    "accesos_residenciales", "accesos_corporativos", *EDUCATION_MEASURES,
    *WELFARE_MEASURES.values(), "accesos_per_capita_5_16", "brecha_internet_icfes_vs_real",
]

# Subject score columns and their panel mean names.
SUBJECT_MEANS = {
    "PUNT_LECTURA_CRITICA": "avg_punt_lectura",
    "PUNT_MATEMATICAS": "avg_punt_matematicas",
    "PUNT_C_NATURALES": "avg_punt_naturales",
    "PUNT_SOCIALES_CIUDADANAS": "avg_punt_sociales",
    "PUNT_INGLES": "avg_punt_ingles",
}


SCORE_GROUP = ["COD_MPIO", "ANO", "COLE_DEPTO_UBICACION"]


def rollup_scores(scores: DataFrame) -> DataFrame:
    """Exam rollup per (municipality, year, department name as written).

    Count; mean and sample sd of the global score (2 dp) and its exact lower
    median; subject means (2 dp); internet, computer, rural-school and
    public-school shares (4 dp).

    One scan, two aggregation levels. First a histogram per (group, score)
    that also carries the subject sums and flag counts: plain hash
    aggregation with map-side combine, whatever the number of groups per
    task. A running count over each group's at most 499 score rows gives the
    lower median (the smallest score with at least half the rows at or below
    it). The group level then adds the histogram up; the mean, the shares and
    the variance come from exact integer sums.
    """
    subj = {src: f"_s_{i}" for i, src in enumerate(SUBJECT_MEANS)}
    hist = scores.groupBy(*SCORE_GROUP, "PUNT_GLOBAL").agg(
        F.count(F.lit(1)).alias("_c"),
        *[F.sum(F.col(src).try_cast("decimal(28,8)")).alias(name) for src, name in subj.items()],
        *[F.count(F.col(src).try_cast("decimal(28,8)")).alias(f"{name}_n") for src, name in subj.items()],
        F.sum("TIENE_INTERNET_BIN").alias("_int"),
        F.sum("TIENE_COMPUTADOR_BIN").alias("_comp"),
        F.count_if(F.col("COLE_AREA_UBICACION") == "RURAL").alias("_rural"),
        F.count_if(F.col("COLE_NATURALEZA") == "OFICIAL").alias("_oficial"),
    )
    group = Window.partitionBy(*SCORE_GROUP)
    running = group.orderBy("PUNT_GLOBAL").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumns({"_cum": F.sum("_c").over(running), "_all": F.sum("_c").over(group)})
    score = F.col("PUNT_GLOBAL").cast("long")
    totals = hist.groupBy(*SCORE_GROUP).agg(
        F.sum("_c").alias("n_estudiantes"),
        F.sum(score * F.col("_c")).alias("_s1"),
        F.sum((score * score * F.col("_c")).cast("decimal(38,0)")).alias("_s2"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_all"), F.col("PUNT_GLOBAL"))).alias("med_punt_global"),
        *[F.sum(name).alias(name) for name in subj.values()],
        *[F.sum(f"{name}_n").alias(f"{name}_n") for name in subj.values()],
        *[F.sum(c).alias(c) for c in ("_int", "_comp", "_rural", "_oficial")],
    )
    n = F.col("n_estudiantes")
    s1 = F.col("_s1").cast("decimal(38,0)")
    spread = F.col("_s2") * n.cast("decimal(38,0)") - s1 * s1
    variance = F.when(n > 1, spread.cast("double") / (n.cast("double") * (n - 1).cast("double")))
    return totals.select(
        *SCORE_GROUP,
        "n_estudiantes",
        half_up_ratio(F.col("_s1"), n, 2).alias("avg_punt_global"),
        round_half_up(F.sqrt(variance), 2).alias("sd_punt_global"),
        F.col("med_punt_global").cast("int").alias("med_punt_global"),
        *[
            F.round(F.try_divide(F.col(name), F.col(f"{name}_n").cast("decimal(20,0)")), 2)
            .cast("double")
            .alias(SUBJECT_MEANS[src])
            for src, name in subj.items()
        ],
        half_up_ratio(F.col("_int"), n, 4).alias("pct_internet_icfes"),
        half_up_ratio(F.col("_comp"), n, 4).alias("pct_computador_icfes"),
        half_up_ratio(F.col("_rural"), n, 4).alias("pct_rural_colegio"),
        half_up_ratio(F.col("_oficial"), n, 4).alias("pct_colegio_oficial"),
    )


def rollup_access(access: DataFrame) -> DataFrame:
    """Access rollup per (municipality, year).

    Total, residential and corporate accesses (segments matched exactly),
    distinct providers and technologies, unweighted mean speeds (2 dp).

    The reports are first summed per (municipality, year, provider,
    technology) with plain hash aggregation; the distinct counts then run on
    that small intermediate instead of expanding every raw report.
    """
    dec = "decimal(28,8)"
    parts = access.groupBy(*PANEL_KEYS, "PROVEEDOR", "TECNOLOGIA").agg(
        F.sum("NUM_ACCESOS").alias("_total"),
        sum_where("NUM_ACCESOS", F.col("SEGMENTO") == "RESIDENCIAL").alias("_res"),
        sum_where("NUM_ACCESOS", F.col("SEGMENTO") == "CORPORATIVO").alias("_corp"),
        F.sum(F.col("VELOCIDAD_BAJADA").try_cast(dec)).alias("_down"),
        F.count(F.col("VELOCIDAD_BAJADA").try_cast(dec)).alias("_down_n"),
        F.sum(F.col("VELOCIDAD_SUBIDA").try_cast(dec)).alias("_up"),
        F.count(F.col("VELOCIDAD_SUBIDA").try_cast(dec)).alias("_up_n"),
    )

    def mean(total: str, count: str) -> Column:
        ratio = F.try_divide(F.sum(total), F.sum(count).cast("decimal(20,0)"))
        return F.round(ratio, 2).cast("double")

    return parts.groupBy(*PANEL_KEYS).agg(
        F.sum("_total").alias("total_accesos"),
        F.count_distinct("PROVEEDOR").alias("n_proveedores"),
        mean("_down", "_down_n").alias("avg_velocidad_bajada"),
        mean("_up", "_up_n").alias("avg_velocidad_subida"),
        F.count_distinct("TECNOLOGIA").alias("n_tecnologias"),
        F.sum("_res").alias("accesos_residenciales"),
        F.sum("_corp").alias("accesos_corporativos"),
    )


def gold_panel(
    scores: DataFrame, access: DataFrame, education: DataFrame, welfare: DataFrame
) -> DataFrame:
    """The 46-column panel from the four silver tables.

    The exam rollup is left-joined to the access rollup and the twelve
    education measures on (municipality, year), then to the welfare profile on
    the municipality. A repeated education row repeats the panel row. Adds
    accesses per child aged 5-16 and the declared-minus-measured internet gap.
    """
    edu = education.select(*PANEL_KEYS, *EDUCATION_MEASURES)
    wel = welfare.select(
        "COD_MPIO", *[F.col(src).alias(dst) for src, dst in WELFARE_MEASURES.items()]
    )
    panel = panel_join(
        rollup_scores(scores),
        [(rollup_access(access), PANEL_KEYS), (edu, PANEL_KEYS), (wel, ["COD_MPIO"])],
    )
    per_capita = safe_ratio("total_accesos", "POBLACION_5_16")
    panel = panel.withColumns(
        {
            "accesos_per_capita_5_16": per_capita,
            "brecha_internet_icfes_vs_real": F.col("pct_internet_icfes") - per_capita,
        }
    )
    return panel.select(*PANEL_COLUMNS)
