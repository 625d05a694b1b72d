"""Statistical questions over the municipality-by-year panel.

*Exposure* is the household internet share reported by exam takers
(``pct_internet_icfes``) and *outcome* the mean global score
(``avg_punt_global``). Means over the panel are unweighted means of
municipality-year means. Quantile cuts come from Spark's sketch and stay in
the plan as scalar subqueries; correlations are one aggregation each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from munipanel.functions import pearson, round_half_up, rounded_mean
from munipanel.operators.quantiles import labelled, quantile_cuts, with_cuts, with_quantile_bucket
from munipanel.operators.frames import pivot_mean
from munipanel.operators.relational import stack_wide, top_k

EXPOSURE = "pct_internet_icfes"
OUTCOME = "avg_punt_global"
QUARTILES = [0.25, 0.5, 0.75]
QUARTILE_LABELS = ["Q1 (bajo)", "Q2", "Q3", "Q4 (alto)"]

# Thirteen socioeconomic candidates, the baseline first.
DRIVER_CANDIDATES = [
    "pct_internet_icfes", "accesos_per_capita_5_16", "avg_velocidad_bajada", "idx_privacion",
    "pct_grupo_A", "pct_grupo_D", "pct_rural_sisben", "pct_rural_colegio", "COBERTURA_NETA",
    "DESERCION", "APROBACION", "n_estudiantes", "POBLACION_5_16",
]

# The regression features in their fixed order, followed by the outcome.
CORRELATION_COLUMNS = [
    "pct_internet_icfes", "accesos_per_capita_5_16", "idx_privacion", "pct_grupo_A",
    "COBERTURA_NETA", "avg_velocidad_bajada", "n_proveedores", "pct_rural_sisben", "DESERCION",
    "APROBACION", "n_estudiantes", "POBLACION_5_16", "avg_punt_global",
]

DESCRIBED = [
    "n_estudiantes", "avg_punt_global", "pct_internet_icfes", "accesos_per_capita_5_16",
    "idx_privacion", "pct_grupo_A", "COBERTURA_NETA", "DESERCION",
]


def zone(col: str = "pct_rural_colegio") -> F.Column:
    """'Rural' when at least half the schools are rural, else 'Urbano/Mixto' (NULL included)."""
    return F.when(F.col(col) >= 0.5, F.lit("Rural")).otherwise(F.lit("Urbano/Mixto"))


def exposure_quartiles(panel: DataFrame, x: str = EXPOSURE, y: str = OUTCOME) -> DataFrame:
    """Complete (x, y) rows with ``q`` (0-3) and ``q_internet_lbl`` from quartile cuts of x."""
    rows = panel.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    rows = with_quantile_bucket(rows, x, QUARTILES, "q")
    return rows.withColumn("q_internet_lbl", labelled(F.col("q"), QUARTILE_LABELS))


def internet_quartile_profile(panel: DataFrame, x: str = EXPOSURE, y: str = OUTCOME) -> DataFrame:
    """Count and mean outcome (2 dp) per exposure quartile, with the overall correlation."""
    rows = exposure_quartiles(panel, x, y)
    r = rows.select(pearson(x, y)).scalar()
    return (
        rows.groupBy("q", "q_internet_lbl")
        .agg(
            F.count(F.lit(1)).alias("n_mpio_anos"),
            rounded_mean(y, 2).alias("avg_punt"),
        )
        .withColumn("r", r)
        .orderBy("q")
        .select("q_internet_lbl", "n_mpio_anos", "avg_punt", "r")
    )


def rural_urban_by_quartile(panel: DataFrame) -> DataFrame:
    """Rural against urban-or-mixed municipality-years inside each exposure quartile."""
    rows = exposure_quartiles(panel).withColumn("zona", zone())
    return (
        rows.groupBy("zona", "q", "q_internet_lbl")
        .agg(
            F.count(F.lit(1)).alias("n_mpio_anos"),
            rounded_mean(OUTCOME, 2).alias("avg_punt"),
        )
        .orderBy("zona", "q")
        .select("zona", "q_internet_lbl", "n_mpio_anos", "avg_punt")
    )


def rural_urban_pivot(panel: DataFrame) -> DataFrame:
    """Mean outcome (1 dp) with one row per zone and one column per exposure quartile.

    The wide form of ``rural_urban_by_quartile``; the quartile labels are fixed,
    so the pivot needs no discovery pass, and an empty cell is NULL.
    """
    rows = exposure_quartiles(panel).withColumn("zona", zone())
    return pivot_mean(rows, ["zona"], "q_internet_lbl", QUARTILE_LABELS, OUTCOME, 1)


def poverty_within_quartiles(panel: DataFrame) -> DataFrame:
    """Deprivation-outcome correlation inside each exposure quartile and overall ('ALL').

    Cuts are fixed on all complete rows before rows without a deprivation
    index are dropped. One ``rollup`` gives the per-quartile and total rows.
    """
    rows = exposure_quartiles(panel).filter(F.col("idx_privacion").isNotNull())
    out = rows.rollup("q_internet_lbl").agg(
        F.count(F.lit(1)).alias("n"),
        pearson("idx_privacion", OUTCOME).alias("r"),
        F.avg(OUTCOME).alias("avg_punt"),
        F.grouping("q_internet_lbl").alias("g"),
    )
    return out.select(
        F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("q_internet_lbl")).alias("q_internet_lbl"),
        "n",
        "r",
        "avg_punt",
    ).orderBy("q_internet_lbl")


def internet_extremes_contrast(panel: DataFrame, lo: float = 0.2, hi: float = 0.8) -> DataFrame:
    """Highest against lowest fifth of exposure: counts, outcome spread, means and the gap."""
    rows = panel.filter(F.col(EXPOSURE).isNotNull() & F.col(OUTCOME).isNotNull())
    x, cuts = F.col(EXPOSURE), F.col("_cuts")
    grupo = F.when(x >= F.element_at(cuts, 2), F.lit("ALTA")).when(
        x <= F.element_at(cuts, 1), F.lit("BAJA")
    )
    tagged = with_cuts(rows, EXPOSURE, [lo, hi]).withColumn("grupo", grupo).filter(F.col("grupo").isNotNull())
    diff = tagged.select(
        F.avg(F.when(F.col("grupo") == "ALTA", F.col(OUTCOME)))
        - F.avg(F.when(F.col("grupo") == "BAJA", F.col(OUTCOME)))
    ).scalar()
    return (
        tagged.groupBy("grupo")
        .agg(
            F.count(F.lit(1)).alias("n_mpio_anos"),
            rounded_mean(OUTCOME, 2).alias("avg_punt"),
            round_half_up(F.stddev_samp(OUTCOME), 2).alias("std_punt"),
            rounded_mean(EXPOSURE, 3).alias("pct_internet_medio"),
            rounded_mean("idx_privacion", 2).alias("privacion_media"),
        )
        .withColumn("diff", diff)
        .orderBy("grupo")
    )


def driver_ranking(
    panel: DataFrame,
    candidates: Sequence[str] = DRIVER_CANDIDATES,
    target: str = OUTCOME,
    baseline: str = EXPOSURE,
    margin: float = 0.02,
) -> DataFrame:
    """Candidates ranked by the strength of their correlation with the outcome.

    ``r_pairwise`` skips NULL candidate values; ``r_zero`` takes them as 0
    (the zero-filled reading ranks). ``mark`` compares the strength with the
    baseline's. All 2x13 correlations come from one aggregation.
    """
    rows = panel.filter(F.col(target).isNotNull())
    aggs = []
    for c in candidates:
        aggs.append(pearson(c, target).alias(f"{c}__r_pairwise"))
        aggs.append(pearson(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), target).alias(f"{c}__r_zero"))
    long = stack_wide(rows.agg(*aggs), "candidate", candidates, ["r_pairwise", "r_zero"])
    long = long.withColumn("strength", F.coalesce(F.abs("r_zero"), F.lit(0.0)))
    # The frame holds one row per candidate, so the unpartitioned window is tiny.
    whole = Window.partitionBy()
    base = F.max(F.when(F.col("candidate") == baseline, F.col("strength"))).over(whole)
    rank = F.row_number().over(Window.orderBy(F.col("strength").desc(), F.col("candidate")))
    mark = (
        F.when(F.col("strength") - base > margin, F.lit("above"))
        .when(base - F.col("strength") > margin, F.lit("below"))
        .otherwise(F.lit("similar"))
    )
    return long.select(
        "candidate", "r_pairwise", "r_zero", "strength", rank.alias("rank"), mark.alias("mark")
    ).orderBy("rank")


def coverage_connectivity(panel: DataFrame) -> DataFrame:
    """Net-coverage quartiles against exposure, with coverage and enrolment correlations."""
    rows = panel.filter(F.col("COBERTURA_NETA").isNotNull() & F.col(EXPOSURE).isNotNull())
    r_cov = rows.select(pearson("COBERTURA_NETA", EXPOSURE)).scalar()
    r_enrol = panel.select(pearson("TASA_MATRICULACION_5_16", EXPOSURE)).scalar()
    return (
        with_quantile_bucket(rows, "COBERTURA_NETA", QUARTILES, "q_cob")
        .groupBy("q_cob")
        .agg(
            F.count(F.lit(1)).alias("n"),
            rounded_mean(EXPOSURE, 3).alias("avg_pct_internet"),
            rounded_mean(OUTCOME, 2).alias("avg_punt"),
        )
        .withColumns({"r_cov": r_cov, "r_enrol": r_enrol})
        .orderBy("q_cob")
    )


def latest_snapshot_rows(panel: DataFrame, min_students: int = 30) -> DataFrame:
    """Panel rows of the table-wide latest year backed by at least ``min_students`` sittings."""
    latest = panel.select(F.max("ANO")).scalar()
    return panel.filter((F.col("ANO") == latest) & (F.col("n_estudiantes") >= min_students))


def with_anomaly_flag(snapshot: DataFrame, p_hi: float = 0.75, p_lo: float = 0.25) -> DataFrame:
    """Adds ``anom``: high exposure (>= its P75) and low outcome (<= its P25) in the snapshot."""
    x_hi = quantile_cuts(snapshot, EXPOSURE, [p_hi])
    y_lo = quantile_cuts(snapshot, OUTCOME, [p_lo])
    cut = snapshot.withColumns({"_x_hi": F.element_at(x_hi, 1), "_y_lo": F.element_at(y_lo, 1)})
    flag = F.coalesce((F.col(EXPOSURE) >= F.col("_x_hi")) & (F.col(OUTCOME) <= F.col("_y_lo")), F.lit(False))
    return cut.withColumn("anom", flag).drop("_x_hi", "_y_lo")


ANOMALY_COLUMNS = [
    "COD_MPIO", "COLE_DEPTO_UBICACION", "n_estudiantes", "avg_punt_global", "pct_internet_icfes",
    "idx_privacion", "pct_grupo_A", "COBERTURA_NETA", "DESERCION",
]


def connectivity_anomalies(panel: DataFrame) -> DataFrame:
    """Latest-year municipalities with high internet share but low mean score."""
    snap = with_anomaly_flag(latest_snapshot_rows(panel))
    return (
        snap.filter(F.col("anom"))
        .select(*ANOMALY_COLUMNS)
        .orderBy(F.col(EXPOSURE).desc(), F.col("COD_MPIO"))
    )


def anomaly_contrast(panel: DataFrame) -> DataFrame:
    """Anomalies against the rest of the latest-year snapshot, both rows always present."""
    flagged = with_anomaly_flag(latest_snapshot_rows(panel))
    measures = {
        "avg_pct_internet": (EXPOSURE, 3),
        "avg_punt": (OUTCOME, 2),
        "avg_priv": ("idx_privacion", 2),
        "avg_pct_grupo_A": ("pct_grupo_A", 3),
        "avg_desercion": ("DESERCION", 3),
        "avg_cobertura": ("COBERTURA_NETA", 3),
    }
    groups = {"anomalous": F.col("anom"), "rest": ~F.col("anom")}
    aggs = []
    for g, cond in groups.items():
        aggs.append(F.count_if(cond).alias(f"{g}__n_mpio"))
        for name, (src, digits) in measures.items():
            aggs.append(rounded_mean(F.when(cond, F.col(src)), digits).alias(f"{g}__{name}"))
    return stack_wide(flagged.agg(*aggs), "grupo", list(groups), ["n_mpio", *measures])


def anomaly_hotspots(panel: DataFrame, k: int = 10) -> DataFrame:
    """Departments with the most latest-year anomalies."""
    snap = with_anomaly_flag(latest_snapshot_rows(panel))
    counts = (
        snap.filter(F.col("anom"))
        .groupBy("COLE_DEPTO_UBICACION")
        .agg(F.count(F.lit(1)).alias("n_anomalos"))
    )
    return counts.orderBy(
        F.col("n_anomalos").desc(), F.col("COLE_DEPTO_UBICACION").asc_nulls_last()
    ).limit(k)


def quantile_profile(
    panel: DataFrame,
    col: str,
    probs: Sequence[float],
    out: str,
    measures: dict[str, tuple[str, int]],
    require: Sequence[str] = (),
) -> DataFrame:
    """Count and rounded means per quantile bucket of ``col`` over rows where it is present."""
    cond = F.col(col).isNotNull()
    for r in require:
        cond = cond & F.col(r).isNotNull()
    rows = panel.filter(cond)
    return (
        with_quantile_bucket(rows, col, probs, out)
        .groupBy(out)
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[rounded_mean(src, d).alias(name) for name, (src, d) in measures.items()],
        )
        .orderBy(out)
    )


def deprivation_quintiles(panel: DataFrame) -> DataFrame:
    """Mean outcome and exposure per deprivation-index quintile."""
    return quantile_profile(
        panel,
        "idx_privacion",
        [0.2, 0.4, 0.6, 0.8],
        "quintile",
        {"avg_punt": (OUTCOME, 2), "avg_internet": (EXPOSURE, 4)},
    )


def speed_quartiles(panel: DataFrame) -> DataFrame:
    """Mean outcome per quartile of mean download speed."""
    return quantile_profile(
        panel,
        "avg_velocidad_bajada",
        QUARTILES,
        "quartile",
        {"avg_speed": ("avg_velocidad_bajada", 2), "avg_punt": (OUTCOME, 2)},
        require=[OUTCOME],
    )


def rural_urban_gap_by_year(panel: DataFrame) -> DataFrame:
    """Outcome and exposure of rural against urban-or-mixed municipality-years, per year."""
    return (
        panel.withColumn("zona", zone())
        .groupBy("ANO", "zona")
        .agg(
            F.count(F.lit(1)).alias("n"),
            rounded_mean(OUTCOME, 2).alias("avg_punt"),
            rounded_mean(EXPOSURE, 4).alias("avg_internet"),
        )
        .orderBy("ANO", "zona")
    )


def digital_gap_trend(panel: DataFrame) -> DataFrame:
    """Per year: rows, mean exposure, mean outcome and mean accesses per child."""
    return (
        panel.groupBy("ANO")
        .agg(
            F.count(F.lit(1)).alias("n"),
            rounded_mean(EXPOSURE, 4).alias("avg_internet"),
            rounded_mean(OUTCOME, 2).alias("avg_punt"),
            rounded_mean("accesos_per_capita_5_16", 4).alias("avg_accesos_pc"),
        )
        .orderBy("ANO")
    )


TOP_BOTTOM_COLUMNS = [
    "COD_MPIO", "COLE_DEPTO_UBICACION", "avg_punt_global", "pct_internet_icfes",
    "idx_privacion", "pct_rural_colegio", "n_estudiantes",
]


def top_bottom_municipalities(panel: DataFrame, k: int = 10) -> DataFrame:
    """The k best and k worst latest-year rows by outcome, with context columns."""
    latest = panel.select(F.max("ANO")).scalar()
    rows = panel.filter((F.col("ANO") == latest) & F.col(OUTCOME).isNotNull())
    ties = [F.col("COD_MPIO").asc_nulls_last(), F.col("COLE_DEPTO_UBICACION").asc_nulls_last()]
    top = top_k(rows, [F.col(OUTCOME).desc(), *ties], k).withColumn("side", F.lit("top"))
    bottom = top_k(rows, [F.col(OUTCOME).asc(), *ties], k).withColumn("side", F.lit("bottom"))
    cols = ["side", F.col("rank").cast("int").alias("rank"), *TOP_BOTTOM_COLUMNS]
    return top.select(*cols).unionByName(bottom.select(*cols))


def department_ranking_latest(panel: DataFrame) -> DataFrame:
    """Departments by unweighted mean municipal outcome in the latest year."""
    latest = panel.select(F.max("ANO")).scalar()
    depts = (
        panel.filter(F.col("ANO") == latest)
        .groupBy("COLE_DEPTO_UBICACION")
        .agg(
            F.count(F.lit(1)).alias("n_mpio"),
            rounded_mean(OUTCOME, 2).alias("avg_punt"),
        )
    )
    # One row per department: the unpartitioned ranking window stays small.
    order = Window.orderBy(F.col("avg_punt").desc_nulls_last(), F.col("COLE_DEPTO_UBICACION").asc_nulls_last())
    return depts.withColumn("rank", F.row_number().over(order)).orderBy("rank")


def corr_matrix(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pairwise complete-case count and Pearson r for every ordered pair a < b, in one pass."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs.append(F.count_if(both).alias(f"p{i}__n"))
        aggs.append(pearson(a, b).alias(f"p{i}__r"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(a).alias("a"), F.lit(b).alias("b"),
            F.col(f"p{i}__n").alias("n"), F.col(f"p{i}__r").alias("r"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return wide.select(F.inline(F.array(*rows)))


def privation_scatter(panel: DataFrame, cap: int = 2000) -> DataFrame:
    """Complete deprivation-score points with a bubble size capped at ``cap``."""
    need = ["idx_privacion", OUTCOME, "n_estudiantes", "pct_rural_sisben"]
    rows = panel.dropna(subset=need)
    return rows.select(
        "COD_MPIO", "ANO", "idx_privacion", OUTCOME, "n_estudiantes", "pct_rural_sisben",
        F.least(F.col("n_estudiantes"), F.lit(cap).cast("bigint")).alias("size"),
    )


# A panel column that is NULL exactly when its side of the left join found no row.
JOIN_SIDES = {"access": "total_accesos", "education": "POBLACION_5_16", "welfare": "sisben_n_personas"}


def panel_coverage_gaps(panel: DataFrame) -> DataFrame:
    """Per year and joined side: panel rows and how many found no matching row on that side.

    Output: ``ANO, side, n_rows, n_missing, pct_missing`` (percent, 2 dp). One
    aggregation per year; the three sides are unpivoted from it.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(col).isNull()).alias(f"{side}__n_missing") for side, col in JOIN_SIDES.items()]
    per_year = panel.groupBy("ANO").agg(*aggs)
    rows = [F.struct(F.lit(side).alias("side"), F.col(f"{side}__n_missing").alias("n_missing")) for side in JOIN_SIDES]
    long = per_year.select("ANO", "n_rows", F.inline(F.array(*rows)))
    return long.select(
        "ANO", "side", "n_rows", "n_missing",
        round_half_up(F.try_divide(F.col("n_missing") * 100.0, F.col("n_rows")), 2).alias("pct_missing"),
    ).orderBy("ANO", "side")
