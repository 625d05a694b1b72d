"""Silver layer: typed, cleaned versions of the four raw registry sources.

This module is the only place that knows the raw column names. Each cleaner is
one projection plus the validity filters, so Catalyst collapses the whole
step into a single scan-project-filter stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.functions import (
    band,
    composite_key,
    decimal_comma,
    fill_category,
    flag_equals,
    fold_upper,
    lenient_integer,
    pad_code,
    percent_fraction,
    period_year,
    plain_double,
    share_where,
    slugify,
)
from munipanel.operators.relational import rename_present

SUBJECTS = ["LECTURA_CRITICA", "MATEMATICAS", "C_NATURALES", "SOCIALES_CIUDADANAS", "INGLES"]
WELFARE_GROUPS = ["A", "B", "C", "D"]
INDICATORS = [f"I{i}" for i in range(1, 16)]
# Education headers whose values are percent text.
PERCENT_PREFIXES = ("TASA_", "COBERTURA_", "DESERCION", "APROBACION", "REPROBACION", "REPITENCIA")

SCORE_COLUMNS = [
    "PERIODO", "ANO", "ESTU_CONSECUTIVO", "COD_DEPTO", "COD_MPIO", "COLE_DEPTO_UBICACION",
    "COLE_MCPIO_UBICACION", "COLE_AREA_UBICACION", "COLE_BILINGUE", "COLE_CALENDARIO",
    "COLE_CARACTER", "COLE_NATURALEZA", "COLE_JORNADA", "COLE_GENERO", "ESTU_GENERO",
    "FAMI_ESTRATOVIVIENDA", "FAMI_TIENEINTERNET", "FAMI_TIENECOMPUTADOR", "TIENE_INTERNET_BIN",
    "TIENE_COMPUTADOR_BIN", "PUNT_GLOBAL", "RANGO_PUNT_GLOBAL",
] + [f"PUNT_{s}" for s in SUBJECTS]

ACCESS_COLUMNS = [
    "ANO", "TRIMESTRE", "PROVEEDOR", "COD_DEPTO", "DEPARTAMENTO", "COD_MPIO", "MUNICIPIO",
    "SEGMENTO", "TECNOLOGIA", "VELOCIDAD_BAJADA", "VELOCIDAD_SUBIDA", "NUM_ACCESOS",
]

EDUCATION_COLUMNS = [
    "ANO", "COD_MPIO", "MUNICIPIO", "COD_DEPTO", "DEPARTAMENTO", "CODIGO_ETC", "ETC",
    "POBLACION_5_16", "TASA_MATRICULACION_5_16", "COBERTURA_NETA", "COBERTURA_NETA_TRANSICION",
    "COBERTURA_NETA_PRIMARIA", "COBERTURA_NETA_SECUNDARIA", "COBERTURA_NETA_MEDIA",
    "COBERTURA_BRUTA", "COBERTURA_BRUTA_TRANSICION", "COBERTURA_BRUTA_PRIMARIA",
    "COBERTURA_BRUTA_SECUNDARIA", "COBERTURA_BRUTA_MEDIA", "TAMANO_PROMEDIO_DE_GRUPO",
    "SEDES_CONECTADAS_A_INTERNET",
] + [
    f"{m}{lvl}"
    for m in ("DESERCION", "APROBACION", "REPROBACION", "REPITENCIA")
    for lvl in ("", "_TRANSICION", "_PRIMARIA", "_SECUNDARIA", "_MEDIA")
]

# ---------------------------------------------------------------- exam results


def global_score(raw: DataFrame) -> Column:
    """The global score read as an integer (whole part of a plain decimal)."""
    return lenient_integer(raw["PUNT_GLOBAL"])


def score_rules(raw: DataFrame) -> list[tuple[str, Column]]:
    """Ordered validity rules on the global score."""
    s = global_score(raw)
    return [
        ("score_present", s.isNotNull()),
        ("score_positive", s > 0),
        ("score_below_500", s < 500),
    ]


def silver_scores(raw: DataFrame) -> DataFrame:
    """Typed exam sittings with a valid global score (0 < score < 500).

    Repeats are kept. Subject scores accept a decimal comma; household
    internet/computer answers get an explicit unknown category and a 0/1 flag
    that is 1 only for ``'SI'``; place names lose Spanish accents and are
    upper-cased; codes are zero-padded; the year comes from the period and the
    score gets a BAJO/MEDIO/ALTO band.
    """
    score = global_score(raw)
    # The NOT NULL conjunct is implied by the range test; it lets Parquet skip
    # row groups that hold no score at all.
    return typed_scores(raw.filter(F.col("PUNT_GLOBAL").isNotNull() & (score > 0) & (score < 500)))


def typed_scores(kept: DataFrame) -> DataFrame:
    """Exam sittings typed and cleaned, whatever their global score."""
    internet = fill_category(kept["FAMI_TIENEINTERNET"])
    computer = fill_category(kept["FAMI_TIENECOMPUTADOR"])
    score = lenient_integer(kept["PUNT_GLOBAL"])
    return kept.select(
        F.col("PERIODO"),
        period_year("PERIODO").alias("ANO"),
        F.col("ESTU_CONSECUTIVO"),
        pad_code("COLE_COD_DEPTO_UBICACION", 2).alias("COD_DEPTO"),
        pad_code("COLE_COD_MCPIO_UBICACION", 5).alias("COD_MPIO"),
        fold_upper("COLE_DEPTO_UBICACION").alias("COLE_DEPTO_UBICACION"),
        fold_upper("COLE_MCPIO_UBICACION").alias("COLE_MCPIO_UBICACION"),
        *[
            F.col(c)
            for c in (
                "COLE_AREA_UBICACION", "COLE_BILINGUE", "COLE_CALENDARIO", "COLE_CARACTER",
                "COLE_NATURALEZA", "COLE_JORNADA", "COLE_GENERO", "ESTU_GENERO",
                "FAMI_ESTRATOVIVIENDA",
            )
        ],
        internet.alias("FAMI_TIENEINTERNET"),
        computer.alias("FAMI_TIENECOMPUTADOR"),
        flag_equals(internet, "SI").alias("TIENE_INTERNET_BIN"),
        flag_equals(computer, "SI").alias("TIENE_COMPUTADOR_BIN"),
        score.alias("PUNT_GLOBAL"),
        band(score, [200, 300], ["BAJO", "MEDIO", "ALTO"]).alias("RANGO_PUNT_GLOBAL"),
        *[decimal_comma(f"PUNT_{s}").alias(f"PUNT_{s}") for s in SUBJECTS],
    )


# ---------------------------------------------------------------- access reports

# Raw export headers and their silver names.
ACCESS_RENAMES = {"AÑO": "ANO", "No DE ACCESOS": "NO_DE_ACCESOS"}


def typed_access(raw: DataFrame) -> DataFrame:
    """Access reports typed and normalised, before any filter.

    Year, quarter and count take the whole part of a plain decimal
    (``'1.234'`` is 1); speeds accept a decimal comma; names lose Spanish
    accents and are upper-cased; the segment is only upper-cased.
    """
    raw = rename_present(raw, ACCESS_RENAMES)
    return raw.select(
        lenient_integer("ANO").alias("ANO"),
        lenient_integer("TRIMESTRE").alias("TRIMESTRE"),
        fold_upper("PROVEEDOR").alias("PROVEEDOR"),
        pad_code("COD_DEPARTAMENTO", 2).alias("COD_DEPTO"),
        fold_upper("DEPARTAMENTO").alias("DEPARTAMENTO"),
        pad_code("COD_MUNICIPIO", 5).alias("COD_MPIO"),
        fold_upper("MUNICIPIO").alias("MUNICIPIO"),
        F.upper("SEGMENTO").alias("SEGMENTO"),
        fold_upper("TECNOLOGIA").alias("TECNOLOGIA"),
        decimal_comma("VELOCIDAD_BAJADA").alias("VELOCIDAD_BAJADA"),
        decimal_comma("VELOCIDAD_SUBIDA").alias("VELOCIDAD_SUBIDA"),
        lenient_integer("NO_DE_ACCESOS", "bigint").alias("NUM_ACCESOS"),
    )


def access_rules() -> list[tuple[str, Column]]:
    """Ordered validity rules on typed access reports."""
    return [
        ("accesses_valid", F.col("NUM_ACCESOS").isNotNull() & (F.col("NUM_ACCESOS") >= 0)),
        ("download_positive", F.col("VELOCIDAD_BAJADA").isNotNull() & (F.col("VELOCIDAD_BAJADA") > 0)),
    ]


def silver_access(raw: DataFrame) -> DataFrame:
    """Typed access reports with a valid count and a positive download speed.

    No deduplication: repeats and restated reports are kept as delivered.
    """
    typed = typed_access(raw)
    for _, rule in access_rules():
        typed = typed.filter(rule)
    return typed


# ---------------------------------------------------------------- welfare registry


def typed_people(raw: DataFrame) -> DataFrame:
    """Registry people with padded municipality code and typed fields."""
    return raw.select(
        pad_code("cod_mpio", 5).alias("COD_MPIO"),
        F.col("CORTE"),
        F.col("HOGAR"),
        F.upper("Grupo").alias("Grupo"),
        lenient_integer("ZONA").alias("ZONA"),
        plain_double("FEX").alias("FEX"),
        *[lenient_integer(i).alias(i) for i in INDICATORS],
    )


def welfare_rules() -> list[tuple[str, Column]]:
    """Ordered validity rules on typed registry people."""
    return [
        ("code_present", F.col("COD_MPIO").isNotNull() & (F.col("COD_MPIO") != "")),
        ("group_valid", F.col("Grupo").isin(*WELFARE_GROUPS)),
    ]


def silver_welfare(raw: DataFrame) -> DataFrame:
    """One unweighted welfare profile per municipality.

    People, distinct households (cut, code and household number), summed
    expansion factor, rural-centre share (``ZONA = 2``), group shares,
    indicator means and the deprivation index (their sum, NULL if any mean is).
    """
    people = typed_people(raw)
    for _, rule in welfare_rules():
        people = people.filter(rule)
    means = [F.avg(i).alias(f"avg_{i}") for i in INDICATORS]
    profile = people.groupBy("COD_MPIO").agg(
        F.count(F.lit(1)).alias("n_personas"),
        F.count_distinct(composite_key("CORTE", "COD_MPIO", "HOGAR")).alias("n_hogares"),
        # Expansion factors are decimal text: an exact decimal sum does not depend on order.
        F.sum(F.col("FEX").try_cast("decimal(28,8)")).cast("double").alias("fex_total"),
        share_where(F.col("ZONA") == 2).alias("pct_rural"),
        *[share_where(F.col("Grupo") == g).alias(f"pct_grupo_{g}") for g in WELFARE_GROUPS],
        *means,
    )
    index = sum((F.col(f"avg_{i}") for i in INDICATORS[1:]), F.col(f"avg_{INDICATORS[0]}"))
    return profile.withColumn("idx_privacion", index)


# ---------------------------------------------------------------- school indicators


def header_slugs(columns: list[str]) -> list[tuple[int, str, str, bool]]:
    """(position, raw header, slug, collides) for each header, in order.

    Two headers collide when their slugs are equal ignoring case.
    """
    slugs = [slugify(c) for c in columns]
    folded = [s.casefold() for s in slugs]
    return [
        (i + 1, raw, s, folded.count(s.casefold()) > 1)
        for i, (raw, s) in enumerate(zip(columns, slugs))
    ]


def slugify_columns(df: DataFrame) -> DataFrame:
    """Renames every header to its slug in one projection; colliding slugs are an error."""
    report = header_slugs(df.columns)
    clashes = sorted({s for _, _, s, c in report if c})
    if clashes:
        raise ValueError(f"headers collide after slugifying: {clashes}")
    return df.toDF(*[s for _, _, s, _ in report])


def typed_education(raw: DataFrame) -> DataFrame:
    """School indicators with slug headers, padded codes and typed values, before filters."""
    df = slugify_columns(raw)
    exprs = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        if c == "CODIGO_MUNICIPIO":
            exprs.append(pad_code(col, 5).alias("COD_MPIO"))
        elif c == "CODIGO_DEPARTAMENTO":
            exprs.append(pad_code(col, 2).alias("COD_DEPTO"))
        elif c == "ANO":
            exprs.append(lenient_integer(col).alias("ANO"))
        elif c in ("POBLACION_5_16", "SEDES_CONECTADAS_A_INTERNET"):
            exprs.append(lenient_integer(col, "bigint").alias(c))
        elif c == "TAMANO_PROMEDIO_DE_GRUPO":
            exprs.append(plain_double(col).alias(c))
        elif c.startswith(PERCENT_PREFIXES):
            exprs.append(percent_fraction(col).alias(c))
        else:
            exprs.append(col)
    return df.select(*exprs)


def education_rules() -> list[tuple[str, Column]]:
    """Ordered validity rules on typed school indicators."""
    return [
        ("keys_present", F.col("COD_MPIO").isNotNull() & F.col("ANO").isNotNull()),
        ("population_positive", F.col("POBLACION_5_16") > 0),
    ]


def silver_education(raw: DataFrame) -> DataFrame:
    """Typed school indicators with both keys and a positive child population."""
    typed = typed_education(raw)
    for _, rule in education_rules():
        typed = typed.filter(rule)
    present = [c for c in EDUCATION_COLUMNS if c in typed.columns]
    return typed.select(*present)
