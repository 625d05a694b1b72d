"""Reference SQL (DuckDB dialect) stating what the layer and analysis jobs compute.

Each constant is a complete query over the raw tables registered as views
under their own names (``exam_results``, ``access_reports``,
``registry_people``, ``school_indicators``, ``exam_api_pages``,
``weather_payloads``, ``staff_records``). The tests run the Spark job and
the SQL on the same tables and compare the rows. The SQL uses exact
quantiles (``quantile_disc``), which the Spark jobs approximate within their
documented rank error.
"""

from __future__ import annotations

# Spanish accented letters (capital, then small) and their ASCII folds.
_ACCENTED = "ÁÉÍÓÚÜÑáéíóúüñ"
_FOLDED = "AEIOUUNaeiouun"
_INDICATORS = [f"I{i}" for i in range(1, 16)]


def _li(col: str, typ: str = "INTEGER") -> str:
    """Whole part of a plain decimal, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract({col}, '^([+-]?[0-9]+)', 1) AS {typ}) END)"
    )


def _dc(col: str) -> str:
    """Decimal comma read as a double."""
    return f"TRY_CAST(replace({col}, ',', '.') AS DOUBLE)"


def _fold(col: str) -> str:
    return f"upper(translate({col}, '{_ACCENTED}', '{_FOLDED}'))"


def _round(expr: str, digits: int) -> str:
    """Half-up rounding of the shortest decimal form, as Spark's round does."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), {digits}) AS DOUBLE)"


def _rmean(expr: str, digits: int) -> str:
    """Exact mean rounded half-up: integer arithmetic on values scaled by 10^8."""
    scaled = f"sum(CAST(round(CAST({expr} AS DECIMAL(38, 8)) * 100000000) AS HUGEINT))"
    k = f"(count({expr}) * CAST({10 ** (8 - digits)} AS HUGEINT))"
    return (
        f"(CASE WHEN count({expr}) > 0 THEN sign({scaled}) * ((2 * abs({scaled}) + {k}) // (2 * {k}))"
        f" / {10 ** digits}.0 END)"
    )


def _pct(col: str) -> str:
    s = f"replace({col}, '%', '')"
    return f"(CASE WHEN {s} NOT IN ('', 'NULL') THEN TRY_CAST({s} AS DOUBLE) / 100 END)"


def _pearson(x: str, y: str) -> str:
    sxx, syy, sxy = f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})", f"regr_sxy({y}, {x})"
    return f"(CASE WHEN {sxx} * {syy} > 0 THEN {sxy} / sqrt({sxx} * {syy}) END)"


SUBJECTS = ["LECTURA_CRITICA", "MATEMATICAS", "C_NATURALES", "SOCIALES_CIUDADANAS", "INGLES"]

SILVER_SCORES_CTE = f"""
silver_scores AS (
  SELECT PERIODO,
         TRY_CAST(substr(PERIODO, 1, 4) AS INTEGER) AS ANO,
         ESTU_CONSECUTIVO,
         lpad(COLE_COD_DEPTO_UBICACION, 2, '0') AS COD_DEPTO,
         lpad(COLE_COD_MCPIO_UBICACION, 5, '0') AS COD_MPIO,
         {_fold('COLE_DEPTO_UBICACION')} AS COLE_DEPTO_UBICACION,
         {_fold('COLE_MCPIO_UBICACION')} AS COLE_MCPIO_UBICACION,
         COLE_AREA_UBICACION, COLE_BILINGUE, COLE_CALENDARIO, COLE_CARACTER, COLE_NATURALEZA,
         COLE_JORNADA, COLE_GENERO, ESTU_GENERO, FAMI_ESTRATOVIVIENDA,
         upper(coalesce(FAMI_TIENEINTERNET, 'SIN INFORMACION')) AS FAMI_TIENEINTERNET,
         upper(coalesce(FAMI_TIENECOMPUTADOR, 'SIN INFORMACION')) AS FAMI_TIENECOMPUTADOR,
         CASE WHEN upper(coalesce(FAMI_TIENEINTERNET, 'SIN INFORMACION')) = 'SI' THEN 1 ELSE 0 END AS TIENE_INTERNET_BIN,
         CASE WHEN upper(coalesce(FAMI_TIENECOMPUTADOR, 'SIN INFORMACION')) = 'SI' THEN 1 ELSE 0 END AS TIENE_COMPUTADOR_BIN,
         s AS PUNT_GLOBAL,
         CASE WHEN s < 200 THEN 'BAJO' WHEN s < 300 THEN 'MEDIO' ELSE 'ALTO' END AS RANGO_PUNT_GLOBAL,
         {", ".join(f"{_dc('PUNT_' + x)} AS PUNT_{x}" for x in SUBJECTS)}
  FROM (SELECT *, {_li('PUNT_GLOBAL')} AS s FROM exam_results) AS raw
  WHERE s > 0 AND s < 500
)"""

TYPED_ACCESS_CTE = f"""
typed_access AS (
  SELECT {_li('ANO')} AS ANO, {_li('TRIMESTRE')} AS TRIMESTRE, {_fold('PROVEEDOR')} AS PROVEEDOR,
         lpad(COD_DEPARTAMENTO, 2, '0') AS COD_DEPTO, {_fold('DEPARTAMENTO')} AS DEPARTAMENTO,
         lpad(COD_MUNICIPIO, 5, '0') AS COD_MPIO, {_fold('MUNICIPIO')} AS MUNICIPIO,
         upper(SEGMENTO) AS SEGMENTO, {_fold('TECNOLOGIA')} AS TECNOLOGIA,
         {_dc('VELOCIDAD_BAJADA')} AS VELOCIDAD_BAJADA, {_dc('VELOCIDAD_SUBIDA')} AS VELOCIDAD_SUBIDA,
         {_li('NO_DE_ACCESOS', 'BIGINT')} AS NUM_ACCESOS
  FROM access_reports
)"""

SILVER_ACCESS_CTE = TYPED_ACCESS_CTE + """,
silver_access AS (
  SELECT * FROM typed_access
  WHERE NUM_ACCESOS IS NOT NULL AND NUM_ACCESOS >= 0
    AND VELOCIDAD_BAJADA IS NOT NULL AND VELOCIDAD_BAJADA > 0
)"""

TYPED_PEOPLE_CTE = f"""
typed_people AS (
  SELECT lpad(cod_mpio, 5, '0') AS COD_MPIO, CORTE, HOGAR, upper(Grupo) AS Grupo,
         {_li('ZONA')} AS ZONA, TRY_CAST(FEX AS DOUBLE) AS FEX,
         {", ".join(f"{_li(i)} AS {i}" for i in _INDICATORS)}
  FROM registry_people
)"""

SILVER_WELFARE_CTE = TYPED_PEOPLE_CTE + f""",
silver_welfare AS (
  SELECT COD_MPIO, count(*) AS n_personas,
         count(DISTINCT concat_ws('|', CORTE, COD_MPIO, HOGAR)) AS n_hogares,
         CAST(sum(CAST(FEX AS DECIMAL(28, 8))) AS DOUBLE) AS fex_total,
         avg(CASE WHEN ZONA = 2 THEN 1.0 ELSE 0.0 END) AS pct_rural,
         {", ".join(f"avg(CASE WHEN Grupo = '{g}' THEN 1.0 ELSE 0.0 END) AS pct_grupo_{g}" for g in "ABCD")},
         {", ".join(f"avg({i}) AS avg_{i}" for i in _INDICATORS)},
         {" + ".join(f"avg({i})" for i in _INDICATORS)} AS idx_privacion
  FROM typed_people
  WHERE COD_MPIO IS NOT NULL AND COD_MPIO <> '' AND Grupo IN ('A', 'B', 'C', 'D')
  GROUP BY COD_MPIO
)"""

_PERCENT_COLUMNS = ["TASA_MATRICULACION_5_16"] + [
    f"{m}{lvl}"
    for m in ("COBERTURA_NETA", "COBERTURA_BRUTA")
    for lvl in ("", "_TRANSICION", "_PRIMARIA", "_SECUNDARIA", "_MEDIA")
] + [
    f"{m}{lvl}"
    for m in ("DESERCION", "APROBACION", "REPROBACION", "REPITENCIA")
    for lvl in ("", "_TRANSICION", "_PRIMARIA", "_SECUNDARIA", "_MEDIA")
]

TYPED_EDUCATION_CTE = f"""
typed_education AS (
  SELECT {_li('ANO')} AS ANO, lpad(CODIGO_MUNICIPIO, 5, '0') AS COD_MPIO, MUNICIPIO,
         lpad(CODIGO_DEPARTAMENTO, 2, '0') AS COD_DEPTO, DEPARTAMENTO, CODIGO_ETC, ETC,
         {_li('POBLACION_5_16', 'BIGINT')} AS POBLACION_5_16,
         TRY_CAST(TAMANO_PROMEDIO_DE_GRUPO AS DOUBLE) AS TAMANO_PROMEDIO_DE_GRUPO,
         {_li('SEDES_CONECTADAS_A_INTERNET', 'BIGINT')} AS SEDES_CONECTADAS_A_INTERNET,
         {", ".join(f"{_pct(c)} AS {c}" for c in _PERCENT_COLUMNS)}
  FROM school_indicators
)"""

_EDUCATION_ORDER = [
    "ANO", "COD_MPIO", "MUNICIPIO", "COD_DEPTO", "DEPARTAMENTO", "CODIGO_ETC", "ETC", "POBLACION_5_16",
    *_PERCENT_COLUMNS[:11], "TAMANO_PROMEDIO_DE_GRUPO", "SEDES_CONECTADAS_A_INTERNET", *_PERCENT_COLUMNS[11:],
]

SILVER_EDUCATION_CTE = TYPED_EDUCATION_CTE + f""",
silver_education AS (
  SELECT {", ".join(_EDUCATION_ORDER)} FROM typed_education
  WHERE COD_MPIO IS NOT NULL AND ANO IS NOT NULL AND POBLACION_5_16 > 0
)"""

_SUBJECT_MEANS = {
    "PUNT_LECTURA_CRITICA": "avg_punt_lectura",
    "PUNT_MATEMATICAS": "avg_punt_matematicas",
    "PUNT_C_NATURALES": "avg_punt_naturales",
    "PUNT_SOCIALES_CIUDADANAS": "avg_punt_sociales",
    "PUNT_INGLES": "avg_punt_ingles",
}
_EDU = [
    "POBLACION_5_16", "TASA_MATRICULACION_5_16", "COBERTURA_NETA", "COBERTURA_NETA_PRIMARIA",
    "COBERTURA_NETA_SECUNDARIA", "COBERTURA_NETA_MEDIA", "DESERCION", "APROBACION",
    "REPROBACION", "REPITENCIA", "TAMANO_PROMEDIO_DE_GRUPO", "SEDES_CONECTADAS_A_INTERNET",
]

GOLD_PANEL_CTE = ",".join([SILVER_SCORES_CTE, SILVER_ACCESS_CTE, SILVER_EDUCATION_CTE, SILVER_WELFARE_CTE]) + f""",
rollup_scores AS (
  SELECT COD_MPIO, ANO, COLE_DEPTO_UBICACION, count(*) AS n_estudiantes,
         {_rmean('PUNT_GLOBAL', 2)} AS avg_punt_global,
         {_round('stddev_samp(PUNT_GLOBAL)', 2)} AS sd_punt_global,
         CAST(quantile_disc(PUNT_GLOBAL, 0.5) AS INTEGER) AS med_punt_global,
         {", ".join(f"{_rmean(s, 2)} AS {d}" for s, d in _SUBJECT_MEANS.items())},
         {_rmean('TIENE_INTERNET_BIN', 4)} AS pct_internet_icfes,
         {_rmean('TIENE_COMPUTADOR_BIN', 4)} AS pct_computador_icfes,
         {_rmean("CASE WHEN COLE_AREA_UBICACION = 'RURAL' THEN 1 ELSE 0 END", 4)} AS pct_rural_colegio,
         {_rmean("CASE WHEN COLE_NATURALEZA = 'OFICIAL' THEN 1 ELSE 0 END", 4)} AS pct_colegio_oficial
  FROM silver_scores GROUP BY COD_MPIO, ANO, COLE_DEPTO_UBICACION
),
rollup_access AS (
  SELECT COD_MPIO, ANO, sum(NUM_ACCESOS) AS total_accesos, count(DISTINCT PROVEEDOR) AS n_proveedores,
         {_rmean('VELOCIDAD_BAJADA', 2)} AS avg_velocidad_bajada,
         {_rmean('VELOCIDAD_SUBIDA', 2)} AS avg_velocidad_subida,
         count(DISTINCT TECNOLOGIA) AS n_tecnologias,
         sum(CASE WHEN SEGMENTO = 'RESIDENCIAL' THEN NUM_ACCESOS ELSE 0 END) AS accesos_residenciales,
         sum(CASE WHEN SEGMENTO = 'CORPORATIVO' THEN NUM_ACCESOS ELSE 0 END) AS accesos_corporativos
  FROM silver_access GROUP BY COD_MPIO, ANO
),
gold_panel AS (
  SELECT s.COD_MPIO, s.ANO, s.COLE_DEPTO_UBICACION, n_estudiantes, avg_punt_global, sd_punt_global,
         med_punt_global, {", ".join(_SUBJECT_MEANS.values())},
         pct_internet_icfes, pct_computador_icfes, pct_rural_colegio, pct_colegio_oficial,
         CAST(total_accesos AS BIGINT) AS total_accesos, n_proveedores, avg_velocidad_bajada,
         avg_velocidad_subida, n_tecnologias,
         CAST(accesos_residenciales AS BIGINT) AS accesos_residenciales,
         CAST(accesos_corporativos AS BIGINT) AS accesos_corporativos,
         {", ".join(f"e.{c}" for c in _EDU)},
         w.n_personas AS sisben_n_personas, w.n_hogares AS sisben_n_hogares,
         w.fex_total AS sisben_poblacion_expandida, w.idx_privacion,
         w.pct_grupo_A, w.pct_grupo_B, w.pct_grupo_C, w.pct_grupo_D, w.pct_rural AS pct_rural_sisben,
         CASE WHEN e.POBLACION_5_16 > 0 THEN CAST(total_accesos AS DOUBLE) / e.POBLACION_5_16 END
           AS accesos_per_capita_5_16,
         pct_internet_icfes - CASE WHEN e.POBLACION_5_16 > 0
           THEN CAST(total_accesos AS DOUBLE) / e.POBLACION_5_16 END AS brecha_internet_icfes_vs_real
  FROM rollup_scores s
  LEFT JOIN rollup_access a ON s.COD_MPIO = a.COD_MPIO AND s.ANO = a.ANO
  LEFT JOIN silver_education e ON s.COD_MPIO = e.COD_MPIO AND s.ANO = e.ANO
  LEFT JOIN silver_welfare w ON s.COD_MPIO = w.COD_MPIO
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


SILVER_SCORES = _with(SILVER_SCORES_CTE, "SELECT * FROM silver_scores")
SILVER_ACCESS = _with(SILVER_ACCESS_CTE, "SELECT * FROM silver_access")
SILVER_WELFARE = _with(SILVER_WELFARE_CTE, "SELECT * FROM silver_welfare")
SILVER_EDUCATION = _with(SILVER_EDUCATION_CTE, "SELECT * FROM silver_education")
GOLD_PANEL = _with(GOLD_PANEL_CTE, "SELECT * FROM gold_panel")

VERIFY_SCORES_WRITE = _with(
    SILVER_SCORES_CTE,
    f"SELECT ANO, count(*) AS n, {_rmean('PUNT_GLOBAL', 1)} AS avg_punt FROM silver_scores GROUP BY ANO",
)


def _funnel(source: str, rules: list[tuple[str, str]]) -> str:
    """Rows removed by ordered rules; each row charged to the first rule it fails."""
    passed, counts = "TRUE", ["count(*) AS p0"]
    for i, (_, pred) in enumerate(rules, start=1):
        passed = f"{passed} AND coalesce({pred}, FALSE)"
        counts.append(f"count(*) FILTER (WHERE {passed}) AS p{i}")
    steps = " UNION ALL ".join(
        f"SELECT {i} AS step, '{name}' AS rule, p{i - 1} AS rows_in, p{i} AS remaining, p0 FROM c"
        for i, (name, _) in enumerate(rules, start=1)
    )
    return (
        f"c AS (SELECT {', '.join(counts)} FROM {source})\n"
        f"SELECT step, rule, rows_in, rows_in - remaining AS removed, remaining, "
        f"{_round('100.0 * (rows_in - remaining) / p0', 2)} AS pct_of_total FROM ({steps}) AS t"
    )


SCORES_FILTER_FUNNEL = "WITH s AS (SELECT " + _li("PUNT_GLOBAL") + " AS v FROM exam_results),\n" + _funnel(
    "s", [("score_present", "v IS NOT NULL"), ("score_positive", "v > 0"), ("score_below_500", "v < 500")]
)
ACCESS_FILTER_FUNNEL = f"WITH {TYPED_ACCESS_CTE},\n" + _funnel(
    "typed_access",
    [
        ("accesses_valid", "NUM_ACCESOS IS NOT NULL AND NUM_ACCESOS >= 0"),
        ("download_positive", "VELOCIDAD_BAJADA IS NOT NULL AND VELOCIDAD_BAJADA > 0"),
    ],
)
WELFARE_FILTER_FUNNEL = f"WITH {TYPED_PEOPLE_CTE},\n" + _funnel(
    "typed_people",
    [("code_present", "COD_MPIO IS NOT NULL AND COD_MPIO <> ''"), ("group_valid", "Grupo IN ('A', 'B', 'C', 'D')")],
)
EDUCATION_FILTER_FUNNEL = f"WITH {TYPED_EDUCATION_CTE},\n" + _funnel(
    "typed_education",
    [("keys_present", "COD_MPIO IS NOT NULL AND ANO IS NOT NULL"), ("population_positive", "POBLACION_5_16 > 0")],
)

_QUARTILE_LABELS = "['Q1 (bajo)', 'Q2', 'Q3', 'Q4 (alto)']"

EXPOSURE_QUARTILES_CTE = (
    GOLD_PANEL_CTE
    + """,
rows_xy AS (SELECT * FROM gold_panel WHERE pct_internet_icfes IS NOT NULL AND avg_punt_global IS NOT NULL),
cuts AS (SELECT quantile_disc(pct_internet_icfes, 0.25) AS c1, quantile_disc(pct_internet_icfes, 0.5) AS c2,
                quantile_disc(pct_internet_icfes, 0.75) AS c3 FROM rows_xy),
r AS (SELECT """
    + _pearson("pct_internet_icfes", "avg_punt_global")
    + """ AS r FROM rows_xy),
b AS (SELECT rows_xy.*, (CASE WHEN pct_internet_icfes >= c1 THEN 1 ELSE 0 END)
        + (CASE WHEN pct_internet_icfes >= c2 THEN 1 ELSE 0 END)
        + (CASE WHEN pct_internet_icfes >= c3 THEN 1 ELSE 0 END) AS q FROM rows_xy, cuts)"""
)

INTERNET_QUARTILE_PROFILE = _with(
    EXPOSURE_QUARTILES_CTE,
    f"""SELECT {_QUARTILE_LABELS}[q + 1] AS q_internet_lbl, count(*) AS n_mpio_anos,
       {_rmean('avg_punt_global', 2)} AS avg_punt, any_value(r.r) AS r
FROM b, r GROUP BY q""",
)

PANEL_DESCRIBE = _with(
    GOLD_PANEL_CTE,
    " UNION ALL ".join(
        f"SELECT '{c}' AS variable, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
        f"stddev_samp(CAST({c} AS DOUBLE)) AS sd, CAST(min({c}) AS DOUBLE) AS min, "
        f"CAST(max({c}) AS DOUBLE) AS max FROM gold_panel"
        for c in (
            "n_estudiantes", "avg_punt_global", "pct_internet_icfes", "accesos_per_capita_5_16",
            "idx_privacion", "pct_grupo_A", "COBERTURA_NETA", "DESERCION",
        )
    ),
)

ACCESS_DUPLICATE_PROFILE = """
WITH g AS (SELECT count(*) AS n FROM access_reports GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows, count(*) FILTER (WHERE n > 1) AS dup_groups,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_dup_groups
FROM g""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "ANO, TRIMESTRE, PROVEEDOR, COD_DEPARTAMENTO, DEPARTAMENTO, COD_MUNICIPIO, MUNICIPIO, SEGMENTO, "
    "TECNOLOGIA, VELOCIDAD_BAJADA, VELOCIDAD_SUBIDA, NO_DE_ACCESOS",
)

SCORE_BAND_COUNTS = _with(SILVER_SCORES_CTE, "SELECT RANGO_PUNT_GLOBAL, count(*) AS n FROM silver_scores GROUP BY 1")
INTERNET_FLAG_COUNTS = _with(
    SILVER_SCORES_CTE,
    "SELECT FAMI_TIENEINTERNET, TIENE_INTERNET_BIN, count(*) AS n FROM silver_scores GROUP BY 1, 2",
)
DEPARTMENT_SCORE_TOP = _with(
    SILVER_SCORES_CTE,
    f"""SELECT COLE_DEPTO_UBICACION, {_rmean('PUNT_GLOBAL', 1)} AS avg_punt, count(*) AS n
FROM silver_scores GROUP BY 1 HAVING count(*) >= 1000
ORDER BY avg_punt DESC, COLE_DEPTO_UBICACION ASC NULLS LAST LIMIT 20""",
)
ACCESS_YEARLY_TOTALS = _with(
    SILVER_ACCESS_CTE, "SELECT ANO, CAST(sum(NUM_ACCESOS) AS BIGINT) AS total FROM silver_access GROUP BY ANO"
)
WELFARE_GROUP_MIX = _with(
    SILVER_WELFARE_CTE,
    " UNION ALL ".join(
        f"SELECT '{g}' AS grupo, {_rmean(f'pct_grupo_{g} * 100', 1)} AS pct FROM silver_welfare" for g in "ABCD"
    ),
)
COVERAGE_TREND = _with(
    SILVER_EDUCATION_CTE,
    f"""SELECT ANO, {_rmean('COBERTURA_NETA * 100', 2)} AS cobertura_neta,
       {_rmean('COBERTURA_NETA_PRIMARIA * 100', 2)} AS primaria,
       {_rmean('COBERTURA_NETA_SECUNDARIA * 100', 2)} AS secundaria,
       {_rmean('COBERTURA_NETA_MEDIA * 100', 2)} AS media
FROM silver_education GROUP BY ANO""",
)
DIGITAL_GAP_TREND = _with(
    GOLD_PANEL_CTE,
    f"""SELECT ANO, count(*) AS n, {_rmean('pct_internet_icfes', 4)} AS avg_internet,
       {_rmean('avg_punt_global', 2)} AS avg_punt, {_rmean('accesos_per_capita_5_16', 4)} AS avg_accesos_pc
FROM gold_panel GROUP BY ANO""",
)
PRIVATION_SCATTER = _with(
    GOLD_PANEL_CTE,
    """SELECT COD_MPIO, ANO, idx_privacion, avg_punt_global, n_estudiantes, pct_rural_sisben,
       least(n_estudiantes, 2000) AS size
FROM gold_panel
WHERE idx_privacion IS NOT NULL AND avg_punt_global IS NOT NULL AND n_estudiantes IS NOT NULL
  AND pct_rural_sisben IS NOT NULL""",
)

_RECORD_TEXT = [
    "estu_consecutivo", "periodo", "cole_depto_ubicacion", "cole_mcpio_ubicacion",
    "cole_naturaleza", "fami_estratovivienda",
]
_RECORD_JSON = ", ".join(
    f'"{f}":"VARCHAR"'
    for f in [*_RECORD_TEXT, "punt_global", "punt_matematicas", "punt_ingles", "punt_lectura_critica"]
)

API_TYPED_CTE = f"""
parsed AS (
  SELECT page_id, fetched_at, from_json(body, '[{{{_RECORD_JSON}}}]') AS recs
  FROM exam_api_pages
  WHERE http_status = 200 AND body IS NOT NULL AND ltrim(body) LIKE '[%' AND json_valid(body)
),
recs AS (SELECT page_id, fetched_at, unnest(recs) AS r FROM parsed),
typed AS (
  SELECT page_id, fetched_at,
         {", ".join(f"{_fold(f'trim(r.{f})')} AS {f}" for f in _RECORD_TEXT)},
         TRY_CAST(substr({_fold('trim(r.periodo)')}, 1, 4) AS INTEGER) AS ANO,
         {_li('r.punt_global')} AS punt_global,
         {_dc('r.punt_matematicas')} AS punt_matematicas,
         {_dc('r.punt_ingles')} AS punt_ingles,
         {_dc('r.punt_lectura_critica')} AS punt_lectura_critica
  FROM recs WHERE r IS NOT NULL
)"""

API_RECORDS = _with(
    API_TYPED_CTE,
    """SELECT estu_consecutivo, periodo, ANO, cole_depto_ubicacion, cole_mcpio_ubicacion, cole_naturaleza,
       fami_estratovivienda, punt_global, punt_matematicas, punt_ingles, punt_lectura_critica
FROM (SELECT *, row_number() OVER (PARTITION BY estu_consecutivo ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM typed) AS t
WHERE rn = 1""",
)

FORECAST_FLATTEN = """
WITH parsed AS (
  SELECT fetch_id, received_at,
         from_json(payload, '{"place":"VARCHAR","issued":"VARCHAR","steps":[{"at":"VARCHAR","temp_c":"DOUBLE",
           "rh_pct":"INTEGER","wind_ms":"DOUBLE","rain_p":"DOUBLE"}]}') AS p
  FROM weather_payloads
  WHERE payload IS NOT NULL AND ltrim(payload) LIKE '{%' AND json_valid(payload)
),
steps AS (SELECT fetch_id, received_at, p.place AS city, TRY_CAST(p.issued AS TIMESTAMP) AS issued,
                 unnest(p.steps) AS s FROM parsed WHERE p.steps IS NOT NULL),
flat AS (SELECT fetch_id, received_at, city, issued, TRY_CAST(s.at AS TIMESTAMP) AS ts, s.temp_c, s.rh_pct,
                s.wind_ms, s.rain_p FROM steps)
SELECT city, issued, ts, temp_c, rh_pct, wind_ms, rain_p
FROM (SELECT *, row_number() OVER (PARTITION BY city, issued, ts ORDER BY received_at, fetch_id) AS rn FROM flat) t
WHERE rn = 1"""

DUPLICATE_PAGES = """
SELECT md5(body) AS body_md5, count(*) AS n_pages, list_sort(list(page_id)) AS page_ids,
       CAST(strlen(body) AS BIGINT) AS body_bytes
FROM exam_api_pages WHERE body IS NOT NULL GROUP BY body HAVING count(*) >= 2"""

STAFF_NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"{_round(f'100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*)', 2)} AS pct FROM staff_records"
    for c in ("id", "edad", "salario", "antiguedad", "dept", "satisfaccion", "abandono")
)


_EXAM_COLUMNS = [
    "PERIODO", "ESTU_CONSECUTIVO", "COLE_NOMBRE_ESTABLECIMIENTO", "COLE_COD_DEPTO_UBICACION",
    "COLE_DEPTO_UBICACION", "COLE_COD_MCPIO_UBICACION", "COLE_MCPIO_UBICACION", "COLE_AREA_UBICACION",
    "COLE_NATURALEZA", "COLE_BILINGUE", "COLE_CALENDARIO", "COLE_JORNADA", "COLE_CARACTER", "COLE_GENERO",
    "ESTU_GENERO", "FAMI_ESTRATOVIVIENDA", "FAMI_TIENEINTERNET", "FAMI_TIENECOMPUTADOR",
    "PUNT_LECTURA_CRITICA", "PUNT_MATEMATICAS", "PUNT_C_NATURALES", "PUNT_SOCIALES_CIUDADANAS",
    "PUNT_INGLES", "PUNT_GLOBAL",
]

EXAM_REPEAT_PROFILE = f"""
WITH g AS (SELECT count(*) AS n FROM exam_results GROUP BY {", ".join(_EXAM_COLUMNS)})
SELECT CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows, count(*) FILTER (WHERE n > 1) AS dup_groups,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_dup_groups
FROM g"""


STRATUM_AREA_SCORES = _with(
    SILVER_SCORES_CTE,
    f"""SELECT upper(FAMI_ESTRATOVIVIENDA) AS stratum,
       {_rmean("CASE WHEN COLE_AREA_UBICACION = 'URBANO' THEN PUNT_GLOBAL END", 1)} AS URBANO,
       {_rmean("CASE WHEN COLE_AREA_UBICACION = 'RURAL' THEN PUNT_GLOBAL END", 1)} AS RURAL
FROM silver_scores
WHERE COLE_AREA_UBICACION IN ('URBANO', 'RURAL')
GROUP BY 1""",
)

RURAL_URBAN_PIVOT = _with(
    EXPOSURE_QUARTILES_CTE,
    f"""SELECT CASE WHEN pct_rural_colegio >= 0.5 THEN 'Rural' ELSE 'Urbano/Mixto' END AS zona,
  {", ".join(f'{_rmean(f"CASE WHEN q = {i} THEN avg_punt_global END", 1)} AS "{lab}"'
             for i, lab in enumerate(["Q1 (bajo)", "Q2", "Q3", "Q4 (alto)"]))}
FROM b GROUP BY 1""",
)


ACCESS_RESTATEMENTS = f"""WITH {TYPED_ACCESS_CTE},
cells AS (
  SELECT ANO, count(*) AS rows, count(DISTINCT NUM_ACCESOS) AS vals, max(NUM_ACCESOS) - min(NUM_ACCESOS) AS spread
  FROM typed_access WHERE NUM_ACCESOS IS NOT NULL
  GROUP BY ANO, TRIMESTRE, PROVEEDOR, COD_MPIO, SEGMENTO, TECNOLOGIA
)
SELECT ANO, count(*) AS cells, count(*) FILTER (WHERE vals > 1) AS restated_cells,
       CAST(coalesce(sum(rows) FILTER (WHERE vals > 1), 0) AS BIGINT) AS restated_rows,
       CAST(coalesce(sum(spread) FILTER (WHERE vals > 1), 0) AS BIGINT) AS count_spread
FROM cells GROUP BY ANO"""

API_SCORE_REVISIONS = _with(
    API_TYPED_CTE,
    """SELECT estu_consecutivo, count(*) AS n_copies, count(DISTINCT punt_global) AS n_scores,
       arg_min(punt_global, (fetched_at, page_id)) AS first_score,
       arg_max(punt_global, (fetched_at, page_id)) AS latest_score
FROM typed GROUP BY estu_consecutivo HAVING count(DISTINCT punt_global) > 1""",
)

# ---------------------------------------------------------------- panel questions

_ZONE = "CASE WHEN pct_rural_colegio >= 0.5 THEN 'Rural' ELSE 'Urbano/Mixto' END"

RURAL_URBAN_BY_QUARTILE = _with(
    EXPOSURE_QUARTILES_CTE,
    f"""SELECT {_ZONE} AS zona, {_QUARTILE_LABELS}[q + 1] AS q_internet_lbl, count(*) AS n_mpio_anos,
       {_rmean('avg_punt_global', 2)} AS avg_punt
FROM b GROUP BY 1, 2""",
)

POVERTY_WITHIN_QUARTILES = _with(
    EXPOSURE_QUARTILES_CTE + ",\nk AS (SELECT * FROM b WHERE idx_privacion IS NOT NULL)",
    f"""SELECT {_QUARTILE_LABELS}[q + 1] AS q_internet_lbl, count(*) AS n,
       {_pearson('idx_privacion', 'avg_punt_global')} AS r, avg(avg_punt_global) AS avg_punt
FROM k GROUP BY q
UNION ALL
SELECT 'ALL', count(*), {_pearson('idx_privacion', 'avg_punt_global')}, avg(avg_punt_global) FROM k""",
)

INTERNET_EXTREMES_CONTRAST = _with(
    GOLD_PANEL_CTE
    + """,
rows_xy AS (SELECT * FROM gold_panel WHERE pct_internet_icfes IS NOT NULL AND avg_punt_global IS NOT NULL),
cuts AS (SELECT quantile_disc(pct_internet_icfes, 0.2) AS lo, quantile_disc(pct_internet_icfes, 0.8) AS hi
         FROM rows_xy),
g AS (SELECT rows_xy.*, CASE WHEN pct_internet_icfes >= hi THEN 'ALTA'
                              WHEN pct_internet_icfes <= lo THEN 'BAJA' END AS grupo
      FROM rows_xy, cuts),
d AS (SELECT avg(avg_punt_global) FILTER (WHERE grupo = 'ALTA')
             - avg(avg_punt_global) FILTER (WHERE grupo = 'BAJA') AS diff FROM g)""",
    f"""SELECT grupo, count(*) AS n_mpio_anos, {_rmean('avg_punt_global', 2)} AS avg_punt,
       {_round('stddev_samp(avg_punt_global)', 2)} AS std_punt,
       {_rmean('pct_internet_icfes', 3)} AS pct_internet_medio,
       {_rmean('idx_privacion', 2)} AS privacion_media, any_value(d.diff) AS diff
FROM g, d WHERE grupo IS NOT NULL GROUP BY grupo""",
)

_CANDIDATES = [
    "pct_internet_icfes", "accesos_per_capita_5_16", "avg_velocidad_bajada", "idx_privacion",
    "pct_grupo_A", "pct_grupo_D", "pct_rural_sisben", "pct_rural_colegio", "COBERTURA_NETA",
    "DESERCION", "APROBACION", "n_estudiantes", "POBLACION_5_16",
]

DRIVER_RANKING = _with(
    GOLD_PANEL_CTE
    + ",\ny AS (SELECT * FROM gold_panel WHERE avg_punt_global IS NOT NULL),\nc AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS candidate, {_pearson(f'CAST({c} AS DOUBLE)', 'avg_punt_global')} AS r_pairwise, "
        f"{_pearson(f'coalesce(CAST({c} AS DOUBLE), 0.0)', 'avg_punt_global')} AS r_zero FROM y"
        for c in _CANDIDATES
    )
    + "),\ns AS (SELECT *, coalesce(abs(r_zero), 0.0) AS strength FROM c),\n"
    + "base AS (SELECT strength AS bs FROM s WHERE candidate = 'pct_internet_icfes')",
    """SELECT candidate, r_pairwise, r_zero, strength,
       CAST(row_number() OVER (ORDER BY strength DESC, candidate) AS INTEGER) AS rank,
       CASE WHEN strength - bs > 0.02 THEN 'above' WHEN bs - strength > 0.02 THEN 'below' ELSE 'similar' END AS mark
FROM s, base""",
)

COVERAGE_CONNECTIVITY = _with(
    GOLD_PANEL_CTE
    + """,
rows_c AS (SELECT * FROM gold_panel WHERE COBERTURA_NETA IS NOT NULL AND pct_internet_icfes IS NOT NULL),
cuts AS (SELECT quantile_disc(COBERTURA_NETA, 0.25) AS c1, quantile_disc(COBERTURA_NETA, 0.5) AS c2,
                quantile_disc(COBERTURA_NETA, 0.75) AS c3 FROM rows_c),
b AS (SELECT rows_c.*, CAST((COBERTURA_NETA >= c1)::INT + (COBERTURA_NETA >= c2)::INT
                            + (COBERTURA_NETA >= c3)::INT AS INTEGER) AS q_cob FROM rows_c, cuts),
rc AS (SELECT """
    + _pearson("COBERTURA_NETA", "pct_internet_icfes")
    + " AS r_cov FROM rows_c),\nre AS (SELECT "
    + _pearson("TASA_MATRICULACION_5_16", "pct_internet_icfes")
    + " AS r_enrol FROM gold_panel)",
    f"""SELECT q_cob, count(*) AS n, {_rmean('pct_internet_icfes', 3)} AS avg_pct_internet,
       {_rmean('avg_punt_global', 2)} AS avg_punt, any_value(rc.r_cov) AS r_cov, any_value(re.r_enrol) AS r_enrol
FROM b, rc, re GROUP BY q_cob""",
)

SNAPSHOT_CTE = (
    GOLD_PANEL_CTE
    + """,
snap AS (SELECT * FROM gold_panel WHERE ANO = (SELECT max(ANO) FROM gold_panel) AND n_estudiantes >= 30),
sc AS (SELECT quantile_disc(pct_internet_icfes, 0.75) AS x_hi, quantile_disc(avg_punt_global, 0.25) AS y_lo
       FROM snap),
flagged AS (SELECT snap.*, coalesce(pct_internet_icfes >= x_hi AND avg_punt_global <= y_lo, FALSE) AS anom
            FROM snap, sc)"""
)

CONNECTIVITY_ANOMALIES = _with(
    SNAPSHOT_CTE,
    """SELECT COD_MPIO, COLE_DEPTO_UBICACION, n_estudiantes, avg_punt_global, pct_internet_icfes, idx_privacion,
       pct_grupo_A, COBERTURA_NETA, DESERCION FROM flagged WHERE anom""",
)

ANOMALY_CONTRAST = _with(
    SNAPSHOT_CTE,
    " UNION ALL ".join(
        f"""SELECT '{g}' AS grupo, count(*) FILTER (WHERE {cond}) AS n_mpio,
       {_rmean(f'CASE WHEN {cond} THEN pct_internet_icfes END', 3)} AS avg_pct_internet,
       {_rmean(f'CASE WHEN {cond} THEN avg_punt_global END', 2)} AS avg_punt,
       {_rmean(f'CASE WHEN {cond} THEN idx_privacion END', 2)} AS avg_priv,
       {_rmean(f'CASE WHEN {cond} THEN pct_grupo_A END', 3)} AS avg_pct_grupo_A,
       {_rmean(f'CASE WHEN {cond} THEN DESERCION END', 3)} AS avg_desercion,
       {_rmean(f'CASE WHEN {cond} THEN COBERTURA_NETA END', 3)} AS avg_cobertura
FROM flagged"""
        for g, cond in (("anomalous", "anom"), ("rest", "NOT anom"))
    ),
)

ANOMALY_HOTSPOTS = _with(
    SNAPSHOT_CTE,
    """SELECT COLE_DEPTO_UBICACION, count(*) AS n_anomalos FROM flagged WHERE anom
GROUP BY 1 ORDER BY n_anomalos DESC, COLE_DEPTO_UBICACION ASC NULLS LAST LIMIT 10""",
)


def _quantile_profile(col: str, probs: list[float], out: str, measures: list[tuple[str, str, int]],
                      require: list[str] = ()) -> str:
    cond = " AND ".join([f"{col} IS NOT NULL", *[f"{r} IS NOT NULL" for r in require]])
    cuts = ", ".join(f"quantile_disc({col}, {p}) AS c{i}" for i, p in enumerate(probs))
    bucket = " + ".join(f"({col} >= c{i})::INT" for i in range(len(probs)))
    body = ", ".join(f"{_rmean(src, d)} AS {name}" for name, src, d in measures)
    return _with(
        GOLD_PANEL_CTE
        + f",\nr AS (SELECT * FROM gold_panel WHERE {cond}),\ncuts AS (SELECT {cuts} FROM r),\n"
        + f"b AS (SELECT r.*, CAST({bucket} AS INTEGER) AS {out} FROM r, cuts)",
        f"SELECT {out}, count(*) AS n, {body} FROM b GROUP BY {out}",
    )


DEPRIVATION_QUINTILES = _quantile_profile(
    "idx_privacion", [0.2, 0.4, 0.6, 0.8], "quintile",
    [("avg_punt", "avg_punt_global", 2), ("avg_internet", "pct_internet_icfes", 4)],
)
SPEED_QUARTILES = _quantile_profile(
    "avg_velocidad_bajada", [0.25, 0.5, 0.75], "quartile",
    [("avg_speed", "avg_velocidad_bajada", 2), ("avg_punt", "avg_punt_global", 2)], ["avg_punt_global"],
)

RURAL_URBAN_GAP_BY_YEAR = _with(
    GOLD_PANEL_CTE,
    f"""SELECT ANO, {_ZONE} AS zona, count(*) AS n, {_rmean('avg_punt_global', 2)} AS avg_punt,
       {_rmean('pct_internet_icfes', 4)} AS avg_internet FROM gold_panel GROUP BY 1, 2""",
)

TOP_BOTTOM_MUNICIPALITIES = _with(
    GOLD_PANEL_CTE
    + ",\nl AS (SELECT * FROM gold_panel WHERE ANO = (SELECT max(ANO) FROM gold_panel) AND avg_punt_global IS NOT NULL)",
    " UNION ALL ".join(
        f"""SELECT * FROM (SELECT '{side}' AS side,
       CAST(row_number() OVER (ORDER BY avg_punt_global {d}, COD_MPIO ASC NULLS LAST,
                                        COLE_DEPTO_UBICACION ASC NULLS LAST) AS INTEGER) AS rank,
       COD_MPIO, COLE_DEPTO_UBICACION, avg_punt_global, pct_internet_icfes, idx_privacion, pct_rural_colegio,
       n_estudiantes FROM l) AS t{i} WHERE rank <= 10"""
        for i, (side, d) in enumerate((("top", "DESC"), ("bottom", "ASC")))
    ),
)

DEPARTMENT_RANKING_LATEST = _with(
    GOLD_PANEL_CTE
    + f""",
d AS (SELECT COLE_DEPTO_UBICACION, count(*) AS n_mpio, {_rmean('avg_punt_global', 2)} AS avg_punt
      FROM gold_panel WHERE ANO = (SELECT max(ANO) FROM gold_panel) GROUP BY 1)""",
    """SELECT COLE_DEPTO_UBICACION, n_mpio, avg_punt,
       CAST(row_number() OVER (ORDER BY avg_punt DESC NULLS LAST, COLE_DEPTO_UBICACION ASC NULLS LAST) AS INTEGER)
         AS rank
FROM d""",
)

_CORR_COLUMNS = [
    "pct_internet_icfes", "accesos_per_capita_5_16", "idx_privacion", "pct_grupo_A", "COBERTURA_NETA",
    "avg_velocidad_bajada", "n_proveedores", "pct_rural_sisben", "DESERCION", "APROBACION",
    "n_estudiantes", "POBLACION_5_16", "avg_punt_global",
]

PANEL_CORR_MATRIX = _with(
    GOLD_PANEL_CTE,
    " UNION ALL ".join(
        f"SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
        f"{_pearson(f'CAST({a} AS DOUBLE)', f'CAST({b} AS DOUBLE)')} AS r FROM gold_panel"
        for i, a in enumerate(_CORR_COLUMNS)
        for b in _CORR_COLUMNS[i + 1:]
    ),
)

# ---------------------------------------------------------------- student, report and feed summaries

COMPUTER_EFFECT_BY_SUBJECT = _with(
    SILVER_SCORES_CTE,
    " UNION ALL ".join(
        f"""SELECT '{x}' AS subject, {_rmean(f'CASE WHEN TIENE_COMPUTADOR_BIN = 0 THEN PUNT_{x} END', 2)} AS avg_without,
       {_rmean(f'CASE WHEN TIENE_COMPUTADOR_BIN = 1 THEN PUNT_{x} END', 2)} AS avg_with,
       {_rmean(f'CASE WHEN TIENE_COMPUTADOR_BIN = 1 THEN PUNT_{x} END', 2)}
         - {_rmean(f'CASE WHEN TIENE_COMPUTADOR_BIN = 0 THEN PUNT_{x} END', 2)} AS diff,
       count(*) FILTER (WHERE TIENE_COMPUTADOR_BIN = 0) AS n_without,
       count(*) FILTER (WHERE TIENE_COMPUTADOR_BIN = 1) AS n_with FROM silver_scores"""
        for x in SUBJECTS
    ),
)

INTERNET_ZONE_SCORES = _with(
    SILVER_SCORES_CTE,
    f"""SELECT FAMI_TIENEINTERNET, COLE_AREA_UBICACION, {_rmean('PUNT_GLOBAL', 1)} AS avg_punt, count(*) AS n
FROM silver_scores
WHERE FAMI_TIENEINTERNET IN ('SI', 'NO', 'SIN INFORMACION') AND COLE_AREA_UBICACION IN ('URBANO', 'RURAL')
GROUP BY 1, 2""",
)

TECHNOLOGY_SHARE = _with(
    SILVER_ACCESS_CTE
    + """,
t AS (SELECT TECNOLOGIA, CAST(sum(NUM_ACCESOS) AS BIGINT) AS total FROM silver_access GROUP BY 1
      ORDER BY total DESC, TECNOLOGIA ASC NULLS LAST LIMIT 8)""",
    "SELECT TECNOLOGIA, total, 100.0 * total / (SELECT sum(total) FROM t) AS pct FROM t",
)

_FLAT = "(" + FORECAST_FLATTEN + ")"

FORECAST_CITY_SUMMARY = f"""SELECT city, count(*) AS n_steps, {_rmean('temp_c', 2)} AS avg_temp, min(temp_c) AS min_temp,
       max(temp_c) AS max_temp, {_rmean('rh_pct', 1)} AS avg_humidity, {_rmean('wind_ms', 2)} AS avg_wind,
       {_rmean('rain_p', 3)} AS avg_rain_p, max(rain_p) AS max_rain_p
FROM {_FLAT} AS f GROUP BY city"""

RAIN_RANKING = f"""SELECT city, avg(rain_p) AS avg_rain_p,
       CAST(row_number() OVER (ORDER BY avg(rain_p) DESC NULLS LAST, city ASC NULLS LAST) AS INTEGER) AS rank
FROM {_FLAT} AS f GROUP BY city"""

FORECAST_DAILY = f"""SELECT city, CAST(ts AS DATE) AS day, count(*) AS n_steps, min(temp_c) AS min_temp,
       max(temp_c) AS max_temp, {_rmean('temp_c', 2)} AS avg_temp, max(rain_p) AS max_rain_p
FROM {_FLAT} AS f GROUP BY 1, 2"""

FORECAST_HOURLY = f"""SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n, {_rmean('temp_c', 2)} AS avg_temp,
       {_rmean('rh_pct', 2)} AS avg_humidity
FROM {_FLAT} AS f GROUP BY 1"""

_RECORDS = "(" + API_RECORDS + ")"

API_DEPARTMENT_TOP = f"""SELECT cole_depto_ubicacion, count(*) AS n, {_rmean('punt_global', 2)} AS avg_punt
FROM {_RECORDS} AS r GROUP BY 1 ORDER BY avg_punt DESC NULLS LAST, cole_depto_ubicacion ASC NULLS LAST LIMIT 15"""

API_SCHOOL_TYPE_SCORES = f"""SELECT cole_naturaleza, count(*) AS n, {_rmean('punt_global', 2)} AS avg_global,
       {_rmean('punt_matematicas', 2)} AS avg_matematicas, {_rmean('punt_ingles', 2)} AS avg_ingles
FROM {_RECORDS} AS r GROUP BY 1"""

API_STRATUM_SCORES = f"""SELECT fami_estratovivienda, count(*) AS n, {_rmean('punt_global', 2)} AS avg_punt
FROM {_RECORDS} AS r GROUP BY 1"""

API_STUDENTS_PER_PERIOD = f"""SELECT periodo, count(DISTINCT estu_consecutivo) AS n FROM {_RECORDS} AS r GROUP BY 1"""

ACCESS_NULL_PROFILE = _with(
    TYPED_ACCESS_CTE,
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"{_round(f'100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*)', 2)} AS pct FROM typed_access"
        for c in (
            "ANO", "TRIMESTRE", "PROVEEDOR", "COD_DEPTO", "DEPARTAMENTO", "COD_MPIO", "MUNICIPIO",
            "SEGMENTO", "TECNOLOGIA", "VELOCIDAD_BAJADA", "VELOCIDAD_SUBIDA", "NUM_ACCESOS",
        )
    ),
)


SCORE_HISTOGRAM = _with(
    SILVER_SCORES_CTE
    + """,
s AS (SELECT CAST(PUNT_GLOBAL AS DOUBLE) AS x FROM silver_scores),
st AS (SELECT min(x) AS lo, max(x) AS hi, avg(x) AS mean, (max(x) - min(x)) / 50.0 AS w FROM s),
frame AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * w AS bin_lo, lo + (i + 1) * w AS bin_hi, mean, w
          FROM range(50) AS t(i), st),
assigned AS (
  SELECT CASE WHEN st.w = 0 THEN 0 ELSE (SELECT max(bin) FROM frame WHERE frame.bin_lo <= s.x) END AS bin
  FROM s, st
),
counts AS (SELECT bin, count(*) AS n FROM assigned GROUP BY bin)""",
    """SELECT frame.bin, bin_lo, bin_hi, coalesce(n, 0) AS n, mean
FROM frame LEFT JOIN counts ON frame.bin = counts.bin""",
)

_STAFF = ["id", "edad", "salario", "antiguedad", "dept", "satisfaccion", "abandono"]

STAFF_DUPLICATE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{scope}' AS scope, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows, count(*) FILTER (WHERE n > 1) AS dup_groups,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_dup_groups
FROM (SELECT count(*) AS n FROM staff_records GROUP BY {", ".join(cols)}) AS g"""
    for scope, cols in (("all_columns", _STAFF), ("without_id", _STAFF[1:]))
)

STAFF_PREPARED_CTE = """
u AS (SELECT DISTINCT * FROM staff_records),
lim AS (SELECT avg(salario) + 3 * stddev_samp(salario) AS l FROM u),
k AS (SELECT u.* FROM u, lim WHERE salario < l),
fills AS (SELECT quantile_disc(edad, 0.5) AS age, quantile_disc(salario, 0.5) AS pay FROM k),
modal AS (SELECT dept AS top_dept FROM k WHERE dept IS NOT NULL GROUP BY dept ORDER BY count(*) DESC, dept LIMIT 1),
staff_prepared AS (
  SELECT id, coalesce(edad, CAST(age AS INTEGER)) AS edad, coalesce(salario, floor(pay)) AS salario, antiguedad,
         coalesce(dept, top_dept) AS dept, satisfaccion, abandono
  FROM k, fills, modal
)"""

STAFF_PREPARE = _with(STAFF_PREPARED_CTE, "SELECT * FROM staff_prepared")

STAFF_SATISFACTION_BUCKETS = _with(
    STAFF_PREPARED_CTE,
    """SELECT id, satisfaccion,
       CAST(CASE WHEN satisfaccion >= 1.0 AND satisfaccion < 2.5 THEN 0
                 WHEN satisfaccion >= 2.5 AND satisfaccion < 3.5 THEN 1
                 WHEN satisfaccion >= 3.5 AND satisfaccion <= 5.1 THEN 2 END AS DOUBLE) AS satisf_grupo
FROM staff_prepared""",
)


EDUCATION_HEADER_SLUGS = """
WITH h AS (SELECT row_number() OVER () AS position, column_name AS raw_name FROM (DESCRIBE school_indicators)),
s AS (SELECT position, raw_name,
             upper(replace(replace(replace(strip_accents(raw_name), ' ', '_'), '-', '_'), ',', '')) AS slug
      FROM h)
SELECT CAST(position AS INTEGER) AS position, raw_name, slug,
       count(*) OVER (PARTITION BY lower(slug)) > 1 AS collides
FROM s"""


PANEL_COVERAGE_GAPS = _with(
    GOLD_PANEL_CTE,
    " UNION ALL ".join(
        f"""SELECT ANO, '{side}' AS side, count(*) AS n_rows, count(*) FILTER (WHERE {col} IS NULL) AS n_missing,
       {_round(f'100.0 * count(*) FILTER (WHERE {col} IS NULL) / count(*)', 2)} AS pct_missing
FROM gold_panel GROUP BY ANO"""
        for side, col in (("access", "total_accesos"), ("education", "POBLACION_5_16"), ("welfare", "sisben_n_personas"))
    ),
)


def reference_queries() -> dict[str, str]:
    """Query name to reference SQL, for the queries SQL states exactly."""
    return {
        "silver_scores": SILVER_SCORES,
        "silver_access": SILVER_ACCESS,
        "silver_welfare": SILVER_WELFARE,
        "silver_education": SILVER_EDUCATION,
        "gold_panel": GOLD_PANEL,
        "verify_scores_write": VERIFY_SCORES_WRITE,
        "scores_filter_funnel": SCORES_FILTER_FUNNEL,
        "access_filter_funnel": ACCESS_FILTER_FUNNEL,
        "welfare_filter_funnel": WELFARE_FILTER_FUNNEL,
        "education_filter_funnel": EDUCATION_FILTER_FUNNEL,
        "internet_quartile_profile": INTERNET_QUARTILE_PROFILE,
        "panel_describe": PANEL_DESCRIBE,
        "access_duplicate_profile": ACCESS_DUPLICATE_PROFILE,
        "score_band_counts": SCORE_BAND_COUNTS,
        "internet_flag_counts": INTERNET_FLAG_COUNTS,
        "department_score_top": DEPARTMENT_SCORE_TOP,
        "access_yearly_totals": ACCESS_YEARLY_TOTALS,
        "welfare_group_mix": WELFARE_GROUP_MIX,
        "coverage_trend": COVERAGE_TREND,
        "digital_gap_trend": DIGITAL_GAP_TREND,
        "privation_scatter": PRIVATION_SCATTER,
        "api_records": API_RECORDS,
        "forecast_flatten": FORECAST_FLATTEN,
        "forecast_stream_ingest": FORECAST_FLATTEN,
        "api_records_upsert": API_RECORDS,
        "duplicate_pages": DUPLICATE_PAGES,
        "staff_null_profile": STAFF_NULL_PROFILE,
        "exam_repeat_profile": EXAM_REPEAT_PROFILE,
        "stratum_area_scores": STRATUM_AREA_SCORES,
        "rural_urban_pivot": RURAL_URBAN_PIVOT,
        "access_restatements": ACCESS_RESTATEMENTS,
        "api_score_revisions": API_SCORE_REVISIONS,
        "rural_urban_by_quartile": RURAL_URBAN_BY_QUARTILE,
        "poverty_within_quartiles": POVERTY_WITHIN_QUARTILES,
        "internet_extremes_contrast": INTERNET_EXTREMES_CONTRAST,
        "driver_ranking": DRIVER_RANKING,
        "coverage_connectivity": COVERAGE_CONNECTIVITY,
        "connectivity_anomalies": CONNECTIVITY_ANOMALIES,
        "anomaly_contrast": ANOMALY_CONTRAST,
        "anomaly_hotspots": ANOMALY_HOTSPOTS,
        "deprivation_quintiles": DEPRIVATION_QUINTILES,
        "speed_quartiles": SPEED_QUARTILES,
        "rural_urban_gap_by_year": RURAL_URBAN_GAP_BY_YEAR,
        "top_bottom_municipalities": TOP_BOTTOM_MUNICIPALITIES,
        "department_ranking_latest": DEPARTMENT_RANKING_LATEST,
        "panel_corr_matrix": PANEL_CORR_MATRIX,
        "computer_effect_by_subject": COMPUTER_EFFECT_BY_SUBJECT,
        "internet_zone_scores": INTERNET_ZONE_SCORES,
        "technology_share": TECHNOLOGY_SHARE,
        "forecast_city_summary": FORECAST_CITY_SUMMARY,
        "rain_ranking": RAIN_RANKING,
        "forecast_daily": FORECAST_DAILY,
        "forecast_hourly": FORECAST_HOURLY,
        "api_department_top": API_DEPARTMENT_TOP,
        "api_school_type_scores": API_SCHOOL_TYPE_SCORES,
        "api_stratum_scores": API_STRATUM_SCORES,
        "api_students_per_period": API_STUDENTS_PER_PERIOD,
        "access_null_profile": ACCESS_NULL_PROFILE,
        "score_histogram": SCORE_HISTOGRAM,
        "staff_duplicate_profile": STAFF_DUPLICATE_PROFILE,
        "staff_prepare": STAFF_PREPARE,
        "staff_satisfaction_buckets": STAFF_SATISFACTION_BUCKETS,
        "education_header_slugs": EDUCATION_HEADER_SLUGS,
        "panel_coverage_gaps": PANEL_COVERAGE_GAPS,
    }
