"""Pages of exam records fetched from an open-data API.

Each fetch is one row (page id, offset, fetch time, HTTP status, raw body).
Bodies are parsed with a declared schema (no inference); a page whose status
is not 200 or whose body is not a JSON array of objects goes to quarantine
whole. The same sitting can appear on several pages because the source
shifts while paging and failed pages are fetched again; the copy from the
latest fetch wins. Picking it is an aggregation (``max`` over a struct that
starts with the fetch time), so it folds map-side like any sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from munipanel.functions import decimal_comma, lenient_integer, period_year, trim_fold_upper

# Fields of one exam record as the API delivers them; all are strings.
RECORD_FIELDS = [
    "periodo", "estu_consecutivo", "cole_depto_ubicacion", "cole_mcpio_ubicacion",
    "cole_naturaleza", "fami_estratovivienda", "punt_global", "punt_matematicas",
    "punt_ingles", "punt_lectura_critica",
]
RECORD_SCHEMA = T.ArrayType(
    T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])
)

RECORD_COLUMNS = [
    "estu_consecutivo", "periodo", "ANO", "cole_depto_ubicacion", "cole_mcpio_ubicacion",
    "cole_naturaleza", "fami_estratovivienda", "punt_global", "punt_matematicas",
    "punt_ingles", "punt_lectura_critica",
]


def _parsed(pages: DataFrame, schema: T.ArrayType = RECORD_SCHEMA) -> Column:
    body = F.col("body")
    bare = F.btrim(body, F.lit(" \t\r\n"))
    looks_like_array = bare.startswith("[") & bare.endswith("]")
    ok = (F.col("http_status") == 200) & body.isNotNull() & looks_like_array
    return F.when(ok, F.from_json(body, schema))


def json_pages(pages: DataFrame, schema: T.ArrayType, keep: tuple[str, ...] = ("page_id", "fetched_at")) -> DataFrame:
    """One row per JSON record of the usable pages, typed by the declared ``schema``.

    ``pages`` has ``http_status`` and ``body`` columns; a page is usable when
    its status is 200 and its body parses as a JSON array of objects. The
    columns in ``keep`` are carried along; nothing is inferred.
    """
    good = pages.select(*keep, _parsed(pages, schema).alias("records")).filter(F.col("records").isNotNull())
    records = good.select(*keep, F.explode("records").alias("r")).filter(F.col("r").isNotNull())
    return records.select(*keep, "r.*")


def _reason(parsed: Column) -> Column:
    return (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), F.lit("empty_body"))
        .when(parsed.isNull(), F.lit("unparseable"))
    )


def quarantine(pages: DataFrame) -> DataFrame:
    """Pages that cannot be used, with the reason: ``page_id, fetched_at, http_status, reason``."""
    parsed = _parsed(pages)
    return (
        pages.select("page_id", "fetched_at", "http_status", _reason(parsed).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def page_records(pages: DataFrame) -> DataFrame:
    """One row per exam record on a usable page, still as delivered, with its page and fetch time."""
    return json_pages(pages, RECORD_SCHEMA)


def clean_records(records: DataFrame) -> DataFrame:
    """Typed records: text trimmed, Spanish accents folded, upper-cased; scores parsed.

    The global score takes the whole part of a plain decimal; subject scores
    accept a decimal comma. Keeps ``page_id`` and ``fetched_at`` for merging.
    """
    text = {f: trim_fold_upper(f) for f in (
        "estu_consecutivo", "periodo", "cole_depto_ubicacion", "cole_mcpio_ubicacion",
        "cole_naturaleza", "fami_estratovivienda",
    )}
    return records.select(
        "page_id",
        "fetched_at",
        text["estu_consecutivo"].alias("estu_consecutivo"),
        text["periodo"].alias("periodo"),
        period_year(text["periodo"]).alias("ANO"),
        text["cole_depto_ubicacion"].alias("cole_depto_ubicacion"),
        text["cole_mcpio_ubicacion"].alias("cole_mcpio_ubicacion"),
        text["cole_naturaleza"].alias("cole_naturaleza"),
        text["fami_estratovivienda"].alias("fami_estratovivienda"),
        lenient_integer("punt_global").alias("punt_global"),
        decimal_comma("punt_matematicas").alias("punt_matematicas"),
        decimal_comma("punt_ingles").alias("punt_ingles"),
        decimal_comma("punt_lectura_critica").alias("punt_lectura_critica"),
    )


def latest_per_sitting(typed: DataFrame, keep_fetch: bool = False) -> DataFrame:
    """One row per sitting: the copy with the latest fetch time, then the larger page id."""
    payload = [c for c in RECORD_COLUMNS if c != "estu_consecutivo"]
    best = F.max(F.struct("fetched_at", "page_id", *payload)).alias("best")
    out = typed.groupBy("estu_consecutivo").agg(best)
    cols = [F.col("estu_consecutivo")] + [F.col(f"best.{c}").alias(c) for c in payload]
    if keep_fetch:
        cols += [F.col("best.fetched_at").alias("fetched_at"), F.col("best.page_id").alias("page_id")]
    return out.select(*cols)


def api_records(pages: DataFrame) -> DataFrame:
    """The typed exam-record table: one cleaned row per sitting from its newest fetch."""
    return latest_per_sitting(clean_records(page_records(pages)))


def duplicate_pages(pages: DataFrame) -> DataFrame:
    """Bodies shared by two or more pages, byte for byte; nothing is deleted.

    Output: ``body_md5, n_pages, page_ids`` (ascending) and ``body_bytes``.
    Bodies are compared by SHA-256 and length, so the shuffle carries digests
    and never the bodies.
    """
    digests = pages.filter(F.col("body").isNotNull()).select(
        "page_id",
        F.sha2("body", 256).alias("digest"),
        F.md5("body").alias("body_md5"),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
    )
    bodies = digests.groupBy("digest", "body_md5", "body_bytes").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.array_sort(F.collect_list("page_id")).alias("page_ids"),
    )
    return bodies.filter(F.col("n_pages") >= 2).select("body_md5", "n_pages", "page_ids", "body_bytes")


def score_revisions(pages: DataFrame) -> DataFrame:
    """Sittings whose global score differs between fetched copies.

    One row per such sitting: ``n_copies`` (copies on usable pages),
    ``n_scores`` distinct non-NULL scores, and the score of the first and of
    the latest fetch (ties on fetch time: larger page id), each taken with a
    ``min``/``max`` over a struct so a sitting fetched many times stays a
    partial aggregate.
    """
    typed = clean_records(page_records(pages))
    per = typed.groupBy("estu_consecutivo").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("punt_global").alias("n_scores"),
        F.min(F.struct("fetched_at", "page_id", "punt_global")).alias("_first"),
        F.max(F.struct("fetched_at", "page_id", "punt_global")).alias("_last"),
    )
    return per.filter(F.col("n_scores") > 1).select(
        "estu_consecutivo",
        "n_copies",
        "n_scores",
        F.col("_first.punt_global").alias("first_score"),
        F.col("_last.punt_global").alias("latest_score"),
    )
