"""City weather forecast responses: JSON payloads flattened to three-hourly rows.

Payloads are parsed with a declared schema (no inference). A NULL payload or
one that is not a JSON object with a ``steps`` array goes to quarantine.
Retries deliver the same forecast twice; for each (city, issue time, step
time) the values of the response received first are kept, chosen with a
``min`` over a struct that starts with the receive time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STEP_SCHEMA = T.StructType(
    [
        T.StructField("at", T.StringType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("rh_pct", T.IntegerType()),
        T.StructField("wind_ms", T.DoubleType()),
        T.StructField("rain_p", T.DoubleType()),
    ]
)
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("place", T.StringType()),
        T.StructField("issued", T.StringType()),
        T.StructField("tz_offset_s", T.LongType()),
        T.StructField("steps", T.ArrayType(STEP_SCHEMA)),
    ]
)
FORECAST_KEYS = ["city", "issued", "ts"]
FORECAST_COLUMNS = ["city", "issued", "ts", "temp_c", "rh_pct", "wind_ms", "rain_p"]
# A step's copies are ordered by these columns; the smallest is kept.
ARRIVAL = ["received_at", "fetch_id", "temp_c", "rh_pct", "wind_ms", "rain_p"]

_WALL_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def wall_clock(c: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text as a timestamp without time zone; other text is NULL."""
    return F.when(c.rlike(_WALL_CLOCK), F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss")))


def _parsed() -> Column:
    payload = F.col("payload")
    parsed = F.when(
        payload.isNotNull() & F.ltrim(payload).startswith("{"), F.from_json(payload, PAYLOAD_SCHEMA)
    )
    return F.when(parsed["steps"].isNotNull(), parsed)


def quarantine(payloads: DataFrame) -> DataFrame:
    """Unusable responses: ``fetch_id, received_at, reason``."""
    reason = F.when(F.col("payload").isNull(), F.lit("empty_payload")).when(
        _parsed().isNull(), F.lit("unparseable")
    )
    return payloads.select("fetch_id", "received_at", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def forecast_steps(payloads: DataFrame) -> DataFrame:
    """Every step of every usable response, with the response's receive time and fetch id."""
    good = payloads.select("fetch_id", "received_at", _parsed().alias("p")).filter(F.col("p").isNotNull())
    steps = good.select(
        "fetch_id",
        "received_at",
        F.col("p.place").alias("city"),
        wall_clock(F.col("p.issued")).alias("issued"),
        F.explode("p.steps").alias("s"),
    )
    return steps.select(
        "fetch_id",
        "received_at",
        "city",
        "issued",
        wall_clock(F.col("s.at")).alias("ts"),
        F.col("s.temp_c").alias("temp_c"),
        F.col("s.rh_pct").alias("rh_pct"),
        F.col("s.wind_ms").alias("wind_ms"),
        F.col("s.rain_p").alias("rain_p"),
    )


def first_received(steps: DataFrame) -> DataFrame:
    """One row per (city, issued, ts): the response received first, with its time, fetch id and values."""
    return steps.groupBy(*FORECAST_KEYS).agg(F.min(F.struct(*ARRIVAL)).alias("best")).select(*FORECAST_KEYS, "best.*")


def forecast_flatten(payloads: DataFrame) -> DataFrame:
    """Typed three-hourly forecast rows, one per (city, issued, ts)."""
    return first_received(forecast_steps(payloads)).select(*FORECAST_COLUMNS)
