"""Summaries over the scraped exam records and the flattened weather forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from munipanel.functions import rounded_mean

# ---------------------------------------------------------------- scraped exam records


def api_department_top(records: DataFrame, k: int = 15) -> DataFrame:
    """The k departments with the highest mean global score (2 dp), NULL means last."""
    depts = records.groupBy("cole_depto_ubicacion").agg(
        F.count(F.lit(1)).alias("n"),
        rounded_mean("punt_global", 2).alias("avg_punt"),
    )
    return depts.orderBy(
        F.col("avg_punt").desc_nulls_last(), F.col("cole_depto_ubicacion").asc_nulls_last()
    ).limit(k)


def api_school_type_scores(records: DataFrame) -> DataFrame:
    """Mean global, mathematics and English scores (2 dp) per school type."""
    return (
        records.groupBy("cole_naturaleza")
        .agg(
            F.count(F.lit(1)).alias("n"),
            rounded_mean("punt_global", 2).alias("avg_global"),
            rounded_mean("punt_matematicas", 2).alias("avg_matematicas"),
            rounded_mean("punt_ingles", 2).alias("avg_ingles"),
        )
        .orderBy(F.col("cole_naturaleza").asc_nulls_last())
    )


def api_stratum_scores(records: DataFrame) -> DataFrame:
    """Mean global score (2 dp) per household housing stratum."""
    return (
        records.groupBy("fami_estratovivienda")
        .agg(
            F.count(F.lit(1)).alias("n"),
            rounded_mean("punt_global", 2).alias("avg_punt"),
        )
        .orderBy(F.col("fami_estratovivienda").asc_nulls_last())
    )


def api_students_per_period(records: DataFrame) -> DataFrame:
    """Distinct sittings per exam period."""
    return (
        records.groupBy("periodo")
        .agg(F.count_distinct("estu_consecutivo").alias("n"))
        .orderBy(F.col("periodo").asc_nulls_last())
    )


# ---------------------------------------------------------------- weather forecasts


def forecast_city_summary(steps: DataFrame) -> DataFrame:
    """Per city: steps, temperature mean/min/max, mean humidity, wind and rain probability."""
    return (
        steps.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("n_steps"),
            rounded_mean("temp_c", 2).alias("avg_temp"),
            F.min("temp_c").alias("min_temp"),
            F.max("temp_c").alias("max_temp"),
            rounded_mean("rh_pct", 1).alias("avg_humidity"),
            rounded_mean("wind_ms", 2).alias("avg_wind"),
            rounded_mean("rain_p", 3).alias("avg_rain_p"),
            F.max("rain_p").alias("max_rain_p"),
        )
        .orderBy("city")
    )


def rain_ranking(steps: DataFrame) -> DataFrame:
    """Cities ranked by mean rain probability, highest first, ties by name."""
    cities = steps.groupBy("city").agg(F.avg("rain_p").alias("avg_rain_p"))
    # One row per city: the unpartitioned ranking window stays small.
    order = Window.orderBy(F.col("avg_rain_p").desc_nulls_last(), F.col("city").asc_nulls_last())
    return cities.withColumn("rank", F.row_number().over(order)).orderBy("rank")


def forecast_daily(steps: DataFrame) -> DataFrame:
    """Per city and calendar day of the step time: temperature range and mean, peak rain."""
    return (
        steps.withColumn("day", F.to_date("ts"))
        .groupBy("city", "day")
        .agg(
            F.count(F.lit(1)).alias("n_steps"),
            F.min("temp_c").alias("min_temp"),
            F.max("temp_c").alias("max_temp"),
            rounded_mean("temp_c", 2).alias("avg_temp"),
            F.max("rain_p").alias("max_rain_p"),
        )
        .orderBy("city", "day")
    )


def forecast_hourly(steps: DataFrame) -> DataFrame:
    """Mean temperature and humidity (2 dp) by hour of day of the step time."""
    return (
        steps.groupBy(F.hour("ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            rounded_mean("temp_c", 2).alias("avg_temp"),
            rounded_mean("rh_pct", 2).alias("avg_humidity"),
        )
        .orderBy("hour")
    )
