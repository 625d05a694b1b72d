"""Exam rows as they land: running scores per municipality and year, and what arrives late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munipanel.functions import half_up_ratio, lenient_integer, pad_code, period_year
from munipanel.plans.silver import score_rules

# ---------------------------------------------------------------- running scores


def _valid(arrivals: DataFrame) -> Column:
    """Whether the silver layer would keep the row: all rules on the global score hold."""
    valid = F.lit(True)
    for _, rule in score_rules(arrivals):
        valid = valid & rule
    return F.coalesce(valid, F.lit(False))


def score_sums(arrivals: DataFrame) -> DataFrame:
    """``COD_MPIO, ANO, n, total, last_arrival`` of the arrivals with a valid global score."""
    return arrivals.filter(_valid(arrivals)).groupBy(
        pad_code("COLE_COD_MCPIO_UBICACION", 5).alias("COD_MPIO"), period_year("PERIODO").alias("ANO")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(lenient_integer("PUNT_GLOBAL")).alias("total"),
        F.max("arrived_at").cast("timestamp_ntz").alias("last_arrival"),
    )


def added_sums(sums: DataFrame) -> DataFrame:
    """Sums of several batches as one row per municipality and year."""
    return sums.groupBy("COD_MPIO", "ANO").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("last_arrival").alias("last_arrival")
    )


def mean_scores(sums: DataFrame) -> DataFrame:
    """Students, mean score (2 dp) and latest arrival per municipality and year."""
    return sums.select(
        "COD_MPIO", "ANO", F.col("n").alias("n_estudiantes"),
        half_up_ratio(F.col("total"), F.col("n"), 2).alias("avg_punt_global"), "last_arrival",
    )


# ---------------------------------------------------------------- late rows


def late_exam_rows(arrivals: DataFrame) -> DataFrame:
    """Per exam period, the rows that landed after rows of a later period.

    A row is late exactly if it landed after the first row of any later period, so one moment per
    period decides. There are at most 100,000 periods of five digits, so these
    moments fit into one window and are sent to all tasks; the rows themselves
    are only grouped by sitting.
    """
    digits = F.replace("PERIODO", F.lit("-"), F.lit(""))
    rows = arrivals.select(
        F.when(digits.rlike(r"^[0-9]{5}\z"), digits).alias("period"), "ESTU_CONSECUTIVO", "arrived_at", _valid(arrivals).alias("valid")
    )
    first = rows.filter(F.col("period").isNotNull()).groupBy("period").agg(F.min("arrived_at").alias("first"))
    later_periods = Window.orderBy(F.desc("period")).rowsBetween(Window.unboundedPreceding, -1)
    deadline = first.select("period", F.min("first").over(later_periods).alias("deadline"))
    late = F.coalesce(F.col("arrived_at") > F.col("deadline"), F.lit(False))
    sittings = (
        rows.join(F.broadcast(deadline), "period", "left")
        .groupBy("period", "ESTU_CONSECUTIVO")
        .agg(
            F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"),
            F.count_if(late & F.col("valid")).alias("late_valid"), F.count_if(~late & F.col("valid")).alias("on_time"),
        )
    )
    totals = sittings.groupBy("period").agg(
        F.sum("n").alias("n_rows"), F.sum("late").alias("late_rows"), F.sum("late_valid").alias("late_valid"),
        F.count_if((F.col("late_valid") > 0) & (F.col("on_time") == 0)).alias("missed_sittings"),
    )
    return totals.select(
        "period", "n_rows", "late_rows", "late_valid", "missed_sittings",
        half_up_ratio(100 * F.col("late_rows"), F.col("n_rows"), 2).alias("pct_late"),
    )


#: The result of ``late_exam_rows`` in SQL over the view ``exam_arrivals``, from the largest period that landed before each moment.
LATE_EXAM_ROWS_SQL = r"""
WITH landed AS (
    SELECT CASE WHEN regexp_full_match(replace(PERIODO, '-', ''), '[0-9]{5}') THEN replace(PERIODO, '-', '') END AS period,
           ESTU_CONSECUTIVO, arrived_at,
           CASE WHEN regexp_full_match(PUNT_GLOBAL, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(regexp_extract(PUNT_GLOBAL, '^[+-]?[0-9]+') AS INTEGER) END AS score
    FROM exam_arrivals
), moments AS (
    SELECT arrived_at, max(max(period)) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM landed GROUP BY arrived_at
), judged AS (
    SELECT period, ESTU_CONSECUTIVO, coalesce(seen > period, false) AS late, coalesce(score > 0 AND score < 500, false) AS valid
    FROM landed JOIN moments USING (arrived_at)
), sittings AS (
    SELECT period, ESTU_CONSECUTIVO, bool_or(late AND valid) AS missed, bool_or(valid AND NOT late) AS on_time FROM judged GROUP BY ALL
), missed AS (
    SELECT period, count(*) FILTER (missed AND NOT on_time) AS missed_sittings FROM sittings GROUP BY ALL
)
SELECT j.period, count(*) AS n_rows, count(*) FILTER (late) AS late_rows, count(*) FILTER (late AND valid) AS late_valid,
       any_value(m.missed_sittings) AS missed_sittings,
       floor((20000 * count(*) FILTER (late) + count(*)) / (2 * count(*))) / 100 AS pct_late
FROM judged j JOIN missed m ON j.period IS NOT DISTINCT FROM m.period
GROUP BY ALL
"""

#: The result of the running scores in SQL over the view ``exam_arrivals``.
SCORE_ROLLUP_SQL = r"""
WITH landed AS (
    SELECT CASE WHEN length(COLE_COD_MCPIO_UBICACION) > 5 THEN left(COLE_COD_MCPIO_UBICACION, 5)
                ELSE lpad(COLE_COD_MCPIO_UBICACION, 5, '0') END AS COD_MPIO,
           try_cast(left(PERIODO, 4) AS INTEGER) AS ANO, arrived_at,
           CASE WHEN regexp_full_match(PUNT_GLOBAL, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(regexp_extract(PUNT_GLOBAL, '^[+-]?[0-9]+') AS INTEGER) END AS score
    FROM exam_arrivals
)
SELECT COD_MPIO, ANO, count(*) AS n_estudiantes, floor((200 * sum(score) + count(*)) / (2 * count(*))) / 100 AS avg_punt_global,
       max(arrived_at)::TIMESTAMP AS last_arrival
FROM landed WHERE score > 0 AND score < 500 GROUP BY ALL
"""
