"""General DataFrame operators used to build and inspect the layers.

Filters, typing, grouping summaries, pivots, rankings and sampling, each a
plain function from DataFrame to DataFrame so they chain with
``DataFrame.transform``. Thresholds computed from the data (means, standard
deviations, latest period) stay in the plan as scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from munipanel.functions import lenient_integer, rounded_mean, unit_hash
from munipanel.operators.quantiles import DEFAULT_ACCURACY
from munipanel.operators.relational import rename_present, select_present, top_k

# ---------------------------------------------------------------- projection and typing


def select_columns(df: DataFrame, names: Sequence[str], prefixes: Sequence[str] = ()) -> DataFrame:
    """Keeps the listed columns that exist, then those starting with a prefix."""
    return select_present(df, names, prefixes)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Renames the columns of ``mapping`` that exist; absent names are skipped."""
    return rename_present(df, mapping)


def lenient_cast(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Bulk cast of text columns: integers take the whole part of a plain decimal,
    other types use ``try_cast``; unreadable text is NULL, never an error."""
    exprs = {}
    for col, dtype in types.items():
        if dtype in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
            exprs[col] = lenient_integer(col, dtype)
        else:
            exprs[col] = F.col(col).try_cast(dtype)
    return df.withColumns(exprs)


def typed_table(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A table from rows with a declared (nullable) schema; nothing is inferred."""
    return spark.createDataFrame(list(rows), schema)


# ---------------------------------------------------------------- filters


def filter_present(df: DataFrame, cols: Sequence[str], non_empty: bool = False) -> DataFrame:
    """Rows whose ``cols`` are all non-NULL (and, optionally, not the empty string)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if non_empty:
            cond = cond & (F.col(c).cast("string") != "")
    return df.filter(cond)


def filter_range(
    df: DataFrame, col: str, lo: float | None = None, hi: float | None = None, closed: str = "neither"
) -> DataFrame:
    """Rows with ``lo < col < hi`` (``closed`` = 'left', 'right', 'both' or 'neither'); NULL fails."""
    x = F.col(col)
    cond = x.isNotNull()
    if lo is not None:
        cond = cond & ((x >= lo) if closed in ("left", "both") else (x > lo))
    if hi is not None:
        cond = cond & ((x <= hi) if closed in ("right", "both") else (x < hi))
    return df.filter(cond)


def filter_domain(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose ``col`` is one of the allowed values."""
    return df.filter(F.col(col).isin(list(values)))


def min_support(df: DataFrame, n_col: str, minimum: int = 30) -> DataFrame:
    """Aggregated rows backed by at least ``minimum`` observations."""
    return df.filter(F.col(n_col) >= minimum)


def sigma_filter(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """Rows with ``col < mean + k * sample sd`` of ``col``; NULL rows are dropped too."""
    limit = df.select(F.avg(col) + F.lit(k) * F.stddev_samp(col)).scalar()
    return df.filter(F.col(col) < limit)


def latest_snapshot(df: DataFrame, period: str = "ANO") -> DataFrame:
    """Rows of the table-wide latest period (not the latest per entity)."""
    return df.filter(F.col(period) == df.select(F.max(period)).scalar())


def dedup_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Removes exact repeats over ``subset`` (all columns by default); NULL equals NULL."""
    return df.dropDuplicates(list(subset) if subset else None)


def except_all(df: DataFrame, other: DataFrame) -> DataFrame:
    """Multiset difference: each row of ``other`` removes one equal row of ``df``."""
    return df.exceptAll(other)


# ---------------------------------------------------------------- sampling and splits


def sample_rows(df: DataFrame, fraction: float, seed: int = 42, key: Sequence[str] | None = None) -> DataFrame:
    """Bernoulli sample. With ``key`` the choice hashes the key, so it is reproducible
    across partitionings and repeated keys are kept or dropped together."""
    if not key:
        return df.sample(fraction=fraction, seed=seed)
    return df.filter(unit_hash(seed, "sample", *key) < fraction)


def train_test_split(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42, key: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test parts that together hold every row.

    With ``key`` rows are assigned by a hash of the key (reproducible whatever
    the partitioning); without it Spark's ``randomSplit`` is used.
    """
    train_share = weights[0] / float(sum(weights))
    if not key:
        a, b = df.randomSplit(list(weights), seed=seed)
        return a, b
    u = unit_hash(seed, "split", *key)
    return df.filter(u < train_share), df.filter(u >= train_share)


def random_rows(df: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """``k`` rows in seeded random order (a distributed top-k on a random key)."""
    return df.orderBy(F.rand(seed)).limit(k)


# ---------------------------------------------------------------- grouping summaries


def group_stats(df: DataFrame, keys: Sequence[str], col: str, digits: int = 2) -> DataFrame:
    """Count, mean, sample sd and approximate median of ``col`` per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        rounded_mean(col, digits).alias("mean"),
        F.round(F.stddev_samp(col), digits).alias("sd"),
        F.percentile_approx(col, 0.5, DEFAULT_ACCURACY).alias("median"),
    )


def column_means(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Means of many columns, grouped or global; each skips its own NULLs."""
    g = df.groupBy(*keys) if keys else df
    return g.agg(*[F.avg(c).alias(f"avg_{c}") for c in cols])


def conditional_share(df: DataFrame, keys: Sequence[str], conditions: dict[str, Column]) -> DataFrame:
    """Fraction of rows meeting each named condition; NULL counts as false."""
    g = df.groupBy(*keys) if keys else df
    return g.agg(*[F.avg(F.when(c, 1.0).otherwise(0.0)).alias(n) for n, c in conditions.items()])


def conditional_sum(df: DataFrame, keys: Sequence[str], col: str, conditions: dict[str, Column]) -> DataFrame:
    """Total and per-condition sums of ``col``; 0 when no row matches."""
    g = df.groupBy(*keys) if keys else df
    return g.agg(
        F.sum(col).alias("total"),
        *[F.sum(F.when(c, F.col(col)).otherwise(0)).alias(n) for n, c in conditions.items()],
    )


def distinct_counts(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Exact distinct counts of several columns in one aggregation."""
    g = df.groupBy(*keys) if keys else df
    return g.agg(*[F.count_distinct(c).alias(f"n_{c}") for c in cols])


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of a projection."""
    return df.select(*cols).distinct()


def pivot_mean(
    df: DataFrame, rows: Sequence[str], col: str, values: Sequence, measure: str, digits: int = 1
) -> DataFrame:
    """Two-way table of rounded means with a fixed column list (no discovery pass).

    Empty cells are NULL.
    """
    return df.groupBy(*rows).pivot(col, list(values)).agg(rounded_mean(measure, digits)).orderBy(*rows)


def period_trend(df: DataFrame, period: str, measures: dict[str, Column]) -> DataFrame:
    """Aggregates per period, in period order (for example ``{"n": F.count("*")}``)."""
    return df.groupBy(period).agg(*[e.alias(n) for n, e in measures.items()]).orderBy(period)


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], exact: bool = False) -> DataFrame:
    """Quantiles that are observed values, NULLs ignored, one row per column.

    The default sketch has rank error n/10,000; ``exact=True`` uses
    ``percentile_disc`` (a full sort of each column's values).
    """
    rows = []
    for c in cols:
        if exact:
            q = F.array(*[F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{c}`)") for p in probs])
        else:
            q = F.percentile_approx(c, list(probs), DEFAULT_ACCURACY)
        rows.append(q.alias(c))
    wide = df.agg(*rows)
    return wide.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("quantiles")) for c in cols]))
    )


# ---------------------------------------------------------------- rankings


def top_groups(df: DataFrame, key: str, col: str, min_n: int = 1000, k: int = 20, digits: int = 1) -> DataFrame:
    """Best groups by rounded mean among those with at least ``min_n`` rows."""
    g = df.groupBy(key).agg(rounded_mean(col, digits).alias("avg"), F.count(F.lit(1)).alias("n"))
    return g.filter(F.col("n") >= min_n).orderBy(F.col("avg").desc(), F.col(key).asc_nulls_last()).limit(k)


def top_k_share(df: DataFrame, key: str, col: str, k: int = 8) -> DataFrame:
    """The k largest groups by sum, each as a percent of the k together."""
    totals = df.groupBy(key).agg(F.sum(col).alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col(key).asc_nulls_last()).limit(k)
    together = top.select(F.sum("total")).scalar()
    return top.withColumn("pct", F.lit(100.0) * F.col("total") / together)


def ranked(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` numbered in ``rank`` (distributed top-k)."""
    return top_k(df, order, k)
