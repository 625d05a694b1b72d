"""Data-quality profiles: NULL counts, repetition, filter funnels, descriptions.

Each profile is a single aggregation over the input (map-side partial
aggregation, one small final merge) followed by an unpivot of that one row,
instead of one job per column or per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munipanel.functions.parsing import round_half_up


def _stack(wide: DataFrame, names: Sequence[str], fields: Sequence[str], key: str) -> DataFrame:
    """Unpivot a one-row frame holding ``{name}__{field}`` columns into one row per name."""
    rows = [
        F.struct(F.lit(n).alias(key), *[F.col(f"`{n}__{f}`").alias(f) for f in fields])
        for n in names
    ]
    return wide.select(F.inline(F.array(*rows)))


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: NULL count and percent of rows (2 dp), largest first, then by name.

    NaN is not NULL. Output: ``column_name, nulls, pct``.
    """
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"{c}__nulls") for c in cols]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}__nulls`").alias("nulls"))
        for c in cols
    ]
    out = wide.select("__total", F.inline(F.array(*rows)))
    return out.select(
        "column_name",
        "nulls",
        round_half_up(F.try_divide(F.col("nulls") * 100.0, F.col("__total")), 2).alias("pct"),
    ).orderBy(F.col("nulls").desc(), F.col("column_name").asc())


def duplicate_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact repetition over ``cols`` (NULL equals NULL).

    One row: ``total_rows, distinct_rows, surplus_rows, dup_groups,
    rows_in_dup_groups``. Rows meet by 128 bits of hashes of all their values, so a
    task holds no texts. Partial aggregation counts a heavily repeated row once per task.
    """
    # Hashes pass over NULL, so a flag beside each value tells where it stands.
    values = [x for c in cols or df.columns for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    keys = [F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (1, 2)]
    groups = df.select(*keys).groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("n") > 1).alias("dup_groups"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("rows_in_dup_groups"),
    ).select(
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("surplus_rows"),
        "dup_groups",
        "rows_in_dup_groups",
    )


def filter_funnel(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows removed by ordered rules, each row charged to the first rule it fails.

    A NULL predicate fails. One aggregation counts the rows passing each prefix
    of the rules. Output: ``step, rule, rows_in, removed, remaining,
    pct_of_total`` (percent of all input rows, 2 dp).
    """
    passed = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("p0")]
    for i, (_, pred) in enumerate(rules, start=1):
        passed = passed & F.coalesce(pred, F.lit(False))
        aggs.append(F.count_if(passed).alias(f"p{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).alias("step"),
            F.lit(name).alias("rule"),
            F.col(f"p{i - 1}").alias("rows_in"),
            F.col(f"p{i}").alias("remaining"),
        )
        for i, (name, _) in enumerate(rules, start=1)
    ]
    out = wide.select("p0", F.inline(F.array(*rows)))
    removed = F.col("rows_in") - F.col("remaining")
    return out.select(
        "step",
        "rule",
        "rows_in",
        removed.alias("removed"),
        "remaining",
        round_half_up(F.try_divide(removed * 100.0, F.col("p0")), 2).alias("pct_of_total"),
    )


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample sd, min and max per column, as doubles, in one pass.

    Output: ``variable, n, mean, sd, min, max``.
    """
    aggs = []
    for c in cols:
        x = F.col(f"`{c}`").cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    return _stack(df.agg(*aggs), cols, ["n", "mean", "sd", "min", "max"], "variable")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of each value combination; NULL is a value. Adds ``n``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def equal_width_histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram between the minimum and maximum of ``col``.

    Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)`` and the last bin also holds
    the maximum; when all values are equal, everything is in bin 0. Empty bins
    are listed. Output: ``bin, bin_lo, bin_hi, n, mean``.
    """
    values = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = values.select(
        F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"), F.avg("x").alias("mean"))
    ).scalar()
    # The statistics subquery runs once; later expressions read the projected column.
    with_stats = values.withColumn("s", stats)
    lo, hi = F.col("s.lo"), F.col("s.hi")
    width = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.floor((F.col("x") - lo) / width), F.lit(bins - 1)).cast("int")
    # Correct the division's rounding so every bin matches its printed bounds.
    lower = guess - F.when(F.col("x") < lo + guess * width, 1).otherwise(0)
    upper = lower + F.when((lower < bins - 1) & (F.col("x") >= lo + (lower + 1) * width), 1).otherwise(0)
    binned = with_stats.select(F.when(width == 0, F.lit(0)).otherwise(upper).alias("bin"), "s")
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.first("s").alias("s"))
    frame = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    # The frame has one row per bin, so the window that spreads the statistics is tiny.
    s = F.max("s").over(Window.partitionBy())
    filled = frame.join(counts, "bin", "left").withColumn("s", s)
    w = (F.col("s.hi") - F.col("s.lo")) / F.lit(float(bins))
    return filled.select(
        "bin",
        (F.col("s.lo") + F.col("bin") * w).alias("bin_lo"),
        (F.col("s.lo") + (F.col("bin") + 1) * w).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("s.mean").alias("mean"),
    ).orderBy("bin")


def rows_not_shared(left: DataFrame, right: DataFrame) -> DataFrame:
    """How many rows the two tables do not share, repeats counted, in a column ``differing``.

    Both are compared over the columns of ``left`` as text, NULL and empty text being equal. Rows
    meet by 128 bits of hashes of all their values, so only these are shuffled, and equal rows
    are counted before that.
    """
    values = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in left.columns]
    keys = [F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (1, 2)]
    both = left.select(*keys, F.lit(1).alias("n")).union(right.select(*keys, F.lit(-1).alias("n")))
    surplus = both.groupBy("h1", "h2").agg(F.abs(F.sum("n")).alias("n"))
    return surplus.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("differing"))
