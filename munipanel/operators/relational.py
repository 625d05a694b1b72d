"""Joins, snapshots, rankings and projections shared by the analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_present(df: DataFrame, names: Sequence[str], prefixes: Sequence[str] = ()) -> DataFrame:
    """Keeps the listed columns that exist, then those starting with a prefix."""
    present = [n for n in names if n in df.columns]
    present += [c for c in df.columns if c not in present and any(c.startswith(p) for p in prefixes)]
    return df.select(*[F.col(f"`{c}`") for c in present])


def rename_present(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Renames the columns of ``mapping`` that exist; absent names are skipped."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def panel_join(base: DataFrame, others: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Chained left joins: every base row is kept and unmatched measures stay NULL.

    Keys appear once. The sides are small aggregates; adaptive execution turns
    a join into a broadcast when the measured side is under its threshold.
    """
    out = base
    for other, keys in others:
        out = out.join(other, list(keys), "left")
    return out


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in column ``rank``.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k
    rows); only those k rows are numbered.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered in ``rank``.

    Skew-safe in two steps: the top ``k`` within each (group, input
    partition), then the top ``k`` of those candidates per group. A group
    holding a large share of the rows is ranked by as many tasks as it has
    input partitions, and the final step sees at most ``k`` rows per
    partition. Give ``order`` a unique last key for a deterministic result.
    """
    local = Window.partitionBy(group, "_part").orderBy(*order)
    candidates = (
        df.withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.row_number().over(local))
        .filter(F.col("_local") <= k)
        .drop("_part", "_local")
    )
    final = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)


def stack_wide(wide: DataFrame, key: str, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Unpivots ``{name}__{field}`` columns of a wide frame into one row per name."""
    rows = [
        F.struct(F.lit(n).alias(key), *[F.col(f"`{n}__{f}`").alias(f) for f in fields])
        for n in names
    ]
    return wide.select(F.inline(F.array(*rows)))
