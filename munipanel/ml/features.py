"""Feature preparation: empty-feature screening, median filling, collinearity pruning, splits.

Statistics are computed in one aggregation each (all NULL counts, all
medians, all pairwise correlations) and only that bounded metadata — a few
numbers per feature — reaches the driver to decide the feature set, which
changes the schema and therefore has to be decided before the plan is built.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from munipanel.functions import pearson, unit_hash
from munipanel.operators.quantiles import DEFAULT_ACCURACY

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def hash_split(df: DataFrame, keys: Sequence[str], train: float = 0.8, seed: int = 42) -> DataFrame:
    """Adds ``split`` = 'train' for about ``train`` of the keys, else 'test'."""
    u = unit_hash(seed, "split", *keys)
    return df.withColumn("split", F.when(u < train, F.lit("train")).otherwise(F.lit("test")))


def null_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """NULL count per column, from one aggregation."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> dict[str, float]:
    """Lower medians (observed values, rank error at most n/accuracy), from one aggregation.

    Integer columns get their median truncated to an integer.
    """
    if not cols:
        return {}
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols]
    ).first()
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for c in cols:
        v = row[c]
        if v is not None and isinstance(types[c], _INTEGRAL):
            v = float(int(v))
        out[c] = v
    return out


def fill_with(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """Replaces NULLs with the given value per column, keeping the column type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items() if v is not None}
    )


def pair_correlations(df: DataFrame, cols: Sequence[str], target: str) -> tuple[dict, dict]:
    """Pearson r for every pair of ``cols`` and of each with ``target``, in one aggregation."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = [pearson(a, b).alias(f"p{i}") for i, (a, b) in enumerate(pairs)]
    aggs += [pearson(c, target).alias(f"t{i}") for i, c in enumerate(cols)]
    if not aggs:
        return {}, {}
    row = df.agg(*aggs).first()
    between = {pair: row[f"p{i}"] for i, pair in enumerate(pairs)}
    with_target = {c: row[f"t{i}"] for i, c in enumerate(cols)}
    return between, with_target


@dataclass
class CollinearDecision:
    dropped: dict[str, str]  # feature -> the partner it lost to first


def prune_collinear(
    cols: Sequence[str], between: dict, with_target: dict, threshold: float = 0.85
) -> CollinearDecision:
    """For every pair with ``abs(r) > threshold`` drop the member less correlated with the target.

    A tie drops the later feature. Pairs are judged independently, so a
    dropped feature can still eliminate others. Undefined correlations count
    as 0.
    """
    strength = {c: abs(with_target.get(c) or 0.0) for c in cols}
    order = {c: i for i, c in enumerate(cols)}
    dropped: dict[str, str] = {}
    for (a, b), r in sorted(between.items(), key=lambda kv: (order[kv[0][0]], order[kv[0][1]])):
        if r is None or abs(r) <= threshold:
            continue
        loser, winner = (b, a) if strength[a] >= strength[b] else (a, b)
        dropped.setdefault(loser, winner)
    return CollinearDecision(dropped)
