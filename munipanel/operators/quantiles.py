"""Quantile cuts and value-based buckets.

Cuts are computed with Spark's quantile sketch (``percentile_approx``), whose
memory does not grow with the data and whose answers are observed values with
a rank error of at most ``n / accuracy``. The cut array stays in the plan as a
scalar subquery, so bucketing is a plain projection with no driver round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


def quantile_cuts(
    df: DataFrame, col: str, probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY
) -> Column:
    """Array of quantiles of ``col`` (NULLs ignored) as a scalar subquery column."""
    return df.select(
        F.percentile_approx(F.col(col), list(probs), accuracy).alias("cuts")
    ).scalar()


def bucket_of(x: Column | str, cuts: Column) -> Column:
    """Number of cuts at or below ``x``: a value equal to a cut goes up.

    Repeated cuts simply leave a bucket empty. NULL ``x`` gives NULL.
    ``cuts`` must be a column (see ``with_cuts``), not a subquery.
    """
    x = F.col(x) if isinstance(x, str) else x
    return F.when(x.isNotNull(), F.size(F.filter(cuts, lambda q: q <= x)))


def with_cuts(
    df: DataFrame, col: str, probs: Sequence[float], out: str = "_cuts", accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Adds the quantile cut array of ``col`` as column ``out``.

    The subquery is evaluated once and projected, so every later use of the
    cuts reads the column instead of re-running the quantile job.
    """
    return df.withColumn(out, quantile_cuts(df, col, probs, accuracy))


def with_quantile_bucket(
    df: DataFrame,
    col: str,
    probs: Sequence[float],
    out: str = "bucket",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Adds ``out``, the bucket of ``col`` between cuts taken from ``df`` itself."""
    cut = with_cuts(df, col, probs, "_cuts", accuracy)
    return cut.withColumn(out, bucket_of(col, F.col("_cuts"))).drop("_cuts")


def labelled(bucket: Column, labels: Sequence[str]) -> Column:
    """Label of a 0-based bucket number."""
    return F.element_at(F.array(*[F.lit(v) for v in labels]), bucket + F.lit(1))
