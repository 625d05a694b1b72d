"""Helpers for iterative and repeated fits.

``parallel_map`` runs a grid's independent fits side by side;
``spread_for_iteration`` balances the cached input of an iterative learner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from munipanel.parallel import DEFAULT_PARALLELISM, parallel_map

__all__ = ["DEFAULT_PARALLELISM", "parallel_map", "spread_for_iteration"]


def spread_for_iteration(df: DataFrame) -> DataFrame:
    """Input of an iterative fit, spread over at least as many partitions as cores.

    Iterative learners read their cached input once per iteration. When a
    small table arrives in a few large splits, one round-robin shuffle lets
    every core work on every pass; inputs that already have enough partitions
    are left untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
