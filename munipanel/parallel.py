"""Running independent Spark jobs side by side.

Independent jobs (the fits of a grid, the copies of several sources) each
use only part of the cluster when their inputs are small. Submitting them
from a small thread pool lets Spark schedule their tasks together, as the
``parallelism`` setting of ``pyspark.ml.tuning`` does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")

DEFAULT_PARALLELISM = 4


def parallel_map(fn: Callable[[T], R], items: Iterable[T], parallelism: int = DEFAULT_PARALLELISM) -> list[R]:
    """``[fn(x) for x in items]`` with up to ``parallelism`` calls in flight, order kept."""
    items = list(items)
    if parallelism <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(fn, items))
