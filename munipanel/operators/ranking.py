"""An exact rank over a whole table, without a task that sees all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munipanel.session import shared_root

#: Rows of one task have consecutive ids; the task's number stands above these bits.
_ROW_BITS = 33


def global_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``df`` with each row's place from 1 in the given order.

    Rows are dealt out in ranges of the order and sorted there; a row's rank is its place in its range
    plus the rows of all ranges before. Equal rows of the order land in one task, so let the order
    end with a column that tells them apart. The ranges are checkpointed, so that a lost executor
    changes no rank.
    """
    shared_root(df.sparkSession)
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(name, _ROW_BITS).alias("range_of_rank")
    # One row per range.
    before = Window.orderBy("range_of_rank").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("rows_in_range"))
    offsets = sizes.select("range_of_rank", F.coalesce(F.sum("rows_in_range").over(before), F.lit(0)).alias("rows_before"))
    place = F.col(name).bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    ranked = placed.join(F.broadcast(offsets), F.shiftright(name, _ROW_BITS) == F.col("range_of_rank"))
    return ranked.withColumn(name, place + F.col("rows_before")).select(*[F.col(f"`{c}`") for c in placed.columns])
