"""A stored table that a stream adds to batch by batch and that is merged when it is read.

Every batch writes only its own rows. After ``BATCHES`` of them, the merged table so far is
written as the new base, and later batches reuse the folders of merged ones, so at most twice
``BATCHES`` batches and two bases are stored, however long the stream runs.

A batch that is replayed after a stop writes the same folder again. A new base counts only once
a pointer to it is stored, so a stop while it is written leaves the old one in use. Folders are
reused one base later at the earliest, so a reader that began before a merge still finds its files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

#: Batches between two merges of all that is stored.
BATCHES = 16
BATCH = "batch_id"
TURN = "turn"


class MergedTable:
    """The table at ``path``; ``merge`` turns rows of several batches into one row per key, keeping the columns.

    ``merge`` must give the same rows in whatever order and groups batches are merged.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], batches: int = BATCHES):
        self.spark, self.path, self.schema, self.merge, self.batches = spark, path, schema, merge, batches

    def _read(self, path: str, schema: str | T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _merged_batches(self) -> int:
        """How many batches the newest base holds."""
        bases = [self._read(f"{self.path}/pointer/{turn}", f"{BATCH} long").agg(F.max(BATCH)).first()[0] for turn in (0, 1)]
        return max(b or 0 for b in bases)

    def _base(self, batch_id: int) -> str:
        return f"{self.path}/base/{batch_id // self.batches % 2}"

    def read(self) -> DataFrame:
        """The merged rows of all batches so far."""
        merged = self._merged_batches()
        numbered = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType()), T.StructField(TURN, T.IntegerType())])
        batches = self._read(f"{self.path}/batches", numbered)
        # Folders of batches that the base holds may be written again at any time, so they are left out of the scan.
        newest = batches.groupBy(TURN).agg(F.max(BATCH).alias(BATCH)).filter(F.col(BATCH) >= merged).collect()
        rows = batches.filter(F.col(TURN).isin([row[TURN] for row in newest])).select(*self.schema.names)
        return self.merge(rows.union(self._read(self._base(merged), self.schema)) if merged else rows)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch. Batches are numbered from 0 without gaps, as a stream's progress numbers them."""
        if batch_id and batch_id % self.batches == 0 and self._merged_batches() < batch_id:
            self.read().write.mode("overwrite").parquet(self._base(batch_id))
            pointer = self.spark.range(batch_id, batch_id + 1).toDF(BATCH)
            pointer.write.mode("overwrite").parquet(f"{self.path}/pointer/{batch_id // self.batches % 2}")
        numbered = self.merge(rows).withColumn(BATCH, F.lit(batch_id).cast("long"))
        numbered.write.mode("overwrite").parquet(f"{self.path}/batches/{TURN}={batch_id % (2 * self.batches)}")
