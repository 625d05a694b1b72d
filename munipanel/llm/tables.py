"""Reading the text tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munipanel.session import job_path, table_path

DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"
#: Tables of ids up to this many rows (some 100 MB in an executor) are sent to all tasks.
BROADCAST_ROWS = 2_000_000
#: Bytes of an Arrow batch of texts. Spark's own limit of 64 MB is held several times per task.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of ``BATCH_BYTES`` at most, from now on in this session.

    A lower limit that the session has already stays.
    """
    limit = int(spark.conf.get(_BATCH_SETTING).removesuffix("b"))
    if limit <= 0 or limit > BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, f"{BATCH_BYTES}b")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet under the shared folder and read back.

    Later steps read the files, so a lost executor costs a re-read and not a
    recomputation, and Spark knows the size of the table when it plans joins.
    """
    path = job_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame) -> DataFrame:
    """A stored table of ids, marked for broadcast if it has ``BROADCAST_ROWS`` at most.

    Joined with texts, it then leaves them where they are; a longer table is joined by a shuffle.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
