"""Scans and sinks for the lakehouse layers.

Raw exports are UTF-8 CSV with a header, double quotes for quoting and
escaping, and newlines inside quoted fields; every column is read as text.
Layers are snappy Parquet written with ``mode("overwrite")``: Spark's commit
protocol stages task output and only publishes it when the job commits, and
an overwrite first clears the target, so a rerun after a failure replaces any
partial copy instead of doubling rows.
"""

from __future__ import annotations

import hashlib
import re
import time
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from munipanel.parallel import parallel_map
from munipanel.sources.csv_ranges import multiline_csv

#: Bytes of the longest file that one task reads whole.
WHOLE_FILE = 128 << 20


def csv_scan(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """All-text CSV scan with a header and ``"`` as quote and escape.

    ``multiline=True`` keeps a quoted field with newlines as one value, at the
    price of one task per file (``multiline_csv`` reads such a file with many); pass
    ``False`` for exports known to be single-line so large files split across tasks.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Reads a layer; partition folders such as ``ANO=2019`` become a column.

    With ``schema`` the partition column gets the declared type instead of an
    inferred one.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def partitioned_sink(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replaces the whole table at ``path`` with snappy Parquet partitioned by ``by``.

    Rows are gathered by partition first, so a partition gets few files; adaptive
    execution splits a partition that is large.
    """
    (
        df.hint("rebalance", *by).write.mode("overwrite")
        .option("compression", "snappy")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .parquet(path)
    )


def parquet_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replaces the unpartitioned table at ``path``; ``single_file`` for small outputs."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("compression", "snappy").parquet(path)


def file_stats(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Number and total bytes of the files under ``path`` matching ``glob``.

    Uses the ``binaryFile`` source with only its ``length`` column, so file
    contents are never read. Output: ``n_files, bytes``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("length")
    )
    return files.agg(
        F.count(F.lit(1)).cast("int").alias("n_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def bronze_copy(df: DataFrame, dst: str) -> float:
    """Writes an unchanged copy of a raw table to ``dst``; returns the seconds taken."""
    start = time.monotonic()
    parquet_sink(df, dst)
    return time.monotonic() - start


def _range_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The MD5 of the lines of each range, which come in order."""
    at, digest = None, hashlib.md5()
    for batch in batches:
        runs, low = pc.run_end_encode(batch.column(0)), 0
        for high, here in zip(runs.run_ends.to_pylist(), runs.values.to_pylist(), strict=True):
            if here != at:
                if at is not None:
                    yield pa.record_batch({"range": [at], "md5": [digest.hexdigest()]})
                at, digest = here, hashlib.md5()
            for line in batch.column(1).slice(low, high - low):
                digest.update(line.as_buffer())
                digest.update(b"\n")
            low = high
    if at is not None:
        yield pa.record_batch({"range": [at], "md5": [digest.hexdigest()]})


def duplicate_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Groups of byte-identical files under ``path``; nothing is deleted.

    Only files that share their length with another one are read. Up to ``WHOLE_FILE`` bytes, a task
    hashes a whole file; a longer one is cut into ranges, as Spark cuts a text file, and its hash is the MD5 of
    theirs. Output: ``content_md5, bytes, n_files, paths``
    (ascending), only for contents found in two or more files.
    """
    def contents(files: str | list[str]) -> DataFrame:
        return spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(files)

    listed = contents(path).select("path", "length", F.col("_metadata.file_path").alias("file"))
    alike = listed.join(listed.groupBy("length").count().filter("count > 1"), "length").select("path", "length", "file").collect()
    hashed = spark.createDataFrame([], "path string, length long, content_md5 string")
    # Signs that would stand for other names are escaped.
    short, long = ([re.sub(r"([\[\]{}*?\\])", r"\\\1", f.path) for f in alike if (f.length > WHOLE_FILE) == of] for of in (False, True))
    if short:
        hashed = hashed.union(contents(short).select("path", "length", F.md5("content")))
    if long:
        place = F.concat(F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0"), F.col("_metadata.file_path"))
        lines = spark.read.option("lineSep", "\n").text(long).select(place.alias("range"), F.col("value").cast("binary"))
        ranges = lines.mapInArrow(_range_digests, "range string, md5 string")
        whole = ranges.groupBy(F.expr("substring(range, 21)").alias("file")).agg(F.array_sort(F.collect_list(F.struct("range", "md5"))).alias("parts"))
        names = spark.createDataFrame(alike, "path string, length long, file string")
        hashed = hashed.union(names.join(whole, "file").select("path", "length", F.md5(F.concat_ws("", "parts.md5"))))
    groups = hashed.groupBy("content_md5", "length").agg(
        F.count(F.lit(1)).alias("n_files"), F.array_sort(F.collect_list("path")).alias("paths")
    )
    return groups.filter(F.col("n_files") >= 2).select(
        "content_md5", F.col("length").alias("bytes"), "n_files", "paths"
    )


def ingest_sources(
    spark: SparkSession, sources: dict[str, str], bronze_root: str, fmt: str = "csv", multiline: bool = True
) -> DataFrame:
    """Copies raw sources unchanged into ``bronze_root/<name>`` and audits each copy.

    ``sources`` maps a source name to its path (CSV read as all-text by many
    tasks per file, or Parquet). Returns one row per source: ``source,
    rows_written, columns, n_files, source_mb, target_mb, seconds``, counted
    on the copy as written. Copies run side by side.
    """
    def one(item: tuple[str, str]) -> tuple:
        name, src = item
        if fmt == "csv":
            raw = multiline_csv(spark, src) if multiline else csv_scan(spark, src, multiline=False)
        else:
            raw = spark.read.parquet(src)
        dst = f"{bronze_root.rstrip('/')}/{name}"
        seconds = bronze_copy(raw, dst)
        copy = spark.read.parquet(dst)
        src_stats = file_stats(spark, src).first()
        dst_stats = file_stats(spark, dst, "*.parquet").first()
        mib = 1024.0 * 1024.0
        return (
            name, copy.count(), len(copy.columns), dst_stats["n_files"],
            src_stats["bytes"] / mib, dst_stats["bytes"] / mib, float(seconds),
        )

    rows = parallel_map(one, list(sources.items()))
    schema = (
        "source string, rows_written bigint, columns int, n_files int, "
        "source_mb double, target_mb double, seconds double"
    )
    return spark.createDataFrame(rows, schema)
