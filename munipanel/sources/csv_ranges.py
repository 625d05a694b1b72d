"""Multi-line CSV read by many tasks, whatever the size of a file.

Spark's own reader gives a CSV with line breaks inside quotes to one task per file. Here the file
is read as lines, which Spark cuts into ranges. Quotes are doubled inside fields, so a line begins
a record exactly if an even number of quotes stands before it. One pass counts the quotes of each
range; added up, they tell whether a range begins inside a quoted field. A second pass joins the
lines of each record, and ``from_csv`` parses it. A record that runs over the end of a range is put
together from its parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE = ["file", "start"]
#: A record is whole, goes on from an earlier range, or begins and goes on in a later one.
WHOLE, GOES_ON, BEGINS = 0, 1, 2
_RECORDS = pa.schema([("file", pa.string()), ("start", pa.int64()), ("part", pa.int32()), ("record", pa.string())])
RECORDS = "file string, start long, part int, record string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line")
    )


def _range_starts(lines: DataFrame) -> DataFrame:
    """Per range whether it begins inside a quoted field: one row for every 128 MB, say, of the input."""
    quotes = lines.groupBy(*RANGE).agg(F.sum(F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))).alias("quotes"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return quotes.select(*RANGE, (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))


def join_lines(header: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of ``(file, start, line, inside)`` in file order into records; ``header`` leaves out each file's first one."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The range at hand, the lines of its unfinished record, and whether that goes on from an earlier range.
        at, held, inside, goes_on, first = None, [], False, False, False

        def found(texts: pa.Array, part: int) -> pa.RecordBatch:
            n = len(texts)
            return pa.record_batch([pa.array([at[0]] * n, pa.string()), pa.array([at[1]] * n, pa.int64()), pa.array([part] * n, pa.int32()), texts.cast(pa.string())], schema=_RECORDS)

        def unfinished() -> Iterator[pa.RecordBatch]:
            if inside:
                yield found(pa.array(["\n".join(held)]), GOES_ON if goes_on else BEGINS)

        for batch in batches:
            file, start = batch.column(0).dictionary_encode().indices.to_numpy(), batch.column(1).to_numpy()
            edges = np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1
            for low, high in zip([0, *edges], [*edges, len(batch)], strict=True):
                if low == high:
                    continue
                if at != (here := (batch.column(0)[low].as_py(), batch.column(1)[low].as_py())):
                    yield from unfinished()
                    at, held, inside = here, [], batch.column(3)[low].as_py()
                    goes_on, first = inside, header and here[1] == 0
                lines = batch.column(2).slice(low, high - low)
                after = inside + np.cumsum(pc.count_substring(lines, '"').to_numpy())
                begins = np.flatnonzero(np.concatenate([[inside], after[:-1]]) % 2 == 0)
                if inside:
                    held += lines.slice(0, begins[0] if len(begins) else len(lines)).to_pylist()
                    if len(begins) or after[-1] % 2 == 0:
                        texts = pa.array(["\n".join(held)])
                        yield found(texts.slice(first), GOES_ON if goes_on else WHOLE)
                        held, goes_on, first = [], False, False
                inside = bool(after[-1] % 2)
                if not len(begins):
                    continue
                if inside:
                    held = lines.slice(begins[-1]).to_pylist()
                ends = begins if inside else np.append(begins, len(lines))
                whole = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)
                texts = pc.binary_join(whole, "\n")
                if len(texts):
                    yield found(texts.slice(first), WHOLE)
                    first = False
        yield from unfinished()

    return records


def csv_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The records of the CSV files at ``path`` as text, in a column ``record``.

    Both passes must see the same ranges. Spark cuts files by the session's cores, so where these
    change in between, the read fails with a message; setting ``spark.sql.files.minPartitionNum`` rules that out.
    """
    lines = _lines(spark, path)
    message = F.raise_error(F.lit(f"{path} was cut into other ranges than before; set spark.sql.files.minPartitionNum and read it again"))
    # A broadcast leaves the lines in their order. It has a row per range of the files, some 80 MB for 100 TB.
    placed = lines.join(F.broadcast(_range_starts(lines)), RANGE, "left")
    found = placed.select(*RANGE, "line", F.coalesce("inside", message).alias("inside")).mapInArrow(join_lines(header), RECORDS)
    # At most two parts per range: what goes on from an earlier one, then what begins. Each beginning opens a record.
    in_order = Window.partitionBy("file").orderBy("start", "part")
    parts = found.filter(F.col("part") != WHOLE).withColumn("opened", F.count_if(F.col("part") == BEGINS).over(in_order))
    in_parts = parts.groupBy("file", "opened").agg(F.array_sort(F.collect_list(F.struct("start", "part", "record"))).alias("parts"))
    return found.filter(F.col("part") == WHOLE).select("record").union(in_parts.select(F.concat_ws("\n", "parts.record")))


def multiline_csv(spark: SparkSession, path: str) -> DataFrame:
    """All-text table of the CSV files at ``path``, each with a header, ``"`` around fields and doubled inside.

    An empty field is NULL, and blank lines between records are passed over. All other characters stay:
    blanks, backslashes, and line breaks in quotes.
    """
    options = {"quote": '"', "escape": '"', "encoding": "UTF-8"}
    columns = spark.read.options(header=True, multiLine=True, inferSchema=False, **options).csv(path).columns
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    records = csv_records(spark, path).filter(~F.col("record").isin("", "\r"))
    ended = F.regexp_replace("record", "\r\\z", "")
    parsed = F.from_csv(ended, schema, {**options, "multiLine": "true", "lineSep": "\n", "mode": "FAILFAST"})
    return records.select(parsed.alias("row")).select("row.*")

