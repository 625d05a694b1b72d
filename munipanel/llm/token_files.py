"""Token-id files: every document's ids in document order, Simple-8b coded, and their reader.

A token file is a Parquet table of blocks. A block holds whole documents: their
ids and token counts (``doc_ids``, ``n_tokens``), the tokens before it in its
file part (``first_token``), and ``words``, the ids of all its documents one
after the other as ``simple8b`` packs them. ``part`` numbers the parts in
document order, so parts, blocks and documents read in order give the whole
token stream. Parquet's writer commits a task's blocks at once, so a lost
executor leaves no half-written part.

Defined results: a NULL or empty text has only its end id; repeated doc_ids
follow each other; a NULL doc_id comes first; other columns are not read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from munipanel.llm import simple8b
from munipanel.llm.tables import DOCUMENTS, read_table, sent_if_small, stored
from munipanel.llm.tokens import SpacedWordIds, vocabulary_file, word_ids
from munipanel.session import job_path

END_ID = 0
#: A block is closed once it holds so many ids.
BLOCK_TOKENS = 1 << 16

BLOCKS = "part int, block int, first_token long, doc_ids array<long>, n_tokens array<long>, words binary"
_BLOCKS = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
     ("n_tokens", pa.list_(pa.int64())), ("words", pa.binary())]
)
DOCUMENT_TOKENS = "part int, doc_id long, start long, n_tokens long, ids binary"
_DOCUMENT_TOKENS = pa.schema(
    [("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]
)


def write_token_files(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Write the ids of all documents, in ascending doc_id order, to a new folder ``path``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(SpacedWordIds, vocabulary)
        part, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, ids, tokens = [], [], 0
        end = np.array([END_ID], "<u4").tobytes()

        def closed() -> pa.RecordBatch:
            words = simple8b.pack(np.frombuffer(b"".join(ids), "<u4"))
            row = [part], [block], [first], [doc_ids], [[len(x) // 4 for x in ids]], [words]
            return pa.record_batch([pa.array(x, f.type) for x, f in zip(row, _BLOCKS, strict=True)], schema=_BLOCKS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                doc_ids.append(doc_id.as_py())
                ids.append(encoder.encode(text.as_py() or "") + end)
                tokens += len(ids[-1]) // 4
                if tokens >= BLOCK_TOKENS:
                    yield closed()
                    block, first = block + 1, first + tokens
                    doc_ids, ids, tokens = [], [], 0
        if doc_ids:
            yield closed()

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, BLOCKS)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files at ``path``.

    ``start`` is the number of ids before the document in the whole token stream and
    ``ids`` its ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, first, doc_ids, counts, words in zip(*batch.columns, strict=True):
                data = simple8b.unpack(words.as_py()).astype("<u4").tobytes()
                n = np.array(counts.as_py(), np.int64)
                start = np.cumsum(n) - n
                ids = [data[4 * a : 4 * (a + k)] for a, k in zip(start.tolist(), n.tolist(), strict=True)]
                yield pa.record_batch(
                    [pa.array([part.as_py()] * len(n), pa.int32()), doc_ids.values, start + first.as_py(), n,
                     pa.array(ids, pa.binary())],
                    schema=_DOCUMENT_TOKENS,
                )

    # One row per part: its tokens, then the tokens of all parts before it.
    sizes = blocks.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("tokens")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return (
        blocks.mapInArrow(decode, DOCUMENT_TOKENS)
        .join(sent_if_small(stored(parts, "token-parts")), "part")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents, read them back and return each document's place and checksum."""
    path = job_path(spark, "llm", f"token-files-{uuid.uuid4().hex}")
    write_token_files(read_table(spark, folder, DOCUMENTS), path, vocabulary_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
