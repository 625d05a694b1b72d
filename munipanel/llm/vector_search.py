"""Exact top-k inner products over a bit-sliced index of quantised vectors.

Each component becomes a whole number. The index keeps, for a block of rows, one
bitmap per component and bit. A query's scores for all rows of a block are then
one bitmap sum: every bitmap counts with a power of two for each set digit of
the query's component, and bitmaps of equal weight are added three at a time
with a full adder. The result is again bit-sliced, so the best rows are
selected from the most significant slice downward; rows that tie at the
boundary are resolved by their vec_id.

Index blocks hold at most ``BLOCK_ROWS`` rows and query blocks at most ``QUERY_ROWS``;
every query block meets every index block, and of each such pair only the k
best rows per query are shuffled.

Defined results: vectors that are NULL or hold a NULL or non-finite component
take no part, nor do rows without a vec_id; vectors of different lengths score over their common
components; a vec_id that repeats is returned as often as it occurs, and is
never its own match; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from munipanel.llm.tables import EMBEDDINGS, read_table, stored

SCALE = 1024
TOP = 10
BLOCK_ROWS = 1 << 16
QUERY_ROWS = 64

INDEX = "vec_ids array<long>, components int, bits int, slices binary"
QUERIES = "query_ids array<long>, components int, queries binary"
SCORES = "query_id long, vec_id long, score long"
_SCORES = pa.schema([(n, pa.int64()) for n in ("query_id", "vec_id", "score")])


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component, NULL if one is missing or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(F.coalesce(sound, F.lit(False)), F.transform(x, lambda v: F.floor(v * scale)))


def _rows(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[list[int], np.ndarray]]:
    """Up to ``most`` rows at a time as ids and a matrix, short vectors filled with zeros."""
    ids: list[int] = []
    rows: list[np.ndarray] = []

    def matrix() -> np.ndarray:
        out = np.zeros((len(rows), max(map(len, rows))), np.int64)
        for k, row in enumerate(rows):
            out[k, : len(row)] = row
        return out

    for batch in batches:
        for i, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(i)
            rows.append(values.values.to_numpy(zero_copy_only=False))
            if len(ids) == most:
                yield ids, matrix()
                ids, rows = [], []
    if ids:
        yield ids, matrix()


def bit_slices(values: np.ndarray) -> tuple[int, np.ndarray]:
    """``(bits, slices)`` of a rows x components matrix: slices[c, b] is bit b of component c in two's complement."""
    bits = max(int(np.abs(values).max(initial=0)).bit_length() + 1, 2)
    words = -(-len(values) // 64)
    slices = np.zeros((values.shape[1], bits, words * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((values >> b & 1).astype(bool), axis=0, bitorder="little")
        slices[:, b, : len(packed)] = packed.T
    return bits, slices.view(np.uint64)


def bitmap_scores(slices: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """The inner products of one query with all rows, as bit slices in two's complement, lowest first."""
    components, bits, words = slices.shape
    query = query[:components]
    limit = int(np.abs(query).sum()) << (bits - 1)
    width = limit.bit_length() + 1
    weight: list[list[np.ndarray]] = [[] for _ in range(width)]
    constant = 0
    for c, q in enumerate(query.tolist()):
        for b in range(bits):
            # The top bit of a component counts negatively, and -x * 2**k is ~x * 2**k - 2**k for a bit x.
            factor = -q if b == bits - 1 else q
            inverted = None
            place = b
            while factor and place < width:
                if factor & 1:
                    digit = 2 - (factor & 3)  # signed digits need fewer additions
                    if digit < 0:
                        inverted = ~slices[c, b] if inverted is None else inverted
                        constant -= 1 << place
                    weight[place].append(slices[c, b] if digit > 0 else inverted)
                    factor -= digit
                factor >>= 1
                place += 1
    full = np.full(words, 2**64 - 1, np.uint64)
    for place in range(width):
        if constant >> place & 1:
            weight[place].append(full)
    out = []
    for place in range(width):
        column = weight[place]
        carry = weight[place + 1] if place + 1 < width else []
        while len(column) > 2:
            x, y, z = column.pop(), column.pop(), column.pop()
            half = x ^ y
            column.append(half ^ z)
            carry.append((x & y) | (half & z))
        if len(column) == 2:
            x, y = column
            carry.append(x & y)
            column = [x ^ y]
        out.append(column[0] if column else np.zeros(words, np.uint64))
    return out


def _rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def best_rows(scores: list[np.ndarray], present: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` highest scores among ``present``, with all that tie with the last of them."""
    sure, maybe, missing = np.zeros_like(present), present, k
    for place, column in enumerate(reversed(scores)):
        high = maybe & (~column if place == 0 else column)  # the top slice is the sign
        n = int(np.bitwise_count(high).sum())
        if n >= missing:
            maybe = high
        else:
            sure, maybe, missing = sure | high, maybe & ~high, missing - n
    return _rows_of(sure | maybe)


def _search(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            vec_ids, components, bits, data, query_ids, width, queries = (batch.column(k)[row] for k in range(7))
            vec_ids = vec_ids.values.to_numpy()
            slices = np.frombuffer(data.as_buffer(), np.uint64).reshape(components.as_py(), bits.as_py(), -1)
            asked = np.frombuffer(queries.as_buffer(), np.int64).reshape(-1, width.as_py())
            everyone = np.zeros(slices.shape[2] * 64, bool)
            everyone[: len(vec_ids)] = True
            found: list[tuple[np.ndarray, ...]] = []
            for query_id, query in zip(query_ids.values.to_numpy(), asked, strict=True):
                others = everyone.copy()
                others[: len(vec_ids)] &= vec_ids != query_id
                scores = bitmap_scores(slices, query)
                rows = best_rows(scores, np.packbits(others, bitorder="little").view(np.uint64), top)
                values = np.zeros(len(rows), np.int64)
                for place, column in enumerate(scores):
                    bit = (column[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
                    values += (bit << place) * (-1 if place == len(scores) - 1 else 1)
                order = np.lexsort((vec_ids[rows], -values))[:top]
                found.append((np.full(len(order), query_id), vec_ids[rows[order]], values[order]))
            yield pa.record_batch([np.concatenate(x) for x in zip(*found, strict=True)], schema=_SCORES)


def top_inner_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest scores of every query: query_id, rank, vec_id, score.

    Both inputs have vec_id and vector, an array of whole numbers.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _rows(batches, BLOCK_ROWS):
            bits, slices = bit_slices(values)
            yield pa.record_batch(
                [pa.array([ids], pa.list_(pa.int64())), pa.array([values.shape[1]], pa.int32()), pa.array([bits], pa.int32()),
                 pa.array([slices.tobytes()], pa.binary())],
                ["vec_ids", "components", "bits", "slices"],
            )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _rows(batches, QUERY_ROWS):
            yield pa.record_batch(
                [pa.array([ids], pa.list_(pa.int64())), pa.array([values.shape[1]], pa.int32()), pa.array([values.tobytes()], pa.binary())],
                ["query_ids", "components", "queries"],
            )

    sound = "vec_id is not null and size(vector) > 0"
    rows = [df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).filter(sound) for df in (vectors, queries)]
    indexed = stored(rows[0].mapInArrow(index, INDEX), "vector-index")
    asked = stored(rows[1].mapInArrow(blocks, QUERIES), "vector-queries").withColumnRenamed("components", "width")
    spread = max(indexed.sparkSession.sparkContext.defaultParallelism, 1)
    pairs = indexed.crossJoin(asked).repartition(4 * spread)
    best = pairs.mapInArrow(lambda batches: _search(batches, top), SCORES)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector the ten others with the highest inner product."""
    vectors = read_table(spark, folder, EMBEDDINGS).select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, vectors.filter("vec_id % 100 = 0"))
