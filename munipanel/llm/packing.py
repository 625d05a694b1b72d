"""Packing documents into fixed-length token sequences, in order, by dynamic programming.

The documents of an input partition form one token stream, in their order. The
stream is cut into windows of at most ``SEQUENCE_TOKENS``. Windows end at a
document's end, at a sentence's end, or, only inside long sentences, every
``LONG_SENTENCE`` tokens. The cuts minimise padding plus a penalty for each
document or sentence cut in two: with the best cost up to every earlier cut in
a monotone queue, the best predecessor of a cut is at the queue's head, so the
work grows with the number of cuts.

No shuffle takes place. Each task holds ``STREAM_TOKENS`` tokens at a time (or one document,
if that is longer) and hands its last unfinished windows on to the next stretch.

Defined results: a NULL or empty text has only its end id; repeated rows are
packed as often as they occur; a NULL doc_id is kept; other columns are not read.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munipanel.llm.tables import DOCUMENTS, read_table
from munipanel.llm.tokens import FoldedWordIds, vocabulary_file, word_ids

SEQUENCE_TOKENS = 2048
END_ID = 1
STREAM_TOKENS = 1 << 20
LONG_SENTENCE = 32
#: Cost of a cut, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 2, 8

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_PIECES = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())]
)


def best_cuts(at: list[int], cost: list[int], size: int) -> list[int]:
    """Indexes of the cuts that minimise padding plus cost, first and last included.

    ``at`` are ascending positions, at most ``size`` apart; ``cost`` the penalty of
    cutting there. The cost up to cut j, plus its position, is ``size + cost[j]`` more
    than the least such sum among the cuts within ``size`` before it.
    """
    total, back = [0] * len(at), [0] * len(at)
    queue = deque([0])
    for j in range(1, len(at)):
        while at[queue[0]] < at[j] - size:
            queue.popleft()
        back[j] = queue[0]
        total[j] = here = total[queue[0]] + size + cost[j]
        while queue and total[queue[-1]] >= here:
            queue.pop()
        queue.append(j)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, penalties)`` of the cuts that a token stream allows, from 0 to its length."""
    sentences = np.flatnonzero(ends_sentence[ids]) + 1
    known = np.unique(np.concatenate([[0], sentences, document_ends]))
    inner = np.diff(known) // LONG_SENTENCE
    steps = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + 1
    between = np.repeat(known[:-1], inner) + steps * LONG_SENTENCE
    at = np.union1d(known, between)
    cost = np.full(len(at), INNER_CUT)
    cost[np.searchsorted(at, sentences)] = SENTENCE_CUT
    cost[np.searchsorted(at, document_ends)] = 0
    return at, cost


def sentence_ends(encoder: FoldedWordIds) -> np.ndarray:
    """For each id of the vocabulary whether its token closes a sentence."""
    vocabulary = encoder.tokenizer.get_vocab()
    ends = np.zeros(max(*vocabulary.values(), END_ID) + 1, bool)
    for token, i in vocabulary.items():
        ends[i] = token.endswith((".</w>", "!</w>", "?</w>"))
    return ends


class _Stream:
    """Documents whose tokens aren't all packed: ids, doc_id, tokens packed before, all tokens."""

    def __init__(self, size: int, sequence_id: int, ends_sentence: np.ndarray):
        self.size, self.sequence_id, self.ends_sentence = size, sequence_id, ends_sentence
        self.documents: list[tuple[np.ndarray, int | None, int, int]] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((ids, doc_id, 0, len(ids)))
        self.tokens += len(ids)

    def pack(self, last: bool) -> pa.RecordBatch | None:
        """The pieces of all finished windows; the last two stay open unless the stream ends."""
        if not self.documents:
            return None
        ids = np.concatenate([d[0] for d in self.documents])
        doc_ends = np.cumsum([len(d[0]) for d in self.documents])
        at, cost = possible_cuts(ids, doc_ends, self.ends_sentence)
        cuts = at[best_cuts(at.tolist(), cost.tolist(), self.size)]
        cuts = cuts if last else cuts[:-2]
        bounds = np.union1d(cuts, doc_ends[doc_ends < cuts[-1]])
        begin, end = bounds[:-1], bounds[1:]
        of = np.searchsorted(doc_ends, begin, "right")
        window = np.searchsorted(cuts, begin, "right") - 1
        doc_start = np.concatenate([[0], doc_ends[:-1]])
        packed_before = np.array([d[2] for d in self.documents], np.int64)
        data = ids.astype("<u4").tobytes()
        batch = pa.record_batch(
            [
                pa.array([self.documents[k][1] for k in of], pa.int64()),
                begin - doc_start[of] + packed_before[of],
                end - begin,
                np.array([d[3] for d in self.documents], np.int64)[of],
                window + self.sequence_id,
                begin - cuts[window],
                pa.array([data[4 * a : 4 * b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary()),
            ],
            schema=_PIECES,
        )
        self.sequence_id += len(cuts) - 1
        first = int(np.searchsorted(doc_ends, cuts[-1], "right"))
        rest = self.documents[first:]
        if rest:
            done = int(cuts[-1] - doc_start[first])
            rest[0] = (rest[0][0][done:].copy(), rest[0][1], rest[0][2] + done, rest[0][3])
        self.documents, self.tokens = rest, len(ids) - int(cuts[-1])
        return batch


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence, and its ids.

    ``ids`` are little-endian unsigned 32-bit integers. A document's tokens are those of
    ``vocabulary`` (a file of folded words) and ``END_ID``; its pieces follow each other
    without a gap. A sequence never crosses input partitions.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(FoldedWordIds, vocabulary)
        stream = _Stream(size, TaskContext.get().partitionId() << 40, sentence_ends(encoder))
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                stream.add(doc_id.as_py(), np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4"))
                if stream.tokens >= STREAM_TOKENS:
                    yield stream.pack(last=False)
        if (pieces := stream.pack(last=True)) is not None:
            yield pieces

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, DOCUMENTS), vocabulary_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
