"""SentencePiece ids of whole texts and back, segmenting each distinct marked word once.

SentencePiece writes a space as the marker ``▁``. Where no piece of the vocabulary holds a
marker behind another character, no piece crosses from one marked word (markers and the
characters up to the next ones) to the next, and the ids of a text are those of its marked words
in order. So the words of a stretch of texts are looked up in a table of distinct marked words,
new ones are segmented by the library, and the ids are joined back by position. For any other
vocabulary, and for one that changes characters before it cuts, the whole text is one word.

Defined results: NULL and empty texts have only the begin and end ids and decode to an empty
text; strings that look like special tokens are ordinary text; a marker character in a text is a
space once decoded, as the library has it; repeated rows are encoded alike; a text of any length is
encoded whole; other columns are not read.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from munipanel.llm.tables import DOCUMENTS, limit_batches, read_table
from munipanel.llm.tokens import vocabulary_file
from munipanel.llm.words import text_slices

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")
#: Characters of marked words that a Python worker keeps (some 30 MB with their ids).
CACHED_CHARS = 1_500_000


class MarkedWordIds(dict):
    """Little-endian 32-bit ids by marked word, for one SentencePiece file."""

    def __init__(self, path: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        crossing = re.compile(f"[^{MARKER}]{MARKER}")
        self.splits = not any(map(crossing.search, pieces)) and self._keeps_characters()
        self.chars = 0

    def _keeps_characters(self) -> bool:
        """Whether text is only marked, not changed: no folding, no spaces dropped, a marker put first."""
        probe = "  A\tﬁ Ａ½é  \n "
        return self.model.normalize(probe) == self.marked(probe)

    @staticmethod
    def marked(text: str) -> str:
        return MARKER + text.replace(" ", MARKER)

    def learn(self, words: Iterable[str]) -> None:
        """Segment the words that the table does not hold yet."""
        words = set(words)
        new = list(words - self.keys())
        if self.chars + sum(map(len, new)) > CACHED_CHARS:
            self.clear()
            new, self.chars = list(words), 0
        self.chars += sum(map(len, new))
        # The library puts the first marker itself; it has no ids for an empty text.
        for word, ids in zip(new, self.model.encode([w[1:] for w in new], num_threads=1), strict=True):
            self[word] = array("I", ids if len(word) > 1 else [self.model.piece_to_id(MARKER)]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, with begin and end ids, as little-endian unsigned 32-bit integers."""
        begin, end = (array("I", [i]).tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        if not self.splits:
            return [begin + array("I", ids).tobytes() + end for ids in self.model.encode(texts, num_threads=1)]
        words = [MARKED_WORD.findall(self.marked(text)) if text else [] for text in texts]
        self.learn(w for own in words for w in own)
        return [b"".join([begin, *map(self.__getitem__, own), end]) for own in words]


@cache
def _table(path: str) -> MarkedWordIds:
    """One table per file and Python worker, kept between tasks."""
    return MarkedWordIds(path)


def piece_ids(text: Column, vocabulary: str) -> Column:
    """The ids of a text column as binary: begin id, ids of the text, end id, each 32 bits little-endian."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        table = _table(vocabulary)
        return pa.array([ids for _, part in text_slices(texts) for ids in table.encode(part.to_pylist())], pa.binary())

    return encode(text)


def piece_text(ids: Column, vocabulary: str) -> Column:
    """The text that the library decodes from a column of ids as ``piece_ids`` returns them; NULL ids give an empty text."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        model = _table(vocabulary).model
        texts = (model.decode(np.frombuffer(ids.as_py(), "<u4").tolist()) for ids in column)
        return pa.array(texts, pa.string())

    # As an argument of its own, not a nested call, the column is encoded once where ids and text are both wanted.
    return decode(F.coalesce(ids, F.lit(b"")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: its number of ids and the checksums of ids and text."""
    limit_batches(spark)
    vocabulary = vocabulary_file("piece_bpe_32k.model")
    ids = read_table(spark, folder, DOCUMENTS).select("doc_id", piece_ids(F.col("text"), vocabulary).alias("ids"))
    return ids.select("doc_id", "ids", piece_text(F.col("ids"), vocabulary).alias("text")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
