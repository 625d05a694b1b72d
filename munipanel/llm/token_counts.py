"""Token counts of whole texts under a unigram vocabulary, sharing work between words.

A word's tokens are the segmentation with the highest sum of piece scores. The
distinct words of a stretch of text form a trie; the best score and its number
of tokens up to a node depend only on the node's prefix, so they are computed once per
node, however many words pass through it, and the count at a word's last node is kept for
later texts. Walking the words in sorted order visits the trie depth first, with the
path to the current node as the only part in memory.

Pieces and their ranks come from a SentencePiece model file. A piece's score is the logarithm of
a Zipf probability, ``-log(rank + 1)``; characters outside the vocabulary cost one token per byte.

Defined results: NULL and empty texts have no words and no tokens; repeated rows
count alike; other columns are not read.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from munipanel.llm.tables import DOCUMENTS, read_table
from munipanel.llm.tokens import vocabulary_file
from munipanel.llm.words import text_slices

WORD_START = "▁"
#: Score of each byte of a character that no piece covers; lower than any piece's.
BYTE_SCORE = -20.0
CACHED_WORDS = 800_000

COUNTS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])


class UnigramCounts(dict):
    """Tokens by word (as bytes), for one vocabulary given as piece scores."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores
        self.longest = max(map(len, scores), default=1)

    def learn(self, words: Iterable[bytes]) -> None:
        """Count the tokens of the words that aren't known yet."""
        new = sorted(w.decode() for w in set(words) - self.keys())
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = sorted({w.decode() for w in words})
        get, longest = self.scores.get, self.longest
        # best[j], count[j]: highest score of the path's first j characters and its tokens.
        path, best, count = WORD_START, [0.0], [0]
        self._extend(path, 1, best, count, get, longest)
        for word in new:
            word_path = WORD_START + word
            shared = len(os.path.commonprefix((path, word_path)))
            del best[shared + 1 :], count[shared + 1 :]
            path = word_path
            self._extend(path, shared + 1, best, count, get, longest)
            self[word.encode()] = count[-1]

    @staticmethod
    def _extend(path: str, start: int, best: list[float], count: list[int], get, longest: int) -> None:
        for end in range(start, len(path) + 1):
            size = len(path[end - 1].encode())
            top, tokens = best[end - 1] + BYTE_SCORE * size, count[end - 1] + size
            for begin in range(max(end - longest, 0), end):
                score = get(path[begin:end])
                if score is not None:
                    score += best[begin]
                    if score > top or (score == top and count[begin] + 1 < tokens):
                        top, tokens = score, count[begin] + 1
            best.append(top)
            count.append(tokens)


def zipf_scores(path: str) -> dict[str, float]:
    """Scores of the ordinary pieces of a SentencePiece model, by their rank in the file."""
    model = SentencePieceProcessor(model_file=path)
    plain = [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    return {piece: -math.log(rank + 1) for rank, piece in enumerate(plain, 1)}


@cache
def _counter(path: str) -> UnigramCounts:
    return UnigramCounts(zipf_scores(path))


def token_counts(text: Column, vocabulary: str) -> Column:
    """``struct(n_words, n_tokens)`` of a text column under the SentencePiece file ``vocabulary``."""

    @F.arrow_udf(COUNTS)
    def count(texts: pa.Array) -> pa.Array:
        known = _counter(vocabulary)
        rows: list[tuple[int, int]] = []
        for _, part in text_slices(texts):
            words = [x.as_py().encode().split() for x in part]
            known.learn({w for own in words for w in own})
            rows += [(len(own), sum(map(known.__getitem__, own))) for own in words]
        columns = np.array(rows, np.int64).reshape(-1, 2).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], COUNTS.names)

    return count(text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    docs = read_table(spark, folder, DOCUMENTS)
    counts = token_counts(F.col("text"), vocabulary_file("piece_bpe_32k.model")).alias("c")
    return docs.select("doc_id", counts).select("doc_id", "c.*")
