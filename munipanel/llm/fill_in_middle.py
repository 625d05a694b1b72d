"""Fill-in-the-middle training texts: documents cut in three and rearranged around markers.

A document is a run of tokens: white space with the word behind it, and white space left at the
end. Two cuts between tokens, drawn from the seed and the document's id, give prefix, middle and
suffix. To find them, a rolling hash cuts the text into chunks at places that only the text around
them decides, so copies and shared passages give equal chunks. What a chunk adds to a text (its
characters and words, and whether it begins and ends inside a word) is kept by the chunk's whole content
and looked up the next time. Adding up these summaries shows which chunk holds a cut, and
only that chunk is read word by word.

Defined results: a NULL text counts as empty; empty texts, and texts that hold a marker, stay plain; a
NULL doc_id draws like an empty one; equal ids draw equal numbers; a text of any length is cut
whole; other columns are not read.
"""

from __future__ import annotations

import re
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from munipanel.llm.tables import DOCUMENTS, read_table
from munipanel.llm.words import mix64, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A chunk has these bytes at least and at most, and about 1,000 more than the least on average.
LEAST_BYTES, MOST_BYTES = 256, 1 << 14
#: Bytes of chunks whose summaries a Python worker keeps.
CACHED_BYTES = 32 << 20

_WORD = re.compile(rb"[^ \t-\r]+")
_SPACES = frozenset(b" \t\n\v\f\r")
_BYTE_HASH = (mix64(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)

CUTS = T.StructType([T.StructField(c, T.LongType()) for c in ("n", "first", "second")])


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places where the 16 bytes before have a hash with ten leading zeros and no character is split."""
    hashes = _BYTE_HASH[data]
    for width in (1, 2, 4, 8):  # the hash of 2 * width bytes from those of its halves
        hashes[width:] += hashes[:-width] << np.uint32(width)
    ends = np.flatnonzero(hashes[:-1] >> np.uint32(22) == 0) + 1
    return ends[data[ends] & 0xC0 != 0x80]


class ChunkSummaries(dict):
    """By chunk: its characters, its words, and whether it begins and ends inside a word."""

    size = 0

    def __missing__(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        self.size += len(chunk)
        if self.size > CACHED_BYTES:
            self.clear()
            self.size = len(chunk)
        summary = len(chunk.decode()), len(chunk.split()), chunk[0] not in _SPACES, chunk[-1] not in _SPACES
        self[chunk] = summary
        return summary

    def cuts(self, text: bytes, ends: np.ndarray, draws: tuple[int, int]) -> tuple[int, int, int]:
        """``(n, first, second)``: the tokens of a text and the characters before either cut.

        ``ends`` are places where a chunk may end. A draw leaves its remainder modulo
        ``n + 1`` as tokens before a cut.
        """
        chunks, at = [], 0
        while at < len(text):
            k = np.searchsorted(ends, at + LEAST_BYTES)
            end = min(int(ends[k]) if k < len(ends) else len(text), len(text))
            if end - at > MOST_BYTES:
                end = at + MOST_BYTES
                while text[end] & 0xC0 == 0x80:
                    end -= 1
            chunks.append(text[at:end])
            at = end
        # chars[i], words[i]: characters and ended words before chunk i.
        chars, words, inside = [0], [0], False
        for chunk in chunks:
            n_chars, n_words, begins_inside, ends_inside = self[chunk]
            if inside and not begins_inside:
                words[-1] += 1
            chars.append(chars[-1] + n_chars)
            words.append(words[-1] + n_words - ends_inside)
            inside = ends_inside
        words[-1] += inside
        n = words[-1] + (bool(text) and not inside)

        def place(tokens: int) -> int:
            if tokens == 0 or tokens > words[-1]:
                return chars[-1] if tokens else 0
            i = int(np.searchsorted(words, tokens)) - 1
            word = next(islice(_WORD.finditer(chunks[i]), tokens - words[i] - 1, None))
            return chars[i] + len(chunks[i][: word.end()].decode())

        first, second = sorted(draw % (n + 1) for draw in draws)
        return n, place(first), place(second)


_SUMMARIES = ChunkSummaries()


@F.arrow_udf(CUTS)
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    draws = list(zip(one.to_pylist(), other.to_pylist(), strict=True))
    rows = []
    for first, part in text_slices(texts):
        bounds = np.frombuffer(part.buffers()[1], np.int64, len(part) + 1, 8 * part.offset)
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        ends, bounds = chunk_ends(data) if len(data) else np.zeros(0, np.int64), bounds - bounds[0]
        for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            own = ends[np.searchsorted(ends, low) : np.searchsorted(ends, high)] - low
            rows.append(_SUMMARIES.cuts(data[low:high].tobytes(), own, draws[first + i]))
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], CUTS.names)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``percent`` of the documents are rearranged, ``suffix_first_percent`` of these with the suffix
    first (form ``spm``) and the others with the prefix first (``psm``); the rest have the form
    ``plain``, their text as output and NULL as character counts. ``n`` is the number of tokens.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("text") == "") | marked | (F.col("rearranged") >= percent), "plain")
        .when(F.col("ordered") < suffix_first_percent, "spm").otherwise("psm")
    )
    prefix = F.substr("text", F.lit(1), F.col("cuts.first"))
    middle = F.substr("text", F.col("cuts.first") + 1, F.col("cuts.second") - F.col("cuts.first"))
    suffix = F.substr("text", F.col("cuts.second") + 1)
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    )
    cut = F.col("form") != "plain"
    return (
        docs.select(
            "doc_id", text.alias("text"), draws[0].alias("one"), draws[1].alias("other"),
            (draws[2] % 100).alias("rearranged"), (draws[3] % 100).alias("ordered"),
        )
        .select("doc_id", "text", form.alias("form"), _cuts("text", "one", "other").alias("cuts"))
        .select(
            "doc_id", "cuts.n", "form",
            F.when(cut, F.col("cuts.first")).alias("prefix_chars"),
            F.when(cut, F.col("cuts.second") - F.col("cuts.first")).alias("middle_chars"),
            output.alias("output"),
        )
    )


def restored_text(output: Column, form: Column) -> Column:
    """The document's text, rebuilt from its output and form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    order = F.when(form == "spm", F.array(parts[2], parts[3], parts[1])).otherwise(F.array(parts[1], parts[3], parts[2]))
    return F.when(form == "plain", output).otherwise(F.concat_ws("", order))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fill-in-the-middle form and cuts, with checksums of its output and of the text rebuilt from it."""
    return fill_in_middle(read_table(spark, folder, DOCUMENTS)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
