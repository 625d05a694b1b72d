"""SentencePiece round trips, fill-in-the-middle cuts and the divergence of sources. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from munipanel.llm import fill_in_middle as fim
from munipanel.llm import sentence_pieces as pieces
from munipanel.llm import source_divergence as divergence
from munipanel.llm.tokens import vocabulary_file
from tests.llm.conftest import COLUMNS, sentence_words

MODEL = vocabulary_file("piece_bpe_32k.model")
STRANGE = [
    " ", "a ", "  a", "▁a", "▁▁ a ▁", "tab\tand\r\nline \n", "<s>x</s> <unk> <0x0A>", "nul\x00 inside", " ﬁ Ａ　x▁ ", "é \U0001f600  \U0001f468‍\U0001f469",
    "长文本没有空格" * 3000, "é" * 30_000, " " * 30_000, "a b" * 30_000,
]


def documents(table, odd_rows):
    return table(odd_rows + list(enumerate(STRANGE, 100)) + [(None, "no id"), (200, "Left <P> in place")])


# ---------------------------------------------------------------- SentencePiece


def test_ids_and_text_are_those_of_the_library(table, odd_rows):
    docs = documents(table, odd_rows)
    ids = pieces.piece_ids(F.col("text"), MODEL)
    rows = docs.select("text", ids.alias("ids")).select("text", "ids", pieces.piece_text(F.col("ids"), MODEL).alias("back")).collect()
    model = SentencePieceProcessor(model_file=MODEL)
    for text, own, back in rows:
        want = model.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(own, "<u4").tolist() == want
        assert back == model.decode(want)


def test_words_are_segmented_once_and_again_after_the_table_is_emptied(monkeypatch):
    table = pieces.MarkedWordIds(MODEL)
    assert table.splits
    texts = [" ".join(sentence_words(seed, 50)) for seed in range(20)]
    want = table.encode(texts)
    assert table.encode(texts) == want
    monkeypatch.setattr(pieces, "CACHED_CHARS", 100)
    assert [table.encode([text])[0] for text in texts] == want


def test_whole_texts_are_segmented_where_pieces_may_cross_words():
    table = pieces.MarkedWordIds(MODEL)
    want = table.encode(STRANGE)
    table.splits = False
    assert table.encode(STRANGE) == want


def test_encoding_runs_once_for_ids_and_text(table):
    ids = table([(1, "a")]).select(pieces.piece_ids(F.col("text"), MODEL).alias("ids"))
    plan = ids.select("ids", pieces.piece_text(F.col("ids"), MODEL))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"ArrowEvalPython \[encode\(", plan)) == 1 and "decode(encode(" not in plan


# ---------------------------------------------------------------- fill in the middle

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def rearranged(doc_id, text, seed=42, percent=50):
    """The plain computation over the list of all tokens."""
    text = text or ""
    tokens = TOKEN.findall(text)
    n = len(tokens)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("seed", "percent"), [(42, 50), (7, 100)])
def test_cuts_equal_those_over_all_tokens(table, odd_rows, seed, percent):
    docs = documents(table, odd_rows)
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    out = fim.fill_in_middle(docs, seed, percent)
    rows = out.select("*", fim.restored_text(F.col("output"), F.col("form")).alias("restored")).collect()
    want = sorted((rearranged(i, t, seed, percent), t or "") for i, t in texts for _ in range(2 if (i, t) == (8, "same text here") else 1))
    key = lambda x: (x[0][4], x[0][:2], x[1])
    assert sorted(((tuple(r[1:6]), r.restored) for r in rows), key=key) == sorted(want, key=key)
    assert {r.form for r in rows} == {"plain", "spm", "psm"}


def test_shared_text_gives_shared_chunks():
    shared = " ".join(sentence_words(1, 3000)).encode()
    summaries = fim.ChunkSummaries()
    for seed in range(5):
        text = " ".join(sentence_words(10 + seed, 40)).encode() + b" " + shared
        summaries.cuts(text, fim.chunk_ends(np.frombuffer(text, np.uint8)), (1, 2))
    assert summaries.size < 2 * len(shared)


def test_chunk_summaries_are_let_go(monkeypatch):
    monkeypatch.setattr(fim, "CACHED_BYTES", 2000)
    r, summaries = random.Random(3), fim.ChunkSummaries()
    for seed in range(30):
        text = " ".join(sentence_words(seed, 400)) + " " * (seed % 2)
        draws = r.getrandbits(32), r.getrandbits(32)
        tokens = TOKEN.findall(text)
        low, high = sorted(d % (len(tokens) + 1) for d in draws)
        data = text.encode()
        got = summaries.cuts(data, fim.chunk_ends(np.frombuffer(data, np.uint8)), draws)
        assert got == (len(tokens), len("".join(tokens[:low])), len("".join(tokens[:high])))


# ---------------------------------------------------------------- sources


def by_sql(docs):
    con = duckdb.connect()
    con.register("rows", docs.toPandas())
    con.execute("CREATE VIEW documents AS SELECT * FROM rows")
    return sorted(con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


def mixed_sources(spark):
    r = random.Random(4)
    words = {lang: sentence_words(i, 60) for i, lang in enumerate(["en", "es", None])}
    rows = []
    for i in range(400):
        lang = r.choice(list(words))
        source = r.choice(["a", "a", "a", "B", "é", None, ""])
        text = " ".join(r.choices(words[lang][: r.choice([5, 60])], k=r.randint(0, 80)))
        rows.append((i, r.choice([text, text.upper(), text.replace("a", "É"), text.replace(" ", "-1,")]), lang, source, 0))
    rows += [(1000, "only one document", "xx", "a", 0), (1001, None, "xx", "b", 0), (1002, "", "en", "silent", 0), (1003, "1 2", "en", "silent", 0)]
    return spark.createDataFrame(rows, COLUMNS)


def test_divergence_equals_sql(spark, monkeypatch):
    docs = mixed_sources(spark)
    want = by_sql(docs)
    assert {("en", "silent"), ("xx", "a")} <= {row[:2] for row in want} and {row[2] for row in want} == {"pair", "term"}
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == want


def test_long_texts_are_counted_piece_by_piece(monkeypatch):
    text = " ".join(sentence_words(6, 5000)) + "É" * 500
    want = divergence.document_terms(text)
    monkeypatch.setattr(divergence, "PIECE_BYTES", 100)
    assert divergence.document_terms(text) == want
    assert sum(want.values()) == 5000


def test_terms_are_passed_on_in_parts(monkeypatch):
    rows = [("en", source, " ".join(sentence_words(seed, 30))) for seed in range(8) for source in "ab"]
    batch = pa.record_batch(list(map(pa.array, zip(*rows))), names=["lang", "source", "text"])

    def added_up():
        parts, n, docs = 0, Counter(), Counter()
        for part in divergence._count(iter([batch, batch])):
            parts += 1
            for lang, source, term, in_docs, count in zip(*map(pa.Array.to_pylist, part.columns)):
                n[lang, source, term] += count
                docs[lang, source, term] += in_docs
        return parts, n, docs

    parts, *whole = added_up()
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    more_parts, *in_parts = added_up()
    assert in_parts == whole and more_parts > parts == 2


# ---------------------------------------------------------------- any table


def test_empty_tables_and_extra_columns(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert fim.fill_in_middle(empty).count() == 0
    assert divergence.source_divergence(empty).count() == 0
    assert empty.select(pieces.piece_ids(F.col("text"), MODEL)).count() == 0
    clashing = ", ".join(f"`{c}` int" for c in ("a.b", "n", "form", "cuts", "output", "term", "docs", "p", "i"))
    extra = spark.createDataFrame([(1, "one two", "en", "s", 7, *range(9))], f"{COLUMNS}, {clashing}")
    assert fim.fill_in_middle(extra).select("n").first().n == 2
    assert divergence.source_divergence(extra).count() == 0


def test_whole_table(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    for row in fim.rearranged_documents(spark, small).join(docs, "doc_id").collect():
        assert row.restored_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert sorted(map(tuple, divergence.source_word_audit(spark, small).collect())) == by_sql(docs)
