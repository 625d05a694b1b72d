"""Packing, token files and vector search: exact round trips and brute force."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from munipanel.llm import packing, simple8b, token_files, vector_search
from munipanel.llm.tokens import FoldedWordIds, SpacedWordIds, vocabulary_file, word_ids
from tests.llm.conftest import sentence_words

ODD_TEXT = st.text(alphabet=st.sampled_from(list("aB'st .,!?\n\t 09éÑßÖ—\xa0 你🙂#İ\x1c")), max_size=40)


@pytest.mark.parametrize(("kind", "name"), [(FoldedWordIds, "word_bpe_49k.json"), (SpacedWordIds, "byte_bpe_50k.json")])
def test_word_by_word_ids_equal_those_of_the_whole_text(kind, name):
    path = vocabulary_file(name)
    encoder, whole = word_ids(kind, path), Tokenizer.from_file(path)

    @settings(max_examples=400, deadline=None)
    @given(ODD_TEXT)
    def check(text):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids

    check()


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 60_000) | st.integers(0, 1), max_size=300), st.integers(0, 300), st.integers(0, 300))
def test_simple8b_round_trip(values, start, stop):
    data = simple8b.pack(np.array(values, np.uint64))
    assert simple8b.unpack(data).tolist() == values
    assert simple8b.unpack_range(data, start, stop).tolist() == values[start:stop]


def test_best_cuts_equal_exhaustive_search():
    r = np.random.default_rng(5)
    for _ in range(60):
        at = np.concatenate([[0], np.cumsum(r.integers(1, 7, 9))]).tolist()
        cost = r.integers(0, 5, 10).tolist()
        best = {0: 0}
        for j in range(1, 10):
            best[j] = min(best[i] + 12 - (at[j] - at[i]) + cost[j] for i in range(j) if at[j] - at[i] <= 12)
        cuts = packing.best_cuts(at, cost, 12)
        assert sum(12 - (at[b] - at[a]) + cost[b] for a, b in zip(cuts, cuts[1:])) == best[9]


def test_packed_pieces_hold_every_token_once(table, odd_rows):
    docs = [*odd_rows, *((i, ". ".join(sentence_words(i, 300))) for i in range(20, 60))]
    path = vocabulary_file("word_bpe_49k.json")
    pieces = packing.pack_documents(table(docs).coalesce(1), path).collect()
    whole = Tokenizer.from_file(path)
    for i, text in docs:
        if i == 8:
            continue  # occurs twice
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert all(p.doc_tokens == len(ids) for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= packing.SEQUENCE_TOKENS
    assert sum(sequences.values()) > 0.97 * packing.SEQUENCE_TOKENS * (len(sequences) - 1)
    assert packing.pack_documents(table([]), path).count() == 0


def test_token_files_round_trip(spark, table, odd_rows, tmp_path):
    path = vocabulary_file("byte_bpe_50k.json")
    token_files.write_token_files(table(odd_rows).repartition(3), str(tmp_path / "files"), path)
    rows = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    whole = Tokenizer.from_file(path)
    assert [r.doc_id for r in rows] == [i for i, _ in odd_rows]
    at = 0
    for row, (_, text) in zip(rows, odd_rows, strict=True):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)


def test_vector_search_equals_brute_force(spark):
    r = np.random.default_rng(6)
    vectors = [(i, r.integers(-3, 4, 8).astype(float).tolist()) for i in range(300)]
    odd = [(1000, None), (1001, [1.0, None] * 4), (1002, [float("nan")] * 8), (None, [1.0] * 8), (7, vectors[7][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    ints = table.select("vec_id", vector_search.quantised(F.col("embedding"), 1).alias("vector"))
    found = vector_search.top_inner_products(ints, ints.filter("vec_id % 50 = 0"), 10).collect()
    expected = []
    for i, query in vectors[::50]:
        scores = sorted((-int(np.dot(query, v)), j) for j, v in [*vectors, odd[-1]] if j != i)[:10]
        expected += [(i, k + 1, j, -s) for k, (s, j) in enumerate(scores)]
    assert sorted(tuple(x) for x in found) == sorted(expected)
    assert vector_search.top_inner_products(ints.limit(0), ints.limit(0)).count() == 0
