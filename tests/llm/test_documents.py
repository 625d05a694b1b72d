"""Document operators against brute-force versions and on odd rows."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from munipanel.llm import language_id, mixing, near_duplicates, quality, scoring, token_counts
from munipanel.llm.context_tree import deepest_level, fit_levels, log2_probabilities, mixtures
from munipanel.llm.tokens import vocabulary_file
from tests.llm.conftest import sentence_words


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_quality_statistics_of_a_text():
    text = "a b c d\n\na b c d\n#x $y a b c"
    words = text.split()
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    assert quality.measure(text) == (13, 15, 2, 3, 1, len(covered))
    assert quality.measure(None) == (0, 0, 0, 0, 0, 0)


def test_robust_estimate_ignores_a_fifth_of_outliers():
    r = np.random.default_rng(3)
    points = np.concatenate([r.normal(0, 1, (400, 4)), r.normal(12, 1, (100, 4))])
    centre, spread = quality.robust_estimate(points, np.ones(500))
    assert np.abs(centre).max() < 0.4
    assert np.linalg.det(spread) < 10


def test_quality_rejects_symbol_noise_and_keeps_plain_text(table):
    plain = [(i, " ".join(sentence_words(i, 120))) for i in range(200)]
    noisy = [(1000 + i, " ".join(w + "#%$" for w in sentence_words(i, 120))) for i in range(10)]
    kept = {r.doc_id for r in quality.keep_good_documents(table(plain + noisy)).collect()}
    assert kept == {i for i, _ in plain}


def test_quality_keeps_texts_written_without_spaces(table):
    # Made-up clauses of 12 to 50 characters between spaces.
    def text(i):
        letters = "".join(sentence_words(i, 2000))
        size = round(12 * 1.0072**i)
        return " ".join(letters[k * size : (k + 1) * size] for k in range(60))

    docs = [(i, text(i)) for i in range(200)]
    assert {r.doc_id for r in quality.keep_good_documents(table(docs, lang="zz")).collect()} == set(range(200))


def test_quality_of_odd_and_no_rows(table, odd_rows):
    report = quality.quality_report(table(odd_rows)).collect()
    assert len(report) == len(odd_rows)
    assert [r.doc_id for r in report if r.kept] == [6]
    assert quality.quality_report(table([])).count() == 0


def linked_classes(docs):
    """Brute force: texts with a similarity of 0.8 or more share a class, named by its smallest id."""
    own = {i: i for i in docs}
    sets = {i: shingles(t) for i, t in docs.items()}

    def root(i):
        return i if own[i] == i else root(own[i])

    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and len(x & y) / len(x | y) >= 0.8:
                low, high = sorted((root(a), root(b)))
                own[high] = low
    return {i: root(i) for i in docs}


def test_near_duplicates_equal_brute_force(table):
    r = random.Random(4)
    docs = {}
    for i in range(60):
        words = sentence_words(i % 25, 150)
        for _ in range(r.choice([0, 0, 1, 2, 4, 6])):
            words[r.randrange(150)] = "changed"
        docs[i] = " ".join(words)
    got = {x.doc_id: x.class_id for x in near_duplicates.near_duplicate_classes(table(docs.items())).collect()}
    assert got == linked_classes(docs)


def test_edited_copies_of_one_text_lose_no_link(table):
    """Many copies around the similarity limit: some link only with each other, some with none."""
    r = random.Random(9)
    docs = {}
    for i in range(240):
        words = sentence_words(1, 150)
        if i % 6 == 0:  # a few versions that differ from the rest and have copies of their own
            for k in range(0, 60, 12):
                words[k + i % 5] = f"version{i % 5}"
        for _ in range(r.randrange(8)):
            words[r.randrange(150)] = r.choice(["changed", f"own{i}"])
        docs[i] = " ".join(words)
    expected = linked_classes(docs)
    assert 5 < len(set(expected.values())) < 200
    got = {x.doc_id: x.class_id for x in near_duplicates.near_duplicate_classes(table(docs.items())).collect()}
    assert got == expected


def test_near_duplicates_of_odd_rows(table, odd_rows):
    docs = table([*odd_rows, (None, "same text here")])
    classes = {(x.doc_id, x.class_id) for x in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (8, 7), (None, None)}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((x.doc_id or 0) for x in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 7]
    assert near_duplicates.near_duplicate_classes(table([])).count() == 0


def test_mix_meets_its_targets_and_hands_shortages_to_siblings(spark):
    rows = [(i, "x" * 400, "en" if i % 4 else "de", f"s{i % 8}", 400) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    targets = {"domain": {"short": 1.0}, "language": {"en": 0.2, "de": 0.8}}
    mix = mixing.mix_documents(docs, budget_share=0.75, max_epochs=2, targets=targets)
    tokens = {x.language: x.t for x in mix.groupBy("language").agg(F.sum("tokens").alias("t")).collect()}
    assert tokens["de"] == pytest.approx(2 * 1000 * 100, rel=0.01)  # all it has, twice
    assert tokens["en"] == pytest.approx(300_000 - 200_000, rel=0.02)
    again = mixing.mix_documents(docs, budget_share=0.75, max_epochs=2, targets=targets)
    assert sorted(x.document.doc_id for x in mix.collect()) == sorted(x.document.doc_id for x in again.collect())


def test_mix_of_odd_rows(table, odd_rows):
    assert mixing.mix_documents(table(odd_rows, lang=None)).count() > 0
    assert mixing.mix_documents(table([])).count() == 0


def test_token_counts_equal_the_best_segmentation():
    scores = {"▁": -3.0, "▁a": -1.0, "ab": -1.5, "b": -2.0, "a": -2.0, "abb": -2.5, "▁ab": -2.9}
    counter = token_counts.UnigramCounts(scores)

    def best(text):
        if not text:
            return 0.0, 0
        found = [(token_counts.BYTE_SCORE * len(text[0].encode()) + best(text[1:])[0], len(text[0].encode()) + best(text[1:])[1])]
        for n in range(1, 4):
            if text[:n] in scores:
                score, tokens = best(text[n:])
                found.append((scores[text[:n]] + score, tokens + 1))
        return max(found, key=lambda x: (round(x[0], 9), -x[1]))

    words = {"".join(random.Random(i).choices("abc", k=i % 7 + 1)).encode() for i in range(80)} | {"ñab".encode()}
    counter.learn(words)
    assert {w: counter[w] for w in words} == {w: best("▁" + w.decode())[1] for w in words}


def test_token_counts_of_odd_rows(table, odd_rows):
    count = token_counts.token_counts(F.col("text"), vocabulary_file("piece_bpe_32k.model"))
    found = {x.doc_id: x.c for x in table(odd_rows).select("doc_id", count.alias("c")).collect()}
    assert [found[i].n_words for i in (1, 2, 3, 4, 5)] == [0, 0, 0, 1, 2]
    assert found[1].n_tokens == 0 < found[4].n_tokens


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Two made-up languages with letters of their own.
    def text(i):
        return " ".join(w.replace("a", "ö") if i % 2 else w for w in sentence_words(i, 40))

    rows = [(i, text(i), "xx" if i % 2 else "yy", "a", 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    field = language_id.learn_languages(docs, F.col("doc_id") < 120)
    found = docs.filter("doc_id >= 120").select("lang", language_id.language_of(F.col("text"), field, spark).alias("p")).collect()
    assert sum(x.lang == x.p.lang for x in found) >= 78
    odd = spark.createDataFrame([(None,), ("",), ("12 34!",)], "text string")
    assert {x.p.lang for x in odd.select(language_id.language_of(F.col("text"), field, spark).alias("p")).collect()} == {"und"}
    assert language_id.learn_languages(docs.filter("lang is null"), F.lit(True)) is None


def test_forward_backward_equals_enumeration():
    r = np.random.default_rng(2)
    emissions, transitions = r.normal(size=(1, 4, 2)), r.normal(size=(2, 2))
    present = np.array([[True, True, True, False]])
    total, expected = 0.0, np.zeros((3, 2))
    for path in np.ndindex(2, 2, 2):
        weight = math.exp(sum(emissions[0, t, s] for t, s in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for t, s in enumerate(path):
            expected[t, s] += weight
    emissions[0, 3] = 0
    got, _ = language_id.forward_backward(emissions, present, transitions)
    assert np.allclose(got[0, :3], expected / total)


def test_scores_equal_word_counts_and_context_model_learns(table, odd_rows):
    docs = {i: " ".join(random.Random(i).choices(sentence_words(7, 30), k=50)) for i in range(60)} | {i + 100: t for i, t in odd_rows}
    rows = {x.doc_id: x for x in scoring.score_texts(table(docs.items()), F.col("doc_id") % 4 != 0).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in docs.items()}
    counts = Counter(w for i in docs if i % 4 for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert rows[i].score < 0
    uniform = sum(len(docs[i]) + 1 for i in range(0, 60, 4)) * math.log10(1 / 256)
    assert sum(rows[i].score for i in range(0, 60, 4)) > uniform / 3


def code_length(history, context, byte):
    """Bits of ``byte`` after ``context`` by context-tree weighting over ``history`` of (context, byte), bit by bit."""

    def weighted(bits, depth):
        """Log probability of the (context, bit) pairs under the node of ``depth`` bytes that they share."""
        ones = sum(b for _, b in bits)
        zeros = len(bits) - ones
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(len(bits) + 1)
        if depth == 5 or not bits:
            return own
        below = sum(weighted([x for x in bits if x[0][4 - depth] == c], depth + 1) for c in {x[0][4 - depth] for x in bits})
        return math.log(0.5) + np.logaddexp(own, below)

    total = 0.0
    for k in range(8):
        before = [(c, b >> (7 - k) & 1) for c, b in history if b >> (8 - k) == byte >> (8 - k)]
        total -= weighted([*before, (context, byte >> (7 - k) & 1)], 0) - weighted(before, 0)
    return total / math.log(2)


@pytest.mark.parametrize("sent", [0, 20, 10**6])
def test_context_scores_equal_direct_weighting(table, monkeypatch, sent):
    monkeypatch.setattr(scoring, "SENT_GRAMS", sent)
    monkeypatch.setattr(scoring, "FITTED_GRAMS", 7)
    docs = {0: "the cat sat on the mat", 1: "a cat ran to the man", 2: "the mat", 3: "The  cat saw zebras \u00f1", 4: None, 5: "man the cat"}
    learned = {0, 1, 2}
    pairs = {}
    for i, text in docs.items():
        data = b"\n" * 5 + " ".join((text or "").split()).lower().encode() + b"\n"
        pairs[i] = [(data[k - 5 : k], data[k]) for k in range(5, len(data))]
    history = [p for i in learned for p in pairs[i]]
    got = {x.doc_id: x.score for x in scoring.score_texts(table(docs.items()), F.col("doc_id").isin(*learned)).collect()}
    for i in docs:
        assert got[i] == pytest.approx(-sum(code_length(history, *p) for p in pairs[i]) * math.log10(2), rel=1e-5)


def test_context_probabilities_sum_to_one():
    data = np.frombuffer(b"\n" * 5 + b"the cat sat on the mat and the cat ran to the man " * 4, np.uint8).astype(np.uint64)
    grams = data.copy()
    for k in range(1, 6):
        grams[k:] |= data[:-k] << np.uint64(8 * k)
    known, counts = np.unique(grams[5:], return_counts=True)
    model = mixtures(fit_levels(deepest_level(known, counts), 5, 0), [])
    for gram in known[::9]:
        after = (gram << np.uint64(8) & np.uint64((1 << 48) - 1)) | np.arange(256, dtype=np.uint64)
        assert (2.0 ** log2_probabilities(after, model)).sum() == pytest.approx(1)


def test_held_out_fold(spark):
    rows = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", scoring.held_out(5).alias("held")).collect()
    assert all(r.held == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1) for r in rows)
