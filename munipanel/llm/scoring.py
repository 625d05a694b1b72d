"""Scoring texts with two language models learned from the corpus: words and byte contexts.

The base model counts words. The second is a context-tree weighting model of
the bytes (see ``context_tree``), which gives every text a code length.
Both learn from the documents outside the held-out fifth and score all of them.

Counts are summed within a task before they are shuffled. The context trees are fitted in
parallel, a subtree at a time, and give every byte that occurs in any text its probability after the bytes before
it. Two tables are sent to all tasks, and both are bounded: words that make up at least one in ``FREQUENT`` of all
tokens (so there are at most that many), and the ``SENT_GRAMS`` most frequent bytes with their contexts. The rarer
words and bytes of each text are joined with the whole tables, so the limits move work and change no score.

A text is scored as its words in lower case with one space between them and an end mark.

Defined results: a NULL or empty text is an end mark only; repeated rows are
each learned and scored; a NULL doc_id counts as held out; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from munipanel.llm.context_tree import (
    DEPTH, TOP, Mixture, add_up, deepest_level, fit_levels, log2_probabilities, mixtures, parents, weighed,
)
from munipanel.llm.lookup import Table
from munipanel.llm.tables import DOCUMENTS, read_table, stored
from munipanel.llm.words import Words, find_words, text_slices

FREQUENT = 1 << 19
SENT_GRAMS = 1_000_000
#: Grams that a task fits at once; a single subtree may have more.
FITTED_GRAMS = 100_000
#: Distinct keys that a task holds before it passes its counts on.
HELD_KEYS = 2_000_000
WORD, GRAM = 0, 1
_END = 10

COUNTS = "kind int, learned boolean, key long, n long"
_COUNTS = pa.schema([("kind", pa.int32()), ("learned", pa.bool_()), ("key", pa.int64()), ("n", pa.int64())])
ROOTS = "node long, zeros double, ones double, below double"
_ROOTS = pa.schema([("node", pa.int64()), ("zeros", pa.float64()), ("ones", pa.float64()), ("below", pa.float64())])
SCORED = "row long, doc_id long, n_tokens long, n_known long, base_log double, bits double, rare array<long>, rare_grams array<long>"
_SCORED = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_log", pa.float64()),
     ("bits", pa.float64()), ("rare", pa.list_(pa.int64())), ("rare_grams", pa.list_(pa.int64()))]
)


def byte_grams(words: Words, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """``(grams, first)``: for each byte of the normalised texts it and the ``depth`` bytes before it, packed.

    Text ``i`` has the grams ``first[i]`` to ``first[i + 1]``. Before a text there are end marks.
    """
    texts, counts = len(words.first) - 1, words.counts
    lengths = words.ends - words.starts
    of_word = np.repeat(np.arange(texts), counts)
    empty = counts == 0
    # Each text: depth end marks, its words with a byte after each, and for no words one end mark.
    extra = np.cumsum(np.full(texts, depth)) + np.concatenate([[0], np.cumsum(empty)[:-1]])
    word_at = np.cumsum(lengths + 1) - (lengths + 1) + extra[of_word]
    total = int((lengths + 1).sum()) + depth * texts + int(empty.sum())
    out = np.full(total, _END, np.uint64)
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters = words.data[np.repeat(words.starts, lengths) + within]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    out[np.repeat(word_at, lengths) + within] = letters
    last = np.zeros(len(lengths), bool)
    last[words.first[1:][~empty] - 1] = True
    out[(word_at + lengths)[~last]] = 32
    sizes = np.bincount(of_word, lengths + 1, texts).astype(np.int64) + empty
    scored = np.ones(total, bool)
    begin = np.concatenate([[0], np.cumsum(sizes + depth)[:-1]])
    for k in range(depth):
        scored[begin + k] = False
    grams = out.copy()
    for k in range(1, depth + 1):
        grams[k:] |= out[:-k] << np.uint64(8 * k)
    return grams[scored], np.concatenate([[0], np.cumsum(sizes)])


class _Counter:
    """Counts by key, kept as sorted arrays."""

    def __init__(self, kind: int, learned: bool):
        self.kind, self.learned, self.parts, self.size = kind, learned, [], 0

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(keys):
            self.parts.append(np.unique(keys, return_counts=True))
            self.size += len(self.parts[-1][0])
        if self.size > 2 * HELD_KEYS:
            self._merge()
            if self.size > HELD_KEYS:
                yield from self.close()

    def _merge(self) -> None:
        keys, n = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.parts = [(keys[first], np.add.reduceat(n[order], first))]
        self.size = len(first)

    def close(self) -> Iterator[pa.RecordBatch]:
        if self.parts:
            self._merge()
            keys, n = self.parts[0]
            for a in range(0, len(keys), 1 << 17):
                part = keys[a : a + (1 << 17)].view(np.int64)
                same = np.full(len(part), self.kind, np.int32), pa.array(np.full(len(part), self.learned))
                yield pa.record_batch([*same, part, n[a : a + (1 << 17)].astype(np.int64)], schema=_COUNTS)
        self.parts, self.size = [], 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words_seen, grams_seen, grams_asked = _Counter(WORD, True), _Counter(GRAM, True), _Counter(GRAM, False)
    for batch in batches:
        learned = batch.column(1).to_numpy(zero_copy_only=False)
        for row, texts in text_slices(batch.column(0)):
            words = find_words(texts)
            use = learned[row : row + len(texts)]
            yield from words_seen.add(words.hashes[np.repeat(use, words.counts)])
            grams, first = byte_grams(words)
            use = np.repeat(use, np.diff(first))
            yield from grams_seen.add(grams[use])
            yield from grams_asked.add(grams[~use])
    for counter in (words_seen, grams_seen, grams_asked):
        yield from counter.close()


def _whole_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(grams, counts)`` of one or more subtrees at a time, from rows (subtree, key, n) sorted by subtree."""
    held: list[list[np.ndarray]] = []
    size, enough = 0, FITTED_GRAMS
    for batch in batches:
        held.append([c.to_numpy() for c in batch.columns])
        size += len(batch)
        if size >= enough:
            subtree, grams, n = (np.concatenate(c) for c in zip(*held, strict=True))
            cut = int(np.searchsorted(subtree, subtree[-1]))
            if cut:
                yield grams[:cut].view(np.uint64), n[:cut]
            held, size = [[subtree[cut:], grams[cut:], n[cut:]]], size - cut
            enough = max(FITTED_GRAMS, 2 * size)
    if size:
        _, grams, n = (np.concatenate(c) for c in zip(*held, strict=True))
        yield grams.view(np.uint64), n


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for grams, n in _whole_subtrees(batches):
        levels = fit_levels(deepest_level(grams[n > 0], n[n > 0]), DEPTH, TOP)
        node, *sums = parents(levels[0], TOP)
        yield pa.record_batch([node.view(np.int64), *sums], schema=_ROOTS)


def score_byte_contexts(grams: DataFrame) -> DataFrame:
    """``(key, bits)``: the log2 probability of each gram's last byte after the others.

    ``grams(key, n)`` holds every gram once, with how often the training texts have it (0 for those only asked for).
    """
    spark = grams.sparkSession
    subtree = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * TOP) - 1))
    subtrees = grams.select(subtree.alias("subtree"), "key", "n").repartition("subtree").sortWithinPartitions("subtree")
    # Of the shorter contexts there are at most 2**24 nodes, however long the texts are.
    roots = subtrees.mapInArrow(_roots, ROOTS).groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toArrow()
    node, *sums = (roots.column(c).to_numpy() for c in roots.column_names)
    shorter = mixtures(fit_levels(weighed(*add_up(node.view(np.uint64), *sums)), TOP - 1, 0), [])
    sent = spark.sparkContext.broadcast(shorter)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: list[Mixture] = sent.value
        for grams, n in _whole_subtrees(batches):
            model = mixtures(fit_levels(deepest_level(grams[n > 0], n[n > 0]), DEPTH, TOP), above)
            yield pa.record_batch([grams.view(np.int64), log2_probabilities(grams, model)], ["key", "bits"])

    return subtrees.mapInArrow(score, "key long, bits double")


def most_frequent(grams: DataFrame, most: int) -> DataFrame:
    """The rows of ``grams`` from the lowest power of two of ``seen`` on that leaves at most ``most``."""
    sizes = grams.groupBy(F.floor(F.log2("seen")).alias("power")).count().orderBy(F.desc("power")).collect()
    kept, least = 0, 1
    for power, count in sizes:
        kept += count
        if kept > most:
            least = 2 ** (power + 1)
            break
    return grams.filter(F.col("seen") >= least)


def _lists(values: np.ndarray, of: np.ndarray, n: int) -> pa.Array:
    """``values`` as ``n`` lists; ``of`` names the list of each, ascending."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Every row's doc_id, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities).

    The models learn from the rows for which ``training`` is true.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    training = F.coalesce(training, F.lit(False))
    learned = docs.filter(training)
    n = F.sum(F.when(F.col("learned"), F.col("n")).otherwise(0))
    counts = docs.select(text, training).mapInArrow(_count, COUNTS).groupBy("kind", "key")
    counts = stored(counts.agg(n.alias("n"), F.sum("n").alias("seen")), "corpus-counts")
    words = counts.filter(F.col("kind") == WORD).select("key", "n")
    ends = learned.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    frequent = words.filter(F.col("n") >= max(total / FREQUENT, 1)).toArrow()
    frequent = Table(frequent.column("key").to_numpy().view(np.uint64), frequent.column("n").to_numpy())
    grams = counts.filter(F.col("kind") == GRAM)
    contexts = stored(score_byte_contexts(grams), "byte-contexts")
    usual = contexts.join(most_frequent(grams, SENT_GRAMS), "key", "left_semi").toArrow()
    usual = Table(usual.column("key").to_numpy().view(np.uint64), usual.column("bits").to_numpy())
    sent = spark.sparkContext.broadcast((frequent, usual))
    end_log = float(np.log10(ends + 0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, usual = sent.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            doc_ids = batch.column(0)
            for at, texts in text_slices(batch.column(1)):
                words = find_words(texts)
                n = len(texts)
                of = np.repeat(np.arange(n), words.counts)
                known = frequent.find(words.hashes)
                rare = np.isnan(known)
                grams, first = byte_grams(words)
                of_gram = np.repeat(np.arange(n), np.diff(first))
                bits = usual.find(grams)
                other = np.isnan(bits)
                yield pa.record_batch(
                    [
                        row + np.arange(n),
                        doc_ids.slice(at, n),
                        words.counts + 1,
                        np.bincount(of[~rare], minlength=n) + int(ends > 0),
                        np.bincount(of[~rare], np.log10(known[~rare].astype(float) + 0.5), n) + end_log,
                        np.bincount(of_gram[~other], bits[~other], n),
                        _lists(words.hashes[rare], of[rare], n),
                        _lists(grams[other], of_gram[other], n),
                    ],
                    schema=_SCORED,
                )
                row += n

    scored = stored(docs.select(F.col("doc_id").cast("long"), text).mapInArrow(score, SCORED), "text-scores")
    rare = (
        scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
        .groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"))
    )
    rare_bits = (
        scored.select("row", F.explode("rare_grams").alias("key")).join(contexts, "key")
        .groupBy("row").agg(F.sum("bits").alias("rare_bits"))
    )
    scale = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.join(rare, "row", "left").join(rare_bits, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        ((F.col("bits") + F.coalesce("rare_bits", F.lit(0.0))) * float(np.log10(2))).alias("score"),
    )


def held_out(folds: int) -> Column:
    """Whether a document is in the fold that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(True))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under the word model and the byte-context model."""
    scores = score_texts(read_table(spark, folder, DOCUMENTS), ~held_out(5))
    return scores.select("doc_id", held_out(5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
