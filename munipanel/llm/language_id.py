"""Language of whole texts from a linear-chain conditional random field over their words.

Every word is labelled with a language. A word's features are its first and last
letters, all its runs of three bytes and the word itself (the lexicon), hashed into one
table of weights; learned transitions tie neighbouring words together, so a switch of
language inside a text costs something but remains possible. Forward-backward gives each word's
probabilities; a text's language is the one with the highest mean, which is its score.

The weights are fitted on a bounded sample: about ``SAMPLE_PER_LANGUAGE`` labelled documents of
each language, chosen by a hash of doc_id, with their whole texts. Every word of a sample
document takes the document's language. Chains are ``CHAIN`` words long; a longer text is several chains.

Defined results: ``und`` and score 0 for a NULL text, one without a letter, or if
nothing could be learned; repeated rows are judged alike; rows with a NULL doc_id
or language are not learned from; other columns are not read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from munipanel.llm.scoring import held_out
from munipanel.llm.tables import DOCUMENTS, read_table
from munipanel.llm.words import Words, find_words, mix64, text_slices

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 200
CHAIN = 64
FEATURE_BITS = 18
EPOCHS, BATCH_CHAINS, RATE = 3, 256, 0.2

LANGUAGE = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)


def _slot(kind: int, values: np.ndarray) -> np.ndarray:
    return (mix64(values * np.uint64(8) + np.uint64(kind)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(slots, run_slots, run_words)``: five features per word, and those of all its three-byte runs."""
    data = np.concatenate([_FOLD[words.data], np.zeros(3, np.uint64)])
    length = words.ends - words.starts

    def packed(at: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        out = np.zeros(len(at), np.uint64)
        for k in range(3):
            out |= np.where(k < size, data[at + k], np.uint64(0)) << np.uint64(8 * k)
        return out

    slots = np.stack(
        [
            _slot(0, packed(words.starts, np.minimum(length, 2))),
            _slot(1, packed(words.starts, np.minimum(length, 3))),
            _slot(2, packed(np.maximum(words.ends - 2, words.starts), np.minimum(length, 2))),
            _slot(3, packed(np.maximum(words.ends - 3, words.starts), np.minimum(length, 3))),
            _slot(4, words.hashes),
        ],
        axis=1,
    )
    runs = np.maximum(length - 2, 0)
    run_words = np.repeat(np.arange(len(length)), runs)
    within = np.arange(len(run_words)) - np.repeat(np.cumsum(runs) - runs, runs)
    return slots, _slot(5, packed(words.starts[run_words] + within, 3)), run_words


def chain_places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """``(chain, place, chains)``: where each word lies when every text is cut into chains."""
    chains = -(-counts // CHAIN)
    within = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(np.cumsum(chains) - chains, counts) + within // CHAIN, within % CHAIN, int(chains.sum())


def forward_backward(emissions: np.ndarray, present: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(probabilities, pairs)`` for chains x places x labels emission scores.

    ``present`` marks the places that hold a word, from the left. ``pairs`` sums the
    probabilities of neighbouring labels over all chains.
    """
    local = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, local.shape[1]):
        step = (forward[:, t - 1] @ move) * local[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    pairs = np.zeros_like(transitions)
    for t in range(local.shape[1] - 2, -1, -1):
        ahead = local[:, t + 1] * backward[:, t + 1]
        step = ahead @ move.T
        on = present[:, t + 1, None]
        both = forward[:, t, :, None] * move * ahead[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True) * on[:, :, None]).sum(axis=0)
        backward[:, t] = np.where(on, step / step.sum(axis=1, keepdims=True), 1.0)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), pairs


@dataclass
class LanguageField:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: Words) -> np.ndarray:
        slots, run_slots, run_words = word_features(words)
        out = np.zeros((len(slots), len(self.languages)), self.weights.dtype)
        for k in range(slots.shape[1]):
            out += self.weights[slots[:, k]]
        if len(run_words):
            first = np.flatnonzero(np.concatenate([[True], run_words[1:] != run_words[:-1]]))
            out[run_words[first]] += np.add.reduceat(self.weights[run_slots], first)
        return out

    def word_probabilities(self, words: Words) -> np.ndarray:
        """Words x languages."""
        chain, place, chains = chain_places(words.counts)
        emissions = np.zeros((chains, CHAIN, len(self.languages)), self.weights.dtype)
        present = np.zeros((chains, CHAIN), bool)
        emissions[chain, place] = self.emissions(words)
        present[chain, place] = True
        return forward_backward(emissions, present, self.transitions)[0][chain, place]


def fit_language_field(texts: list[str], languages: list[str], seed: int = 1) -> LanguageField:
    """The field with the highest conditional likelihood found by adaptive gradient steps over batches of chains."""
    names = sorted(set(languages))
    n = len(names)
    field = LanguageField(names, np.zeros((1 << FEATURE_BITS, n)), np.zeros((n, n)))
    words = find_words(pa.array(texts, pa.large_string()))
    slots, run_slots, run_words = word_features(words)
    chain, place, chains = chain_places(words.counts)
    label = np.repeat([names.index(x) for x in languages], words.counts)
    chain_starts = np.searchsorted(chain, np.arange(chains + 1))
    run_starts = np.searchsorted(run_words, np.arange(len(label) + 1))
    steps, transition_steps = np.full_like(field.weights, 1e-6), np.full_like(field.transitions, 1e-6)
    random = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        order = random.permutation(chains)
        for at in range(0, chains, BATCH_CHAINS):
            own = order[at : at + BATCH_CHAINS]
            w = np.concatenate([np.arange(chain_starts[c], chain_starts[c + 1]) for c in own])
            row = np.repeat(np.arange(len(own)), chain_starts[own + 1] - chain_starts[own])
            runs = np.concatenate([np.arange(run_starts[chain_starts[c]], run_starts[chain_starts[c + 1]]) for c in own])
            local = np.zeros(len(label), np.int64)
            local[w] = np.arange(len(w))
            used = np.concatenate([slots[w].ravel(), run_slots[runs]])
            of = np.concatenate([np.repeat(np.arange(len(w)), slots.shape[1]), local[run_words[runs]]])
            scores = np.stack([np.bincount(of, field.weights[used, k], len(w)) for k in range(n)], axis=1)
            emissions, present = np.zeros((len(own), CHAIN, n)), np.zeros((len(own), CHAIN), bool)
            emissions[row, place[w]], present[row, place[w]] = scores, True
            probability, pairs = forward_backward(emissions, present, field.transitions)
            error = np.eye(n)[label[w]] - probability[row, place[w]]
            slot, inverse = np.unique(used, return_inverse=True)
            gradient = np.stack([np.bincount(inverse, error[of, k], len(slot)) for k in range(n)], axis=1) / len(own)
            steps[slot] += gradient**2
            field.weights[slot] += RATE * gradient / np.sqrt(steps[slot])
            follows = place[w] > 0
            seen = np.diag(np.bincount(label[w][follows], minlength=n).astype(float))
            gradient = (seen - pairs) / len(own) - 0.01 * field.transitions
            transition_steps += gradient**2
            field.transitions += RATE * gradient / np.sqrt(transition_steps)
    return LanguageField(names, field.weights.astype(np.float32), field.transitions.astype(np.float32))


def learn_languages(docs: DataFrame, training: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageField | None:
    """The field fitted on about ``per_language`` documents of each language among the ``training`` rows."""
    labelled = docs.filter(F.coalesce(training, F.lit(False)) & F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    sizes = labelled.groupBy("lang").count()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(sizes, "lang").filter(chance * F.col("count") < per_language).select("doc_id", "text", "lang")
    rows = sorted(sample.collect())
    return fit_language_field([r.text for r in rows], [r.lang for r in rows]) if rows else None


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def language_of(text: Column, field: LanguageField | None, spark: SparkSession) -> Column:
    """``struct(lang, score)`` of a text column."""
    sent = spark.sparkContext.broadcast(field)

    @F.arrow_udf(LANGUAGE)
    def label(texts: pa.Array) -> pa.Array:
        field = sent.value
        found: list[str] = []
        scores: list[float] = []
        for _, part in text_slices(texts):
            words = find_words(part)
            if field is None or not len(words.starts):
                found += [UNKNOWN] * len(part)
                scores += [0.0] * len(part)
                continue
            probabilities = word_means(field.word_probabilities(words), words)
            for text, best, score in zip(part, probabilities.argmax(axis=1), probabilities.max(axis=1), strict=True):
                known = has_letter(text.as_py())
                found.append(field.languages[best] if known else UNKNOWN)
                scores.append(min(float(score), 1.0) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], LANGUAGE.names)

    return label(text)


def word_means(probabilities: np.ndarray, words: Words) -> np.ndarray:
    """The mean of its words' probabilities for each text, 0 for one without words."""
    of = np.repeat(np.arange(len(words.counts)), words.counts)
    sums = np.stack([np.bincount(of, p, len(words.counts)) for p in probabilities.T], axis=1)
    return sums / np.maximum(words.counts, 1)[:, None]


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, DOCUMENTS)
    field = learn_languages(docs, ~held_out(3))
    return docs.select("doc_id", held_out(3).alias("held_out"), language_of(F.col("text"), field, spark).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
