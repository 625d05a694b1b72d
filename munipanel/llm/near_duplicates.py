"""Near-duplicate documents: ProbMinHash sketches of word shingles, banding, exact verification.

Every document is the set of its runs of five words, each weighted by one plus
the logarithm of how often it occurs. In a sketch, each shingle is a Poisson
process of arrivals at random registers, with its weight as the rate, and a
register keeps the shingle that arrives first. A shingle is dropped as soon as
its next arrival is later than the latest register, so most take one or two
draws. Two documents agree in a register with the probability Jaccard
similarity of their weighted shingles.

Documents that agree in all registers of a band share a bucket. Copies with the
same words are folded into one representative first. In a bucket, every
representative is compared with the bucket's leader, and small buckets compare
all pairs; a pair is linked if the exact Jaccard similarity of the shingle sets
is at least ``SIMILARITY``. Large buckets are then completed: by the triangle
inequality of the Jaccard distance, a text outside the leader's class can only
be linked with members about as far from the leader. Linked texts also share most
shingles, so a text with many shingles that no other text has can't be linked at
all. A bitmap of the parities of hashed shingles differs in at most as many bits as two
sets differ in shingles. Only the pairs that all three bounds leave open are compared,
so no link is lost.

Defined results: a document without words is a class of its own; one with fewer
than five words is a single shingle; rows that repeat a doc_id count as one
document; a NULL doc_id has a NULL class and is never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from munipanel.llm.components import connected_components
from munipanel.llm.tables import DOCUMENTS, read_table, sent_if_small, stored
from munipanel.llm.words import find_words, mix64, text_slices

SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 20, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Buckets up to this many representatives compare all their pairs.
SMALL_BUCKET = 16
#: 64-bit words of a text's parity bitmap; it tells texts apart that differ in up to about as many shingles as it has bits.
PARITY_WORDS = 16

SKETCH = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("words", "copy_a", "copy_b", "shingles")]
    + [T.StructField(n, T.ArrayType(T.LongType())) for n in ("bands", "parity")]
)
_SKETCH = pa.struct(
    [("words", pa.int64()), ("copy_a", pa.int64()), ("copy_b", pa.int64()), ("shingles", pa.int64()), ("bands", pa.list_(pa.int64())),
     ("parity", pa.list_(pa.int64()))]
)


def prob_minhash(shingles: np.ndarray, weights: np.ndarray, of: np.ndarray, n: int, registers: int = REGISTERS) -> np.ndarray:
    """The sketches, ``n`` x ``registers``, of ``n`` sets given as (shingle, weight, set) rows without repeats.

    A register holds the shingle whose process arrived there first, 0 in an empty set.
    """
    first = np.full(n * registers, np.inf)
    held = np.zeros(n * registers, np.uint64)
    time = np.zeros(len(shingles))
    draw = 0
    while len(shingles):
        draw = (draw + 0x9E3779B97F4A7C15) % (1 << 64)
        bits = mix64(shingles + np.uint64(draw))
        time = time - np.log(((bits >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weights
        at = of * registers + (mix64(bits) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        held[at[won]] = shingles[won]
        latest = first.reshape(n, registers).max(axis=1)
        on = time < latest[of]
        shingles, weights, of, time = shingles[on], weights[on], of[on], time[on]
    return held.reshape(n, registers)


def parities(shingles: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """``n`` bitmaps, one a row: a bit is set if an odd number of the set's shingles hash to it."""
    bits = np.zeros(n * PARITY_WORDS, np.uint64)
    at = of * PARITY_WORDS + ((shingles >> np.uint64(38)) % np.uint64(PARITY_WORDS)).astype(np.int64)
    np.bitwise_xor.at(bits, at, np.uint64(1) << ((shingles >> np.uint64(32)) & np.uint64(63)))
    return bits.reshape(n, PARITY_WORDS)


def _sketch_texts(texts: pa.Array) -> pa.StructArray:
    words = find_words(texts)
    hashes, first = words.shingles()
    parts = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]
    sizes = np.array([len(p[0]) for p in parts], np.int64)
    distinct = np.concatenate([p[0] for p in parts])
    weights = 1 + np.log(np.concatenate([p[1] for p in parts]))
    of = np.repeat(np.arange(len(texts)), sizes)
    held = prob_minhash(distinct, weights, of, len(texts))
    held = held.reshape(len(texts), BANDS, BAND_REGISTERS)
    band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(texts), BANDS)).copy()
    for k in range(BAND_REGISTERS):
        band = mix64(band * np.uint64(0xC2B2AE3D27D4EB4F) + held[:, :, k])
    some = words.counts > 0
    place = mix64((np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)).astype(np.uint64))
    copies = []
    for salt in (1, 2):
        sums = np.concatenate([[0], np.cumsum(mix64(words.hashes + np.uint64(salt) * place))]).astype(np.uint64)
        copies.append((sums[words.first[1:]] - sums[words.first[:-1]]).view(np.int64))
    offsets = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), pa.array(copies[0]), pa.array(copies[1]), pa.array(sizes),
         pa.ListArray.from_arrays(offsets, pa.array(band[some].ravel().view(np.int64))),
         pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * PARITY_WORDS,
                                  pa.array(parities(distinct, of, len(texts)).ravel().view(np.int64)))],
        fields=list(_SKETCH),
    )


@F.arrow_udf(SKETCH)
def sketch(texts: pa.Array) -> pa.Array:
    """Per text: words, a 128-bit key of its word sequence, distinct shingles, and a key per band."""
    return pa.concat_arrays([_sketch_texts(part) for _, part in text_slices(texts)] or [pa.array([], _SKETCH)])


@F.arrow_udf(T.BinaryType())
def shingle_set(texts: pa.Array) -> pa.Array:
    """Per text its distinct shingles as sorted 32-bit integers."""
    sets: list[bytes] = []
    for _, part in text_slices(texts):
        hashes, first = find_words(part).shingles()
        short = (hashes >> np.uint64(32)).astype("<u4")
        sets += [np.unique(short[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
    return pa.array(sets, pa.binary())


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            x, y = np.frombuffer(x.as_buffer(), "<u4"), np.frombuffer(y.as_buffer(), "<u4")
            both = np.sort(np.concatenate([x, y]))
            shared = int((both[1:] == both[:-1]).sum())
            found.append(shared / max(len(both) - shared, 1))
        yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], ["a", "b", "similarity"])


def shingle_sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, shingles)`` of the texts whose id is in ``ids``, a stored table."""
    return texts.join(sent_if_small(ids), "id", "left_semi").select("id", shingle_set("text").alias("shingles"))


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, shingles in zip(batch.column("id"), batch.column("shingles"), strict=True):
            found = np.frombuffer(shingles.as_buffer(), "<i4")
            yield pa.record_batch([pa.repeat(doc_id, len(found)), pa.array(found)], ["id", "shingle"])


def own_shingles(sets: DataFrame) -> DataFrame:
    """``(id, own)``: how many shingles of a set occur in no other one of ``sets(id, shingles)``; sets without any are left out."""
    holders = sets.mapInArrow(_each_shingle, "id long, shingle int").groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    return holders.filter("n = 1").groupBy("id").agg(F.count("*").alias("own"))


def verify_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs(a, b)`` with the exact Jaccard similarity of their shingle sets; ``texts`` has id and text."""
    asked = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "compared-ids")
    sets = stored(shingle_sets(texts, asked), "shingle-sets")
    of_a, of_b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    return stored(
        pairs.join(of_b, "b").join(of_a, "a").mapInArrow(_similarities, "a long, b long, similarity double"), "similarities"
    )


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id)``: documents linked by near-duplicate texts share a class, named by its smallest doc_id."""
    sketches = stored(
        docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), sketch(F.col("text").cast("string")).alias("s")).select("doc_id", "s.*"),
        "sketches",
    )
    # Repeated doc_ids and texts with the same words fold into one representative.
    copy = ["copy_a", "copy_b"]
    wordy = sketches.filter("words > 0")
    firsts = stored(wordy.groupBy(*copy).agg(F.min_by(F.struct("doc_id", "shingles", "bands", "parity"), "doc_id").alias("r")).select(*copy, "r.*"), "representatives")
    in_bucket = stored(firsts.select("doc_id", "shingles", F.explode("bands").alias("bucket")), "buckets")
    leaders = (
        in_bucket.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min_by(F.struct("doc_id", "shingles"), F.struct(F.xxhash64("doc_id"), "doc_id")).alias("leader"))
        .filter("size > 1")
    )
    members = stored(
        in_bucket.join(leaders, "bucket").select("bucket", "size", "doc_id", "shingles", F.col("leader.doc_id").alias("leader"), F.col("leader.shingles").alias("leader_shingles")),
        "bucket-members",
    )

    def alike(x: str, y: str):
        """Sets whose sizes differ more can't be similar enough."""
        return F.least(x, y) >= similarity * F.greatest(x, y)

    small = members.filter(f"size between 3 and {SMALL_BUCKET}")
    others = small.select("bucket", F.col("doc_id").alias("other"), F.col("shingles").alias("other_shingles"))
    pairs = (
        members.filter(F.col("doc_id") != F.col("leader")).filter((F.col("size") > SMALL_BUCKET) | alike("shingles", "leader_shingles")).select(*_ordered("doc_id", "leader"))
        .union(small.join(others, "bucket").filter("doc_id < other").filter(alike("shingles", "other_shingles")).select(*_ordered("doc_id", "other")))
        .distinct()
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    checked = verify_pairs(stored(pairs, "pairs"), texts)
    copies = wordy.join(firsts.select(*copy, F.col("doc_id").alias("first")), copy).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    links = checked.filter(F.col("similarity") >= similarity).select("a", "b").union(copies)
    classes = stored(connected_components(links), "classes")

    # Large buckets: texts outside their leader's class against the members that the bounds can't rule out.
    # One link is enough to join them, so they first meet a few members and only the rest meets more.
    crowded = members.filter(F.col("size") > SMALL_BUCKET)
    near_leader = checked.select("a", "b", "similarity").union(checked.select("b", "a", "similarity")).toDF("doc_id", "leader", "near")
    own = own_shingles(shingle_sets(texts, stored(crowded.select(F.col("doc_id").alias("id")).distinct(), "crowded-ids")))
    # Different texts under one doc_id count their own shingles together, so the bound leaves them out.
    several = wordy.groupBy("doc_id").count().filter("count > 1")
    own = own.withColumnRenamed("id", "doc_id").join(several, "doc_id", "left_anti")
    large = stored(
        crowded.join(near_leader, ["doc_id", "leader"], "left").join(own, "doc_id", "left").join(firsts.select("doc_id", "bands", "parity"), "doc_id")
        .select("bucket", "size", "doc_id", "shingles", "leader", "bands", "parity", F.coalesce("near", F.lit(1.0)).alias("near"),
                (F.col("shingles") - F.coalesce("own", F.lit(0))).alias("common"),
                (F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / (1 << 30)).alias("turn")),
        "large-buckets",
    )
    differing = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("stray_parity")[k])) for k in range(PARITY_WORDS))
    largest = large.agg(F.max("size")).first()[0] or 0
    met, meets = 0, SMALL_BUCKET
    while met < largest:
        label = classes.select(F.col("node").alias("doc_id"), F.col("component").alias("class"))
        of_leader = classes.select(F.col("node").alias("leader"), F.col("component").alias("leader_class"))
        now = (
            large.join(label, "doc_id", "left").join(of_leader, "leader", "left")
            .withColumn("class", F.coalesce("class", "doc_id")).withColumn("leader_class", F.coalesce("leader_class", "leader"))
        )
        strays = (
            now.filter((F.col("class") != F.col("leader_class")) & (F.col("common") >= similarity * F.col("shingles") - 1e-9))
            .select("bucket", *(F.col(c).alias(f"stray_{c}") for c in ("doc_id", "shingles", "class", "near", "common", "bands", "parity")))
        )
        turn = F.col("turn") * F.col("size")
        rest = stored(
            now.filter((turn >= met) & (turn < meets)).join(strays, "bucket")
            .filter((F.col("class") != F.col("stray_class")) & (F.abs(F.col("near") - F.col("stray_near")) <= 1 - similarity + 1e-9))
            .filter(alike("shingles", "stray_shingles"))
            .filter(F.least("common", "stray_common") >= similarity / (1 + similarity) * (F.col("shingles") + F.col("stray_shingles")) - 1e-9)
            .filter(differing <= (1 - similarity) / (1 + similarity) * (F.col("shingles") + F.col("stray_shingles")) + 1e-9)
            # A pair that shares several buckets meets in one of them.
            .filter(F.array_min(F.array_intersect("bands", "stray_bands")) == F.col("bucket"))
            .select(*_ordered("doc_id", "stray_doc_id")).distinct(),
            "remaining-pairs",
        )
        met, meets = meets, meets * 16
        if not rest.isEmpty():
            more = verify_pairs(rest, texts).filter(F.col("similarity") >= similarity).select("a", "b")
            if not more.isEmpty():
                links = stored(links.union(more), "links")
                classes = stored(connected_components(links), "classes")
    smallest = classes.groupBy("component").agg(F.min("node").alias("class_id"))
    named = classes.join(smallest, "component").select(F.col("node").alias("doc_id"), "class_id")
    return (
        sketches.select("doc_id").distinct().join(named, "doc_id", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
        .union(docs.filter("doc_id is null").select(F.col("doc_id").cast("long"), F.lit(None).cast("long")))
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class the document with the smallest doc_id stays."""
    dropped = stored(near_duplicate_classes(docs).filter("doc_id <> class_id").select("doc_id"), "near-duplicates")
    repeated = stored(docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    kept = docs.join(sent_if_small(dropped), "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    repeated = sent_if_small(repeated)
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.union(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near duplicates that it belongs to."""
    return near_duplicate_classes(read_table(spark, folder, DOCUMENTS))
