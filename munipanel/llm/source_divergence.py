"""How the word use of each source of a language differs from the other sources and from the language.

Terms are runs of letters and non-ASCII characters. One pass of ``bytes.translate`` lowers A-Z and
blanks everything that separates terms, ``bytes.split`` cuts, and a counter per document gives
each term's occurrences; a task adds its documents up before anything is shuffled. Each language
keeps the terms of at least ``LEAST_DOCUMENTS`` of its documents.

A term's share in a source is a whole number out of ``SCALE``, from its count there plus two, so unseen
terms have a share as well. Two shares ``p`` and ``q`` diverge by ``(p - q)**2 / (p + q)``, rounded
down. All sums are exact, so results do not depend on how the rows are dealt out.

Defined results: NULL text, language and source count as empty; a source without any kept term is
listed with its pairs; a language without kept terms has pairs of value 0 and no terms; repeated rows
count as often as they occur; other columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from munipanel.llm.tables import DOCUMENTS, read_table, stored

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000

#: Terms that a task adds up before it passes them on, and bytes of a text that it splits at once.
HELD_TERMS = 400_000
PIECE_BYTES = 1 << 22
#: Shares that are compared at once.
CELLS = 1 << 20

GROUP = ["lang", "source"]
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("docs", pa.int64()), ("n", pa.int64())])
COUNTS = "lang string, source string, term string, docs long, n long"
_SUMS = pa.schema([("lang", pa.string()), ("i", pa.int32()), ("sums", pa.list_(pa.int64()))])
SUMS = "lang string, i int, sums array<long>"

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalpha())
TERM_BYTES = bytes.maketrans(_UPPER + _SEPARATORS, _LOWER + b" " * len(_SEPARATORS))


def document_terms(text: str) -> Counter[bytes]:
    """How often each term occurs in a text; a long text is split piece by piece."""
    data, at, terms = text.encode().translate(TERM_BYTES), 0, Counter()
    while len(data) - at > PIECE_BYTES:
        end = data.find(b" ", at + PIECE_BYTES)
        if end < 0:
            break
        terms.update(data[at:end].split())
        at = end
    terms.update(data[at:].split())
    return terms


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs: dict[tuple[str, str], Counter] = {}
    counts: dict[tuple[str, str], Counter] = {}

    def added_up() -> Iterator[pa.RecordBatch]:
        for (lang, source), n_docs in docs.items():
            # A row without a term shows that the source occurs, even if its texts have no terms.
            terms = [None, *(term.decode() for term in n_docs)]
            n = [0, *map(counts[lang, source].__getitem__, n_docs)]
            columns = [[lang] * len(n), [source] * len(n), terms, [0, *n_docs.values()], n]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _COUNTS, strict=True)], schema=_COUNTS)
        docs.clear()
        counts.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            group, terms = (lang.as_py(), source.as_py()), document_terms(text.as_py())
            own = docs.setdefault(group, Counter())
            held -= len(own)
            own.update(terms.keys())
            held += len(own)
            total = counts.setdefault(group, Counter())
            for term, n in terms.items():
                total[term] += n
            if held > HELD_TERMS:
                yield from added_up()
                held = 0
    yield from added_up()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, docs, n``: in how many documents of a source a term occurs, and how often.

    One row per source has a NULL term and zeros.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")]
    return docs.select(*text).mapInArrow(_count, COUNTS).groupBy(*GROUP, "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """``1 + SCALE * (n + 2) / (total + 2 * terms)``, rounded down, in decimals that hold any product."""
    whole = F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")
    return 1 + F.call_function("div", whole, (total + 2 * terms).cast("decimal(20,0)"))


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up, over the terms of a task, the divergence between any two sources of a language.

    A row holds a term's shares in all sources of its language. A task holds one number per pair
    of sources, as many as the result has rows.
    """
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            shares = batch.column(1).take(pa.array(np.flatnonzero(np.asarray(langs.indices) == code)))
            shares = shares.flatten().to_numpy().reshape(len(shares), -1)
            width = shares.shape[1]
            total = totals.setdefault(lang, np.zeros((width, width), np.int64))
            for at in range(0, len(shares), max(1, CELLS // width)):
                part = shares[at : at + max(1, CELLS // width)]
                for i in range(width):
                    own = part[:, i : i + 1]
                    total[i] += ((part - own) ** 2 // (part + own)).sum(0)
    for lang, total in totals.items():
        columns = list(repeat(lang, len(total))), list(range(len(total))), list(total)
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _SUMS, strict=True)], schema=_SUMS)


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank``, ranked per source and part by value.

    Part ``pair`` has every other source of the language with the sum over all kept terms; part
    ``term`` has the ``TOP_TERMS`` terms that a source uses more than its language does and that
    diverge most.
    """
    counts = stored(term_counts(docs), "term-counts")
    # A term has one row per source of its language at most.
    per_term = Window.partitionBy("lang", "term")
    kept = stored(
        counts.filter(F.col("term").isNotNull())
        .withColumns({"lang_docs": F.sum("docs").over(per_term), "lang_n": F.sum("n").over(per_term)})
        .filter(F.col("lang_docs") >= LEAST_DOCUMENTS)
        .select(*GROUP, "term", "n", "lang_n"),
        "kept-terms",
    )
    # One row per source, with its tokens, those of its language and the terms of its language.
    langs = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms")
    )
    sources = stored(
        counts.filter(F.col("term").isNull()).select(*GROUP)
        .join(kept.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "lang_total", "terms"]),
        "sources",
    )
    shares = kept.join(sources, GROUP).select(
        *GROUP, "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )

    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    terms = (
        shares.filter(F.col("p") > F.col("q"))
        .select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value"))
        .withColumn("rank", F.row_number().over(by_value))
        .filter(F.col("rank") <= TOP_TERMS)
    )

    # A language's sources in one row, each with the share of a term that it does not have.
    unseen = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    known = sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", unseen.alias("p")))).alias("sources"))
    dense = (
        shares.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "p"))).alias("seen"))
        .join(known, "lang")
        .select("lang", F.transform("sources", lambda s: F.coalesce(F.try_element_at("seen", s["source"]), s["p"])).alias("p"))
    )
    zeros = known.select("lang", F.posexplode(F.transform("sources", lambda s: F.array_repeat(F.lit(0).cast("long"), F.size("sources")))).alias("i", "sums"))
    pairs = (
        dense.mapInArrow(_pair_sums, SUMS).union(zeros)
        .select("lang", "i", F.posexplode("sums").alias("j", "value"))
        .filter(F.col("i") != F.col("j"))
        .groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
        .join(known, "lang")
        .select("lang", F.col("sources")[F.col("i")]["source"].alias("source"), F.lit("pair").alias("part"),
                F.col("sources")[F.col("j")]["source"].alias("item"), "value")
        .withColumn("rank", F.row_number().over(by_value))
    )
    return pairs.union(terms)


def source_word_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of all sources of all documents."""
    return source_divergence(read_table(spark, folder, DOCUMENTS))


#: The same result in SQL over the view ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, row_number() OVER () AS doc,
           regexp_extract_all(coalesce(text, ''), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, source, doc, translate(unnest(words), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), langs AS (
    SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT s.lang, s.source, k.term, count(o.term) AS n
    FROM sources s JOIN kept k USING (lang) LEFT JOIN occurrences o ON o.lang = s.lang AND o.source = s.source AND o.term = k.term
    GROUP BY ALL
), totals AS (
    SELECT lang, source, sum(n) AS total FROM counts GROUP BY ALL
), shares AS (
    SELECT lang, c.source, c.term, c.n,
           1 + 1000000000 * (c.n + 2)::HUGEINT // (t.total + 2 * l.v)::HUGEINT AS p,
           1 + 1000000000 * (k.n + 2)::HUGEINT // (l.total + 2 * l.v)::HUGEINT AS q
    FROM counts c JOIN totals t USING (lang, source) JOIN langs l USING (lang) JOIN kept k USING (lang, term)
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(f.value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (
        SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
        FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL
    ) f ON f.lang = a.lang AND f.source = a.source AND f.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""
