"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder), works on every row that the stage before kept
and returns a DataFrame. Results between stages are written as Parquet in the
shared folder and read back, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from munipanel.llm.mixing import mix_documents
from munipanel.llm.near_duplicates import keep_one_of_each
from munipanel.llm.packing import pack_documents
from munipanel.llm.passages import remove_repeated_passages
from munipanel.llm.quality import keep_good_documents
from munipanel.llm.tables import DOCUMENTS, limit_batches, read_table, stored
from munipanel.llm.tokens import vocabulary_file


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail the base rules or are outliers of their language and source go."""
    limit_batches(spark)
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates one document stays."""
    limit_batches(spark)
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that an earlier document holds too are cut out."""
    limit_batches(spark)
    return remove_repeated_passages(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are chosen to meet the target weights; one may be chosen in two epochs."""
    return mix_documents(docs).select("document.*")


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into sequences."""
    return pack_documents(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("sequences", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the result is the last stage's."""
    docs = read_table(spark, folder, DOCUMENTS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
