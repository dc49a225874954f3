"""Preparing a corpus for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with their columns.  The last returns token sequences.  ``folder`` holds the
tables that a stage compares the documents with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, jaccard, language, packing, secrets
from tessera.llm.leaders import bounded
from tessera.tables import read_table, saved

#: Least share of the probability for the predicted language.
LANGUAGE_SCORE = 0.5


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters go."""
    name, score = free_name(docs, "found_language"), free_name(docs, "found_score")
    found = language.identify(spark, docs, language.train(spark, docs), name, score)
    return found.where((F.col(name) != language.UNDETERMINED) & (F.col(score) >= LANGUAGE_SCORE)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    A row without ``doc_id`` has no group and stays.  Unrelated texts under one
    id are in different groups, so each of them stays too.
    """
    key = free_name(docs, "text_key")
    pair = ["doc_id", key]
    named = docs.where(F.col("doc_id").isNotNull()).withColumn(key, F.xxhash64("text"))
    first = saved(spark, jaccard.first_documents(spark, docs).withColumnRenamed("text_key", key), "first-documents")
    # Most rows stay as they are.  Only the ids of the others are looked up, so texts need no shuffle.
    copies = free_name(docs, "copies")
    ids = saved(spark, named.groupBy(*pair).agg(F.count(F.lit(1)).alias(copies)), "document-ids")
    repeated = saved(spark, ids.where(F.col(copies) > 1).join(first, pair, "left_semi").select(*pair), "repeated-ids")
    others = saved(spark, ids.join(first, pair, "left_anti").select(*pair).unionByName(repeated), "other-ids")
    return (named.join(bounded(others), pair, "left_anti").select(docs.columns)
            .unionByName(named.join(bounded(repeated), pair, "left_semi").dropDuplicates(pair).select(docs.columns))
            .unionByName(docs.where(F.col("doc_id").isNull())))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, edited copies included."""
    return contamination.without_leaks(spark, docs, read_table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secrets.redact(spark, docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents and their places in training sequences."""
    return packing.pack(spark, docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
