"""Groups of similar sets, from lists of sets that share a key.

A list may hold a large part of all sets, so its sets are not compared with each
other.  They are compared with one leader, the most typical set of the list.
Sets linked to the leader form one component, and only sets of different
components are compared afterwards.  The distances of both to the leader rule
most of these pairs out.

Entries have the columns ``key, set_id, n, left, rank``.  ``n`` is the size of
the set and ``left`` how many of its elements the key leaves to be shared.  The
set with the smallest ``rank`` leads.  Every list is cut into blocks of sets of
like size, and a set visits only the blocks that it can still be linked with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.graph import component_labels
from ..tables import saved
from .shingles import set_id, shingle_sets

#: Rows of two numbers that may be broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Pairs whose texts are compared at a time, and the most such steps.  Only one step's texts are on disk.
STEP_PAIRS, STEPS = 50_000, 4


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, text`` of every row."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")


def in_shared_lists(entries: DataFrame) -> DataFrame:
    """Entries whose key belongs to different sets, each once, with the number of ``members``.

    A key may belong to a large part of all sets.
    """
    several = (entries.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"), F.count("*").alias("members"))
               .where("a != b").select("key", "members"))
    return entries.join(several, "key").distinct()


def bounded(df: DataFrame) -> DataFrame:
    """A saved table of two or three numbers a row, marked for broadcast if it is small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def first_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``set_id, doc_id, text_key`` of one document for each ``set_id`` in ``ids``."""
    return (rows.join(ids.distinct(), "set_id", "left_semi").groupBy("set_id")
            .agg(F.min(F.struct("doc_id", "text_key")).alias("d")).select("set_id", "d.*"))


def documents_of(spark: SparkSession, ids: DataFrame, docs: DataFrame, rows: DataFrame) -> DataFrame:
    """One document, with its ``doc_id, text_key, text``, for each ``set_id`` in ``ids``."""
    wanted = saved(spark, first_rows(rows, ids).drop("set_id"), "compared-rows")
    return keyed(docs).join(bounded(wanted), ["doc_id", "text_key"])


def similarities(spark: SparkSession, pairs: DataFrame, docs: DataFrame, rows: DataFrame, width: int) -> DataFrame:
    """``a, b, na, nb, shared``: sizes and exact intersection of each pair of sets.

    Texts meet and are split only then: a text compresses well in a shuffle, and
    its shingles, several times as large, do not.  A repeated row may leave a pair
    more than once; pairs are used as a set of links.
    """
    pairs = saved(spark, pairs, "pairs")
    first = saved(spark, first_rows(rows, pairs.select(F.explode(F.array("a", "b")).alias("set_id"))), "compared-rows")
    named = saved(spark, pairs.join(first.toDF("a", "doc_id", "text_key"), "a").join(first.toDF("b", "b_id", "b_key"), "b")
                  .select("doc_id", "text_key", "b_id", "b_key"), "compared-pairs")
    texts, key = keyed(docs), ["doc_id", "text_key"]

    def sets(texts: pa.Array) -> list[np.ndarray]:
        coded = texts.dictionary_encode()
        own = shingle_sets(coded.dictionary.to_pylist(), width)
        return [own[i] for i in coded.indices.to_pylist()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = sets(batch["left"]), sets(batch["right"])
            shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)]
            columns = [map(set_id, a), map(set_id, b), map(len, a), map(len, b), shared]
            yield pa.record_batch([pa.array(list(c), pa.int64()) for c in columns], ["a", "b", "na", "nb", "shared"])

    steps = min(STEPS, named.count() // STEP_PAIRS + 1)

    def compared(step: int) -> DataFrame:
        own = named.where(F.pmod(F.xxhash64("b_id", "b_key"), F.lit(steps)) == step)
        left = texts.join(bounded(own), key).select(F.col("b_id").alias("doc_id"), F.col("b_key").alias("text_key"), F.col("text").alias("left"))
        leaders = saved(spark, own.select("b_id", "b_key").distinct().toDF(*key), "compared-leaders")
        right = texts.join(bounded(leaders), key, "left_semi").withColumnRenamed("text", "right")
        return left.join(right, key).select("left", "right").mapInArrow(compare, "a long, b long, na long, nb long, shared long")

    return reduce(DataFrame.unionByName, [saved(spark, compared(step), "similarities") for step in range(steps)])


def _may_link(x: str, y: str, similarity: int) -> Column:
    least = F.ceil(similarity * (F.col(f"{x}.n") + F.col(f"{y}.n")) / (100 + similarity) - 1e-9)
    return F.least(f"{x}.left", f"{y}.left") >= least


def _block(size: Column, similarity: int) -> Column:
    """Number of the block for sets of this size; linked sets are in one block or in neighbours."""
    return F.floor(F.log(size) / -math.log(similarity / 100)).cast("int")


def _linked(similarity: int) -> Column:
    return 100 * F.col("shared") >= similarity * (F.col("na") + F.col("nb") - F.col("shared"))


def leader_answers(spark: SparkSession, lists: DataFrame, docs: DataFrame, rows: DataFrame, similarity: int,
                   width: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What a comparison of every set with the leaders of its lists tells.

    Returns the ``key, block, leader`` of every block, the ``similarities`` of
    the sets ``a`` and their leaders ``b``, and the entries of ``lists`` that hold
    sets of several components, with their ``group`` and the list's ``main`` one.
    """
    entry = F.struct("set_id", "n", "left")
    leaders = lists.groupBy("key", "block").agg(F.min_by(entry, F.struct("rank", "set_id")).alias("l"))
    to_leader = (lists.select("key", "block", entry.alias("x")).join(leaders, ["key", "block"])
                 .where((F.col("x.set_id") != F.col("l.set_id")) & _may_link("x", "l", similarity))
                 .select(F.col("x.set_id").alias("a"), F.col("l.set_id").alias("b")).distinct())
    known = similarities(spark, to_leader, docs, rows, width)
    groups = component_labels(spark, links(known, similarity))
    grouped = (lists.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("group", F.coalesce("component", "set_id")).drop("component"))
    mixed = (grouped.groupBy("key").agg(F.min("group").alias("a"), F.max("group").alias("b"),
                                        F.min_by("group", F.struct("rank", "set_id")).alias("main"))
             .where("a != b").select("key", "main"))
    return leaders.select("key", "block", F.col("l.set_id").alias("leader")), known, grouped.join(mixed, "key")


def links(known: DataFrame, similarity: int) -> DataFrame:
    """``src, dst`` of the compared sets that are similar enough."""
    return known.where(_linked(similarity)).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def blocked(spark: SparkSession, entries: DataFrame, similarity: int) -> DataFrame:
    """Entries saved with the number of their block."""
    return saved(spark, entries.withColumn("block", _block(F.col("n"), similarity)), "lists")


def linked_sets(spark: SparkSession, entries: DataFrame, docs: DataFrame, rows: DataFrame, similarity: int, width: int) -> DataFrame:
    """``set_id, component`` of the sets with ``100 * intersection >= similarity * union`` with another.

    ``entries`` holds the candidates, ``rows`` the ``doc_id, text_key, set_id`` of
    the documents ``docs``, whose shingles of ``width`` words are the sets.
    """
    leaders, known, open_lists = leader_answers(spark, blocked(spark, entries, similarity), docs, rows, similarity, width)
    distance = 1 - F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))
    answers = known.select(F.col("a").alias("set_id"), F.col("b").alias("leader"), distance.alias("away")).distinct()
    placed = saved(spark, open_lists.join(leaders, ["key", "block"]).join(answers, ["set_id", "leader"], "left").select(
        "key", "block", (F.col("group") != F.col("main")).alias("apart"),
        F.struct("set_id", "n", "left", "group", "leader",
                 F.when(F.col("set_id") == F.col("leader"), 0.0).otherwise(F.col("away")).alias("away")).alias("s")), "open-lists")
    # A set outside the list's main component visits the blocks with sizes that its place in the list allows.
    share = similarity / 100
    largest = F.floor((1 + 1 / share) * F.col("s.left") + 1e-9) - F.col("s.n")
    smallest = F.greatest(F.ceil(share * F.col("s.n") - 1e-9), F.lit(1))
    visits = placed.where(F.col("apart") & (largest >= smallest)).select(
        "key", F.explode(F.sequence(_block(smallest, similarity), _block(largest, similarity))).alias("block"), F.col("s").alias("x"))
    near = (F.col("x.leader") != F.col("y.leader")) | F.coalesce(F.abs(F.col("x.away") - F.col("y.away")) <= 1 - share + 1e-9, F.lit(True))
    still_open = (visits.join(placed.select("key", "block", F.col("s").alias("y")), ["key", "block"])
                  .where((F.col("x.group") != F.col("y.group")) & _may_link("x", "y", similarity) & near)
                  .select(F.greatest("x.set_id", "y.set_id").alias("a"), F.least("x.set_id", "y.set_id").alias("b")).distinct()
                  .join(known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti"))
    late = links(similarities(spark, still_open, docs, rows, width), similarity)
    joined = component_labels(spark, links(known, similarity).unionByName(late))
    return joined.select(F.col("node").alias("set_id"), "component")


def with_components(rows: DataFrame, linked: DataFrame) -> DataFrame:
    """``rows`` with the smallest ``doc_id`` of each one's component, themselves included.

    A row without ``set_id`` is linked with nothing, and one without ``doc_id``
    has no component.
    """
    named = rows.where(F.col("doc_id").isNotNull() & F.col("set_id").isNotNull())
    first = (named.groupBy("set_id").agg(F.min("doc_id").alias("first")).join(linked, "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = first.join(smallest, "component").select("set_id", "component_id")
    return rows.join(ids, "set_id", "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
