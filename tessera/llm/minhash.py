"""Near-duplicate groups of documents by SuperMinHash signatures.

Each shingle walks over all slots of a signature in an order of its own, and
reaches every slot at another rank.  A slot keeps the shingle that reaches it
first; of several at one rank, the one with the smallest hash.  Ranks of one
shingle are thus spread over the slots, which makes the share of equal slots a
better estimate than independent hashes.  Once every slot is reached, later ranks
cannot change the signature, so large sets need only a few steps.

Documents that agree in all slots of a band are candidates.  Their whole sets
are compared, and linked ones are joined to groups.  The candidates of a band are
first compared with the most typical of them.  Where that leaves several groups
in a band, the sets are checked by their rarest shingles, so that even a large
family of loosely related texts needs few comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.graph import component_labels
from ..tables import read_table, saved
from .jaccard import joined_sets
from .leaders import blocked, documents_of, in_shared_lists, keyed, leader_answers, links, with_components
from .session import prepare
from .shingles import mixed, set_id, shingle_sets

#: Words in a shingle.
WIDTH = 4
#: Two sets are linked when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 80
#: At a similarity of 0.8, one pair in 150,000 shares no band.
BANDS, BAND = 30, 5
#: A prime: steps of any length then visit every slot.
SLOTS = 151

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SLOTS`` hashes for each set; an empty set's row has no value in common with others."""
    slots = np.full(len(sets) * SLOTS, _EMPTY)
    hashes = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    begin = np.repeat(np.arange(len(sets)) * SLOTS, [len(s) for s in sets])
    walk = mixed(hashes)
    at = (walk % np.uint64(SLOTS)).astype(np.int64)
    stride = ((walk >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for shift in _STEP * np.arange(1, SLOTS + 1, dtype=np.uint64):
        place = begin + at
        free = slots[place] == _EMPTY
        np.minimum.at(slots, place[free], mixed(hashes[free] + shift))
        unfinished = (slots.reshape(-1, SLOTS) == _EMPTY).any(axis=1)[begin // SLOTS]
        hashes, begin, at, stride = (x[unfinished] for x in (hashes, begin, at, stride))
        if not len(hashes):
            break
        at = (at + stride) % SLOTS
    return slots.reshape(-1, SLOTS)


def bands(signature: np.ndarray) -> np.ndarray:
    """A hash of each band of the signatures, different for every band."""
    parts = signature[:, :BANDS * BAND].reshape(-1, BANDS, BAND)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP, parts.shape[:2]).copy()
    for i in range(BAND):
        key = mixed(key + parts[:, :, i])
    return key.view(np.int64)


def signed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, set_id, n, bands`` of every row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = shingle_sets(b["text"].to_pylist(), WIDTH)
            keys = bands(signatures(sets))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["text_key"], pa.array([set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), keys.ravel())],
                ["doc_id", "text_key", "set_id", "n", "bands"])

    return saved(spark, keyed(docs).mapInArrow(sign, "doc_id long, text_key long, set_id long, n long, bands array<long>"), "signed")


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links and ``kept``
    marks that document.  A text without words is linked with nothing.  A row
    without ``doc_id`` links no others, has no component and is not kept.
    Repeated rows are in one group, each with its own row here.
    """
    prepare(spark)
    rows = signed_documents(spark, docs)
    named = rows.where(F.col("doc_id").isNotNull() & F.col("set_id").isNotNull())
    entries = named.select(F.explode("bands").alias("key"), "set_id", "n", F.col("n").alias("left"))
    shared = saved(spark, in_shared_lists(entries), "shared-bands")
    # The texts most like the others agree with many of them in many bands.
    typical = shared.groupBy("set_id").agg((-F.sum("members")).alias("rank"))
    lists = blocked(spark, shared.join(typical, "set_id").drop("members"), SIMILARITY)
    _, known, still_open = leader_answers(spark, lists, docs, named, SIMILARITY, WIDTH)
    rest = saved(spark, documents_of(spark, still_open.select("set_id"), docs, named), "open-documents")
    _, late = joined_sets(spark, rest, SIMILARITY, WIDTH)
    linked = component_labels(spark, links(known, SIMILARITY).unionByName(late.toDF("src", "dst"))).toDF("set_id", "component")
    return with_components(rows, linked).select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and which one of each group stays."""
    return near_duplicates(spark, read_table(spark, folder, "documents"))
