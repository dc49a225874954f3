"""Byte-balanced shards through a fixed number of virtual slots.

Records hash into thousands of slots, bytes are summed per slot, and a small
slot-to-shard map says where each slot lives.  Rebalancing or adding a shard
edits the map, so only the records of moved slots move.  Maps are stored as
versioned tables and never overwritten.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table, saved, scratch_path

SLOTS = 4096
SHARDS = 8
#: Each slot numbers its records in this many independent parts.
PARTS = 8


def records(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32`` and ``text_key`` of each row.

    A null text has size 1 and the checksum of an empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                       F.xxhash64(text).alias("text_key"))


def with_slots(recs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, which only the record's own id and text decide.

    New records and new shards never change it, so a stored map stays valid.  A
    text copied into many rows is spread by their ids.
    """
    return recs.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(slots)).cast("int"))


def slot_weights(slotted: DataFrame) -> dict[int, int]:
    """Bytes per virtual slot: one entry per slot in use, however many rows there are."""
    return {r[0]: r[1] for r in slotted.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def rebalance(shard_of: list[int | None], weights: dict[int, int], shards: int) -> list[int]:
    """An edited copy of a slot-to-shard map that levels the bytes over ``shards``.

    Slots without a shard go to the lightest one, heaviest slots first.  Then
    slots move from the heaviest to the lightest shard while that narrows the
    gap.  Where shards are new, only they take slots.
    """
    new = list(shard_of)
    load = [0] * shards
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(new):
        if shard is not None:
            load[shard] += weights.get(slot, 0)
            held[shard].append((weights.get(slot, 0), slot))
    lightest = [(b, s) for s, b in enumerate(load)]
    heapq.heapify(lightest)
    free = sorted((s for s, shard in enumerate(new) if shard is None),
                  key=lambda s: (-weights.get(s, 0), s))
    for slot in free:
        _, shard = heapq.heappop(lightest)
        new[slot] = shard
        load[shard] += weights.get(slot, 0)
        held[shard].append((weights.get(slot, 0), slot))
        heapq.heappush(lightest, (load[shard], shard))
    takers = [s for s in range(shards) if not held[s]] or list(range(shards))
    while True:
        high, low = load.index(max(load)), min(takers, key=load.__getitem__)
        gap = load[high] - load[low]
        fits = [x for x in held[high] if 0 < x[0] <= gap // 2]
        if not fits:
            return new
        weight, slot = moved = max(fits)
        held[high].remove(moved)
        held[low].append(moved)
        load[high] -= weight
        load[low] += weight
        new[slot] = low


def save_map(spark: SparkSession, shard_of: list[int], path: str, version: int) -> DataFrame:
    """Store one version of the map under ``path`` and return it (``virtual_slot``, ``shard``).

    An existing version is an error: maps are history, not state.
    """
    listed = F.split(F.lit(",".join(map(str, shard_of))), ",")
    target = f"{path}/version={version}"
    (spark.range(0, len(shard_of), 1, 1)
     .select(F.col("id").cast("int").alias("virtual_slot"),
             F.element_at(listed, F.col("id").cast("int") + 1).cast("int").alias("shard"))
     .write.mode("errorifexists").parquet(target))
    return spark.read.parquet(target)


def place(slotted: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless position in its shard.

    Positions come from record counts per part of a virtual slot, so no shard
    is ever sorted as a whole.
    """
    part = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(PARTS))
    rows = slotted.withColumn("part", part)
    before = Window.partitionBy("shard").orderBy("virtual_slot", "part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("virtual_slot", "part").agg(F.count(F.lit(1)).alias("n"))
              .join(F.broadcast(slot_map), "virtual_slot")  # one row per virtual slot
              .select("virtual_slot", "part", "shard",
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("virtual_slot", "part").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("nth", F.row_number().over(within))
            .join(starts, ["virtual_slot", "part"])
            .withColumn("slot", F.col("first") + F.col("nth") - 1)
            .drop("part", "first", "nth"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 8 shards of near-equal bytes.

    ``next_shard`` is its place after one more shard is added, by the edited map
    that is stored as the second version.  Repeated rows are separate records.
    A null ``doc_id`` is kept.  An empty table gives no rows.
    """
    recs = saved(spark, records(read_table(spark, folder, "documents")), "shard-records")
    slotted = with_slots(recs)
    weights, maps = slot_weights(slotted), scratch_path(spark, "slot-map")
    shard_of = rebalance([None] * SLOTS, weights, SHARDS)
    slot_map = save_map(spark, shard_of, maps, 1)
    edited = save_map(spark, rebalance(shard_of, weights, SHARDS + 1), maps, 2).withColumnRenamed("shard", "next_shard")
    return place(slotted, slot_map).join(F.broadcast(edited), "virtual_slot").select(  # one row per virtual slot
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "next_shard")
