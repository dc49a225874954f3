"""Phrases whose words occur together far more often than apart, per language.

Most phrases are rare, and counting them all by name would move several times the
corpus.  So a first pass only finds out which can be frequent.  It deals hashes of
all phrases into partitions and keeps a Misra-Gries summary of each: when more
phrases are held than the capacity, all counts are lowered alike and those at
zero go.  The capacity exceeds the partition's occurrences divided by
``LEAST``, so what is taken from a count stays below ``LEAST``, and every frequent
phrase survives.  Summaries of parts merge by adding counts.

The survivors are marked in a bitmap of fixed size, by two bits each.  The second pass counts every
marked phrase exactly.  A full bitmap would let rare phrases through, which costs
time but changes no count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table, saved
from .session import prepare
from .shingles import mixed, rolled, word_hashes

#: Words in the longest phrase.
LONGEST = 3
#: Occurrences of a frequent phrase.
LEAST = 10
#: A phrase goes when a longer frequent one holds it and has this percentage of its occurrences.
ABSORBED = 50
#: Phrases returned per language.
TOP = 2000
UNKNOWN = "und"
#: Bits of the survivors' bitmap, which is broadcast.
BITS = 1 << 26
#: Bytes of text whose phrases share a partition.  They bound what a task holds.
PARTITION_BYTES = 10_000_000

_BREAKS, _CAPITALS = b".,;:!?\n\x0b\x0c\r", bytes(range(65, 91))
#: Lower-cases, and makes every break the byte 255, which UTF-8 does not use.
_TABLE = bytes.maketrans(_BREAKS + _CAPITALS, b"\xff" * len(_BREAKS) + _CAPITALS.lower())
_BREAK = np.uint64(xxhash.xxh3_64_intdigest(b"\xff"))
#: Each gives a key one bit of the bitmap. With two, few rare phrases share all bits with frequent ones.
_SPREADS = (np.positive, mixed)


class Phrases:
    """Words of a batch of texts and the hashes of all their phrases."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        texts = [t.translate(_TABLE).replace(b"\xff", b" \xff ").split() + [b"\xff"] for t in batch["text"].to_pylist()]
        self.langs = batch["lang"].to_pylist()
        self.hashes, starts = word_hashes(texts)
        self.words = [w for t in texts for w in t]
        self.row = np.repeat(np.arange(len(texts)), np.diff(starts))
        self.seed = np.array([xxhash.xxh3_64_intdigest(x.encode()) for x in self.langs], np.uint64)

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each phrase of ``size`` words starts, and its hash, different per language."""
        whole = self.hashes != _BREAK
        grams = rolled(self.hashes, size)
        at = np.flatnonzero(np.logical_and.reduce([whole[i:i + len(grams)] for i in range(size)]))
        return at, mixed(grams[at] + self.seed[self.row[at]])


def _placed(hashes: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """Partition of each hash, and its key there."""
    high, low = hashes >> np.uint64(32), hashes & np.uint64(0xFFFFFFFF)
    return (high * np.uint64(partitions)) >> np.uint64(32), low.astype(np.uint32)


def _slots(partitions: int) -> int:
    """Bits of the bitmap for each partition: whole bytes."""
    return max(BITS // partitions // 8, 1) * 8


def _marked(bitmap: np.ndarray, hashes: np.ndarray, partitions: int, spread: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Which hashes have their bit of one spread set."""
    slots, (part, key) = np.uint64(len(bitmap) * 8 // partitions), _placed(hashes, partitions)
    bit = part * slots + spread(key.astype(np.uint64)) % slots
    return (bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (np.uint64(7) - bit % np.uint64(8)).astype(np.uint8)) & 1 == 1


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


class Summary:
    """Misra-Gries counts of at most ``capacity`` keys; ``missed`` bounds what each count lacks."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.missed = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add the counts of another part."""
        if not len(keys):
            return
        self.keys, self.counts = _summed(np.concatenate((self.keys, keys)), np.concatenate((self.counts, counts)))
        if len(self.keys) > self.capacity:
            beyond = len(self.counts) - self.capacity - 1
            least = np.partition(self.counts, beyond)[beyond]
            left = self.counts > least
            self.keys, self.counts = self.keys[left], self.counts[left] - least
            self.missed += int(least)

    def reaching(self, least: int) -> np.ndarray:
        """Keys that may have ``least`` occurrences; none that has them is missing."""
        return self.keys[self.counts + self.missed >= least]


def surviving(spark: SparkSession, texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of partitions, and the bitmap of phrases that may be frequent."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = size // PARTITION_BYTES + 1
    slots = _slots(partitions)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = Phrases(batch)
            keys, counts = np.unique(np.concatenate([phrases.of(n)[1] for n in range(1, LONGEST + 1)]), return_counts=True)
            part, key = _placed(keys, partitions)
            edges = [0, *np.flatnonzero(part[1:] != part[:-1]) + 1, len(part)] if len(part) else [0]
            blocks = [(int(part[a]), key[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([pa.array([b[i] for b in blocks], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary()))],
                                             ["part", "keys", "counts"])

    def summarised(table: pa.Table) -> pa.Table:
        blocks = [(np.frombuffer(k.as_buffer(), np.uint32), np.frombuffer(c.as_buffer(), np.uint32))
                  for k, c in zip(table["keys"], table["counts"])]
        summary = Summary(sum(int(c.sum()) for _, c in blocks) // LEAST + 1)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for i, block in enumerate(blocks):
            held.append(block)
            if i == len(blocks) - 1 or sum(len(k) for k, _ in held) > summary.capacity:
                summary.merge(*(np.concatenate(x) for x in zip(*held)))
                held = []
        bits = np.zeros(slots, bool)
        for spread in _SPREADS:
            bits[spread(summary.reaching(LEAST).astype(np.uint64)) % np.uint64(slots)] = True
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    parts = (texts.mapInArrow(hashed, "part long, keys binary, counts binary")
             .groupBy("part").applyInArrow(summarised, "part long, bits binary"))
    bitmap = np.zeros((partitions, slots // 8), np.uint8)
    for part, bits in parts.toLocalIterator():
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return partitions, bitmap.ravel()


def phrase_counts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``lang, size, phrase, f``: exact counts of all frequent words and phrases.

    ``size`` is the number of words.  The row of size 0 counts all words of the
    language.
    """
    prepare(spark)
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    partitions, marked = surviving(spark, texts)
    bitmap = spark.sparkContext.broadcast(marked)

    def rows(langs: pa.Array, size: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([langs, pa.array(np.full(len(counts), size, np.int32)), phrases, pa.array(counts, pa.int64())],
                                          ["lang", "size", "phrase", "f"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = Phrases(batch)
            words = pa.array(phrases.words, pa.binary())
            langs, index = np.unique(np.array(phrases.langs, object), return_inverse=True)
            yield rows(pa.array(langs, pa.string()), 0, pa.array([b""] * len(langs), pa.binary()),
                       np.bincount(index[phrases.row[phrases.hashes != _BREAK]], minlength=len(langs)))
            for size in range(1, LONGEST + 1):
                at, hashes = phrases.of(size)
                may = _marked(bitmap.value, hashes, partitions, _SPREADS[0])
                distinct, first, n = np.unique(hashes[may], return_index=True, return_counts=True)
                both = _marked(bitmap.value, distinct, partitions, _SPREADS[1])
                first, n = at[may][first[both]], n[both]
                joined = pc.binary_join_element_wise(*(words.take(pa.array(first + i)) for i in range(size)), b" ")
                yield rows(batch["lang"].take(pa.array(phrases.row[first])), size, joined, n)

    return (texts.mapInArrow(counted, "lang string, size int, phrase binary, f long")
            .groupBy("lang", "size", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("f").alias("f"))
            .where((F.col("size") == 0) | (F.col("f") >= LEAST)))


def _part(start: int, words: int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, words), " ")


def collocations(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``TOP`` phrases of each language.

    Words are lower-cased (A to Z only) and stand between spaces or tabs.  A phrase
    ends at ``.,;:!?`` and line breaks.  ``a`` counts the phrase, ``l`` and ``r`` the
    two parts of its weakest cut, and ``n`` all words.  ``score`` is a million times
    ``a * a / (l * r)``, rounded down.  A null ``lang`` counts as ``und``; null and
    empty texts hold no words.  Phrases are told apart by 64-bit hashes.
    """
    counts = saved(spark, phrase_counts(spark, docs), "phrase-counts")
    parts = counts.where("size > 0").select("lang", "phrase", "f")
    cuts = [counts.where(F.col("size") == size).select("lang", "phrase", "size", F.col("f").alias("a"), F.lit(k).alias("k"),
                                                       _part(1, k).alias("first"), _part(k + 1, size - k).alias("rest"))
            for size in range(2, LONGEST + 1) for k in range(1, size)]
    cut = cuts[0]
    for other in cuts[1:]:
        cut = cut.unionByName(other)
    exact = {c: F.col(c).cast("decimal(38,0)") for c in "alr"}
    scored = (cut.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
              .select("lang", "phrase", "size", "a", "l", "r", "k", exact["a"].alias("da"), exact["l"].alias("dl"), exact["r"].alias("dr"))
              .withColumn("score", F.expr("(1000000 * da * da) div (dl * dr)").cast("long"))
              .groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = [counts.where(F.col("size") == size).select("lang", _part(start, inner).alias("phrase"), F.col("f").alias("around"))
              for size in range(3, LONGEST + 1) for inner in range(2, size) for start in range(1, size - inner + 2)]
    inside = longer[0]
    for other in longer[1:]:
        inside = inside.unionByName(other)
    inside = inside.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    words = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inside, ["lang", "phrase"], "left").where(100 * F.coalesce("around", F.lit(0)) < ABSORBED * F.col("a"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= TOP).join(words, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Strongest phrases of every language."""
    return collocations(spark, read_table(spark, folder, "documents"))
