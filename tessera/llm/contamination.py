"""Benchmark passages in training documents, edited copies included.

Pairs of neighbouring words of the benchmark items are the seeds.  Where a
document holds a seed, the words around it are aligned with the item
(Smith-Waterman), and the alignment score decides.  The seeds are chosen so that
no alignment with a sufficient score is without one.  Items are taken in blocks
of bounded size, so each broadcast is bounded however large the benchmark is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .session import prepare
from .shingles import word_hashes

#: Items in one broadcast.
BLOCK = 20_000
MATCH, MISMATCH, GAP = 2, 1, 1
#: Least alignment score, as a share of the score of an exact copy.
LEAST = 0.5
#: Least alignment score of any item: four words with one edit.  Items that cannot reach it must be there whole.
FEWEST = 4 * MATCH - 1
#: Cells of an alignment table held at a time.
CELLS = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_WORD = re.compile(r"\w+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of word sequences and their passages, and where it ends in the passage.

    Words are along the last axis; the others hold independent alignments.
    """
    items, passages = np.moveaxis(items, -1, 0), np.moveaxis(passages, -1, 0)
    cells = np.zeros((len(passages) + 1, *passages.shape[1:]), np.int32)
    slope = (np.arange(len(cells), dtype=np.int32) * GAP).reshape(-1, *[1] * (cells.ndim - 1))
    best, end = np.zeros(cells.shape[1:], np.int32), np.zeros(cells.shape[1:], np.int64)
    for word in items:
        down = np.maximum(cells - GAP, 0)
        np.maximum(down[1:], cells[:-1] + np.where(passages == word, np.int32(MATCH), np.int32(-MISMATCH)), out=down[1:])
        down += slope
        cells = np.maximum.accumulate(down, axis=0) - slope
        top = cells.max(axis=0)
        if (top > best).any():
            end = np.where(top > best, cells.argmax(axis=0), end)
            best = np.maximum(best, top)
    return best, end


def least_score(words: int) -> int:
    """Alignment score from which an item of so many words counts as found."""
    return max(math.ceil(LEAST * MATCH * words), min(MATCH * words, FEWEST))


def _pairs(hashes: np.ndarray, apart: int) -> np.ndarray:
    """Hash of each word and the one ``apart`` places on; the last places are missing."""
    return hashes[:len(hashes) - apart] * _FACTOR + hashes[apart:]


class Benchmark:
    """Items as word hashes, and an index from word pair to (item, position).

    A seed is two words of an item, next to each other or with one word
    between, that are also at most one word apart in the text.  An alignment of
    score S has m matches and at most 2m - S edits.  Let a of its m - 1 steps
    from match to match have no edit, b steps one edit and the others two or
    more: then b + 2(m - 1 - a - b) <= 2m - S, so 2a + b >= S - 2.  The seeds
    of fewer than (S - 2) / 2 words can therefore be left out, and one of the
    others is still in every alignment that reaches S.  The words left out are
    those with the most frequent pairs.
    """

    def __init__(self, rows: list[tuple[int, str]]) -> None:
        texts = [(i, _words(t)) for i, t in rows]
        self.ids = [i for i, t in texts if t]
        hashes, starts = word_hashes([t for _, t in texts if t])
        self.items = [hashes[a:b] for a, b in zip(starts[:-1], starts[1:])]
        self.sizes = np.diff(starts)
        self.least = np.array([least_score(n) for n in self.sizes.tolist()], np.int64)
        uses = Counter(hashes.tolist())
        seeds: dict[bool, list[tuple[int, int, int]]] = {True: [], False: []}
        for k, words in enumerate(self.items):
            if len(words) == 1:
                seeds[True].append((int(_pairs(words, 0)[0]), k, 0))
                continue
            common = np.array([uses[w] for w in words.tolist()] + [0])
            often = common[:-2] * (common[1:-1] + common[2:])
            kept = np.argsort(often, kind="stable")[:len(often) - (int(self.least[k]) - 3) // 2]
            for apart in (1, 2):
                found = _pairs(words, apart)
                seeds[False] += [(int(found[i]), k, i) for i in kept.tolist() if i < len(found)]
        self.seeds = {single: _Seeds(found) for single, found in seeds.items() if found}

    def _near(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distinct ``(item, row, stretch)`` with a seed; a stretch is as long as the item and holds where it would begin."""
        found = [np.zeros((0, 3), np.int64)]
        for single, seeds in self.seeds.items():
            for apart in (0,) if single else (1, 2):
                at, item, place = seeds.find(_pairs(hashes, apart))
                row = np.searchsorted(starts, at, "right") - 1
                stretch = (at - starts[row] - place) // self.sizes[item]
                found.append(np.stack([item, row, stretch], axis=1)[at + apart < starts[row + 1]])
        return np.unique(np.concatenate(found), axis=0)

    def leaks(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, float]]:
        """``(row, item, end word, score)`` of the best, then first alignment of each text and item that reaches the least score."""
        hashes, starts = word_hashes([_words(t) for t in texts])
        near = self._near(hashes, starts)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        sizes = self.sizes[near[:, 0]]
        for size in np.unique(sizes).tolist():
            same = near[sizes == size]
            # An alignment has at most as many extra words as the item has words, so it lies within one length around.
            around = np.arange(-size, 3 * size)
            for part in np.array_split(same, -(-len(same) * len(around) // CELLS)):
                item, row, stretch = part.T
                first = starts[row] + stretch * size
                at = first[:, None] + around
                inside = (at >= starts[row][:, None]) & (at < starts[row + 1][:, None])
                passages = np.where(inside, hashes[np.clip(at, 0, len(hashes) - 1)], np.uint64(0))
                items = np.stack([self.items[k] for k in item.tolist()])
                # A score takes so many words of the item, in whatever order; few chance seeds have them around.
                there = sum((passages == word[:, None]).any(axis=1).astype(np.int64) for word in items.T)
                likely = np.flatnonzero(MATCH * there >= self.least[item])
                for j, score, end in zip(likely.tolist(), *(x.tolist() for x in align(items[likely], passages[likely]))):
                    if score >= self.least[item[j]]:
                        key, end = (int(row[j]), int(item[j])), int(first[j] - size - starts[row[j]]) + end
                        best[key] = min(best.get(key, (0, 0)), (-score, end))
        for (row, item), (score, end) in best.items():
            yield row, item, end, -score / (MATCH * len(self.items[item]))


class _Seeds:
    """Places in the items by the hash of a seed."""

    def __init__(self, seeds: list[tuple[int, int, int]]) -> None:
        seeds = sorted(seeds)
        self.keys, self.first = np.unique(np.array([s[0] for s in seeds], np.uint64), return_index=True)
        self.first = np.append(self.first, len(seeds))
        self.item, self.place = (np.array([s[k] for s in seeds], np.int64) for k in (1, 2))
        self.mask = np.uint64((1 << (16 * len(self.keys)).bit_length()) - 1)
        self.maybe = np.zeros(int(self.mask) + 1, bool)
        self.maybe[self.keys & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(position in hashes, item, place in the item)`` of every seed among the hashes."""
        at = np.flatnonzero(self.maybe[hashes & self.mask])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        true = self.keys[key] == hashes[at]
        at, key = at[true], key[true]
        count = self.first[key + 1] - self.first[key]
        own = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.first[key], count)
        return np.repeat(at, count), self.item[own], self.place[own]


def blocks(spark: SparkSession, benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark in broadcasts of about ``BLOCK`` items each."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("text").isNotNull()).distinct()
    count = -(-rows.count() // BLOCK)
    for k in range(count):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k)
        yield spark.sparkContext.broadcast(Benchmark([tuple(r) for r in own.collect()]))


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, end_word, score`` of every document that holds a benchmark item.

    One row per row of ``docs`` and item.  Null and empty texts hold none.
    """
    prepare(spark)
    schema = "doc_id long, item_id long, end_word long, score double"
    found = spark.range(0).select(*[F.lit(None).cast(f.split()[1]).alias(f.split()[0]) for f in schema.split(", ")])
    for block in blocks(spark, benchmark):
        def search(batches: Iterator[pa.RecordBatch], block: Broadcast = block) -> Iterator[pa.RecordBatch]:
            items = block.value
            for b in batches:
                hits = list(items.leaks(b["text"].to_pylist())) if items.ids else []
                docs_of = b["doc_id"].take(pa.array([h[0] for h in hits], pa.int64()))
                yield pa.record_batch([docs_of, pa.array([items.ids[h[1]] for h in hits], pa.int64()),
                                       pa.array([h[2] for h in hits], pa.int64()), pa.array([h[3] for h in hits], pa.float64())],
                                      ["doc_id", "item_id", "end_word", "score"])

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema))
    return found


def without_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    prepare(spark)
    for block in blocks(spark, benchmark):
        def keep(batches: Iterator[pa.RecordBatch], block: Broadcast = block) -> Iterator[pa.RecordBatch]:
            for b in batches:
                mask = np.ones(len(b), bool)
                if block.value.ids:
                    mask[[row for row, *_ in block.value.leaks(b["text"].to_pylist())]] = False
                yield b.filter(pa.array(mask))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
