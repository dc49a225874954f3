"""Packing tokenized documents into training sequences.

Documents are cut into pieces of at most one sequence.  Pieces are dealt into
random groups of bounded size, and each group is packed on its own by
first-fit decreasing.  A tournament tree over the free space of the bins finds
the first bin that fits.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table, saved
from .session import prepare
from .vocab import broadcast_file, byte_bpe

VOCABULARY = "byte_bpe_50k.tiktoken"
SEQUENCE = 2048
#: Id that ends every document.
END = 1
#: Pieces packed together, on average.
GROUP = 8192


class Tournament:
    """Free space of ``n`` bins under a tree of maxima."""

    def __init__(self, n: int, capacity: int) -> None:
        self.leaves = 1 << max(0, n - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def put(self, size: int) -> tuple[int, int]:
        """Place ``size`` in the first bin that fits: the bin and the free space it had."""
        most, i = self.most, 1
        while i < self.leaves:
            i *= 2
            if most[i] < size:
                i += 1
        free = most[i]
        most[i] = free - size
        place = i - self.leaves
        while i > 1:
            i //= 2
            most[i] = max(most[2 * i], most[2 * i + 1])
        return place, free


def first_fit_decreasing(lengths: np.ndarray, capacity: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    tree = Tournament(len(lengths), capacity)
    for i in np.argsort(-lengths, kind="stable"):
        bins[i], free = tree.put(int(lengths[i]))
        offsets[i] = capacity - free
    return bins, offsets


def pieces(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None, groups: int = 1,
           with_ids: bool = True) -> DataFrame:
    """Token pieces of every row: ``doc_id, start, length, ids_crc32, doc_tokens, pack_group, piece``.

    ``piece`` numbers them all.

    A null text counts as empty and has just the end id.  ``with_ids`` adds the
    token ids themselves.  Groups are dealt by position in the partition, so
    repeated rows do not meet in one group, and a recomputed partition deals
    the same way.
    """
    prepare(spark)
    ranks = broadcast_file(spark, VOCABULARY, vocabulary)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "pack_group", "piece"]
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, pack_group long, piece long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        encoder, deal = byte_bpe(ranks), np.random.default_rng(part)
        for b in batches:
            rows, ids_of = [], []
            for doc, text in zip(b["doc_id"].to_pylist(), b["text"].to_pylist()):
                ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), END).astype("<u4")
                for start in range(0, len(ids), SEQUENCE):
                    own = ids[start:start + SEQUENCE]
                    rows.append((doc, start, len(own), zlib.crc32(own.tobytes()), len(ids)))
                    if with_ids:
                        ids_of.append(own)
            out = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5
            out.append(pa.array(deal.integers(groups, size=len(rows))))
            out.append(pa.array((part << 40) + done + np.arange(len(rows))))
            done += len(rows)
            if with_ids:
                out.append(pa.array(ids_of, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(out, [*columns, *["ids"] * with_ids])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema + ", ids array<int>" * with_ids)


def pack(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pieces of all documents with their ``sequence_id`` and ``offset`` in it.

    Groups are dealt so that each holds ``GROUP`` pieces at most on average,
    however long the documents are.  Only the thin piece rows are grouped; ids
    join them afterwards.
    """
    most = docs.agg(F.sum(F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / SEQUENCE) + 1)).first()[0] or 1
    cut = pieces(spark, docs, vocabulary, math.ceil(most / GROUP), with_ids)
    if with_ids:
        cut = saved(spark, cut, "pieces")
    thin = cut.drop("ids")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in thin.schema if f.name != "pack_group")

    def arrange(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "ids_crc32"], kind="stable", ignore_index=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy())
        return group.assign(sequence_id=(group["pack_group"].to_numpy() << 32) + bins, offset=offsets).drop(
            columns="pack_group")

    packed = thin.groupBy("pack_group").applyInPandas(arrange, schema + ", sequence_id long, offset long")
    return (packed.join(cut.select("piece", "ids"), "piece") if with_ids else packed).drop("piece")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences."""
    return pack(spark, read_table(spark, folder, "documents"), with_ids=False)
