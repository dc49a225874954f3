"""Phrases and summaries against counting everything."""

import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from conftest import MEDIUM, ODD
from tessera.llm import collocations
from tessera.llm.collocations import Summary


def strongest(rows):
    """All counts and scores with Python's unbounded integers."""
    counts, words = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            split = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(split)
            own.update(tuple(split[i:i + n]) for n in (1, 2, 3) for i in range(len(split) - n + 1))
    found = []
    for lang, own in counts.items():
        listed, longer = [], Counter()
        for p, f in own.items():
            if len(p) == 3 and f >= 10:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], f)
        for p, a in own.items():
            if len(p) > 1 and a >= 10 and 100 * longer[p] < 50 * a:
                score, _, l, r = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                listed.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(listed)[:2000])]
    return sorted(found)


@pytest.mark.parametrize("folder", [MEDIUM, ODD])
def test_phrases_of_documents(spark, folder):
    rows = duckdb.sql(f"SELECT lang, text FROM '{os.path.join(folder, 'documents.parquet')}'").fetchall()
    assert sorted(map(tuple, collocations.document_collocations(spark, folder).collect())) == strongest(rows)


def test_small_partitions_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PARTITION_BYTES", 3000)
    monkeypatch.setattr(collocations, "BITS", 1 << 14)
    draw = random.Random(1)
    rows = [("a", " ".join(draw.choice(["big data", "New York\tcity", "x", "é É", "z", f"n{i}"]) for _ in range(60))) for i in range(80)]
    rows += [("a", None), (None, ""), (None, "one two one two, " * 12), ("b", "same same same same " * 9), ("b", "\0 \x1c A.B!"), ("c", "...")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, size int")
    assert sorted(map(tuple, collocations.collocations(spark, docs).collect())) == strongest(rows)


def test_few_rare_phrases_are_taken_for_frequent_ones(monkeypatch):
    monkeypatch.setattr(collocations, "BITS", 1 << 20)
    frequent, rare = np.split(np.random.default_rng(2).integers(0, 1 << 64, 200_000, np.uint64), [25_000])
    bits = np.zeros((64, collocations._slots(64)), bool)
    part, key = collocations._placed(frequent, 64)
    for spread in collocations._SPREADS:
        bits[part.astype(int), spread(key.astype(np.uint64)) % np.uint64(bits.shape[1])] = True
    found, wrong = (np.all([collocations._marked(np.packbits(bits), hashes, 64, spread) for spread in collocations._SPREADS], axis=0)
                    for hashes in (frequent, rare))
    assert found.all() and wrong.mean() < 0.01  # one bit each would let 2.4 % through


def test_no_documents(spark):
    assert collocations.collocations(spark, spark.createDataFrame([], "lang string, text string")).count() == 0


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(4)
    keys = rng.zipf(1.3, 20_000).astype(np.uint32) % 5000
    true = Counter(keys.tolist())
    summary = Summary(len(keys) // 10 + 1)
    small = Summary(400)
    for part in np.array_split(keys, 37):
        for s in (summary, small):
            s.merge(*(x.astype(t) for x, t in zip(np.unique(part, return_counts=True), (np.uint32, np.int64))))
            assert len(s.keys) <= s.capacity
    assert {k for k, n in true.items() if n >= 10} <= set(summary.reaching(10).tolist())
    assert 0 < small.missed <= len(keys) / 401
    assert {k for k, n in true.items() if n > small.missed} <= set(small.keys.tolist())
