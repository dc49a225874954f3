"""Signatures and near-duplicate groups against their definitions."""

import os
import random

import duckdb
import numpy as np
import pytest

from conftest import MEDIUM, ODD
from tessera.llm import minhash
from tessera.llm.shingles import mixed, shingle_sets


def groups(texts):
    """Size and smallest reachable id of every document, by comparing all pairs of sets."""
    sets = {i: set(s.tolist()) for i, s in zip(texts, shingle_sets(list(texts.values()), 4))}
    first = {i: i for i in texts}
    holders = {}
    for i, own in sets.items():
        for x in own:
            holders.setdefault(x, []).append(i)
    pairs = {(a, b) for own in holders.values() for a in own for b in own if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(first[a], first[b])
            changed |= first[a] != least or first[b] != least
            first[a] = first[b] = least
    return {i: (len(sets[i]), first[i], first[i] == i) for i in texts}


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    texts = {}
    for i in range(80):  # copies of one text with up to five words changed
        words = [f"w{j}" for j in range(70)]
        for _ in range(rng.randrange(6)):
            words[rng.randrange(70)] = f"x{rng.randrange(1000)}"
        texts[i] = " ".join(words)
    for i in range(80, 110):  # a shared passage with own text around it
        texts[i] = " ".join([f"p{j}" for j in range(40)] + [f"own{i}-{j}" for j in range(rng.randrange(1, 30))])
    texts |= {110: None, 111: "", 112: " \t\n", 113: "one two", 114: "ONE\x0btwo", 115: "one two three four",
              116: " ".join(f"v{j}" for j in range(30_000)), 117: " ".join(f"v{j}" for j in range(29_000))}
    rows = [(i, t, "x") for i, t in texts.items()] + [(5, texts[5], "x"), (None, texts[5], "x")]
    got = minhash.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, bands string")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got if r.doc_id is not None} == groups(texts)
    assert [tuple(r)[2:] for r in got if r.doc_id is None] == [(None, False)]


def test_no_documents(spark):
    assert minhash.near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("folder", [MEDIUM, ODD])
def test_groups_of_documents(spark, folder):
    texts = dict(duckdb.sql(f"SELECT doc_id, text FROM '{os.path.join(folder, 'documents.parquet')}'").fetchall())
    got = {r.doc_id: tuple(r)[1:] for r in minhash.near_duplicate_documents(spark, folder).collect()}
    assert got == groups(texts)


def test_signatures_follow_their_definition():
    rng = np.random.default_rng(1)
    sets = [rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (1, 2, 40, 900, 0)]
    for own, signature in zip(sets, minhash.signatures(sets)):
        expected = [None] * minhash.SLOTS
        for x in own:
            [walk] = mixed(np.array([x])).tolist()
            at, stride = walk % minhash.SLOTS, (walk >> 32) % (minhash.SLOTS - 1) + 1
            for rank in range(minhash.SLOTS):
                [value] = mixed(np.array([x]) + np.array([rank + 1], np.uint64) * minhash._STEP).tolist()
                expected[at] = min(expected[at] or (rank, value), (rank, value))
                at = (at + stride) % minhash.SLOTS
        assert [int(x) for x in signature] == [e[1] if e else int(minhash._EMPTY) for e in expected]


def test_estimates_vary_less_than_independent_hashes():
    rng = np.random.default_rng(2)
    errors = []
    for _ in range(2000):  # 24 of 36 elements shared
        x = rng.integers(0, 1 << 63, 36).astype(np.uint64)
        a, b = minhash.signatures([x[:30], x[6:]])
        errors.append((a == b).mean() - 24 / 36)
    independent = (24 / 36 * 12 / 36 / minhash.SLOTS) ** 0.5
    assert abs(np.mean(errors)) < 0.005
    assert np.std(errors) < 0.9 * independent
