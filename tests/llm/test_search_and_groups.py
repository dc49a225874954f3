"""Exact searches and joins against brute force over small rows."""

import random

import corpus_pipeline
import numpy as np
import pytest

from tessera.llm import contamination, mtree
from tessera.llm.shingles import shingle_sets


@pytest.fixture(autouse=True)
def small_nodes(monkeypatch):
    """Several pages and nodes even for a few hundred vectors."""
    monkeypatch.setattr(mtree, "PAGE", 16)
    monkeypatch.setattr(mtree, "PAGES", 4)


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(250)]
    rows += [(i, [0.5] * 8) for i in range(250, 330)]  # one common vector: ties
    rows += [(10, rows[10][1]), (10, rows[10][1])]  # repeated rows
    odd = [(500, None), (510, [0.1, None]), (520, [float("nan")] * 8), (530, [float("inf")]), (None, [1.0] * 8), (540, [])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, score string")
    got = [tuple(r) for r in mtree.top_products(spark, mtree.integer_vectors(vectors), 10).collect()]

    used = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in rows]
    used.append((540, np.zeros(8, int)))
    expected = []
    for k, (q, v) in enumerate(used):
        if q % 10 == 0:
            best = sorted((-int(v @ w), i) for j, (i, w) in enumerate(used) if j != k)[:5]
            expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert sorted(got) == sorted(expected)


def test_search_of_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    three = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [0.5])], schema)
    got = mtree.top_products(spark, mtree.integer_vectors(three), 2).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 131072), (0, 2, 2, 32768), (2, 1, 1, 65536), (2, 2, 0, 32768)]
    assert mtree.top_products(spark, mtree.integer_vectors(spark.createDataFrame([], schema)), 2).count() == 0


def test_search_visits_few_nodes(spark):
    """Vectors in far clusters: a query needs its own cluster only."""
    rng = np.random.default_rng(2)
    centres = np.eye(8) * 50
    vectors = spark.createDataFrame([(i, (centres[i % 8] + rng.normal(size=8) / 10).tolist()) for i in range(2000)],
                                    "vec_id long, embedding array<double>")
    nodes, width, largest = mtree.build_nodes(spark, mtree.integer_vectors(vectors))
    visits = mtree.visits(spark, nodes, width, largest, 10).selectExpr("sum(size(queries))").first()[0]
    assert nodes.count() >= 30 and 200 <= visits <= 200 * nodes.count() / 4


def test_search_is_exact_beyond_doubles(spark):
    rows = [(i, [2.0 ** 22 + i / 256, 1.0]) for i in range(20)]
    got = mtree.top_products(spark, mtree.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), 20)
    whole = [(2 ** 30 + i, 256) for i in range(20)]
    assert [(r.vec_id, r.score) for r in got.orderBy("rank").collect()] == [
        (i, whole[0][0] * whole[i][0] + 256 * 256) for i in (19, 18, 17, 16, 15)]


def groups(texts: dict) -> dict:
    """Components by comparing every pair of sets."""
    ids = [i for i in texts if i is not None]
    sets = dict(zip(ids, shingle_sets([texts[i] for i in ids])))
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in ids:
        for b in ids:
            shared = len(np.intersect1d(sets[a], sets[b]))
            if a < b and shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def test_one_of_each_group_keeps_unrelated_texts_of_one_id(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, one), (1, two), (1, two), (2, two + " end"), (3, three), (4, three), (5, None), (5, None), (5, ""), (None, one), (None, one)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id int, text string, score double")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, one), (1, two), (3, three), (5, None), (5, ""), (None, one), (None, one)], key=str)


def test_leaks_of_exact_edited_and_short_items(spark):
    words = [f"word{i}" for i in range(40)]
    item, edited = " ".join(words), " ".join("changed" if i % 7 == 3 else w for i, w in enumerate(words))
    clean = " ".join(f"other{i}" for i in range(400))
    texts = {1: f"{clean} {item} {clean}", 2: f"{clean} {edited}", 3: clean, 4: None, 5: "", 6: " ".join(words[:12]),
             7: item.upper(), 8: "say tiny item here", 9: (clean + " ") * 200 + item}
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in texts.items()] + [(None, item, 0.5)], "doc_id long, text string, score double")
    benchmark = spark.createDataFrame([(100, item), (100, item), (101, "tiny item"), (102, None), (103, "")], "item_id long, text string")
    found = sorted(((r.doc_id or 0, r.item_id) for r in contamination.find_leaks(spark, docs, benchmark).collect()))
    assert found == [(0, 100), (1, 100), (2, 100), (7, 100), (8, 101), (9, 100)]
    assert [r.doc_id for r in contamination.without_leaks(spark, docs, benchmark).orderBy("doc_id").collect()] == [3, 4, 5, 6]
    assert contamination.find_leaks(spark, docs, benchmark.limit(0)).count() == 0
    assert contamination.find_leaks(spark, docs.limit(0), benchmark).count() == 0


def test_leak_without_first_word_opens_the_table(spark):
    words = [f"word{i}" for i in range(20)]
    docs = spark.createDataFrame([(1, " ".join(words[1:]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(100, " ".join(words))], "item_id long, text string")
    assert [tuple(r) for r in contamination.find_leaks(spark, docs, benchmark).collect()] == [(1, 100, 19, 0.95)]
    assert contamination.without_leaks(spark, docs, benchmark).isEmpty()


@pytest.mark.parametrize("size", [8, 16, 20, 37])
def test_leaks_of_densely_edited_items(size):
    words = [f"word{i}" for i in range(size)]
    copies = [["new" if i % 4 == 3 else w for i, w in enumerate(words)], [w for i, w in enumerate(words) if i % 4 != 3],
              [x for i, w in enumerate(words) for x in (["new", w] if i % 4 == 3 else [w])],
              [x for w in words for x in ("new", w)][1:]]
    around = [f"other{i}" for i in range(50)]
    found = contamination.Benchmark([(100, " ".join(words))]).leaks([" ".join(around + c + around) for c in copies])
    assert sorted(row for row, *_ in found) == [0, 1, 2, 3]


def test_leaks_match_aligning_everything():
    rng = random.Random(5)
    items = [[f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(1, 30))] for _ in range(40)]
    texts = []
    for k in range(300):  # copies with up to every second word edited, between words that items use too
        copy = []
        for w in items[k % 40]:
            copy += rng.choice([[w]] * 6 + [[], ["x"], ["x", w], ["x", "y", w]][:k % 5])
        around = [f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(40))]
        texts.append(around[::2] + copy + around[1::2])
    code = {w: i for i, w in enumerate(sorted({w for t in items + texts for w in t}))}
    expected = {}
    for i, item in enumerate(items):
        for k, text in enumerate(texts):
            score = int(contamination.align(np.array([code[w] for w in item]), np.array([code[w] for w in text], int))[0])
            if score >= contamination.least_score(len(item)):
                expected[k, i] = score / (contamination.MATCH * len(item))
    benchmark = contamination.Benchmark([(i, " ".join(t)) for i, t in enumerate(items)])
    got = {(row, item): score for row, item, _, score in benchmark.leaks([" ".join(t) for t in texts])}
    assert got == expected and len(got) > 200


def test_alignment_matches_the_recurrence():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = rng.integers(0, 5, 12), rng.integers(0, 5, 20)
        cells = np.zeros((13, 21), int)
        for i in range(12):
            for j in range(20):
                step = contamination.MATCH if a[i] == b[j] else -contamination.MISMATCH
                cells[i + 1, j + 1] = max(0, cells[i, j] + step, cells[i, j + 1] - contamination.GAP, cells[i + 1, j] - contamination.GAP)
        assert contamination.align(a, b)[0] == cells.max()
