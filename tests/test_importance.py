"""Ranks against plain power iteration that shares out the rank of dead ends."""

import pytest
from pyspark.sql import functions as F

from conftest import SMALL
from tessera.operators.importance import page_rank, stop_pagerank


def power_iteration(nodes, edges, damping=0.85):
    out = {}
    for src, _, weight in edges:
        out[src] = out.get(src, 0) + weight
    rank = {n: 1 / len(nodes) for n in nodes}
    for _ in range(300):
        spare = sum(r for n, r in rank.items() if n not in out)
        new = {n: (1 - damping + damping * spare) / len(nodes) for n in nodes}
        for src, dst, weight in edges:
            new[dst] += damping * rank[src] * weight / out[src]
        rank = new
    return rank


def test_dead_ends_weights_and_lonely_nodes(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("c", "a", 5), ("c", "end", 1), ("d", "a", 1)]
    nodes = ["a", "b", "c", "d", "end", "alone"]
    got = page_rank(spark, spark.createDataFrame([(n,) for n in nodes], "node string"),
                    spark.createDataFrame(edges, "src string, dst string, weight long"))
    assert {r.node: r.rank for r in got.collect()} == pytest.approx(power_iteration(nodes, edges), rel=1e-6)


def test_no_nodes(spark):
    empty = spark.createDataFrame([], "src string, dst string, weight long")
    assert page_rank(spark, empty.select(F.col("src").alias("node")), empty).count() == 0


def test_stops(spark):
    rows = spark.read.parquet(f"{SMALL}/gtfs_stop_times.parquet").distinct().select(
        "feed", "trip_id", F.trim("stop_sequence").cast("int").alias("seq"), "stop_id").collect()
    rows.sort(key=lambda r: (r.feed, r.trip_id, r.seq))
    edges = [((a.feed, a.stop_id), (b.feed, b.stop_id), 1) for a, b in zip(rows, rows[1:])
             if (a.feed, a.trip_id) == (b.feed, b.trip_id) and a.stop_id != b.stop_id]
    expected = power_iteration({(r.feed, r.stop_id) for r in rows}, edges)
    assert {(r.feed, r.stop_id): r.rank for r in stop_pagerank(spark, SMALL).collect()} == pytest.approx(expected, rel=1e-5)
