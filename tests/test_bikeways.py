"""Nearest lines against measuring every line, and the projection against its plain formula."""

import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL
from tessera.functions.geometry import EPSG_3347, project
from tessera.operators.bikeways import connected_lines, cycling_network_components, nearest_lines, school_bikeway_access, steps_for


def distance(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    length = dx * dx + dy * dy
    t = min(1, max(0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / length)) if length else 0
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def test_every_line_measured(spark):
    rng = random.Random(3)
    points = [(i, (rng.uniform(-9e4, 9e4), rng.uniform(-9e4, 9e4))) for i in range(60)] + [(60, (6e6, -2e6)), (61, (0.0, 0.0))]
    lines = []
    for i in range(120):
        a, reach = (rng.uniform(-1e5, 1e5), rng.uniform(-1e5, 1e5)), rng.choice([0, 50, 3_000, 60_000])
        lines.append((i // 2, "ab"[i % 3 == 0], a, (a[0] + rng.uniform(-reach, reach), a[1] + rng.uniform(-reach, reach))))
    lines += [(200 + i, "b", (10.0, -5.0), (10.0, 5.0)) for i in (1, 0)]
    got = nearest_lines(
        spark, spark.createDataFrame(points, "id long, p struct<x: double, y: double>"),
        spark.createDataFrame([(f, k, (a, b)) for f, k, a, b in lines],
                              "fid long, kind string, s struct<a: struct<x: double, y: double>, b: struct<x: double, y: double>>"),
        ["a", "b", "none"])
    found = {(r.id, r.kind): (r.fid, r.distance) for r in got.collect()}
    assert len(found) == 2 * len(points)
    for (i, kind), (fid, metres) in found.items():
        best = min((distance(points[i][1], a, b), f) for f, k, a, b in lines if k == kind)
        assert fid == best[1] and metres == pytest.approx(best[0], abs=1e-6)


def test_cells_are_smaller_where_lines_are_dense(spark):
    """3,000 lines of 5 m within one square kilometre, and the same lines spread over 100 km."""
    rng = random.Random(5)
    places = [(rng.random(), rng.random()) for _ in range(3000)]

    def lines(width):
        return [(i, "a", ((x * width, y * width), (x * width + 3, y * width + 4))) for i, (x, y) in enumerate(places)]

    shape = "fid long, kind string, s struct<a: struct<x: double, y: double>, b: struct<x: double, y: double>>"
    dense = spark.createDataFrame(lines(1000), shape)
    assert steps_for(dense) > steps_for(spark.createDataFrame(lines(100_000), shape))
    points = [(i, (rng.uniform(-200, 1200), rng.uniform(-200, 1200))) for i in range(20)]
    got = nearest_lines(spark, spark.createDataFrame(points, "id long, p struct<x: double, y: double>"), dense, ["a"])
    found = {r.id: r.fid for r in got.collect()}
    assert found == {i: min((distance(p, *s), f) for f, _, s in lines(1000))[1] for i, p in points}


def test_projection(spark):
    places = [(-71.2, 46.8), (-73.6, 45.5), (-79.7, 62.5), (-91.8666666, 63.390675)]
    got = spark.createDataFrame(places, "lon double, lat double").select("lon", "lat", project(F.col("lon"), F.col("lat"), EPSG_3347).alias("p"))
    for r in got.collect():
        assert (r.p.x, r.p.y) == pytest.approx(EPSG_3347.forward(r.lon, r.lat), abs=1e-6)


def test_schools(spark):
    got = school_bikeway_access(spark, SMALL)
    assert got.columns == ["index", "comfort", "fid", "distance_m"]
    assert got.groupBy("index").count().select("count").distinct().count() == 1


def pieces(ends):
    """Features grouped by comparing every end with every other."""
    group = {f: f for f, _, _ in ends}
    for f, x, y in ends:
        for g, u, v in ends:
            if group[f] != group[g] and math.hypot(x - u, y - v) <= 1:
                old, new = group[f], group[g]
                group = {k: new if n == old else n for k, n in group.items()}
    return {frozenset(k for k in group if group[k] == n) for n in set(group.values())}


def test_connected_lines(spark):
    rng = random.Random(8)
    ends = [(i // 2, rng.uniform(-12, 12), rng.uniform(-12, 12)) for i in range(120)]
    ends += [(100, 50.0, 50.0), (101, 51.0, 50.0), (102, 52.0001, 50.0), (103, 50.0, 49.0)] + [(200 + i, 80.0, 80.0) for i in range(20)]
    found = {}
    for r in connected_lines(spark, spark.createDataFrame(ends, "fid long, x double, y double")).collect():
        found.setdefault(r.component, set()).add(r.fid)
    assert {frozenset(v) for v in found.values()} == pieces(ends)


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_pieces_of_the_network(spark, folder):
    rows = cycling_network_components(spark, folder).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.component, []).append(r)
    assert len({r.fid for r in rows}) == len(rows) > 0
    assert all(name == min(r.fid for r in g) and {r["size"] for r in g} == {len(g)} for name, g in groups.items())
