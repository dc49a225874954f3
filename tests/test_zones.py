"""Counts of points in polygons against a test of every point with every polygon."""

import random
import struct
from fractions import Fraction

from conftest import SMALL
from tessera.operators.zones import count_inside, zone_point_coverage
from tessera.sources.gpkg import decode_geometry


def polygon_blob(rings):
    body = b"".join(struct.pack("<I", len(r)) + b"".join(struct.pack("<2d", *p) for p in r) for r in rings)
    return bytearray(b"GP\0\1" + struct.pack("<i", 0) + struct.pack("<BII", 1, 3, len(rings)) + body)


def inside(rings, x, y):
    odd = False
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            ax, ay, bx, by = map(Fraction, (ax, ay, bx, by))
            cross = (bx - ax) * (Fraction(y) - ay) - (by - ay) * (Fraction(x) - ax)
            if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return True
            if (ay > y) != (by > y) and x < ax + (bx - ax) * (Fraction(y) - ay) / (by - ay):
                odd = not odd
    return odd


def test_every_point_with_every_polygon(spark):
    square = [(0.0, 0.0), (8.0, 0.0), (8.0, 8.0), (0.0, 8.0), (0.0, 0.0)]
    hole = [(2.0, 2.0), (2.0, 5.0), (5.0, 5.0), (5.0, 2.0), (2.0, 2.0)]
    star = [(-3.0, -3.0), (1.0, 9.0), (5.0, -3.0), (-4.0, 4.0), (6.5, 3.5), (-3.0, -3.0)]
    tiny = [(1.5, 1.5), (1.500001, 1.5), (1.5, 1.500001), (1.5, 1.5)]
    wedge = [(-170.0, -60.0), (175.0, 80.0), (-20.0, 85.0), (-170.0, -60.0)]
    shapes = {1: [square, hole], 2: [star[:3] + star[:1]], 3: [tiny], 4: [wedge], 5: [square[::-1]],
              6: [[(100.0, 0.0), (101.0, 0.0), (101.0, 1.0), (100.0, 0.0)]]}
    rng = random.Random(5)
    points = [(rng.randint(-6, 18) / 2, rng.randint(-6, 18) / 2) for _ in range(300)]
    points += [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(200)] + [(1.5, 1.5)] * 7
    polygons = spark.createDataFrame([(k, polygon_blob(v)) for k, v in shapes.items()], "fid long, geom binary")
    got = count_inside(spark, polygons.select("fid", decode_geometry("geom").alias("g")), "fid",
                       spark.createDataFrame([(x, y, 1) for x, y in points], "x double, y double, n int"), ["n"])
    assert {r.fid: r.n for r in got.collect()} == {k: sum(inside(v, *p) for p in points) for k, v in shapes.items()}


def test_one_row_per_zone(spark):
    got = zone_point_coverage(spark, SMALL)
    assert got.columns == ["fid", "facilities", "stops"]
    assert got.count() == got.select("fid").distinct().count() > 0
