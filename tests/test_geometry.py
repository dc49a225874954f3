"""GeoPackage blob decoding, reprojection, centroid, WKT and the layer jobs.

Blobs here are built by the test from made-up coordinates, in both byte
orders, with and without envelopes, Z, holes and empty flags.
"""

import math
import struct

import pytest
from pyspark.sql import functions as F
from tessera.functions.geometry import EPSG_3347, centroid, to_wgs84, to_wkt
from tessera.sources.gpkg import GEOMETRY_TYPE, decode_blob, decode_geometry, vertex_count


def _wkb(kind: int, body: bytes, bo: str) -> bytes:
    return (b"\x01" if bo == "<" else b"\x00") + struct.pack(bo + "I", kind) + body


def _pts(bo: str, pts) -> bytes:
    return b"".join(struct.pack(bo + "d" * len(p), *p) for p in pts)


def point(x, y, bo="<", z=None):
    if z is None:
        return _wkb(1, _pts(bo, [(x, y)]), bo)
    return _wkb(1001, _pts(bo, [(x, y, z)]), bo)


def line(pts, bo="<"):
    return _wkb(2, struct.pack(bo + "I", len(pts)) + _pts(bo, pts), bo)


def polygon(rings, bo="<"):
    body = struct.pack(bo + "I", len(rings))
    for r in rings:
        body += struct.pack(bo + "I", len(r)) + _pts(bo, r)
    return _wkb(3, body, bo)


def multi(kind, members, bo="<"):
    return _wkb(kind, struct.pack(bo + "I", len(members)) + b"".join(members), bo)


def gpkg(wkb: bytes, srid=3347, header_bo="<", envelope=0, empty=False):
    flags = (1 if header_bo == "<" else 0) | (envelope << 1) | (0x10 if empty else 0)
    env = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}[envelope]
    return b"GP\x00" + bytes([flags]) + struct.pack(header_bo + "i", srid) + b"\x00" * env + wkb


SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
HOLE = [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)]


def test_decode_point_both_orders():
    for hbo in "<>":
        for bo in "<>":
            g = decode_blob(gpkg(point(1.5, -2.0, bo), header_bo=hbo, envelope=1))
            assert g["kind"] == "POINT" and g["srid"] == 3347 and not g["is_empty"]
            assert g["big_endian"] == (hbo == ">")
            assert g["parts"][0]["rings"][0][0]["x"] == 1.5


def test_decode_polygon_with_hole_and_z():
    g = decode_blob(gpkg(polygon([SQUARE, HOLE], ">"), envelope=2))
    assert g["kind"] == "POLYGON" and len(g["parts"][0]["rings"]) == 2
    gz = decode_blob(gpkg(point(1, 2, z=3)))
    assert gz["has_z"] and gz["parts"][0]["rings"][0][0]["z"] == 3


def test_decode_empty_and_null():
    assert decode_blob(None) is None
    g = decode_blob(gpkg(point(float("nan"), float("nan")), empty=True))
    assert g["is_empty"]
    g2 = decode_blob(gpkg(line([])))
    assert g2["is_empty"]


def test_lambert_inverse_round_trip(spark):
    pts = [(-73.57, 45.50), (-71.2, 46.8), (-64.6, 48.8), (-79.3, 45.1), (-91.8, 63.4)]
    rows = [(gpkg(point(*EPSG_3347.forward(lon, lat))), lon, lat) for lon, lat in pts]
    df = spark.createDataFrame(rows, "geom binary, lon double, lat double")
    w = to_wgs84(decode_geometry("geom"), 3347)
    out = df.select("lon", "lat", w["parts"][0]["rings"][0][0].alias("v")).collect()
    for r in out:
        assert math.isclose(r["v"]["x"], r["lon"], abs_tol=1e-9)
        assert math.isclose(r["v"]["y"], r["lat"], abs_tol=1e-9)


def _brute_centroid(g):
    """Reference centroid in plain Python over the decoded dict."""
    rings = [(p["dim"], i == 0, [(v["x"], v["y"]) for v in r])
             for p in g["parts"] for i, r in enumerate(p["rings"]) if r]
    top = max(d for d, _, _ in rings)
    used = [(s, r) for d, s, r in rings if d == top]
    if top == 2:
        a = mx = my = 0.0
        for shell, r in used:
            ra = sum(r[i][0] * r[i + 1][1] - r[i + 1][0] * r[i][1] for i in range(len(r) - 1)) / 2
            rx = sum((r[i][0] + r[i + 1][0]) * (r[i][0] * r[i + 1][1] - r[i + 1][0] * r[i][1])
                     for i in range(len(r) - 1)) / 6
            ry = sum((r[i][1] + r[i + 1][1]) * (r[i][0] * r[i + 1][1] - r[i + 1][0] * r[i][1])
                     for i in range(len(r) - 1)) / 6
            sign = math.copysign(1, ra) * (1 if shell else -1) if ra else 0
            a, mx, my = a + sign * ra, mx + sign * rx, my + sign * ry
        if a:
            return mx / a, my / a
    if top >= 1:
        L = sx = sy = 0.0
        for _, r in used:
            for i in range(len(r) - 1):
                d = math.dist(r[i], r[i + 1])
                L, sx, sy = L + d, sx + d * (r[i][0] + r[i + 1][0]) / 2, sy + d * (r[i][1] + r[i + 1][1]) / 2
        if L:
            return sx / L, sy / L
    pts = [v for _, r in used for v in r]
    return sum(p[0] for p in pts) / len(pts), sum(p[1] for p in pts) / len(pts)


CENTROID_CASES = [
    gpkg(polygon([SQUARE, HOLE])),
    gpkg(polygon([SQUARE[::-1], HOLE[::-1]], ">")),
    gpkg(multi(6, [polygon([SQUARE]), polygon([[(10, 10), (12, 10), (12, 12), (10, 10)]])])),
    gpkg(line([(0, 0), (3, 0), (3, 4)])),
    gpkg(multi(5, [line([(0, 0), (1, 0)]), line([(5, 5), (5, 9)], ">")])),
    gpkg(multi(4, [point(1, 1), point(3, 5, ">")])),
    gpkg(polygon([[(0, 0), (1, 1), (2, 2), (0, 0)]])),
    gpkg(line([(2, 2), (2, 2)])),
    gpkg(multi(7, [point(100, 100), line([(0, 0), (2, 0)])])),
]


def test_centroid_matches_brute_force(spark):
    df = spark.createDataFrame([(b,) for b in CENTROID_CASES], "geom binary")
    got = df.select(decode_geometry("geom").alias("g")).select(
        centroid(F.col("g")).alias("c")).collect()
    for blob, r in zip(CENTROID_CASES, got):
        ex, ey = _brute_centroid(decode_blob(blob))
        assert math.isclose(r["c"]["x"], ex, abs_tol=1e-9), (r, ex, ey)
        assert math.isclose(r["c"]["y"], ey, abs_tol=1e-9), (r, ex, ey)


def test_wkt_forms(spark):
    blobs = [gpkg(point(1, 2)), gpkg(point(1, 2, z=3)), gpkg(polygon([SQUARE, HOLE])),
             gpkg(multi(5, [line([(0, 0), (1.25, 0)]), line([(5, 5), (5, 9)])])),
             gpkg(multi(7, [point(1, 1), line([(0, 0), (2, 0)])])), None,
             gpkg(point(float("nan"), float("nan")), empty=True)]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, geom binary")
    dec = df.orderBy("i").select(decode_geometry("geom").alias("g"))
    got = [r["w"] for r in dec.select(to_wkt(F.col("g")).alias("w")).collect()]
    assert got[0] == "POINT (1 2)"
    assert got[1] == "POINT Z (1 2 3)"
    assert got[2] == "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 2, 2 2, 2 1, 1 1))"
    assert got[3] == "MULTILINESTRING ((0 0, 1.25 0), (5 5, 5 9))"
    assert got[4] == "GEOMETRYCOLLECTION (POINT (1 1), LINESTRING (0 0, 2 0))"
    assert got[5] is None and got[6] is None


def test_vertex_count_includes_closures(spark):
    df = spark.createDataFrame([(gpkg(polygon([SQUARE, HOLE])),)], "geom binary")
    dec = df.select(decode_geometry("geom").alias("g"))
    assert dec.select(vertex_count(F.col("g"))).collect()[0][0] == 10


def test_geometry_type_round_trips_through_arrow(spark):
    df = spark.createDataFrame([(gpkg(polygon([SQUARE, HOLE])),)], "geom binary")
    g = df.select(decode_geometry("geom").alias("g")).schema["g"].dataType
    assert g == GEOMETRY_TYPE
