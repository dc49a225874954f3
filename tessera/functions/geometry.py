"""Reprojection, centroid and WKT of the working geometry, as Spark expressions.

All three are whole-column transforms built from higher-order functions
(``transform``, ``aggregate``, ``zip_with``), so they run inside the JVM with
no Python worker and no shuffle.

Reprojection supports the inverse Lambert conformal conic projection with two
standard parallels (Snyder, *Map Projections: A Working Manual*, USGS
Professional Paper 1395, chapter 15), the inverse transverse Mercator projection
(Krüger's series in the third flattening, to the fourth power), Web Mercator, and identity for EPSG:4326
and 4269 (NAD83 is treated as WGS84).  Other CRS ids are unsupported: callers
get NULL coordinates and a warning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LambertConic:
    """Lambert conformal conic, two standard parallels, on an ellipsoid (degrees, metres)."""

    a: float
    inv_f: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float
    false_northing: float

    @property
    def e(self) -> float:
        f = 1 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - (self.e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        return math.tan(math.pi / 4 - phi / 2) / (
            ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2))

    @property
    def constants(self) -> tuple[float, float, float]:
        """(n, aF, rho0) of the projection."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = math.log(m1 / m2) / math.log(t1 / t2)
        a_f = self.a * m1 / (n * t1 ** n)
        return n, a_f, a_f * t0 ** n

    def forward(self, lon: float, lat: float) -> tuple[float, float]:
        """Projected (x, y) of a point in degrees; used to check the inverse."""
        n, a_f, rho0 = self.constants
        rho = a_f * self._t(math.radians(lat)) ** n
        theta = n * math.radians(lon - self.lon0)
        return (self.false_easting + rho * math.sin(theta),
                self.false_northing + rho0 - rho * math.cos(theta))


# Statistics Canada Lambert (EPSG:3347): GRS80 ellipsoid, standard parallels 49 and 77 N,
# origin 63.390675 N 91 52' W, false easting 6,200,000 m, false northing 3,000,000 m.
EPSG_3347 = LambertConic(a=6378137.0, inv_f=298.257222101, lat1=49.0, lat2=77.0,
                         lat0=63.390675, lon0=-(91 + 52 / 60), false_easting=6200000.0,
                         false_northing=3000000.0)

# Quebec Lambert (EPSG:32198): GRS80 ellipsoid, standard parallels 60 and 46 N, origin 44 N 68 30' W.
EPSG_32198 = LambertConic(a=6378137.0, inv_f=298.257222101, lat1=60.0, lat2=46.0, lat0=44.0, lon0=-68.5,
                          false_easting=0.0, false_northing=0.0)


@dataclass(frozen=True)
class TransverseMercator:
    """Transverse Mercator from the equator, on an ellipsoid (degrees, metres)."""

    a: float
    inv_f: float
    lon0: float
    scale: float
    false_easting: float


# UTM zone 18 N on the WGS84 ellipsoid, and MTM zone 8 on GRS80.
EPSG_32618 = TransverseMercator(a=6378137.0, inv_f=298.257223563, lon0=-75.0, scale=0.9996, false_easting=500000.0)
EPSG_2950 = TransverseMercator(a=6378137.0, inv_f=298.257222101, lon0=-73.5, scale=0.9999, false_easting=304800.0)

LAMBERT = {3347: EPSG_3347, 32198: EPSG_32198}
TRANSVERSE = {32618: EPSG_32618, 2950: EPSG_2950}
GEOGRAPHIC = (4326, 4269)
WEB_MERCATOR = (3857, 900913)
WEB_MERCATOR_R = 6378137.0


def supported_crs(srid: int | None) -> bool:
    """True when vertices of ``srid`` can be converted to WGS84 (0 / None: left as is)."""
    return srid in (None, 0) or srid in LAMBERT or srid in TRANSVERSE or srid in GEOGRAPHIC or srid in WEB_MERCATOR


def project(lon: Column, lat: Column, p: LambertConic) -> Column:
    """Projected ``struct<x, y>`` in metres of a point in degrees."""
    n, a_f, rho0 = p.constants
    phi, theta = F.radians(lat), F.lit(n) * F.radians(lon - F.lit(p.lon0))
    s = F.lit(p.e) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - s) / (1 + s), F.lit(p.e / 2))
    rho = F.lit(a_f) * F.pow(t, F.lit(n))
    return F.struct((F.lit(p.false_easting) + rho * F.sin(theta)).alias("x"),
                    (F.lit(p.false_northing + rho0) - rho * F.cos(theta)).alias("y"))


def _lambert_inverse(p: LambertConic, v: Column) -> Column:
    """The vertex ``v`` in degrees."""
    x, y = v["x"], v["y"]
    n, a_f, rho0 = p.constants
    e2 = 1 - (1 - 1 / p.inv_f) ** 2
    e4, e6, e8 = e2 ** 2, e2 ** 3, e2 ** 4
    dx = x - F.lit(p.false_easting)
    dy = F.lit(rho0) - (y - F.lit(p.false_northing))
    sign = 1.0 if n > 0 else -1.0
    rho = F.lit(sign) * F.sqrt(dx * dx + dy * dy)
    t = F.pow(rho / F.lit(a_f), F.lit(1 / n))
    chi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t)
    series = (e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360,
              7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520,
              7 * e6 / 120 + 81 * e8 / 1120,
              4279 * e8 / 161280)
    theta = F.atan2(F.lit(sign) * dx, F.lit(sign) * dy)
    lam = F.lit(math.radians(p.lon0)) + theta / F.lit(n)

    def latitude(c: Column) -> Column:
        phi = c
        for k, factor in enumerate(series, 1):
            phi = phi + F.lit(factor) * F.sin(F.lit(2.0 * k) * c)
        return F.degrees(phi)

    return _let(chi, lambda c: F.struct(F.degrees(lam).alias("x"), latitude(c).alias("y"), v["z"].alias("z")))


def _transverse_inverse(p: TransverseMercator, v: Column) -> Column:
    """The vertex ``v`` in degrees."""
    f = 1 / p.inv_f
    n = f / (2 - f)
    radius = p.scale * p.a / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    to_sphere = (n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360, n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
                 17 * n ** 3 / 480 - 37 * n ** 4 / 840, 4397 * n ** 4 / 161280)
    to_latitude = (2 * n - 2 * n ** 2 / 3 - 2 * n ** 3 + 116 * n ** 4 / 45, 7 * n ** 2 / 3 - 8 * n ** 3 / 5 - 227 * n ** 4 / 45,
                   56 * n ** 3 / 15 - 136 * n ** 4 / 35, 4279 * n ** 4 / 630)

    def spherical(c: Column) -> Column:
        up, across = c["up"], c["across"]
        for k, factor in enumerate(to_sphere, 1):
            up = up - F.lit(factor) * F.sin(F.lit(2.0 * k) * c["up"]) * F.cosh(F.lit(2.0 * k) * c["across"])
            across = across - F.lit(factor) * F.cos(F.lit(2.0 * k) * c["up"]) * F.sinh(F.lit(2.0 * k) * c["across"])
        return F.struct(up.alias("up"), across.alias("across"))

    def angles(c: Column) -> Column:
        return F.struct(F.asin(F.sin(c["up"]) / F.cosh(c["across"])).alias("chi"),
                        F.atan2(F.sinh(c["across"]), F.cos(c["up"])).alias("lam"))

    def degrees(c: Column) -> Column:
        latitude = c["chi"]
        for k, factor in enumerate(to_latitude, 1):
            latitude = latitude + F.lit(factor) * F.sin(F.lit(2.0 * k) * c["chi"])
        return F.struct((F.lit(p.lon0) + F.degrees(c["lam"])).alias("x"), F.degrees(latitude).alias("y"), v["z"].alias("z"))

    start = F.struct((v["y"] / F.lit(radius)).alias("up"), ((v["x"] - F.lit(p.false_easting)) / F.lit(radius)).alias("across"))
    return _let(start, lambda s: _let(spherical(s), lambda c: _let(angles(c), degrees)))


def _mercator_inverse(v: Column) -> Column:
    """The vertex ``v`` in degrees."""
    lon = F.degrees(v["x"] / F.lit(WEB_MERCATOR_R))
    lat = F.degrees(F.lit(math.pi / 2) - F.lit(2.0) * F.atan(F.exp(-v["y"] / F.lit(WEB_MERCATOR_R))))
    return F.struct(lon.alias("x"), lat.alias("y"), v["z"].alias("z"))


def map_vertices(geom: Column, fn, srid: int) -> Column:
    """Apply ``fn(vertex) -> vertex`` to every vertex, now in CRS ``srid``.

    Structs are built field by field: ``withField`` would copy the whole
    conversion into the plan once per field.
    """
    from ..sources.gpkg import GEOMETRY_TYPE, PART

    def rebuilt(value: Column, fields: list[str], **new: Column) -> Column:
        return F.struct(*[new.get(name, value[name]).alias(name) for name in fields])

    parts = F.transform(geom["parts"], lambda p: rebuilt(
        p, PART.names, rings=F.transform(p["rings"], lambda r: F.transform(r, fn))))
    return F.when(geom.isNotNull(), rebuilt(geom, GEOMETRY_TYPE.names, parts=parts, srid=F.lit(srid)))


def to_wgs84(geom: Column, srid: int | None) -> Column:
    """Geometry with every vertex in WGS84 degrees; Z unchanged.

    ``srid`` is the layer's CRS (from its metadata): 0 or None leaves vertices
    as they are, an unsupported CRS gives NULL.
    """
    if srid in (None, 0) or srid in GEOGRAPHIC:
        return geom
    if srid in LAMBERT:
        return map_vertices(geom, lambda v: _lambert_inverse(LAMBERT[srid], v), 4326)
    if srid in TRANSVERSE:
        return map_vertices(geom, lambda v: _transverse_inverse(TRANSVERSE[srid], v), 4326)
    if srid in WEB_MERCATOR:
        return map_vertices(geom, _mercator_inverse, 4326)
    return F.lit(None).cast(geom_type_ddl())


def geom_type_ddl() -> str:
    from ..sources.gpkg import GEOMETRY_TYPE
    return GEOMETRY_TYPE.simpleString()


def _let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` computed once and bound to ``v``.

    Spark has no let-binding inside an expression, and a Column used twice is
    evaluated twice (higher-order functions get no common-subexpression
    elimination).  A one-element ``transform`` binds the value as a lambda
    variable, so nested helpers stay linear in size and cost.
    """
    return F.transform(F.array(value), body)[0]


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, b: a + b)


def _segments(pts: Column) -> Column:
    """Consecutive vertex pairs of a ring as an array of (a, b) structs."""
    n = F.size(pts)
    return F.when(n >= 2, F.arrays_zip(F.slice(pts, 1, n - 1).alias("a"),
                                       F.slice(pts, 2, n - 1).alias("b")))


_XY = "struct<x:double,y:double>"
_SEGS = f"array<struct<a:{_XY},b:{_XY}>>"


def ring_segments(geom: Column) -> Column:
    """Segments ``struct<a, b>`` of all rings and lines of a geometry, as an array."""
    rings = F.flatten(F.transform(geom["parts"], lambda p: p["rings"]))
    flat = F.transform(rings, lambda r: F.transform(r, lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y"))))
    return F.flatten(F.transform(flat, lambda r: F.coalesce(_segments(r), F.array().cast(_SEGS))))


def _polygon_centroid(rings: Column) -> Column:
    """``struct<a, x, y>``: total area and area centroid of shifted rings (shell first)."""
    def signed(r):
        return _let(F.coalesce(_segments(r["pts"]), F.array().cast(_SEGS)), lambda segs: _let(
            F.transform(segs, lambda s: F.struct(
                (s["a"]["x"] * s["b"]["y"] - s["b"]["x"] * s["a"]["y"]).alias("c"),
                (s["a"]["x"] + s["b"]["x"]).alias("sx"),
                (s["a"]["y"] + s["b"]["y"]).alias("sy"))),
            lambda terms: _let(_sum(F.transform(terms, lambda t: t["c"])) / F.lit(2.0),
                               lambda area: _let(
                F.signum(area) * F.when(r["shell"], F.lit(1.0)).otherwise(F.lit(-1.0)),
                lambda sign: F.struct(
                    (sign * area).alias("a"),
                    (sign * _sum(F.transform(terms, lambda t: t["sx"] * t["c"])) / F.lit(6.0))
                    .alias("mx"),
                    (sign * _sum(F.transform(terms, lambda t: t["sy"] * t["c"])) / F.lit(6.0))
                    .alias("my"))))))

    return _let(F.transform(rings, signed), lambda poly: _let(
        _sum(F.transform(poly, lambda t: t["a"])), lambda area: F.struct(
            area.alias("a"),
            F.try_divide(_sum(F.transform(poly, lambda t: t["mx"])), area).alias("x"),
            F.try_divide(_sum(F.transform(poly, lambda t: t["my"])), area).alias("y"))))


def _line_centroid(rings: Column) -> Column:
    """``struct<a, x, y>``: total length and length-weighted midpoint of shifted rings."""
    segs = F.flatten(F.transform(rings, lambda r: F.coalesce(
        _segments(r["pts"]), F.array().cast(_SEGS))))
    weighted = F.transform(segs, lambda s: F.struct(
        F.sqrt(F.pow(s["b"]["x"] - s["a"]["x"], 2) + F.pow(s["b"]["y"] - s["a"]["y"], 2))
        .alias("w"),
        ((s["a"]["x"] + s["b"]["x"]) / 2).alias("mx"),
        ((s["a"]["y"] + s["b"]["y"]) / 2).alias("my")))
    return _let(weighted, lambda ws: _let(
        _sum(F.transform(ws, lambda t: t["w"])), lambda length: F.struct(
            length.alias("a"),
            F.try_divide(_sum(F.transform(ws, lambda t: t["w"] * t["mx"])), length).alias("x"),
            F.try_divide(_sum(F.transform(ws, lambda t: t["w"] * t["my"])), length).alias("y"))))


def _point_centroid(rings: Column) -> Column:
    """``struct<x, y>``: mean of all shifted vertices."""
    return _let(F.flatten(F.transform(rings, lambda r: r["pts"])), lambda verts: F.struct(
        F.try_divide(_sum(F.transform(verts, lambda v: v["x"])), F.size(verts)).alias("x"),
        F.try_divide(_sum(F.transform(verts, lambda v: v["y"])), F.size(verts)).alias("y")))


def centroid(geom: Column) -> Column:
    """Planar centroid ``struct<x, y>`` of a geometry; NULL when NULL or empty.

    Only parts of the highest dimension count.  Polygons are weighted by area
    (shoelace sum, each ring's sign set so the shell adds and holes subtract
    whatever their winding); with zero total area the rings are treated as
    lines.  Lines are weighted by segment length; with zero total length the
    vertices are averaged.  Coordinates are shifted to the first vertex before
    summing, so small polygons far from the origin keep their precision.
    Every intermediate is bound once, so the cost is linear in the vertices.
    """
    rings = F.flatten(F.transform(geom["parts"], lambda p: F.transform(
        p["rings"], lambda r, i: F.struct(p["dim"].alias("dim"), (i == 0).alias("shell"),
                                          F.transform(r, lambda v: F.struct(
                                              v["x"].alias("x"), v["y"].alias("y")))
                                          .alias("pts")))))
    live = F.filter(rings, lambda r: F.size(r["pts"]) > 0)

    def with_live(lv):
        return _let(F.array_max(F.transform(lv, lambda r: r["dim"])), lambda top: _let(
            F.filter(lv, lambda r: r["dim"] == top), lambda used: _let(
                used[0]["pts"][0], lambda o: _let(
                    F.transform(used, lambda r: r.withField("pts", F.transform(
                        r["pts"], lambda v: F.struct((v["x"] - o["x"]).alias("x"),
                                                     (v["y"] - o["y"]).alias("y"))))),
                    lambda sh: shifted(top, o, sh)))))

    def shifted(top, o, sh):
        def moved(c):
            return F.struct((c["x"] + o["x"]).alias("x"), (c["y"] + o["y"]).alias("y"))
        line = _line_centroid(sh)
        return _let(F.when(top == 2, _polygon_centroid(sh)), lambda pc: _let(
            F.when(top >= 1, line), lambda lc: F.when((top == 2) & (pc["a"] != 0), moved(pc))
            .when((top >= 1) & (lc["a"] != 0), moved(lc))
            .otherwise(moved(_point_centroid(sh)))))

    return F.when(geom.isNotNull() & (F.size(live) > 0), _let(live, with_live)) \
        .cast(_XY)


def _num(c: Column) -> Column:
    """Plain decimal text of a double: no exponent, no trailing zeros."""
    s = c.cast("decimal(38,18)").cast("string")
    s = F.regexp_replace(s, r"(\.[0-9]*[1-9])0+$", "$1")
    return F.regexp_replace(s, r"\.0+$", "")


_PART_KIND = {0: "POINT", 1: "LINESTRING", 2: "POLYGON"}


def to_wkt(geom: Column) -> Column:
    """OGC WKT of a geometry, vertices in stored order; NULL when NULL or empty."""
    has_z = geom["has_z"]

    def vertex(v):
        return F.when(has_z, F.concat_ws(" ", _num(v["x"]), _num(v["y"]), _num(v["z"]))) \
            .otherwise(F.concat_ws(" ", _num(v["x"]), _num(v["y"])))

    def ring(r):
        return F.concat(F.lit("("), F.array_join(F.transform(r, vertex), ", "), F.lit(")"))

    def body(p):
        return F.when(p["dim"] == 2, F.concat(
            F.lit("("), F.array_join(F.transform(p["rings"], ring), ", "), F.lit(")"))) \
            .otherwise(ring(p["rings"][0]))

    z = F.when(has_z, F.lit(" Z")).otherwise(F.lit(""))
    kind = geom["kind"]
    live_parts = F.filter(geom["parts"], lambda p: F.exists(p["rings"], lambda r: F.size(r) > 0))

    def part_kind(p):
        return F.when(p["dim"] == 0, "POINT").when(p["dim"] == 1, "LINESTRING").otherwise("POLYGON")

    single = F.concat(kind, z, F.lit(" "), body(geom["parts"][0]))
    multi = F.concat(kind, z, F.lit(" ("),
                     F.array_join(F.transform(live_parts, body), ", "), F.lit(")"))
    coll = F.concat(kind, z, F.lit(" ("), F.array_join(F.transform(
        live_parts, lambda p: F.concat(part_kind(p), z, F.lit(" "), body(p))), ", "), F.lit(")"))
    return (F.when(geom.isNull() | geom["is_empty"], F.lit(None).cast("string"))
            .when(kind.isin("POINT", "LINESTRING", "POLYGON"), single)
            .when(kind == "GEOMETRYCOLLECTION", coll)
            .otherwise(multi))


def bounds(geom: Column) -> Column:
    """``struct<min_x, min_y, max_x, max_y>`` over all vertices; NULL when none."""
    verts = F.flatten(F.flatten(F.transform(geom["parts"], lambda p: p["rings"])))

    def box(vs):
        xs = F.transform(vs, lambda v: v["x"])
        ys = F.transform(vs, lambda v: v["y"])
        return F.when(F.size(vs) > 0, F.struct(
            F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
            F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y")))
    return F.when(geom.isNotNull(), _let(verts, box))


def to_wgs84_by(geom: Column, srid: Column) -> Column:
    """``to_wgs84`` with the CRS id held in a column (one layer's id per row).

    0 or NULL leaves vertices as they are; an unsupported id gives NULL.
    """
    out = F.when(srid.isNull() | (srid == 0) | srid.isin(*GEOGRAPHIC), geom)
    for code in (*LAMBERT, *TRANSVERSE):
        out = out.when(srid == code, to_wgs84(geom, code))
    out = out.when(srid.isin(*WEB_MERCATOR), to_wgs84(geom, WEB_MERCATOR[0]))
    return out
