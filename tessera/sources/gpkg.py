"""GeoPackage geometry blobs and files.

A GeoPackage stores each feature's geometry as a blob: the bytes ``GP``, a
version byte, a flags byte, a 4-byte srs id, an optional envelope, then
standard WKB.  Flag bit 0 is the header's byte order (1 little-endian), bits
1-3 select an envelope of 0, 32, 48, 48 or 64 bytes, bit 4 marks an empty
geometry.  Every nested WKB geometry carries its own byte order.  WKB types
1-7 add 1000 for Z, 2000 for M and 3000 for both; Z is kept and M dropped.

``decode_geometry`` turns a blob column into the working geometry struct (see
``GEOMETRY_TYPE``) with an Arrow-batched pandas UDF: Spark has no expression
that reads an IEEE double out of bytes, so this one step runs in Python, one
batch of rows at a time, with coordinate blocks read by ``numpy``.  Everything
after it (reprojection, centroid, WKT) is Spark expressions.

``read_gpkg`` reads feature rows of real ``.gpkg`` files with a Python data
source: each file is split into rowid ranges that executors read
independently from the shared file (opened read-only and immutable), so one
large layer is read by many tasks.
"""

from __future__ import annotations

import sqlite3
import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
                       T.StructField("z", T.DoubleType())])
PART = T.StructType([T.StructField("dim", T.IntegerType()),
                     T.StructField("rings", T.ArrayType(T.ArrayType(VERTEX)))])
# Working geometry: a point part has one ring of one vertex, a line part one
# ring, a polygon part its shell then its holes; multi-geometries and flat
# collections have several parts.
GEOMETRY_TYPE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("srid", T.IntegerType()),
    T.StructField("is_empty", T.BooleanType()),
    T.StructField("has_z", T.BooleanType()),
    T.StructField("big_endian", T.BooleanType()),
    T.StructField("parts", T.ArrayType(PART)),
])

# WKB geometry type codes and their names.
KINDS = {1: "POINT", 2: "LINESTRING", 3: "POLYGON", 4: "MULTIPOINT", 5: "MULTILINESTRING",
         6: "MULTIPOLYGON", 7: "GEOMETRYCOLLECTION"}
# Envelope size in bytes for the envelope code in flag bits 1-3.
ENVELOPE_BYTES = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}


class _Reader:
    __slots__ = ("buf", "pos")

    def __init__(self, buf: bytes, pos: int) -> None:
        self.buf, self.pos = buf, pos

    def order(self) -> str:
        b = self.buf[self.pos]
        self.pos += 1
        return "<" if b == 1 else ">"

    def uint(self, bo: str) -> int:
        (v,) = struct.unpack_from(bo + "I", self.buf, self.pos)
        self.pos += 4
        return v

    def coords(self, bo: str, n: int, dims: int) -> np.ndarray:
        arr = np.frombuffer(self.buf, dtype=np.dtype(bo + "f8"), count=n * dims, offset=self.pos)
        self.pos += 8 * n * dims
        return arr.reshape(n, dims)


def _type_info(code: int) -> tuple[int, bool, bool]:
    ewkb_z, ewkb_m = bool(code & 0x80000000), bool(code & 0x40000000)
    code &= 0x0FFFFFFF
    base, mod = code % 1000, code // 1000
    return base, mod in (1, 3) or ewkb_z, mod in (2, 3) or ewkb_m


def _ring(arr: np.ndarray, has_z: bool) -> list[dict]:
    keep = ~np.isnan(arr[:, 0]) if len(arr) else np.zeros(0, bool)
    arr = arr[keep]
    zs = arr[:, 2].tolist() if has_z else [None] * len(arr)
    return [{"x": x, "y": y, "z": z} for x, y, z in zip(arr[:, 0].tolist(), arr[:, 1].tolist(), zs)]


def _geometry(r: _Reader, parts: list, top: bool) -> tuple[str, bool]:
    bo = r.order()
    base, has_z, has_m = _type_info(r.uint(bo))
    dims = 2 + has_z + has_m
    if base not in KINDS:
        raise ValueError(f"unsupported WKB geometry type {base}")

    def take(n: int) -> np.ndarray:
        a = r.coords(bo, n, dims)
        return a[:, :3] if has_z else a[:, :2]

    if base == 1:
        parts.append({"dim": 0, "rings": [_ring(take(1), has_z)]})
    elif base == 2:
        parts.append({"dim": 1, "rings": [_ring(take(r.uint(bo)), has_z)]})
    elif base == 3:
        rings = [_ring(take(r.uint(bo)), has_z) for _ in range(r.uint(bo))]
        parts.append({"dim": 2, "rings": rings})
    else:
        if not top:
            raise ValueError("nested multi-geometries are not supported")
        for _ in range(r.uint(bo)):
            _geometry(r, parts, False)
    return KINDS[base], has_z


def decode_blob(blob: bytes | None) -> dict | None:
    """Decode one GeoPackage geometry blob to the working geometry (a dict)."""
    if blob is None:
        return None
    buf = bytes(blob)
    if buf[:2] != b"GP":
        raise ValueError("not a GeoPackage geometry blob")
    flags = buf[3]
    hbo = "<" if flags & 1 else ">"
    (srid,) = struct.unpack_from(hbo + "i", buf, 4)
    env = ENVELOPE_BYTES.get((flags >> 1) & 7)
    if env is None:
        raise ValueError("invalid envelope code in GeoPackage header")
    flagged_empty = bool(flags & 0x10)
    parts: list = []
    kind, has_z = _geometry(_Reader(buf, 8 + env), parts, True)
    vertices = sum(len(ring) for p in parts for ring in p["rings"])
    return {"kind": kind, "srid": srid, "is_empty": flagged_empty or vertices == 0,
            "has_z": has_z, "big_endian": not (flags & 1), "parts": parts}


@F.pandas_udf(GEOMETRY_TYPE)
def _decode_series(blobs: pd.Series) -> pd.DataFrame:
    rows = [decode_blob(b) for b in blobs]
    cols = {f.name: [None if r is None else r[f.name] for r in rows] for f in GEOMETRY_TYPE}
    return pd.DataFrame(cols)


def decode_geometry(blob: Column | str) -> Column:
    """The working geometry struct of a GeoPackage blob column; NULL blob gives NULL."""
    from ..workers import ship_package
    ship_package()
    c = F.col(blob) if isinstance(blob, str) else blob
    g = _decode_series(c)
    return F.when(c.isNotNull(), g)


def vertex_count(geom: Column) -> Column:
    """All coordinates of a geometry, ring closures included."""
    return F.aggregate(F.transform(geom["parts"], lambda p: F.aggregate(
        F.transform(p["rings"], lambda r: F.size(r)), F.lit(0), lambda a, b: a + b)),
        F.lit(0), lambda a, b: a + b)


# ---------------------------------------------------------------- .gpkg files

def _gpkg_layer_meta(path: str, layer: str | None) -> tuple[str, str, int | None, list[str]]:
    con = sqlite3.connect(f"file:{path}?mode=ro&immutable=1", uri=True)
    try:
        rows = con.execute("SELECT table_name, data_type FROM gpkg_contents ORDER BY rowid").fetchall()
        if not rows:
            raise ValueError(f"{path} has no layers")
        name = layer or rows[0][0]
        geom = con.execute(
            "SELECT column_name, srs_id FROM gpkg_geometry_columns WHERE table_name = ?",
            (name,)).fetchone()
        cols = [r[1] for r in con.execute(f'PRAGMA table_info("{name}")').fetchall()]
        return name, (geom[0] if geom else None), (geom[1] if geom else None), cols
    finally:
        con.close()


def gpkg_layers(path: str) -> list[dict]:
    """Layers of one file in content order: name, data type and EPSG code (0 when undefined)."""
    con = sqlite3.connect(f"file:{path}?mode=ro&immutable=1", uri=True)
    try:
        rows = con.execute(
            "SELECT c.table_name, c.data_type, CASE WHEN upper(s.organization) = 'EPSG' "
            "THEN s.organization_coordsys_id WHEN g.srs_id IS NOT NULL THEN 0 END FROM gpkg_contents c "
            "LEFT JOIN gpkg_geometry_columns g ON g.table_name = c.table_name "
            "LEFT JOIN gpkg_spatial_ref_sys s ON s.srs_id = g.srs_id "
            "ORDER BY c.rowid").fetchall()
    finally:
        con.close()
    return [{"layer_index": i, "layer": n, "data_type": d, "srs_id": s}
            for i, (n, d, s) in enumerate(rows)]


try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class _RowidRange(InputPartition):
        def __init__(self, lo: int, hi: int) -> None:
            self.lo, self.hi = lo, hi

    class GpkgDataSource(DataSource):
        """``spark.read.format("gpkg").option("layer", ...).load(path)``.

        Columns: the layer's attribute columns as text/number types, the
        geometry blob as ``geom`` (binary).  The feature id column is left out,
        as GeoPandas does.  Option ``rows_per_task`` sets the rowid range size.
        """

        @classmethod
        def name(cls) -> str:
            return "gpkg"

        def schema(self) -> str:
            path = self.options["path"]
            name, geom, _, cols = _gpkg_layer_meta(path, self.options.get("layer"))
            con = sqlite3.connect(f"file:{path}?mode=ro&immutable=1", uri=True)
            try:
                info = con.execute(f'PRAGMA table_info("{name}")').fetchall()
            finally:
                con.close()
            fields = []
            for _, col, decl, _, _, pk in info:
                if pk:
                    continue
                d = (decl or "").upper()
                if col == geom:
                    fields.append(f"`{col}` binary")
                elif "INT" in d:
                    fields.append(f"`{col}` bigint")
                elif any(k in d for k in ("REAL", "FLOA", "DOUB")):
                    fields.append(f"`{col}` double")
                else:
                    fields.append(f"`{col}` string")
            return ", ".join(fields)

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return _GpkgReader(self.options, schema)

    class _GpkgReader(DataSourceReader):
        def __init__(self, options: dict, schema: T.StructType) -> None:
            self.path = options["path"]
            self.layer = options.get("layer")
            self.step = int(options.get("rows_per_task", 200_000))
            self.columns = [f.name for f in schema.fields]

        def partitions(self):
            name, _, _, _ = _gpkg_layer_meta(self.path, self.layer)
            con = sqlite3.connect(f"file:{self.path}?mode=ro&immutable=1", uri=True)
            try:
                lo, hi = con.execute(f'SELECT min(rowid), max(rowid) FROM "{name}"').fetchone()
            finally:
                con.close()
            if lo is None:
                return [_RowidRange(0, -1)]
            return [_RowidRange(s, min(s + self.step - 1, hi)) for s in range(lo, hi + 1, self.step)]

        def read(self, partition: _RowidRange):
            name, _, _, _ = _gpkg_layer_meta(self.path, self.layer)
            cols = ", ".join(f'"{c}"' for c in self.columns)
            con = sqlite3.connect(f"file:{self.path}?mode=ro&immutable=1", uri=True)
            try:
                cur = con.execute(f'SELECT {cols} FROM "{name}" WHERE rowid BETWEEN ? AND ? '
                                  "ORDER BY rowid", (partition.lo, partition.hi))
                yield from cur
            finally:
                con.close()
except ImportError:  # data source API absent in older Spark versions
    GpkgDataSource = None
