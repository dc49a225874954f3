"""Features of whole GeoPackage files that are held as bytes, one file a row.

A GeoPackage is an SQLite database.  Each is opened in memory in the task that
holds its bytes, and its features leave the task in batches.  The system of a
layer is looked up in the file's own list of reference systems: the number used
within the file need not be the EPSG code.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..functions.names import clean_name
from ..tables import saved
from ..workers import ship_package

#: First bytes of every SQLite file.
MAGIC = b"SQLite format 3\0"
#: Rows in an output batch.
BATCH = 5_000
#: Kinds of rows: a feature, a layer with its feature count, and a file that cannot be read.
FEATURE, LAYER, UNREADABLE = "feature", "layer", "unreadable"
SCHEMA = ("path string, kind string, layer string, data_type string, srid int, features long, "
          "region_col string, fid long, name string, region string, geom binary")
_TYPES = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(),
          pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]

_LAYERS = """
SELECT c.table_name, c.data_type, g.column_name,
       CASE WHEN upper(s.organization) = 'EPSG' THEN s.organization_coordsys_id END
FROM gpkg_contents c LEFT JOIN gpkg_geometry_columns g ON g.table_name = c.table_name
LEFT JOIN gpkg_spatial_ref_sys s ON s.srs_id = g.srs_id ORDER BY c.rowid
"""


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _layer_rows(con: sqlite3.Connection, path: str) -> Iterator[tuple]:
    for layer, data_type, geometry, srid in con.execute(_LAYERS).fetchall():
        columns = con.execute(f"PRAGMA table_info({_quoted(layer)})").fetchall()
        key = next((c[1] for c in columns if c[5]), "rowid")
        attributes = [c[1] for c in columns if c[1] not in (key, geometry)]
        region = next((c for c in attributes if "prov" in clean_name(c)), None)
        [(count,)] = con.execute(f"SELECT count(*) FROM {_quoted(layer)}").fetchall()
        yield path, LAYER, layer, data_type, srid, count, region, None, None, None, None
        if data_type != "features":
            continue
        wanted = ", ".join(_quoted(c) if c else "NULL" for c in (key, "Name" if "Name" in attributes else None, region, geometry))
        for fid, name, value, geom in con.execute(f"SELECT {wanted} FROM {_quoted(layer)}"):
            yield (path, FEATURE, layer, data_type, srid, None, region, fid, None if name is None else str(name),
                   None if value is None else str(value), geom)


def read_geopackages(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every feature and layer of all ``files`` (``path, content``), and a row for each file that is no GeoPackage.

    ``region`` is the text of the first attribute with ``prov`` in its cleaned name,
    ``region_col``.
    """
    ship_package(spark)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                data, con = content.as_py() or b"", sqlite3.connect(":memory:")
                try:
                    if not data.startswith(MAGIC):
                        raise sqlite3.DatabaseError("not an SQLite file")
                    con.deserialize(data)
                    yield from _layer_rows(con, path)
                except sqlite3.DatabaseError:
                    yield path, UNREADABLE, *[None] * 9
                finally:
                    con.close()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in rows(batches):
            held.append(row)
            if len(held) == BATCH:
                yield _batch(held)
                held = []
        if held:
            yield _batch(held)

    return saved(spark, files.select("path", "content").mapInArrow(read, SCHEMA), "geopackage-rows")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names)
