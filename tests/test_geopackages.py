"""GeoPackage files read from bytes, with coordinates converted by independent formulas."""

import math
import os
import sqlite3

import duckdb
import pytest
from conftest import MEDIUM, ODD
from pyspark.sql import functions as F

from tessera.functions import geometry
from tessera.functions.names import clean_name
from tessera.plans import geopackages
from tessera.sources.gpkg import decode_blob

CODES = {"QC", "Qc", "qc", "Quebec", "Québec", "quebec", "québec", "24"}


def projected(srid, lon, lat):
    """Forward projection: Lambert by its closed formula, transverse Mercator by a power series in longitude."""
    if srid in geometry.LAMBERT:
        return geometry.LAMBERT[srid].forward(lon, lat)
    if srid == 3857:
        return math.radians(lon) * 6378137, 6378137 * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
    lon0, scale, east, inv_f = {32618: (-75.0, 0.9996, 500_000, 298.257223563), 2950: (-73.5, 0.9999, 304_800, 298.257222101)}[srid]
    a, f = 6378137.0, 1 / inv_f
    e2 = f * (2 - f)
    ep2, phi = e2 / (1 - e2), math.radians(lat)
    n, t, c = a / math.sqrt(1 - e2 * math.sin(phi) ** 2), math.tan(phi) ** 2, ep2 * math.cos(phi) ** 2
    x = math.radians(lon - lon0) * math.cos(phi)
    m = a * ((1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256) * phi - (3 * e2 / 8 + 3 * e2**2 / 32 + 45 * e2**3 / 1024) * math.sin(2 * phi)
             + (15 * e2**2 / 256 + 45 * e2**3 / 1024) * math.sin(4 * phi) - 35 * e2**3 / 3072 * math.sin(6 * phi))
    return (east + scale * n * (x + (1 - t + c) * x**3 / 6 + (5 - 18 * t + t**2 + 72 * c - 58 * ep2) * x**5 / 120),
            scale * (m + n * math.tan(phi) * (x**2 / 2 + (5 - t + 9 * c + 4 * c**2) * x**4 / 24
                                              + (61 - 58 * t + t**2 + 600 * c - 330 * ep2) * x**6 / 720)))


def plain_features(folder):
    """``(path, layer, fid)`` of each kept feature with its name, system and decoded geometry."""
    kept = {}
    for path, content in duckdb.sql(f"SELECT path, content FROM '{os.path.join(folder, 'geopackage_files.parquet')}'").fetchall():
        if not (content or b"").startswith(b"SQLite format 3\0"):
            continue
        con = sqlite3.connect(":memory:")
        con.deserialize(content)
        systems = dict(con.execute("SELECT srs_id, CASE upper(organization) WHEN 'EPSG' THEN organization_coordsys_id END FROM gpkg_spatial_ref_sys"))
        for (layer,) in con.execute("SELECT table_name FROM gpkg_contents WHERE data_type = 'features'").fetchall():
            [(column, srs)] = con.execute("SELECT column_name, srs_id FROM gpkg_geometry_columns WHERE table_name = ?", (layer,)).fetchall()
            rows = con.execute(f'SELECT * FROM "{layer}"')
            names = [d[0] for d in rows.description]
            region = next((n for n in names if "prov" in clean_name(n)), None)
            for row in map(lambda r: dict(zip(names, r)), rows):
                if region is None or str(row[region]) in CODES:
                    fid = row["fid"] if "fid" in row else row["OGC_FID"]
                    kept[path, layer, fid] = row.get("Name"), systems.get(srs), decode_blob(row[column])
    return kept


@pytest.mark.parametrize("folder", [MEDIUM, ODD])
def test_features_of_all_files(spark, folder):
    got = {(r.path, r.layer, r.fid): r for r in geopackages.load_geopackage_files(spark, folder).collect()}
    expected = plain_features(folder)
    assert set(got) == set(expected) and len(got) > 100
    checked = set()
    for key, (name, srid, shape) in expected.items():
        r = got[key]
        assert (r.name, r.srid) == (name, srid)
        if shape is None or shape["is_empty"]:
            assert (r.longitude, r.latitude, r.geometry_wkt) == (None, None, None)
        elif shape["kind"] == "POINT":
            vertex = shape["parts"][0]["rings"][0][0]
            place = (r.longitude, r.latitude) if srid in (None, 4326, 4269) else projected(srid, r.longitude, r.latitude)
            assert place == pytest.approx((vertex["x"], vertex["y"]), abs=0.01 if srid else 1e-9), key
            checked.add(srid)
        else:
            assert r.longitude is not None and r.latitude is not None and r.geometry_wkt.startswith(shape["kind"])
    assert len(checked) >= 3


def test_layers_and_unreadable_files_are_reported(spark):
    files = spark.read.parquet(os.path.join(MEDIUM, "geopackage_files.parquet"))
    spark.sql("CREATE SCHEMA IF NOT EXISTS gpkg_reports")
    geopackages.load_files(spark, files, "spark_catalog.gpkg_reports.places")
    geopackages.load_files(spark, files.limit(3), "spark_catalog.gpkg_reports.places")
    geopackages.load_files(spark, files, "spark_catalog.gpkg_reports.places")
    listed = spark.table("gpkg_reports.places_layers")
    assert {r.data_type for r in listed.collect()} == {"features", "attributes"}
    bad = {r.path for r in spark.table("gpkg_reports.places_unreadable").collect()}
    assert bad and bad | {r.path for r in listed.collect()} == {r.path for r in files.select("path").collect()}


def test_published_utm_point(spark):
    # The CN Tower is at 43°38'33.24"N 79°23'13.7"W, in UTM zone 17 at 630084 m E, 4833438 m N.
    zone = geometry.TransverseMercator(a=6378137.0, inv_f=298.257223563, lon0=-81.0, scale=0.9996, false_easting=500000.0)
    vertex = F.struct(F.lit(630084.0).alias("x"), F.lit(4833438.0).alias("y"), F.lit(None).cast("double").alias("z"))
    [row] = spark.range(1).select(geometry._transverse_inverse(zone, vertex).alias("v")).collect()
    assert (row.v.x, row.v.y) == pytest.approx((-(79 + 23 / 60 + 13.7 / 3600), 43 + 38 / 60 + 33.24 / 3600), abs=1e-5)
