"""Loading all layers of many GeoPackage files into one table with WGS84 coordinates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import centroid, supported_crs, to_wgs84_by, to_wkt
from ..functions.region import QUEBEC_CODES
from ..sources.geopackages import FEATURE, LAYER, UNREADABLE, read_geopackages
from ..sources.gpkg import decode_geometry
from ..tables import fresh_schema, overwrite_table, read_table

log = logging.getLogger("tessera.geopackages")


def load_files(spark: SparkSession, files: DataFrame, name: str, codes=QUEBEC_CODES) -> DataFrame:
    """Replace table ``name`` by the region's features of all layers of ``files`` (``path, content``).

    A layer without a region column is kept whole.  Each vertex is converted from
    the layer's own system; one that is not supported leaves the coordinates
    NULL.  Two more tables are written: ``<name>_layers`` lists every layer with its
    type, system, region column and feature count, and ``<name>_unreadable`` the files
    that are no GeoPackage.
    """
    rows = read_geopackages(spark, files)
    layers = rows.where(F.col("kind") == LAYER).select("path", "layer", "data_type", "srid", "region_col", "features")
    overwrite_table(spark, layers, f"{name}_layers")
    overwrite_table(spark, rows.where(F.col("kind") == UNREADABLE).select("path"), f"{name}_unreadable")
    spatial = spark.table(f"{name}_layers").where("data_type = 'features'")
    whole = spatial.where("region_col IS NULL").count()
    if whole:
        log.warning("%s: %d layers have no region column and are kept whole; %s_layers names them", name, whole, name)
    for row in spatial.select("srid").distinct().collect():  # one row per reference system
        if not supported_crs(row["srid"]):
            log.warning("%s: EPSG:%s is not supported, coordinates are NULL", name, row["srid"])

    keys = ["path", "layer", "fid", "name", "srid"]
    kept = rows.where((F.col("kind") == FEATURE) & (F.col("region_col").isNull() | F.col("region").isin(*codes)))
    decoded = kept.select(*keys, decode_geometry("geom").alias("g"))
    placed = decoded.select(*keys, "g", to_wgs84_by(F.col("g"), F.col("srid")).alias("w"))
    centred = placed.select(*keys, centroid(F.col("w")).alias("c"), to_wkt(F.col("g")).alias("geometry_wkt"))
    overwrite_table(spark, centred.select(*keys, F.col("c.x").alias("longitude"), F.col("c.y").alias("latitude"), "geometry_wkt"), name)
    return spark.table(name)


def load_geopackage_files(spark: SparkSession, folder: str) -> DataFrame:
    """Quebec features of all municipal GeoPackages, in WGS84 degrees."""
    schema = fresh_schema(spark, "geopackages")
    return load_files(spark, read_table(spark, folder, "geopackage_files"), f"spark_catalog.{schema}.features")
