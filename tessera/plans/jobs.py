"""Setup and load jobs over raw inputs staged as Parquet tables.

Each job takes the folder of staged tables (see ``TableInputs``), runs the
loads into a new schema of its own and returns what a user of the load
inspects: the report, or the loaded table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import clean_name, normalize_columns
from ..functions.region import QUEBEC_CODES, region_match
from ..sources.csv import read_csv_files, write_csv_files
from ..tables import (fresh_schema, overwrite_table, read_table, scratch_path, table_inventory,
                      tune_session)
from .loads import LoadResult, ingest_rows, report, route_layers
from .setup import (TableInputs, load_csv_entry, load_geo_entry, load_gtfs_entry,
                    load_layers_entry, run_setup)

RAW_TABLES = ("facility_rows", "geo_features", "gtfs_stops", "gtfs_routes", "gtfs_trips",
              "gtfs_stop_times")
TRANSIT_LAYERS_FILE = "transit_layers.gpkg"


def _start(spark: SparkSession, folder: str) -> tuple[TableInputs, str]:
    tune_session(spark)
    return TableInputs(spark, folder), fresh_schema(spark, "opendata")


def _entries(inputs: TableInputs, kind: str, file_name: str | None = None):
    m = inputs.manifest().where(F.col("kind") == kind)
    if file_name is not None:
        m = m.where(F.col("file_name") == file_name)
    rows = m.orderBy("file_name").collect()
    if file_name is not None and not rows:
        raise ValueError(f"{file_name} is not a {kind} entry of the manifest")
    return rows


def _sizes(inputs: TableInputs) -> dict[str, int]:
    return {r["file_name"]: int(r["length"]) for r in inputs.file_sizes().collect()}


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned name of every raw column, flagging empty and colliding results."""
    rows = []
    for t in RAW_TABLES:
        cols = read_table(spark, folder, t).columns
        cleaned = [clean_name(c) for c in cols]
        for i, (raw, new) in enumerate(zip(cols, cleaned)):
            rows.append((t, i, raw, new, new == "" or cleaned.count(new) > 1))
    return spark.createDataFrame(
        rows, "table_name string, position int, raw_name string, clean_name string, "
              "collides boolean")


def transit_layer_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Target table and outcome of every layer of the multi-layer transit file."""
    layers = TableInputs(spark, folder).layers(TRANSIT_LAYERS_FILE)
    return route_layers(layers).select("layer_index", "layer", "target", "outcome")


def load_facility_csv(spark: SparkSession, folder: str,
                      source_file: str = "recreation_odrsf.csv") -> DataFrame:
    """Load one facility file into its Quebec-only table and read the table back."""
    inputs, schema = _start(spark, folder)
    entry = _entries(inputs, "csv", source_file)[0]
    res = load_csv_entry(spark, inputs, entry, schema, _sizes(inputs), "parquet")
    return spark.table(f"{schema}.{res.table_name}")


def facility_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every facility file as CSV and read all of them back with the table's own types."""
    rows, path = read_table(spark, folder, "facility_rows"), scratch_path(spark, "facility-csv")
    write_csv_files(rows, path, "source_file")
    return read_csv_files(spark, path, rows.schema)


def facility_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four facility files and report rows read, kept and saved per table."""
    inputs, schema = _start(spark, folder)
    sizes = _sizes(inputs)
    return report(spark, [load_csv_entry(spark, inputs, e, schema, sizes, "parquet")
                          for e in _entries(inputs, "csv")])


def load_gtfs_feed(spark: SparkSession, folder: str,
                   archive: str = "gtfs_nordrive.zip") -> DataFrame:
    """Load the four members of one feed archive and report each target table."""
    inputs, schema = _start(spark, folder)
    entry = _entries(inputs, "gtfs", archive)[0]
    res = load_gtfs_entry(spark, inputs, entry, schema, _sizes(inputs), "parquet")
    return report(spark, res).select("table_name", "status", "saved_rows")


def _member_tables(spark: SparkSession, folder: str, member: str) -> DataFrame:
    inputs, schema = _start(spark, folder)
    sizes = _sizes(inputs)
    loaded: list[LoadResult] = []
    for e in _entries(inputs, "gtfs"):
        loaded += [r for r in load_gtfs_entry(spark, inputs, e, schema, sizes, "parquet",
                                              (member,)) if r.status == "loaded"]
    parts = [spark.table(f"{schema}.{r.table_name}") for r in loaded]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def transit_stops_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, agency-tagged stops of every feed, read back from the per-feed tables."""
    return _member_tables(spark, folder, "stops")


def transit_routes_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, agency-tagged routes of every feed, read back from the per-feed tables."""
    return _member_tables(spark, folder, "routes")


def transit_trips_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, agency-tagged trips of every feed, read back from the per-feed tables."""
    return _member_tables(spark, folder, "trips")


def transit_stop_times_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, agency-tagged stop times of every feed, read back from the per-feed tables."""
    return _member_tables(spark, folder, "stop_times")


def load_geo_layer(spark: SparkSession, folder: str,
                   gpkg_file: str = "cycling_canbics.gpkg") -> DataFrame:
    """Load one single-layer GeoPackage into its Quebec-only table and read it back."""
    inputs, schema = _start(spark, folder)
    entry = _entries(inputs, "geo", gpkg_file)[0]
    res = load_geo_entry(spark, inputs, entry, schema, _sizes(inputs), "parquet")
    return spark.table(f"{schema}.{res.table_name}")


def load_transit_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the routed stop and route layers and read both tables back, tagged by name."""
    inputs, schema = _start(spark, folder)
    entry = _entries(inputs, "geo_layers", TRANSIT_LAYERS_FILE)[0]
    res = load_layers_entry(spark, inputs, entry, schema, _sizes(inputs), "parquet")
    parts = [spark.table(f"{schema}.{r.table_name}").select(
        F.lit(r.table_name).alias("table_name"), "*") for r in res if r.status == "loaded"]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def setup_quick_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Quick setup: facility files and transit feeds, one report row per target table."""
    inputs, schema = _start(spark, folder)
    return run_setup(spark, inputs, schema, "quick")


def setup_full_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Full setup: the quick setup plus every GeoPackage layer."""
    inputs, schema = _start(spark, folder)
    return run_setup(spark, inputs, schema, "full")


def setup_table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Tables of a schema after a full setup, with row counts, sorted by name."""
    inputs, schema = _start(spark, folder)
    run_setup(spark, inputs, schema, "full")
    return table_inventory(spark, schema)


def table_overwrite_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Write a table twice with different rows and columns; read back the second write."""
    inputs, schema = _start(spark, folder)
    ingest_rows(spark, inputs.csv_rows("schools_odef.csv"), f"{schema}.education_facilities",
                "prov_terr")
    health = inputs.csv_rows("health_odhf.csv")
    second = (health.where(region_match("Prov_Terr", QUEBEC_CODES))
              .select(F.col("Index").alias("index"), F.col("Facility_Name").alias("facility_name"),
                      F.col("Prov_Terr").alias("prov_terr")))
    overwrite_table(spark, second, f"{schema}.education_facilities")
    return spark.table(f"{schema}.education_facilities")


# DuckDB statements stating what the jobs above return, over views named as the staged tables.
_QC = "('QC', 'Qc', 'qc', 'Quebec', 'Québec', 'quebec', 'québec', '24')"
_RAW = "/vol/opendata/raw_data/"


def _int(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({c}) AS INTEGER) END AS {c}")


def _dbl(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)"
            f"([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}")


def _txt(c: str) -> str:
    return f"nullif({c}, '') AS {c}"


_FEED_STATE = f"""
feeds AS (
  SELECT m.file_name, m.table_name AS prefix, regexp_replace(m.table_name, '^[^_]*_', '') AS feed,
         m.agency, coalesce(v.length, 0) > 0 AS present
  FROM load_manifest m LEFT JOIN volume_files v ON v.path = '{_RAW}' || m.file_name
  WHERE m.kind = 'gtfs'),
members(member) AS (VALUES ('stops'), ('routes'), ('trips'), ('stop_times')),
state AS (
  SELECT f.*, mm.member,
         f.present AND EXISTS (SELECT 1 FROM feed_members x
                               WHERE x.archive = f.file_name AND x.member = mm.member || '.txt')
           AS loaded
  FROM feeds f CROSS JOIN members mm),
counts AS (
  SELECT 'stops' AS member, feed, count(*) AS n FROM gtfs_stops GROUP BY feed UNION ALL
  SELECT 'routes', feed, count(*) FROM gtfs_routes GROUP BY feed UNION ALL
  SELECT 'trips', feed, count(*) FROM gtfs_trips GROUP BY feed UNION ALL
  SELECT 'stop_times', feed, count(*) FROM gtfs_stop_times GROUP BY feed)"""

_FACILITY_ROWS = f"""
SELECT m.table_name, 'loaded' AS status, 'prov_terr' AS region_col,
       count(f.source_file) AS total_rows,
       count(f.source_file) FILTER (WHERE f.Prov_Terr IN {_QC}) AS kept_rows,
       count(f.source_file) FILTER (WHERE f.Prov_Terr IN {_QC}) AS saved_rows
FROM load_manifest m LEFT JOIN facility_rows f ON f.source_file = m.file_name
WHERE m.kind = 'csv' GROUP BY m.table_name"""

_FEED_ROWS = """
SELECT s.prefix || '_' || s.member AS table_name,
       CASE WHEN s.loaded THEN 'loaded' ELSE 'skipped' END AS status,
       CAST(NULL AS VARCHAR) AS region_col,
       CASE WHEN s.loaded THEN coalesce(c.n, 0) END AS total_rows,
       CASE WHEN s.loaded THEN coalesce(c.n, 0) END AS kept_rows,
       CASE WHEN s.loaded THEN coalesce(c.n, 0) END AS saved_rows
FROM state s LEFT JOIN counts c ON c.member = s.member AND c.feed = s.feed"""

_GEO_STATE = """
routed AS (
  SELECT gpkg_file, layer_index, layer, data_type,
         CASE WHEN lower(layer) LIKE '%stop%' THEN 'transit_stops'
              WHEN lower(layer) LIKE '%shape%' OR lower(layer) LIKE '%route%'
              THEN 'transit_routes' END AS target
  FROM gpkg_layers WHERE gpkg_file = 'transit_layers.gpkg'),
chosen AS (
  SELECT m.table_name, l.gpkg_file, l.layer FROM load_manifest m
  JOIN gpkg_layers l ON l.gpkg_file = m.file_name
  WHERE m.kind = 'geo' AND l.layer_index = (SELECT min(layer_index) FROM gpkg_layers x
                                             WHERE x.gpkg_file = m.file_name)
  UNION ALL
  SELECT target, gpkg_file, layer FROM routed r
  WHERE data_type = 'features' AND target IS NOT NULL
    AND layer_index = (SELECT max(layer_index) FROM routed y
                       WHERE y.target = r.target AND y.data_type = 'features'))"""

_GEO_ROWS = f"""
SELECT c.table_name, 'loaded' AS status, 'prov_terr' AS region_col,
       count(g.fid) AS total_rows,
       count(g.fid) FILTER (WHERE g.Prov_Terr IN {_QC}) AS kept_rows,
       count(g.fid) FILTER (WHERE g.Prov_Terr IN {_QC}) AS saved_rows
FROM chosen c LEFT JOIN geo_features g ON g.gpkg_file = c.gpkg_file AND g.layer = c.layer
GROUP BY c.table_name"""

TRANSIT_LAYER_ROUTING_SQL = """
WITH r AS (
  SELECT CAST(layer_index AS INTEGER) AS layer_index, layer, data_type,
         CASE WHEN lower(layer) LIKE '%stop%' THEN 'transit_stops'
              WHEN lower(layer) LIKE '%shape%' OR lower(layer) LIKE '%route%'
              THEN 'transit_routes' END AS target
  FROM gpkg_layers WHERE gpkg_file = 'transit_layers.gpkg')
SELECT layer_index, layer, target,
       CASE WHEN data_type <> 'features' THEN 'skipped'
            WHEN target IS NULL THEN 'ignored'
            WHEN layer_index = max(CASE WHEN data_type = 'features' THEN layer_index END)
                               OVER (PARTITION BY target) THEN 'loaded'
            ELSE 'superseded' END AS outcome
FROM r
"""

LOAD_FACILITY_CSV_SQL = f"""
SELECT "Index" AS index, source_file, Facility_Name AS facility_name,
       Facility_Type AS facility_type, Full_Addr AS full_addr, City AS city,
       Postal_Code AS postal_code, Prov_Terr AS prov_terr, CSDuid AS csduid, CSDname AS csdname,
       Latitude AS latitude, Longitude AS longitude, Data_Provider AS data_provider
FROM facility_rows WHERE source_file = 'recreation_odrsf.csv' AND Prov_Terr IN {_QC}
"""

FACILITY_LOAD_REPORT_SQL = _FACILITY_ROWS

LOAD_GTFS_FEED_SQL = f"""
WITH {_FEED_STATE},
r AS ({_FEED_ROWS})
SELECT table_name, status, saved_rows FROM r WHERE table_name LIKE 'transit_nordrive_%'
"""

SETUP_QUICK_MODE_SQL = f"""
WITH {_FEED_STATE}
{_FACILITY_ROWS} UNION ALL {_FEED_ROWS}
"""

SETUP_FULL_MODE_SQL = f"""
WITH {_FEED_STATE}, {_GEO_STATE}
{_FACILITY_ROWS} UNION ALL {_FEED_ROWS} UNION ALL {_GEO_ROWS}
"""

SETUP_TABLE_INVENTORY_SQL = f"""
WITH {_FEED_STATE}, {_GEO_STATE},
r AS ({_FACILITY_ROWS} UNION ALL {_FEED_ROWS} UNION ALL {_GEO_ROWS})
SELECT table_name, saved_rows AS row_count FROM r WHERE status = 'loaded' ORDER BY table_name
"""

TABLE_OVERWRITE_RERUN_SQL = f"""
SELECT "Index" AS index, Facility_Name AS facility_name, Prov_Terr AS prov_terr
FROM facility_rows WHERE source_file = 'health_odhf.csv' AND Prov_Terr IN {_QC}
"""


def _member_sql(member: str, cols: list[str]) -> str:
    return f"""
WITH {_FEED_STATE}
SELECT t.feed, {', '.join(cols)}, s.agency
FROM gtfs_{member} t JOIN state s ON s.feed = t.feed AND s.member = '{member}' AND s.loaded
"""


TRANSIT_STOPS_TABLE_SQL = _member_sql("stops", [
    _txt("stop_id"), _txt("stop_code"), _txt("stop_name"), _dbl("stop_lat"), _dbl("stop_lon"),
    _int("location_type"), _txt("parent_station"), _int("wheelchair_boarding")])

TRANSIT_ROUTES_TABLE_SQL = _member_sql("routes", [
    _txt("route_id"), _txt("agency_id"), _txt("route_short_name"), _txt("route_long_name"),
    _int("route_type"), _txt("route_color"), _txt("route_text_color")])

TRANSIT_TRIPS_TABLE_SQL = _member_sql("trips", [
    _txt("route_id"), _txt("service_id"), _txt("trip_id"), _txt("trip_headsign"),
    _int("direction_id"), _txt("shape_id"), _txt("block_id"), _int("wheelchair_accessible")])

TRANSIT_STOP_TIMES_TABLE_SQL = _member_sql("stop_times", [
    _txt("trip_id"), _txt("arrival_time"), _txt("departure_time"), _txt("stop_id"),
    _int("stop_sequence"), _int("pickup_type"), _int("drop_off_type"),
    _dbl("shape_dist_traveled")])

NORMALIZE_COLUMN_NAMES_SQL = """
WITH c AS (
  SELECT table_name, CAST(column_index - 1 AS INTEGER) AS position, column_name AS raw_name,
         lower(trim(regexp_replace(regexp_replace(regexp_replace(column_name,
               '([a-z])([A-Z])', '\\1_\\2', 'g'), '[^A-Za-z0-9]', '_', 'g'), '_+', '_', 'g'),
               '_')) AS clean_name
  FROM duckdb_columns()
  WHERE table_name IN ('facility_rows', 'geo_features', 'gtfs_stops', 'gtfs_routes',
                       'gtfs_trips', 'gtfs_stop_times'))
SELECT table_name, position, raw_name, clean_name,
       clean_name = '' OR count(*) OVER (PARTITION BY table_name, clean_name) > 1 AS collides
FROM c
"""


def quebec_facilities_combined(spark: SparkSession, folder: str) -> DataFrame:
    """All Quebec facility records of the four files in one table, exact repeats once.

    Each row is tagged with the target table of its source file; the manifest
    is a handful of rows, so the lookup is a broadcast join.  The table is
    written to a new schema and read back.
    """
    inputs, schema = _start(spark, folder)
    rows = inputs._t("facility_rows")
    kept = rows.where(region_match("Prov_Terr", QUEBEC_CODES)).distinct()
    files = (inputs.manifest().where(F.col("kind") == "csv")
             .select(F.col("file_name").alias("source_file"), "table_name"))
    combined = normalize_columns(kept.join(F.broadcast(files), "source_file")
                                 .select("table_name", *rows.columns))
    overwrite_table(spark, combined, f"{schema}.quebec_facilities")
    return spark.table(f"{schema}.quebec_facilities")


QUEBEC_FACILITIES_COMBINED_SQL = f"""
SELECT m.table_name, f."Index" AS index, f.source_file, f.Facility_Name AS facility_name,
       f.Facility_Type AS facility_type, f.Full_Addr AS full_addr, f.City AS city,
       f.Postal_Code AS postal_code, f.Prov_Terr AS prov_terr, f.CSDuid AS csduid,
       f.CSDname AS csdname, f.Latitude AS latitude, f.Longitude AS longitude,
       f.Data_Provider AS data_provider
FROM (SELECT DISTINCT * FROM facility_rows WHERE Prov_Terr IN {_QC}) f
JOIN load_manifest m ON m.file_name = f.source_file AND m.kind = 'csv'
"""
