"""Load pipelines, setup modes and table writes."""

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL, assert_same_rows
from tessera.functions.region import QUEBEC_CODES
from tessera.plans import jobs
from tessera.plans.setup import FileInputs, TableInputs, run_setup
from tessera.sources.csv import read_csv, write_csv
from tessera.tables import fresh_schema, overwrite_table, table_inventory

CASES = [
    (jobs.normalize_column_names, jobs.NORMALIZE_COLUMN_NAMES_SQL),
    (jobs.transit_layer_routing, jobs.TRANSIT_LAYER_ROUTING_SQL),
    (jobs.load_facility_csv, jobs.LOAD_FACILITY_CSV_SQL),
    (jobs.facility_load_report, jobs.FACILITY_LOAD_REPORT_SQL),
    (jobs.load_gtfs_feed, jobs.LOAD_GTFS_FEED_SQL),
    (jobs.transit_stops_table, jobs.TRANSIT_STOPS_TABLE_SQL),
    (jobs.transit_routes_table, jobs.TRANSIT_ROUTES_TABLE_SQL),
    (jobs.transit_trips_table, jobs.TRANSIT_TRIPS_TABLE_SQL),
    (jobs.transit_stop_times_table, jobs.TRANSIT_STOP_TIMES_TABLE_SQL),
    (jobs.table_overwrite_rerun, jobs.TABLE_OVERWRITE_RERUN_SQL),
    (jobs.setup_quick_mode, jobs.SETUP_QUICK_MODE_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_full_setup_and_inventory(spark, folder):
    inputs = TableInputs(spark, folder)
    schema = fresh_schema(spark, "t_full")
    rep = run_setup(spark, inputs, schema, "full")
    assert_same_rows(rep, folder, jobs.SETUP_FULL_MODE_SQL)
    assert_same_rows(table_inventory(spark, schema), folder, jobs.SETUP_TABLE_INVENTORY_SQL)
    names = [r["table_name"] for r in table_inventory(spark, schema).collect()]
    assert names == sorted(names)


def test_rerun_gives_the_same_tables(spark):
    inputs = TableInputs(spark, SMALL)
    schema = fresh_schema(spark, "t_rerun")
    first = {tuple(r) for r in run_setup(spark, inputs, schema, "quick").collect()}
    before = {tuple(r) for r in table_inventory(spark, schema).collect()}
    second = {tuple(r) for r in run_setup(spark, inputs, schema, "quick").collect()}
    assert first == second
    assert before == {tuple(r) for r in table_inventory(spark, schema).collect()}


def test_mode_is_checked(spark):
    with pytest.raises(ValueError):
        run_setup(spark, TableInputs(spark, SMALL), fresh_schema(spark, "t_mode"), "fast")


def test_transit_layers_load_the_last_routed_layer(spark):
    got = jobs.load_transit_layers(spark, SMALL)
    counts = {r["table_name"]: r["count"] for r in got.groupBy("table_name").count().collect()}
    layers = spark.read.parquet(f"{SMALL}/geo_features.parquet").where(
        F.col("Prov_Terr").isin(*QUEBEC_CODES) & (F.col("gpkg_file") == "transit_layers.gpkg"))
    per_layer = {r["layer"]: r["count"] for r in layers.groupBy("layer").count().collect()}
    assert counts == {"transit_stops": per_layer["Stops"], "transit_routes": per_layer["SHAPES"]}


def test_overwrite_replaces_rows_and_columns(spark):
    schema = fresh_schema(spark, "t_over")
    overwrite_table(spark, spark.range(5).withColumn("a", F.lit("x")), f"{schema}.t")
    overwrite_table(spark, spark.range(2).select(F.col("id").alias("b")), f"{schema}.t")
    assert [(t.name, t.tableType) for t in spark.catalog.listTables(schema)] == [("t", "MANAGED")]
    t = spark.table(f"{schema}.t")
    assert t.columns == ["b"] and t.count() == 2


def test_csv_round_trip_keeps_awkward_text(spark):
    work = tempfile.mkdtemp(prefix="tessera-csv-")
    # Made-up records for the test: quotes, commas, a newline and accents.
    rows = [(1, 'Salle "Le Pont", annexe', "Québec"), (2, "ligne\nsuivante", "QC"),
            (3, "", None)]
    df = spark.createDataFrame(rows, "Index long, Facility_Name string, Prov_Terr string")
    write_csv(df, f"{work}/out", multiLine="true")
    back = read_csv(spark, f"{work}/out", df.schema, multiLine="true")
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, 'Salle "Le Pont", annexe', "Québec"), (2, "ligne\nsuivante", "QC"),
                   (3, None, None)]


def test_file_inputs_read_real_files(spark):
    raw = tempfile.mkdtemp(prefix="tessera-raw-")
    # Made-up input files for the test.
    with open(f"{raw}/fac.csv", "w", encoding="utf-8") as fh:
        fh.write('Index,Facility_Name,Prov_Terr\n1,"École ""A"", nord",QC\n2,B,ON\n3,C,24\n')
    with zipfile.ZipFile(f"{raw}/gtfs_demo.zip", "w") as z:
        z.writestr("stops.txt", "stop_id,stop_name,stop_lat,stop_lon\n0007,Gare, 45.5,-73.6\n")
        z.writestr("gtfs/trips.txt", "route_id,trip_id\nr,t\n")
        z.writestr("../evil.txt", "x")
    manifest = spark.createDataFrame(
        [("fac.csv", "csv", "light", "facilities", "prov_terr", None),
         ("gtfs_demo.zip", "gtfs", "light", "transit_demo", None, "Demo Transit")],
        "file_name string, kind string, tier string, table_name string, region_col string, "
        "agency string")
    schema = fresh_schema(spark, "t_files")
    rep = {r["table_name"]: r for r in run_setup(
        spark, FileInputs(spark, manifest, raw), schema, "quick").collect()}
    assert (rep["facilities"]["total_rows"], rep["facilities"]["kept_rows"]) == (3, 2)
    assert rep["transit_demo_stops"]["saved_rows"] == 1
    assert rep["transit_demo_trips"]["status"] == "skipped"
    stop = spark.table(f"{schema}.transit_demo_stops").collect()[0]
    assert (stop["feed"], stop["stop_id"], stop["stop_lat"], stop["agency"]) == (
        "demo", "0007", 45.5, "Demo Transit")
    assert not os.path.exists(os.path.join(os.path.dirname(raw), "evil.txt"))
