"""National transit tables from the raw feed archives of many operators.

Each load replaces its table and writes what it could not read to a second one,
named like the first with ``_problems`` at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import as_double, as_int, gtfs_seconds
from ..sources.archives import first_rows, member_rows, problems, read_members
from ..tables import fresh_schema, overwrite_table, read_table

STOP_MEMBERS = {"stops.txt": ("stop_id", "stop_name", "stop_lat", "stop_lon"), "agency.txt": ("agency_name",),
                "stop_times.txt": ("trip_id", "stop_sequence", "stop_id")}
TIMETABLE_MEMBERS = {"stop_times.txt": ("trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time"),
                     "trips.txt": ("trip_id", "route_id"), "routes.txt": ("route_id", "route_short_name"),
                     "stops.txt": ("stop_id", "stop_name")}


def _written(spark: SparkSession, table: DataFrame, lines: DataFrame, name: str) -> DataFrame:
    overwrite_table(spark, table, name)
    overwrite_table(spark, problems(lines), f"{name}_problems")
    return spark.table(name)


def load_stops(spark: SparkSession, archives: DataFrame, name: str) -> DataFrame:
    """Write table ``name``: every stop of every archive with its operator and number of visits.

    Lines with one ``stop_id`` are copies.  A visit is a distinct trip and
    ``stop_sequence``; they are counted before they meet the stops, so that a busy
    stop is no heavy key.
    """
    lines = read_members(spark, archives, STOP_MEMBERS)
    stops = first_rows(lines, "stops.txt", STOP_MEMBERS["stops.txt"], "stop_id")
    agency = (member_rows(lines, "agency.txt", STOP_MEMBERS["agency.txt"])
              .groupBy("path").agg(F.min_by("agency_name", "line").alias("agency_name")))
    visits = (member_rows(lines, "stop_times.txt", STOP_MEMBERS["stop_times.txt"]).drop("line").distinct()
              .groupBy("path", "stop_id").agg(F.count("*").alias("visits")))
    table = stops.join(agency, "path", "left").join(visits, ["path", "stop_id"], "left").select(
        "path", "stop_id", "stop_name", as_double("stop_lat").alias("stop_lat"), as_double("stop_lon").alias("stop_lon"),
        "agency_name", F.coalesce("visits", F.lit(0)).alias("visits"))
    return _written(spark, table, lines, name)


def load_timetable(spark: SparkSession, archives: DataFrame, name: str) -> DataFrame:
    """Write table ``name``: every scheduled stop of every archive, with route and stop names.

    Identifiers hold within one archive.  A stop time stays when its trip, route
    or stop has no line; the columns from there are NULL.
    """
    lines = read_members(spark, archives, TIMETABLE_MEMBERS)
    trips, routes, stops = (first_rows(lines, f"{m}.txt", TIMETABLE_MEMBERS[f"{m}.txt"], key)
                            for m, key in (("trips", "trip_id"), ("routes", "route_id"), ("stops", "stop_id")))
    times = member_rows(lines, "stop_times.txt", TIMETABLE_MEMBERS["stop_times.txt"]).withColumn("stop_sequence", as_int("stop_sequence"))
    times = (times.groupBy("path", "trip_id", "stop_sequence")
             .agg(F.min_by(F.struct("stop_id", "arrival_time", "departure_time"), "line").alias("r"))
             .select("path", "trip_id", "stop_sequence", "r.*"))
    table = (times.join(trips, ["path", "trip_id"], "left").join(routes, ["path", "route_id"], "left")
             .join(stops, ["path", "stop_id"], "left")
             .select("path", "trip_id", "stop_sequence", "stop_id", "stop_name", "route_id", "route_short_name",
                     gtfs_seconds("arrival_time").alias("arrival_s"), gtfs_seconds("departure_time").alias("departure_s")))
    return _written(spark, table, lines, name)


def national_transit_stops(spark: SparkSession, folder: str) -> DataFrame:
    """National stops table of all feed archives."""
    return load_stops(spark, read_table(spark, folder, "feed_archives"), f"{fresh_schema(spark, 'national')}.stops")


def national_timetable(spark: SparkSession, folder: str) -> DataFrame:
    """National timetable of all feed archives."""
    return load_timetable(spark, read_table(spark, folder, "feed_archives"), f"{fresh_schema(spark, 'national')}.timetable")
