"""Journeys over a timetable, with changes at the same stop.

The search goes in rounds of one ride each.  Every round joins the best time known
at each stop with the stop times, finds per trip which rows can be boarded or
left, and keeps the improved times.  It ends when no time improves.  Only trips that
call at a stop improved in the last round are looked at again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import as_int, gtfs_seconds
from ..tables import read_distinct, saved, tune_session
from .calendars import running_trips
from .proximity import FACILITY, nearest_stops, quebec_facility_points, stop_points
from .schedule import TRIP

NODE = ["feed", "stop_id"]


def timetable(spark: SparkSession, folder: str, trips: DataFrame) -> DataFrame:
    """``feed, trip_id, seq, stop_id, arr, dep`` of the given trips."""
    times = read_distinct(spark, folder, "gtfs_stop_times", *TRIP, "stop_id", "stop_sequence", "arrival_time", "departure_time")
    return times.join(trips.select(*TRIP).distinct(), TRIP, "left_semi").select(
        *TRIP, as_int("stop_sequence").alias("seq"), "stop_id", gtfs_seconds("arrival_time").alias("arr"),
        gtfs_seconds("departure_time").alias("dep")).where(F.col("seq").isNotNull())


def _search(spark: SparkSession, times: DataFrame, start: DataFrame, ride, best) -> DataFrame:
    """``feed, stop_id, time``: the best time at every stop, by rides from or to ``start``.

    ``ride`` turns stop times with the ``time`` known at their stop into new times,
    and ``best`` (a minimum or maximum) chooses between them.
    """
    times = saved(spark, times, "timetable")
    known = saved(spark, start.select(*NODE, "time", F.lit(True).alias("new")), "times")
    while not known.where("new").isEmpty():
        touched = times.join(known.where("new").select(*NODE), NODE, "left_semi").select(*TRIP).distinct()
        found = ride(times.join(touched, TRIP, "left_semi").join(known.drop("new"), NODE, "left"))
        both = known.select(*NODE, "time", F.col("time").alias("old")).unionByName(found.withColumn("old", F.lit(None).cast("long")))
        known = saved(spark, both.groupBy(*NODE).agg(best("time").alias("time"), F.max("old").alias("old")).select(
            *NODE, "time", (~F.col("time").eqNullSafe(F.col("old"))).alias("new")), "times")
    return known.drop("new")


def earliest_arrivals(spark: SparkSession, times: DataFrame, start: DataFrame) -> DataFrame:
    """``feed, stop_id, time``: the earliest arrival from the stops of ``start``, each left from its ``time`` on."""
    earlier = Window.partitionBy(*TRIP).orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)

    def ride(rows: DataFrame) -> DataFrame:
        aboard = F.max(F.col("dep") >= F.col("time")).over(earlier)
        return rows.withColumn("aboard", aboard).where(F.col("aboard") & F.col("arr").isNotNull()).select(*NODE, F.col("arr").alias("time"))

    return _search(spark, times, start, ride, F.min)


def latest_departures(spark: SparkSession, times: DataFrame, goal: DataFrame) -> DataFrame:
    """``feed, stop_id, time``: the latest departure that still reaches a stop of ``goal`` by its ``time``."""
    later = Window.partitionBy(*TRIP).orderBy("seq").rangeBetween(1, Window.unboundedFollowing)

    def ride(rows: DataFrame) -> DataFrame:
        left = F.max(F.when(F.col("arr") <= F.col("time"), F.col("arr"))).over(later)
        return rows.withColumn("left", left).where(F.col("left") >= F.col("dep")).select(*NODE, F.col("dep").alias("time"))

    return _search(spark, times, goal, ride, F.max)


def earliest_arrival_from_hub(spark: SparkSession, folder: str, feed: str = "nordrive", hub: str = "0000001",
                              leave_s: int = 25_200, service: str = "SEM") -> DataFrame:
    """Earliest scheduled arrival at every stop reached from the hub, leaving at 07:00 on weekday service."""
    tune_session(spark)
    trips = read_distinct(spark, folder, "gtfs_trips", *TRIP, "service_id").where(F.col("service_id") == service)
    start = spark.range(1).select(F.lit(feed).alias("feed"), F.lit(hub).alias("stop_id"), F.lit(leave_s).cast("long").alias("time"))
    return (earliest_arrivals(spark, timetable(spark, folder, trips), start)
            .where((F.col("feed") != feed) | (F.col("stop_id") != hub)).select(*NODE, F.col("time").alias("earliest_arrival_s")))


def hospital_access_by_transit(spark: SparkSession, folder: str, date: str = "2025-03-12", by_s: int = 32_400) -> DataFrame:
    """Latest time to leave each stop and still reach a hospital by 09:00 on an ordinary weekday.

    The stop nearest to a hospital counts as the hospital.
    """
    tune_session(spark)
    hospitals = read_distinct(spark, folder, "facility_rows", "source_file", "Index", "Facility_Type").where("Facility_Type = 'hospitals'")
    places = quebec_facility_points(spark, folder).join(hospitals.select("source_file", F.col("Index").alias("index")), FACILITY, "left_semi")
    goal = (nearest_stops(spark, places, stop_points(spark, folder), FACILITY)
            .select(*NODE, F.lit(by_s).cast("long").alias("time")).distinct())
    trips = running_trips(spark, folder).where(F.col("service_date") == F.lit(date).cast("date"))
    return latest_departures(spark, timetable(spark, folder, trips), goal).select(*NODE, F.col("time").alias("latest_departure_s"))
