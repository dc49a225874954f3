"""Filling unknown times of a trip from the known ones around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import as_double, as_int, gtfs_seconds
from ..tables import read_table, tune_session
from .schedule import TRIP


def _share(row: Column, before: Column, after: Column) -> Column:
    """How far a row lies between two others: by distance where it increases strictly, else by position."""
    by_distance = (row["distance"] - before["distance"]) / (after["distance"] - before["distance"])
    by_place = (row["place"] - before["place"]) / (after["place"] - before["place"])
    increasing = (before["distance"] < row["distance"]) & (row["distance"] < after["distance"])
    return F.when(increasing, by_distance).otherwise(by_place)


def stop_times_interpolated(spark: SparkSession, folder: str) -> DataFrame:
    """Stop times in seconds, unknown ones filled by linear interpolation within their trip.

    A row with one known time has it as the other too.  Rows before the first or
    after the last known time stay NULL.  Rows are shuffled once, by trip, for
    removing copies and for both windows.
    """
    tune_session(spark)
    raw = read_table(spark, folder, "gtfs_stop_times").select(
        *TRIP, as_int("stop_sequence").alias("stop_sequence"), "stop_id", gtfs_seconds("arrival_time").alias("arr"),
        gtfs_seconds("departure_time").alias("dep"), as_double("shape_dist_traveled").alias("distance"))
    times = raw.repartition(*TRIP).dropDuplicates([*TRIP, "stop_sequence"])
    order = Window.partitionBy(*TRIP).orderBy("stop_sequence")
    row = times.withColumn("place", F.row_number().over(order)).withColumn("known", F.coalesce("arr", "dep").isNotNull())
    mark = F.when(F.col("known"), F.struct("place", "distance", F.coalesce("arr", "dep").alias("arrival"), F.coalesce("dep", "arr").alias("departure")))
    placed = (row.withColumn("before", F.last(mark, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("after", F.first(mark, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))))
    share = _share(F.struct("place", "distance"), F.col("before"), F.col("after"))
    start = F.col("before.departure")
    between = F.when(~F.col("known"), F.floor(start + (F.col("after.arrival") - start) * share + 0.5))
    return placed.withColumn("between", between).select(
        *TRIP, "stop_sequence", "stop_id", F.coalesce("arr", "dep", "between").alias("arrival_s"),
        F.coalesce("dep", "arr", "between").alias("departure_s"), F.col("between").isNotNull().alias("interpolated"))
