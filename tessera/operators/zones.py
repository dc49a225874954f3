"""Points counted inside polygons.

Each polygon is covered by square grid cells sized to its own extent.  A cell that no
ring enters lies wholly inside or outside, so its points are counted together.
Only points in the cells along the rings are tested one by one, and only against the
ring segments that can matter there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import bounds, ring_segments
from ..sources.gpkg import decode_geometry
from ..tables import read_table, saved, tune_session
from .proximity import quebec_facility_points, stop_points

#: A polygon spans about this many cells along its longer side.
CELLS_ACROSS = 16
#: Cell sizes are powers of two between these exponents, in units of the coordinates.
FINEST, COARSEST = -12, 10
CELL = ["level", "cx", "cy"]


def _size() -> Column:
    return F.pow(F.lit(2.0), F.col("level"))


def _contains(segments: Column, x: Column, y: Column) -> Column:
    """True when the point lies inside the rings or on one of them.

    Counts the segments crossed to the right of the point.  ``segments`` may leave out
    those wholly above, below or to the left of it.
    """
    def cross(s: Column) -> Column:
        return (s["b"]["x"] - s["a"]["x"]) * (y - s["a"]["y"]) - (s["b"]["y"] - s["a"]["y"]) * (x - s["a"]["x"])

    def on(s: Column) -> Column:
        return ((cross(s) == 0) & x.between(F.least(s["a"]["x"], s["b"]["x"]), F.greatest(s["a"]["x"], s["b"]["x"]))
                & y.between(F.least(s["a"]["y"], s["b"]["y"]), F.greatest(s["a"]["y"], s["b"]["y"])))

    def crossed(s: Column) -> Column:
        upward = s["b"]["y"] > s["a"]["y"]
        return ((s["a"]["y"] > y) != (s["b"]["y"] > y)) & F.when(upward, cross(s) > 0).otherwise(cross(s) < 0)

    return F.exists(segments, on) | (F.size(F.filter(segments, crossed)) % 2 == 1)


def polygon_cells(polygons: DataFrame, key: str) -> DataFrame:
    """``key``, cell, ``whole`` and ``segments`` of every cell that can hold points of a polygon.

    ``polygons`` holds ``key`` and the decoded geometry ``g``.  ``whole`` cells lie inside;
    for the others, ``segments`` decides about each point.
    """
    box = polygons.select(key, ring_segments(F.col("g")).alias("all"), bounds(F.col("g")).alias("b"))
    span = F.greatest(F.col("b.max_x") - F.col("b.min_x"), F.col("b.max_y") - F.col("b.min_y"))
    level = F.least(F.greatest(F.coalesce(F.ceil(F.log2(span / CELLS_ACROSS)), F.lit(FINEST)), F.lit(FINEST)), F.lit(COARSEST))
    cells = box.withColumn("level", level.cast("int"))
    for axis in ("x", "y"):
        cells = cells.withColumn(f"c{axis}", F.explode(F.sequence(F.floor(F.col(f"b.min_{axis}") / _size()), F.floor(F.col(f"b.max_{axis}") / _size()))))
    left, low = F.col("cx") * _size(), F.col("cy") * _size()

    def beside(s: Column) -> Column:
        """The segment reaches the cell's rows and is not wholly to its left."""
        return ((F.greatest(s["a"]["y"], s["b"]["y"]) >= low) & (F.least(s["a"]["y"], s["b"]["y"]) <= low + _size())
                & (F.greatest(s["a"]["x"], s["b"]["x"]) >= left))

    cells = cells.withColumn("segments", F.filter("all", beside))
    entered = F.exists("segments", lambda s: F.least(s["a"]["x"], s["b"]["x"]) <= left + _size())
    middle = _contains(F.col("segments"), left + _size() / 2, low + _size() / 2)
    return (cells.select(key, *CELL, (~entered).alias("whole"), "segments", middle.alias("middle"))
            .where(~F.col("whole") | F.col("middle")).drop("middle"))


def count_inside(spark: SparkSession, polygons: DataFrame, key: str, points: DataFrame, counts: list[str]) -> DataFrame:
    """``key`` and the sums of ``counts`` over the points inside each polygon; 0 when there are none.

    ``points`` holds ``x``, ``y`` and the columns ``counts``.  Points at one place are
    added up first, so a crowded place costs one row.
    """
    cells = saved(spark, polygon_cells(polygons, key), "polygon-cells")
    levels = [r.level for r in cells.select("level").distinct().collect()]  # one of the fixed sizes each
    sums = [F.sum(c).alias(c) for c in counts]
    placed = (points.groupBy("x", "y").agg(*sums).withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
              .withColumn("cx", F.floor(F.col("x") / _size())).withColumn("cy", F.floor(F.col("y") / _size())))
    together = cells.where("whole").select(key, *CELL).join(placed.groupBy(*CELL).agg(*sums), CELL)
    single = cells.where(~F.col("whole")).join(placed, CELL).where(_contains(F.col("segments"), F.col("x"), F.col("y")))
    found = together.select(key, *counts).unionByName(single.select(key, *counts)).groupBy(key).agg(*sums)
    return polygons.select(key).join(found, key, "left").select(key, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def zone_point_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Quebec facilities and transit stops inside each transit zone, rings included."""
    tune_session(spark)
    zones = (read_table(spark, folder, "geo_features").where("gpkg_file = 'transit_layers.gpkg' AND layer = 'zones'")
             .select("fid", decode_geometry("geom").alias("g")).where("g.kind = 'POLYGON' AND NOT g.is_empty"))
    facilities = quebec_facility_points(spark, folder).select("lon", "lat", F.lit(1).alias("facilities"), F.lit(0).alias("stops"))
    stops = stop_points(spark, folder).select("lon", "lat", F.lit(0).alias("facilities"), F.lit(1).alias("stops"))
    points = facilities.unionByName(stops).withColumnsRenamed({"lon": "x", "lat": "y"})
    return count_inside(spark, zones, "fid", points, ["facilities", "stops"])
