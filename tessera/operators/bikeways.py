"""Nearest bikeways, measured to any point along their lines, and connected pieces of the network.

For the nearest ones, points and lines are put into square cells, and both sides' cells are halved in steps
from one covering everything.  In each step a pair of cells is kept only if it can still hold the nearest
line of some point.  Only lines in the cells left at the end are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geometry import EPSG_3347, project, ring_segments
from ..functions.graph import component_labels
from ..functions.region import region_match
from ..sources.gpkg import decode_geometry
from ..tables import read_table, saved, tune_session

#: Edge of the cells in metres after ``STEPS`` steps.
EDGE_M = 2_000.0
#: Each step divides a cell's edge by this; the first cells are larger than the Earth.
SPLIT, STEPS = 4, 8
#: Further steps at most, taken where cells would hold more lines than this on average.
MORE_STEPS, CELL_LINES = 5, 8

# Comfort class of each bikeway type, as delivered.
COMFORT = {"cycle track": "high", "local street bikeway": "high", "bike path": "high",
           "multi-use path": "medium", "painted bike lane": "low"}

#: Ends of lines at most this far apart in metres are joined.
JOIN_M = 1.0


def _edge(steps: int) -> float:
    """Edge in metres of the cells after so many steps, which is also the longest piece a line is cut into."""
    return EDGE_M * SPLIT ** (STEPS - steps)


def _cell(point: Column, x: str, y: str, edge: float) -> list[Column]:
    return [F.floor(point["x"] / edge).alias(x), F.floor(point["y"] / edge).alias(y)]


def _length(s: str) -> Column:
    a, b = F.col(s)["a"], F.col(s)["b"]
    return F.hypot(b["x"] - a["x"], b["y"] - a["y"])


def steps_for(lines: DataFrame) -> int:
    """Steps after which cells hold few ``lines``, but are no smaller than most lines are long."""
    further = range(STEPS, STEPS + MORE_STEPS + 1)
    total, length, *cells = lines.agg(F.count(F.lit(1)), F.avg(_length("s")), *[
        F.approx_count_distinct(F.struct("kind", *_cell(F.col("s.a"), "x", "y", _edge(steps)))) for steps in further]).first()
    fitting = [steps for steps in further if steps == STEPS or _edge(steps) >= (length or 0)]
    return next((steps for steps, n in zip(fitting, cells) if n * CELL_LINES >= total), fitting[-1])


def _coarser(cells: DataFrame, x: str, y: str, before: int, names: list[str]) -> DataFrame:
    """Distinct cells so many steps ``before``, with the cells that hold them one step earlier (``names``)."""
    size = SPLIT ** before
    here = cells.select("kind", F.floor(F.col(x) / size).alias(x), F.floor(F.col(y) / size).alias(y)).distinct()
    return here.select("*", *[F.floor(F.col(c) / SPLIT).alias(n) for c, n in zip((x, y), names)])


def near_cells(points: DataFrame, lines: DataFrame, steps: int) -> DataFrame:
    """``kind, px, py, lx, ly``: the cells of lines that may hold the nearest line of a point cell.

    ``points`` holds ``kind, px, py`` and ``lines`` holds ``kind, lx, ly``, the cell where a piece starts.
    They are cells after ``steps`` steps.
    """
    pairs = None
    for step in range(steps + 1):
        p, q = _coarser(points, "px", "py", steps - step, ["ux", "uy"]), _coarser(lines, "lx", "ly", steps - step, ["vx", "vy"])
        if pairs is None:
            pairs = p.drop("ux", "uy").join(q.drop("vx", "vy"), "kind")
        else:
            up = pairs.select("kind", *[F.col(a).alias(b) for a, b in zip(("px", "py", "lx", "ly"), ("ux", "uy", "vx", "vy"))])
            pairs = up.join(p, ["kind", "ux", "uy"]).join(q, ["kind", "vx", "vy"])
        size = _edge(step)
        dx, dy = F.abs(F.col("px") - F.col("lx")), F.abs(F.col("py") - F.col("ly"))
        # A piece may leave the cell of its start by its own length, and rounding by less than a metre.
        least = F.hypot(F.greatest(dx - 1, F.lit(0)) * size, F.greatest(dy - 1, F.lit(0)) * size) - _edge(steps) - 1
        most = F.hypot((dx + 1) * size, (dy + 1) * size)
        bound = F.min(most).over(Window.partitionBy("kind", "px", "py"))
        pairs = pairs.withColumn("bound", bound).where(least <= F.col("bound")).select("kind", "px", "py", "lx", "ly")
    return pairs


def _distance(p: Column, a: Column, b: Column) -> Column:
    """Distance from ``p`` to the nearest point of the segment from ``a`` to ``b``."""
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    along = F.coalesce(F.try_divide((p["x"] - a["x"]) * dx + (p["y"] - a["y"]) * dy, dx * dx + dy * dy), F.lit(0.0))
    t = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    return F.hypot(p["x"] - a["x"] - t * dx, p["y"] - a["y"] - t * dy)


def nearest_lines(spark: SparkSession, points: DataFrame, lines: DataFrame, kinds: list[str]) -> DataFrame:
    """``id, kind, fid, distance``: the nearest line of each of ``kinds`` to every point, ties to the smallest ``fid``.

    ``points`` holds ``id`` and ``p`` (``x``, ``y`` in metres), ``lines`` holds ``fid``, ``kind`` and a segment ``s``
    from ``a`` to ``b``.
    """
    # Of equal segments only the smallest ``fid`` can be the nearest.
    lines = saved(spark, lines.groupBy("kind", "s").agg(F.min("fid").alias("fid")), "line-segments")
    steps = steps_for(lines)
    edge, a, b = _edge(steps), F.col("s.a"), F.col("s.b")
    pieces = F.greatest(F.ceil(_length("s") / edge), F.lit(1))
    cut = lines.withColumn("n", pieces).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    start = F.struct(*[(a[c] + (b[c] - a[c]) * F.col("i") / F.col("n")).alias(c) for c in "xy"])
    placed = saved(spark, cut.select("fid", "kind", "s", *_cell(start, "lx", "ly", edge)).distinct(), "line-cells")
    here = saved(spark, points.select("id", "p", *_cell(F.col("p"), "px", "py", edge)), "point-cells")
    point_cells = here.select("px", "py").distinct().withColumn("kind", F.explode(F.array(*map(F.lit, kinds))))
    pairs = near_cells(point_cells, placed.select("kind", "lx", "ly").distinct(), steps)
    measured = here.join(pairs, ["px", "py"]).join(placed, ["kind", "lx", "ly"]).select(
        "id", "kind", F.struct(_distance(F.col("p"), a, b).alias("distance"), "fid").alias("near"))
    return measured.groupBy("id", "kind").agg(F.min("near").alias("near")).select("id", "kind", "near.fid", "near.distance")


def school_bikeway_access(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest bikeway of high, medium and low comfort to each Quebec school, in metres."""
    tune_session(spark)
    schools = (read_table(spark, folder, "facility_rows").where("source_file = 'schools_odef.csv'").where(region_match("Prov_Terr"))
               .where("Latitude BETWEEN 44.99 AND 62.59 AND Longitude BETWEEN -79.77 AND -57.10").dropDuplicates(["Index"])
               .select(F.col("Index").alias("id"), project(F.col("Longitude"), F.col("Latitude"), EPSG_3347).alias("p")))
    comfort = F.create_map(*[F.lit(v) for pair in COMFORT.items() for v in pair])[F.col("subType")]
    lines = (read_table(spark, folder, "geo_features").where("layer = 'cycling_network'").where(region_match("Prov_Terr"))
             .where(F.col("subType").isin(*COMFORT)).select("fid", comfort.alias("kind"), decode_geometry("geom").alias("g"))
             .select("fid", "kind", F.explode(ring_segments(F.col("g"))).alias("s")))
    return nearest_lines(spark, schools, lines, sorted(set(COMFORT.values()))).select(
        F.col("id").alias("index"), F.col("kind").alias("comfort"), "fid", F.col("distance").alias("distance_m"))


def connected_lines(spark: SparkSession, ends: DataFrame) -> DataFrame:
    """``fid, component``: features joined by ends within ``JOIN_M``, named after a common cell.

    ``ends`` holds ``fid, x, y``.  Cells are so small that all ends in one are joined, so ends
    are compared only with those of other cells, and any number of lines may meet at one place.
    """
    edge = 0.7 * JOIN_M
    placed = saved(spark, ends.select("fid", "x", "y", F.struct(F.floor(F.col("x") / edge).alias("i"), F.floor(F.col("y") / edge).alias("j"))
                                      .alias("cell")), "line-ends")
    places = placed.select("x", "y", "cell").distinct()
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(-2, 3) for j in range(-2, 3) if (i, j) > (0, 0)])
    around = places.withColumn("step", F.explode(steps)).select(
        F.col("cell").alias("src"), F.col("x").alias("ox"), F.col("y").alias("oy"),
        F.struct((F.col("cell.i") + F.col("step.i")).alias("i"), (F.col("cell.j") + F.col("step.j")).alias("j")).alias("cell"))
    close = (around.join(places, "cell").where(F.hypot(F.col("x") - F.col("ox"), F.col("y") - F.col("oy")) <= JOIN_M)
             .select("src", F.col("cell").alias("dst")))
    first = placed.groupBy("fid").agg(F.min("cell").alias("src"))
    own = placed.join(first, "fid").select("src", F.col("cell").alias("dst"))
    labels = component_labels(spark, own.unionByName(close).distinct())
    return first.join(labels.withColumnRenamed("node", "src"), "src").select("fid", "component")


def cycling_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected piece of the Quebec cycling network for every feature, named after its smallest ``fid``."""
    tune_session(spark)
    features = saved(spark, read_table(spark, folder, "geo_features").where("layer = 'cycling_network'").where(region_match("Prov_Terr"))
                     .select("fid", decode_geometry("geom").alias("g")).where("g IS NOT NULL AND NOT g.is_empty"), "bikeways")
    lines = features.select("fid", F.explode("g.parts").alias("part")).where("part.dim = 1").select("fid", F.col("part.rings")[0].alias("line"))
    ends = lines.select("fid", F.explode(F.array(F.get("line", F.lit(0)), F.try_element_at("line", F.lit(-1)))).alias("v")).where("v IS NOT NULL")
    found = features.select("fid").join(connected_lines(spark, ends.select("fid", "v.x", "v.y")), "fid", "left")
    # A feature without lines is a piece of its own.
    named = saved(spark, found.select("fid", F.coalesce(F.to_json("component"), F.col("fid").cast("string")).alias("piece")), "pieces")
    pieces = named.groupBy("piece").agg(F.min("fid").alias("component"), F.count(F.lit(1)).alias("size"))
    return named.join(pieces, "piece").select("fid", "component", "size")
