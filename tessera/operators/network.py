"""Graph jobs over the stop-to-stop network of scheduled trips.

Edges come from consecutive stops of each trip (stop times are partitioned by
trip, so the ``lead`` window needs no extra shuffle) and are deduplicated
once.  Traversals are iterative joins that go on until nothing new is found.
Every round is written once to the shared checkpoint folder, so a lost
executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.graph import component_labels
from ..tables import read_distinct, saved, tune_session
from .schedule import TRIP, stop_times_by_trip

NODE = ["feed", "stop_id"]


def trip_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directed edges ``(feed, src, dst)`` between consecutive stops of a trip."""
    st = stop_times_by_trip(spark, folder, "stop_id").where(F.col("seq").isNotNull())
    w = Window.partitionBy(*TRIP).orderBy("seq")
    return (st.select("feed", F.col("stop_id").alias("src"),
                      F.lead("stop_id").over(w).alias("dst"))
            .where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .distinct())


def hop_distances(spark: SparkSession, edges: DataFrame, feed: str, start: str) -> DataFrame:
    """Fewest directed hops from ``(feed, start)`` to every reachable node (breadth-first)."""
    edges = saved(spark, edges.where(F.col("feed") == feed), "edges")
    frontier = visited = spark.range(1).select(
        F.lit(feed).alias("feed"), F.lit(start).alias("stop_id"), F.lit(0).alias("hops"))
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        reached = (frontier.select("feed", F.col("stop_id").alias("src")).join(edges, ["feed", "src"])
                   .select("feed", F.col("dst").alias("stop_id")).distinct()
                   .join(visited, NODE, "left_anti").withColumn("hops", F.lit(hops)))
        frontier = saved(spark, reached, "hops")
        visited = visited.unionByName(frontier)
    return visited


def stop_hop_distance_from_hub(spark: SparkSession, folder: str, feed: str = "nordrive",
                               hub: str = "0000001") -> DataFrame:
    """Hops from the hub stop to every stop it reaches along scheduled trips."""
    tune_session(spark)
    return hop_distances(spark, trip_edges(spark, folder), feed, hub)


def components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph within each feed.

    ``nodes``: ``(feed, stop_id)``; ``edges``: ``(feed, src, dst)``.  A
    component is named after the smallest ``stop_id`` of its given nodes in
    code-point order.
    Returns ``(feed, stop_id, component, size)`` for the given nodes.
    """
    def node(stop: str) -> F.Column:
        return F.struct("feed", F.col(stop).alias("stop_id"))

    linked = component_labels(spark, edges.select(node("src").alias("src"), node("dst").alias("dst")))
    labels = (nodes.distinct().withColumn("node", node("stop_id")).join(linked, "node", "left")
              .select(*NODE, F.coalesce("component.stop_id", "stop_id").alias("component")))
    sizes = labels.groupBy("feed", "component").agg(F.count(F.lit(1)).alias("size"), F.min("stop_id").alias("name"))
    return labels.join(sizes, ["feed", "component"]).select(*NODE, F.col("name").alias("component"), "size")


def transit_stop_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected parts of each feed's network of trips and parent stations."""
    tune_session(spark)
    stops = read_distinct(spark, folder, "gtfs_stops")
    st_nodes = read_distinct(spark, folder, "gtfs_stop_times", *NODE)
    nodes = stops.select(*NODE).unionByName(st_nodes).distinct()
    parent = (stops.where(F.trim("parent_station") != "")
              .select("feed", F.col("stop_id").alias("src"),
                      F.col("parent_station").alias("dst")))
    edges = trip_edges(spark, folder).unionByName(parent)
    return components(spark, nodes, edges)
