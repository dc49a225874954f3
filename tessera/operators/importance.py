"""Importance of stops in the network of scheduled movements (PageRank).

The rank of a node is the sum of what reaches it over paths of every length, each
step weakened by the damping factor.  Adding up the steps without sharing out the
rank of dead ends and scaling the sums to 1 at the end gives the same ranks as
sharing it evenly, so no step needs a total of the whole graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_distinct, saved, tune_session
from .schedule import TRIP, stop_times_by_trip

#: Steps between two writes of the state, which also decide whether to go on.
STEPS = 10


def page_rank(spark: SparkSession, nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
              tolerance: float = 1e-8) -> DataFrame:
    """``node, rank`` for every row of ``nodes``; the ranks sum to 1.

    ``nodes`` holds distinct ``node`` values and ``edges`` one row per directed
    edge ``src, dst, weight`` between them.  The search ends when all further steps
    together can change the sum of the ranks by less than ``tolerance`` of it.
    """
    total = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    passed = edges.join(total, "src").select("src", "dst", (F.lit(damping) * F.col("weight") / F.col("total")).alias("share"),
                                             F.lit(0.0).alias("keep"))
    # An edge from each node to itself carries its sum into the next step.
    kept = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("share"), F.lit(1.0).alias("keep"))
    links = saved(spark, passed.unionByName(kept), "links")
    state = nodes.select("node", F.lit(1.0).alias("new"), F.lit(1.0).alias("sum"))
    while True:
        for _ in range(STEPS):
            arriving = F.col("new") * F.col("share")
            state = (state.join(links.withColumnRenamed("src", "node"), "node").groupBy(F.col("dst").alias("node"))
                     .agg(F.sum(arriving).alias("new"), F.sum(F.col("sum") * F.col("keep") + arriving).alias("sum")))
        state = saved(spark, state, "ranks")
        new, whole = state.agg(F.sum("new"), F.sum("sum")).first()
        if not whole or new * damping / (1 - damping) <= tolerance * whole:
            return state.select("node", (F.col("sum") / F.lit(whole)).alias("rank"))


def stop_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every stop; an edge weighs as much as trips ride it."""
    tune_session(spark)
    node = F.struct("feed", "stop_id")
    rides = stop_times_by_trip(spark, folder, "stop_id").where(F.col("seq").isNotNull()).select(
        node.alias("src"), F.lead(node).over(Window.partitionBy(*TRIP).orderBy("seq")).alias("dst"))
    edges = rides.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("weight"))
    nodes = read_distinct(spark, folder, "gtfs_stop_times", "feed", "stop_id").select(node.alias("node"))
    return page_rank(spark, nodes, edges).select("node.feed", "node.stop_id", "rank")
