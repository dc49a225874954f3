"""Connected components of graphs held as edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import saved


def component_labels(spark: SparkSession, edges: DataFrame, large: bool = False) -> DataFrame:
    """``node, component`` for every node of the undirected ``edges`` (``src, dst``).

    The component is its smallest node.  Each round a node finds the smallest
    label among its neighbours and offers it to its own label's node too, so that
    whole groups join at once.  Then it takes that label's own label.  The number
    of rounds grows with the logarithm of the longest path, in whatever order its
    nodes are.  Rounds go on until no label changes, and each is written once to
    shared storage.  With ``large`` no labels are broadcast, so nothing that grows
    with the graph passes through the driver.
    """
    def side(df: DataFrame) -> DataFrame:
        return df.hint("merge") if large else df

    both = saved(spark, edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "edges")
    labels = saved(spark, both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("least"))
                   .select("node", F.least("node", "least").alias("label"), F.lit(True).alias("changed")), "labels")
    unknown = F.lit(None).cast(labels.schema["label"].dataType)
    while not labels.where("changed").isEmpty():
        near = (both.join(side(labels.select(F.col("node").alias("dst"), "label")), "dst")
                .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("near")))
        taken = labels.join(side(near), "node").select("node", F.col("label").alias("old"),
                                                       F.least("label", "near").alias("via"))
        offers = F.array(F.struct("node", "old", "via"), F.struct(F.col("old").alias("node"), unknown.alias("old"), "via"))
        best = taken.select(F.inline(offers)).groupBy("node").agg(F.max("old").alias("old"), F.min("via").alias("via"))
        follow = side(labels.select(F.col("node").alias("via"), "label"))
        labels = saved(spark, best.join(follow, "via").select(
            "node", "label", (F.col("label") != F.col("old")).alias("changed")), "labels")
    return labels.select("node", F.col("label").alias("component"))
