"""Facilities and built infrastructure side by side per census subdivision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.region import QUEBEC_CODES, region_match
from ..sources.gpkg import decode_geometry
from ..tables import read_distinct, read_table, tune_session
from .facilities import quebec_rows
from .geo import line_length

BRIDGES, CYCLING, PEDESTRIAN = "odi_bridges_tunnels", "cycling_network", "pedestrian_network"


def infrastructure_per_csd(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities, bridges, kilometres of cycling network and pedestrian features per subdivision.

    Features delivered again under a new number count once.  Only geometries of
    the cycling network are decoded.
    """
    tune_session(spark)
    facilities = (quebec_rows(read_distinct(spark, folder, "facility_rows")).where("CSDuid IS NOT NULL")
                  .groupBy(F.col("CSDuid").alias("csduid")).agg(F.count(F.lit(1)).alias("facilities")))
    layer = F.col("layer")
    features = read_table(spark, folder, "geo_features").where(
        layer.isin(BRIDGES, CYCLING, PEDESTRIAN) & region_match("Prov_Terr", QUEBEC_CODES) & F.col("CSDUID").isNotNull())
    once = features.dropDuplicates([c for c in features.columns if c != "fid"]).select(
        F.col("CSDUID").alias("csduid"), "layer", F.when(layer == CYCLING, F.col("geom")).alias("geom"))
    built = (once.select("csduid", "layer", decode_geometry("geom").alias("g"))
             .select("csduid", "layer", line_length(F.col("g")).alias("metres"))
             .groupBy("csduid").agg(F.count_if(layer == BRIDGES).alias("bridges"), (F.sum("metres") / 1000.0).alias("cycling_km"),
                                    F.count_if(layer == PEDESTRIAN).alias("pedestrian_features")))
    return facilities.join(built, "csduid", "full").select("csduid", "facilities", "bridges", "cycling_km", "pedestrian_features").na.fill(0)
