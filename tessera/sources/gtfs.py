"""GTFS feed members as typed DataFrames.

A feed member is a CSV text file.  Every field is read as text first, so
identifiers keep leading zeros and times such as ``25:10:00`` stay as given;
then the known numeric columns are cast.  An empty field is NULL in every
column; numeric fields ignore surrounding spaces and anything that is not a
number becomes NULL.  Columns the standard does not type stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import as_double, as_int, blank_to_null

# Numeric columns of the four members a feed load reads, by member.
MEMBER_TYPES = {
    "stops": {"stop_lat": "double", "stop_lon": "double", "location_type": "int",
              "wheelchair_boarding": "int"},
    "routes": {"route_type": "int"},
    "trips": {"direction_id": "int", "wheelchair_accessible": "int"},
    "stop_times": {"stop_sequence": "int", "pickup_type": "int", "drop_off_type": "int",
                   "shape_dist_traveled": "double"},
}

MEMBERS = tuple(MEMBER_TYPES)


def type_member(df: DataFrame, member: str) -> DataFrame:
    """Cast a member's raw text columns to their GTFS types, in one projection."""
    types = MEMBER_TYPES.get(member, {})
    cols = []
    for name in df.columns:
        kind = types.get(name)
        if kind == "int":
            cols.append(as_int(name).alias(name))
        elif kind == "double":
            cols.append(as_double(name).alias(name))
        else:
            cols.append(blank_to_null(F.col(name).cast("string")).alias(name))
    return df.select(*cols)


def tag_agency(df: DataFrame, agency: str) -> DataFrame:
    """Add the constant ``agency`` column, replacing one of that name."""
    return df.withColumn("agency", F.lit(agency))


def read_member(spark: SparkSession, feed_dir: str, member: str, line_breaks: bool = True) -> DataFrame:
    """Raw text of ``<feed_dir>/<member>.txt``, every column a string.

    Each feed is read on its own: Spark maps CSV columns by position across
    files, so reading two feeds with different header orders together would
    swap values.  A member whose quoted fields hold no ``line_breaks`` can be
    split among tasks.
    """
    return (spark.read.option("header", "true").option("escape", '"')
            .option("multiLine", str(line_breaks).lower())
            .option("inferSchema", "false").option("encoding", "UTF-8")
            .csv(f"{feed_dir.rstrip('/')}/{member}.txt"))
