"""Column profiles of the raw input tables.

One aggregate per table computes, for every column at once, the NULL count,
the blank-text count and the exact distinct count.  Spark plans the several
distinct counts with one expand-and-aggregate, partially aggregated on each
partition before the shuffle, so the table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..tables import read_table

PROFILED_TABLES = ("facility_rows", "geo_features", "gpkg_layers", "gtfs_stops", "gtfs_routes",
                   "gtfs_trips", "gtfs_stop_times", "feed_members", "load_manifest",
                   "volume_files")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, rows, nulls, blanks, distinct_values)`` per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.rlike(r"^\s*$")).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"b{i}"))
        aggs.append(F.countDistinct(c).alias(f"d{i}"))
    wide = df.agg(*aggs)
    per_col = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                 F.col(f"n{i}").cast("long").alias("nulls"),
                                 F.col(f"b{i}").cast("long").alias("blanks"),
                                 F.col(f"d{i}").cast("long").alias("distinct_values"))
                        for i, f in enumerate(df.schema.fields)])
    return wide.select(F.lit(table_name).alias("table_name"), F.col("_rows").cast("long"),
                       F.explode(per_col).alias("c")).select(
        "table_name", "c.column_name", F.col("_rows").alias("rows"), "c.nulls", "c.blanks",
        "c.distinct_values")


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of every raw input table."""
    out = None
    for t in PROFILED_TABLES:
        p = column_profile(read_table(spark, folder, t), t)
        out = p if out is None else out.unionByName(p)
    return out
