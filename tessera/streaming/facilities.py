"""Facility records read as a stream into one table per delivered file.

All tables are fed by one stream and one checkpoint.  Spark's file sink records the files
of each finished micro-batch in its own log, and readers follow that log.  A batch that is replayed
after a crash therefore adds nothing, and half-written files are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.names import normalize_columns
from ..functions.region import QUEBEC_CODES, region_match

TARGET = "target_table"
#: Table of records whose file the manifest does not list.
UNLISTED = "unlisted_facilities"


def ingest(spark: SparkSession, landing: str, schema: StructType, manifest: DataFrame, sink: str, checkpoint: str,
           codes=QUEBEC_CODES, files_per_trigger: int | None = None) -> DataFrame:
    """Append the region's records among the new files in ``landing``, and return all records ingested so far.

    Run it again with the same ``sink`` and ``checkpoint`` to go on where it stopped.
    ``manifest`` names the table of each file (``file_name, table_name``).
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = normalize_columns(reader.parquet(landing))
    targets = manifest.select(F.col("file_name").alias("source_file"), F.col("table_name").alias(TARGET)).dropDuplicates(["source_file"])
    kept = rows.where(region_match("prov_terr", codes)).join(targets, "source_file", "left").select(
        *rows.columns, F.coalesce(TARGET, F.lit(UNLISTED)).alias(TARGET))
    query = (kept.writeStream.format("parquet").partitionBy(TARGET).option("path", sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(kept.schema).parquet(sink).drop(TARGET)


def create_views(spark: SparkSession, sink: str, schema: str) -> list[str]:
    """Offer each table in ``sink`` as a view in ``schema`` that always shows the latest finished batch."""
    stored = spark.read.parquet(sink)
    names = sorted(r[0] for r in stored.select(TARGET).distinct().collect())  # one per delivered file
    columns = ", ".join(f"`{c}`" for c in stored.columns if c != TARGET)
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.`{name}` AS SELECT {columns} FROM parquet.`{sink}` WHERE {TARGET} = '{name}'")
    return names
