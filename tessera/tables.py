"""Reading the raw input tables and session settings shared by all jobs.

Every job takes a folder of Parquet tables (one ``<name>.parquet`` each) and
reads only what it needs; Spark prunes columns and pushes filters into the
scan, so jobs select their columns early.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw input table from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_distinct(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read a raw table with exact repeated rows collapsed to one.

    ``columns``, when given, are the only ones read and compared.  They must
    include the table's key wherever rows are counted.

    Feeds and files are delivered with verbatim duplicate lines; every count in
    the transit and facility jobs treats such a copy as one row.  ``distinct``
    is a hash aggregate with a map-side partial step, so copies are dropped
    before the shuffle on each partition and a hot key never lands whole in one
    task before it is reduced.
    """
    table = read_table(spark, folder, name)
    return (table.select(*columns) if columns else table).distinct()


def read_distinct_by(spark: SparkSession, folder: str, name: str, *keys: str,
                     columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct rows, hash-partitioned on ``keys``.

    ``columns``, when given, are read besides the keys, and no others.

    Used for tables whose later work groups or windows by the same keys (stop
    times by trip): the one shuffle that removes copies also co-locates each
    key, so the following aggregate or window needs no further exchange.
    Only for keys without heavy hitters (a trip has a bounded number of stops).
    """
    table = read_table(spark, folder, name)
    return (table.select(*keys, *columns) if columns else table).repartition(*keys).distinct()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Cluster sessions set ``spark.checkpoint.dir`` to a folder every executor
    can reach.  A session without one (a local trial) gets a folder under the
    warehouse directory, the one place such a session writes anyway.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        d = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


#: Makes Spark delete the shuffle files of a query as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage: steps that use the rows more than once do not compute
    them again, and a lost executor costs only a reread.  The shuffle files
    behind the rows are deleted, so the steps of a long job do not add up on disk.
    """
    path, before = scratch_path(spark, purpose), spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def tune_session(spark: SparkSession) -> None:
    """Adaptive execution: runtime re-planning, skew-join splitting, partition coalescing.

    AQE also turns a sort-merge join into a broadcast join when a side's
    shuffled size turns out small at runtime, which is the size-checked
    broadcast every dimension join here relies on.  Broadcasts planned from file
    sizes are off: a small file may hold many rows, and exploding them multiplies
    what the driver has to hold.  Shuffles start with many partitions, which are
    merged up to a size, so a task's share does not grow with the tables.  Schedules
    compress well and take some fifty times as much memory, so sizes are small, for
    the parts of files that a task reads too.  For the same reason the rows of a hub
    stop are split among tasks long before they reach Spark's usual 256 MB.
    """
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1000")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8m")


# ---------------------------------------------------------------- managed tables

def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create the target schema when absent, optionally at a chosen location.

    ``schema`` may name its catalog too, as in ``catalog.schema``.
    """
    loc = f" LOCATION '{location}'" if location else ""
    quoted = ".".join(f"`{part}`" for part in schema.split("."))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted}{loc}")


def overwrite_table(spark: SparkSession, df: DataFrame, name: str,
                    fmt: str = "parquet") -> None:
    """Replace the rows and the columns of table ``schema.table`` or ``catalog.schema.table`` with ``df``.

    Delta overwrites atomically by itself.  For plain file formats the rows go
    to a managed staging table first, which takes the name once every task has
    committed.  The old files go with the old table.  A run stopped before the
    rename may leave its staging table behind; a rerun writes the table again.
    """
    if fmt == "delta":
        (df.write.format("delta").mode("overwrite").option("overwriteSchema", "true")
         .saveAsTable(name))
        return
    staging = f"{name}_staging_{uuid.uuid4().hex}"
    df.write.format(fmt).saveAsTable(staging)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    within_catalog = ".".join(name.split(".")[-2:])  # a table cannot be renamed into another catalog
    spark.sql(f"ALTER TABLE {staging} RENAME TO {within_catalog}")


def row_count(spark: SparkSession, name: str) -> int:
    """Rows of a saved table, read back from storage."""
    return spark.table(name).count()


def table_inventory(spark: SparkSession, schema: str) -> DataFrame:
    """Every table of ``schema`` (temporary views excluded) with its row count, by name.

    The per-table counts are one union of small aggregates, so all tables are
    counted in a single job; Parquet answers a row count from file footers.
    """
    names = sorted(t.name.lower() for t in spark.catalog.listTables(schema)
                   if not t.isTemporary)
    if not names:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    from pyspark.sql import functions as F
    parts = [spark.table(f"{schema}.`{n}`").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), F.col("row_count").cast("long"))
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.col("table_name").cast("binary"))


def fresh_schema(spark: SparkSession, prefix: str) -> str:
    """Create a new, empty schema located under the shared checkpoint folder.

    Each setup or load job gets its own, so tables left by earlier runs never
    mix into its result.
    """
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    ensure_schema(spark, name, f"{checkpoint_dir(spark)}/schemas/{name}")
    return name
