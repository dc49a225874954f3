"""Session settings that the Python passes over texts need."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..workers import ship_package

#: Rows that a worker gets at a time: a few megabytes of text, which stay in its caches.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    """Ship the package to the workers and keep their batches small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
