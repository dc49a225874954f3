"""Facility CSV files read by Spark's CSV reader.

Records are UTF-8 with a header.  Quotes are escaped by doubling them, so the
reader is told ``escape='"'``; Spark's default backslash escape misreads a
field that holds doubled quotes next to a comma.  Fields may hold line breaks
inside quotes, so files are read with ``multiLine``, one task per file.  Pass
``multiLine="false"`` for a large file known to have none, and Spark splits it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "escape": '"', "quote": '"',
               "multiLine": "true"}
#: Keeps outer spaces, and writes both NULL and an empty text as an empty field.
PLAIN_FIELDS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": "", "nullValue": ""}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             **options: str) -> DataFrame:
    """Read one CSV file or folder of CSV files.

    With ``schema`` the file is scanned once; without, Spark infers the types
    with an extra pass over the data, as a first load of an unknown file needs.
    """
    reader = spark.read.options(**CSV_OPTIONS).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write ``df`` as header-first CSV part files that ``read_csv`` reads back unchanged."""
    (df.write.mode("errorifexists").options(**CSV_OPTIONS).option("quoteAll", "false")
     .options(**options).csv(path))


def write_csv_files(df: DataFrame, path: str, file_column: str) -> None:
    """Write one CSV file for each value of ``file_column``, in a folder of its own under ``path``."""
    (df.withColumn("_file", F.col(file_column)).repartition(file_column).write.mode("errorifexists")
     .partitionBy("_file").options(**CSV_OPTIONS).options(**PLAIN_FIELDS).csv(path))


def read_csv_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows that ``write_csv_files`` wrote under ``path``; an empty text comes back as NULL."""
    return read_csv(spark, path, schema, recursiveFileLookup="true", **PLAIN_FIELDS)
