"""Files on shared storage, listed and opened by tasks.

A path may be local or a URI such as ``hdfs://host/folder`` or
``s3a://bucket/folder``.  A path without a scheme lies on the session's default
storage, as it does for Spark's own readers.
"""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

#: Schemes under which Spark and Arrow know the same storage by different names.
SAME_STORAGE = {"s3a": "s3", "s3n": "s3"}


def default_storage(spark: SparkSession) -> str:
    """URI of the storage that holds paths without a scheme."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    return jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(conf).toString()


def located(path: str, default: str = "file:///") -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path within it.

    Raises ``ValueError`` for storage that tasks cannot open.
    """
    if path.startswith("/"):
        path = default.rstrip("/") + path
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    scheme, _, rest = path.partition("://")
    host, _, inner = rest.partition("/")
    try:
        files, base = fs.FileSystem.from_uri(f"{SAME_STORAGE.get(scheme, scheme)}://{quote(host, safe=':@.-_')}/")
    except (pa.ArrowException, OSError, ImportError) as e:
        raise ValueError(f"cannot open files under {path}: {e}") from e
    return files, f"{base.rstrip('/')}/{inner}"
