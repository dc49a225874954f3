"""Making this package importable by Python workers.

Arrow-batched UDFs and ``mapInPandas`` functions defined here are pickled by
reference to their module, so every Python worker must be able to import the
package.  Deployments normally pass it with ``--py-files``; ``ship_package``
covers sessions started without it.  It zips the package in a temporary folder
of the driver and hands the zip to ``addPyFile``, which sends it to every
executor whatever storage the session uses.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()
_LOCK = threading.Lock()


def ship_package(spark: SparkSession | None = None) -> None:
    """Register the package with the session's workers (once per application)."""
    spark = spark or SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    sc = spark.sparkContext
    with _LOCK:
        if sc.applicationId in _SHIPPED:
            return
        pkg = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(pkg)
        zpath = os.path.join(tempfile.mkdtemp(prefix="tessera-"), "tessera.zip")
        with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
            for d, _, names in os.walk(pkg):
                for n in names:
                    if n.endswith(".py"):
                        full = os.path.join(d, n)
                        z.write(full, os.path.relpath(full, root))
        sc.addPyFile(zpath)
        _SHIPPED.add(sc.applicationId)
