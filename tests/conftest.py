"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_DIR, "sf0.001")
MEDIUM = os.path.join(DATA_DIR, "sf0.01")
ODD = os.path.join(DATA_DIR, "odd")

TABLES = ["facility_rows", "geo_features", "gpkg_layers", "gtfs_stops", "gtfs_routes",
          "gtfs_trips", "gtfs_stop_times", "feed_members", "load_manifest", "volume_files"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-test-")
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.local.dir", os.path.join(scratch, "local"))
         .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(df, folder: str, sql: str, rel_tol: float = 1e-9) -> None:
    """The DataFrame holds exactly the rows of the DuckDB statement, in any order."""
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(got) == len(exp)
    for a, b in zip(got, exp):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None) == (y is None), (a, b)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
