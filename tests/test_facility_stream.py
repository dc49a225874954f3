"""Streamed facility ingest: restarts, repeats and the table of each file."""

import tempfile
from collections import Counter

from conftest import SMALL
from tessera.functions.names import normalize_columns
from tessera.functions.region import region_match
from tessera.streaming.facilities import create_views, ingest
from tessera.tables import fresh_schema


def test_restarts_add_nothing_and_repeats_stay(spark):
    work = tempfile.mkdtemp(prefix="tessera-ingest-")
    rows = spark.read.parquet(f"{SMALL}/facility_rows.parquet")
    manifest = spark.read.parquet(f"{SMALL}/load_manifest.parquet").where("kind = 'csv' AND file_name <> 'health_odhf.csv'")
    first, second = rows.randomSplit([0.5, 0.5], seed=3)

    def run():
        return ingest(spark, f"{work}/landing", rows.schema, manifest, f"{work}/tables", f"{work}/progress", files_per_trigger=2)

    first.repartition(3).write.parquet(f"{work}/landing")
    run()
    run()
    second.union(first.limit(40)).repartition(2).write.mode("append").parquet(f"{work}/landing")
    got = run()
    expected = normalize_columns(rows.union(first.limit(40))).where(region_match("prov_terr"))
    assert got.dtypes == expected.dtypes
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))

    schema = fresh_schema(spark, "ingest")
    assert create_views(spark, f"{work}/tables", schema) == [
        "cultural_art_facilities", "education_facilities", "recreation_sport_facilities", "unlisted_facilities"]
    schools = spark.table(f"{schema}.education_facilities")
    assert schools.columns == expected.columns
    assert schools.count() == expected.where("source_file = 'schools_odef.csv'").count()
