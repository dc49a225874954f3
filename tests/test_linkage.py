"""Record linkage against the copies that the facility files are known to hold, and odd records."""

import os

import duckdb
from conftest import MEDIUM, ODD

from tessera.operators import linkage

#: Equal names up to case, less than about 50 m apart, from different providers.
COPIES = """
WITH f AS (SELECT DISTINCT ON (source_file, "Index") *, lower(trim(Facility_Name)) AS folded FROM '{}')
SELECT a.source_file, a."Index", b."Index" FROM f a JOIN f b
ON a.source_file = b.source_file AND a."Index" < b."Index" AND a.folded = b.folded AND a.Latitude <> 0
AND abs(a.Latitude - b.Latitude) < 0.0004 AND abs(a.Longitude - b.Longitude) < 0.0004
AND a.Data_Provider IS DISTINCT FROM b.Data_Provider"""


def test_copies_are_merged_and_others_stay(spark):
    copies = duckdb.sql(COPIES.format(os.path.join(MEDIUM, "facility_rows.parquet"))).fetchall()
    records = linkage.facility_records(spark, MEDIUM)
    links = {(r.source_file, r["index"]): r.place_index for r in linkage.linked_records(spark, records).collect()}
    assert len(links) == records.count() and len(copies) > 20
    found = sum(links[f, a] == links[f, b] for f, a, b in copies)
    assert found >= 0.95 * len(copies)
    in_copies = {(f, i) for f, a, b in copies for i in (a, b)}
    merged = [k for k, place in links.items() if place != k[1] and k not in in_copies]
    assert len(merged) <= 0.002 * len(links)


def test_merged_values_come_from_the_most_complete_record(spark):
    schema = ("source_file string, index long, name string, facility_type string, address string, city string, postal_code string, "
              "csduid long, provider string, latitude double, longitude double")
    records = spark.createDataFrame([("f", 1, "piscine", None, None, None, None, 1, "A", None, None),
                                     ("f", 2, "Piscine", "pool", "1 rue B", "Lacsa", None, 1, "B", 46.0, -72.0),
                                     ("f", 3, "Parc", None, None, None, "H1A", None, None, None, None)], schema)
    links = spark.createDataFrame([("f", 1, 1), ("f", 2, 1), ("f", 3, 3)], "source_file string, index long, place_index long")
    got = {r.place_index: r[2:] for r in linkage.merged_places(records, links).collect()}
    assert got == {1: (2, 2, "Piscine", "pool", "1 rue B", "Lacsa", None, 46.0, -72.0), 3: (1, 0, "Parc", None, None, None, "H1A", None, None)}


def test_odd_and_no_records(spark):
    records = linkage.facility_records(spark, ODD)
    places = linkage.facility_record_linkage(spark, ODD)
    assert places.groupBy().sum("records").first()[0] == records.count()
    assert linkage.linked_records(spark, records.limit(0)).count() == 0


def test_one_name_at_one_place_gives_few_pairs(spark):
    """Pairs grow with the records even if all share a name and a position."""
    rows = spark.range(2000).selectExpr(
        "'f' AS source_file", "id AS index", "'Parc' AS name", "'park' AS facility_type", "concat(id, ' rue A') AS address", "'x' AS city",
        "NULL AS postal_code", "1L AS csduid", "concat('p', id % 7) AS provider", "46.0D AS latitude", "-72.0D AS longitude")
    assert linkage.candidate_pairs(rows).count() <= 2000 * linkage.NEIGHBOURS
