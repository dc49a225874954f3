"""National tables against the archives read one by one, and merges of releases."""

import csv
import io
import os
import zipfile

import duckdb
import pytest
from conftest import ODD, SMALL

from tessera.plans import national, releases
from test_journeys import seconds


def members(folder):
    """``path`` and the lines of each top-level member as dictionaries, for every real archive."""
    for path, content in duckdb.sql(f"SELECT path, content FROM '{os.path.join(folder, 'feed_archives.parquet')}'").fetchall():
        if zipfile.is_zipfile(io.BytesIO(content or b"")):
            archive = zipfile.ZipFile(io.BytesIO(content))
            yield path, {n: list(csv.DictReader(io.StringIO(archive.read(n).decode("utf-8-sig"), newline="")))
                         for n in archive.namelist() if n.endswith(".txt") and "/" not in n}


def first(lines, key):
    found = {}
    for line in lines:
        found.setdefault(line[key] or None, line)
    return found


def number(text):
    try:
        return float(text.strip())
    except (AttributeError, ValueError):
        return None


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_national_stops(spark, folder):
    expected = {}
    for path, own in members(folder):
        visits = {(x["trip_id"], x["stop_sequence"], x["stop_id"]) for x in own.get("stop_times.txt", [])}
        agency = own["agency.txt"][0]["agency_name"] or None if own.get("agency.txt") else None
        for stop, x in first(own.get("stops.txt", []), "stop_id").items():
            expected[path, stop] = (x["stop_name"] or None, number(x["stop_lat"]), number(x["stop_lon"]), agency, sum(s == stop for _, _, s in visits))
    got = {(r.path, r.stop_id): tuple(r)[2:] for r in national.national_transit_stops(spark, folder).collect()}
    assert got == expected and len(got) > 500


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_national_timetable(spark, folder):
    expected = {}
    for path, own in members(folder):
        trips, routes, stops = (first(own.get(f"{m}.txt", []), f"{m[:-1]}_id") for m in ("trips", "routes", "stops"))
        for x in own.get("stop_times.txt", []):
            route = trips.get(x["trip_id"], {}).get("route_id") or None
            expected.setdefault((path, x["trip_id"], int(x["stop_sequence"])), (
                x["stop_id"] or None, stops.get(x["stop_id"], {}).get("stop_name") or None, route,
                routes.get(route, {}).get("route_short_name") or None, seconds(x["arrival_time"]), seconds(x["departure_time"])))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in national.national_timetable(spark, folder).collect()}
    assert got == expected and len(got) > 5000


def test_unreadable_archives_are_reported(spark):
    archives = spark.read.parquet(os.path.join(SMALL, "feed_archives.parquet"))
    spark.sql("CREATE SCHEMA IF NOT EXISTS national_reports")
    national.load_stops(spark, archives, "national_reports.stops")
    found = {(r.path, r.kind, r.member) for r in spark.table("national_reports.stops_problems").collect()}
    read = dict(members(SMALL))
    assert {p for p, kind, _ in found if kind == "unreadable"} == {r.path for r in archives.select("path").collect()} - set(read)
    assert {(p, m) for p, kind, m in found if kind == "missing"} == {(p, m) for p, own in read.items() for m in national.STOP_MEMBERS if m not in own}


def test_release_merge(spark):
    schema = "file string, id long, name string, size double"
    old = [("a", 1, "x", 1.0), ("a", 2, None, 2.0), ("a", 3, "\u00e9", None), ("b", 1, "same", None), ("b", 2, "gone", 0.0)]
    new = [("a", 1, "X", None), ("a", 2, None, 2.0), ("a", 3, "e\u0301", None), ("b", 1, "same", None), ("b", 1, "same", None), ("b", 3, "new", 0.0)]
    spark.sql("CREATE SCHEMA IF NOT EXISTS merges")
    spark.createDataFrame(old, schema).write.mode("overwrite").saveAsTable("merges.records")
    changes = releases.apply_release(spark, "merges.records", spark.createDataFrame(new, schema), ["file", "id"])
    assert {tuple(r)[:3]: r.changed_columns for r in changes.collect()} == {
        ("a", 1, "changed"): ["name", "size"], ("a", 3, "changed"): ["name"], ("b", 2, "removed"): None, ("b", 3, "added"): None}
    assert sorted(map(tuple, spark.table("merges.records").collect()), key=str) == sorted(set(new), key=str)
    again = releases.apply_release(spark, "merges.records", spark.createDataFrame(new, schema), ["file", "id"])
    assert again.isEmpty()
