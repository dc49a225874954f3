"""Delivered files and rows that are easy to lose."""

import math
import os
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from conftest import ODD, SMALL
from test_journeys import rows, seconds

from tessera.operators.interpolation import stop_times_interpolated
from tessera.operators.validation import stops_checks
from tessera.plans.jobs import facility_csv_roundtrip
from tessera.sources.gtfs import read_member
from tessera.sources.csv import read_csv


def test_quoted_line_breaks_keep_their_record(spark, tmp_path):
    (tmp_path / "f.csv").write_text('name,prov\n"École ""A"",\nannexe",QC\nplain,QC\n', encoding="utf-8")
    rows = [tuple(r) for r in read_csv(spark, f"{tmp_path}/f.csv", "name string, prov string").collect()]
    assert rows == [('École "A",\nannexe', "QC"), ("plain", "QC")]


def test_parent_without_a_type_is_not_a_station(spark):
    columns = ["feed", "stop_id", "stop_name", "stop_lat", "stop_lon", "location_type", "parent_station"]
    schema = ", ".join(f"{c} string" for c in columns)
    stops = spark.createDataFrame([("f", "p", "Parent", "45.0", "-73.0", None, ""), ("f", "c", "Child", "45.0", "-73.0", "", "p"),
                                   ("f", "o", "Orphan", "45.0", "-73.0", "", "gone")], schema)
    bad, _ = stops_checks(stops)
    assert sorted((r.stop_id, r.reason) for r in bad.collect()) == [("c", "parent_not_station"), ("o", "unknown_parent")]


def test_feed_members_keep_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "stops.txt").write_text('stop_id,stop_name\n01,"Gare\ncentrale"\n02,Parc\n', encoding="utf-8")
    assert [tuple(r) for r in read_member(spark, str(tmp_path), "stops").collect()] == [("01", "Gare\ncentrale"), ("02", "Parc")]


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_facility_files_survive_csv(spark, folder):
    table = spark.read.parquet(os.path.join(folder, "facility_rows.parquet"))
    got = facility_csv_roundtrip(spark, folder)
    assert got.columns == table.columns
    assert Counter(map(tuple, got.collect())) == Counter(tuple(None if v == "" else v for v in r) for r in table.collect())


def number(text):
    try:
        return Fraction(text.strip())
    except (AttributeError, ValueError):
        return None


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_interpolated_stop_times(spark, folder):
    trips, expected = defaultdict(dict), {}
    for f, t, seq, arr, dep, d in rows(folder, "gtfs_stop_times", "feed, trip_id, stop_sequence, arrival_time, departure_time, shape_dist_traveled"):
        trips[f, t][int(seq)] = (seconds(arr), seconds(dep), number(d))
    for trip, calls in trips.items():
        own = [(s, *calls[s]) for s in sorted(calls)]
        known = [i for i, c in enumerate(own) if c[1] is not None or c[2] is not None]
        for i, (seq, arr, dep, d) in enumerate(own):
            a, b = max((k for k in known if k < i), default=None), min((k for k in known if k > i), default=None)
            filled = i not in known and a is not None and b is not None
            if filled:
                first, last = (own[a][2] if own[a][2] is not None else own[a][1]), (own[b][1] if own[b][1] is not None else own[b][2])
                da, db = own[a][3], own[b][3]
                share = (d - da) / (db - da) if None not in (da, d, db) and da < d < db else Fraction(i - a, b - a)
                arr = dep = math.floor(first + (last - first) * share + Fraction(1, 2))
            expected[(*trip, seq)] = (arr if arr is not None else dep, dep if dep is not None else arr, filled)
    got = {(r.feed, r.trip_id, r.stop_sequence): (r.arrival_s, r.departure_s, r.interpolated) for r in stop_times_interpolated(spark, folder).collect()}
    assert set(got) == set(expected)
    wrong = [k for k in got if got[k] != expected[k]]
    assert not wrong, [(k, got[k], expected[k]) for k in wrong[:5]]
