"""Validation, enrichment, profiles and the combined facility table."""

import math
import random

import pandas as pd
import pytest

from conftest import ODD, SMALL, assert_same_rows
from tessera.operators import profile, schedule, validation
from tessera.plans import jobs

CASES = [
    (validation.stop_times_validation, validation.STOP_TIMES_VALIDATION_SQL),
    (validation.stops_validation, validation.STOPS_VALIDATION_SQL),
    (schedule.stop_times_enriched, schedule.STOP_TIMES_ENRICHED_SQL),
    (jobs.quebec_facilities_combined, jobs.QUEBEC_FACILITIES_COMBINED_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)


def test_stop_times_checks_on_made_up_rows(spark):
    cols = ("feed string, trip_id string, arrival_time string, departure_time string, "
            "stop_id string, stop_sequence string, pickup_type string, drop_off_type string, "
            "shape_dist_traveled string")
    rows = [("f", "t", "08:00:00", "08:00:00", "a", "1", "", "", ""),
            ("f", "t", "08:00:00", "08:00:00", "a", "1", "", "", ""),
            ("f", "t", "07:59:00", "07:58:00", "b", "2", "", "", ""),
            ("f", "t", "25:7:00", "", "zz", "3", "", "", ""),
            ("f", "x", "", "", "a", "1", "", "", "")]
    st = spark.createDataFrame(rows, cols)
    trips = spark.createDataFrame([("f", "t")], "feed string, trip_id string")
    stops = spark.createDataFrame([("f", "a"), ("f", "b")], "feed string, stop_id string")
    bad, clean = validation.stop_times_checks(st, trips, stops)
    got = sorted((r["trip_id"], r["stop_sequence"], r["reason"], r["rows"]) for r in bad.collect())
    assert got == [("t", "1", "repeated_row", 1), ("t", "2", "departure_before_arrival", 1),
                   ("t", "2", "time_goes_back", 1), ("t", "3", "bad_time", 1),
                   ("t", "3", "unknown_stop", 1), ("x", "1", "unknown_trip", 1)]
    assert [(r["trip_id"], r["stop_sequence"]) for r in clean.collect()] == [("t", "1")]


def test_stop_times_are_checked_once_for_both_tables(spark):
    cols = ("feed string, trip_id string, arrival_time string, departure_time string, "
            "stop_id string, stop_sequence string")
    rows = [("f", "t", "08:00:00", "08:00:00", "a", "1"), ("f", "t", "08:00:00", "08:00:00", "a", "1"),
            ("f", "t", "07:00:00", "07:00:00", "a", "2"), ("f", "t", None, None, None, "3"),
            ("f", None, "09:00:00", "09:00:00", "a", "1"), (None, "t", "09:00:00", "09:00:00", "a", None)]
    trips = spark.createDataFrame([("f", "t"), ("f", "t"), ("f", None)], "feed string, trip_id string")
    stops = spark.createDataFrame([("f", "a"), ("f", "a"), ("f", None)], "feed string, stop_id string")
    bad, clean = validation.stop_times_checks(spark.createDataFrame(rows, cols), trips, stops, save=True)
    for found in (bad, clean):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Window" not in plan
    assert {(r["feed"], r["trip_id"], r["stop_sequence"], r["reason"], r["rows"]) for r in bad.collect()} == {
        ("f", "t", "1", "repeated_row", 1), ("f", "t", "2", "time_goes_back", 1), ("f", "t", "3", "unknown_stop", 1),
        ("f", None, "1", "unknown_trip", 1), (None, "t", None, "unknown_trip", 1), (None, "t", None, "unknown_stop", 1)}
    assert [r["stop_sequence"] for r in clean.collect()] == ["1"]
    empty = spark.createDataFrame([], cols)
    assert [found.count() for found in validation.stop_times_checks(empty, trips, stops, save=True)] == [0, 0]


def test_stop_times_dealt_out_by_stop_do_not_return_to_their_trips(spark):
    tables = [spark.read.parquet(f"{SMALL}/gtfs_{name}.parquet") for name in ("stop_times", "trips", "stops")]
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = validation.stop_times_checks(*tables)[1]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    # Once for stop times by trip, stop times by stop, known trips and known stops.
    assert plan.count("Exchange hashpartitioning(feed") == plan.count("Sort [feed") == 4


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_column_profile_matches_pandas(spark, folder):
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:]
           for r in profile.column_null_profile(spark, folder).collect()}
    for t in profile.PROFILED_TABLES:
        pdf = pd.read_parquet(f"{folder}/{t}.parquet")
        for c in pdf.columns:
            s = pdf[c]
            text = s.map(lambda v: isinstance(v, str)).any() or s.dtype == object and all(
                isinstance(v, str) for v in s.dropna())
            blanks = int(s.dropna().map(lambda v: isinstance(v, str) and v.strip() == "").sum())
            vals = s.dropna().map(lambda v: bytes(v) if isinstance(v, (bytes, bytearray)) else v)
            exp = (len(pdf), int(s.isna().sum()), blanks if text else 0, vals.nunique())
            assert got[(t, c)] == exp, (t, c, got[(t, c)], exp)
