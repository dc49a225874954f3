"""Service dates and journeys against plain searches over the same tables."""

import os
import re
from collections import defaultdict
from datetime import date, timedelta

import duckdb
import pytest
from conftest import ODD, SMALL

from tessera.operators import journeys


def rows(folder, table, columns="*"):
    return duckdb.sql(f"SELECT DISTINCT {columns} FROM '{os.path.join(folder, table)}.parquet'").fetchall()


def seconds(text):
    found = re.fullmatch("([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])", text or "")
    return int(found[1]) * 3600 + int(found[2]) * 60 + int(found[3]) if found and int(found[1]) < 48 else None


def day(text):
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:])) if re.fullmatch("[0-9]{8}", text or "") else None
    except ValueError:
        return None


def service_days(folder):
    """Dates of every service."""
    dated = {(feed, service, day(d)): set() for feed, service, d, _ in rows(folder, "gtfs_calendar_dates") if day(d)}
    for feed, service, d, kind in rows(folder, "gtfs_calendar_dates"):
        if day(d):
            dated[feed, service, day(d)].add(kind)
    runs = defaultdict(set)
    for feed, service, *week, start, end in rows(folder, "gtfs_calendar", "feed, service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday, start_date, end_date"):
        at = day(start)
        while at and day(end) and at <= day(end):
            if week[at.weekday()] == "1" and "2" not in dated.get((feed, service, at), ()):
                runs[feed, service].add(at)
            at += timedelta(1)
    for (feed, service, at), kinds in dated.items():
        if "1" in kinds:
            runs[feed, service].add(at)
    return runs


def trips(folder, wanted):
    """Stop times in order of each wanted trip."""
    chosen = {(f, t) for f, s, t in rows(folder, "gtfs_trips", "feed, service_id, trip_id") if wanted(f, s)}
    calls = defaultdict(list)
    for f, t, stop, seq, arr, dep in rows(folder, "gtfs_stop_times", "feed, trip_id, stop_id, stop_sequence, arrival_time, departure_time"):
        if (f, t) in chosen and re.fullmatch(" *[0-9]+ *", seq or ""):
            calls[f, t].append((int(seq), (f, stop), seconds(arr), seconds(dep)))
    return [sorted(c, key=lambda x: x[0]) for c in calls.values()]


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_earliest_arrivals(spark, folder):
    start, known, changed = ("nordrive", "0000001"), {("nordrive", "0000001"): 25_200}, True
    calls = trips(folder, lambda f, s: s == "SEM")
    while changed:
        changed = False
        for trip in calls:
            for i, (seq, stop, _, dep) in enumerate(trip):
                if dep is not None and dep >= known.get(stop, 10**9):
                    for later, there, arr, _ in trip[i + 1:]:
                        if later > seq and arr is not None and arr < known.get(there, 10**9):
                            known[there], changed = arr, True
    got = {(r.feed, r.stop_id): r.earliest_arrival_s for r in journeys.earliest_arrival_from_hub(spark, folder).collect()}
    assert got == {k: v for k, v in known.items() if k != start} and got
