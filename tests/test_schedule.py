"""Transit schedule jobs against DuckDB statements of the same results."""

import pytest

from conftest import ODD, SMALL, MEDIUM, assert_same_rows
from tessera.operators import schedule

CASES = [
    (schedule.stop_visit_counts, schedule.STOP_VISIT_COUNTS_SQL),
    (schedule.busiest_stops, schedule.BUSIEST_STOPS_SQL),
    (schedule.trips_per_route, schedule.TRIPS_PER_ROUTE_SQL),
    (schedule.trip_time_span, schedule.TRIP_TIME_SPAN_SQL),
    (schedule.stop_accessibility_share, schedule.STOP_ACCESSIBILITY_SQL),
    (schedule.stops_without_service, schedule.STOPS_WITHOUT_SERVICE_SQL),
    (schedule.segment_run_times, schedule.SEGMENT_RUN_TIMES_SQL),
    (schedule.stop_headways, schedule.STOP_HEADWAYS_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD, MEDIUM])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_feed_profile_counts(spark, folder):
    rows = {r["feed"]: r for r in schedule.gtfs_feed_profile(spark, folder).collect()}
    trips = {r["feed"]: r["n"] for r in spark.read.parquet(f"{folder}/gtfs_trips.parquet")
             .dropDuplicates().groupBy("feed").count().withColumnRenamed("count", "n").collect()}
    for feed, n in trips.items():
        assert rows[feed]["trips"] == n


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_route_patterns_cover_every_trip(spark, folder):
    df = schedule.route_stop_patterns(spark, folder)
    total = df.groupBy().sum("trips").collect()[0][0] or 0
    timed = (spark.read.parquet(f"{folder}/gtfs_stop_times.parquet").select("feed", "trip_id")
             .distinct().join(spark.read.parquet(f"{folder}/gtfs_trips.parquet")
                              .select("feed", "trip_id").distinct(), ["feed", "trip_id"])
             .count())
    assert total == timed
