"""Transit schedule analytics over the raw GTFS members.

All jobs treat exact repeated lines as one row, read times as seconds after
midnight (hours past 23 allowed) and stop sequences as integers.  Stop times
are large and trip-local: jobs that work per trip deduplicate with a shuffle on
(feed, trip_id) and reuse that partitioning for their windows and aggregates.
Jobs keyed by stop aggregate with a map-side partial step, because one hub
stop can carry a large share of all stop times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import as_double, as_int, gtfs_seconds, trimmed_or_null
from ..tables import read_distinct, read_distinct_by, read_table, saved, tune_session

TRIP = ["feed", "trip_id"]


def stop_times_by_trip(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Distinct stop times, partitioned by trip, with the sequence as a number ``seq``.

    Only the named ``columns`` are read besides trip and sequence.  Times among
    them are given in seconds too, as ``arr_s`` and ``dep_s``.
    """
    tune_session(spark)
    st = read_distinct_by(spark, folder, "gtfs_stop_times", *TRIP, columns=("stop_sequence", *columns))
    times = {"arrival_time": "arr_s", "departure_time": "dep_s"}
    return st.select("*", as_int("stop_sequence").alias("seq"),
                     *[gtfs_seconds(c).alias(name) for c, name in times.items() if c in columns])


def trips_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trips with route, service and direction (blank direction as NULL)."""
    return (read_table(spark, folder, "gtfs_trips")
            .select(*TRIP, "route_id", "service_id", trimmed_or_null("direction_id").alias("direction_id"))
            .dropDuplicates(TRIP))


def stop_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, distinct trips and boardings at each (feed, stop_id)."""
    st = read_distinct(spark, folder, "gtfs_stop_times", *TRIP, "stop_sequence", "stop_id", "pickup_type")
    return st.groupBy("feed", "stop_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("trip_id").alias("trips"),
        F.count_if(F.trim("pickup_type").isin("", "0")).alias("boardings"))


def busiest_stops(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most visited stops of each feed, ties broken by stop_id."""
    visits = (read_distinct(spark, folder, "gtfs_stop_times", *TRIP, "stop_sequence", "stop_id")
              .groupBy("feed", "stop_id").agg(F.count(F.lit(1)).alias("visits")))
    w = Window.partitionBy("feed").orderBy(F.desc("visits"), F.asc("stop_id"))
    return (visits.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("feed", F.col("rank").cast("int"), "stop_id", "visits"))


def trips_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trips per (feed, route_id, service_id), flagging routes absent from routes."""
    trips = read_distinct(spark, folder, "gtfs_trips")
    routes = read_distinct(spark, folder, "gtfs_routes").select("feed", "route_id").distinct() \
        .withColumn("_known", F.lit(True))
    counts = trips.groupBy("feed", "route_id", "service_id").agg(
        F.countDistinct("trip_id").alias("trips"))
    return (counts.join(routes, ["feed", "route_id"], "left")
            .select("feed", "route_id", "service_id", "trips",
                    F.col("_known").isNull().alias("orphan")))


def trip_time_span(spark: SparkSession, folder: str) -> DataFrame:
    """First departure, last arrival, duration and distinct stop count of each trip."""
    st = stop_times_by_trip(spark, folder, "arrival_time", "departure_time")
    return (st.groupBy(*TRIP).agg(
        F.min_by("dep_s", "seq").alias("first_departure_s"),
        F.max_by("arr_s", "seq").alias("last_arrival_s"),
        F.countDistinct("seq").alias("stops"))
        .select(*TRIP, "first_departure_s", "last_arrival_s",
                (F.col("last_arrival_s") - F.col("first_departure_s")).alias("duration_s"),
                "stops"))


def route_service_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last scheduled time and trip count of each route on each service."""
    spans = trip_time_span(spark, folder)
    trips = trips_dim(spark, folder)
    return (spans.join(trips, TRIP)
            .groupBy("feed", "route_id", "service_id").agg(
                F.countDistinct("trip_id").alias("trips"),
                F.min("first_departure_s").alias("span_start_s"),
                F.max("last_arrival_s").alias("span_end_s")))


def service_hours_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled vehicle hours per route and service, over trips of known duration."""
    spans = trip_time_span(spark, folder).where(F.col("duration_s").isNotNull())
    trips = trips_dim(spark, folder)
    return (spans.join(trips, TRIP)
            .groupBy("feed", "route_id", "service_id").agg(
                F.count(F.lit(1)).alias("trips"),
                (F.sum("duration_s") / F.lit(3600.0)).alias("vehicle_hours")))


def trips_in_service_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips running during each hour (0-47) of the service day, per feed and service."""
    spans = trip_time_span(spark, folder).where(
        F.col("first_departure_s").isNotNull() & F.col("last_arrival_s").isNotNull()
        & (F.col("last_arrival_s") >= F.col("first_departure_s")))
    trips = trips_dim(spark, folder)
    lo = F.greatest(F.lit(0), F.floor(F.col("first_departure_s") / 3600))
    hi = F.least(F.lit(47), F.floor(F.col("last_arrival_s") / 3600))
    return (spans.join(trips, TRIP)
            .where(lo <= hi)
            .select("feed", "service_id", "trip_id",
                    F.explode(F.sequence(lo, hi)).alias("hour"))
            .groupBy("feed", "service_id", F.col("hour").cast("int").alias("hour"))
            .agg(F.countDistinct("trip_id").alias("trips")))


def segment_run_times(spark: SparkSession, folder: str) -> DataFrame:
    """Running time between consecutive stops of each trip, summarised per stop pair."""
    st = stop_times_by_trip(spark, folder, "stop_id", "arrival_time", "departure_time")
    w = Window.partitionBy(*TRIP).orderBy("seq")
    seg = (st.select("feed", "stop_id", "dep_s",
                     F.lead("stop_id").over(w).alias("to_stop"),
                     F.lead("arr_s").over(w).alias("next_arr"))
           .where(F.col("to_stop").isNotNull())
           .select("feed", F.col("stop_id").alias("from_stop"), "to_stop",
                   (F.col("next_arr") - F.col("dep_s")).alias("run_s"))
           .where(F.col("run_s").isNotNull()))
    return seg.groupBy("feed", "from_stop", "to_stop").agg(
        F.count(F.lit(1)).alias("segments"),
        F.avg("run_s").alias("mean_run_s"),
        F.min("run_s").alias("min_run_s"),
        F.max("run_s").alias("max_run_s"))


def stop_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and longest departure gap per stop, route, direction and service.

    Departures are counted per second first, with a map-side partial step.  A
    service day has 172,800 seconds, so however busy a stop is, no group has
    more rows than that to sort.
    """
    tune_session(spark)
    keys = ["feed", "stop_id", "route_id", "direction_id", "service_id"]
    st = (read_distinct(spark, folder, "gtfs_stop_times", *TRIP, "stop_sequence", "stop_id", "departure_time")
          .select(*TRIP, "stop_id", gtfs_seconds("departure_time").alias("t"))
          .where(F.col("t").isNotNull()))
    moments = st.join(trips_dim(spark, folder), TRIP).groupBy(*keys, "t").agg(F.count(F.lit(1)).alias("n"))
    gap = F.col("t") - F.lag("t").over(Window.partitionBy(*keys).orderBy("t"))
    return (moments.withColumn("gap", gap).groupBy(*keys).agg(
        F.sum("n").alias("departures"), F.min("t").alias("lo"), F.max("t").alias("hi"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("max_headway_s"))
        .where(F.col("departures") >= 2)
        .select(*keys, "departures",
                ((F.col("hi") - F.col("lo")) / (F.col("departures") - 1)).alias("mean_headway_s"),
                "max_headway_s"))


def route_stop_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ordered stop lists per route and direction, with their trip counts."""
    st = stop_times_by_trip(spark, folder, "stop_id")
    pats = st.groupBy(*TRIP).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("seq", "stop_id"))),
                    lambda s: s["stop_id"]).alias("pattern"))
    return (pats.join(trips_dim(spark, folder), TRIP)
            .groupBy("feed", "route_id", "direction_id", "pattern")
            .agg(F.countDistinct("trip_id").alias("trips"))
            .withColumn("stops", F.size("pattern").cast("int")))


def stop_accessibility_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each feed's stops declared wheelchair accessible."""
    stops = read_distinct(spark, folder, "gtfs_stops").dropDuplicates(["feed", "stop_id"])
    wb = F.trim("wheelchair_boarding")
    return (stops.groupBy("feed").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_if(wb == "1").alias("accessible"),
        F.count_if(wb == "2").alias("not_accessible"))
        .withColumn("unknown", F.col("stops") - F.col("accessible") - F.col("not_accessible"))
        .withColumn("share", F.col("accessible") / F.col("stops")))


def stops_without_service(spark: SparkSession, folder: str) -> DataFrame:
    """Stops that no stop time of their feed names."""
    stops = read_distinct(spark, folder, "gtfs_stops").dropDuplicates(["feed", "stop_id"])
    used = read_distinct(spark, folder, "gtfs_stop_times", "feed", "stop_id")
    return stops.join(used, ["feed", "stop_id"], "left_anti").select(
        "feed", "stop_id", "stop_name", "location_type")


def gtfs_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: distinct stops, routes, trips, stop-time rows, services and repeated lines."""
    parts = []
    zero = F.lit(0).cast("long")
    for table, key in (("gtfs_stops", "stops"), ("gtfs_routes", "routes"),
                       ("gtfs_trips", "trips"), ("gtfs_stop_times", "stop_times")):
        raw = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
        dedup = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
        aggs = {
            "stops": F.countDistinct("stop_id"), "routes": F.countDistinct("route_id"),
            "trips": F.countDistinct("trip_id"), "stop_times": F.count(F.lit(1)),
        }
        services = F.countDistinct("service_id") if table == "gtfs_trips" else zero
        cols = [aggs[k].cast("long").alias(k) if k == key else zero.alias(k)
                for k in ("stops", "routes", "trips", "stop_times")]
        parts.append(dedup.groupBy("feed").agg(
            *cols, services.cast("long").alias("services"),
            F.sum(F.col("_n") - 1).cast("long").alias("repeated_rows")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("feed").agg(*[F.sum(c).cast("long").alias(c) for c in (
        "stops", "routes", "trips", "stop_times", "services", "repeated_rows")])


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Broken references between the members of each feed, one row per feed and check.

    Stop times are shuffled once, by trip.  The checks of their stops need only the
    counts per stop.
    """
    tune_session(spark)
    routes = read_distinct(spark, folder, "gtfs_routes")
    trips = read_distinct(spark, folder, "gtfs_trips")
    stops = read_distinct(spark, folder, "gtfs_stops").select("feed", "stop_id").distinct()
    st = read_table(spark, folder, "gtfs_stop_times").repartition(*TRIP).distinct()
    route_keys = routes.select("feed", "route_id").distinct()
    trip_keys = trips.select("feed", "trip_id").distinct()
    known = trip_keys.withColumn("known", F.lit(True))
    visits = saved(spark, st.join(known, TRIP, "left").groupBy("feed", "stop_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("known").isNull()).alias("lost")), "stop-visits")
    checks = [
        ("trip_without_route", trips.join(route_keys, ["feed", "route_id"], "left_anti")
         .groupBy("feed").agg(F.countDistinct("trip_id").alias("v"))),
        ("stop_time_without_trip", visits.groupBy("feed").agg(F.sum("lost").alias("v"))),
        ("stop_time_without_stop", visits.join(stops, ["feed", "stop_id"], "left_anti")
         .groupBy("feed").agg(F.sum("n").alias("v"))),
        ("route_without_trip", route_keys.join(trips.select("feed", "route_id").distinct(),
                                               ["feed", "route_id"], "left_anti")
         .groupBy("feed").agg(F.count(F.lit(1)).alias("v"))),
        ("stop_without_visit", stops.join(visits, ["feed", "stop_id"], "left_anti")
         .groupBy("feed").agg(F.count(F.lit(1)).alias("v"))),
    ]
    feeds = route_keys.select("feed").distinct()
    names = F.array(*[F.lit(n) for n, _ in checks])
    grid = feeds.select("feed", F.explode(names).alias("check"))
    found = None
    for n, df in checks:
        part = df.select("feed", F.lit(n).alias("check"), F.col("v").cast("long"))
        found = part if found is None else found.unionByName(part)
    return (grid.join(found, ["feed", "check"], "left")
            .select("feed", "check", F.coalesce("v", F.lit(0)).cast("long").alias("violations")))


# DuckDB statements stating what the jobs above return, over views named as the tables.
_TIME = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}:[0-5][0-9]:[0-5][0-9]') "
         "AND CAST(split_part({c}, ':', 1) AS INT) <= 47 THEN "
         "CAST(split_part({c}, ':', 1) AS BIGINT)*3600 + CAST(split_part({c}, ':', 2) AS BIGINT)*60"
         " + CAST(split_part({c}, ':', 3) AS BIGINT) END")

STOP_VISIT_COUNTS_SQL = """
SELECT feed, stop_id, count(*) AS visits, count(DISTINCT trip_id) AS trips,
       count(*) FILTER (WHERE trim(pickup_type) IN ('', '0')) AS boardings
FROM (SELECT DISTINCT * FROM gtfs_stop_times) GROUP BY feed, stop_id
"""

BUSIEST_STOPS_SQL = """
SELECT feed, rank, stop_id, visits FROM (
  SELECT feed, stop_id, visits,
         CAST(row_number() OVER (PARTITION BY feed ORDER BY visits DESC, stop_id) AS INT) AS rank
  FROM (SELECT feed, stop_id, count(*) AS visits FROM (SELECT DISTINCT * FROM gtfs_stop_times)
        GROUP BY feed, stop_id)) WHERE rank <= 10
"""

TRIPS_PER_ROUTE_SQL = """
SELECT t.feed, t.route_id, t.service_id, count(DISTINCT t.trip_id) AS trips,
       bool_and(r.route_id IS NULL) AS orphan
FROM (SELECT DISTINCT * FROM gtfs_trips) t
LEFT JOIN (SELECT DISTINCT feed, route_id FROM gtfs_routes) r
  ON t.feed = r.feed AND t.route_id = r.route_id
GROUP BY t.feed, t.route_id, t.service_id
"""

TRIP_TIME_SPAN_SQL = f"""
WITH st AS (SELECT DISTINCT * FROM gtfs_stop_times),
p AS (SELECT feed, trip_id, CAST(trim(stop_sequence) AS INT) AS seq,
             {_TIME.format(c='arrival_time')} AS arr, {_TIME.format(c='departure_time')} AS dep
      FROM st)
SELECT feed, trip_id, arg_min_null(dep, seq) AS first_departure_s, arg_max_null(arr, seq) AS last_arrival_s,
       arg_max_null(arr, seq) - arg_min_null(dep, seq) AS duration_s, count(DISTINCT seq) AS stops
FROM p GROUP BY feed, trip_id
"""

STOP_ACCESSIBILITY_SQL = """
SELECT feed, count(*) AS stops,
  count(*) FILTER (WHERE trim(wheelchair_boarding) = '1') AS accessible,
  count(*) FILTER (WHERE trim(wheelchair_boarding) = '2') AS not_accessible,
  count(*) FILTER (WHERE coalesce(trim(wheelchair_boarding), '') NOT IN ('1','2')) AS unknown,
  count(*) FILTER (WHERE trim(wheelchair_boarding) = '1') / count(*) AS share
FROM (SELECT DISTINCT * FROM gtfs_stops) GROUP BY feed
"""

STOPS_WITHOUT_SERVICE_SQL = """
SELECT DISTINCT s.feed, s.stop_id, s.stop_name, s.location_type FROM gtfs_stops s
WHERE NOT EXISTS (SELECT 1 FROM gtfs_stop_times t WHERE t.feed = s.feed AND t.stop_id = s.stop_id)
"""

SEGMENT_RUN_TIMES_SQL = f"""
WITH p AS (SELECT feed, trip_id, stop_id, CAST(trim(stop_sequence) AS INT) AS seq,
             {_TIME.format(c='arrival_time')} AS arr, {_TIME.format(c='departure_time')} AS dep
           FROM (SELECT DISTINCT * FROM gtfs_stop_times)),
s AS (SELECT feed, stop_id AS from_stop,
             lead(stop_id) OVER w AS to_stop, lead(arr) OVER w - dep AS run_s
      FROM p WINDOW w AS (PARTITION BY feed, trip_id ORDER BY seq))
SELECT feed, from_stop, to_stop, count(*) AS segments, avg(run_s) AS mean_run_s,
       min(run_s) AS min_run_s, max(run_s) AS max_run_s
FROM s WHERE to_stop IS NOT NULL AND run_s IS NOT NULL GROUP BY ALL
"""

STOP_HEADWAYS_SQL = f"""
WITH tr AS (SELECT DISTINCT feed, trip_id, route_id, service_id,
                   nullif(trim(direction_id), '') AS direction_id FROM gtfs_trips),
d AS (SELECT st.feed, st.stop_id, tr.route_id, tr.direction_id, tr.service_id,
             {_TIME.format(c='st.departure_time')} AS t
      FROM (SELECT DISTINCT * FROM gtfs_stop_times) st JOIN tr USING (feed, trip_id)),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY feed, stop_id, route_id, direction_id, service_id
                                ORDER BY t) AS gap FROM d WHERE t IS NOT NULL)
SELECT feed, stop_id, route_id, direction_id, service_id, count(*) AS departures,
       (max(t) - min(t)) / (count(*) - 1) AS mean_headway_s, max(gap) AS max_headway_s
FROM g GROUP BY ALL HAVING count(*) >= 2
"""


def stop_times_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every stop time of a known trip with route, service, times in seconds and stop position.

    Stop times are deduplicated with a shuffle on the trip key, which the
    inner join with trips reuses.  The stop lookup is skewed (a hub stop
    carries a large share of all stop times): the stops side is one row per
    stop, so adaptive execution broadcasts it when its measured size is under
    the broadcast threshold, and otherwise splits the hub's partition across
    tasks with its skew-join handling instead of sending it to one task.  It
    splits only joins of plain shuffles, so the stops are saved once they are distinct.
    """
    tune_session(spark)
    st = stop_times_by_trip(spark, folder, "stop_id", "arrival_time", "departure_time")
    trips = (read_distinct(spark, folder, "gtfs_trips")
             .select("feed", "trip_id", "route_id", "service_id").dropDuplicates(TRIP))
    stops = saved(spark, read_distinct(spark, folder, "gtfs_stops")
                  .select("feed", "stop_id", as_double("stop_lat").alias("stop_lat"),
                          as_double("stop_lon").alias("stop_lon"))
                  .dropDuplicates(["feed", "stop_id"]), "stops")
    return (st.join(trips, TRIP)
            .join(stops, ["feed", "stop_id"], "left")
            .select("feed", "trip_id", F.col("seq").alias("stop_sequence"), "stop_id",
                    "route_id", "service_id", F.col("arr_s").alias("arrival_s"),
                    F.col("dep_s").alias("departure_s"), "stop_lat", "stop_lon"))


STOP_TIMES_ENRICHED_SQL = f"""
WITH st AS (SELECT DISTINCT * FROM gtfs_stop_times),
tr AS (SELECT DISTINCT feed, trip_id, route_id, service_id FROM gtfs_trips),
sp AS (SELECT DISTINCT feed, stop_id,
         CASE WHEN regexp_full_match(trim(stop_lat), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(stop_lat) AS DOUBLE) END AS stop_lat,
         CASE WHEN regexp_full_match(trim(stop_lon), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(stop_lon) AS DOUBLE) END AS stop_lon FROM gtfs_stops)
SELECT st.feed, st.trip_id,
       CASE WHEN regexp_full_match(trim(st.stop_sequence), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(st.stop_sequence) AS INTEGER) END AS stop_sequence,
       st.stop_id, tr.route_id, tr.service_id,
       {_TIME.format(c='st.arrival_time')} AS arrival_s, {_TIME.format(c='st.departure_time')} AS departure_s,
       sp.stop_lat, sp.stop_lon
FROM st JOIN tr USING (feed, trip_id) LEFT JOIN sp USING (feed, stop_id)
"""
