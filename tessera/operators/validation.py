"""Row validation of transit members with quarantine and clean tables.

Each check becomes a boolean column on the distinct rows (with the count of
identical input rows), so one pass evaluates every rule; failing rows are
exploded into one quarantine row per reason.  Repeated copies of a row fail
'repeated_row' once per extra copy; its first copy is judged by the other
rules alone.  Lookups against small dimension tables (trips, stops) are
equi-joins that adaptive execution broadcasts when the dimension is small
and splits by skew otherwise; stop times are keyed by trip, so the window
that compares times along a trip needs no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import _NUM_PATTERN, as_int, gtfs_seconds
from ..tables import fresh_schema, overwrite_table, read_table, saved, tune_session

TRIP = ["feed", "trip_id"]


def _with_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Distinct rows with ``_n``, the number of identical input rows."""
    src = df.repartition(*keys) if keys else df
    return src.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def _marker(keys: DataFrame, name: str) -> DataFrame:
    return keys.distinct().withColumn(name, F.lit(True))


def _quarantine(flagged: DataFrame, cols: list[str], checks: list[tuple[str, Column]],
                save: bool = False) -> tuple[DataFrame, DataFrame]:
    """Quarantine rows ``(cols..., reason, rows)`` and the clean distinct rows.

    With ``save`` the rows are checked once and saved with their reasons, for
    callers that read both results; otherwise each result checks them anew.
    """
    reasons = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]),
                       lambda r: r.isNotNull())
    tagged = flagged.select(*cols, "_n", reasons.alias("_reasons"))
    if save:
        tagged = saved(flagged.sparkSession, tagged, "checked-rows")
    bad = tagged.select(*cols, "_n", F.explode("_reasons").alias("reason")).select(
        *cols, "reason", F.when(F.col("reason") == "repeated_row", F.col("_n") - 1)
        .otherwise(F.col("_n")).cast("long").alias("rows"))
    others = F.filter("_reasons", lambda r: r != "repeated_row")
    clean = tagged.where(F.size(others) == 0).select(*cols)
    return bad, clean


def stop_times_checks(stop_times: DataFrame, trips: DataFrame, stops: DataFrame,
                      save: bool = False) -> tuple[DataFrame, DataFrame]:
    """Quarantine and clean rows of raw stop times checked against trips and stops."""
    cols = stop_times.columns
    st = _with_counts(stop_times, *TRIP)
    arr, dep = gtfs_seconds("arrival_time"), gtfs_seconds("departure_time")
    seq = as_int("stop_sequence")
    st = st.select("*", arr.alias("_arr"), dep.alias("_dep"), seq.alias("_seq"))
    w = (Window.partitionBy(*TRIP).orderBy("_seq")
         .rangeBetween(Window.unboundedPreceding, -1))
    prev_max = F.max(F.greatest("_arr", "_dep")).over(w)
    st = st.withColumn("_prev", F.when(F.col("_seq").isNotNull(), prev_max))
    known_trips = _marker(trips.select(*TRIP), "_trip_ok")
    # Saved, so that the join is one of plain shuffles, in which a hub stop's rows are split among tasks.
    known_stops = saved(stops.sparkSession, _marker(stops.select("feed", "stop_id"), "_stop_ok"), "known-stops")
    # After the window, whose rows are sorted by trip already. Rows dealt out by stop then need not go back to their trips.
    st = st.join(known_trips, TRIP, "left").join(known_stops, ["feed", "stop_id"], "left")

    def bad(raw: str, parsed: str) -> Column:
        return (F.col(raw) != "") & F.col(parsed).isNull()

    checks = [
        ("repeated_row", F.col("_n") > 1),
        ("bad_time", bad("arrival_time", "_arr") | bad("departure_time", "_dep")),
        ("departure_before_arrival", F.coalesce(F.col("_dep") < F.col("_arr"), F.lit(False))),
        ("unknown_trip", F.col("_trip_ok").isNull()),
        ("unknown_stop", F.col("_stop_ok").isNull()),
        ("time_goes_back", F.coalesce(F.least("_arr", "_dep") < F.col("_prev"), F.lit(False))),
    ]
    return _quarantine(st, cols, checks, save)


_WS = r"^\s+|\s+$"


def _coord_ok(c: str, lo: float, hi: float) -> Column:
    t = F.regexp_replace(F.col(c), _WS, "")
    v = F.when(t.rlike(_NUM_PATTERN), t).try_cast("double")
    return F.coalesce((v >= lo) & (v <= hi), F.lit(False))


def _padded(c: str) -> Column:
    return F.regexp_replace(F.col(c), _WS, "") != F.col(c)


def stops_checks(stops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quarantine and clean rows of raw stops."""
    cols = stops.columns
    s = _with_counts(stops)
    lat_ok, lon_ok = _coord_ok("stop_lat", -90, 90), _coord_ok("stop_lon", -180, 180)
    parents = (stops.select("feed", F.col("stop_id").alias("parent_station"),
                            F.trim("location_type").alias("_parent_type")).distinct()
               .groupBy("feed", "parent_station")
               .agg(F.max(F.coalesce(F.col("_parent_type") == "1", F.lit(False))).alias("_parent_is_station")))
    s = s.join(parents, ["feed", "parent_station"], "left")
    has_parent = F.trim("parent_station") != ""
    checks = [
        ("repeated_row", F.col("_n") > 1),
        ("bad_coordinates", ~lat_ok | ~lon_ok),
        ("padded_coordinates", (_padded("stop_lat") & lat_ok) | (_padded("stop_lon") & lon_ok)),
        ("unknown_parent", has_parent & F.col("_parent_is_station").isNull()),
        ("parent_not_station", has_parent & ~F.coalesce("_parent_is_station", F.lit(True))),
        ("blank_name", F.coalesce(F.trim("stop_name") == "", F.lit(True))),
    ]
    return _quarantine(s, cols, checks)


def _write_and_summarise(spark: SparkSession, bad: DataFrame, clean: DataFrame, what: str,
                         keys: list[str]) -> DataFrame:
    tune_session(spark)
    schema = fresh_schema(spark, "quality")
    overwrite_table(spark, bad, f"{schema}.{what}_quarantine")
    overwrite_table(spark, clean, f"{schema}.{what}_clean")
    return (spark.table(f"{schema}.{what}_quarantine").groupBy(*keys, "reason")
            .agg(F.sum("rows").cast("long").alias("rows")))


def stop_times_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Failing stop-time rows per trip, sequence and reason; writes quarantine and clean tables."""
    tune_session(spark)
    bad, clean = stop_times_checks(read_table(spark, folder, "gtfs_stop_times"),
                                   read_table(spark, folder, "gtfs_trips"),
                                   read_table(spark, folder, "gtfs_stops"), save=True)
    return _write_and_summarise(spark, bad, clean, "stop_times",
                                ["feed", "trip_id", "stop_sequence"])


def stops_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Failing stop rows per stop and reason; writes quarantine and clean tables."""
    bad, clean = stops_checks(read_table(spark, folder, "gtfs_stops"))
    return _write_and_summarise(spark, bad, clean, "stops", ["feed", "stop_id"])


# DuckDB statements stating what the jobs above return, over views named as the tables.
_T = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}:[0-5][0-9]:[0-5][0-9]') "
      "AND CAST(split_part({c}, ':', 1) AS INT) <= 47 THEN "
      "CAST(split_part({c}, ':', 1) AS BIGINT)*3600 + CAST(split_part({c}, ':', 2) AS BIGINT)*60"
      " + CAST(split_part({c}, ':', 3) AS BIGINT) END")

STOP_TIMES_VALIDATION_SQL = f"""
WITH d AS (SELECT *, count(*) AS n FROM gtfs_stop_times GROUP BY ALL),
p AS (SELECT *, {_T.format(c='arrival_time')} AS a, {_T.format(c='departure_time')} AS dp,
             CASE WHEN regexp_full_match(trim(stop_sequence), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(stop_sequence) AS INTEGER) END AS sq FROM d),
f AS (
  SELECT p.*,
    EXISTS (SELECT 1 FROM gtfs_trips t WHERE t.feed = p.feed AND t.trip_id = p.trip_id) AS trip_ok,
    EXISTS (SELECT 1 FROM gtfs_stops s WHERE s.feed = p.feed AND s.stop_id = p.stop_id) AS stop_ok,
    (SELECT max(greatest(q.a, q.dp)) FROM p q WHERE q.feed = p.feed AND q.trip_id = p.trip_id
       AND q.sq < p.sq) AS prev
  FROM p),
r AS (
  SELECT feed, trip_id, stop_sequence, 'repeated_row' AS reason, n - 1 AS rows FROM f WHERE n > 1
  UNION ALL SELECT feed, trip_id, stop_sequence, 'bad_time', n FROM f
    WHERE (arrival_time <> '' AND a IS NULL) OR (departure_time <> '' AND dp IS NULL)
  UNION ALL SELECT feed, trip_id, stop_sequence, 'departure_before_arrival', n FROM f WHERE dp < a
  UNION ALL SELECT feed, trip_id, stop_sequence, 'unknown_trip', n FROM f WHERE NOT trip_ok
  UNION ALL SELECT feed, trip_id, stop_sequence, 'unknown_stop', n FROM f WHERE NOT stop_ok
  UNION ALL SELECT feed, trip_id, stop_sequence, 'time_goes_back', n FROM f
    WHERE sq IS NOT NULL AND least(a, dp) < prev)
SELECT feed, trip_id, stop_sequence, reason, CAST(sum(rows) AS BIGINT) AS rows FROM r GROUP BY ALL
"""

_NUM = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _ok(c: str, lo: int, hi: int) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"coalesce(CASE WHEN regexp_full_match({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) "
            f"END BETWEEN {lo} AND {hi}, false)")


STOPS_VALIDATION_SQL = f"""
WITH d AS (SELECT *, count(*) AS n FROM gtfs_stops GROUP BY ALL),
par AS (SELECT feed, stop_id AS parent, bool_or(trim(location_type) = '1') AS is_station
        FROM gtfs_stops GROUP BY ALL),
f AS (SELECT d.*, par.is_station, par.parent IS NOT NULL AS parent_known,
             {_ok('stop_lat', -90, 90)} AS lat_ok, {_ok('stop_lon', -180, 180)} AS lon_ok
      FROM d LEFT JOIN par ON par.feed = d.feed AND par.parent = d.parent_station),
r AS (
  SELECT feed, stop_id, 'repeated_row' AS reason, n - 1 AS rows FROM f WHERE n > 1
  UNION ALL SELECT feed, stop_id, 'bad_coordinates', n FROM f WHERE NOT lat_ok OR NOT lon_ok
  UNION ALL SELECT feed, stop_id, 'padded_coordinates', n FROM f
    WHERE (regexp_replace(stop_lat, '^\\s+|\\s+$', '', 'g') <> stop_lat AND lat_ok)
       OR (regexp_replace(stop_lon, '^\\s+|\\s+$', '', 'g') <> stop_lon AND lon_ok)
  UNION ALL SELECT feed, stop_id, 'unknown_parent', n FROM f
    WHERE trim(parent_station) <> '' AND NOT parent_known
  UNION ALL SELECT feed, stop_id, 'parent_not_station', n FROM f
    WHERE trim(parent_station) <> '' AND parent_known AND NOT is_station
  UNION ALL SELECT feed, stop_id, 'blank_name', n FROM f WHERE coalesce(trim(stop_name), '') = '')
SELECT feed, stop_id, reason, CAST(sum(rows) AS BIGINT) AS rows FROM r GROUP BY ALL
"""
