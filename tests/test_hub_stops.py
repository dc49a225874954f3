"""Stop times of a hub stop are split among tasks when they meet the stops."""

import pytest

from tessera.operators import schedule, validation

SMALL_TASKS = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}


def stop_times(spark, folder):
    """400 trips that all call at one hub and at a stop of their own."""
    calls = [("f", f"t{i}", f"{8 + n}:00:00", f"{8 + n}:01:00", stop, str(n), "", "", "") for i in range(400)
             for n, stop in enumerate(["hub"] * 20 + [f"s{i}"])]
    tables = {
        "gtfs_stop_times": (calls, "feed string, trip_id string, arrival_time string, departure_time string, stop_id string, "
                                   "stop_sequence string, pickup_type string, drop_off_type string, shape_dist_traveled string"),
        "gtfs_trips": ([("f", f"t{i}", "r", "s") for i in range(400)], "feed string, trip_id string, route_id string, service_id string"),
        "gtfs_stops": ([("f", s, "46.5", "-71.5") for s in ["hub", *[f"s{i}" for i in range(400)]]],
                       "feed string, stop_id string, stop_lat string, stop_lon string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in tables]


@pytest.mark.parametrize("job", ["enriched", "checks"])
def test_hub_is_split_among_tasks(spark, tmp_path, job):
    tables = stop_times(spark, str(tmp_path))
    found = schedule.stop_times_enriched(spark, str(tmp_path)) if job == "enriched" else validation.stop_times_checks(*tables)[1]
    before = {name: spark.conf.get(name, None) for name in SMALL_TASKS}
    for name, value in SMALL_TASKS.items():
        spark.conf.set(name, value)
    try:
        assert len(found.collect()) == 400 * 21
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
