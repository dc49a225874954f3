"""Scratch tables leave nothing on disk but their rows."""

from __future__ import annotations

import glob
import time

from tessera.tables import saved, tune_session


def shuffle_files(spark) -> set[str]:
    return set(glob.glob(f"{spark.conf.get('spark.local.dir')}/**/shuffle_*.data", recursive=True))


def test_saved_rows_free_their_shuffles(spark):
    before = shuffle_files(spark)
    rows = saved(spark, spark.range(10_000).repartition(7).distinct(), "ids")
    for _ in range(100):
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert rows.count() == 10_000


def test_a_task_reads_a_small_part_of_a_large_file(spark, tmp_path):
    path = str(tmp_path / "numbers.parquet")
    spark.range(0, 5_000_000, numPartitions=1).selectExpr("rand(1) AS x").write.parquet(path)
    tune_session(spark)
    assert spark.read.parquet(path).rdd.getNumPartitions() >= 8
