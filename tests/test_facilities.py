"""Facility jobs against DuckDB statements of the same results."""

import pytest

from conftest import ODD, SMALL, MEDIUM, assert_same_rows
from tessera.functions.region import QUEBEC_CODES, region_match
from tessera.tables import read_distinct
from tessera.operators import facilities

CASES = [
    (facilities.facilities_by_type, facilities.FACILITIES_BY_TYPE_SQL),
    (facilities.facilities_per_csd, facilities.FACILITIES_PER_CSD_SQL),
    (facilities.facility_exact_duplicates, facilities.FACILITY_EXACT_DUPLICATES_SQL),
    (facilities.facility_coordinate_quality, facilities.FACILITY_COORDINATE_QUALITY_SQL),
    (facilities.region_filter_audit, facilities.REGION_FILTER_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD, MEDIUM])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)


def test_region_match_is_exact(spark):
    values = list(QUEBEC_CODES) + [" QC", "QC ", "QUEBEC", "PQ", "24.0", "Québec", None]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    kept = [r["p"] for r in df.where(region_match("p")).collect()]
    assert sorted(kept) == sorted(QUEBEC_CODES)


def test_region_match_numeric_column(spark):
    df = spark.createDataFrame([(24,), (35,), (None,)], "p int")
    from pyspark.sql import types as T
    kept = [r["p"] for r in df.where(region_match("p", dtype=T.IntegerType())).collect()]
    assert kept == [24]


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_value_profile_counts_every_row(spark, folder):
    df = facilities.region_value_profile(spark, folder)
    total = (spark.read.parquet(f"{folder}/facility_rows.parquet").count()
             + spark.read.parquet(f"{folder}/geo_features.parquet").count())
    assert df.groupBy().sum("rows").collect()[0][0] == total
    flags = {r["value"]: (r["accepted"], r["near_miss"]) for r in df.collect()}
    for v, (acc, near) in flags.items():
        assert acc == (v in QUEBEC_CODES)
        assert not (acc and near)
        if v is None:
            assert near is False
        elif v.strip().lower() in ("qc", "quebec", "québec", "24") and not acc:
            assert near


def test_region_filter_and_columns_reach_the_scan(spark, tmp_path):
    spark.createDataFrame([("QC", 1, "x"), (None, 2, "y")], "Prov_Terr string, a int, b string").write.parquet(str(tmp_path / "t.parquet"))
    rows = read_distinct(spark, str(tmp_path), "t", "Prov_Terr", "a").where(region_match("Prov_Terr"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(Prov_Terr" in plan and "b:string" not in plan
    assert [tuple(r) for r in rows.collect()] == [("QC", 1)]
