"""Facility record analytics: region counts, duplicates and coordinate quality.

Facility files are national; the region filter keeps the accepted spellings of
the target province exactly as written (see ``functions.region``).  Exact
repeated lines count once wherever the jobs count facilities.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.region import QUEBEC_CODES, region_match
from ..tables import read_distinct, read_table
from ..workers import ship_package

# Facility source files and the facility kind each one holds.
FILE_KINDS = (
    ("schools_odef.csv", "education"),
    ("health_odhf.csv", "healthcare"),
    ("culture_odcaf.csv", "cultural"),
    ("recreation_odrsf.csv", "recreation"),
)

# Bounding box of the province used to flag implausible coordinates (degrees, inclusive).
QC_LAT = (44.99, 62.59)
QC_LON = (-79.77, -57.10)


def quebec_rows(df: DataFrame, column: str = "Prov_Terr") -> DataFrame:
    return df.where(region_match(column, QUEBEC_CODES, df.schema[column].dataType))


def usable_coords(lat: str = "Latitude", lon: str = "Longitude"):
    return (F.col(lat).isNotNull() & F.col(lon).isNotNull()
            & ~((F.col(lat) == 0) & (F.col(lon) == 0)))


def facilities_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct region facilities per source file and facility type."""
    fac = quebec_rows(read_distinct(spark, folder, "facility_rows"))
    return fac.groupBy("source_file", F.col("Facility_Type").alias("facility_type")).agg(
        F.count(F.lit(1)).alias("facilities"))


def facilities_per_csd(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct region facilities of each kind per census subdivision, with its usual name."""
    fac = quebec_rows(read_distinct(spark, folder, "facility_rows"))
    kinds = [F.count_if(F.col("source_file") == f).alias(k) for f, k in FILE_KINDS]
    counts = fac.groupBy("CSDuid").agg(*kinds)
    # Most frequent name per subdivision, ties to the smallest name.
    names = (fac.where(F.col("CSDname").isNotNull())
             .groupBy("CSDuid", "CSDname").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("CSDuid").agg(F.min_by("CSDname", F.struct(-F.col("n"), F.col("CSDname")))
                                    .alias("csdname")))
    total = sum((F.col(k) for _, k in FILE_KINDS), F.lit(0))
    return (counts.join(names, counts["CSDuid"].eqNullSafe(names["CSDuid"]), "left")
            .select(counts["CSDuid"].alias("csduid"), "csdname",
                    *[F.col(k) for _, k in FILE_KINDS], total.cast("long").alias("total")))


def facility_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once, identical in every column."""
    raw = read_table(spark, folder, "facility_rows")
    return (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("source_file", F.col("Index").alias("index"), "copies"))


def facility_coordinate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: records with missing, zero, swapped-looking or out-of-province coordinates."""
    fac = read_distinct(spark, folder, "facility_rows")
    lat, lon = F.col("Latitude"), F.col("Longitude")
    outside = (region_match("Prov_Terr") & usable_coords()
               & (~lat.between(*QC_LAT) | ~lon.between(*QC_LON)))
    return fac.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lat.isNull() | lon.isNull()).alias("missing"),
        F.count_if((lat == 0) & (lon == 0)).alias("zero"),
        F.count_if((lat < -40) & (lon > 40)).alias("swapped"),
        F.count_if(outside).alias("outside_quebec"))


def region_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept by the region filter per facility file and feature layer, without writing."""
    fac = read_table(spark, folder, "facility_rows").select(
        F.col("source_file").alias("dataset"), "Prov_Terr")
    geo = read_table(spark, folder, "geo_features").select(
        F.concat_ws(":", "gpkg_file", "layer").alias("dataset"), "Prov_Terr")
    return (fac.unionByName(geo).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(region_match("Prov_Terr")).alias("kept_rows"))
        .select("dataset", F.lit("prov_terr").alias("region_col"), "total_rows", "kept_rows",
                (F.col("kept_rows") / F.col("total_rows")).alias("kept_share")))


def _fold(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else
                      unicodedata.normalize("NFC", v.strip()).lower())


def region_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw region values with counts, flagging near misses of the exact filter.

    Values are counted first; Unicode normalisation then runs once per distinct
    value in an Arrow-batched UDF, so its cost does not grow with the rows.
    """
    vals = (read_table(spark, folder, "facility_rows").select("Prov_Terr")
            .unionByName(read_table(spark, folder, "geo_features").select("Prov_Terr"))
            .groupBy(F.col("Prov_Terr").alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    ship_package(spark)
    fold = F.pandas_udf(_fold, "string")
    accepted = F.coalesce(region_match("value"), F.lit(False))
    folded_targets = sorted({_fold(pd.Series([c]))[0] for c in QUEBEC_CODES})
    near = ~accepted & F.coalesce(fold(F.col("value")).isin(folded_targets), F.lit(False))
    return vals.select("value", "rows", accepted.alias("accepted"), near.alias("near_miss"))


_QC_SQL = "Prov_Terr IN ('QC','Qc','qc','Quebec','Québec','quebec','québec','24')"

FACILITIES_BY_TYPE_SQL = f"""
SELECT source_file, Facility_Type AS facility_type, count(*) AS facilities
FROM (SELECT DISTINCT * FROM facility_rows) WHERE {_QC_SQL} GROUP BY ALL
"""

FACILITIES_PER_CSD_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM facility_rows WHERE {_QC_SQL}),
n AS (SELECT CSDuid, CSDname, count(*) AS c FROM f WHERE CSDname IS NOT NULL GROUP BY ALL),
best AS (SELECT CSDuid, arg_min(CSDname, (-c, CSDname)) AS csdname FROM n GROUP BY CSDuid)
SELECT f.CSDuid AS csduid, any_value(best.csdname) AS csdname,
  count(*) FILTER (WHERE source_file = 'schools_odef.csv') AS education,
  count(*) FILTER (WHERE source_file = 'health_odhf.csv') AS healthcare,
  count(*) FILTER (WHERE source_file = 'culture_odcaf.csv') AS cultural,
  count(*) FILTER (WHERE source_file = 'recreation_odrsf.csv') AS recreation,
  count(*) FILTER (WHERE source_file IN ('schools_odef.csv','health_odhf.csv',
                   'culture_odcaf.csv','recreation_odrsf.csv')) AS total
FROM f LEFT JOIN best ON f.CSDuid IS NOT DISTINCT FROM best.CSDuid GROUP BY f.CSDuid
"""

FACILITY_EXACT_DUPLICATES_SQL = """
SELECT source_file, "Index" AS index, count(*) AS copies FROM facility_rows
GROUP BY "Index", source_file, Facility_Name, Facility_Type, Full_Addr, City, Postal_Code,
         Prov_Terr, CSDuid, CSDname, Latitude, Longitude, Data_Provider
HAVING count(*) > 1
"""

FACILITY_COORDINATE_QUALITY_SQL = f"""
SELECT source_file, count(*) AS records,
  count(*) FILTER (WHERE Latitude IS NULL OR Longitude IS NULL) AS missing,
  count(*) FILTER (WHERE Latitude = 0 AND Longitude = 0) AS zero,
  count(*) FILTER (WHERE Latitude < -40 AND Longitude > 40) AS swapped,
  count(*) FILTER (WHERE {_QC_SQL} AND Latitude IS NOT NULL AND Longitude IS NOT NULL
     AND NOT (Latitude = 0 AND Longitude = 0)
     AND (Latitude NOT BETWEEN 44.99 AND 62.59 OR Longitude NOT BETWEEN -79.77 AND -57.10))
     AS outside_quebec
FROM (SELECT DISTINCT * FROM facility_rows) GROUP BY source_file
"""

REGION_FILTER_AUDIT_SQL = f"""
SELECT dataset, 'prov_terr' AS region_col, count(*) AS total_rows,
       count(*) FILTER (WHERE {_QC_SQL}) AS kept_rows,
       count(*) FILTER (WHERE {_QC_SQL}) / count(*) AS kept_share
FROM (SELECT source_file AS dataset, Prov_Terr FROM facility_rows
      UNION ALL SELECT gpkg_file || ':' || layer, Prov_Terr FROM geo_features)
GROUP BY dataset
"""
