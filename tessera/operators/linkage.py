"""Facility records of different providers that describe one place.

Providers copy each other's records under new numbers, with names and addresses
written anew.  The steps are those of probabilistic record linkage:

1. Candidates.  Records of one file are ordered by name within small areas, and
   within equal names of a census subdivision.  Each is compared with the next
   ``NEIGHBOURS`` ones, so the number of pairs grows with the records, however
   many share a place or a name.
2. Model.  A pair gets a level of agreement per field.  How often unrelated
   records agree is counted on random pairs, and how often records of one place
   agree is learned from the candidates without labels (expectation
   maximisation over the counted patterns, a few hundred at most).
3. Merging.  Likely pairs are joined into places, and each place takes its
   values from its most complete record.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.distance import haversine_m
from ..functions.graph import component_labels
from ..tables import read_table, saved, tune_session

log = logging.getLogger("tessera.linkage")

#: Records that each one is compared with in an order.
NEIGHBOURS = 5
#: Least probability of one place at which two records are joined.
LIKELY = 0.9
#: Edge of an area in degrees, about 400 m from south to north.
AREA = 0.004
RECORD = ["source_file", "index"]
#: Fields whose agreement is judged, with the number of levels.  A missing value has level -1.
LEVELS = {"name": 3, "place": 3, "address": 2, "postal_code": 2, "facility_type": 2}
VALUES = ["name", "facility_type", "address", "city", "postal_code", "latitude", "longitude"]


def folded(text: Column) -> Column:
    """Lower-case text without accents, with single spaces for anything but letters and digits."""
    plain = F.translate(F.lower(text), "àâäçéèêëîïôöùûüÿ", "aaaceeeeiioouuuy")
    return F.nullif(F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")), F.lit(""))


def facility_records(spark: SparkSession, folder: str) -> DataFrame:
    """The facility files as records, copies once; a position of (0, 0) is unknown."""
    known = F.coalesce((F.col("Latitude") != 0) | (F.col("Longitude") != 0), F.lit(False))
    return read_table(spark, folder, "facility_rows").select(
        "source_file", F.col("Index").alias("index"), F.col("Facility_Name").alias("name"),
        F.col("Facility_Type").alias("facility_type"), F.col("Full_Addr").alias("address"), F.col("City").alias("city"),
        F.col("Postal_Code").alias("postal_code"), F.col("CSDuid").alias("csduid"), F.col("Data_Provider").alias("provider"),
        F.when(known, F.col("Latitude")).alias("latitude"), F.when(known, F.col("Longitude")).alias("longitude"),
    ).dropDuplicates(RECORD)


def _compared(records: DataFrame) -> DataFrame:
    """Each record as one struct ``r`` with the values that are compared."""
    return records.select(F.struct(
        *RECORD, "provider", "csduid", "latitude", "longitude", "facility_type", folded(F.col("name")).alias("name"),
        folded(F.col("address")).alias("address"), F.upper(F.regexp_replace("postal_code", r"\s", "")).alias("postal_code")).alias("r"))


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of records of different providers worth comparing, each once."""
    compared = _compared(records)

    def area(shift_lat: float, shift_lon: float) -> Column:
        lat, lon = (F.floor(F.col(f"r.{c}") / AREA + s) for c, s in (("latitude", shift_lat), ("longitude", shift_lon)))
        return F.when(lat.isNotNull() & lon.isNotNull(), F.concat_ws("/", F.lit("area"), F.lit(f"{shift_lat}{shift_lon}"), lat, lon, F.left("r.name", F.lit(3))))

    # Areas overlap by half, so that near records share one even at a border.
    keys = F.array(*[area(a, b) for a in (0.0, 0.5) for b in (0.0, 0.5)], F.concat_ws("/", F.lit("name"), "r.csduid", "r.name"))
    order = (Window.partitionBy("r.source_file", "key").orderBy("r.name", "r.address", "r.postal_code", "r.index")
             .rowsBetween(1, NEIGHBOURS))
    return (compared.where("r.name IS NOT NULL").select("r", F.explode(keys).alias("key")).where("key IS NOT NULL")
            .withColumn("next", F.collect_list("r").over(order)).select("r", F.explode("next").alias("s"))
            .where(~F.col("r.provider").eqNullSafe(F.col("s.provider")))
            .select(F.least("r", "s").alias("a"), F.greatest("r", "s").alias("b")).distinct())


def random_pairs(records: DataFrame) -> DataFrame:
    """About one pair ``a, b`` of unrelated records of a file for each record."""
    count = max(records.count(), 1)

    def slot(seed: int) -> Column:
        return F.pmod(F.xxhash64("r.source_file", "r.index", F.lit(seed)), F.lit(count)).alias("slot")

    compared = _compared(records)
    return (compared.select(F.col("r").alias("a"), slot(1)).join(compared.select(F.col("r").alias("b"), slot(2)), "slot")
            .where("a.source_file = b.source_file AND a.index != b.index").select("a", "b"))


def with_levels(pairs: DataFrame) -> DataFrame:
    """Add how far the fields of ``a`` and ``b`` agree, one column per field of ``LEVELS``."""
    def judged(field: str, level: Column) -> Column:
        return F.when(F.col(f"a.{field}").isNull() | F.col(f"b.{field}").isNull(), -1).otherwise(level).alias(field)

    def equal(field: str) -> Column:
        return judged(field, (F.col(f"a.{field}") == F.col(f"b.{field}")).cast("int"))

    metres = haversine_m(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    close = F.levenshtein("a.name", "b.name", 3) >= 0
    return pairs.select(
        "a", "b", judged("name", F.when(F.col("a.name") == F.col("b.name"), 2).when(close, 1).otherwise(0)),
        F.when(metres.isNull(), -1).when(metres <= 50, 2).when(metres <= 1000, 1).otherwise(0).alias("place"),
        *[equal(f) for f in ("address", "postal_code", "facility_type")])


def _shares(patterns: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Per field, the share of each level among pairs where it is known."""
    out = []
    for f, levels in enumerate(LEVELS.values()):
        n = np.array([weights[patterns[:, f] == k].sum() for k in range(levels)]) + 0.5
        out.append(n / n.sum())
    return out


def _evidence(patterns: np.ndarray, shares: Sequence[np.ndarray]) -> np.ndarray:
    """Log probability of each pattern."""
    return sum(np.where(patterns[:, f] < 0, 0.0, np.log(s)[patterns[:, f]]) for f, s in enumerate(shares))


def learn_weights(candidates: DataFrame, unrelated: DataFrame) -> tuple[float, list[list[float]]]:
    """Log odds that two candidates are one place: at the start, and per field and level.

    Both inputs have the columns of ``with_levels``.
    """
    def counted(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = np.array(pairs.groupBy(*LEVELS).count().collect(), np.int64).reshape(-1, len(LEVELS) + 1)
        return rows[:, :-1], rows[:, -1].astype(float)

    (patterns, n), by_chance = counted(candidates), _shares(*counted(unrelated))
    same = [np.array([0.1 / (k - 1)] * (k - 1) + [0.9]) for k in LEVELS.values()]
    share = 0.5
    for _ in range(200):
        odds = math.log(share / (1 - share)) + _evidence(patterns, same) - _evidence(patterns, by_chance)
        likely = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        same = _shares(patterns, n * likely)
        before, share = share, float(np.clip((n * likely).sum() / max(n.sum(), 1), 1e-6, 1 - 1e-6))
        if abs(share - before) < 1e-9:
            break
    return math.log(share / (1 - share)), [np.log(s / c).tolist() for s, c in zip(same, by_chance)]


def linked_pairs(spark: SparkSession, records: DataFrame, likely: float = LIKELY) -> DataFrame:
    """``a, b, probability`` of the pairs that are one place; ``a`` and ``b`` hold ``RECORD``."""
    pairs = saved(spark, with_levels(candidate_pairs(records)), "record-pairs")
    start, weights = learn_weights(pairs, with_levels(random_pairs(records)))
    log.info("weights of %s: %s, starting at %.2f", list(LEVELS), weights, start)
    odds = F.lit(start)
    for field, own in zip(LEVELS, weights):
        level = F.col(field)
        odds += F.when(level >= 0, F.get(F.array(*map(F.lit, own)), level)).otherwise(0.0)
    keys = [F.struct(*[F.col(f"{side}.{c}") for c in RECORD]).alias(side) for side in "ab"]
    return pairs.select(*keys, (1 / (1 + F.exp(-odds))).alias("probability")).where(F.col("probability") >= likely)


def linked_records(spark: SparkSession, records: DataFrame) -> DataFrame:
    """``source_file, index, place_index`` of every record; a place is named by its smallest index."""
    places = component_labels(spark, linked_pairs(spark, records).select(F.col("a").alias("src"), F.col("b").alias("dst")), large=True)
    found = places.select("node.*", F.col("component.index").alias("place_index")).hint("merge")
    return records.select(*RECORD).join(found, RECORD, "left").select(*RECORD, F.coalesce("place_index", "index").alias("place_index"))


def merged_places(records: DataFrame, links: DataFrame) -> DataFrame:
    """One row per place: ``source_file, place_index, records, providers`` and the merged values.

    Each value is that of the most complete record that has one; ties go to the
    smallest index.  No side of the join is broadcast: both have a row per record.
    """
    complete = sum(F.col(c).isNotNull().cast("int") for c in VALUES)
    ranked = records.join(links.hint("merge"), RECORD).withColumn("order", F.struct(-complete, "index"))
    best = [F.min(F.when(F.col(c).isNotNull(), F.struct("order", c)))[c].alias(c) for c in VALUES]
    return ranked.groupBy("source_file", "place_index").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("provider").alias("providers"), *best)


def facility_record_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """All places of the facility files, records of one place merged."""
    tune_session(spark)
    records = facility_records(spark, folder)
    return merged_places(records, linked_records(spark, records))
