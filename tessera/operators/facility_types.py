"""Facility types learned from facility names.

The model is a naive Bayes classifier over the words and word pairs of a name, kept as
two tables.  ``terms`` holds how strongly a term speaks for each type of its file;
``types`` holds one row per file with all its types.  Training and scoring are
aggregations and joins, and a record only gets types seen with its own file.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table, scratch_path, tune_session

log = logging.getLogger("tessera.facility_types")

#: Count given to every term and type on top of the observed one.
SMOOTHING = 0.1
#: Labelled records whose number is divisible by this are held out of training.
HELD_OUT = 5
RECORD = ["source_file", "index"]


@dataclass(frozen=True)
class TypeModel:
    """A trained model: evidence per term, and the types of each file."""

    terms: DataFrame
    types: DataFrame

    def save(self, path: str) -> None:
        self.terms.write.parquet(f"{path}/terms")
        self.types.write.parquet(f"{path}/types")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TypeModel":
        return TypeModel(spark.read.parquet(f"{path}/terms"), spark.read.parquet(f"{path}/types"))


def facility_records(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file, index, name, type`` of every record, copies once."""
    return read_table(spark, folder, "facility_rows").select(
        "source_file", F.col("Index").alias("index"), F.col("Facility_Name").alias("name"),
        F.col("Facility_Type").alias("type")).dropDuplicates(RECORD)


def name_terms(name: Column) -> Column:
    """Distinct lower-case words and pairs of adjacent words of a name; empty for NULL."""
    words = F.filter(F.split(F.lower(F.coalesce(name, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.filter(F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b)), lambda p: p.isNotNull())
    return F.array_distinct(F.concat(words, pairs))


def train(records: DataFrame, smoothing: float = SMOOTHING) -> TypeModel:
    """Learn from the records that have a type."""
    labelled = records.where(F.col("type").isNotNull())
    seen = (labelled.select("source_file", "type", F.explode(name_terms(F.col("name"))).alias("term"))
            .groupBy("source_file", "term", "type").agg(F.count(F.lit(1)).alias("n")))
    evidence = F.struct("type", (F.log(F.col("n") + smoothing) - F.log(F.lit(smoothing))).alias("weight"))
    terms = seen.groupBy("source_file", "term").agg(F.collect_list(evidence).alias("evidence"))
    vocabulary = terms.groupBy("source_file").agg(F.count(F.lit(1)).alias("vocabulary"))
    sizes = seen.groupBy("source_file", "type").agg(F.sum("n").alias("found"))
    # A term that a type never had counts as `unseen`; evidence is what comes on top.
    unseen = F.log(F.lit(smoothing) / (F.coalesce("found", F.lit(0)) + smoothing * (F.coalesce("vocabulary", F.lit(0)) + 1)))
    types = (labelled.groupBy("source_file", "type").agg(F.count(F.lit(1)).alias("records"))
             .join(sizes, ["source_file", "type"], "left").join(vocabulary, "source_file", "left")
             .groupBy("source_file").agg(F.collect_list(F.struct("type", F.log("records").alias("prior"), unseen.alias("unseen"))).alias("types")))
    return TypeModel(terms, types)


def predict(model: TypeModel, records: DataFrame) -> DataFrame:
    """``source_file, index, predicted_type``; NULL for a file without any labelled record."""
    found = (records.select(*RECORD, F.explode_outer(name_terms(F.col("name"))).alias("term"))
             .join(model.terms, ["source_file", "term"], "left")
             .groupBy(*RECORD).agg(F.count("evidence").alias("known"), F.flatten(F.collect_list("evidence")).alias("evidence")))

    def score(t: Column) -> Column:
        spoken = F.filter("evidence", lambda e: e["type"] == t["type"])
        total = F.aggregate(spoken, t["prior"] + F.col("known") * t["unseen"], lambda s, e: s + e["weight"])
        return F.struct(total.alias("score"), t["type"].alias("type"))

    best = F.array_max(F.transform("types", score))
    return found.join(model.types, "source_file", "left").select(*RECORD, best["type"].alias("predicted_type"))


def accuracy(model: TypeModel, records: DataFrame) -> DataFrame:
    """``source_file, records, accuracy`` of the model on labelled records."""
    right = (F.col("predicted_type") == F.col("type")).cast("double")
    return (predict(model, records).join(records.select(*RECORD, "type"), RECORD).groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("records"), F.avg(F.coalesce(right, F.lit(0.0))).alias("accuracy")))


def facility_type_classifier(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Predicted type of every record without one.

    The model is saved under ``path`` (a new scratch folder by default) with its accuracy
    on held-out records, and the predictions come from the saved model.
    """
    tune_session(spark)
    path = path or scratch_path(spark, "facility-types")
    records = facility_records(spark, folder)
    labelled, held_out = records.where(F.col("type").isNotNull()), F.col("index") % HELD_OUT == 0
    train(labelled.where(~held_out)).save(path)
    model = TypeModel.load(spark, path)
    accuracy(model, labelled.where(held_out)).write.parquet(f"{path}/accuracy")
    for row in spark.read.parquet(f"{path}/accuracy").collect():  # one row per file
        log.info("%s: accuracy %.3f on %d held-out records", row.source_file, row.accuracy, row.records)
    return predict(model, records.where(F.col("type").isNull()))
