"""The type classifier: what it may predict, odd names, and held-out accuracy after a reload."""

import tempfile

from pyspark.sql import functions as F

from conftest import MEDIUM, ODD
from tessera.operators.facility_types import facility_type_classifier, predict, train

RECORDS = "source_file string, index long, name string, type string"


def test_types_stay_within_their_file(spark):
    known = [("a", 1, "Piscine Nord", "pool"), ("a", 2, "PISCINE du Parc", "pool"), ("a", 3, "Parc Sud", "park"),
             ("b", 1, "Piscine", "museum"), ("b", 2, None, "museum")]
    asked = [("a", 10, "piscine", None), ("a", 11, "Grand parc", None), ("a", 12, None, None), ("a", 13, "  ", None),
             ("b", 10, "Piscine Parc", None), ("c", 10, "Piscine", None)]
    got = predict(train(spark.createDataFrame(known, RECORDS)), spark.createDataFrame(asked, RECORDS))
    assert {(r.source_file, r["index"]): r.predicted_type for r in got.collect()} == {
        ("a", 10): "pool", ("a", 11): "park", ("a", 12): "pool", ("a", 13): "pool", ("b", 10): "museum", ("c", 10): None}


def test_saved_model_and_accuracy(spark):
    path = tempfile.mkdtemp(prefix="tessera-types-") + "/model"
    got = facility_type_classifier(spark, MEDIUM, path)
    rows = spark.read.parquet(f"{MEDIUM}/facility_rows.parquet")
    assert got.count() == rows.where("Facility_Type IS NULL").select("source_file", "Index").distinct().count()
    held_out = spark.read.parquet(f"{path}/accuracy")
    assert held_out.select(F.sum(F.col("accuracy") * F.col("records")) / F.sum("records")).first()[0] >= 0.6


def test_odd_records(spark):
    got = facility_type_classifier(spark, ODD)
    assert got.where("predicted_type IS NULL").count() == 0
    assert got.count() == got.dropDuplicates(["source_file", "index"]).count()
