"""Every stage of the corpus pipeline, with columns that its own names could clash with."""

import os

import corpus_pipeline
import pytest
from conftest import SMALL
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.read.parquet(os.path.join(SMALL, "documents.parquet"))
    mine = [F.concat(F.lit(f"{c} of "), F.col("doc_id").cast("string")).alias(c) for c in ("score", "text_key", "found_score", "lang_pred")]
    return table.select("*", *mine)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_clean_documents(spark, docs, name, stage):
    kept = stage(spark, docs, SMALL)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len(rows) > 0.8 * docs.count()
    assert all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in ("score", "text_key", "found_score", "lang_pred"))


def test_run_packs_what_is_left(spark):
    packed = corpus_pipeline.run(spark, SMALL).collect()
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed[0].asDict())
    assert all(len(r.ids) == r.length for r in packed)
    assert 0.7 * 200 < len({r.doc_id for r in packed}) <= 200
