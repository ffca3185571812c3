"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from linewise.sources.tables import read_table


def test_stages_keep_columns_of_any_name_and_results_of_those_before(spark, sf001, scratch):
    docs = read_table(spark, sf001, "documents").withColumns(
        {name: F.concat(F.lit(f"{name} "), "doc_id") for name in ("_row", "score", "predicted", "label", "Text 2")})
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        stage(spark, docs, sf001).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept and kept <= before, name
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            assert docs.where("score != concat('score ', doc_id) OR _row != concat('_row ', doc_id)").count() == 0
    assert kept == before and docs.agg(F.sum("length")).first()[0] > len(kept)


def test_run_applies_every_stage(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    total = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("tokens"))
    assert total.count() > 0 and total.where("n != tokens").count() == 0
