"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return rows of ``docs`` with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.llm.exact_dedup import drop_copies
from linewise.llm.near_dedup import drop_near_copies
from linewise.llm.packing import pack_documents
from linewise.llm.quality import fit_quality, keep_predicted
from linewise.llm.quality_rules import keep_good
from linewise.llm.queries import QUALITY_HELD_OUT, tokenizer_file
from linewise.session import new_work_path
from linewise.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model predicts to be good; it learns from all labelled documents."""
    model = fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), QUALITY_HELD_OUT)
    return keep_predicted(docs, model)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 of their five-word shingles."""
    return drop_near_copies(docs, words=5, percent=80)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences of at most 2,048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json").read_text(), window=2048)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    path = new_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
