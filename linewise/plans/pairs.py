"""Queries over the ``int_pairs`` table of whitespace-separated integer pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import ordering
from linewise.operators import pairs as ops
from linewise.session import new_work_path
from linewise.sources.tables import read_table
from linewise.sources.text import write_key_value_text


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "int_pairs")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_int_pairs(_lines(spark, data_dir), on_error="drop")


def parse_int_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two integers of every readable pair line, the second defaulting to 0."""
    return _pairs(spark, data_dir).select("file_name", "line_no", "first", "second")


def int_pair_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: pair lines whose first or second token is not a 32-bit integer."""
    return ops.int_pair_rejects(_lines(spark, data_dir)).select("file_name", "line_no", "line")


def secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secondary-sort job: all pairs ascending by first, then second, duplicates kept."""
    return ordering.sort_by(_pairs(spark, data_dir).select("first", "second"), ["first", "second"])


def ordered_values_by_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each first value with all its second values in ascending order."""
    return ordering.ordered_values_by(_pairs(spark, data_dir), ["first"], "second", name="seconds")


def pair_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first value: rows, smallest, largest and exact sum of second values."""
    return _pairs(spark, data_dir).groupBy("first").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("second").alias("min_second"),
        F.max("second").alias("max_second"),
        F.sum(F.col("second").cast("bigint")).alias("sum_second"),
    )


def write_cluster_sorted_pairs(pairs: DataFrame, path: str, files: int = 8) -> None:
    """Write 'first TAB second' lines, each first value in one file, sorted inside it."""
    laid_out = ordering.cluster_sorted(pairs.select("first", "second"), ["first"], ["second"], files)
    write_key_value_text(laid_out, path, ["first"], ["second"])


def read_cluster_sorted_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read written pair files back with ``part``, the file's rank in name order."""
    raw = spark.read.text(path).select("value", F.col("_metadata.file_name").alias("file"))
    names = sorted(row.file for row in raw.select("file").distinct().collect())
    ranks = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "file string, part int")
    fields = F.split("value", "\t")
    return raw.join(ranks, "file").select("part", fields[0].cast("int").alias("first"), fields[1].cast("int").alias("second"))


def cluster_sorted_pairs(spark: SparkSession, data_dir: str, files: int = 8,
                         output_path: str | None = None) -> DataFrame:
    """Write the parsed pairs with each first value in one of ``files`` files, sorted inside it.

    Returns the written rows read back, with ``part``, the file's rank in
    name order.  A first value is never split across files, so the file that
    holds a hot first value holds all of its rows.
    """
    if output_path is None:
        output_path = new_work_path(spark, "cluster-sorted-pairs")
    write_cluster_sorted_pairs(_pairs(spark, data_dir), output_path, files)
    return read_cluster_sorted_pairs(spark, output_path)
