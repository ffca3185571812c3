"""Orderings: total sorts, clustered file layouts and per-key ordered values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Total ascending order on several columns.

    Plans as a range exchange sampled on all sort columns, so a hot leading
    key is still split across tasks by the following columns.  Strings
    compare by code point.
    """
    return df.orderBy(*cols)


def cluster_sorted(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int) -> DataFrame:
    """Put all rows of a key into one of ``n`` partitions, sorted inside each.

    Written out, each key lands in exactly one file, ascending by ``keys``
    then ``order`` within it.
    """
    return df.repartition(n, *keys).sortWithinPartitions(*keys, *order)


def ordered_values_by(df: DataFrame, keys: Sequence[str], col: str, name: str = "values") -> DataFrame:
    """Each key's values of ``col`` in ascending order, duplicates kept.

    Duplicates are counted before the values are gathered: the first
    aggregation runs on (key, value) and spreads a hot key over many tasks,
    so the per-key gather only moves distinct values with their counts.
    """
    counted = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    gathered = counted.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(col).alias("v"), F.col("_n").alias("n")))).alias("_vn")
    )
    values = F.flatten(F.transform("_vn", lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    return gathered.select(*keys, values.alias(name))
