"""Generic keyed aggregations.

All of them plan as partial aggregation, a hash exchange on the keys and a
final aggregation, so a hot key is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per single or composite key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], col: str, name: str = "total") -> DataFrame:
    """Signed sum per key; integer columns are summed in 64 bits."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name))


def count_mean_by(df: DataFrame, keys: Sequence[str], col: str,
                  n: str = "n", mean: str = "mean") -> DataFrame:
    """Count and mean of the values of ``col`` per key in one pass; nulls are not values."""
    return df.groupBy(*keys).agg(F.count(col).alias(n), F.avg(col).alias(mean))


def count_sum_by(df: DataFrame, keys: Sequence[str], col: str,
                 n: str = "n", total: str = "total") -> DataFrame:
    """Partial summaries ``(n, total)`` per key, for merging later; nulls are not values."""
    return df.groupBy(*keys).agg(F.count(col).alias(n), F.sum(col).alias(total))


def merge_count_sum(summaries: DataFrame, keys: Sequence[str], n: str = "n", total: str = "total",
                    mean: str = "mean") -> DataFrame:
    """Merge ``(n, total)`` summaries per key, dividing only at the end.

    Any split of the rows into summaries gives the same counts and, up to
    floating-point summation order, the same means.  A key without values has
    a count of 0 and no mean.
    """
    merged = summaries.groupBy(*keys).agg(F.sum(n).alias(n), F.sum(total).alias(total))
    return merged.withColumn(mean, F.col(total) / F.nullif(F.col(n), F.lit(0)))
