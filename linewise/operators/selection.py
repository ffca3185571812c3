"""Exact quantiles per key, also for keys with most of the rows.

Rows are counted per key and value first.  A key with up to 65,536 distinct
values has them added up in their order.  For a key with more, the value at a
rank is found from its leading bits downwards: counts per range of values show
which range holds the rank, then that range is divided in turn.  Four rounds of
16 bits reach any 64-bit number.  So a task sees at most 65,536 counts of one
key at a time, however many rows the key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.session import new_work_path

DIGIT_BITS = 16

#: Distinct values that a key may have to be added up in one task.
MOST_VALUES = 1 << DIGIT_BITS


def exact_quantiles(rows: DataFrame, key: str, value: str, percents: dict[str, int], n: str = "n") -> DataFrame:
    """``key``, the number of its rows and, for each name in ``percents``, the quantile of ``value``.

    A quantile is the smallest value such that at least that percentage of the
    key's rows are no larger, so it always occurs.  Values are whole numbers
    from 0; rows without a key or value are left out.  Counts of distinct
    values are stored in the shared work folder, since they are read several times.
    """
    spark = rows.sparkSession
    path = new_work_path(spark, "value-counts")
    (rows.where(F.col(key).isNotNull() & F.col(value).isNotNull())
     .groupBy(F.col(key).alias("key"), F.col(value).cast("long").alias("value"))
     .agg(F.count(F.lit(1)).alias("n")).write.parquet(path))
    counts = spark.read.parquet(path)

    sizes = counts.groupBy("key").agg(F.count(F.lit(1)).alias("values"))
    sizes.where(F.col("values") > MOST_VALUES).select("key").write.parquet(large := new_work_path(spark, "large-keys"))
    large = spark.read.parquet(large)
    if large.isEmpty():
        found = _added_up(counts, percents)
    else:
        found = _added_up(counts.join(large, "key", "left_anti"), percents).unionByName(
            _narrowed_down(counts.join(large, "key", "left_semi"), percents))
    return found.select(F.col("key").alias(key), F.col("total").alias(n), *percents)


def _rank(percent: int) -> Column:
    return F.ceil(F.col("total") * percent / F.lit(100).cast("decimal(3,0)")).cast("long")


def _added_up(counts: DataFrame, percents: dict[str, int]) -> DataFrame:
    """``key, total`` and the quantiles, with each key's counts in one task."""
    whole = Window.partitionBy("key")
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    summed = counts.withColumns({"upto": F.sum("n").over(upto), "total": F.sum("n").over(whole)})
    return summed.groupBy("key").agg(F.max("total").alias("total"), *[
        F.min(F.when(F.col("upto") >= _rank(percent), F.col("value"))).alias(name) for name, percent in percents.items()])


def _narrowed_down(counts: DataFrame, percents: dict[str, int]) -> DataFrame:
    """``key, total`` and the quantiles, with each key's counts spread over tasks."""
    totals = counts.groupBy("key").agg(F.sum("n").alias("total"))
    ranks = F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), _rank(percent).alias("rank")) for name, percent in percents.items()]))
    wanted = totals.select("key", ranks.alias("q")).select("key", "q.*", F.lit(0).cast("long").alias("found"))
    upto = Window.partitionBy("key", "name").orderBy("range")
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        in_range = F.shiftright("value", shift)
        ranges = counts.groupBy("key", in_range.alias("range")).agg(F.sum("n").alias("n"))
        # Both sides meet on key and range, so a key with many values is spread over tasks.
        ranges = ranges.withColumn("found", F.shiftright("range", DIGIT_BITS))
        wanted = (ranges.join(wanted, ["key", "found"])
                  .withColumn("upto", F.sum("n").over(upto))
                  .where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
                  .select("key", "name", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"),
                          F.col("range").alias("found")))
    found = wanted.groupBy("key").agg(*[
        F.max(F.when(F.col("name") == name, F.col("found"))).alias(name) for name in percents])
    return totals.join(found, "key")
