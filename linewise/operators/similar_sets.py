"""Pairs of similar sets, without comparing every set with every other.

Two sets can only be as similar as asked if they share one of their rarest
members: so many that the rest alone would not suffice.  Only sets that do are
compared.  Members that most sets have are rarely among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.session import new_work_path

#: Parts into which members with equally many owners are dealt.
SLOTS = 64


def similar_sets(members: DataFrame, owner: str, member: str, least_size: int = 1,
                 similarity: float = 0.5) -> DataFrame:
    """Pairs of sets whose shared members are at least ``similarity`` of all members of both.

    ``members`` has one row per ``owner`` and ``member``; repeats and rows
    with a null don't count.  Sets smaller than ``least_size`` are left out.
    Returns ``a`` and ``b`` (the owners, ``a < b``), ``shared`` and
    ``similarity``.  Shared members are counted by a join, so no set has to
    fit into a task's memory.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    spark, path = members.sparkSession, new_work_path(members.sparkSession, "set-members")
    (members.select(F.col(owner).alias("owner"), F.col(member).alias("member")).dropna().distinct()
     .write.parquet(f"{path}/all"))
    rows = spark.read.parquet(f"{path}/all")
    sizes = rows.groupBy("owner").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least_size)
    rows = rows.join(sizes, "owner")
    rarity = rows.groupBy("member").agg(F.count(F.lit(1)).alias("owners"))
    # All sets order their members alike, from rare to common, by levels that hold few of a set's members each.
    level = F.struct("owners", F.pmod(F.xxhash64("member"), F.lit(SLOTS)).alias("slot"))
    rows.join(rarity, "member").withColumn("level", level).write.parquet(f"{path}/ranked")
    ranked = spark.read.parquet(f"{path}/ranked")
    before = F.sum("n").over(Window.partitionBy("owner").orderBy("level").rowsBetween(Window.unboundedPreceding, -1))
    levels = ranked.groupBy("owner", "size", "level").agg(F.count(F.lit(1)).alias("n"))

    # The small allowance keeps rounding from leaving out a member too many.
    telling = F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + 1
    levels = levels.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < telling)
    rarest = ranked.where("owners > 1").join(levels.select("owner", "level"), ["owner", "level"], "left_semi")
    a, b = (rarest.select("member", F.col("owner").alias(x), F.col("size").alias(f"size_{x}")) for x in "ab")
    alike = F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b") - 1e-9
    likely = a.join(b, "member").where((F.col("a") < F.col("b")) & alike).drop("member").distinct()
    of_a = ranked.select(F.col("owner").alias("a"), "member")
    of_b = ranked.select(F.col("owner").alias("b"), "member")
    shared = likely.join(of_a, "a").join(of_b, ["b", "member"]).groupBy("a", "b", "size_a", "size_b").agg(
        F.count(F.lit(1)).alias("shared"))
    share = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return shared.select("a", "b", "shared", share.alias("similarity")).where(F.col("similarity") >= similarity)
