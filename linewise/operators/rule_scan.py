"""Scanning texts for many thousands of regular expressions at once.

Most patterns can only match a text that has certain words or characters.
Each rule is filed under the rarest of those, and a text is tried against the
rules filed under what it contains.  So the work grows with the likely matches,
not with texts times rules.  The filed rules go to every task, a bounded number
in each pass over the texts, so the texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.regex import SPACES, capture_group_count, required_texts
from linewise.operators.lines import scan_rule_matches
from linewise.session import new_work_path

#: Length of the pieces that stand for a required text that is no whole word.
PIECE = 3

#: Filed rules, about 200 bytes each, that one pass over the texts applies.
FILED_PER_PASS = 200_000

#: Rules without any required text that one pass over the texts applies.
RULES_PER_PASS = 200


def rule_keys(pattern: str) -> tuple[list[str], bool]:
    """The words, or else the pieces of ``PIECE`` characters, that a match needs; and whether they are pieces."""
    words, others = required_texts(pattern)
    pieces = {text[i:i + PIECE] for text in others for i in range(len(text) - PIECE + 1)}
    return sorted(set(words) or pieces), bool(pieces) and not words


def scan_for_patterns(texts: DataFrame, patterns: DataFrame, text: Column, keep: Sequence[str]) -> DataFrame:
    """One row per pattern and row of ``texts`` where ``text`` contains a match.

    ``patterns`` has a column ``pattern`` with Java regular expressions; nulls
    and repeats in it don't matter.  Returns ``pattern``, the ``keep`` columns
    and ``groups``, the capture groups of the leftmost match.  The result is
    that of scanning with each pattern alone.  Null texts match nothing.

    Patterns that require no text of at least ``PIECE`` characters and no whole
    word are tried on every row, ``RULES_PER_PASS`` of them in each pass.
    """
    spark, path = texts.sparkSession, new_work_path(texts.sparkSession, "scan-rules")
    read_rule = F.udf(lambda pattern: (*rule_keys(pattern), capture_group_count(pattern)),
                      "keys array<string>, pieces boolean, n_groups int")
    (patterns.select("pattern").where("pattern IS NOT NULL").distinct()
     .withColumn("rule", read_rule("pattern")).select("pattern", "rule.*").write.parquet(path))
    rules = spark.read.parquet(path)

    rows = texts.select(*keep, text.alias("_text")).where("_text IS NOT NULL")
    keys = F.split("_text", f"[{SPACES}]+")
    if not rules.where("pieces").isEmpty():
        keys = F.concat(keys, F.regexp_extract_all("_text", F.lit(f"(?s)(?=({'.' * PIECE}))"), F.lit(1)))
    keyed = rows.withColumn("_keys", F.array_distinct(keys))

    needed = rules.select("pattern", F.explode("keys").alias("key"))
    counts = (keyed.select(F.explode("_keys").alias("key")).join(needed.select("key").distinct(), "key", "left_semi")
              .groupBy("key").agg(F.count(F.lit(1)).alias("n")))
    rarest = (needed.join(counts, "key").groupBy("pattern")
              .agg(F.min_by("key", F.struct("n", "key")).alias("_key"), F.count(F.lit(1)).alias("n_found")))
    rules.join(rarest, "pattern").where("n_found = size(keys)").select(
        "pattern", "n_groups", "keys", "_key").write.parquet(f"{path}-filed")
    filed = spark.read.parquet(f"{path}-filed")
    n_passes = -(-filed.count() // FILED_PER_PASS)

    groups = F.when(F.col("n_groups") > 0, F.transform(
        F.sequence(F.lit(1), "n_groups"), lambda i: F.call_function("regexp_extract", F.col("_text"), F.col("pattern"), i)))
    # A rule is filed once and a text has each key once, so they meet once at most.
    has_all = F.forall("keys", lambda key: F.array_contains("_keys", key))
    matches = [
        keyed.withColumn("_key", F.explode("_keys"))
        .join(F.broadcast(filed.where(F.pmod(F.xxhash64("pattern"), F.lit(n_passes)) == number)), "_key")
        .where(has_all).where(F.rlike("_text", F.col("pattern")))
        .select("pattern", *keep, F.coalesce(groups, F.array().cast("array<string>")).alias("groups"))
        for number in range(n_passes)]

    others = [row.pattern for row in rules.where(F.size("keys") == 0).select("pattern").collect()]
    passes = [others[i:i + RULES_PER_PASS] for i in range(0, len(others), RULES_PER_PASS)]
    matches += [
        scan_rule_matches(rows, list(enumerate(some)), F.col("_text"), keep)
        .select(F.get(F.array(*map(F.lit, some)), "rule_id").alias("pattern"), *keep, "groups") for some in passes]
    nothing = rows.limit(0).select(F.lit("").alias("pattern"), *keep, F.array().cast("array<string>").alias("groups"))
    return reduce(DataFrame.unionByName, matches or [nothing])
