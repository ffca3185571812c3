"""Plain text lines: whole-line counts, word counts and regular-expression scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.regex import capture_group_count, regex_groups
from linewise.functions.text import clean_line, drop_bom, whitespace_tokens
from linewise.operators.aggregates import count_by


def line_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each distinct whole line, the empty line included.

    Lines are compared exactly after dropping one leading BOM and one trailing
    CR: nothing is split, trimmed, case-folded or normalized.
    """
    return count_by(lines.select(clean_line(F.col(line_col)).alias("line")), ["line"])


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each whitespace-separated word across all lines."""
    words = lines.select(F.explode(whitespace_tokens(drop_bom(F.col(line_col)))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def repeated_lines_per_file(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines occurring two or more times in the same file, with count and first position."""
    return (
        lines.select("file_name", "line_no", clean_line(F.col(line_col)).alias("line"))
        .groupBy("file_name", "line")
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no"))
        .where(F.col("n") >= 2)
    )


def regex_scan(df: DataFrame, pattern: str, text: Column | str = "line",
               groups_col: str = "groups") -> DataFrame:
    """Rows whose text contains a match of ``pattern``, plus the first match's groups.

    ``pattern`` has Java regular-expression meaning.  ``groups`` holds group
    1..k of the leftmost match ('' for a group that did not take part) and is
    empty when the pattern has no groups.
    """
    text = F.col(text) if isinstance(text, str) else text
    return df.where(text.rlike(pattern)).withColumn(groups_col, regex_groups(text, pattern))


def scan_rule_matches(df: DataFrame, rules: Sequence[tuple[int, str]], text: Column,
                      keep: Sequence[str]) -> DataFrame:
    """One row per (rule, row) where the rule's pattern occurs in ``text``.

    All rules are applied in a single pass over ``df``: each row gets an array
    with one entry per rule (null when it does not match), which is exploded.
    Patterns stay literals, so each is compiled once per task and the scan
    stays inside whole-stage code generation.  Output: ``rule_id``, the
    ``keep`` columns and ``groups``.
    """
    if not rules:
        return df.select(
            F.lit(None).cast("int").alias("rule_id"), *keep, F.array().cast("array<string>").alias("groups")
        ).where(F.lit(False))
    hits = F.array(*[
        F.when(
            text.rlike(pattern),
            F.struct(
                F.lit(rule_id).cast("int").alias("rule_id"),
                regex_groups(text, pattern, capture_group_count(pattern)).alias("groups"),
            ),
        )
        for rule_id, pattern in rules
    ])
    matched = F.filter(hits, lambda h: h.isNotNull())
    return (
        df.select(*keep, F.explode(matched).alias("_m"))
        .select(F.col("_m.rule_id").alias("rule_id"), *keep, F.col("_m.groups").alias("groups"))
    )


def line_templates(lines: DataFrame, share: float = 0.01, line_col: str = "line") -> DataFrame:
    """Kinds of lines: the words they have in common, with ``''`` where they differ.

    A word is constant at its place in the line if at least ``share`` of all
    lines with words have it there; the others are values such as times or
    addresses.  Returns ``template, lines, files``, rare templates included.

    At most ``1 / share`` words can be constant at a place, so all constant
    words together are no more than that many lines' worth; they go to every task.
    """
    words = lines.select("file_name", whitespace_tokens(drop_bom(F.col(line_col))).alias("words")).where(F.size("words") > 0)
    least = words.count() * share
    constant = (words.select(F.posexplode("words").alias("place", "word")).groupBy("place", "word")
                .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).groupBy("place")
                .agg(F.collect_list("word").alias("words")).collect())
    by_place = {row.place: row.words for row in constant}
    known = [by_place.get(place, []) for place in range(max(by_place, default=-1) + 1)]
    # One row that every line is compared with.
    known = F.broadcast(lines.sparkSession.createDataFrame([(0, known)], "_all int, known array<array<string>>"))
    template = F.transform("words", lambda word, place: F.when(
        F.array_contains(F.get(F.col("known"), place), word), word).otherwise(F.lit("")))
    rows = words.withColumn("_all", F.lit(0)).join(known, "_all").select("file_name", template.alias("template"))
    return (rows.groupBy("template", "file_name").agg(F.count(F.lit(1)).alias("lines"))
            .groupBy("template").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files")))
