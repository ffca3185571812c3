"""Queries over the ``text_lines`` table and the ``scan_rules`` lookup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import clean_line
from linewise.operators import lines as ops
from linewise.session import new_work_path
from linewise.sources.tables import read_table
from linewise.sources.text import write_key_value_text

# One pass over the lines applies this many rules; more would make too large an expression.
RULES_PER_PASS = 200

# Heavy-hitter thresholds for frequent lines, as shares of all lines.
REPORT_SHARE = 0.0045
CANDIDATE_SHARE = 0.003
TRACKED_LINES = 10_000


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def enabled_rules(spark: SparkSession, data_dir: str) -> list[tuple[int, str]]:
    """The enabled scan rules as (rule_id, pattern), in rule order."""
    rules = read_table(spark, data_dir, "scan_rules").where(F.col("enabled"))
    return [(r.rule_id, r.pattern) for r in rules.select("rule_id", "pattern").orderBy("rule_id").collect()]


def _rule_matches(lines: DataFrame, rules: list[tuple[int, str]], text: Column, keys: list[str]) -> DataFrame:
    """One row per rule and matching line, the rules applied in groups."""
    groups = [rules[i:i + RULES_PER_PASS] for i in range(0, len(rules), RULES_PER_PASS)] or [[]]
    return reduce(DataFrame.unionByName, [ops.scan_rule_matches(lines, group, text, keys) for group in groups])


def rule_pattern(spark: SparkSession, data_dir: str, rule_id: int = 1) -> str:
    """The pattern of one scan rule."""
    rows = read_table(spark, data_dir, "scan_rules").where(F.col("rule_id") == rule_id).select("pattern").take(1)
    if not rows:
        raise ValueError(f"no scan rule {rule_id}")
    return rows[0].pattern


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line count job: occurrences of each distinct whole line."""
    return ops.line_counts(_lines(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each whitespace-separated word."""
    return ops.word_counts(_lines(spark, data_dir))


def line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of lines in the text files, by the words that at least a hundredth of them share in place."""
    return ops.line_templates(_lines(spark, data_dir))


def repeated_lines_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeated within a file, with their count and first line number."""
    return ops.repeated_lines_per_file(_lines(spark, data_dir))


def regex_scan(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    """Lines containing a match of ``pattern`` (default: scan rule 1) with the first match's groups."""
    if pattern is None:
        pattern = rule_pattern(spark, data_dir, 1)
    lines = _lines(spark, data_dir)
    return ops.regex_scan(lines, pattern, text=clean_line(F.col("line"))).select(
        "file_name", "line_no", "line", "groups"
    )


def regex_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enabled scan rule applied to every line in one pass: one row per match."""
    lines = _lines(spark, data_dir)
    return _rule_matches(
        lines, enabled_rules(spark, data_dir), clean_line(F.col("line")), ["file_name", "line_no"]
    )


def regex_rule_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enabled rule: matching lines and distinct matching line texts, zero included."""
    lines = _lines(spark, data_dir).withColumn("s", clean_line(F.col("line")))
    matches = _rule_matches(lines, enabled_rules(spark, data_dir), F.col("s"), ["s"])
    counts = matches.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("matched_rows"), F.countDistinct("s").alias("distinct_lines")
    )
    rules = read_table(spark, data_dir, "scan_rules").where(F.col("enabled")).select("rule_id", "name")
    return rules.join(counts, "rule_id", "left").select(
        "rule_id",
        "name",
        F.coalesce("matched_rows", F.lit(0)).alias("matched_rows"),
        F.coalesce("distinct_lines", F.lit(0)).alias("distinct_lines"),
    )


def approx_frequent_lines(spark: SparkSession, data_dir: str, report_share: float = REPORT_SHARE,
                          candidate_share: float = CANDIDATE_SHARE) -> DataFrame:
    """Lines making up a large share of all lines, with their counts.

    Two passes and no shuffle of all distinct lines.  A frequent-items sketch
    that tracks ``TRACKED_LINES`` lines nominates at most
    ``1 / candidate_share`` of them, a proven size bound, so the set is
    broadcast.  A second scan counts the candidates exactly, and lines whose
    count reaches ``report_share`` of all lines are reported.
    """
    lines = _lines(spark, data_dir).select(clean_line(F.col("line")).alias("line"))
    total = lines.count()
    most = int(1 / candidate_share)
    top = lines.agg(F.expr(f"approx_top_k(line, {most}, {TRACKED_LINES})").alias("top"))
    candidates = top.select(F.explode("top.item").alias("line"))
    counted = lines.join(F.broadcast(candidates), "line", "left_semi").groupBy("line").agg(
        F.count(F.lit(1)).alias("n_est")
    )
    return counted.where(F.col("n_est") >= report_share * total)


def write_key_value_text_roundtrip(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the line counts, sorted by line, as ``line TAB n`` text and read the lines back.

    The folder is new (under the shared checkpoint folder when omitted);
    the rows returned are the written lines, one per line count.
    """
    if output_path is None:
        output_path = new_work_path(spark, "line-counts-text")
    counts = line_counts(spark, data_dir).orderBy("line")
    write_key_value_text(counts, output_path, ["line"], ["n"])
    return spark.read.text(output_path)
