"""Scanning for many patterns at once equals scanning with each alone."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from linewise.functions.regex import required_texts
from linewise.functions.text import clean_line
from linewise.operators import rule_scan
from linewise.operators.lines import regex_scan
from linewise.operators.rule_scan import scan_for_patterns
from linewise.sources.tables import read_table


@pytest.mark.parametrize("pattern, words, others", [
    (r"(?:^|\s)GET\s+(\S+)\s+done(?:\s|$)", ["GET", "done"], []),
    (r"^error code$", ["error", "code"], []),
    (r"ab+c?d", [], ["ab", "d"]),
    (r"\serror\s*code\s", [], ["error", "code"]),
    (r"user=(\w+|\(x\)) [)(|]+ip\.v4", [], ["user=", "ip.v4"]),
    (r"\Qa.b|c\E+x{2}", [], ["a.b|c"]),
    (r"\\Qx", [], [r"\Qx"]),
    (r"one|two", [], []),
    (r"(?i)error", [], []),
    (r"(?i:error) \d+ (\p{L}|\c))left ", [], ["left"]),
    (r"(?x)a b # )", [], []),
    (r"\x41bc", [], []),
    ("", [], []),
])
def test_required_texts(pattern, words, others):
    assert required_texts(pattern) == (words, others)


PATTERNS = [
    r"(?:^|\s)the\s+(\S+)\s+of(?:\s|$)", r"^end$", r"retry=(\d)", r"(?i)END", r"[0-9]+\.[0-9]+", r"\d{1,3}(\.)(\d+)",
    r"a", r"", r"(x)?}", r"INFO|WARN", r"\bthe\b", r"e\s*$", r"never in any line", r"é", r"(\S+)@(\S+)\.(com|org)",
    r"\Q{\E", r"^\s*$", r"tail$",
]


def test_equals_scanning_with_each_pattern_alone(spark, sf001):
    lines = read_table(spark, sf001, "text_lines").select("file_name", "line_no", clean_line("line").alias("line"))
    # Made-up lines: repeated rows, no text, and a line separator after the last word.
    odd = [("f", 1, "the end of it"), ("f", 1, "the end of it"), (None, 2, "the end of"), ("f", 3, None), ("f", 4, "a tail ")]
    lines = lines.unionByName(spark.createDataFrame(odd, lines.schema)).persist()
    expected = collections.Counter(
        (pattern, r.file_name, r.line_no, tuple(r.groups))
        for pattern in PATTERNS for r in regex_scan(lines, pattern).collect())
    rules = spark.createDataFrame([(p,) for p in [*PATTERNS, PATTERNS[0], None]], "pattern string")
    found = scan_for_patterns(lines, rules, F.col("line"), ["file_name", "line_no"])
    assert collections.Counter((r.pattern, r.file_name, r.line_no, tuple(r.groups)) for r in found.collect()) == expected
    lines.unpersist()


def test_texts_stay_where_they_are_and_passes_add_up(spark, monkeypatch):
    lines = spark.range(200).selectExpr("id", "concat('a', id % 9, ' x b', id % 7) AS line")
    patterns = [rf"(?:^|\s)a{i}\s+(\S+)\s+b{j}(?:\s|$)" for i in range(9) for j in range(8)]
    rules = spark.createDataFrame([(p,) for p in patterns], "pattern string")
    expected = sorted((rf"(?:^|\s)a{n % 9}\s+(\S+)\s+b{n % 7}(?:\s|$)", n, ["x"]) for n in range(200))
    for most in (200_000, 20):
        monkeypatch.setattr(rule_scan, "FILED_PER_PASS", most)
        found = scan_for_patterns(lines, rules, F.col("line"), ["id"])
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, found.collect())) == expected


def test_without_patterns(spark):
    lines = spark.createDataFrame([(1, "a b c")], "n int, line string")
    assert scan_for_patterns(lines, spark.createDataFrame([], "pattern string"), F.col("line"), ["n"]).collect() == []
