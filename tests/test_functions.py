"""Column expressions and helpers on small literal inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linewise.functions import capture_group_count, clean_line, java_split, java_trim, whitespace_tokens
from linewise.functions.regex import regex_groups


def one(spark, expr):
    return spark.range(1).select(expr.alias("x")).first().x


@pytest.mark.parametrize("text, sep, expected", [
    ("", "/", [""]),
    ("///", "/", []),
    ("a//b/", "/", ["a", "", "b"]),
    ("/a", "/", ["", "a"]),
    ("a b  ", " ", ["a", "b"]),
    ("a.b", ".", ["a", "b"]),
])
def test_java_split(spark, text, sep, expected):
    assert one(spark, java_split(F.lit(text), sep)) == expected


def test_clean_line_removes_one_bom_and_one_cr(spark):
    assert one(spark, clean_line(F.lit("﻿﻿x\r\r"))) == "﻿x\r"
    assert one(spark, clean_line(F.lit("x\r\n"))) == "x\r\n"


def test_java_trim_and_tokens(spark):
    assert one(spark, java_trim(F.lit("\t\x01 a b \x1f"))) == "a b"
    assert one(spark, whitespace_tokens(F.lit("\t a\x0bb  c\f"))) == ["a\x0bb", "c"]


@pytest.mark.parametrize("pattern, n", [
    ("(a)(b)", 2), ("(?:a)", 0), (r"\(a\)", 0), ("[(]", 0), ("[]()]", 0), ("(?<name>a)", 1),
    ("(?<=a)b", 0), (r"\Q(\E", 0), ("((a)b)", 2), ("(?i)x", 0), (r"(\d{1,3})\.(\d{1,3})", 2),
])
def test_capture_group_count(pattern, n):
    assert capture_group_count(pattern) == n


def test_regex_groups_of_first_match(spark):
    assert one(spark, regex_groups(F.lit("x 1.2 3.4"), r"(\d)\.(\d)")) == ["1", "2"]
    assert one(spark, regex_groups(F.lit("ab"), "(a)|(z)")) == ["a", ""]
    assert one(spark, regex_groups(F.lit("ab"), "a")) == []
