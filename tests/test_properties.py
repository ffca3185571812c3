"""Column expressions against small Python models of the rules, on random strings.

All cases go through Spark in one DataFrame, so the check costs one job.
"""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from linewise.functions import clean_line, java_split, parse_decimal_double, parse_int32, whitespace_tokens


def java_split_model(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def int32_model(s: str):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def double_model(s: str):
    if not re.fullmatch(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)", s):
        return None
    return float(s.replace("Infinity", "inf"))


def random_strings(alphabet: str, n: int, seed: int, max_len: int = 8) -> list[str]:
    rng = random.Random(seed)
    return [''.join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))) for _ in range(n)]


def test_split_clean_and_tokens_match_models(spark):
    samples = random_strings("a/ \t\r\n﻿", 3000, 1)
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    rows = df.select(
        "s",
        java_split(F.col("s"), "/").alias("slash"),
        java_split(F.col("s"), " ").alias("space"),
        clean_line(F.col("s")).alias("clean"),
        whitespace_tokens(F.col("s")).alias("tokens"),
    ).collect()
    for r in rows:
        s = r.s
        assert r.slash == java_split_model(s, "/"), s
        assert r.space == java_split_model(s, " "), s
        cleaned = s[1:] if s.startswith("﻿") else s
        cleaned = cleaned[:-1] if cleaned.endswith("\r") else cleaned
        assert r.clean == cleaned, repr(s)
        assert r.tokens == re.findall(r"[^ \t\n\r\f]+", s), repr(s)


def test_numbers_match_models(spark):
    samples = random_strings("0123456789+-.eE ", 3000, 2, max_len=12)
    samples += ["2147483647", "-2147483648", "2147483648", "NaN", "-Infinity", "Infinity", "1e400", "٣", "1.5d"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    rows = df.select("s", parse_int32("s").alias("i"), parse_decimal_double("s").alias("d")).collect()
    for r in rows:
        assert r.i == int32_model(r.s), r.s
        expected = double_model(r.s)
        if expected is None or r.d is None:
            assert r.d is None and expected is None, r.s
        elif math.isnan(expected):
            assert math.isnan(r.d), r.s
        else:
            assert r.d == expected, r.s
