"""Approximate and sampling queries against the bounds they promise."""

from __future__ import annotations

import collections
import math
import os
import re

import pytest

from linewise.plans import access_log, calls, lines

from table_folders import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_clients_within_five_percent(spark, data_dir):
    exact = {r.day: r.clients for r in access_log.distinct_clients_per_day(spark, data_dir).collect()}
    est = {r.day: r.clients_est for r in access_log.approx_distinct_clients_per_day(spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_duration_quantiles_within_rank_error(spark, data_dir):
    durations = collections.defaultdict(list)
    for r in calls.parse_calls(spark, data_dir).collect():
        if math.isfinite(r.duration):
            durations[r.caller].append(r.duration)
    got = {r.caller: (r.p50, r.p90, r.p99) for r in calls.approx_duration_quantiles(spark, data_dir).collect()}
    assert got.keys() == durations.keys()
    for caller, values in durations.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[caller]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i / n - q) for i in ranks) <= 0.01 + 1 / n
        assert got[caller][0] <= got[caller][1] <= got[caller][2]


def test_frequent_lines_thresholds(spark, data_dir):
    counts = {r.line: r.n for r in lines.line_counts(spark, data_dir).collect()}
    total = sum(counts.values())
    got = {r.line: r.n_est for r in lines.approx_frequent_lines(spark, data_dir).collect()}
    assert {l for l, n in counts.items() if n >= 0.005 * total} <= got.keys()
    assert all(counts[l] >= 0.004 * total and abs(got[l] - counts[l]) <= 0.001 * total for l in got)


def test_frequent_lines_are_counted_exactly(spark, data_dir):
    counts = {r.line: r.n for r in lines.line_counts(spark, data_dir).collect()}
    total = sum(counts.values())
    got = {r.line: r.n_est for r in lines.approx_frequent_lines(spark, data_dir).collect()}
    assert {l for l, n in counts.items() if n >= 0.005 * total} <= got.keys()
    assert all(got[l] == counts[l] for l in got)


def test_path_hits_within_bound(spark, data_dir):
    exact = collections.Counter()
    for r in access_log.access_log_counts(spark, data_dir).collect():
        exact[(r.seg1, r.seg2, r.seg3)] += r.hits
    total = sum(exact.values())
    got = {(r.seg1, r.seg2, r.seg3): r.hits_est for r in access_log.approx_path_hits(spark, data_dir).collect()}
    for path, n in exact.items():
        if n >= 0.001 * total:
            assert abs(got[path] - n) <= 0.0005 * total
    assert all(v >= 0 for v in got.values())


def test_sample_is_reproducible_and_sized(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/access_log.parquet")
    n = table.count()
    first = sorted(map(tuple, access_log.sampled_access_lines(spark, data_dir).collect()), key=repr)
    second = sorted(map(tuple, access_log.sampled_access_lines(spark, data_dir).collect()), key=repr)
    assert first == second
    assert abs(len(first) - 0.01 * n) <= 5 * math.sqrt(0.01 * n * 0.99)
    pool = collections.Counter(map(tuple, table.select("file_name", "line_no", "line", "loaded_at").collect()))
    assert not collections.Counter(first) - pool


def test_rule_matches_against_python_regex(spark, data_dir):
    rules = lines.enabled_rules(spark, data_dir)
    got = collections.Counter(
        (r.rule_id, r.file_name, r.line_no, tuple(r.groups)) for r in lines.regex_rule_matches(spark, data_dir).collect()
    )
    expected = collections.Counter()
    for row in spark.read.parquet(f"{data_dir}/text_lines.parquet").collect():
        s = re.sub("^﻿", "", row.line)
        s = s[:-1] if s.endswith("\r") else s
        for rule_id, pattern in rules:
            m = re.search(pattern.replace("(?i)", "(?i:") + (")" if "(?i)" in pattern else ""), s)
            if m:
                expected[(rule_id, row.file_name, row.line_no, tuple(g or "" for g in m.groups()))] += 1
    assert got == expected
