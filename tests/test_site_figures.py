"""Exact page sizes, mergeable client counts and late rows of the hourly stream."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from linewise.operators import access_log as ops
from linewise.operators import selection
from linewise.operators.selection import exact_quantiles
from linewise.plans import access_log, active_clients
from linewise.sources.tables import read_table
from table_folders import data_root


@pytest.fixture(params=["odd", "sf0.001"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def _quantile(values, percent):
    return sorted(values)[-(-len(values) * percent // 100) - 1]


@pytest.mark.parametrize("most_values", [selection.MOST_VALUES, 20, 0])
def test_quantiles_equal_sorting(spark, monkeypatch, most_values):
    monkeypatch.setattr(selection, "MOST_VALUES", most_values)
    rng = random.Random(6)
    draws = [lambda: rng.randrange(5), lambda: rng.randrange(2 ** 63), lambda: 2 ** 63 - 1, lambda: rng.randrange(70_000)]
    rows = [("hot", rng.choice(draws)()) for _ in range(4000)] + [
        (f"k{rng.randrange(60)}", rng.choice(draws)()) for _ in range(900)] + [("none", None), (None, 3)]
    groups = collections.defaultdict(list)
    for key, value in rows:
        if key is not None and value is not None:
            groups[key].append(value)
    found = exact_quantiles(spark.createDataFrame(rows, "key string, value long"), "key", "value", {"a": 50, "b": 95, "c": 100})
    assert {r.key: tuple(r[1:]) for r in found.collect()} == {
        key: (len(v), *[_quantile(v, p) for p in (50, 95, 100)]) for key, v in groups.items()}


def test_keys_with_few_values_are_shuffled_once(spark):
    rows = spark.range(1000).selectExpr("id % 70 as key", "id as value")
    plan = exact_quantiles(rows, "key", "value", {"a": 50, "b": 95})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_page_sizes(spark, data_dir):
    lines = read_table(spark, data_dir, "access_log").orderBy(F.col("loaded_at").asc_nulls_first()).collect()
    first = {}
    for r in lines:
        first.setdefault((r.file_name, r.line_no), r.line)
    rows = spark.createDataFrame(list(first.values()), "string").withColumnRenamed("value", "line").withColumn("line_no", F.lit(1))
    sizes = collections.defaultdict(list)
    for r in ops.parse_access_log(rows, "drop", "combined").collect():
        request = r.request.split(" ")
        page = (" ".join(request[1:-1]) if len(request) > 2 else r.request).split("?")[0]
        after = r.line.split(f'"{r.request}" {r.status}', 1)[1].split(" ")
        if len(after) > 1 and after[0] == "" and after[1].removesuffix("\r").isascii() and after[1].removesuffix("\r").isdigit():
            sizes[page].append(int(after[1]))
    found = access_log.page_size_percentiles(spark, data_dir).collect()
    assert {r.page: tuple(r[1:]) for r in found} == {
        page: (len(v), _quantile(v, 50), _quantile(v, 95)) for page, v in sizes.items()}


def test_clients_of_any_span(spark, data_dir, scratch):
    lines = read_table(spark, data_dir, "access_log")
    for part in (0, 1, 1):  # the last delivery comes twice
        active_clients.add_client_sketches(lines.where(F.pmod(F.hash("file_name"), F.lit(2)) == part), f"{scratch}/s")
    parsed = ops.parse_access_log(lines, "drop").select("day", ops.client_of(F.col("line")).alias("client"))
    days = collections.defaultdict(set)
    for r in parsed.distinct().collect():
        days[r.day].add(r.client)

    def exact(last, n):
        return len(set().union(*[days.get(last - dt.timedelta(i), set()) for i in range(n)]))

    found = active_clients.rolling_clients(spark, f"{scratch}/s").collect()
    assert {r.day for r in found} == set(days) and len(found) == len(days)
    for r in found:
        assert math.isclose(r.clients_7, exact(r.day, 7), rel_tol=0.05)
        assert math.isclose(r.clients_30, exact(r.day, 30), rel_tol=0.05)
    last = max(days)
    assert math.isclose(active_clients.distinct_clients(spark, f"{scratch}/s", last - dt.timedelta(12), last),
                        exact(last, 13), rel_tol=0.05)
